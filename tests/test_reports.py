"""Reports over the stored tables, checked against the same reports in SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from helpers import same_bag, spark_rows, sql_rows
from paystream.plans import reports, topic

AS_OF = "2026-11-27 05:55:00"

CASES = [
    ("scan_payments", reports.scan_payments, reports.SCAN_PAYMENTS_SQL),
    ("scan_tps_metrics", reports.scan_tps_metrics, reports.SCAN_TPS_METRICS_SQL),
    ("country_stats", reports.country_stats, reports.COUNTRY_STATS_SQL),
    ("auth_method_stats", reports.auth_method_stats, reports.AUTH_METHOD_STATS_SQL),
    ("country_method_stats", reports.country_method_stats, reports.COUNTRY_METHOD_STATS_SQL),
    ("payments_min_amount", reports.payments_min_amount, reports.PAYMENTS_MIN_AMOUNT_SQL),
    ("high_value_payments", reports.high_value_payments, reports.HIGH_VALUE_PAYMENTS_SQL),
    ("segment_metrics", reports.segment_metrics, reports.SEGMENT_METRICS_SQL),
    ("peak_second_by_country", reports.peak_second_by_country, reports.PEAK_SECOND_BY_COUNTRY_SQL),
    ("segment_minute_totals", reports.segment_minute_totals, reports.SEGMENT_MINUTE_TOTALS_SQL),
    ("amount_bucket_mix", reports.amount_bucket_mix, reports.AMOUNT_BUCKET_MIX_SQL),
    ("metric_log_lines", reports.metric_log_lines, reports.METRIC_LOG_LINES_SQL),
    ("merchant_concentration", reports.merchant_concentration, reports.MERCHANT_CONCENTRATION_SQL),
    ("card_velocity", reports.card_velocity, reports.CARD_VELOCITY_SQL),
    ("card_country_jumps", reports.card_country_jumps, reports.CARD_COUNTRY_JUMPS_SQL),
    ("segment_surges", reports.segment_surges, reports.SEGMENT_SURGES_SQL),
    ("overall_tps_per_second", topic.overall_tps_per_second, topic.OVERALL_TPS_PER_SECOND_SQL),
    ("late_messages", topic.late_messages, topic.LATE_MESSAGES_SQL),
    ("consumer_lag", topic.consumer_lag, topic.CONSUMER_LAG_SQL),
]

ORDERED = {"country_stats", "auth_method_stats", "country_method_stats", "high_value_payments"}


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_report_matches_sql(spark, request, folder, name, job, sql):
    tables_dir = request.getfixturevalue(folder)
    got = spark_rows(job(spark, tables_dir))
    want = sql_rows(tables_dir, sql)
    assert len(got) == len(want)
    if name in ORDERED:
        assert got == want
    else:
        assert same_bag(got, want)


RECENT = [
    (reports.recent_metrics, reports.RECENT_METRICS_SQL, False),
    (reports.country_recent_total, reports.COUNTRY_RECENT_TOTAL_SQL, True),
    (reports.auth_bucket_recent_total, reports.AUTH_BUCKET_RECENT_TOTAL_SQL, True),
    (reports.segment_per_minute, reports.SEGMENT_PER_MINUTE_SQL, True),
]


@pytest.mark.parametrize("job,sql,ordered", RECENT, ids=[r[0].__name__ for r in RECENT])
@pytest.mark.parametrize("folder", ["small", "odd"])
@pytest.mark.parametrize("lookback,interval", [("10 minutes", "10 MINUTES"), ("3 hours", "3 HOURS")])
def test_recent_reports_at_fixed_time(spark, request, folder, job, sql, ordered, lookback, interval):
    tables_dir = request.getfixturevalue(folder)
    got = spark_rows(job(spark, tables_dir, as_of=AS_OF, lookback=lookback))
    stated = sql.replace("now()", f"TIMESTAMPTZ '{AS_OF}+00'").replace("INTERVAL 10 MINUTES", f"INTERVAL {interval}")
    want = sql_rows(tables_dir, stated)
    if lookback == "3 hours":
        assert len(want) > 0
    assert (got == want) if ordered else same_bag(got, want)


def test_recent_reports_default_to_now(spark, small):
    assert reports.country_recent_total(spark, small).count() == 0
    assert reports.recent_metrics(spark, small).count() == 0


def test_high_value_threshold_is_exact(spark, small):
    rows = reports.payments_min_amount(spark, small, "200").collect()
    assert all(r.amount >= 200 for r in rows)
    top = reports.high_value_payments(spark, small, "200", 100).collect()
    assert len(top) == 100
    keys = [(-r.amount, r.transaction_id) for r in top]
    assert keys == sorted(keys)


def test_scan_range_bounds(spark, small):
    lo, hi = dt.datetime(2026, 11, 26, 8, 0), dt.datetime(2026, 11, 26, 9, 0)
    rows = reports.scan_tps_metrics(spark, small, lo, hi).collect()
    assert rows and all(lo <= r.ts < hi for r in rows)


def test_scan_rejects_other_schema(spark, scratch):
    from paystream.sources.tables import SchemaMismatch

    spark.range(3).withColumnRenamed("id", "transaction_id").write.parquet(f"{scratch}/payments.parquet")
    with pytest.raises(SchemaMismatch):
        reports.scan_payments(spark, scratch)


def test_amount_bucket_mix_on_built_metrics(spark):
    # Made-up metric rows: a NULL country, and a country whose volume sums to zero.
    from paystream.operators.metrics import amount_bucket_mix

    rows = [
        ("DE", "0-50", 3),
        ("DE", "0-50", 1),
        ("DE", "100+", 4),
        (None, "50-100", 2),
        (None, None, 2),
        ("FR", "0-50", 0),
    ]
    df = spark.createDataFrame(rows, "country string, amount_bucket string, tps int")
    got = sorted(map(tuple, amount_bucket_mix(df).collect()), key=lambda r: (str(r[0]), str(r[1])))
    assert got == [
        ("DE", "0-50", 4, 0.5),
        ("DE", "100+", 4, 0.5),
        ("FR", "0-50", 0, None),
        (None, "50-100", 2, 0.5),
        (None, None, 2, 0.5),
    ]
