"""Reports computed from the raw topic, and plan properties of the main jobs."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import os
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

import brute
from paystream.operators import ledger as ledger_ops
from paystream.operators import metrics as metric_ops
from paystream.plans import reports, topic
from paystream.schemas import ENVELOPE

UTC = dt.timezone.utc
AS_OF = dt.datetime(2026, 11, 27, 8, 30, 0)


def _records(tables_dir):
    rows = brute.read_messages(os.path.join(tables_dir, "payment_messages.parquet"))
    for row in rows:
        row["arrival_ts"] = row["arrival_ts"].astimezone(UTC).replace(tzinfo=None)
    return rows


def _recent_counts(records, lookback):
    cutoff = AS_OF - lookback
    return {k: v for k, v in brute.tps_per_second(records).items() if k[0] >= cutoff}


def _nulls_last(value):
    return (value is None, value.encode() if isinstance(value, str) else value)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_messages_recent_reports(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    counts = _recent_counts(_records(tables_dir), dt.timedelta(minutes=10))
    by_country = Counter()
    by_pair = Counter()
    by_minute = Counter()
    for (ts, country, method, bucket), n in counts.items():
        by_country[country] += n
        by_pair[(method, bucket)] += n
        if (country, method, bucket) == ("DE", "3DS", "100+"):
            by_minute[ts.replace(second=0, microsecond=0)] += n
    got = [tuple(r) for r in topic.messages_country_recent_total(spark, tables_dir, as_of=AS_OF).collect()]
    assert got == sorted(by_country.items(), key=lambda kv: (-kv[1], _nulls_last(kv[0])))
    got = [tuple(r) for r in topic.messages_auth_bucket_recent_total(spark, tables_dir, as_of=AS_OF).collect()]
    assert got == [(m, b, n) for (m, b), n in sorted(by_pair.items(), key=lambda kv: (_nulls_last(kv[0][0]), _nulls_last(kv[0][1])))]
    got = [tuple(r) for r in topic.messages_segment_per_minute(spark, tables_dir, as_of=AS_OF).collect()]
    assert got == sorted(by_minute.items())
    assert by_minute


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_messages_ledger_reports(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    ledger = brute.ledger(_records(tables_dir))
    counts, sums, n = Counter(), Counter(), Counter()
    for row in ledger.values():
        counts[row["country"]] += 1
        if row["amount"] is not None:
            sums[row["country"]] += row["amount"]
            n[row["country"]] += 1
    got = {r.country: (r.tx_count, r.avg_amount) for r in topic.messages_country_stats(spark, tables_dir).collect()}
    for country, c in counts.items():
        assert got[country][0] == c
        if n[country]:
            assert got[country][1] == pytest.approx(float(sums[country] / n[country]), rel=1e-12)
        else:
            assert got[country][1] is None
    top = [r.transaction_id for r in topic.messages_high_value(spark, tables_dir).collect()]
    qualifying = [(-row["amount"], tid) for tid, row in ledger.items() if row["amount"] is not None and row["amount"] >= 200]
    assert top == [tid for _, tid in sorted(qualifying)[:100]]


def test_agreement_adds_up(spark, small):
    rows = topic.ledger_metrics_agreement(spark, small).collect()
    records = _records(small)
    assert sum(r.metric_messages for r in rows) == len(records)
    assert sum(r.ledger_payments for r in rows) == len(brute.ledger(records))


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_plans_stay_in_the_jvm(spark, small):
    for df in (
        topic.tps_metrics_batch(spark, small),
        topic.messages_country_stats(spark, small),
        topic.validate_payments(spark, small),
        topic.late_messages(spark, small),
    ):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_stored_report_filters_reach_the_scan(spark, small):
    df = reports.segment_per_minute(spark, small, as_of=AS_OF)
    plan = _plan(df)
    pushed = plan.split("PushedFilters:")[1].split("\n")[0]
    assert "GreaterThanOrEqual(ts," in pushed and "EqualTo(country,DE)" in pushed and "EqualTo(auth_method,3DS)" in pushed
    scan = _plan(reports.payments_min_amount(spark, small))
    assert "GreaterThanOrEqual(amount,200" in scan.split("PushedFilters:")[1].split("\n")[0]
    assert "currency" not in scan.split("ReadSchema:")[1].split("\n")[0]


def test_each_record_is_parsed_once(spark, small):
    plan = _plan(ledger_ops.rebuild_ledger(topic.messages(spark, small)))
    assert plan.count("parseJson(concat({\"k\":") == 1
    assert plan.count("parseJson(concat([,") == 1


def test_accounting_reads_the_parsed_records_once(spark, small):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256k")  # several tasks, as for a large topic
    try:
        df = topic.message_accounting(spark, small)
        df.collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    final = df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "ReusedExchange" in final


def test_top_merchants_are_limited_before_the_shuffle(spark, small):
    plan = _plan(reports.merchant_concentration(spark, small))
    assert "WindowGroupLimit" in plan and "Partial" in plan.split("WindowGroupLimit", 1)[1]


def test_per_minute_topic_reports_read_little_and_combine_before_shuffling(spark, small):
    for df in (topic.delivery_delay(spark, small), topic.reject_rate_per_minute(spark, small)):
        plan = _plan(df)
        read = plan.split("ReadSchema:")[1].split("\n")[0]
        assert "topic" not in read
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        # Copies are removed, then minutes summed, each with a partial aggregation before its shuffle.
        assert plan.count("partial_count(1)") == 1
        assert plan.count("Exchange (") >= 2 and plan.count("HashAggregate (") == 4
        assert "SortAggregate" not in plan


# Made-up message texts for the property test below.
_text = st.sampled_from(
    [
        '{"transaction_id": "a", "amount": 10}',
        '{"transaction_id": "a", "amount": 120.5, "country": "DE"}',
        '{"transaction_id": "b", "amount": "x"}',
        '{"transaction_id": "c", "amount": 55, "event_time": "2026-11-27T08:00:00Z"}',
        '{"transaction_id": "c", "event_time": "bad"}',
        '{"amount": 3}',
        "not json",
        "",
    ]
)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2), _text, st.integers(0, 5)), min_size=1, max_size=25))
def test_counting_laws(spark, rows):
    base = dt.datetime(2026, 11, 27, 8, 0, 0)
    data = [(p, i, "card-payments", base + dt.timedelta(seconds=s), t.encode()) for i, (p, t, s) in enumerate(rows)]
    data += data[:2]
    df = spark.createDataFrame(data, ENVELOPE)
    counts = metric_ops.tps_per_second(df).collect()
    assert sum(r.tps for r in counts) == len(rows)
    acc = ledger_ops.message_accounting(df).collect()
    assert sum(r.messages for r in acc) == len(rows)
    assert all(r.stored + r.duplicate + r.rejected == r.messages for r in acc)
    assert sum(r.stored for r in acc) == ledger_ops.rebuild_ledger(df).count()
