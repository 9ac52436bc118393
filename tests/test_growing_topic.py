"""Jobs and streams on a topic that grows, comes as a folder, or repeats records across batches."""

import datetime as dt
import os
import tempfile

import brute
import pyarrow.parquet as pq
import pytest
from paystream.functions.json import quote_bare_literals
from paystream.functions.times import parse_event_time
from paystream.operators import reports as report_ops
from paystream.plans import  reports, streams, topic
from paystream.sources.store import Store
from pyspark.sql import functions as F

DRAIN = {"availableNow": True}
OTHER_TABLES = ("payments", "tps_metrics", "consumer_offsets")


def _records(folder):
    rows = []
    for name in sorted(os.listdir(folder)):
        rows += brute.read_messages(os.path.join(folder, name))
    for row in rows:
        row["arrival_ts"] = row["arrival_ts"].astimezone(dt.timezone.utc).replace(tzinfo=None)
    return rows


@pytest.fixture()
def growing(small):
    """A folder of tables whose topic is a folder with its first half, and a function that adds the rest."""
    tables = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in OTHER_TABLES:
        os.symlink(os.path.join(small, f"{name}.parquet"), os.path.join(tables, f"{name}.parquet"))
    topic_dir = os.path.join(tables, "payment_messages.parquet")
    os.mkdir(topic_dir)
    table = pq.read_table(os.path.join(small, "payment_messages.parquet")).sort_by("record_offset")
    offsets = table.column("record_offset").to_pylist()
    half = offsets.index(offsets[len(offsets) // 2])
    pq.write_table(table.slice(0, half), os.path.join(topic_dir, "part-0.parquet"))
    return tables, topic_dir, lambda: pq.write_table(table.slice(half), os.path.join(topic_dir, "part-1.parquet"))


def _counts(rows):
    return {(r.ts, r.country, r.auth_method, r.amount_bucket): r.tps for r in rows}


def test_streams_read_a_folder_like_a_file(spark, small, growing):
    tables, _, grow = growing
    grow()
    for job in (
        streams.read_message_stream,
        streams.ledger_ingest,
        streams.tps_metrics_stream_additive,
        streams.tps_metrics_stream_watermark,
    ):
        one, many = job(spark, small), job(spark, tables)
        key = "transaction_id" if "transaction_id" in one.columns else one.columns
        assert one.count() == many.count() > 0, job.__name__
        assert one.select(key).exceptAll(many.select(key)).count() == 0, job.__name__
    assert streams.dual_stream_run(spark, tables).count() == 2


def test_positions_reach_the_scan(spark, small, capsys):
    topic.ledger_gaps(spark, small).explain()
    plan = capsys.readouterr().out
    assert "record_offset" in plan.split("PushedFilters")[1].split("]")[0]
    assert "RoundRobin" not in plan


# The texts below are made up for the test.
def test_literals_inside_strings_stay_as_they_are(spark):
    texts = ['{"note":"a: NaN, b","amount":NaN}', '{"a":[NaN , -Infinity],"b":"\\" : NaN,"}', '{"a":"' + "x:" * 20_000 + '","b":NaN}']
    want = ['{"note":"a: NaN, b","amount":"NaN"}', '{"a":["NaN" , "-Infinity"],"b":"\\" : NaN,"}', texts[2].replace("NaN", '"NaN"')]
    rows = spark.createDataFrame(list(zip(texts, want, strict=True)), "text string, want string")
    assert rows.where(quote_bare_literals(F.col("text")) != F.col("want")).count() == 0


def test_event_time_with_a_trailing_line_break_is_refused(spark):
    rows = spark.createDataFrame([("2026-11-27\n",), ("2026-11-27T10:00:00\n",), ("2026-11-27",)], "text string")
    assert [r[0] is None for r in rows.select(parse_event_time(F.col("text"))).collect()] == [True, True, False]


def test_thresholds_keep_their_own_scale(spark, small):
    payments = spark.read.parquet(os.path.join(small, "payments.parquet")).limit(1).withColumn("amount", F.lit("200").cast("decimal(18,6)"))
    assert report_ops.payments_min_amount(payments, "200.0000001").count() == 0
    assert report_ops.payments_min_amount(payments, "200").count() == 1


def test_counts_from_the_tail(spark, small, scratch):
    records = brute.read_messages(os.path.join(small, "payment_messages.parquet"))
    for row in records:
        row["arrival_ts"] = row["arrival_ts"].astimezone(dt.timezone.utc).replace(tzinfo=None)
    middle = sorted(r["arrival_ts"] for r in records)[len(records) // 2]
    commits = pq.read_table(os.path.join(small, "consumer_offsets.parquet")).to_pylist()
    first = min(c["committed_at"] for c in commits if c["group_id"] == "tps-counter")
    for given, start in ((middle, middle), (None, first.astimezone(dt.timezone.utc).replace(tzinfo=None))):
        want = brute.tps_per_second([r for r in records if r["arrival_ts"] >= start])
        assert 0 < sum(want.values()) < len(records)
        assert _counts(streams.tps_metrics_from_tail(spark, small, given).collect()) == want
    assert streams.tps_metrics_from_tail(spark, small, store=Store(spark, scratch)).count() == 0  # no commits


def test_log_lines_job_returns_every_line(spark, small):
    stored = pq.read_table(os.path.join(small, "tps_metrics.parquet")).num_rows
    assert reports.metric_log_lines(spark, small).count() == stored
