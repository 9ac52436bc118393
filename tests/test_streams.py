"""Stream jobs: several micro-batches, restarts from the checkpoint, watermark output."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys
import tempfile
import textwrap

import pyarrow.parquet as pq
import pytest

import brute
from paystream.plans import streams
from paystream.sources.store import Store

UTC = dt.timezone.utc
DRAIN = {"availableNow": True}


def _records(tables_dir):
    rows = brute.read_messages(os.path.join(tables_dir, "payment_messages.parquet"))
    for row in rows:
        row["arrival_ts"] = row["arrival_ts"].astimezone(UTC).replace(tzinfo=None)
    return rows


def _split(tables_dir: str, folder: str, parts: int) -> list[str]:
    """Write the message table as ``parts`` files of whole records, in key order."""
    table = pq.read_table(os.path.join(tables_dir, "payment_messages.parquet")).sort_by(
        [("partition_no", "ascending"), ("record_offset", "ascending")]
    )
    step = -(-table.num_rows // parts)
    names = []
    start = 0
    keys = list(zip(table.column("partition_no").to_pylist(), table.column("record_offset").to_pylist()))
    for i in range(parts):
        end = min(table.num_rows, start + step)
        while 0 < end < table.num_rows and keys[end] == keys[end - 1]:
            end += 1
        name = os.path.join(folder, f"payment_messages-{i:03d}.parquet")
        pq.write_table(table.slice(start, end - start), name)
        names.append(name)
        start = end
    return names


@pytest.fixture(scope="module")
def split_topic(small):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _split(small, folder, 4)
    return folder


def test_ledger_ingest_job(spark, small, scratch):
    store = Store(spark, scratch, payments_base=os.path.join(small, "payments.parquet"))
    got = {r.transaction_id for r in streams.ledger_ingest(spark, small, store).collect()}
    stored = set(pq.read_table(os.path.join(small, "payments.parquet"), columns=["transaction_id"]).column(0).to_pylist())
    assert got == set(brute.ledger(_records(small))) - stored
    assert store.quarantine().read().count() == sum(1 for r in _records(small) if brute.validate(r)[1])


def test_watermark_stream_emits_closed_windows_once(spark, small, scratch):
    store = Store(spark, scratch)
    rows = streams.tps_metrics_stream_watermark(spark, small, store).collect()
    records = _records(small)
    horizon = max(r["arrival_ts"] for r in records) - dt.timedelta(seconds=2)
    want = {k: v for k, v in brute.tps_per_second(records).items() if k[0] <= horizon}
    got = {(r.ts, r.country, r.auth_method, r.amount_bucket): r.tps for r in rows}
    assert len(got) == len(rows)
    assert got == want


def test_dual_run_reports_both_streams(spark, small, scratch):
    store = Store(spark, scratch, payments_base=os.path.join(small, "payments.parquet"))
    out = {r.stream: r.rows for r in streams.dual_stream_run(spark, small, store).collect()}
    assert set(out) == {"ledger", "metrics"}
    assert out["metrics"] == len(brute.tps_per_second(_records(small)))


def test_print_lines_prints_every_row_from_the_tasks():
    # A separate Spark process, so that the lines its tasks print can be captured.
    script = textwrap.dedent(
        """
        import sys
        from pyspark.sql import SparkSession
        from paystream.operators.metrics import print_lines
        spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
        lines = spark.range(0, 50, numPartitions=4).selectExpr("concat('line-', id) AS line")
        print_lines(lines)
        spark.stop()
        """
    )
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=repo + os.pathsep + os.environ.get("PYTHONPATH", ""))
    done = subprocess.run([sys.executable, "-c", script], capture_output=True, text=True, env=env, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
    printed = [line for line in (done.stdout + done.stderr).splitlines() if line.startswith("line-")]
    assert sorted(printed) == sorted(f"line-{i}" for i in range(50))
