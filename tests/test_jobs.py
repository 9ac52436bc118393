"""Writing jobs: ledger rebuild, backfill, restart, metrics append, compaction, tables."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

import brute
from paystream.plans import  topic
from paystream.schemas import LEDGER_GROUP, METRICS_GROUP

UTC = dt.timezone.utc


def _records(tables_dir):
    rows = brute.read_messages(os.path.join(tables_dir, "payment_messages.parquet"))
    for row in rows:
        row["arrival_ts"] = row["arrival_ts"].astimezone(UTC).replace(tzinfo=None)
    return rows


def _ids(tables_dir, name):
    return set(pq.read_table(os.path.join(tables_dir, f"{name}.parquet"), columns=["transaction_id"]).column(0).to_pylist())


def _positions(tables_dir, group):
    best = {}
    for r in pq.read_table(os.path.join(tables_dir, "consumer_offsets.parquet")).to_pylist():
        if r["group_id"] != group:
            continue
        key = (r["committed_at"], r["committed_offset"])
        if r["partition_no"] not in best or key > best[r["partition_no"]][0]:
            best[r["partition_no"]] = (key, r["committed_offset"])
    return {p: v[1] for p, v in best.items()}


@pytest.fixture(params=["small", "odd"])
def tables_dir(request):
    return request.getfixturevalue(request.param)


def test_ledger_gaps(spark, tables_dir):
    pos = _positions(tables_dir, LEDGER_GROUP)
    before = [r for r in _records(tables_dir) if r["partition_no"] in pos and r["record_offset"] < pos[r["partition_no"]]]
    won = brute.ledger(before)
    stored = _ids(tables_dir, "payments")
    want = {
        tid: (w["_row"]["partition_no"], w["_row"]["record_offset"], w["_row"]["arrival_ts"])
        for tid, w in won.items()
        if tid not in stored
    }
    got = {r.transaction_id: (r.partition_no, r.record_offset, r.arrival_ts) for r in topic.ledger_gaps(spark, tables_dir).collect()}
    assert got == want


def test_consumer_lag_rows(spark, small):
    rows = topic.consumer_lag(spark, small).collect()
    assert {(r.group_id) for r in rows} == {LEDGER_GROUP, METRICS_GROUP}
    for r in rows:
        assert (r.lag is None) == (r.committed_offset is None)
