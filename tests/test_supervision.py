"""Streams that fail and restart, and what a micro-batch reads."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

import brute
from paystream.plans import streams
from paystream.sources.store import Store, Table
from test_streams import _records, _split


@pytest.fixture(scope="module")
def three_files(small):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.mkdir(os.path.join(folder, "payment_messages.parquet"))
    _split(small, os.path.join(folder, "payment_messages.parquet"), 3)
    return folder


def _failing_once(monkeypatch, tables, nth):
    """Let the nth write to each of some tables break after its rows are written, before they are committed."""
    append, calls = Table.append, Counter()

    def broken(self, rows, tag):
        calls[self.name] += 1
        if self.name in tables and calls[self.name] == nth:
            rows.write.mode("append").parquet(f"{self.parts}-torn")
            raise OSError("storage went away")
        return append(self, rows, tag)

    monkeypatch.setattr(Table, "append", broken)
    return calls


@pytest.mark.parametrize("broken", [("payments", "tps_metrics"), ("quarantine", "counted_offsets")])
def test_a_failed_stream_restarts_and_nothing_is_lost(spark, small, three_files, scratch, monkeypatch, broken):
    monkeypatch.setattr(streams.message_stream, "__defaults__", (None, 1))  # one file a micro-batch
    calls = _failing_once(monkeypatch, broken, 2)
    store = Store(spark, scratch, payments_base=os.path.join(small, "payments.parquet"))
    got = {r.stream: r.asDict() for r in streams.supervised_streams(spark, three_files, store).collect()}
    assert min(calls[name] for name in broken) == 4  # three micro-batches, one of them twice
    records = _records(small)
    stored = set(pq.read_table(os.path.join(small, "payments.parquet"), columns=["transaction_id"]).column(0).to_pylist())
    added, refused = len(set(brute.ledger(records)) - stored), sum(1 for r in records if brute.validate(r)[1])
    assert got["ledger"] == {"stream": "ledger", "messages": len(records), "added": added, "refused": refused, "repeated": len(records) - added - refused}
    assert got["metrics"] == {"stream": "metrics", "messages": len(records), "added": len(records), "refused": 0, "repeated": 0}
    assert store.payments().read().groupBy("transaction_id").count().where("count > 1").isEmpty()


def test_the_other_stream_runs_on_and_an_error_that_stays_is_raised(spark, small, scratch, monkeypatch):
    _append = Table.append

    def broken(self, rows, tag):
        if self.name == "payments":
            raise OSError("storage is gone")
        return _append(self, rows, tag)

    monkeypatch.setattr(Table, "append", broken)
    store = Store(spark, scratch)
    with pytest.raises(StreamingQueryException, match="storage is gone"):
        streams.dual_stream_run(spark, small, store)
    assert not spark.streams.active


_read = Table.read
