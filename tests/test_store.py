"""The writable store: committed attempts only, no double appends, nothing deleted."""

from __future__ import annotations

import os

from paystream.schemas import TPS_METRICS
from paystream.sources.store import ATTEMPT, TAG, Store, Table


def _rows(spark, ids):
    return spark.createDataFrame([(i, None, "DE", "PIN", "0-50", 1) for i in ids], TPS_METRICS)


def _files(folder):
    return {os.path.join(d, f) for d, _, names in os.walk(folder) for f in names}


def test_append_is_replay_safe_and_deletes_nothing(spark, scratch):
    table = Store(spark, scratch).metrics()
    assert table.read_parts() is None
    table.append(_rows(spark, [1, 2]), "b0")
    before = _files(scratch)
    table.append(_rows(spark, [1, 2, 3]), "b0")
    assert _files(scratch) >= before
    assert sorted(r.id for r in table.read().collect()) == [1, 2]
    table.append(_rows(spark, [7]), "b1")
    assert sorted(r.id for r in table.read().collect()) == [1, 2, 7]
    assert sorted(r.id for r in table.read(exclude_tag="b0").collect()) == [7]
    assert [r.id for r in table.read_tag("b1").collect()] == [7]
    assert _files(scratch) >= before


def test_uncommitted_attempt_is_never_read(spark, scratch):
    table = Store(spark, scratch).metrics()
    table.append(_rows(spark, [1]), "b0")
    # An attempt whose job wrote its files but never reached the commit log.
    orphan = _rows(spark, [99]).selectExpr("*", "'b1' AS batch_tag", "'lost' AS attempt")
    orphan.write.mode("append").partitionBy(TAG, ATTEMPT).parquet(table.parts)
    assert sorted(r.id for r in table.read().collect()) == [1]
    table.append(_rows(spark, [5]), "b1")
    assert sorted(r.id for r in table.read().collect()) == [1, 5]


def test_base_table_is_read_but_not_written(spark, scratch, small):
    base = os.path.join(small, "tps_metrics.parquet")
    table = Table(spark, TPS_METRICS, os.path.join(scratch, "parts"), base, "tps_metrics")
    stored = spark.read.parquet(base).count()
    table.append(_rows(spark, [-1]), "extra")
    assert table.read().count() == stored + 1
    assert spark.read.parquet(base).count() == stored
