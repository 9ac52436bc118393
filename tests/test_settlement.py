"""Merchant settlement and the comparison with the day before, against plain-Python readings of the tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import brute
from paystream.functions import times
from paystream.plans import topic

UTC = dt.timezone.utc


def _naive(ts):
    return ts.astimezone(UTC).replace(tzinfo=None) if ts is not None and ts.tzinfo else ts


def _records(tables_dir):
    rows = brute.read_messages(os.path.join(tables_dir, "payment_messages.parquet"))
    return [row | {"arrival_ts": _naive(row["arrival_ts"])} for row in rows]


@pytest.fixture(params=["small", "odd"])
def tables_dir(request):
    return request.getfixturevalue(request.param)


def test_merchants_are_settled_by_day_and_currency(spark, tables_dir):
    stored = pq.read_table(os.path.join(tables_dir, "payments.parquet")).to_pylist()
    known = {p["transaction_id"] for p in stored}
    new = [p for tid, p in brute.ledger(_records(tables_dir)).items() if tid not in known]
    want = defaultdict(lambda: [0, 0, 0, Decimal(0), Decimal(0)])
    for p in stored + new:
        day = p["event_time"] and _naive(p["event_time"]).date()
        row, amount = want[p["merchant_id"], day, p["currency"]], p["amount"]
        kind = 2 if amount is None else int(amount < 0)
        row[kind] += 1
        if amount is not None:
            row[3 + kind] += abs(amount)
    found = topic.merchant_settlement(spark, tables_dir)
    assert dict(found.dtypes)["net_amount"] == "decimal(28,6)"
    got = {tuple(r[:3]): list(r[3:8]) for r in found.collect()}
    assert got == want and all(r.net_amount == r.gross_amount - r.refunded_amount for r in found.collect())


def test_volume_beside_the_day_before(spark, tables_dir):
    sums = Counter()
    for r in pq.read_table(os.path.join(tables_dir, "tps_metrics.parquet")).to_pylist():
        sums[(_naive(r["ts"]).replace(minute=0, second=0, microsecond=0), r["country"], r["auth_method"], r["amount_bucket"])] += r["tps"]
    for (ts, *segment), n in brute.tps_per_second(_records(tables_dir)).items():
        sums[(ts.replace(minute=0, second=0), *segment)] += n
    day, hours = dt.timedelta(days=1), [h for h, *_ in sums]
    keys = {k for k in sums} | {(h + day, *segment) for h, *segment in sums}
    want = {k: (sums[k], sums[(k[0] - day, *k[1:])]) for k in keys if min(hours) + day <= k[0] <= max(hours)}
    found = topic.volume_vs_day_before(spark, tables_dir).collect()
    assert {(_naive(r.hour), *r[1:4]): (r.messages, r.messages_before) for r in found} == want and want
    assert all(r.ratio == (r.messages / r.messages_before if r.messages_before else None) for r in found)


def test_far_times_stay_in_their_hour(spark):
    moments = ["9999-12-31 23:59:59.999999", "1969-12-31 23:59:59.999999", "1970-01-01 00:00:00"]
    rows = spark.createDataFrame([(m,) for m in moments], "t string").select(F.col("t").cast("timestamp").alias("t"))
    got = rows.select(times.slot_start(times.slot(F.col("t"), 3600), 3600).cast("string").alias("h")).collect()
    assert [r.h for r in got] == ["9999-12-31 23:00:00", "1969-12-31 23:00:00", "1970-01-01 00:00:00"]
