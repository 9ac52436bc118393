"""Reconciliation and tuning reports against plain-Python readings of the same rows.

Covers the transaction ids whose accepted copies disagree, the records each
watermark delay would drop, and the daily merchant concentration of the
ledger, on the regular tables and on the odd ones (nulls, copies, repeated
keys).
"""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

import brute
from helpers import norm
from paystream.plans import reports, topic

UTC = dt.timezone.utc


@pytest.fixture(scope="module", params=["small", "odd"])
def tables(request):
    tables_dir = request.getfixturevalue(request.param)
    rows = brute.read_messages(os.path.join(tables_dir, "payment_messages.parquet"))
    for row in rows:
        row["arrival_ts"] = row["arrival_ts"].astimezone(UTC).replace(tzinfo=None)
    return tables_dir, rows


def _naive(ts):
    return None if ts is None else ts.astimezone(UTC).replace(tzinfo=None)


def test_duplicate_content_conflicts_match_rules(spark, tables):
    tables_dir, records = tables
    groups = defaultdict(list)
    for row in records:
        out, reason, _ = brute.validate(row)
        if reason is None:
            order = (row["arrival_ts"], row["partition_no"], row["record_offset"])
            groups[out["transaction_id"]].append((order, out))
    rest = [c for c in brute.FIELDS if c != "transaction_id"]
    want = {}
    for tid, copies in groups.items():
        contents = {tuple(out[c] for c in rest) for _, out in copies}
        if len(contents) < 2:
            continue
        (arrival, part, offset), win = min(copies, key=lambda c: c[0])
        amounts = [out["amount"] for _, out in copies if out["amount"] is not None]
        want[tid] = (
            len(copies),
            len(contents),
            part,
            offset,
            norm(win["amount"]),
            win["auth_method"],
            norm(min(amounts)) if amounts else None,
            norm(max(amounts)) if amounts else None,
            len({out["amount"] for _, out in copies}),
            len({out["auth_method"] for _, out in copies}),
            min(c[0][0] for c in copies),
            max(c[0][0] for c in copies),
        )
    got = {
        r.transaction_id: tuple(norm(_naive(v) if isinstance(v, dt.datetime) else v) for v in tuple(r)[1:])
        for r in topic.duplicate_content_conflicts(spark, tables_dir).collect()
    }
    assert got == want


def test_late_message_impact_matches_rules(spark, tables):
    tables_dir, records = tables
    delays = (0, 2, 60)
    by_partition = defaultdict(list)
    for row in records:
        by_partition[row["partition_no"]].append(row)
    counts = defaultdict(lambda: [0] * (1 + len(delays)))
    for rows in by_partition.values():
        prior = None
        for row in sorted(rows, key=lambda r: r["record_offset"]):
            minute = row["arrival_ts"].replace(second=0, microsecond=0)
            counts[minute][0] += 1
            if prior is not None and prior > row["arrival_ts"]:
                behind = (prior - row["arrival_ts"]) // dt.timedelta(microseconds=1)
                for i, d in enumerate(delays):
                    if behind > d * 1_000_000:
                        counts[minute][1 + i] += 1
            prior = row["arrival_ts"] if prior is None else max(prior, row["arrival_ts"])
    want = {(m, d): (c[0], c[1 + i]) for m, c in counts.items() for i, d in enumerate(delays)}
    got = {
        (_naive(r.minute_bucket), r.delay_seconds): (r.records, r.late_records)
        for r in topic.late_message_impact(spark, tables_dir, delays).collect()
    }
    assert got == want
    assert any(late for _, late in want.values())


def test_late_message_impact_blocks_agree(spark, small):
    # Tiny blocks force the running maximum across many blocks per partition.
    from paystream.operators import offsets
    from paystream.plans.topic import messages

    whole = offsets.late_message_impact(messages(spark, small), (1,)).collect()
    blocked = offsets.late_message_impact(messages(spark, small), (1,), block=7).collect()
    assert sorted(map(tuple, whole)) == sorted(map(tuple, blocked))


def test_merchant_concentration_matches_rules(spark, tables):
    tables_dir, _ = tables
    k = 3
    payments = pq.read_table(os.path.join(tables_dir, "payments.parquet")).to_pylist()
    per = defaultdict(lambda: [0, None])
    for p in payments:
        ts = p["event_time"]
        day = None if ts is None else ts.astimezone(UTC).date()
        cell = per[(day, p["merchant_id"])]
        cell[0] += 1
        if p["amount"] is not None:
            cell[1] = p["amount"] if cell[1] is None else cell[1] + p["amount"]
    days = defaultdict(list)
    for (day, merchant), (n, amount) in per.items():
        days[day].append((merchant, n, amount))
    want = set()
    for day, merchants in days.items():
        total_n = sum(n for _, n, _ in merchants)
        amounts = [a for _, _, a in merchants if a is not None]
        total_a = sum(amounts, Decimal(0)) if amounts else None
        merchants.sort(key=lambda m: (-m[1], m[0] is None, m[0] or ""))
        for rank, (merchant, n, amount) in enumerate(merchants[:k], start=1):
            share_a = None
            if amount is not None and total_a:
                share_a = float(amount / total_a)
            want.add((day, rank, merchant, n, norm(amount), norm(n / total_n), norm(share_a)))
    got = {tuple(norm(v) for v in r) for r in reports.merchant_concentration(spark, tables_dir, k).collect()}
    assert got == want


def _delivery_delay_rules(records, limits):
    """Per arrival minute, the delivery-delay row computed one record at a time."""
    minutes = defaultdict(list)
    for row in records:
        out, reason, _ = brute.validate(row)
        if reason is not None:
            continue
        minute = row["arrival_ts"].replace(second=0, microsecond=0)
        event = _naive(out["event_time"])
        delay = None if event is None else (row["arrival_ts"] - event) // dt.timedelta(microseconds=1)
        minutes[minute].append(delay)
    want = {}
    for minute, delays in minutes.items():
        known = [d for d in delays if d is not None]
        want[minute] = (
            len(delays),
            len(delays) - len(known),
            sum(1 for d in known if d < 0),
            min(known) / 1e6 if known else None,
            max(known) / 1e6 if known else None,
            sum(known) / len(known) / 1e6 if known else None,
            *[sum(1 for d in known if d > limit * 1_000_000) for limit in limits],
        )
    return want


def _delay_rows(df):
    return {_naive(r[0]): tuple(r[1:]) for r in df.collect()}


def _same_delays(got, want):
    assert got.keys() == want.keys()
    for minute, row in want.items():
        assert got[minute][:3] == row[:3] and got[minute][6:] == row[6:], minute
        for g, w in zip(got[minute][3:6], row[3:6]):
            assert (g is None and w is None) or g == pytest.approx(w, abs=1e-6), minute


def test_delivery_delay_matches_rules(spark, tables):
    tables_dir, records = tables
    limits = (0, 1, 10)
    _same_delays(_delay_rows(topic.delivery_delay(spark, tables_dir, limits)), _delivery_delay_rules(records, limits))


def test_delivery_delay_on_built_records(spark):
    # Made-up records for the test: a copy of one record, a record with no
    # event time, one whose event time is after its arrival, one refused.
    from paystream.operators.latency import delivery_delay
    from paystream.schemas import ENVELOPE

    def doc(tid, event_time=None):
        fields = {"transaction_id": tid, "amount": 10}
        if event_time is not None:
            fields["event_time"] = event_time
        return json.dumps(fields).encode()

    arrival = dt.datetime(2026, 3, 1, 12, 0, 30)
    rows = [
        (0, 1, "card-payments", arrival, doc("a", "2026-03-01T12:00:00")),
        (0, 1, "card-payments", arrival, doc("a", "2026-03-01T12:00:00")),
        (0, 2, "card-payments", arrival, doc("b")),
        (1, 7, "card-payments", arrival, doc("c", "2026-03-01T12:00:45Z")),
        (1, 8, "card-payments", arrival, b"not json"),
        (1, 9, "card-payments", arrival + dt.timedelta(minutes=1), doc("d", "2026-03-01T13:00:00+01:00")),
    ]
    got = _delay_rows(delivery_delay(spark.createDataFrame(rows, ENVELOPE), (20,)))
    assert got == {
        dt.datetime(2026, 3, 1, 12, 0): (3, 1, 1, -15.0, 30.0, 7.5, 1),
        dt.datetime(2026, 3, 1, 12, 1): (1, 0, 0, 90.0, 90.0, 90.0, 1),
    }


def test_reject_rate_per_minute_matches_rules(spark, tables):
    tables_dir, records = tables
    reasons = ["bad_json", "missing_id", "bad_amount", "bad_event_time"]
    counts = defaultdict(lambda: defaultdict(int))
    for row in records:
        _, reason, _ = brute.validate(row)
        counts[row["arrival_ts"].replace(second=0, microsecond=0)][reason] += 1
    want = {}
    for minute, by_reason in counts.items():
        total = sum(by_reason.values())
        want[minute] = (total, by_reason[None], *[by_reason[r] for r in reasons], (total - by_reason[None]) / total)
    got = {_naive(r[0]): tuple(r[1:]) for r in topic.reject_rate_per_minute(spark, tables_dir).collect()}
    assert got.keys() == want.keys()
    for minute, row in want.items():
        assert got[minute][:-1] == row[:-1], minute
        assert got[minute][-1] == pytest.approx(row[-1]), minute
    assert sum(row[1] for row in want.values()) < sum(row[0] for row in want.values())
