"""Fraud and reconciliation reports against plain-Python readings of the same rows."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import defaultdict
from decimal import Decimal

import brute
import pyarrow.parquet as pq
import pytest
from helpers import norm
from paystream.operators import ledger as ledger_ops
from paystream.operators import metrics as metric_ops
from paystream.operators import reports as report_ops
from paystream.plans import topic
from paystream.schemas import ENVELOPE, PAYMENTS, TPS_METRICS
from paystream.session import configure_session

NOON = dt.datetime(2026, 3, 1, 12, 0)
REST = [c for c in brute.FIELDS if c != "transaction_id"]


@pytest.fixture(scope="module", params=["small", "odd"])
def tables(request):
    folder = request.getfixturevalue(request.param)
    stored = pq.read_table(os.path.join(folder, "payments.parquet")).to_pylist()
    return folder, brute.read_messages(os.path.join(folder, "payment_messages.parquet")), stored


def _order(row):
    return row["arrival_ts"], row["partition_no"], row["record_offset"]


def test_hourly_profile_matches_rules(spark, tables):
    folder, records, stored = tables
    ids = {p["transaction_id"] for p in stored}
    payments = stored + [p for tid, p in brute.ledger(records).items() if tid not in ids]
    hours = defaultdict(list)
    for p in payments:
        when = norm(p["event_time"])
        hours[when and when.replace(minute=0, second=0, microsecond=0)].append(p)

    def code(value):
        return value and value.strip(" ").upper()

    want = {}
    for hour, rows in hours.items():
        amounts = [p["amount"] for p in rows if p["amount"] is not None]
        want[hour] = (
            len(rows),
            sum(p["country"] is not None and code(p["country"]) != "DE" for p in rows),
            sum(code(p["auth_method"]) == "NONE" for p in rows),
            sum(a >= 200 for a in amounts),
            pytest.approx(float(sum(amounts) / len(amounts))) if amounts else None,
        )
    got = {norm(_utc(r[0])): tuple(r[1:]) for r in topic.hourly_payment_profile(spark, folder).collect()}
    assert got == want
    assert sum(r[0] for r in got.values()) == len(payments)


def _utc(ts):
    return ts if ts is None else ts.astimezone(dt.timezone.utc)


def test_unrecovered_rejects_match_rules(spark, tables):
    folder, records, stored = tables
    through = {p["transaction_id"] for p in stored}
    refused = defaultdict(list)
    for row in records:
        out, reason, tid = brute.validate(row)
        if reason is None:
            through.add(out["transaction_id"])
        elif reason in ("bad_amount", "bad_event_time"):
            refused[tid].append((norm(row["arrival_ts"]), reason))
    want = {
        tid: (len(rows), min(rows)[0], max(rows)[0], sorted({reason for _, reason in rows}))
        for tid, rows in refused.items()
        if tid not in through
    }
    got = {r[0]: (r[1], norm(_utc(r[2])), norm(_utc(r[3])), r[4]) for r in topic.unrecovered_rejects(spark, folder).collect()}
    assert got == want and want


def test_content_audit_matches_rules(spark, tables):
    folder, records, stored = tables
    sent = defaultdict(list)
    for row in records:
        out, reason, _ = brute.validate(row)
        if reason is None:
            sent[out["transaction_id"]].append((_order(row), [norm(out[c]) for c in REST]))
    want = {}
    for p in stored:
        copies, own = sent[p["transaction_id"]], [norm(p[c]) for c in REST]
        if copies and all(content != own for _, content in copies):
            (_, part, offset), first = min(copies)
            want[p["transaction_id"]] = (len(copies), part, offset, [c for c, a, b in zip(REST, own, first, strict=True) if a != b])
    got = {r[0]: tuple(r[1:]) for r in topic.ledger_content_audit(spark, folder).collect()}
    assert got == want


# The payments, messages and counts below are made up for the tests.
def test_content_audit_on_altered_rows(spark):
    configure_session(spark)

    def sent(offset, tid, amount, country="DE"):
        value = json.dumps({"transaction_id": tid, "amount": amount, "country": country}).encode()
        return 0, offset, "card-payments", NOON + dt.timedelta(seconds=offset), value

    def stored(tid, amount, country):
        return tid, None, Decimal(amount), None, None, country, None, None, None

    messages = spark.createDataFrame(
        [sent(1, "same", 5), sent(2, "altered", 5), sent(2, "altered", 5), sent(3, "altered", 6), sent(4, "later", 7), sent(5, "later", 8), sent(6, "new", 1)],
        ENVELOPE,
    )
    rows = [stored("same", 5, "DE"), stored("altered", 9, None), stored("later", 8, "DE"), stored("unsent", 1, "DE")]
    payments = spark.createDataFrame(rows, PAYMENTS)
    got = [tuple(r) for r in ledger_ops.ledger_content_audit(messages, payments).collect()]
    assert got == [("altered", 2, 0, 2, ["amount", "country"])]


def test_country_jumps_across_hours_and_ties(spark):
    def paid(tid, card, minutes, country, seconds=0):
        return tid, card, None, None, None, country, None, None, NOON + dt.timedelta(minutes=minutes, seconds=seconds)

    rows = [
        paid("a", "1", 50, "DE"),
        paid("b", "1", 60, "FR"),  # exactly ten minutes later, in the next hour
        paid("c", "1", 70, "IT", 1),  # one second too late
        paid("d", "1", 70, " it ", 2),  # the same country
        paid("f", "1", 75, "DE"),
        paid("e", "1", 75, "ES"),  # a tie: e comes before f
        paid("g", "2", 59, "DE"),
        paid("h", "2", 59, None),  # passed over
        paid("i", "2", 61, "US"),
        paid("j", None, 61, "US"),
        paid("k", None, 62, "DE"),
    ]
    payments = spark.createDataFrame(rows, PAYMENTS)
    got = {(r.transaction_id, r.previous_transaction_id) for r in report_ops.card_country_jumps(payments).collect()}
    assert got == {("b", "a"), ("e", "d"), ("f", "e"), ("i", "g")}
    day = report_ops.card_country_jumps(payments, dt.timedelta(hours=30)).collect()
    assert {r.transaction_id for r in day} == {"b", "c", "e", "f", "i"}


def test_surges_compare_exactly_with_the_hour_before(spark):
    def counted(window, tps, country="DE"):
        return 0, NOON + dt.timedelta(minutes=10 * window, seconds=30), country, "PIN", None, tps

    rows = [
        counted(0, 12),  # in the first hour: no complete baseline
        counted(6, 10),  # 10 = 5 * 12 / 6
        counted(7, 8),
        counted(8, 14),  # below 5 * 18 / 6
        counted(20, 9),  # too few
        counted(27, 10),  # nothing in the hour before
        counted(27, 10, None),
    ]
    got = metric_ops.segment_surges(spark.createDataFrame(rows, TPS_METRICS)).collect()
    found = sorted(((norm(_utc(r.window_start)) - NOON) // dt.timedelta(minutes=10), str(r.country), r.messages, r.baseline_messages) for r in got)
    assert found == [(6, "DE", 10, 12), (27, "DE", 10, 0), (27, "None", 10, 0)]
