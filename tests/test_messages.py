"""Message decoding, validation, dimensions and counts against the plain-Python rules."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import brute
from paystream.functions import times
from paystream.operators import ledger as ledger_ops
from paystream.operators import messages as msg_ops
from paystream.operators import metrics as metric_ops
from paystream.plans import topic
from paystream.schemas import ENVELOPE

UTC = dt.timezone.utc


def _records(tables_dir: str) -> list[dict]:
    rows = brute.read_messages(os.path.join(tables_dir, "payment_messages.parquet"))
    for row in rows:
        row["arrival_ts"] = row["arrival_ts"].astimezone(UTC).replace(tzinfo=None)
    return rows


@pytest.fixture(scope="module", params=["small", "odd"])
def tables(request):
    tables_dir = request.getfixturevalue(request.param)
    return tables_dir, _records(tables_dir)


def _by_key(df):
    return {(r.partition_no, r.record_offset): r for r in df.collect()}


def test_validate_matches_rules(spark, tables):
    tables_dir, records = tables
    got = _by_key(topic.validate_payments(spark, tables_dir))
    assert len(got) == len(records)
    for row in records:
        out, reason, _ = brute.validate(row)
        g = got[(row["partition_no"], row["record_offset"])]
        assert g.reason == reason, row["value"]
        if out is None:
            assert all(g[c] is None for c in brute.FIELDS)
            continue
        for name in brute.FIELDS:
            value = g[name]
            if name == "event_time" and value is not None:
                value = value.replace(tzinfo=UTC)
            assert value == out[name], (name, row["value"])


def test_dimensions_match_rules(spark, tables):
    tables_dir, records = tables
    got = _by_key(topic.message_dimensions(spark, tables_dir))
    for row in records:
        g = got[(row["partition_no"], row["record_offset"])]
        assert (g.country, g.auth_method, g.amount_bucket) == brute.dimensions(row), row["value"]
        assert g.arrival_ts == row["arrival_ts"]


def test_amount_values_match_rules(spark, tables):
    tables_dir, records = tables
    got = _by_key(topic.amount_values(spark, tables_dir))
    for row in records:
        doc = brute.lenient_object(row["value"])
        status, value = ("invalid", None) if doc is None else brute.metric_amount(doc)
        g = got[(row["partition_no"], row["record_offset"])]
        assert g.amount_status == status
        if value is None:
            assert g.amount_value is None
        elif math.isnan(value):
            assert math.isnan(g.amount_value)
        else:
            assert g.amount_value == value


def test_decode_matches_rules(spark, tables):
    tables_dir, records = tables
    got = _by_key(topic.decode_messages(spark, tables_dir))
    for row in records:
        v = row["value"]
        try:
            utf8 = v is not None and bool(v.decode("utf-8") or True)
        except UnicodeDecodeError:
            utf8 = False
        doc = None
        if v is not None:
            try:
                doc = json.loads(v.decode("utf-8", errors="replace"), parse_constant=brute._reject_constant)
            except ValueError:
                doc = None
        is_object = isinstance(doc, dict)
        g = got[(row["partition_no"], row["record_offset"])]
        assert (g.is_utf8, g.is_object, g.field_count) == (utf8, is_object, len(doc) if is_object else None)


def test_per_second_counts_match_rules(spark, tables):
    tables_dir, records = tables
    got = {
        (r.ts, r.country, r.auth_method, r.amount_bucket): r.tps
        for r in topic.tps_metrics_batch(spark, tables_dir).collect()
    }
    want = {(k[0],) + k[1:]: v for k, v in brute.tps_per_second(records).items()}
    assert got == want
    assert sum(got.values()) == len(records)


def test_rebuilt_ledger_matches_rules(spark, tables):
    tables_dir, records = tables
    got = {r.transaction_id: r for r in ledger_ops.rebuild_ledger(topic.messages(spark, tables_dir)).collect()}
    want = brute.ledger(records)
    assert set(got) == set(want)
    for tid, w in want.items():
        g = got[tid]
        for name in brute.FIELDS:
            value = g[name]
            if name == "event_time" and value is not None:
                value = value.replace(tzinfo=UTC)
            assert value == w[name]


def test_rejects_and_reason_counts(spark, tables):
    tables_dir, records = tables
    expected = {}
    for row in records:
        _, reason, tid = brute.validate(row)
        if reason:
            expected[(row["partition_no"], row["record_offset"])] = (reason, tid, row["value"])
    got = {
        (r.partition_no, r.record_offset): (r.reason, r.transaction_id, r.value)
        for r in ledger_ops.rejects(topic.messages(spark, tables_dir)).collect()
    }
    assert {k: (a, b, bytes(c) if c is not None else None) for k, (a, b, c) in got.items()} == expected
    counts = {r.reason: r.messages for r in topic.reject_reason_counts(spark, tables_dir).collect()}
    assert counts == dict(Counter(reason for reason, _, _ in expected.values()))


def test_message_accounting_laws(spark, tables):
    tables_dir, records = tables
    rows = topic.message_accounting(spark, tables_dir).collect()
    winners = brute.ledger(records)
    assert sum(r.stored for r in rows) == len(winners)
    for r in rows:
        assert r.stored + r.duplicate + r.rejected == r.messages
    per_partition = Counter(w["_row"]["partition_no"] for w in winners.values())
    assert {r.partition_no: r.stored for r in rows} == {p: per_partition.get(p, 0) for p in {r.partition_no for r in rows}}


def test_duplicate_transaction_ids(spark, tables):
    tables_dir, records = tables
    seen: dict[str, list] = {}
    for row in records:
        doc = brute.strict_object(row["value"])
        if doc is None or doc.get("transaction_id") is None:
            continue
        seen.setdefault(doc["transaction_id"], []).append(row)
    want = {
        tid: (len(rs), len({r["value"] for r in rs}), min(r["arrival_ts"] for r in rs), max(r["arrival_ts"] for r in rs))
        for tid, rs in seen.items()
        if len(rs) >= 2
    }
    got = {
        r.transaction_id: (r.copies, r.variants, r.first_arrival, r.last_arrival)
        for r in topic.duplicate_transaction_ids(spark, tables_dir).collect()
    }
    assert got == want


def _envelope(spark, values):
    """Records built from made-up message texts (invented for the test)."""
    base = dt.datetime(2026, 11, 27, 8, 0, 0)
    rows = [
        (0, i, "card-payments", base + dt.timedelta(milliseconds=500 * i), None if v is None else v if isinstance(v, bytes) else v.encode())
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, ENVELOPE)


EDGE_VALUES = [
    '{"transaction_id": "t1", "amount": 12.30, "country": "DE", "auth_method": "PIN", "event_time": "2026-11-27T08:00:00"}',
    '{"transaction_id": "t2", "amount": " 199.995 ", "country": "de ", "event_time": "2026-11-27 08:00:00.123456+01:00"}',
    '{"transaction_id": "t3", "amount": "1_000", "country": 7}',
    '{"transaction_id": "t4", "amount": NaN}',
    '{"transaction_id": "t5", "amount": null, "country": "FR"}',
    '{"transaction_id": "t6"}',
    '{"transaction_id": "t7", "amount": 1e13}',
    '{"transaction_id": "t8", "amount": true, "auth_method": null}',
    '{"transaction_id": "t9", "event_time": "2024"}',
    '{"transaction_id": "t10", "event_time": 1700000000000}',
    '{"transaction_id": "t11", "amount": 5, "amount": 150}',
    '{"transaction_id": "t12"} trailing',
    '{"transaction_id": "t13"}}',
    "{'transaction_id': 't14'}",
    '[{"transaction_id": "t15"}]',
    'null',
    '',
    None,
    b'{"transaction_id": "t16", "country": "\xff"}',
    '{"amount": 10}',
    '{"transaction_id": "t17", "amount": "12,50"}',
    '{"transaction_id": "t18", "amount": "-Infinity"}',
    '{"transaction_id": "t19", "amount": [1]}',
    '{"transaction_id": "t20", "amount": 49.999999, "country": "ＤＥ"}',
    '{"transaction_id": "t21"}] x',
    '{"transaction_id": "t22", "note": "a]b", "tags": [1, 2]}',
    '{"transaction_id": "t23"},{"transaction_id": "t23b"}',
    '{"transaction_id": "t24"},null',
    ' \t{"transaction_id": "t25"}\n ',
    '{"transaction_id": "t26"}]',
    '{"transaction_id": 12.30, "country": 1.50, "auth_method": [1,  {"country": 2.0}, "a\\"]"], "card_id": -0.0}',
    '{"transaction_id": 12.3, "c\\u006funtry": 7.0, "device_id": {"id": 1e2 }  , "currency": true}',
    '{"transaction_id": "t27", "country": "DE", "country": 4.10}',
    '{"transaction_id": "t28", "country": 4.10, "country": "\\u0044E", "merchant_id": null}',
]


def test_edge_messages_match_rules(spark):
    df = _envelope(spark, EDGE_VALUES)
    records = [r.asDict() for r in df.collect()]
    for r in records:
        r["value"] = None if r["value"] is None else bytes(r["value"])
    validated = _by_key(msg_ops.validate_payments(df))
    dims = _by_key(msg_ops.message_dimensions(df))
    for row in records:
        key = (row["partition_no"], row["record_offset"])
        out, reason, _ = brute.validate(row)
        assert validated[key].reason == reason, row["value"]
        d = dims[key]
        assert (d.country, d.auth_method, d.amount_bucket) == brute.dimensions(row), row["value"]
        for name in set(brute.FIELDS) - {"amount", "event_time"}:
            assert validated[key][name] == (out[name] if out else None), (name, row["value"])
    by_id = {r.transaction_id: r for r in validated.values() if r.reason is None}
    assert {"12.30", "12.3"} <= set(by_id)
    assert str(by_id["t2"].amount) == "199.995000"
    assert by_id["t2"].event_time == dt.datetime(2026, 11, 27, 7, 0, 0, 123456)
    assert validated[(0, 10)].amount is not None and float(validated[(0, 10)].amount) == 150.0


def _profile(df):
    return {(r.field, r.json_type): (r.messages, r.distinct_values, r.first_arrival, r.last_arrival) for r in df.collect()}


def test_field_profile_matches_rules(spark, tables):
    tables_dir, records = tables
    assert _profile(topic.message_field_profile(spark, tables_dir)) == brute.field_profile(records)


def test_field_profile_of_edge_messages(spark):
    # Made-up messages: values that only their characters tell apart, and odd names.
    values = ['{"n": 12.30}', '{"n": 12.3}', '{"n": 1.23e1}', '{"s": "a"}', '{"s": "\\u0061"}', '{"": 1, " a.b ": [1, 2]}', '{" a.b ": [1,2]}', "{}"]
    df = _envelope(spark, EDGE_VALUES + values)
    records = [{**r.asDict(), "value": None if r.value is None else bytes(r.value)} for r in df.collect()]
    found = _profile(msg_ops.message_field_profile(df.unionByName(df)))
    assert found == brute.field_profile(records)
    assert found["n", "number"][:2] == (3, 3) and found["s", "string"][:2] == (2, 1)


def test_members_nested_to_any_depth_are_cut_as_sent(spark):
    # Made-up messages: brackets inside strings, wide and deep values, names with escapes and repeated names.
    deep = "[" * 12 + '"]{"' + "]" * 12
    wide = "[" + ", ".join('{"a": [1,  {}]}' for _ in range(30)) + "]"
    values = [
        f'{{"a": 1.50 , "b": {deep}, "c": "x"}}',
        f'{{"b": {wide}, "a" : {deep}, "b": {deep} }}',
        f' {{ "w": {wide} , "\\u0061\\"": "}}\\"," , "a": [[[ 1 ]]], "a": {{"k": [{{}}]}} }} ',
        '{"a": "{[,", "b": -1E+2,"c":null , "": {}}',
    ]
    df = _envelope(spark, values)
    records = [{**r.asDict(), "value": bytes(r.value)} for r in df.collect()]
    assert _profile(msg_ops.message_field_profile(df)) == brute.field_profile(records)


def test_parsing_stays_in_generated_code(spark):
    """A generator that is interpreted parses each message several times slower."""
    df = _envelope(spark, ['{"transaction_id": "a"}'])
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for job in (msg_ops.message_field_profile, msg_ops.validate_payments, msg_ops.message_dimensions):
            plan = job(df)._jdf.queryExecution().executedPlan().toString()
            generators = [line for line in plan.splitlines() if "Generate inline(array(" in line]
            assert generators and all("*(" in line for line in generators), job.__name__
            filters = [line for line in plan.splitlines() if "Filter" in line]
            assert not any("transform(" in line or "regexp_extract_all(" in line for line in filters), job.__name__
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_window_end_is_next_second(spark):
    df = _envelope(spark, ['{"transaction_id": "a", "amount": 1}'])
    df = df.withColumn("arrival_ts", df.arrival_ts + F.expr("INTERVAL 59.5 SECONDS"))
    (row,) = metric_ops.tps_per_second(df).collect()
    assert row.ts == dt.datetime(2026, 11, 27, 8, 1, 0)


def _event_time_texts(n: int, seed: int = 7) -> list[str]:
    """Event-time texts in every accepted shape, with out-of-range fields mixed in."""
    rng = random.Random(seed)
    texts = []
    for _ in range(n):
        text = f"{rng.choice(['0000', '1969', '2024', '2026', '9999'])}-{rng.randint(0, 13):02d}-{rng.randint(0, 32):02d}"
        if rng.random() < 0.8:
            text += rng.choice("T ") + f"{rng.randint(0, 25):02d}:{rng.randint(0, 61):02d}"
            if rng.random() < 0.8:
                text += f":{rng.randint(0, 61):02d}"
                if rng.random() < 0.5:
                    text += "." + "".join(rng.choice("0123456789") for _ in range(rng.randint(1, 10)))
        zone = rng.random()
        if zone < 0.3:
            text += "Z"
        elif zone < 0.6:
            text += f"{rng.choice('+-')}{rng.randint(0, 19):02d}:{rng.choice([0, 30, 45, 60]):02d}"
        texts.append(text)
    return texts


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata"])
def test_event_time_fast_path_equals_rebuild(spark, zone):
    texts = _event_time_texts(3000)
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    saved = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = df.select(
            "t",
            F.unix_micros(times.parse_event_time(F.col("t"))).alias("fast"),
            F.unix_micros(times._parse_short_event_time(F.col("t"))).alias("rebuilt"),
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", saved)
    assert [r.t for r in rows if r.fast != r.rebuilt] == []
    assert sum(r.fast is not None for r in rows) > 500
