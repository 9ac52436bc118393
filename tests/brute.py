"""Plain-Python statements of what the message jobs compute, used as test oracles.

Each function reads the message rows as Python tuples and computes the
expected result one record at a time with the standard ``json`` module, so
the Spark plans are checked against an independent, obviously-correct
reading of the same rules.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq

UTC = dt.timezone.utc
_ABSENT = object()

LEDGER_NUMERAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
_D = r"[0-9](?:_?[0-9])*"
FLOAT_NUMERAL = re.compile(
    rf"[+-]?(?:(?:{_D})?\.{_D}|{_D}\.?)(?:[eE][+-]?{_D})?|[+-]?(?:nan|inf|infinity)", re.IGNORECASE
)
EVENT_TIME = re.compile(
    r"([0-9]{4})-([0-9]{2})-([0-9]{2})"
    r"(?:[T ]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]+))?)?)?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})?"
)


def read_messages(path: str) -> list[dict]:
    """Distinct records (first copy of each key) as dicts."""
    table = pq.read_table(path).to_pylist()
    seen = {}
    for row in table:
        seen.setdefault((row["partition_no"], row["record_offset"]), row)
    return list(seen.values())


def _reject_constant(name):
    raise ValueError(name)


def strict_object(value: bytes | None):
    if value is None:
        return None
    try:
        text = value.decode("utf-8")
        doc = json.loads(text, parse_constant=_reject_constant, parse_float=Decimal, parse_int=Decimal)
    except (UnicodeDecodeError, ValueError):
        return None
    return _as_sent(doc, text)


def members(text: str) -> dict[str, str]:
    """The last value of each top-level field of an object, with its characters as sent."""
    found, at = {}, text.index("{") + 1
    reader = json.JSONDecoder()
    while (start := re.compile(r"[\s,]*").match(text, at).end()) < len(text) and text[start] != "}":
        name, at = reader.raw_decode(text, start)
        start = re.compile(r"\s*:\s*").match(text, at).end()
        _, at = reader.raw_decode(text, start)
        found[name] = text[start:at]
    return found


def _as_sent(doc, text: str):
    """The object with text for every field but amount and event_time: strings exactly, others as sent."""
    if not isinstance(doc, dict):
        return None
    sent = members(text)
    plain = lambda name, v: v is None or isinstance(v, str) or name in ("amount", "event_time")
    return {name: v if plain(name, v) else sent[name] for name, v in doc.items()}


def lenient_object(value: bytes | None):
    if value is None:
        return None
    try:
        text = value.decode("utf-8", errors="replace")
        doc = json.loads(text)
    except ValueError:
        return None
    return _as_sent(doc, text)


def ledger_amount(v):
    """(ok, decimal or None) for the ledger's amount."""
    if v is _ABSENT or v is None:
        return True, None
    if isinstance(v, bool):
        return False, None
    if isinstance(v, Decimal):
        d = v
    elif isinstance(v, str):
        s = v.strip()
        if not LEDGER_NUMERAL.fullmatch(s):
            return False, None
        try:
            d = Decimal(s)
        except InvalidOperation:
            return False, None
    else:
        return False, None
    if not d.is_finite() or abs(d) >= Decimal(10) ** 12:
        return False, None
    q = d.quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
    if abs(q) >= Decimal(10) ** 12:
        return False, None
    return True, q


def event_time(v):
    """(ok, datetime or None) for the ledger's event_time."""
    if v is _ABSENT or v is None:
        return True, None
    if not isinstance(v, str):
        return False, None
    m = EVENT_TIME.fullmatch(v)
    if not m:
        return False, None
    y, mo, d, hh, mm, ss, frac, zone = m.groups()
    micros = int((frac or "0")[:6].ljust(6, "0"))
    try:
        t = dt.datetime(int(y), int(mo), int(d), int(hh or 0), int(mm or 0), int(ss or 0), micros)
    except ValueError:
        return False, None
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        h, mi = int(zone[1:3]), int(zone[4:6])
        if h > 18 or mi > 59:
            return False, None
        t = t - sign * dt.timedelta(hours=h, minutes=mi)
    return True, t.replace(tzinfo=UTC)


FIELDS = [
    "transaction_id", "card_id", "amount", "currency", "merchant_id",
    "country", "device_id", "auth_method", "event_time",
]


def validate(row: dict) -> tuple[dict | None, str | None, str | None]:
    """(ledger columns or None, reason, raw transaction id text)."""
    doc = strict_object(row["value"])
    if doc is None:
        return None, "bad_json", None
    tid = doc.get("transaction_id")
    if tid is None:
        return None, "missing_id", None
    ok, amount = ledger_amount(doc.get("amount", _ABSENT))
    if not ok:
        return None, "bad_amount", tid
    ok, when = event_time(doc.get("event_time", _ABSENT))
    if not ok:
        return None, "bad_event_time", tid
    out = {name: doc.get(name) for name in FIELDS}
    out["amount"] = amount
    out["event_time"] = when
    return out, None, tid


def ledger(rows: list[dict]) -> dict[str, dict]:
    """transaction_id -> winning ledger row (first valid by arrival, partition, offset)."""
    best: dict[str, tuple] = {}
    for row in rows:
        out, reason, _ = validate(row)
        if reason is not None:
            continue
        order = (row["arrival_ts"], row["partition_no"], row["record_offset"])
        tid = out["transaction_id"]
        if tid not in best or order < best[tid][0]:
            best[tid] = (order, out, row)
    return {tid: dict(out, _row=row) for tid, (_, out, row) in best.items()}


def metric_amount(doc):
    """(status, value) as the metrics job reads the amount."""
    v = doc.get("amount", _ABSENT)
    if v is _ABSENT:
        return "absent", 0.0
    if v is None:
        return "invalid", None
    if isinstance(v, bool):
        return "numeric", 1.0 if v else 0.0
    if isinstance(v, (int, float)):
        return "numeric", float(v)
    if isinstance(v, str):
        s = v.strip()
        if FLOAT_NUMERAL.fullmatch(s):
            return "numeric", float(s.replace("_", ""))
    return "invalid", None


def bucket(a: float) -> str:
    if a < 50:
        return "0-50"
    if a < 100:
        return "50-100"
    return "100+"


def dimensions(row: dict) -> tuple:
    doc = lenient_object(row["value"])
    if doc is None:
        return ("PARSE_ERROR", "UNKNOWN", "0-50")
    status, amount = metric_amount(doc)
    if status == "invalid":
        return ("PARSE_ERROR", "UNKNOWN", "0-50")

    return (doc.get("country", "UNKNOWN"), doc.get("auth_method", "UNKNOWN"), "100+" if math.isnan(amount) else bucket(amount))


def window_end(ts: dt.datetime) -> dt.datetime:
    return ts.replace(microsecond=0) + dt.timedelta(seconds=1)


def tps_per_second(rows: list[dict]) -> dict[tuple, int]:
    counts: dict[tuple, int] = {}
    for row in rows:
        key = (window_end(row["arrival_ts"]), *dimensions(row))
        counts[key] = counts.get(key, 0) + 1
    return counts


def field_profile(rows: list[dict]) -> dict[tuple, tuple]:
    """(field, json type) -> messages, distinct values, first and last arrival."""
    kinds = {'"': "string", "{": "object", "[": "array", "t": "boolean", "f": "boolean", "n": "null"}
    seen: dict[tuple, list] = {}
    for row in rows:
        if strict_object(row["value"]) is None:
            continue
        for name, value in members(row["value"].decode()).items():
            kind = kinds.get(value[0], "number")
            seen.setdefault((name, kind), []).append((json.loads(value) if kind == "string" else value, row["arrival_ts"]))
    return {
        key: (len(found), len({v for v, _ in found}), min(t for _, t in found), max(t for _, t in found))
        for key, found in seen.items()
    }
