"""Time expressions: event-time parsing, one-second windows, minutes, cutoffs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date with optional (T or space) hh:mm[:ss[.fraction]] and optional Z or +hh:mm.
_EVENT_TIME = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(?:[T ]([0-9]{2}:[0-9]{2})(?::([0-9]{2})(?:\.([0-9]+))?)?)?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)


# The full form with seconds, which Spark's timestamp cast reads as it is.
_FULL_EVENT_TIME = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?"
    r"(?:Z|[+-][0-9]{2}:[0-9]{2})?\z"
)


def parse_event_time(text: Column) -> Column:
    """UTC instant of an event-time text; NULL when it does not match the format.

    Zoneless text is read as UTC whatever the session time zone is.  Text
    with seconds, the usual form, is cast directly after one pattern test,
    with ``Z`` appended when it has no zone; shorter forms (a bare date, no
    seconds) are rebuilt from their parts first.
    """
    has_zone = text.endswith("Z") | F.substring(text, -6, 1).isin("+", "-")
    full = F.concat(text, F.when(has_zone, F.lit("")).otherwise(F.lit("Z"))).try_cast("timestamp")
    return F.when(text.rlike(_FULL_EVENT_TIME), full).otherwise(_parse_short_event_time(text))


def _parse_short_event_time(text: Column) -> Column:
    """``parse_event_time`` for any accepted form, from the pattern's parts."""
    date = F.regexp_extract(text, _EVENT_TIME, 1)
    hm = F.regexp_extract(text, _EVENT_TIME, 2)
    sec = F.regexp_extract(text, _EVENT_TIME, 3)
    frac = F.regexp_extract(text, _EVENT_TIME, 4)
    zone = F.regexp_extract(text, _EVENT_TIME, 5)
    canonical = F.concat(
        date,
        F.lit("T"),
        F.when(hm == "", F.lit("00:00")).otherwise(hm),
        F.lit(":"),
        F.when(sec == "", F.lit("00")).otherwise(sec),
        F.when(frac != "", F.concat(F.lit("."), frac)).otherwise(F.lit("")),
        F.when(zone == "", F.lit("Z")).otherwise(zone),
    )
    return F.when(text.rlike(_EVENT_TIME), canonical.try_cast("timestamp"))


def second_window_end(ts: Column) -> Column:
    """End of the one-second tumbling window holding ts."""
    return F.date_trunc("second", ts) + F.expr("INTERVAL 1 SECOND")


def minute_bucket(ts: Column) -> Column:
    """ts truncated to the minute."""
    return F.date_trunc("minute", ts)


def slot(ts: Column, seconds: int) -> Column:
    """Number of the ``seconds``-long interval since 1970 (UTC) that holds ts."""
    micros, size = F.unix_micros(ts), F.lit(seconds * 1_000_000)
    return F.call_function("div", micros - F.pmod(micros, size), size)  # division of doubles would round far times up


def slot_start(number: Column, seconds: int) -> Column:
    """First instant of a ``slot``."""
    return F.timestamp_seconds(number * F.lit(seconds))


def lookback_cutoff(as_of: dt.datetime | str | None, lookback: str = "10 minutes") -> Column:
    """as_of minus lookback; as_of defaults to the time of the run."""
    anchor = F.current_timestamp() if as_of is None else F.lit(as_of).cast("timestamp")
    return anchor - F.expr(f"INTERVAL {lookback}")


def _utc_wall_clock(ts: Column, pattern: str) -> Column:
    """Render ts with a datetime pattern in UTC, whatever the session time zone is."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), pattern)


def utc_text(ts: Column) -> Column:
    """'YYYY-MM-DD hh:mm:ss', plus '.ffffff' only when the microseconds are not zero."""
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    whole = _utc_wall_clock(ts, "yyyy-MM-dd HH:mm:ss")
    return F.when(micros == 0, whole).otherwise(
        F.concat(whole, F.lit("."), F.lpad(micros.cast("string"), 6, "0"))
    )
