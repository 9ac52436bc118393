"""Per-second message counts and their maintenance.

Counting is a two-step plan: the small projected rows are first made
distinct on the record key (copies of a record are identical), then counted
per (second, dimensions) with partial aggregation before the shuffle, so a
busy second or segment is reduced map-side and never gathered on one task.
"""

from __future__ import annotations

import sys
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paystream.functions import times
from paystream.operators.messages import MESSAGE_KEY, with_dimensions
from paystream.schemas import DIMENSIONS


def count_per_second(keyed: DataFrame, *dims: str) -> DataFrame:
    """Distinct records per window end ts and dims, from (key, arrival_ts, dims) rows."""
    records = keyed.select(*MESSAGE_KEY, times.second_window_end(F.col("arrival_ts")).alias("ts"), *dims).distinct()
    return records.groupBy("ts", *dims).agg(F.count(F.lit(1)).alias("tps"))


def count_distinct_records(records: DataFrame) -> DataFrame:
    """``tps_per_second`` of records that are distinct already and carry arrival_ts and their dimensions."""
    ts = times.second_window_end(F.col("arrival_ts")).alias("ts")
    return records.groupBy(ts, *DIMENSIONS).agg(F.count(F.lit(1)).alias("tps"))


def tps_per_second(messages: DataFrame) -> DataFrame:
    """(ts, country, auth_method, amount_bucket, tps) counted from raw records."""
    return count_per_second(with_dimensions(messages, *MESSAGE_KEY, "arrival_ts"), *DIMENSIONS)


def overall_tps_per_second(messages: DataFrame) -> DataFrame:
    """Records per second over all dimensions; content is not parsed."""
    return count_per_second(messages.select(*MESSAGE_KEY, "arrival_ts"))


def compact(metrics: DataFrame) -> DataFrame:
    """Merge partial rows into one row per whole second and dimension key."""
    return (
        metrics.withColumn("ts", F.date_trunc("second", "ts"))
        .groupBy("ts", *DIMENSIONS)
        .agg(
            F.sum("tps").cast("bigint").alias("tps"),
            F.count(F.lit(1)).alias("parts"),
            F.min("id").alias("first_id"),
        )
    )


def peak_second_by_country(metrics: DataFrame) -> DataFrame:
    """The busiest whole second per country (earliest on ties) and its count."""
    per_second = (
        metrics.withColumn("ts", F.date_trunc("second", "ts"))
        .groupBy("country", "ts")
        .agg(F.sum("tps").cast("bigint").alias("total"))
    )
    # Largest total first, earliest second on ties: max of (total, -micros).
    best = F.max(F.struct(F.col("total"), (-F.unix_micros("ts")).alias("neg"), F.col("ts"))).alias("b")
    return per_second.groupBy("country").agg(best).select(
        "country", F.col("b.ts").alias("peak_ts"), F.col("b.total").alias("peak_tps")
    )


def amount_bucket_mix(metrics: DataFrame) -> DataFrame:
    """Per country and amount band: stored messages and the band's share of the country's messages.

    The per-(country, band) sums are aggregated once; the country totals are
    summed from those few rows and joined back null-safely, so a NULL country
    keeps its row and no task gathers a country's raw metric rows.  The
    share is NULL for a country whose messages sum to zero.
    """
    per = metrics.groupBy("country", "amount_bucket").agg(F.sum("tps").cast("bigint").alias("messages"))
    totals = per.groupBy(F.col("country").alias("_country")).agg(F.sum("messages").alias("_total"))
    joined = per.join(totals, per["country"].eqNullSafe(totals["_country"]))
    return joined.select(
        "country", "amount_bucket", "messages", F.try_divide(F.col("messages"), F.col("_total")).alias("share")
    )


def segment_minute_totals(metrics: DataFrame) -> DataFrame:
    """Per-minute sums of tps for every segment over the whole table."""
    return (
        metrics.groupBy(times.minute_bucket(F.col("ts")).alias("minute_bucket"), *DIMENSIONS)
        .agg(F.sum("tps").cast("bigint").alias("tps"))
    )


def segment_surges(metrics: DataFrame, factor: int | float | str = 5, min_messages: int = 10) -> DataFrame:
    """Ten-minute windows in which a segment has ``factor`` times its average over the hour before.

    Windows start at full tens of minutes (UTC).  ``baseline_messages`` is the
    segment's sum over the six windows before; windows without rows add nothing,
    and a baseline of 0 qualifies.  Only windows with ``min_messages`` or more
    count, and those in the table's first hour are left out, since their baseline
    is incomplete.  The comparison is exact.

    Rows are summed per segment and window first, so the running sum sees at most
    one row per window, however busy a segment is.
    """
    size, before = 600, 6
    per_window = metrics.groupBy(times.slot(F.col("ts"), size).alias("slot"), *DIMENSIONS).agg(
        F.sum("tps").cast("bigint").alias("messages")
    )
    hour_before = Window.partitionBy(*DIMENSIONS).orderBy("slot").rangeBetween(-before, -1)
    baseline = F.coalesce(F.sum("messages").over(hour_before), F.lit(0)).cast("bigint")
    first = metrics.select(times.slot(F.min("ts"), size)).scalar()
    surging = F.col("messages") * before >= F.lit(Decimal(str(factor))) * F.col("baseline_messages")
    return (
        per_window.withColumn("baseline_messages", baseline)
        .where((F.col("messages") >= F.lit(min_messages)) & surging & (F.col("slot") >= first + F.lit(before)))
        .select(times.slot_start(F.col("slot"), size).alias("window_start"), *DIMENSIONS, "messages", "baseline_messages")
    )


def in_id_order(counts: DataFrame) -> DataFrame:
    """Counted rows sorted by (ts, dims), with their partition and place in it as one number ``row``."""
    return counts.orderBy("ts", *DIMENSIONS).withColumn("row", F.monotonically_increasing_id())


def id_starts(ordered: DataFrame) -> tuple[list[tuple[int, int]], int]:
    """What to add to ``row`` in each partition to number all rows from 0, and the number of rows.

    One number per partition is gathered, so ids follow the global order without gaps and
    without a window over all rows in one task.
    """
    part, total, starts = F.shiftright("row", 33), 0, []
    for r in ordered.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n")).orderBy("part").collect():
        starts.append((r.part, total - (r.part << 33)))
        total += r.n
    return starts, total


def with_new_ids(ordered: DataFrame, starts: list[tuple[int, int]], first_id: int) -> DataFrame:
    """Stamp the rows of ``in_id_order`` with surrogate ids from ``first_id``, rising with ts."""
    offsets = F.broadcast(ordered.sparkSession.createDataFrame(starts, "part long, start long"))
    numbered = ordered.join(offsets, F.shiftright("row", 33) == F.col("part"))
    new_id = (F.col("row") + F.col("start") + F.lit(first_id)).alias("id")
    return numbered.select(new_id, "ts", *DIMENSIONS, F.col("tps").cast("int").alias("tps"))


def metric_log_lines(metrics: DataFrame) -> DataFrame:
    """'INSERTED ts=... country=... auth=... bucket=... tps=...' per stored row."""

    def shown(c):
        return F.coalesce(F.col(c).cast("string"), F.lit("None"))

    line = F.concat(
        F.lit("INSERTED ts="),
        F.coalesce(times.utc_text(F.col("ts")), F.lit("None")),
        F.lit(" country="), shown("country"),
        F.lit(" auth="), shown("auth_method"),
        F.lit(" bucket="), shown("amount_bucket"),
        F.lit(" tps="), shown("tps"),
    )
    return metrics.select("id", line.alias("line"))


def print_lines(lines: DataFrame, column: str = "line") -> None:
    """Print each row's ``column`` from the task holding it.

    The lines are written where the rows are; Spark forwards a Python task's
    output to its executor's log (the console in local mode), and nothing
    is gathered on the driver.
    """

    def emit(rows) -> None:
        out = sys.stdout
        for row in rows:
            out.write(f"{row[0]}\n")
        out.flush()

    lines.select(column).foreachPartition(emit)
