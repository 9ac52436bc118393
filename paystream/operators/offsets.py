"""Consumer-group positions and what they imply for the topic's records.

A group's position on a partition is the committed_offset of its latest
commit (greatest committed_at, ties: greatest offset).  Positions hold one
row per (group, partition), a number fixed by the topic's configuration and
not by its volume, so they are broadcast to the joins that use them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from paystream.operators.messages import MESSAGE_KEY

# Records per block when scanning a partition in offset order (see late_messages).
OFFSET_BLOCK = 1 << 20


def latest_commits(offsets: DataFrame) -> DataFrame:
    """(group_id, partition_no, committed_offset) of each group's latest commit."""
    latest = F.max_by(F.col("committed_offset"), F.struct("committed_at", "committed_offset"))
    return offsets.groupBy("group_id", "partition_no").agg(latest.alias("committed_offset"))


def positions(offsets: DataFrame, group: str) -> DataFrame:
    """(partition_no, position) of one consumer group."""
    return (
        latest_commits(offsets.where(F.col("group_id") == F.lit(group)))
        .select("partition_no", F.col("committed_offset").alias("position"))
    )


def first_commit(offsets: DataFrame, group: str) -> Column:
    """When the group first committed a position, as a literal; NULL if it never did."""
    found = offsets.where(F.col("group_id") == F.lit(group)).agg(F.unix_micros(F.min("committed_at"))).first()[0]
    return F.timestamp_micros(F.lit(found).cast("bigint"))


def within(ranges: list[Row]) -> Column:
    """A filter on (partition_no, first_offset, end_offset) ranges of a few topic partitions.

    The offsets are literals, so the filter reaches the Parquet scan and skips row groups.
    """
    parts = [
        (F.col("partition_no") == F.lit(r.partition_no))
        & (F.col("record_offset") >= F.lit(r.first_offset))
        & (F.col("record_offset") < F.lit(r.end_offset))
        for r in ranges
    ]
    return reduce(lambda a, b: a | b, parts, F.lit(False))


def unread_ranges(messages: DataFrame, offsets: DataFrame, group: str, uncommitted: str) -> DataFrame:
    """(group_id, partition_no, first_offset, end_offset) that the group has still to read.

    A range runs from the group's position to the partition's present end.
    ``uncommitted`` says what a partition without a commit gives: ``earliest``
    reads it from the start; ``latest`` (the tail) reads nothing of it, as an
    empty range at its end.
    """
    if uncommitted not in ("earliest", "latest"):
        raise ValueError(f"uncommitted must be 'earliest' or 'latest', not {uncommitted!r}")
    ends = messages.groupBy("partition_no").agg(
        F.min("record_offset").alias("start"), (F.max("record_offset") + 1).alias("end_offset")
    )
    first = F.coalesce("position", "start" if uncommitted == "earliest" else "end_offset")
    found = ends.join(F.broadcast(positions(offsets, group)), "partition_no", "left")
    return found.where("position is null or position < end_offset").select(
        F.lit(group).alias("group_id"), "partition_no", first.alias("first_offset"), "end_offset"
    )


def read_before(messages: DataFrame, offsets: DataFrame, group: str) -> DataFrame:
    """Records below the group's position: those it has read and committed past."""
    read = positions(offsets, group).select(
        "partition_no", F.lit(-(1 << 62)).alias("first_offset"), F.col("position").alias("end_offset")
    )
    return messages.where(within(read.collect()))


def consumer_lag(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    """Per group and partition: committed offset, end offset and their difference.

    Partition ends come from a partial aggregation over the records; the
    groups are attached to every partition as one scalar array, so no pair
    of data rows is formed.  Commits on partitions absent from the messages
    are dropped by the join.
    """
    ends = messages.groupBy("partition_no").agg((F.max("record_offset") + 1).alias("end_offset"))
    groups = offsets.select(F.array_sort(F.collect_set("group_id"))).scalar()
    grid = ends.select("partition_no", "end_offset", F.explode(groups).alias("group_id"))
    latest = F.broadcast(latest_commits(offsets))
    return grid.join(latest, ["group_id", "partition_no"], "left").select(
        "group_id",
        "partition_no",
        "committed_offset",
        "end_offset",
        (F.col("end_offset") - F.col("committed_offset")).alias("lag"),
    )


def prior_max_arrival(messages: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Distinct records with ``_prior_max``: the greatest arrival_ts of earlier offsets.

    ``_prior_max`` is taken over the records of the same partition with a
    smaller record_offset, NULL for a partition's first record.  A topic
    partition can hold a large share of all records, so the running maximum
    is not computed over whole partitions: offsets are cut into blocks of
    ``block`` records, each block's maximum is found by a partial
    aggregation, a running maximum runs over the (few) blocks of a
    partition, and the per-record running maximum runs inside each block
    only.  No task holds more than one block of records.
    """
    records = messages.select(*MESSAGE_KEY, "arrival_ts").dropDuplicates(MESSAGE_KEY)
    records = records.withColumn("_block", F.floor(F.col("record_offset") / F.lit(block)))
    blocks = records.groupBy("partition_no", "_block").agg(F.max("arrival_ts").alias("_block_max"))
    earlier_blocks = Window.partitionBy("partition_no").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("partition_no", "_block", F.max("_block_max").over(earlier_blocks).alias("_before_block"))
    earlier_in_block = (
        Window.partitionBy("partition_no", "_block").orderBy("record_offset").rowsBetween(Window.unboundedPreceding, -1)
    )
    return records.join(blocks, ["partition_no", "_block"]).select(
        *MESSAGE_KEY,
        "arrival_ts",
        F.greatest(F.col("_before_block"), F.max("arrival_ts").over(earlier_in_block)).alias("_prior_max"),
    )


def late_messages(messages: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Records whose arrival_ts is behind an earlier-offset record of their partition.

    behind_us is the greatest earlier arrival_ts minus the record's own, in
    microseconds (see ``prior_max_arrival`` for how the running maximum is
    spread over tasks).
    """
    scanned = prior_max_arrival(messages, block)
    return scanned.where(F.col("_prior_max") > F.col("arrival_ts")).select(
        *MESSAGE_KEY,
        "arrival_ts",
        (F.unix_micros("_prior_max") - F.unix_micros("arrival_ts")).alias("behind_us"),
    )


# Watermark delays, in seconds, that late_message_impact compares by default.
WATERMARK_DELAYS = (2, 10, 60, 300)


def late_message_impact(
    messages: DataFrame, delays: tuple[int, ...] = WATERMARK_DELAYS, block: int = OFFSET_BLOCK
) -> DataFrame:
    """Per arrival minute and watermark delay: records, and those the delay would drop.

    A record is dropped under a delay of d seconds when it is behind the
    greatest arrival_ts of the earlier offsets of its partition by more than
    d (the watermark of a reader that follows each partition in offset
    order).  ``records`` counts the distinct records arriving in the minute,
    ``late_records`` those dropped, so the delay of the watermark stream can
    be chosen from how much each candidate loses.  One partial aggregation
    per minute computes every delay at once; the rows are then unpivoted.
    """
    scanned = prior_max_arrival(messages, block)
    behind = F.unix_micros("_prior_max") - F.unix_micros("arrival_ts")
    per_minute = scanned.groupBy(F.date_trunc("minute", "arrival_ts").alias("minute_bucket")).agg(
        F.count(F.lit(1)).alias("records"),
        *[F.count(F.when(behind > F.lit(d * 1_000_000), 1)).alias(f"_late_{d}") for d in delays],
    )
    per_delay = F.array(
        *[F.struct(F.lit(d).cast("int").alias("delay_seconds"), F.col(f"_late_{d}").alias("late_records")) for d in delays]
    )
    return per_minute.select("minute_bucket", "records", F.inline(per_delay)).select(
        "minute_bucket", "delay_seconds", "records", "late_records"
    )
