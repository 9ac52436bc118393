"""Delivery delay: how long after its event time a payment reaches the topic.

The per-second metrics count a message in the second it arrives, not in the
second its event happened, so a producer that sends late or with a wrong
clock moves volume between seconds unseen.  This report measures that gap on
the raw topic: for each accepted record, arrival_ts minus event_time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystream.operators.messages import MESSAGE_KEY, validate

# Delays, in seconds, that delivery_delay counts records beyond by default.
DELAY_LIMITS = (10, 60, 600)


def delivery_delay(messages: DataFrame, limits: tuple[int, ...] = DELAY_LIMITS) -> DataFrame:
    """Per arrival minute: accepted records and how far behind their event time they arrive.

    Each distinct accepted record counts once (copies of a record collapse).
    ``no_event_time`` counts records without an event time, ``ahead`` those
    whose event time is after their arrival (a producer clock running fast).
    The delay columns are in seconds over the records that have an event
    time; ``over_<d>s`` counts records delayed by more than d seconds.

    Copies are removed by a hash aggregation over fixed-width columns and the
    minute totals by a second one; both combine map-side before their
    shuffle, so neither a repeated record nor a busy minute lands whole on
    one task.
    """
    accepted = (
        validate(messages, *MESSAGE_KEY, "arrival_ts", fields=["transaction_id", "event_time"])
        .where(F.col("reason").isNull())
        .select(*MESSAGE_KEY, "arrival_ts", "event_time")
        .distinct()
    )
    delay_us = F.unix_micros("arrival_ts") - F.unix_micros("event_time")
    seconds = delay_us / F.lit(1_000_000.0)
    return accepted.groupBy(F.date_trunc("minute", "arrival_ts").alias("minute_bucket")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("event_time").isNull(), 1)).alias("no_event_time"),
        F.count(F.when(delay_us < 0, 1)).alias("ahead"),
        F.min(seconds).alias("min_delay_s"),
        F.max(seconds).alias("max_delay_s"),
        (F.avg(delay_us) / F.lit(1_000_000.0)).alias("mean_delay_s"),
        *[F.count(F.when(delay_us > F.lit(d * 1_000_000), 1)).alias(f"over_{d}s") for d in limits],
    )
