"""Jobs over the raw payment topic: decoding, dimensions, counts and offsets.

Each job takes the Spark session and a folder of tables (``payment_messages``,
``consumer_offsets``, ``payments``, ``tps_metrics`` as ``<name>.parquet``)
and returns a lazy DataFrame.  None of them writes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystream.functions import times
from paystream.operators import latency as latency_ops
from paystream.operators import ledger as ledger_ops
from paystream.operators import messages as msg_ops
from paystream.operators import metrics as metric_ops
from paystream.operators import offsets as offset_ops
from paystream.operators import reports as report_ops
from paystream.schemas import DIMENSIONS, LEDGER_GROUP
from paystream.session import configure_session
from paystream.sources import tables

TimeArg = dt.datetime | str | None


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw topic records of a folder of tables, with the session prepared."""
    configure_session(spark)
    return tables.read_messages(spark, tables.table_path(tables_dir, "payment_messages"))


def _offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_offsets(spark, tables.table_path(tables_dir, "consumer_offsets"))


def _payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.scan_payments(spark, tables.table_path(tables_dir, "payments"))


def validate_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct record parsed into the nine ledger columns and a rejection reason."""
    return msg_ops.validate_payments(messages(spark, tables_dir))


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's bytes classified: valid UTF-8, one JSON object, key count."""
    return msg_ops.decode_messages(messages(spark, tables_dir))


def message_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which fields producers send, with which JSON types, how often and since when: shows a changed message format."""
    return msg_ops.message_field_profile(messages(spark, tables_dir))


def amount_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's amount as the metrics job reads it."""
    return msg_ops.amount_values(messages(spark, tables_dir))


def message_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's metric dimensions, with the parse-error sentinel."""
    return msg_ops.message_dimensions(messages(spark, tables_dir))


def tps_metrics_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-second message counts per dimension key over the whole topic."""
    return metric_ops.tps_per_second(messages(spark, tables_dir))


def overall_tps_per_second(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total records per second, whatever their content."""
    return metric_ops.overall_tps_per_second(messages(spark, tables_dir))


OVERALL_TPS_PER_SECOND_SQL = """
SELECT date_trunc('second', arrival_ts) + INTERVAL 1 SECOND AS ts, count(*) AS tps
FROM (SELECT DISTINCT partition_no, record_offset, arrival_ts FROM payment_messages)
GROUP BY 1
"""


def duplicate_transaction_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction ids sent in two or more records, with copies and content variants."""
    return ledger_ops.duplicate_transaction_ids(messages(spark, tables_dir))


def duplicate_content_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction ids whose accepted copies differ in content, with the winning values."""
    return ledger_ops.duplicate_content_conflicts(messages(spark, tables_dir))


def reject_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refused records per rejection reason."""
    return ledger_ops.reject_reason_counts(messages(spark, tables_dir))


def reject_rate_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival minute: records, accepted, refusals per reason and the refused share."""
    return ledger_ops.reject_rate_per_minute(messages(spark, tables_dir))


def message_accounting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition: records stored, duplicate or rejected in a rebuilt ledger."""
    return ledger_ops.message_accounting(messages(spark, tables_dir))


def late_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records behind an earlier-offset record of their partition, and by how much."""
    return offset_ops.late_messages(messages(spark, tables_dir))


LATE_MESSAGES_SQL = """
WITH r AS (SELECT DISTINCT partition_no, record_offset, arrival_ts FROM payment_messages),
w AS (
  SELECT *, max(arrival_ts) OVER (PARTITION BY partition_no ORDER BY record_offset
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM r
)
SELECT partition_no, record_offset, arrival_ts, epoch_us(prior_max) - epoch_us(arrival_ts) AS behind_us
FROM w WHERE prior_max > arrival_ts
"""


def late_message_impact(spark: SparkSession, tables_dir: str, delays: tuple[int, ...] = offset_ops.WATERMARK_DELAYS) -> DataFrame:
    """Per arrival minute: records, and how many each watermark delay would drop."""
    return offset_ops.late_message_impact(messages(spark, tables_dir), delays)


def delivery_delay(spark: SparkSession, tables_dir: str, limits: tuple[int, ...] = latency_ops.DELAY_LIMITS) -> DataFrame:
    """Per arrival minute: how far behind their event time accepted payments arrive."""
    return latency_ops.delivery_delay(messages(spark, tables_dir), limits)


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each consumer group's position trails the end of each partition."""
    return offset_ops.consumer_lag(messages(spark, tables_dir), _offsets(spark, tables_dir))


CONSUMER_LAG_SQL = """
WITH ends AS (SELECT partition_no, max(record_offset) + 1 AS end_offset FROM payment_messages GROUP BY 1),
groups AS (SELECT DISTINCT group_id FROM consumer_offsets),
latest AS (
  SELECT group_id, partition_no, arg_max(committed_offset, (committed_at, committed_offset)) AS committed_offset
  FROM consumer_offsets GROUP BY 1, 2
)
SELECT g.group_id, e.partition_no, l.committed_offset, e.end_offset, e.end_offset - l.committed_offset AS lag
FROM groups g CROSS JOIN ends e
LEFT JOIN latest l ON l.group_id = g.group_id AND l.partition_no = e.partition_no
"""


def ledger_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments the ledger writer committed past but the ledger lacks.

    The records below the writer's positions are validated and deduplicated
    as a ledger rebuild would, and winners whose id is not stored are kept.
    """
    read = offset_ops.read_before(messages(spark, tables_dir), _offsets(spark, tables_dir), LEDGER_GROUP)
    ids = ["transaction_id"]
    won = ledger_ops.winners(msg_ops.validate(read, *msg_ops.MESSAGE_KEY, "arrival_ts", fields=ids), ids)
    return ledger_ops.new_payments(won, _payments(spark, tables_dir)).select(
        "transaction_id", "partition_no", "record_offset", "arrival_ts"
    )


def unrecovered_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refused payments that no other message and no stored payment makes good."""
    return ledger_ops.unrecovered_rejects(messages(spark, tables_dir), _payments(spark, tables_dir))


def ledger_content_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored payments whose content equals none of the messages they can come from."""
    return ledger_ops.ledger_content_audit(messages(spark, tables_dir), _payments(spark, tables_dir))


def _backfilled_ledger(spark: SparkSession, tables_dir: str, *fields: str) -> DataFrame:
    """Columns of the stored payments and of the topic's payments whose id is not stored."""
    stored = _payments(spark, tables_dir).select(*fields)
    new = ledger_ops.new_payments(_rebuilt_ledger(spark, tables_dir, *fields), stored).select(*fields)
    return stored.unionByName(new)


def hourly_payment_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour, the payment mix of the ledger as a backfill from the topic would leave it."""
    fields = ["transaction_id", "country", "auth_method", "amount", "event_time"]
    return report_ops.hourly_payment_profile(_backfilled_ledger(spark, tables_dir, *fields))


def merchant_settlement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each merchant is due per day and currency, over the ledger as a backfill from the topic would leave it."""
    fields = ["transaction_id", "merchant_id", "currency", "amount", "event_time"]
    return report_ops.merchant_settlement(_backfilled_ledger(spark, tables_dir, *fields))


def unusual_card_amounts(spark: SparkSession, tables_dir: str, factor: int | float = 5, min_history: int = 10) -> DataFrame:
    """Payments far above what their card paid before, over the ledger as a backfill from the topic would leave it."""
    ledger = _backfilled_ledger(spark, tables_dir, "transaction_id", "card_id", "event_time", "amount")
    return report_ops.unusual_card_amounts(ledger, factor, min_history)


def volume_vs_day_before(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each segment's hourly volume beside that of the day before, over stored metrics and the topic's messages."""
    stored = tables.scan_tps_metrics(spark, tables.table_path(tables_dir, "tps_metrics")).select("ts", *DIMENSIONS, "tps")
    msgs = messages(spark, tables_dir)
    sent = msgs.select(times.second_window_end(F.col("arrival_ts")).alias("ts"))
    return report_ops.volume_vs_day_before(stored.unionByName(metric_ops.tps_per_second(msgs)), stored.select("ts").unionByName(sent))


def messages_country_recent_total(spark: SparkSession, tables_dir: str, as_of: TimeArg = None, lookback: str = "10 minutes") -> DataFrame:
    """Recent volume per country computed from the raw topic, not from stored metrics.

    The lookback filter sits on arrival_ts before parsing, so only the
    messages whose window ends inside the lookback are decoded.
    """
    recent = _recent_messages(spark, tables_dir, as_of, lookback)
    return report_ops.country_recent_total(metric_ops.tps_per_second(recent), as_of, lookback)


def messages_auth_bucket_recent_total(spark: SparkSession, tables_dir: str, as_of: TimeArg = None, lookback: str = "10 minutes") -> DataFrame:
    """Recent volume per (auth_method, amount_bucket) from the raw topic."""
    recent = _recent_messages(spark, tables_dir, as_of, lookback)
    return report_ops.auth_bucket_recent_total(metric_ops.tps_per_second(recent), as_of, lookback)


def messages_segment_per_minute(spark: SparkSession, tables_dir: str, as_of: TimeArg = None, lookback: str = "10 minutes") -> DataFrame:
    """Recent per-minute volume of segment DE, 3DS, 100+ from the raw topic."""
    recent = _recent_messages(spark, tables_dir, as_of, lookback)
    return report_ops.segment_per_minute(metric_ops.tps_per_second(recent), as_of, lookback)


def _recent_messages(spark: SparkSession, tables_dir: str, as_of: TimeArg, lookback: str) -> DataFrame:
    # A window end at or after the cutoff means arrival_ts >= cutoff - 1 second.
    cutoff = times.lookback_cutoff(as_of, lookback) - F.expr("INTERVAL 1 SECOND")
    return messages(spark, tables_dir).where(F.col("arrival_ts") >= cutoff)


def _rebuilt_ledger(spark: SparkSession, tables_dir: str, *fields: str) -> DataFrame:
    """The ledger rebuilt from the topic, with only the named columns parsed and shuffled."""
    return ledger_ops.rebuild_ledger(messages(spark, tables_dir), list(fields))


def messages_country_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment count and mean amount per country of the ledger rebuilt from the topic."""
    return report_ops.country_stats(_rebuilt_ledger(spark, tables_dir, "country", "amount"))


def messages_auth_method_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment count and mean amount per method of the ledger rebuilt from the topic."""
    return report_ops.auth_method_stats(_rebuilt_ledger(spark, tables_dir, "auth_method", "amount"))


def messages_country_method_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment count and mean amount per (country, method) of the ledger rebuilt from the topic."""
    return report_ops.country_method_stats(_rebuilt_ledger(spark, tables_dir, "country", "auth_method", "amount"))


def messages_high_value(spark: SparkSession, tables_dir: str, min_amount: str = "200", k: int = 100) -> DataFrame:
    """The k largest payments of min_amount or more in the ledger rebuilt from the topic."""
    ledger = _rebuilt_ledger(spark, tables_dir, *report_ops.INSPECTION_COLUMNS)
    return report_ops.high_value_payments(ledger, min_amount, k)


def ledger_metrics_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country: rebuilt-ledger payments against per-second metric messages.

    Both sides come from the same records.  ``ledger_payments`` counts the
    rebuilt ledger's rows, ``metric_messages`` sums the per-second counts,
    and ``difference`` is their gap: duplicates and rejects count in the
    metrics only, and the two jobs read an absent or null country
    differently (``UNKNOWN`` and ``PARSE_ERROR`` exist only in the metrics).
    Countries present on one side only show 0 on the other.
    """
    msgs = messages(spark, tables_dir)
    ledger = ledger_ops.rebuild_ledger(msgs, ["country"]).groupBy("country").agg(F.count(F.lit(1)).alias("ledger_payments"))
    metrics = (
        metric_ops.tps_per_second(msgs).groupBy("country").agg(F.sum("tps").cast("bigint").alias("metric_messages"))
    )
    joined = ledger.join(metrics, ledger["country"].eqNullSafe(metrics["country"]), "full_outer")
    lp = F.coalesce(ledger["ledger_payments"], F.lit(0)).cast("bigint")
    mm = F.coalesce(metrics["metric_messages"], F.lit(0)).cast("bigint")
    return joined.select(
        F.coalesce(ledger["country"], metrics["country"]).alias("country"),
        lp.alias("ledger_payments"),
        mm.alias("metric_messages"),
        (mm - lp).alias("difference"),
    )
