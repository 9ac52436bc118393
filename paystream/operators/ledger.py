"""The ledger: first valid message per transaction id, rejects, accounting.

Winners are chosen with one aggregation keyed by transaction_id that keeps
the row with the smallest (arrival_ts, partition_no, record_offset).
Partial aggregation runs before the shuffle, so a transaction id sent many
times is reduced inside each map task instead of landing whole on one task,
and copies of one record collapse there too (they are identical).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystream.functions import json as js
from paystream.operators.messages import MESSAGE_KEY, distinct_messages, strict_documents, validate
from paystream.schemas import PAYMENT_COLUMNS, REASONS

ORDER = ["arrival_ts", "partition_no", "record_offset"]


def winners(validated: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """First accepted message per transaction_id by arrival_ts, partition, offset.

    Input: output of ``validate`` keeping at least the envelope key and
    arrival_ts.  Output: transaction_id, the envelope order columns and the
    other ledger columns of ``fields`` (default: all nine), which is all the
    shuffle on transaction_id carries.  Rejected rows claim no id.
    """
    chosen = PAYMENT_COLUMNS if fields is None else fields
    rest = [c for c in PAYMENT_COLUMNS if c in chosen and c != "transaction_id"]
    best = F.min_by(F.struct(*ORDER, *rest), F.struct(*ORDER)).alias("w")
    return (
        validated.where(F.col("reason").isNull())
        .groupBy("transaction_id")
        .agg(best)
        .select("transaction_id", *[F.col(f"w.{c}").alias(c) for c in ORDER + rest])
    )


def rebuild_ledger(messages: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """The ledger rebuilt from raw records, one row per id.

    ``fields`` limits the ledger columns returned (transaction_id always
    comes); a report that reads two columns then parses and shuffles only
    what it needs.
    """
    chosen = ["transaction_id", *[c for c in PAYMENT_COLUMNS if c != "transaction_id" and (fields is None or c in fields)]]
    validated = validate(messages, *MESSAGE_KEY, "arrival_ts", fields=chosen)
    return winners(validated, chosen).select(*chosen)


def new_payments(candidates: DataFrame, ledger: DataFrame) -> DataFrame:
    """Candidates whose transaction_id is not stored yet (stored rows never change).

    A plain left anti join: for a backfill both sides are large, and Spark
    shuffles both on transaction_id (or broadcasts a side that its size
    statistics show to be small).
    """
    return candidates.join(ledger.select("transaction_id"), "transaction_id", "left_anti")


def new_payments_small(candidates: DataFrame, ledger: DataFrame) -> DataFrame:
    """``new_payments`` for a small candidate set such as one micro-batch.

    The ledger's key column is semi-joined against the candidates' keys first,
    which Spark plans as a broadcast of the batch keys when their measured size
    allows it (and as a shuffle join otherwise), so the large ledger is
    filtered in place rather than shuffled.
    """
    keys = candidates.select("transaction_id")
    stored = ledger.select("transaction_id").join(keys, "transaction_id", "left_semi")
    return candidates.join(stored, "transaction_id", "left_anti")


def rejects(messages: DataFrame) -> DataFrame:
    """Every refused record with its envelope, bytes, transaction_id and reason.

    transaction_id is the field's text when the value is one JSON object
    holding a non-null id, whatever made the record fail.
    """
    keep = [*MESSAGE_KEY, "arrival_ts", "value"]
    return rejects_of(validate(messages, *keep, raw_id=True))


def rejects_of(validated: DataFrame) -> DataFrame:
    """``rejects`` from the output of ``validate`` keeping the envelope and ``raw_id``."""
    keep = [*MESSAGE_KEY, "arrival_ts", "value"]
    refused = validated.where(F.col("reason").isNotNull())
    return distinct_messages(refused.select(*keep, F.col("raw_transaction_id").alias("transaction_id"), "reason"))


def reject_reason_counts(messages: DataFrame) -> DataFrame:
    """Number of distinct refused records per reason.

    Records are made distinct on their key (a small projection), then counted
    per reason with partial aggregation.
    """
    return (
        validate(messages, *MESSAGE_KEY, fields=[])
        .where(F.col("reason").isNotNull())
        .select(*MESSAGE_KEY, "reason")
        .distinct()
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def reject_rate_per_minute(messages: DataFrame) -> DataFrame:
    """Per arrival minute: distinct records, accepted ones, refusals per reason and their share.

    A producer release that breaks its messages shows as a jump in one
    reason's column from the minute it went live, which the all-time counts
    of ``reject_reason_counts`` hide.  Records are made distinct on a small
    fixed-width projection, then counted per minute; both aggregations
    combine map-side before their shuffle.
    """
    records = validate(messages, *MESSAGE_KEY, "arrival_ts", fields=[]).select(*MESSAGE_KEY, "arrival_ts", "reason").distinct()
    total = F.count(F.lit(1))
    return records.groupBy(F.date_trunc("minute", "arrival_ts").alias("minute_bucket")).agg(
        total.alias("records"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("accepted"),
        *[F.count(F.when(F.col("reason") == F.lit(r), 1)).alias(r) for r in REASONS],
        (F.count("reason") / total).alias("reject_share"),
    )


def message_accounting(messages: DataFrame) -> DataFrame:
    """Per partition: messages, stored (winners), duplicate and rejected counts.

    Each record is parsed once.  Its facts travel in one struct column ``w``
    (arrival_ts, partition_no, record_offset, transaction_id for an accepted
    record, NULL for a rejected one), which is shuffled by record, so that copies
    meet and are removed.  Both branches read exactly that shuffle's output (the
    per-partition totals count ``w``; the winners take ``min(w)`` per id,
    which orders by arrival_ts, partition_no, record_offset), so Spark reuses
    the exchange instead of scanning and parsing the table a second time.
    Every aggregation is partial before its shuffle, so a busy partition or
    a much-repeated id is reduced map-side.
    """
    validated = validate(messages, *MESSAGE_KEY, "arrival_ts", fields=["transaction_id"])
    accepted = F.col("reason").isNull()
    w = F.when(accepted, F.struct(*ORDER, "transaction_id")).alias("w")
    records = validated.select(*MESSAGE_KEY, w).repartition(*MESSAGE_KEY).distinct()
    per_partition = records.groupBy("partition_no").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count("w").alias("accepted"),
    )
    # Rejected records form one group without a partition, which the join leaves out; a filter
    # here would be pushed below the shuffle and keep it from being shared.
    stored = (
        records.groupBy(F.col("w.transaction_id").alias("transaction_id"))
        .agg(F.min("w").alias("first"))
        .groupBy(F.col("first.partition_no").alias("partition_no"))
        .agg(F.count(F.lit(1)).alias("stored"))
    )
    stored_n = F.coalesce(F.col("stored"), F.lit(0)).cast("bigint")
    return per_partition.join(stored, "partition_no", "left").select(
        "partition_no",
        "messages",
        stored_n.alias("stored"),
        (F.col("accepted") - stored_n).alias("duplicate"),
        (F.col("messages") - F.col("accepted")).cast("bigint").alias("rejected"),
    )


def duplicate_transaction_ids(messages: DataFrame) -> DataFrame:
    """Transaction ids found in two or more records, with copies and variants.

    Each record contributes once; variants counts distinct value bytes, which
    are compared through their SHA-256 digest to keep the shuffle small.  The
    count runs per (id, digest) first, so a much-repeated id is pre-aggregated
    before it is gathered per id.
    """
    keep = [*MESSAGE_KEY, "arrival_ts", "digest"]
    parsed = strict_documents(
        messages.select(*MESSAGE_KEY, "arrival_ts", "value", F.sha2("value", 256).alias("digest")), *keep
    )
    sent_id = js.exact_text(js.field_text(F.col("_doc"), "transaction_id"), F.col("_sent"), "transaction_id")
    parsed = parsed.select(*keep, sent_id.alias("transaction_id"))
    once = parsed.where(F.col("transaction_id").isNotNull()).distinct()
    per_content = once.groupBy("transaction_id", "digest").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("arrival_ts").alias("first_arrival"),
        F.max("arrival_ts").alias("last_arrival"),
    )
    return (
        per_content.groupBy("transaction_id")
        .agg(
            F.sum("n").cast("bigint").alias("copies"),
            F.count(F.lit(1)).alias("variants"),
            F.min("first_arrival").alias("first_arrival"),
            F.max("last_arrival").alias("last_arrival"),
        )
        .where(F.col("copies") >= 2)
    )


def duplicate_content_conflicts(messages: DataFrame) -> DataFrame:
    """Transaction ids whose accepted copies disagree, with the winner's values.

    First write wins in the ledger, so a retry that changed the amount or
    the method is silently dropped; this lists those ids for reconciliation.
    Over distinct accepted records, per transaction_id: ``copies`` (accepted
    records), ``variants`` (distinct nine-column contents), the winning
    record's key, amount and method, the least and greatest amount, the
    number of distinct amounts and methods (NULL counts as a value) and the
    first and last arrival.  Only ids with two or more variants are returned.

    An id is in conflict when its least and greatest content differ, which the
    aggregation of the other measures tells as well.  The distinct counts, for
    which Spark copies every row, then run over the records of those few ids only.
    Both steps read the shuffle that makes the records distinct, so messages are
    parsed once; the filter on the id is the one that the join would add on its
    side, stated for both so that the shuffle can be shared.
    """
    rest = [c for c in PAYMENT_COLUMNS if c != "transaction_id"]
    records = (
        validate(messages, *MESSAGE_KEY, "arrival_ts")
        .where(F.col("reason").isNull() & F.col("transaction_id").isNotNull())
        .select("transaction_id", F.struct(*ORDER).alias("sent"), F.struct(*rest).alias("content"))
        .distinct()
    )
    per_id = (
        records.groupBy("transaction_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min(F.struct("sent", "content")).alias("w"),
            F.min("content.amount").alias("min_amount"),
            F.max("content.amount").alias("max_amount"),
            F.max("sent.arrival_ts").alias("last_arrival"),
            F.min("content").alias("least"),
            F.max("content").alias("greatest"),
        )
        .where(~F.col("least").eqNullSafe(F.col("greatest")))
        .drop("least", "greatest")
    )
    # One-field structs, so that NULL counts as a value.
    variants = records.join(per_id, "transaction_id").groupBy(*per_id.columns).agg(
        F.count_distinct("content").alias("variants"),
        F.count_distinct(F.struct("content.amount")).alias("amount_variants"),
        F.count_distinct(F.struct("content.auth_method")).alias("auth_method_variants"),
    )
    return variants.select(
        "transaction_id",
        "copies",
        "variants",
        F.col("w.sent.partition_no").alias("winner_partition_no"),
        F.col("w.sent.record_offset").alias("winner_record_offset"),
        F.col("w.content.amount").alias("winning_amount"),
        F.col("w.content.auth_method").alias("winning_auth_method"),
        "min_amount",
        "max_amount",
        "amount_variants",
        "auth_method_variants",
        F.col("w.sent.arrival_ts").alias("first_arrival"),
        "last_arrival",
    )


def unrecovered_rejects(messages: DataFrame, payments: DataFrame) -> DataFrame:
    """Refused payments whose id no accepted message and no stored payment carries.

    Per transaction_id of records refused for their amount or event time:
    ``refusals`` (distinct records), the first and last arrival and the reasons
    in ascending order.  Records refused earlier in the parse name no payment.

    An accepted record only has to show that its id got through, so its key and
    arrival are blanked and all accepted copies of an id collapse before the
    first shuffle.  The stored ledger is asked only about the ids left over.
    """
    refused = F.col("reason").isNotNull()
    records = (
        validate(messages, *MESSAGE_KEY, "arrival_ts", fields=[], raw_id=True)
        .where(F.col("reason").isNull() | F.col("reason").isin("bad_amount", "bad_event_time"))
        .select(
            F.col("raw_transaction_id").alias("transaction_id"),
            "reason",
            *[F.when(refused, F.col(c)).alias(c) for c in ORDER],
        )
        .distinct()
    )
    per_id = records.groupBy("transaction_id").agg(
        F.bool_or(F.col("reason").isNull()).alias("_accepted"),
        F.count("reason").alias("refusals"),
        F.min("arrival_ts").alias("first_arrival"),
        F.max("arrival_ts").alias("last_arrival"),
        F.sort_array(F.collect_set("reason")).alias("reasons"),
    )
    return new_payments(per_id.where(~F.col("_accepted")).drop("_accepted"), payments)


def ledger_content_audit(messages: DataFrame, payments: DataFrame) -> DataFrame:
    """Stored payments whose content equals none of their accepted messages.

    A stored row comes from one of its messages and never changes, so a row that
    matches none of them was altered after it was written.  Per such payment:
    the number of its messages, the key of the first one (by arrival_ts,
    partition_no, record_offset) and the columns in which it differs from that
    one.  NULL equals NULL.  Payments without an accepted message are left out.

    Both tables are stacked and grouped by id and content, where a stored row
    meets exactly the messages that equal it; the second grouping, by id, only
    adds up those groups.  So no join is needed, and an id sent very many times
    is reduced inside each map task.
    """
    rest = [c for c in PAYMENT_COLUMNS if c != "transaction_id"]
    content = F.struct(*rest).alias("content")
    sent = (
        validate(messages, *MESSAGE_KEY, "arrival_ts")
        .where(F.col("reason").isNull())
        .select("transaction_id", content, F.struct(*ORDER).alias("sent"))
        .distinct()
    )
    stored = payments.select("transaction_id", content, F.lit(None).cast(sent.schema["sent"].dataType).alias("sent"))
    per_content = (
        sent.unionByName(stored)
        .groupBy("transaction_id", "content")
        .agg(
            F.count("sent").alias("n"),
            F.min("sent").alias("first_sent"),
            F.bool_or(F.col("sent").isNull()).alias("is_stored"),
        )
    )
    per_id = per_content.groupBy("transaction_id").agg(
        F.sum("n").alias("messages"),
        F.bool_or(F.col("is_stored") & (F.col("n") > 0)).alias("matched"),
        F.max(F.when(F.col("is_stored"), F.col("content"))).alias("stored"),
        F.min(F.when(F.col("n") > 0, F.struct("first_sent", "content"))).alias("first"),
    )
    differs = [F.when(~F.col(f"stored.{c}").eqNullSafe(F.col(f"first.content.{c}")), F.lit(c)) for c in rest]
    return per_id.where(F.col("stored").isNotNull() & (F.col("messages") > 0) & ~F.col("matched")).select(
        "transaction_id",
        "messages",
        F.col("first.first_sent.partition_no").alias("partition_no"),
        F.col("first.first_sent.record_offset").alias("record_offset"),
        F.array_compact(F.array(*differs)).alias("differs"),
    )
