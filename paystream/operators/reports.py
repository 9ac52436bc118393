"""The monitoring reports over the ledger and the metrics table.

Each report is one declarative plan: filters on stored columns reach the
Parquet scan, and every aggregate runs partially before its shuffle.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paystream.functions import times
from paystream.schemas import DIMENSIONS

INSPECTION_COLUMNS = ["transaction_id", "card_id", "amount", "country", "auth_method", "event_time"]
# The watched segment of the per-minute report.
WATCHED_SEGMENT = {"country": "DE", "auth_method": "3DS", "amount_bucket": "100+"}


def _ordered(df: DataFrame, measure: str | None, keys: list[str]) -> DataFrame:
    """Sort by measure descending (if given), then keys ascending with NULL last."""
    order: list[Column] = [F.col(measure).desc()] if measure else []
    order += [F.col(k).asc_nulls_last() for k in keys]
    return df.orderBy(*order)


def _mean(total: str, count: str) -> Column:
    """Exact decimal sum over count as a double, NULL without values."""
    return F.when(F.col(count) > 0, (F.col(total) / F.col(count)).cast("double"))


def _code(column: str) -> Column:
    """A country or method code without surrounding spaces, its ASCII letters in upper case."""
    return F.translate(F.trim(F.col(column)), ascii_lowercase, ascii_uppercase)


def payment_stats(payments: DataFrame, *keys: str) -> DataFrame:
    """tx_count (all rows) and avg_amount (non-NULL amounts, as double) per key.

    The mean is the exact decimal sum over the count, converted to double,
    so it does not depend on the order in which partial sums are merged.
    """
    stats = payments.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.sum("amount").alias("_sum"),
        F.count("amount").alias("_n"),
    )
    return _ordered(stats.select(*keys, "tx_count", _mean("_sum", "_n").alias("avg_amount")), "tx_count", list(keys))


def country_stats(payments: DataFrame) -> DataFrame:
    return payment_stats(payments, "country")


def auth_method_stats(payments: DataFrame) -> DataFrame:
    return payment_stats(payments, "auth_method")


def country_method_stats(payments: DataFrame) -> DataFrame:
    return payment_stats(payments, "country", "auth_method")


def payments_min_amount(payments: DataFrame, min_amount: str | float = "200") -> DataFrame:
    """Payments with amount >= min_amount, compared exactly as decimals at the threshold's own scale."""
    threshold = F.lit(Decimal(str(min_amount)))
    return payments.where(F.col("amount") >= threshold).select(*INSPECTION_COLUMNS)


def high_value_payments(payments: DataFrame, min_amount: str | float = "200", k: int = 100) -> DataFrame:
    """The k largest qualifying payments, ties by transaction_id (also at the cut).

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by a
    merge of k rows per partition, so only k rows per task reach the driver.
    """
    qualifying = payments_min_amount(payments, min_amount)
    return qualifying.orderBy(F.col("amount").desc(), F.col("transaction_id").asc()).limit(k)


def recent_metrics(
    metrics: DataFrame, as_of: dt.datetime | str | None = None, lookback: str = "10 minutes"
) -> DataFrame:
    """Metric rows with ts >= as_of - lookback (no upper bound)."""
    return metrics.where(F.col("ts") >= times.lookback_cutoff(as_of, lookback))


def segment_metrics(
    metrics: DataFrame, country: str = "DE", auth_method: str = "3DS", amount_bucket: str = "100+"
) -> DataFrame:
    """Rows of one segment, matched exactly; NULL never matches."""
    return metrics.where(
        (F.col("country") == country)
        & (F.col("auth_method") == auth_method)
        & (F.col("amount_bucket") == amount_bucket)
    )


def country_recent_total(metrics: DataFrame, as_of=None, lookback: str = "10 minutes") -> DataFrame:
    """Recent message volume per country, largest first."""
    totals = (
        recent_metrics(metrics, as_of, lookback)
        .groupBy("country")
        .agg(F.sum("tps").cast("bigint").alias("total_tps_last_10_min"))
    )
    return _ordered(totals, "total_tps_last_10_min", ["country"])


def auth_bucket_recent_total(metrics: DataFrame, as_of=None, lookback: str = "10 minutes") -> DataFrame:
    """Recent volume per (auth_method, amount_bucket), in key order."""
    totals = (
        recent_metrics(metrics, as_of, lookback)
        .groupBy("auth_method", "amount_bucket")
        .agg(F.sum("tps").cast("bigint").alias("total_tps_last_10_min"))
    )
    return _ordered(totals, None, ["auth_method", "amount_bucket"])


def segment_per_minute(
    metrics: DataFrame,
    as_of=None,
    lookback: str = "10 minutes",
    country: str = "DE",
    auth_method: str = "3DS",
    amount_bucket: str = "100+",
) -> DataFrame:
    """Recent per-minute volume of one segment, in time order."""
    rows = segment_metrics(recent_metrics(metrics, as_of, lookback), country, auth_method, amount_bucket)
    totals = rows.groupBy(times.minute_bucket(F.col("ts")).alias("minute_bucket")).agg(
        F.sum("tps").cast("bigint").alias("tps_de_3ds_100plus")
    )
    return totals.orderBy("minute_bucket")


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of an instant, whatever the session time zone is."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def merchant_concentration(payments: DataFrame, k: int = 10) -> DataFrame:
    """Per UTC day of event_time: the k merchants with most payments and their shares.

    One merchant can hold a large share of the traffic; this shows how much.
    Per (day, merchant_id): payments (rows) and amount (sum of non-NULL
    amounts); ranked by payments descending, then merchant_id ascending with
    NULL last; ``payment_share`` and ``amount_share`` are the merchant's
    part of the day's totals (amount_share NULL when the day's amount is
    NULL or zero).  A NULL event_time or merchant_id is a group of its own.

    The per-merchant counts are a partial aggregation, so a busy merchant is
    reduced map-side.  The rank filter ``row_number() <= k`` is planned by
    Spark as a window group limit that keeps at most k rows per day in every
    task before the shuffle on day, so no task gathers a whole day's
    merchants.
    """
    per_merchant = payments.groupBy(utc_day(F.col("event_time")).alias("day"), "merchant_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("amount").alias("amount"),
    )
    per_day = per_merchant.groupBy("day").agg(
        F.sum("payments").alias("day_payments"),
        F.sum("amount").alias("day_amount"),
    )
    rank = Window.partitionBy("day").orderBy(F.col("payments").desc(), F.col("merchant_id").asc_nulls_last())
    top = per_merchant.withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= F.lit(k))
    joined = top.join(per_day, top["day"].eqNullSafe(per_day["day"]), "inner")
    amount_share = F.when(F.col("day_amount") != 0, (F.col("amount") / F.col("day_amount")).cast("double"))
    return joined.select(
        top["day"].alias("day"),
        F.col("rank").cast("int").alias("rank"),
        "merchant_id",
        "payments",
        "amount",
        (F.col("payments") / F.col("day_payments")).alias("payment_share"),
        amount_share.alias("amount_share"),
    )


def card_velocity(payments: DataFrame, min_payments: int = 3) -> DataFrame:
    """Cards with at least ``min_payments`` ledger payments in one minute of event time.

    A card paying many times within a minute is the busy-card pattern that
    card monitoring watches.  Per (card_id, minute_bucket of event_time):
    payments, amount (sum of non-NULL amounts), distinct merchants and
    countries (NULL not counted), first and last event_time.  Payments
    without a card or an event time cannot be placed and are left out.

    Minutes are tumbling buckets, so the plan is one partial aggregation on
    (card, minute): a card holding a large share of the traffic is reduced
    map-side, and the threshold is applied after the merge.
    """
    placed = payments.where(F.col("card_id").isNotNull() & F.col("event_time").isNotNull())
    per_minute = placed.groupBy("card_id", times.minute_bucket(F.col("event_time")).alias("minute_bucket")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("amount").alias("amount"),
        F.count_distinct("merchant_id").alias("merchants"),
        F.count_distinct("country").alias("countries"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
    )
    return per_minute.where(F.col("payments") >= F.lit(min_payments))


def hourly_payment_profile(payments: DataFrame, home: str = "DE", min_amount: str | float = "200") -> DataFrame:
    """Per UTC hour of event_time: payments, those with a risk mark, and the mean amount.

    ``cross_border`` counts payments outside ``home``, ``unauthenticated`` those
    with method NONE (letter case and surrounding spaces do not matter, NULL
    counts in neither) and ``high_value`` those of ``min_amount`` or more.
    Payments without an event_time share one row with a NULL hour.
    """
    per_hour = payments.groupBy(times.slot(F.col("event_time"), 3600).alias("slot")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_if(_code("country") != F.lit(home)).alias("cross_border"),
        F.count_if(_code("auth_method") == F.lit("NONE")).alias("unauthenticated"),
        F.count_if(F.col("amount") >= F.lit(Decimal(str(min_amount)))).alias("high_value"),
        F.sum("amount").alias("_sum"),
        F.count("amount").alias("_n"),
    )
    return per_hour.select(
        times.slot_start(F.col("slot"), 3600).alias("hour"),
        "payments",
        "cross_border",
        "unauthenticated",
        "high_value",
        _mean("_sum", "_n").alias("avg_amount"),
    )


def merchant_settlement(payments: DataFrame) -> DataFrame:
    """Payments, refunds and the net amount due per merchant, UTC day of event_time and currency.

    A negative amount is a refund; an amount of NULL counts as ``unpriced`` only.  NULL is a
    group of its own in each of the three keys, so every payment is in exactly one row.  Amounts
    are added up inside each task first, however many payments a merchant has.
    """
    amount = F.col("amount")
    total = lambda amounts: F.coalesce(F.sum(amounts), F.lit(Decimal(0))).cast("decimal(28,6)")
    day = F.date_from_unix_date(times.slot(F.col("event_time"), 86_400).cast("int")).alias("settlement_date")
    return (
        payments.groupBy("merchant_id", day, "currency")
        .agg(
            F.count_if(amount >= 0).alias("payments"),
            F.count_if(amount < 0).alias("refunds"),
            F.count_if(amount.isNull()).alias("unpriced"),
            total(F.when(amount >= 0, amount)).alias("gross_amount"),
            total(F.when(amount < 0, -amount)).alias("refunded_amount"),
        )
        .withColumn("net_amount", (F.col("gross_amount") - F.col("refunded_amount")).cast("decimal(28,6)"))
    )


def volume_vs_day_before(metrics: DataFrame, moments: DataFrame) -> DataFrame:
    """Messages of each segment per UTC hour, beside those of the same hour 24 hours earlier.

    ``moments`` holds the ``ts`` of all metrics; hours after the last one, and hours less than a
    day after the first, are left out.  A segment has a row if it has messages in either hour.
    Every hourly sum is counted once for its own hour and once for the same hour of the next
    day, so no join is needed.
    """
    hour = times.slot(F.col("ts"), 3600)
    per_hour = metrics.groupBy(hour.alias("slot"), *DIMENSIONS).agg(F.sum("tps").cast("bigint").alias("n"))
    nothing = F.lit(0).cast("bigint")
    both = F.array(
        F.struct(F.col("slot"), F.col("n").alias("messages"), nothing.alias("messages_before")),
        F.struct((F.col("slot") + 24).alias("slot"), nothing.alias("messages"), F.col("n").alias("messages_before")),
    )
    compared = per_hour.select(*DIMENSIONS, F.inline(both)).groupBy("slot", *DIMENSIONS)
    compared = compared.agg(F.sum("messages").alias("messages"), F.sum("messages_before").alias("messages_before"))
    span = moments.agg((F.min(hour) + 24).alias("first"), F.max(hour).alias("last"))
    within = compared.join(F.broadcast(span), F.col("slot").between(F.col("first"), F.col("last")))  # span is one row
    ratio = F.try_divide(F.col("messages").cast("double"), F.col("messages_before").cast("double"))
    return within.select(times.slot_start(F.col("slot"), 3600).alias("hour"), *DIMENSIONS, "messages", "messages_before", ratio.alias("ratio"))


def card_country_jumps(payments: DataFrame, max_gap: dt.timedelta = dt.timedelta(minutes=10)) -> DataFrame:
    """Payments in another country than the same card's previous one, at most ``max_gap`` later.

    A card's payments are ordered by event_time, then transaction_id; those
    without a card, country or event time are passed over.  Countries are
    compared without letter case and surrounding spaces, and returned as stored.

    One card can hold a large share of all payments, so its history is cut into
    hours (or ``max_gap``, if longer).  Only payments within ``max_gap`` of the end
    of their hour can precede one of the next hour that matters, and just
    those are also copied there.  No task sorts a card's whole history.
    """
    gap = int(max_gap / dt.timedelta(microseconds=1))
    seconds = max(3600, -(-gap // 1_000_000))
    placed = payments.where(
        F.col("card_id").isNotNull() & F.col("country").isNotNull() & F.col("event_time").isNotNull()
    ).select("transaction_id", "card_id", "event_time", "country", times.slot(F.col("event_time"), seconds).alias("own"))
    left = (F.col("own") + 1) * F.lit(seconds * 1_000_000) - F.unix_micros("event_time")
    slots = F.when(left <= F.lit(gap), F.array(F.col("own"), F.col("own") + 1)).otherwise(F.array("own"))
    order = Window.partitionBy("card_id", "slot").orderBy("event_time", "transaction_id")
    previous = F.lag(F.struct("transaction_id", "event_time", "country", _code("country").alias("code"))).over(order)
    apart = F.unix_micros("event_time") - F.unix_micros("previous.event_time")
    return (
        placed.withColumn("slot", F.explode(slots))
        .withColumn("previous", previous)
        .where((F.col("slot") == F.col("own")) & (F.col("previous.code") != _code("country")) & (apart <= F.lit(gap)))
        .select(
            "transaction_id",
            "card_id",
            "event_time",
            "country",
            F.col("previous.transaction_id").alias("previous_transaction_id"),
            F.col("previous.event_time").alias("previous_event_time"),
            F.col("previous.country").alias("previous_country"),
        )
    )


#: Parts into which every card's payments are dealt before they meet the card's alarm.
CARD_PARTS = 16


def common_purchase_points(payments: DataFrame, max_gap: dt.timedelta = dt.timedelta(minutes=10)) -> DataFrame:
    """Merchants at which suspect cards had paid before their alarm, against all cards that paid there.

    A card is suspect if ``card_country_jumps`` reports it, and its alarm is the first such payment.
    Payments without a card, merchant or event time are passed over.  A card counts once per merchant.

    One card can have a large share of all payments.  They are dealt over ``CARD_PARTS`` parts, each
    with a copy of the alarms, which are few beside the payments; then each card's visits to a
    merchant are reduced to one row inside the tasks, before they are shuffled.
    """
    alarms = card_country_jumps(payments, max_gap).groupBy("card_id").agg(F.min("event_time").alias("alarm"))
    alarms = alarms.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(CARD_PARTS - 1))))
    placed = payments.where(F.col("card_id").isNotNull() & F.col("merchant_id").isNotNull() & F.col("event_time").isNotNull())
    part = F.pmod(F.hash("transaction_id"), F.lit(CARD_PARTS)).alias("part")
    early = F.when(F.col("event_time") < F.col("alarm"), F.col("event_time"))
    visits = placed.select("merchant_id", "card_id", "event_time", part).join(alarms, ["card_id", "part"], "left")
    visits = visits.groupBy("merchant_id", "card_id").agg(F.min(early).alias("first"), F.max(early).alias("last"))
    points = visits.groupBy("merchant_id").agg(
        F.count("first").alias("suspect_cards"),
        F.count(F.lit(1)).alias("cards"),
        (F.count("first") / F.count(F.lit(1))).alias("share"),
        F.min("first").alias("first_payment"),
        F.max("last").alias("last_payment"),
    )
    return points.where(F.col("suspect_cards") > 0)


def unusual_card_amounts(payments: DataFrame, factor: int | float = 5, min_history: int = 10) -> DataFrame:
    """Payments of at least ``factor`` times the mean that the same card paid before.

    A payment's history is every payment of its card with an earlier event_time; payments of the
    same instant are not in each other's history.  Only histories of ``min_history`` payments or
    more count.  Refunds, zero amounts and payments without a card, amount or event time are passed
    over, also as history.  Means are compared as exact decimals, whatever the currency.

    One card can have a large share of all payments, so no task sorts a card's whole history:
    payments are sorted within each hour of a card, and only the totals of its hours are added up
    in order.  Both steps read one shuffle by card and hour.  For that, the totals count the whole
    payment; if they read its amount alone, Spark would shuffle (and parse) the payments twice.
    """
    hour = times.slot(F.col("event_time"), 3600)
    usable = F.col("card_id").isNotNull() & hour.isNotNull() & (F.col("amount") > 0)
    paid = F.when(F.col("amount") > 0, F.struct("transaction_id", "event_time", "amount")).alias("paid")
    placed = payments.where(usable).select("card_id", hour.alias("hour"), paid).repartition("card_id", "hour")

    hours = placed.groupBy("card_id", "hour").agg(F.count("paid").alias("n"), F.sum("paid.amount").alias("total"))
    past_hours = Window.partitionBy("card_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("card_id", "hour", F.sum("n").over(past_hours).alias("n_before"), F.sum("total").over(past_hours).alias("before"))

    same_hour = Window.partitionBy("card_id", "hour").orderBy(F.unix_micros("paid.event_time")).rangeBetween(Window.unboundedPreceding, -1)
    within = placed.select("*", F.count("paid").over(same_hour).alias("n_within"), F.sum("paid.amount").over(same_hour).alias("within"))

    n = F.coalesce("n_before", F.lit(0)) + F.col("n_within")
    total = (F.coalesce("before", F.lit(0)) + F.coalesce("within", F.lit(0))).cast("decimal(28,6)")
    compared = within.join(hours, ["card_id", "hour"]).select("card_id", "paid.*", n.alias("n"), total.alias("total"))
    far_above = F.col("amount") * F.col("n").cast("decimal(18,0)") >= F.col("total") * F.lit(Decimal(str(factor)))
    return compared.where((F.col("n") >= F.lit(min_history)) & far_above).select(
        "transaction_id",
        "card_id",
        "event_time",
        "amount",
        F.col("n").alias("earlier_payments"),
        (F.col("total").cast("double") / F.col("n")).alias("usual_amount"),
    )
