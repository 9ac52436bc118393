"""The monitoring reports as runnable jobs over a folder of stored tables.

Each job takes the Spark session and the folder holding ``payments.parquet``
and ``tps_metrics.parquet`` and returns a lazy DataFrame.  Beside each job is
the same report written as plain SQL over tables named like the stored
ones; the test suite runs that SQL in DuckDB and compares the results.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession

from paystream.functions.times import lookback_cutoff
from paystream.operators import metrics as metric_ops
from paystream.operators import reports as ops
from paystream.sources import tables

TimeArg = dt.datetime | str | None


def _payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.scan_payments(spark, tables.table_path(tables_dir, "payments"))


def _metrics(spark: SparkSession, tables_dir: str, from_ts: TimeArg | Column = None, to_ts: TimeArg = None) -> DataFrame:
    return tables.scan_tps_metrics(spark, tables.table_path(tables_dir, "tps_metrics"), from_ts, to_ts)


def scan_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored ledger, failing when its columns or types are not the declared ones."""
    return _payments(spark, tables_dir)


SCAN_PAYMENTS_SQL = "SELECT * FROM payments"


def scan_tps_metrics(spark: SparkSession, tables_dir: str, from_ts: TimeArg = None, to_ts: TimeArg = None) -> DataFrame:
    """Stored metric rows with from_ts <= ts < to_ts, schema-checked."""
    return _metrics(spark, tables_dir, from_ts, to_ts)


SCAN_TPS_METRICS_SQL = "SELECT * FROM tps_metrics"


def country_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time payment count and mean amount per country, busiest first."""
    return ops.country_stats(_payments(spark, tables_dir))


COUNTRY_STATS_SQL = """
SELECT country, count(*) AS tx_count, avg(amount)::DOUBLE AS avg_amount
FROM payments GROUP BY country
ORDER BY tx_count DESC, country ASC NULLS LAST
"""


def auth_method_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time payment count and mean amount per authentication method."""
    return ops.auth_method_stats(_payments(spark, tables_dir))


AUTH_METHOD_STATS_SQL = """
SELECT auth_method, count(*) AS tx_count, avg(amount)::DOUBLE AS avg_amount
FROM payments GROUP BY auth_method
ORDER BY tx_count DESC, auth_method ASC NULLS LAST
"""


def country_method_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment count and mean amount per (country, authentication method)."""
    return ops.country_method_stats(_payments(spark, tables_dir))


COUNTRY_METHOD_STATS_SQL = """
SELECT country, auth_method, count(*) AS tx_count, avg(amount)::DOUBLE AS avg_amount
FROM payments GROUP BY country, auth_method
ORDER BY tx_count DESC, country ASC NULLS LAST, auth_method ASC NULLS LAST
"""


def payments_min_amount(spark: SparkSession, tables_dir: str, min_amount: str = "200") -> DataFrame:
    """Stored payments with amount >= min_amount, inspection columns, no order."""
    return ops.payments_min_amount(_payments(spark, tables_dir), min_amount)


PAYMENTS_MIN_AMOUNT_SQL = """
SELECT transaction_id, card_id, amount, country, auth_method, event_time
FROM payments WHERE amount >= 200
"""


def high_value_payments(spark: SparkSession, tables_dir: str, min_amount: str = "200", k: int = 100) -> DataFrame:
    """The k largest stored payments at or above min_amount."""
    return ops.high_value_payments(_payments(spark, tables_dir), min_amount, k)


HIGH_VALUE_PAYMENTS_SQL = """
SELECT transaction_id, card_id, amount, country, auth_method, event_time
FROM payments WHERE amount >= 200
ORDER BY amount DESC, transaction_id ASC LIMIT 100
"""


def recent_metrics(spark: SparkSession, tables_dir: str, as_of: TimeArg = None, lookback: str = "10 minutes") -> DataFrame:
    """Stored metric rows with ts >= as_of - lookback."""
    return ops.recent_metrics(_metrics(spark, tables_dir, lookback_cutoff(as_of, lookback)), as_of, lookback)


RECENT_METRICS_SQL = """
SELECT * FROM tps_metrics WHERE ts >= now() - INTERVAL 10 MINUTES
"""


def segment_metrics(
    spark: SparkSession, tables_dir: str, country: str = "DE", auth_method: str = "3DS", amount_bucket: str = "100+"
) -> DataFrame:
    """Stored metric rows of one segment, matched exactly."""
    return ops.segment_metrics(_metrics(spark, tables_dir), country, auth_method, amount_bucket)


SEGMENT_METRICS_SQL = """
SELECT * FROM tps_metrics WHERE country = 'DE' AND auth_method = '3DS' AND amount_bucket = '100+'
"""


def country_recent_total(spark: SparkSession, tables_dir: str, as_of: TimeArg = None, lookback: str = "10 minutes") -> DataFrame:
    """Recent message volume per country from the stored metrics, largest first."""
    return ops.country_recent_total(_metrics(spark, tables_dir, lookback_cutoff(as_of, lookback)), as_of, lookback)


COUNTRY_RECENT_TOTAL_SQL = """
SELECT country, sum(tps)::BIGINT AS total_tps_last_10_min
FROM tps_metrics WHERE ts >= now() - INTERVAL 10 MINUTES
GROUP BY country ORDER BY total_tps_last_10_min DESC, country ASC NULLS LAST
"""


def auth_bucket_recent_total(spark: SparkSession, tables_dir: str, as_of: TimeArg = None, lookback: str = "10 minutes") -> DataFrame:
    """Recent volume per (auth_method, amount_bucket) from the stored metrics."""
    return ops.auth_bucket_recent_total(_metrics(spark, tables_dir, lookback_cutoff(as_of, lookback)), as_of, lookback)


AUTH_BUCKET_RECENT_TOTAL_SQL = """
SELECT auth_method, amount_bucket, sum(tps)::BIGINT AS total_tps_last_10_min
FROM tps_metrics WHERE ts >= now() - INTERVAL 10 MINUTES
GROUP BY auth_method, amount_bucket
ORDER BY auth_method ASC NULLS LAST, amount_bucket ASC NULLS LAST
"""


def segment_per_minute(spark: SparkSession, tables_dir: str, as_of: TimeArg = None, lookback: str = "10 minutes") -> DataFrame:
    """Recent per-minute volume of the watched segment DE, 3DS, 100+."""
    return ops.segment_per_minute(_metrics(spark, tables_dir, lookback_cutoff(as_of, lookback)), as_of, lookback)


SEGMENT_PER_MINUTE_SQL = """
SELECT date_trunc('minute', ts) AS minute_bucket, sum(tps)::BIGINT AS tps_de_3ds_100plus
FROM tps_metrics
WHERE ts >= now() - INTERVAL 10 MINUTES AND country = 'DE' AND auth_method = '3DS' AND amount_bucket = '100+'
GROUP BY 1 ORDER BY 1
"""


def peak_second_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The busiest whole second of each country in the stored metrics."""
    return metric_ops.peak_second_by_country(_metrics(spark, tables_dir))


PEAK_SECOND_BY_COUNTRY_SQL = """
WITH per_second AS (
  SELECT country, date_trunc('second', ts) AS s, sum(tps)::BIGINT AS total
  FROM tps_metrics GROUP BY country, date_trunc('second', ts)
)
SELECT country, arg_max(s, (total, -epoch_us(s))) AS peak_ts, max(total) AS peak_tps
FROM per_second GROUP BY country
"""


def segment_minute_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute volume of every segment over the whole stored history."""
    return metric_ops.segment_minute_totals(_metrics(spark, tables_dir))


SEGMENT_MINUTE_TOTALS_SQL = """
SELECT date_trunc('minute', ts) AS minute_bucket, country, auth_method, amount_bucket, sum(tps)::BIGINT AS tps
FROM tps_metrics GROUP BY ALL
"""


def amount_bucket_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country, stored volume per amount band and its share of the country's volume."""
    return metric_ops.amount_bucket_mix(_metrics(spark, tables_dir))


AMOUNT_BUCKET_MIX_SQL = """
WITH per AS (SELECT country, amount_bucket, sum(tps)::BIGINT AS messages FROM tps_metrics GROUP BY ALL)
SELECT country, amount_bucket, messages, messages / nullif(sum(messages) OVER (PARTITION BY country), 0) AS share
FROM per
"""


def merchant_concentration(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per day, the k busiest merchants of the ledger and their share of the day."""
    return ops.merchant_concentration(_payments(spark, tables_dir), k)


MERCHANT_CONCENTRATION_SQL = """
WITH per AS (
  SELECT CAST(floor(epoch(event_time) / 86400) AS INTEGER) AS d, merchant_id,
         count(*) AS payments, sum(amount) AS amount
  FROM payments GROUP BY ALL
),
days AS (SELECT d, sum(payments) AS day_payments, sum(amount) AS day_amount FROM per GROUP BY d),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY d ORDER BY payments DESC, merchant_id ASC NULLS LAST) AS rank
  FROM per
)
SELECT DATE '1970-01-01' + r.d AS day, CAST(r.rank AS INTEGER) AS rank, r.merchant_id, r.payments, r.amount,
       r.payments / days.day_payments AS payment_share,
       CASE WHEN days.day_amount <> 0 THEN CAST(r.amount / days.day_amount AS DOUBLE) END AS amount_share
FROM ranked r JOIN days ON r.d IS NOT DISTINCT FROM days.d
WHERE r.rank <= 10
"""


def card_velocity(spark: SparkSession, tables_dir: str, min_payments: int = 3) -> DataFrame:
    """Cards with at least ``min_payments`` ledger payments in one event-time minute."""
    return ops.card_velocity(_payments(spark, tables_dir), min_payments)


CARD_VELOCITY_SQL = """
SELECT card_id, date_trunc('minute', event_time) AS minute_bucket, count(*) AS payments, sum(amount) AS amount,
       count(DISTINCT merchant_id) AS merchants, count(DISTINCT country) AS countries,
       min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM payments
WHERE card_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY 1, 2
HAVING count(*) >= 3
"""


def card_country_jumps(spark: SparkSession, tables_dir: str, max_gap: dt.timedelta = dt.timedelta(minutes=10)) -> DataFrame:
    """Stored payments made in another country within ``max_gap`` of the card's previous payment."""
    return ops.card_country_jumps(_payments(spark, tables_dir), max_gap)


CARD_COUNTRY_JUMPS_SQL = """
WITH placed AS (
  SELECT transaction_id, card_id, event_time, country,
         lag(transaction_id) OVER w AS previous_transaction_id,
         lag(event_time) OVER w AS previous_event_time,
         lag(country) OVER w AS previous_country
  FROM payments
  WHERE card_id IS NOT NULL AND country IS NOT NULL AND event_time IS NOT NULL
  WINDOW w AS (PARTITION BY card_id ORDER BY event_time, transaction_id)
)
SELECT * FROM placed
WHERE upper(trim(country, ' ')) <> upper(trim(previous_country, ' '))
  AND event_time <= previous_event_time + INTERVAL 10 MINUTES
"""


def common_purchase_points(spark: SparkSession, tables_dir: str, max_gap: dt.timedelta = dt.timedelta(minutes=10)) -> DataFrame:
    """Merchants where cards that later jumped between countries had paid before: where they may have been copied."""
    return ops.common_purchase_points(_payments(spark, tables_dir), max_gap)


COMMON_PURCHASE_POINTS_SQL = f"""
WITH alarms AS (SELECT card_id, min(event_time) AS alarm FROM ({CARD_COUNTRY_JUMPS_SQL}) GROUP BY card_id),
visits AS (
  SELECT merchant_id, card_id, event_time, coalesce(event_time < alarm, false) AS early
  FROM payments LEFT JOIN alarms USING (card_id)
  WHERE card_id IS NOT NULL AND merchant_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT merchant_id, count(DISTINCT card_id) FILTER (early) AS suspect_cards, count(DISTINCT card_id) AS cards,
       count(DISTINCT card_id) FILTER (early) / count(DISTINCT card_id) AS share,
       min(event_time) FILTER (early) AS first_payment, max(event_time) FILTER (early) AS last_payment
FROM visits GROUP BY merchant_id HAVING count(*) FILTER (early) > 0
"""


def segment_surges(spark: SparkSession, tables_dir: str, factor: int | float | str = 5, min_messages: int = 10) -> DataFrame:
    """Ten-minute windows in which a segment's stored volume leaps above its hour before."""
    return metric_ops.segment_surges(_metrics(spark, tables_dir), factor, min_messages)


SEGMENT_SURGES_SQL = """
WITH per AS (
  SELECT epoch_us(ts) // 600000000 AS slot, country, auth_method, amount_bucket, sum(tps)::BIGINT AS messages
  FROM tps_metrics GROUP BY ALL
),
based AS (
  SELECT *, coalesce(sum(messages) OVER (PARTITION BY country, auth_method, amount_bucket ORDER BY slot
                                         RANGE BETWEEN 6 PRECEDING AND 1 PRECEDING), 0)::BIGINT AS baseline_messages
  FROM per
)
SELECT to_timestamp(slot * 600) AS window_start, country, auth_method, amount_bucket, messages, baseline_messages
FROM based
WHERE messages >= 10 AND messages * 6 >= 5 * baseline_messages AND slot >= (SELECT min(slot) FROM per) + 6
"""


def metric_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Print one console line per stored metric row, as the metrics job does, and return the lines."""
    lines = metric_ops.metric_log_lines(_metrics(spark, tables_dir))
    metric_ops.print_lines(lines)
    return lines


METRIC_LOG_LINES_SQL = """
SELECT id,
  'INSERTED ts=' || coalesce(
      strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S')
      || CASE WHEN epoch_us(ts) % 1000000 = 0 THEN ''
              ELSE '.' || lpad(CAST(epoch_us(ts) % 1000000 AS VARCHAR), 6, '0') END, 'None')
  || ' country=' || coalesce(country, 'None')
  || ' auth=' || coalesce(auth_method, 'None')
  || ' bucket=' || coalesce(amount_bucket, 'None')
  || ' tps=' || coalesce(CAST(tps AS VARCHAR), 'None') AS line
FROM tps_metrics
"""
