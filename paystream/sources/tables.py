"""Batch readers of the stored tables with schema checks.

Tables are Parquet folders or files.  A reader fails rather than converting
when the stored columns or types differ from the declared schema, so that a
report never silently reads a table of another shape.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paystream.functions.times import slot
from paystream.schemas import CONSUMER_OFFSETS, ENVELOPE, PAYMENTS, TPS_METRICS


#: Folder column of a metrics table that is kept by day.
DAY = "day"
#: How the folder of a ledger kept in buckets ends; the number must be known to read it.
_BUCKETS = re.compile(r"-in-(\d+)-buckets/*$")


def table_path(tables_dir: str, name: str) -> str:
    """Location of a table kept as ``<name>.parquet`` in a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


class SchemaMismatch(ValueError):
    """Stored columns or types differ from the declared schema."""


def check_schema(found: StructType, declared: StructType, what: str) -> None:
    got = [(f.name, f.dataType.simpleString()) for f in found.fields]
    want = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    if got != want:
        raise SchemaMismatch(f"{what}: stored schema {got} differs from declared {want}")


def read_checked(spark: SparkSession, path: str, declared: StructType, what: str) -> DataFrame:
    """Read a Parquet table, failing when its schema is not the declared one."""
    df = spark.table(_bucketed(spark, path)) if _BUCKETS.search(path) else spark.read.parquet(path)
    check_schema(df.schema, declared, what)
    return df


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """The raw topic records (envelope columns) as a batch DataFrame.

    Decoding JSON is the costly step of every message job and runs in the task
    that reads the records, so ``spark.sql.files.maxPartitionBytes`` sets its
    parallelism.
    """
    return spark.read.parquet(path).select(*[F.col(f.name).cast(f.dataType) for f in ENVELOPE.fields])


def _bucketed(spark: SparkSession, path: str) -> str:
    """Name under which the session knows the ledger kept in buckets at ``path``.

    Spark takes buckets from its catalog only, so each session declares the folder once.
    """
    name = f"ledger_{hashlib.sha256(path.encode()).hexdigest()[:24]}"
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in PAYMENTS.fields)
    place = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet CLUSTERED BY (transaction_id) "
        f"SORTED BY (transaction_id) INTO {_BUCKETS.search(path)[1]} BUCKETS LOCATION '{place}'"
    )
    return name


def write_ledger_buckets(payments: DataFrame, folder: str, buckets: int) -> str:
    """Write payments below ``folder`` as a new ledger in buckets by transaction_id; return its path.

    ``scan_payments`` and stores read the path like any other ledger.  A join on transaction_id
    then takes the stored side as it lies, without a shuffle.
    """
    path = f"{folder.rstrip('/')}/payments-in-{buckets}-buckets"
    rows = payments.select(*[F.col(f.name).cast(f.dataType) for f in PAYMENTS.fields])
    if not rows.sparkSession.table(_bucketed(rows.sparkSession, path)).isEmpty():
        raise ValueError(f"{path} already holds a ledger")
    rows.repartition(buckets, "transaction_id").write.insertInto(_bucketed(rows.sparkSession, path))
    return path


def scan_payments(spark: SparkSession, path: str) -> DataFrame:
    """The stored ledger with its declared nine columns."""
    return read_checked(spark, path, PAYMENTS, "payments")


def scan_tps_metrics(
    spark: SparkSession,
    path: str,
    from_ts: dt.datetime | str | Column | None = None,
    to_ts: dt.datetime | str | Column | None = None,
) -> DataFrame:
    """Stored metric rows with from_ts <= ts < to_ts; an absent bound does not restrict.

    The bounds are plain column predicates, so they reach the Parquet scan as
    pushed filters and skip row groups outside the range.  Of a table kept by
    day (``write_metrics_by_day``), only the folders of the range's days are read.
    """
    df = spark.read.parquet(path)
    by_day = DAY in df.columns
    if from_ts is not None:
        start = F.lit(from_ts).cast("timestamp")
        df = df.where(F.col("ts") >= start)
        df = df.where(F.col(DAY) >= _day(start)) if by_day else df
    if to_ts is not None:
        end = F.lit(to_ts).cast("timestamp")
        df = df.where(F.col("ts") < end)
        df = df.where(F.col(DAY) <= _day(end)) if by_day else df
    df = df.drop(DAY)
    check_schema(df.schema, TPS_METRICS, "tps_metrics")
    return df


def _day(ts: Column) -> Column:
    """The UTC date of ts, whatever the session time zone is."""
    return F.date_from_unix_date(slot(ts, 86_400).cast("int"))


def write_metrics_by_day(metrics: DataFrame, path: str) -> None:
    """Write metric rows as a new table with one folder for each UTC day of ``ts``.

    The rows are first spread by time, so that a day has few files and a busy day several tasks.
    """
    columns = [F.col(f.name).cast(f.dataType) for f in TPS_METRICS.fields]
    placed = metrics.select(*columns, _day(F.col("ts")).alias(DAY))
    placed.repartitionByRange("ts").write.mode("errorifexists").partitionBy(DAY).parquet(path)


def read_offsets(spark: SparkSession, path: str) -> DataFrame:
    """The consumer groups' commit log."""
    return read_checked(spark, path, CONSUMER_OFFSETS, "consumer_offsets")
