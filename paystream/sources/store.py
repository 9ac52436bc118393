"""Writable tables of the pipeline: a stored base plus replay-safe appended parts.

A ``Table`` is read as the union of an optional base (an existing Parquet
table that is never rewritten) and a folder of appended parts.  Every write
names its batch tag and goes, in append mode, into a folder of its own
attempt (``batch_tag=<tag>/attempt=<id>``); only after that write has
committed is the (tag, attempt) pair appended to the table's commit log
(``_commits``).  Readers keep the first committed attempt of each tag, so:

* a partly written or failed attempt is never read;
* a batch replayed after its tag was committed is not written again (a
  replay computes the same rows), so nothing is added twice;
* nothing is ever deleted or overwritten.

``replace`` publishes a new complete version of a table the same way: the rows
are written as a part, and then one row in the version log (``_versions``) names
that part and the parts it stands for.  Readers take the latest version plus all
parts committed beside it.

Jobs that must not see their own earlier attempt read the table without
that tag.  Several writers may append to one table as long as their tags
differ.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType, TimestampType

from paystream.schemas import CONSUMER_OFFSETS, ID_RANGES, OFFSET_RUNS, PAYMENTS, QUARANTINE, READ_RANGES, TPS_METRICS
from paystream.session import new_run_dir
from paystream.sources.tables import read_checked

TAG = "batch_tag"
ATTEMPT = "attempt"
COMMITS = StructType(
    [
        StructField(TAG, StringType(), True),
        StructField(ATTEMPT, StringType(), True),
        StructField("committed_at", TimestampType(), True),
    ]
)
VERSIONS = StructType(
    [
        StructField(TAG, StringType(), True),
        StructField("covers", ArrayType(StringType()), True),
        StructField("published_at", TimestampType(), True),
    ]
)
#: How the tags of parts that are whole versions begin.
VERSION = "version-"


def read_parquet_or_none(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The Parquet data at ``path``, or None when nothing has been written there."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def staged_parquet(rows: DataFrame, folder: str) -> DataFrame:
    """Write ``rows`` to a new folder below ``folder`` and read them back."""
    path = f"{folder}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@dataclass
class Table:
    """A table read as ``base`` plus the parts appended below ``parts``."""

    spark: SparkSession
    schema: StructType
    parts: str
    base: str | None = None
    name: str = "table"

    def _parts_schema(self) -> StructType:
        return StructType(
            [*self.schema.fields, StructField(TAG, StringType(), True), StructField(ATTEMPT, StringType(), True)]
        )

    def _commits(self) -> DataFrame | None:
        """The commit log: one row per committed (batch_tag, attempt)."""
        return read_parquet_or_none(self.spark, f"{self.parts}/_commits", COMMITS)

    def is_committed(self, tag: str) -> bool:
        commits = self._commits()
        return commits is not None and not commits.where(F.col(TAG) == F.lit(tag)).isEmpty()

    def tags(self) -> list[str]:
        """The tags of all committed parts."""
        commits = self._commits()
        return [] if commits is None else [r[TAG] for r in commits.select(TAG).distinct().collect()]

    def tags_since(self, moment: dt.datetime, not_from: str) -> list[str]:
        """Tags committed at ``moment`` or later, without those that begin with ``not_from``."""
        commits = self._commits()
        if commits is None:
            return []
        found = commits.where((F.col("committed_at") >= F.lit(moment)) & ~F.col(TAG).startswith(not_from))
        return [r[TAG] for r in found.select(TAG).distinct().collect()]

    def _version(self) -> Row | None:
        """The latest version's log row, or None if the table was never replaced."""
        log = read_parquet_or_none(self.spark, f"{self.parts}/_versions", VERSIONS)
        return None if log is None else log.orderBy(F.desc("published_at"), F.desc(TAG)).first()

    def replace(self, rows: DataFrame, covers: list[str]) -> str:
        """Publish ``rows`` as the whole table in place of the base and the parts in ``covers``.

        Take ``covers`` from ``tags()`` before reading the rows to merge; parts
        committed later are kept.  Returns the version's tag.
        """
        tag = f"{VERSION}{uuid.uuid4().hex}"
        self.append(rows, tag)
        names = F.array(*[F.lit(t) for t in covers]).cast("array<string>")
        log = self.spark.range(1).select(F.lit(tag).alias(TAG), names.alias("covers"), F.current_timestamp().alias("published_at"))
        log.write.mode("append").parquet(f"{self.parts}/_versions")
        return tag

    def read_parts(self, exclude_tag: str | None = None, covered: bool = False) -> DataFrame | None:
        """Appended rows of committed attempts with their batch_tag, or None before any commit.

        Parts that the latest version stands for are left out unless ``covered``.

        The commit log holds one row per batch; the semi join on the two
        partition columns lets Spark prune the folders of other attempts.
        """
        commits = self._commits()
        if commits is None:
            return None
        first = commits.groupBy(TAG).agg(F.min_by(ATTEMPT, F.struct("committed_at", ATTEMPT)).alias(ATTEMPT))
        if not covered:
            version = self._version()
            current = F.lit(False) if version is None else F.col(TAG) == F.lit(version[TAG])
            replaced = F.col(TAG).startswith(VERSION)
            if version is not None and version["covers"]:
                replaced = replaced | F.col(TAG).isin(version["covers"])
            first = first.where(current | ~replaced)
        if exclude_tag is not None:
            first = first.where(F.col(TAG) != F.lit(exclude_tag))
        parts = read_parquet_or_none(self.spark, self.parts, self._parts_schema())
        if parts is None:
            return None
        return parts.join(first, [TAG, ATTEMPT], "left_semi").drop(ATTEMPT)

    def pieces(self, exclude_tag: str | None = None) -> list[DataFrame]:
        """What the table consists of: its base (schema-checked) unless a version replaced it, then the parts."""
        base = self.base is not None and self._version() is None
        found = [read_checked(self.spark, self.base, self.schema, self.name)] if base else []
        parts = self.read_parts(exclude_tag)
        return found if parts is None else [*found, parts.drop(TAG)]

    def read(self, exclude_tag: str | None = None) -> DataFrame:
        """All rows: the latest version, or else the base, and every part beside it."""
        return reduce(DataFrame.unionByName, self.pieces(exclude_tag) or [self.spark.createDataFrame([], self.schema)])

    def append(self, rows: DataFrame, tag: str) -> None:
        """Write ``rows`` as the part named ``tag``, unless that tag is already committed.

        The rows go to a new attempt folder in append mode; the attempt is
        recorded in the commit log once the write has committed.
        """
        if self.is_committed(tag):
            return
        attempt = uuid.uuid4().hex
        (
            rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
            .withColumn(TAG, F.lit(tag))
            .withColumn(ATTEMPT, F.lit(attempt))
            .write.mode("append")
            .partitionBy(TAG, ATTEMPT)
            .parquet(self.parts)
        )
        commit = self.spark.range(1).select(
            F.lit(tag).alias(TAG), F.lit(attempt).alias(ATTEMPT), F.current_timestamp().alias("committed_at")
        )
        commit.write.mode("append").parquet(f"{self.parts}/_commits")

    def read_tag(self, *tags: str) -> DataFrame:
        """The rows of one or more appended parts."""
        parts = self.read_parts(covered=True)
        if parts is None:
            return self.spark.createDataFrame([], self.schema)
        return parts.where(F.col(TAG).isin(*tags)).drop(TAG)


@dataclass
class Store:
    """The folder where a pipeline keeps its ledger, metrics, rejects and progress.

    ``payments_base`` and ``metrics_base`` name existing tables that the
    store's jobs read but never rewrite; new rows go below ``root``.
    """

    spark: SparkSession
    root: str
    payments_base: str | None = None
    metrics_base: str | None = None
    offsets_base: str | None = None

    @classmethod
    def fresh(cls, spark: SparkSession, name: str, **bases: str | None) -> "Store":
        """A store in a new folder below the session's checkpoint root."""
        return cls(spark, new_run_dir(spark, name), **bases)

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def payments(self) -> Table:
        return Table(self.spark, PAYMENTS, self.path("payments"), self.payments_base, "payments")

    def metrics(self) -> Table:
        return Table(self.spark, TPS_METRICS, self.path("tps_metrics"), self.metrics_base, "tps_metrics")

    def quarantine(self) -> Table:
        return Table(self.spark, QUARANTINE, self.path("quarantine"), None, "quarantine")

    def ranges(self) -> Table:
        """Offset ranges that a restarted job has set out to read, under the tag it writes with."""
        return Table(self.spark, READ_RANGES, self.path("read_ranges"), None, "read_ranges")

    def counted(self) -> Table:
        """Runs of offsets that the metrics stream has counted."""
        return Table(self.spark, OFFSET_RUNS, self.path("counted_offsets"), None, "counted_offsets")

    def metric_ids(self) -> Table:
        """Ranges of ids set aside for appended metrics, under the tags of their parts."""
        return Table(self.spark, ID_RANGES, self.path("metric_ids"), None, "metric_ids")

    def offsets(self) -> Table:
        return Table(self.spark, CONSUMER_OFFSETS, self.path("consumer_offsets"), self.offsets_base, "consumer_offsets")

    def checkpoint(self, query: str) -> str:
        """Checkpoint folder of one streaming query of this store."""
        return self.path(f"_checkpoints/{query}")
