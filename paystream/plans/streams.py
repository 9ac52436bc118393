"""The stream jobs run over a folder of tables, each read as one stream.

The message table is read as a file stream from its earliest record and
processed until no input is left (``availableNow``), then the job returns
what its sink holds.  The same start functions run unchanged against Kafka
with a processing-time trigger.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paystream.operators.offsets import first_commit
from paystream.plans.ledger import stored_tables
from paystream.plans.topic import messages
from paystream.schemas import METRICS_GROUP
from paystream.session import configure_session
from paystream.sources.store import Store
from paystream.sources.topic import envelope_file_stream
from paystream.streaming import jobs
from paystream.streaming.supervisor import run_supervised

DRAIN = {"availableNow": True}
#: Message files that one micro-batch takes, so that neither its shuffles nor its state grow with the whole topic.
BATCH_BYTES = 64 << 30


def message_stream(
    spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = BATCH_BYTES
) -> DataFrame:
    """The folder's ``payment_messages`` table as an envelope stream, in micro-batches of bounded size."""
    configure_session(spark)
    return envelope_file_stream(spark, tables_dir, "payment_messages*.parquet", max_files_per_trigger, max_bytes_per_trigger)


def _drain(*queries) -> None:
    for query in queries:
        query.awaitTermination()
    for query in queries:
        if query.exception() is not None:
            raise query.exception()


def read_message_stream(spark: SparkSession, tables_dir: str, store: Store | None = None) -> DataFrame:
    """Copy the topic through a stream from its earliest record; return the copied records."""
    store = store or Store.fresh(spark, "read-stream")
    _drain(jobs.start_topic_copy(message_stream(spark, tables_dir), store, trigger=DRAIN))
    return jobs.topic_copy(store)


def ledger_ingest(spark: SparkSession, tables_dir: str, store: Store | None = None) -> DataFrame:
    """Stream the topic into the stored ledger; return the payments appended."""
    store = store or stored_tables(spark, tables_dir, "ledger-ingest")
    _drain(jobs.start_ledger_ingest(message_stream(spark, tables_dir), store, trigger=DRAIN))
    return jobs.ingested_payments(store)


def tps_metrics_stream_additive(
    spark: SparkSession, tables_dir: str, store: Store | None = None, echo: bool = False
) -> DataFrame:
    """Stream per-second partial counts into the metrics table; return their sums.

    With ``echo`` each written metric row is also printed as a log line.
    """
    store = store or Store.fresh(spark, "tps-additive")
    _drain(jobs.start_tps_additive(message_stream(spark, tables_dir), store, trigger=DRAIN, echo=echo))
    return jobs.summed_metrics(store)


def tps_metrics_from_tail(
    spark: SparkSession, tables_dir: str, start_ts: dt.datetime | str | None = None, store: Store | None = None
) -> DataFrame:
    """Run the metrics job as one that subscribed at the tail at ``start_ts``; return its summed counts.

    Messages that arrived before the start are skipped.  By default the job
    started when its consumer group first committed a position, and counts
    nothing if it never did.  Each appended row is printed as a log line.
    """
    store = store or stored_tables(spark, tables_dir, "tps-tail")
    start = first_commit(store.offsets().read(), METRICS_GROUP) if start_ts is None else F.lit(start_ts).cast("timestamp")
    arriving = message_stream(spark, tables_dir).where(F.col("arrival_ts") >= start)
    _drain(jobs.start_tps_additive(arriving, store, "tps-tail", trigger=DRAIN, echo=True))
    return jobs.summed_metrics(store)


def tps_metrics_stream_watermark(spark: SparkSession, tables_dir: str, store: Store | None = None) -> DataFrame:
    """Stream per-second counts emitted once per closed window; return the emitted rows."""
    store = store or Store.fresh(spark, "tps-watermark")
    _drain(jobs.start_tps_watermark(message_stream(spark, tables_dir), store, trigger=DRAIN))
    return spark.read.parquet(store.path("tps_windows"))


def dual_stream_run(spark: SparkSession, tables_dir: str, store: Store | None = None) -> DataFrame:
    """Run the ledger writer and the metrics job side by side from the one topic.

    Each query has its own checkpoint, and one that fails is restarted while the
    other runs on.  The result reports, per stream, the rows it appended and the
    micro-batches that wrote them.
    """
    store = store or stored_tables(spark, tables_dir, "dual-run")
    run_supervised(_both_streams(spark, tables_dir, store))
    return jobs.stream_outputs(store)


def _both_streams(spark: SparkSession, tables_dir: str, store: Store) -> dict[str, Callable[[], StreamingQuery]]:
    return {
        "ledger": lambda: jobs.start_ledger_ingest(message_stream(spark, tables_dir), store, trigger=DRAIN),
        "metrics": lambda: jobs.start_tps_additive(message_stream(spark, tables_dir), store, trigger=DRAIN),
    }


def supervised_streams(spark: SparkSession, tables_dir: str, store: Store | None = None) -> DataFrame:
    """Run both streams under supervision, then account for every message each of them read.

    Per stream: ``messages`` (distinct records), ``added`` (payments appended, or messages
    counted), ``refused`` (quarantined records) and ``repeated`` (accepted messages whose id was stored
    already or came in another message).  The three add up to ``messages``, also after failures and
    restarts, unless something was lost or written twice.
    """
    store = store or stored_tables(spark, tables_dir, "supervised")
    run_supervised(_both_streams(spark, tables_dir, store))
    return jobs.stream_account(store, messages(spark, tables_dir))
