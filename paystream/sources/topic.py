"""Readers and writers of the payment topic in its envelope form.

The envelope is what a stream reader delivers per record: partition_no,
record_offset, topic, arrival_ts (the producer's record time) and the value
bytes.  It can come from Kafka or from Parquet files holding those columns;
both give the same columns, so every job downstream is the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystream.schemas import ENVELOPE


def envelope_file_stream(
    spark: SparkSession,
    folder: str,
    glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Envelope records of the Parquet tables in ``folder`` that match ``glob`` as a stream, oldest file first.

    A table may be one file or a folder of part files.  A micro-batch takes whole files up to
    one of the two limits, and all that are there without a limit.
    """
    reader = spark.readStream.schema(ENVELOPE)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    elif max_bytes_per_trigger is not None:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{glob}").select(*[F.col(f.name) for f in ENVELOPE.fields])


def kafka_options(bootstrap_servers: str, topic: str, starting_offsets: str = "earliest") -> dict[str, str]:
    """Options of Spark's Kafka source for the payment topic.

    ``starting_offsets`` is ``earliest`` for the ledger writer (replay from
    the start) and ``latest`` for a metrics job that subscribes at the tail.
    A restarted query resumes from its checkpoint, whatever this says.
    """
    if starting_offsets not in ("earliest", "latest") and not starting_offsets.startswith("{"):
        raise ValueError("starting_offsets must be 'earliest', 'latest' or a JSON offset map")
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
    }


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Kafka source rows mapped onto the envelope columns."""
    return records.select(
        F.col("partition").cast("int").alias("partition_no"),
        F.col("offset").cast("long").alias("record_offset"),
        F.col("topic"),
        F.col("timestamp").cast("timestamp").alias("arrival_ts"),
        F.col("value"),
    )


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str, starting_offsets: str = "earliest") -> DataFrame:
    """The payment topic read from Kafka as an envelope stream (needs the Kafka connector)."""
    reader = spark.readStream.format("kafka")
    for key, value in kafka_options(bootstrap_servers, topic, starting_offsets).items():
        reader = reader.option(key, value)
    return from_kafka_records(reader.load())


def publish_to_kafka(encoded: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Send ``value`` rows to a Kafka topic, unkeyed (needs the Kafka connector)."""
    (
        encoded.select("value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )
