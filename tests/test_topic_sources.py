"""The topic readers: Kafka options, Kafka rows mapped onto the envelope, file streams."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from paystream.operators import ledger as ledger_ops
from paystream.operators import metrics as metric_ops
from paystream.schemas import ENVELOPE
from paystream.sources import topic as topic_source

UTC = dt.timezone.utc
KAFKA_ROWS = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"


def test_kafka_options_for_both_groups():
    earliest = topic_source.kafka_options("broker:9092", "card-payments")
    assert earliest == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "card-payments",
        "startingOffsets": "earliest",
        "failOnDataLoss": "true",
    }
    assert topic_source.kafka_options("b:1", "t", "latest")["startingOffsets"] == "latest"
    offsets = json.dumps({"t": {"0": 5}})
    assert topic_source.kafka_options("b:1", "t", offsets)["startingOffsets"] == offsets
    with pytest.raises(ValueError):
        topic_source.kafka_options("b:1", "t", "tail")


def test_kafka_rows_become_envelope_records(spark):
    # Made-up payment messages in the shape Spark's Kafka source delivers.
    t0 = dt.datetime(2026, 11, 27, 8, 0, 0, 250000, tzinfo=UTC)
    good = {
        "transaction_id": "t-1", "card_id": "4000000000000001", "amount": 12.5, "currency": "EUR",
        "merchant_id": "m-1", "country": "DE", "device_id": "d-1", "auth_method": "PIN",
        "event_time": "2026-11-27T08:00:00",
    }
    rows = [
        (None, json.dumps(good).encode(), "card-payments", 0, 7, t0, 0),
        (None, json.dumps(dict(good, amount=250)).encode(), "card-payments", 1, 3, t0 + dt.timedelta(seconds=1), 0),
        (None, b"{not json", "card-payments", 1, 4, t0 + dt.timedelta(seconds=1), 0),
    ]
    envelope = topic_source.from_kafka_records(spark.createDataFrame(rows, KAFKA_ROWS))
    assert [(f.name, f.dataType) for f in envelope.schema.fields] == [(f.name, f.dataType) for f in ENVELOPE.fields]
    ledger = ledger_ops.rebuild_ledger(envelope).collect()
    assert [(r.transaction_id, str(r.amount)) for r in ledger] == [("t-1", "12.500000")]
    counts = {(r.country, r.amount_bucket): r.tps for r in metric_ops.tps_per_second(envelope).collect()}
    assert counts == {("DE", "0-50"): 1, ("DE", "100+"): 1, ("PARSE_ERROR", "0-50"): 1}


def test_envelope_file_stream_has_the_declared_schema(spark, small):
    stream = topic_source.envelope_file_stream(spark, small, "payment_messages*.parquet")
    assert stream.isStreaming
    assert [f.name for f in stream.schema.fields] == [f.name for f in ENVELOPE.fields]
