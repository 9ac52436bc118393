"""Declared schemas of the topic envelope and the stored tables."""

from pyspark.sql.types import (
    BinaryType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TOPIC = "card-payments"

# Raw topic records as a stream reader delivers them.
ENVELOPE = StructType(
    [
        StructField("partition_no", IntegerType(), False),
        StructField("record_offset", LongType(), False),
        StructField("topic", StringType(), False),
        StructField("arrival_ts", TimestampType(), False),
        StructField("value", BinaryType(), True),
    ]
)

MONEY = DecimalType(18, 6)

# The ledger: one row per accepted payment, unique on transaction_id.
PAYMENTS = StructType(
    [
        StructField("transaction_id", StringType(), True),
        StructField("card_id", StringType(), True),
        StructField("amount", MONEY, True),
        StructField("currency", StringType(), True),
        StructField("merchant_id", StringType(), True),
        StructField("country", StringType(), True),
        StructField("device_id", StringType(), True),
        StructField("auth_method", StringType(), True),
        StructField("event_time", TimestampType(), True),
    ]
)
PAYMENT_COLUMNS = [f.name for f in PAYMENTS.fields]
TEXT_FIELDS = [f.name for f in PAYMENTS.fields if isinstance(f.dataType, StringType)]

# Per-second message counts, append only; several rows may share a second and key.
TPS_METRICS = StructType(
    [
        StructField("id", LongType(), True),
        StructField("ts", TimestampType(), True),
        StructField("country", StringType(), True),
        StructField("auth_method", StringType(), True),
        StructField("amount_bucket", StringType(), True),
        StructField("tps", IntegerType(), True),
    ]
)
DIMENSIONS = ["country", "auth_method", "amount_bucket"]

CONSUMER_OFFSETS = StructType(
    [
        StructField("group_id", StringType(), True),
        StructField("topic", StringType(), True),
        StructField("partition_no", IntegerType(), True),
        StructField("committed_offset", LongType(), True),
        StructField("committed_at", TimestampType(), True),
    ]
)

# Refused messages kept for inspection and replay.
QUARANTINE = StructType(
    [
        StructField("partition_no", IntegerType(), True),
        StructField("record_offset", LongType(), True),
        StructField("arrival_ts", TimestampType(), True),
        StructField("value", BinaryType(), True),
        StructField("transaction_id", StringType(), True),
        StructField("reason", StringType(), True),
    ]
)

# Offsets from first_offset up to, not including, end_offset of one topic partition.
READ_RANGES = StructType(
    [
        StructField("group_id", StringType(), True),
        StructField("partition_no", IntegerType(), True),
        StructField("first_offset", LongType(), True),
        StructField("end_offset", LongType(), True),
    ]
)

# Records of one topic partition that a job has counted, first to last offset.
OFFSET_RUNS = StructType(
    [
        StructField("partition_no", IntegerType(), True),
        StructField("first_offset", LongType(), True),
        StructField("last_offset", LongType(), True),
    ]
)

# Surrogate ids set aside for one appended part.
ID_RANGES = StructType([StructField("first_id", LongType(), True), StructField("last_id", LongType(), True)])

# Dimension values the metrics job writes for unusable messages.
PARSE_ERROR = "PARSE_ERROR"
UNKNOWN = "UNKNOWN"
# Amount bands of the metrics: below 50, below 100, the rest.
BUCKET_LOW, BUCKET_MID, BUCKET_HIGH = "0-50", "50-100", "100+"
BUCKET_EDGES = (50, 100)

# Rejection reasons of the ledger, in the order they are tested.
REASONS = ("bad_json", "missing_id", "bad_amount", "bad_event_time")

LEDGER_GROUP = "ledger-writer"
METRICS_GROUP = "tps-counter"
