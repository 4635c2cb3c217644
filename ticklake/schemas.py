"""Schemas and fixed names of the tick feed.

The feed carries flat JSON tick events. Version v1 has ten fields and v2 adds two;
every field is optional on the wire, so every decoded column is nullable.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The twelve payload fields, in wire order, with their decoded Spark types.
TICK_FIELDS: list[tuple[str, T.DataType]] = [
    ("event_id", T.StringType()),
    ("schema_version", T.StringType()),
    ("symbol", T.StringType()),
    ("price", T.DoubleType()),
    ("volume", T.LongType()),
    ("bid", T.DoubleType()),
    ("ask", T.DoubleType()),
    ("exchange", T.StringType()),
    ("event_timestamp", T.StringType()),
    ("producer_id", T.StringType()),
    ("analyst_rating", T.StringType()),
    ("market_cap_billions", T.DoubleType()),
]
TICK_FIELD_NAMES: list[str] = [name for name, _ in TICK_FIELDS]

TICK_PAYLOAD_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in TICK_FIELDS])

# The baseline schema: the ten v1 fields, in their registered order.
BASELINE_FIELDS: list[str] = [
    "event_id", "schema_version", "symbol", "price", "volume",
    "bid", "ask", "exchange", "event_timestamp", "producer_id",
]

# Fields the event contract requires, in the order their errors are reported.
REQUIRED_FIELDS: list[str] = ["event_id", "symbol", "price", "event_timestamp"]

# Broker envelope of one message, as a topic source hands it over.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
])

# Constant texts written into the layers.
REJECT_REASON = "null or invalid symbol/price"
PIPELINE_LABEL = "spark-streaming-v1"

# Length of one micro-batch of the consumer's processing-time trigger.
TRIGGER_SECONDS = 10

# Columns of each layer as stored.
DECODED_COLUMNS: list[str] = TICK_FIELD_NAMES + ["kafka_timestamp", "partition", "offset", "batch_id"]
BRONZE_COLUMNS: list[str] = TICK_FIELD_NAMES + [
    "kafka_timestamp", "partition", "offset", "_raw", "_batch_id", "_pipeline", "_ingested_at",
]
SILVER_COLUMNS: list[str] = TICK_FIELD_NAMES + [
    "kafka_timestamp", "partition", "offset", "spread", "mid_price", "event_ts", "batch_id",
    "_processed_at",
]
DLQ_COLUMNS: list[str] = DECODED_COLUMNS + ["_reason", "_raw", "_rejected_at"]

_ENVELOPE_FIELDS = [
    T.StructField("kafka_timestamp", T.TimestampType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
]

BRONZE_SCHEMA = T.StructType(
    list(TICK_PAYLOAD_SCHEMA.fields) + _ENVELOPE_FIELDS + [
        T.StructField("_raw", T.BinaryType(), True),
        T.StructField("_batch_id", T.LongType(), True),
        T.StructField("_pipeline", T.StringType(), True),
        T.StructField("_ingested_at", T.TimestampType(), True),
    ])

SILVER_SCHEMA = T.StructType(
    list(TICK_PAYLOAD_SCHEMA.fields) + _ENVELOPE_FIELDS + [
        T.StructField("spread", T.DoubleType(), True),
        T.StructField("mid_price", T.DoubleType(), True),
        T.StructField("event_ts", T.TimestampType(), True),
        T.StructField("batch_id", T.LongType(), True),
        T.StructField("_processed_at", T.TimestampType(), True),
    ])

DLQ_SCHEMA = T.StructType(
    list(TICK_PAYLOAD_SCHEMA.fields) + _ENVELOPE_FIELDS + [
        T.StructField("batch_id", T.LongType(), True),
        T.StructField("_reason", T.StringType(), True),
        T.StructField("_raw", T.BinaryType(), True),
        T.StructField("_rejected_at", T.TimestampType(), True),
    ])

LAYER_SCHEMAS = {"bronze": BRONZE_SCHEMA, "silver": SILVER_SCHEMA, "dlq": DLQ_SCHEMA}

# Schema of the exported registry tables.
REGISTRY_LOG_SCHEMA = T.StructType([
    T.StructField("id", T.LongType(), True),
    T.StructField("detected_at", T.StringType(), True),
    T.StructField("event_id", T.StringType(), True),
    T.StructField("change_type", T.StringType(), True),
    T.StructField("field_name", T.StringType(), True),
    T.StructField("details", T.StringType(), True),
])
SCHEMA_VERSIONS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType(), True),
    T.StructField("version", T.StringType(), True),
    T.StructField("fields", T.StringType(), True),
    T.StructField("registered_at", T.StringType(), True),
])
