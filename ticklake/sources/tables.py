"""Readers of the landing tables, each with its declared schema.

A landing folder holds one Parquet table per name (``<folder>/<name>.parquet``). Reading
with a declared schema means no inference pass over the files, and a file whose columns
drift from the declaration fails loudly instead of changing every downstream type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticklake.schemas import MESSAGE_SCHEMA, REGISTRY_LOG_SCHEMA, SCHEMA_VERSIONS_SCHEMA
from pyspark.sql import types as T

# Columns of the bronze layer written by an earlier consumer run (no raw payload).
STORED_BRONZE_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("schema_version", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("bid", T.DoubleType()),
    T.StructField("ask", T.DoubleType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("event_timestamp", T.StringType()),
    T.StructField("producer_id", T.StringType()),
    T.StructField("analyst_rating", T.StringType()),
    T.StructField("market_cap_billions", T.DoubleType()),
    T.StructField("kafka_timestamp", T.TimestampType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("_ingested_at", T.TimestampType()),
    T.StructField("_batch_id", T.LongType()),
    T.StructField("_pipeline", T.StringType()),
])


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Raw broker messages: ``key, value, topic, partition, offset, timestamp``."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(table_path(folder, "tick_messages"))


def read_stored_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """The bronze layer appended by an earlier consumer run, replayed batches included."""
    return spark.read.schema(STORED_BRONZE_SCHEMA).parquet(table_path(folder, "bronze_ticks"))


def read_registry_log(spark: SparkSession, folder: str) -> DataFrame:
    """The old registry's exported evolution log, all text as stored."""
    return spark.read.schema(REGISTRY_LOG_SCHEMA).parquet(table_path(folder, "registry_log"))


def read_schema_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The old registry's exported schema versions, all text as stored."""
    return spark.read.schema(SCHEMA_VERSIONS_SCHEMA).parquet(table_path(folder, "schema_versions"))
