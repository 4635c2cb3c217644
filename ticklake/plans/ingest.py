"""Layer jobs over the raw topic dump: decode, route, deduplicate, enrich.

Each job takes a session and the landing folder that holds ``tick_messages.parquet`` and
returns a DataFrame; nothing is collected. The stored-table versions of these layers are
written by the streaming consumer (``ticklake.streaming.consumer``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.functions.numbers import exact_sum, long_or_null
from ticklake.operators import ingest
from ticklake.schemas import DECODED_COLUMNS
from ticklake.session import job_dir, shared_dir
from ticklake.sinks.tables import replace_write
from ticklake.sources.tables import read_messages


def store(spark: SparkSession, rows: DataFrame, table: str, partition_by: list[str]) -> DataFrame:
    """Store ``rows`` as ``table`` under a new job folder and return the stored rows.

    The rows are checkpointed once to the shared folder, so the table and the returned
    rows hold the same values (processing times included) and the work is not redone. An empty set writes nothing.
    """
    shared_dir(spark)
    kept = rows.checkpoint(eager=True)
    if not kept.isEmpty():
        replace_write(kept, f"{job_dir(spark, table)}/{table}", 0, partition_by)
    return kept


def decoded(spark: SparkSession, folder: str, keep_raw: bool = False) -> DataFrame:
    return ingest.decode_messages(read_messages(spark, folder), keep_raw=keep_raw)


def decode_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Every message decoded into typed tick fields, broker metadata and batch number."""
    return decoded(spark, folder).select(*DECODED_COLUMNS)


def valid_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded ticks that pass the routing rule (a symbol and a positive price)."""
    return ingest.valid_ticks(decoded(spark, folder)).select(*DECODED_COLUMNS)


def rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Dead letter rows of the topic dump, computed without storing them."""
    return ingest.dead_letters(decoded(spark, folder, keep_raw=True))


def dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded messages failing the routing rule, with reason and raw payload; stored as
    the dead letter table (nothing is written when there are no rejects)."""
    return store(spark, ingest.dead_letters(decoded(spark, folder, keep_raw=True)), "dead_letters", [])


def dedupe_in_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Valid ticks with repeated event ids dropped per micro-batch, earliest arrival kept."""
    return ingest.dedupe_in_batch(ingest.valid_ticks(decoded(spark, folder))).select(*DECODED_COLUMNS)


def quote_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Spread and mid price of every valid tick."""
    valid = ingest.valid_ticks(decoded(spark, folder))
    return ingest.enrich_quotes(valid).select("partition", "offset", "bid", "ask", "spread", "mid_price")


def event_time_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Event timestamp text parsed to a UTC instant, NULL when unreadable."""
    return ingest.parse_event_time(decoded(spark, folder)).select(
        "partition", "offset", "event_timestamp", "event_ts")


def silver(spark: SparkSession, folder: str) -> DataFrame:
    """The silver rows of the whole topic dump (valid, deduplicated, enriched)."""
    return ingest.silver_layer(decoded(spark, folder))


def silver_layer(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned silver tick set, stored as a table partitioned by symbol."""
    return store(spark, silver(spark, folder), "silver", ["symbol"])


def bronze(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.bronze_layer(decoded(spark, folder, keep_raw=True))


def bronze_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Every decoded message with lineage columns and raw payload, stored as a table
    partitioned by exchange and schema version."""
    return store(spark, bronze(spark, folder), "bronze", ["exchange", "schema_version"])


def volume_by_exchange(spark: SparkSession, folder: str) -> DataFrame:
    """Traded volume and tick count per exact exchange text over silver ticks."""
    return exchange_volume(silver(spark, folder))


def exchange_volume(ticks: DataFrame) -> DataFrame:
    return (ticks.where("exchange is not null").groupBy("exchange")
            .agg(long_or_null(exact_sum("volume")).alias("total_volume"),
                 F.count(F.lit(1)).alias("n_ticks")))
