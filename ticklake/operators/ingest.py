"""The ingest operators: decode, route, deduplicate, enrich.

Each is a pure ``DataFrame -> DataFrame`` function, so the same code serves a batch
backfill over a whole topic dump and each micro-batch of the streaming consumer.

Arrival order is the total order ``(kafka_timestamp, partition, offset)``; within a topic,
``(partition, offset)`` names one message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklake.functions.payload import batch_id_of, typed_payload
from ticklake.functions.timeparse import parse_iso_instant
from ticklake.schemas import (
    DECODED_COLUMNS,
    PIPELINE_LABEL,
    REJECT_REASON,
    TICK_FIELD_NAMES,
)

ARRIVAL_ORDER = ["kafka_timestamp", "partition", "offset"]


def spread_for_parse(messages: DataFrame) -> DataFrame:
    """Spread messages over at least one partition per core before the JSON parse.

    Parsing is the costliest step per message. A scan of a few large files, or a small
    micro-batch, can yield fewer partitions than cores, which would parse on a few
    threads. Such inputs are redistributed round-robin; an input that already has enough
    partitions (any large one) is left as it is and pays no extra shuffle.
    """
    cores = messages.sparkSession.sparkContext.defaultParallelism
    if messages.rdd.getNumPartitions() < cores:
        return messages.repartition(cores)
    return messages


def decode_messages(messages: DataFrame, keep_raw: bool = True, keep: list[str] | None = None, spread: bool = True) -> DataFrame:
    """Decode broker messages into typed ticks; one row per message, none lost.

    Input columns: ``value, partition, offset, timestamp``. Output: the twelve payload
    fields, ``kafka_timestamp, partition, offset``, ``batch_id`` (the 10-second trigger
    window of the broker time) and, with ``keep_raw``, ``_raw`` (the value bytes). Further
    columns of ``messages`` that ``keep`` names stay as they are. Messages that are already dealt
    out over the cores need no ``spread``: to count the partitions of a shuffle runs that shuffle.
    """
    # inline(array(struct)) turns the parsed struct into columns through one Generate: the
    # payload is parsed once per message, and later filters on payload fields cannot be
    # pushed below it into a second parse.
    carried = [F.col("timestamp").alias("kafka_timestamp"), F.col("partition"), F.col("offset"),
               batch_id_of(F.col("timestamp")).alias("batch_id")]
    if keep_raw:
        carried.append(F.col("value").alias("_raw"))
    carried += keep or []
    messages = spread_for_parse(messages) if spread else messages
    parsed = messages.select(F.inline(F.array(typed_payload(F.col("value")))), *carried)
    return parsed.select(*TICK_FIELD_NAMES, *[c for c in DECODED_COLUMNS[len(TICK_FIELD_NAMES):]],
                         *(["_raw"] if keep_raw else []), *(keep or []))


def routing_rule(symbol: Column | None = None, price: Column | None = None) -> Column:
    """The routing rule: a symbol and a positive price. Never NULL.

    NaN and +Infinity count as positive. An empty or odd-cased symbol, a missing id or
    timestamp, and a crossed quote do not matter here.
    """
    symbol = F.col("symbol") if symbol is None else symbol
    price = F.col("price") if price is None else price
    return F.coalesce(symbol.isNotNull() & price.isNotNull() & (price > F.lit(0.0)), F.lit(False))


def valid_ticks(decoded: DataFrame) -> DataFrame:
    """Rows that pass the routing rule, values unchanged."""
    return decoded.filter(routing_rule())


def dead_letters(decoded: DataFrame, rejected_at: Column | None = None) -> DataFrame:
    """Rows that fail the routing rule, including those whose test involves NULL.

    Adds ``_reason`` and ``_rejected_at``; ``_raw`` must already be present.
    """
    rejected_at = F.current_timestamp() if rejected_at is None else rejected_at
    return (decoded.filter(~routing_rule())
            .select(*DECODED_COLUMNS,
                    F.lit(REJECT_REASON).alias("_reason"),
                    F.col("_raw"),
                    rejected_at.alias("_rejected_at")))


def first_arrival_flag(batch_col: str = "batch_id", key_col: str = "event_id",
                       order: list[str] | None = None) -> Column:
    """True on the earliest arrival of each ``(batch, key)``; all NULL keys are one key."""
    order = ARRIVAL_ORDER if order is None else order
    w = Window.partitionBy(batch_col, key_col).orderBy(*order)
    return F.row_number().over(w) == 1


def dedupe_in_batch(valid: DataFrame, batch_col: str = "batch_id") -> DataFrame:
    """Keep the earliest arrival per event id within each micro-batch.

    Ids restart when a feed restarts, so the scope is the batch, never the table. The
    ``row_number() == 1`` filter plans as a window group limit, which keeps only the first
    row of each group inside every map task before the shuffle, so a hot id (or the NULL
    id) does not send all its rows to one task.
    """
    w = Window.partitionBy(batch_col, "event_id").orderBy(*ARRIVAL_ORDER)
    return (valid.withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") == 1).drop("_rn"))


def quote_spread(bid: Column, ask: Column) -> Column:
    """``ask - bid`` rounded to 4 decimals, halves away from zero; NULL if a side is."""
    return F.round(ask - bid, 4)


def quote_mid(bid: Column, ask: Column) -> Column:
    """``(ask + bid) / 2`` rounded to 4 decimals, halves away from zero."""
    return F.round((ask + bid) / F.lit(2.0), 4)


def enrich_quotes(df: DataFrame) -> DataFrame:
    """Add ``spread`` and ``mid_price``; crossed quotes give a negative spread."""
    return df.withColumns({
        "spread": quote_spread(F.col("bid"), F.col("ask")),
        "mid_price": quote_mid(F.col("bid"), F.col("ask")),
    })


def parse_event_time(df: DataFrame) -> DataFrame:
    """Add ``event_ts``, the UTC instant of ``event_timestamp``; unreadable text gives NULL."""
    return df.withColumn("event_ts", parse_iso_instant(F.col("event_timestamp")))


def to_silver(deduped: DataFrame, processed_at: Column | None = None,
              batch_col: str = "batch_id", keep: list[str] | None = None) -> DataFrame:
    """Enrich deduplicated valid ticks into silver rows, with the further columns in ``keep``."""
    processed_at = F.current_timestamp() if processed_at is None else processed_at
    enriched = parse_event_time(enrich_quotes(deduped))
    return enriched.select(
        *TICK_FIELD_NAMES, "kafka_timestamp", "partition", "offset",
        "spread", "mid_price", "event_ts", F.col(batch_col).alias("batch_id"),
        processed_at.alias("_processed_at"), *(keep or []))


def silver_layer(decoded: DataFrame, processed_at: Column | None = None) -> DataFrame:
    """Valid, deduplicated within batch, enriched: the cleaned tick set."""
    return to_silver(dedupe_in_batch(valid_ticks(decoded)), processed_at)


def bronze_layer(decoded: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    """Every decoded message with lineage columns and its raw payload."""
    ingested_at = F.current_timestamp() if ingested_at is None else ingested_at
    return decoded.select(
        *TICK_FIELD_NAMES, "kafka_timestamp", "partition", "offset", "_raw",
        F.col("batch_id").alias("_batch_id"),
        F.lit(PIPELINE_LABEL).alias("_pipeline"),
        ingested_at.alias("_ingested_at"))
