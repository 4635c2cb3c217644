"""Data-quality jobs: retries, id collisions, late data, quote faults, lost offsets, drift in
spellings and versions, and the load on the busiest symbol."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticklake.functions.numbers import percent
from ticklake.functions.payload import raw_payload, typed_payload
from ticklake.functions.timeutil import micros_between, utc_day, utc_hour
from ticklake.operators.ingest import routing_rule
from ticklake.plans.ingest import decoded, rejects, silver
from ticklake.schemas import TICK_FIELD_NAMES
from ticklake.sources.tables import read_messages


def producer_retry_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Messages repeating an earlier message's key and value byte for byte.

    Copies share the exact ``(key, value)`` pair (NULL keys equal); every copy after the
    first arrival names the first one and the delay since it. The first copy of each pair
    comes from a hash aggregate with map-side partial results, so even a pair repeated
    across a third of the topic is reduced per task before the shuffle; the join back to
    the copies is an equi-join on a 64-bit hash of the pair, which adaptive execution can
    split when one pair is hot.
    """
    m = (read_messages(spark, folder)
         .filter(F.col("value").isNotNull() & (F.length("value") > 0))
         .select("key", "value", "partition", "offset", "timestamp",
                 F.xxhash64("key", "value").alias("_h")))
    firsts = (m.groupBy("_h", "key", "value")
              .agg(F.min(F.struct("timestamp", "partition", "offset")).alias("f"),
                   F.count(F.lit(1)).alias("_n"))
              .filter(F.col("_n") > 1)
              .select(F.col("_h").alias("_fh"), F.col("key").alias("_fk"), F.col("value").alias("_fv"), "f"))
    cond = ((m["_h"] == firsts["_fh"]) & m["key"].eqNullSafe(firsts["_fk"]) & (m["value"] == firsts["_fv"]))
    copies = m.join(firsts, cond, "inner")
    later = (F.col("partition") != F.col("f.partition")) | (F.col("offset") != F.col("f.offset"))
    return (copies.filter(later)
            .select("partition", "offset", F.col("f.partition").alias("first_partition"),
                    F.col("f.offset").alias("first_offset"),
                    micros_between(F.col("timestamp"), F.col("f.timestamp")).alias("delay_us")))


def event_id_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Event ids naming more than one distinct event (different payload bytes).

    Payloads are told apart by a strong digest, so they are not shuffled themselves. Distinct
    counts run as partial aggregates, so an id reused by every feed restart is pre-counted in
    each task rather than gathered in one.
    """
    d = decoded(spark, folder, keep_raw=True).filter(F.col("event_id").isNotNull())
    return (d.withColumn("_digest", F.unhex(F.sha2("_raw", 256))).groupBy("event_id")
            .agg(F.count(F.lit(1)).alias("n_messages"), F.count_distinct("_digest").alias("n_events"),
                 F.count_distinct("batch_id").alias("n_batches"),
                 F.count_distinct("producer_id").alias("n_producers"),
                 F.min("kafka_timestamp").alias("first_ts"), F.max("kafka_timestamp").alias("last_ts"))
            .filter(F.col("n_events") >= 2))


def late_events(spark: SparkSession, folder: str, lateness_seconds: int = 300) -> DataFrame:
    """Silver ticks whose event time is more than ``lateness_seconds`` before broker time."""
    s = silver(spark, folder).filter(F.col("event_ts").isNotNull())
    lag = micros_between(F.col("kafka_timestamp"), F.col("event_ts"))
    return (s.select("partition", "offset", "event_id", "symbol", "event_ts", "kafka_timestamp",
                     lag.alias("lag_us"), "batch_id")
            .filter(F.col("lag_us") > F.lit(lateness_seconds * 1_000_000)))


def crossed_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol, silver ticks whose bid is above the ask."""
    s = silver(spark, folder)
    quoted = F.col("bid").isNotNull() & F.col("ask").isNotNull()
    crossed = quoted & (F.col("bid") > F.col("ask"))
    return (s.groupBy("symbol")
            .agg(F.count_if(crossed).alias("n_crossed"), F.count_if(quoted).alias("n_quoted"),
                 F.min(F.when(crossed, F.col("spread"))).alias("worst_spread"))
            .filter(F.col("n_crossed") > 0))


def symbol_key_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Messages whose broker key disagrees with the payload symbol."""
    m = read_messages(spark, folder)
    d = m.select("partition", "offset", F.col("key").cast("string").alias("key_text"),
                 F.inline(F.array(typed_payload(F.col("value"))))).select("partition", "offset", "key_text", "symbol")
    kind = (F.when(F.col("key_text").isNotNull() & F.col("symbol").isNull(), "key_only")
            .when(F.col("key_text").isNull() & F.col("symbol").isNotNull(), "symbol_only")
            .when(F.col("key_text") != F.col("symbol"), "differ"))
    return d.withColumn("kind", kind).filter(F.col("kind").isNotNull())


def offset_gaps(spark: SparkSession, folder: str, bucket_bits: int = 20) -> DataFrame:
    """Missing offset ranges in each topic partition.

    A window over a whole topic partition would sort all its offsets in one task. Offsets
    are instead split into ranges of ``2**bucket_bits``: gaps inside a range come from a
    window over that range, and gaps across ranges from a window over the per-range
    least and greatest offsets, which is one small row per range.
    """
    o = read_messages(spark, folder).select(
        "topic", "partition", "offset", F.shiftright("offset", bucket_bits).alias("_r"))
    inner_w = Window.partitionBy("topic", "partition", "_r").orderBy("offset")
    inner = (o.select("topic", "partition", F.lag("offset").over(inner_w).alias("prev"), "offset"))
    ranges = o.groupBy("topic", "partition", "_r").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"))
    outer_w = Window.partitionBy("topic", "partition").orderBy("_r")
    outer = ranges.select("topic", "partition", F.lag("hi").over(outer_w).alias("prev"), F.col("lo").alias("offset"))
    pairs = inner.unionByName(outer).filter(F.col("prev").isNotNull() & (F.col("offset") - F.col("prev") > 1))
    return pairs.select("topic", "partition", (F.col("prev") + 1).alias("gap_start"),
                        (F.col("offset") - 1).alias("gap_end"),
                        (F.col("offset") - F.col("prev") - 1).alias("n_missing"))


def reject_rate_by_producer(spark: SparkSession, folder: str) -> DataFrame:
    """Dead-letter share per producer and UTC day of the message."""
    d = decoded(spark, folder)
    return (d.groupBy(utc_day(F.col("kafka_timestamp")).alias("day"), "producer_id")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(~routing_rule()).alias("n_rejected"))
            .withColumn("reject_pct", percent(F.col("n_rejected"), F.col("n_rows"))))


@F.pandas_udf(T.StringType())
def canonical_symbol(s: pd.Series) -> pd.Series:
    """Compatibility-normalised (NFKC), trimmed, upper-cased spelling of a symbol."""
    return s.map(lambda x: None if x is None else unicodedata.normalize("NFKC", x).strip().upper())


def dirty_symbol_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Symbols spelled several ways that differ only in case, white space or width.

    The per-spelling count is aggregated first, so the normalisation helper runs once per
    distinct spelling rather than once per message.
    """
    spellings = (decoded(spark, folder).filter(F.col("symbol").isNotNull())
                 .groupBy("symbol").agg(F.count(F.lit(1)).alias("n")))
    canon = spellings.withColumn("canonical", canonical_symbol(F.col("symbol")))
    return (canon.filter(F.col("canonical") != "")
            .groupBy("canonical")
            .agg(F.array_sort(F.collect_list("symbol")).alias("variants"),
                 F.sum("n").cast("long").alias("n_messages"))
            .filter(F.size("variants") >= 2))


def schema_version_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per broker hour, payload schema version and producer."""
    d = decoded(spark, folder)
    return (d.groupBy(utc_hour(F.col("kafka_timestamp")).alias("hour"), "schema_version", "producer_id")
            .agg(F.count(F.lit(1)).alias("n_messages")))


def dead_letter_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Dead letters by the first reason the routing rule failed."""
    dlq = rejects(spark, folder)
    no_payload = raw_payload(F.col("_raw")).isNull()
    cause = (F.when(no_payload, "no_payload").when(F.col("symbol").isNull(), "null_symbol")
             .when(F.col("price").isNull(), "null_price").otherwise("non_positive_price"))
    return (dlq.select(cause.alias("cause"), "_raw")
            .groupBy("cause")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 (F.count_distinct("_raw") + F.max(F.col("_raw").isNull().cast("int"))).cast("long")
                 .alias("n_distinct_values")))


def decoded_field_null_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Share of NULLs in each decoded field, per payload schema version.

    One aggregate counts NULLs of all twelve fields per version; the result is then
    unpivoted to one row per field.
    """
    d = decoded(spark, folder)
    agg = d.groupBy("schema_version").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(F.col(f).isNull()).alias(f"_null_{f}") for f in TICK_FIELD_NAMES])
    per_field = agg.select("schema_version", "n_rows", F.inline(F.array(*[
        F.struct(F.lit(f).alias("field_name"), F.col(f"_null_{f}").alias("n_null")) for f in TICK_FIELD_NAMES])))
    return per_field.select("schema_version", "field_name", "n_rows", "n_null",
                            percent(F.col("n_null"), F.col("n_rows")).alias("null_pct"))


def hot_symbol_batch_load(spark: SparkSession, folder: str) -> DataFrame:
    """Per micro-batch, the busiest symbol's share of the silver rows."""
    per = silver(spark, folder).groupBy("batch_id", "symbol").agg(F.count(F.lit(1)).alias("n"))
    # max over struct(count, -rank) would need the text reversed; a per-batch window over the
    # per-symbol counts (one row per symbol in the batch) breaks ties by the least text.
    w = Window.partitionBy("batch_id").orderBy(F.col("n").desc(), F.col("symbol").asc())
    return (per.select("batch_id", "symbol", "n", F.row_number().over(w).alias("_rn"),
                       F.sum("n").over(Window.partitionBy("batch_id")).alias("n_rows"))
            .filter(F.col("_rn") == 1)
            .select("batch_id", F.col("n_rows").cast("long").alias("n_rows"), F.col("symbol").alias("top_symbol"),
                    F.col("n").alias("top_rows"),
                    (F.col("n") / F.col("n_rows")).cast("double").alias("top_share")))
