"""Jobs over the bronze layer stored by an earlier consumer run.

That layer holds one row per decoded message, but about 2% of its micro-batches were
appended twice by retried writes. ``(partition, offset)`` names the source message, so
replayed copies are found and removed by that key, never by ``event_id`` (ids restart).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.functions.typed_events import encode_ticks
from ticklake.operators import ingest
from ticklake.plans.ingest import bronze, silver
from ticklake.schemas import BRONZE_SCHEMA, REJECT_REASON, SILVER_SCHEMA, TICK_FIELD_NAMES
from ticklake.session import job_dir, shared_dir
from ticklake.sinks.tables import overwrite_table, read_table, replace_write
from ticklake.sources.tables import STORED_BRONZE_SCHEMA, read_messages, read_stored_bronze


def stored_write(spark: SparkSession, rows: DataFrame, path: str, write_id: int,
                 partition_by: list[str]) -> None:
    """Checkpoint ``rows`` once and write them as write id ``write_id`` of the
    table at ``path``."""
    shared_dir(spark)
    kept = rows.checkpoint(eager=True)
    replace_write(kept, path, write_id, partition_by)


def bronze_replayed_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Stored bronze batches that hold more rows than messages (appended more than once)."""
    b = read_stored_bronze(spark, folder)
    per_msg = (b.groupBy("_batch_id", "partition", "offset")
               .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("_ingested_at").alias("writes")))
    return (per_msg.groupBy("_batch_id")
            .agg(F.sum("n").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_messages"),
                 F.min_by("writes", F.struct("partition", "offset")).alias("n_writes"))
            .filter(F.col("n_rows") > F.col("n_messages"))
            .withColumn("extra_rows", F.col("n_rows") - F.col("n_messages")))


BRONZE_REPLAYED_BATCHES_SQL = """
WITH m AS (
  SELECT _batch_id, "partition", "offset", count(*) AS n, count(DISTINCT _ingested_at) AS writes
  FROM bronze_ticks GROUP BY ALL)
SELECT _batch_id, sum(n)::BIGINT AS n_rows, count(*) AS n_messages,
       arg_min(writes, ("partition", "offset")) AS n_writes, sum(n)::BIGINT - count(*) AS extra_rows
FROM m GROUP BY _batch_id HAVING sum(n) > count(*)
"""


def first_writes(stored: DataFrame) -> DataFrame:
    """One row per source message ``(partition, offset)``: its earliest written copy.

    A hash aggregate with partial results: replayed copies collapse inside each task
    before the shuffle.
    """
    cols = [c for c in stored.columns if c not in ("partition", "offset")]
    first = F.min_by(F.struct(*cols), F.col("_ingested_at"))
    return (stored.groupBy("partition", "offset").agg(first.alias("_r"))
            .select(*[F.col(f"_r.{c}").alias(c) if c not in ("partition", "offset") else F.col(c)
                      for c in stored.columns]))


DEDUPED_BRONZE_COLUMNS = ["event_id", "symbol", "price", "volume", "exchange", "event_timestamp",
                          "kafka_timestamp", "partition", "offset", "_ingested_at", "_batch_id"]


def bronze_dedupe_replays(spark: SparkSession, folder: str) -> DataFrame:
    """The stored bronze layer cleaned to one row per source message, first write kept.

    The cleaned layer replaces the bronze table of this job's folder; the rows read back
    are returned.
    """
    cleaned = first_writes(read_stored_bronze(spark, folder))
    path = f"{job_dir(spark, 'bronze')}/bronze"
    overwrite_table(cleaned, path)
    return read_table(spark, path, STORED_BRONZE_SCHEMA).select(*DEDUPED_BRONZE_COLUMNS)


def rebuilt_silver(spark: SparkSession, folder: str) -> DataFrame:
    """The silver rows of the stored bronze layer, replayed copies ignored."""
    return ingest.silver_layer(first_writes(read_stored_bronze(spark, folder)).withColumnRenamed("_batch_id", "batch_id"))


def silver_rebuild_from_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild silver and dead letters from the stored bronze layer, ignoring replays.

    Writes silver partitioned by symbol and the dead letters under this job's folder and
    returns the silver rows as read back.
    """
    cleaned = first_writes(read_stored_bronze(spark, folder)).withColumnRenamed("_batch_id", "batch_id")
    out = job_dir(spark, "rebuild")
    valid = ingest.valid_ticks(cleaned)
    silver = ingest.to_silver(ingest.dedupe_in_batch(valid)).withColumnRenamed("batch_id", "_batch_id")
    rejects = (cleaned.filter(~ingest.routing_rule())
               .withColumns({"_reason": F.lit(REJECT_REASON), "_rejected_at": F.current_timestamp()})
               .withColumnRenamed("batch_id", "_batch_id"))
    stored_write(spark, silver, f"{out}/silver", 0, ["symbol"])
    stored_write(spark, rejects, f"{out}/dead_letters", 0, [])
    cols = ["event_id", "symbol", "price", "volume", "bid", "ask", "exchange", "kafka_timestamp",
            "partition", "offset", "spread", "mid_price", "event_ts", "_batch_id"]
    return read_table(spark, f"{out}/silver").select(*cols)


def bronze_batch_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored bronze rows per batch by routing outcome, repeats included."""
    b = read_stored_bronze(spark, folder)
    unparsed = F.lit(True)
    for f in TICK_FIELD_NAMES:
        unparsed = unparsed & F.col(f).isNull()
    return (b.groupBy("_batch_id")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(ingest.routing_rule()).alias("n_valid"),
                 F.count_if(unparsed).alias("n_unparsed"),
                 F.min("kafka_timestamp").alias("first_ts"), F.max("kafka_timestamp").alias("last_ts"))
            .select("_batch_id", "n_rows", "n_valid", (F.col("n_rows") - F.col("n_valid")).alias("n_invalid"),
                    "n_unparsed", "first_ts", "last_ts"))


BRONZE_BATCH_COUNTS_SQL = """
SELECT _batch_id, count(*) AS n_rows,
       count(*) FILTER (WHERE symbol IS NOT NULL AND price IS NOT NULL AND (price > 0 OR isnan(price))) AS n_valid,
       count(*) - count(*) FILTER (WHERE symbol IS NOT NULL AND price IS NOT NULL AND (price > 0 OR isnan(price))) AS n_invalid,
       count(*) FILTER (WHERE event_id IS NULL AND schema_version IS NULL AND symbol IS NULL AND price IS NULL
                        AND volume IS NULL AND bid IS NULL AND ask IS NULL AND exchange IS NULL
                        AND event_timestamp IS NULL AND producer_id IS NULL AND analyst_rating IS NULL
                        AND market_cap_billions IS NULL) AS n_unparsed,
       min(kafka_timestamp) AS first_ts, max(kafka_timestamp) AS last_ts
FROM bronze_ticks GROUP BY _batch_id
"""


def bronze_stream_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: does the new stream start after the old bronze layer ends?

    Only new messages at or below the old layer's greatest offset of their partition can
    overlap, so those candidates alone are matched against the old keys.
    """
    old = read_stored_bronze(spark, folder).select("partition", "offset")
    new = read_messages(spark, folder).select("partition", "offset")
    old_max = old.groupBy("partition").agg(F.max("offset").alias("old_max_offset"))
    new_min = new.groupBy("partition").agg(F.min("offset").alias("new_min_offset"))
    candidates = new.join(old_max, "partition").filter(F.col("offset") <= F.col("old_max_offset"))
    overlap = (candidates.select("partition", "offset")
               .join(old.distinct(), ["partition", "offset"], "left_semi")
               .groupBy("partition").agg(F.count(F.lit(1)).alias("n_overlap")))
    both = old_max.join(new_min, "partition", "full_outer").join(overlap, "partition", "left")
    resumes = (F.col("old_max_offset").isNull() | F.col("new_min_offset").isNull()
               | (F.col("new_min_offset") > F.col("old_max_offset")))
    return both.select("partition", "old_max_offset", "new_min_offset",
                       F.coalesce(F.col("n_overlap"), F.lit(0)).cast("long").alias("n_overlap"),
                       resumes.alias("resumes_after"))


BRONZE_STREAM_OVERLAP_SQL = """
WITH o AS (SELECT "partition", max("offset") AS old_max_offset FROM bronze_ticks GROUP BY 1),
     n AS (SELECT "partition", min("offset") AS new_min_offset FROM tick_messages GROUP BY 1),
     x AS (SELECT m."partition", count(*) AS n_overlap FROM tick_messages m
           WHERE EXISTS (SELECT 1 FROM bronze_ticks b WHERE b."partition" = m."partition" AND b."offset" = m."offset")
           GROUP BY 1)
SELECT coalesce(o."partition", n."partition") AS "partition", old_max_offset, new_min_offset,
       coalesce(n_overlap, 0) AS n_overlap,
       (old_max_offset IS NULL OR new_min_offset IS NULL OR new_min_offset > old_max_offset) AS resumes_after
FROM o FULL OUTER JOIN n ON o."partition" = n."partition"
LEFT JOIN x ON x."partition" = coalesce(o."partition", n."partition")
"""


def union_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """The old bronze layer and the newly decoded messages stacked by column name."""
    old = read_stored_bronze(spark, folder).withColumn("source", F.lit("bronze"))
    new = bronze(spark, folder).withColumn("source", F.lit("stream"))
    both = old.unionByName(new, allowMissingColumns=True)
    return both.select("source", "event_id", "symbol", "price", "volume", "exchange", "schema_version",
                       "kafka_timestamp", "partition", "offset", "_batch_id", "_raw")


def keyed_messages(rows: DataFrame) -> DataFrame:
    """Encode tick rows as keyed UTF-8 JSON messages: key = symbol, all twelve fields.

    A null or empty symbol gives a null key; null fields are written as JSON null.
    """
    value = F.to_json(F.struct(*[F.col(f) for f in TICK_FIELD_NAMES]), {"ignoreNullFields": "false"})
    key = F.nullif(F.col("symbol"), F.lit(""))
    return rows.select(F.encode(key, "UTF-8").alias("key"), F.encode(value, "UTF-8").alias("value"),
                       F.col("partition"), F.col("offset").alias("seq"))


SEND_ORDER = ("partition", "seq")


def publish_messages(messages: DataFrame, path: str, send_order: Sequence[str] = SEND_ORDER) -> None:
    """Write keyed messages to a folder, in order of key and ``send_order`` over its files.

    A busy key, or the messages without one, may span several files in a row.
    """
    order = ["key", *send_order]
    messages.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("overwrite").format("parquet").save(path)


def publish_to_topic(messages: DataFrame, bootstrap_servers: str, topic: str, send_order: Sequence[str] = SEND_ORDER) -> None:
    """Publish keyed messages to a broker topic, acknowledged by all replicas.

    Messages of one key go through one task in ``send_order``, so the broker keeps their
    order within the key's topic partition. Messages without a key need no order and are spread.
    """
    ordered = messages.repartition("key", F.when(F.col("key").isNull(), F.col(send_order[-1]))).sortWithinPartitions("key", *send_order)
    (ordered.select("key", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers)
     .option("kafka.acks", "all").option("kafka.retries", "3")
     .option("kafka.max.in.flight.requests.per.connection", "1")
     .option("topic", topic).save())


def keyed_json_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Re-publish the stored bronze rows as keyed JSON messages into this job's folder."""
    msgs = keyed_messages(read_stored_bronze(spark, folder))
    path = f"{job_dir(spark, 'publish')}/messages"
    publish_messages(msgs, path)
    return read_table(spark, path)


def validated_events_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the silver ticks as typed binary events, in order of arrival per symbol, into this job's folder.

    ``functions.typed_events.decode_ticks`` turns them back into ticks.
    """
    path = f"{job_dir(spark, 'events')}/messages"
    publish_messages(encode_ticks(silver(spark, folder)), path, ingest.ARRIVAL_ORDER)
    return read_table(spark, path).select("key", "value", "partition", "offset")


def bronze_partitioned_write(spark: SparkSession, folder: str, write_id: int = 0) -> DataFrame:
    """Write bronze partitioned by exchange and schema version, then read it back.

    The write id leads the partitioning and the write replaces only the partitions it
    holds, so writing the same set again replaces it instead of adding rows.
    """
    path = f"{job_dir(spark, 'bronze')}/bronze"
    stored_write(spark, bronze(spark, folder), path, write_id, ["exchange", "schema_version"])
    back = read_table(spark, path, BRONZE_SCHEMA)
    return back.select("partition", "offset", "exchange", "schema_version", "symbol", "price", "_batch_id")


def silver_partitioned_write(spark: SparkSession, folder: str, write_id: int = 0) -> DataFrame:
    """Write silver partitioned by symbol, then read it back with its declared schema; an
    empty symbol is reported as null."""
    path = f"{job_dir(spark, 'silver')}/silver"
    stored_write(spark, silver(spark, folder), path, write_id, ["symbol"])
    back = read_table(spark, path, SILVER_SCHEMA)
    return back.select("partition", "offset", F.nullif("symbol", F.lit("")).alias("symbol"), "price", "spread", "mid_price", "batch_id")


