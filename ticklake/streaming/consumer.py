"""The streaming consumer: one query fans each micro-batch out to bronze, silver and the
dead letters, with exactly-once tables on plain Parquet.

How a micro-batch is written (``foreachBatch``):

1. The batch is decoded once and cached for the three writes.
2. Bronze, dead letters and silver are written into a folder per micro-batch number (the
   leading partition ``_write_id``), replacing that folder, so a retried micro-batch
   replaces its own rows instead of adding them again.
3. A commit row for the micro-batch is written last. Readers go through ``layers.Snapshot``,
   which keeps only rows of committed micro-batches, so a reader never sees one layer ahead of
   another (a batch half written when a job died is invisible until its retry commits it).

Deduplication is per ``batch_id`` (the 10-second window of broker time), and the earliest
arrival survives in whatever order messages come. When a later micro-batch brings an earlier
arrival than the one stored, it stores that one and marks the other as replaced.

One query and one checkpoint feed all three layers, so they always reconcile.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ticklake.functions.payload import new_field_values
from ticklake.operators import ingest
from ticklake.schemas import BRONZE_COLUMNS, MESSAGE_SCHEMA, SILVER_COLUMNS, SILVER_SCHEMA
from ticklake.session import setting
from ticklake.sinks.tables import WRITE_ID, read_folders, read_table, replace_partitions, replace_write, table_exists
from ticklake.streaming.layers import (COMMIT_SCHEMA, LAYER_PARTITIONS, MESSAGE_KEY, LayerPaths, committed_layer, new_field_column,
                                       read_commits, read_generation)

BATCH_COUNTS_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("bronze_rows", T.LongType()),
    T.StructField("silver_rows", T.LongType()),
    T.StructField("dlq_rows", T.LongType()),
    T.StructField(WRITE_ID, T.LongType()),
])


def read_message_files(spark: SparkSession, folder: str, glob: str = "tick_messages.parquet",
                       max_files_per_trigger: int | None = None, recursive: bool = False,
                       max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Messages landing as Parquet files in ``folder``, read as a stream with the envelope
    schema. Each new file matching ``glob`` is read once; with ``recursive``, files in
    sub-folders are found too. A ``glob`` without wildcards names one table, stored as a file
    or as a folder of part files; if it is missing, the call fails. A micro-batch is bounded by
    files or by bytes, not both, and takes one file at least."""
    if not set(glob) & set("*?[{"):
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{glob}")
        files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        if not files.exists(path):
            raise FileNotFoundError(path.toString())
        if files.getFileStatus(path).isDirectory():
            folder, glob = path.toString(), "*.parquet"
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option("pathGlobFilter", glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.parquet(folder)


def read_topic(spark: SparkSession, bootstrap_servers: str, topic: str,
               starting_offsets: str = "latest", max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Messages of a broker topic as a stream: a first run starts at the latest offsets and
    lost offsets do not fail the query. Needs the Kafka connector on the classpath."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", "false"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select("key", "value", "topic", "partition", "offset", "timestamp")


def committed_ids(spark: SparkSession, paths: LayerPaths) -> DataFrame:
    if not table_exists(spark, paths.commits):
        return spark.createDataFrame([], COMMIT_SCHEMA).select(WRITE_ID)
    return read_table(spark, paths.commits, COMMIT_SCHEMA).select(WRITE_ID).distinct()


ROWS_PER_TASK = 250_000


def spread_messages(batch: DataFrame) -> DataFrame:
    """The messages of a micro-batch, at most about ``ROWS_PER_TASK`` in a task and a task for every core at least.

    A file with one row group is read by one task, and small files share one, so what a task
    decodes and caches would otherwise grow with the files.
    """
    tasks = max(batch.sparkSession.sparkContext.defaultParallelism, -(-batch.count() // ROWS_PER_TASK))
    return batch.repartition(tasks, *MESSAGE_KEY)


def cached(rows: DataFrame) -> DataFrame:
    """Persist rows that a micro-batch uses a few times. Looking for a compression of each column
    costs more than it saves: ticks hardly shrink."""
    with setting(rows.sparkSession, "spark.sql.inMemoryColumnarStorage.compressed", "false"):
        return rows.persist()


class LayerWriter:
    """The ``foreachBatch`` function of the consumer.

    ``batch_scope`` chooses where an event id may stand once: ``"broker_time"`` (in each
    10-second window of the message timestamp, over all micro-batches) or ``"trigger"`` (in
    each such window of one micro-batch).

    ``on_messages`` and ``on_silver`` are further sinks of the same micro-batch, called with
    the micro-batch number and the raw messages, or the changes to silver: its new rows with
    ``_change`` 1, and stored rows that these replace with ``_change`` -1. They run before the
    commit row, so if one fails the whole micro-batch is retried; each must replace its own
    output for a micro-batch number it has seen before.

    With ``new_fields``, bronze gets a text column for every payload field that the tick
    schema does not know, from the first micro-batch that shows it.
    """

    def __init__(self, paths: LayerPaths, batch_scope: str = "broker_time",
                 on_messages: list[Callable[[DataFrame, int], None]] | None = None,
                 on_silver: list[Callable[[DataFrame, int], None]] | None = None, new_fields: bool = False):
        self.paths = paths
        self.batch_scope = batch_scope
        self.on_messages = list(on_messages or [])
        self.on_silver = list(on_silver or [])
        self.new_fields = new_fields
        self.commits: dict[int, tuple] | None = None  # what earlier micro-batches wrote, read once and then kept up to date

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        if self.commits is None:
            self.commits = {c[WRITE_ID]: (c.first_batch, c.last_batch, c.silver_rows, c.replaced_rows) for c in read_commits(spark, self.paths)}
        if epoch_id in self.commits:
            return  # replayed after its commit: readers may be using these files
        # The sinks get their messages from the cached rows, so the source is read and dealt out once.
        stored_as = {"value": "_raw", "timestamp": "kafka_timestamp", "partition": "partition", "offset": "offset"}
        others = [c for c in batch.columns if c not in stored_as] if self.on_messages else []
        decoded = cached(ingest.decode_messages(spread_messages(batch), keep=others, spread=False)
                         .withColumn(WRITE_ID, F.lit(epoch_id).cast("long")))
        try:
            if decoded.isEmpty():
                return
            for sink in self.on_messages:
                sink(decoded.select(*[F.col(stored_as.get(c, c)).alias(c) for c in batch.columns]), epoch_id)
            self._write(spark, decoded, epoch_id)
        finally:
            decoded.unpersist()

    def _write(self, spark: SparkSession, decoded: DataFrame, epoch_id: int) -> None:
        p = self.paths
        fields = self._write_bronze(decoded, epoch_id)
        totals = decoded.agg(F.count("*").alias("bronze"), F.count_if(~ingest.routing_rule()).alias("dlq"),
                             F.min("batch_id").alias("first"), F.max("batch_id").alias("last")).first()
        if totals.dlq:
            replace_write(ingest.dead_letters(decoded), p.dlq, epoch_id, LAYER_PARTITIONS["dlq"])

        survivors = ingest.dedupe_in_batch(ingest.valid_ticks(decoded))
        stored = self._stored_survivors(spark, totals.first, totals.last)
        order = F.struct(*ingest.ARRIVAL_ORDER)
        if stored is not None:
            stored = stored.select(F.col("batch_id").alias("_b"), F.col("event_id").alias("_e"), order.alias("_stored"))
            same = (F.col("batch_id") == F.col("_b")) & F.col("event_id").eqNullSafe(F.col("_e"))
            survivors = survivors.join(stored, same, "left").where(F.col("_stored").isNull() | (F.col("_stored") > order))
        else:
            survivors = survivors.withColumn("_stored", F.lit(None).cast(decoded.select(order).schema[0].dataType))
        silver = cached(ingest.to_silver(survivors, keep=["_stored"]))
        try:
            written, replaced = silver.agg(F.count("*"), F.count("_stored")).first()
            new = silver.select(*SILVER_COLUMNS)
            replace_write(new, p.silver, epoch_id, LAYER_PARTITIONS["silver"])
            changes = new.withColumn("_change", F.lit(1))
            if replaced:
                marks = silver.where("_stored is not null").select("_stored.partition", "_stored.offset")
                replace_write(marks, p.replaced, epoch_id, [])
                gone = self._silver_rows(spark, totals.first, totals.last).join(marks, MESSAGE_KEY, "left_semi")
                changes = changes.unionByName(gone.select(*SILVER_COLUMNS).withColumn("_change", F.lit(-1)))
            for sink in self.on_silver:
                sink(changes, epoch_id)
            # Counts per batch window, from the rows in memory rather than a new listing
            # of the written folders.
            replace_write(self._batch_counts(decoded, silver), p.batch_counts, epoch_id, [])
        finally:
            silver.unpersist()
        commit = spark.createDataFrame(
            [(int(epoch_id), totals.bronze, written, totals.dlq, replaced, totals.first, totals.last, fields, None)], COMMIT_SCHEMA)
        replace_partitions(commit.withColumn("committed_at", F.current_timestamp()), p.commits, [WRITE_ID])
        self.commits[epoch_id] = (totals.first, totals.last, written, replaced)

    def _write_bronze(self, decoded: DataFrame, epoch_id: int) -> list[str]:
        """Write all messages; returns the payload fields beyond the tick schema that got columns."""
        bronze, names = ingest.bronze_layer(decoded), []
        if not self.new_fields:
            replace_write(bronze, self.paths.bronze, epoch_id, LAYER_PARTITIONS["bronze"])
            return names
        wide = bronze.withColumn("_new", new_field_values(F.col("_raw"))).persist()
        try:
            # As many names as the table gets columns.
            names = sorted(r[0] for r in wide.select(F.explode(F.map_keys("_new"))).distinct().collect())
            columns = [F.col("_new")[n].alias(new_field_column(n)) for n in names]
            replace_write(wide.select(*BRONZE_COLUMNS, *columns), self.paths.bronze, epoch_id, LAYER_PARTITIONS["bronze"])
        finally:
            wide.unpersist()
        return names

    @staticmethod
    def _batch_counts(decoded: DataFrame, silver: DataFrame) -> DataFrame:
        """Rows per batch window that this micro-batch added to each layer, less those it replaced."""
        layers = (decoded.groupBy("batch_id")
                  .agg(F.count(F.lit(1)).alias("bronze_rows"),
                       F.count_if(~ingest.routing_rule()).alias("dlq_rows")))
        kept = silver.groupBy("batch_id").agg(F.count_if(F.col("_stored").isNull()).alias("silver_rows"))
        return (layers.join(kept, "batch_id", "left")
                .select("batch_id", "bronze_rows", F.coalesce("silver_rows", F.lit(0)).alias("silver_rows"),
                        "dlq_rows"))

    def _silver_rows(self, spark: SparkSession, first: int, last: int) -> DataFrame | None:
        """Silver rows of these batch windows, replaced ones included, from the folders that may hold some.

        Each commit says which windows its micro-batch spans, so only recent folders are read,
        however old the table is. Rows that a redrive added count too.
        """
        folders = [f"{self.paths.silver}/{WRITE_ID}={i}" for i, (low, high, rows, _) in self.commits.items() if rows and low <= last and high >= first]
        folders += [f"{self.paths.root}/{f}" for f in read_generation(spark, self.paths)["recovered"]]
        return read_folders(spark, folders, SILVER_SCHEMA).where(F.col("batch_id").between(first, last)) if folders else None

    def _stored_survivors(self, spark: SparkSession, first: int, last: int) -> DataFrame | None:
        """The rows that stand in silver for these batch windows."""
        rows = self._silver_rows(spark, first, last) if self.batch_scope == "broker_time" else None
        marks = [f"{self.paths.replaced}/{WRITE_ID}={i}" for i, (low, high, _, n) in self.commits.items() if n and low <= last and high >= first]
        if rows is None or not marks:
            return rows
        return rows.join(read_folders(spark, marks, "partition int, offset long"), MESSAGE_KEY, "left_anti")


def has_rows(spark: SparkSession, path: str) -> bool:
    return table_exists(spark, path) and not read_table(spark, path).isEmpty()


def start_ingest(messages: DataFrame, paths: LayerPaths, trigger_seconds: int | None = 10,
                 available_now: bool = False, batch_scope: str = "broker_time",
                 query_name: str | None = None, on_messages=None, on_silver=None, new_fields: bool = False) -> StreamingQuery:
    """Start the consumer over a message stream; returns the running query.

    A new checkpoint over layer tables that already hold rows is refused: its micro-batch
    numbers would restart at 0 and replace earlier rows. ``available_now`` processes what
    is there and stops (backfills, tests); otherwise a processing-time trigger fires every
    ``trigger_seconds``.
    """
    spark = messages.sparkSession
    fresh = not table_exists(spark, f"{paths.checkpoint}/offsets")
    if fresh and any(has_rows(spark, p) for p in (paths.bronze, paths.silver, paths.dlq)):
        raise RuntimeError(f"refusing to start a new checkpoint over non-empty tables in {paths.root}")
    writer = (messages.writeStream.foreachBatch(LayerWriter(paths, batch_scope, on_messages, on_silver, new_fields))
              .option("checkpointLocation", paths.checkpoint))
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger_seconds:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()


def run_to_end(messages: DataFrame, paths: LayerPaths, batch_scope: str = "broker_time",
               on_messages=None, on_silver=None, new_fields: bool = False) -> None:
    """Process everything available now and wait for the query to finish."""
    q = start_ingest(messages, paths, available_now=True, batch_scope=batch_scope,
                     on_messages=on_messages, on_silver=on_silver, new_fields=new_fields)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def per_batch_report(spark: SparkSession, paths: LayerPaths) -> DataFrame:
    """Per ``batch_id``: rows in bronze, silver and dead letters over committed micro-batches.

    Read from the small per-batch counts each micro-batch stores beside its layers, summed
    when a batch window spans micro-batches.
    """
    if not table_exists(spark, paths.batch_counts):
        return spark.createDataFrame([], BATCH_COUNTS_SCHEMA).drop(WRITE_ID)
    counts = (read_table(spark, paths.batch_counts, BATCH_COUNTS_SCHEMA)
              .join(committed_ids(spark, paths), WRITE_ID, "left_semi"))
    return counts.groupBy("batch_id").agg(*[F.sum(c).cast("long").alias(c)
                                            for c in ("bronze_rows", "silver_rows", "dlq_rows")])
