"""Streaming jobs: the consumer run over a landing folder, and what it maintains.

Each job runs the consumer with an available-now trigger over the landing folder (the
topic dump arrives as Parquet files), writes the layers under a new folder of the shared
work folder, and answers from the committed tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticklake.functions.numbers import error_rate_pct, exact_sum, long_or_null
from ticklake.operators.ingest import routing_rule
from ticklake.operators.sequence import running_last, running_total
from ticklake.plans.registry import typed_versions
from ticklake.schemas import BASELINE_FIELDS, SILVER_SCHEMA
from ticklake.session import job_dir
from ticklake.sinks.tables import WRITE_ID, overwrite_table, read_folders, read_table, scan_layer
from ticklake.sources.tables import read_schema_versions
from ticklake.streaming import consumer, maintenance, state
from ticklake.streaming.layers import LayerPaths, Snapshot, committed_layer, new_field_column
from ticklake.streaming.retries import SilverWithoutRetries


BYTES_PER_TRIGGER = 1024 * 1024 * 1024


def read_backlog(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """The messages in ``folder`` as a stream, in micro-batches of ``files_per_trigger`` files.

    Without that number a micro-batch takes files up to ``BYTES_PER_TRIGGER``. A long backlog is
    then never held at once, and many small files do not each pay for a micro-batch, which
    writes a file for every symbol.
    """
    size = None if files_per_trigger else BYTES_PER_TRIGGER
    return consumer.read_message_files(spark, folder, max_files_per_trigger=files_per_trigger, max_bytes_per_trigger=size)


def ingest_folder(spark: SparkSession, folder: str, on_messages=None, on_silver=None,
                  paths: LayerPaths | None = None, new_fields: bool = False, files_per_trigger: int | None = None) -> LayerPaths:
    """Run the consumer over the messages in ``folder`` until all are processed."""
    paths = paths or LayerPaths(job_dir(spark, "ingest"))
    consumer.run_to_end(read_backlog(spark, folder, files_per_trigger), paths,
                        on_messages=on_messages, on_silver=on_silver, new_fields=new_fields)
    return paths


def tick_ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the consumer end to end; per batch, the rows it wrote to each layer."""
    report = consumer.per_batch_report(spark, ingest_folder(spark, folder))
    return report.select("batch_id", "bronze_rows", "silver_rows", "dlq_rows",
                         (F.col("bronze_rows") - F.col("dlq_rows") - F.col("silver_rows")).alias("dropped_duplicates"))


def layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch, check bronze = silver + dead letters + dropped duplicates.

    Dropped duplicates are counted from bronze alone (valid rows whose batch and event id
    already had an earlier row), so the check does not trust the silver writer.
    """
    layers = Snapshot(spark, ingest_folder(spark, folder))
    bronze = layers.read("bronze").withColumn("batch_id", F.col("_batch_id"))
    ids = (bronze.groupBy("batch_id", routing_rule().alias("_ok"), "event_id").agg(F.count(F.lit(1)).alias("n")))
    b = ids.groupBy("batch_id").agg(F.sum("n").cast("long").alias("bronze_rows"),
                                    F.sum(F.when(F.col("_ok"), F.col("n") - 1).otherwise(0)).cast("long").alias("dup_rows"))
    s = layers.read("silver").groupBy("batch_id").agg(F.count(F.lit(1)).alias("silver_rows"))
    d = layers.read("dlq").groupBy("batch_id").agg(F.count(F.lit(1)).alias("dlq_rows"))
    out = (b.join(s, "batch_id", "left").join(d, "batch_id", "left")
           .select("batch_id", "bronze_rows", F.coalesce("silver_rows", F.lit(0)).alias("silver_rows"),
                   F.coalesce("dlq_rows", F.lit(0)).alias("dlq_rows"), "dup_rows"))
    return out.withColumn("balanced", F.col("bronze_rows") == F.col("silver_rows") + F.col("dlq_rows") + F.col("dup_rows"))


def layer_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read each stored layer by its declared schema (a layer never written is empty) and
    count its rows."""
    layers = Snapshot(spark, ingest_folder(spark, folder))
    counts = [layers.read(name)
              .agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("layer"), "n_rows")
              for name in ("bronze", "silver", "dlq")]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def error_rate_by_batch_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Running bronze and dead-letter counts and error rate after each batch.

    The totals are prefix sums over the committed layers, so a restarted consumer continues
    them instead of starting over.
    """
    paths = ingest_folder(spark, folder)
    per = consumer.per_batch_report(spark, paths).select("batch_id", "bronze_rows", "dlq_rows")
    cum = running_total(per.withColumn("_g", F.lit(0)), ["_g"], "batch_id", ["bronze_rows", "dlq_rows"])
    return cum.select("batch_id", F.col("cum_bronze_rows").cast("long").alias("cum_bronze"),
                      F.col("cum_dlq_rows").cast("long").alias("cum_dlq"),
                      error_rate_pct(F.col("cum_dlq_rows"), F.col("cum_bronze_rows")).alias("error_rate_pct"))


def running_volume_by_exchange_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative volume per exchange after each batch with silver rows.

    Every exchange seen so far gets a row in every later batch. The exchanges in force at a
    batch come from an as-of lookup over one row per batch and one per first appearance of
    an exchange, never from a join of all batches with all exchanges.
    """
    silver = committed_layer(spark, ingest_folder(spark, folder), "silver")
    per = (silver.filter(F.col("exchange").isNotNull()).groupBy("batch_id", "exchange")
           .agg(exact_sum("volume").alias("v")))
    batches = silver.select("batch_id").distinct()
    firsts = per.groupBy("exchange").agg(F.min("batch_id").alias("batch_id"))
    # Number the exchanges by first appearance; a batch then sees exchanges 1..n.
    first_points = firsts.groupBy("batch_id").agg(F.count(F.lit(1)).alias("k"))
    seen = running_total(first_points.withColumn("_g", F.lit(0)), ["_g"], "batch_id", ["k"])
    events = (batches.select((F.col("batch_id") * 2 + 1).alias("_o"), F.lit(None).cast("long").alias("n"))
              .unionByName(seen.select((F.col("batch_id") * 2).alias("_o"), F.col("cum_k").cast("long").alias("n"))))
    asof = (running_last(events.withColumn("_g", F.lit(0)), ["_g"], "_o", "n")
            .filter(F.col("_o") % 2 == 1)
            .select(((F.col("_o") - 1) / 2).cast("long").alias("batch_id"), F.col("last_n").alias("n_seen")))
    # One row per exchange (its first batch); the numbering window runs over those rows only.
    ranked = firsts.select("exchange", F.row_number().over(Window.orderBy("batch_id", "exchange"))
                           .cast("long").alias("rank"))
    grid = (asof.select("batch_id", F.explode(F.sequence(F.lit(1).cast("long"), F.col("n_seen"))).alias("rank"))
            .join(ranked, "rank"))
    filled = grid.join(per, ["batch_id", "exchange"], "left").select(
        "batch_id", "exchange", F.coalesce(F.col("v"), F.lit(0)).alias("v"))
    cum = running_total(filled, ["exchange"], "batch_id", ["v"])
    return cum.select("batch_id", "exchange", long_or_null(F.col("cum_v")).alias("cum_volume"))


def last_price_upsert_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The table of latest price per symbol after merging every micro-batch."""
    root = job_dir(spark, "last_price")
    paths = LayerPaths(f"{root}/layers")
    merger = state.LastPriceMerger(f"{root}/last_price", paths)
    ingest_folder(spark, folder, on_silver=[merger], paths=paths)
    snap = state.latest_snapshot(spark, merger.path, state.LAST_PRICE_SCHEMA)
    return snap.select("symbol", "last_price", "last_event_ts", "last_partition", "last_offset")


def seed_versions(spark: SparkSession, folder: str, path: str) -> None:
    """Start a versions state table from the stored versions, adding v1 when absent."""
    stored = typed_versions(read_schema_versions(spark, folder))
    seed = (stored.agg(F.coalesce(F.max("id"), F.lit(0)).alias("top"), F.count_if(F.col("version") == "v1").alias("n"))
            .filter(F.col("n") == 0)
            .select((F.col("top") + 1).cast("long").alias("id"), F.lit("v1").alias("version"),
                    F.array(*[F.lit(f) for f in BASELINE_FIELDS]).alias("fields")))
    rows = (stored.select("id", "version", "fields").unionByName(seed)
            .withColumns({"batch_id": F.lit(-1).cast("long"), WRITE_ID: F.lit(-1).cast("long")}))
    overwrite_table(rows, path, partition_by=[WRITE_ID])


def contract_checks_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Check every message against the event contract as it streams in; return the failures.

    Routing is unchanged: a failing message still reaches the layers. A retried micro-batch
    replaces its own failures, and only those of committed micro-batches count.
    """
    root = job_dir(spark, "contract_checks")
    failures, paths = state.ContractFailures(f"{root}/failures"), LayerPaths(f"{root}/layers")
    ingest_folder(spark, folder, on_messages=[failures], paths=paths)
    found = scan_layer(spark, failures.path, T.StructType([*state.FAILURES_SCHEMA.fields, T.StructField(WRITE_ID, T.LongType())]))
    return found.join(consumer.committed_ids(spark, paths), WRITE_ID, "left_semi").select(*state.FAILURES_SCHEMA.names)


def registry_drift_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run contract checks and drift detection on every micro-batch; return the versions registered.

    The contract failures are stored beside the versions and the evolution log.
    """
    root = job_dir(spark, "registry_drift")
    drift = state.RegistryDrift(f"{root}/schema_versions", f"{root}/evolution_log")
    seed_versions(spark, folder, drift.versions_path)
    ingest_folder(spark, folder, on_messages=[drift, state.ContractFailures(f"{root}/failures")], paths=LayerPaths(f"{root}/layers"))
    versions = read_table(spark, drift.versions_path, state.VERSIONS_STATE_SCHEMA)
    return versions.filter(F.col(WRITE_ID) >= 0).select("id", "version", "fields", "batch_id")


def processing_time_batches(spark: SparkSession, folder: str, trigger_seconds: int = 1, files_per_trigger: int | None = None) -> DataFrame:
    """Silver rows of a consumer that runs with a processing-time trigger, as a live one does.

    Every ``trigger_seconds`` it takes the next files that have landed. An event id may stand once
    in each 10-second window of a micro-batch, so events that reuse an id later on all stay.
    """
    paths = LayerPaths(job_dir(spark, "trigger_batches"))
    q = consumer.start_ingest(read_backlog(spark, folder, files_per_trigger), paths, trigger_seconds=trigger_seconds, batch_scope="trigger")
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    return committed_layer(spark, paths, "silver")


def transactional_layer_commit(spark: SparkSession, folder: str) -> DataFrame:
    """Per committed micro-batch, the rows that readers see in each layer.

    Readers see a micro-batch only once its commit row exists, and then in all three
    layers at once. All counts here come from one snapshot, and match the commit row's own.
    """
    layers = Snapshot(spark, ingest_folder(spark, folder))
    seen = spark.createDataFrame(layers.commits, consumer.COMMIT_SCHEMA)
    for name in ("bronze", "silver", "dlq"):
        # The files of a micro-batch lie under its number.
        if layers.folders(name):
            write = F.regexp_extract("_metadata.file_path", f"{WRITE_ID}=([0-9]+)", 1).cast("long").alias(WRITE_ID)
            files = read_folders(spark, layers.folders(name), "partition int").select(write)
            seen = seen.join(files.groupBy(WRITE_ID).agg(F.count("*").alias(f"{name}_seen")), WRITE_ID, "left")
        else:
            seen = seen.withColumn(f"{name}_seen", F.lit(0))
    return seen.select(WRITE_ID, "bronze_rows", "silver_rows", "dlq_rows",
                       *[F.coalesce(f"{n}_seen", F.lit(0)).alias(f"{n}_seen") for n in ("bronze", "silver", "dlq")], "committed_at")


def hourly_volume_stream(spark: SparkSession, folder: str, delay_seconds: int = 300, files_per_trigger: int | None = None) -> DataFrame:
    """Hourly volume per symbol by event time, with ticks that came too late counted apart."""
    root = job_dir(spark, "hourly_volume")
    paths, hours = LayerPaths(f"{root}/layers"), state.HourlyVolumes(f"{root}/hours", delay_seconds)
    ingest_folder(spark, folder, on_silver=[hours], paths=paths, files_per_trigger=files_per_trigger)
    return hours.read(spark, paths)


def vwap_by_symbol_minute_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """Volume-weighted price per symbol and minute, kept up to date by every micro-batch."""
    root = job_dir(spark, "vwap")
    paths, minutes = LayerPaths(f"{root}/layers"), state.MinuteVolumes(f"{root}/minutes")
    ingest_folder(spark, folder, on_silver=[minutes], paths=paths, files_per_trigger=files_per_trigger)
    return minutes.read(spark, paths)


def silver_without_retries_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """Silver ticks without producer retries, those that land in a later micro-batch included."""
    root = job_dir(spark, "without_retries")
    paths = LayerPaths(f"{root}/layers")
    ticks = SilverWithoutRetries(f"{root}/silver", paths)
    ingest_folder(spark, folder, on_messages=[ticks], paths=paths, files_per_trigger=files_per_trigger)
    return ticks.read(spark).select("partition", "offset", "batch_id", "event_id", "symbol", "price", "volume", "exchange", "spread", "mid_price", "event_ts")


def layer_compaction(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """Ingest, merge the small files of all micro-batches, and read every stored row back."""
    paths = ingest_folder(spark, folder, files_per_trigger=files_per_trigger)
    maintenance.compact(spark, paths)
    layers, columns = Snapshot(spark, paths), ["partition", "offset", "batch_id", "symbol", "exchange", "price", "volume"]
    bronze = layers.read("bronze").withColumnRenamed("_batch_id", "batch_id")
    rows = [("bronze", bronze), ("silver", layers.read("silver")), ("dlq", layers.read("dlq"))]
    first, second, third = (df.select(F.lit(name).alias("layer"), *columns) for name, df in rows)
    return first.unionByName(second).unionByName(third)


def dead_letter_redrive(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest, then move dead letters whose only fault is a quoted price into silver; the rows moved."""
    paths = ingest_folder(spark, folder)
    added = maintenance.redrive_dead_letters(spark, paths)
    return read_folders(spark, [added] if added else [], SILVER_SCHEMA).select("partition", "offset", "batch_id", "event_id", "symbol", "price", "volume", "exchange", "spread", "mid_price", "event_ts")


def evolved_bronze_write(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """Ingest into a bronze table that grows a column for each new payload field; their values, read back."""
    layers = Snapshot(spark, ingest_folder(spark, folder, new_fields=True, files_per_trigger=files_per_trigger))
    values = F.array(*[F.struct(F.lit(n).alias("field_name"), F.col(f"`{new_field_column(n)}`").alias("field_value")) for n in layers.new_fields])
    if not layers.new_fields:
        values = F.array().cast("array<struct<field_name:string,field_value:string>>")
    return layers.read("bronze", new_fields=True).select("partition", "offset", F.inline(values)).where("field_value is not null")
