"""Jobs over a backlog that landed in many small files."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ticklake.plans import monitor, streams
from ticklake.sinks.tables import LISTING_TASKS, read_folders, write_folders
from ticklake.sources.tables import read_messages
from ticklake.streaming import consumer, layers
from ticklake.streaming.consumer import LayerWriter, cached
from ticklake.streaming.layers import LayerPaths, Snapshot

COMPRESSED = "spark.sql.inMemoryColumnarStorage.compressed"

JOBS = [
    streams.contract_checks_stream,
    monitor.dashboard_refresh,
    streams.dead_letter_redrive,
    streams.error_rate_by_batch_stream,
    streams.last_price_upsert_stream,
    streams.layer_reconciliation,
    streams.layer_scan,
    streams.running_volume_by_exchange_stream,
    streams.registry_drift_stream,
    streams.tick_ingest_stream,
    streams.transactional_layer_commit,
]


@pytest.fixture(scope="module")
def backlog(spark, small_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("backlog"))
    read_messages(spark, small_dir).repartition(4).write.parquet(f"{folder}/tick_messages.parquet")
    read = spark.read.parquet(f"{small_dir}/schema_versions.parquet")
    read.write.parquet(f"{folder}/schema_versions.parquet")
    return folder


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_small_files_share_a_micro_batch(spark, backlog, small_dir, monkeypatch, job):
    written, write = [], LayerWriter._write
    monkeypatch.setattr(LayerWriter, "_write", lambda self, spark, decoded, i: written.append(decoded.count()) or write(self, spark, decoded, i))
    job(spark, backlog)
    assert written == [read_messages(spark, small_dir).count()]


def test_no_task_takes_more_than_its_share(spark, monkeypatch):
    monkeypatch.setattr(consumer, "ROWS_PER_TASK", 100)
    messages = spark.range(2000).select(F.lit(0).alias("partition"), F.col("id").alias("offset")).coalesce(1)
    spread = consumer.spread_messages(messages)
    sizes = [r[0] for r in spread.groupBy(F.spark_partition_id()).count().select("count").collect()]
    assert sum(sizes) == 2000 and max(sizes) < 200


def test_a_micro_batch_is_read_once_whatever_its_sinks(spark, small_dir, tmp_path):
    messages, reads = read_messages(spark, small_dir).where("offset % 25 = 0"), spark.sparkContext.accumulator(0)
    columns, n = messages.columns, messages.count()

    def counted(value):
        reads.add(1)
        return value

    seen = []
    sink = lambda rows, _: seen.append((rows.columns, rows.exceptAll(messages).count(), rows.count()))
    batch = messages.withColumn("value", F.udf(counted, "binary")("value"))
    LayerWriter(LayerPaths(str(tmp_path)), on_messages=[sink, sink])(batch, 0)
    assert seen == [(columns, 0, n)] * 2
    assert reads.value == n


def test_a_snapshot_lists_each_layer_once(spark, small_dir, tmp_path, monkeypatch):
    paths = LayerPaths(str(tmp_path))
    LayerWriter(paths)(read_messages(spark, small_dir).where("offset % 25 = 0"), 0)
    listed, read = [], layers.read_folders
    monkeypatch.setattr(layers, "read_folders", lambda spark, folders, schema: listed.append(folders) or read(spark, folders, schema))
    monitor.refresh_dashboard(Snapshot(spark, paths), str(tmp_path / "dashboard"))
    assert len(listed) == 3


def test_a_large_folder_is_written_by_several_tasks(spark, tmp_path):
    rows = spark.range(1_200_000).select(F.lit("ATLX").alias("exchange"), F.col("id").alias("offset"))
    write_folders(rows, str(tmp_path / "rows"), ["exchange"])
    files = spark.read.parquet(str(tmp_path / "rows")).groupBy("_metadata.file_path").count().select("count").collect()
    assert sum(r[0] for r in files) == 1_200_000 and max(r[0] for r in files) < 600_000


def test_few_tasks_list_many_folders(spark, tmp_path):
    folders = [f"{tmp_path}/{i}" for i in range(40)]
    for i, folder in enumerate(folders):
        (tmp_path / str(i)).mkdir()
        pq.write_table(pa.table({"n": pa.array([i], pa.int64())}), f"{folder}/part.parquet")
    context, before = spark.sparkContext, spark.conf.get(LISTING_TASKS, None)
    context.setJobGroup("listing", "list the folders")
    rows = read_folders(spark, folders, "n long")
    context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(job).stageIds]
    assert stages and max(tracker.getStageInfo(s).numTasks for s in stages) <= 4 * context.defaultParallelism < 40
    assert spark.conf.get(LISTING_TASKS, None) == before
    assert sorted(r.n for r in rows.collect()) == list(range(40))


def test_cached_rows_are_not_compressed(spark):
    seen = []

    class Rows:
        sparkSession = spark

        def persist(self):
            seen.append(spark.conf.get(COMPRESSED))
            return self

    before = spark.conf.get(COMPRESSED, None)
    cached(Rows())
    assert seen == ["false"] and spark.conf.get(COMPRESSED, None) == before
