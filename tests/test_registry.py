"""Registry jobs against the DuckDB statements kept beside them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sqlcheck import duck_rows, same_rows, spark_rows
from ticklake.plans import registry
from ticklake.schemas import BASELINE_FIELDS

CASES = [
    (registry.schema_version_history, registry.SCHEMA_VERSION_HISTORY_SQL, True),
    (registry.latest_schema, registry.LATEST_SCHEMA_SQL, True),
    (registry.registry_recent_changes, registry.REGISTRY_RECENT_CHANGES_SQL, True),
    (registry.registry_change_summary, registry.REGISTRY_CHANGE_SUMMARY_SQL, False),
    (registry.registry_field_first_seen, registry.REGISTRY_FIELD_FIRST_SEEN_SQL, False),
    (registry.registry_repeated_changes, registry.REGISTRY_REPEATED_CHANGES_SQL, False),
]


@pytest.mark.parametrize("sf", ["odd", "sf0.001"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, tables_root, sf, job, sql, ordered):
    folder = f"{tables_root}/{sf}"
    assert same_rows(spark_rows(job(spark, folder)), duck_rows(folder, sql), ordered)


def test_registry_import_keeps_every_row(spark, odd_dir):
    got = registry.registry_import(spark, odd_dir)
    n = duck_rows(odd_dir, "SELECT count(*) FROM registry_log")[0][0]
    assert got.count() == n
    nulls = duck_rows(odd_dir, "SELECT count(*) FROM registry_log WHERE details IS NULL")[0][0]
    assert got.filter(F.col("details_type").isNull()).count() >= nulls


def test_baseline_seed_adds_v1_once(spark, tmp_path):
    path = str(tmp_path / "versions")
    empty = spark.createDataFrame([], registry.VERSIONS_TYPED)
    empty.write.parquet(path)
    registry.seed_baseline(spark, path)
    registry.seed_baseline(spark, path)
    rows = spark.read.parquet(path).collect()
    assert [(r.id, r.version, list(r.fields)) for r in rows] == [(1, "v1", BASELINE_FIELDS)]


def test_latest_schema_of_an_empty_registry(spark, tmp_path):
    folder = str(tmp_path)
    spark.createDataFrame([], "id bigint, version string, fields string, registered_at string") \
        .write.parquet(f"{folder}/schema_versions.parquet")
    row = registry.latest_schema(spark, folder).first()
    assert (row.id, row.version, list(row.fields)) == (None, "v1", sorted(BASELINE_FIELDS))


@pytest.mark.parametrize("sf", ["odd", "sf0.001"])
def test_bronze_store_jobs_match_sql(spark, tables_root, sf):
    from ticklake.plans import bronze_store
    folder = f"{tables_root}/{sf}"
    for job, sql in [(bronze_store.bronze_replayed_batches, bronze_store.BRONZE_REPLAYED_BATCHES_SQL),
                     (bronze_store.bronze_batch_counts, bronze_store.BRONZE_BATCH_COUNTS_SQL),
                     (bronze_store.bronze_stream_overlap, bronze_store.BRONZE_STREAM_OVERLAP_SQL)]:
        assert same_rows(spark_rows(job(spark, folder)), duck_rows(folder, sql)), job.__name__


def test_bronze_dedupe_keeps_one_row_per_message(spark, odd_dir):
    from ticklake.plans import bronze_store
    got = bronze_store.bronze_dedupe_replays(spark, odd_dir)
    n = duck_rows(odd_dir, 'SELECT count(DISTINCT ("partition", "offset")) FROM bronze_ticks')[0][0]
    assert got.count() == n
    exp = duck_rows(odd_dir, 'SELECT "partition", "offset", min(_ingested_at) FROM bronze_ticks GROUP BY ALL')
    assert same_rows(spark_rows(got.select("partition", "offset", "_ingested_at")), exp)


def test_keyed_json_round_trip(spark, odd_dir):
    from ticklake.operators.ingest import decode_messages
    from ticklake.plans import bronze_store
    from ticklake.schemas import TICK_FIELD_NAMES
    from ticklake.sources.tables import read_stored_bronze
    stored = read_stored_bronze(spark, odd_dir)
    msgs = bronze_store.keyed_messages(stored)
    back = decode_messages(msgs.withColumn("timestamp", F.current_timestamp()).withColumn("offset", F.col("seq")))
    cols = ["partition", "offset", *TICK_FIELD_NAMES]
    assert same_rows(spark_rows(back.select(*cols).distinct()), spark_rows(stored.select(*cols).distinct()))
    bad_keys = msgs.filter(F.col("key").isNotNull() & (F.length("key") == 0)).count()
    assert bad_keys == 0
