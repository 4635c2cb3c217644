"""Registry jobs over the old registry's exported log and schema versions.

The export stores times and field lists as text; these jobs type them (ISO-8601 instants
in UTC, arrays of names) and answer the registry's questions as Spark aggregates. Each
SQL constant states the same result for DuckDB over the exported tables, for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.functions.payload import raw_string
from ticklake.functions.timeparse import parse_zoned_instant
from ticklake.schemas import BASELINE_FIELDS
from ticklake.session import job_dir
from ticklake.sinks.tables import append_table, overwrite_table, read_table
from ticklake.sources.tables import read_registry_log, read_schema_versions

VERSIONS_TYPED = "id bigint, version string, fields array<string>, registered_at timestamp"


def typed_log(log: DataFrame) -> DataFrame:
    """The evolution log with a UTC ``detected_at`` and the details JSON split out."""
    details = F.from_json(F.col("details"), "map<string,variant>")
    return log.select(
        "id", parse_zoned_instant(F.col("detected_at")).alias("detected_at"), "event_id",
        "change_type", "field_name",
        raw_string(details["type"]).alias("details_type"),
        raw_string(details["field"]).alias("details_field"))


def typed_versions(versions: DataFrame) -> DataFrame:
    """Schema versions with ``fields`` as an array (stored order) and a UTC time."""
    return versions.select(
        "id", "version", F.from_json(F.col("fields"), "array<string>").alias("fields"),
        parse_zoned_instant(F.col("registered_at")).alias("registered_at"))


def registry_import(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate the exported log and versions into typed tables, keeping every row.

    Writes both tables under a new folder in the shared work folder and returns the typed
    log as read back.
    """
    out = job_dir(spark, "registry")
    overwrite_table(typed_log(read_registry_log(spark, folder)), f"{out}/evolution_log")
    overwrite_table(typed_versions(read_schema_versions(spark, folder)), f"{out}/schema_versions")
    return read_table(spark, f"{out}/evolution_log")


def schema_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """All stored versions oldest first, with field lists as arrays."""
    v = typed_versions(read_schema_versions(spark, folder))
    return (v.select("id", "version", "fields", F.size("fields").alias("n_fields"), "registered_at")
            .orderBy("id"))


SCHEMA_VERSION_HISTORY_SQL = """
SELECT id, version, CAST(json(fields) AS VARCHAR[]) AS fields,
       json_array_length(fields)::INTEGER AS n_fields,
       try_cast(registered_at AS TIMESTAMPTZ) AS registered_at
FROM schema_versions ORDER BY id
"""


def latest_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Field list of the newest version (greatest id), sorted; the baseline when none."""
    v = typed_versions(read_schema_versions(spark, folder))
    newest = v.agg(F.max_by(F.struct("id", "version", "fields"), F.col("id")).alias("n"))
    baseline = F.array(*[F.lit(f) for f in BASELINE_FIELDS])
    return newest.select(
        F.col("n.id").alias("id"),
        F.coalesce(F.col("n.version"), F.lit("v1")).alias("version"),
        F.array_sort(F.when(F.col("n").isNull(), baseline).otherwise(F.col("n.fields"))).alias("fields"))


LATEST_SCHEMA_SQL = """
SELECT id, version, list_sort(CAST(json(fields) AS VARCHAR[])) AS fields
FROM schema_versions ORDER BY id DESC LIMIT 1
"""


def seed_baseline(spark: SparkSession, versions_path: str) -> None:
    """Append the baseline version v1 to a typed versions table unless a v1 row exists."""
    v = read_table(spark, versions_path)
    seed = (v.agg(F.coalesce(F.max("id"), F.lit(0)).alias("top"),
                  F.count_if(F.col("version") == "v1").alias("n_v1"))
            .filter(F.col("n_v1") == 0)
            .select((F.col("top") + 1).cast("long").alias("id"), F.lit("v1").alias("version"),
                    F.array(*[F.lit(f) for f in BASELINE_FIELDS]).alias("fields"),
                    F.current_timestamp().alias("registered_at")))
    append_table(seed, versions_path)


def baseline_seed(spark: SparkSession, folder: str) -> DataFrame:
    """Make sure the versions table holds v1, adding it only when absent; return the v1 rows."""
    path = f"{job_dir(spark, 'registry')}/schema_versions"
    overwrite_table(typed_versions(read_schema_versions(spark, folder)), path)
    seed_baseline(spark, path)
    return read_table(spark, path).filter(F.col("version") == "v1").select("id", "version", "fields", "registered_at")


def registry_recent_changes(spark: SparkSession, folder: str, n: int = 50) -> DataFrame:
    """The newest log rows by id, newest first, with the time cut to whole seconds."""
    log = read_registry_log(spark, folder)
    return (log.orderBy(F.col("id").desc()).limit(n)
            .select("id", F.substring("detected_at", 1, 19).alias("detected_at"), "event_id",
                    "change_type", "field_name"))


REGISTRY_RECENT_CHANGES_SQL = """
SELECT id, substr(detected_at, 1, 19) AS detected_at, event_id, change_type, field_name
FROM registry_log ORDER BY id DESC LIMIT 50
"""


def registry_change_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per change type and field: log rows, distinct events, first and last seen."""
    log = read_registry_log(spark, folder).withColumn("t", parse_zoned_instant(F.col("detected_at")))
    return (log.groupBy("change_type", "field_name")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("event_id").alias("n_events"),
                 F.min("t").alias("first_seen"), F.max("t").alias("last_seen")))


REGISTRY_CHANGE_SUMMARY_SQL = """
SELECT change_type, field_name, count(*) AS n_rows, count(DISTINCT event_id) AS n_events,
       min(try_cast(detected_at AS TIMESTAMPTZ)) AS first_seen,
       max(try_cast(detected_at AS TIMESTAMPTZ)) AS last_seen
FROM registry_log GROUP BY change_type, field_name
"""


def registry_field_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """For each field ever reported new: first and last log id, first time, row count."""
    log = (read_registry_log(spark, folder).filter(F.col("change_type") == "NEW_FIELD")
           .withColumn("t", parse_zoned_instant(F.col("detected_at"))))
    return (log.groupBy("field_name")
            .agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"),
                 F.min_by("t", F.col("id")).alias("first_detected_at"),
                 F.count(F.lit(1)).alias("n_rows")))


REGISTRY_FIELD_FIRST_SEEN_SQL = """
SELECT field_name, min(id) AS first_id, max(id) AS last_id,
       arg_min(try_cast(detected_at AS TIMESTAMPTZ), id) AS first_detected_at,
       count(*) AS n_rows
FROM registry_log WHERE change_type = 'NEW_FIELD' GROUP BY field_name
"""


def registry_repeated_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Changes logged more than once for the same event, with the time between the first
    and last copy."""
    log = (read_registry_log(spark, folder).filter(F.col("event_id").isNotNull())
           .withColumn("t", parse_zoned_instant(F.col("detected_at"))))
    g = (log.groupBy("event_id", "change_type", "field_name")
         .agg(F.count(F.lit(1)).alias("n_rows"), F.min("id").alias("first_id"), F.max("id").alias("last_id"),
              F.min_by("t", F.col("id")).alias("t0"), F.max_by("t", F.col("id")).alias("t1"))
         .filter(F.col("n_rows") >= 2))
    spread = F.call_function("div", F.unix_micros("t1") - F.unix_micros("t0"), F.lit(1000).cast("long"))
    return g.select("event_id", "change_type", "field_name", "n_rows", "first_id", "last_id",
                    spread.alias("spread_ms"))


REGISTRY_REPEATED_CHANGES_SQL = """
SELECT event_id, change_type, field_name, count(*) AS n_rows, min(id) AS first_id, max(id) AS last_id,
       (epoch_us(arg_max(try_cast(detected_at AS TIMESTAMPTZ), id))
        - epoch_us(arg_min(try_cast(detected_at AS TIMESTAMPTZ), id))) // 1000 AS spread_ms
FROM registry_log WHERE event_id IS NOT NULL
GROUP BY event_id, change_type, field_name HAVING count(*) >= 2
"""


REGISTRY_VERSION_DRIFT_SQL = """
WITH v AS (
  SELECT id, version, CAST(json(fields) AS VARCHAR[]) AS f,
         lag(id) OVER (ORDER BY id) AS previous_id,
         lag(CAST(json(fields) AS VARCHAR[])) OVER (ORDER BY id) AS p
  FROM schema_versions)
SELECT id, version, previous_id,
       list_sort(list_distinct(list_filter(f, lambda x: NOT list_contains(p, x)))) AS added,
       list_sort(list_distinct(list_filter(p, lambda x: NOT list_contains(f, x)))) AS dropped
FROM v WHERE previous_id IS NOT NULL
"""
