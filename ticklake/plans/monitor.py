"""Monitoring jobs: the health figures and panels of the monitor, as Spark queries.

Figures over a topic dump are computed in one pass over the decoded messages; the dashboard
reads one snapshot of the stored layers. Either way all counts describe the same state.
Recent-row panels are top-k queries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.operators import contract, market, monitor
from ticklake.operators.backlog import hourly_backlog
from ticklake.plans import contract as contract_plans
from ticklake.plans.bronze_store import first_writes
from ticklake.plans.ingest import decoded, exchange_volume, rejects, silver
from ticklake.plans.streams import ingest_folder
from ticklake.session import job_dir
from ticklake.sinks.tables import overwrite_table
from ticklake.sources.tables import read_stored_bronze
from ticklake.streaming.layers import Snapshot


def batch_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per micro-batch: rows written to bronze, dead letters and silver, and dropped duplicates."""
    c = monitor.per_batch_counts(decoded(spark, folder))
    return c.select("batch_id", "bronze_rows", "dlq_rows", "silver_rows",
                    F.col("dup_rows").alias("duplicates_dropped"))


def _totals(spark: SparkSession, folder: str) -> DataFrame:
    return monitor.layer_totals_row(monitor.per_batch_counts(decoded(spark, folder)))


def layer_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of each layer, one row per layer."""
    t = _totals(spark, folder)
    return t.select(F.inline(F.array(
        F.struct(F.lit("bronze").alias("layer"), F.col("bronze_rows").alias("n_rows")),
        F.struct(F.lit("silver").alias("layer"), F.col("silver_rows").alias("n_rows")),
        F.struct(F.lit("dlq").alias("layer"), F.col("dlq_rows").alias("n_rows")))))


def error_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of bronze rows sent to the dead letters, in percent with one decimal."""
    return monitor.with_error_rate(_totals(spark, folder)).select("bronze_rows", "dlq_rows", "error_rate_pct")


def recent_window(spark: SparkSession, folder: str, n: int = 500) -> DataFrame:
    """The ``n`` most recently arrived silver rows: the window the panels are drawn from."""
    cols = ["event_id", "symbol", "price", "volume", "exchange", "analyst_rating", "kafka_timestamp",
            "partition", "offset", "spread", "mid_price", "event_ts", "batch_id"]
    return monitor.latest_rows(silver(spark, folder).select(*cols), n)


def silver_panel(s: DataFrame, n: int = 20) -> DataFrame:
    shown = monitor.existing_columns(s, monitor.silver_panel_columns())
    return monitor.latest_rows(s, n).select("partition", "offset", *shown)


def recent_silver(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The latest silver events with the monitor's display columns, oldest first."""
    return silver_panel(silver(spark, folder), n)


def reject_panel(d: DataFrame, n: int = 10) -> DataFrame:
    shown = monitor.existing_columns(d, monitor.reject_panel_columns())
    return monitor.latest_rows(d, n).select("partition", "offset", *shown)


def recent_rejects(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The latest dead letters with the monitor's display columns, oldest first."""
    return reject_panel(rejects(spark, folder), n)


def recent_schema_changes(spark: SparkSession, folder: str, n: int = 50) -> DataFrame:
    """The newest evolution log rows, newest batch first."""
    return schema_panel(contract_plans.evolution_log(spark, folder), n)


def schema_panel(log: DataFrame, n: int = 50) -> DataFrame:
    return (log.orderBy(F.col("batch_id").desc(), F.col("change_type").asc_nulls_first(),
                        F.col("field_name").asc_nulls_first(), F.col("event_id").asc_nulls_first())
            .limit(n).select("batch_id", "change_type", "field_name", "event_id", "n_events"))


def dashboard_panels(layers: Snapshot) -> dict[str, DataFrame]:
    """The monitor's panels, all from one snapshot of the stored layers."""
    ticks = layers.read("silver")
    messages = layers.read("bronze").select(F.col("_raw").alias("value"), F.col("kafka_timestamp").alias("timestamp"), "partition", "offset")
    prices = {"last_price": "price", "last_event_ts": "event_ts",
              "last_partition": "partition", "last_offset": "offset"}
    return {
        "recent_silver": silver_panel(ticks),
        "recent_rejects": reject_panel(layers.read("dlq")),
        "schema_changes": schema_panel(contract.evolution_log(contract.schema_changes(contract.with_raw_payload(messages)))),
        "last_price_by_symbol": market.latest_by_symbol(ticks, prices),
        "volume_by_exchange": exchange_volume(ticks),
    }


def refresh_dashboard(layers: Snapshot, path: str) -> DataFrame:
    """Store each panel as a table under ``path`` and return the headline row of the same state."""
    for name, panel in dashboard_panels(layers).items():
        overwrite_table(panel, f"{path}/{name}")
    counts = [layers.read(name).agg(F.count("*").alias(f"{name}_rows")) for name in ("bronze", "silver", "dlq")]
    row = [df.first()[0] for df in counts]
    return monitor.with_error_rate(layers.spark.createDataFrame([row], "bronze_rows long, silver_rows long, dlq_rows long"))


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the topic and refresh the monitor from the stored layers: layer counts and error rate, panels beside them."""
    return refresh_dashboard(Snapshot(spark, ingest_folder(spark, folder)), job_dir(spark, "dashboard"))


def consumer_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """How far the consumer of the stored week fell behind the topic, per partition and hour."""
    stored = read_stored_bronze(spark, folder).select("partition", "offset", "kafka_timestamp", "_ingested_at")
    return hourly_backlog(first_writes(stored))
