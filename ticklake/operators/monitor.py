"""Health operators: per-batch layer counts, totals, error rate and recent-row panels.

Layer counts come from one pass over the decoded messages: each message is bronze; an
invalid one is a dead letter; among valid ones, the first arrival of each
``(batch_id, event_id)`` is silver and the rest are dropped duplicates. Counting distinct
``(batch_id, event_id)`` with two hash aggregates gives the silver count without sorting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.functions.numbers import error_rate_pct
from ticklake.operators.ingest import routing_rule

ARRIVAL_DESC = ["batch_id", "kafka_timestamp", "partition", "offset"]


def per_batch_counts(decoded: DataFrame) -> DataFrame:
    """``batch_id, bronze_rows, dlq_rows, silver_rows, dup_rows`` for every batch with rows."""
    ids = (decoded.select("batch_id", "event_id", routing_rule().alias("_ok"))
           .groupBy("batch_id", "_ok", "event_id").agg(F.count(F.lit(1)).alias("_n")))
    valid_n = F.sum(F.when(F.col("_ok"), F.col("_n")).otherwise(0))
    return (ids.groupBy("batch_id")
            .agg(F.sum("_n").alias("bronze_rows"),
                 F.sum(F.when(~F.col("_ok"), F.col("_n")).otherwise(0)).alias("dlq_rows"),
                 F.count_if(F.col("_ok")).alias("silver_rows"),
                 (valid_n - F.count_if(F.col("_ok"))).alias("dup_rows"))
            .select("batch_id", *[F.col(c).cast("long") for c in ("bronze_rows", "dlq_rows", "silver_rows", "dup_rows")]))


def layer_totals_row(batch_counts: DataFrame) -> DataFrame:
    """One row of whole-run totals from per-batch counts (one consistent state)."""
    return batch_counts.agg(
        F.coalesce(F.sum("bronze_rows"), F.lit(0)).cast("long").alias("bronze_rows"),
        F.coalesce(F.sum("silver_rows"), F.lit(0)).cast("long").alias("silver_rows"),
        F.coalesce(F.sum("dlq_rows"), F.lit(0)).cast("long").alias("dlq_rows"))


def with_error_rate(totals: DataFrame) -> DataFrame:
    return totals.withColumn("error_rate_pct", error_rate_pct(F.col("dlq_rows"), F.col("bronze_rows")))


def latest_rows(df: DataFrame, n: int, order: list[str] | None = None) -> DataFrame:
    """The ``n`` rows greatest by arrival, listed oldest first.

    ``orderBy(...).limit(n)`` plans as a top-k: each task keeps its own best ``n`` rows and
    only those reach the final merge, whatever the table size.
    """
    order = ARRIVAL_DESC if order is None else order
    top = df.orderBy(*[F.col(c).desc() for c in order]).limit(n)
    return top.orderBy(*order)


def existing_columns(df: DataFrame, wanted: list[str]) -> list[str]:
    """The wanted columns that the frame has, in the wanted order."""
    have = set(df.columns)
    return [c for c in wanted if c in have]


def silver_panel_columns() -> list[str]:
    return ["symbol", "price", "volume", "spread", "mid_price", "exchange", "analyst_rating", "_processed_at"]


def reject_panel_columns() -> list[str]:
    return ["symbol", "price", "_reason", "_rejected_at"]
