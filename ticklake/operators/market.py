"""Market operators over silver ticks: latest values, bars and moving averages.

"Latest" follows event time: the greatest row by ``(event_ts, kafka_timestamp, partition,
offset)`` with a NULL event time lowest. It is a ``max_by`` aggregate, so the work is a
hash aggregate with map-side partial results and a hot symbol does not pile up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EVENT_ORDER = ["event_ts", "kafka_timestamp", "partition", "offset"]


def event_order_key() -> Column:
    """Struct ordering rows by event time; NULL event times compare lowest."""
    return F.struct(*[F.col(c) for c in EVENT_ORDER])


def latest_by_symbol(silver: DataFrame, value_cols: dict[str, str]) -> DataFrame:
    """Per exact symbol text, the named columns of its latest row by event time.

    ``value_cols`` maps output names to silver columns.
    """
    picked = F.max_by(F.struct(*[F.col(src).alias(dst) for dst, src in value_cols.items()]),
                      event_order_key())
    return (silver.groupBy("symbol").agg(picked.alias("_v"))
            .select("symbol", *[F.col(f"_v.{dst}").alias(dst) for dst in value_cols]))


def is_finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def priced_ticks(silver: DataFrame) -> DataFrame:
    """Ticks that count for a volume-weighted price: an event time, a volume above 0 and a finite price."""
    return silver.where(F.col("event_ts").isNotNull() & (F.col("volume") > 0) & is_finite(F.col("price")))


def moving_average(rows: DataFrame, key: str, value: str, order: list[Column],
                   window: int, bucket: Column) -> DataFrame:
    """Mean of ``value`` over each row and the up to ``window - 1`` rows before it per ``key``.

    A plain window partitioned by ``key`` would sort a hot key's whole history in one task.
    Instead rows are split into buckets that follow the order (``bucket`` must never
    decrease along ``order``). Each bucket is windowed on its own, with the last
    ``window - 1`` rows of the preceding buckets carried in as context. Those carried rows
    come from the tail of each bucket (a window group limit) and reach at most the next
    ``window - 1`` non-empty buckets of the key, so no task holds more than one bucket plus
    a fixed number of rows.

    ``rows`` keeps all its columns; adds ``ma_<value>`` and ``n_in_window``.
    """
    tail = window - 1
    okey = F.struct(*order)
    base = rows.withColumn("_b", bucket).withColumn("_o", okey)

    # Non-empty buckets per key with their row counts; small (one row per bucket).
    counts = base.groupBy(key, "_b").agg(F.count(F.lit(1)).alias("_n"))
    nxt = Window.partitionBy(key).orderBy("_b").rowsBetween(1, tail)
    followers = counts.select(key, "_b", F.collect_list(F.struct("_b", "_n")).over(nxt).alias("_next"))

    # The last `tail` rows of each bucket, with their distance from the bucket end.
    by_end = Window.partitionBy(key, "_b").orderBy(F.col("_o").desc())
    tails = (base.withColumn("_rn", F.row_number().over(by_end))
             .filter(F.col("_rn") <= tail)
             .withColumn("_after", F.col("_rn") - 1).drop("_rn"))

    # A tail row of bucket c is context for a later bucket b while the rows after it in c
    # plus the rows of the buckets between c and b number fewer than `tail`.
    ctx = (tails.join(followers, [key, "_b"])
           .select("*", F.aggregate(
               "_next",
               F.struct(F.col("_after").cast("long").alias("seen"),
                        F.array().cast(f"array<{counts.schema['_b'].dataType.simpleString()}>").alias("targets")),
               lambda acc, item: F.struct(
                   (acc["seen"] + item["_n"]).alias("seen"),
                   F.when(acc["seen"] < F.lit(tail), F.concat(acc["targets"], F.array(item["_b"])))
                    .otherwise(acc["targets"]).alias("targets")))["targets"].alias("_targets"))
           .select(*[c for c in base.columns if c != "_b"], F.explode("_targets").alias("_b"))
           .withColumn("_ctx", F.lit(True)))
    own = base.withColumn("_ctx", F.lit(False))

    w = Window.partitionBy(key, "_b").orderBy("_o").rowsBetween(-tail, 0)
    out = (own.unionByName(ctx)
           .withColumn(f"ma_{value}", F.avg(value).over(w))
           .withColumn("n_in_window", F.count(F.lit(1)).over(w).cast("int"))
           .filter(~F.col("_ctx")))
    return out.drop("_b", "_o", "_ctx")
