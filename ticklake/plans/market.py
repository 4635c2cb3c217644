"""Market analytics over the silver ticks of a topic dump.

Symbols, exchanges and ratings are compared as exact text: 'ABC1', 'abc1' and 'ABC1 ' are
different groups, because the feed's dirty spellings are kept in silver on purpose.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticklake.functions.numbers import exact_sum, long_or_null, percent
from ticklake.functions.timeutil import micros_between, utc_day, utc_hour, utc_minute
from ticklake.operators import market
from ticklake.operators.quotes import standing_quotes
from ticklake.plans.ingest import silver
from ticklake.session import shared_dir



def sum_volume() -> Column:
    """Sum of non-null volumes; 0 when all are null, NULL when beyond a long's range."""
    return long_or_null(exact_sum("volume"))


def symbol_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol: ticks, traded volume, price range, event time range, exchanges."""
    return (silver(spark, folder).groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("n_ticks"), sum_volume().alias("total_volume"),
                 F.min("price").alias("min_price"), F.max("price").alias("max_price"),
                 F.min("event_ts").alias("first_event_ts"), F.max("event_ts").alias("last_event_ts"),
                 F.count_distinct("exchange").alias("n_exchanges")))


def spread_stats_by_symbol(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol: count, mean, least and greatest finite quoted spread, and mean relative spread."""
    s = silver(spark, folder).filter(market.is_finite(F.col("spread")))
    rel = F.when(market.is_finite(F.col("mid_price")) & (F.col("mid_price") != 0),
                 F.col("spread") / F.col("mid_price"))
    return (s.groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("n_quotes"), F.avg("spread").alias("avg_spread"),
                 F.min("spread").alias("min_spread"), F.max("spread").alias("max_spread"),
                 F.avg(rel).alias("avg_rel_spread")))


def exchange_symbol_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Volume per exchange and symbol, with the symbol's share of the exchange's volume."""
    agg = (silver(spark, folder).filter(F.col("exchange").isNotNull())
           .groupBy("exchange", "symbol")
           .agg(sum_volume().alias("total_volume"), F.count(F.lit(1)).alias("n_ticks")))
    # The window runs over the aggregate: one row per (exchange, symbol), not per tick.
    ex_total = F.sum(F.col("total_volume").cast("decimal(20,0)")).over(Window.partitionBy("exchange"))
    return agg.withColumn("share_pct", percent(F.col("total_volume"), ex_total))


def hourly_volume_by_symbol(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol and event-time hour: ticks, volume, open and close price."""
    s = silver(spark, folder).filter(F.col("event_ts").isNotNull())
    order = market.event_order_key()
    return (s.groupBy("symbol", utc_hour(F.col("event_ts")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_ticks"), sum_volume().alias("total_volume"),
                 F.min_by("price", order).alias("open_price"),
                 F.max_by("price", order).alias("close_price")))


def rating_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Analyst ratings per symbol, with each rating's share of the symbol's rated ticks."""
    agg = (silver(spark, folder).filter(F.col("analyst_rating").isNotNull())
           .groupBy("symbol", "analyst_rating").agg(F.count(F.lit(1)).alias("n_ticks")))
    return agg.withColumn("share_pct", percent(F.col("n_ticks"), F.sum("n_ticks").over(Window.partitionBy("symbol"))))


def market_cap_latest(spark: SparkSession, folder: str) -> DataFrame:
    """The latest reported market capitalisation per symbol, by event time."""
    s = silver(spark, folder).filter(F.col("market_cap_billions").isNotNull())
    return market.latest_by_symbol(s, {"market_cap_billions": "market_cap_billions", "event_ts": "event_ts"})


def last_price_by_symbol(spark: SparkSession, folder: str) -> DataFrame:
    """The latest price per symbol by event time, with the row it came from."""
    return market.latest_by_symbol(silver(spark, folder), {
        "last_price": "price", "last_event_ts": "event_ts",
        "last_partition": "partition", "last_offset": "offset"})


def vwap_by_symbol_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Volume-weighted average price per symbol and event-time minute."""
    s = market.priced_ticks(silver(spark, folder))
    return (s.groupBy("symbol", utc_minute(F.col("event_ts")).alias("minute"))
            .agg((F.sum(F.col("price") * F.col("volume")) / exact_sum("volume").cast("double")).alias("vwap"),
                 sum_volume().alias("total_volume"),
                 F.count(F.lit(1)).alias("n_ticks")))


def consolidated_best_quote(spark: SparkSession, folder: str) -> DataFrame:
    """The best bid and ask over all exchanges at every quoted silver tick."""
    return standing_quotes(silver(spark, folder))


def moving_average_price(spark: SparkSession, folder: str, window: int = 20, ranges: int | None = None) -> DataFrame:
    """Mean price of each tick and the up to ``window - 1`` ticks before it, per symbol.

    Ticks are cut into ``ranges`` of about equal size along symbol and event time (as many as
    shuffle partitions by default), and each range is windowed on its own with a few rows
    carried in (see ``market.moving_average``). Ranges follow row counts, so neither a busy
    symbol nor an odd timestamp makes one of them large.
    """
    shared_dir(spark)
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The window reads these rows three times; the checkpoint fixes each row's range and decodes the topic once.
    s = (silver(spark, folder).filter(market.is_finite(F.col("price")))
         .select("symbol", "partition", "offset", "event_ts", "kafka_timestamp", "price")
         .repartitionByRange(ranges, "symbol", *market.EVENT_ORDER)
         .withColumn("_range", F.spark_partition_id())
         .checkpoint(eager=True))
    out = market.moving_average(s, "symbol", "price", [F.col(c) for c in market.EVENT_ORDER], window, F.col("_range"))
    return out.select("symbol", "partition", "offset", "event_ts", "price", "ma_price", "n_in_window")


def approx_distinct_symbols_by_exchange(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct symbols and event ids per exchange and UTC day (HyperLogLog++)."""
    s = silver(spark, folder).filter(F.col("exchange").isNotNull())
    return (s.groupBy("exchange", utc_day(F.col("kafka_timestamp")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n_ticks"),
                 F.approx_count_distinct("symbol", 0.01).alias("approx_symbols"),
                 F.approx_count_distinct("event_id", 0.01).alias("approx_event_ids")))


def approx_event_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile of producer-to-broker lag per exchange."""
    s = silver(spark, folder).filter(F.col("event_ts").isNotNull() & F.col("exchange").isNotNull())
    lag = (micros_between(F.col("kafka_timestamp"), F.col("event_ts")) / F.lit(1000.0))
    q = F.percentile_approx(lag, [0.5, 0.95, 0.99], 10000)
    return (s.groupBy("exchange").agg(F.count(F.lit(1)).alias("n_ticks"), q.alias("q"))
            .select("exchange", "n_ticks", F.col("q")[0].alias("p50_ms"),
                    F.col("q")[1].alias("p95_ms"), F.col("q")[2].alias("p99_ms")))
