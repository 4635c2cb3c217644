"""The gold layer: daily figures per symbol over the stored week and the live week together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticklake.functions.numbers import exact_sum
from ticklake.functions.timeutil import utc_day
from ticklake.operators.correlation import correlations, hourly_returns
from ticklake.operators.market import event_order_key, is_finite
from ticklake.plans.bronze_store import rebuilt_silver
from ticklake.plans.ingest import silver, store
from ticklake.session import job_dir

MOVING_DAYS = 5


def all_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Silver ticks of both weeks with an event time and a finite price; a message in both counts as the live one."""
    columns = ["symbol", "price", "volume", "event_ts", "kafka_timestamp", "partition", "offset"]
    live = silver(spark, folder)
    old = rebuilt_silver(spark, folder).join(live.select("partition", "offset"), ["partition", "offset"], "left_anti")
    return old.select(*columns).unionByName(live.select(*columns)).where(F.col("event_ts").isNotNull() & is_finite(F.col("price")))


def daily_bars(ticks: DataFrame) -> DataFrame:
    """Open, high, low, close, volume and volume-weighted price per symbol and UTC day, with the change and mean of closes."""
    traded = F.when(F.col("volume") > 0, F.col("volume"))
    bars = ticks.groupBy("symbol", utc_day(F.col("event_ts")).alias("day")).agg(
        F.min_by("price", event_order_key()).alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.max_by("price", event_order_key()).alias("close"), F.count("*").alias("n_ticks"),
        exact_sum("volume").cast("decimal(38,0)").alias("total_volume"),
        F.try_divide(F.sum(F.col("price") * traded), F.sum(traded.cast("decimal(20,0)")).cast("double")).alias("vwap"))
    days = Window.partitionBy("symbol").orderBy("day")  # one row a day
    bars = bars.withColumn("prev_close", F.lag("close").over(days))
    return bars.withColumns({"change_pct": (F.try_divide("close", "prev_close") - 1) * 100,
                             f"ma_close_{MOVING_DAYS}": F.avg("close").over(days.rowsBetween(1 - MOVING_DAYS, 0))})


def gold_daily_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Daily bars of both weeks, stored as the gold table with a folder per day."""
    return store(spark, daily_bars(all_ticks(spark, folder)), "daily_bars", ["day"])


def restatements(ticks: DataFrame) -> DataFrame:
    """The (symbol, day) rows with ticks that arrived after the day had ended, and its figures before and after them.

    A day is first published at the midnight (UTC) that ends it, from the ticks that had arrived
    by then. Without any such tick, the first figures are null.
    """
    day = utc_day(F.col("event_ts"))
    published = F.unix_date(F.date_add(day, 1)).cast("long") * F.lit(86_400_000_000)
    in_time = F.unix_micros("kafka_timestamp") < published
    ticks = ticks.withColumns({"day": day, "in_time": in_time, "first_volume": F.when(in_time, F.col("volume"))})
    figures = ticks.groupBy("symbol", "day").agg(
        F.count_if(~F.col("in_time")).alias("n_late"), F.count_if("in_time").alias("n_first"),
        F.max_by("price", F.when(F.col("in_time"), event_order_key())).alias("first_close"), F.max_by("price", event_order_key()).alias("final_close"),
        exact_sum("first_volume").cast("decimal(38,0)").alias("first_volume"), exact_sum("volume").cast("decimal(38,0)").alias("final_volume"))
    return figures.where("n_late > 0").select(
        "symbol", "day", "n_late", "first_close", "final_close", ((F.try_divide("final_close", "first_close") - 1) * 100).alias("close_change_pct"),
        F.when(F.col("n_first") > 0, F.col("first_volume")).alias("first_volume"), "final_volume")


def gold_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Daily figures of both weeks that late ticks could change after their first publication."""
    return restatements(all_ticks(spark, folder))


def return_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of hourly returns for every pair of symbols that traded together for a day's worth of hours."""
    path = f"{job_dir(spark, 'returns')}/returns"
    hourly_returns(all_ticks(spark, folder)).write.parquet(path)
    return correlations(spark.read.parquet(path))
