"""How many messages of a topic wait for their consumer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklake.functions.timeutil import micros_between, utc_hour, utc_minute


def hourly_backlog(messages: DataFrame) -> DataFrame:
    """Arrivals, longest wait and greatest backlog per partition and hour in which messages arrived.

    ``messages`` has ``partition``, ``kafka_timestamp`` (arrival) and ``_ingested_at``. A message
    waits from the one, inclusive, to the other, exclusive. ``peak_at`` is the first instant of
    the hour with the greatest backlog, which may have built up in earlier hours.

    The running count is taken within minutes, on top of what each minute starts with, so a busy
    partition is spread over many tasks.
    """
    wait = F.greatest(micros_between(F.col("_ingested_at"), F.col("kafka_timestamp")), F.lit(0))
    hours = messages.groupBy("partition", utc_hour(F.col("kafka_timestamp")).alias("hour")).agg(
        F.count("*").alias("n_arrived"), F.max(wait).alias("max_wait_us"))
    change = lambda at, by: F.struct(F.col(at).alias("at"), F.lit(by).cast("long").alias("change"))
    changes = messages.where(wait > 0).select("partition", F.inline(F.array(change("kafka_timestamp", 1), change("_ingested_at", -1))))
    starts = hours.select("partition", F.col("hour").alias("at"), F.lit(0).cast("long").alias("change"))
    changes = changes.unionByName(starts).groupBy("partition", "at").agg(F.sum("change").alias("change"))
    changes = changes.withColumn("minute", utc_minute(F.col("at")))
    before = Window.partitionBy("partition").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)  # one row a minute
    carried = changes.groupBy("partition", "minute").agg(F.sum("change").alias("change")).select(
        "partition", "minute", F.coalesce(F.sum("change").over(before), F.lit(0)).alias("carried"))
    waiting = F.col("carried") + F.sum("change").over(Window.partitionBy("partition", "minute").orderBy("at"))
    levels = changes.join(carried, ["partition", "minute"]).select("partition", "at", waiting.alias("waiting"))
    peaks = levels.groupBy("partition", utc_hour(F.col("at")).alias("hour")).agg(
        F.max(F.struct("waiting", (-F.unix_micros("at")).alias("sooner"))).alias("peak"))
    return hours.join(peaks, ["partition", "hour"]).select(
        "partition", "hour", "n_arrived", "max_wait_us", F.col("peak.waiting").alias("peak_backlog"),
        F.timestamp_micros(-F.col("peak.sooner")).alias("peak_at"))
