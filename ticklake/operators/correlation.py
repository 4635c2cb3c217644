"""Which symbols move together: correlations of hourly returns."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklake.functions.timeutil import utc_hour
from ticklake.operators.market import event_order_key

MIN_HOURS = 24
BLOCK_SYMBOLS = 256
BLOCK_CELLS = 4_000_000
# Below this share of the sum of squares, a variance taken from sums has lost too many digits.
CANCELLED = 1e-6


def hourly_returns(ticks: DataFrame) -> DataFrame:
    """``symbol, hour, log_return``: the log of an hour's close over that of the clock hour before, where both have ticks."""
    closes = ticks.groupBy("symbol", utc_hour(F.col("event_ts")).alias("hour")).agg(F.max_by("price", event_order_key()).alias("close"))
    hours = Window.partitionBy("symbol").orderBy("hour")  # one row an hour
    closes = closes.withColumns({"_hour": F.lag("hour").over(hours), "_close": F.lag("close").over(hours)})
    ratio = F.col("close") / F.col("_close")
    # Prices may lie so far apart that their ratio is no double.
    value = F.when((ratio > 0) & (ratio < float("inf")), F.log(ratio)).otherwise(F.log("close") - F.log("_close"))
    return closes.where(F.col("_hour") + F.expr("interval 1 hour") == F.col("hour")).select("symbol", "hour", value.alias("log_return"))


def _plain_correlation(x: np.ndarray, y: np.ndarray) -> float:
    if np.ptp(x) == 0 or np.ptp(y) == 0:
        return np.nan
    x, y = x - x.mean(), y - y.mean()
    x, y = x / np.abs(x).max(), y / np.abs(y).max()
    return float(x @ y / np.sqrt((x @ x) * (y @ y)))


def correlations(returns: DataFrame, min_hours: int = MIN_HOURS) -> DataFrame:
    """``symbol_a, symbol_b, n_hours, correlation`` for each pair with a return in at least ``min_hours`` common hours.

    The correlation is taken over these hours; it is null if one symbol's returns in them are all
    equal. Symbols are dealt into blocks, and each two blocks are compared as matrices in a task of
    their own. Blocks get smaller as the history gets longer, so a task's memory stays bounded.
    ``returns`` is read three times; pass rows that are stored.
    """
    lengths = returns.groupBy("symbol").agg(F.count("*").alias("_n")).where(F.col("_n") >= min_hours)
    n_symbols, n_hours = lengths.count(), returns.select("hour").distinct().count()
    blocks = max(1, -(-n_symbols // max(1, min(BLOCK_SYMBOLS, BLOCK_CELLS // max(1, n_hours)))))
    own = F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int")
    dealt = returns.join(lengths, "symbol", "left_semi").withColumn("block", own)
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    dealt = dealt.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        low, high = key
        symbols, names = pd.factorize(rows["symbol"], sort=True)
        hours, span = pd.factorize(rows["hour"])
        values, known = np.zeros((len(names), len(span))), np.zeros((len(names), len(span)), bool)
        values[symbols, hours], known[symbols, hours] = rows["log_return"], True
        centred = np.where(known, values - values.sum(1, keepdims=True) / known.sum(1, keepdims=True), 0)
        block = np.zeros(len(names), int)
        block[symbols] = rows["block"]
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)

        a, b, in_a, in_b = centred[left], centred[right].T, known[left].astype(float), known[right].astype(float).T
        n = in_a @ in_b
        wanted = n >= min_hours
        if low == high:
            wanted &= left[:, None] < right[None, :]
        i, j = np.nonzero(wanted)
        n = n[i, j]
        sum_a, sum_b = (a @ in_b)[i, j], (in_a @ b)[i, j]
        square_a, square_b = (a * a @ in_b)[i, j], (in_a @ (b * b))[i, j]
        spread_a, spread_b = square_a - sum_a ** 2 / n, square_b - sum_b ** 2 / n
        safe = (spread_a > CANCELLED * square_a) & (spread_b > CANCELLED * square_b)
        with np.errstate(all="ignore"):
            found = ((a @ b)[i, j] - sum_a * sum_b / n) / np.sqrt(spread_a * spread_b)
        for k in np.flatnonzero(~(safe & np.isfinite(found))):
            both = known[left[i[k]]] & known[right[j[k]]]
            found[k] = _plain_correlation(values[left[i[k]], both], values[right[j[k]], both])
        first, second = np.minimum(left[i], right[j]), np.maximum(left[i], right[j])
        return pd.DataFrame({"symbol_a": names[first], "symbol_b": names[second], "n_hours": n.astype("int64"), "correlation": np.clip(found, -1, 1)})

    pairs = dealt.groupBy("low", "high").applyInPandas(compare, "symbol_a string, symbol_b string, n_hours long, correlation double")
    return pairs.withColumn("correlation", F.round("correlation", 6))
