"""The best quote over all exchanges at every tick.

Each exchange stands with its latest quote until it is replaced or too old. A symbol's ticks
are cut into slices as long as a quote may stand, so an exchange's last quote of the slice
before is all that a slice needs from the past. However busy a symbol is, its slices are
swept by different tasks, and a sweep holds one quote per exchange.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.operators.market import EVENT_ORDER, is_finite

STANDING_SECONDS = 60
_QUOTES = "partition int, offset long, symbol string, event_ts timestamp, best_bid double, best_ask double, n_exchanges int, is_crossed boolean"


def standing_quotes(silver: DataFrame, standing_seconds: int = STANDING_SECONDS) -> DataFrame:
    """``best_bid, best_ask, n_exchanges, is_crossed`` at each tick with an event time, an exchange and finite quotes.

    Exchange names that differ only in case or white space around them are one exchange. A
    quote of exactly ``standing_seconds`` ago still stands.
    """
    width = standing_seconds * 1_000_000
    micros = F.unix_micros("event_ts")
    ticks = silver.where(F.col("event_ts").isNotNull() & F.col("exchange").isNotNull() & is_finite(F.col("bid")) & is_finite(F.col("ask")))
    name = F.lower(F.regexp_replace("exchange", r"(?U)^\s+|\s+$", ""))
    ticks = ticks.select("symbol", *EVENT_ORDER, "bid", "ask", name.alias("exchange"), micros.alias("at"),
                         F.call_function("div", micros - F.pmod(micros, F.lit(width)), F.lit(width)).alias("slice"))
    others = [c for c in ticks.columns if c not in ("symbol", "slice", "exchange")]
    last = F.max_by(F.struct(*others), F.struct(*EVENT_ORDER)).alias("last")
    carried = ticks.groupBy("symbol", "slice", "exchange").agg(last).select("symbol", (F.col("slice") + 1).alias("slice"), "exchange", "last.*")
    rows = ticks.withColumn("own", F.lit(True)).unionByName(carried.withColumn("own", F.lit(False)))
    rows = rows.repartition("symbol", "slice").sortWithinPartitions("symbol", "slice", *EVENT_ORDER)

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, standing = None, {}
        for batch in batches:
            quotes, kept = [], []
            columns = (batch.column(c).to_pylist() for c in ("symbol", "slice", "exchange", "at", "bid", "ask", "own"))
            for i, (symbol, part, exchange, at, bid, ask, own) in enumerate(zip(*columns)):
                if (symbol, part) != current:
                    current, standing = (symbol, part), {}
                standing[exchange] = (at, bid, ask)
                if own:
                    stale = [e for e, quote in standing.items() if quote[0] < at - width]
                    for e in stale:
                        del standing[e]
                    _, bids, asks = zip(*standing.values())
                    quotes.append((max(bids), min(asks), len(standing)))
                    kept.append(i)
            bids, asks, counts = zip(*quotes) if quotes else ((), (), ())
            own_rows = batch.select(["partition", "offset", "symbol", "event_ts"]).take(pa.array(kept, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*own_rows.columns, pa.array(bids, pa.float64()), pa.array(asks, pa.float64()), pa.array(counts, pa.int32()),
                 pa.array([b > a for b, a in zip(bids, asks)], pa.bool_())],
                ["partition", "offset", "symbol", "event_ts", "best_bid", "best_ask", "n_exchanges", "is_crossed"])

    return rows.mapInArrow(sweep, _QUOTES)
