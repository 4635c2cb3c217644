"""Correlations of hourly returns against one pair at a time."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics
from collections import defaultdict
from itertools import combinations

import pytest

from ticklake.operators import correlation
from ticklake.plans import gold

START = dt.datetime(2031, 5, 17, 8, 0, 0)


def expected_pairs(returns, min_hours=24):
    """``returns``: symbol -> hour -> return."""
    pairs = {}
    for a, b in combinations(sorted(returns, key=lambda s: s.encode()), 2):
        hours = sorted(returns[a].keys() & returns[b].keys())
        if len(hours) >= min_hours:
            x, y = [returns[a][h] for h in hours], [returns[b][h] for h in hours]
            pairs[a, b] = (len(hours), None if len(set(x)) == 1 or len(set(y)) == 1 else statistics.correlation(x, y))
    return pairs


def check(rows, expected):
    found = {(r.symbol_a, r.symbol_b): (r.n_hours, r.correlation) for r in rows}
    assert len(found) == len(rows) and found.keys() == expected.keys()
    for pair, (n, value) in expected.items():
        assert found[pair] == (n, None if value is None else pytest.approx(value, abs=1.1e-6)), pair


@pytest.mark.parametrize("cells", [4_000_000, 600])
def test_pairs_of_made_up_returns(spark, monkeypatch, cells):
    monkeypatch.setattr(correlation, "BLOCK_CELLS", cells)
    rng, returns = random.Random(5), defaultdict(dict)
    for n, symbol in enumerate(["A", "a", "", "é", "\U0001f600", "￮", "flat", "flat but once", "tiny", "huge", "rare", *"BCDEFG"]):
        for hour in range(20 if symbol == "rare" else 60):
            if rng.random() < 0.8:
                value = {"flat": 0.1, "tiny": 1 + rng.randrange(3) * 1e-12, "huge": rng.gauss(0, 300)}.get(symbol, rng.gauss(0, 0.01) + 0.01 * math.sin(hour))
                returns[symbol][hour] = 0.1 if symbol == "flat but once" and hour else value
    rows = [(s, START + dt.timedelta(hours=h), v) for s, hours in returns.items() for h, v in hours.items()]
    found = correlation.correlations(spark.createDataFrame(rows, "symbol string, hour timestamp, log_return double")).collect()
    check(found, expected_pairs(returns))


def test_no_returns(spark):
    assert correlation.correlations(spark.createDataFrame([], "symbol string, hour timestamp, log_return double")).collect() == []


def test_given_weeks(spark, tables_root):
    folder = f"{tables_root}/sf0.01"
    closes = defaultdict(dict)
    for t in sorted(gold.all_ticks(spark, folder).collect(), key=lambda t: (t.event_ts, t.kafka_timestamp, t.partition, t.offset)):
        closes[t.symbol][t.event_ts.replace(minute=0, second=0, microsecond=0)] = t.price
    hour = dt.timedelta(hours=1)
    returns = {s: {h: math.log(p / own[h - hour]) for h, p in own.items() if h - hour in own} for s, own in closes.items()}
    expected = expected_pairs({s: r for s, r in returns.items() if len(r) >= 24})
    assert expected
    check(gold.return_correlation(spark, folder).collect(), expected)
