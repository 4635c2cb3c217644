"""Market analytics against brute-force computations over the model's silver rows."""

from __future__ import annotations

import math
from datetime import timezone

import pytest
from pyspark.sql import functions as F

import model
from ticklake.operators import market as ops
from ticklake.plans import market


@pytest.fixture(scope="module")
def folder(odd_dir):
    return odd_dir


@pytest.fixture(scope="module")
def rows(folder):
    return model.silver([model.decode(m) for m in model.load_messages(folder)])


def _order(r):
    ts = r["event_ts"]
    return (ts is not None, ts.timestamp() if ts else 0, r["kafka_timestamp"], r["partition"], r["offset"])


def _finite(x):
    return x is not None and not math.isnan(x) and not math.isinf(x)


def test_last_price_by_symbol(spark, folder, rows):
    best: dict = {}
    for r in rows:
        if r["symbol"] not in best or _order(r) > _order(best[r["symbol"]]):
            best[r["symbol"]] = r
    got = {r.symbol: (r.last_partition, r.last_offset) for r in market.last_price_by_symbol(spark, folder).collect()}
    assert got == {s: (r["partition"], r["offset"]) for s, r in best.items()}


def test_symbol_activity(spark, folder, rows):
    exp: dict = {}
    for r in rows:
        e = exp.setdefault(r["symbol"], [0, 0, set()])
        e[0] += 1
        e[1] += r["volume"] or 0
        if r["exchange"] is not None:
            e[2].add(r["exchange"])
    got = {r.symbol: [r.n_ticks, r.total_volume, r.n_exchanges] for r in market.symbol_activity(spark, folder).collect()}
    assert got == {k: [v[0], v[1], len(v[2])] for k, v in exp.items()}


def test_vwap_by_symbol_minute(spark, folder, rows):
    exp: dict = {}
    for r in rows:
        if r["event_ts"] is None or not r["volume"] or r["volume"] <= 0 or not _finite(r["price"]):
            continue
        m = r["event_ts"].astimezone(timezone.utc).replace(second=0, microsecond=0, tzinfo=None)
        e = exp.setdefault((r["symbol"], m), [0.0, 0, 0])
        e[0] += r["price"] * r["volume"]
        e[1] += r["volume"]
        e[2] += 1
    got = {(r.symbol, r.minute): (r.vwap, r.total_volume, r.n_ticks)
           for r in market.vwap_by_symbol_minute(spark, folder).collect()}
    assert got.keys() == exp.keys()
    for k, (pv, v, n) in exp.items():
        assert got[k][1:] == (v, n)
        assert math.isclose(got[k][0], pv / v, rel_tol=1e-9)


def _brute_ma(rows, w):
    by: dict = {}
    for r in rows:
        if _finite(r["price"]):
            by.setdefault(r["symbol"], []).append(r)
    out = {}
    for sym, rs in by.items():
        rs.sort(key=_order)
        for i, r in enumerate(rs):
            win = [x["price"] for x in rs[max(0, i - w + 1): i + 1]]
            out[(r["partition"], r["offset"])] = (sum(win) / len(win), len(win))
    return out


@pytest.mark.parametrize("ranges", [1, 50])
def test_moving_average_price(spark, folder, rows, ranges):
    exp = _brute_ma(rows, 20)
    got = {(r.partition, r.offset): (r.ma_price, r.n_in_window)
           for r in market.moving_average_price(spark, folder, ranges=ranges).collect()}
    assert got.keys() == exp.keys()
    for k, (ma, n) in exp.items():
        assert got[k][1] == n and math.isclose(got[k][0], ma, rel_tol=1e-9)


def test_moving_average_carries_context_across_small_buckets(spark):
    # Made-up series: one hot key spread over many tiny buckets, one sparse key.
    data = [("hot", i, float(i % 7) + 1.0, i // 3) for i in range(200)]
    data += [("cold", i, float(i), i * 50) for i in range(30)]
    df = spark.createDataFrame(data, "k string, seq long, v double, b long")
    out = ops.moving_average(df, "k", "v", [F.col("seq")], 5, F.col("b"))
    got = {(r.k, r.seq): (r.ma_v, r.n_in_window) for r in out.collect()}
    for k in ("hot", "cold"):
        series = sorted((s, v) for kk, s, v, _ in data if kk == k)
        for i, (s, _) in enumerate(series):
            win = [v for _, v in series[max(0, i - 4): i + 1]]
            assert got[(k, s)][1] == len(win)
            assert math.isclose(got[(k, s)][0], sum(win) / len(win))


def test_approx_distinct_within_tolerance(spark, folder, rows):
    exact: dict = {}
    for r in rows:
        if r["exchange"] is None:
            continue
        d = r["kafka_timestamp"].astimezone(timezone.utc).date()
        e = exact.setdefault((r["exchange"], d), [0, set(), set()])
        e[0] += 1
        if r["symbol"] is not None:
            e[1].add(r["symbol"])
        if r["event_id"] is not None:
            e[2].add(r["event_id"])
    got = {(r.exchange, r.day): r for r in market.approx_distinct_symbols_by_exchange(spark, folder).collect()}
    assert got.keys() == exact.keys()
    close = 0
    for k, (n, syms, ids) in exact.items():
        g = got[k]
        assert g.n_ticks == n
        close += abs(g.approx_symbols - len(syms)) <= 0.05 * len(syms) and abs(g.approx_event_ids - len(ids)) <= 0.05 * len(ids)
    assert close >= 0.95 * len(exact)


def test_lag_quantiles_rank_error(spark, folder, rows):
    lags: dict = {}
    for r in rows:
        if r["event_ts"] is None or r["exchange"] is None:
            continue
        lag = (model.micros(r["kafka_timestamp"]) - model.micros(r["event_ts"])) / 1000.0
        lags.setdefault(r["exchange"], []).append(lag)
    for r in market.approx_event_lag_quantiles(spark, folder).collect():
        xs = sorted(lags[r.exchange])
        assert r.n_ticks == len(xs)
        for q, v in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            ranks = [i for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(i - q * len(xs)) for i in ranks) <= 0.01 * len(xs) + 1
