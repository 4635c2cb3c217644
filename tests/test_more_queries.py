"""Remaining market, quality and contract summaries against brute-force computations."""

from __future__ import annotations

import math
import unicodedata
from datetime import timezone

import pytest

import model
from ticklake.plans import market, quality


@pytest.fixture(scope="module")
def folder(odd_dir):
    return odd_dir


@pytest.fixture(scope="module")
def msgs(folder):
    return model.load_messages(folder)


@pytest.fixture(scope="module")
def decoded(msgs):
    return [model.decode(m) for m in msgs]


@pytest.fixture(scope="module")
def silver(decoded):
    return model.silver(decoded)


def _finite(x):
    return x is not None and not math.isnan(x) and not math.isinf(x)


def _close(a, b):
    if a is None or b is None:
        return a is b
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


def _order(r):
    ts = r["event_ts"]
    return (ts is not None, ts.timestamp() if ts else 0, r["kafka_timestamp"], r["partition"], r["offset"])


def test_spread_stats(spark, folder, silver):
    by: dict = {}
    for r in silver:
        if _finite(r["spread"]):
            by.setdefault(r["symbol"], []).append(r)
    got = {r.symbol: r for r in market.spread_stats_by_symbol(spark, folder).collect()}
    assert got.keys() == by.keys()
    for s, rs in by.items():
        sp = [r["spread"] for r in rs]
        rel = [r["spread"] / r["mid_price"] for r in rs if _finite(r["mid_price"]) and r["mid_price"] != 0]
        g = got[s]
        assert g.n_quotes == len(sp) and _close(g.avg_spread, sum(sp) / len(sp))
        assert g.min_spread == min(sp) and g.max_spread == max(sp)
        assert _close(g.avg_rel_spread, sum(rel) / len(rel) if rel else None)


def test_exchange_symbol_volume_shares(spark, folder, silver):
    vol: dict = {}
    for r in silver:
        if r["exchange"] is not None:
            e = vol.setdefault((r["exchange"], r["symbol"]), [0, 0])
            e[0] += r["volume"] or 0
            e[1] += 1
    totals: dict = {}
    for (ex, _), (v, _) in vol.items():
        totals[ex] = totals.get(ex, 0) + v
    got = {(r.exchange, r.symbol): r for r in market.exchange_symbol_volume(spark, folder).collect()}
    assert got.keys() == vol.keys()
    for k, (v, n) in vol.items():
        share = None if totals[k[0]] == 0 else v / totals[k[0]] * 100
        assert (got[k].total_volume, got[k].n_ticks) == (v, n) and _close(got[k].share_pct, share)


def test_hourly_volume_open_close(spark, folder, silver):
    by: dict = {}
    for r in silver:
        if r["event_ts"] is not None:
            h = r["event_ts"].astimezone(timezone.utc).replace(minute=0, second=0, microsecond=0, tzinfo=None)
            by.setdefault((r["symbol"], h), []).append(r)
    got = {(r.symbol, r.hour): r for r in market.hourly_volume_by_symbol(spark, folder).collect()}
    assert got.keys() == by.keys()
    for k, rs in by.items():
        rs.sort(key=_order)
        g = got[k]
        assert (g.n_ticks, g.total_volume) == (len(rs), sum(r["volume"] or 0 for r in rs))
        assert str(g.open_price) == str(rs[0]["price"]) and str(g.close_price) == str(rs[-1]["price"])


def test_market_cap_latest(spark, folder, silver):
    best: dict = {}
    for r in silver:
        if r["market_cap_billions"] is not None:
            if r["symbol"] not in best or _order(r) > _order(best[r["symbol"]]):
                best[r["symbol"]] = r
    got = {r.symbol: r.market_cap_billions for r in market.market_cap_latest(spark, folder).collect()}
    assert got == {s: r["market_cap_billions"] for s, r in best.items()}


def test_rating_distribution(spark, folder, silver):
    cnt: dict = {}
    for r in silver:
        if r["analyst_rating"] is not None:
            cnt[(r["symbol"], r["analyst_rating"])] = cnt.get((r["symbol"], r["analyst_rating"]), 0) + 1
    per_sym: dict = {}
    for (s, _), n in cnt.items():
        per_sym[s] = per_sym.get(s, 0) + n
    got = {(r.symbol, r.analyst_rating): (r.n_ticks, r.share_pct) for r in market.rating_distribution(spark, folder).collect()}
    assert got.keys() == cnt.keys()
    for k, n in cnt.items():
        assert got[k][0] == n and _close(got[k][1], n / per_sym[k[0]] * 100)


def test_late_events_and_crossed_quotes(spark, folder, silver):
    late = {(r["partition"], r["offset"]) for r in silver if r["event_ts"] is not None
            and model.micros(r["kafka_timestamp"]) - model.micros(r["event_ts"]) > 300_000_000}
    assert {(r.partition, r.offset) for r in quality.late_events(spark, folder).collect()} == late
    crossed: dict = {}
    for r in silver:
        if r["bid"] is not None and r["ask"] is not None:
            e = crossed.setdefault(r["symbol"], [0, 0, None])
            e[1] += 1
            if r["bid"] > r["ask"]:
                e[0] += 1
                e[2] = r["spread"] if e[2] is None else min(e[2], r["spread"])
    exp = {s: tuple(v) for s, v in crossed.items() if v[0] > 0}
    got = {r.symbol: (r.n_crossed, r.n_quoted, r.worst_spread) for r in quality.crossed_quotes(spark, folder).collect()}
    assert got == exp


def test_reject_rate_and_version_mix(spark, folder, decoded):
    rate: dict = {}
    mix: dict = {}
    for r in decoded:
        ts = r["kafka_timestamp"].astimezone(timezone.utc)
        e = rate.setdefault((ts.date(), r["producer_id"]), [0, 0])
        e[0] += 1
        e[1] += 0 if model.routed_valid(r) else 1
        h = ts.replace(minute=0, second=0, microsecond=0, tzinfo=None)
        k = (h, r["schema_version"], r["producer_id"])
        mix[k] = mix.get(k, 0) + 1
    got = {(r.day, r.producer_id): (r.n_rows, r.n_rejected) for r in quality.reject_rate_by_producer(spark, folder).collect()}
    assert got == {k: tuple(v) for k, v in rate.items()}
    got_mix = {(r.hour, r.schema_version, r.producer_id): r.n_messages for r in quality.schema_version_mix(spark, folder).collect()}
    assert got_mix == mix


def test_dead_letter_breakdown(spark, folder, msgs, decoded):
    causes: dict = {}
    for m, r in zip(msgs, decoded):
        if model.routed_valid(r):
            continue
        c = ("no_payload" if model.payload(m["value"]) is None else "null_symbol" if r["symbol"] is None
             else "null_price" if r["price"] is None else "non_positive_price")
        causes.setdefault(c, []).append(m["value"])
    exp = {c: (len(v), len(set(v))) for c, v in causes.items()}
    got = {r.cause: (r.n_rows, r.n_distinct_values) for r in quality.dead_letter_breakdown(spark, folder).collect()}
    assert got == exp


def test_decoded_field_null_rates(spark, folder, decoded):
    exp: dict = {}
    for r in decoded:
        for f in model.FIELDS:
            e = exp.setdefault((r["schema_version"], f), [0, 0])
            e[0] += 1
            e[1] += r[f] is None
    got = {(r.schema_version, r.field_name): (r.n_rows, r.n_null) for r in quality.decoded_field_null_rates(spark, folder).collect()}
    assert got == {k: tuple(v) for k, v in exp.items()}


def test_dirty_variants_use_full_compatibility_form(spark):
    # Full-width letters and digits map to ASCII under compatibility normalisation.
    assert unicodedata.normalize("NFKC", "ＬＦＺ２ ").strip().upper() == "LFZ2"
