"""Best quotes, daily bars and the figures of stored layers against row-at-a-time results."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import pytest

import model
from ticklake.operators.backlog import hourly_backlog
from ticklake.operators.quotes import standing_quotes
from ticklake.plans import bronze_store, gold, monitor, streams
from ticklake.streaming.layers import Snapshot

START = dt.datetime(2031, 5, 17, 8, 0, 0)
TICKS = "symbol string, exchange string, event_ts timestamp, kafka_timestamp timestamp, partition int, offset long, bid double, ask double"


def test_best_quotes_equal_a_plain_sweep(spark):
    rng = random.Random(4)
    rows = []
    for i in range(900):  # ticks made up for the test, half of them of one symbol
        at = START + dt.timedelta(seconds=rng.choice([rng.randrange(600), 60 * rng.randrange(10)]))
        bid = rng.choice([rng.randrange(90, 110) / 10] * 9 + [None, math.nan, math.inf])
        rows.append((rng.choice("AAAab"), rng.choice(["X", " x", "Y", "y\t", "Z", None]), rng.choice([at] * 20 + [None]), START, 0, i, bid, rng.randrange(90, 120) / 10))
    found = {r.offset: (r.best_bid, r.best_ask, r.n_exchanges, r.is_crossed) for r in standing_quotes(spark.createDataFrame(rows, TICKS)).collect()}
    usable = [r for r in rows if r[1] and r[2] and r[6] is not None and math.isfinite(r[6])]
    expected = {}
    for tick in usable:
        latest = {}
        for other in sorted(usable, key=lambda r: (r[2], r[5])):
            if other[0] == tick[0] and (other[2], other[5]) <= (tick[2], tick[5]):
                latest[other[1].strip().lower()] = other
        standing = [q for q in latest.values() if (tick[2] - q[2]).total_seconds() <= 60]
        bid, ask = max(q[6] for q in standing), min(q[7] for q in standing)
        expected[tick[5]] = (bid, ask, len(standing), bid > ask)
    assert found == expected


@pytest.fixture(scope="module")
def live(small_dir):
    return [model.decode(m) for m in model.load_messages(small_dir)]


def test_daily_bars(spark, small_dir):
    ticks = [r.asDict() for r in gold.all_ticks(spark, small_dir).collect()]
    old = bronze_store.rebuilt_silver(spark, small_dir)
    assert len(ticks) == len({(t["partition"], t["offset"]) for t in ticks}) and old.count() > 0
    days = defaultdict(list)
    for t in sorted(ticks, key=lambda t: (t["event_ts"], t["kafka_timestamp"], t["partition"], t["offset"])):
        days[t["symbol"], t["event_ts"].date()].append(t)
    closes, expected = defaultdict(list), {}
    for (symbol, day), part in sorted(days.items()):
        prices, traded = [t["price"] for t in part], [t for t in part if (t["volume"] or 0) > 0]
        volume = sum(t["volume"] for t in traded)
        before = closes[symbol][-1] if closes[symbol] else None
        closes[symbol].append(prices[-1])
        last = closes[symbol][-5:]
        expected[symbol, day] = [prices[0], max(prices), min(prices), prices[-1], len(part), sum(t["volume"] or 0 for t in part),
                                 sum(t["price"] * t["volume"] for t in traded) / volume if traded else None,
                                 before, (prices[-1] / before - 1) * 100 if before else None, sum(last) / len(last)]
    found = {(r.symbol, r.day): list(r)[2:] for r in gold.gold_daily_bars(spark, small_dir).collect()}
    assert found.keys() == expected.keys()
    for key, row in expected.items():
        assert [None if v is None else float(v) for v in found[key]] == [None if v is None else pytest.approx(float(v), abs=1e-9) for v in row], key


def test_layer_figures_and_panels(spark, small_dir, tmp_path, live):
    silver = model.silver(live)
    rejected = [r for r in live if not model.routed_valid(r)]
    totals = {"bronze": len(live), "silver": len(silver), "dlq": len(rejected)}
    assert {r.layer: r.n_rows for r in monitor.layer_totals(spark, small_dir).collect()} == totals

    layers = Snapshot(spark, streams.ingest_folder(spark, small_dir))
    row = monitor.refresh_dashboard(layers, str(tmp_path)).first()
    assert (row.bronze_rows, row.silver_rows, row.dlq_rows) == tuple(totals.values())
    assert row.error_rate_pct == round(len(rejected) / len(live) * 100, 1)
    panel = lambda name: spark.read.parquet(f"{tmp_path}/{name}")
    keys = lambda rows: {(r["partition"], r["offset"]) for r in rows}
    newest = lambda rows, n: keys(sorted(rows, key=lambda r: (r["batch_id"], *model.arrival(r)))[-n:])
    assert keys(panel("recent_silver").collect()) == newest(silver, 20)
    assert keys(panel("recent_rejects").collect()) == newest(rejected, 10)
    assert sorted(panel("schema_changes").collect()) == sorted(monitor.recent_schema_changes(spark, small_dir).select(*panel("schema_changes").columns).collect())
    volumes = defaultdict(int)
    for r in silver:
        if r["exchange"] is not None:
            volumes[r["exchange"]] += r["volume"] or 0
    assert {r.exchange: r.total_volume for r in panel("volume_by_exchange").collect()} == volumes
    assert {r.symbol for r in panel("last_price_by_symbol").collect()} == {r["symbol"] for r in silver}


def test_union_keeps_every_row_of_both_layers(spark, small_dir, live):
    stored = spark.read.parquet(f"{small_dir}/bronze_ticks.parquet")
    rows = bronze_store.union_by_name(spark, small_dir)
    assert {r.source: r["count"] for r in rows.groupBy("source").count().collect()} == {"bronze": stored.count(), "stream": len(live)}
    assert rows.where("source = 'bronze' and _raw is not null").count() == 0


def test_running_stream_figures(spark, small_dir, live):
    bronze, rejected, expected = 0, 0, {}
    by_batch = defaultdict(list)
    for r in live:
        by_batch[r["batch_id"]].append(r)
    for batch in sorted(by_batch):
        bronze += len(by_batch[batch])
        rejected += sum(not model.routed_valid(r) for r in by_batch[batch])
        expected[batch] = (bronze, rejected, round(rejected / bronze * 100, 1))
    assert {r.batch_id: tuple(r)[1:] for r in streams.error_rate_by_batch_stream(spark, small_dir).collect()} == expected

    totals, seen = defaultdict(int), set()
    silver = defaultdict(list)
    for r in model.silver(live):
        silver[r["batch_id"]].append(r)
    expected = {}
    for batch in sorted(silver):
        for r in silver[batch]:
            if r["exchange"] is not None:
                seen.add(r["exchange"])
                totals[r["exchange"]] += r["volume"] or 0
        expected.update({(batch, e): totals[e] for e in seen})
    assert {(r.batch_id, r.exchange): r.cum_volume for r in streams.running_volume_by_exchange_stream(spark, small_dir).collect()} == expected


@pytest.mark.parametrize("span", [200, 9000])
def test_backlog_equals_a_plain_count(spark, span):
    rng = random.Random(span)
    second = lambda n: START + dt.timedelta(seconds=n)
    rows = []
    for _ in range(150):  # arrivals and waits made up for the test; some messages never wait, some wait for hours
        at = rng.randrange(span)
        rows.append((rng.randrange(2), second(at), second(at + rng.choice([-5, 0, 1, 30, 400, 8000]))))
    found = {(r.partition, r.hour): list(r)[2:] for r in hourly_backlog(spark.createDataFrame(rows, "partition int, kafka_timestamp timestamp, _ingested_at timestamp")).collect()}
    expected = {}
    for partition, hour in {(p, at.replace(minute=0, second=0)) for p, at, _ in rows}:
        own = [r for r in rows if r[0] == partition]
        arrived = [r for r in own if r[1].replace(minute=0, second=0) == hour]
        instants = [hour + dt.timedelta(seconds=n) for n in range(3600)]
        waiting = [sum(a <= t < b for _, a, b in own) for t in instants]
        longest = max(max((b - a).total_seconds(), 0) for _, a, b in arrived)
        expected[partition, hour] = [len(arrived), int(longest * 1e6), max(waiting), instants[waiting.index(max(waiting))]]
    assert found == expected


def test_backlog_of_the_stored_week(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        rows = monitor.consumer_backlog(spark, folder).collect()
        assert rows and sum(r.n_arrived for r in rows) == bronze_store.bronze_dedupe_replays(spark, folder).count()


def test_restated_days(spark, small_dir):
    ticks = [r.asDict() for r in gold.all_ticks(spark, small_dir).collect()]
    days = defaultdict(list)
    for t in sorted(ticks, key=lambda t: (t["event_ts"], t["kafka_timestamp"], t["partition"], t["offset"])):
        days[t["symbol"], t["event_ts"].date()].append(t)
    expected = {}
    for (symbol, day), part in days.items():
        first = [t for t in part if t["kafka_timestamp"].date() <= day]
        if len(first) < len(part):
            close, volume = (first[-1]["price"], sum(t["volume"] or 0 for t in first)) if first else (None, None)
            final = part[-1]["price"]
            expected[symbol, day] = [len(part) - len(first), close, final, (final / close - 1) * 100 if first else None, volume, sum(t["volume"] or 0 for t in part)]
    found = {(r.symbol, r.day): list(r)[2:] for r in gold.gold_restatements(spark, small_dir).collect()}
    assert found == expected and expected
