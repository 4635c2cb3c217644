"""Monitoring and data-quality jobs against brute-force computations."""

from __future__ import annotations

import unicodedata

import pytest

import model
from ticklake.plans import monitor, quality


@pytest.fixture(scope="module")
def folder(odd_dir):
    return odd_dir


@pytest.fixture(scope="module")
def msgs(folder):
    return model.load_messages(folder)


@pytest.fixture(scope="module")
def decoded(msgs):
    return [model.decode(m) for m in msgs]


def test_batch_counts_balance(spark, folder, decoded):
    silver = model.silver(decoded)
    exp: dict = {}
    for r in decoded:
        e = exp.setdefault(r["batch_id"], [0, 0, 0, 0])
        e[0] += 1
        if not model.routed_valid(r):
            e[1] += 1
    for r in silver:
        exp[r["batch_id"]][2] += 1
    for r in decoded:
        if model.routed_valid(r):
            exp[r["batch_id"]][3] += 1
    exp = {b: (e[0], e[1], e[2], e[3] - e[2]) for b, e in exp.items()}
    got = {r.batch_id: (r.bronze_rows, r.dlq_rows, r.silver_rows, r.duplicates_dropped)
           for r in monitor.batch_counts(spark, folder).collect()}
    assert got == exp
    for b, (bronze, dlq, silver_n, dup) in got.items():
        assert bronze == dlq + silver_n + dup


def test_error_rate_rounds_like_the_monitor(spark, folder, decoded):
    bronze = len(decoded)
    dlq = sum(1 for r in decoded if not model.routed_valid(r))
    row = monitor.error_rate(spark, folder).first()
    assert (row.bronze_rows, row.dlq_rows) == (bronze, dlq)
    assert row.error_rate_pct == round(dlq / bronze * 100, 1)


def test_error_rate_halves_round_to_even(spark):
    from pyspark.sql import functions as F
    from ticklake.functions.numbers import error_rate_pct
    df = spark.createDataFrame([(16, 1), (2000, 3), (0, 0), (8, 1)], "bronze long, dlq long")
    got = [r.p for r in df.select(error_rate_pct(F.col("dlq"), F.col("bronze")).alias("p")).collect()]
    assert got == [6.2, 0.1, 0.0, 12.5]


def test_recent_window_is_the_top_by_arrival(spark, folder, decoded):
    silver = model.silver(decoded)
    top = sorted(silver, key=lambda r: (r["batch_id"], r["kafka_timestamp"], r["partition"], r["offset"]))[-500:]
    got = {(r.partition, r.offset) for r in monitor.recent_window(spark, folder).collect()}
    assert got == {(r["partition"], r["offset"]) for r in top}
    order = [(r.partition, r.offset) for r in monitor.recent_silver(spark, folder).collect()]
    assert order == [(r["partition"], r["offset"]) for r in top[-20:]]


def test_producer_retry_duplicates(spark, folder, msgs):
    groups: dict = {}
    for m in msgs:
        if m["value"]:
            groups.setdefault((m["key"], m["value"]), []).append(m)
    exp = set()
    for copies in groups.values():
        copies.sort(key=lambda m: (m["timestamp"], m["partition"], m["offset"]))
        f = copies[0]
        for c in copies[1:]:
            exp.add((c["partition"], c["offset"], f["partition"], f["offset"],
                     model.micros(c["timestamp"]) - model.micros(f["timestamp"])))
    got = {tuple(r) for r in quality.producer_retry_duplicates(spark, folder).collect()}
    assert got == exp


@pytest.mark.parametrize("bits", [2, 20])
def test_offset_gaps(spark, folder, msgs, bits):
    by: dict = {}
    for m in msgs:
        by.setdefault((m["topic"], m["partition"]), set()).add(m["offset"])
    exp = set()
    for (t, p), offs in by.items():
        s = sorted(offs)
        for a, b in zip(s, s[1:]):
            if b - a > 1:
                exp.add((t, p, a + 1, b - 1, b - a - 1))
    got = {tuple(r) for r in quality.offset_gaps(spark, folder, bucket_bits=bits).collect()}
    assert got == exp


def test_dirty_symbol_variants(spark, folder, decoded):
    forms: dict = {}
    for r in decoded:
        s = r["symbol"]
        if s is None:
            continue
        c = unicodedata.normalize("NFKC", s).strip().upper()
        e = forms.setdefault(c, [set(), 0])
        e[0].add(s)
        e[1] += 1
    exp = {c: (sorted(v[0]), v[1]) for c, v in forms.items() if c and len(v[0]) >= 2}
    got = {r.canonical: (list(r.variants), r.n_messages) for r in quality.dirty_symbol_variants(spark, folder).collect()}
    assert got == exp


def test_hot_symbol_batch_load(spark, folder, decoded):
    per: dict = {}
    for r in model.silver(decoded):
        per.setdefault(r["batch_id"], {}).setdefault(r["symbol"], 0)
        per[r["batch_id"]][r["symbol"]] += 1
    exp = {}
    for b, counts in per.items():
        sym, n = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[0]
        exp[b] = (sum(counts.values()), sym, n)
    got = {r.batch_id: (r.n_rows, r.top_symbol, r.top_rows) for r in quality.hot_symbol_batch_load(spark, folder).collect()}
    assert got == exp


def test_symbol_key_mismatch(spark, folder, msgs, decoded):
    exp = set()
    for m, d in zip(msgs, decoded):
        k = m["key"].decode("utf-8", "replace") if m["key"] is not None else None
        s = d["symbol"]
        kind = ("key_only" if k is not None and s is None else "symbol_only" if k is None and s is not None
                else "differ" if k is not None and k != s else None)
        if kind:
            exp.add((m["partition"], m["offset"], kind))
    got = {(r.partition, r.offset, r.kind) for r in quality.symbol_key_mismatch(spark, folder).collect()}
    assert got == exp


def test_event_id_collisions(spark, folder, decoded):
    by: dict = {}
    for r in decoded:
        if r["event_id"] is not None:
            by.setdefault(r["event_id"], []).append(r)
    exp = {}
    for eid, rs in by.items():
        values = {r["_raw"] for r in rs}
        if len(values) >= 2:
            exp[eid] = (len(rs), len(values), len({r["batch_id"] for r in rs}),
                        len({r["producer_id"] for r in rs if r["producer_id"] is not None}))
    got = {r.event_id: (r.n_messages, r.n_events, r.n_batches, r.n_producers)
           for r in quality.event_id_collisions(spark, folder).collect()}
    assert got == exp
