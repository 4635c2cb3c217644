"""Decode, routing, deduplication and enrichment against the row-at-a-time model."""

from __future__ import annotations

import math

import pytest

import model
from ticklake.plans import ingest


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


def _by_key(rows):
    return {(r["partition"], r["offset"]): r for r in rows}


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, tables_root):
    return f"{tables_root}/{request.param}"


def test_decode_matches_model(spark, folder):
    expected = _by_key([model.decode(m) for m in model.load_messages(folder)])
    got = _by_key([r.asDict() for r in ingest.decode_ticks(spark, folder).collect()])
    assert got.keys() == expected.keys()
    bad = [(k, f, got[k][f], expected[k][f]) for k in expected for f in model.FIELDS + ["batch_id"]
           if not _same(got[k][f], expected[k][f])]
    assert bad == []


def test_layers_partition_the_messages(spark, folder):
    msgs = [model.decode(m) for m in model.load_messages(folder)]
    valid = [r for r in msgs if model.routed_valid(r)]
    assert ingest.valid_ticks(spark, folder).count() == len(valid)
    dlq = ingest.dead_letters(spark, folder)
    assert dlq.count() == len(msgs) - len(valid)
    keys_valid = {(r.partition, r.offset) for r in ingest.valid_ticks(spark, folder).collect()}
    keys_dlq = {(r.partition, r.offset) for r in dlq.select("partition", "offset").collect()}
    assert not keys_valid & keys_dlq
    assert dlq.filter("_reason != 'null or invalid symbol/price'").count() == 0
    raw = {(m["partition"], m["offset"]): m["value"] for m in model.load_messages(folder)}
    for r in dlq.select("partition", "offset", "_raw").collect():
        assert (bytes(r["_raw"]) if r["_raw"] is not None else None) == raw[(r.partition, r.offset)]


def test_silver_matches_model(spark, folder):
    expected = _by_key(model.silver([model.decode(m) for m in model.load_messages(folder)]))
    got = _by_key([r.asDict() for r in ingest.silver_layer(spark, folder).collect()])
    assert got.keys() == expected.keys()
    fields = model.FIELDS + ["spread", "mid_price", "event_ts", "batch_id"]
    bad = [(k, f, got[k][f], expected[k][f]) for k in expected for f in fields
           if not _same(got[k][f], expected[k][f])
           and not (f == "event_ts" and got[k][f] is not None and expected[k][f] is not None
                    and got[k][f].replace(tzinfo=None) == expected[k][f].replace(tzinfo=None))]
    assert bad == []


def test_bronze_keeps_every_message(spark, folder):
    msgs = model.load_messages(folder)
    b = ingest.bronze_layer(spark, folder)
    assert b.count() == len(msgs)
    assert b.filter("_pipeline != 'spark-streaming-v1' or _batch_id is null").count() == 0


def test_volume_by_exchange(spark, folder):
    rows = model.silver([model.decode(m) for m in model.load_messages(folder)])
    exp: dict = {}
    for r in rows:
        if r["exchange"] is None:
            continue
        v, n = exp.get(r["exchange"], (0, 0))
        exp[r["exchange"]] = (v + (r["volume"] or 0), n + 1)
    got = {r.exchange: (r.total_volume, r.n_ticks) for r in ingest.volume_by_exchange(spark, folder).collect()}
    assert got == exp
