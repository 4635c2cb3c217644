"""Odd messages must neither end a job nor change what happens to the others.

All messages here are made up for the tests.
"""

from __future__ import annotations

import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F
from ticklake.plans import ingest, market

GOOD = {"event_id": "e-1", "schema_version": "v1", "symbol": "ZZTOP", "price": 4.5, "volume": 7, "bid": 4.0,
        "ask": 5.0, "exchange": "XTST", "event_timestamp": "2031-05-06T07:08:09Z", "producer_id": "p-9"}
LONG = "Q" * 300


def _text(**changes) -> str:
    return json.dumps(GOOD | changes)


MESSAGES = [
    _text(),
    _text(event_id="e-2") + " trailing",
    _text(event_id="e-3") + "]",
    _text(event_id="e-4", price="1" * 100_000),
    _text(event_id="e-5", volume="1_" * 50_000 + "x"),
    _text(event_id="e-6", volume=2**63 - 1),
    _text(event_id="e-7", event_timestamp="0000-01-01T00:00:00Z"),
    _text(event_id="e-8", symbol=LONG),
    _text(event_id="e-9", symbol=""),
    _text(event_id="e-10", symbol="0700"),
    _text(event_id="e-11", event_timestamp="2031-05-06T07:08:09Z\n"),
    _text(event_id="e-12")[:-1] + ', "session": {"k": 1, "k": 2}}',
    "[" + _text(event_id="e-13") + "]",
    "",
]


@pytest.fixture(scope="module")
def odd(spark, tmp_path_factory):
    at = datetime(2031, 5, 6, 7, 8, 9, tzinfo=timezone.utc)
    rows = [(b"k", bytearray(m.encode()), "ticks", 0, i, at) for i, m in enumerate(MESSAGES)]
    folder = str(tmp_path_factory.mktemp("odd"))
    spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp") \
        .write.parquet(f"{folder}/tick_messages.parquet")
    return folder


def test_event_time_is_whole_text(spark, odd):
    times = {r.offset: r.event_ts for r in ingest.event_time_parse(spark, odd).filter("offset != 6").collect()}
    assert times[10] is None and times[0] is not None


def test_volumes_beyond_a_long_give_null(spark, odd):
    total = ingest.volume_by_exchange(spark, odd).first()
    assert total.total_volume is None and total.n_ticks > 1


def test_moving_average_with_an_outlying_time(spark, odd):
    assert market.moving_average_price(spark, odd).filter("symbol = 'ZZTOP'").agg(F.max("n_in_window")).first()[0] > 1
