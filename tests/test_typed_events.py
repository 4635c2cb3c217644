"""Typed binary events: fixed bytes, exact round trips and their order."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from ticklake.functions.typed_events import decode_ticks, encode_ticks, read_long, write_long
from ticklake.plans import bronze_store, ingest
from ticklake.schemas import SILVER_SCHEMA, TICK_FIELD_NAMES


def ticks(spark, rows):
    """Silver ticks made up for the test from their tick fields."""
    return spark.createDataFrame([{"partition": 0, "offset": i, **row} for i, row in enumerate(rows)], SILVER_SCHEMA)


def test_bytes_of_an_event(spark):
    row = encode_ticks(ticks(spark, [{"symbol": "é", "price": 1.0, "volume": -65, "bid": math.nan, "event_id": ""}])).first()
    fields = ["0200", "00", "0204c3a9", "02000000000000f03f", "028101", "02000000000000f87f", "00", "00", "00", "00", "00", "00"]
    assert row.value.hex() == "0000000001" + "".join(fields)
    assert bytes(row.key) == "é".encode()


def test_long_numbers():
    for n in [0, -1, 1, 63, 64, -64, -65, 2**31, 2**63 - 1, -2**63]:
        data = write_long(n)
        assert read_long(b"x" + data + b"y", 1) == (n, 1 + len(data))
    assert [write_long(n).hex() for n in (0, -1, 1, -64, 64)] == ["00", "01", "02", "7f", "8001"]


def test_odd_ticks_round_trip(spark):
    rows = [{"symbol": ""}, {"symbol": "a\0b" * 50_000, "price": math.inf, "volume": -2**63}, {"symbol": "\U0001f600", "price": -0.0, "ask": 5e-324, "volume": 2**63 - 1}]
    events = encode_ticks(ticks(spark, rows))
    assert [e.key is None for e in events.orderBy("offset").collect()] == [True, False, False]
    found = decode_ticks(events).orderBy("offset").collect()
    assert [{k: v for k, v in r.asDict().items() if v is not None and k not in ("partition", "offset")} for r in found] == rows
    assert math.copysign(1, found[2].price) == -1
    assert decode_ticks(encode_ticks(ticks(spark, []))).count() == 0


def test_published_topic(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        events = bronze_store.validated_events_publish(spark, folder)
        columns = [*TICK_FIELD_NAMES, "partition", "offset"]
        silver = ingest.silver(spark, folder)
        shown = lambda df: sorted(map(repr, df.select(*columns).collect()))
        assert shown(decode_ticks(events)) == shown(silver)

        # Files follow the order of keys, so each file's rows stand in the order in which they were sent.
        arrival = {(r.partition, r.offset): r.kafka_timestamp for r in silver.select("partition", "offset", "kafka_timestamp").collect()}
        sent = events.select("key", "partition", "offset", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("at")).collect()
        last = {}
        for r in sorted(sent, key=lambda r: (r.file, r.at)):
            place = (arrival[r.partition, r.offset], r.partition, r.offset)
            assert r.key is None or last.get(bytes(r.key), place) <= place
            last[bytes(r.key or b"")] = place
