"""Producer retries kept out of silver, against a message-at-a-time model."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest

import model
from ticklake.plans import streams
from ticklake.schemas import MESSAGE_SCHEMA

START = dt.datetime(2031, 5, 17, 8, 0, 0, tzinfo=dt.timezone.utc)


def made_up_messages(seed, n=260):
    """A few payloads sent again and again, with waits around the limit, ids that several events share, and odd values."""
    rng, rows, second = random.Random(seed), [], 0.0
    for offset in range(n):
        second += rng.choice([0, 0.5, 3, 9, 20, 60])
        body = {"event_id": rng.choice(["E1", "E2", None]), "symbol": "QRTZ", "price": rng.choice([1.5, 2.5, 2.5, -1]), "volume": 7}
        value = rng.choice([json.dumps(body).encode()] * 20 + [None, b"", b"{"])
        rows.append({"key": rng.choice([None, b"", b"QRTZ"]), "value": value, "topic": "t", "partition": offset % 2, "offset": offset,
                     "timestamp": START + dt.timedelta(seconds=second)})
    return rows


def is_retry(message, messages):
    place = lambda m: (m["timestamp"], m["partition"], m["offset"])
    return any(m["key"] == message["key"] and m["value"] == message["value"] and place(m) < place(message)
               and message["timestamp"] - m["timestamp"] <= dt.timedelta(seconds=60) for m in messages)


def expected_silver(messages):
    return sorted((r["partition"], r["offset"]) for r in model.silver([model.decode(m) for m in messages if not is_retry(m, messages)]))


def places(df):
    return sorted((r.partition, r.offset) for r in df.select("partition", "offset").collect())


def frame(spark, messages):
    return spark.createDataFrame([tuple(m[c] for c in MESSAGE_SCHEMA.names) for m in messages], MESSAGE_SCHEMA)


def test_given_topic(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        messages, copies = model.load_messages(folder), {}
        for m in sorted(messages, key=lambda m: (m["timestamp"], m["partition"], m["offset"])):
            copies.setdefault((m["key"], m["value"]), []).append(m)
        kept = [m for group in copies.values() for before, m in zip([None, *group], group)
                if before is None or m["timestamp"] - before["timestamp"] > dt.timedelta(seconds=60)]
        expected = sorted((r["partition"], r["offset"]) for r in model.silver([model.decode(m) for m in kept]))
        assert places(streams.silver_without_retries_stream(spark, folder)) == expected
