"""Ticks as typed binary events: Avro records behind a schema registry's header.

Spark writes Avro only with a package of its own, so a small Arrow-batched codec does it here.
Text is passed as bytes and never decoded on the way.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticklake.schemas import TICK_FIELD_NAMES, TICK_PAYLOAD_SCHEMA

SCHEMA_ID = 1
HEADER = struct.Struct(">bI")  # a zero byte and the schema id
DOUBLE = struct.Struct("<d")
NAN = bytes.fromhex("000000000000f87f")
NULL, PRESENT = b"\x00", b"\x02"  # branches 0 and 1 of a union of null and the field's type

_TYPES = [f.dataType for f in TICK_PAYLOAD_SCHEMA]
_ARROW = {T.DoubleType(): pa.float64(), T.LongType(): pa.int64(), T.StringType(): pa.binary()}
_CARRIED = "partition int, offset long, kafka_timestamp timestamp"


def write_long(n: int) -> bytes:
    """Seven bits a byte, lowest first; the sign moves to the lowest bit."""
    n = (n << 1) ^ (n >> 63)
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    out.append(n)
    return bytes(out)


def read_long(data: bytes, at: int) -> tuple[int, int]:
    """The number that starts at ``at``, and where the next value starts."""
    n = shift = 0
    while True:
        byte = data[at]
        n |= (byte & 127) << shift
        at, shift = at + 1, shift + 7
        if byte < 128:
            return (n >> 1) ^ -(n & 1), at


def write_tick(values: tuple) -> bytes:
    parts = [HEADER.pack(0, SCHEMA_ID)]
    for kind, value in zip(_TYPES, values):
        if value is None:
            parts.append(NULL)
        elif kind == T.DoubleType():
            parts += PRESENT, NAN if math.isnan(value) else DOUBLE.pack(value)
        elif kind == T.LongType():
            parts += PRESENT, write_long(value)
        else:
            parts += PRESENT, write_long(len(value)), value
    return b"".join(parts)


def read_tick(data: bytes) -> list:
    if HEADER.unpack_from(data) != (0, SCHEMA_ID):
        raise ValueError(f"not an event of schema {SCHEMA_ID}: {data[:HEADER.size].hex()}")
    at, values = HEADER.size, []
    for kind in _TYPES:
        present, at = data[at:at + 1] == PRESENT, at + 1
        value = None
        if present and kind == T.DoubleType():
            value, at = DOUBLE.unpack_from(data, at)[0], at + DOUBLE.size
        elif present:
            value, at = read_long(data, at)
            if kind == T.StringType():
                value, at = data[at:at + value], at + value
        values.append(value)
    return values


def encode_ticks(ticks: DataFrame) -> DataFrame:
    """Keyed events of ``ticks``: ``key`` (the symbol; null if it is empty), ``value``, and the source message's place and time."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in TICK_FIELD_NAMES))
            value = pa.array([write_tick(row) for row in rows], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("key"), value, *batch.columns[-3:]], ["key", "value", *batch.schema.names[-3:]])

    fields = [F.col(f.name).cast("binary").alias(f.name) if f.dataType == T.StringType() else F.col(f.name) for f in TICK_PAYLOAD_SCHEMA]
    key = F.nullif(F.col("symbol"), F.lit("")).cast("binary").alias("key")
    return ticks.select(key, *fields, "partition", "offset", "kafka_timestamp").mapInArrow(encode, f"key binary, value binary, {_CARRIED}")


def decode_ticks(events: DataFrame) -> DataFrame:
    """The twelve tick fields of each event, with its ``partition`` and ``offset``. Anything but such an event fails the job."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [read_tick(value) for value in batch.column("value").to_pylist()]
            columns = zip(*rows) if rows else [[] for _ in _TYPES]
            arrays = [pa.array(column, _ARROW[kind]) for kind, column in zip(_TYPES, columns)]
            yield pa.RecordBatch.from_arrays([*arrays, batch.column("partition"), batch.column("offset")], [*TICK_FIELD_NAMES, "partition", "offset"])

    binary = ", ".join(f"{f.name} {'binary' if f.dataType == T.StringType() else f.dataType.simpleString()}" for f in TICK_PAYLOAD_SCHEMA)
    decoded = events.select("value", "partition", "offset").mapInArrow(decode, f"{binary}, partition int, offset long")
    return decoded.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in TICK_PAYLOAD_SCHEMA], "partition", "offset")
