"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
from datetime import datetime, timezone

import duckdb

TABLES = ["tick_messages", "bronze_ticks", "registry_log", "schema_versions"]


def _norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def duck_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def same_rows(got: list[tuple], expected: list[tuple], ordered: bool = False) -> bool:
    if ordered:
        return got == expected
    key = lambda r: tuple((x is None, repr(x)) for x in r)
    return sorted(got, key=key) == sorted(expected, key=key)
