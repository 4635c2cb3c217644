"""A row-at-a-time model of the tick rules, written for clarity, used as the test oracle.

It reads the same Parquet files with pyarrow and applies the decode, routing,
deduplication and enrichment rules one message at a time, in plain Python.
"""

from __future__ import annotations

import json
import math
import re
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq

STRING_FIELDS = {"event_id", "schema_version", "symbol", "exchange", "event_timestamp",
                 "producer_id", "analyst_rating"}
DOUBLE_FIELDS = {"price", "bid", "ask", "market_cap_billions"}
FIELDS = ["event_id", "schema_version", "symbol", "price", "volume", "bid", "ask", "exchange",
          "event_timestamp", "producer_id", "analyst_rating", "market_cap_billions"]
BASELINE = ["event_id", "schema_version", "symbol", "price", "volume", "bid", "ask",
            "exchange", "event_timestamp", "producer_id"]
ISO = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$")


def load_messages(folder: str) -> list[dict]:
    return pq.read_table(f"{folder}/tick_messages.parquet").to_pylist()


def payload(value: bytes | None) -> dict | None:
    if value is None:
        return None
    try:
        text = value.decode("utf-8")
        obj = json.loads(text)
    except (UnicodeDecodeError, ValueError):
        return None
    return obj if isinstance(obj, dict) else None


def typed(name: str, v):
    if v is None:
        return None
    if name in STRING_FIELDS:
        return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))
    if name in DOUBLE_FIELDS:
        if isinstance(v, bool):
            return None
        if isinstance(v, (int, float)):
            return float(v)
        if v in ("NaN", "Infinity", "-Infinity"):
            return float(v.replace("Infinity", "inf"))
        return None
    if isinstance(v, int) and not isinstance(v, bool) and -2**63 <= v < 2**63:
        return v
    return None


def micros(ts: datetime) -> int:
    return (ts - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(microseconds=1)


def decode(msg: dict) -> dict:
    p = payload(msg["value"])
    row = {f: (typed(f, p.get(f)) if p is not None else None) for f in FIELDS}
    row.update(kafka_timestamp=msg["timestamp"], partition=msg["partition"], offset=msg["offset"],
               batch_id=micros(msg["timestamp"]) // 10_000_000, _raw=msg["value"])
    return row


def routed_valid(row: dict) -> bool:
    p = row["price"]
    return row["symbol"] is not None and p is not None and (math.isnan(p) or p > 0)


def arrival(row: dict):
    return (row["kafka_timestamp"], row["partition"], row["offset"])


def dedupe(rows: list[dict]) -> list[dict]:
    best: dict = {}
    for r in rows:
        k = (r["batch_id"], r["event_id"])
        if k not in best or arrival(r) < arrival(best[k]):
            best[k] = r
    return list(best.values())


def round_half_away(x: float, digits: int) -> float:
    if x is None or math.isnan(x) or math.isinf(x):
        return x
    from decimal import ROUND_HALF_UP, Decimal
    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_UP))


def event_ts(text):
    if text is None or not ISO.match(text):
        return None
    t = text.replace(" ", "T")
    if not re.search(r"(Z|[+-]\d{2}:\d{2})$", t):
        t += "+00:00"
    t = t.replace("Z", "+00:00")
    try:
        return datetime.fromisoformat(t).astimezone(timezone.utc)
    except ValueError:
        return None


def silver(rows: list[dict]) -> list[dict]:
    out = []
    for r in dedupe([r for r in rows if routed_valid(r)]):
        bid, ask = r["bid"], r["ask"]
        s = dict(r)
        s["spread"] = None if bid is None or ask is None else round_half_away(ask - bid, 4)
        s["mid_price"] = None if bid is None or ask is None else round_half_away((ask + bid) / 2, 4)
        s["event_ts"] = event_ts(r["event_timestamp"])
        out.append(s)
    return out


REQUIRED = ["event_id", "symbol", "price", "event_timestamp"]


def _passes(conv, v) -> bool:
    try:
        conv(v)
        return True
    except (TypeError, ValueError, OverflowError):
        return False


def contract_errors(value: bytes | None) -> list[str]:
    p = payload(value) or {}
    errors = [f"Missing required field: '{f}'" for f in REQUIRED if p.get(f) is None]
    if p.get("price") is not None and not _passes(float, p["price"]):
        errors.append(f"Field 'price' must be numeric, got: {p['price']!r}")
    if p.get("volume") is not None and not _passes(int, p["volume"]):
        errors.append(f"Field 'volume' must be integer, got: {p['volume']!r}")
    return errors


def schema_changes(value: bytes | None) -> list[tuple[str, str]]:
    p = payload(value)
    if p is None:
        return []
    out = [("NEW_FIELD", k) for k in dict.fromkeys(p) if k not in BASELINE]
    out += [("REMOVED_FIELD", f) for f in BASELINE if f != "event_id" and f not in p]
    return out


def payload_event_id(value: bytes | None):
    p = payload(value) or {}
    v = p.get("event_id")
    return v if isinstance(v, str) else None
