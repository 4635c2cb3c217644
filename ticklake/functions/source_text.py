"""The exact source text of each top-level value of a JSON payload.

Spark's JSON functions parse values and write them anew, so ``2.50`` comes back as ``2.5`` and
objects lose their spacing. Where the text itself matters, this Arrow-batched function walks
the top level of each payload and cuts every value out of the original text.
"""

from __future__ import annotations

import json
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_SCAN = json.JSONDecoder(parse_int=len, parse_float=len, parse_constant=len).scan_once  # values are not needed, only their ends
_SPACE = re.compile(r"[ \t\n\r]*")
_INTEGER = re.compile(r"-?[0-9]+")
_KINDS = {'"': "string", "{": "object", "[": "array", "t": "boolean", "f": "boolean", "n": "null"}


def top_level_values(text: str) -> dict[str, tuple[str, str]]:
    """Kind and text of each value of a JSON object, by key; the last value of a repeated key.

    A string gives its characters, any other value its source text. Kinds are ``string``,
    ``integer`` (no fraction, no exponent), ``number``, ``boolean``, ``object``, ``array`` and
    ``null``.
    """
    space = lambda at: _SPACE.match(text, at).end()
    found, at = {}, space(space(0) + 1)
    while text[at] != "}":
        key, at = json.decoder.scanstring(text, at + 1)
        at = space(space(at) + 1)
        value, end = _SCAN(text, at)
        source = text[at:end]
        kind = _KINDS.get(source[0]) or ("integer" if _INTEGER.fullmatch(source) else "number")
        found.pop(key, None)
        found[key] = (kind, value if kind == "string" else source)
        at = space(end)
        at = space(at + 1) if text[at] == "," else at
    return found


def payload_values(payload: Column) -> Column:
    """``map<key, struct<kind, text>>`` of a payload's top-level values.

    ``payload`` is the text of one JSON object; NULL gives NULL. Pass only texts that the
    payload views accept as an object.
    """

    @F.arrow_udf("array<struct<key:string,kind:string,text:string>>")
    def values(texts: pa.Array) -> pa.Array:
        clean = lambda s: s.encode("utf-8", "replace").decode()  # an escape may name half a character
        rows = [None if t is None else [{"key": clean(k), "kind": kind, "text": clean(v)} for k, (kind, v) in top_level_values(t).items()]
                for t in texts.to_pylist()]
        return pa.array(rows, pa.list_(pa.struct([("key", pa.string()), ("kind", pa.string()), ("text", pa.string())])))

    return F.map_from_entries(F.transform(values(payload), lambda v: F.struct(v["key"], F.struct(v["kind"], v["text"]))))
