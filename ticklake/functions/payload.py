"""Column expressions over the raw JSON payload of a message.

Two views of one payload are used:

* the typed view, ``from_json`` against the fixed v1+v2 field schema, which is what the
  layers store: absent keys, JSON nulls and mistyped values all become NULL;
* the raw view, ``from_json`` into ``map<string, variant>``, which keeps every top-level
  key exactly and each value with its JSON type. It is NULL exactly when the message has no
  JSON object (null, empty, invalid UTF-8, not JSON, or not an object), and it tells an
  absent key from a JSON null and a quoted number from a bare one.

Both are plain Catalyst expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticklake.functions.source_text import payload_values
from ticklake.schemas import TICK_FIELD_NAMES, TICK_PAYLOAD_SCHEMA, TRIGGER_SECONDS


def payload_text(value: Column) -> Column:
    """The message value as UTF-8 text; NULL when it is null or not valid UTF-8."""
    return F.when(F.is_valid_utf8(value), value.cast("string"))


_END = "_end_of_message"


def _whole_value(value: Column, kind: T.DataType) -> Column:
    """The message parsed as ``kind``; NULL unless its text is one JSON value and nothing else.

    The parser ignores what follows a complete value. The text is therefore parsed as the
    first of two array elements, the second being an end mark that must come through. The mark
    holds the text's own hash, which no text can hold itself.
    """
    text, mark = payload_text(value), F.xxhash64(payload_text(value))
    whole = F.concat(F.lit("["), text, F.lit(f',{{"{_END}":"'), mark.cast("string"), F.lit('"}]'))
    parsed = F.from_json(whole, T.ArrayType(kind), {"allowSingleQuotes": "false"})
    ended = lambda items: (F.get(items, F.lit(1))[_END].cast("string") == mark.cast("string")) & (F.size(items) == 2)
    return F.transform(F.array(parsed), lambda items: F.when(ended(items), F.get(items, F.lit(0))))[0]


def typed_payload(value: Column) -> Column:
    """The payload decoded against the v1+v2 schema, as a struct with the twelve fields.

    Syntax errors, text after the object and non-objects give NULL; a field of the wrong JSON type
    is NULL on its own while the other fields are kept.
    """
    return _whole_value(value, T.StructType([*TICK_PAYLOAD_SCHEMA.fields, T.StructField(_END, T.StringType())]))


def raw_payload(value: Column) -> Column:
    """The payload as ``map<string, variant>``: every top-level key with its JSON value."""
    return _whole_value(value, T.MapType(T.StringType(), T.VariantType()))


def object_text(value: Column) -> Column:
    """The text of a message that has a payload, else NULL."""
    return F.when(typed_payload(value).isNotNull(), payload_text(value))


def new_field_values(value: Column) -> Column:
    """``map<field, text>`` of the payload fields that the tick schema does not know.

    A string gives its characters, another value its text as sent; nulls are left out. Only
    payloads with such fields are scanned for their source text.
    """
    known = F.array(*[F.lit(name) for name in TICK_FIELD_NAMES])
    others = F.size(F.array_except(F.json_object_keys(payload_text(value)), known)) > 0
    # json_object_keys knows no bare NaN and gives NULL there.
    found = payload_values(F.when(F.coalesce(others, F.lit(True)), object_text(value)))
    wanted = F.map_filter(found, lambda k, v: ~F.array_contains(known, k) & (v["kind"] != "null"))
    return F.transform_values(wanted, lambda _, v: v["text"])


def raw_kind(v: Column) -> Column:
    """JSON kind of a raw value: null, string, number, boolean, object or array.

    An absent key (SQL NULL) gives SQL NULL. The value's schema is inspected once.
    """
    tag = F.lower(F.regexp_extract(F.schema_of_variant(v), r"^(VOID|STRING|BOOLEAN|OBJECT|ARRAY)", 1))
    kind = F.when(tag == "", F.lit("number")).when(tag == "void", F.lit("null")).otherwise(tag)
    return F.when(v.isNotNull(), kind)


def raw_text(v: Column) -> Column:
    """JSON text of a raw value; a string gives its text without quotes."""
    return F.try_variant_get(v, "$", "string")


def raw_string(v: Column) -> Column:
    """The text of a raw value when it is a JSON string, else NULL."""
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))


def is_present(v: Column) -> Column:
    """True when the key exists and does not hold JSON null."""
    return v.isNotNull() & ~F.is_variant_null(v)


def batch_id_of(ts: Column, seconds: int = TRIGGER_SECONDS) -> Column:
    """Micro-batch number of a broker timestamp: whole ``seconds`` windows since the epoch."""
    micros = F.unix_micros(ts)
    width = F.lit(seconds * 1_000_000).cast("long")
    return F.call_function("div", micros - F.pmod(micros, width), width)
