"""Event contract checks and schema drift over the raw payload.

These read the raw view of each payload (every key with its JSON type), because the typed
decode cannot tell an absent key from a JSON null or a mistyped value. All checks are
built-in column expressions; a whole topic is validated in one pass without Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.functions.checks import (
    integer_ok,
    missing_field_message,
    numeric_ok,
    type_error_message,
)
from ticklake.functions.payload import (
    batch_id_of,
    is_present,
    object_text,
    raw_kind,
    raw_payload,
    raw_string,
    raw_text,
    typed_payload,
)
from ticklake.functions.source_text import payload_values
from ticklake.operators.ingest import spread_for_parse
from ticklake.schemas import BASELINE_FIELDS, REQUIRED_FIELDS, TICK_FIELDS

NEW_FIELD = "NEW_FIELD"
REMOVED_FIELD = "REMOVED_FIELD"


def with_raw_payload(messages: DataFrame, *carry: str | Column, typed: bool = False) -> DataFrame:
    """Parse each message's payload once into ``_m`` (``map<string, variant>``).

    The parse goes through a one-element ``inline`` so every later expression reads the
    parsed map instead of re-parsing the text. With ``typed``, the typed decode is made in
    the same step as ``_t``. Carries ``partition, offset, timestamp, batch_id`` and any
    extra columns named in ``carry``.
    """
    # An object may repeat a key inside a nested object; the last one counts, as at the top level.
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    base = [F.col("partition"), F.col("offset"), F.col("timestamp"),
            batch_id_of(F.col("timestamp")).alias("batch_id")]
    parsed = [raw_payload(F.col("value")).alias("_m")]
    if typed:
        parsed.append(typed_payload(F.col("value")).alias("_t"))
    return spread_for_parse(messages).select(F.inline(F.array(F.struct(*parsed))), *base, *carry)


def with_checked_values(df: DataFrame) -> DataFrame:
    """Add the views of ``_m`` that the contract checks read, each computed once.

    ``_present_<f>`` for the required fields, and ``_kind_<f>`` / ``_text_<f>`` (JSON kind
    and text) for price and volume. Every check then reads these columns, so a value's
    schema is inspected once however many checks and messages use it.
    """
    m = F.col("_m")
    cols = {f"_present_{f}": is_present(m[f]) for f in REQUIRED_FIELDS}
    for f in ("price", "volume"):
        cols[f"_kind_{f}"] = raw_kind(m[f])
        cols[f"_text_{f}"] = raw_text(m[f])
    return df.withColumns(cols)


def missing_required() -> Column:
    """Array of ``struct(field_name, error)`` for each required field absent or null."""
    items = [F.when(~F.col(f"_present_{name}"),
                    F.struct(F.lit(name).alias("field_name"),
                             missing_field_message(name).alias("error")))
             for name in REQUIRED_FIELDS]
    return F.filter(F.array(*items), lambda x: x.isNotNull())


def _present(kind: Column) -> Column:
    return kind.isNotNull() & (kind != "null")


def price_error() -> Column:
    kind, text = F.col("_kind_price"), F.col("_text_price")
    return F.when(_present(kind) & ~numeric_ok(kind, text), type_error_message("price", "numeric", kind, text))


def volume_error() -> Column:
    kind, text = F.col("_kind_volume"), F.col("_text_volume")
    return F.when(_present(kind) & ~integer_ok(kind, text), type_error_message("volume", "integer", kind, text))


def contract_errors() -> Column:
    """All contract errors of one payload, in contract order; empty when valid.

    Reads the columns added by ``with_checked_values``.
    """
    required = F.transform(missing_required(), lambda x: x["error"])
    return F.concat(required, F.array_compact(F.array(price_error(), volume_error())))


def payload_keys(m: Column) -> Column:
    """Distinct top-level keys of a payload, exact text; NULL without payload."""
    return F.array_distinct(F.map_keys(m))


def baseline_array() -> Column:
    return F.array(*[F.lit(f) for f in BASELINE_FIELDS])


def new_keys(m: Column, known: Column | None = None) -> Column:
    """Keys of the payload that the known field list lacks (baseline by default)."""
    known = baseline_array() if known is None else known
    return F.array_except(payload_keys(m), known)


def removed_keys(m: Column, known: Column | None = None) -> Column:
    """Known fields, other than ``event_id``, whose key the payload lacks.

    A key holding null is present. Without a payload there are no removals.
    """
    known = baseline_array() if known is None else known
    return F.when(m.isNotNull(), F.array_except(F.array_remove(known, "event_id"), payload_keys(m)))


def schema_changes(with_m: DataFrame, known: Column | None = None) -> DataFrame:
    """One row per (message, change): ``change_type`` NEW_FIELD or REMOVED_FIELD.

    Keeps ``partition, offset, timestamp, batch_id`` and the payload's ``event_id`` text.
    """
    m = F.col("_m")
    changes = F.concat(
        F.transform(F.coalesce(new_keys(m, known), F.array().cast("array<string>")),
                    lambda k: F.struct(F.lit(NEW_FIELD).alias("change_type"), k.alias("field_name"))),
        F.transform(F.coalesce(removed_keys(m, known), F.array().cast("array<string>")),
                    lambda k: F.struct(F.lit(REMOVED_FIELD).alias("change_type"), k.alias("field_name"))),
    )
    return (with_m.select("partition", "offset", "timestamp", "batch_id",
                          raw_string(m["event_id"]).alias("event_id"),
                          F.explode(changes).alias("c"))
            .select("partition", "offset", "timestamp", "batch_id", "event_id",
                    "c.change_type", "c.field_name"))


def field_types(messages: DataFrame) -> DataFrame:
    """How often each payload field came with each JSON type, and whether the baseline declares that type.

    A whole number conforms where a number is declared, and null everywhere. ``conforms`` is
    NULL for fields that the baseline does not declare.
    """
    declared = {"double": "number", "bigint": "integer", "string": "string"}
    kinds = [x for name, kind in TICK_FIELDS if name in BASELINE_FIELDS for x in (F.lit(name), F.lit(declared[kind.simpleString()]))]
    found = spread_for_parse(messages).select("timestamp", F.explode(payload_values(object_text(F.col("value")))).alias("field_name", "v"))
    seen = found.groupBy("field_name", F.col("v.kind").alias("json_type")).agg(
        F.count("*").alias("n_messages"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))
    wanted, given = F.try_element_at(F.create_map(*kinds), F.col("field_name")), F.col("json_type")
    fits = (given == wanted) | (given == "null") | ((given == "integer") & (wanted == "number"))
    return seen.withColumn("conforms", F.when(wanted.isNotNull(), fits))


def with_source_text(errors: DataFrame, field: str, shown: str) -> DataFrame:
    """Replace ``shown`` by the field's text as sent where it is an object or array; drops ``value`` and ``_kind_<field>``."""
    nested = F.col(f"_kind_{field}").isin("object", "array")
    source = payload_values(F.when(nested, object_text(F.col("value"))))[field]["text"]
    return errors.withColumn(shown, F.coalesce(source, F.col(shown))).drop("value", f"_kind_{field}")


def json_string(text: Column) -> Column:
    """A text as a JSON string literal, quotes included."""
    arr = F.to_json(F.array(text))
    return F.substring(arr, 2, F.length(arr) - 2)


def change_details(change_type: Column, field_name: Column) -> Column:
    """``{"type": "<change_type>", "field": "<field_name>"}`` with that exact spacing."""
    return F.concat(F.lit('{"type": '), json_string(change_type), F.lit(', "field": '),
                    json_string(field_name), F.lit("}"))


def evolution_log(changes: DataFrame, detected_at: Column | None = None) -> DataFrame:
    """One log row per (batch, change type, field) with a count and the first event id.

    A hash aggregate with partial aggregation: a field that changes in every message of a
    batch is pre-counted in each map task before the shuffle.
    """
    detected_at = F.current_timestamp() if detected_at is None else detected_at
    first = F.min_by(F.col("event_id"), F.struct("timestamp", "partition", "offset"))
    return (changes.groupBy("batch_id", "change_type", "field_name")
            .agg(F.count(F.lit(1)).alias("n_events"), first.alias("event_id"))
            .select("batch_id", "change_type", "field_name", "n_events", "event_id",
                    change_details(F.col("change_type"), F.col("field_name")).alias("details"),
                    detected_at.alias("detected_at")))
