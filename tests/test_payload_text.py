"""What counts as a payload, and the source text of its values."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ticklake.functions import payload, source_text
from ticklake.operators import contract
from ticklake.plans import quality
from ticklake.schemas import MESSAGE_SCHEMA

# Texts made up for the test: whole objects, and texts that only begin like one.
OBJECTS = ['{}', ' {"symbol": "q"}\n', '{"symbol":"q","symbol":"r"}', '{"price":NaN}', '{"a":{"b":[1,{"c":"}"}]}}']
OTHERS = ["", " ", "null", "[1]", '"text"', "12", "{'symbol':'q','price':1}", '{"symbol":\'q\'}', '{"symbol":"q"} x', '{"symbol":"q"}{}', '{"symbol":"q"},{}',
          '{"symbol":"q"},{"_end_of_message":true}] x', '{"symbol":"q"},{"_end_of_message":"1"}] x', '{"symbol":"q"}]', '{"symbol":"q"', '{"symbol":"q",}', "{symbol:1}"]


def test_both_views_take_whole_objects_only(spark):
    rows = [(i, bytearray(t.encode())) for i, t in enumerate(OBJECTS + OTHERS)] + [(99, None), (98, bytearray(b'{"symbol":"\xff"}'))]
    value = F.col("value")
    found = spark.createDataFrame(rows, "i int, value binary").select(
        "i", payload.typed_payload(value).isNotNull(), payload.raw_payload(value).isNotNull(), payload.object_text(value).isNotNull()).collect()
    for i, *views in found:
        assert views == [i < len(OBJECTS)] * 3, (OBJECTS + OTHERS)[i] if i < 90 else i


json_values = st.recursive(st.none() | st.booleans() | st.integers() | st.floats() | st.text(max_size=5),
                           lambda inner: st.lists(inner, max_size=3) | st.dictionaries(st.text(max_size=3), inner, max_size=3), max_leaves=6)


@given(st.dictionaries(st.text(max_size=5), json_values, max_size=5), st.sampled_from([None, 1, "\t"]), st.booleans())
def test_values_are_cut_from_the_text(value, indent, ascii_only):
    text = json.dumps(value, indent=indent, ensure_ascii=ascii_only)
    found = source_text.top_level_values(text)
    assert list(found) == list(value)
    for key, (kind, source) in found.items():
        assert source == value[key] if kind == "string" else source in text and repr(json.loads(source)) == repr(value[key])


def messages(spark, folder, texts):
    rows = [(bytearray(b"q"), bytearray(t.encode()), "t", 0, i, dt.datetime(2031, 5, 17) + dt.timedelta(seconds=i)) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(f"{folder}/tick_messages.parquet")
    return str(folder)


def test_keys_are_compared_with_the_payload_symbol(spark, tmp_path):
    folder = messages(spark, tmp_path / "t", ['{"symbol":"q"}', '{"symbol":"q"} trailing', "{'symbol':'q'}", '{"symbol":"r"}'])
    assert {r.offset: r.kind for r in quality.symbol_key_mismatch(spark, folder).collect()} == {1: "key_only", 2: "key_only", 3: "differ"}


@pytest.mark.parametrize("known", [["a"], ["a", "event_id", "gone"]])
def test_changes_against_a_field_list(spark, tmp_path, known):
    folder = messages(spark, tmp_path / "t", ['{"a":null,"B":1}', "junk"])
    parsed = contract.with_raw_payload(spark.read.parquet(f"{folder}/tick_messages.parquet"))
    changes = contract.schema_changes(parsed, F.array(*[F.lit(n) for n in known])).collect()
    expected = {("NEW_FIELD", "B")} | {("REMOVED_FIELD", n) for n in known if n == "gone"}
    assert {(r.change_type, r.field_name) for r in changes} == expected and {r.offset for r in changes} == {0}
