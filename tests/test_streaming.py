"""The streaming consumer: exactly-once layers, resume, replay and refusal."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from ticklake.plans import ingest
from ticklake.schemas import MESSAGE_SCHEMA
from ticklake.streaming import consumer
from ticklake.streaming.consumer import LayerPaths, LayerWriter, committed_layer

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


NO_VALUE = object()


def _msg(i, seconds, event_id, symbol="ABC1", price=10.0, raw=None):
    # Tick payloads made up for the test.
    body = None if raw is NO_VALUE else raw if raw is not None else json.dumps(
        {"event_id": event_id, "schema_version": "v1", "symbol": symbol, "price": price, "volume": 100,
         "bid": price - 0.01, "ask": price + 0.01, "exchange": "ATLX",
         "event_timestamp": (T0 + dt.timedelta(seconds=seconds)).isoformat() + "+00:00", "producer_id": "p"})
    value = None if body is None else bytearray(body.encode())
    return (bytearray(symbol.encode()) if symbol else None, value, "t", 0, i, T0 + dt.timedelta(seconds=seconds))


def _messages():
    return [
        _msg(0, 1, "E1"), _msg(1, 2, "E1"),            # same id, same 10 s window: one survives
        _msg(2, 3, "E2", price=-1.0),                   # negative price: dead letter
        _msg(3, 4, None, raw='{"event_id": "E3", "sym'),  # truncated payload: dead letter
        _msg(4, 5, None, raw=NO_VALUE),                 # null value: dead letter
        _msg(5, 12, "E1"),                              # same id in the next window: kept
        _msg(6, 13, "E4", symbol=""),                   # empty symbol passes the rule
        _msg(7, 25, "E5"), _msg(8, 26, "E5"),
    ]


def _write_part(spark, folder, name, rows):
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, name, "tick_messages.parquet"))


def _silver_keys(spark, paths):
    return sorted((r.partition, r.offset) for r in committed_layer(spark, paths, "silver").collect())


def test_stream_layers_equal_batch_layers(spark, tmp_path):
    src = str(tmp_path / "src")
    _write_part(spark, src, "a", _messages())
    paths = LayerPaths(str(tmp_path / "layers"))
    consumer.run_to_end(consumer.read_message_files(spark, src, glob="*.parquet", recursive=True), paths)
    batch = ingest.silver_layer(spark, src + "/a")
    assert _silver_keys(spark, paths) == sorted((r.partition, r.offset) for r in batch.collect())
    assert committed_layer(spark, paths, "bronze").count() == len(_messages())
    assert committed_layer(spark, paths, "dlq").count() == 3


def test_resume_continues_and_dedupes_across_micro_batches(spark, tmp_path):
    msgs = _messages()
    src = str(tmp_path / "src")
    paths = LayerPaths(str(tmp_path / "layers"))
    stream = lambda: consumer.read_message_files(spark, src, glob="*.parquet", recursive=True)
    _write_part(spark, src, "a", msgs[:1])          # the window of E1 is split across two runs
    consumer.run_to_end(stream(), paths)
    _write_part(spark, src, "b", msgs[1:])
    consumer.run_to_end(stream(), paths)
    whole = str(tmp_path / "whole")
    _write_part(spark, whole, "a", msgs)
    expected = sorted((r.partition, r.offset) for r in ingest.silver_layer(spark, whole + "/a").collect())
    assert _silver_keys(spark, paths) == expected
    assert committed_layer(spark, paths, "bronze").count() == len(msgs)


def test_replayed_micro_batch_adds_nothing(spark, tmp_path):
    df = spark.createDataFrame(_messages(), MESSAGE_SCHEMA)
    paths = LayerPaths(str(tmp_path / "layers"))
    writer = LayerWriter(paths)
    writer(df, 0)
    first = (_silver_keys(spark, paths), committed_layer(spark, paths, "bronze").count())
    writer(df, 0)
    assert (_silver_keys(spark, paths), committed_layer(spark, paths, "bronze").count()) == first


def test_uncommitted_micro_batch_is_invisible(spark, tmp_path):
    df = spark.createDataFrame(_messages(), MESSAGE_SCHEMA)
    paths = LayerPaths(str(tmp_path / "layers"))

    def failing_sink(rows, epoch):
        raise RuntimeError("sink down")

    with pytest.raises(RuntimeError):
        LayerWriter(paths, on_silver=[failing_sink])(df, 0)
    assert committed_layer(spark, paths, "bronze").count() == 0
    LayerWriter(paths)(df, 0)
    assert committed_layer(spark, paths, "bronze").count() == len(_messages())


def test_empty_micro_batch_writes_nothing(spark, tmp_path):
    paths = LayerPaths(str(tmp_path / "layers"))
    LayerWriter(paths)(spark.createDataFrame([], MESSAGE_SCHEMA), 0)
    assert not os.path.exists(paths.bronze)


def test_new_checkpoint_over_written_tables_is_refused(spark, tmp_path):
    src = str(tmp_path / "src")
    _write_part(spark, src, "a", _messages())
    paths = LayerPaths(str(tmp_path / "layers"))
    LayerWriter(paths)(spark.createDataFrame(_messages(), MESSAGE_SCHEMA), 0)
    with pytest.raises(RuntimeError, match="refusing"):
        consumer.start_ingest(consumer.read_message_files(spark, src, glob="*.parquet", recursive=True),
                              paths, available_now=True)


def test_stored_batch_counts_match_the_layers(spark, tmp_path):
    msgs = _messages()
    src = str(tmp_path / "src")
    paths = LayerPaths(str(tmp_path / "layers"))
    stream = lambda: consumer.read_message_files(spark, src, glob="*.parquet", recursive=True)
    _write_part(spark, src, "a", msgs[:1])
    consumer.run_to_end(stream(), paths)
    _write_part(spark, src, "b", msgs[1:])
    consumer.run_to_end(stream(), paths)
    report = {r.batch_id: (r.bronze_rows, r.silver_rows, r.dlq_rows)
              for r in consumer.per_batch_report(spark, paths).collect()}
    counted: dict = {}
    for layer, i in (("bronze", 0), ("silver", 1), ("dlq", 2)):
        rows = committed_layer(spark, paths, layer)
        col = "_batch_id" if layer == "bronze" else "batch_id"
        for r in rows.groupBy(col).count().collect():
            counted.setdefault(r[0], [0, 0, 0])[i] = r["count"]
    assert report == {k: tuple(v) for k, v in counted.items()}


def test_rewriting_a_write_id_replaces_it(spark, tmp_path):
    from ticklake.sinks.tables import replace_write
    # Rows made up for the test, including an empty symbol.
    rows = spark.createDataFrame([("A", 1), ("", 2), ("a", 3)], "symbol string, v long")
    path = str(tmp_path / "t")
    replace_write(rows, path, 0, ["symbol"])
    replace_write(rows, path, 1, ["symbol"])
    replace_write(rows, path, 0, ["symbol"])
    back = spark.read.parquet(path)
    assert back.count() == 6
    got = sorted(((r.symbol, r.v) for r in back.filter("_write_id = 0").collect()), key=repr)
    assert got == sorted([("", 2), ("A", 1), ("a", 3)], key=repr)


def test_a_table_of_many_files_streams_whole(spark, small_dir, tmp_path):
    table = spark.read.parquet(f"{small_dir}/tick_messages.parquet")
    table.repartition(5).write.parquet(f"{tmp_path}/tick_messages.parquet")
    query = (consumer.read_message_files(spark, str(tmp_path)).writeStream.format("memory").queryName("many_files")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    assert spark.table("many_files").count() == table.count()
    with pytest.raises(FileNotFoundError):
        consumer.read_message_files(spark, f"{tmp_path}/none")
