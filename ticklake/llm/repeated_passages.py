"""Remove passages that occur more than once in the corpus.

A window is ``WINDOW_WORDS`` consecutive words. Its anchor is the smallest hash among its
word groups of ``ANCHOR_WORDS``, so equal windows have equal anchors, and neighbouring windows
mostly share one: a run of them travels as one row. Runs whose anchor occurs once cannot
repeat. If all runs of an anchor are equal, all their windows repeat. Only where runs of one
anchor differ, mostly at the ends of copied passages, are single windows counted. Every step
is an aggregation or a join on a hash, so a passage that a third of all documents share is
pre-aggregated or split like any frequent key.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm.components import stored
from ticklake.llm.text import mix, read_table, row_slices, space_words, text_bytes, window_hashes, word_hashes
from ticklake.llm.workers import map_batches
from ticklake.session import job_dir

WINDOW_WORDS = 35
ANCHOR_WORDS = 8

_RESULT = "doc_id long, n_words long, n_removed long, kept_sha256 string"


def _anchors(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each window's hash and anchor, and the first window of each run of windows with one anchor place."""
    hashes = word_hashes.of(words)
    windows = window_hashes(hashes, WINDOW_WORDS)
    if not len(windows):
        return windows, windows, np.empty(0, np.int64)
    # Of equal hashes in a window the leftmost counts, so equal windows never share an anchor place.
    groups = window_hashes(hashes, ANCHOR_WORDS)
    place = np.arange(len(groups))
    width, size = WINDOW_WORDS - ANCHOR_WORDS + 1, 1
    earlier = lambda a, b: np.where(groups[a] <= groups[b], a, b)
    while 2 * size <= width:
        place, size = earlier(place[:-size], place[size:]), 2 * size
    place = earlier(place[:len(windows)], place[width - size:])
    return windows, groups[place], np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for keys, texts in row_slices(batches):
        parts = [[], [], [], []]
        for key, text in zip(keys, texts):
            windows, anchors, first = _anchors(space_words(text))
            if len(first):
                last = np.append(first[1:], len(windows)) - 1
                # A run is shorter than a window, so its first and last window hold all its words.
                content = mix(windows[first] * np.uint64(3) + windows[last] + (last - first).astype(np.uint64))
                runs, at, copies = np.unique(content, return_index=True, return_counts=True)
                for part, values in zip(parts, (np.full(len(runs), key), anchors[first][at].view(np.int64), runs.view(np.int64), copies)):
                    part.append(values)
        columns = [np.concatenate(p) if p else np.empty(0, np.int64) for p in parts]
        yield pa.record_batch(dict(zip(("row_key", "anchor", "content", "copies"), map(pa.array, columns))))


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct windows of each text whose anchors have differing runs."""
    for keys, texts, mixed in row_slices(batches):
        parts = [[], [], []]
        for key, text, own in zip(keys, texts, mixed):
            windows, anchors, _ = _anchors(space_words(text))
            values, copies = np.unique(windows[np.isin(anchors, np.array(own, np.int64).view(np.uint64))], return_counts=True)
            for part, column in zip(parts, (np.full(len(values), key), values.view(np.int64), copies)):
                part.append(column)
        columns = [np.concatenate(p) if p else np.empty(0, np.int64) for p in parts]
        yield pa.record_batch(dict(zip(("row_key", "window", "copies"), map(pa.array, columns))))


def remaining_words(text: bytes | None, whole: list[int], windows: list[int]) -> tuple[int, list[bytes]]:
    """The number of words, and those outside every repeated window."""
    words = space_words(text)
    if not whole and not windows:
        return len(words), words
    own, anchors, _ = _anchors(words)
    repeated = np.isin(anchors, np.array(whole, np.int64).view(np.uint64)) | np.isin(own, np.array(windows, np.int64).view(np.uint64))
    change = np.zeros(len(words) + 1, np.int64)
    change[:len(own)] += repeated
    change[len(words) - len(own) + 1 if len(own) else 0:][:len(own)] -= repeated
    return len(words), [w for w, covered in zip(words, np.cumsum(change)) if not covered]


def _marked(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The repeats of each document that has some, by ``row_key``; and the documents with their ``_row_key``.

    ``whole`` lists anchors whose windows all repeat, ``windows`` single repeated windows.
    """
    path = job_dir(documents.sparkSession, "repeated-passages")
    keyed = documents.withColumn("_row_key", F.xxhash64("doc_id", "text"))
    texts = keyed.select(F.col("_row_key").alias("row_key"), text_bytes())
    runs = stored(map_batches(texts, _runs, "row_key long, anchor long, content long, copies long"), f"{path}/runs")
    shared = runs.groupBy("anchor").agg(F.sum("copies").alias("n"), (F.min("content") != F.max("content")).alias("mixed")).where("n > 1")
    anchors = runs.select("row_key", "anchor").join(shared.select("anchor", "mixed"), "anchor")
    pick = lambda wanted: F.collect_set(F.when(wanted, F.col("anchor")))
    anchors = stored(anchors.groupBy("row_key").agg(pick(~F.col("mixed")).alias("whole"), pick(F.col("mixed")).alias("mixed")), f"{path}/anchors")
    unclear = texts.join(anchors.where(F.size("mixed") > 0).select("row_key", "mixed"), "row_key").select("row_key", "text", "mixed")
    windows = stored(map_batches(unclear, _windows, "row_key long, window long, copies long"), f"{path}/windows")
    again = windows.groupBy("window").agg(F.sum("copies").alias("n")).where("n > 1").select("window")
    again = windows.join(again, "window").groupBy("row_key").agg(F.collect_set("window").alias("windows"))
    repeats = anchors.select("row_key", "whole").join(again, "row_key", "left")
    return stored(repeats.where("size(whole) > 0 or windows is not null"), f"{path}/repeats"), keyed


def _with_repeats(documents: DataFrame) -> DataFrame:
    """The documents with ``_whole`` and ``_windows``, empty arrays where nothing repeats."""
    repeats, keyed = _marked(documents)
    repeats = repeats.select(*[F.col(c).alias(f"_{c}") for c in repeats.columns])
    none = F.array().cast("array<bigint>")
    return keyed.join(repeats, "_row_key", "left").withColumns({c: F.coalesce(c, none) for c in ("_whole", "_windows")}).drop("_row_key")


def repeated_passages(documents: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_sha256`` for every document row.

    A word goes if a window around it also starts anywhere else, in the same or another
    document; all copies go. Windows are judged on the input. ``kept_sha256`` is the hash of
    the remaining words joined by single spaces. A null or empty text has no words. Repeated
    rows repeat each other's passages; null ids are passed through.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, texts, whole, windows in row_slices(batches):
            found = [remaining_words(*row) for row in zip(texts, whole, windows)]
            yield pa.record_batch({
                "doc_id": pa.array(doc_ids, pa.int64()), "n_words": pa.array([n for n, _ in found], pa.int64()),
                "n_removed": pa.array([n - len(kept) for n, kept in found], pa.int64()),
                "kept_sha256": pa.array([hashlib.sha256(b" ".join(kept)).hexdigest() for _, kept in found])})

    return map_batches(_with_repeats(documents).select("doc_id", text_bytes(), "_whole", "_windows"), judge, _RESULT)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated passages in the documents of ``folder``."""
    return repeated_passages(read_table(spark, folder, "documents"))


def without_repeated_passages(documents: DataFrame) -> DataFrame:
    """The documents with repeated passages cut from their texts, all columns kept.

    Texts without repeats stay as they are. Others become their remaining words, joined by
    spaces; a document with none left is dropped. ``n_chars``, if present, follows the text.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("_text", "_whole", "_windows")))
            texts = [b" ".join(remaining_words(*row)[1]) if row[1] or row[2] else row[0] for row in rows]
            batch = batch.set_column(batch.schema.get_field_index("_text"), "_text", pa.array(texts, pa.binary()))
            yield batch.select([c for c in batch.schema.names if c not in ("_whole", "_windows")])

    marked = _with_repeats(documents).withColumn("_text", text_bytes()).withColumn("_cut", F.size("_whole") + F.size("_windows") > 0)
    marked = marked.select(*[c for c in documents.columns if c != "text"], "_cut", "_text", "_whole", "_windows")
    kept = marked.drop("_whole", "_windows")
    result = map_batches(marked, cut, kept.schema).where("not _cut or length(_text) > 0").withColumn("text", F.col("_text").cast("string"))
    if "n_chars" in documents.columns:
        kind = documents.schema["n_chars"].dataType
        result = result.withColumn("n_chars", F.when(F.col("_cut"), F.length("text").cast(kind)).otherwise(F.col("n_chars")))
    return result.select(*documents.columns)
