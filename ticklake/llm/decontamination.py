"""Find benchmark passages in documents with an FM-index per shard of documents.

Each task indexes its documents shard by shard and searches all benchmark phrases in each
index. Words that no benchmark item uses cannot be part of a phrase: they split the text into
runs, and runs shorter than the shortest phrase are left out of the index.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm.components import stored
from ticklake.llm.fm_index import FMIndex
from ticklake.llm.text import lower_plain_words, read_table, row_slices, text_bytes
from ticklake.llm.workers import map_batches
from ticklake.session import job_dir

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5
BENCHMARK_BLOCK_WORDS = 1_000_000
SHARD_WORDS = 1_000_000
SHARD_DOCUMENTS = 20_000

_FOUND = "doc_id long, row_key long, n_words long, spans array<struct<first:bigint,last:bigint>>, items array<bigint>"
_SPAN = pa.struct([("first", pa.int64()), ("last", pa.int64())])


class Phrases:
    """Every window of a block of benchmark items, as word ids, grouped by length.

    A group holds its phrases as rows of an array, where each phrase's items start, and the items.
    """

    def __init__(self, items: list[tuple[int | None, list[bytes]]], window: int):
        self.ids: dict[bytes, int] = {}
        by_length: dict[int, list[tuple[int | None, np.ndarray]]] = {}
        for item, words in items:
            coded = np.array([self.ids.setdefault(w, len(self.ids) + 1) for w in words], np.int32)
            by_length.setdefault(min(len(coded), window), []).append((item, coded))
        self.groups = []
        for length, members in sorted(by_length.items()):
            views = [np.lib.stride_tricks.sliding_window_view(coded, length) for _, coded in members]
            phrases, which = np.unique(np.concatenate(views), axis=0, return_inverse=True)
            owner = np.repeat(np.arange(len(members)), [len(v) for v in views])
            named = np.array([item is not None for item, _ in members])[owner]
            held = np.unique(which.ravel()[named] * len(members) + owner[named])
            names = np.array([item or 0 for item, _ in members], np.int64)[held % len(members)]
            self.groups.append((length, phrases, np.searchsorted(held // len(members), np.arange(len(phrases) + 1)), names))
        self.shortest = self.groups[0][0] if self.groups else 0


class Shard:
    """Runs of benchmark words of some documents, then what the phrases hit in them."""

    def __init__(self, phrases: Phrases):
        self.phrases, self.keys, self.n_words = phrases, [], []
        self.runs, self.run_doc, self.run_start, self.size = [], [], [], 0

    def add(self, key: tuple, words: list[bytes]) -> None:
        ids = np.fromiter(map(self.phrases.ids.get, words, repeat(0)), np.int32, len(words))
        edges = np.flatnonzero(np.diff(np.concatenate([[False], ids > 0, [False]]).astype(np.int8)))
        for first, last in edges.reshape(-1, 2):
            if last - first >= self.phrases.shortest:
                self.runs.append(np.append(ids[first:last], 0))
                self.run_doc.append(len(self.keys))
                self.run_start.append(first)
                self.size += last - first + 1
        self.keys.append(key)
        self.n_words.append(len(words))

    def result(self) -> pa.RecordBatch:
        spans: list[list] = [[] for _ in self.keys]
        items: list[set] = [set() for _ in self.keys]
        if self.runs:
            self._search(spans, items)
        doc_ids, row_keys = zip(*self.keys)
        return pa.record_batch({
            "doc_id": pa.array(doc_ids, pa.int64()), "row_key": pa.array(row_keys, pa.int64()),
            "n_words": pa.array(self.n_words, pa.int64()), "spans": pa.array(spans, pa.list_(_SPAN)),
            "items": pa.array([sorted(i) for i in items], pa.list_(pa.int64()))})

    def _search(self, spans: list[list], items: list[set]) -> None:
        text = np.concatenate(self.runs)
        index = FMIndex(text, len(self.phrases.ids))
        offsets = np.cumsum([0, *map(len, self.runs)])
        docs, starts = np.array(self.run_doc), np.array(self.run_start)
        cover = np.zeros(len(text) + 1, np.int64)
        for length, phrases, first_name, names in self.phrases.groups:
            low, high = index.search(phrases)
            counts = high - low
            if not counts.any():
                continue
            phrase = np.repeat(np.arange(len(phrases)), counts)
            rows = np.arange(len(phrase)) - np.repeat(np.cumsum(counts) - counts, counts) + low[phrase]
            at = index.locate(rows)
            np.add.at(cover, at, 1)
            np.add.at(cover, at + length, -1)
            doc = docs[np.searchsorted(offsets, at, side="right") - 1]
            for pair in np.unique(doc * len(phrases) + phrase):
                own = pair % len(phrases)
                items[pair // len(phrases)].update(names[first_name[own]:first_name[own + 1]].tolist())
        edges = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(cover) > 0, [0]]).astype(np.int8)))
        for first, last in edges.reshape(-1, 2):
            run = np.searchsorted(offsets, first, side="right") - 1
            shift = int(starts[run] - offsets[run])
            spans[docs[run]].append({"first": int(first) + shift, "last": int(last) + shift})


def _benchmark_blocks(benchmark: DataFrame) -> Iterator[list[tuple[int | None, list[bytes]]]]:
    """The items that have words, in blocks of a bounded number of words. Without any, one empty block."""
    block, size, blocks = [], 0, 0
    for row in benchmark.select("item_id", text_bytes().alias("text")).toLocalIterator():
        words = lower_plain_words(bytes(row.text) if row.text is not None else None)
        if words:
            block.append((row.item_id, words))
            size += len(words)
        if size >= BENCHMARK_BLOCK_WORDS:
            yield block
            block, size, blocks = [], 0, blocks + 1
    if block or not blocks:
        yield block


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Where benchmark items occur in each document.

    Returns one row per document row: ``doc_id``, ``row_key`` (a hash of id and text), ``n_words``, ``spans`` (word ranges
    ``[first, last)`` to remove, possibly overlapping) and ``items`` (ids found). A phrase is
    ``window`` consecutive words of an item, or the whole item if it is shorter. Items without
    words match nothing, and an item without an id removes words but is not listed. A null or
    empty text has no words. The benchmark is sent to the tasks in blocks of bounded size, one
    pass over the documents for each. With several blocks, each pass is stored before the next
    block is sent, so driver and executors hold one block at a time.
    """
    keyed = documents.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), text_bytes())
    context, passes, folder = documents.sparkSession.sparkContext, [], job_dir(documents.sparkSession, "benchmark-hits")
    blocks = _benchmark_blocks(benchmark)
    block = next(blocks)
    for following in chain(blocks, [None]):
        held = context.broadcast(Phrases(block, window))

        def search(batches: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            shard = Shard(held.value)
            for doc_ids, row_keys, texts in row_slices(batches):
                for key, text in zip(zip(doc_ids, row_keys), texts):
                    shard.add(key, lower_plain_words(text))
                    if shard.size >= SHARD_WORDS or len(shard.keys) >= SHARD_DOCUMENTS:
                        yield shard.result()
                        shard = Shard(held.value)
            if shard.keys:
                yield shard.result()

        found = map_batches(keyed, search, _FOUND)
        if following is None and not passes:
            return found
        passes.append(stored(found, f"{folder}/{len(passes)}"))
        held.destroy()
        block = following
    every = passes[0]
    for more in passes[1:]:
        every = every.unionByName(more)
    merged = every.groupBy("doc_id", "row_key").agg(
        F.first("n_words").alias("n_words"), F.flatten(F.collect_list("spans")).alias("spans"),
        F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"),
        (F.count("*") / len(passes)).cast("int").alias("copies"))
    return merged.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).drop("copies", "copy")


def _covered_words(spans: str) -> F.Column:
    """Words in the union of the ranges."""
    start = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).cast("long").alias("end"))
    total = F.aggregate(F.array_sort(spans), start, lambda sofar, span: F.struct(
        (sofar["words"] + F.greatest(F.lit(0), span["last"] - F.greatest(span["first"], sofar["end"]))).alias("words"),
        F.greatest(sofar["end"], span["last"]).alias("end")))
    return total["words"]


def _contaminated() -> F.Column:
    return (F.col("n_hit") > 0) & (F.col("n_hit") * 100 >= F.col("n_words") * CONTAMINATED_PERCENT)


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document row: words, words inside benchmark passages, items found, verdict.

    A document is contaminated when at least ``CONTAMINATED_PERCENT`` of its words lie in
    benchmark passages. Null ids stay null; repeated rows give repeated results.
    """
    found = benchmark_hits(documents, benchmark).withColumn("n_hit", _covered_words("spans"))
    names = F.array_join(F.array_sort(F.transform("items", lambda item: item.cast("string"))), ",")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"),
        _contaminated().alias("contaminated"))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark contamination of every document of ``folder``."""
    return contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def clean_of_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, all columns kept. Rows that share an id, or have none, are judged one by one."""
    found = benchmark_hits(documents, benchmark).withColumn("n_hit", _covered_words("spans"))
    removed = found.where(_contaminated()).select(F.col("row_key").alias("_row_key")).distinct()
    return documents.withColumn("_row_key", F.xxhash64("doc_id", "text")).join(removed, "_row_key", "left_anti").select(*documents.columns)
