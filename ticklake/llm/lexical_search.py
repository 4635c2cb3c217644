"""Rank documents for text queries by term weights, exactly, without scoring them all.

One pass over the documents keeps, for each, its length and how often it holds each query
term. Blocks of documents then become impact lists: for each term its documents, those to
which it adds most first. A query reads its lists from the top. Each document met is scored
whole by direct access, which also marks its place in all other lists. What lies behind the
unbroken run of marked places of each list bounds the score of every document not yet met;
reading stops when the last result is strictly above that bound, so ties are never lost.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticklake.llm.components import stored
from ticklake.llm.text import lower_plain_words, read_table, row_slices, text_bytes
from ticklake.llm.workers import map_batches
from ticklake.session import job_dir

RESULTS = 20
QUERY_BLOCK_WORDS = 500_000
BLOCK_POSTINGS = 4_000_000
FIRST_DEPTH = 32

_HELD = "doc_id long, size long, terms array<int>, counts array<int>"
_FOUND = "query long, item_id long, doc_id long, score long"


def query_blocks(items: DataFrame) -> Iterator[list[tuple[int, int | None, Counter]]]:
    """Number, id and term counts of the queries that have terms, in blocks of bounded size."""
    block, size = [], 0
    for number, row in enumerate(items.select("item_id", text_bytes().alias("text")).toLocalIterator()):
        terms = Counter(lower_plain_words(bytes(row.text) if row.text is not None else None))
        if terms:
            block.append((number, row.item_id, terms))
            size += terms.total()
        if size >= QUERY_BLOCK_WORDS:
            yield block
            block, size = [], 0
    if block:
        yield block


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its length, in a row."""
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


class ImpactLists:
    """The query terms of a block of documents, both by document and as lists by falling impact."""

    def __init__(self, terms: np.ndarray, impacts: np.ndarray, lengths: np.ndarray, n_terms: int):
        self.terms, self.impacts, self.lengths = terms, impacts, lengths
        self.starts = np.cumsum(lengths) - lengths
        self.documents = np.repeat(np.arange(len(lengths)), lengths)
        self.by_impact = np.lexsort((-impacts, terms))
        self.places = np.empty(len(terms), np.int64)
        self.places[self.by_impact] = np.arange(len(terms))
        self.heads = np.searchsorted(terms[self.by_impact], np.arange(n_terms + 1))
        self.repeats = np.zeros(n_terms, np.int64)

    def best(self, query: dict[int, int], order: np.ndarray, results: int) -> tuple[np.ndarray, np.ndarray]:
        """The highest-scoring documents above 0, equal scores by ``order``, and their scores."""
        terms = np.fromiter(query, np.int64, len(query))
        times = self.repeats[terms] = np.fromiter(query.values(), np.int64, len(query))
        at, ends = self.heads[terms].copy(), self.heads[terms + 1]
        marked, met = np.zeros(len(self.terms), bool), np.zeros(len(self.lengths), bool)
        top, scores, depth = np.empty(0, np.int64), np.empty(0, np.int64), FIRST_DEPTH
        while True:
            read = self.by_impact[ragged(at, np.minimum(depth, ends - at))]
            new = np.unique(self.documents[read])
            new = new[~met[new]]
            met[new] = True
            held, lengths = ragged(self.starts[new], self.lengths[new]), self.lengths[new]
            share = self.repeats[self.terms[held]]
            marked[self.places[held[share > 0]]] = True
            total = np.concatenate([[0], np.cumsum(self.impacts[held] * share)])
            last = np.cumsum(lengths)
            top, scores = np.concatenate([top, new]), np.concatenate([scores, total[last] - total[last - lengths]])
            keep = np.lexsort((order[top], -scores))[:results]
            top, scores = top[keep], scores[keep]
            bound = 0
            for i in np.flatnonzero(at < ends):
                behind = marked[at[i]:ends[i]]
                first = int(behind.argmin())
                at[i] = ends[i] if behind[first] else at[i] + first
                if at[i] < ends[i]:
                    bound += int(times[i] * self.impacts[self.by_impact[at[i]]])
            if not bound or (len(top) == results and scores[-1] > bound):
                self.repeats[terms] = 0
                return top[scores > 0], scores[scores > 0]
            depth *= 2


def _search_block(documents: DataFrame, block: list[tuple[int, int | None, Counter]], results: int, path: str) -> DataFrame:
    """The best documents of each part of the corpus for a block of queries."""
    context = documents.sparkSession.sparkContext
    numbers = {term: i for i, term in enumerate(sorted(set().union(*(terms for _, _, terms in block))))}
    n_terms, held_numbers = len(numbers), context.broadcast(numbers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = held_numbers.value
        for doc_ids, texts in row_slices(batches):
            words = [lower_plain_words(text) for text in texts]
            sizes = np.array([len(w) for w in words])
            ids = np.concatenate([np.fromiter(map(numbers.get, w, repeat(-1)), np.int64, len(w)) for w in words])
            keys = np.repeat(np.arange(len(words)), sizes) * n_terms + ids
            keys, counts = np.unique(keys[ids >= 0], return_counts=True)
            ends = pa.array(np.searchsorted(keys, np.arange(len(words) + 1) * n_terms), pa.int32())
            yield pa.record_batch({
                "doc_id": pa.array(doc_ids, pa.int64()), "size": pa.array(sizes, pa.int64()),
                "terms": pa.ListArray.from_arrays(ends, pa.array(keys % n_terms, pa.int32())),
                "counts": pa.ListArray.from_arrays(ends, pa.array(counts, pa.int32()))})

    def statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(n_terms + 2, np.int64)  # documents of each term; documents with terms; all terms
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            found[:n_terms] += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=n_terms)
            found[n_terms:] += [(sizes > 0).sum(), sizes.sum()]
        yield pa.record_batch({"place": pa.array(np.arange(n_terms + 2), pa.int32()), "n": pa.array(found)})

    held = stored(map_batches(documents.select("doc_id", text_bytes()), count, _HELD), path)
    totals = map_batches(held.select("size", "terms"), statistics, "place int, n long").groupBy("place").agg(F.sum("n").alias("n"))
    found = dict(totals.collect())
    n_documents, n_words = found.pop(n_terms, 0), found.pop(n_terms + 1, 0)
    weights = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * found.get(i, 0) + 1))) for i in range(n_terms)], np.int64)
    queries = context.broadcast((weights, [(number, item, {numbers[t]: c for t, c in terms.items()}) for number, item, terms in block]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, wanted = queries.value
        parts, postings = [], 0

        def answers() -> pa.RecordBatch:
            table = pa.Table.from_batches(parts).combine_chunks()
            ids = table.column("doc_id").combine_chunks()
            sizes, lengths = table.column("size").to_numpy(), table.column("terms").combine_chunks().value_lengths().to_numpy()
            terms, counts = (table.column(c).combine_chunks().flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
            middle = np.repeat(75 + (25 * sizes * n_documents) // n_words, lengths)
            lists = ImpactLists(terms, weights[terms] * ((1_000_000_000 * counts) // (1000 * counts + 12 * middle)), lengths, n_terms)
            order = ids.fill_null(np.iinfo(np.int64).max).to_numpy()
            rows = [(number, item, *lists.best(query, order, results)) for number, item, query in wanted]
            repeated = lambda at: pa.array([row[at] for row in rows for _ in row[2]], pa.int64())
            return pa.record_batch({"query": repeated(0), "item_id": repeated(1), "doc_id": ids.take(pa.array(np.concatenate([r[2] for r in rows]))),
                                    "score": pa.array(np.concatenate([r[3] for r in rows]))})

        for batch in batches:
            parts.append(batch)
            postings += len(batch.column("terms").flatten())
            if postings >= BLOCK_POSTINGS:
                yield answers()
                parts, postings = [], 0
        if postings:
            yield answers()

    return map_batches(held.where(F.size("terms") > 0), search, _FOUND)


def ranked_documents(documents: DataFrame, items: DataFrame, results: int = RESULTS) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``results`` best documents for each row of ``items``.

    Terms are runs of letters, digits and non-ASCII characters, A-Z in lower case. A rare term
    weighs more, and its repeats in one document add less and less, the less the longer the
    document. Equal scores rank by ascending ``doc_id``, null ids last; repeated rows of either
    table count as rows of their own. Documents that share no weighty term with an item are not
    listed, so an item without terms, a null text included, has no rows.
    """
    path, found = job_dir(documents.sparkSession, "lexical-search"), documents.sparkSession.createDataFrame([], _FOUND)
    for number, block in enumerate(query_blocks(items)):
        found = found.unionByName(_search_block(documents, block, results, f"{path}/{number}"))
    best = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= results).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of ``folder`` that are closest in wording to each benchmark item."""
    return ranked_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
