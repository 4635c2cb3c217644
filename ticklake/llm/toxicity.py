"""Toxicity from the nearest labelled examples.

Texts are TF-IDF vectors over terms that tell toxic examples from others: words and word
beginnings, which catch the many endings of a stem. Further terms stand for the first, second
and later word that carries such a term, and one for every text, so texts with few toxic
words differ from texts with many. The examples form an inverted
index in blocks. Each block keeps the largest weight of every term, so a search reads blocks
by falling upper bound and stops when no block can still hold a nearer example: the
neighbours are exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm.samples import fit_rising, fold, labelled_sample
from ticklake.llm.text import REMEMBERED_WORDS, lower_plain_words, read_table, row_slices, text_bytes
from ticklake.llm.workers import map_batches

SAMPLE_PER_CLASS = 2000
TERMS = 1024
NEIGHBOURS = 25
BLOCK_EXAMPLES = 64
TOXIC_SCORE = 0.7
HELD_OUT_FOLD, FOLDS = 1, 3
PREFIX_BYTES = range(4, 11)
COUNTED_WORDS = 6
CLEAN_PENALTY = 10
EVIDENCE = 3


def word_terms(word: bytes) -> list[bytes]:
    """The word itself and its beginnings."""
    return [word + b"$", *(word[:n] for n in PREFIX_BYTES if len(word) >= n)]


def telling_terms(sample: list[tuple[int, bytes, int]]) -> list[bytes]:
    """The terms that toxic examples have much more often than others, at most ``TERMS``."""
    labels = [label for *_, label in sample]
    toxic, clean = max(labels.count(1), 1), max(labels.count(0), 1)
    among: list[dict[bytes, int]] = [Counter(), Counter()]
    for label in (1, 0):
        for _, text, own in sample:
            if own == label:
                found = {t for w in set(lower_plain_words(text)) for t in word_terms(w)}
                among[label].update(found if label else found & among[1].keys())
        among[1] = {t: n for t, n in among[1].items() if n >= 3}
    gain = {t: n / toxic - CLEAN_PENALTY * among[0][t] / clean for t, n in among[1].items()}
    return sorted((t for t in gain if gain[t] > 0), key=lambda t: (-gain[t], t))[:TERMS]


class Vocabulary:
    """Finds terms in texts. Number 0 stands for every text, the next ones for the count of words with a term."""

    def __init__(self, terms: list[bytes]):
        self.term = {t: i + 1 + COUNTED_WORDS for i, t in enumerate(terms)}
        self.size = 1 + COUNTED_WORDS + len(terms)
        self.known: dict[bytes, tuple[int, ...]] = {}

    def bag(self, text: bytes | None) -> tuple[tuple[int, int], ...]:
        """The terms of a text and how often it has them."""
        found, carriers = Counter(), 0
        for word, n in Counter(lower_plain_words(text)).items():
            terms = self.known.get(word)
            if terms is None:
                terms = tuple(self.term[t] for t in word_terms(word) if t in self.term)
                if len(self.known) < REMEMBERED_WORDS:
                    self.known[word] = terms
            if terms:
                carriers += n
                for term in terms:
                    found[term] += n
        for k in range(min(carriers, COUNTED_WORDS)):
            found[k + 1] = 1
        return tuple(sorted(found.items()))


def document_shares(documents: DataFrame, vocabulary: Broadcast) -> np.ndarray:
    """The share of all documents that hold each term. Each task sends one count per term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocabulary.value.size, np.int64)
        for (texts,) in row_slices(batches):
            counts[0] += len(texts)
            for text in texts:
                counts[[t for t, _ in vocabulary.value.bag(text)]] += 1
        term = np.flatnonzero(counts)
        yield pa.record_batch({"term": pa.array(term, pa.int64()), "n": pa.array(counts[term])})

    counts = np.zeros(vocabulary.value.size)
    for term, n in map_batches(documents.select(text_bytes()), count, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        counts[term] = n
    return counts / max(counts[0], 1)


class ExampleIndex:
    """Labelled examples, searchable by exact cosine. ``often`` is the share of documents that hold each term."""

    def __init__(self, sample: list[tuple[int, bytes, int]], toxic_share: float, vocabulary: Vocabulary, often: np.ndarray):
        self.labels = np.array([label for *_, label in sample], np.int64)
        self.ids = [doc_id for doc_id, *_ in sample]
        toxic, clean = max(int(self.labels.sum()), 1), max(int((self.labels == 0).sum()), 1)
        self.vocabulary = vocabulary
        self.answers: dict[tuple, tuple] = {}
        bags = [vocabulary.bag(text) for _, text, _ in sample]
        self.idf = -np.log(np.clip(often, 1e-4, 0.9))
        self.idf[0] = 2.0
        rows = np.zeros((-(-max(len(bags), 1) // BLOCK_EXAMPLES) * BLOCK_EXAMPLES, len(often)))
        for row, terms in zip(rows, bags):
            row[[0, *(t for t, _ in terms)]] = self._weights(terms)
        order = sorted(range(len(bags)), key=lambda i: tuple(np.flatnonzero(rows[i])))  # like examples share blocks
        rows[:len(bags)], self.labels, self.ids = rows[order], self.labels[order], [self.ids[i] for i in order]
        self.blocks = rows.reshape(-1, BLOCK_EXAMPLES, len(often)).transpose(0, 2, 1).copy()
        self.largest = self.blocks.max(axis=2)
        self.votes = np.where(self.labels == 1, toxic_share / toxic, (1 - toxic_share) / clean) * len(self.labels)
        self.curve = np.zeros(1), np.full(1, 0.5)
        if len(bags):
            votes = [self._vote(*self.nearest(bags[i], skip=place)) for place, i in enumerate(order)]
            self.curve = fit_rising(votes, self.labels, self.votes)

    def _weights(self, terms) -> np.ndarray:
        weights = np.array([1.0, *(1 + math.log(n) for _, n in terms)]) * self.idf[[0, *(t for t, _ in terms)]]
        return weights / np.linalg.norm(weights)

    def nearest(self, terms, skip: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of the nearest examples; equal cosines go by place in the index."""
        at, weights = [0, *(t for t, _ in terms)], self._weights(terms)
        bounds = self.largest[:, at] @ weights
        places, cosines = np.empty(0, np.int64), np.empty(0)
        for block in np.argsort(-bounds, kind="stable"):
            if len(places) == NEIGHBOURS and bounds[block] < cosines[-1] - 1e-12:
                break
            own = np.arange(block * BLOCK_EXAMPLES, min((block + 1) * BLOCK_EXAMPLES, len(self.labels)))
            found = (weights @ self.blocks[block][at])[:len(own)].round(12)
            places, cosines = np.concatenate([places, own[own != skip]]), np.concatenate([cosines, found[own != skip]])
            first = np.lexsort((places, -cosines))[:NEIGHBOURS]
            places, cosines = places[first], cosines[first]
        return places, cosines

    def _vote(self, places: np.ndarray, cosines: np.ndarray) -> float:
        """Log-odds of the neighbours' labels, each weighted by nearness and by its class's share of all texts."""
        votes = self.votes[places] / (1.05 - cosines)
        toxic = votes[self.labels[places] == 1].sum()
        return float(np.log((toxic + 1e-3) / (votes.sum() - toxic + 1e-3)))

    def score(self, text: bytes | None) -> tuple[float, list[dict]]:
        """The probability that a text is toxic, and its nearest examples."""
        key = self.vocabulary.bag(text)
        if key not in self.answers:
            if not len(self.labels):
                return 0.5, []
            places, cosines = self.nearest(key)
            score = float(np.interp(self._vote(places, cosines), *self.curve))
            near = [{"doc_id": self.ids[p], "toxic": int(self.labels[p]), "cosine": float(c)} for p, c in zip(places[:EVIDENCE], cosines)]
            if len(self.answers) >= 100_000:
                self.answers.clear()
            self.answers[key] = (score, near)
        return self.answers[key]


def toxicity_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted, evidence`` for every document row.

    The examples are at most ``SAMPLE_PER_CLASS`` labelled documents of each class outside the
    held-out fold; term weights come from all documents. The score is the probability that a text is toxic; ``predicted`` is 1 from
    ``TOXIC_SCORE``; ``evidence`` holds the nearest examples. A null or empty text has no toxic
    term. A null ``doc_id`` is not held out. Without any labels all scores are 0.5.
    """
    training = fold(F.col("doc_id"), FOLDS) != HELD_OUT_FOLD
    sample = labelled_sample(documents, labels, "toxic", training, SAMPLE_PER_CLASS)
    share = labels.where(training).agg(F.avg("toxic")).first()[0]
    context, vocabulary = documents.sparkSession.sparkContext, Vocabulary(telling_terms(sample))
    often = document_shares(documents, context.broadcast(vocabulary))
    index = context.broadcast(ExampleIndex(sample, 0.5 if share is None else share, vocabulary, often))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        near = pa.list_(pa.struct([("doc_id", pa.int64()), ("toxic", pa.int32()), ("cosine", pa.float64())]))
        for doc_ids, held_out, texts in row_slices(batches):
            scores, evidence = zip(*map(index.value.score, texts))
            yield pa.record_batch({"doc_id": pa.array(doc_ids, pa.int64()), "held_out": pa.array(held_out, pa.bool_()),
                                   "score": pa.array(scores, pa.float64()), "predicted": pa.array([int(s >= TOXIC_SCORE) for s in scores], pa.int32()),
                                   "evidence": pa.array(evidence, near)})

    held_out = F.coalesce(fold(F.col("doc_id"), FOLDS) == HELD_OUT_FOLD, F.lit(False)).alias("held_out")
    schema = "doc_id long, held_out boolean, score double, predicted int, evidence array<struct<doc_id:bigint,toxic:int,cosine:double>>"
    return map_batches(documents.select("doc_id", held_out, text_bytes()), score, schema)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document of ``folder``."""
    return toxicity_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
