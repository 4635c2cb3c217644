"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. The field scores a line by features of itself and its neighbours
and by the label before it. Forward and backward passes give each line's probability of being
good; a document's quality is their mean, weighted by line length, on a calibrated scale.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm.samples import fit_logistic, fold, labelled_sample
from ticklake.llm.text import ROWS_AT_ONCE, read_table, row_slices, text_bytes
from ticklake.llm.workers import map_batches

SAMPLE_PER_CLASS = 1500
GOOD_SCORE = 0.7
HELD_OUT_FOLD, FOLDS = 2, 4
TRAINING_STEPS = 200

_SYMBOLS, _CAPITALS, _DIGITS = b"#*$%&|<>{}[]\\^~=_", bytes(range(65, 91)), b"0123456789"
LINE_FEATURES = 16


def line_features(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """0/1 features and the length in bytes of each line. A text always has a line, maybe a blank one."""
    lines, seen, rows, lengths = (text or b"").split(b"\n"), set(), [], []
    for line in lines:
        words = line.split()
        n, size = len(words), len(line)
        symbols = size - len(line.translate(None, _SYMBOLS))
        capitals = size - len(line.translate(None, _CAPITALS))
        digits = size - len(line.translate(None, _DIGITS))
        distinct = len(set(words)) / n if n else 1.0
        rows.append((1, not n, 0 < n < 4, n >= 100, symbols > 0, symbols > 0.3 * n, symbols > 1.5 * n, capitals > 0.2 * size > 2,
                     capitals > 0.5 * size > 5, b"!!" in line, digits > 0.3 * size > 3, n >= 8 and distinct < 0.6, n >= 8 and distinct < 0.25,
                     n > 0 and line in seen, n > 0 and size > 15 * n, n >= 4 and size < 3 * n))
        seen.add(line)
        lengths.append(size + 1)
    return np.array(rows, np.float64), np.array(lengths, np.float64)


def _with_neighbours(rows: np.ndarray) -> np.ndarray:
    blank = np.zeros((1, rows.shape[1]))
    return np.hstack([rows, np.vstack([blank, rows[:-1]])[:, 1:], np.vstack([rows[1:], blank])[:, 1:]])


def _messages(lines: np.ndarray, firsts: np.ndarray, moves: np.ndarray, longest: int) -> np.ndarray:
    """What each line and those before it in its text say of its label.

    A line is a 2x2 matrix from the label before it to its own. Products of neighbouring
    matrices are joined by doubling, so a text of n lines takes log n steps. A text's first
    line has the same row for either label before it, which cuts it off from the text before.
    """
    steps = moves[:, :, None] * lines[None]
    steps[:, :, firsts] = lines[None, :, firsts]
    ahead = 1
    while ahead < longest:
        left, right = steps[:, :, :-ahead], steps[:, :, ahead:]
        joined = left[:, 0, None] * right[None, 0] + left[:, 1, None] * right[None, 1]
        steps[:, :, ahead:] = joined / joined.sum(axis=(0, 1))
        ahead *= 2
    return steps[0] / steps[0].sum(axis=0)


class LineField:
    """The field's weights: one per feature for "good", and one per pair of neighbouring labels."""

    def __init__(self, features: int):
        self.weights, self.moves = np.zeros(features), np.zeros((2, 2))
        self.slope, self.intercept = 1.0, 0.0

    def marginals(self, texts: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
        """Each line's probability of being good, and the expected count of each pair of labels."""
        lengths = np.array([len(text) for text in texts])
        ends = np.cumsum(lengths)
        good = np.concatenate(texts) @ self.weights
        lines = np.exp(np.stack([np.zeros_like(good), np.clip(good, -30, 30)]))
        lines /= lines.sum(axis=0)
        moves = np.exp(self.moves)
        forward = _messages(lines, ends - lengths, moves, lengths.max())
        backward = _messages(lines[:, ::-1], ends[-1] - ends, moves.T, lengths.max())[:, ::-1]
        both = forward * backward / lines
        inner = np.delete(np.arange(ends[-1]), ends - lengths)  # lines with another before them
        pairs = forward[:, None, inner - 1] * moves[:, :, None] * backward[None, :, inner]
        return np.split(both[1] / both.sum(axis=0), ends[:-1]), (pairs / pairs.sum(axis=(0, 1))).sum(axis=2)

    def fit(self, texts: list[np.ndarray], labels: np.ndarray) -> None:
        """Maximise the likelihood of every line having its document's label (Adam, L2 penalty)."""
        every, wanted = np.concatenate(texts), np.repeat(labels, [len(t) for t in texts]).astype(float)
        balance = np.where(wanted == 1, 0.5 / max(wanted.mean(), 1e-9), 0.5 / max(1 - wanted.mean(), 1e-9))
        seen = np.zeros((2, 2))
        for text, label in zip(texts, labels):
            seen[label, label] += len(text) - 1
        size = self.weights.size
        point, mean, square = np.zeros(size + 4), np.zeros(size + 4), np.zeros(size + 4)
        for step in range(1, TRAINING_STEPS + 1):
            self.weights, self.moves = point[:size], point[size:].reshape(2, 2)
            good, pairs = self.marginals(texts)
            slope = np.concatenate([every.T @ (balance * (wanted - np.concatenate(good))), (seen - pairs).ravel()]) / len(every) - 1e-3 * point
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
            point = point + 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        self.weights, self.moves = point[:size], np.clip(point[size:].reshape(2, 2), -3, 3)

    def evidence(self, texts: list[np.ndarray], lengths: list[np.ndarray]) -> np.ndarray:
        """The log-odds of each text's length-weighted share of good lines."""
        good, _ = self.marginals(texts)
        share = np.array([np.average(g, weights=n) for g, n in zip(good, lengths)])
        return np.log((share + 1e-4) / (1 - share + 1e-4))

    def score(self, texts: list[bytes | None]) -> np.ndarray:
        rows, lengths = zip(*map(line_features, texts))
        return 1 / (1 + np.exp(-(self.slope * self.evidence([_with_neighbours(r) for r in rows], list(lengths)) + self.intercept)))


def fit_quality(sample: list[tuple[int, bytes, int]], good_share: float) -> LineField:
    """Fit the field and its scale on labelled texts. ``good_share`` is the share of good documents among all labels."""
    field = LineField(3 * LINE_FEATURES - 2)
    if not sample:
        return field
    rows, lengths = zip(*(line_features(text) for _, text, _ in sample))
    texts, labels = [_with_neighbours(r) for r in rows], np.array([label for *_, label in sample])
    field.fit(texts, labels)
    share = max(labels.mean(), 1e-9)
    weights = np.where(labels == 1, good_share / share, (1 - good_share) / max(1 - share, 1e-9))
    field.slope, field.intercept = fit_logistic(field.evidence(texts, list(lengths)), labels, weights)
    return field


def _fitted(documents: DataFrame, labels: DataFrame) -> Broadcast:
    training = fold(F.col("doc_id"), FOLDS) != HELD_OUT_FOLD
    sample = labelled_sample(documents, labels, "quality", training, SAMPLE_PER_CLASS)
    share = labels.where(training).agg(F.avg("quality")).first()[0]
    return documents.sparkSession.sparkContext.broadcast(fit_quality(sample, 0.5 if share is None else share))


def quality_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document row.

    Fits on at most ``SAMPLE_PER_CLASS`` labelled documents of each class outside the held-out
    fold. The score is the probability that a document is good; ``predicted`` is 1 from
    ``GOOD_SCORE``. A null or empty text is scored as one blank line, a null ``doc_id`` is not
    held out, and without any labels all scores are 0.5.
    """
    field = _fitted(documents, labels)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, held_out, texts in row_slices(batches):
            scores = field.value.score(texts)
            yield pa.record_batch({"doc_id": pa.array(doc_ids, pa.int64()), "held_out": pa.array(held_out, pa.bool_()),
                                   "score": pa.array(scores), "predicted": pa.array((scores >= GOOD_SCORE).astype(np.int32))})

    held_out = F.coalesce(fold(F.col("doc_id"), FOLDS) == HELD_OUT_FOLD, F.lit(False)).alias("held_out")
    return map_batches(documents.select("doc_id", held_out, text_bytes()), score, "doc_id long, held_out boolean, score double, predicted int")


def good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The document rows that score at least ``GOOD_SCORE``, all columns kept. Without any labels, all rows."""
    field = _fitted(documents, labels)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                texts = part.column(part.schema.get_field_index("text")).cast(pa.binary()).to_pylist()
                yield part.filter(pa.array(field.value.score(texts) >= GOOD_SCORE))

    return map_batches(documents, keep, documents.schema) if field.value.weights.any() else documents


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document of ``folder``."""
    return quality_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
