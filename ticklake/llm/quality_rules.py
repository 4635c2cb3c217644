"""Quality rules that vote, and a label model that learns how far to trust each.

Every rule votes good, bad or abstains. Expectation-maximisation fits, without any labels,
how often each rule gives each vote on good and on bad documents. It needs only how often
each pattern of votes occurs, so all documents count and a few thousand rows reach the
driver at most. A document's quality is its posterior probability of being good.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm.text import read_table, row_slices, space_words, text_bytes, window_hashes, word_hashes
from ticklake.llm.workers import map_batches

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
KEEP_QUALITY = 0.5
EM_STEPS = 200
MOST_FALSE_ALARMS = 0.01

ABSTAIN, GOOD, BAD = 0, 1, 2
RULES = ("symbols", "repeated_lines", "repeated_words", "word_length", "capitals", "exclamations", "variety")

_SYMBOLS, _CAPITALS = b"#*$%&|<>", bytes(range(65, 91))
_NO_CHARACTER = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))  # white space, and all but the first byte of a character


def measures(text: bytes | None) -> tuple[list[int], str]:
    """``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` and one vote per rule."""
    text = text or b""
    words = space_words(text)
    n, chars = len(words), len(text.translate(None, _NO_CHARACTER))
    symbols = len(text) - len(text.translate(None, _SYMBOLS))
    lines = [line for line in text.split(b"\n") if line.strip()]
    copies = len(lines) - len(set(lines))
    hashes = word_hashes.of(words)
    _, place, counts = np.unique(window_hashes(hashes, 3), return_inverse=True, return_counts=True)
    again = np.concatenate([counts[place] > 1, [False, False]]) if n >= 3 else np.zeros(n, bool)
    repeated = int((again | np.roll(again, 1) | np.roll(again, 2)).sum())  # the last two starts are never set, so nothing wraps
    capitals, size = len(text) - len(text.translate(None, _CAPITALS)), max(chars, 1)
    bangs, distinct = text.count(b"!"), len(set(words))

    def vote(good: bool, bad: bool) -> str:
        return str(BAD if bad else GOOD if good else ABSTAIN)

    votes = (vote(symbols <= 0.02 * n, symbols > 0.2 * n), vote(copies <= max(1, 0.1 * len(lines)), copies > max(1, 0.3 * len(lines))),
             vote(repeated <= 0.25 * n, repeated > 0.4 * n), vote(3 * n <= chars <= 10 * n, chars > 15 * n or chars < 2 * n),
             vote(capitals <= 0.1 * size, capitals > 0.3 * size), vote(bangs <= 0.05 * n, bangs > 0.3 * n),
             vote(distinct >= 0.5 * n, distinct < 0.25 * min(n, 2000)))
    return [n, chars, symbols, copies, repeated], "".join(votes)


def fit_votes(patterns: list[tuple[str, int]]) -> dict[str, float]:
    """The probability of "good" for each pattern of votes, from how often the patterns occur.

    Documents are good or have one main fault for each rule: a document full of symbols need not
    repeat itself, so one class of bad documents could not describe both. Starts from the belief
    that a rule nearly always sees its own fault. Pseudo-counts keep some of that belief, and
    ``MOST_FALSE_ALARMS`` bounds how often a rule may vote "bad" on good documents, so classes
    cannot swap and a rule that never votes stays neutral.
    """
    if not patterns:
        return {}
    votes = np.array([[int(v) for v in pattern] for pattern, _ in patterns])
    counts, rules = np.array([n for _, n in patterns], float), votes.shape[1]
    belief = np.tile([0.25, 0.5, 0.25], (rules, rules + 1, 1))  # of abstain, good, bad: by rule and class; class 0 is good
    belief[:, 0] = [0.25, 0.74, 0.01]
    belief[range(rules), range(1, rules + 1)] = [0.05, 0.05, 0.9]
    strength = 0.001 * counts.sum() + 1
    chance, share = belief, np.array([0.5, *[0.5 / rules] * rules])
    hot = np.eye(3)[votes]
    for _ in range(EM_STEPS):
        logs = np.einsum("prv,rcv->pc", hot, np.log(chance)) + np.log(share)
        member = np.exp(logs - logs.max(axis=1, keepdims=True))
        member /= member.sum(axis=1, keepdims=True)
        weights = counts[:, None] * member
        chance = np.einsum("pc,prv->rcv", weights, hot) + strength * belief
        chance /= chance.sum(axis=2, keepdims=True)
        chance[:, 0, BAD] = np.minimum(chance[:, 0, BAD], MOST_FALSE_ALARMS)
        share = (weights.sum(axis=0) + 1) / (counts.sum() + rules + 1)
    return {pattern: float(m[0]) for (pattern, _), m in zip(patterns, member)}


def rule_quality(documents: DataFrame) -> DataFrame:
    """Measures, ``base_failed``, ``kept``, ``quality`` and the rules' ``votes`` for every document row.

    A document fails the base rules with fewer than ``LEAST_WORDS`` words, or with over
    ``MOST_REPEATED_PERCENT`` % of them in repeated three-word windows. Others are kept from a
    quality of ``KEEP_QUALITY``. A null or empty text has no words and fails. Null and repeated
    ids are passed through.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, texts in row_slices(batches):
            numbers, votes = zip(*map(measures, texts))
            columns = zip(("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"), zip(*numbers))
            yield pa.record_batch({"doc_id": pa.array(doc_ids, pa.int64())} | {c: pa.array(v, pa.int64()) for c, v in columns} | {"votes": pa.array(votes)})

    schema = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, votes string"
    measured = map_batches(documents.select("doc_id", text_bytes()), measure, schema)
    patterns = [(r.votes, r.n) for r in measured.groupBy("votes").agg(F.count("*").alias("n")).orderBy("votes").collect()]
    # At most 3 ** len(RULES) patterns exist, so this table is small at any data size.
    quality = documents.sparkSession.createDataFrame(list(fit_votes(patterns).items()), "votes string, quality double")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return measured.join(F.broadcast(quality), "votes", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & (F.col("quality") >= KEEP_QUALITY)).alias("kept"), "quality", "votes")


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rule-based quality of every document of ``folder``."""
    return rule_quality(read_table(spark, folder, "documents"))
