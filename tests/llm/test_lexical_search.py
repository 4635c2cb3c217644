from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from ticklake.llm import lexical_search
from ticklake.llm.lexical_search import ImpactLists, ranked_documents

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
ITEMS = "item_id long, text string, doc_id string, score string"


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(documents, items, results=20):
    """Score every document for every item."""
    counted = [(i, Counter(terms(t))) for i, t in documents]
    n_documents, n_words = sum(1 for _, c in counted if c), sum(c.total() for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    found = []
    for item, text in items:
        scores = []
        for doc_id, count in counted:
            if count:
                middle = 100 - 25 + (25 * count.total() * n_documents) // n_words
                score = sum(math.floor(1000 * math.log((2 * n_documents + 2) / (2 * holding[t] + 1)))
                            * (1_000_000_000 * count[t] // (1000 * count[t] + 12 * middle)) for t in terms(text) if t in count)
                if score > 0:
                    scores.append((-score, doc_id is None, doc_id))
        found += [(item, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scores)[:results], 1)]
    return sorted(found, key=repr)


def search(documents, items, **options):
    return sorted((tuple(r) for r in ranked_documents(documents, items, **options).collect()), key=repr)


ROWS = ([(i, f"common w{i % 7} w{i % 11} Filler-{i % 3} " * (1 + i % 5)) for i in range(300)]
        + [(900, None), (901, ""), (902, "... !"), (None, "w1 w2 rare"), (903, "rare ÉTÉ été"), (5, "w1 w2 w3"), (904, "common " * 50_000 + "needle")])
QUESTIONS = [(1, "w1 W2 w3 rare"), (2, None), (3, "!!"), (4, "common"), (5, "needle été needle"), (5, "w4"), (None, "filler 2"), (6, "unheard-of")]


@pytest.mark.parametrize("postings, words", [(4_000_000, 500_000), (150, 4)])
def test_equals_scoring_every_document(spark, documents, monkeypatch, postings, words):
    monkeypatch.setattr(lexical_search, "QUERY_BLOCK_WORDS", words)
    monkeypatch.setattr(lexical_search, "BLOCK_POSTINGS", postings)
    items = spark.createDataFrame([(i, t, None, "x") for i, t in QUESTIONS], ITEMS)
    assert search(documents(ROWS), items) == expected(ROWS, QUESTIONS)
    assert search(documents(ROWS), items, results=3) == expected(ROWS, QUESTIONS, results=3)


def test_empty_tables(spark, documents):
    items = spark.createDataFrame([(1, "word", None, None)], ITEMS)
    assert search(documents([]), items) == []
    assert search(documents([(1, "word")]), items.limit(0)) == []
    assert search(documents([(1, None)]), items) == []


def test_reading_stops_early_without_losing_results():
    random = np.random.default_rng(3)
    lengths = np.full(20_000, 3)
    held = np.concatenate([np.sort(random.choice(5, 3, replace=False)) for _ in lengths])
    impacts = (random.pareto(1, len(held)) * 1000).astype(np.int64) + 1
    lists = ImpactLists(held, impacts, lengths, 5)
    query = {0: 1, 3: 2}
    top, scores = lists.best(query, np.arange(len(lengths)), 10)
    share = np.array([1, 0, 0, 2, 0])[held] * impacts
    whole = share.reshape(-1, 3).sum(axis=1)
    wanted = np.lexsort((np.arange(len(whole)), -whole))[:10]
    assert top.tolist() == wanted.tolist() and scores.tolist() == whole[wanted].tolist()


def test_whole_tables(spark, tables_root):
    documents, items = (spark.read.parquet(f"{tables_root}/odd/{name}.parquet") for name in ("documents", "benchmark"))
    rows = [tuple(r) for r in documents.select("doc_id", "text").collect()]
    assert search(documents, items) == expected(rows, [tuple(r) for r in items.select("item_id", "text").collect()])
