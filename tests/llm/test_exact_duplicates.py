from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from ticklake.llm.exact_duplicates import exact_duplicates


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    top = {text: max((i for i in ids if i is not None), default=None) for text, ids in groups.items()}
    return sorted(((i, top[t or ""], len(groups[t or ""]), hashlib.sha256((t or "").encode()).hexdigest()) for i, t in rows), key=repr)


def test_equals_grouping_by_whole_text(documents):
    long = "word " * 60_000
    rows = [(1, "same"), (2, "same"), (3, "Same"), (4, "same "), (5, None), (6, ""), (7, "alone"), (8, long + "a"),
            (9, long + "b"), (10, long + "a"), (11, "é"), (12, "é"), (None, "same"), (None, "nobody"), (13, "emas")]
    found = exact_duplicates(documents(rows), all_digests=True).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found), key=repr) == expected(rows)
    assert {r.doc_id for r in found if r.kept} == {2, 3, 4, 6, 7, 9, 10, 11, 12, 13, None}
    assert [r.kept for r in found if r.doc_id is None and r.group_size > 1] == [False]


def test_one_of_many_repeated_rows_stays(documents):
    found = exact_duplicates(documents([(4, "again")] * 50 + [(4, "other"), (3, "again")])).collect()
    assert sorted((r.keep_id, r.group_size) for r in found if r.kept) == [(4, 1), (4, 51)]


def test_texts_settled_early_have_no_digest_unless_asked(documents):
    rows = documents([(1, "one text"), (2, "another text"), (3, "another text")])
    assert {r.doc_id: r.text_sha256 is None for r in exact_duplicates(rows).collect()} == {1: True, 2: False, 3: False}


def test_no_documents(documents):
    assert exact_duplicates(documents([])).collect() == []


@pytest.mark.parametrize("table", ["odd", "sf0.001"])
def test_whole_tables(spark, tables_root, table):
    documents = spark.read.parquet(f"{tables_root}/{table}/documents.parquet")
    rows = [(r.doc_id, r.text) for r in documents.select("doc_id", "text").collect()]
    found = exact_duplicates(documents, all_digests=True).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found), key=repr) == expected(rows)
