"""Passages that repeat within short periods, and rows that repeat, against plain computations."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from ticklake.llm import near_duplicates, piece_encoder
from ticklake.llm.repeated_passages import WINDOW_WORDS, repeated_passages
from ticklake.llm.token_files import WordIds


def expected(rows):
    """Count every window of the corpus and drop the words under repeated ones."""
    split = [(i, (t or "").encode().split()) for i, t in rows]
    windows = lambda words: [tuple(words[a:a + WINDOW_WORDS]) for a in range(len(words) - WINDOW_WORDS + 1)]
    counts = Counter(w for _, words in split for w in windows(words))
    found = []
    for doc_id, words in split:
        gone = {at + i for at, w in enumerate(windows(words)) if counts[w] > 1 for i in range(WINDOW_WORDS)}
        kept = [w for i, w in enumerate(words) if i not in gone]
        found.append((doc_id, len(words), len(gone), hashlib.sha256(b" ".join(kept)).hexdigest()))
    return sorted(found, key=repr)


def periodic(seed):
    rng = random.Random(seed)
    words = lambda n: [f"w{rng.randrange(10_000)}" for _ in range(n)]
    return " ".join(words(rng.randrange(80)) + words(rng.randrange(1, 40)) * rng.randrange(2, 40) + words(rng.randrange(50)))


def test_short_periods(documents):
    unrelated = " ".join(f"u{i}" for i in range(49))
    rows = [(1, unrelated + " " + " ".join("abcd"[i % 4] for i in range(39))), (2, None), (None, "")] + [(10 + i, periodic(i)) for i in range(300)]
    found = sorted((tuple(r) for r in repeated_passages(documents(rows)).collect()), key=repr)
    assert found == expected(rows)
    assert next(r for r in found if r[0] == 1)[2] == 39


@pytest.mark.parametrize("table", ["odd", "sf0.01"])
def test_whole_tables(spark, tables_root, table):
    documents = spark.read.parquet(f"{tables_root}/{table}/documents.parquet").select("doc_id", "text")
    assert sorted((tuple(r) for r in repeated_passages(documents).collect()), key=repr) == expected([tuple(r) for r in documents.collect()])


def test_repeated_rows_add_no_links(spark, documents, monkeypatch):
    confirmed = []
    confirm = near_duplicates._Search.confirm
    monkeypatch.setattr(near_duplicates._Search, "confirm", lambda *args: confirmed.append(confirm(*args)) or confirmed[-1])
    words = [f"w{i}" for i in range(200)]
    near = " ".join(words[:100] + ["changed"] + words[101:])
    found = near_duplicates.near_duplicates(documents([(1, " ".join(words)), (2, near)] * 100)).collect()
    assert {r.component_id for r in found} == {1} and len(found) == 200
    assert [links.count() for links in confirmed] == [1]


def test_letters_that_become_letter_and_mark():
    file = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    ours, library = WordIds(file), Tokenizer.from_file(file)
    for text in ("İ.", "Aİ!", "İ", "é.", "É;", "ß?", "ǰ,", "x.İ."):
        assert np.frombuffer(ours.encode(text.encode()), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_many_new_words_are_encoded_in_parts(monkeypatch):
    monkeypatch.setattr(piece_encoder, "CHARACTERS_AT_ONCE", 50)
    encoder = piece_encoder.PieceEncoder(f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")
    text = " ".join(f"token{i} läuft" + "x" * (i % 90) for i in range(300))
    assert encoder.encode([text.encode(), None])[0].tolist() == encoder.model.encode(text)


def test_words_are_encoded_alike_after_the_remembered_ones_are_dropped(monkeypatch):
    monkeypatch.setattr(piece_encoder, "REMEMBERED_PIECE_WORDS", 20)
    encoder = piece_encoder.PieceEncoder(f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")
    texts = [" ".join(f"word{i + j} again" for j in range(15)) for i in range(0, 60, 5)]
    for text in texts:
        assert encoder.encode([text.encode(), b"again"])[0].tolist() == encoder.model.encode(text)
        assert len(encoder.known) < 60
