"""The text operators on small made-up rows: brute force, round trips and odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from itertools import product

import numpy as np
import pytest
from tokenizers import Tokenizer

from ticklake.llm import (decontamination, license_templates, licenses, line_quality, near_duplicates, piece_encoder, quality_rules,
                          repeated_passages, token_files, toxicity, url_filter)
from ticklake.llm.fm_index import FMIndex
from ticklake.llm.range_coder import CorruptBlock, RangeCoder, scaled_frequencies

TOKENIZERS = os.environ["TOKENIZER_DIR"]
ODD = [(None, None), (1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "one"), (5, "one"), (6, "x" * 5000 + " é ﬁ 😀")]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))


def test_range_coder_round_trip_and_damage():
    ids = np.random.default_rng(1).zipf(1.3, 700_000).clip(max=40_000).astype(np.uint32)
    coder = RangeCoder(scaled_frequencies(np.bincount(ids)))
    blocks = coder.encode(ids)
    assert len(blocks) > 1 and (np.concatenate([coder.decode(b) for b in blocks]) == ids).all()
    with pytest.raises(CorruptBlock):
        coder.decode(type(blocks[0])(**{**vars(blocks[0]), "words": b"\0" * len(blocks[0].words)}))


def test_token_file_matches_the_tokenizer(spark, documents, tmp_path):
    rows = ODD + [(9, "It's A test, ΑΣ <|endoftext|> don't!"), (7, prose(1, 300))]
    file = f"{TOKENIZERS}/word_bpe_49k.json"
    token_files.write_token_file(documents(rows), str(tmp_path / "t"), file, 2)
    found = sorted((r.start, r.n_tokens, r.ids_crc32, tuple(r.ids)) for r in token_files.read_token_file(spark, str(tmp_path / "t")).collect())
    at, expected = 0, []
    for _, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = [*Tokenizer.from_file(file).encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()), tuple(ids)))
        at += len(ids)
    assert found == expected


def test_fm_index_finds_every_place():
    text = np.append(np.random.default_rng(2).integers(0, 4, 400), 0).astype(np.int32)
    index = FMIndex(text, 3)
    for phrase in ([1], [2, 3], [1, 1, 2]):
        (low,), (high,) = index.search(np.array([phrase]))
        places = [i for i in range(len(text)) if text[i:i + len(phrase)].tolist() == phrase]
        assert sorted(index.locate(np.arange(low, high)).tolist()) == places


@pytest.mark.parametrize("block_words", [4_000_000, 10])
def test_contamination(spark, documents, monkeypatch, block_words):
    monkeypatch.setattr(decontamination, "BENCHMARK_BLOCK_WORDS", block_words)
    item, short = prose(5, 20), "zz yy"
    benchmark = spark.createDataFrame([(1, item), (10, short), (11, None), (None, "")], "item_id long, text string")
    rows = ODD + [(7, f"{prose(6, 30)} {item.upper()}"), (8, prose(7, 100) + " zz-yy"), (9, prose(8, 40))]
    found = {r.doc_id: r for r in decontamination.contamination(documents(rows), benchmark).collect()}
    assert (found[7].n_hit, found[7].n_items, found[7].contaminated) == (20, 1, True)
    assert (found[8].n_hit, found[8].items_sha256, found[8].contaminated) == (2, hashlib.sha256(b"10").hexdigest(), False)
    assert found[9].n_hit == 0 and found[1].n_words == 0
    assert decontamination.contamination(documents(rows), benchmark).count() == len(rows)


@pytest.mark.parametrize("block_words", [4_000_000, 10])
def test_only_contaminated_rows_go(spark, documents, monkeypatch, block_words):
    monkeypatch.setattr(decontamination, "BENCHMARK_BLOCK_WORDS", block_words)
    benchmark = spark.createDataFrame([(1, prose(5, 20)), (2, prose(6, 20))], "item_id long, text string")
    clean = [(None, prose(40, 30)), (None, None), (7, prose(41, 30))]
    docs = documents(clean + [(None, prose(5, 20)), (7, prose(6, 20))])
    kept = decontamination.clean_of_benchmark(docs, benchmark)
    assert kept.columns == docs.columns and {(r.doc_id, r.text) for r in kept.collect()} == set(clean)


def test_near_duplicates(documents):
    words = prose(3, 200).split()
    near = words[:100] + ["changed"] + words[101:]
    rows = ODD + [(20, " ".join(words)), (21, " ".join(words).upper()), (22, " ".join(near)), (23, prose(4, 200)), (24, " ".join(words[:120]))]
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(documents(rows)).collect()}
    assert [found[i][1] for i in (20, 21, 22, 23, 24)] == [20, 20, 20, 23, 24]
    assert found[None] == (0, None, True) and found[1] == (0, 1, True) and found[2] == (0, 2, True)
    assert found[4] == (1, 4, True) and found[5] == (1, 4, False)
    assert near_duplicates.near_duplicates(documents([])).count() == 0


def test_copies_without_ids_of_their_own_keep_one_row(documents):
    clean, near = prose(30, 80), prose(31, 200).split()
    other = " ".join(near[:100] + ["changed"] + near[101:])
    rows = ODD + [(20, clean), (20, clean), (None, prose(32, 80)), (None, prose(32, 80)), (None, " ".join(near)), (21, other), (22, prose(33, 60)), (22, prose(34, 60))]
    once = near_duplicates.without_near_duplicates(documents(rows))
    kept = sorted((r.doc_id or 0, r.text) for r in repeated_passages.without_repeated_passages(once).collect() if len(r.text or "") > 200 and r.doc_id != 6)
    assert kept == sorted([(20, clean), (0, prose(32, 80)), (21, other), (22, prose(33, 60)), (22, prose(34, 60))])
    assert sorted(r.doc_id or 0 for r in once.collect() if r.doc_id is None or r.doc_id < 7) == [0, 0, 1, 2, 3, 4, 6]


def test_repeated_passages(documents):
    passage = prose(9, 50)
    rows = ODD + [(20, f"{prose(10, 30)} {passage} {prose(11, 9)}"), (21, f"{passage} {prose(12, 40)}"), (22, "go " * 90), (23, prose(13, 80))]
    found = {r.doc_id: r for r in repeated_passages.repeated_passages(documents(rows)).collect()}
    assert [found[i].n_removed for i in (20, 21, 22, 23, 1)] == [50, 50, 90, 0, 0]
    assert found[21].kept_sha256 == hashlib.sha256(prose(12, 40).encode()).hexdigest()
    kept = {r.doc_id: r for r in repeated_passages.without_repeated_passages(documents(rows)).collect()}
    assert kept[21].text == prose(12, 40) and kept[21].n_chars == len(kept[21].text) and 22 not in kept and kept[3].text == " \n\t "


def labelled(spark, documents):
    """Made-up documents: bad ones are full of symbols, toxic ones hold two invented insults."""
    rows = [(i, prose(i, 60) + (" grumblefink snarkwort" if i % 5 == 0 else "") + (" ### $$$ %%%" * 30 if i % 4 == 0 else "")) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 != 0), int(i % 5 == 0)) for i in range(400)] + [(None, 1, 1), (7, None, None)],
                                   "doc_id long, quality int, toxic int")
    return documents(rows + [(None, None), (1000, "")]), labels


@pytest.mark.parametrize("score, truth", [(line_quality.quality_scores, lambda i: i % 4 != 0), (toxicity.toxicity_scores, lambda i: i % 5 == 0)])
def test_classifiers_on_held_out_rows(spark, documents, score, truth):
    docs, labels = labelled(spark, documents)
    found = score(docs, labels).collect()
    held_out = [r for r in found if r.held_out and r.doc_id < 400]
    assert len(found) == 402 and all(0 <= r.score <= 1 for r in found)
    assert np.mean([r.predicted == truth(r.doc_id) for r in held_out]) > 0.95
    assert {r.score for r in score(docs, labels.limit(0)).collect()} == {0.5}


def test_quality_rules(documents):
    rows = ODD + [(i, prose(i, 100)) for i in range(10, 60)] + [(70, prose(70, 100) + " #$%" * 60), (71, "la " * 100)]
    found = {r.doc_id: r for r in quality_rules.rule_quality(documents(rows)).collect()}
    assert all(found[i].kept for i in range(10, 60)) and found[71].base_failed and found[1].base_failed
    assert (found[71].n_repeat_words, found[70].n_symbols, found[6].word_chars) == (100, 180, 5003)


def test_licenses(documents):
    rows = ODD + [(10, "All rights reserved. Under CC-BY, all rights reserved"), (11, "Licensed under the Apache License, Version 2.0."),
                  (12, "Copyright (c) 2020 Some Body. All rights reserved."), (13, "licensed under the apache licence")]
    found = {r.doc_id: r for r in licenses.scan_licenses(documents(rows)).collect()}
    assert (found[10].n_base, found[10].first_word, found[10].last_word, found[10].base_labels) == (3, 0, 6, "cc-by,reserved")
    assert (found[11].labels, found[12].labels, found[13].labels, found[1].labels) == ("apache-2.0", "copyright,reserved", "", "")


def test_whole_licence_texts_need_all_their_terms():
    scanner = licenses.LicenseScanner(license_templates.PHRASES, license_templates.TEMPLATES)
    for label in (name for name in license_templates.TEMPLATES if name.endswith("-text")):
        text = re.sub(r"<<var;\d+>>", "some body", re.sub(r"<<beginOptional>>.*?<<endOptional>>", "", license_templates.TEMPLATES[label][0]))
        assert label in scanner.scan(text.encode())["labels"].split(",")
        words = text.split()
        changed = " ".join(words[:-20] + ["the software shall be used for good not evil"] + words[-20:])
        assert not {"mit", "bsd", label} & set(scanner.scan(changed.encode())["labels"].split(","))


def test_pieces_equal_the_models_own(documents):
    rows = ODD + [(10, "  a  b\n\tc"), (11, "▁x <s> 日本語"), (12, prose(3, 200)), (13, "a\0b\x01c")]
    model = piece_encoder.PieceEncoder(f"{TOKENIZERS}/piece_bpe_32k.model").model
    found = piece_encoder.encode_pieces(documents(rows), f"{TOKENIZERS}/piece_bpe_32k.model").collect()
    assert sorted((r.doc_id or 0, r.ids) for r in found) == sorted((i or 0, model.encode(t or "")) for i, t in rows)
    assert all(r.round_trip for r in found if r.doc_id != 11)


def test_url_filter(spark):
    urls = [None, "no scheme", "http://Example.ORG/es/1?q#f", "https://a.example.org/en/12", "x://shop.com/de/1", "x://shop.com", "x://notorg/a", "x://b.org/p"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.filter_urls(pages).collect()}
    assert found[0] == found[1] == ("", "", None, "allow") and found[2] == ("example.org", "/es/1", "example.org/es/", "block")
    assert [found[i][2] for i in range(3, 8)] == ["example.org/en/1", "com/de/", None, None, "org/"]
    assert url_filter.filter_urls(pages.limit(0)).count() == 0


def test_url_templates_without_a_rule_are_judged_by_their_texts(spark):
    # Made-up pages: one branch holds prose, the other little but symbols.
    page = lambda i: (i, f"http://shop.net/{('news', 'deals')[i % 2]}/{i}", f"<p>{(prose(i, 60), '$$$ ### buy ' * 20)[i % 2]}</p>")
    pages = spark.createDataFrame([page(i) for i in range(120)] + [(120, "http://shop.net/deals/120", None)], "page_id long, url string, html string")
    found = {r.page_id: (r.rule, r.verdict) for r in url_filter.filter_urls(pages).collect()}
    assert found == {i: (None, "block" if i % 2 or i == 120 else "allow") for i in range(121)}


def test_url_templates_learn_from_the_rules_of_other_hosts(spark):
    # Made-up pages: "old" is blocked wherever a rule fits, but deeper, under "docs", it is allowed.
    rules = (("ruled.com", "/", "allow"), ("ruled.com", "/old/", "block"))
    paths = ("old/{}", "new/{}", "docs/old/{}", "docs/a/b/c/old/{}")
    urls = [f"http://{host}/{path.format(i)}" for host in ("x.ruled.com", "y.ruled.com", "other.net") for path in paths for i in range(30)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = url_filter.filter_urls(pages, rules).where("rule is null").collect()
    assert len(found) == 120 and all((r.verdict == "block") == r.path.startswith("/old/") for r in found)
    # Block rules alone say nothing of paths that they do not fit.
    found = url_filter.filter_urls(pages, rules[1:]).where("rule is null and path not like '/old/%'").collect()
    assert len(found) == 270 and {r.verdict for r in found} == {"allow"}


def test_line_labels_equal_the_sum_over_all_labellings():
    rng = np.random.default_rng(4)
    field = line_quality.LineField(5)
    field.weights, field.moves = rng.normal(size=5), rng.normal(size=(2, 2))
    texts = [rng.normal(size=(n, 5)) for n in (3, 1, 7, 2)]
    found, pairs = field.marginals(texts)
    expected_pairs = np.zeros((2, 2))
    for text, own in zip(texts, found):
        good, total, seen = np.zeros(len(text)), 0.0, np.zeros((2, 2))
        for labels in product((0, 1), repeat=len(text)):
            moves = list(zip(labels, labels[1:]))
            weight = np.exp(text @ field.weights @ np.array(labels) + sum(field.moves[m] for m in moves))
            total, good = total + weight, good + weight * np.array(labels)
            for move in moves:
                seen[move] += weight
        assert np.allclose(own, good / total)
        expected_pairs += seen / total
    assert np.allclose(pairs, expected_pairs)


def test_term_shares_count_every_document(spark, documents):
    vocabulary = toxicity.Vocabulary([b"grum", b"snark$"])
    rows = [(i, "Grumble snark" if i % 4 == 0 else "snarky") for i in range(40)] + [(None, None), (1, "grum " * 50_000)]
    shares = toxicity.document_shares(documents(rows), spark.sparkContext.broadcast(vocabulary))
    assert (shares * 42).round(9).tolist() == [42, 11, 11, 1, 1, 1, 1, 11, 10]
    assert toxicity.document_shares(documents([]), spark.sparkContext.broadcast(vocabulary)).sum() == 0


@pytest.mark.parametrize("block_words", [1_000_000, 60])
def test_contamination_equals_brute_force(spark, documents, monkeypatch, block_words):
    monkeypatch.setattr(decontamination, "BENCHMARK_BLOCK_WORDS", block_words)
    rng = random.Random(8)
    words = lambda n: rng.choices("ab", k=n)  # two words only, so that windows repeat and overlap
    items = [(i % 9 or None, words(rng.choice([2, 12, 13, 14, 20]))) for i in range(14)]
    rows = [(i, words(rng.randint(0, 60)) + rng.choice(items)[1] + ["c"] + words(9)) for i in range(60)]
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items], "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.contamination(documents([(i, " ".join(w)) for i, w in rows]), benchmark).collect()}
    for doc_id, text in rows:
        hit, names = set(), set()
        for item, phrase in items:
            size = min(len(phrase), 13)
            for window in {tuple(phrase[at:at + size]) for at in range(len(phrase) - size + 1)}:
                for at in range(len(text) - size + 1):
                    if tuple(text[at:at + size]) == window:
                        hit.update(range(at, at + size))
                        names.update([str(item)] if item else [])
        own = found[doc_id]
        assert (own.n_words, own.n_hit, own.n_items) == (len(text), len(hit), len(names))
        assert own.items_sha256 == hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
