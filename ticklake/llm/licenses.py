"""Find licence notices by matching templates as automata over words."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm.license_templates import PHRASES, TEMPLATES
from ticklake.llm.text import lower_plain_words, read_table, row_slices, text_bytes
from ticklake.llm.workers import map_batches

_MARKS = re.compile(r"(<<beginOptional>>|<<endOptional>>|<<var;\d+>>)")


class TemplateAutomaton:
    """A template compiled into states that read one word each.

    ``words[s]`` is the word that state ``s`` reads (null: any word) and ``after[s]`` holds the
    states that may follow. ``len(words)`` is the accepting state. A match starts at a place
    where a first state reads the word, and the longest accepted run of words counts.
    """

    def __init__(self, template: str):
        self.words: list[bytes | None] = []
        self.after: list[set[int]] = []
        mandatory, depth = [], 0
        open_ends, starts = {-1}, []  # states whose successor comes next; -1 is the beginning
        self.first: set[int] = set()
        for part in _MARKS.split(template):
            if part == "<<beginOptional>>":
                starts.append(set(open_ends))
                depth += 1
            elif part == "<<endOptional>>":
                open_ends |= starts.pop()
                depth -= 1
            elif part.startswith("<<var;"):
                for _ in range(int(part[6:-2])):
                    open_ends = open_ends | {self._state(None, open_ends)}
            else:
                for word in lower_plain_words(part.encode()):
                    open_ends = {self._state(word, open_ends)}
                    if not depth:
                        mandatory.append(word)
        self._link(open_ends, len(self.words))
        if starts or not mandatory:
            raise ValueError(f"a template needs closed regions and mandatory words: {template!r}")
        self.anchor = max(mandatory, key=len)
        self.openers = {self.words[s] for s in self.first}

    def _state(self, word: bytes | None, before: set[int]) -> int:
        self.words.append(word)
        self.after.append(set())
        self._link(before, len(self.words) - 1)
        return len(self.words) - 1

    def _link(self, before: set[int], state: int) -> None:
        for s in before:
            (self.first if s < 0 else self.after[s]).add(state)

    def match(self, text: list[bytes], at: int) -> int:
        """The end of the longest match that starts at word ``at``, or -1."""
        states, end, accepted = self.first, -1, len(self.words)
        while states:
            if accepted in states:
                end = at
            if at == len(text):
                break
            word = text[at]
            states = set().union(*(self.after[s] for s in states if s != accepted and self.words[s] in (None, word)))
            at += 1
        return end

    def places(self, text: list[bytes]) -> list[tuple[int, int]]:
        """Every place where the template matches, as word ranges."""
        found = []
        for opener in self.openers:
            at = -1
            while True:
                try:
                    at = text.index(opener, at + 1)
                except ValueError:
                    break
                if (end := self.match(text, at)) >= 0:
                    found.append((at, end))
        return sorted(found)


class LicenseScanner:
    """Scans texts for phrases and licence templates."""

    def __init__(self, phrases: dict[str, str], templates: dict[str, list[str]]):
        self.phrases = [(label, TemplateAutomaton(phrase)) for phrase, label in phrases.items()]
        self.templates = [(label, TemplateAutomaton(t)) for label, every in templates.items() for t in every]

    def scan(self, text: bytes | None) -> dict:
        words = lower_plain_words(text)
        present = text.lower() if text else b""
        found = {kind: {(at, end, label) for label, automaton in automata if automaton.anchor in present for at, end in automaton.places(words)}
                 for kind, automata in (("phrases", self.phrases), ("templates", self.templates))}
        starts = [at for at, *_ in found["phrases"]]
        matches = sorted(found["phrases"] | found["templates"])
        covered, end = 0, 0
        for at, until, _ in matches:
            covered += max(0, until - max(at, end))
            end = max(end, until)
        return {"n_words": len(words), "n_base": len(starts), "first_word": min(starts, default=None), "last_word": max(starts, default=None),
                "base_labels": ",".join(sorted({m[2] for m in found["phrases"]})), "labels": ",".join(sorted({m[2] for m in matches})),
                "score": covered / len(words) if words else 0.0,
                "matches": [{"label": label, "first": at, "last": until} for at, until, label in matches]}


def scan_licenses(documents: DataFrame, phrases: dict[str, str] = PHRASES, templates: dict[str, list[str]] = TEMPLATES) -> DataFrame:
    """Licence phrases and notices of every document row.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell of ``phrases``; ``labels``
    adds those of the matching templates; ``score`` is the share of words inside any match;
    ``matches`` lists the word ranges ``[first, last)``. A null or empty text has no words, no
    labels (empty strings) and score 0. Null and repeated ids are passed through.
    """
    found = pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64()), ("last", pa.int64())]))
    numbers, strings = ("n_words", "n_base", "first_word", "last_word"), ("base_labels", "labels")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenseScanner(phrases, templates)
        for doc_ids, texts in row_slices(batches):
            rows = [scanner.scan(text) for text in texts]
            column = lambda name, kind: pa.array([r[name] for r in rows], kind)
            yield pa.record_batch({"doc_id": pa.array(doc_ids, pa.int64())} | {c: column(c, pa.int64()) for c in numbers}
                                  | {c: column(c, pa.string()) for c in strings} | {"score": column("score", pa.float64()), "matches": column("matches", found)})

    schema = ("doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
              "matches array<struct<label:string,first:bigint,last:bigint>>")
    return map_batches(documents.select("doc_id", text_bytes()), scan, schema)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document of ``folder``."""
    return scan_licenses(read_table(spark, folder, "documents"))
