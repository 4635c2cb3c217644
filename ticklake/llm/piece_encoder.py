"""Encode and decode texts with a SentencePiece BPE vocabulary by suffix-array matching.

The new words of a batch are joined into one text and its suffixes sorted, up to the longest
piece. Binary search finds the range of suffixes that start with each piece, and so every
place where a piece occurs. These edges, sorted by position, are relaxed from left to right:
at each position exactly one incoming piece fits the piece before it, namely the one that
byte-pair merging would leave there. The ids equal those of the model's own encoder.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from ticklake.llm.text import read_table, row_slices, text_bytes, word_hashes
from ticklake.llm.workers import map_batches

TEXTS_AT_ONCE = 1024
CHARACTERS_AT_ONCE = 150_000
REMEMBERED_PAIRS = 1_000_000
REMEMBERED_PIECE_WORDS = 500_000
_SPACE = "▁"


class PieceEncoder:
    """One vocabulary, with the words and pairs of pieces met so far."""

    def __init__(self, model_file: str):
        self.model = model = SentencePieceProcessor(model_file=model_file)
        special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i)
        ids = [i for i in range(model.get_piece_size()) if not special(i)]
        self.pieces = [model.id_to_piece(i) for i in ids]
        self.piece_ids = np.array(ids, np.int64)
        self.rank = {p: -model.get_score(i) for p, i in zip(self.pieces, ids)}
        self.bytes = {b: model.piece_to_id(f"<0x{b:02X}>") for b in range(256)}
        self.longest = max(map(len, self.pieces), default=1)
        if any(re.search(f"[^{_SPACE}]{_SPACE}", p) for p in self.pieces):
            raise ValueError("pieces that continue after a space are not supported")
        # Merging never crosses the start of a run of spaces, nor a line end that no piece holds.
        alone = "".join(c for c in "\n\0\t" if not any(c in p for p in self.pieces))
        if not {"\0", "\t"} <= set(alone):
            raise ValueError("pieces with tabs or null characters are not supported")
        self.words = re.compile(f"[{alone}]|{_SPACE}*[^{_SPACE}{alone}]+|{_SPACE}+")
        letters = sorted({c for p in self.pieces for c in p})
        self.letter = {c: i + 1 for i, c in enumerate(letters)}
        self.coded = np.zeros((len(self.pieces), self.longest), np.int64)
        for row, piece in zip(self.coded, self.pieces):
            row[:len(piece)] = [self.letter[c] for c in piece]
        self.sizes = np.array([len(p) for p in self.pieces])
        self.meet = np.zeros((len(letters) + 1, len(letters) + 1), bool)  # letters side by side in some piece
        for piece in self.pieces:
            for a, b in zip(piece, piece[1:]):
                self.meet[self.letter[a], self.letter[b]] = True
        self.marks = {c: np.array(self._unknown(c), "<i4").tobytes() for c in "\0\t"}
        self.known: dict[str, bytes] = dict(self.marks)
        self.fits: dict[int, bool] = {}

    def _spell(self, piece: int) -> str:
        """A piece's text. Negative numbers are characters that are no piece."""
        return self.pieces[piece] if piece >= 0 else chr(-piece)

    def _fit(self, pair: int) -> bool:
        """Whether merging the characters of two pieces, coded as one number, gives these two back."""
        left = (pair + (1 << 31)) >> 32
        left, right = self._spell(left), self._spell(pair - (left << 32))
        parts, rank, none = list(left + right), self.rank, float("inf")
        costs = [rank.get(a + b, none) for a, b in zip(parts, parts[1:])]
        while costs and (best := min(costs)) != none:
            at = costs.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del costs[at]
            if at:
                costs[at - 1] = rank.get(parts[at - 1] + parts[at], none)
            if at < len(costs):
                costs[at] = rank.get(parts[at] + parts[at + 1], none)
        return parts == [left, right]

    def _occurrences(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and piece of every occurrence in ``text`` (letters from 1; 0 is in no piece)."""
        used = np.unique(text[text > 0])
        dense = np.zeros(len(self.letter) + 1, np.int64)
        dense[used] = np.arange(1, len(used) + 1)
        bits = int(len(used) + 1).bit_length()
        per_key, size = 62 // bits, len(text)
        present = np.flatnonzero(((self.coded == 0) | (dense[self.coded] > 0)).all(axis=1))
        pieces = dense[self.coded[present]]
        after_end = np.arange(self.longest) >= self.sizes[present][:, None]
        padded = np.concatenate([dense[text], np.zeros(self.longest + per_key, np.int64)])
        keys, low, high = [], [], []
        for first in range(0, self.longest, per_key):
            key, small, large = np.zeros(size, np.int64), np.zeros(len(present), np.int64), np.zeros(len(present), np.int64)
            for at in range(first, min(first + per_key, self.longest)):
                key = (key << bits) | padded[at:at + size]
                small = (small << bits) | pieces[:, at]
                large = (large << bits) | np.where(after_end[:, at], (1 << bits) - 1, pieces[:, at])
            keys.append(key)
            low.append(small)
            high.append(large)
        order = np.lexsort(keys[::-1])
        keys = [key[order] for key in keys]

        def search(wanted: list[np.ndarray], after: bool) -> np.ndarray:
            left, right = np.zeros(len(present), np.int64), np.full(len(present), size)
            while (left < right).any():
                middle = np.minimum((left + right) // 2, size - 1)
                less, equal = np.zeros(len(present), bool), np.ones(len(present), bool)
                for key, value in zip(keys, wanted):
                    less |= equal & (key[middle] < value)
                    equal &= key[middle] == value
                go, active = less | (equal & after), left < right
                left, right = np.where(active & go, middle + 1, left), np.where(active & ~go, middle, right)
            return left

        start, end = search(low, False), search(high, True)
        counts = end - start
        piece = np.repeat(np.arange(len(present)), counts)
        rows = np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts) + start[piece]
        return order[rows], present[piece]

    def _letters(self, joined: str) -> tuple[np.ndarray, np.ndarray]:
        """The characters of a text, and their numbers among the letters of pieces (0: in no piece)."""
        codes = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        values, place = np.unique(codes, return_inverse=True)
        return codes, np.array([self.letter.get(chr(v), 0) for v in values], np.int64)[place]

    def _add_words(self, words: list[str]) -> None:
        """Encode new words by their parts: merging never joins letters that no piece has side by side."""
        codes, text = self._letters("\0".join(words))
        apart = ~self.meet[text[:-1], text[1:]] & (codes[:-1] != 0) & (codes[1:] != 0)
        cut = np.insert(codes, np.flatnonzero(apart) + 1, ord("\t")).astype("<u4").tobytes().decode("utf-32-le")
        parts = [word.split("\t") for word in cut.split("\0")]
        new = list(set().union(*parts).difference(self.known))
        if new:
            self._encode_words(new)
        self.known.update((w, b"".join(map(self.known.__getitem__, p))) for w, p in zip(words, parts) if len(p) > 1)

    def _encode_words(self, words: list[str]) -> None:
        codes, text = self._letters("\0".join(words) + "\0")
        start, piece = self._occurrences(text)
        alone = np.ones(len(text), bool)  # characters that are no piece stand for themselves
        alone[start[self.sizes[piece] == 1]] = False
        alone = np.flatnonzero(alone & (codes != 0))
        start, piece = np.concatenate([start, alone]), np.concatenate([piece, -codes[alone].astype(np.int64)])
        end = start + np.where(piece >= 0, self.sizes[np.maximum(piece, 0)], 1)
        heads = np.cumsum([0, *(len(w) + 1 for w in words)])  # of the words, and the end of the text
        within = end - heads[np.searchsorted(heads, start, side="right") - 1]
        order = np.argsort(within, kind="stable")
        start, piece, end, within = start[order], piece[order], end[order], within[order]
        last, back = np.zeros(len(text) + 1, np.int64), np.full(len(text) + 1, -1)
        first = np.zeros(len(text) + 1, bool)
        first[heads] = True
        if len(self.fits) >= REMEMBERED_PAIRS:
            self.fits.clear()
        steps = np.searchsorted(within, np.arange(1, within[-1] + 2))
        for a, b in zip(steps[:-1], steps[1:]):
            before, own = last[start[a:b]], piece[a:b]
            pairs, place = np.unique((before << 32) + own, return_inverse=True)
            pairs = pairs.tolist()
            for pair in set(pairs).difference(self.fits):
                self.fits[pair] = self._fit(pair)
            fits = np.fromiter(map(self.fits.__getitem__, pairs), bool, len(pairs))[place]
            good = np.flatnonzero(fits | first[start[a:b]]) + a
            # From a word's start any piece fits; the one that merging leaves alone is a piece that stays whole.
            last[end[good]], back[end[good]] = piece[good], start[good]
        # Walk all words back from their ends together, then put the pieces in text order.
        at, ends, found = heads[1:] - 1, [], []
        while len(at):
            ends.append(at)
            found.append(last[at])
            at = back[at]
            at = at[~first[at]]
        ends, found = np.concatenate(ends), np.concatenate(found)
        order = np.argsort(ends)
        ends, found = ends[order], found[order]
        if (found < 0).any():
            parts = [[int(self.piece_ids[p])] if p >= 0 else self._unknown(chr(-p)) for p in found.tolist()]
            ends, ids = np.repeat(ends, [len(p) for p in parts]), np.array([i for part in parts for i in part])
        else:
            ids = self.piece_ids[found]
        stops, ids = (4 * np.searchsorted(ends, heads[1:])).tolist(), ids.astype("<i4").tobytes()
        self.known.update(zip(words, (ids[a:b] for a, b in zip([0, *stops], stops))))

    def _unknown(self, character: str) -> list[int]:
        found = [self.bytes[b] for b in character.encode()]
        return found if self.model.unk_id() not in found else [self.model.unk_id()]

    def encode(self, texts: list[bytes | None]) -> list[np.ndarray]:
        """The piece ids of each text. A null or empty text has none."""
        # Words known already are held as their ids, and one copy of each new word, not every word of every text.
        new: dict[str, str] = {}
        split = []
        for text in texts:
            words = self.words.findall(self.model.normalize(text.decode())) if text else []
            ids = list(map(self.known.get, words))
            if None in ids:
                ids = [new.setdefault(word, word) if i is None else i for word, i in zip(words, ids)]
            split.append(ids)
        if len(self.known) + len(new) > REMEMBERED_PIECE_WORDS:
            self.known = dict(self.marks)
        part, size = [], 0
        for word in new:
            part.append(word)
            size += len(word)
            if size >= CHARACTERS_AT_ONCE:
                self._add_words(part)
                part, size = [], 0
        if part:
            self._add_words(part)
        known = self.known
        return [np.frombuffer(b"".join([known[i] if type(i) is str else i for i in ids]), "<i4") for ids in split]

    def decode(self, ids: np.ndarray) -> bytes:
        """The text of piece ids."""
        if not hasattr(self, "spelled"):
            self.spelled = [self.model.id_to_piece(i).replace(_SPACE, " ").encode() for i in range(self.model.get_piece_size())]
            for b, i in self.bytes.items():
                if i != self.model.unk_id():
                    self.spelled[i] = bytes([b])
        text = b"".join(map(self.spelled.__getitem__, ids.tolist()))
        return text[1:] if text[:1] == b" " else text


_encoders: dict[str, PieceEncoder] = {}


def encode_pieces(documents: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, n_pieces, ids, round_trip`` for every document row.

    ``round_trip`` tells whether decoding the ids gives the text back; a text that holds the
    model's own space sign does not. A null or empty text has no ids. Null and repeated ids of
    documents are passed through.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if model_file not in _encoders:
            word_hashes.clear()  # of earlier work in this process
            pa.default_memory_pool().release_unused()
            _encoders[model_file] = PieceEncoder(model_file)
        encoder = _encoders[model_file]
        for doc_ids, texts in row_slices(batches, TEXTS_AT_ONCE):
            found = encoder.encode(texts)
            sizes = [len(ids) for ids in found]
            same = [encoder.decode(ids) == (text or b"") for ids, text in zip(found, texts)]
            yield pa.record_batch({"doc_id": pa.array(doc_ids, pa.int64()), "n_pieces": pa.array(sizes, pa.int64()),
                                   "ids": pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), pa.array(np.concatenate(found))),
                                   "round_trip": pa.array(same)})

    return map_batches(documents.select("doc_id", text_bytes()), encode, "doc_id long, n_pieces long, ids array<int>, round_trip boolean")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document of ``folder``, with ``piece_bpe_32k.model`` of the folder in ``TOKENIZER_DIR``."""
    return encode_pieces(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
