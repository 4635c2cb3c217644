"""Words of a text, their hashes, and how texts reach Python tasks.

Texts travel as UTF-8 bytes: splitting and lower-casing bytes touches ASCII only, which is
what every word rule here asks for, and is several times faster than the same on ``str``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS_AT_ONCE = 256
REMEMBERED_WORDS = 400_000

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_LETTERS_DIGITS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in LOWER)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a folder that holds one Parquet table per name."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def space_words(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, unchanged. Null has none."""
    return text.split() if text else []


def lower_space_words(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return text.translate(LOWER).split() if text else []


def lower_plain_words(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case."""
    return text.translate(_LETTERS_DIGITS).split() if text else []


class WordHashes(dict):
    """64-bit hashes of words. The first words met are remembered, up to a fixed number."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) < REMEMBERED_WORDS:
            self[word] = value
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


word_hashes = WordHashes()

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(32)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that close inputs give unrelated outputs."""
    values = (values ^ (values >> _SHIFT)) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> _SHIFT)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> _SHIFT)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` consecutive words, in text order.

    Runs are built by doubling, so a width of 35 takes 8 passes over the text, not 35.
    """
    count = len(hashes) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    block, size, total, done = hashes, 1, None, 0
    while True:
        if width & size:
            part = block[done:done + count]
            total = part if total is None else mix(total * _MULTIPLIER + part)
            done += size
        if done == width:
            return mix(total + np.uint64(width))
        block = mix(block[:-size] * _MULTIPLIER + block[size:])
        size *= 2


def text_bytes(column: str | Column = "text") -> Column:
    """The text as UTF-8 bytes, for transfer to Python."""
    return (F.col(column) if isinstance(column, str) else column).cast("binary")


def row_slices(batches: Iterator[pa.RecordBatch], rows: int = ROWS_AT_ONCE) -> Iterator[tuple[list, ...]]:
    """The columns of each batch as Python lists, a bounded number of rows at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            part = batch.slice(at, rows)
            yield tuple(column.to_pylist() for column in part.columns)
