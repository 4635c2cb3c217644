"""Documents as compressed token ids: encode, write in document order, read back.

A token file is a Parquet table with one row per chunk of whole documents: its shard and
place, the documents' ids and lengths, one token frequency table, and the blocks that share
it, range-coded by :mod:`ticklake.llm.range_coder`. Chunks follow ``doc_id`` order over
ascending shards. Spark's commit protocol writes them, so a lost executor or a repeated task
leaves no partial chunk.
"""

from __future__ import annotations

import os
import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ticklake.llm.range_coder import Block, RangeCoder, scaled_frequencies
from ticklake.llm.text import LOWER, read_table, row_slices, text_bytes
from ticklake.llm.workers import map_batches
from ticklake.session import job_dir

CHUNK_TOKENS = 4 << 20
REMEMBERED_WORDS = 1_000_000

_BLOCK = pa.struct([("tokens", pa.int32()), ("lanes", pa.int32()), ("states", pa.binary()),
                    ("words", pa.binary()), ("checksum", pa.int64())])
_CHUNK = pa.schema([("shard", pa.int32()), ("start", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                    ("lengths", pa.list_(pa.int64())), ("frequencies", pa.binary()), ("blocks", pa.list_(_BLOCK))])
_CHUNK_SQL = ("shard int, start long, doc_ids array<bigint>, lengths array<bigint>, frequencies binary, "
              "blocks array<struct<tokens:int,lanes:int,states:binary,words:binary,checksum:bigint>>")


class WordIds(dict):
    """Token ids of each word, as little-endian 32-bit integers, for a tokenizer that ignores
    case, drops white space and splits letters from punctuation.

    Such a tokenizer never joins words, so a text's ids are its words' ids in a row. A word
    goes through the tokenizer when it is first met; the first ``REMEMBERED_WORDS`` are kept.
    """

    def __init__(self, tokenizer_file: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves in the vocabulary
        hidden = [b for b in range(256) if b not in shown]
        self.letters = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}

    def __missing__(self, word: bytes) -> bytes:
        core = word.rstrip(b".,;:!?")
        text = core.decode()
        last = text if text.isascii() else self.tokenizer.normalizer.normalize_str(text)  # a letter may become a letter and a mark
        if core != word and last[-1:].isalpha():
            value = self[core] + self[word[len(core):]]
        elif core == word and text.isalpha() and text == text.lower() and unicodedata.is_normalized("NFC", text):
            spelled = text if text.isascii() else "".join(map(self.letters.__getitem__, core))
            value = np.array([t.id for t in self.tokenizer.model.tokenize(spelled)], "<u4").tobytes()
        else:
            value = np.array(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids, "<u4").tobytes()
        if len(self) < REMEMBERED_WORDS:
            self[word] = value
        return value

    def encode(self, text: bytes | None) -> bytes:
        if not text:
            return b""
        words = text if b"<|" in text else text.translate(LOWER)  # special tokens are case sensitive
        return b"".join(map(self.__getitem__, words.split()))


_word_ids: dict[str, WordIds] = {}


def _ids_of(tokenizer_file: str) -> WordIds:
    if tokenizer_file not in _word_ids:
        _word_ids[tokenizer_file] = WordIds(tokenizer_file)
    return _word_ids[tokenizer_file]


def write_token_file(documents: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode every whole text, append ``end_id`` and write a token file in ``doc_id`` order.

    A null or empty text is the end id alone. Rows with equal ``doc_id`` keep their own
    entries, ordered by text; null ids come first. A table without rows gives a file without
    chunks. Other columns are ignored.
    """
    end = np.array([end_id], "<u4").tobytes()

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, shard, start = _ids_of(tokenizer_file), TaskContext.get().partitionId(), 0
        doc_ids, parts, held = [], [], 0

        def chunk() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(parts), "<u4")
            frequencies = scaled_frequencies(np.bincount(ids))
            row = {"shard": shard, "start": start, "doc_ids": doc_ids, "lengths": [len(p) // 4 for p in parts],
                   "frequencies": zlib.compress(frequencies.astype("<u4").tobytes(), 1),
                   "blocks": [vars(b) for b in RangeCoder(frequencies).encode(ids)]}
            return pa.RecordBatch.from_pylist([row], _CHUNK)

        for ids, texts in row_slices(batches):
            for doc_id, text in zip(ids, texts):
                doc_ids.append(doc_id)
                parts.append(words.encode(text) + end)
                held += len(parts[-1]) // 4
                if held >= CHUNK_TOKENS:
                    yield chunk()
                    start, doc_ids, parts, held = start + held, [], [], 0
        if parts:
            yield chunk()

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    map_batches(ordered.select("doc_id", text_bytes()), chunks, _CHUNK_SQL).write.parquet(path)


def read_token_file(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """The documents of a token file: ``doc_id, start, n_tokens, ids_crc32`` and, if wanted, ``ids``.

    ``start`` counts the ids of all documents before this one. Chunks decode independently,
    and so do their blocks; a damaged block raises an error.
    """
    chunks = spark.read.schema(_CHUNK_SQL).parquet(path)
    # One row per shard, so ordering them in one task and broadcasting them stays small at any data size.
    tokens = F.aggregate("lengths", F.lit(0).cast("long"), lambda total, n: total + n)
    shards = chunks.select("shard", tokens.alias("n")).groupBy("shard").agg(F.sum("n").alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shard_start"))
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + (", ids array<int>" if with_ids else "")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(at, 1).to_pylist()[0] for at in range(batch.num_rows)):
                coder = RangeCoder(np.frombuffer(zlib.decompress(row["frequencies"]), "<u4"))
                ids = np.concatenate([coder.decode(Block(**b)) for b in row["blocks"]]).astype("<u4")
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                data = {"doc_id": pa.array(row["doc_ids"], pa.int64()), "start": pa.array(starts + row["start"] + row["shard_start"]),
                        "n_tokens": pa.array(row["lengths"], pa.int64()),
                        "ids_crc32": pa.array([zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)], pa.int64())}
                if with_ids:
                    offsets = pa.array(np.append(starts, ends[-1]), pa.int32())
                    data["ids"] = pa.ListArray.from_arrays(offsets, pa.array(ids.astype(np.int32)))
                yield pa.record_batch(data)

    placed = chunks.join(F.broadcast(shards), "shard").drop("shard")
    return map_batches(placed, documents, schema)


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents of ``folder`` to a new token file and list what it holds.

    Uses the tokenizer ``word_bpe_49k.json`` of the folder in ``TOKENIZER_DIR`` and ends each
    document with id 2.
    """
    path = job_dir(spark, "token-file")
    write_token_file(read_table(spark, folder, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 2)
    return read_token_file(spark, path, with_ids=False)
