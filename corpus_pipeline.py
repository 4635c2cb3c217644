"""From raw documents to training tokens, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame. Its output is written to
the shared folder and read back as the next stage's ``docs``, so a lost executor costs one
stage's tasks at most. ``folder`` holds the tables ``labels`` and ``benchmark``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ticklake.llm import decontamination, line_quality, near_duplicates, piece_encoder, repeated_passages
from ticklake.llm.components import stored
from ticklake.llm.text import read_table
from ticklake.session import job_dir


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the line-level quality classifier accepts."""
    return line_quality.good_documents(docs, read_table(spark, folder, "labels"))


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def no_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that occur more than once."""
    return repeated_passages.without_repeated_passages(docs)


def no_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold next to no benchmark text."""
    return decontamination.clean_of_benchmark(docs, read_table(spark, folder, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Piece ids of each remaining document."""
    return piece_encoder.encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality classifier", good_quality),
    ("near-duplicate removal", one_of_each),
    ("repeated passage removal", no_repeated_passages),
    ("benchmark decontamination", no_benchmark_text),
    ("piece encoding", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``folder``."""
    docs, path = read_table(spark, folder, "documents"), job_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, folder), f"{path}/{number}")
    return docs
