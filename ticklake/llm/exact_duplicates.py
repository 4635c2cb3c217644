"""Find documents with equal texts, by ever finer comparison.

Texts are grouped by length and a hash of their first bytes. Only where such a group has
several rows is a whole text hashed, and only those rows are grouped and joined again. The
groups found in the first pass reach the second as a bit mask of fixed size: a wrong bit
costs one hash more, never a wrong result. Large groups of copies are few, so their rows meet
them by broadcast and stay spread over all tasks. Everything runs in Spark's built-in functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm.components import stored
from ticklake.llm.text import read_table
from ticklake.session import job_dir

PREFIX_BYTES = 256
MASK_BITS = 1 << 26  # at most a million words of 64 bits are broadcast
LARGE_GROUPS = 10_000  # a group is large above this fraction of the rows, so there are fewer large ones


def exact_duplicates(documents: DataFrame, all_digests: bool = False) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every document row.

    Of equal texts one row stays, that with the largest ``doc_id``; among rows that repeat
    this id, any one. A null text equals an empty one. Null ids give way to all others. A text
    whose length or first bytes are its own is not hashed whole: its ``text_sha256`` is null,
    unless ``all_digests`` asks for it.
    """
    content = F.coalesce(F.col("text").cast("binary"), F.lit(bytearray()))
    size = F.octet_length(content).cast("long")
    start = F.xxhash64(size, F.substring(content, 1, PREFIX_BYTES))
    sketches = documents.select(size.alias("size"), start.alias("start"))
    slot = F.pmod("start", F.lit(MASK_BITS))
    mask = (sketches.groupBy("size", "start").agg(F.count("*").alias("n")).where("n > 1")
            .select(F.shiftright(slot, 6).alias("word"), (slot % 64).cast("int").alias("bit"))
            .groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")))

    rows = documents.select("doc_id", content.alias("content"), size.alias("size"), start.alias("start"))
    rows = rows.withColumn("word", F.shiftright(slot, 6)).join(F.broadcast(mask), "word", "left")
    shared = F.coalesce(F.getbit("bits", (slot % 64).cast("int")) == 1, F.lit(False))
    digest = F.sha2("content", 256)
    rows = rows.select("doc_id", "size", shared.alias("shared"), (digest if all_digests else F.when(shared, digest)).alias("text_sha256"))
    # Row numbers hold still once they are stored.
    path = job_dir(documents.sparkSession, "exact-duplicates")
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), f"{path}/rows")

    alone = rows.where("not shared").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256")
    open_rows = rows.where("shared")
    text = ["size", "text_sha256"]
    groups = open_rows.groupBy(*text).agg(F.max(F.struct("doc_id", "row")).alias("top"), F.count("*").alias("group_size"))
    groups = stored(groups, f"{path}/groups")
    n_rows = groups.agg(F.sum("group_size")).first()[0] or 0
    is_large = F.col("group_size") > n_rows / LARGE_GROUPS
    large = F.broadcast(groups.where(is_large))
    judged = open_rows.join(large, text).unionByName(open_rows.join(large, text, "left_anti").join(groups.where(~is_large), text)).select(
        "doc_id", F.col("top.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("top.row")).alias("kept"), "text_sha256")
    return judged.unionByName(alone)


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Equal texts among the documents of ``folder``, with the digest of every text."""
    return exact_duplicates(read_table(spark, folder, "documents"), all_digests=True)
