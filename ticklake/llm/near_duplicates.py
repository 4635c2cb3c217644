"""Near-duplicate documents: similarity sketches, banding, exact verification, components.

A document is its set of distinct five-word shingles. Documents with equal sets form one
class; only class representatives are compared. A sketch places the shingles' hashes into
bins, round after round, until every bin is filled, and equal bins estimate the similarity.
Bands of bins bring candidates together. A bucket never emits all its pairs: first each
member meets a few hubs; then only members that the confirmed links leave apart are compared,
in cells of bounded size. Links count once the full shingle sets confirm them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm.components import connected_components, stored
from ticklake.llm.text import lower_space_words, mix, read_table, row_slices, text_bytes, window_hashes, word_hashes
from ticklake.llm.workers import map_batches
from ticklake.session import job_dir

SHINGLE_WORDS = 5
LINK_PERCENT = 75
BAND_BINS, BANDS = 5, 32
BINS = BAND_BINS * BANDS
#: Equal bins below which a pair is not checked: the threshold less four standard deviations.
LIKELY_BINS = int(BINS * (LINK_PERCENT / 100 - 4 * (0.75 * 0.25 / BINS) ** 0.5))
CELL_BYTES = 8 << 20

_ROUND_BITS, _VALUE_BITS = np.uint64(9), np.uint64(47)
_BIN_STARTS = np.arange(BINS, dtype=np.uint64) << np.uint64(56)


def shingle_set(text: bytes | None) -> np.ndarray:
    """Sorted hashes of the distinct shingles. A shorter text is one shingle; no words, no shingles."""
    hashes = word_hashes.of(lower_space_words(text))
    return np.unique(window_hashes(hashes, min(SHINGLE_WORDS, len(hashes)))) if len(hashes) else hashes


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The smallest (round, hash) of each bin.

    In the first ``BINS`` rounds a shingle's hash picks its bin; in the next ones round
    ``BINS + j`` sends every shingle to bin ``j``, so all bins fill for any set.
    """
    out = np.full(BINS, np.iinfo(np.uint64).max, np.uint64)
    at, step = 0, max(1, 2 * BINS // len(shingles))
    while at < 2 * BINS:
        rounds = np.arange(at, min(at + step, 2 * BINS), dtype=np.uint64)
        hashes = mix(shingles[None, :] + (rounds * np.uint64(0x9E3779B97F4A7C15))[:, None])
        bins = ((hashes >> np.uint64(32)) * np.uint64(BINS)) >> np.uint64(32)
        bins = np.where((rounds < BINS)[:, None], bins, (rounds % np.uint64(BINS))[:, None])
        keys = (bins << np.uint64(56)) | (rounds << _VALUE_BITS)[:, None] | (hashes & np.uint64((1 << 47) - 1))
        keys = np.sort(keys, axis=None)
        first = np.minimum(np.searchsorted(keys, _BIN_STARTS), len(keys) - 1)
        found = keys[first]
        out = np.where((found >> np.uint64(56) == np.arange(BINS, dtype=np.uint64)) & (found < out), found, out)
        if out.max() < np.iinfo(np.uint64).max:
            break
        at += step
    return out


def _set_key(shingles: np.ndarray) -> tuple[int, int]:
    whole = xxhash.xxh3_128_intdigest(shingles.tobytes())
    return (whole >> 64) - (1 << 63), (whole & ((1 << 64) - 1)) - (1 << 63)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    band = np.arange(BANDS, dtype=np.uint64)
    for doc_ids, texts in row_slices(batches):
        rows = []
        for text in texts:
            shingles = shingle_set(text)
            if not len(shingles):
                rows.append((0, None, None, None, None))
                continue
            bins = mix(sketch(shingles))
            bands = window_hashes(bins, BAND_BINS)[::BAND_BINS] + band
            rows.append((len(shingles), *_set_key(shingles), mix(bands).view(np.int64), (bins & np.uint64(255)).astype(np.uint8).tobytes()))
        sizes, high, low, bands, bins = zip(*rows)
        yield pa.record_batch({"doc_id": pa.array(doc_ids, pa.int64()), "n_shingles": pa.array(sizes, pa.int64()),
                               "high": pa.array(high, pa.int64()), "low": pa.array(low, pa.int64()),
                               "bands": pa.array(bands, pa.list_(pa.int64())), "bins": pa.array(bins, pa.binary())})


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for nodes, high, low, texts in row_slices(batches):
        sets = [shingle_set(text) for text in texts]
        same = [i for i, s in enumerate(sets) if _set_key(s) == (high[i], low[i])]  # not another text under the same id
        yield pa.record_batch({"node": pa.array([nodes[i] for i in same], pa.int64()),
                               "shingles": pa.array([sets[i].tobytes() for i in same], pa.binary())})


def _likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            bins = [np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, BINS) for c in ("bins_a", "bins_b")]
            keep = pa.array((bins[0] == bins[1]).sum(axis=1) >= LIKELY_BINS)
            yield batch.select(["a", "b"]).filter(keep)


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for a, b, left, right in row_slices(batches):
        keep = []
        for i, (x, y) in enumerate(zip(left, right)):
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            common = len(np.intersect1d(x, y, assume_unique=True))
            if 100 * common >= LINK_PERCENT * (len(x) + len(y) - common):
                keep.append(i)
        yield pa.record_batch({"a": pa.array([a[i] for i in keep], pa.int64()), "b": pa.array([b[i] for i in keep], pa.int64())})


def _links_across(rows: list[tuple]) -> Iterator[tuple[int, int]]:
    """One confirmed link from each member outside the main component to each other component of its cell."""
    _, nodes, labels, others, bins, sets = zip(*rows)
    nodes, labels, bins = np.array(nodes), np.array(labels), np.frombuffer(b"".join(bins), np.uint8).reshape(-1, BINS)
    sets = [np.frombuffer(s, np.uint64) for s in sets]
    sizes = np.array([len(s) for s in sets])
    for i in np.flatnonzero(others):
        near = np.flatnonzero(((bins == bins[i]).sum(axis=1) >= LIKELY_BINS) & (labels != labels[i]))
        if not len(near):
            continue
        united = np.concatenate([sets[j] for j in near])
        found = sets[i][np.minimum(np.searchsorted(sets[i], united), sizes[i] - 1)] == united
        common = np.add.reduceat(found.astype(np.int64), np.cumsum(sizes[near]) - sizes[near])
        near = near[100 * common >= LINK_PERCENT * (sizes[near] + sizes[i] - common)]
        for j in near[np.unique(labels[near], return_index=True)[1]]:
            yield int(nodes[i]), int(nodes[j])


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links found in each cell. Rows come sorted by cell."""
    held: list[tuple] = []

    def out() -> pa.RecordBatch:
        found = list(_links_across(held))
        return pa.record_batch({"a": pa.array([p[0] for p in found], pa.int64()), "b": pa.array([p[1] for p in found], pa.int64())})

    for columns in row_slices(batches):
        for row in zip(*columns):
            if held and held[-1][0] != row[0]:
                yield out()
                held = []
            held.append(row)
    if held:
        yield out()


class _Search:
    """The tables of one search for links between class representatives ("nodes")."""

    def __init__(self, documents: DataFrame, nodes: DataFrame, path: str):
        self.path, self.nodes = path, nodes
        entries = nodes.select("node", F.explode("bands").alias("bucket"))
        # Four hub orders: a member meets a few different hubs over its buckets, not one for each band.
        hub = F.min(F.struct(F.xxhash64("node", F.pmod("bucket", F.lit(4))).alias("order"), F.col("node").alias("id")))
        buckets = entries.groupBy("bucket").agg(F.count("*").alias("size"), hub.alias("hub")).where("size > 1")
        self.members = stored(entries.join(buckets, "bucket").select("bucket", "node", "size", F.col("hub.id").alias("hub")), f"{path}/members")
        pairs = self.members.where("node != hub").select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct()
        bins_a, bins_b = (nodes.select(F.col("node").alias(c), F.col("bins").alias(f"bins_{c}")) for c in "ab")
        self.hub_pairs = stored(map_batches(pairs.join(bins_a, "a").join(bins_b, "b"), _likely, "a long, b long"), f"{path}/hub_pairs")
        wanted = self.hub_pairs.select(F.explode(F.array("a", "b")).alias("node")).union(self.members.where("size > 2").select("node")).distinct()
        wanted = wanted.join(nodes.select("node", "high", "low"), "node")
        texts = wanted.join(documents.select(F.col("doc_id").alias("node"), "text"), "node").distinct()  # repeated rows count once
        self.sets = stored(map_batches(texts.select("node", "high", "low", text_bytes()), _sets, "node long, shingles binary"), f"{path}/sets")

    def confirm(self, pairs: DataFrame, name: str) -> DataFrame:
        """The pairs whose full shingle sets reach the threshold."""
        left, right = (self.sets.select(F.col("node").alias(c), F.col("shingles").alias(f"set_{c}")) for c in "ab")
        both = pairs.join(left, "a").join(right, "b").select("a", "b", "set_a", "set_b")
        return stored(map_batches(both, _linked, "a long, b long"), f"{self.path}/{name}")

    def links_across(self, components: DataFrame) -> DataFrame:
        """Confirmed links in buckets of three or more whose members are not all in one component."""
        label = F.coalesce("component", "node").alias("label")
        members = self.members.where("size > 2").join(components, "node", "left").join(self.sets.select("node", F.length("shingles").alias("bytes")), "node")
        members = members.select("bucket", "node", label, "bytes")
        counts = members.groupBy("bucket", "label").agg(F.sum("bytes").alias("n")).groupBy("bucket")
        counts = counts.agg(F.sum("n").alias("total"), F.max(F.struct("n", "label")).alias("main")).where("total > main.n")
        # Cells: a slice of the bucket's main component with a slice of the others, and others with others.
        slices = lambda n: F.greatest(F.ceil(n / CELL_BYTES), F.lit(1)).cast("int")
        other = F.col("label") != F.col("main.label")
        main_slices, other_slices = slices(F.col("main.n")), slices(F.col("total") - F.col("main.n"))
        own = F.pmod(F.xxhash64("node"), F.when(other, other_slices).otherwise(main_slices)).cast("int")
        span = lambda n: F.sequence(F.lit(0), n - 1)
        cell = lambda kind, a, b: F.struct(F.lit(kind).alias("kind"), a.alias("x"), b.alias("y"))
        with_main = F.transform(span(main_slices), lambda i: cell(0, i, F.col("own")))
        with_others = F.transform(F.filter(span(other_slices), lambda i: (other_slices > 1)), lambda i: cell(1, F.least(i, F.col("own")), F.greatest(i, F.col("own"))))
        cells = F.when(other, F.concat(with_main, with_others)).otherwise(F.transform(span(other_slices), lambda i: cell(0, F.col("own"), i)))
        rows = members.join(counts, "bucket").withColumn("own", own).select("bucket", "node", "label", other.alias("other"), F.explode(cells).alias("cell"))
        rows = rows.select(F.xxhash64("bucket", "cell").alias("cell"), "node", "label", "other")
        rows = rows.join(self.nodes.select("node", "bins"), "node").join(self.sets, "node").select("cell", "node", "label", "other", "bins", "shingles")
        return stored(map_batches(rows.repartition("cell").sortWithinPartitions("cell"), _cells, "a long, b long"), f"{self.path}/links_across")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """One row per document row: ``doc_id, n_shingles, component_id, kept``.

    Documents link when they share at least ``LINK_PERCENT`` % of their united shingles.
    ``component_id`` is the smallest ``doc_id`` reachable over links; that document is kept.
    A text without words (null, empty, white space) has no shingles and links with nothing. A
    row without a ``doc_id`` has no component and is kept. Different texts under one ``doc_id``
    count as one document. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    path = job_dir(documents.sparkSession, "near-duplicates")
    schema = "doc_id long, n_shingles long, high long, low long, bands array<bigint>, bins binary"
    sketched = stored(map_batches(documents.select("doc_id", text_bytes()), _sketches, schema), f"{path}/sketches")
    # Equal sets have equal sketches, so any row of a class gives the class's own.
    classes = sketched.where("doc_id is not null and n_shingles > 0").groupBy("high", "low").agg(
        F.min("doc_id").alias("node"), F.first("bands").alias("bands"), F.first("bins").alias("bins"))
    nodes = stored(classes, f"{path}/nodes")
    classes = nodes.select("high", "low", "node")
    search = _Search(documents, nodes, path)
    links = search.confirm(search.hub_pairs, "links")
    components = connected_components(links, f"{path}/components")
    across = search.links_across(components)
    if not across.isEmpty():
        components = connected_components(links.union(across), f"{path}/components_across")
    labels = classes.join(components, "node", "left").select("high", "low", F.coalesce("component", "node").alias("component"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return sketched.select("doc_id", "n_shingles", "high", "low").join(labels, ["high", "low"], "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of the documents of ``folder``."""
    return near_duplicates(read_table(spark, folder, "documents"))


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """One row of each component, all columns kept.

    Rows are compared under numbers of their own, so copies that share a ``doc_id`` or have none
    are reduced like any others. The row with the smallest ``doc_id`` stays. Rows without words
    all stay.
    """
    path = job_dir(documents.sparkSession, "one-of-each")
    # Stored, because a second evaluation could number the rows differently.
    numbered = stored(documents.withColumn("_row", F.monotonically_increasing_id()), f"{path}/rows")
    judged = near_duplicates(numbered.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64("text"), "_row")
    ranked = numbered.select("_row", order.alias("order")).join(judged, "_row")
    chosen = ranked.groupBy("component_id").agg(F.min("order").alias("least")).select(F.col("least._row").alias("_row"))
    return numbered.join(chosen, "_row", "left_semi").select(*documents.columns)
