"""Connected components of a distributed edge list."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ticklake.llm.workers import map_batches

NODES_IN_MEMORY = 1_000_000


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back, which cuts its lineage for good."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _to_smallest(edges: DataFrame, key: str) -> DataFrame:
    """Link every neighbour of a node to the smallest of its neighbours and itself."""
    smallest = edges.groupBy(key).agg(F.min("other").alias("least")).select(key, F.least(key, "least").alias("least"))
    return edges.join(smallest, key)


def _contracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The task's edges as stars around the smallest node that it can reach, a bounded number at a time."""
    head: dict[int, int] = {}

    def find(node: int) -> int:
        while (up := head.setdefault(node, node)) != node:
            head[node] = head[up]
            node = head[node]
        return node

    def stars() -> pa.RecordBatch:
        nodes = [n for n in head if find(n) != n]
        return pa.record_batch({"node": pa.array(nodes, pa.int64()), "other": pa.array([find(n) for n in nodes], pa.int64())})

    for batch in batches:
        for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist()):
            a, b = find(a), find(b)
            if a != b:
                head[max(a, b)] = min(a, b)
        if len(head) > NODES_IN_MEMORY:
            yield stars()
            head.clear()
    yield stars()


def connected_components(edges: DataFrame, path: str) -> DataFrame:
    """``node, component`` for every node of ``edges`` (columns ``a, b``); the component is its smallest node.

    Each round points every node's larger neighbours, then its smaller ones, at the smallest
    node around it, until all edges point at component heads. A chain of n nodes takes about
    log n rounds. Rounds aggregate and join by node, so a node with very many edges is split
    like any skewed join key. Tables of the rounds go under ``path``. Edges from a node to
    itself are ignored.
    """
    links, seen, turn = map_batches(edges.select("a", "b"), _contracted, "node long, other long"), None, 0
    while True:
        state = Observation()
        links = links.observe(state, F.count("*").alias("edges"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)")).alias("mark"))
        links = stored(links, f"{path}/{turn}")
        if state.get == seen or not state.get["edges"]:
            return links.select("node", F.col("other").alias("component")).union(
                links.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct())
        seen, turn = state.get, turn + 1
        large = _to_smallest(links.union(links.select("other", "node")), "node").where("other > node")
        large = large.select(F.col("other").alias("node"), F.col("least").alias("other"))
        small = _to_smallest(large, "node")
        small = small.select(F.col("other").alias("node"), F.col("least").alias("other")).union(
            small.select("node", F.col("least").alias("other")))
        links = small.where("node != other").distinct()
