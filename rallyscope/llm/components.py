"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from rallyscope.llm.storage import staged


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Point neighbours at the smallest node around: the larger ones, or the others."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    around = both if larger else both.filter("b < a")
    least = around.groupBy("a").agg(F.min("b").alias("least"))
    near = around.join(least, "a")
    if larger:
        moved = near.filter("b > a").select(F.col("b").alias("a"),
                                            F.least("a", "least").alias("b"))
    else:
        moved = near.filter("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        moved = moved.unionByName(least.select("a", F.col("least").alias("b")))
    return moved.distinct()


def _thinned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each batch of edges, as many as connect the same nodes."""
    for batch in batches:
        parent: dict[int, int] = {}

        def root(node: int) -> int:
            while (up := parent.setdefault(node, node)) != node:
                parent[node] = parent[up]
                node = up
            return node

        for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist()):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
        kept = [(n, r) for n in list(parent) if (r := root(n)) != n]
        yield pa.RecordBatch.from_arrays(
            [pa.array([e[i] for e in kept], pa.int64()) for i in (0, 1)], ["a", "b"])


def connected_components(edges: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node of the edges ``a``, ``b``.

    A component is named after its smallest node.  Edges are rewired in turns
    until every node points at that one; each turn at least halves the longest
    way to it, and no step gathers a component or a hub's edges in one place.
    """
    edges = edges.select("a", "b").filter("a <> b").mapInArrow(_thinned, "a long, b long")
    edges = staged(edges.distinct(), "edges")
    state = None
    while True:
        edges = staged(_stars(_stars(edges, larger=True), larger=False), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component")))
