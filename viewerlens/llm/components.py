"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewerlens.llm.scratch import written

CHUNK_EDGES = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges (a, b)``; the component is its smallest node.

    Each round hooks every node onto the neighbour (or itself) that comes first in
    a fixed random order and contracts the graph, so the edges that are left shrink
    by a constant share. Before edges are shuffled, each task replaces those it holds by
    stars with the same components, which saves most rounds. Hooking is a minimum with
    partial aggregation, so a node with very many edges stays cheap. Edges with a null end
    and loops are ignored.
    """
    left = written(_stars(edges), "edges")
    hooked: list[DataFrame] = []
    while not hooked or not left.isEmpty():
        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hooks = written(both.groupBy("a").agg(F.min(_order("b")).alias("m"))
                        .select("a", F.least("m", _order("a"))["v"].alias("to")), "hooks")
        hooked.append(hooks)
        left = (left.join(hooks, "a").select("b", F.col("to").alias("x"))
                .join(hooks.withColumnRenamed("a", "b"), "b").select(F.col("x").alias("a"), F.col("to").alias("b")))
        left = written(_stars(left), "edges")
    roots = hooked[0].select(F.col("a").alias("node"), F.col("to").alias("root"))
    for hooks in hooked[1:]:
        roots = roots.join(hooks.withColumnRenamed("a", "root"), "root", "left").select("node", F.coalesce("to", "root").alias("root"))
    if len(hooked) > 1:
        roots = written(roots, "roots")
    smallest = roots.groupBy("root").agg(F.min("node").alias("component"))
    return roots.join(smallest, "root").select("node", "component")


def _order(node: str) -> Column:
    return F.struct(F.xxhash64(node).alias("h"), F.col(node).alias("v"))


def _stars(edges: DataFrame) -> DataFrame:
    """Fewer edges with the same components: tasks link each node that they see to the first of its component there."""
    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch)
            if size >= CHUNK_EDGES:
                yield star_edges(held)
                held, size = [], 0
        if size:
            yield star_edges(held)

    told = edges.where("a <> b").select("a", "b", F.xxhash64("a").alias("ha"), F.xxhash64("b").alias("hb"))
    return told.mapInArrow(contract, "a long, b long").distinct()


def star_edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Edges from the first node of each component, in order of hash, to its other nodes."""
    a, b, ha, hb = (np.concatenate([batch.column(c).to_numpy() for batch in batches]) for c in ("a", "b", "ha", "hb"))
    nodes, first, at = np.unique(np.concatenate([a, b]), return_index=True, return_inverse=True)
    order = np.lexsort((nodes, np.concatenate([ha, hb])[first]))
    rank = np.empty(len(nodes), np.int64)
    rank[order] = np.arange(len(nodes))
    x, y = rank[at[:len(a)]], rank[at[len(a):]]
    root = np.arange(len(nodes))
    while (root[x] != root[y]).any():
        low, high = np.minimum(root[x], root[y]), np.maximum(root[x], root[y])
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]
    leaves = np.flatnonzero(root != np.arange(len(nodes)))
    nodes = nodes[order]
    return pa.record_batch({"a": pa.array(nodes[root[leaves]]), "b": pa.array(nodes[leaves])})
