"""Near-duplicate embeddings through a pivot-permutation index.

Reference points are picked from a bounded sample of vectors so that they lie far apart:
a large group of near copies then holds one or two, and its members agree on the others.
A vector is described by its nearest reference points, its pivots. Near vectors have most pivots in common, so two
vectors are compared if they share ``shared`` pivots or more. For that, the index has an
inverted list for each combination of so many pivots.

Lists are compared in blocks, by matrix products. A pair that meets in several lists
counts in the one of its first shared pivots, so numbers of links are right without a
table of all pairs, and a dense group costs no more than its products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewerlens.llm.components import connected_components
from viewerlens.llm.scratch import written
from viewerlens.llm.text import flat_lists


TILE = 512


@dataclass(frozen=True)
class PivotIndex:
    """Settings; the sample that gives reference points is the only part of the index that doesn't hold all rows."""

    cosine: float = 0.93
    sample: int = 4096
    references: int = 256
    pivots: int = 7
    shared: int = 3
    block: int = 2048

    def groups(self, vectors: DataFrame) -> DataFrame:
        """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors (vec_id, embedding, label)``.

        Vectors link when their labels are equal and their cosine reaches the threshold.
        Null, empty and zero vectors, those with null or non-finite components, and rows
        without label or vec_id link with nothing. Vectors of unlike length link with nothing.
        Other columns aren't looked at. Links are exact; some may be missed, as pairs near
        the threshold can share fewer pivots.
        """
        vectors = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("v"), F.col("label").cast("string").alias("label"))
        usable = vectors.where("""vec_id is not null and label is not null and size(v) > 0 and exists(v, x -> x <> 0)
            and forall(v, x -> x is not null and not isnan(x) and abs(x) < double('inf'))""")
        sample = usable.select("v", F.xxhash64("v").alias("h")).distinct().orderBy("h", "v").limit(self.sample).toArrow()
        points = spread_out([v.values.to_numpy() for v in sample["v"]], self.references, self.cosine)
        # Equal vectors are one class, so that copies are counted and not compared.
        key = F.sha2(F.concat_ws(",", "label", F.hex(F.to_json("v").cast("binary"))), 256)
        keyed = written(usable.withColumn("key", key), "vectors")
        classes = written(keyed.groupBy("key").agg(F.min("vec_id").alias("id"), F.count("*").alias("n"), F.first("label").alias("label"), F.first("v").alias("v"))
                          .mapInArrow(self._describe(points), "key string, id long, n long, label string, v array<double>, pivots array<int>, lists array<string>"), "classes")
        entries = written(classes.select("id", F.explode("lists").alias("list")), "entries")
        lists = written(entries.groupBy("list").agg(F.count("*").alias("k")).where("k > 1").withColumn("blocks", F.ceil(F.col("k") / self.block)), "lists")
        dealt = (entries.join(lists.select("list", "blocks"), "list").withColumn("mine", F.expr("pmod(xxhash64(id), blocks)"))
                 .withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
                 .select("id", "list", "mine", F.least("mine", "other").alias("i"), F.greatest("mine", "other").alias("j")))
        met = written(dealt.join(classes.select("id", "n", "v", "pivots"), "id").groupBy("list", "i", "j")
                      .applyInArrow(lambda table: self._compare(table), "id long, links long, root long"), "links")
        known = classes.select("key", "id", "n").join(met.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        known = written(known.join(connected_components(met.select(F.col("id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "id"), "id", "left")
                        .select("key", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id")), "components")
        found = keyed.select("vec_id", "key").join(known, "key").select("vec_id", "n_links", "component_id")
        alone = vectors.where("""not coalesce(vec_id is not null and label is not null and size(v) > 0 and exists(v, x -> x <> 0)
            and forall(v, x -> x is not null and not isnan(x) and abs(x) < double('inf')), false)""")
        alone = alone.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
        return found.unionByName(alone).withColumn("kept", F.expr("vec_id <=> component_id"))

    def _describe(self, sample: list[np.ndarray]):
        """Add each vector's pivots and the numbers of the inverted lists that it belongs in."""
        per, shared = self.pivots, self.shared

        def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            points: dict[int, np.ndarray] = {}
            for v in sample:
                points.setdefault(len(v), []).append(v)
            points = {k: unit(np.array(v)) for k, v in points.items()}
            for batch in batches:
                pivots, lists = [], []
                for label, v in zip(batch.column("label").to_pylist(), batch.column("v")):
                    v = v.values.to_numpy()
                    at = points.get(len(v), np.zeros((0, len(v))))
                    near = np.sort(np.argsort(-(at @ (v / np.abs(v).max())), kind="stable")[:per])
                    pivots.append(near.astype(np.int32))
                    lists.append([f"{label}|{len(v)}|{' '.join(map(str, c))}" for c in combinations(near.tolist(), min(shared, len(at)))])
                yield pa.record_batch([*batch.columns, pa.array(pivots, pa.list_(pa.int32())), pa.array(lists, pa.list_(pa.string()))],
                                      names=[*batch.schema.names, "pivots", "lists"])
        return describe

    def _compare(self, table: pa.Table) -> pa.Table:
        """Compare two blocks of a list, or one with itself: each vector's links and a member of its group here."""
        ids, n, mine = (table[c].to_numpy() for c in ("id", "n", "mine"))
        values, lengths = flat_lists(table["v"])
        x = unit(values.reshape(len(ids), -1))
        pivots, counts = flat_lists(table["pivots"])
        has = np.zeros((len(ids), self.references), np.float32)
        has[np.repeat(np.arange(len(ids)), counts), pivots] = 1
        # A pair that shares a pivot before the last of this list's, other than those, counts in an earlier list.
        own = [int(p) for p in table["list"][0].as_py().rpartition("|")[2].split()]
        has[:, own] = 0
        has[:, max(own, default=0):] = 0
        near, links, root = np.empty((len(ids), len(ids)), bool), np.zeros(len(ids), np.int64), ids.copy()
        tiles = [slice(k, k + TILE) for k in range(0, len(ids), TILE)]
        for rows in tiles:
            near[rows] = x[rows] @ x.T >= self.cosine
            if table["i"][0] != table["j"][0]:
                near[rows] &= mine[rows, None] != mine[None, :]
            near[rows, rows] &= ~np.eye(len(ids[rows]), dtype=bool)
            links[rows] = (near[rows] & (has[rows] @ has.T == 0)) @ n
        while True:
            least = np.concatenate([np.minimum(root[rows], np.where(near[rows], root[None, :], np.iinfo(np.int64).max).min(axis=1)) for rows in tiles])
            if (least == root).all():
                break
            root = least
        return pa.table({"id": ids, "links": links, "root": root})


def spread_out(vectors: list[np.ndarray], count: int, near: float) -> list[np.ndarray]:
    """Up to ``count`` of the vectors, each the farthest from those before it, and none at a cosine of ``near`` to another."""
    lengths = np.array([len(v) for v in vectors])
    alike = {n: np.flatnonzero(lengths == n) for n in set(lengths.tolist())}
    units = {n: unit(np.stack([vectors[i] for i in rows])) for n, rows in alike.items()}
    closest, picked = np.full(len(vectors), -2.0), []
    while len(picked) < count and len(vectors) and closest[i := int(closest.argmin())] < near:
        rows, x = alike[len(vectors[i])], units[len(vectors[i])]
        closest[rows] = np.maximum(closest[rows], x @ x[np.searchsorted(rows, i)])
        closest[i] = np.inf
        picked.append(vectors[i])
    return picked


def unit(x: np.ndarray) -> np.ndarray:
    """Scale rows to length 1; dividing by the largest part first keeps very large and small ones finite."""
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def embedding_groups_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings with equal labels, at a cosine of 0.93 or more."""
    return PivotIndex().groups(spark.read.parquet(f"{base_dir.rstrip('/')}/embeddings.parquet"))
