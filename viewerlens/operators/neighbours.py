"""Nearest neighbours by cosine among sparse vectors, without comparing all pairs.

Vectors meet in cells around pivots, vectors picked by hash, and each joins the cells of its most similar
pivots. A large cell is cut into blocks, and every pair of its blocks is a task of its own, so a crowded
cell costs more tasks and not a larger one. Vectors in one direction are the first to crowd: once there are
more of them than neighbours are wanted, they are each other's neighbours, and a few stand for all.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewerlens.operators.ranking import top_k_long
from viewerlens.session import checkpoint_dir

FOUND = "id long, other long, similarity double"


def _dense(rows: pd.DataFrame, items: np.ndarray) -> np.ndarray:
    """The rows' vectors as a matrix with a column for each of the sorted ``items``; other items are left out."""
    out = np.zeros((len(rows), len(items)))
    if len(items):
        row = np.repeat(np.arange(len(rows)), rows["items"].map(len))
        item, weight = np.concatenate(rows["items"].to_list()), np.concatenate(rows["weights"].to_list())
        at = np.minimum(np.searchsorted(items, item), len(items) - 1)
        known = items[at] == item
        out[row[known], at[known]] = weight[known]
    return out


@dataclass(frozen=True)
class NeighbourSearch:
    """``k`` neighbours each. Up to ``block`` vectors are compared at once, all of them if there are no more.

    Beyond that a vector looks for neighbours in ``probes`` cells around at most ``pivots`` pivots.
    """

    k: int = 10
    block: int = 1000
    probes: int = 4
    pivots: int = 1024

    def nearest(self, vectors: DataFrame) -> DataFrame:
        """``id, rank, other, similarity`` from ``id, items, weights``: distinct item numbers in order, above-zero weights.

        Vectors without a common item aren't neighbours. Similarities are exact; beyond one block, some
        neighbours may be missed. Ties fall to the smaller id.
        """
        checkpoint_dir(vectors.sparkSession)
        length = F.sqrt(F.aggregate("weights", F.lit(0.0), lambda total, w: total + w * w))
        unit = F.transform("weights", lambda w: w / length)
        rows = vectors.where(F.size("items") > 0).select("id", "items", unit.alias("weights")).withColumn(
            "direction", F.struct("items", F.transform("weights", lambda w: F.round(w, 9)))).checkpoint(eager=True)
        # The window's limit is applied before the shuffle, so a common direction sends only a few rows.
        few = rows.withColumn("_n", F.row_number().over(Window.partitionBy("direction").orderBy("id"))).where(F.col("_n") <= self.k + 1)
        few = few.drop("_n").checkpoint(eager=True)
        twins = few.groupBy("direction").agg(F.collect_list("id").alias("_twins")).where(F.size("_twins") > self.k)
        rows = rows.join(twins, "direction", "left").select("id", "_twins")
        among_twins = rows.where("_twins is not null").select("id", F.explode(F.slice(F.array_sort(F.array_remove("_twins", F.col("id"))), 1, self.k)).alias("other"),
                                                              F.lit(1.0).alias("similarity"))
        searching = rows.where("_twins is null").select("id")
        found = self._compared(self._in_cells(few.select("id", "items", "weights"))).join(searching, "id", "left_semi")
        # A pair can meet in several cells, where sums in another order differ in the last digits.
        found = found.groupBy("id", "other").agg(F.max("similarity").alias("similarity"))
        return top_k_long(found.unionByName(among_twins), ["id"], "other", "similarity", self.k).select("id", "rank", "other", "similarity")

    def _in_cells(self, rows: DataFrame) -> DataFrame:
        """The rows with each ``cell`` they are in."""
        count = rows.count()
        if count <= self.block:
            return rows.withColumn("cell", F.lit(0))
        share = min(self.pivots, self.probes * count / self.block) / count
        pivots = rows.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(share * (1 << 30)) + 1).toPandas()
        items = np.unique(np.concatenate(pivots["items"].to_list())) if len(pivots) else np.zeros(0, np.int64)
        shared = rows.sparkSession.sparkContext.broadcast((items, _dense(pivots, items).T.astype(np.float32)))

        def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            items, pivots = shared.value
            for batch in batches:
                near = _dense(batch, items).astype(np.float32) @ pivots
                best = np.argsort(-near, axis=1)[:, :self.probes]
                cells = [[c for c in cs if n[c] > 0] or [-1] for cs, n in zip(best.tolist(), near)]
                yield batch.assign(cell=cells).explode("cell").astype({"cell": "int32"})

        return rows.mapInPandas(assign, "id long, items array<long>, weights array<double>, cell int").checkpoint(eager=True)

    def _compared(self, rows: DataFrame) -> DataFrame:
        """``FOUND`` for each row and its most similar ones in every pair of blocks of its cells."""
        blocks = rows.groupBy("cell").agg(F.ceil(F.count("*") / self.block).cast("int").alias("blocks"))
        own = F.pmod(F.xxhash64("id", F.lit(3)), F.col("blocks")).cast("int")
        dealt = rows.join(blocks, "cell").withColumn("own", own).withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        k = self.k

        def best(ids: pd.Series, others: pd.Series, near: np.ndarray) -> pd.DataFrame:
            top = np.argpartition(-near, min(k, near.shape[1] - 1), axis=1)[:, :k]
            value = np.take_along_axis(near, top, axis=1)
            found = pd.DataFrame({"id": np.repeat(ids.to_numpy(), top.shape[1]), "other": others.to_numpy()[top.ravel()], "similarity": value.ravel()})
            return found[found["similarity"] > 0]

        def compare(group: pd.DataFrame) -> pd.DataFrame:
            items = np.unique(np.concatenate(group["items"].to_list()))
            left = group[group["own"] == group["own"].min()]
            right = group[group["own"] == group["own"].max()]
            near = np.minimum(_dense(left, items) @ _dense(right, items).T, 1.0)
            near[left["id"].to_numpy()[:, None] == right["id"].to_numpy()] = 0  # no one is a neighbour of itself
            found = best(left["id"], right["id"], near)
            if left["own"].iloc[0] != right["own"].iloc[0]:
                found = pd.concat([found, best(right["id"], left["id"], near.T)])
            return found

        return dealt.groupBy("cell", F.least("own", "with").alias("i"), F.greatest("own", "with").alias("j")).applyInPandas(compare, FOUND)
