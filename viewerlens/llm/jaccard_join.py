"""Exact Jaccard similarity join of documents in the metric space of their word-shingle sets.

With d(x, y) = 1 - |x & y| / |x | y| and the join radius r = 1 - threshold:

* **Pivots and regions.** Every shingle is a pivot; the region of a set is that of
  its first shingle in one fixed order of all shingles, rare ones first.
* **Windows.** Two linked sets x and y both lie within r of their common part
  x & y, as it keeps at least ``threshold`` of either. The distance from x to the
  nearest subset of x in the region of its i-th shingle is i / |x|. So x is copied
  into each region within r of it, its first floor(r |x|) + 1 or fewer, and every
  linked pair meets in the region of its common part. With an eighth of its shingles more,
  a linked pair meets in about a tenth of its shingles' regions.
* **Exact order.** Most sets meet others in fewer regions and leave here. The rest are dealt anew, with
  shingles in the order of their exact counts. Where two sets first meet, all that is left of either
  bounds what they have in common, so the few shingles that make a changed copy differ tell it apart.
* **Recursion.** A region elects a pivot document and measures its sets against it. Sets within r of the pivot
  are linked through it and need no comparison among themselves. Sets that remain
  in other components become pivots in turn, and the triangle inequality leaves out
  the comparisons with sets that lie too far away.

Equal sets are joined once, as one class. The result has all connected components
of the link graph, while a group of n near copies costs in the order of n
comparisons instead of n squared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewerlens.llm.components import connected_components
from viewerlens.llm.scratch import few, written
from viewerlens.llm.sketch import summed_vector
from viewerlens.llm.text import flat_lists, long_lists, mix, shingle_sets, slices, split_words

SKETCH = 1 << 20
BUCKET_ENTRIES = 500_000
GROUP_VALUES = 500_000
MARKS = 2048
EXTRA = 8  # one in so many shingles is a region beyond those that a linked pair needs to meet once


@dataclass(frozen=True)
class JaccardJoin:
    """Settings: shingle length in words, threshold in percent, and sizes of work units."""

    words: int = 5
    percent: int = 75
    frequent: int = 50_000  # regions that may be larger never meet in one task

    def links(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """``(doc_id, set_id, n_shingles)`` of every document, and the links ``(a, b)`` between classes.

        ``a`` and ``b`` are the smallest doc_id of two classes of equal sets. Links
        that follow from others by way of a common pivot are left out.
        """
        described = written(self._describe(docs.select("doc_id", "text")), "shingle-sets")
        classes = (described.where("set_id is not null and doc_id is not null").groupBy("set_id")
                   .agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"),
                        F.first("cells").alias("cells"), F.first("wide").alias("wide")))
        entries = described.agg(F.coalesce(F.sum(F.size("cells")), F.lit(0))).first()[0]
        # Regions that may be too large to meet in one task count as shared.
        met = self._regions(classes, 1 + entries // BUCKET_ENTRIES).select("id", "shared", F.lit(None).cast("long").alias("n"))
        met = met.union(classes.select("id", F.size("wide").cast("long"), "n")).groupBy("id").agg(F.sum("shared").alias("shared"), F.min("n").alias("n"))
        ids = written(met.where(f"shared > ({self.percent} * n + 99) div 100 div {EXTRA}").select(F.col("id").alias("doc_id")), "ids")
        sets = written(self._sets(docs.select("doc_id", "text").join(few(ids), "doc_id")), "sets")
        members = written(self._ordered(sets), "ordered")
        # The set with the least before a region's shingle is the least changed of its copies. Each set first meets one of these,
        # which joins most groups of near copies. Sets too far from even the smallest of a region leave it.
        heads = written(members.groupBy("cell").agg(F.min(F.struct(F.expr("n - left").alias("before"), "id", "n", "left")).alias("p"),
                                                    F.min("n").alias("least"), F.count("*").alias("k")).where("k > 1").drop("k"), "heads")
        members = written(members.join(heads, "cell").where(self._reached("n", "left", "least", "left")), "members")
        first = members.where("id <> p.id").where(self._reached("n", "left", "p.n", "p.left")).groupBy(F.col("id").alias("b")).agg(
            F.min(F.struct("p.before", F.col("p.id").alias("a"), F.col("p.n").alias("na"), F.col("n").alias("nb"))).alias("p"))
        links = written(self._measure(first.select("p.a", "b", "p.na", "p.nb"), sets).where(self._linked()).select("a", "b"), "links")
        members = members.select("cell", "id", "n", "left")
        return described.select("doc_id", "set_id", "n_shingles"), self._recurse(members, sets, links)

    def components(self, docs: DataFrame) -> DataFrame:
        """``(doc_id, n_shingles, component_id)``, one row per row of ``docs (doc_id, text)``.

        ``component_id`` is the smallest doc_id reachable by links, the document's own
        included. Null and empty texts have no shingles and link with nothing. A null
        doc_id gets a null component. Rows that repeat a doc_id count as one document
        with several texts. Other columns of ``docs`` are not looked at.
        """
        described, links = self.links(docs)
        classes = described.where("set_id is not null and doc_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("node"))
        found = written(classes.join(connected_components(links), "node", "left")
                        .select("set_id", F.coalesce("component", "node").alias("component_id")), "components")
        some = described.where("set_id is not null").join(found, "set_id", "left")
        some = some.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))
        none = described.where("set_id is null")
        return some.unionByName(none.select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))

    def representatives(self, docs: DataFrame) -> DataFrame:
        """The rows of ``docs`` with the smallest doc_id of their component, all columns kept.

        Of rows that repeat a doc_id the one with the least text stays, null first. Rows with a null doc_id all stay.
        """
        copies = written(self.components(docs).where("doc_id <> component_id").select("doc_id").distinct(), "copies")
        repeated = written(docs.where("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id"), "repeated")
        # Few rows need a look at others; the rest stays where it is.
        rows, repeated = docs.join(few(copies), "doc_id", "left_anti").select(docs.columns), few(repeated)
        least = Window.partitionBy("doc_id").orderBy("text")
        several = rows.join(repeated, "doc_id", "left_semi").withColumn("_row", F.row_number().over(least)).where("_row = 1")
        return rows.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(several.select(docs.columns))

    def _reached(self, n: str, left: str, p_n: str, p_left: str) -> str:
        """Whether sets of sizes ``n`` and ``p_n`` may be linked if the first shingle they share leaves so many of each, itself included."""
        return f"100 * least({left}, {p_left}) >= {self.percent} * ({n} + {p_n} - least({left}, {p_left}))"

    def _linked(self):
        return F.expr(f"100 * common >= {self.percent} * (na + nb - common)")

    def _describe(self, docs: DataFrame) -> DataFrame:
        """Each document's set as a fingerprint, with the pivots of the regions it belongs in."""
        n, percent, frequent = self.words, self.percent, self.frequent

        def frequencies(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            total = np.zeros(SKETCH, np.int64)
            for batch in slices(batches):
                sets = shingle_sets(split_words(batch.column("text"), lower=True), n)
                total += np.bincount((np.concatenate(sets) % np.uint64(SKETCH)).astype(np.int64), minlength=SKETCH)
            return total

        # Counts of hash classes are never below those of their shingles. They only fix the order of the
        # pivots, where any order gives the right result, and bound the size of a region.
        common = docs.sparkSession.sparkContext.broadcast(
            np.minimum(summed_vector(docs.select("text"), SKETCH, frequencies), 0xFFFFFFFF).astype(np.uint32))

        def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            import hashlib
            seen = common.value
            for batch in slices(batches):
                sets = shingle_sets(split_words(batch.column("text"), lower=True), n)
                cells, wide = [], []
                for s in sets:
                    often = seen[(s % np.uint64(SKETCH)).astype(np.int64)]
                    first = np.argsort(often, kind="stable")[:len(s) - -(-percent * len(s) // 100) + 1 + len(s) // EXTRA]
                    cells.append(s[first[often[first] <= frequent]])
                    wide.append(s[first[often[first] > frequent]])
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id"),
                    "set_id": pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                    "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "cells": long_lists(cells), "wide": long_lists(wide)})

        return docs.mapInArrow(describe, "doc_id long, set_id binary, n_shingles long, cells array<bigint>, wide array<bigint>")

    def _regions(self, classes: DataFrame, buckets: int) -> DataFrame:
        """``(id, shared)``: in how many regions each set meets others, for those that meet any.

        Regions are dealt to buckets by their pivot, and the sets found to meet there to fewer buckets by id, always
        as lists. So what travels back is one id for each region of a set, whatever the number of buckets.
        """
        def dealt(keys: np.ndarray, buckets: int, **columns: np.ndarray) -> pa.RecordBatch:
            bucket = (mix(keys.view(np.uint64)) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
            parts = np.split(order, cuts[1:]) if len(order) else []
            return pa.record_batch({"bucket": pa.array(bucket[order[cuts]], pa.int64())} | {
                k: long_lists([v[p].view(np.uint64) for p in parts]) for k, v in columns.items()})

        def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                cells, lengths = flat_lists(batch.column("cells"))
                yield dealt(cells, buckets, cells=cells, ids=np.repeat(batch.column("id").to_numpy(), lengths))

        def meet(table: pa.Table) -> pa.Table:
            cell, one = (flat_lists(table[c])[0] for c in ("cells", "ids"))
            order = np.argsort(cell, kind="stable")
            same = np.diff(cell[order]) == 0
            ids = np.sort(one[order[np.append(same, False) | np.append(False, same)]] if len(cell) else one)
            return pa.Table.from_batches([dealt(ids, 1 + buckets // 8, ids=ids)])

        def count(table: pa.Table) -> pa.Table:
            found, shared = np.unique(flat_lists(table["ids"])[0], return_counts=True)
            return pa.table({"id": found, "shared": shared})

        return (classes.select("id", "cells").mapInArrow(deal, "bucket long, cells array<bigint>, ids array<bigint>")
                .groupBy("bucket").applyInArrow(meet, "bucket long, ids array<bigint>")
                .groupBy("bucket").applyInArrow(count, "id long, shared long"))

    def _ordered(self, sets: DataFrame) -> DataFrame:
        """``(cell, id, n, left)``: the regions of all ``sets``, their shingles ordered by exact counts, rare ones first.

        ``left`` counts a set's shingles from the region's own to the last. Shingles of one set alone come
        first and are no regions. Texts that repeat an id have their shingles counted together, which only raises ``left``.
        """
        told = sets.select("id", F.size("shingles").alias("n"), F.explode("shingles").alias("cell"))
        often = told.groupBy("cell").agg(F.count("*").alias("often")).where("often > 1")
        last_first = Window.partitionBy("id").orderBy(F.desc("often"), F.desc("cell"))
        return (told.join(often, "cell").withColumn("left", F.dense_rank().over(last_first))
                .where(f"100 * left >= {self.percent} * n").select("cell", "id", "n", "left"))

    def _sets(self, docs: DataFrame) -> DataFrame:
        """``(id, shingles, marks)`` of the given documents; the marks are bits that the shingles set."""
        n = self.words

        def marks(s: np.ndarray) -> np.ndarray:
            bits = np.zeros(MARKS, np.uint8)
            bits[(s % np.uint64(MARKS)).astype(np.int64)] = 1
            return np.packbits(bits).view(np.uint64)

        def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                found = shingle_sets(split_words(batch.column("text"), lower=True), n)
                yield pa.record_batch({"id": batch.column("doc_id"), "shingles": long_lists(found), "marks": long_lists([marks(s) for s in found])})

        return docs.select("doc_id", "text").mapInArrow(sets, "id long, shingles array<bigint>, marks array<bigint>")

    def _possible(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        """The ``pairs (a, b, na, nb)`` that may be linked by their marks.

        A bit that only one of two sets has stands for at least one shingle that the other lacks. This leaves
        out most unrelated pairs, and never a linked one, without a look at their shingles.
        """
        def beyond(x: str, y: str) -> Column:
            only = F.zip_with(x, y, lambda p, q: F.bit_count(p.bitwiseAND(F.bitwise_not(q))))
            return F.aggregate(only, F.lit(0), lambda total, k: total + k)

        marked = [sets.select(F.col("id").alias(side), F.col("marks").alias(f"m{side}")) for side in "ab"]
        most = F.least(F.col("na") - beyond("ma", "mb"), F.col("nb") - beyond("mb", "ma"))
        return (pairs.join(marked[0], "a").join(marked[1], "b").withColumn("common", most).where(self._linked())
                .select("a", "b", "na", "nb").distinct())

    def _measure(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        """Add the number of ``common`` shingles to pairs ``(a, b, na, nb)``.

        Each pair is measured beside ``a``. The pairs of one ``a`` are dealt to as many
        groups as their total size asks for, and ``a`` goes along to each.
        """
        pairs = written(self._possible(pairs, sets), "possible")
        groups = pairs.groupBy("a").agg((1 + F.sum("nb") / GROUP_VALUES).cast("long").alias("k"))
        told = written(pairs.join(groups, "a").withColumn("part", F.expr("pmod(xxhash64(b), k)")).drop("k"), "pairs")
        sets = sets.select("id", "shingles").join(few(written(told.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "ids")), "id", "left_semi")
        hubs = told.select("a", "part").distinct().join(sets.withColumnRenamed("id", "a"), "a")
        hubs = hubs.select("a", "part", F.lit(None).cast("long").alias("b"), F.lit(0).cast("long").alias("na"), F.lit(0).cast("long").alias("nb"), "shingles")
        rest = told.join(sets.withColumnRenamed("id", "b"), "b").select(hubs.columns)

        def common(table: pa.Table) -> pa.Table:
            hub = np.asarray(table["b"].is_null())
            mine = [np.sort(row.values.to_numpy()) for row in table.filter(pa.array(hub))["shingles"]]
            others = table.filter(pa.array(~hub))
            values, lengths = flat_lists(others["shingles"])
            edge = np.concatenate([[0], np.cumsum(lengths)])
            most = np.zeros(len(lengths), np.int64)
            for own in mine:
                at = np.searchsorted(own, values)
                hits = np.concatenate([[0], np.cumsum(own[np.minimum(at, len(own) - 1)] == values)]) if len(own) else np.zeros(len(values) + 1, int)
                most = np.maximum(most, hits[edge[1:]] - hits[edge[:-1]])
            return others.select(["a", "b", "na", "nb"]).append_column("common", pa.array(most))

        return hubs.union(rest).groupBy("a", "part").applyInArrow(common, "a long, b long, na long, nb long, common long")

    def _recurse(self, members: DataFrame, sets: DataFrame, links: DataFrame) -> DataFrame:
        """Join the regions ``(cell, id, n, left)`` by way of pivot documents until no set is left to compare.

        A region is finished when its sets are of one component. Otherwise the sets outside
        its largest component become pivots, more in each round, and leave the region
        when they are measured against all sets of other components. The distances from a
        region's first pivot serve the triangle inequality from then on.
        """
        radius = 1 - self.percent / 100 + 1e-9
        members, pivots_each = members.withColumn("far", F.lit(None).cast("double")), 1
        while True:
            known = connected_components(links).select(F.col("node").alias("id"), "component")
            placed = written(members.join(known, "id", "left").withColumn("component", F.coalesce("component", "id")), "placed")
            parts = placed.groupBy("cell", "component").agg(F.count("*").alias("k")).groupBy("cell").agg(
                F.count("*").alias("parts"), F.max(F.struct("k", "component")).alias("most"))
            members = written(placed.join(written(parts.where("parts > 1").select("cell", F.col("most.component").alias("most")), "parts"), "cell"), "members")
            if members.isEmpty():
                return links
            slot = F.expr(f"pmod(xxhash64(id), {pivots_each})")
            pivots = written(members.where("component <> most").groupBy("cell", slot.alias("slot"))
                             .agg(F.min(F.struct("id", "n", "left", "far", "component")).alias("p"))
                             .select("cell", *(F.col(f"p.{c}").alias(f"p_{c}") for c in ("id", "n", "left", "far", "component"))), "pivots")
            pairs = members.join(pivots, "cell").where("component <> p_component").where(self._reached("n", "left", "p_n", "p_left")).where(
                f"not coalesce(abs(far - p_far) > {radius}, false)")
            pairs = pairs.select(F.col("p_id").alias("a"), F.col("id").alias("b"), F.col("p_n").alias("na"), F.col("n").alias("nb"))
            found = written(self._measure(pairs.distinct(), sets), "measured")
            links = links.unionByName(found.where(self._linked()).select("a", "b"))
            rest = members.join(pivots.select("cell", F.col("p_id").alias("id")), ["cell", "id"], "left_anti")
            if pivots_each == 1:
                rest = rest.drop("far")
                far = found.select(F.col("a").alias("p_id"), F.col("b").alias("id"), F.expr("1 - common / (na + nb - common)").alias("d"))
                rest = rest.join(pivots.select("cell", "p_id"), "cell").join(far.groupBy("p_id", "id").agg(F.min("d").alias("far")), ["p_id", "id"], "left").select(
                    "cell", "id", "n", "left", "far")
            members, pivots_each = rest.select("cell", "id", "n", "left", "far"), pivots_each * 16


def document_components_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate components of all documents: five-word shingles, similarity 0.75 or more."""
    return JaccardJoin().components(spark.read.parquet(f"{base_dir.rstrip('/')}/documents.parquet"))
