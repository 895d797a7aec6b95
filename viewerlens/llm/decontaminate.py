"""Find documents that hold passages of benchmark items.

Only windows that share at least one shingle with an item can be similar to it, so a
join on shingle hashes places item-sized windows in the documents. Their SimHash
fingerprints are compared with those of all items: 64 bits fall into ``radius`` + 1
blocks, and two fingerprints that differ in at most ``radius`` bits agree in one block
at least. The pairs found get their exact weighted-shingle similarity.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewerlens.llm.scratch import few, written


@dataclass(frozen=True)
class Decontamination:
    """Settings: shingle length in words, least similarity, and Hamming radius of candidates.

    At a similarity of 0.75, SimHashes differ in 11 of 64 bits on average, with a standard
    deviation of 3; those of equal passages don't differ.
    """

    words: int = 5
    threshold: float = 0.75
    radius: int = 17

    def _words(self, text: str) -> Column:
        """Lower-case runs of letters and digits, so that punctuation doesn't hide a passage."""
        return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))

    def _shingles(self, words: str) -> Column:
        """Hashes of every run of ``self.words`` words in an array column, in order."""
        parts = ", ".join(f"element_at({words}, i + {k})" for k in range(1, self.words + 1))
        return F.expr(f"if(size({words}) < {self.words}, array(), transform(sequence(0, size({words}) - {self.words}), i -> xxhash64({parts})))")

    def _fingerprint(self, shingles: str) -> Column:
        """The 64-bit SimHash of an array of shingle hashes; repeats add weight."""
        return F.expr(f"""coalesce(aggregate(sequence(0, 63), 0L, (bits, b) -> bits | shiftleft(
            if(aggregate({shingles}, 0, (sum, h) -> sum + cast(shiftrightunsigned(h, b) & 1 as int)) * 2 > size({shingles}), 1L, 0L), b)), 0L)""")

    def _blocks(self, fingerprint: str) -> Column:
        """The block values, each with its number."""
        n = self.radius + 1
        edges = [64 * k // n for k in range(n + 1)]
        return F.explode(F.array(*(F.struct(F.lit(k).alias("no"), F.expr(f"shiftrightunsigned({fingerprint}, {a}) & {(1 << (b - a)) - 1}L").alias("bits"))
                                   for k, (a, b) in enumerate(zip(edges, edges[1:])))))

    def leaks(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """``(doc_id, item_id, similarity, window_start, window_words)``: each item that a document holds.

        The similarity is the weighted Jaccard similarity of the item's shingles and those
        of the document's best window of the item's length in words; a shingle weighs as
        often as it occurs. ``window_start`` counts words from 0. Null texts have no
        words; items of fewer than ``words`` words are too short to tell a leak and match
        nothing. Null ids match nothing. Items with equal text are all reported.
        """
        items = written(benchmark.select("item_id", self._words("text").alias("w"))
                        .select("item_id", F.size("w").alias("length"), self._shingles("w").alias("item")), "benchmark-items")
        items = items.where("item_id is not null and size(item) > 0").distinct()
        anchors = items.select("length", F.posexplode("item").alias("at", "shingle")).distinct()
        # The outer form keeps Spark from testing the array, words and all, before it explodes it.
        placed = (docs.where("doc_id is not null").select("doc_id", self._words("text").alias("w"))
                  .select("doc_id", F.posexplode_outer(self._shingles("w")).alias("pos", "shingle")).join(anchors, "shingle")
                  .select("doc_id", F.greatest(F.lit(0), F.col("pos") - F.col("at")).alias("start"), "length"))
        placed = placed.distinct().groupBy("doc_id").agg(F.collect_list(F.struct("start", "length")).alias("windows"))
        # Only texts with a window are dealt out.
        placed = written(placed, "placed-windows")
        texts = docs.select("doc_id", "text").join(few(placed.select("doc_id")), "doc_id", "left_semi")
        windows = (texts.join(placed, "doc_id").withColumn("w", self._words("text"))
                   .select("doc_id", self._shingles("w").alias("all"), "windows")
                   .select("doc_id", F.explode_outer(F.expr(f"transform(windows, v -> struct(v.start, v.length, slice(all, v.start + 1, v.length - {self.words - 1}) as window))")).alias("v"))
                   .select("doc_id", "v.*").withColumn("f", self._fingerprint("window"))
                   .withColumn("window", self._weighted("window")).withColumn("block", self._blocks("f")))
        known = (items.withColumn("g", self._fingerprint("item")).withColumn("item", self._weighted("item"))
                 .withColumn("block", self._blocks("g")))
        close = windows.join(known.withColumnRenamed("length", "item_length"), "block").where(
            f"length = item_length and bit_count(f ^ g) <= {self.radius}")
        close = close.withColumn("common", F.expr("size(array_intersect(window, item))")).withColumn(
            "similarity", F.expr("common / (size(window) + size(item) - common)")).where(F.col("similarity") >= self.threshold)
        best = close.groupBy("doc_id", "item_id").agg(F.max(F.struct("similarity", (-F.col("start")).alias("s"), "length")).alias("m"))
        return best.select("doc_id", "item_id", "m.similarity", (-F.col("m.s")).alias("window_start"), F.col("m.length").alias("window_words"))

    def _weighted(self, shingles: str) -> Column:
        """An array's elements with repeats told apart, so that sets of them compare as weighted shingles."""
        return F.expr(f"transform({shingles}, (x, i) -> xxhash64(x, size(filter(slice({shingles}, 1, i), y -> y = x))))")

    def clean(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """The rows of ``docs`` that hold no benchmark item, all columns kept."""
        found = written(self.leaks(docs, benchmark).select("doc_id").distinct(), "leaks")
        return docs.join(few(found), "doc_id", "left_anti").select(docs.columns)


def benchmark_leaks_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items that any document holds, with the place of the passage."""
    base = base_dir.rstrip("/")
    return Decontamination().leaks(spark.read.parquet(f"{base}/documents.parquet"), spark.read.parquet(f"{base}/benchmark.parquet"))
