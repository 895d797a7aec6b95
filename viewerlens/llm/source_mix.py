"""Mix the sources of a corpus to target weights, by whole passes and an exact cut in random order."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from viewerlens.llm.text import WORD


@dataclass(frozen=True)
class SourceMix:
    """Settings of a mixture.

    Sources in code-point order, null last, weigh ``weights`` in turn. Together they get
    ``share`` times the words of the corpus. No source gets more than ``most`` times its
    own words; what it can't take goes to the others by weight.
    """

    weights: tuple[int, ...] = (3, 1, 2)
    share: float = 1.5
    most: int = 2
    seed: int = 17
    range_bits: int = 10

    def targets(self, sizes: DataFrame) -> DataFrame:
        """Add ``target`` to one row per source, ``(source, source_size)``; these few rows meet in one task."""
        weight = F.element_at(F.array(*map(F.lit, self.weights)), F.expr(
            f"cast((row_number() over (order by source nulls last) - 1) % {len(self.weights)} + 1 as int)"))
        # Sources fill up in the order of full_at, the words for each unit of weight at which they are full.
        filling = Window.orderBy("full_at", F.col("source").asc_nulls_last())
        before, after = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
        full = self.most * F.col("source_size")
        level = (self.share * F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum(full).over(before), F.lit(0))) / F.sum("weight").over(after)
        rows = sizes.withColumn("weight", weight).withColumn("full_at", full / F.col("weight")).withColumn("level", level)
        found = F.min(F.when(F.col("level") < F.col("full_at"), F.struct("full_at", "source", "level"))).over(Window.partitionBy())["level"]
        return rows.withColumn("target", F.least(full.cast("double"), F.coalesce(found, F.lit(float("inf"))) * F.col("weight"))).select(*sizes.columns, "target")

    def plan(self, docs: DataFrame) -> DataFrame:
        """Add ``size, source_size, target, taken`` to every row of ``docs (doc_id, text, source, ...)``.

        ``taken`` is the number of the document's words in the mixture, repeats counted:
        whole passes over the source, then documents in hash-random order up to the
        exact budget, where the last one is cut. Null texts have no words; null is a
        source of its own. Repeated rows are taken one by one. Columns of ``docs`` with
        the names of added ones are replaced.
        """
        made = ["size", "source_size", "target", "taken"]
        docs = docs.drop(*made)
        key = F.xxhash64(F.lit(self.seed), F.col("doc_id"), F.col("text"))
        sized = docs.withColumns({
            "size": F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"), "_key": key,
            "_source": F.coalesce("source", F.lit("")), "_none": F.col("source").isNull()}).withColumn(
            "_range", F.shiftright("_key", 64 - self.range_bits))
        # Random keys make the ranges of a source even, so that no task sorts a whole source.
        at = ["_source", "_none", "_range"]
        ranges = sized.groupBy(*at).agg(F.sum("size").alias("words"))
        sources = self.targets(ranges.groupBy("_source", "_none").agg(F.sum("words").alias("source_size"))
                               .withColumn("source", F.expr("if(_none, null, _source)")))
        earlier = Window.partitionBy("_source", "_none").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
        ranges = (ranges.withColumn("_before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
                  .join(sources.drop("source"), ["_source", "_none"]).drop("words"))
        running = Window.partitionBy(*at).orderBy("_key", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        rows = sized.withColumn("_upto", F.sum("size").over(running)).join(ranges, at)
        budget = F.round("target").cast("long")
        rows = rows.withColumn("_left", F.when(F.col("source_size") > 0, budget % F.col("source_size")))
        taken = F.expr("size * (cast(round(target) as bigint) div source_size) + greatest(0, least(size, _left - _before - _upto + size))")
        return rows.withColumn("taken", F.when(F.col("source_size") > 0, taken).otherwise(F.lit(0)).cast("long")).select(*docs.columns, *made)

    def mixture(self, docs: DataFrame) -> DataFrame:
        """The mixed corpus: the columns of ``plan``, one row for each time a document is taken.

        ``pass`` counts a document's repeats from 0; where the budget ends inside a
        document, its row has the first words up to there, joined by single spaces.
        """
        rows = self.plan(docs).where("taken > 0").withColumn("pass", F.explode(F.expr("sequence(0, cast((taken - 1) div size as int))")))
        rest = F.least("size", F.expr("taken - pass * size")).cast("int")
        cut = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(WORD), 0), F.lit(1), rest), " ")
        return rows.withColumn("text", F.when(rest == F.col("size"), F.col("text")).otherwise(cut))


def mixed_documents_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a mixture at 150% of the corpus takes from every document."""
    docs = spark.read.parquet(f"{base_dir.rstrip('/')}/documents.parquet")
    return SourceMix().plan(docs.select("doc_id", "text", "source")).select("doc_id", "size", "source_size", "target", "taken", "source")
