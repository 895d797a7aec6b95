"""How corpus filters interact: what each removes, in every order in which they can run.

A document fails some of the filters, and in a given order the first of these removes it. So the
documents are first counted by which filters they fail. Then the matrix of these masks and the matrix of
each filter's position in each order are combined by minimum: the least position among the failed filters
is the step that removes. Counts scattered by that step answer all questions about all orders at once.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

COPY = "copy"
AUDIT = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
         "good_lost long, toxic_lost long, shapley long")


def text_failures(text: Column) -> dict[str, Column]:
    """Conditions under which a text fails: too few words, repetitive, mostly capitals, or symbols of junk.

    A word is a run of characters other than space and U+0009 to U+000D.
    """
    words = F.split(text, r"[\x20\x09-\x0D]+")
    # The text's ends can leave an empty piece, which isn't a word.
    blank = F.array_contains(words, "").cast("int")
    count = F.size(words) - F.when(F.element_at(words, 1) == "", 1).otherwise(0) - F.when((F.size(words) > 1) & (F.element_at(words, -1) == ""), 1).otherwise(0)
    capitals = F.char_length(text) - F.char_length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {"A": count < 200, "B": 100 * (F.size(F.array_distinct(words)) - blank) < 50 * count,
            "C": 100 * capitals > 3 * F.char_length(text), "D": text.rlike(r"[#$%&*|]")}


def removal_steps(masks: np.ndarray, orders: np.ndarray) -> np.ndarray:
    """The step, from 0, at which each order removes each mask's documents; the number of filters if none does.

    ``masks`` is true where documents fail a filter, ``orders`` has the filters in turn. This is the product of
    the two matrices with minimum for sum and sum for product, where a filter that documents pass is infinitely far.
    """
    filters = masks.shape[1]
    positions = np.argsort(orders, axis=1)
    steps = np.full((len(masks), len(orders)), filters)
    for f in range(filters):
        np.minimum(steps, np.where(masks[:, f], 0, filters)[:, None] + positions[:, f], out=steps)
    return steps


def failure_counts(docs: DataFrame, labels: DataFrame, failures: Mapping[str, Column]) -> DataFrame:
    """Documents by ``part`` (lang, empty if null), failed filters, and labels: ``part, failed, good, toxic, docs``.

    A filter whose condition is ``COPY`` fails the documents whose text an earlier doc_id has. Copies share all
    other failures, so texts are compared by digest in groups of equal rows, and no task meets a text's copies
    one by one. A null text is an empty one. A null doc_id is neither earlier nor later than any. A document
    is good or toxic if any row of the labels says so.
    """
    text = F.coalesce("text", F.lit(""))
    failed = F.array(*[F.lit(False) if condition is COPY else condition for condition in failures.values()])
    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("digest"), failed.alias("failed"))
    said = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = rows.join(said, "doc_id", "left").fillna(False, ["good", "toxic"])
    kind = ["digest", "failed", "part", "good", "toxic"]
    groups = rows.groupBy(*kind, "doc_id").agg(F.count("*").alias("docs")).groupBy(*kind).agg(
        F.min("doc_id").alias("first"), F.min_by("docs", "doc_id").alias("at_first"), F.sum("docs").alias("docs"),
        F.coalesce(F.sum(F.when(F.col("doc_id").isNull(), F.col("docs"))), F.lit(0)).alias("unnumbered"))
    # What is left of a text's copies is at most four rows for each part.
    groups = groups.withColumn("earliest", F.min("first").over(Window.partitionBy("digest"))).withColumn(
        "originals", F.col("unnumbered") + F.when(F.col("first") == F.col("earliest"), F.col("at_first")).otherwise(0))
    copied = F.array(*[F.lit(True) if condition is COPY else F.col("failed")[i] for i, condition in enumerate(failures.values())])
    split = F.explode(F.array(F.struct(F.col("failed"), F.col("originals").alias("docs")),
                              F.struct(copied.alias("failed"), (F.col("docs") - F.col("originals")).alias("docs"))))
    return groups.select("part", "good", "toxic", split.alias("s")).groupBy("part", "s.failed", "good", "toxic").agg(
        F.sum("s.docs").alias("docs")).where("docs > 0")


def audit(docs: DataFrame, labels: DataFrame, failures: Mapping[str, Column]) -> DataFrame:
    """For each part, order of the filters, and step: what is left, removed, and lost there.

    ``failures`` names the filters by one letter each, in the order of the rows; all their permutations are
    tried, so there should be at most seven. ``removed`` counts the documents that the step's filter removes,
    ``kept`` those left after it, ``redundant`` those that it would remove had they not gone before,
    ``unique_fails`` those that fail no other filter, ``good_lost`` and ``toxic_lost`` the removed ones with that
    label, and ``shapley`` what the filter removes in all orders together. Documents are counted as in
    ``failure_counts``. Without documents there are no parts and no rows.
    """
    names = list(failures)
    orders = np.array(list(permutations(range(len(names)))))
    spelled = ["".join(names[f] for f in order) for order in orders]

    def combined(rows: pd.DataFrame) -> pd.DataFrame:
        masks, weights = np.array(rows["failed"].tolist(), bool), rows["docs"].to_numpy()
        steps = removal_steps(masks, orders)
        order = np.broadcast_to(np.arange(len(orders)), steps.shape)

        def scattered(weights: np.ndarray) -> np.ndarray:
            """Documents by order and removing step."""
            total = np.zeros((len(orders), len(names) + 1), np.int64)
            np.add.at(total, (order, steps), weights[:, None])
            return total[:, :-1]

        removed = scattered(weights)
        failing = (masks * weights[:, None]).sum(axis=0)[orders]
        alone = (masks * (weights * (masks.sum(axis=1) == 1))[:, None]).sum(axis=0)[orders]
        shares = np.bincount(orders.ravel(), removed.ravel(), len(names)).astype(np.int64)
        return pd.DataFrame({
            "part": rows["part"].iloc[0], "filter_order": np.repeat(spelled, len(names)), "step": np.tile(np.arange(1, len(names) + 1), len(orders)),
            "kept": (weights.sum() - removed.cumsum(axis=1)).ravel(), "removed": removed.ravel(), "redundant": (failing - removed).ravel(),
            "unique_fails": alone.ravel(), "good_lost": scattered(weights * rows["good"].to_numpy()).ravel(),
            "toxic_lost": scattered(weights * rows["toxic"].to_numpy()).ravel(), "shapley": shares[orders].ravel(),
        })

    return failure_counts(docs, labels, failures).groupBy("part").applyInPandas(combined, AUDIT)


def filter_interactions_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five filters over all documents: four on the text alone, and copies of earlier documents."""
    base = base_dir.rstrip("/")
    failures = text_failures(F.coalesce("text", F.lit(""))) | {"E": COPY}
    return audit(spark.read.parquet(f"{base}/documents.parquet"), spark.read.parquet(f"{base}/labels.parquet"), failures)
