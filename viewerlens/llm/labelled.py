"""Bounded sets of labelled documents to learn from, chosen without touching any text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HELD_OUT = "coalesce(crc32(cast(cast(doc_id as string) as binary)) % 5 = 0, false)"


def labelled_ids(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """``(doc_id, label)``: about ``most`` documents of each label at the most, picked by a hash of the doc_id.

    Only ids that ``docs`` has count. A doc_id with several labels has the least of them; null labels are none.
    """
    said = labels.where(F.col(label).isNotNull()).groupBy("doc_id").agg(F.min(label).alias(label))
    said = said.join(docs.select("doc_id"), "doc_id", "left_semi")
    share = [F.when(F.col(label) == row[label], most / max(most, row["count"])) for row in said.groupBy(label).count().collect()]
    chance = F.shiftrightunsigned(F.xxhash64(F.lit(5), "doc_id"), 11) / F.lit(float(1 << 53))
    return said.where(chance < F.coalesce(*share, F.lit(0.0)))


def with_label(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` with the label of those in ``ids``, else null; ``ids`` is bounded, so texts stay where they are."""
    return docs.join(F.broadcast(ids), "doc_id", "left")
