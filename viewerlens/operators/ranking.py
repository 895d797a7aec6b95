"""Top-k per group, long and wide."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_long(df: DataFrame, group: Sequence[str], item: str, score: str, k: int,
               rank: str = "rank") -> DataFrame:
    """Rows ranked 1..k per group by ``score`` descending, ties by ``item`` ascending.

    Ranks never repeat. The filter on the rank lets Spark cut each group to
    ``k`` rows before the window sort completes (a window group limit).
    """
    w = Window.partitionBy(*group).orderBy(F.col(score).desc(), F.col(item).asc())
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def top_k_wide(df: DataFrame, group: Sequence[str], item: str, score: str, k: int,
               prefix: str) -> DataFrame:
    """One row per group with columns ``prefix1..prefixk``, NULL where the group has fewer items."""
    ranked = top_k_long(df, group, item, score, k, rank="_rank")
    cols = [F.max(F.when(F.col("_rank") == i, F.col(item))).alias(f"{prefix}{i}") for i in range(1, k + 1)]
    return ranked.groupBy(*group).agg(*cols)
