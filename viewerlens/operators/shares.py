"""Shares of a group total and Herfindahl concentration."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewerlens.functions.arith import ratio


def with_share_of_group(df: DataFrame, group: Sequence[str], value: str, alias: str) -> DataFrame:
    """Add ``alias = value / sum(value)`` over rows of the same ``group``.

    NULL when the group's sum is 0 or NULL; NULL values count as nothing in the
    sum. The window is partitioned by the group, so each task holds one group's
    rows at the grain of ``df`` (already aggregated by the callers).
    """
    total = F.sum(F.col(value)).over(Window.partitionBy(*group))
    return df.withColumn(alias, ratio(F.col(value), total))


def herfindahl(df: DataFrame, group: Sequence[str], share: str, alias: str = "hhi") -> DataFrame:
    """Sum of squared shares per group (NULL shares count as 0)."""
    return df.groupBy(*group).agg(
        F.coalesce(F.sum(F.col(share) * F.col(share)), F.lit(0.0)).alias(alias))


def one_minus_hhi_of_values(values: str):
    """Aggregate expression: ``1 - sum(v^2) / sum(v)^2``; 1.0 when the total is 0 or NULL.

    Equal to one minus the sum of squared shares, computed in a single pass.
    """
    v = F.col(values).cast("double")
    total = F.sum(v)
    sumsq = F.sum(v * v)
    return F.when(total.isNull() | (total == 0), F.lit(1.0)).otherwise(F.lit(1.0) - sumsq / (total * total))
