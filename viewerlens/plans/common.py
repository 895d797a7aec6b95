"""Shared helpers of the job modules."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from viewerlens.session import work_path
from viewerlens.settings import ScoringSettings
from viewerlens.sources.tables import SourceTables, load_tables


def query_runner(fn: Callable[[SourceTables, ScoringSettings], DataFrame]):
    """Wrap a job as ``(spark, base_dir) -> DataFrame`` over the Parquet inputs with default settings."""
    def runner(spark: SparkSession, base_dir: str) -> DataFrame:
        return fn(load_tables(spark, base_dir), ScoringSettings())
    runner.__name__ = f"{fn.__name__}_query"
    runner.__qualname__ = runner.__name__
    runner.__doc__ = fn.__doc__
    return runner


def kept(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back: later plans know its size and don't derive it again."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_null_safe(left: DataFrame, right: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join on ``key`` where NULL matches NULL, keeping one ``key`` column.

    Names are pooled as exact strings and a NULL name is a group of its own,
    as in SQL ``GROUP BY``.
    """
    r = right.withColumnRenamed(key, "_rkey")
    joined = left.join(r, left[key].eqNullSafe(r["_rkey"]), how)
    if how in ("full", "outer", "full_outer", "right", "right_outer"):
        from pyspark.sql import functions as F
        joined = joined.withColumn(key, F.coalesce(left[key], r["_rkey"]))
    return joined.drop("_rkey")
