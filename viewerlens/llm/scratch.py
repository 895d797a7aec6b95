"""Intermediate tables of multi-step jobs, kept where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewerlens.session import work_path

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the session's shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs the tasks it ran, not the steps before.
    The shuffle files of the step go once its table is complete, so that a long job needs
    the disk of its largest step and not of all.
    """
    spark = df.sparkSession
    path, before = work_path(spark, name), spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def few(ids: DataFrame, most: int = 1_000_000) -> DataFrame:
    """``ids``, to be sent to every task of a join if there are at most ``most`` of them, so that long rows stay in place."""
    return F.broadcast(ids) if ids.limit(most + 1).count() <= most else ids
