"""Day-grain rollups of the samples, shared by runs over several as-of dates.

``daily_values``: ``(channel, game, viewers, day) -> freq``, enough for the
loyalty window's quartiles and title means. ``daily``: ``(channel, game, day) ->
samples, viewer_n, viewer_sum``, summed from it, enough for every window-A figure.
The samples are read once, and both tables are kept in the shared folder, parted by
day, so that a run date reads only the days of its windows.

``Rollups`` are the same two tables as lasting ones: a scheduled load adds the days it
brings, and scorecards for any past date then need no samples.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewerlens.functions.time import day_range
from viewerlens.plans.activity import CH, GM
from viewerlens.session import work_path
from viewerlens.sources.tables import SourceTables

log = logging.getLogger(__name__)
VALUE_ROLLUP = f"{CH} long, {GM} long, viewers long, samples long, day date"
GAME_ROLLUP = f"{CH} long, {GM} long, samples long, readings long, viewer_sum long, day date"


def daily_values(peeks: DataFrame) -> DataFrame:
    return peeks.groupBy(CH, GM, "viewers", F.to_date("pulled_at").alias("day")).agg(
        F.count(F.lit(1)).alias("freq"))


def daily(values: DataFrame) -> DataFrame:
    known = F.when(F.col("viewers").isNotNull(), F.col("freq")).otherwise(0)
    return values.groupBy(CH, GM, "day").agg(
        F.sum("freq").alias("samples"), F.sum(known).alias("viewer_n"),
        F.sum(F.col("viewers") * F.col("freq")).alias("viewer_sum"))


def _kept(df: DataFrame, name: str) -> DataFrame:
    spark = df.sparkSession
    path = work_path(spark, name)
    df.hint("rebalance", "day").write.partitionBy("day").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_daily_rollups(t: SourceTables, first_day: dt.date, last_day: dt.date) -> SourceTables:
    """The inputs with both rollups of the days from ``first_day`` to ``last_day`` attached."""
    values = _kept(daily_values(t.stream_peeks.where(day_range("pulled_at", first_day, last_day))), "daily_values")
    return t.replace(daily=_kept(daily(values), "daily"), daily_values=values)


@dataclass(frozen=True)
class Rollups:
    """The lasting rollups under ``root``, in a partition for each sampled day."""

    root: str

    def values(self, spark: SparkSession) -> DataFrame:
        """Samples by day, channel, game and viewer count; missing games and counts are groups of their own."""
        return spark.read.schema(VALUE_ROLLUP).parquet(f"{self.root}/values")

    def games(self, spark: SparkSession) -> DataFrame:
        """Samples, readings with a viewer count, and the sum of these, by day, channel and game."""
        return spark.read.schema(GAME_ROLLUP).parquet(f"{self.root}/games")

    def load(self, peeks: DataFrame) -> dict[str, int]:
        """Roll up the days of ``peeks``, which has all their samples; days that are there already are replaced.

        Returns the rows read and those of both rollups for the days, and fails unless each rollup accounts for all samples.
        """
        spark = peeks.sparkSession
        values = _kept(daily_values(peeks), "new_values")
        self._replace(values.withColumnRenamed("freq", "samples"), "values")
        self._replace(daily(values).withColumnRenamed("viewer_n", "readings"), "games")
        days = values.select("day").distinct()
        counts = {"samples": peeks.count()}
        for name, table in (("values", self.values(spark)), ("games", self.games(spark))):
            counts[name], samples = table.join(days, "day", "left_semi").agg(F.count("*"), F.coalesce(F.sum("samples"), F.lit(0))).first()
            if samples != counts["samples"]:
                raise ValueError(f"the rollup {name} has {samples} of {counts['samples']} samples")
        log.info("rolled up %(samples)d samples to %(values)d rows by viewers and %(games)d by game", counts)
        return counts

    def _replace(self, rows: DataFrame, name: str) -> None:
        (rows.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day")
         .parquet(f"{self.root}/{name}"))

    def tables(self, t: SourceTables) -> SourceTables:
        """The inputs of a scorecard with the rollups in place of all samples."""
        spark = t.channels.sparkSession
        return t.replace(stream_peeks=t.stream_peeks.where(F.lit(False)), daily=self.games(spark).withColumnRenamed("readings", "viewer_n"),
                         daily_values=self.values(spark).withColumnRenamed("samples", "freq"))


def differences(a: DataFrame, b: DataFrame, key: str = CH, tolerance: float = 1e-9) -> DataFrame:
    """Keys that only one of two tables has, or whose rows differ by more than rounding."""
    def differ(column: str) -> F.Column:
        x, y = F.col(f"a.{column}"), F.col(f"b.{column}")
        if a.schema[column].dataType.typeName() != "double":
            return ~x.eqNullSafe(y)
        return ~x.eqNullSafe(y) & F.coalesce(F.abs(x - y) > tolerance * (1 + F.least(F.abs(x), F.abs(y))), F.lit(True))

    rest = [F.lit(False), *(differ(c) for c in a.columns if c != key)]
    missing = F.col(f"a.{key}").isNull() | F.col(f"b.{key}").isNull()
    return (a.alias("a").join(b.alias("b"), F.col(f"a.{key}") == F.col(f"b.{key}"), "full").where(missing | reduce(lambda x, y: x | y, rest))
            .select(F.coalesce(f"a.{key}", f"b.{key}").alias(key)))
