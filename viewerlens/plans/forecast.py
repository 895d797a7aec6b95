"""Forecast each channel's average viewers for the coming fortnight, with a range that held on earlier ones."""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewerlens.functions.arith import ratio
from viewerlens.functions.time import ntz
from viewerlens.plans.activity import CH
from viewerlens.session import checkpoint_dir
from viewerlens.sources.tables import read_table


@dataclass(frozen=True)
class ForecastSettings:
    """``days`` to forecast; ``tests`` earlier periods of that length to learn from.

    A forecast is the mean of a channel's samples, where a sample's weight halves with every so many days of
    age. Each of ``half_lives`` is tried (None: all weigh the same). The range leaves out ``tail`` of the cases
    on either side. Channels with under 10, 100, ... samples have ranges of their own, where at least ``enough``
    channels tell how far forecasts of such channels were off.
    """

    days: int = 14
    tests: int = 3
    half_lives: tuple[int | None, ...] = (None, 60, 28, 14, 7)
    tail: float = 0.1
    enough: int = 50


def _origin_rows(peeks: DataFrame, start: dt.date, s: ForecastSettings) -> DataFrame:
    """Per ``origin`` (a day to forecast from) and channel: earlier samples, a forecast by each half-life, and what came."""
    origins = [start - dt.timedelta(days=s.days * i) for i in range(s.tests + 1)]
    daily = (peeks.where((F.col("pulled_at") < ntz(start)) & (F.col("viewers") >= 0)).groupBy(CH, F.to_date("pulled_at").alias("day"))
             .agg(F.count("*").alias("n"), F.sum("viewers").alias("v")))
    dealt = daily.withColumn("origin", F.explode(F.array(*map(F.lit, origins)))).withColumn("age", F.datediff("origin", "day"))
    earlier, later = F.col("age") > 0, F.col("age").between(1 - s.days, 0)

    def weighted(value: str, half_life: int | None) -> Column:
        weight = F.lit(1.0) if half_life is None else F.pow(F.lit(0.5), F.col("age") / half_life)
        return F.sum(F.when(earlier, F.col(value) * weight))

    return dealt.where(earlier | later).groupBy("origin", CH).agg(
        F.sum(F.when(earlier, F.col("n"))).alias("samples"), ratio(F.sum(F.when(later, F.col("v"))), F.sum(F.when(later, F.col("n")))).alias("actual"),
        *[ratio(weighted("v", h), weighted("n", h)).alias(f"by_{i}") for i, h in enumerate(s.half_lives)]).where("samples > 0")


def viewer_forecast(peeks: DataFrame, start: dt.date, s: ForecastSettings = ForecastSettings()) -> DataFrame:
    """Expected average viewers per channel for the days from ``start``, and a ``low`` and ``high`` bound.

    Uses samples before ``start`` with a viewer count of 0 or more. The half-life is the one with the least
    median error over the earlier periods, and the bounds are where the actual means of these fell. Without an
    earlier period to learn from, all samples weigh the same and the range is from half to double.
    """
    checkpoint_dir(peeks.sparkSession)
    rows = _origin_rows(peeks, start, s).withColumn("scale", F.floor(F.log10("samples"))).checkpoint(eager=True)
    past = rows.where((F.col("origin") < F.lit(start)) & F.col("actual").isNotNull())
    off = [F.log((F.col("actual") + 1) / (F.col(f"by_{i}") + 1)) for i in range(len(s.half_lives))]
    # A few rows: one for each power of ten of samples, and one for all channels.
    errors = past.rollup("scale").agg(F.count("*").alias("n"), F.grouping("scale").alias("all"), *[
        F.struct(F.percentile_approx(F.abs(e), 0.5).alias("middle"), F.percentile_approx(e, [s.tail, 1 - s.tail]).alias("ends")).alias(f"e_{i}")
        for i, e in enumerate(off)]).collect()
    overall = next((r for r in errors if r["all"] and r["n"]), None)
    best = min(range(len(off)), key=lambda i: overall[f"e_{i}"].middle) if overall else 0
    low, high = overall[f"e_{best}"].ends if overall else (-math.log(2), math.log(2))
    lows, highs = F.lit(low), F.lit(high)
    for row in errors:
        if not row["all"] and row["n"] >= s.enough:
            like = F.col("scale") == row["scale"]
            lows, highs = F.when(like, row[f"e_{best}"].ends[0]).otherwise(lows), F.when(like, row[f"e_{best}"].ends[1]).otherwise(highs)
    expected = F.col(f"by_{best}")
    return rows.where(F.col("origin") == F.lit(start)).select(
        CH, expected.alias("expected_viewers"),
        F.greatest(F.lit(0.0), F.least(expected, (expected + 1) * F.exp(lows) - 1)).alias("low"),
        F.greatest(expected, (expected + 1) * F.exp(highs) - 1).alias("high"))


def viewer_forecast_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return viewer_forecast(read_table(spark, base_dir, "stream_peeks"), dt.date(2024, 3, 19))
