"""JDBC sources: a query result as a table, and samples read in parallel date slices.

Each slice becomes one predicate of ``DataFrameReader.jdbc``, so Spark opens
one connection per slice on the executors and reads them in parallel.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from viewerlens.settings import ScoringSettings


def read_query(spark: SparkSession, url: str, query: str, properties: dict[str, str]) -> DataFrame:
    """Run ``query`` in the database and read its result."""
    return spark.read.format("jdbc").options(url=url, query=query, **properties).load()


def slice_bounds(s: ScoringSettings) -> list[tuple[int, dt.date, dt.date]]:
    """``(slice_index, first_day, last_day)`` of window B, newest first, gap free."""
    out = []
    for i in range(s.slices):
        last = s.as_of - dt.timedelta(days=s.slice_days * i)
        out.append((i, last - dt.timedelta(days=s.slice_days - 1), last))
    return out


def slice_predicates(s: ScoringSettings, column: str = "pulled_at") -> list[str]:
    """One half-open ``[first 00:00, last+1 00:00)`` predicate per slice."""
    preds = []
    for _, first, last in slice_bounds(s):
        end = last + dt.timedelta(days=1)
        preds.append(f"{column} >= TIMESTAMP '{first:%Y-%m-%d} 00:00:00' AND {column} < TIMESTAMP '{end:%Y-%m-%d} 00:00:00'")
    return preds


SLICE_SOURCE_QUERY = """(
  SELECT c.name, g.title, p.twitch_channel_id, p.viewers, p.twitch_game_id, p.pulled_at
  FROM stream_peeks p
  JOIN channels c ON c.twitch_channel_id = p.twitch_channel_id
  JOIN games g ON g.twitch_game_id = p.twitch_game_id
) joined"""


def read_sample_slices(spark: SparkSession, url: str, properties: dict[str, str], s: ScoringSettings,
                       table: str = SLICE_SOURCE_QUERY) -> DataFrame:
    """Window B's joined samples read in ``s.slices`` parallel date slices; no row lost or repeated."""
    return spark.read.jdbc(url, table, predicates=slice_predicates(s), properties=properties)
