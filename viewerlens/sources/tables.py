"""Read the sample fact table and its dimensions with declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from viewerlens import schemas


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with the table's declared schema."""
    return spark.read.schema(schemas.SOURCES[name]).parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class SourceTables:
    """The five inputs of the scoring run.

    ``daily`` and ``daily_values`` are optional day-grain rollups of
    ``stream_peeks`` (see ``plans.rollup``); when present, jobs whose windows
    start and end at midnight read them instead of the samples. ``base`` and
    ``window_b`` are the two windows of one run, already aggregated (see
    ``plans.loyalty.windows_scanned``).
    """

    stream_peeks: DataFrame
    channels: DataFrame
    games: DataFrame
    game_genres: DataFrame
    title_sets: DataFrame
    daily: DataFrame | None = None
    daily_values: DataFrame | None = None
    base: DataFrame | None = None
    window_b: DataFrame | None = None

    def replace(self, **frames: DataFrame) -> "SourceTables":
        values = {k: getattr(self, k) for k in [*schemas.SOURCES, "daily", "daily_values", "base", "window_b"]}
        values.update(frames)
        return SourceTables(**values)


def load_tables(spark: SparkSession, base_dir: str) -> SourceTables:
    """All five inputs from a folder of Parquet files named after the tables."""
    return SourceTables(**{name: read_table(spark, base_dir, name) for name in schemas.SOURCES})
