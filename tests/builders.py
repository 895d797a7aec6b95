"""Small hand-made inputs for tests; every value here is made up for the test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from viewerlens import schemas
from viewerlens.sources.tables import SourceTables

BASE = dt.datetime(2024, 3, 1, 0, 0, 0)


def peeks_rows(spec, start=BASE, step_minutes=10):
    """Rows from ``{channel_id: [(game_id, viewers, count), ...]}``, ten minutes apart per channel."""
    rows = []
    for ch, parts in spec.items():
        i = 0
        for game, viewers, count in parts:
            for _ in range(count):
                ts = start + dt.timedelta(minutes=step_minutes * i)
                rows.append((ch, game, viewers, ts, ts + dt.timedelta(seconds=30)))
                i += 1
    return rows


def tables(spark: SparkSession, peeks, channels, games, genres=(), title_sets=()) -> SourceTables:
    return SourceTables(
        stream_peeks=spark.createDataFrame(list(peeks), schemas.STREAM_PEEKS),
        channels=spark.createDataFrame(list(channels), schemas.CHANNELS),
        games=spark.createDataFrame(list(games), schemas.GAMES),
        game_genres=spark.createDataFrame(list(genres), schemas.GAME_GENRES),
        title_sets=spark.createDataFrame(list(title_sets), schemas.TITLE_SETS),
    )


# Six made-up titles: (id, title, genre or None, set or None).
TITLES = [
    (1, "Arena", "Action", "shooter"),
    (2, "Blocks", "Sandbox", None),
    (3, "Chat", "Talk", "non_gaming"),
    (4, "Duel", None, "shooter"),
    (5, "Echo", "Tactics", "shooter"),
    (6, "Farm", None, None),
]
A, B, C, D, E, F_ = 1, 2, 3, 4, 5, 6


def worked_example(spark: SparkSession) -> SourceTables:
    """Seven made-up channels whose scorecard is derived by hand."""
    spec = {
        1: [(A, 100, 120), (A, 5000, 1), (B, 80, 60), (C, 60, 60)],
        2: [(B, 40, 120), (C, 60, 80)],
        3: [(D, 10, 100), (F_, 30, 100)],
        4: [(A, 50, 200)],
        5: [(A, 10, 90), (B, 20, 90)],
        6: [(A, 10, 100), (B, 20, 100)],
        7: [(A, 90, 60), (C, 95, 60), (B, 100, 60), (D, 105, 60), (E, 110, 60)],
    }
    channels = [(1, "ana", "en"), (2, "bo", "de"), (3, "cy", "en"), (4, "di", "en"), (5, "ed", "en"),
                (6, "flo", None), (7, "gus", "fr")]
    return tables(spark, peeks_rows(spec), channels,
                  [(i, t) for i, t, _, _ in TITLES],
                  [(t, g) for _, t, g, _ in TITLES if g],
                  [(t, s) for _, t, _, s in TITLES if s])
