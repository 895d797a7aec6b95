"""Lasting rollups: complete, replaced by day, and as good as the samples for scorecards."""

import pytest
from pyspark.sql import functions as F

from tests.builders import worked_example
from tests.conftest import data_dir
from viewerlens.plans.rollup import Rollups, differences
from viewerlens.plans.scorecard import (LOYALTY_WINDOW_ROLLUP_SQL, SCORECARD_HISTORY_SQL, check_rollups, loyalty_window_rollup_query,
                                        scorecard_history)
from viewerlens.settings import ScoringSettings
from viewerlens.sources.tables import load_tables
from viewerlens.testing import assert_same_rows, duckdb_frame


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, scale):
    assert_same_rows(loyalty_window_rollup_query(spark, data_dir(scale)), duckdb_frame(data_dir(scale), LOYALTY_WINDOW_ROLLUP_SQL))


def test_past_scorecards_need_no_samples(spark, tmp_path):
    t, rollups = load_tables(spark, data_dir("sf0.01")), Rollups(str(tmp_path))
    rollups.load(t.stream_peeks)
    assert_same_rows(scorecard_history(rollups.tables(t), ScoringSettings()), duckdb_frame(data_dir("sf0.01"), SCORECARD_HISTORY_SQL))


def test_loading_days_again_replaces_them(spark, tmp_path):
    t, rollups = worked_example(spark), Rollups(str(tmp_path))
    rows = lambda: sorted(map(str, rollups.values(spark).collect())) + sorted(map(str, rollups.games(spark).collect()))
    counts = rollups.load(t.stream_peeks)
    assert counts["samples"] == t.stream_peeks.count() >= counts["values"] >= counts["games"] > 0
    first = rows()
    rollups.load(t.stream_peeks.where("to_date(pulled_at) = '2024-03-02'"))
    assert rows() == first
    check_rollups(rollups, t, ScoringSettings())
    rollups.load(t.stream_peeks.where("to_date(pulled_at) = '2024-03-02'").withColumn("viewers", F.lit(1).cast("long")))
    with pytest.raises(ValueError, match="channels score otherwise"):
        check_rollups(rollups, t, ScoringSettings())


def test_differences(spark):
    frame = lambda rows: spark.createDataFrame(rows, "twitch_channel_id long, x double, y string")
    inf = float("inf")
    a = frame([(1, 1.0, "a"), (2, None, None), (3, inf, "b"), (4, 1.0, "c"), (5, 1.0, "d"), (6, inf, "e"), (7, None, "f")])
    b = frame([(1, 1.0 + 1e-12, "a"), (2, None, None), (3, inf, "b"), (4, 1.1, "c"), (8, 1.0, "d"), (6, 1.0, "e"), (7, None, "g")])
    assert sorted(r[0] for r in differences(a, b).collect()) == [4, 5, 6, 7, 8]
