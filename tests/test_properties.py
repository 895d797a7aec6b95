"""Properties of the jobs: partitioning changes nothing, shares sum to one, plans stay JVM-side."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from viewerlens.plans import activity, loyalty, reports, scorecard, sessions, variety
from viewerlens.settings import ScoringSettings
from viewerlens.sources.tables import load_tables
from viewerlens.testing import assert_same_rows

S = ScoringSettings()


@pytest.fixture(scope="module")
def t(spark):
    return load_tables(spark, data_dir("sf0.01"))


def test_partition_count_changes_nothing(spark, t):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = scorecard.channel_scorecard(t, S).toPandas()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = scorecard.channel_scorecard(t.replace(stream_peeks=t.stream_peeks.repartition(11)), S)
        assert_same_rows(many, few)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_game_shares_sum_to_one_per_channel(t):
    sums = (activity.game_shares(t, S).groupBy("twitch_channel_id")
            .agg(F.sum("percentage_played").alias("s")).where(F.col("s").isNotNull()).collect())
    titled_only = {r.twitch_channel_id for r in activity.game_hours(t, S).where(F.col("title").isNull()).collect()}
    for r in sums:
        if r.twitch_channel_id not in titled_only:
            assert abs(r.s - 1.0) < 1e-9


def test_genre_shares_sum_to_one_per_unshared_name(t):
    shared = {r.name for r in reports.shared_name_channels(t, S).collect()}
    for r in variety.genre_shares(t, S).groupBy("name").agg(F.sum("genre_percentage_played").alias("s")).collect():
        if r.name not in shared and r.s > 0:
            assert abs(r.s - 1.0) < 1e-9


def test_variety_within_bounds(t):
    for r in activity.game_variety(t, S).collect():
        assert -1e-12 <= r.variety_game_score <= 1.0 - 1.0 / r.games + 1e-12 or r.variety_game_score == 1.0


def test_tiers_are_monotone_in_score(t):
    rows = sorted(loyalty.loyalty_scores(t, S).collect(), key=lambda r: r.final_loyalty_score)
    order = {"Low": 0, "Medium": 1, "High": 2}
    ranks = [order[r.loyalty_category] for r in rows]
    assert ranks == sorted(ranks)


PLANS = {
    "content_mix": lambda t: activity.content_mix(t, S),
    "title_means": lambda t: loyalty.title_means(t, S),
    "variety_scores": lambda t: variety.variety_scores(t, S),
    "live_sessions": lambda t: sessions.live_sessions(t, S),
    "game_leaderboard": lambda t: reports.game_leaderboard(t, S),
}


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(PLANS))
def test_plan_is_jvm_side(t, name):
    plan = _plan(PLANS[name](t))
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


@pytest.mark.parametrize("name", ["content_mix", "title_means", "game_leaderboard"])
def test_time_filter_reaches_the_scan(t, name):
    plan = _plan(PLANS[name](t))
    sample_scans = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "pulled_at" in line]
    assert sample_scans and all("ingested_at" not in line for line in sample_scans)
    assert "GreaterThanOrEqual(pulled_at" in plan
