"""Reports against reference SQL run in DuckDB."""

import os

import pytest

from tests.conftest import data_dir
from viewerlens.plans import reports, sessions
from viewerlens.testing import assert_same_rows, duckdb_frame

CASES = {
    "unmapped_title_hours": (reports.unmapped_title_hours_query, reports.UNMAPPED_TITLE_HOURS_SQL),
    "unknown_games": (reports.unknown_games_query, reports.UNKNOWN_GAMES_SQL),
    "sample_quality_report": (reports.sample_quality_report_query, reports.SAMPLE_QUALITY_REPORT_SQL),
    "duplicate_readings": (reports.duplicate_readings_query, reports.DUPLICATE_READINGS_SQL),
    "shared_name_channels": (reports.shared_name_channels_query, reports.SHARED_NAME_CHANNELS_SQL),
    "title_collisions": (reports.title_collisions_query, reports.TITLE_COLLISIONS_SQL),
    "title_set_coverage": (reports.title_set_coverage_query, reports.TITLE_SET_COVERAGE_SQL),
    "channel_daily_hours": (reports.channel_daily_hours_query, reports.CHANNEL_DAILY_HOURS_SQL),
    "genre_leaderboard": (reports.genre_leaderboard_query, reports.GENRE_LEADERBOARD_SQL),
    "game_leaderboard": (reports.game_leaderboard_query, reports.GAME_LEADERBOARD_SQL),
    "channel_weekly_trend": (reports.channel_weekly_trend_query, reports.CHANNEL_WEEKLY_TREND_SQL),
    "language_genre_hours": (reports.language_genre_hours_query, reports.LANGUAGE_GENRE_HOURS_SQL),
    "slot_platform_viewers": (reports.slot_platform_viewers_query, reports.SLOT_PLATFORM_VIEWERS_SQL),
    "peak_viewers": (reports.peak_viewers_query, reports.PEAK_VIEWERS_SQL),
    "live_sessions": (sessions.live_sessions_query, sessions.LIVE_SESSIONS_SQL),
    "game_switches": (sessions.game_switches_query, sessions.GAME_SWITCHES_SQL),
    "channel_switch_retention": (sessions.channel_switch_retention_query, sessions.CHANNEL_SWITCH_RETENTION_SQL),
}

SCALES = os.environ.get("VIEWERLENS_TEST_SCALES", "sf0.01,odd").split(",")


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_reference_sql(spark, name, scale):
    runner, sql = CASES[name]
    base = data_dir(scale)
    assert_same_rows(runner(spark, base), duckdb_frame(base, sql))
