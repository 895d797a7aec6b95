"""Each job against reference SQL over the same tables, run in DuckDB."""

import os

import pytest

from tests.conftest import data_dir
from viewerlens.plans import activity, loyalty, scorecard, variety
from viewerlens.testing import assert_same_rows, duckdb_frame

CASES = {
    "trailing_window": (activity.trailing_window_query, activity.TRAILING_WINDOW_SQL),
    "channel_game_activity": (activity.channel_game_activity_query, activity.CHANNEL_GAME_ACTIVITY_SQL),
    "eligible_channels": (activity.eligible_channels_query, activity.ELIGIBLE_CHANNELS_SQL),
    "content_mix": (activity.content_mix_query, activity.CONTENT_MIX_SQL),
    "shooter_segments": (activity.shooter_segments_query, activity.SHOOTER_SEGMENTS_SQL),
    "channel_acv": (activity.channel_acv_query, activity.CHANNEL_ACV_SQL),
    "title_set_flags": (activity.title_set_flags_query, activity.TITLE_SET_FLAGS_SQL),
    "game_hours": (activity.game_hours_query, activity.GAME_HOURS_SQL),
    "game_shares": (activity.game_shares_query, activity.GAME_SHARES_SQL),
    "game_variety": (activity.game_variety_query, activity.GAME_VARIETY_SQL),
    "zoned_day_range": (loyalty.zoned_day_range_query, loyalty.ZONED_DAY_RANGE_SQL),
    "date_slice_counts": (loyalty.date_slice_counts_query, loyalty.DATE_SLICE_COUNTS_SQL),
    "sample_slice_extract": (loyalty.sample_slice_extract_query, loyalty.SAMPLE_SLICE_EXTRACT_SQL),
    "viewer_quartiles": (loyalty.viewer_quartiles_query, loyalty.VIEWER_QUARTILES_SQL),
    "clean_samples": (loyalty.clean_samples_query, loyalty.CLEAN_SAMPLES_SQL),
    "outlier_samples": (loyalty.outlier_samples_query, loyalty.OUTLIER_SAMPLES_SQL),
    "title_means": (loyalty.title_means_query, loyalty.TITLE_MEANS_SQL),
    "loyalty_scores": (loyalty.loyalty_scores_query, loyalty.LOYALTY_SCORES_SQL),
    "loyalty_tier_edges": (loyalty.loyalty_tier_edges_query, loyalty.LOYALTY_TIER_EDGES_SQL),
    "equal_width_tiers": (loyalty.equal_width_tiers_query, loyalty.EQUAL_WIDTH_TIERS_SQL),
    "score_scale_fit": (loyalty.score_scale_fit_query, loyalty.SCORE_SCALE_FIT_SQL),
    "genre_shares": (variety.genre_shares_query, variety.GENRE_SHARES_SQL),
    "genre_concentration": (variety.genre_concentration_query, variety.GENRE_CONCENTRATION_SQL),
    "top_genres": (variety.top_genres_query, variety.TOP_GENRES_SQL),
    "top_games": (variety.top_games_query, variety.TOP_GAMES_SQL),
    "variety_scores": (variety.variety_scores_query, variety.VARIETY_SCORES_SQL),
    "variety_labels": (variety.variety_labels_query, variety.VARIETY_LABELS_SQL),
    "channel_profile": (scorecard.channel_profile_query, scorecard.CHANNEL_PROFILE_SQL),
    "channel_scorecard": (scorecard.channel_scorecard_query, scorecard.CHANNEL_SCORECARD_SQL),
    "scorecard_summary": (scorecard.scorecard_summary_query, scorecard.SCORECARD_SUMMARY_SQL),
    "stage_counts": (scorecard.stage_counts_query, scorecard.STAGE_COUNTS_SQL),
    "scorecard_history": (scorecard.scorecard_history_query, scorecard.SCORECARD_HISTORY_SQL),
    "tier_transitions": (scorecard.tier_transitions_query, scorecard.TIER_TRANSITIONS_SQL),
}

SCALES = os.environ.get("VIEWERLENS_TEST_SCALES", "sf0.01,odd").split(",")


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, scale):
    runner, sql = CASES[name]
    base = data_dir(scale)
    assert_same_rows(runner(spark, base), duckdb_frame(base, sql))
