"""The seven-channel worked example: the published scorecard computed by hand."""

import math

import pytest

from tests.builders import worked_example
from viewerlens.plans import activity, loyalty, scorecard
from viewerlens.settings import ScoringSettings

EXPECTED = {
    1: ("ana", "en", 105.394191, 0.502075, "Action", "Arena", 0.496275, 0.543471, "Mostly One Category", "High"),
    2: ("bo", "de", 48.0, 0.0, "Sandbox", "Blocks", 0.5, 0.256764, "Mostly One Category", "Medium"),
    3: ("cy", "en", 20.0, 0.5, None, None, None, -1.052693, "Unknown", "Low"),
    7: ("gus", "fr", 100.0, 0.6, "Tactics", "Echo", 0.799, 5.882428, "Very Variety", "High"),
}


@pytest.fixture(scope="module")
def example(spark):
    return worked_example(spark)


def test_scorecard_matches_hand_computation(example):
    card = scorecard.channel_scorecard(example, ScoringSettings())
    got = {r.twitch_channel_id: r for r in card.collect()}
    assert sorted(got) == sorted(EXPECTED)
    cols = card.columns[1:]
    for cid, want in EXPECTED.items():
        row = got[cid]
        for c, w in zip(cols, want):
            v = row[c]
            if isinstance(w, float):
                assert v is not None and math.isclose(round(v, 6), w, abs_tol=1e-6), (cid, c, v, w)
            else:
                assert v == w, (cid, c, v, w)


def test_thirty_hours_exactly_is_not_eligible(example):
    ids = {r.twitch_channel_id for r in activity.eligible_channels(example, ScoringSettings()).collect()}
    assert 5 not in ids and 6 not in ids and {1, 2, 3, 4, 7} <= ids


def test_fences_of_the_spiky_channel(example):
    q = {r.name: r for r in loyalty.viewer_quartiles(example, ScoringSettings()).collect()}
    assert (q["ana"].lower_bound, q["ana"].upper_bound) == (20.0, 160.0)
    clean = loyalty.clean_samples(example, ScoringSettings()).where("name = 'ana'")
    assert clean.where("viewers = 5000").count() == 0
    assert clean.count() == 240


def test_profile_keeps_single_title_channel(example):
    prof = {r.twitch_channel_id for r in scorecard.channel_profile(example, ScoringSettings()).collect()}
    assert 4 in prof
