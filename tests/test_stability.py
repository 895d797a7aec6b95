"""Tier stability and the backtest against scores worked out in pandas from the samples themselves."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from tests.builders import worked_example
from tests.conftest import data_dir
from viewerlens.plans.activity import content_mix
from viewerlens.plans.stability import loyalty_backtest, loyalty_backtest_query, loyalty_tier_stability, loyalty_tier_stability_query
from viewerlens.settings import ScoringSettings
from viewerlens.sources.tables import load_tables
from viewerlens.testing import duckdb_frame

JOINED = """SELECT name, title, viewers, CAST(pulled_at AS DATE) AS day FROM stream_peeks
JOIN channels USING (twitch_channel_id) JOIN games USING (twitch_game_id) WHERE pulled_at >= '{}' AND pulled_at < '{}'"""


def scored(rows, names):
    """``name -> (tier, final score, mean)`` by the definition of the loyalty score."""
    scores = {}
    for name, own in rows[rows.name.isin(names)].groupby("name"):
        if own.viewers.isna().any():
            continue
        low, high = np.quantile(own.viewers, [0.25, 0.75])
        own = own[(own.viewers >= low - 3 * (high - low)) & (own.viewers <= high + 3 * (high - low))]
        means = own.groupby("title").viewers.agg(["mean", "count"])
        means = means["mean"][means["count"] >= 19]
        if len(means) < 2 or (means.std() == 0 and means.mean() <= 0):
            continue
        score = means.mean() / means.std() if means.std() > 0 else np.inf
        scores[name] = (score - 3.119576806) / 1.62, means.mean()
    values = np.sort([v for v, _ in scores.values()])
    if len(set(values)) < 3:
        finite = values[np.isfinite(values)]
        middle = (finite.min() + finite.max()) / 2 if len(finite) else 0
        tier = lambda v: "Low" if len(set(values)) == 1 and np.isfinite(v) or v <= middle else "High"
    else:
        with np.errstate(invalid="ignore"):
            edges = [values[int(np.floor(p))] + (p % 1 and (p % 1) * (values[int(np.ceil(p))] - values[int(np.floor(p))])) for p in (0.2 * (len(values) - 1), 0.5 * (len(values) - 1))]
        tier = lambda v: "High" if np.isinf(v) else "Low" if v <= edges[0] + 1e-12 else "Medium" if v <= edges[1] + 1e-12 else "High"
    return {n: (tier(v), v, m) for n, (v, m) in scores.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stability_equals_scoring_six_times(spark, scale):
    base = data_dir(scale)
    names = {r.name for r in content_mix(load_tables(spark, base), ScoringSettings()).collect()}
    rows = duckdb_frame(base, JOINED.format("2024-01-03", "2024-04-02"))
    age = (pd.Timestamp("2024-04-01") - pd.to_datetime(rows.day)).dt.days // 18
    full, runs = scored(rows, names), [scored(rows[age != i], names) for i in range(5)]
    got = {r.name: r for r in loyalty_tier_stability_query(spark, base).collect()}
    assert set(got) == set(full)
    for name, r in got.items():
        parts = [run[name] for run in runs if name in run]
        assert (r.loyalty_category, r.runs_scored, r.runs_same_tier) == (full[name][0], len(parts), sum(p[0] == full[name][0] for p in parts))
        assert r.final_loyalty_score == pytest.approx(full[name][1])
        assert (r.lowest_score, r.highest_score) == ((None, None) if not parts else pytest.approx((min(p[1] for p in parts), max(p[1] for p in parts))))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_backtest_equals_later_means(spark, scale):
    base, s = data_dir(scale), ScoringSettings(as_of=dt.date(2024, 3, 18))
    t = load_tables(spark, base)
    names = {r.name for r in content_mix(t.replace(stream_peeks=t.stream_peeks.where("pulled_at < timestamp_ntz'2024-03-19'")), s).collect()}
    scores = scored(duckdb_frame(base, JOINED.format("2023-12-20", "2024-03-19")), names)
    later = duckdb_frame(base, JOINED.format("2024-03-19", "2024-04-02"))
    later = later[later.viewers >= 0].groupby(["name", "title"]).viewers.agg(["mean", "count"]).reset_index()
    later = later[(later["count"] >= 19) & later.name.map(lambda n: n in scores and scores[n][2] > 0)]
    later = later.assign(tier=[scores[n][0] for n in later.name], off=[abs(m / scores[n][2] - 1) for n, m in zip(later.name, later["mean"])])
    got = {r.loyalty_category: r for r in loyalty_backtest_query(spark, base).collect()}
    assert set(got) == {tier for tier, _, _ in scores.values()}
    for tier, r in got.items():
        own = later[later.tier == tier]
        assert (r.names, r.names_later, r.titles_later) == (sum(v[0] == tier for v in scores.values()), own.name.nunique(), len(own))
        assert r.median_deviation == (pytest.approx(own.off.median()) if len(own) else None)


def test_small_and_empty_inputs(spark):
    t = worked_example(spark)
    rows = {r.name: r for r in loyalty_tier_stability(t, ScoringSettings()).collect()}
    assert rows and all(0 <= r.runs_same_tier <= r.runs_scored <= 5 for r in rows.values())
    backtest = loyalty_backtest(t, ScoringSettings()).collect()
    assert backtest and all((r.names_later, r.titles_later, r.median_deviation) == (0, 0, None) for r in backtest)
    empty = t.replace(stream_peeks=t.stream_peeks.where("false"))
    assert loyalty_tier_stability(empty, ScoringSettings()).count() == loyalty_backtest(empty, ScoringSettings()).count() == 0
