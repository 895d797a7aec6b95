"""Approximate operators against brute force on the test tables."""

import os

import duckdb
import numpy as np

from tests.conftest import data_dir
from viewerlens.plans import loyalty, reports
from viewerlens.plans.loyalty import LOYALTY_ROWS_SQL, LOYALTY_SCORES_SQL
from viewerlens.testing import duckdb_frame

SCALES = os.environ.get("VIEWERLENS_TEST_SCALES", "sf0.01,odd").split(",")


def _rank_ok(sorted_vals, value, p, tol):
    n = len(sorted_vals)
    target = p * (n - 1)
    # The two engines may round a computed score differently in the last bit.
    idx = np.nonzero(np.isclose(sorted_vals, value, rtol=1e-12, atol=0.0))[0]
    return len(idx) > 0 and np.min(np.abs(idx - target)) <= max(tol, 1.0)


def test_approx_viewer_quartiles_rank_error(spark):
    for scale in SCALES:
        base = data_dir(scale)
        rows = duckdb_frame(base, LOYALTY_ROWS_SQL)
        got = {r.name: r for r in loyalty.approx_viewer_quartiles_query(spark, base).collect()}
        poisoned = set(rows[rows.viewers.isna()].name)
        assert set(got) == set(rows.name) - poisoned
        for name, grp in rows.groupby("name"):
            if name in poisoned:
                continue
            vals = np.sort(grp.viewers.to_numpy(dtype=float))
            r = got[name]
            assert r.samples == len(vals)
            assert _rank_ok(vals, r.percentile_25, 0.25, 0.01 * len(vals))
            assert _rank_ok(vals, r.percentile_75, 0.75, 0.01 * len(vals))


def test_approx_tier_edges_rank_error(spark):
    for scale in SCALES:
        base = data_dir(scale)
        scores = np.sort(duckdb_frame(base, LOYALTY_SCORES_SQL).final_loyalty_score.to_numpy(dtype=float))
        r = loyalty.approx_loyalty_tier_edges_query(spark, base).collect()[0]
        assert r.n_scores == len(scores)
        assert _rank_ok(scores, r.q20, 0.2, 0.001 * len(scores))
        assert _rank_ok(scores, r.q50, 0.5, 0.001 * len(scores))


def test_approx_channels_per_game(spark):
    for scale in SCALES:
        base = data_dir(scale)
        exact = duckdb.sql(
            f"SELECT twitch_game_id, count(*) AS samples, count(DISTINCT twitch_channel_id) AS channels "
            f"FROM read_parquet('{base}/stream_peeks.parquet') WHERE pulled_at >= TIMESTAMP '2024-01-02' "
            f"AND twitch_game_id IS NOT NULL GROUP BY 1").df().set_index("twitch_game_id")
        got = {r.twitch_game_id: r for r in reports.approx_channels_per_game_query(spark, base).collect()}
        assert set(got) == set(exact.index)
        within = 0
        for gid, row in exact.iterrows():
            g = got[gid]
            assert g.samples == row.samples
            if row.channels < 100:
                assert g.channels == row.channels
            within += abs(g.channels - row.channels) <= 0.05 * row.channels
        assert within >= 0.95 * len(exact)


def test_iterated_trim_matches_loop(spark):
    base = data_dir(SCALES[0])
    rows = duckdb_frame(base, LOYALTY_ROWS_SQL)
    got = {r.name: r for r in loyalty.iterated_fence_trim_query(spark, base).collect()}
    for name, grp in rows.groupby("name"):
        if grp.viewers.isna().any():
            assert name not in got
            continue
        vals = grp.viewers.to_numpy(dtype=float)
        rounds = 0
        while True:
            q1, q3 = np.percentile(vals, 25), np.percentile(vals, 75)
            lo, hi = q1 - 3 * (q3 - q1), q3 + 3 * (q3 - q1)
            keep = (vals >= lo) & (vals <= hi)
            if keep.all():
                break
            rounds += 1
            vals = vals[keep]
        r = got[name]
        assert (r.rounds, r.kept) == (rounds, len(vals))
        assert abs(r.lower_bound - lo) < 1e-9 and abs(r.upper_bound - hi) < 1e-9
