"""Games and channels that go together: against reference SQL, brute force and later samples."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from tests.builders import peeks_rows, tables
from tests.conftest import data_dir
from viewerlens.operators.neighbours import NeighbourSearch
from viewerlens.plans.activity import content_mix_query
from viewerlens.plans.affinity import (GAME_AFFINITY_SQL, game_affinity, game_affinity_query, next_titles, next_titles_query,
                                       shared_titles, similar_channels_query)
from viewerlens.settings import ScoringSettings
from viewerlens.testing import assert_same_rows, duckdb_frame


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_affinity_matches_reference_sql(spark, scale):
    assert_same_rows(game_affinity_query(spark, data_dir(scale)), duckdb_frame(data_dir(scale), GAME_AFFINITY_SQL))


def test_channels_with_many_titles_are_dealt_out(spark):
    rows = [(1, i) for i in range(40)] + [(2, i) for i in range(0, 40, 2)] + [(3, 7)]
    streams = spark.createDataFrame(rows, "twitch_channel_id long, title_id long")
    counts = {(a, b): 1 + (a % 2 == b % 2 == 0) for a in range(40) for b in range(a + 1, 40)}
    for size in (3, 256):
        assert {(r.a, r.b): r.channels for r in shared_titles(streams, size).collect()} == counts


def exact(vectors, k=10):
    """Each vector's best similarities, by comparing all pairs."""
    items = sorted({i for v in vectors.values() for i in v})
    x = np.array([[v.get(i, 0.0) for i in items] for v in vectors.values()])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T
    np.fill_diagonal(near, 0)
    ids = list(vectors)
    return dict(zip(ids, np.sort(near, axis=1)[:, ::-1][:, :k])), {(a, b): near[i, j] for i, a in enumerate(ids) for j, b in enumerate(ids)}


def check(rows, vectors, k=10):
    """Similarities are right and ranks without gaps; returns the share of vectors with 95% of the exact sum."""
    best, near = exact(vectors, k)
    found = {i: group.sort_values("rank") for i, group in rows.groupby("id")}
    for i, group in found.items():
        assert list(group["rank"]) == list(range(1, len(group) + 1)) and group.other.is_unique and i not in set(group.other)
        assert (np.diff(group.similarity) <= 0).all()
        assert all(abs(near[i, o] - s) < 1e-6 for o, s in zip(group.other, group.similarity))
    linked = [i for i in vectors if best[i][0] > 0]
    assert set(found) <= set(linked)
    return np.mean([i in found and found[i].similarity.sum() >= 0.95 * best[i].sum() for i in linked])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_similar_channels_are_the_nearest(spark, scale):
    base = data_dir(scale)
    mixes = duckdb_frame(base, """SELECT twitch_channel_id AS id, title, count(*) AS n FROM stream_peeks JOIN games USING (twitch_game_id)
        WHERE pulled_at >= TIMESTAMP '2024-01-02' AND title IS NOT NULL GROUP BY ALL""")
    scored = {r.twitch_channel_id for r in content_mix_query(spark, base).collect()}
    vectors = {i: dict(zip(g.title, g.n)) for i, g in mixes.groupby("id") if i in scored}
    rows = similar_channels_query(spark, base).toPandas().rename(columns={"twitch_channel_id": "id", "similar_channel_id": "other"})
    assert check(rows, vectors) == 1.0


def test_search_in_cells_finds_the_nearest(spark):
    """A third of the vectors have one common item only, others lean to it, and a few share rare items."""
    rng = np.random.default_rng(5)
    vectors = {}
    for i in range(3000):
        if i % 3 == 0:
            vectors[i] = {0: float(rng.integers(1, 100))}
        else:
            own = rng.choice(np.arange(1, 40), 6, replace=False) + 40 * int(rng.integers(12))
            vectors[i] = {0: 50.0 * rng.random() + 1} | {int(j): float(w) for j, w in zip(own, 60 * rng.random(6) + 1)}
    vectors |= {5000: {9000: 1.0}, 5001: {9000: 2.0, 9001: 1.0}, 5002: {9002: 3.0}}
    rows = [(i, sorted(v), [v[j] for j in sorted(v)]) for i, v in vectors.items()] + [(6000, [], [])]
    frame = spark.createDataFrame(rows, "id long, items array<long>, weights array<double>")
    assert check(NeighbourSearch(block=200).nearest(frame).toPandas(), vectors) >= 0.95
    assert NeighbourSearch().nearest(frame.where("false")).count() == 0


def test_next_titles_beat_the_most_common_ones(spark):
    base = data_dir("sf0.01")
    got = next_titles_query(spark, base).toPandas()
    import duckdb
    streamed = duckdb.sql(f"""SELECT DISTINCT twitch_channel_id AS c, title, pulled_at < TIMESTAMP '2023-11-18' AS before
        FROM '{base}/specialist_peeks.parquet' JOIN '{base}/games.parquet' USING (twitch_game_id) WHERE title IS NOT NULL""").df()
    before = streamed[streamed.before].groupby("c").title.agg(set)
    after = {c: set(t) - before[c] for c, t in streamed[~streamed.before].groupby("c").title if c in before.index}
    common = streamed[streamed.before].title.value_counts().index
    plain = sum(len(set([t for t in common if t not in before[c]][:10]) & after[c]) for c in after)
    assert set(got.twitch_channel_id) == set(before.index)
    for c, group in got.groupby("twitch_channel_id"):
        assert sorted(group["rank"]) == list(range(1, 11)) and group.title.is_unique and not set(group.title) & before[c]
    hits = sum(len(set(group.title) & after.get(c, set())) for c, group in got.groupby("twitch_channel_id"))
    print("pairs", sum(map(len, after.values())), "hits", hits, "of the most common", plain)
    assert hits >= 6 * plain


def test_next_titles_fill_up_with_common_ones(spark):
    t = tables(spark, peeks_rows({1: [(1, 5, 2)], 2: [(1, 5, 1), (2, 5, 1)], 3: [(3, 5, 1), (4, 5, 1)], 4: [(4, 5, 1), (None, 5, 1)]}), [], [(i, f"t{i}") for i in (1, 2, 3, 4, 5)])
    got = {(r.twitch_channel_id, r.rank): r.title for r in next_titles(t.stream_peeks, t.games, dt.date(2024, 4, 1), k=3).collect()}
    assert got == {(1, 1): "t2", (1, 2): "t4", (1, 3): "t3", (2, 1): "t4", (2, 2): "t3", (3, 1): "t1", (3, 2): "t2", (4, 1): "t3", (4, 2): "t1", (4, 3): "t2"}
    assert next_titles(t.stream_peeks, t.games, dt.date(2020, 1, 1)).count() == 0


def test_next_titles_are_the_same_for_catalogues_too_large_to_send(spark):
    base = data_dir("sf0.001")
    peeks, games = spark.read.parquet(f"{base}/specialist_peeks.parquet"), spark.read.parquet(f"{base}/games.parquet")
    sent, joined = (sorted(map(tuple, next_titles(peeks, games, dt.date(2023, 11, 18), sent=n).collect())) for n in (4_000_000, 0))
    assert sent == joined and sent
