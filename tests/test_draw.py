"""The draw of titles against least squares over all samples at once."""

import numpy as np
import pytest

from tests.builders import peeks_rows, tables
from tests.conftest import data_dir
from viewerlens.plans.draw import title_draw, title_draw_query
from viewerlens.settings import ScoringSettings
from viewerlens.testing import duckdb_frame


def expected(rows):
    """``title -> (group, channels, samples, draw)`` from one row per sample: channel, title, viewers."""
    links = {t: {t} for t in rows.title}
    for titles in rows.groupby("c").title.unique():
        together = set().union(*(links[t] for t in titles))
        for t in together:
            links[t] = together
    group = {t: min(own, key=lambda x: x.encode()) for t, own in links.items()}
    channels, titles = (sorted(set(v)) for v in (rows.c, rows.title))
    cells = rows.assign(y=np.log(rows.viewers + 1.0)).groupby(["c", "title"]).y.agg(["mean", "count"]).reset_index()
    x = np.zeros((len(cells), len(channels) + len(titles)))
    x[np.arange(len(cells)), np.searchsorted(channels, cells.c)] = 1
    x[np.arange(len(cells)), len(channels) + np.array([titles.index(t) for t in cells.title])] = 1
    root = np.sqrt(cells["count"].to_numpy())
    effects = dict(zip(titles, np.linalg.lstsq(x * root[:, None], cells["mean"] * root, rcond=None)[0][len(channels):]))
    out = {}
    for t in titles:
        own = rows[rows.title.map(group) == group[t]].title.map(effects)
        out[t] = group[t], rows[rows.title == t].c.nunique(), int((rows.title == t).sum()), np.exp(effects[t] - own.mean())
    return out


def check(got, want):
    assert {r.title: (r.comparison_group, r.channels, r.samples) for r in got} == {t: v[:3] for t, v in want.items()}
    assert all(r.draw == pytest.approx(want[r.title][3], rel=1e-5) for r in got)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_draw_equals_least_squares(spark, scale):
    rows = duckdb_frame(data_dir(scale), """SELECT twitch_channel_id AS c, title, viewers FROM stream_peeks JOIN games USING (twitch_game_id)
        WHERE pulled_at >= TIMESTAMP '2024-01-02' AND title IS NOT NULL AND viewers >= 0""")
    check(title_draw_query(spark, data_dir(scale)).collect(), expected(rows))


def test_separate_groups_and_no_samples(spark):
    import pandas as pd
    spec = {1: [(1, 10, 3), (2, 40, 2)], 2: [(2, 7, 4), (3, 7, 1), (3, 90, 2)], 3: [(4, 5, 3)], 4: [(4, 50, 1)], 5: [(5, 0, 2), (6, 3, 2), (6, -1, 1), (None, 4, 1)]}
    games = [(i, f"t{i}") for i in range(1, 7)] + [(7, None)]
    t = tables(spark, peeks_rows(spec), [], games)
    rows = pd.DataFrame([(c, f"t{g}", v) for c, parts in spec.items() for g, v, n in parts for _ in range(n) if g and v >= 0], columns=["c", "title", "viewers"])
    got = title_draw(t, ScoringSettings()).collect()
    check(got, expected(rows))
    assert {r.title: r.draw for r in got}["t4"] == 1.0
    assert title_draw(t.replace(stream_peeks=t.stream_peeks.where("false")), ScoringSettings()).count() == 0
