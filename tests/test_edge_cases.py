"""Edge cases of the scoring rules, on small made-up inputs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.builders import peeks_rows, tables
from viewerlens.operators.quantiles import frequency_table, group_quartiles
from viewerlens.operators.ranking import top_k_wide
from viewerlens.operators.sequence import with_gap_sessions
from viewerlens.plans import activity, loyalty, reports, sessions, variety
from viewerlens.settings import ScoringSettings

S = ScoringSettings()


def test_truncated_hours_toward_zero(spark):
    t = tables(spark, peeks_rows({1: [(1, 5, 1)], 2: [(1, 11, 1)], 3: [(1, -7, 1)]}),
               [(1, "a", "en"), (2, "b", "en"), (3, "c", "en")], [(1, "G")])
    got = {r.twitch_channel_id: r.hours_watched for r in activity.game_hours(t, S).collect()}
    assert got == {1: 0, 2: 1, 3: -1}


def test_interpolated_quartiles_and_null_poison(spark):
    df = spark.createDataFrame([("a", v) for v in (1, 2, 3, 10)] + [("b", 5), ("b", None)], "k string, v long")
    q = {r.k: r for r in group_quartiles(frequency_table(df, ["k"], "v"), ["k"], "v").collect()}
    assert (q["a"].q_0, q["a"].q_1, q["a"].samples) == (1.75, 4.75, 4)
    assert q["b"].q_0 is None and q["b"].samples == 2


def test_equal_title_means_give_infinite_score(spark):
    # Two titles of 19 samples at 50 viewers each: deviation 0, positive mean.
    spec = {1: [(1, 50, 200), (2, 50, 19)], 2: [(1, 0, 200), (2, 0, 19)], 3: [(1, 50, 219)]}
    t = tables(spark, peeks_rows(spec), [(1, "a", "en"), (2, "b", "en"), (3, "c", "en")],
               [(1, "G1"), (2, "G2")])
    got = {r.name: r for r in loyalty.loyalty_scores(t, S).collect()}
    assert set(got) == {"a"}
    assert got["a"].score == float("inf") and got["a"].loyalty_category == "High"


def test_support_threshold_is_nineteen(spark):
    spec = {1: [(1, 10, 180), (2, 10, 18), (3, 10, 19)]}
    t = tables(spark, peeks_rows(spec), [(1, "a", "en")], [(1, "G1"), (2, "G2"), (3, "G3")])
    titles = {r.title for r in loyalty.title_means(t, S).collect()}
    assert titles == {"G1", "G3"}


def test_rank_ties_by_code_point(spark):
    df = spark.createDataFrame([("n", "apple", 1.0), ("n", "Zebra", 1.0), ("n", "mid", 0.5)],
                               "name string, title string, share double")
    r = top_k_wide(df, ["name"], "title", "share", 4, "r").collect()[0]
    assert (r.r1, r.r2, r.r3, r.r4) == ("Zebra", "apple", "mid", None)


def test_zero_hours_give_full_variety(spark):
    # Viewer sums under 6 truncate to 0 hours on every game.
    t = tables(spark, peeks_rows({1: [(1, 1, 3), (2, 1, 2)]}), [(1, "a", "en")], [(1, "G1"), (2, "G2")],
               [("G1", "X"), ("G2", "Y")])
    v = variety.variety_scores(t, S).collect()[0]
    assert v.variety_game_score == 1.0 and v.variety_genre_score == 0.0
    g = activity.game_variety(t, S).collect()[0]
    assert g.variety_game_score == 1.0


def test_two_ids_one_title_rank_once(spark):
    t = tables(spark, peeks_rows({1: [(1, 60, 10), (2, 60, 10)]}), [(1, "a", "en")], [(1, "Same"), (2, "Same")],
               [("Same", "X")])
    v = variety.variety_scores(t, S).collect()[0]
    assert v.game_rank_1 == "Same" and v.game_rank_2 is None and v.variety_game_score == 0.5


def test_null_viewers_count_as_airtime_not_in_means(spark):
    rows = peeks_rows({1: [(1, 6, 1), (1, 12, 1), (1, None, 1)]})
    t = tables(spark, rows, [(1, "a", "en")], [(1, "G")])
    r = activity.channel_game_activity(t, S).collect()[0]
    assert r.airtime == 0.5 and r.acv == 9.0 and r.hours_watched == 4.5
    assert activity.game_hours(t, S).collect()[0].hours_watched == 3


def test_window_bounds(spark):
    at = [dt.datetime(2024, 1, 2), dt.datetime(2024, 3, 14, 23, 59, 59, 500000), dt.datetime(2024, 4, 2)]
    rows = [(1, 1, 10, ts, ts) for ts in at]
    t = tables(spark, rows, [(1, "a", "en")], [(1, "G")])
    assert activity.trailing_window(t.stream_peeks, S).count() == 3
    b = loyalty.loyalty_window(t.stream_peeks, S).collect()
    assert [r.pulled_at for r in b] == [at[1]]


def test_zoned_window_includes_utc_morning_after(spark):
    ts = dt.datetime(2024, 4, 2, 3, 0, 0)
    t = tables(spark, [(1, 1, 10, ts, ts)], [(1, "a", "en")], [(1, "G")])
    r = loyalty.zoned_day_range(t, S).collect()
    assert len(r) == 1 and r[0].local_day == dt.date(2024, 4, 1)


@pytest.mark.parametrize("gap_minutes", [30])
def test_bucketed_sessions_equal_one_window(spark, gap_minutes):
    # Instants across midnight, a gap of exactly 30 minutes, and a longer one.
    base = dt.datetime(2024, 2, 1, 23, 20)
    offsets = [0, 10, 20, 30, 60, 100, 130, 200, 24 * 60 + 5, 24 * 60 + 35]
    rows = [(1, 1, 10, base + dt.timedelta(minutes=m), base) for m in offsets]
    df = spark.createDataFrame(rows, "twitch_channel_id long, twitch_game_id long, viewers long, "
                                     "pulled_at timestamp_ntz, ingested_at timestamp_ntz")
    got = sorted((r.pulled_at, r.session_start) for r in
                 with_gap_sessions(df, ["twitch_channel_id"], "pulled_at", gap_minutes * 60,
                                   F.to_date("pulled_at")).collect())
    want, start, prev = [], None, None
    for m in offsets:
        ts = base + dt.timedelta(minutes=m)
        if prev is None or (ts - prev) > dt.timedelta(minutes=gap_minutes):
            start = ts
        want.append((ts, start))
        prev = ts
    assert got == want


def test_game_switch_counts(spark):
    rows = peeks_rows({1: [(1, 10, 3), (2, 20, 2), (1, 40, 1)]})
    t = tables(spark, rows, [(1, "a", "en")], [(1, "G1"), (2, "G2")])
    r = sessions.game_switches(t, S).collect()[0]
    assert (r.instants, r.switches, r.games) == (6, 2, 2)
    assert abs(r.mean_ratio - (2.0 + 2.0) / 2) < 1e-12


def test_samples_shrink_to_stretches_before_sessions_are_cut(spark):
    # Two days without a break, one game after the other, then a pause of 40 minutes.
    base = dt.datetime(2024, 2, 1)
    minutes = [*range(0, 2 * 24 * 60, 10), 2 * 24 * 60 + 30]
    rows = [(1, 1 + m // 1000, m, base + dt.timedelta(minutes=m), base) for m in minutes]
    t = tables(spark, rows, [(1, "a", "en")], [(1, "G")])
    stretches = sessions.stretches_of(t.stream_peeks, 30)
    assert stretches.count() == 5  # games 1 and 2 on the first day, 2 and 3 on the second, and the last sample
    # Arriving in two parts, the stretches overlap.
    odd = F.minute("pulled_at") % 20 == 10
    parts = sessions.stretches_of(t.stream_peeks.where(odd), 30).unionByName(sessions.stretches_of(t.stream_peeks.where(~odd), 30))
    for found in (stretches, parts):
        got = sorted((r.started_at, r.ended_at, r.samples, r.peak_viewers, r.games) for r in sessions.sessions_of_stretches(found, 30).collect())
        assert got == [(base, base + dt.timedelta(minutes=2870), 288, 2870, 3), (base + dt.timedelta(minutes=2910), base + dt.timedelta(minutes=2910), 1, 2910, 1)]


def test_slot_viewers_hold_no_table_of_channels_before_samples_move(spark):
    at = dt.datetime(2024, 2, 1, 10, 3)
    rows = [(1, 1, 5, at, at), (1, 1, 9, at + dt.timedelta(minutes=2), at), (1, 1, None, at, at), (3, 1, 9, at, at), (4, 1, None, at, at),
            (4, 1, None, at + dt.timedelta(minutes=10), at)]
    got = reports.slot_platform_viewers(tables(spark, rows, [(1, "a", "en")], [(1, "G")]), S)
    assert sorted(map(tuple, got.collect())) == [(dt.datetime(2024, 2, 1, 10), 3, 18, 1), (dt.datetime(2024, 2, 1, 10, 10), 1, None, None)]
    assert "HashAggregate" not in got._jdf.queryExecution().executedPlan().toString()
