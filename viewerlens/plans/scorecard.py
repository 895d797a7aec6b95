"""The channel profile and the published scorecard, plus reports built on them."""

from __future__ import annotations

import datetime as dt
import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewerlens.functions.arith import is_finite
from viewerlens.functions.labels import shooter_segment, variety_label
from viewerlens.functions.time import ntz
from viewerlens.plans import activity, loyalty, variety
from viewerlens.plans.activity import (CH, CHANNEL_ACV_SQL, CHANNEL_GAME_ACTIVITY_SQL, CONTENT_MIX_COUNTS_SQL,
                                       CONTENT_MIX_SQL, GAME_SHARES_SQL, SHOOTER_GROUP_CASE, VARIETY_CAT_CASE)
from viewerlens.plans.loyalty import LOYALTY_ROWS_SQL, LOYALTY_SCORES_SQL, SAMPLE_SLICE_EXTRACT_SQL, TITLE_MEANS_SQL, CLEAN_SAMPLES_SQL
from viewerlens.plans.variety import VARIETY_SCORES_SQL
from viewerlens.plans.common import query_runner
from viewerlens.plans.rollup import Rollups, differences, with_daily_rollups
from viewerlens.schemas import SCORECARD_COLUMNS
from viewerlens.session import work_path
from viewerlens.settings import ScoringSettings
from viewerlens.sources.tables import SourceTables, load_tables

PROFILE_COLUMNS = (
    [CH, "name", "acv", "lang", "shooter_group", "pct_shooter_airtime", "pct_nonshooter_airtime",
     "pct_non_gaming", "total_airtime", "variety_game_score", "genre_rank_1", "genre_rank_2",
     "genre_rank_3"] + [f"game_rank_{i}" for i in range(1, 11)])


def channel_profile(t: SourceTables, s: ScoringSettings) -> DataFrame:
    """Per eligible channel: content mix, average viewers, shooter segment, variety and top lists.

    The variety columns come from the channel's name; ids sharing a name get the same ones.
    """
    t = activity.window_a_scanned(t, s)
    mix = activity.content_mix_detail(t, s).withColumn(
        "shooter_group", shooter_segment("shooter_samples", "all_samples", s.shooter_cuts))
    acv = activity.channel_acv(t, s)
    var = variety.variety_scores(t, s).drop("variety_genre_score")
    return mix.join(acv, CH, "left").join(var, "name", "left").select(*PROFILE_COLUMNS)


def scorecard_of(profile: DataFrame, scores: DataFrame, s: ScoringSettings) -> DataFrame:
    scored = scores.select("name", "final_loyalty_score", "loyalty_category")
    return (profile.join(scored, "name")
            .withColumn("variety_cat", variety_label("variety_game_score", s.variety_cuts))
            .select(*SCORECARD_COLUMNS))


def channel_scorecard(t: SourceTables, s: ScoringSettings) -> DataFrame:
    """The published scorecard: one row per channel whose name has a loyalty score."""
    t = loyalty.windows_scanned(t, s)
    return scorecard_of(channel_profile(t, s), loyalty.loyalty_scores(t, s), s)


def stage_counts(t: SourceTables, s: ScoringSettings, scores: DataFrame | None = None, card: DataFrame | None = None) -> DataFrame:
    """Row counts after each stage of the scoring run, for monitoring.

    Sample-level stages are counted as sums of their frequency tables, so the
    samples are scanned once for each window. A run that has its loyalty ``scores``
    and its score``card`` passes them on, so that neither is computed again.
    """
    t = loyalty.windows_scanned(t, s)
    scores = loyalty.loyalty_scores(t, s) if scores is None else scores
    card = scorecard_of(channel_profile(t, s), scores, s) if card is None else card

    def rows(df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("rows"))

    def summed(df: DataFrame) -> DataFrame:
        return df.agg(F.coalesce(F.sum("freq"), F.lit(0)).cast("long").alias("rows"))

    stages = [
        ("activity", rows(activity.channel_game_activity(t, s))),
        ("content_mix", rows(activity.content_mix(t, s))),
        ("window_b", summed(loyalty.window_b_frequencies(t, s))),
        ("eligible_samples", summed(loyalty.loyalty_frequencies(t, s))),
        ("clean_samples", summed(loyalty.clean_frequencies(t, s))),
        ("title_means", rows(loyalty.title_means(t, s))),
        ("loyalty", rows(scores)),
        ("game_shares", rows(activity.game_shares(t, s))),
        ("variety", rows(variety.variety_scores(t, s))),
        ("scorecard", rows(card)),
    ]
    return reduce(DataFrame.unionByName, [df.select(F.lit(name).alias("stage"), "rows") for name, df in stages])


def scorecard_summary(t: SourceTables, s: ScoringSettings) -> DataFrame:
    """Scored channels by language, loyalty tier, variety label and shooter segment."""
    card = channel_scorecard(t, s)
    seg = activity.shooter_segments(t, s).select(CH, "shooter_group")
    fl = F.col("final_loyalty_score")
    return (card.join(seg, CH, "left")
            .groupBy("lang", "loyalty_category", "variety_cat", "shooter_group")
            .agg(F.count(F.lit(1)).alias("channels"), F.avg("acv").alias("mean_acv"),
                 F.avg(F.when(is_finite(fl), fl)).alias("mean_loyalty")))


# Run dates of a biweekly schedule, oldest first.
HISTORY_DATES = (dt.date(2024, 1, 22), dt.date(2024, 2, 5), dt.date(2024, 2, 19),
                 dt.date(2024, 3, 4), dt.date(2024, 3, 18), dt.date(2024, 4, 1))


def scorecard_as_of(t: SourceTables, s: ScoringSettings, as_of: dt.date) -> DataFrame:
    """The scorecard as a run on ``as_of`` would have produced it: samples after that day are cut."""
    frames = {"stream_peeks": t.stream_peeks.where(F.col("pulled_at") < ntz(as_of + dt.timedelta(days=1)))}
    if t.daily is not None:
        frames["daily"] = t.daily.where(F.col("day") <= F.lit(as_of))
    if t.daily_values is not None:
        frames["daily_values"] = t.daily_values.where(F.col("day") <= F.lit(as_of))
    return channel_scorecard(t.replace(**frames), s.with_as_of(as_of)).select(
        F.lit(as_of).alias("as_of"), *SCORECARD_COLUMNS)


def scorecard_history(t: SourceTables, s: ScoringSettings, dates=HISTORY_DATES) -> DataFrame:
    """Scorecards of a series of past run dates, with the run date added.

    The samples are rolled up by day once; every date's scorecard reads the
    rollups, so the sample table is scanned once for the whole backfill.
    """
    if t.daily is None and not s.loyalty_zone:
        t = with_daily_rollups(t, s.with_as_of(min(dates)).window_a_start, max(dates))
    return reduce(DataFrame.unionByName, [scorecard_as_of(t, s, d) for d in dates])


def tier_transitions(t: SourceTables, s: ScoringSettings,
                     old: dt.date = dt.date(2024, 3, 18), new: dt.date = dt.date(2024, 4, 1)) -> DataFrame:
    """Loyalty tier and variety label of each channel on two run dates, and whether either changed."""
    if t.daily is None and not s.loyalty_zone:
        t = with_daily_rollups(t, s.with_as_of(min(old, new)).window_a_start, max(old, new))
    keep = ["loyalty_category", "variety_cat", "final_loyalty_score"]
    a = scorecard_as_of(t, s, old).select(CH, *[F.col(c).alias(f"old_{c}") for c in keep])
    b = scorecard_as_of(t, s, new).select(CH, *[F.col(c).alias(f"new_{c}") for c in keep])
    changed = (~F.col("old_loyalty_category").eqNullSafe(F.col("new_loyalty_category"))
               | ~F.col("old_variety_cat").eqNullSafe(F.col("new_variety_cat")))
    return a.join(b, CH, "full").select(
        CH, "old_loyalty_category", "new_loyalty_category", "old_variety_cat", "new_variety_cat",
        "old_final_loyalty_score", "new_final_loyalty_score", changed.alias("changed"))


def check_rollups(rollups: Rollups, t: SourceTables, s: ScoringSettings) -> None:
    """Fail unless the scorecard of ``s.as_of`` is the same from the rollups as from the samples."""
    rolled, sampled = (scorecard_as_of(x, s, s.as_of).drop("as_of") for x in (rollups.tables(t), t))
    wrong = differences(rolled, sampled).count()
    if wrong:
        raise ValueError(f"{wrong} channels score otherwise from the rollups than from the samples")


def loyalty_window_rollup_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Roll up all samples, check the rollups by the latest scorecard, and return the rollup by viewer count."""
    t, rollups = load_tables(spark, base_dir), Rollups(work_path(spark, "rollups"))
    rollups.load(t.stream_peeks)
    check_rollups(rollups, t, ScoringSettings())
    return rollups.values(spark).select("day", CH, "twitch_game_id", "viewers", "samples")


channel_profile_query = query_runner(channel_profile)
channel_scorecard_query = query_runner(channel_scorecard)
stage_counts_query = query_runner(stage_counts)
scorecard_summary_query = query_runner(scorecard_summary)
scorecard_history_query = query_runner(scorecard_history)
tier_transitions_query = query_runner(tier_transitions)


# -- reference SQL (DuckDB, tables as views under their own names, as_of 2024-04-01) ----


CHANNEL_PROFILE_SQL = f"""
SELECT m.twitch_channel_id, m.name, a.acv, m.lang, {SHOOTER_GROUP_CASE} AS shooter_group,
       m.pct_shooter_airtime, m.pct_nonshooter_airtime, m.pct_non_gaming, m.total_airtime,
       v.variety_game_score, v.genre_rank_1, v.genre_rank_2, v.genre_rank_3,
       {", ".join(f"v.game_rank_{i}" for i in range(1, 11))}
FROM ({CONTENT_MIX_COUNTS_SQL}) m
LEFT JOIN ({CHANNEL_ACV_SQL}) a ON a.twitch_channel_id = m.twitch_channel_id
LEFT JOIN ({VARIETY_SCORES_SQL}) v ON v.name = m.name
"""

CHANNEL_SCORECARD_SQL = f"""
SELECT p.twitch_channel_id, p.name, p.lang, p.acv, p.pct_shooter_airtime, p.genre_rank_1, p.game_rank_1,
       p.variety_game_score, l.final_loyalty_score,
       {VARIETY_CAT_CASE.format(v='p.variety_game_score')} AS variety_cat, l.loyalty_category
FROM ({CHANNEL_PROFILE_SQL}) p JOIN ({LOYALTY_SCORES_SQL}) l ON l.name = p.name
"""

SCORECARD_SUMMARY_SQL = f"""
SELECT s.lang, s.loyalty_category, s.variety_cat, p.shooter_group, count(*) AS channels,
       avg(s.acv) AS mean_acv, avg(s.final_loyalty_score) FILTER (WHERE isfinite(s.final_loyalty_score))
         AS mean_loyalty
FROM ({CHANNEL_SCORECARD_SQL}) s JOIN ({CHANNEL_PROFILE_SQL}) p ON p.twitch_channel_id = s.twitch_channel_id
GROUP BY ALL
"""


def scorecard_sql_as_of(as_of: dt.date) -> str:
    """The scorecard SQL for another run date: windows moved, samples after that day cut."""
    one = dt.timedelta(days=1)
    sql = CHANNEL_SCORECARD_SQL
    assert "JOIN stream_peeks" not in sql
    for old, new in [("2024-01-02", as_of - dt.timedelta(days=90)), ("2024-01-03", as_of - dt.timedelta(days=89)),
                     ("2024-04-02", as_of + one)]:
        sql = sql.replace(f"TIMESTAMP '{old} 00:00:00'", f"TIMESTAMP '{new:%Y-%m-%d} 00:00:00'")
    cut = f"FROM (SELECT * FROM stream_peeks WHERE pulled_at < TIMESTAMP '{as_of + one:%Y-%m-%d} 00:00:00')"
    return re.sub(r"\bFROM stream_peeks\b", cut, sql)


SCORECARD_HISTORY_SQL = "\nUNION ALL\n".join(
    f"SELECT DATE '{d:%Y-%m-%d}' AS as_of, * FROM ({scorecard_sql_as_of(d)}) s{i}"
    for i, d in enumerate(HISTORY_DATES))

TIER_TRANSITIONS_SQL = f"""
WITH o AS ({scorecard_sql_as_of(dt.date(2024, 3, 18))}), n AS ({scorecard_sql_as_of(dt.date(2024, 4, 1))})
SELECT coalesce(o.twitch_channel_id, n.twitch_channel_id) AS twitch_channel_id,
       o.loyalty_category AS old_loyalty_category, n.loyalty_category AS new_loyalty_category,
       o.variety_cat AS old_variety_cat, n.variety_cat AS new_variety_cat,
       o.final_loyalty_score AS old_final_loyalty_score, n.final_loyalty_score AS new_final_loyalty_score,
       (o.loyalty_category IS DISTINCT FROM n.loyalty_category) OR (o.variety_cat IS DISTINCT FROM n.variety_cat)
         AS changed
FROM o FULL OUTER JOIN n ON o.twitch_channel_id = n.twitch_channel_id
"""

STAGE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{stage}' AS stage, count(*) AS rows FROM ({sql}) q{i}"
    for i, (stage, sql) in enumerate([
        ("activity", CHANNEL_GAME_ACTIVITY_SQL), ("content_mix", CONTENT_MIX_SQL),
        ("window_b", SAMPLE_SLICE_EXTRACT_SQL), ("eligible_samples", LOYALTY_ROWS_SQL),
        ("clean_samples", CLEAN_SAMPLES_SQL), ("title_means", TITLE_MEANS_SQL), ("loyalty", LOYALTY_SCORES_SQL),
        ("game_shares", GAME_SHARES_SQL), ("variety", VARIETY_SCORES_SQL), ("scorecard", CHANNEL_SCORECARD_SQL)]))

LOYALTY_WINDOW_ROLLUP_SQL = """
SELECT CAST(pulled_at AS DATE) AS day, twitch_channel_id, twitch_game_id, viewers, count(*) AS samples FROM stream_peeks GROUP BY ALL
"""
