"""Activity over the trailing window: base aggregate, content mix, game hours.

Everything here derives from one aggregate of window A at the grain
``(channel id, game id)`` holding ``samples``, ``viewer_n`` and ``viewer_sum``.
The fact table is read once, partially aggregated on the map side (so a hot
channel or game is combined before the shuffle), and the dimensions are joined
to the far smaller aggregate. Joining after aggregating is valid because
channel and game ids are unique in their dimensions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewerlens.functions.arith import hours, ratio, trunc_div
from viewerlens.functions.labels import shooter_segment, variety_label
from viewerlens.functions.time import since
from viewerlens.operators.shares import one_minus_hhi_of_values, with_share_of_group
from viewerlens.plans.common import kept
from viewerlens.settings import ScoringSettings
from viewerlens.sources.tables import SourceTables, load_tables

CH, GM = "twitch_channel_id", "twitch_game_id"


def trailing_window(peeks: DataFrame, s: ScoringSettings) -> DataFrame:
    """Window A: samples at or after ``as_of - window_days`` 00:00, no upper bound."""
    return peeks.where(since("pulled_at", s.window_a_start))


def channel_game_base(t: SourceTables, s: ScoringSettings) -> DataFrame:
    """Window A by ``(channel id, game id)``: samples, viewer_n, viewer_sum (NULL game ids form a group).

    Reads the daily rollup when the inputs carry one: window A starts at
    midnight, so whole days sum to the same figures.
    """
    if t.base is not None:
        return t.base
    if t.daily is not None:
        return (t.daily.where(F.col("day") >= F.lit(s.window_a_start)).groupBy(CH, GM).agg(
            F.sum("samples").alias("samples"), F.sum("viewer_n").alias("viewer_n"),
            F.sum("viewer_sum").alias("viewer_sum")))
    return trailing_window(t.stream_peeks, s).groupBy(CH, GM).agg(
        F.count(F.lit(1)).alias("samples"),
        F.count("viewers").alias("viewer_n"),
        F.sum("viewers").alias("viewer_sum"))


def window_a_scanned(t: SourceTables, s: ScoringSettings) -> SourceTables:
    """The inputs with window A aggregated and kept, so that a run's many uses of it scan the samples once."""
    if t.base is not None or t.daily is not None:
        return t
    return t.replace(base=kept(channel_game_base(t, s), "window_a"))


def title_set_flags(games: DataFrame, title_sets: DataFrame, s: ScoringSettings) -> DataFrame:
    """Per game: ``is_shooter`` / ``is_nongaming`` by exact title membership; NULL titles are in no set."""
    sets = title_sets.where(F.col("title").isNotNull()).groupBy("title").agg(
        F.max(F.col("set_name") == F.lit(s.shooter_set)).alias("is_shooter"),
        F.max(F.col("set_name") == F.lit(s.nongaming_set)).alias("is_nongaming"))
    return (games.join(sets, "title", "left")
            .select(GM, "title",
                    F.coalesce(F.col("is_shooter"), F.lit(False)).alias("is_shooter"),
                    F.coalesce(F.col("is_nongaming"), F.lit(False)).alias("is_nongaming")))


def channel_game_activity(t: SourceTables, s: ScoringSettings) -> DataFrame:
    """Per (channel, game): average viewers, airtime hours and fractional hours watched.

    Left joins keep samples of unknown or NULL game and channel ids.
    """
    base = channel_game_base(t, s)
    acv = ratio("viewer_sum", "viewer_n")
    airtime = hours("samples", s.samples_per_hour)
    return (base.join(t.games, GM, "left")
            .join(t.channels, CH, "left")
            .select(CH, "name", F.col("language").alias("lang"), GM, "title",
                    acv.alias("acv"), airtime.alias("airtime"), (airtime * acv).alias("hours_watched")))


def _known_channels(channels: DataFrame) -> DataFrame:
    return channels.where(F.col("name").isNotNull() & F.col("language").isNotNull())


def eligible_channels(t: SourceTables, s: ScoringSettings) -> DataFrame:
    """Channels with more than ``min_airtime_hours`` of window-A airtime and a known name and language."""
    per_channel = channel_game_base(t, s).groupBy(CH).agg(F.sum("samples").alias("samples"))
    return (per_channel.where(F.col("samples") > s.min_airtime_samples)
            .join(_known_channels(t.channels), CH)
            .select(CH, "name", F.col("language").alias("lang"), "samples"))


def content_mix_detail(t: SourceTables, s: ScoringSettings) -> DataFrame:
    """Content mix with the integer sample counts behind the airtime shares.

    Hours watched per (channel, game) group are ``samples / 6 * mean viewers``;
    airtime shares are ratios of sample counts, so shares of exactly 20% or 50%
    are exact.
    """
    base = channel_game_base(t, s)
    flags = title_set_flags(t.games, t.title_sets, s).select(GM, "is_shooter", "is_nongaming")
    g = base.join(flags, GM, "left")
    hw = hours("samples", s.samples_per_hour) * ratio("viewer_sum", "viewer_n")
    shooter = F.coalesce(F.col("is_shooter"), F.lit(False))
    nongaming = F.coalesce(F.col("is_nongaming"), F.lit(False))
    per_channel = g.groupBy(CH).agg(
        F.sum("samples").alias("all_samples"),
        F.sum(F.when(shooter, F.col("samples")).otherwise(0)).alias("shooter_samples"),
        F.sum(F.when(nongaming, F.col("samples")).otherwise(0)).alias("nongaming_samples"),
        F.coalesce(F.sum(hw), F.lit(0.0)).alias("total_hw"),
        F.coalesce(F.sum(F.when(shooter, hw)), F.lit(0.0)).alias("shooter_hw"),
        F.coalesce(F.sum(F.when(nongaming, hw)), F.lit(0.0)).alias("nongaming_hw"))
    per_channel = per_channel.where(F.col("all_samples") > s.min_airtime_samples)
    joined = per_channel.join(_known_channels(t.channels), CH)
    sph = s.samples_per_hour
    pct_shooter = ratio("shooter_hw", "total_hw")
    pct_shooter_airtime = ratio("shooter_samples", "all_samples")
    return joined.select(
        CH, "name", F.col("language").alias("lang"),
        hours("nongaming_samples", sph).alias("nongaming_airtime"),
        hours("shooter_samples", sph).alias("shooter_airtime"),
        "nongaming_hw", "shooter_hw",
        hours("all_samples", sph).alias("total_airtime"),
        "total_hw",
        pct_shooter.alias("pct_shooter"),
        (F.lit(1.0) - pct_shooter).alias("pct_nonshooter"),
        ratio("nongaming_hw", "total_hw").alias("pct_non_gaming"),
        pct_shooter_airtime.alias("pct_shooter_airtime"),
        (F.lit(1.0) - pct_shooter_airtime).alias("pct_nonshooter_airtime"),
        "shooter_samples", "all_samples")


CONTENT_MIX_COLUMNS = [
    CH, "name", "lang", "nongaming_airtime", "shooter_airtime", "nongaming_hw", "shooter_hw",
    "total_airtime", "total_hw", "pct_shooter", "pct_nonshooter", "pct_non_gaming",
    "pct_shooter_airtime", "pct_nonshooter_airtime",
]


def content_mix(t: SourceTables, s: ScoringSettings) -> DataFrame:
    """Per eligible channel: airtime and hours watched in total, on shooter and on non-gaming titles."""
    return content_mix_detail(t, s).select(*CONTENT_MIX_COLUMNS)


def shooter_segments(t: SourceTables, s: ScoringSettings) -> DataFrame:
    """Each eligible channel's segment by its share of airtime on shooter titles."""
    mix = content_mix_detail(t, s)
    return mix.select(CH, "pct_shooter_airtime",
                      shooter_segment("shooter_samples", "all_samples", s.shooter_cuts).alias("shooter_group"))


def channel_acv(t: SourceTables, s: ScoringSettings) -> DataFrame:
    """Average concurrent viewers per channel id over window A, outliers included, no joins."""
    return channel_game_base(t, s).groupBy(CH).agg(
        ratio(F.sum("viewer_sum"), F.sum("viewer_n")).alias("acv"))


def game_hours(t: SourceTables, s: ScoringSettings) -> DataFrame:
    """Hours watched per (channel, game) for known channels and games; whole hours by default."""
    base = channel_game_base(t, s)
    hw = (trunc_div("viewer_sum", s.samples_per_hour) if s.truncate_hours
          else F.col("viewer_sum") / F.lit(float(s.samples_per_hour)))
    return (base.join(t.games, GM).join(t.channels, CH)
            .select(CH, GM, "name", "title", "samples", "viewer_sum", hw.alias("hours_watched")))


def game_shares(t: SourceTables, s: ScoringSettings) -> DataFrame:
    """Each game's share of its channel's hours watched (NULL-title games in the denominator), titled rows only."""
    shares = with_share_of_group(game_hours(t, s), [CH], "hours_watched", "percentage_played")
    return (shares.where(F.col("title").isNotNull())
            .select(CH, GM, "name", "title", "hours_watched", "percentage_played",
                    (F.col("percentage_played") * F.col("percentage_played")).alias("percentage_played_sq")))


def game_variety(t: SourceTables, s: ScoringSettings) -> DataFrame:
    """Per channel id: one minus the Herfindahl index of hours across titled games, and its label."""
    titled = game_hours(t, s).where(F.col("title").isNotNull())
    per = titled.groupBy(CH, "name").agg(
        F.count(F.lit(1)).alias("games"),
        one_minus_hhi_of_values("hours_watched").alias("variety_game_score"))
    return per.select(CH, "name", "games", "variety_game_score",
                      variety_label("variety_game_score", s.variety_cuts).alias("variety_cat"))


# -- runners: (spark, base_dir) -> DataFrame with the default settings -----------------

def trailing_window_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return trailing_window(load_tables(spark, base_dir).stream_peeks, ScoringSettings())


def channel_game_activity_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return channel_game_activity(load_tables(spark, base_dir), ScoringSettings())


def eligible_channels_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return eligible_channels(load_tables(spark, base_dir), ScoringSettings())


def content_mix_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return content_mix(load_tables(spark, base_dir), ScoringSettings())


def shooter_segments_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return shooter_segments(load_tables(spark, base_dir), ScoringSettings())


def channel_acv_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return channel_acv(load_tables(spark, base_dir), ScoringSettings())


def title_set_flags_query(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return title_set_flags(t.games, t.title_sets, ScoringSettings())


def game_hours_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return game_hours(load_tables(spark, base_dir), ScoringSettings())


def game_shares_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return game_shares(load_tables(spark, base_dir), ScoringSettings())


def game_variety_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return game_variety(load_tables(spark, base_dir), ScoringSettings())


# -- reference SQL (DuckDB, tables as views under their own names, as_of 2024-04-01) ----

TRAILING_WINDOW_SQL = """
SELECT * FROM stream_peeks WHERE pulled_at >= TIMESTAMP '2024-01-02 00:00:00'
"""

CHANNEL_GAME_ACTIVITY_SQL = """
WITH b AS (
  SELECT twitch_channel_id, twitch_game_id, count(*) AS n, avg(viewers) AS acv
  FROM stream_peeks WHERE pulled_at >= TIMESTAMP '2024-01-02 00:00:00'
  GROUP BY twitch_channel_id, twitch_game_id)
SELECT b.twitch_channel_id, c.name, c.language AS lang, b.twitch_game_id, g.title, b.acv,
       b.n::DOUBLE / 6 AS airtime, b.n::DOUBLE / 6 * b.acv AS hours_watched
FROM b LEFT JOIN games g ON g.twitch_game_id = b.twitch_game_id
       LEFT JOIN channels c ON c.twitch_channel_id = b.twitch_channel_id
"""

ELIGIBLE_CHANNELS_SQL = """
SELECT c.twitch_channel_id, c.name, c.language AS lang, p.samples
FROM (SELECT twitch_channel_id, count(*) AS samples FROM stream_peeks
      WHERE pulled_at >= TIMESTAMP '2024-01-02 00:00:00' GROUP BY twitch_channel_id) p
JOIN channels c ON c.twitch_channel_id = p.twitch_channel_id
WHERE c.name IS NOT NULL AND c.language IS NOT NULL AND p.samples > 180
"""

# Per eligible channel, with the integer sample counts behind the airtime shares.
CONTENT_MIX_COUNTS_SQL = """
WITH sets AS (
  SELECT title, bool_or(set_name = 'shooter') AS sh, bool_or(set_name = 'non_gaming') AS ng
  FROM title_sets GROUP BY title),
g AS (
  SELECT p.twitch_channel_id, p.twitch_game_id, count(*) AS n, avg(p.viewers) AS acv,
         coalesce(bool_or(s.sh), false) AS sh, coalesce(bool_or(s.ng), false) AS ng
  FROM stream_peeks p
  LEFT JOIN games gm ON gm.twitch_game_id = p.twitch_game_id
  LEFT JOIN sets s ON s.title = gm.title
  WHERE p.pulled_at >= TIMESTAMP '2024-01-02 00:00:00'
  GROUP BY p.twitch_channel_id, p.twitch_game_id),
c AS (
  SELECT twitch_channel_id,
         sum(n) AS rows_all, sum(CASE WHEN sh THEN n ELSE 0 END) AS rows_sh,
         sum(CASE WHEN ng THEN n ELSE 0 END) AS rows_ng,
         coalesce(sum(n::DOUBLE / 6 * acv), 0) AS total_hw,
         coalesce(sum(CASE WHEN sh THEN n::DOUBLE / 6 * acv END), 0) AS shooter_hw,
         coalesce(sum(CASE WHEN ng THEN n::DOUBLE / 6 * acv END), 0) AS nongaming_hw
  FROM g GROUP BY twitch_channel_id)
SELECT c.twitch_channel_id, ch.name, ch.language AS lang,
       rows_ng::DOUBLE / 6 AS nongaming_airtime, rows_sh::DOUBLE / 6 AS shooter_airtime,
       nongaming_hw, shooter_hw, rows_all::DOUBLE / 6 AS total_airtime, total_hw,
       CASE WHEN total_hw <> 0 THEN shooter_hw / total_hw END AS pct_shooter,
       1 - CASE WHEN total_hw <> 0 THEN shooter_hw / total_hw END AS pct_nonshooter,
       CASE WHEN total_hw <> 0 THEN nongaming_hw / total_hw END AS pct_non_gaming,
       rows_sh::DOUBLE / rows_all AS pct_shooter_airtime,
       1 - rows_sh::DOUBLE / rows_all AS pct_nonshooter_airtime,
       rows_sh, rows_all
FROM c JOIN channels ch ON ch.twitch_channel_id = c.twitch_channel_id
WHERE ch.name IS NOT NULL AND ch.language IS NOT NULL AND rows_all > 180
"""

CONTENT_MIX_SQL = f"""
SELECT * EXCLUDE (rows_sh, rows_all) FROM ({CONTENT_MIX_COUNTS_SQL}) m
"""

SHOOTER_GROUP_CASE = """
CASE WHEN rows_sh = 0 THEN 'never_played_shooter'
     WHEN rows_sh * 5 >= rows_all AND rows_sh * 2 <= rows_all THEN 'enthusiast_2050'
     WHEN rows_sh * 2 > rows_all THEN 'shooter50plus'
     WHEN rows_sh * 10000 >= rows_all THEN 'nonshooter1to20' END
"""

SHOOTER_SEGMENTS_SQL = f"""
SELECT twitch_channel_id, pct_shooter_airtime, {SHOOTER_GROUP_CASE} AS shooter_group
FROM ({CONTENT_MIX_COUNTS_SQL}) m
"""

CHANNEL_ACV_SQL = """
SELECT twitch_channel_id, avg(viewers) AS acv FROM stream_peeks
WHERE pulled_at >= TIMESTAMP '2024-01-02 00:00:00' GROUP BY twitch_channel_id
"""

TITLE_SET_FLAGS_SQL = """
SELECT g.twitch_game_id, g.title,
       EXISTS (SELECT 1 FROM title_sets t WHERE t.title = g.title AND t.set_name = 'shooter') AS is_shooter,
       EXISTS (SELECT 1 FROM title_sets t WHERE t.title = g.title AND t.set_name = 'non_gaming') AS is_nongaming
FROM games g
"""

GAME_HOURS_SQL = """
SELECT p.twitch_channel_id, p.twitch_game_id, any_value(c.name) AS name, any_value(g.title) AS title,
       count(*) AS samples, CAST(sum(p.viewers) AS BIGINT) AS viewer_sum,
       CASE WHEN sum(p.viewers) >= 0 THEN CAST(sum(p.viewers) AS BIGINT) // 6
            ELSE -((-CAST(sum(p.viewers) AS BIGINT)) // 6) END AS hours_watched
FROM stream_peeks p
JOIN channels c ON c.twitch_channel_id = p.twitch_channel_id
JOIN games g ON g.twitch_game_id = p.twitch_game_id
WHERE p.pulled_at >= TIMESTAMP '2024-01-02 00:00:00'
GROUP BY p.twitch_channel_id, p.twitch_game_id
"""

GAME_SHARES_SQL = f"""
SELECT twitch_channel_id, twitch_game_id, name, title, hours_watched, pp AS percentage_played,
       pp * pp AS percentage_played_sq
FROM (SELECT *, hours_watched / NULLIF(sum(hours_watched) OVER (PARTITION BY twitch_channel_id), 0) AS pp
      FROM ({GAME_HOURS_SQL}) h) s
WHERE title IS NOT NULL
"""

VARIETY_CAT_CASE = """
CASE WHEN {v} IS NULL THEN 'Unknown' WHEN {v} > 0.75 THEN 'Very Variety'
     WHEN {v} > 0.5 THEN 'Moderate Variety' WHEN {v} > 0.25 THEN 'Mostly One Category'
     ELSE 'One Category' END
"""

GAME_VARIETY_SQL = f"""
WITH t AS (
  SELECT *, sum(hours_watched) OVER (PARTITION BY twitch_channel_id) AS H
  FROM ({GAME_HOURS_SQL}) h WHERE title IS NOT NULL),
v AS (
  SELECT twitch_channel_id, any_value(name) AS name, count(*) AS games,
         CASE WHEN any_value(H) IS NULL OR any_value(H) = 0 THEN 1.0
              ELSE 1 - sum((hours_watched::DOUBLE / H) ^ 2) END AS variety_game_score
  FROM t GROUP BY twitch_channel_id)
SELECT twitch_channel_id, name, games, variety_game_score::DOUBLE AS variety_game_score,
       {VARIETY_CAT_CASE.format(v='variety_game_score')} AS variety_cat
FROM v
"""
