"""Live sessions and game switches, from each channel's ordered sample instants.

Instants are the distinct ``pulled_at`` values of a channel. Ordering work is
bucketed by day (see ``operators.sequence``), so a channel live around the
clock is spread over one task per day rather than one task in all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewerlens.functions.arith import ratio
from viewerlens.operators.sequence import session_start, with_gap_sessions, with_previous
from viewerlens.plans.activity import CH, GM, trailing_window
from viewerlens.plans.common import query_runner
from viewerlens.plans.variety import genre_lookup
from viewerlens.settings import ScoringSettings
from viewerlens.sources.tables import SourceTables



def _day() -> F.Column:
    return F.to_date("pulled_at")


def stretches_of(peeks: DataFrame, gap_minutes: int) -> DataFrame:
    """Per channel, day, run of samples without a longer gap, and game: first and last instant, and figures.

    The samples move once, to their channel's day; the far fewer stretches are all that later steps need.
    """
    day = Window.partitionBy(CH, "_day").orderBy("pulled_at")
    start = session_start("pulled_at", "pulled_at", F.make_dt_interval(mins=F.lit(gap_minutes)), day)
    runs = (peeks.select(CH, GM, "viewers", "pulled_at").withColumn("_day", _day()).withColumn("_start", start)
            .withColumn("_run", F.max("_start").over(day.rowsBetween(Window.unboundedPreceding, 0))))
    return runs.groupBy(CH, "_day", "_run", GM).agg(
        F.min("pulled_at").alias("first_at"), F.max("pulled_at").alias("last_at"), F.count(F.lit(1)).alias("samples"),
        F.sum("viewers").alias("_vs"), F.count("viewers").alias("_vn"), F.max("viewers").alias("_peak")).drop("_day", "_run")


def sessions_of_stretches(stretches: DataFrame, gap_minutes: int) -> DataFrame:
    """Sessions from stretches, which may overlap: gaps of more than ``gap_minutes`` between them split sessions."""
    cut = with_gap_sessions(stretches, [CH], "first_at", gap_minutes * 60, F.to_date("first_at"), alias="started_at", until="last_at")
    games = cut.groupBy(CH, "started_at", GM).agg(
        F.max("last_at").alias("last_at"), F.sum("samples").alias("samples"), F.sum("_vs").alias("_vs"),
        F.sum("_vn").alias("_vn"), F.max("_peak").alias("_peak"))
    return games.groupBy(CH, "started_at").agg(
        F.max("last_at").alias("ended_at"), F.sum("samples").alias("samples"),
        ratio(F.sum("_vs"), F.sum("_vn")).alias("avg_viewers"), F.max("_peak").alias("peak_viewers"), F.count(GM).alias("games"))


def sessions_of(peeks: DataFrame, gap_minutes: int) -> DataFrame:
    """One row per live session of each channel."""
    return sessions_of_stretches(stretches_of(peeks, gap_minutes), gap_minutes)


def live_sessions(t: SourceTables, s: ScoringSettings) -> DataFrame:
    """Each channel's live sessions over all samples."""
    return sessions_of(t.stream_peeks, s.session_gap_minutes)


def instants_with_previous(t: SourceTables, s: ScoringSettings) -> DataFrame:
    """Window-A instants (least game and viewers per channel instant) with the previous instant's values.

    Adds ``switch``: the previous instant is at most ``session_gap_minutes``
    earlier and shows another game.
    """
    w = trailing_window(t.stream_peeks, s).where(F.col(GM).isNotNull() & F.col("viewers").isNotNull())
    inst = w.groupBy(CH, "pulled_at").agg(F.min(GM).alias(GM), F.min("viewers").alias("viewers"))
    p = with_previous(inst, [CH], "pulled_at", [GM, "viewers"], _day())
    close = F.col("pulled_at") - F.col("prev_pulled_at") <= F.make_dt_interval(mins=F.lit(s.session_gap_minutes))
    return p.withColumn("switch", F.col("prev_pulled_at").isNotNull() & close & (F.col(GM) != F.col(f"prev_{GM}")))


def game_switches(t: SourceTables, s: ScoringSettings) -> DataFrame:
    """Per channel over window A: game changes between consecutive close instants and the audience ratio."""
    p = instants_with_previous(t, s)
    ratio_after = F.when(F.col("switch") & (F.col("prev_viewers") > 0), F.col("viewers") / F.col("prev_viewers"))
    return p.groupBy(CH).agg(
        F.count(F.lit(1)).alias("instants"), F.count(F.when(F.col("switch"), 1)).alias("switches"),
        F.avg(ratio_after).alias("mean_ratio"), F.count_distinct(GM).alias("games"))


def channel_switch_retention(t: SourceTables, s: ScoringSettings) -> DataFrame:
    """Per channel and genre switched to: how much of the audience follows the channel into that genre.

    Over window-A switches with viewers before the switch: switches, retained =
    share of switches after which viewers did not drop, and median_ratio = the
    interpolated median of viewers after / before. The genre is that of the
    game switched to (a title with two genres counts in both).
    """
    ev = instants_with_previous(t, s).where(F.col("switch") & (F.col("prev_viewers") > 0))
    ev = ev.join(t.games, GM).join(genre_lookup(t.game_genres), "title")
    r = F.col("viewers") / F.col("prev_viewers")
    return ev.groupBy(CH, "genre").agg(
        F.count(F.lit(1)).alias("switches"),
        F.avg((F.col("viewers") >= F.col("prev_viewers")).cast("double")).alias("retained"),
        F.percentile(r, F.lit(0.5)).alias("median_ratio"))


live_sessions_query = query_runner(live_sessions)
game_switches_query = query_runner(game_switches)
channel_switch_retention_query = query_runner(channel_switch_retention)


# -- reference SQL (DuckDB, tables as views under their own names, as_of 2024-04-01) ----

LIVE_SESSIONS_SQL = """
WITH i AS (SELECT DISTINCT twitch_channel_id, pulled_at FROM stream_peeks),
f AS (SELECT *, CASE WHEN lag(pulled_at) OVER w IS NULL OR pulled_at - lag(pulled_at) OVER w > INTERVAL 30 MINUTE
                     THEN 1 ELSE 0 END AS st
      FROM i WINDOW w AS (PARTITION BY twitch_channel_id ORDER BY pulled_at)),
s AS (SELECT *, sum(st) OVER (PARTITION BY twitch_channel_id ORDER BY pulled_at) AS sid FROM f),
b AS (SELECT s.twitch_channel_id, s.sid, min(s.pulled_at) OVER (PARTITION BY s.twitch_channel_id, s.sid) AS started_at,
             s.pulled_at FROM s)
SELECT b.twitch_channel_id, b.started_at, max(p.pulled_at) AS ended_at, count(*) AS samples,
       avg(p.viewers) AS avg_viewers, max(p.viewers) AS peak_viewers, count(DISTINCT p.twitch_game_id) AS games
FROM stream_peeks p JOIN b ON b.twitch_channel_id = p.twitch_channel_id AND b.pulled_at = p.pulled_at
GROUP BY b.twitch_channel_id, b.started_at
"""

GAME_SWITCHES_SQL = """
WITH i AS (
  SELECT twitch_channel_id, pulled_at, min(twitch_game_id) AS g, min(viewers) AS v FROM stream_peeks
  WHERE pulled_at >= TIMESTAMP '2024-01-02 00:00:00' AND twitch_game_id IS NOT NULL AND viewers IS NOT NULL
  GROUP BY ALL),
l AS (SELECT *, lag(pulled_at) OVER w AS pt, lag(g) OVER w AS pg, lag(v) OVER w AS pv FROM i
      WINDOW w AS (PARTITION BY twitch_channel_id ORDER BY pulled_at)),
x AS (SELECT *, pt IS NOT NULL AND pulled_at - pt <= INTERVAL 30 MINUTE AND g <> pg AS sw FROM l)
SELECT twitch_channel_id, count(*) AS instants, count(*) FILTER (WHERE sw) AS switches,
       avg(CASE WHEN sw AND pv > 0 THEN v::DOUBLE / pv END) AS mean_ratio, count(DISTINCT g) AS games
FROM x GROUP BY twitch_channel_id
"""

CHANNEL_SWITCH_RETENTION_SQL = """
WITH i AS (
  SELECT twitch_channel_id, pulled_at, min(twitch_game_id) AS g, min(viewers) AS v FROM stream_peeks
  WHERE pulled_at >= TIMESTAMP '2024-01-02 00:00:00' AND twitch_game_id IS NOT NULL AND viewers IS NOT NULL
  GROUP BY ALL),
l AS (SELECT *, lag(pulled_at) OVER w AS pt, lag(g) OVER w AS pg, lag(v) OVER w AS pv FROM i
      WINDOW w AS (PARTITION BY twitch_channel_id ORDER BY pulled_at)),
x AS (SELECT * FROM l WHERE pt IS NOT NULL AND pulled_at - pt <= INTERVAL 30 MINUTE AND g <> pg AND pv > 0)
SELECT x.twitch_channel_id, lk.genre, count(*) AS switches, avg(CASE WHEN v >= pv THEN 1.0 ELSE 0.0 END) AS retained,
       quantile_cont(v::DOUBLE / pv, 0.5) AS median_ratio
FROM x JOIN games gm ON gm.twitch_game_id = x.g
JOIN (SELECT DISTINCT title, genre FROM game_genres WHERE title IS NOT NULL AND genre IS NOT NULL) lk
  ON lk.title = gm.title
GROUP BY x.twitch_channel_id, lk.genre
"""
