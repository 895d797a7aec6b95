"""Data-quality checks and reports over the samples and dimensions.

They guide upkeep of the lookups (unmapped and colliding titles), watch the
scraper (repeats, conflicts, late rows, orphans) and describe the platform
(leaderboards, daily and weekly activity, the audience curve per slot).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewerlens.functions.arith import hours, ratio
from viewerlens.functions.text import fold
from viewerlens.functions.time import floor_minutes, ntz, week_start
from viewerlens.plans.activity import CH, GM, channel_game_base, trailing_window
from viewerlens.plans.common import query_runner
from viewerlens.plans.variety import genre_lookup
from viewerlens.settings import ScoringSettings
from viewerlens.sources.tables import SourceTables


def _sum_hours(viewer_sum: str, s: ScoringSettings) -> F.Column:
    return F.col(viewer_sum).cast("double") / F.lit(float(s.samples_per_hour))


def unmapped_title_hours(t: SourceTables, s: ScoringSettings) -> DataFrame:
    """Titles watched in window A that the genre lookup lacks, by hours watched."""
    base = channel_game_base(t, s)
    titled = base.join(t.games.where(F.col("title").isNotNull()), GM)
    mapped = genre_lookup(t.game_genres).select("title").distinct()
    unmapped = titled.join(mapped, "title", "left_anti")
    per = unmapped.groupBy("title").agg(
        F.sum("viewer_sum").alias("_vs"),
        F.count_distinct(CH).alias("channels"),
        F.count_distinct(GM).alias("game_ids"))
    folded = mapped.select(fold("title").alias("_f")).distinct().withColumn("_hit", F.lit(True))
    return (per.join(folded, fold(per["title"]) == folded["_f"], "left")
            .select("title", _sum_hours("_vs", s).alias("hours_watched"), "channels", "game_ids",
                    F.coalesce("_hit", F.lit(False)).alias("case_insensitive_match")))


def unknown_games(t: SourceTables, s: ScoringSettings) -> DataFrame:
    """Game ids in the samples that the catalogue lacks, with their traffic."""
    rows = t.stream_peeks.where(F.col(GM).isNotNull()).join(t.games.select(GM), GM, "left_anti")
    return rows.groupBy(GM).agg(
        F.count(F.lit(1)).alias("samples"), F.count_distinct(CH).alias("channels"),
        F.min("pulled_at").alias("first_seen"), F.max("pulled_at").alias("last_seen"))


def _scalar_n(one_row: DataFrame) -> F.Column:
    return one_row.select("n").scalar()


def sample_quality_report(t: SourceTables, s: ScoringSettings) -> DataFrame:
    """One row of scraper health: repeats, conflicts, NULLs, error codes, orphans and late rows."""
    p = t.stream_peeks
    v = F.col("viewers")
    counters = p.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(v.isNull(), 1)).alias("null_viewers"),
        F.count(F.when(v < 0, 1)).alias("negative_viewers"),
        F.count(F.when(F.col(GM).isNull(), 1)).alias("null_game"),
        F.count(F.when(F.col("ingested_at") > F.timestamp_add("HOUR", F.lit(1), F.col("pulled_at")), 1))
        .alias("late_rows"),
        F.count(F.when(F.col("pulled_at") < ntz(s.window_a_start), 1)).alias("before_window"))
    distinct_rows = p.dropDuplicates().agg(F.count(F.lit(1)).alias("n"))
    per_key = p.groupBy(CH, "pulled_at").agg(
        (F.count_distinct(v) + F.max(v.isNull().cast("int"))).alias("values"))
    conflicts = per_key.agg(F.count(F.when(F.col("values") >= 2, 1)).alias("n"))
    per_game = p.where(F.col(GM).isNotNull()).groupBy(GM).agg(F.count(F.lit(1)).alias("n"))
    unknown_game = per_game.join(t.games.select(GM), GM, "left_anti").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"))
    per_channel = p.groupBy(CH).agg(F.count(F.lit(1)).alias("n"))
    unknown_channel = (per_channel.join(t.channels.select(CH), CH, "left_anti")
                       .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n")))
    c = counters.select(F.struct(*counters.columns)).scalar()
    return p.sparkSession.range(1).select(
        c["rows"].alias("rows"),
        (c["rows"] - _scalar_n(distinct_rows)).alias("exact_repeats"),
        _scalar_n(conflicts).alias("conflicting_keys"),
        c["null_viewers"].alias("null_viewers"), c["negative_viewers"].alias("negative_viewers"),
        c["null_game"].alias("null_game"),
        _scalar_n(unknown_game).cast("long").alias("unknown_game"),
        _scalar_n(unknown_channel).cast("long").alias("unknown_channel"),
        c["late_rows"].alias("late_rows"), c["before_window"].alias("before_window"))


def duplicate_readings(t: SourceTables, s: ScoringSettings) -> DataFrame:
    """Channel instants read more than once, with copies and distinct viewer values (NULL is a value)."""
    v = F.col("viewers")
    per = t.stream_peeks.groupBy(CH, "pulled_at").agg(
        F.count(F.lit(1)).alias("copies"),
        (F.count_distinct(v) + F.max(v.isNull().cast("long"))).alias("distinct_viewers"),
        F.min(v).alias("min_viewers"), F.max(v).alias("max_viewers"),
        F.min("ingested_at").alias("first_ingested"), F.max("ingested_at").alias("last_ingested"))
    return per.where(F.col("copies") >= 2)


def shared_name_channels(t: SourceTables, s: ScoringSettings) -> DataFrame:
    """Names held by two or more channel ids, with the count of other names equal after folding."""
    named = t.channels.where(F.col("name").isNotNull())
    per = named.groupBy("name").agg(
        F.count_distinct(CH).alias("ids"), F.min(CH).alias("min_id"), F.max(CH).alias("max_id"))
    twins = (named.select("name").distinct().groupBy(fold("name").alias("_f"))
             .agg((F.count(F.lit(1)) - F.lit(1)).alias("folded_twins")))
    return (per.where(F.col("ids") >= 2).join(twins, fold(per["name"]) == twins["_f"])
            .select("name", "ids", "min_id", "max_id", "folded_twins"))


def title_collisions(t: SourceTables, s: ScoringSettings) -> DataFrame:
    """Catalogue titles that collide after folding, or that several game ids share."""
    g = t.games.where(F.col("title").isNotNull()).withColumn("folded", fold("title"))
    per_title = g.groupBy("folded", "title").agg(F.count(F.lit(1)).alias("_rows"),
                                                  F.count_distinct(GM).alias("_ids"))
    return (per_title.groupBy("folded").agg(
        F.count(F.lit(1)).alias("titles"), F.sum("_rows").alias("_all"), F.sum("_ids").alias("game_ids"),
        F.max(F.col("_ids") >= 2).alias("exact_shared"))
        .where(F.col("_all") >= 2).select("folded", "titles", "game_ids", "exact_shared"))


def title_set_coverage(t: SourceTables, s: ScoringSettings) -> DataFrame:
    """Each configured title: catalogue ids carrying it, its genre, and whether only a folded match exists."""
    sets = t.title_sets.select("title", "set_name").distinct()
    ids = t.games.where(F.col("title").isNotNull()).groupBy("title").agg(F.count(F.lit(1)).alias("game_ids"))
    genre = (t.game_genres.where(F.col("title").isNotNull() & F.col("genre").isNotNull())
             .groupBy("title").agg(F.min("genre").alias("genre")))
    folded = (t.games.where(F.col("title").isNotNull()).select(fold("title").alias("_f")).distinct()
              .withColumn("_near", F.lit(True)))
    out = (sets.join(ids, "title", "left").join(genre, "title", "left")
           .join(folded, fold(sets["title"]) == folded["_f"], "left"))
    game_ids = F.coalesce("game_ids", F.lit(0))
    return out.select("title", "set_name", game_ids.alias("game_ids"), "genre",
                      ((game_ids == 0) & F.coalesce("_near", F.lit(False))).alias("near_match"))


def channel_daily_hours(t: SourceTables, s: ScoringSettings) -> DataFrame:
    """Per channel and calendar day of all samples: samples, airtime, hours watched, viewers, games."""
    per = t.stream_peeks.groupBy(CH, F.to_date("pulled_at").alias("day")).agg(
        F.count(F.lit(1)).alias("samples"), F.sum("viewers").alias("viewer_sum"),
        F.count("viewers").alias("_vn"), F.max("viewers").alias("peak_viewers"),
        F.count_distinct(GM).alias("games"))
    return per.select(CH, "day", "samples", hours("samples", s.samples_per_hour).alias("airtime"),
                      "viewer_sum", _sum_hours("viewer_sum", s).alias("hours_watched"),
                      ratio("viewer_sum", "_vn").alias("avg_viewers"), "peak_viewers", "games")


def _genre_activity(t: SourceTables, s: ScoringSettings) -> DataFrame:
    """Window-A base aggregate rows of known games matched to their genres (a two-genre title in both)."""
    base = channel_game_base(t, s)
    return base.join(t.games, GM).join(genre_lookup(t.game_genres), "title")


def genre_leaderboard(t: SourceTables, s: ScoringSettings) -> DataFrame:
    """Genres ranked by hours watched over window A, with airtime and channels."""
    per = _genre_activity(t, s).groupBy("genre").agg(
        F.sum("viewer_sum").alias("viewer_sum"), F.sum("samples").alias("_n"),
        F.count_distinct(CH).alias("channels"))
    # One row per genre of the lookup, a fixed-size table: a global ranking window is cheap.
    rank = F.row_number().over(Window.orderBy(F.col("hours_watched").desc(), F.col("genre").asc()))
    return (per.withColumn("hours_watched", _sum_hours("viewer_sum", s))
            .select("genre", "viewer_sum", "hours_watched", hours("_n", s.samples_per_hour).alias("airtime"),
                    "channels", rank.cast("int").alias("rank")))


def game_leaderboard(t: SourceTables, s: ScoringSettings, k: int = 50) -> DataFrame:
    """The ``k`` games with the most hours watched over window A."""
    w = trailing_window(t.stream_peeks, s).where(F.col(GM).isNotNull())
    per = w.groupBy(GM).agg(F.sum("viewers").alias("_vs"), F.count(F.lit(1)).alias("_n"),
                           F.count_distinct(CH).alias("channels"), F.max("viewers").alias("peak_viewers"))
    per = per.withColumn("hours_watched", _sum_hours("_vs", s))
    # A distributed top-k: each partition keeps its best k, then k rows are merged.
    top = per.orderBy(F.col("hours_watched").desc_nulls_last(), F.col(GM).asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("hours_watched").desc_nulls_last(), F.col(GM).asc()))
    return (top.join(t.games, GM, "left")
            .select(GM, "title", "hours_watched", hours("_n", s.samples_per_hour).alias("airtime"),
                    "channels", "peak_viewers", rank.cast("int").alias("rank")))


def channel_weekly_trend(t: SourceTables, s: ScoringSettings) -> DataFrame:
    """Per channel and ISO week: samples, hours watched, average viewers and change on the week before."""
    per = t.stream_peeks.groupBy(CH, week_start("pulled_at").alias("week_start")).agg(
        F.count(F.lit(1)).alias("samples"), F.sum("viewers").alias("viewer_sum"),
        F.count("viewers").alias("_vn"))
    per = per.withColumn("avg_viewers", ratio("viewer_sum", "_vn"))
    prev = per.select(CH, F.date_add("week_start", 7).alias("week_start"), F.col("avg_viewers").alias("_prev"))
    return (per.join(prev, [CH, "week_start"], "left")
            .select(CH, "week_start", "samples", "viewer_sum", _sum_hours("viewer_sum", s).alias("hours_watched"),
                    "avg_viewers", (ratio("avg_viewers", "_prev") - F.lit(1.0)).alias("change_pct")))


def language_genre_hours(t: SourceTables, s: ScoringSettings) -> DataFrame:
    """Hours watched per broadcast language and genre over window A, with the genre's share of the language."""
    rows = _genre_activity(t, s).join(t.channels, CH)
    per = rows.groupBy("language", "genre").agg(F.sum("viewer_sum").alias("_vs"),
                                               F.count_distinct(CH).alias("channels"))
    per = per.withColumn("hours_watched", _sum_hours("_vs", s))
    total = F.sum("hours_watched").over(Window.partitionBy("language"))
    return per.select("language", "genre", "hours_watched", "channels", ratio(F.col("hours_watched"), total).alias("share"))


def slot_platform_viewers(t: SourceTables, s: ScoringSettings, minutes: int = 10) -> DataFrame:
    """Concurrent viewers and live channels per sampling slot across the platform."""
    # Most channels have one sample a slot. Counting them up before they move would hold them all in memory
    # for nothing, so they are sorted after it, which serves the slots' figures too.
    first = Window.partitionBy("slot_start", CH).orderBy(F.desc_nulls_last("_v"))
    per_channel = (t.stream_peeks.select(floor_minutes("pulled_at", minutes).alias("slot_start"), CH, F.col("viewers").alias("_v"))
                   .withColumn("_again", F.lag(F.lit(True)).over(first)).where(F.col("_again").isNull()))
    best = F.max(F.when(F.col("_v").isNotNull(), F.struct(F.col("_v"), (-F.col(CH)).alias("_negid"))))
    return per_channel.groupBy("slot_start").agg(
        F.count(F.lit(1)).alias("live_channels"), F.sum("_v").alias("viewers"), best.alias("_best")
    ).select("slot_start", "live_channels", "viewers", (-F.col("_best._negid")).alias("top_channel"))


def peak_viewers(t: SourceTables, s: ScoringSettings) -> DataFrame:
    """Per channel: the highest viewer count, when it was first reached, and the game then."""
    v = F.col("viewers")
    key = F.struct((-v).alias("nv"), F.col("pulled_at").alias("at"), F.col(GM).isNull().alias("nog"),
                   F.col(GM).alias("g"))
    per = t.stream_peeks.groupBy(CH).agg(
        F.min(F.when(v.isNotNull(), key)).alias("_k"), F.count(F.lit(1)).alias("samples"))
    return (per.where(F.col("_k").isNotNull())
            .select(CH, (-F.col("_k.nv")).alias("peak_viewers"), F.col("_k.at").alias("peak_at"),
                    F.col("_k.g").alias("peak_game_id"), "samples"))


def approx_channels_per_game(t: SourceTables, s: ScoringSettings) -> DataFrame:
    """Per game over window A: exact samples and a sketch estimate of distinct channels.

    The HyperLogLog sketch keeps a bounded register array per game however many
    channels stream it, and its sparse form is exact for small counts.
    """
    w = trailing_window(t.stream_peeks, s).where(F.col(GM).isNotNull())
    return w.groupBy(GM).agg(
        F.count(F.lit(1)).alias("samples"),
        F.hll_sketch_estimate(F.hll_sketch_agg(CH, 12)).alias("channels"))


unmapped_title_hours_query = query_runner(unmapped_title_hours)
unknown_games_query = query_runner(unknown_games)
sample_quality_report_query = query_runner(sample_quality_report)
duplicate_readings_query = query_runner(duplicate_readings)
shared_name_channels_query = query_runner(shared_name_channels)
title_collisions_query = query_runner(title_collisions)
title_set_coverage_query = query_runner(title_set_coverage)
channel_daily_hours_query = query_runner(channel_daily_hours)
genre_leaderboard_query = query_runner(genre_leaderboard)
game_leaderboard_query = query_runner(game_leaderboard)
channel_weekly_trend_query = query_runner(channel_weekly_trend)
language_genre_hours_query = query_runner(language_genre_hours)
slot_platform_viewers_query = query_runner(slot_platform_viewers)
peak_viewers_query = query_runner(peak_viewers)
approx_channels_per_game_query = query_runner(approx_channels_per_game)


# -- reference SQL (DuckDB, tables as views under their own names, as_of 2024-04-01) ----

WINDOW_A = "pulled_at >= TIMESTAMP '2024-01-02 00:00:00'"
GENRE_PAIRS = ("(SELECT DISTINCT title, genre FROM game_genres "
               "WHERE title IS NOT NULL AND genre IS NOT NULL)")

UNMAPPED_TITLE_HOURS_SQL = f"""
WITH r AS (
  SELECT g.title, p.twitch_channel_id, p.twitch_game_id, p.viewers FROM stream_peeks p
  JOIN games g ON g.twitch_game_id = p.twitch_game_id
  WHERE p.{WINDOW_A} AND g.title IS NOT NULL
    AND g.title NOT IN (SELECT title FROM {GENRE_PAIRS} lk))
SELECT title, sum(viewers)::DOUBLE / 6 AS hours_watched, count(DISTINCT twitch_channel_id) AS channels,
       count(DISTINCT twitch_game_id) AS game_ids,
       lower(trim(title)) IN (SELECT lower(trim(title)) FROM {GENRE_PAIRS} lk2) AS case_insensitive_match
FROM r GROUP BY title
"""

UNKNOWN_GAMES_SQL = """
SELECT twitch_game_id, count(*) AS samples, count(DISTINCT twitch_channel_id) AS channels,
       min(pulled_at) AS first_seen, max(pulled_at) AS last_seen
FROM stream_peeks
WHERE twitch_game_id IS NOT NULL AND twitch_game_id NOT IN (SELECT twitch_game_id FROM games)
GROUP BY twitch_game_id
"""

SAMPLE_QUALITY_REPORT_SQL = """
SELECT count(*) AS rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM stream_peeks)) AS exact_repeats,
       (SELECT count(*) FROM (SELECT twitch_channel_id, pulled_at FROM stream_peeks
                              GROUP BY ALL HAVING count(DISTINCT coalesce(viewers::VARCHAR, 'null')) >= 2))
         AS conflicting_keys,
       count(*) FILTER (WHERE viewers IS NULL) AS null_viewers,
       count(*) FILTER (WHERE viewers < 0) AS negative_viewers,
       count(*) FILTER (WHERE twitch_game_id IS NULL) AS null_game,
       count(*) FILTER (WHERE twitch_game_id IS NOT NULL
                        AND twitch_game_id NOT IN (SELECT twitch_game_id FROM games)) AS unknown_game,
       count(*) FILTER (WHERE twitch_channel_id NOT IN (SELECT twitch_channel_id FROM channels))
         AS unknown_channel,
       count(*) FILTER (WHERE ingested_at > pulled_at + INTERVAL 1 HOUR) AS late_rows,
       count(*) FILTER (WHERE pulled_at < TIMESTAMP '2024-01-02 00:00:00') AS before_window
FROM stream_peeks
"""

DUPLICATE_READINGS_SQL = """
SELECT twitch_channel_id, pulled_at, count(*) AS copies,
       count(DISTINCT coalesce(viewers::VARCHAR, 'null')) AS distinct_viewers,
       min(viewers) AS min_viewers, max(viewers) AS max_viewers,
       min(ingested_at) AS first_ingested, max(ingested_at) AS last_ingested
FROM stream_peeks GROUP BY twitch_channel_id, pulled_at HAVING count(*) >= 2
"""

SHARED_NAME_CHANNELS_SQL = """
WITH n AS (SELECT DISTINCT name FROM channels WHERE name IS NOT NULL)
SELECT c.name, count(DISTINCT c.twitch_channel_id) AS ids, min(c.twitch_channel_id) AS min_id,
       max(c.twitch_channel_id) AS max_id,
       (SELECT count(*) FROM n WHERE lower(trim(n.name)) = lower(trim(c.name)) AND n.name <> c.name)
         AS folded_twins
FROM channels c WHERE c.name IS NOT NULL
GROUP BY c.name HAVING count(DISTINCT c.twitch_channel_id) >= 2
"""

TITLE_COLLISIONS_SQL = """
WITH g AS (SELECT *, lower(trim(title)) AS folded FROM games WHERE title IS NOT NULL)
SELECT folded, count(DISTINCT title) AS titles, count(DISTINCT twitch_game_id) AS game_ids,
       bool_or(shared) AS exact_shared
FROM (SELECT g.*, count(*) OVER (PARTITION BY title) >= 2 AS shared FROM g) x
GROUP BY folded HAVING count(*) >= 2
"""

TITLE_SET_COVERAGE_SQL = """
SELECT s.title, s.set_name,
       (SELECT count(*) FROM games g WHERE g.title = s.title) AS game_ids,
       (SELECT min(genre) FROM game_genres gg WHERE gg.title = s.title) AS genre,
       (SELECT count(*) FROM games g WHERE g.title = s.title) = 0
         AND EXISTS (SELECT 1 FROM games g WHERE lower(trim(g.title)) = lower(trim(s.title))) AS near_match
FROM (SELECT DISTINCT title, set_name FROM title_sets) s
"""

CHANNEL_DAILY_HOURS_SQL = """
SELECT twitch_channel_id, CAST(pulled_at AS DATE) AS day, count(*) AS samples, count(*)::DOUBLE / 6 AS airtime,
       sum(viewers) AS viewer_sum, sum(viewers)::DOUBLE / 6 AS hours_watched, avg(viewers) AS avg_viewers,
       max(viewers) AS peak_viewers, count(DISTINCT twitch_game_id) AS games
FROM stream_peeks GROUP BY ALL
"""

GENRE_LEADERBOARD_SQL = f"""
WITH r AS (
  SELECT lk.genre, p.twitch_channel_id, p.viewers FROM stream_peeks p
  JOIN games g ON g.twitch_game_id = p.twitch_game_id
  JOIN {GENRE_PAIRS} lk ON lk.title = g.title
  WHERE p.{WINDOW_A}),
a AS (SELECT genre, sum(viewers) AS viewer_sum, sum(viewers)::DOUBLE / 6 AS hours_watched,
             count(*)::DOUBLE / 6 AS airtime, count(DISTINCT twitch_channel_id) AS channels
      FROM r GROUP BY genre)
SELECT *, row_number() OVER (ORDER BY hours_watched DESC, genre ASC)::INTEGER AS rank FROM a
"""

GAME_LEADERBOARD_SQL = f"""
WITH a AS (
  SELECT twitch_game_id, sum(viewers)::DOUBLE / 6 AS hours_watched, count(*)::DOUBLE / 6 AS airtime,
         count(DISTINCT twitch_channel_id) AS channels, max(viewers) AS peak_viewers
  FROM stream_peeks WHERE {WINDOW_A} AND twitch_game_id IS NOT NULL GROUP BY twitch_game_id),
r AS (SELECT a.*, g.title,
             row_number() OVER (ORDER BY hours_watched DESC NULLS LAST, a.twitch_game_id ASC)::INTEGER AS rank
      FROM a LEFT JOIN games g ON g.twitch_game_id = a.twitch_game_id)
SELECT twitch_game_id, title, hours_watched, airtime, channels, peak_viewers, rank FROM r WHERE rank <= 50
"""

CHANNEL_WEEKLY_TREND_SQL = """
WITH w AS (
  SELECT twitch_channel_id, CAST(date_trunc('week', pulled_at) AS DATE) AS week_start, count(*) AS samples,
         sum(viewers) AS viewer_sum, sum(viewers)::DOUBLE / 6 AS hours_watched, avg(viewers) AS avg_viewers
  FROM stream_peeks GROUP BY ALL)
SELECT w.*, CASE WHEN p.avg_viewers <> 0 THEN w.avg_viewers / p.avg_viewers - 1 END AS change_pct
FROM w LEFT JOIN w p ON p.twitch_channel_id = w.twitch_channel_id AND p.week_start = w.week_start - 7
"""

LANGUAGE_GENRE_HOURS_SQL = f"""
WITH r AS (
  SELECT c.language, lk.genre, p.twitch_channel_id, p.viewers FROM stream_peeks p
  JOIN channels c ON c.twitch_channel_id = p.twitch_channel_id
  JOIN games g ON g.twitch_game_id = p.twitch_game_id
  JOIN {GENRE_PAIRS} lk ON lk.title = g.title
  WHERE p.{WINDOW_A}),
a AS (SELECT language, genre, sum(viewers)::DOUBLE / 6 AS hours_watched,
             count(DISTINCT twitch_channel_id) AS channels FROM r GROUP BY ALL)
SELECT *, hours_watched / NULLIF(sum(hours_watched) OVER (PARTITION BY language), 0) AS share FROM a
"""

SLOT_PLATFORM_VIEWERS_SQL = """
WITH c AS (
  SELECT time_bucket(INTERVAL 10 MINUTE, pulled_at) AS slot_start, twitch_channel_id, max(viewers) AS v
  FROM stream_peeks GROUP BY ALL)
SELECT slot_start, count(*) AS live_channels, sum(v) AS viewers,
       arg_min(twitch_channel_id, (-v, twitch_channel_id)) FILTER (WHERE v IS NOT NULL) AS top_channel
FROM c GROUP BY slot_start
"""

PEAK_VIEWERS_SQL = """
WITH m AS (SELECT twitch_channel_id, max(viewers) AS peak_viewers, count(*) AS samples
           FROM stream_peeks GROUP BY twitch_channel_id HAVING count(viewers) > 0),
a AS (SELECT p.twitch_channel_id, min(p.pulled_at) AS peak_at FROM stream_peeks p
      JOIN m ON m.twitch_channel_id = p.twitch_channel_id AND p.viewers = m.peak_viewers GROUP BY 1)
SELECT m.twitch_channel_id, m.peak_viewers, a.peak_at,
       (SELECT min(p.twitch_game_id) FROM stream_peeks p WHERE p.twitch_channel_id = m.twitch_channel_id
          AND p.pulled_at = a.peak_at AND p.viewers = m.peak_viewers) AS peak_game_id,
       m.samples
FROM m JOIN a ON a.twitch_channel_id = m.twitch_channel_id
"""
