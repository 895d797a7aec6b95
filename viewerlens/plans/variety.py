"""Variety: how spread is a channel's content across games and genres?

Game side: each game id's share of the channel id's titled hours (NULL-title
games count in the denominator), squared per game id, summed per name;
variety is one minus that Herfindahl index. Genre side: the share of each
genre-mapped row in the channel id's genre-mapped hours, summed per name and
genre; the genre Herfindahl index is *not* inverted (high means concentrated).
Scores and ranks are keyed by channel name, so ids sharing a name pool.

All frames here are at the (channel, game) grain or coarser, far smaller than
the samples; the windows are partitioned by channel id or name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewerlens.functions.labels import variety_label
from viewerlens.operators.ranking import top_k_wide
from viewerlens.operators.shares import herfindahl, with_share_of_group
from viewerlens.plans.activity import CH, GAME_SHARES_SQL, VARIETY_CAT_CASE, game_shares
from viewerlens.plans.common import join_null_safe, query_runner
from viewerlens.settings import ScoringSettings
from viewerlens.sources.tables import SourceTables


def genre_lookup(game_genres: DataFrame) -> DataFrame:
    """Distinct ``(title, genre)`` pairs with both present; strings kept exactly."""
    return (game_genres.where(F.col("title").isNotNull() & F.col("genre").isNotNull())
            .select("title", "genre").distinct())


def genre_rows(shares: DataFrame, lookup: DataFrame) -> DataFrame:
    """Game-share rows matched to their genres, each with its share of the channel id's mapped hours."""
    mapped = shares.join(lookup, "title")
    return with_share_of_group(mapped, [CH], "hours_watched", "genre_share")


def genre_shares_of(shares: DataFrame, lookup: DataFrame) -> DataFrame:
    return (genre_rows(shares, lookup).groupBy("name", "genre")
            .agg(F.coalesce(F.sum("genre_share"), F.lit(0.0)).alias("genre_percentage_played")))


def genre_shares(t: SourceTables, s: ScoringSettings) -> DataFrame:
    """Per (name, genre): summed share of the channel ids' genre-mapped hours."""
    return genre_shares_of(game_shares(t, s), genre_lookup(t.game_genres))


def genre_concentration_of(gshares: DataFrame) -> DataFrame:
    g = F.col("genre_percentage_played")
    return gshares.groupBy("name").agg(
        F.count_distinct("genre").alias("genres"),
        F.coalesce(F.sum(g * g), F.lit(0.0)).alias("variety_genre_score"))


def genre_concentration(t: SourceTables, s: ScoringSettings) -> DataFrame:
    """Per name: Herfindahl index of hours across genres, and the number of genres."""
    return genre_concentration_of(genre_shares(t, s))


def top_genres_of(gshares: DataFrame, k: int) -> DataFrame:
    return top_k_wide(gshares, ["name"], "genre", "genre_percentage_played", k, "genre_rank_")


def top_genres(t: SourceTables, s: ScoringSettings) -> DataFrame:
    """Per name: the leading genres by share of mapped hours, ties by genre code point."""
    return top_genres_of(genre_shares(t, s), s.top_genres)


def title_shares(shares: DataFrame) -> DataFrame:
    """Per (name, title): summed share of hours; game ids sharing a title form one entry."""
    return shares.groupBy("name", "title").agg(
        F.coalesce(F.sum("percentage_played"), F.lit(0.0)).alias("title_share"))


def top_games_of(shares: DataFrame, k: int) -> DataFrame:
    return top_k_wide(title_shares(shares), ["name"], "title", "title_share", k, "game_rank_")


def top_games(t: SourceTables, s: ScoringSettings) -> DataFrame:
    """Per name: the leading titles by share of hours watched, ties by title code point."""
    return top_games_of(game_shares(t, s), s.top_games)


def variety_scores(t: SourceTables, s: ScoringSettings) -> DataFrame:
    """Per name with a genre-mapped title: game variety, genre concentration, top titles and genres."""
    shares = game_shares(t, s)
    gshares = genre_shares_of(shares, genre_lookup(t.game_genres))
    genre_side = join_null_safe(
        herfindahl(gshares, ["name"], "genre_percentage_played", "variety_genre_score"),
        top_genres_of(gshares, s.top_genres), "name")
    game_side = shares.groupBy("name").agg(
        (F.lit(1.0) - F.coalesce(F.sum("percentage_played_sq"), F.lit(0.0))).alias("variety_game_score"))
    game_ranks = top_games_of(shares, s.top_games)
    out = join_null_safe(join_null_safe(genre_side, game_side, "name", "left"), game_ranks, "name", "left")
    cols = (["name", "variety_game_score"] + [f"game_rank_{i}" for i in range(1, s.top_games + 1)]
            + ["variety_genre_score"] + [f"genre_rank_{i}" for i in range(1, s.top_genres + 1)])
    return out.select(*cols)


def variety_labels(t: SourceTables, s: ScoringSettings) -> DataFrame:
    """Each name's game variety as one of five content-diversity labels."""
    v = variety_scores(t, s)
    return v.select("name", "variety_game_score",
                    variety_label("variety_game_score", s.variety_cuts).alias("variety_cat"))


genre_shares_query = query_runner(genre_shares)
genre_concentration_query = query_runner(genre_concentration)
top_genres_query = query_runner(top_genres)
top_games_query = query_runner(top_games)
variety_scores_query = query_runner(variety_scores)
variety_labels_query = query_runner(variety_labels)


# -- reference SQL (DuckDB, tables as views under their own names, as_of 2024-04-01) ----

GENRE_SHARES_SQL = f"""
WITH lk AS (SELECT DISTINCT title, genre FROM game_genres WHERE title IS NOT NULL AND genre IS NOT NULL),
m AS (
  SELECT gs.name, lk.genre,
         gs.hours_watched / NULLIF(sum(gs.hours_watched) OVER (PARTITION BY gs.twitch_channel_id), 0) AS gshare
  FROM ({GAME_SHARES_SQL}) gs JOIN lk ON lk.title = gs.title)
SELECT name, genre, coalesce(sum(gshare), 0)::DOUBLE AS genre_percentage_played
FROM m GROUP BY name, genre
"""

GENRE_CONCENTRATION_SQL = f"""
SELECT name, count(DISTINCT genre) AS genres,
       sum(genre_percentage_played * genre_percentage_played) AS variety_genre_score
FROM ({GENRE_SHARES_SQL}) g GROUP BY name
"""

TOP_GENRES_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY name ORDER BY genre_percentage_played DESC, genre ASC) AS rn
  FROM ({GENRE_SHARES_SQL}) g)
SELECT name, max(genre) FILTER (WHERE rn = 1) AS genre_rank_1, max(genre) FILTER (WHERE rn = 2) AS genre_rank_2,
       max(genre) FILTER (WHERE rn = 3) AS genre_rank_3
FROM r GROUP BY name
"""

TOP_GAMES_SQL = f"""
WITH t AS (
  SELECT name, title, coalesce(sum(percentage_played), 0) AS share
  FROM ({GAME_SHARES_SQL}) gs GROUP BY name, title),
r AS (SELECT *, row_number() OVER (PARTITION BY name ORDER BY share DESC, title ASC) AS rn FROM t)
SELECT name, {", ".join(f"max(title) FILTER (WHERE rn = {i}) AS game_rank_{i}" for i in range(1, 11))}
FROM r GROUP BY name
"""

VARIETY_SCORES_SQL = f"""
WITH gv AS (
  SELECT name, 1 - coalesce(sum(percentage_played_sq), 0) AS variety_game_score
  FROM ({GAME_SHARES_SQL}) gs GROUP BY name)
SELECT c.name, gv.variety_game_score::DOUBLE AS variety_game_score,
       {", ".join(f"tg.game_rank_{i}" for i in range(1, 11))},
       c.variety_genre_score, tr.genre_rank_1, tr.genre_rank_2, tr.genre_rank_3
FROM ({GENRE_CONCENTRATION_SQL}) c
JOIN ({TOP_GENRES_SQL}) tr ON tr.name IS NOT DISTINCT FROM c.name
LEFT JOIN gv ON gv.name IS NOT DISTINCT FROM c.name
LEFT JOIN ({TOP_GAMES_SQL}) tg ON tg.name IS NOT DISTINCT FROM c.name
"""

VARIETY_LABELS_SQL = f"""
SELECT name, variety_game_score, {VARIETY_CAT_CASE.format(v='variety_game_score')} AS variety_cat
FROM ({VARIETY_SCORES_SQL}) v
"""
