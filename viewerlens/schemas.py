"""Declared schemas of the inputs and of the published scorecard."""

from pyspark.sql import types as T

STREAM_PEEKS = T.StructType([
    T.StructField("twitch_channel_id", T.LongType()),
    T.StructField("twitch_game_id", T.LongType()),
    T.StructField("viewers", T.LongType()),
    T.StructField("pulled_at", T.TimestampNTZType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

CHANNELS = T.StructType([
    T.StructField("twitch_channel_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("language", T.StringType()),
])

GAMES = T.StructType([
    T.StructField("twitch_game_id", T.LongType()),
    T.StructField("title", T.StringType()),
])

GAME_GENRES = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("genre", T.StringType()),
])

# The hand-kept genre list as a CSV file: header "Game,Primary Genre".
GENRE_CSV = T.StructType([
    T.StructField("Game", T.StringType()),
    T.StructField("Primary Genre", T.StringType()),
])

TITLE_SETS = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("set_name", T.StringType()),
])

SOURCES = {
    "stream_peeks": STREAM_PEEKS,
    "channels": CHANNELS,
    "games": GAMES,
    "game_genres": GAME_GENRES,
    "title_sets": TITLE_SETS,
}

# Column order of the published scorecard table.
SCORECARD_COLUMNS = [
    "twitch_channel_id", "name", "lang", "acv", "pct_shooter_airtime",
    "genre_rank_1", "game_rank_1", "variety_game_score",
    "final_loyalty_score", "variety_cat", "loyalty_category",
]
