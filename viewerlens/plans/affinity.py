"""What channels have in common: games streamed by the same channels, similar channels, and titles to try next.

Titles are exact strings; game ids that share one count as one title, under its least game id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewerlens import schemas
from viewerlens.functions.time import ntz
from viewerlens.operators.neighbours import NeighbourSearch
from viewerlens.operators.ranking import top_k_long
from viewerlens.plans.activity import CH, GM, channel_game_base, eligible_channels, window_a_scanned
from viewerlens.plans.common import query_runner
from viewerlens.session import checkpoint_dir
from viewerlens.settings import ScoringSettings
from viewerlens.sources.tables import SourceTables, read_table


def title_numbers(games: DataFrame) -> DataFrame:
    """``game id, title, title_id`` of all titled games."""
    titled = games.where(F.col("title").isNotNull())
    return titled.select(GM, "title", F.min(GM).over(Window.partitionBy("title")).alias("title_id"))


def shared_titles(streams: DataFrame, per_task: int = 256) -> DataFrame:
    """``a, b, channels``: how many channels stream both titles, from distinct ``channel id, title_id``; a below b.

    A channel's titles are dealt out in parts of about ``per_task``, each of which meets all of them in a
    task of its own, so that a channel with very many titles doesn't hold one task up.
    """
    parts = F.ceil(F.count("*").over(Window.partitionBy(CH)) / per_task).cast("int")
    dealt = streams.withColumn("parts", parts)
    left = dealt.select(CH, F.col("title_id").alias("a"), F.pmod(F.xxhash64("title_id"), F.col("parts")).cast("int").alias("part"))
    right = dealt.select(CH, F.col("title_id").alias("b"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    return left.join(right, [CH, "part"]).where("a < b").groupBy("a", "b").agg(F.count("*").alias("channels"))


def game_affinity(t: SourceTables, s: ScoringSettings) -> DataFrame:
    """Pairs of titles that some channel streams both of, and how much more often than by chance (``lift``)."""
    checkpoint_dir(t.stream_peeks.sparkSession)
    titles = title_numbers(t.games)
    streams = channel_game_base(t, s).join(titles, GM).select(CH, "title_id").distinct().checkpoint(eager=True)
    n = streams.select(CH).distinct().count()
    each = streams.groupBy("title_id").agg(F.count("*").alias("channels")).join(titles.where(F.col(GM) == F.col("title_id")), "title_id")
    side = lambda name: each.select(F.col("title_id").alias(name), F.struct("title", "channels").alias(f"_{name}"))
    # A struct's first field is compared first, here the title, by code points.
    first, second = F.least("_a", "_b"), F.greatest("_a", "_b")
    return (shared_titles(streams).join(side("a"), "a").join(side("b"), "b")
            .select(first["title"].alias("title_a"), second["title"].alias("title_b"), first["channels"].alias("channels_a"),
                    second["channels"].alias("channels_b"), F.col("channels").alias("channels_both"))
            .withColumn("lift", F.col("channels_both") * F.lit(float(n)) / (F.col("channels_a").cast("double") * F.col("channels_b"))))


def similar_channels(t: SourceTables, s: ScoringSettings, search: NeighbourSearch = NeighbourSearch()) -> DataFrame:
    """For every eligible channel, those whose samples are spread over titles most like its own."""
    t = window_a_scanned(t, s)
    mix = (t.base.join(title_numbers(t.games), GM).join(eligible_channels(t, s).select(CH), CH)
           .groupBy(CH, "title_id").agg(F.sum("samples").cast("double").alias("samples")))
    vectors = mix.groupBy(F.col(CH).alias("id")).agg(F.array_sort(F.collect_list(F.struct("title_id", "samples"))).alias("_mix"))
    near = search.nearest(vectors.select("id", F.col("_mix.title_id").alias("items"), F.col("_mix.samples").alias("weights")))
    return near.select(F.col("id").alias(CH), "rank", F.col("other").alias("similar_channel_id"), "similarity")


def next_titles(peeks: DataFrame, games: DataFrame, until: dt.date, k: int = 10, related: int = 200, sent: int = 4_000_000) -> DataFrame:
    """For each channel, the ``k`` titles it is likeliest to take up, of those it hasn't streamed before ``until``.

    A title counts by how closely it goes with each of the channel's titles: channels with both over the root of
    the product of each one's channels. Each title speaks for its ``related`` closest ones. Where these give a
    channel fewer than ``k``, the titles with the most channels follow. Up to ``sent`` pairs of close titles go to
    every task; the pairs of a larger catalogue are joined by title.
    """
    checkpoint_dir(peeks.sparkSession)
    titles = title_numbers(games)
    streams = (peeks.where(F.col("pulled_at") < ntz(until)).select(CH, GM).distinct()
               .join(titles, GM).select(CH, "title_id").distinct().checkpoint(eager=True))
    each = streams.groupBy("title_id").agg(F.count("*").alias("n"))
    both = shared_titles(streams)
    both = both.select("a", "b", "channels").unionByName(both.select(F.col("b").alias("a"), F.col("a").alias("b"), "channels"))
    close = both.join(each.withColumnsRenamed({"title_id": "a", "n": "n_a"}), "a").join(each.withColumnsRenamed({"title_id": "b", "n": "n_b"}), "b")
    close = top_k_long(close.withColumn("weight", F.col("channels") / F.sqrt(F.col("n_a").cast("double") * F.col("n_b"))), ["a"], "b", "weight", related)
    # Every title is closest to itself, which marks those that a channel has streamed already.
    own = each.select("title_id", F.col("title_id").alias("b"), F.lit(0).cast("long").alias("weight"))
    # Whole numbers add up to the same score in any order; its last digits, where their rounding shows, are dropped, so that ties stay ties.
    close = close.select(F.col("a").alias("title_id"), "b", (F.col("weight") * 2.0 ** 40).cast("long").alias("weight")).unionByName(own).checkpoint(eager=True)
    if close.count() <= sent:
        # Channels stay whole where they are, so that none of the scores they add up has to move.
        whole = streams.repartition(int(peeks.sparkSession.conf.get("spark.sql.shuffle.partitions")), CH)
        scored = whole.join(F.broadcast(close), "title_id")
    else:
        scored = streams.join(close, "title_id")
    scores = (scored.groupBy(CH, "b").agg(F.round(F.sum("weight") / 1024).alias("score"), F.bool_or(F.col("title_id") == F.col("b")).alias("streamed"))
              .where(~F.col("streamed")).select(CH, F.col("b").alias("title_id"), "score"))
    best = top_k_long(scores, [CH], "title_id", "score", k).groupBy(CH).agg(
        F.array_sort(F.collect_list(F.struct("rank", "title_id"))).alias("_best")).select(CH, F.col("_best.title_id").alias("best"))
    # One entry for each title of the catalogue.
    common = each.agg(F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("n"), "title_id"))).alias("_all")).select("_all.title_id").scalar()
    known = streams.groupBy(CH).agg(F.collect_list("title_id").alias("known")).join(best, CH, "left")
    found = F.coalesce("best", F.array().cast("array<long>"))
    filled = F.when(F.size(found) < k, F.slice(F.concat(found, F.array_except(common, F.concat(found, "known"))), 1, k)).otherwise(found)
    return (known.select(CH, F.posexplode(filled).alias("rank", "title_id")).join(titles.where(F.col(GM) == F.col("title_id")), "title_id")
            .select(CH, (F.col("rank") + 1).alias("rank"), "title"))


game_affinity_query = query_runner(game_affinity)
similar_channels_query = query_runner(similar_channels)


def next_titles_query(spark: SparkSession, base_dir: str) -> DataFrame:
    peeks = spark.read.schema(schemas.STREAM_PEEKS).parquet(f"{base_dir.rstrip('/')}/specialist_peeks.parquet")
    return next_titles(peeks, read_table(spark, base_dir, "games"), dt.date(2023, 11, 18))


GAME_AFFINITY_SQL = """
WITH s AS (SELECT DISTINCT twitch_channel_id AS c, title FROM stream_peeks JOIN games USING (twitch_game_id)
           WHERE pulled_at >= TIMESTAMP '2024-01-02' AND title IS NOT NULL),
n AS (SELECT title, count(*) AS channels FROM s GROUP BY 1),
b AS (SELECT x.title AS title_a, y.title AS title_b, count(*) AS channels_both
      FROM s x JOIN s y ON x.c = y.c AND x.title < y.title GROUP BY ALL)
SELECT b.*, p.channels AS channels_a, q.channels AS channels_b,
       channels_both * (SELECT count(DISTINCT c) FROM s)::DOUBLE / (p.channels * q.channels) AS lift
FROM b JOIN n p ON p.title = title_a JOIN n q ON q.title = title_b
"""
