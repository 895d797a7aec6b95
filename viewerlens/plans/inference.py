"""Genre suggestions for catalogue titles the lookup lacks.

A channel's genre profile is the share of its genre-mapped airtime in each
genre over window A. Each channel that streams a title speaks for the genres that
it has more of than the platform does: naive Bayes with the lookup's genre mix as
prior, and with every profile mixed with ``smoothing`` parts of the platform's. A
genre that is merely common gains nothing, so without evidence the suggestion is
the lookup's commonest genre. The confidence is the genre's posterior probability.
Genres outside a channel's profile all lose the same factor, which cancels out, so
no title is paired with every genre.

``genre_inference_accuracy`` checks the method on the mapped titles: each
title is scored from profiles that leave out that title's own airtime, and the
suggestion counts as a hit when it is one of the title's genres. Where the channels
don't do better there than the lookup's commonest genre, they tell nothing about
genres, and the suggestions rest on the lookup's genre mix alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewerlens.plans.activity import CH, GM, channel_game_base
from viewerlens.plans.common import query_runner
from viewerlens.plans.variety import genre_lookup
from viewerlens.settings import ScoringSettings
from viewerlens.sources.tables import SourceTables


def channel_title_airtime(t: SourceTables, s: ScoringSettings) -> DataFrame:
    """Window-A samples per (channel, title) of known, titled games."""
    base = channel_game_base(t, s)
    return (base.join(t.games.where(F.col("title").isNotNull()), GM)
            .groupBy(CH, "title").agg(F.sum("samples").alias("airtime")))


def _genre_airtime(ct: DataFrame, lookup: DataFrame) -> DataFrame:
    return ct.join(lookup, "title").groupBy(CH, "genre").agg(F.sum("airtime").alias("g_air"))


def _best(scores: DataFrame, key: str) -> DataFrame:
    """The likeliest genre of each title; genres without a row have their prior as weight."""
    w = Window.partitionBy(key)
    top = F.max("score").over(w)
    total = F.sum(F.exp(F.col("score") - top)).over(w) + F.exp(-top) * F.greatest(F.lit(0.0), 1 - F.sum("prior").over(w))
    rank = F.row_number().over(w.orderBy(F.col("score").desc(), F.col("genre").asc()))
    return (scores.withColumn("confidence", F.exp(F.col("score") - top) / total).withColumn("_rank", rank).where("_rank = 1")
            .select(key, F.col("genre").alias("suggested_genre"), "confidence"))


def genre_prior(lookup: DataFrame) -> DataFrame:
    """Share of the lookup's (title, genre) pairs in each genre."""
    counts = lookup.groupBy("genre").agg(F.count(F.lit(1)).alias("_n"))
    # One row per genre of the lookup, a fixed-size table: the total needs no partitioning.
    return counts.select("genre", (F.col("_n") / F.sum("_n").over(Window.partitionBy())).alias("prior"))


def _platform_shares(g_air: DataFrame) -> DataFrame:
    """Each genre's mean share in the channels' profiles."""
    share = F.col("g_air") / F.sum("g_air").over(Window.partitionBy(CH))
    per_genre = g_air.withColumn("share", share).groupBy("genre").agg(F.sum("share").alias("_s"))
    return per_genre.select("genre", (F.col("_s") / F.sum("_s").over(Window.partitionBy())).alias("usual"))


def _scores(shares: DataFrame, titles: DataFrame, usual: DataFrame, prior: DataFrame, smoothing: float) -> DataFrame:
    """Log posterior weights from ``shares (title, genre, share)``, a row per channel and genre, and the top prior genre."""
    top_row = prior.orderBy(F.col("prior").desc(), F.col("genre").asc()).limit(1).select("genre").scalar()
    gain = F.log1p(F.col("share") / (F.lit(float(smoothing)) * F.col("usual")))
    evidence = shares.join(usual, "genre").select("title", "genre", gain.alias("gain"))
    fallback = titles.select("title", top_row.alias("genre"), F.lit(0.0).alias("gain"))
    return (evidence.unionByName(fallback).groupBy("title", "genre").agg(F.sum("gain").alias("gain"))
            .join(prior, "genre").select("title", "genre", "prior", (F.col("gain") + F.log("prior")).alias("score")))


def genre_inference(t: SourceTables, s: ScoringSettings, smoothing: float = 1.0) -> DataFrame:
    """Per unmapped title streamed by channels with a genre profile: the suggested genre and confidence."""
    ct = channel_title_airtime(t, s)
    lookup = genre_lookup(t.game_genres)
    g_air = _genre_airtime(ct, lookup)
    profile = g_air.withColumn("share", F.col("g_air") / F.sum("g_air").over(Window.partitionBy(CH)))
    unmapped = ct.join(lookup.select("title").distinct(), "title", "left_anti")
    profiled = unmapped.join(profile.select(CH).distinct(), CH)
    shares = profiled.join(profile, CH).select("title", "genre", "share")
    title_air = profiled.groupBy("title").agg(F.count(F.lit(1)).alias("channels"),
                                              F.sum("airtime").alias("title_air"))
    scores = _scores(shares, title_air, _platform_shares(g_air), genre_prior(lookup), smoothing)
    rates = _held_out_rates(t, s, smoothing).first()
    if rates["titles"] and rates["by_channels"] <= rates["majority_rate"]:
        scores = scores.withColumn("score", F.log("prior"))
    return _best(scores, "title").join(title_air, "title").select(
        "title", "suggested_genre", "confidence", "channels", F.col("title_air").alias("evidence_samples"))


def genre_inference_accuracy(t: SourceTables, s: ScoringSettings, smoothing: float = 1.0) -> DataFrame:
    """Leave-one-title-out accuracy of the suggestions on mapped titles, beside the majority-genre rate."""
    return _held_out_rates(t, s, smoothing).select(
        "titles", F.greatest("by_channels", "majority_rate").alias("accuracy"), "majority_rate")


def _held_out_rates(t: SourceTables, s: ScoringSettings, smoothing: float) -> DataFrame:
    """One row: mapped titles, and how often their channels and the commonest genre name one of their genres."""
    ct = channel_title_airtime(t, s)
    lookup = genre_lookup(t.game_genres)
    g_air = _genre_airtime(ct, lookup)
    ch_total = g_air.groupBy(CH).agg(F.sum("g_air").alias("c_air"))
    own = ct.join(lookup, "title").select(CH, "title", F.col("genre").alias("own_genre"),
                                          F.col("airtime").alias("own_air"))
    # Profiles without the held-out title: its airtime leaves its genres and the channel total.
    own_total = own.groupBy(CH, "title").agg(F.sum("own_air").alias("own_sum"), F.max("own_air").alias("air"))
    pairs = own_total.join(g_air, CH).join(ch_total, CH)
    minus = own.select(CH, "title", F.col("own_genre").alias("genre"), F.col("own_air").alias("_minus"))
    pairs = pairs.join(minus, [CH, "title", "genre"], "left")
    rest = F.col("c_air") - F.col("own_sum")
    share = F.when(rest > 0, (F.col("g_air") - F.coalesce("_minus", F.lit(0))) / rest)
    shares = pairs.select("title", "genre", share.alias("share")).where(F.col("share").isNotNull())
    # Prior and platform shares are figures of the whole population; one title's part in them is small.
    scores = _scores(shares, shares.select("title").distinct(), _platform_shares(g_air), genre_prior(lookup), smoothing)
    best = _best(scores, "title")
    truth = lookup.groupBy("title").agg(F.collect_set("genre").alias("genres"))
    rated = best.join(truth, "title").withColumn("hit", F.array_contains("genres", F.col("suggested_genre")))
    top = genre_prior(lookup).orderBy(F.col("prior").desc(), F.col("genre").asc()).limit(1)
    majority = top.select("genre").scalar()
    return rated.agg(F.count(F.lit(1)).alias("titles"), F.avg(F.col("hit").cast("double")).alias("by_channels"),
                      F.avg(F.array_contains("genres", majority).cast("double")).alias("majority_rate"))


genre_inference_query = query_runner(genre_inference)
genre_inference_accuracy_query = query_runner(genre_inference_accuracy)
