"""How far loyalty tiers can be relied on: under other samples of the same window, and in the time after."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewerlens.functions.time import day_range, ntz
from viewerlens.operators.binning import assign_tiers, tier_edges
from viewerlens.operators.quantiles import range_parts, range_summary
from viewerlens.plans.activity import CH, GM
from viewerlens.plans.common import query_runner
from viewerlens.plans.loyalty import (TIER_LABELS, eligible_names, inside_fences, loyalty_scores, loyalty_window, means_of_titles,
                                      scores_of_means, slice_index, standardised)
from viewerlens.session import checkpoint_dir
from viewerlens.settings import ScoringSettings
from viewerlens.sources.tables import SourceTables, load_tables

FULL = -1


def loyalty_tier_stability(t: SourceTables, s: ScoringSettings) -> DataFrame:
    """Each scored name's tier, and what it gets when each slice of the loyalty window is left out in turn.

    The samples are counted once by slice. All runs are scored side by side from these counts, each with its own
    fences, supported titles and tier edges; only the eligible names are those of the whole window.
    """
    checkpoint_dir(t.stream_peeks.sparkSession)
    counts = (loyalty_window(t.stream_peeks, s).groupBy(CH, GM, "viewers", slice_index(s).alias("slice")).agg(F.count(F.lit(1)).alias("freq"))
              .join(t.channels.select(CH, "name"), CH).join(t.games, GM).join(eligible_names(t, s), "name", "left_semi")
              .groupBy("name", "title", "viewers", "slice").agg(F.sum("freq").alias("freq"))).checkpoint(eager=True)
    runs = F.array_except(F.sequence(F.lit(FULL), F.lit(s.slices - 1)), F.array("slice"))
    by = ["run", "name"]
    freq = counts.withColumn("run", F.explode(runs)).groupBy(*by, "title", "viewers").agg(F.sum("freq").alias("freq"))
    scores = standardised(scores_of_means(means_of_titles(inside_fences(freq, s, by), s, by), by), s)
    scores = range_parts(scores.select(*by, "final_loyalty_score"), "final_loyalty_score", by=["run"])
    edges = tier_edges(scores, "final_loyalty_score", s.tier_quantiles, len(TIER_LABELS), "part", ["run"])
    tiered = assign_tiers(scores, "final_loyalty_score", edges, "tier", TIER_LABELS, ["run"])
    full, score = F.col("run") == FULL, F.col("final_loyalty_score")
    names = tiered.groupBy("name").agg(
        F.max(F.when(full, F.col("tier"))).alias("loyalty_category"), F.max(F.when(full, score)).alias("final_loyalty_score"),
        F.array_compact(F.collect_list(F.when(~full, F.col("tier")))).alias("_tiers"),  # one for each slice at most
        F.min(F.when(~full, score)).alias("lowest_score"), F.max(F.when(~full, score)).alias("highest_score"))
    return names.where(F.col("loyalty_category").isNotNull()).select(
        "name", "loyalty_category", "final_loyalty_score", F.size("_tiers").cast("long").alias("runs_scored"),
        F.size(F.filter("_tiers", lambda tier: tier == F.col("loyalty_category"))).cast("long").alias("runs_same_tier"),
        "lowest_score", "highest_score")


def loyalty_backtest(t: SourceTables, s: ScoringSettings, days: int = 14) -> DataFrame:
    """Per tier of a scorecard at ``s.as_of``: how far title means of the ``days`` after it stray from a name's mean.

    ``median_deviation`` is over all pairs of name and title with enough later samples, outliers included. Only
    names with a mean above zero have deviations.
    """
    start = s.as_of + dt.timedelta(days=1)
    before = t.replace(stream_peeks=t.stream_peeks.where(F.col("pulled_at") < ntz(start)))
    scores = loyalty_scores(before, s).select("name", "loyalty_category", F.col("mean").alias("usual"))
    later = t.stream_peeks.where(day_range("pulled_at", start, s.as_of + dt.timedelta(days=days)) & (F.col("viewers") >= 0))
    titles = (later.groupBy(CH, GM).agg(F.count(F.lit(1)).alias("n"), F.sum("viewers").alias("v"))
              .join(t.channels.select(CH, "name"), CH).join(t.games.where(F.col("title").isNotNull()), GM)
              .groupBy("name", "title").agg(F.sum("n").alias("n"), F.sum("v").alias("v")).where(F.col("n") >= s.min_title_samples)
              .join(scores.where("usual > 0"), "name")
              .select("name", "loyalty_category", F.abs(F.col("v") / F.col("n") / F.col("usual") - 1).alias("deviation")))
    titles = range_parts(titles, "deviation", by=["loyalty_category"])
    found = range_summary(titles, "deviation", [0.5], by=["loyalty_category"]).select(
        "loyalty_category", F.col("n").alias("titles_later"), F.col("q_0").alias("median_deviation"))
    names = titles.groupBy("loyalty_category").agg(F.count_distinct("name").alias("names_later"))
    counted = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("names_later", "titles_later")]
    return (scores.groupBy("loyalty_category").agg(F.count("*").alias("names")).join(names, "loyalty_category", "left")
            .join(found, "loyalty_category", "left")
            .select("loyalty_category", "names", *counted, "median_deviation"))


loyalty_tier_stability_query = query_runner(loyalty_tier_stability)


def loyalty_backtest_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return loyalty_backtest(load_tables(spark, base_dir), ScoringSettings(as_of=dt.date(2024, 3, 18)))
