"""Loyalty: does the audience stay when the channel changes game?

Over window B (the last ``window_days`` calendar days up to ``as_of``), samples
of eligible channel names are trimmed of viewer outliers by Tukey fences at
``fence_k`` interquartile ranges per name; per title the mean of the surviving
viewers is taken, and a name's score is the inverse coefficient of variation
of its title means, standardised and tiered against all scored names.

Scale: the raw samples are reduced once to a frequency table
``(channel, game, viewers) -> freq`` with map-side combining, and quartiles,
fences and title means all run on that table. A channel that holds a third of
all samples therefore costs one row per distinct viewer count, not per sample.
Row-level outputs (clean and outlier samples) join the per-name fences back to
the samples; AQE splits a skewed name's partition across tasks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewerlens.functions.arith import is_finite, is_pos_inf
from viewerlens.functions.time import day_range, local_date, utc_day_bounds_in_zone
from viewerlens.operators.binning import assign_tiers, equal_width_tiers as _equal_width, tier_edges
from viewerlens.operators.quantiles import approx_group_quantiles, group_quartiles, range_parts, with_fences
from viewerlens.plans.activity import CH, GM, content_mix, window_a_scanned
from viewerlens.session import checkpoint_dir
from viewerlens.plans.common import kept, query_runner
from viewerlens.settings import ScoringSettings
from viewerlens.sources.tables import SourceTables

TIER_LABELS = ("Low", "Medium", "High")


def loyalty_window(peeks: DataFrame, s: ScoringSettings) -> DataFrame:
    """Window B: calendar days ``as_of - (window_days - 1)`` to ``as_of``, gap free.

    With ``loyalty_zone`` set, the days are local days in that zone and
    ``pulled_at`` is read as a UTC wall-clock time.
    """
    if s.loyalty_zone:
        lo, hi = utc_day_bounds_in_zone(s.window_b_first_day, s.as_of, s.loyalty_zone)
        return peeks.where((F.col("pulled_at") >= lo) & (F.col("pulled_at") < hi))
    return peeks.where(day_range("pulled_at", s.window_b_first_day, s.as_of))


def zoned_day_range(t: SourceTables, s: ScoringSettings, zone: str = "America/Los_Angeles") -> DataFrame:
    """Window B in ``zone``'s calendar days for UTC samples, with each sample's local day."""
    zs = replace(s, loyalty_zone=zone)
    return loyalty_window(t.stream_peeks, zs).withColumn("local_day", local_date("pulled_at", zone))


def _sample_day(s: ScoringSettings) -> F.Column:
    if s.loyalty_zone:
        return local_date("pulled_at", s.loyalty_zone)
    return F.to_date("pulled_at")


def slice_index(s: ScoringSettings) -> F.Column:
    """0 for the newest ``slice_days`` days up to ``as_of``, 1 for the days before, ..."""
    return F.floor(F.datediff(F.lit(s.as_of), _sample_day(s)) / F.lit(s.slice_days)).cast("int")


def slice_first_day(index: F.Column, s: ScoringSettings) -> F.Column:
    return F.date_sub(F.lit(s.as_of), index * F.lit(s.slice_days) + F.lit(s.slice_days - 1))


def date_slices(s: ScoringSettings, spark: SparkSession) -> DataFrame:
    """The ``slices`` date ranges of window B, newest first: slice_index, first_day, last_day."""
    idx = F.col("id").cast("int")
    return spark.range(s.slices).select(
        idx.alias("slice_index"),
        slice_first_day(idx, s).alias("first_day"),
        F.date_sub(F.lit(s.as_of), idx * F.lit(s.slice_days)).alias("last_day"))


def date_slice_counts(t: SourceTables, s: ScoringSettings) -> DataFrame:
    """Samples and distinct channels in each slice of window B; empty slices included."""
    lo = s.as_of - dt.timedelta(days=s.slice_days * s.slices - 1)
    rows = (t.stream_peeks.where(day_range("pulled_at", lo, s.as_of))
            .withColumn("slice_index", slice_index(s))
            .groupBy("slice_index").agg(F.count(F.lit(1)).alias("rows"),
                                        F.count_distinct(CH).alias("channels")))
    slices = date_slices(s, t.stream_peeks.sparkSession)
    return (slices.join(rows, "slice_index", "left")
            .select("slice_index", "first_day", "last_day",
                    F.coalesce("rows", F.lit(0)).alias("rows"),
                    F.coalesce("channels", F.lit(0)).alias("channels")))


def sample_slice_extract(t: SourceTables, s: ScoringSettings) -> DataFrame:
    """Window B samples joined to channels and games, tagged with the first day of their slice."""
    w = loyalty_window(t.stream_peeks, s)
    return (w.join(t.channels.select(CH, "name"), CH).join(t.games, GM)
            .select("name", "title", CH, "viewers", GM, "pulled_at",
                    slice_first_day(slice_index(s), s).alias("slice_first_day")))


def eligible_names(t: SourceTables, s: ScoringSettings) -> DataFrame:
    return content_mix(t, s).select("name").distinct()


def loyalty_samples(t: SourceTables, s: ScoringSettings) -> DataFrame:
    """Window B samples of known channels and games whose name is an eligible name."""
    w = loyalty_window(t.stream_peeks, s)
    return (w.join(t.channels.select(CH, "name"), CH).join(t.games, GM)
            .join(eligible_names(t, s), "name", "left_semi"))


def window_b_frequencies(t: SourceTables, s: ScoringSettings) -> DataFrame:
    """``(name, title, channel, game, viewers) -> freq`` over window B joined to both dimensions.

    The fact rows are combined by ``(channel, game, viewers)`` before any join;
    ``sum(freq)`` equals the row count of the joined samples.
    """
    return window_b_base(t, s).join(t.channels.select(CH, "name"), CH).join(t.games, GM)


def window_b_base(t: SourceTables, s: ScoringSettings) -> DataFrame:
    """Window B by ``(channel, game, viewers) -> freq``."""
    if t.window_b is not None:
        return t.window_b
    if t.daily_values is not None and not s.loyalty_zone:
        days = t.daily_values.where(F.col("day").between(F.lit(s.window_b_first_day), F.lit(s.as_of)))
        return days.groupBy(CH, GM, "viewers").agg(F.sum("freq").alias("freq"))
    return loyalty_window(t.stream_peeks, s).groupBy(CH, GM, "viewers").agg(F.count(F.lit(1)).alias("freq"))


def windows_scanned(t: SourceTables, s: ScoringSettings) -> SourceTables:
    """The inputs with both windows aggregated and kept: a run then scans the samples once for each."""
    t = window_a_scanned(t, s)
    if t.window_b is not None or t.daily_values is not None:
        return t
    return t.replace(window_b=kept(window_b_base(t, s), "window_b"))


def loyalty_frequencies(t: SourceTables, s: ScoringSettings) -> DataFrame:
    """The window-B frequency table restricted to eligible channel names."""
    return window_b_frequencies(t, s).join(eligible_names(t, s), "name", "left_semi")


def clean_frequencies(t: SourceTables, s: ScoringSettings) -> DataFrame:
    """The loyalty frequency rows inside their name's fences: ``sum(freq)`` counts the clean samples."""
    return inside_fences(loyalty_frequencies(t, s), s)


def inside_fences(freq: DataFrame, s: ScoringSettings, by: Sequence[str] = ("name",)) -> DataFrame:
    fences = name_fences(freq, s, by).select(*by, "lower_bound", "upper_bound")
    return freq.join(fences, [*by]).where(_inside())


def name_fences(freq: DataFrame, s: ScoringSettings, by: Sequence[str] = ("name",)) -> DataFrame:
    """Per name: samples, quartiles, IQR and fences; all NULL when the name has a NULL viewers value."""
    per_value = freq.groupBy(*by, "viewers").agg(F.sum("freq").alias("freq"))
    q = group_quartiles(per_value, by, "viewers", "freq")
    q = q.withColumnsRenamed({"q_0": "percentile_25", "q_1": "percentile_75"})
    return with_fences(q, "percentile_25", "percentile_75", s.fence_k).select(
        *by, "samples", "percentile_25", "percentile_75", "iqr", "lower_bound", "upper_bound")


def viewer_quartiles(t: SourceTables, s: ScoringSettings) -> DataFrame:
    return name_fences(loyalty_frequencies(t, s), s)


def _inside(lower="lower_bound", upper="upper_bound") -> F.Column:
    return (F.col("viewers") >= F.col(lower)) & (F.col("viewers") <= F.col(upper))


def fenced_samples(t: SourceTables, s: ScoringSettings) -> DataFrame:
    """Loyalty samples of names with fences, and these; the samples meet one small table by channel id."""
    fences = viewer_quartiles(t, s).where(F.col("lower_bound").isNotNull()).select("name", "lower_bound", "upper_bound")
    channels = kept(t.channels.select(CH, "name").join(fences, "name"), "fences")
    return loyalty_window(t.stream_peeks, s).join(channels, CH).join(t.games, GM)


def clean_samples(t: SourceTables, s: ScoringSettings) -> DataFrame:
    """Loyalty samples inside their name's fences (inclusive); names with NULL viewers keep nothing."""
    return fenced_samples(t, s).where(_inside()).select("name", "title", CH, "viewers", GM)


def outlier_samples(t: SourceTables, s: ScoringSettings) -> DataFrame:
    """Loyalty samples outside their name's fences, with the fences and the side they fell on."""
    side = F.when(F.col("viewers") > F.col("upper_bound"), F.lit("high")).otherwise(F.lit("low"))
    return fenced_samples(t, s).where(~_inside()).select(
        "name", "title", CH, GM, "pulled_at", "viewers", "lower_bound", "upper_bound", side.alias("side"))


def title_means(t: SourceTables, s: ScoringSettings) -> DataFrame:
    """Mean viewers and sample count per (name, title) of the clean samples, for supported titles."""
    return means_of_titles(clean_frequencies(t, s), s)


def means_of_titles(clean: DataFrame, s: ScoringSettings, by: Sequence[str] = ("name",)) -> DataFrame:
    per = clean.where(F.col("title").isNotNull()).groupBy(*by, "title").agg(
        F.sum(F.col("viewers") * F.col("freq")).alias("_vsum"),
        F.sum("freq").alias("count"))
    return (per.where(F.col("count") >= s.min_title_samples)
            .select(*by, "title", (F.col("_vsum") / F.col("count")).alias("mean"), "count"))


def raw_loyalty(t: SourceTables, s: ScoringSettings) -> DataFrame:
    """Per name with two or more supported titles: mean and sample deviation of title means, and their ratio.

    A deviation of 0 gives +infinity for a positive mean; otherwise such a name is dropped.
    """
    return scores_of_means(title_means(t, s))


def scores_of_means(means: DataFrame, by: Sequence[str] = ("name",)) -> DataFrame:
    per = means.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_titles"),
        F.avg("mean").alias("mean"),
        F.stddev_samp("mean").alias("std"))
    score = (F.when(F.col("std") > 0, F.col("mean") / F.col("std"))
             .when((F.col("std") == 0) & (F.col("mean") > 0), F.lit(float("inf"))))
    return (per.where(F.col("_titles") >= 2).withColumn("score", score)
            .where(F.col("score").isNotNull()).select(*by, "mean", "std", "score"))


def standard_scores(t: SourceTables, s: ScoringSettings) -> DataFrame:
    """The raw scores with the standardised one beside them."""
    return standardised(raw_loyalty(t, s), s)


def standardised(scores: DataFrame, s: ScoringSettings) -> DataFrame:
    return scores.withColumn("final_loyalty_score", (F.col("score") - F.lit(s.score_center)) / F.lit(s.score_scale))


def _scores_and_edges(t: SourceTables, s: ScoringSettings) -> tuple[DataFrame, DataFrame]:
    """The scored names range-partitioned on the final score (checkpointed), and their tier-edge row."""
    raw = standard_scores(t, s)
    # Fix the scored population once, range-partitioned on the score: the tier
    # edges are read off its partitions and the tiers are assigned to the same rows.
    raw = range_parts(raw, "final_loyalty_score", part="_part")
    edges = tier_edges(raw, "final_loyalty_score", s.tier_quantiles, min_distinct=len(TIER_LABELS),
                       part="_part")
    return raw, edges


def loyalty_scores(t: SourceTables, s: ScoringSettings) -> DataFrame:
    """Standardised loyalty score per name and its Low / Medium / High tier among all scored names."""
    raw, edges = _scores_and_edges(t, s)
    tiered = assign_tiers(raw, "final_loyalty_score", edges, "loyalty_category", TIER_LABELS)
    # One row per scored name, written once: later plans read it without re-deriving the edges.
    return (tiered.select("name", "loyalty_category", "final_loyalty_score", "mean", "std", "score")
            .checkpoint(eager=True))


def loyalty_tier_edges(t: SourceTables, s: ScoringSettings) -> DataFrame:
    """The population statistics that decide the tiers, with the rule that applies."""
    _, e = _scores_and_edges(t, s)
    return e.select("n_scores", "distinct_scores", F.col("q_0").alias("q20"), F.col("q_1").alias("q50"),
                    "min_score", "max_score", "rule")


def equal_width_tiers(t: SourceTables, s: ScoringSettings) -> DataFrame:
    """Low / High split at the midpoint of the finite score range."""
    checkpoint_dir(t.stream_peeks.sparkSession)
    # The range and the rows come from the same figures.
    scores = standard_scores(t, s).select("name", "final_loyalty_score").checkpoint(eager=True)
    return _equal_width(scores, "final_loyalty_score", "tier")


def score_scale_fit(t: SourceTables, s: ScoringSettings) -> DataFrame:
    """Mean and sample deviation of the finite raw scores: a refit of the standardisation constants."""
    sc = F.col("score")
    return raw_loyalty(t, s).agg(
        F.count(F.when(is_finite(sc), sc)).alias("n"),
        F.avg(F.when(is_finite(sc), sc)).alias("center"),
        F.stddev_samp(F.when(is_finite(sc), sc)).alias("scale"),
        F.count(F.when(is_pos_inf(sc), sc)).alias("infinite"))


def approx_viewer_quartiles(t: SourceTables, s: ScoringSettings, accuracy: int = 10000) -> DataFrame:
    """Per-name quartiles from a bounded-memory sketch; names with NULL viewers are left out."""
    q = approx_group_quantiles(loyalty_samples(t, s), ["name"], "viewers", (0.25, 0.75), accuracy).where(F.col("q_0").isNotNull())
    q = q.withColumnsRenamed({"q_0": "percentile_25", "q_1": "percentile_75"})
    return with_fences(q, "percentile_25", "percentile_75", s.fence_k).select(
        "name", "samples", "percentile_25", "percentile_75", "iqr", "lower_bound", "upper_bound")


def approx_loyalty_tier_edges(t: SourceTables, s: ScoringSettings, accuracy: int = 100000) -> DataFrame:
    """Tier edges from Spark's mergeable quantile sketch: bounded memory for any population."""
    scores = standard_scores(t, s)
    p = F.percentile_approx("final_loyalty_score", F.array(*[F.lit(q) for q in s.tier_quantiles]), accuracy)
    agg = scores.agg(F.count("final_loyalty_score").alias("n_scores"), p.alias("_q"))
    return agg.select("n_scores", F.col("_q")[0].alias("q20"), F.col("_q")[1].alias("q50"))


def iterated_fence_trim(t: SourceTables, s: ScoringSettings) -> DataFrame:
    """Repeat the fence trim per name until a round removes nothing.

    Each round is one distributed pass over the per-name frequency table of
    surviving values; the table is checkpointed each round to keep the lineage
    short, and the loop ends when no name lost a row.
    """
    freq = loyalty_frequencies(t, s)
    per_value = freq.groupBy("name", "viewers").agg(F.sum("freq").alias("freq"))
    poisoned = per_value.where(F.col("viewers").isNull()).select("name").distinct()
    alive = per_value.join(poisoned, "name", "left_anti")
    checkpoint_dir(t.stream_peeks.sparkSession)
    alive = alive.checkpoint(eager=True)
    rounds = alive.select("name").distinct().withColumn("rounds", F.lit(0))
    while True:  # every round but the last removes rows
        q = group_quartiles(alive, ["name"], "viewers", "freq")
        f = with_fences(q, "q_0", "q_1", s.fence_k).select("name", "lower_bound", "upper_bound")
        tagged = alive.join(f, "name").withColumn("_in", _inside())
        removed = tagged.where(~F.col("_in")).select("name").distinct()
        if removed.isEmpty():
            kept = alive.groupBy("name").agg(F.sum("freq").alias("kept"))
            return (rounds.join(kept, "name").join(f, "name")
                    .select("name", F.col("rounds").cast("int").alias("rounds"), "kept",
                            "lower_bound", "upper_bound"))
        bumped = removed.withColumn("_hit", F.lit(1))
        rounds = (rounds.join(bumped, "name", "left")
                  .select("name", (F.col("rounds") + F.coalesce("_hit", F.lit(0))).alias("rounds"))
                  .checkpoint(eager=True))
        alive = tagged.where(F.col("_in")).select("name", "viewers", "freq").checkpoint(eager=True)


# -- runners ---------------------------------------------------------------------------

zoned_day_range_query = query_runner(zoned_day_range)
date_slice_counts_query = query_runner(date_slice_counts)
sample_slice_extract_query = query_runner(sample_slice_extract)
viewer_quartiles_query = query_runner(viewer_quartiles)
clean_samples_query = query_runner(clean_samples)
outlier_samples_query = query_runner(outlier_samples)
title_means_query = query_runner(title_means)
loyalty_scores_query = query_runner(loyalty_scores)
loyalty_tier_edges_query = query_runner(loyalty_tier_edges)
equal_width_tiers_query = query_runner(equal_width_tiers)
score_scale_fit_query = query_runner(score_scale_fit)
approx_viewer_quartiles_query = query_runner(approx_viewer_quartiles)
approx_loyalty_tier_edges_query = query_runner(approx_loyalty_tier_edges)
iterated_fence_trim_query = query_runner(iterated_fence_trim)


# -- reference SQL (DuckDB, tables as views under their own names, as_of 2024-04-01) ----

WINDOW_B_WHERE = ("pulled_at >= TIMESTAMP '2024-01-03 00:00:00' "
                  "AND pulled_at < TIMESTAMP '2024-04-02 00:00:00'")

ZONED_DAY_RANGE_SQL = """
SELECT *, CAST(timezone('America/Los_Angeles', timezone('UTC', pulled_at)) AS DATE) AS local_day
FROM stream_peeks
WHERE pulled_at >= TIMESTAMP '2024-01-03 08:00:00' AND pulled_at < TIMESTAMP '2024-04-02 07:00:00'
"""

DATE_SLICE_COUNTS_SQL = """
WITH s AS (
  SELECT i::INTEGER AS slice_index, DATE '2024-04-01' - (18 * i + 17)::INTEGER AS first_day,
         DATE '2024-04-01' - (18 * i)::INTEGER AS last_day
  FROM range(5) r(i))
SELECT s.slice_index, s.first_day, s.last_day, count(p.pulled_at) AS rows,
       count(DISTINCT p.twitch_channel_id) AS channels
FROM s LEFT JOIN stream_peeks p
  ON CAST(p.pulled_at AS DATE) BETWEEN s.first_day AND s.last_day
GROUP BY ALL
"""

SAMPLE_SLICE_EXTRACT_SQL = f"""
SELECT c.name, g.title, p.twitch_channel_id, p.viewers, p.twitch_game_id, p.pulled_at,
       DATE '2024-04-01' - (18 * ((DATE '2024-04-01' - CAST(p.pulled_at AS DATE)) // 18) + 17)::INTEGER
         AS slice_first_day
FROM stream_peeks p
JOIN channels c ON c.twitch_channel_id = p.twitch_channel_id
JOIN games g ON g.twitch_game_id = p.twitch_game_id
WHERE p.{WINDOW_B_WHERE.replace('AND pulled_at', 'AND p.pulled_at')}
"""

# Loyalty input rows: window B joined to both dimensions, names of eligible channels.
LOYALTY_ROWS_SQL = f"""
SELECT c.name, g.title, p.twitch_channel_id, p.viewers, p.twitch_game_id, p.pulled_at
FROM stream_peeks p
JOIN channels c ON c.twitch_channel_id = p.twitch_channel_id
JOIN games g ON g.twitch_game_id = p.twitch_game_id
WHERE p.pulled_at >= TIMESTAMP '2024-01-03 00:00:00' AND p.pulled_at < TIMESTAMP '2024-04-02 00:00:00'
  AND c.name IN (
    SELECT c2.name FROM channels c2
    JOIN (SELECT twitch_channel_id, count(*) AS n FROM stream_peeks
          WHERE pulled_at >= TIMESTAMP '2024-01-02 00:00:00' GROUP BY twitch_channel_id) a
      ON a.twitch_channel_id = c2.twitch_channel_id
    WHERE c2.name IS NOT NULL AND c2.language IS NOT NULL AND a.n > 180)
"""

VIEWER_QUARTILES_SQL = f"""
WITH q AS (
  SELECT name, count(*) AS samples,
         CASE WHEN count(*) = count(viewers) THEN quantile_cont(viewers, 0.25) END AS p25,
         CASE WHEN count(*) = count(viewers) THEN quantile_cont(viewers, 0.75) END AS p75
  FROM ({LOYALTY_ROWS_SQL}) j GROUP BY name)
SELECT name, samples, p25::DOUBLE AS percentile_25, p75::DOUBLE AS percentile_75,
       (p75 - p25)::DOUBLE AS iqr, (p25 - 3 * (p75 - p25))::DOUBLE AS lower_bound,
       (p75 + 3 * (p75 - p25))::DOUBLE AS upper_bound
FROM q
"""

CLEAN_SAMPLES_SQL = f"""
SELECT j.name, j.title, j.twitch_channel_id, j.viewers, j.twitch_game_id
FROM ({LOYALTY_ROWS_SQL}) j JOIN ({VIEWER_QUARTILES_SQL}) f ON f.name = j.name
WHERE j.viewers >= f.lower_bound AND j.viewers <= f.upper_bound
"""

OUTLIER_SAMPLES_SQL = f"""
SELECT j.name, j.title, j.twitch_channel_id, j.twitch_game_id, j.pulled_at, j.viewers,
       f.lower_bound, f.upper_bound, CASE WHEN j.viewers > f.upper_bound THEN 'high' ELSE 'low' END AS side
FROM ({LOYALTY_ROWS_SQL}) j JOIN ({VIEWER_QUARTILES_SQL}) f ON f.name = j.name
WHERE f.lower_bound IS NOT NULL AND (j.viewers < f.lower_bound OR j.viewers > f.upper_bound)
"""

TITLE_MEANS_SQL = f"""
SELECT name, title, avg(viewers) AS mean, count(*) AS count
FROM ({CLEAN_SAMPLES_SQL}) c WHERE title IS NOT NULL
GROUP BY name, title HAVING count(*) >= 19
"""

# Raw and standardised scores per name, before tiering.
LOYALTY_RAW_SQL = f"""
WITH per AS (
  SELECT name, avg(mean) AS mean, stddev_samp(mean) AS std FROM ({TITLE_MEANS_SQL}) t
  GROUP BY name HAVING count(*) >= 2),
sc AS (
  SELECT name, mean, std,
         CASE WHEN std > 0 THEN mean / std WHEN std = 0 AND mean > 0 THEN 'inf'::DOUBLE END AS score
  FROM per)
SELECT name, mean, std, score, (score - 3.119576806) / 1.62 AS final_loyalty_score
FROM sc WHERE score IS NOT NULL
"""

def tier_edges_sql(scores: str) -> str:
    """The tier-edge row over the relation ``scores`` (a name or a parenthesised query with alias)."""
    return f"""
SELECT count(final_loyalty_score) AS n_scores, count(DISTINCT final_loyalty_score) AS distinct_scores,
       quantile_cont(final_loyalty_score, 0.2) AS q20, quantile_cont(final_loyalty_score, 0.5) AS q50,
       min(final_loyalty_score) FILTER (WHERE isfinite(final_loyalty_score)) AS min_score,
       max(final_loyalty_score) FILTER (WHERE isfinite(final_loyalty_score)) AS max_score,
       CASE WHEN count(DISTINCT final_loyalty_score) >= 3 THEN 'quantile' ELSE 'two_bin' END AS rule
FROM {scores}
"""


LOYALTY_TIER_EDGES_SQL = tier_edges_sql(f"({LOYALTY_RAW_SQL}) r")

# The scores are computed once (a materialized CTE) and both the rows and the
# edges read them, so a score equal to an edge is compared with itself.
LOYALTY_SCORES_SQL = f"""
WITH r AS MATERIALIZED ({LOYALTY_RAW_SQL}), e AS ({tier_edges_sql("r")})
SELECT r.name,
       CASE WHEN r.final_loyalty_score = 'inf'::DOUBLE THEN 'High'
            WHEN e.rule = 'quantile' THEN
              CASE WHEN r.final_loyalty_score <= e.q20 THEN 'Low'
                   WHEN r.final_loyalty_score <= e.q50 THEN 'Medium' ELSE 'High' END
            WHEN e.distinct_scores = 1 THEN 'Low'
            WHEN r.final_loyalty_score <= (e.min_score + e.max_score) / 2 THEN 'Low'
            ELSE 'High' END AS loyalty_category,
       r.final_loyalty_score, r.mean, r.std, r.score
FROM r, e
"""

EQUAL_WIDTH_TIERS_SQL = f"""
WITH r AS MATERIALIZED ({LOYALTY_RAW_SQL}), e AS ({tier_edges_sql("r")})
SELECT r.name, r.final_loyalty_score,
       CASE WHEN r.final_loyalty_score = 'inf'::DOUBLE THEN 'High'
            WHEN r.final_loyalty_score <= (e.min_score + e.max_score) / 2 THEN 'Low' ELSE 'High' END AS tier
FROM r, e
"""

SCORE_SCALE_FIT_SQL = f"""
SELECT count(score) FILTER (WHERE isfinite(score)) AS n,
       avg(score) FILTER (WHERE isfinite(score)) AS center,
       stddev_samp(score) FILTER (WHERE isfinite(score)) AS scale,
       count(score) FILTER (WHERE score = 'inf'::DOUBLE) AS infinite
FROM ({LOYALTY_RAW_SQL}) r
"""
