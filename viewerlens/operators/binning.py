"""Tiers of a score relative to its population.

The population statistics (count, distinct count, quantile edges, finite
range) form one row, derived from the range-partitioned scores in one plan;
each scored row reads that row through a scalar subquery, so no row is
gathered on the driver and no table is cross joined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewerlens.functions.arith import is_finite, is_pos_inf
from viewerlens.operators.quantiles import range_parts, range_summary

QUANTILE_RULE = "quantile"
TWO_BIN_RULE = "two_bin"


def _row(one_row: DataFrame):
    """The single row of ``one_row`` as a struct-valued scalar subquery."""
    return one_row.select(F.struct(*one_row.columns)).scalar()


def tier_edges(df: DataFrame, score: str, probs: Sequence[float] = (0.2, 0.5),
               min_distinct: int = 3, part: str | None = None, by: Sequence[str] = ()) -> DataFrame:
    """One row: ``n_scores, distinct_scores, q_0.., min_score, max_score, rule``.

    Quantiles are exact and interpolated over all scores with +infinity last;
    the range is over finite scores; the rule is the quantile rule when there
    are at least ``min_distinct`` distinct scores, else the two-bin rule.
    When ``df`` is already range-partitioned on ``score`` and checkpointed
    (``quantiles.range_parts``), ``part`` names its partition column and the
    scores are not partitioned again. With ``by``, each of these few populations
    has a row.
    """
    if part is None:
        df, part = range_parts(df.select(*by, F.col(score).cast("double").alias(score)), score, by=by), "part"
    summary = range_summary(df, score, probs, part, by)
    cols = [*by, F.col("n").alias("n_scores"), F.col("distinct").alias("distinct_scores")]
    cols += [F.col(f"q_{i}") for i in range(len(probs))]
    cols += [F.col("min_finite").alias("min_score"), F.col("max_finite").alias("max_score")]
    return summary.select(*cols).withColumn(
        "rule", F.when(F.col("distinct_scores") >= min_distinct, F.lit(QUANTILE_RULE))
        .otherwise(F.lit(TWO_BIN_RULE)))


def assign_tiers(df: DataFrame, score: str, edges: DataFrame, alias: str,
                 labels: Sequence[str] = ("Low", "Medium", "High"), by: Sequence[str] = ()) -> DataFrame:
    """Right-closed tiers: ``score <= q_0`` first label, ``<= q_1`` second, else last.

    Under the two-bin rule: one distinct score gives the first label, otherwise
    ``score <= (min + max) / 2`` is the first label and the rest the last.
    +infinity always takes the last label. Equal scores share a tier. With
    ``by``, each population's scores meet its own row of ``edges``.
    """
    s, columns = F.col(score), df.columns
    if by:
        df = df.join(edges.select(*by, F.struct(*edges.columns).alias("_edges")), [*by])
    row = F.col("_edges") if by else _row(edges)
    e = {c: row[c] for c in edges.columns}
    nq = len(labels) - 1
    quantile = F.when(s <= e["q_0"], F.lit(labels[0]))
    for i in range(1, nq):
        quantile = quantile.when(s <= e[f"q_{i}"], F.lit(labels[i]))
    quantile = quantile.otherwise(F.lit(labels[-1]))
    mid = (e["min_score"] + e["max_score"]) / F.lit(2.0)
    tier = (F.when(s.isNull(), F.lit(None).cast("string"))
            .when(is_pos_inf(s), F.lit(labels[-1]))
            .when(e["rule"] == F.lit(QUANTILE_RULE), quantile)
            .when(e["distinct_scores"] <= 1, F.lit(labels[0]))
            .when(s <= mid, F.lit(labels[0]))
            .otherwise(F.lit(labels[-1])))
    return df.select(*[c for c in columns if c != alias], tier.alias(alias))


def equal_width_tiers(df: DataFrame, score: str, alias: str,
                      labels: Sequence[str] = ("Low", "High")) -> DataFrame:
    """Two bins split at the midpoint of the finite range; +infinity in the upper bin."""
    s = F.col(score)
    rng = df.agg(F.min(F.when(is_finite(s), s)).alias("lo"), F.max(F.when(is_finite(s), s)).alias("hi"))
    r = _row(rng)
    mid = (r["lo"] + r["hi"]) / F.lit(2.0)
    tier = (F.when(s.isNull(), F.lit(None).cast("string"))
            .when(is_pos_inf(s), F.lit(labels[-1]))
            .when(s <= mid, F.lit(labels[0]))
            .otherwise(F.lit(labels[-1])))
    return df.withColumn(alias, tier)
