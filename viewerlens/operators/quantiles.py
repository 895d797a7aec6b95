"""Exact and approximate quantiles, Tukey fences.

Per-group quantiles run on a frequency table ``(group..., value, weight)``: a
hot group that holds a third of all samples still holds only its distinct
values, and the weighted ``percentile`` aggregate interpolates exactly like the
unweighted one on the expanded rows.

Population quantiles (one value per scored name, millions of rows) are found
without gathering the population in one task: the values are range-partitioned,
each partition is counted, and only the partitions holding the wanted ranks
are sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewerlens.functions.arith import is_finite
from viewerlens.session import checkpoint_dir


def frequency_table(df: DataFrame, keys: Sequence[str], value: str, weight: str = "freq") -> DataFrame:
    """``(keys..., value, weight)``: how many rows carry each value (NULL values included)."""
    return df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias(weight))


def group_quartiles(freq: DataFrame, keys: Sequence[str], value: str, weight: str = "freq",
                    probs: Sequence[float] = (0.25, 0.75), null_poisons: bool = True) -> DataFrame:
    """Exact linearly interpolated quantiles per group from a frequency table.

    Returns ``keys..., samples, q_0, q_1, ...`` where ``samples`` counts all rows
    and the quantiles sit at position ``p * (n - 1)`` of the sorted values. With
    ``null_poisons`` a group holding any NULL value gets NULL quantiles.
    """
    w = F.col(weight)
    v = F.col(value)
    pcts = F.percentile(v, F.array(*[F.lit(float(p)) for p in probs]), w)
    agg = freq.groupBy(*keys).agg(
        F.sum(w).alias("samples"),
        F.sum(F.when(v.isNull(), w).otherwise(F.lit(0))).alias("_nulls"),
        pcts.alias("_q"))
    ok = F.col("_nulls") == 0 if null_poisons else F.lit(True)
    cols = [F.col(k) for k in keys] + [F.col("samples")]
    cols += [F.when(ok, F.col("_q")[i]).alias(f"q_{i}") for i in range(len(probs))]
    return agg.select(*cols)


def with_fences(stats: DataFrame, q1: str, q3: str, k: float,
                lower: str = "lower_bound", upper: str = "upper_bound", iqr: str = "iqr") -> DataFrame:
    """Tukey fences ``q1 - k*IQR`` and ``q3 + k*IQR``."""
    return (stats.withColumn(iqr, F.col(q3) - F.col(q1))
            .withColumn(lower, F.col(q1) - F.lit(float(k)) * F.col(iqr))
            .withColumn(upper, F.col(q3) + F.lit(float(k)) * F.col(iqr)))


def range_parts(df: DataFrame, value: str, partitions: int | None = None, part: str = "part", by: Sequence[str] = ()) -> DataFrame:
    """``df`` range-partitioned on ``by`` and ``value`` with the partition id in ``part``, checkpointed.

    The checkpoint fixes which partition each row is in, so counts per partition
    and ranks inside a partition read the same rows. All columns are kept: a
    caller can derive quantiles and still use the other columns of the rows.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    nparts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (df.repartitionByRange(nparts, *by, F.col(value))
            .withColumn(part, F.spark_partition_id())
            .checkpoint(eager=True))


def range_summary(parts: DataFrame, value: str, probs: Sequence[float], part: str = "part", by: Sequence[str] = ()) -> DataFrame:
    """One row ``n, distinct, min_finite, max_finite, q_0, q_1, ...`` from :func:`range_parts` output.

    With ``by``, columns that divide the rows into a few populations of any size, one row for each of these.

    Each partition is counted (rows, distinct values, finite range); range
    partitioning puts equal values in one partition, so distinct counts add up.
    The per-partition rows give every partition its rank offset, and only the
    partitions that hold a wanted rank are sorted, each in its own task. The
    partition rows and the picked values meet in one final aggregate, so the
    plan carries no scalar subqueries.
    """
    v = F.col(value).cast("double")
    vals = parts.select(*by, F.col(part).alias("part"), v.alias("v")).where(F.col("v").isNotNull())
    finite = F.when(is_finite(F.col("v")), F.col("v"))
    counts = vals.groupBy(*by, "part").agg(F.count(F.lit(1)).alias("cnt"), F.count_distinct("v").alias("dst"),
                                      F.min(finite).alias("fmin"), F.max(finite).alias("fmax"))
    # At most one row per partition: the running offset and the total need no partitioning.
    before = Window.partitionBy(*by).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = (counts.withColumn("offset", F.coalesce(F.sum("cnt").over(before), F.lit(0)))
              .withColumn("n", F.sum("cnt").over(Window.partitionBy(*by))))
    pos = [F.lit(float(p)) * (F.col("n") - F.lit(1)).cast("double") for p in probs]
    ends = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(side).alias("side"),
                              (F.floor(x) if side == "lo" else F.ceil(x)).cast("long").alias("k"),
                              (x - F.floor(x)).alias("frac"))
                     for i, x in enumerate(pos) for side in ("lo", "hi")])
    wanted = (counts.select(*by, "part", "offset", "cnt", F.explode(ends).alias("e")).select(*by, "part", "offset", "cnt", "e.*")
              .where((F.col("k") >= F.col("offset")) & (F.col("k") < F.col("offset") + F.col("cnt")))
              .select(*by, "part", (F.col("k") - F.col("offset")).alias("j"), "i", "side", "frac"))
    # `wanted` has at most 2 * len(probs) rows for each population.
    picked = vals.join(F.broadcast(wanted.select(*by, "part").distinct()), [*by, "part"])
    local = Window.partitionBy(*by, "part").orderBy("v")
    ranked = picked.withColumn("j", F.row_number().over(local) - F.lit(1))
    at = ranked.join(F.broadcast(wanted), [*by, "part", "j"]).select(*by, "i", "side", "frac", "v")
    rows = counts.select(*by, "cnt", "dst", "fmin", "fmax").unionByName(at, allowMissingColumns=True)
    out = [F.coalesce(F.sum("cnt"), F.lit(0)).alias("n"), F.coalesce(F.sum("dst"), F.lit(0)).alias("distinct"),
           F.min("fmin").alias("min_finite"), F.max("fmax").alias("max_finite")]
    for i in range(len(probs)):
        v_lo = F.max(F.when((F.col("i") == i) & (F.col("side") == "lo"), F.col("v")))
        v_hi = F.max(F.when((F.col("i") == i) & (F.col("side") == "hi"), F.col("v")))
        frac = F.max(F.when(F.col("i") == i, F.col("frac")))
        q = F.when((v_lo == v_hi) | (frac == 0), v_lo).otherwise(v_lo + frac * (v_hi - v_lo))
        out.append(q.alias(f"q_{i}"))
    return rows.groupBy(*by).agg(*out)


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float],
                    partitions: int | None = None) -> DataFrame:
    """One row ``n, q_0, q_1, ...`` of exact population quantiles of ``value``.

    Linear interpolation at position ``p * (n - 1)`` of the ascending values,
    NULLs left out, +infinity sorting last; quantiles are NULL when ``n = 0``.
    The values are range-partitioned and checkpointed to the shared folder
    (:func:`range_parts`), then read by :func:`range_summary`.
    """
    vals = df.select(F.col(value).cast("double").alias("v")).where(F.col("v").isNotNull())
    summary = range_summary(range_parts(vals, "v", partitions), "v", probs)
    return summary.select("n", *[f"q_{i}" for i in range(len(probs))])


def approx_group_quantiles(df: DataFrame, keys: Sequence[str], value: str,
                           probs: Sequence[float], accuracy: int = 10000) -> DataFrame:
    """Per-group quantiles from Spark's mergeable quantile sketch.

    Memory per group is bounded by ``accuracy``; each result is a value of the
    group whose rank is within ``n / accuracy`` of the requested rank. A group
    holding any NULL value gets NULL quantiles.
    """
    arr = F.percentile_approx(F.col(value), F.array(*[F.lit(float(p)) for p in probs]), accuracy)
    whole = F.count(F.col(value)) == F.count(F.lit(1))
    agg = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("samples"), F.when(whole, arr).alias("_q"))
    return agg.select(*keys, "samples", *[F.col("_q")[i].cast("double").alias(f"q_{i}") for i in range(len(probs))])
