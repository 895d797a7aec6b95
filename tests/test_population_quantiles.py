"""Exact population quantiles and tier edges against a brute-force sort."""

import math

import pytest

from viewerlens.operators.binning import TWO_BIN_RULE, QUANTILE_RULE, tier_edges
from viewerlens.operators.quantiles import exact_quantiles

INF = float("inf")
PROBS = (0.2, 0.5, 0.75)

# Small made-up populations: ties across many rows, +infinity, NULLs, a single
# value, and no values at all.
POPULATIONS = {
    "spread": [3.5, -1.0, 2.0, 2.0, 7.25, 0.0, 11.0, -4.5, 2.0, 9.0, 5.5],
    "ties": [1.0] * 9 + [2.0] * 4 + [3.0],
    "infinite": [0.5, INF, 1.5, INF, -2.0, 4.0, INF],
    "nulls": [None, 4.0, None, 1.0, 3.0, 2.0],
    "one": [6.0],
    "only_null": [None, None],
}


def brute_quantile(values, p):
    xs = sorted(v for v in values if v is not None)
    if not xs:
        return None
    x = p * (len(xs) - 1)
    lo, hi = math.floor(x), math.ceil(x)
    a, b = xs[lo], xs[hi]
    if a == b or x == lo:
        return a
    return a + (x - lo) * (b - a)


def frame(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, score double")


@pytest.mark.parametrize("name", sorted(POPULATIONS))
@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_exact_quantiles_equal_a_full_sort(spark, name, partitions):
    values = POPULATIONS[name]
    row = exact_quantiles(frame(spark, values), "score", PROBS, partitions).collect()[0]
    assert row["n"] == sum(v is not None for v in values)
    for i, p in enumerate(PROBS):
        want = brute_quantile(values, p)
        assert (row[f"q_{i}"] is None and want is None) or row[f"q_{i}"] == pytest.approx(want)


@pytest.mark.parametrize("name", sorted(POPULATIONS))
def test_tier_edges_statistics(spark, name):
    values = POPULATIONS[name]
    row = tier_edges(frame(spark, values), "score", (0.2, 0.5), min_distinct=3).collect()[0]
    present = [v for v in values if v is not None]
    finite = [v for v in present if math.isfinite(v)]
    assert row["n_scores"] == len(present)
    assert row["distinct_scores"] == len(set(present))
    assert row["min_score"] == (min(finite) if finite else None)
    assert row["max_score"] == (max(finite) if finite else None)
    assert row["rule"] == (QUANTILE_RULE if len(set(present)) >= 3 else TWO_BIN_RULE)
    for i, p in enumerate((0.2, 0.5)):
        want = brute_quantile(values, p)
        assert (row[f"q_{i}"] is None and want is None) or row[f"q_{i}"] == pytest.approx(want)
