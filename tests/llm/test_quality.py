"""The quality classifier on made-up prose and junk, without a bad example to learn from."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from viewerlens.llm.quality import Quality, class_prior, non_negative_fit

RNG = np.random.default_rng(11)


def prose(n):
    words = RNG.choice(["and", "the", "river", "stone", "ran", "quietly", "under", "morning", "bridges", "seldom", "über", "we"], n)
    return ". ".join(" ".join(part).capitalize() for part in np.array_split(words, max(1, n // 9))) + "."


def junk(n):
    return RNG.choice(["&&& ", "!! BUY NOW ", " ### "]).join(prose(n).upper().split())


def test_learns_from_trusted_documents_and_unlabelled_text(spark):
    good = RNG.random(1500) < 0.7
    texts = [(prose if g else junk)(int(RNG.integers(20, 300))) for g in good]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(9000, None), (9001, ""), (9002, "x"), (None, texts[0]), (3, texts[3])],
                                 "doc_id long, text string").withColumn("quality", F.lit("clash"))
    # Bad labels teach nothing: only good ones are trusted.
    labels = spark.createDataFrame([(i, int(g)) for i, g in enumerate(good) if i % 3 == 0] + [(5, None), (99999, 1), (None, 1)], "doc_id long, quality int")
    model = Quality()
    learned = model.train(docs, labels)
    rows = model.score(docs, learned).collect()
    assert len(rows) == docs.count() and all(0 <= r.quality <= 1 for r in rows)
    found = {r.doc_id: r.quality >= model.cut for r in rows}
    unseen = [i for i in range(1500) if i % 3]
    assert np.mean([found[i] == good[i] for i in unseen]) > 0.98
    no_bad = model.train(docs, labels.where("quality = 1"))
    np.testing.assert_array_equal(no_bad.weights, learned.weights)


def test_without_trusted_documents_all_stay(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (7, 1)], "doc_id long, quality int")
    model = Quality()
    for said in (labels, labels.where("false")):
        assert [r.quality for r in model.score(docs, model.train(docs, said)).collect()] == [1.0, 1.0]
    assert model.score(docs.where("false"), model.train(docs.where("false"), labels)).count() == 0
    one = model.train(docs, labels.withColumn("quality", F.lit(1)))
    assert all(0 <= r.quality <= 1 for r in model.score(docs, one).collect())


@pytest.mark.parametrize("prior", [0.2, 0.6, 0.9])
def test_prior_and_risk(prior):
    n = 40_000
    good = RNG.random(n) < prior
    x = np.c_[RNG.normal(np.where(good, 2.0, -2.0)), np.ones(n)]
    sample = np.c_[RNG.normal(2.0, size=n // 4), np.ones(n // 4)]
    histogram = lambda v: np.histogram(v[:, 0], 200, (-8, 8))[0]
    assert class_prior(histogram(x), histogram(sample)) == pytest.approx(prior, abs=0.04)
    moments = [m.T @ m / len(m) for m in (sample, x)]
    weights = non_negative_fit(*moments, prior, 1e-6)

    def risk(w):
        square = lambda rows, sign: np.mean((1 + sign * (rows @ w)) ** 2) / 4
        return prior * square(sample, -1) + max(0.0, square(x, 1) - prior * square(sample, 1))

    least = risk(weights)
    assert all(least <= risk(weights + step) + 1e-6 for step in RNG.normal(0, 0.05, (300, 2)))
