"""A quality classifier learned from trusted good documents and unlabelled text, without any bad examples.

A linear model of how a text looks (which kinds of characters follow each other, and how much repeats)
minimises the non-negative unbiased risk of positive-unlabelled learning under squared loss. That risk needs
no more than the first and second moments of the features over the trusted documents and over all documents.
So one pass gathers the whole corpus into two small matrices, whatever its size, and the fit is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewerlens.llm.labelled import HELD_OUT, labelled_ids, with_label
from viewerlens.llm.sketch import summed_vector
from viewerlens.llm.text import slices

KINDS = ["", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\t\n\v\f\r", ".,;:", "'\"-()?/", "!"]
_KIND = np.full(256, len(KINDS), np.int64)  # other symbols
_KIND[128:] = 0  # letters beyond ASCII, for the most part
for _i, _characters in enumerate(KINDS):
    _KIND[[ord(c) for c in _characters]] = _i
_PAIRS = (len(KINDS) + 1) ** 2
FEATURES = _PAIRS + 3
_HASH_BITS, _GRAM = 12, 5
_UNIT = float(1 << 20)
_BINS, _SPAN = 4096, 8.0


def features(texts: pa.Array) -> np.ndarray:
    """A row for each text: roots of the shares of character pairs by kind, repetition, length, and 1."""
    out = np.zeros((len(texts), FEATURES))
    out[:, -1] = 1
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    for row, a, b in zip(out, ends[:-1], ends[1:]):
        text = data[a:b]
        row[-2] = np.log1p(len(text)) / 10
        if len(text) < 2:
            continue
        kind = _KIND[text]
        row[:_PAIRS] = np.sqrt(np.bincount(kind[:-1] * (len(KINDS) + 1) + kind[1:], minlength=_PAIRS) / (len(text) - 1))
        count = len(text) - _GRAM + 1
        if count > 1:
            grams = np.zeros(count, np.uint32)
            for i in range(_GRAM):
                grams = grams * np.uint32(0x01000193) + text[i:i + count]
            same = np.bincount((grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - _HASH_BITS)).astype(float)
            # How often two places of the text hold the same few characters, beyond chance.
            row[_PAIRS] = np.sqrt(max(0.0, (same * (same - 1)).sum() / (count * (count - 1.0)) - 0.5 ** _HASH_BITS))
    return out


@dataclass(frozen=True)
class Model:
    """A linear score of the features, and the logistic curve that makes it one from 0 to 1."""

    weights: np.ndarray
    slope: float
    shift: float

    def __call__(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * (features(texts) @ self.weights) + self.shift, -40, 40)))


def non_negative_fit(trusted: np.ndarray, corpus: np.ndarray, prior: float, ridge: float) -> np.ndarray:
    """Weights that minimise the non-negative unbiased risk, from both sets' mean products of features.

    The risk of taking bad documents for good is that over the corpus less the good documents' part in it. Where
    that difference is negative, which no true risk is, it counts as 0. The least of such a maximum is the least
    of the plain sum with some ``share``, from 0 to 1, of the difference, and is found by halving.
    """
    mean = corpus[-1]
    scale = np.append(np.sqrt(np.maximum(np.diag(corpus) - mean ** 2, 0))[:-1] + 1e-3, 1)
    to = np.diag(1 / scale)  # features less their means, by their deviations; the constant stays
    to[:-1, -1] = -mean[:-1] / scale[:-1]
    good, every, penalty = to @ trusted @ to.T, to @ corpus @ to.T, ridge * np.eye(len(mean))

    def fit(share: float) -> tuple[np.ndarray, float]:
        w = np.linalg.solve(prior * (1 - share) * good + share * every + penalty, prior * (1 + share) * good[-1] - share * every[-1])
        risk = [(1 + 2 * m[-1] @ w + w @ m @ w) / 4 for m in (every, good)]
        return w, risk[0] - prior * risk[1]

    weights, negative = fit(1.0)
    low, high = 0.0, 1.0
    while negative < 0 and high - low > 1e-6:
        share = (low + high) / 2
        weights, beyond = fit(share)
        low, high = (share, high) if beyond > 0 else (low, share)
    return weights @ to


@dataclass(frozen=True)
class Quality:
    """Settings; ``most`` trusted documents are learned from, and a score of ``cut`` or more counts as good.

    ``cut`` is also what a wrong rejection costs less than a wrong acceptance: at 0.3 it weighs 7 to 3.
    """

    most: int = 100_000
    ridge: float = 0.01
    cut: float = 0.3
    priors: tuple[float, ...] = tuple(i / 20 for i in range(1, 20))

    def train(self, docs: DataFrame, labels: DataFrame) -> Model | None:
        """Learn from ``docs (doc_id, text)`` and those of them whose ``quality`` is 1 in ``labels``.

        All documents count as unlabelled text. Without a trusted document there is no model.
        """
        ids = labelled_ids(docs, labels.where("quality is not null"), "quality", self.most).where("quality = 1")
        # A quarter of the trusted documents judges what the others teach.
        rows = with_label(docs.select("doc_id", "text"), ids.select("doc_id", F.expr("if(xxhash64(doc_id, 9) % 4 = 0, 2, 1)").alias("fold"))).select("text", "fold")
        wide = FEATURES * FEATURES

        def moments(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            sums = np.zeros((3, FEATURES, FEATURES))
            for batch in slices(batches):
                x, fold = features(batch.column("text")), pc.fill_null(batch.column("fold"), 0).to_numpy()
                sums[0] += x.T @ x
                for f in (1, 2):
                    sums[f] += x[fold == f].T @ x[fold == f]
            return np.rint(sums.ravel() * _UNIT).astype(np.int64)

        corpus, taught, judging = summed_vector(rows, 3 * wide, moments).reshape(3, FEATURES, FEATURES) / _UNIT
        if not (taught + judging)[-1, -1]:
            return None
        if not taught[-1, -1] or not judging[-1, -1]:  # too few to spare any
            taught = judging = taught + judging
        fits = np.stack([non_negative_fit(taught / taught[-1, -1], corpus / corpus[-1, -1], prior, self.ridge) for prior in self.priors], axis=1)

        def histograms(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            sums = np.zeros((3, len(self.priors), _BINS), np.int64)
            for batch in slices(batches):
                at = np.clip((features(batch.column("text")) @ fits / _SPAN + 0.5) * _BINS, 0, _BINS - 1).astype(np.int64)
                fold = pc.fill_null(batch.column("fold"), 0).to_numpy()
                for f in range(3):
                    for k in range(len(self.priors)):
                        sums[f, k] += np.bincount(at[fold == f, k], minlength=_BINS)
            return sums.ravel()

        other, *trusted = summed_vector(rows, 3 * len(self.priors) * _BINS, histograms).reshape(3, len(self.priors), _BINS)
        good, judges = sum(trusted), trusted[1] if trusted[1].any() and trusted[0].any() else sum(trusted)
        every = other + good
        prior = min(class_prior(e, g) for e, g in zip(every, judges))
        best = int(np.argmin([abs(p - prior) for p in self.priors]))
        return self.calibrated(fits[:, best], every[best], good[best], prior)

    def calibrated(self, weights: np.ndarray, every: np.ndarray, good: np.ndarray, prior: float) -> Model:
        """Place ``cut`` where wrong decisions cost least, as judged by the scores of all and of trusted documents."""
        rejected = np.append(0, np.cumsum(good)) / good.sum()
        accepted = 1 - np.append(0, np.cumsum(every)) / every.sum()
        cost = (1 - self.cut) * prior * rejected + self.cut * (accepted - prior * (1 - rejected))
        # Take the middle of the cuts that so many trusted documents can't tell from the best one.
        best, near = int(np.argmin(cost)), cost <= cost.min() + 0.1 / np.sqrt(good.sum())
        run = best - np.argmin(np.append(near[best::-1], False)) + 1, best + np.argmin(np.append(near[best:], False)) - 1
        edge = ((run[0] + run[-1]) / 2 / _BINS - 0.5) * _SPAN
        usual = ((np.searchsorted(rejected, 0.5) - 0.5) / _BINS - 0.5) * _SPAN
        slope = 4 / max(usual - edge, 0.05)
        return Model(weights, slope, np.log(self.cut / (1 - self.cut)) - slope * edge)

    def score(self, docs: DataFrame, model: Model | None) -> DataFrame:
        """All columns of ``docs`` and ``quality``, from 0 to 1, from the whole text alone.

        Null and empty texts get the score of a text without characters. Without a model nothing speaks against
        any document, and all score 1. A column of ``docs`` called ``quality`` is replaced.
        """
        if model is None:
            return docs.withColumn("quality", F.lit(1.0))
        shared = docs.sparkSession.sparkContext.broadcast(model)

        @F.pandas_udf("double")
        def rate(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                pieces = slices(iter([pa.record_batch({"text": pa.array(texts, pa.string(), from_pandas=True)})]))
                yield pd.Series(np.concatenate([np.zeros(0), *(shared.value(piece.column("text")) for piece in pieces)]))

        return docs.withColumn("quality", rate("text"))


def class_prior(every: np.ndarray, good: np.ndarray) -> float:
    """The share of good documents among all, from histograms of the scores of all and of good ones.

    Above any score, good documents are at most all that is there; the tightest such bound is the estimate.
    Each bound allows for the chance error of its counts.
    """
    above, kept = np.cumsum(every[::-1]) / every.sum(), np.cumsum(good[::-1]) / good.sum()
    error = np.sqrt(1 / every.sum()) + np.sqrt(1 / good.sum())
    known = kept > 0
    return float(np.clip(((above[known] + error) / kept[known]).min() - error, 0.01, 1.0))


def document_quality_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of all documents; a fifth of the labels, by hash of the doc_id, is held out of training."""
    base, model = base_dir.rstrip("/"), Quality()
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{base}/labels.parquet").where(f"not {HELD_OUT}")
    return model.score(docs, model.train(docs, labels)).select(
        "doc_id", F.expr(HELD_OUT).alias("held_out"), F.col("quality").alias("score"), (F.col("quality") >= model.cut).cast("int").alias("predicted"))
