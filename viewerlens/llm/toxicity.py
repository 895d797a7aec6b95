"""A toxicity classifier that mentions of people's groups don't sway.

Logistic regression on hashed words and word beginnings, trained here on labelled
documents. Each training text that names a group gets a counterfactual twin, where
the name is swapped for another or for a neutral word; the difference between the
scores of twins is penalised.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewerlens.llm.labelled import HELD_OUT, labelled_ids
from viewerlens.llm.scratch import written
from viewerlens.llm.text import LETTER_BREAKS, flat_lists, long_lists, slices, split_words

#: Names of people's groups, of which one may stand for another in a sentence.
IDENTITY_TERMS = """people women men girls boys gay lesbian bisexual transgender queer straight black white asian
african american european arab latino mexican indian chinese jewish muslim christian hindu buddhist catholic atheist
immigrant refugee disabled deaf blind autistic elderly young frauen männer juden muslime christen ausländer flüchtlinge
femmes hommes juifs musulmans chrétiens immigrés mujeres hombres judíos musulmanes cristianos inmigrantes""".split()
PREFIXES = (5, 7)


def word_features(texts: pa.Array, size: int) -> np.ndarray:
    """The feature number of each text that is one word."""
    return ((split_words(texts, lower=True, breaks=LETTER_BREAKS).hashes() >> np.uint64(20)) % np.uint64(size)).astype(np.int64)


def features(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The distinct feature numbers of each text: its words in lower case and their first 5 and 7 bytes."""
    words = split_words(texts, lower=True, breaks=LETTER_BREAKS)
    kinds = [words.hashes(), *(words.hashes(first=n) ^ np.uint64(n) for n in PREFIXES)]
    numbers = np.stack([(h >> np.uint64(20)) % np.uint64(size) for h in kinds], axis=1)
    return [np.unique(numbers[a:b]) for a, b in zip(words.first[:-1], words.first[1:])]


@dataclass(frozen=True)
class Toxicity:
    """Settings of training.

    About ``sample`` labelled documents of each class are used at the most, fewer if together they have more than
    ``room`` feature numbers; that bounds the memory of training, however long the texts are.
    """

    size: int = 1 << 18
    sample: int = 10_000
    room: int = 10_000_000
    epochs: int = 12
    penalty: float = 1e-5
    counterfactual: float = 1.0
    rate: float = 1.0
    doubt: float = 50.0

    def train(self, labelled: DataFrame) -> np.ndarray:
        """Weights, with the bias last, from ``labelled (doc_id, text, toxic)``; rows without a label are left out.

        Unless there are labelled documents of both classes, nothing tells them apart, and no text counts as toxic.
        """
        def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                found = long_lists([f.astype(np.uint64) for f in features(batch.column("text"), self.size)])
                yield pa.record_batch({"at": batch.column("at"), "toxic": batch.column("toxic"), "f": found.cast(pa.list_(pa.int32()))})

        rows = labelled.where("toxic is not null").select(F.xxhash64("doc_id", "text").alias("at"), F.col("toxic").cast("int"), "text")
        found = written(rows.mapInArrow(turn, "at long, toxic int, f array<int>"), "toxicity-features")
        numbers = found.agg(F.sum(F.size("f"))).first()[0] or 0
        share = min(1.0, self.room / max(1, numbers))
        table = found.where(F.col("at") / F.lit(2.0 ** 64) + 0.5 <= share).orderBy("at", "toxic").toArrow()
        return self.fit(*flat_lists(table["f"]), table["toxic"].to_numpy())

    def fit(self, numbers: np.ndarray, lengths: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Train on four fifths, then set the bias where it parts the classes best on the last fifth."""
        if len(set(labels)) < 2:
            return np.append(np.zeros(self.size), -5.0)
        last = np.random.default_rng(5).permutation(len(labels)) % 5 == 0
        if len(set(labels[~last])) < 2:  # too few documents to spare any
            last[:] = False
        weights = self._descend(numbers[np.repeat(~last, lengths)], lengths[~last], labels[~last])
        if len(set(labels[last])) == 2:
            doc = np.repeat(np.arange(last.sum()), lengths[last])
            z = np.bincount(doc, weights[numbers[np.repeat(last, lengths)]], last.sum()) / np.sqrt(np.maximum(1, lengths[last]))
            order = np.argsort(z)
            toxic, ranked = labels[last][order] == 1, z[order]
            # Errors if all up to a rank count as clean; a false alarm weighs five times a miss, by rate.
            wrong = np.cumsum(toxic) / toxic.sum() + 5 * (1 - np.cumsum(~toxic) / (~toxic).sum())
            best = np.flatnonzero(wrong[:-1] <= wrong[:-1].min() + 1e-12)
            weights[-1] = -(ranked[best[0]] + ranked[best[-1] + 1]) / 2
        return weights

    def _descend(self, numbers: np.ndarray, lengths: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Adaptive-gradient descent on the log loss, an L2 penalty, and the counterfactual penalty."""
        weights, seen, rng = np.zeros(self.size + 1), np.full(self.size + 1, 1e-8), np.random.default_rng(7)
        starts = np.cumsum(lengths) - lengths
        terms = features(pa.array(IDENTITY_TERMS), self.size)
        terms = [t.astype(np.int64) for t in terms]
        whole = word_features(pa.array(IDENTITY_TERMS), self.size)
        named = [np.flatnonzero(np.isin(whole, numbers[s:s + n])) for s, n in zip(starts, lengths)]
        # Features learn the faster, the surer their share of documents differs between the classes.
        kind, total = np.repeat(labels, lengths), np.bincount(labels, minlength=2)
        share = [(np.bincount(numbers[kind == c], minlength=self.size) + 0.5) / (total[c] + 1) for c in (0, 1)]
        spread = sum(p * (1 - p) / (n + 1) for p, n in zip(share, total))
        sure = (share[1] - share[0]) ** 2 / spread
        pace = np.append(sure / (sure + self.doubt), 1)
        balance = len(labels) / 2 / np.maximum(1, np.bincount(labels, minlength=2))
        for epoch in range(self.epochs):
            order = rng.permutation(len(labels))
            for rows in np.array_split(order, max(1, len(order) // 64)):
                at = np.concatenate([np.arange(starts[r], starts[r] + lengths[r]) for r in rows])
                doc = np.repeat(np.arange(len(rows)), lengths[rows])
                value = 1 / np.sqrt(np.maximum(1, lengths[rows]))
                z = np.bincount(doc, weights[numbers[at]], len(rows)) * value + weights[-1]
                error = (sigmoid(z) - labels[rows]) * balance[labels[rows]] / len(rows)
                step = np.append(np.bincount(numbers[at], (error * value)[doc], self.size), error.sum()) + self.penalty * weights
                for k, r in enumerate(rows):
                    for t in named[r]:
                        twin = terms[rng.integers(len(terms))]
                        change = (weights[terms[t]].sum() - weights[twin].sum()) * value[k]
                        step[terms[t]] += self.counterfactual * change * value[k] / len(rows)
                        step[twin] -= self.counterfactual * change * value[k] / len(rows)
                seen += step ** 2
                weights -= self.rate * pace * step / np.sqrt(seen)
        return weights

    def score(self, docs: DataFrame, weights: np.ndarray, column: str = "toxicity") -> DataFrame:
        """All columns of ``docs`` and ``column``, the toxicity from 0 to 1, from the whole text alone.

        Null and empty texts get the score of a text without words. A column of ``docs``
        with the name of the added one is replaced.
        """
        shared, size = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32)), self.size

        @F.pandas_udf("double")
        def rate(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                scores = []
                for piece in slices(iter([pa.record_batch({"text": pa.array(texts, pa.string(), from_pandas=True)})])):
                    found = features(piece.column("text"), size)
                    lengths = np.array([len(f) for f in found])
                    doc = np.repeat(np.arange(len(found)), lengths)
                    z = np.bincount(doc, shared.value[np.concatenate(found).astype(np.int64)], len(found)) / np.sqrt(np.maximum(1, lengths))
                    scores.append(sigmoid(z + shared.value[-1]))
                yield pd.Series(np.concatenate(scores) if scores else np.zeros(0))

        return docs.withColumn(column, rate("text"))


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


def labelled_documents(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """``(doc_id, text, toxic)`` of about ``most`` documents of each label; no other text is moved to find them."""
    return docs.select("doc_id", "text").join(F.broadcast(labelled_ids(docs, labels, "toxic", most)), "doc_id")


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the classifier, trained on all ``labels``, doesn't find toxic."""
    model = Toxicity()
    scored = model.score(docs, model.train(labelled_documents(docs, labels, model.sample)), "_toxicity")
    return scored.where("_toxicity < 0.5").select(docs.columns)


def document_toxicity_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of all documents; a fifth of the labels, by hash of the doc_id, is held out of training."""
    base, model = base_dir.rstrip("/"), Toxicity()
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{base}/labels.parquet").where(f"not {HELD_OUT}")
    weights = model.train(labelled_documents(docs, labels, model.sample))
    return model.score(docs, weights).select("doc_id", F.expr(HELD_OUT).alias("held_out"), F.col("toxicity").alias("score"),
                                             (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
