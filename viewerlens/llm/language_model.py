"""Score texts with a language model that is gathered from the corpus.

Every word of a running text is a binary code, whose bits a context-mixing model predicts from
the words before it (see ``context_mixing``). The words without a code of their own share one.
Which of them it is follows from their counts in the whole corpus, and for words that the corpus
doesn't have from their spelling. Spelling mixes contexts too: for every bit of a word's bytes,
predictors that look at the last 1 to 5 bytes give odds, combined by gated weights and corrected
by an adaptive map. Counts and spelling are joined in proportion to the share of words seen once,
which estimates how often a new word comes. Going through a text, the model adapts to it: a word's
earlier occurrences in the text count beside its predicted probability.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewerlens.llm.context_mixing import CONTEXTS, DEPTH, OTHER, ContextMixer, Levels, Vocabulary, fitted
from viewerlens.llm.context_mixing import SLOTS as MIXED_SLOTS
from viewerlens.llm.scratch import written
from viewerlens.llm.sketch import summed_vector
from viewerlens.llm.text import HashTable, mix, slices, split_words

ORDERS = (1, 2, 3, 5)
SLOTS = 1 << 18
STEPS = 24
HELD_WORDS = 1_000_000  # counts of words that a task gathers before it passes them on
_END = 10  # ends the spelling of a word; no word has this byte


class SpellingModel:
    """Bit predictors over hashed contexts, gated mixing weights, and an adaptive map of the result."""

    def __init__(self, counts: np.ndarray):
        counts = counts.reshape(len(ORDERS), SLOTS, 2)
        self.counts = np.minimum(counts, 0x7FFFFFFF).astype(np.int32)
        self.odds = np.log((self.counts[..., 1] + 0.2) / (self.counts[..., 0] + 0.2)).astype(np.float32)
        self.weights = np.full(((len(ORDERS) + 1) * 8, len(ORDERS)), 0.4, np.float32)
        self.map = np.tile(1 / (1 + np.exp(-np.linspace(-8, 8, STEPS + 1))), (len(self.weights), 1))

    @staticmethod
    def bits(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of every bit of the words: its value, its slot for each order, and its word."""
        length = np.array([len(w) + 1 for w in words])
        data = np.frombuffer(b"\n".join(words) + b"\n", np.uint8).astype(np.uint32)
        word = np.repeat(np.arange(len(words)), length)
        place = np.arange(len(data)) - np.repeat(np.cumsum(length) - length, length)
        context, slots = np.full(len(data), 0x9E3779B1, np.uint32), []
        shift = np.arange(7, -1, -1, dtype=np.uint32)
        node = (1 << (7 - shift)) | (data[:, None] >> (shift + np.uint32(1)))
        for back in range(1, max(ORDERS) + 1):
            earlier = np.where(place >= back, np.roll(data, back), _END).astype(np.uint32)
            context = (context ^ earlier) * np.uint32(0x85EBCA6B)
            context ^= context >> np.uint32(15)
            if back in ORDERS:
                slots.append((((context[:, None] + node * np.uint32(0x27D4EB2F)) * np.uint32(0xC2B2AE35)) >> np.uint32(14)).ravel())
        return (data[:, None] >> shift & np.uint32(1)).ravel().astype(np.int64), np.stack(slots), np.repeat(word, 8)

    @classmethod
    def count(cls, words: list[bytes]) -> np.ndarray:
        """How often each slot saw a 0 and a 1."""
        bit, slots, _ = cls.bits(words)
        return np.concatenate([np.bincount(s.astype(np.int64) * 2 + bit, minlength=2 * SLOTS) for s in slots])

    def _mix(self, odds: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        gate = (odds != 0).sum(axis=0) * 8 + places
        return gate, np.clip((self.weights[gate].T * odds).sum(axis=0), -7.99, 7.99)

    def levels(self) -> Levels:
        return Levels(self.counts.astype(np.int64), 0.2, 6, 1.2)

    @classmethod
    def tally(cls, words: list[bytes], levels: Levels) -> np.ndarray:
        """How often each combination of odds came before a 0 and a 1, by the bit's place in its byte."""
        bit, slots, _ = cls.bits(words)
        place = np.arange(len(bit)) % 8
        return np.bincount(place * levels.size + levels.rows(slots, bit), minlength=8 * levels.size)

    def fit(self, levels: Levels, table: np.ndarray) -> SpellingModel:
        """Fit weights and map to a table of outcomes."""
        for place, part in enumerate(table.reshape(8, -1)):
            odds, zeros, ones = levels.outcomes(part)
            known = (odds != 0).sum(axis=0)
            for gate in range(place, len(self.weights), 8):
                inside = known == gate // 8
                self.weights[gate] = fitted(odds[:, inside], zeros[inside], ones[inside], self.weights[gate])
            gate, z = self._mix(odds, place)
            cell = gate * (STEPS + 1) + np.rint((z + 8) / 16 * STEPS).astype(int)
            hits, hit = (np.bincount(cell, n, self.map.size).reshape(self.map.shape) for n in (zeros + ones, ones))
            self.map = (hit + 20 * self.map) / (hits + 20)
        return self

    def log10(self, words: list[bytes]) -> np.ndarray:
        """The log10 probability of spelling each word and ending it."""
        out = []
        for i in range(0, len(words), 5000):
            part = words[i:i + 5000]
            bit, slots, word = self.bits(part)
            gate, z = self._mix(np.stack([o[s] for o, s in zip(self.odds, slots)]), np.arange(len(bit)) % 8)
            at = (z + 8) / 16 * STEPS
            low = at.astype(int)
            mapped = self.map[gate, low] * (low + 1 - at) + self.map[gate, low + 1] * (at - low)
            p = np.clip((1 / (1 + np.exp(-z)) + mapped) / 2, 1e-4, 1 - 1e-4)
            out.append(np.bincount(word, np.log10(np.where(bit == 1, p, 1 - p)), len(part)))
        return np.concatenate(out) if out else np.zeros(0)


@dataclass(frozen=True)
class CorpusModel:
    """Settings: how many frequent words every task holds, and how many have codes.

    Other words are looked up by a join, whatever their number. Counts and the weights of the
    mixers come from the whole corpus: those of spelling from all its distinct words, those of running
    text from all texts. The prediction counts as much as ``inertia`` words of the text itself.
    """

    frequent: int = 200_000
    coded: int = 8_192
    inertia: float = 200.0

    def scores(self, docs: DataFrame) -> DataFrame:
        """Score every row of ``docs (doc_id, text, held_out)``; rows not held out are learnt from.

        Adds ``n_tokens, n_known, train_tokens, base_score, score, bits_per_byte``. Tokens are
        the words, A-Z in lower case, and one end. ``base_score`` is the log10 probability
        under counts plus 0.1 each, ``score`` that under the model. Null texts are empty
        ones; a null ``held_out`` counts as false; ids may repeat or be null.
        """
        docs = docs.select("doc_id", "text", F.coalesce("held_out", F.lit(False)).alias("held_out"))
        counted = docs.where("not held_out").select("text").mapInArrow(count_words, "hash long, word binary, n long")
        counted = counted.groupBy("hash").agg(F.min("word").alias("word"), F.sum("n").alias("n"))
        words = written(counted, "words")
        ends = docs.where("not held_out").count()
        total, distinct, once = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1)).first()
        total, distinct = total + ends, distinct + (ends > 0)

        def spelled(length: int, count: Callable[[list[bytes]], np.ndarray]) -> np.ndarray:
            def sums(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
                total = np.zeros(length, np.int64)
                for batch in batches:
                    part = batch.column("word").to_pylist()
                    for i in range(0, len(part), 10_000):
                        total += count(part[i:i + 10_000])
                return total
            return summed_vector(words.select("word"), length, sums)

        model = SpellingModel(spelled(len(ORDERS) * SLOTS * 2, SpellingModel.count))
        levels = model.levels()
        told = docs.sparkSession.sparkContext.broadcast(levels)
        model.fit(levels, spelled(8 * levels.size, lambda part: SpellingModel.tally(part, told.value)))
        codes = words.orderBy(F.desc("n"), "hash").limit(self.coded).select("hash", "n").toArrow()
        coded = codes["n"].to_numpy()
        others = max(0, total - ends - int(coded.sum()))
        new = (once - int((coded == 1).sum()) + 1) / (others + 2)  # the chance that a word without a code is new, by Good and Turing
        mixer = docs.sparkSession.sparkContext.broadcast(self._mixer(docs.where("not held_out"), Vocabulary(codes["hash"].to_numpy().view(np.uint64), coded, ends, others)))
        shared = docs.sparkSession.sparkContext.broadcast(model)

        def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.record_batch({"hash": batch.column("hash"), "n": batch.column("n"),
                                       "spelling": pa.array(shared.value.log10(batch.column("word").to_pylist()))})

        words = written(words.mapInArrow(spell, "hash long, n long, spelling double"), "spelled-words")
        often = 0 if distinct <= self.frequent else words.agg(F.percentile_approx("n", 1 - self.frequent / distinct, 10_000)).first()[0]
        hashes, *known = (column.to_numpy() for column in words.where(F.col("n") > often).select("hash", "n", "spelling").toArrow())
        order = np.argsort(hashes.view(np.uint64))
        known = docs.sparkSession.sparkContext.broadcast((HashTable(hashes.view(np.uint64)[order]), *(column[order] for column in known)))
        base = lambda n: np.log10((n + 0.1) / (total + 0.1 * (distinct + 1)))
        inertia = self.inertia
        among_others = lambda n, spelling: (1 - new) * n / max(others, 1) + new * 10.0 ** spelling

        def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table, counts, spellings = known.value
            for batch in slices(batches):
                split = split_words(batch.column("text"), lower=True)
                hashes = split.hashes()
                h = hashes.view(np.int64)
                text = np.repeat(np.arange(len(batch)), np.diff(split.first))
                at, hit = table.find(hashes)
                at = at[hit]
                rare = np.flatnonzero(~hit)
                before = earlier(h ^ mix(text.astype(np.uint64) + np.uint64(1)).view(np.int64))
                tokens = mixer.value.vocabulary.tokens(split, hashes)
                predicted, word = mixer.value.log10(tokens), np.arange(len(h)) + text
                ends_at = split.first[1:] + np.arange(len(batch))
                chance, coded = 10.0 ** predicted[word], tokens[1:][word] != OTHER
                likely = chance.copy()
                likely[hit] *= np.where(coded[hit], 1, among_others(counts[at], spellings[at]))
                settled = hit | coded
                score = np.bincount(text[settled], np.log10(before[settled] + inertia * likely[settled]), len(batch))
                place = np.arange(len(h)) - split.first[text]
                spread = np.bincount(text, np.log10(place + inertia), len(batch)) + np.log10(np.diff(split.first) + inertia)
                # Words of documents learnt from are all in the table of words; others may have to be spelled here.
                strange = rare[batch.column("held_out").to_numpy(zero_copy_only=False)[text[rare]]]
                own = np.full(len(h), np.nan)
                own[strange] = shared.value.log10(split.words(strange).to_pylist())
                offsets = pa.array(np.searchsorted(rare, split.first), pa.int32())
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id"), "held_out": batch.column("held_out"), "n_bytes": pa.array(np.bincount(text, split.ends - split.starts + 1, len(batch)).astype(np.int64)),
                    "n_tokens": pa.array(np.diff(split.first) + 1), "n_known": pa.array(np.bincount(text[hit], minlength=len(batch)) + int(ends > 0)),
                    "base_score": pa.array(np.bincount(text[hit], base(counts[at]), len(batch)) + base(ends)),
                    "score": pa.array(score + predicted[ends_at] + np.log10(inertia) - spread),
                    "rare": pa.ListArray.from_arrays(offsets, pa.array(h[rare])), "own": pa.ListArray.from_arrays(offsets, pa.array(own[rare])),
                    "before": pa.ListArray.from_arrays(offsets, pa.array(before[rare])),
                    "chance": pa.ListArray.from_arrays(offsets, pa.array(np.where(coded, 0, chance)[rare].astype(np.float32)))})  # 0: in the score already

        looked = docs.mapInArrow(look_up, "doc_id long, held_out boolean, n_bytes long, n_tokens long, n_known long, base_score double, score double, rare array<bigint>, own array<double>, before array<bigint>, chance array<float>")
        looked = written(looked.withColumn("row", F.monotonically_increasing_id()), "frequent-words")
        rare = looked.select("row", F.explode(F.arrays_zip("rare", "own", "before", "chance")).alias("r")).select("row", F.col("r.rare").alias("hash"), "r.own", "r.before", "r.chance")
        n, spelling = F.coalesce("n", F.lit(0)), F.coalesce("spelling", "own")
        rest = rare.join(words, "hash", "left").groupBy("row").agg(
            F.count("n").alias("more_known"), F.sum(F.log10((n + 0.1) / (total + 0.1 * (distinct + 1)))).alias("more_base"),
            F.sum(F.when(F.col("chance") > 0, F.log10(F.col("before") + inertia * F.col("chance") * ((1 - new) * n / max(others, 1) + new * F.pow(F.lit(10.0), spelling))))).alias("more"))
        plus = lambda a, b: (F.col(a) + F.coalesce(b, F.lit(0))).alias(a)
        scored = looked.drop("rare", "own", "before", "chance").join(rest, "row", "left").select(
            "doc_id", "held_out", "n_tokens", plus("n_known", "more_known"), F.lit(total).cast("long").alias("train_tokens"),
            plus("base_score", "more_base"), plus("score", "more"), "n_bytes")
        return scored.withColumn("bits_per_byte", -F.col("score") / np.log10(2) / (F.col("n_bytes") + 1)).drop("n_bytes")

    def _mixer(self, docs: DataFrame, vocabulary: Vocabulary) -> ContextMixer:
        """The model of running text: counts and weights from all of ``docs``."""
        def summed(length: int, add: Callable[[np.ndarray, np.ndarray], None]) -> np.ndarray:
            def sums(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
                total = np.zeros(length, np.int64)
                for batch in slices(batches):
                    split = split_words(batch.column("text"), lower=True)
                    add(vocabulary.tokens(split, split.hashes()), total)
                return total
            return summed_vector(docs.select("text"), length, sums)

        counts = summed(CONTEXTS * MIXED_SLOTS * 2, vocabulary.count)
        mixer, levels = ContextMixer(vocabulary, counts), ContextMixer.levels(counts)
        told = docs.sparkSession.sparkContext.broadcast(levels)
        mixer.fit(levels, summed(DEPTH * levels.size, lambda tokens, table: vocabulary.tally(tokens, told.value, table)))
        return mixer


def earlier(keys: np.ndarray) -> np.ndarray:
    """How often each value occurs before its place."""
    order = np.argsort(keys, kind="stable")
    first = np.flatnonzero(np.diff(keys[order], prepend=keys[order[:1]] - 1 if len(keys) else 0))
    out = np.zeros(len(keys), np.int64)
    out[order] = np.arange(len(keys)) - np.repeat(first, np.diff(first, append=len(keys)))
    return out


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct words of each few MB of text with their counts."""
    def counted(found: list[tuple[np.ndarray, np.ndarray, pa.Array]]) -> pa.RecordBatch:
        hashes, counts, words = zip(*found)
        h, first, same = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
        n = np.bincount(same, np.concatenate(counts), len(h)).astype(np.int64)
        return pa.record_batch({"hash": pa.array(h.view(np.int64)), "word": pa.concat_arrays(words).take(pa.array(first)), "n": pa.array(n)})

    found = []
    for batch in slices(batches):
        split = split_words(batch.column("text"), lower=True)
        h, first, n = np.unique(split.hashes(), return_index=True, return_counts=True)
        found.append((h, n, split.words(first)))
        if sum(len(h) for h, *_ in found) >= HELD_WORDS:
            yield counted(found)
            found = []
    if found:
        yield counted(found)


def language_scores_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language-model scores of all documents; a tenth, by hash of the doc_id, is held out of training."""
    docs = spark.read.parquet(f"{base_dir.rstrip('/')}/documents.parquet")
    held_out = F.expr("crc32(cast(cast(doc_id as string) as binary)) % 10 = 0")
    return CorpusModel().scores(docs.select("doc_id", "text", held_out.alias("held_out")))
