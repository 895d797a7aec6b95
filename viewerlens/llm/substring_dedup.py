"""Remove passages that an earlier document has word for word.

Rabin-Karp hashes of all windows of a fixed number of words are counted over the
corpus. Most windows of a corpus occur once, and shipping their hashes would cost more
than the texts. Equal windows have the same *anchor*, the smallest hash of the short word
runs inside, and neighbouring windows mostly share theirs. So anchors are counted first,
and only windows whose anchor occurs in several documents are counted themselves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewerlens.llm.scratch import written
from viewerlens.llm.text import Words, flat_lists, long_lists, mix, sequence_hashes, slices, split_words

BASE = 0x5851F42D4C957F2D


def rolling_hashes(h: np.ndarray, n: int) -> np.ndarray:
    """Rabin-Karp hashes modulo 2**64 of every ``n`` consecutive word hashes.

    Prefix sums of h[i] * BASE**i give the sum over a window; the inverse power of the
    odd base moves it to the origin.
    """
    if len(h) < n:
        return h[:0]
    power = lambda b, k: np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(k - 1, b, np.uint64)]), dtype=np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(h * power(BASE, len(h)), dtype=np.uint64)])
    return mix((sums[n:] - sums[:-n]) * power(pow(BASE, -1, 1 << 64), len(h) - n + 1))


def sliding_minimum(x: np.ndarray, n: int) -> np.ndarray:
    """The minimum of every ``n`` consecutive values, by doubling the width."""
    width = 1
    while 2 * width <= n:
        x = np.minimum(x[:-width], x[width:])
        width *= 2
    return np.minimum(x[:len(x) - n + width], x[n - width:]) if n > width else x


@dataclass(frozen=True)
class SubstringDedup:
    """Settings: the window's length in words, and that of the runs that anchors are taken from."""

    window: int = 50
    run: int = 10

    def _windows(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of every window inside a text: the text, the anchor and the hash."""
        h = words.hashes()
        text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
        if len(h) < self.window:
            return text[:0], h[:0], h[:0]
        anchors = sliding_minimum(sequence_hashes(h, self.run), self.window - self.run + 1)
        inside = text[:len(anchors)] == text[self.window - 1:]
        return text[:len(anchors)][inside], anchors[inside], rolling_hashes(h, self.window)[inside]

    def _repeated(self, rows: DataFrame, key: str) -> DataFrame:
        """``(doc_id, keys)``: each document's keys that another document has, too, with the smallest document of each."""
        shared = written(rows.groupBy(key).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                         .where("first < last").select(key, "first"), f"shared-{key}s")
        return rows.join(shared, key)

    def deduplicated(self, docs: DataFrame, digest: bool = False) -> DataFrame:
        """``(doc_id, n_words, n_removed, removed, kept)`` for every row of ``docs (doc_id, text)``.

        A word goes if a window covers it whose word sequence starts in a document with
        a smaller doc_id as well, be that copy itself removed or not. ``removed`` lists the
        maximal intervals of removed words ``[start, end)``. ``kept`` has the words left,
        joined by single spaces, or its SHA-256 in hexadecimal if ``digest`` is set. Null
        texts have no words. Rows with a null doc_id are kept whole and remove nothing;
        rows that repeat a doc_id are one document and don't remove each other's words.
        """
        docs = docs.select("doc_id", "text")
        anchors = docs.where("doc_id is not null").mapInArrow(self._anchors, "anchor long, doc_id long")
        anchors = self._repeated(written(anchors, "anchors"), "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors"))
        looked = written(docs.join(anchors, "doc_id", "left").mapInArrow(
            self._looked(digest), "doc_id long, text string, anchors array<bigint>, n_words long, kept string"), "texts")
        some = looked.where("anchors is not null").select("doc_id", "text", "anchors")
        windows = written(some.mapInArrow(self._candidates, "window long, doc_id long"), "windows")
        later = self._repeated(windows, "window").where("doc_id > first").groupBy("doc_id").agg(F.collect_set("window").alias("windows"))
        schema = "doc_id long, n_words long, n_removed long, removed array<struct<start: bigint, end: bigint>>, kept string"
        cut = some.select("doc_id", "text").join(later, "doc_id", "left").mapInArrow(self._cut(digest), schema)
        whole = looked.where("anchors is null").select("doc_id", "n_words", F.lit(0).cast("long").alias("n_removed"), F.expr(
            "cast(array() as array<struct<start: bigint, end: bigint>>)").alias("removed"), "kept")
        return whole.unionByName(cut)

    def _anchors(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            text, anchor, _ = self._windows(split_words(batch.column("text")))
            new = np.ones(len(text), bool)
            new[1:] = (text[1:] != text[:-1]) | (anchor[1:] != anchor[:-1])
            yield pa.record_batch({"anchor": pa.array(anchor[new].view(np.int64)), "doc_id": batch.column("doc_id").take(pa.array(text[new]))})

    def _looked(self, digest: bool):
        """Finish the documents that share no anchor; hand on the texts of the others."""
        def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                shared, texts = batch.column("anchors").is_valid().to_pylist(), batch.column("text").to_pylist()
                words = [None if s else (t or "").encode().split() for s, t in zip(shared, texts)]
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id"), "text": pa.array([t if s else None for s, t in zip(shared, texts)], pa.string()), "anchors": batch.column("anchors"),
                    "n_words": pa.array([None if w is None else len(w) for w in words], pa.int64()),
                    "kept": pa.array([None if w is None else joined(w, digest) for w in words], pa.string())})
        return look

    def _candidates(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            text, anchor, window = self._windows(split_words(batch.column("text")))
            found = member(text, anchor, *flat_lists(batch.column("anchors")))
            yield pa.record_batch({"window": pa.array(window[found].view(np.int64)), "doc_id": batch.column("doc_id").take(pa.array(text[found]))})

    def _cut(self, digest: bool):
        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                split = split_words(batch.column("text"))
                text, _, window = self._windows(split)
                found = member(text, window, *flat_lists(batch.column("windows")))
                counts, rows = np.diff(split.first), []
                # A window's place is the text's first word plus its rank among the text's windows.
                start = np.arange(len(text)) - np.searchsorted(text, text)
                edges = np.searchsorted(text, np.arange(len(batch) + 1))
                for k, (doc, t) in enumerate(zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist())):
                    at = start[edges[k]:edges[k + 1]][found[edges[k]:edges[k + 1]]]
                    change = np.zeros(counts[k] + 1, np.int64)
                    np.add.at(change, at, 1)
                    np.add.at(change, at + self.window, -1)
                    keep = np.cumsum(change)[:-1] == 0
                    border = np.flatnonzero(np.diff(np.concatenate([[True], keep, [True]])))
                    rows.append({"doc_id": doc, "n_words": int(counts[k]), "n_removed": int((~keep).sum()),
                                 "removed": [{"start": int(a), "end": int(b)} for a, b in border.reshape(-1, 2)],
                                 "kept": joined(compress((t or "").encode().split(), keep), digest)})
                yield pa.RecordBatch.from_pylist(rows, pa.schema([
                    ("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()),
                    ("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("kept", pa.string())]))
        return cut


def joined(words: Iterator[bytes], digest: bool) -> str:
    kept = b" ".join(words)
    return hashlib.sha256(kept).hexdigest() if digest else kept.decode()


def member(text: np.ndarray, value: np.ndarray, listed: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Which values are in the list of their own text."""
    salt = lambda k: mix(k.astype(np.uint64) + np.uint64(1))
    return np.isin(value ^ salt(text), listed.view(np.uint64) ^ salt(np.repeat(np.arange(len(lengths)), lengths)))


def repeated_passages_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Remove repeated 50-word passages from all documents; the texts left are given by their digests."""
    docs = spark.read.parquet(f"{base_dir.rstrip('/')}/documents.parquet")
    return SubstringDedup().deduplicated(docs, digest=True).select("doc_id", "n_words", "n_removed", F.col("kept").alias("kept_sha256"), "removed")
