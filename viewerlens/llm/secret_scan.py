"""Find secrets in texts by rules, and by a small character network over all other candidates.

The network is a one-layer convolution over the characters of a candidate and its
surroundings. Findings of the rules, in their places and in made-up ones, are its positive
labels; numbers, addresses, and words of running text are its negative ones. Whatever else
no rule names may be a secret, so the network doesn't learn from it but judges it.
"""

from __future__ import annotations

import copy
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewerlens.llm.scratch import written
from viewerlens.llm.sketch import summed_vector

KINDS = ("assign", "access", "hex", "model")
ASSIGN = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""")
ACCESS = re.compile(rb"AKIA[A-Z0-9]{14,}")
HEX = re.compile(rb"[0-9a-f]{16,}")
CANDIDATE = re.compile(rb"[A-Za-z0-9+/_.@=-]{12,}")
ADDRESS = re.compile(rb"[A-Za-z0-9._+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+[.=]*")
NUMBER = re.compile(rb"[0-9+/_.=-]+")
_WORD = rb"(?:[A-Z]?[a-z]+|[A-Z]+|[A-Z]?[a-z]{2,}(?:[A-Z][a-z]{2,})+)"
#: Words, or an identifier or path made of them, with at most four digits after each.
PLAIN = re.compile(rb"[/_.+-]*" + _WORD + rb"[0-9]{0,4}(?:[/_.+-]+(?:" + _WORD + rb"[0-9]{0,4}|[0-9]{1,4}))*[/_.+-]*")
ASSIGNED = re.compile(rb"""[=:]\x20*["']?\Z""")
BEFORE, LENGTH, WIDTH = 24, 64, 5
SCALE = 1 << 32
_PUNCTUATION = b" \n\"'=:;,.-_/+@#&?<>(){}[]|"
#: Characters' numbers: letters without case, one for all digits, some punctuation, and one for all others.
SYMBOL = np.full(256, 27 + len(_PUNCTUATION), np.int64)
for _i in range(26):
    SYMBOL[[ord("a") + _i, ord("A") + _i]] = _i
SYMBOL[ord("0"):ord("9") + 1] = 26
for _i, _c in enumerate(_PUNCTUATION):
    SYMBOL[_c] = 27 + _i
SYMBOLS = 28 + len(_PUNCTUATION)


def rule_spans(text: bytes) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` in bytes of the rules' findings, leftmost and non-overlapping per kind."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text.lower()) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    return sorted(found + [(m.start(), 2, m.end()) for m in HEX.finditer(text)])


def harmless(text: bytes, start: int, end: int) -> bool:
    """Whether a run is an address, a number, or plain words that aren't assigned to a name."""
    run = text[start:end]
    return bool(PLAIN.fullmatch(run) and not ASSIGNED.search(text[max(0, start - 4):start]) or ADDRESS.fullmatch(run) or NUMBER.fullmatch(run))


def other_candidates(text: bytes, known: list[tuple[int, int, int]], ordinary: bool = False) -> list[tuple[int, int]]:
    """Long runs that overlap none of the ``known`` spans: those that may be secrets, or the ``ordinary`` ones."""
    found, k, reach = [], 0, 0
    for m in CANDIDATE.finditer(text):
        while k < len(known) and known[k][0] < m.end():
            reach, k = max(reach, known[k][2]), k + 1
        if reach <= m.start() and harmless(text, *m.span()) == ordinary:
            found.append(m.span())
    return found


def window(text: bytes, start: int) -> bytes:
    """The surroundings of a candidate, padded to a fixed length."""
    left = text[max(0, start - BEFORE):start].rjust(BEFORE, b"\0")
    return (left + text[start:start + LENGTH - BEFORE]).ljust(LENGTH, b"\0")


class CharacterNetwork:
    """Convolution over one-hot characters, maximum over places, and a logistic output, calibrated after training."""

    def __init__(self, filters: int = 24, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.parts = [rng.normal(0, 0.15, (WIDTH * SYMBOLS, filters)), np.zeros(filters), rng.normal(0, 0.3, filters), np.zeros(1)]
        self.scale, self.shift, self.threshold = 1.0, 0.0, 0.5

    def _hidden(self, windows: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The windows' characters, and the filters' outputs at every place; padding adds nothing to them."""
        raw = np.frombuffer(b"".join(windows), np.uint8).reshape(-1, LENGTH)
        symbols = np.where(raw == 0, SYMBOLS, SYMBOL[raw])
        w, b = (p.astype(np.float32) for p in self.parts[:2])
        places, hidden = LENGTH - WIDTH + 1, b
        for k, part in enumerate(w.reshape(WIDTH, SYMBOLS, -1)):
            hidden = hidden + np.append(part, np.zeros((1, len(b)), np.float32), axis=0).take(symbols[:, k:k + places], axis=0)
        return symbols, np.maximum(hidden, 0)

    def _raw(self, windows: list[bytes]) -> np.ndarray:
        return np.concatenate([self._hidden(windows[i:i + 64])[1].max(axis=1) @ self.parts[2] + self.parts[3]
                               for i in range(0, len(windows), 64)] or [np.zeros(0)])

    def predict(self, windows: list[bytes]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale * self._raw(windows) + self.shift, -40, 40)))

    def fit(self, windows: list[bytes], labels: np.ndarray, epochs: int = 25) -> CharacterNetwork:
        """Train on three quarters and calibrate on the rest."""
        rng = np.random.default_rng(4)
        held = rng.permutation(len(labels)) % 4 == 0
        self.learn(windows, labels, np.flatnonzero(~held), epochs, rng)
        return self.calibrate(self._raw([windows[i] for i in np.flatnonzero(held)]), labels[held], np.ones(held.sum()))

    def learn(self, windows: list[bytes], labels: np.ndarray, rows: np.ndarray, epochs: int, rng: np.random.Generator) -> None:
        """Go through some of the rows in random order, and adapt the network to 64 at a time."""
        seen = [np.full(p.shape, 1e-6) for p in self.parts]
        for _ in range(epochs):
            for batch in np.array_split(rng.permutation(rows), max(1, len(rows) // 64)):
                v, c = self.parts[2:]
                symbols, hidden = self._hidden([windows[i] for i in batch])
                top = hidden.argmax(axis=1)
                best = np.take_along_axis(hidden, top[:, None], axis=1)[:, 0]
                error = (1 / (1 + np.exp(-np.clip(best @ v + c, -40, 40))) - labels[batch]) / len(batch)
                back = error[:, None] * v * (best > 0)
                under = [k * (SYMBOLS + 1) + np.take_along_axis(symbols, top + k, axis=1) for k in range(WIDTH)]
                at = np.stack(under) * len(v) + np.arange(len(v))
                step_w = np.bincount(at.ravel(), np.broadcast_to(back, at.shape).ravel(), WIDTH * (SYMBOLS + 1) * len(v))
                step_w = step_w.reshape(WIDTH, SYMBOLS + 1, -1)[:, :SYMBOLS].reshape(self.parts[0].shape)
                for p, s, g in zip(self.parts, seen, (step_w, back.sum(axis=0), best.T @ error, error.sum(keepdims=True))):
                    s += g ** 2
                    p -= 0.05 * g / np.sqrt(s)

    def calibrate(self, z: np.ndarray, labels: np.ndarray, n: np.ndarray, recall: float = 0.95) -> CharacterNetwork:
        """Fit scores to outputs ``z`` that came ``n`` times, and lower the threshold from 0.5 as far as ``recall`` there asks for."""
        self.scale, self.shift = 1.0, 0.0
        for _ in range(500):  # Platt scaling
            error = (1 / (1 + np.exp(-np.clip(self.scale * z + self.shift, -40, 40))) - labels) * n / max(1, n.sum())
            self.scale, self.shift = self.scale - 0.05 * (error * z).sum(), self.shift - 0.05 * error.sum()
        order = np.flatnonzero(labels == 1)
        order = order[np.argsort(self.scale * z[order])]
        if len(order):
            up_to = np.cumsum(n[order])
            least = z[order[min(np.searchsorted(up_to, (1 - recall) * up_to[-1], side="right"), len(order) - 1)]]
            self.threshold = min(0.5, 1 / (1 + np.exp(-np.clip(self.scale * least + self.shift, -40, 40))))
        else:
            self.threshold = 1.1
        return self


def with_made_up(windows: list[bytes], labels: list[int], seed: int = 6) -> tuple[list[bytes], np.ndarray]:
    """Labelled windows and others made up from them: secrets that the rules don't know, and ordinary words in a secret's place."""
    windows, labels, known = list(windows), list(labels), len(windows)
    rng = np.random.default_rng(seed)
    alphabet = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", np.uint8)
    plain = [w for w, y in zip(windows, labels) if not y] or [w[:BEFORE] * 3 for w in windows]
    for w, y in list(zip(windows, labels)):
        if y:  # made-up secrets of other alphabets, and ordinary words, named by words that the rules don't have
            letters = alphabet[:52] if rng.random() < 0.25 else alphabet
            value = rng.choice(letters, int(rng.integers(12, LENGTH - BEFORE + 1))).tobytes()
            word = bytes(c for c in plain[rng.integers(len(plain))][BEFORE:] if chr(c).isalpha() or c == 32)
            for text, label in ((value, 1), (word, 0)):
                name = windows[rng.integers(known)][:BEFORE - 3] + rng.choice([b" = ", b"=\"", b":  ", b": \""])
                after = b" " + plain[rng.integers(len(plain))][:BEFORE]
                windows.append((name[:BEFORE].ljust(BEFORE) + text + after).ljust(LENGTH, b" ")[:LENGTH])
                labels.append(label)
        else:  # ordinary words in a candidate's place
            windows.append((w[:BEFORE] + bytes(c for c in w if 97 <= c <= 122)).ljust(LENGTH, b" ")[:LENGTH])
            labels.append(0)
    return windows, np.array(labels)


@dataclass(frozen=True)
class SecretScan:
    """Settings: how many findings, and as many harmless runs, the network starts from, and how many a task then learns from at a time."""

    first: int = 2_000
    part: int = 20_000

    def train(self, docs: DataFrame) -> CharacterNetwork | None:
        """A network fitted to the corpus, or none where the rules find no secret to learn from.

        It starts from a few windows of either label. If there are more, it then learns from all of them.
        """
        def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                windows, labels = [], []
                for text in batch.column("text"):
                    text = (text.as_py() or "").encode()
                    known = rule_spans(text)
                    for start, kind, end in known:
                        secret = kind < 2 or not text[start:end].isdigit()
                        value = end - len(ASSIGN.match(text[start:end].lower())[2]) if kind == 0 else start
                        windows.append(window(text, value))
                        labels.append(int(secret))
                    for start, _ in other_candidates(text, known, ordinary=True):
                        windows.append(window(text, start))
                        labels.append(0)
                yield pa.record_batch({"window": pa.array(windows, pa.binary()), "label": pa.array(labels, pa.int32())})

        seen = docs.select("text").mapInArrow(label, "window binary, label int")
        # One row per window, so that copies of a document don't count more than others.
        seen = written(seen.groupBy("window").agg(F.max("label").alias("label")), "windows")
        picked = [r for c in (0, 1) for r in seen.where(F.col("label") == c).orderBy(F.xxhash64("window"), "window").limit(self.first).collect()]
        if not any(r["label"] for r in picked):
            return None
        windows, labels = [bytes(r["window"]) for r in picked], [r["label"] for r in picked]
        network, total = CharacterNetwork().fit(*with_made_up(windows, labels)), seen.count()
        return network if total == len(picked) else self._refined(network, seen, total, [w for w, y in zip(windows, labels) if y])

    def _refined(self, start: CharacterNetwork, seen: DataFrame, total: int, secrets: list[bytes]) -> CharacterNetwork:
        """The mean of networks that each went on from ``start`` with one part of all windows, calibrated on windows kept apart.

        A quarter of the windows is kept apart, by hash. Where a part has less than one secret for four harmless
        windows, its own and some of the given ``secrets`` come several times.
        """
        dealt = seen.withColumn("part", F.expr(f"pmod(xxhash64(window), {1 + total // self.part})"))
        shared = seen.sparkSession.sparkContext.broadcast((start, secrets))
        apart = lambda w: zlib.crc32(w) % 4 == 0

        def balanced(table: pa.Table, kept: bool) -> tuple[list[bytes], np.ndarray]:
            rows = sorted((w, y) for w, y in zip(table["window"].to_pylist(), table["label"].to_pylist()) if apart(w) == kept)
            own = [w for w, y in rows if y]
            more = own + [w for w in shared.value[1] if apart(w) == kept]
            lacking = max(0, (len(rows) - len(own)) // 4 - len(own)) if more else 0
            rows += [(more[i % len(more)], 1) for i in range(lacking)]
            return with_made_up([w for w, _ in rows], [y for _, y in rows], table["part"][0].as_py())

        def learn(table: pa.Table) -> pa.Table:
            network, (windows, labels) = copy.deepcopy(shared.value[0]), balanced(table, False)
            if len(windows):
                network.learn(windows, labels, np.arange(len(labels)), 1, np.random.default_rng(7))
            # Whole numbers, so that the sum doesn't depend on the order of the parts.
            values = np.rint(np.concatenate([p.ravel() for p in network.parts]) * SCALE).astype(np.int64)
            return pa.table({"values": pa.array([values], pa.list_(pa.int64()))})

        def added(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            total = np.zeros(size + 1, np.int64)
            for batch in batches:
                for row in batch.column("values"):
                    total += np.append(row.values.to_numpy(), 1)
            return total

        size = sum(p.size for p in start.parts)
        # Written between learning and adding up, as a task would else keep two Python workers in memory.
        learnt = written(dealt.groupBy("part").applyInArrow(learn, "values array<bigint>"), "learnt")
        sums = summed_vector(learnt, size + 1, added)
        network = copy.deepcopy(start)
        cuts = np.cumsum([p.size for p in start.parts])[:-1]
        network.parts = [v.reshape(p.shape) for v, p in zip(np.split(sums[:-1] / SCALE / sums[-1], cuts), start.parts)]
        mean = seen.sparkSession.sparkContext.broadcast(network)

        def judge(table: pa.Table) -> pa.Table:
            windows, labels = balanced(table, True)
            z = np.rint(np.clip(mean.value._raw(windows), -40, 40) * 100).astype(np.int64)
            (z, y), n = np.unique(np.stack([z, labels.astype(np.int64)]), axis=1, return_counts=True)
            return pa.table({"z": z, "label": y, "n": n.astype(np.int64)})

        judged = dealt.groupBy("part").applyInArrow(judge, "z long, label long, n long").groupBy("z", "label").agg(F.sum("n").alias("n")).orderBy("z", "label").toArrow()
        return network.calibrate(judged["z"].to_numpy() / 100, judged["label"].to_numpy(), judged["n"].to_numpy())

    def findings(self, docs: DataFrame, network: CharacterNetwork | None) -> DataFrame:
        """``(doc_id, text, found)`` for each row of ``docs``; ``found`` lists ``(kind, start, end, score)`` by start, then kind.

        Positions count code points, the end exclusive. The rules' findings all stay,
        with the network's score beside them; other runs of 12 characters or more, unless
        harmless by their form, count as findings of kind ``model`` from its threshold on. Null texts hold none; ids may repeat or be null.
        """
        shared = docs.sparkSession.sparkContext.broadcast(network)
        span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            net = shared.value
            for batch in batches:
                spans, windows, found = [], [], []
                for row, text in enumerate(batch.column("text")):
                    text = (text.as_py() or "").encode()
                    known = rule_spans(text)
                    others = [(a, 3, b) for a, b in other_candidates(text, known)] if net else []
                    found.append([])
                    for start, kind, end in sorted(known + others):
                        windows.append(window(text, start))
                        spans.append((row, kind, len(text[:start].decode()), len(text[start:end].decode())))
                scores = net.predict(windows).tolist() if net else [None] * len(spans)
                for (row, kind, start, length), score in zip(spans, scores):
                    if kind < 3 or score >= net.threshold:
                        found[row].append({"kind": KINDS[kind], "start": start, "end": start + length, "score": score})
                yield pa.record_batch([batch.column("doc_id"), batch.column("text"), pa.array(found, pa.list_(span))], names=["doc_id", "text", "found"])

        return docs.select("doc_id", "text").mapInArrow(scan, "doc_id long, text string, found array<struct<kind: string, start: bigint, end: bigint, score: double>>")

    def redacted(self, docs: DataFrame, network: CharacterNetwork | None, mask: str = "[secret]") -> DataFrame:
        """``docs`` with every finding in its text replaced by ``mask``, and ``n_chars``, where present, counted again."""
        others = [c for c in docs.columns if c != "text"]
        shared = docs.sparkSession.sparkContext.broadcast(network)

        @F.pandas_udf("string")
        def mask_text(texts: pd.Series) -> pd.Series:
            return texts.map(lambda t: t if t is None else masked(t, shared.value, mask))

        rows = docs.withColumn("text", mask_text("text"))
        return rows.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns) if "n_chars" in others else rows


def masked(text: str, network: CharacterNetwork | None, mask: str) -> str:
    """Replace the findings in one text; overlapping ones become one mask."""
    data = text.encode()
    spans = [(a, b) for a, _, b in rule_spans(data)]
    if network and (others := other_candidates(data, rule_spans(data))):
        spans += [s for s, p in zip(others, network.predict([window(data, a) for a, _ in others])) if p >= network.threshold]
    out, at = [], 0
    for start, end in sorted(spans):
        if end > at:
            if start >= at:
                out += [data[at:start], mask.encode()]
            at = end
    return b"".join([*out, data[at:]]).decode()


def document_secrets_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in all documents: counts by rule, and all places found."""
    docs = spark.read.parquet(f"{base_dir.rstrip('/')}/documents.parquet").select("doc_id", "text")
    scan = SecretScan()
    found = scan.findings(docs, scan.train(docs))
    count = lambda kind: F.expr(f"cast(size(filter(found, s -> s.kind = '{kind}')) as bigint)")
    places = lambda spans: F.expr(f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')")
    return found.select("doc_id", *(count(k).alias(f"n_{k}") for k in KINDS[:3]),
                        F.sha2(places("filter(found, s -> s.kind <> 'model')"), 256).alias("base_sha256"), places("found").alias("spans"))
