"""Exact subword token counts of texts by byte-pair merging, without making token ids."""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

CACHED_WORDS = 200_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    extra = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(extra)) for b in range(256)]


def merged_length(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """How many symbols remain when the lowest-ranked adjacent pair is merged again and again.

    Symbols form a linked list; a heap yields pairs by rank, then from left to right.
    Heap entries whose symbols have changed since are skipped.
    """
    after = [*range(1, len(symbols)), -1]
    before = [*range(-1, len(symbols) - 1)]
    heap = [(ranks[p], i, p) for i, p in enumerate(zip(symbols, symbols[1:])) if p in ranks]
    heapq.heapify(heap)
    count, symbols = len(symbols), list(symbols)
    while heap:
        _, i, pair = heapq.heappop(heap)
        j = after[i]
        if j < 0 or (symbols[i], symbols[j]) != pair:
            continue
        symbols[i] += symbols[j]
        symbols[j] = None
        after[i] = after[j]
        if after[j] >= 0:
            before[after[j]] = i
        count -= 1
        for a, b in ((before[i], i), (i, after[i])):
            if a >= 0 and b >= 0 and (p := (symbols[a], symbols[b])) in ranks:
                heapq.heappush(heap, (ranks[p], a, p))
    return count


class TokenCounter(dict):
    """Token counts of the parts of a text between spaces and line ends, kept once computed."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.ranks = {tuple(m if isinstance(m, list) else m.split(" ")): i for i, m in enumerate(spec["model"]["merges"])}
        self.end = spec["model"]["end_of_word_suffix"] or ""
        self.special = regex.compile("|".join(regex.escape(t["content"]) for t in spec["added_tokens"]) or r"(?!)")
        self.pattern = regex.compile(next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"))
        self.bytes = byte_symbols()

    def __missing__(self, part: str) -> int:
        pieces = self.special.split(part)
        total = len(pieces) - 1
        for piece in filter(None, pieces):
            # Letters are lower-cased one by one, without regard to their neighbours.
            folded = piece.lower() if piece.isascii() else "".join(map(str.lower, unicodedata.normalize("NFC", piece)))
            for word in self.pattern.findall(folded):
                symbols = [self.bytes[b] for b in word.encode()]
                symbols[-1] += self.end
                total += merged_length(symbols, self.ranks)
        if len(self) >= CACHED_WORDS:
            self.clear()
        if len(part) <= 64:
            self[part] = total
        return total

    def count(self, text: str) -> int:
        return sum(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 2048) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)`` for every row of ``docs (doc_id, text)``.

    ``tokenizer`` is the path, on every executor, of a tokenizer file with word-end
    merges. Begin and end tokens aren't counted; a special token's string inside a text
    counts as one token. A null text counts as an empty one; ids may repeat or be null.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(tokenizer)
        for batch in batches:
            sizes, tokens = [], []
            for text in batch.column("text"):
                text = text.as_py() or ""
                sizes.append(len(text.encode()))
                tokens.append(counter.count(text) if text else 0)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_bytes": pa.array(sizes, pa.int64()),
                                   "n_tokens": pa.array(tokens, pa.int64()), "over_limit": pa.array([n > limit for n in tokens], pa.bool_())})

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def token_counts_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts of all documents under the word-end vocabulary in the folder ``$TOKENIZER_DIR``."""
    docs = spark.read.parquet(f"{base_dir.rstrip('/')}/documents.parquet")
    return token_counts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
