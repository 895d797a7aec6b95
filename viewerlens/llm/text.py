"""Vectorised word splitting and hashing of Arrow text columns.

A word is a maximal run of characters other than space and U+0009-U+000D. Those
separators are single bytes in UTF-8 and never part of a longer sequence, so the
work is done on whole byte buffers with NumPy instead of one string at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
LONG_WORD = 256
WORD = r"[^\x20\x09-\x0D]+"

_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
LETTER_BREAKS = np.array([b < 0x80 and not chr(b).isalpha() for b in range(256)])
_LOWER = bytes(range(256)).lower()
_M1, _M2, _M3 = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = (h ^ (h >> np.uint64(29))) * _M2
    return h ^ (h >> np.uint64(32))


@dataclass
class Words:
    """The words of a batch of texts: byte positions, hashes, and each text's first word."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # index of each text's first word, plus the total at the end

    def hashes(self, first: int | None = None) -> np.ndarray:
        """A 64-bit hash of every word, or of its ``first`` bytes."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        eight = np.ndarray((len(self.data) + 1,), "<u8", buffer=padded, strides=(1,))
        length = np.minimum(self.ends - self.starts, first or len(self.data))
        h = length.astype(np.uint64) * _M3 + _M1
        for i in np.flatnonzero(length > LONG_WORD):
            word = self.data[self.starts[i]:self.starts[i] + length[i]].tobytes()
            h[i] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        left = np.flatnonzero(length <= LONG_WORD)
        at, rest = self.starts[left], length[left]
        while len(left):
            keep = _ALL >> ((8 - np.minimum(rest, 8)) * 8).astype(np.uint64)
            h[left] = mix((h[left] ^ (eight[at] & keep)) * _M1)
            more = rest > 8
            left, at, rest = left[more], at[more] + 8, rest[more] - 8
        return h

    def words(self, at: np.ndarray) -> pa.Array:
        """The words at the given places, as one Arrow column of bytes."""
        length = self.ends[at] - self.starts[at]
        offsets = np.concatenate([[0], np.cumsum(length)])
        data = self.data[np.repeat(self.starts[at] - offsets[:-1], length) + np.arange(offsets[-1])]
        return pa.Array.from_buffers(pa.large_binary(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(data)]).cast(pa.binary())


class HashTable:
    """Finds 64-bit hashes among distinct ones in ascending order, mostly at the first place that it looks at."""

    def __init__(self, hashes: np.ndarray):
        bits = (4 * len(hashes)).bit_length() + 1
        self.size, self.shift = len(hashes), np.uint64(64 - bits)
        self.first = np.searchsorted(hashes, np.arange(1 << bits, dtype=np.uint64) << self.shift).astype(np.int32)
        self.hashes = np.append(hashes, _ALL)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of each hash, and whether it is there at all; if not, its place may be the table's size."""
        at = self.first[hashes >> self.shift]
        left = np.flatnonzero(self.hashes[at] < hashes)
        while len(left):
            at[left] += 1
            left = left[self.hashes[at[left]] < hashes[left]]
        return at, (self.hashes[at] == hashes) & (at < self.size)


def split_words(texts: pa.Array, lower: bool = False, breaks: np.ndarray = _SEPARATOR) -> Words:
    """Split every text into words; null texts have none.

    ``lower`` maps A-Z to a-z first; ``breaks`` tells the bytes that separate words.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if raw else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    if lower:
        data = np.frombuffer(data.tobytes().translate(_LOWER), np.uint8)
    inside = np.frombuffer(data.tobytes().translate((~breaks).tobytes()), bool)
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]  # words don't run on into the next text
    starts[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that a piece holds about a MB of text, or one longer text."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(size.astype(np.int64)) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1), len(size)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def sequence_hashes(h: np.ndarray, n: int) -> np.ndarray:
    """A hash of every ``n`` consecutive word hashes, texts' borders not regarded."""
    if len(h) < n:
        return h[:0]
    count = len(h) - n + 1
    out = h[:count] * _M1
    for i in range(1, n):
        out = mix(out ^ h[i:i + count]) * _M1
    return mix(out)


def shingle_sets(words: Words, n: int) -> list[np.ndarray]:
    """Each text's distinct ``n``-word shingles as sorted hashes.

    A text with fewer than ``n`` words has its whole sequence as its one shingle;
    a text without words has the empty set.
    """
    h = words.hashes()
    grams = sequence_hashes(h, n)
    out = []
    for a, b in zip(words.first[:-1], words.first[1:]):
        if b - a >= n:
            s = np.sort(grams[a:b - n + 1])
            out.append(s[np.concatenate([[True], s[1:] != s[:-1]])])
        elif b > a:
            out.append(sequence_hashes(h[a:b], b - a) ^ np.uint64(b - a))
        else:
            out.append(h[:0])
    return out


def long_lists(arrays: list[np.ndarray]) -> pa.Array:
    """64-bit arrays as one Arrow column of lists of longs."""
    offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    flat = np.concatenate(arrays) if arrays else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.view(np.int64)))


def flat_lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values and the lengths of a column of lists."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    return column.flatten().to_numpy(zero_copy_only=False), lengths.astype(np.int64)
