"""A model of running text: predictors over hashed contexts for every bit of every word's code, mixed by gated weights.

The frequent words, the end of a text, and one stand-in for all other words have binary codes,
the shorter the more often they come, so that a text costs few bits to go through. For each bit,
one predictor per context gives odds from counts over the whole corpus: whatever came before, the
last common word, and the word before. A logistic mixer adds the odds
up with weights that a gate picks by the bit's place and by whether the word before is a known context. An adaptive
map then corrects the sum where it proved too sure or too shy.

Weights and map are fitted to every bit of the corpus. For this, odds are rounded to a few levels, so that one table of
fixed size tells how often each combination of levels came before a 0 and before a 1.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from viewerlens.llm.text import HashTable, Words, mix

CONTEXTS = 3
SLOTS = 1 << 18
END, OTHER = 0, 1  # the first two entries of every vocabulary
DEPTH = 40
_LEVELS = 10
_STEPS = 32
_RANGE = 12.0
_CHUNK = 1 << 14


class Levels:
    """The odds of predictors before each bit, without that bit's own share in the ``counts``, in ``each`` levels above and below even.

    ``counts`` tell for each predictor and slot how often a 0 and a 1 came. Level 0 is for slots that saw nothing else.
    """

    def __init__(self, counts: np.ndarray, prior: float, each: int, step: float):
        contexts, levels = len(counts), 2 * each + 1
        self.size = 2 * levels ** contexts
        self.codes, self.values = np.empty((contexts, counts[0].size), np.uint16), np.zeros((contexts, levels))
        for k, seen in enumerate(counts):
            left = np.maximum(seen[:, None] - np.eye(2, dtype=np.int64), 0)  # by slot, the bit to come, and the bits counted
            odds = np.log((left[..., 1] + prior) / (left[..., 0] + prior)).ravel()
            level = (np.sign(odds) * np.minimum(np.ceil(np.abs(odds) / step), each)).astype(np.int64) + each
            often = np.bincount(level, seen.ravel(), levels)
            self.values[k] = np.bincount(level, seen.ravel() * odds, levels) / np.maximum(often, 1)
            self.codes[k] = 2 * level * levels ** (contexts - 1 - k)

    def rows(self, slots: np.ndarray, bit: np.ndarray) -> np.ndarray:
        """The row of the table of outcomes for each bit, given its slot for every predictor."""
        row = bit.astype(np.uint16)
        for codes, slot in zip(self.codes, slots):
            row += codes.take(slot * 2 + bit, mode="clip")
        return row

    def outcomes(self, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of the combinations that occur in a table: the predictors' odds, and how often a 0 and a 1 came."""
        table = table.reshape(-1, 2)
        found = np.flatnonzero(table.any(axis=1))
        levels = np.unravel_index(found, [self.values.shape[1]] * len(self.values))
        return np.stack([v[i] for v, i in zip(self.values, levels)]), table[found, 0], table[found, 1]


def fitted(odds: np.ndarray, zeros: np.ndarray, ones: np.ndarray, start: np.ndarray, inertia: float = 10.0) -> np.ndarray:
    """Weights for which the weighted sum of ``odds`` fits the outcomes best, held near ``start`` where there are few."""
    weights = start.astype(np.float64)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(weights @ odds, -_RANGE, _RANGE)))
        slope = odds @ (ones - (zeros + ones) * p) - inertia * (weights - start)
        bend = (odds * ((zeros + ones) * p * (1 - p))) @ odds.T + inertia * np.eye(len(start))
        weights += np.clip(np.linalg.solve(bend, slope), -0.25, 0.25)
    return weights


class Vocabulary:
    """Words by hash, with a prefix code: the first bits of the share of all tokens that come before a word."""

    def __init__(self, hashes: np.ndarray, counts: np.ndarray, ends: int, others: int, common: int = 256):
        weight = np.concatenate([[max(ends, 1), others + 1], counts]).astype(np.float64)
        order = np.argsort(-weight, kind="stable")
        share = weight[order] / weight.sum()
        length = np.minimum(np.ceil(-np.log2(share)).astype(np.int64), DEPTH)
        before = np.concatenate([[0.0], np.cumsum(share)[:-1]])
        self.length, self.code = np.empty(len(weight), np.int64), np.empty(len(weight), np.int64)
        self.length[order], self.code[order] = length, np.floor(before * 2.0 ** length).astype(np.int64)
        self.common = np.zeros(len(weight), bool)
        self.common[order[:common]] = True
        self.common[[END, OTHER]] = True, False
        order = np.argsort(hashes, kind="stable")
        self.table, self.entry = HashTable(hashes[order]), np.append(order + 2, OTHER)

    def tokens(self, words: Words, hashes: np.ndarray) -> np.ndarray:
        """Vocabulary entries of all words, with an end after each text and one before the first."""
        at, hit = self.table.find(hashes)
        found = np.where(hit, self.entry[at], OTHER)
        return np.concatenate([[END], np.insert(found, words.first[1:], END)])

    def chunks(self, tokens: np.ndarray) -> Iterator[tuple[np.ndarray, Iterator[tuple[int, np.ndarray, np.ndarray]]]]:
        """The tokens but the first, in chunks: their places, longest code first, and their bits by depth in the code."""
        places = np.arange(len(tokens))
        common = tokens[np.maximum.accumulate(np.where(self.common[tokens], places, 0))]
        keys = np.stack([np.zeros(len(tokens), np.int64), common + 1, -1 - tokens])[:, :-1].view(np.uint64)
        keys = (mix(mix(keys + np.uint64(77)) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(24)).view(np.int64)
        for a in range(0, len(tokens) - 1, _CHUNK):
            part = tokens[a + 1:a + 1 + _CHUNK]
            order = np.argsort((DEPTH - self.length[part]).astype(np.uint8), kind="stable")
            yield a + order, self._bits(part[order], keys[:, a + order])

    def _bits(self, tokens: np.ndarray, keys: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """By depth: the bits of the tokens whose codes reach there, which come first, and their slots in every context."""
        code, length = self.code[tokens], self.length[tokens]
        reach = len(tokens) - np.cumsum(np.bincount(length, minlength=DEPTH + 1))
        for depth in range(length[0]):
            n = reach[depth]
            rest = code[:n] >> (length[:n] - depth - 1)
            node = (rest >> 1 | 1 << depth) * 0x9E3779B1
            yield depth, rest & 1, (keys[:, :n] + (node ^ node >> 15)) & (SLOTS - 1)

    def count(self, tokens: np.ndarray, sums: np.ndarray) -> None:
        """Add to ``sums``, a flat array, how often each context's slots saw a 0 and a 1."""
        sums = sums.reshape(CONTEXTS, 2 * SLOTS)
        for _, steps in self.chunks(tokens):
            for _, bit, slots in steps:
                for total, slot in zip(sums, slots):
                    np.add.at(total, slot * 2 + bit, 1)

    def tally(self, tokens: np.ndarray, levels: Levels, table: np.ndarray) -> None:
        """Add to ``table``, a flat array, how often each combination of odds came before a 0 and a 1, by depth in the code."""
        table = table.reshape(DEPTH, levels.size)
        for _, steps in self.chunks(tokens):
            for depth, bit, slots in steps:
                np.add.at(table[depth], levels.rows(slots, bit), 1)


class ContextMixer:
    """Log probabilities of tokens from counts, mixing weights and the adaptive map."""

    def __init__(self, vocabulary: Vocabulary, counts: np.ndarray):
        self.vocabulary = vocabulary
        counts = counts.reshape(CONTEXTS, SLOTS, 2)
        self.odds = self._odds(counts[..., 0], counts[..., 1])
        self.weights = np.tile(np.array([0.5, 0.5, 0], np.float32), (DEPTH, 2, 1))
        self.map = np.zeros((DEPTH, _STEPS + 1), np.float32)

    @staticmethod
    def _odds(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
        return np.log((ones + 0.1) / (zeros + 0.1)).astype(np.float32)

    def _mixed(self, depth: int, odds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The gate, open where the word before is a known context, the mixer's sum, and its cell in the adaptive map."""
        gate = (odds[-1] != 0).astype(np.float32)
        # Plain sums: the threads of a matrix product would get in the way of the other tasks.
        shut, open_ = (sum(w * o for w, o in zip(weights, odds)) for weights in self.weights[depth])
        z = np.clip(shut + gate * (open_ - shut), -_RANGE, _RANGE)
        return gate, z, ((z + _RANGE) * np.float32(_STEPS / 2 / _RANGE) + np.float32(0.5)).astype(np.int64)

    def learn(self, tokens: np.ndarray, counts: np.ndarray) -> None:
        """Fit weights and map to counted tokens."""
        levels = self.levels(counts)
        table = np.zeros(DEPTH * levels.size, np.int64)
        self.vocabulary.tally(tokens, levels, table)
        self.fit(levels, table)

    @staticmethod
    def levels(counts: np.ndarray) -> Levels:
        return Levels(counts.reshape(CONTEXTS, SLOTS, 2), 0.1, _LEVELS, 0.8)

    def fit(self, levels: Levels, table: np.ndarray) -> None:
        """Fit weights and map to a table of outcomes by depth."""
        for depth, part in enumerate(table.reshape(DEPTH, -1)):
            odds, zeros, ones = levels.outcomes(part)
            for g in (0, 1):
                inside = (odds[-1] != 0) == g
                self.weights[depth, g] = fitted(odds[:, inside], zeros[inside], ones[inside], self.weights[depth, g])
            _, z, cell = self._mixed(depth, odds)
            for _ in range(25):
                p = 1 / (1 + np.exp(-z - self.map[depth, cell]))
                slope = np.bincount(cell, ones - (zeros + ones) * p, _STEPS + 1) - 10 * self.map[depth]
                self.map[depth] += np.clip(slope / (np.bincount(cell, (zeros + ones) * p * (1 - p), _STEPS + 1) + 10), -0.25, 0.25)

    def log10(self, tokens: np.ndarray) -> np.ndarray:
        """The log10 probability of every token but the first, given those before it."""
        out = np.zeros(len(tokens) - 1)
        for places, steps in self.vocabulary.chunks(tokens):
            total, doubt = np.zeros(len(places)), np.ones(len(places))  # the logarithm is taken of several bits' product
            for depth, bit, slots in steps:
                odds = np.empty(slots.shape, np.float32)
                for k in range(CONTEXTS):
                    self.odds[k].take(slots[k], out=odds[k], mode="clip")
                _, z, cell = self._mixed(depth, odds)
                z = (z + self.map[depth].take(cell, mode="clip")) * (1 - 2 * bit).astype(np.float32)
                doubt[:len(z)] += doubt[:len(z)] * np.exp(z)
                if depth == DEPTH // 2:
                    total, doubt = -np.log(doubt), np.ones(len(places))
            out[places] = total - np.log(doubt)
        return out / np.log(10)
