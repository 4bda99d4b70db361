"""Two-level n-gram trie with Elias-Fano coded levels and quantised probabilities."""

from __future__ import annotations

import numpy as np

STEP = 32  # codes per decade of probability


class EliasFano:
    """A sorted sequence of unsigned numbers in about 2 + log2(range / n) bits each.

    The low bits lie side by side in the narrowest type; the high bits are written in unary as a bit vector.
    """

    def __init__(self, values: np.ndarray):
        n = max(1, len(values))
        top = int(values[-1]) if len(values) else 0
        self.low_bits = max(0, (top // n).bit_length() - 1)
        kind = next(t for t, b in ((np.uint8, 8), (np.uint16, 16), (np.uint32, 32), (np.uint64, 64)) if self.low_bits <= b)
        self.low = (values & np.uint64((1 << self.low_bits) - 1)).astype(kind)
        high = (values >> np.uint64(self.low_bits)).astype(np.int64)
        bits = np.zeros((int(high[-1]) if len(high) else 0) + len(high) + 1, np.uint8)
        bits[high + np.arange(len(high))] = 1
        self.high = np.packbits(bits)

    def __len__(self) -> int:
        return len(self.low)

    def values(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(self.high))
        return (ones - np.arange(len(ones))).astype(np.uint64) << np.uint64(self.low_bits) | self.low.astype(np.uint64)

    @property
    def nbytes(self) -> int:
        return self.low.nbytes + self.high.nbytes


def quantise(probability: np.ndarray) -> np.ndarray:
    """One byte for each probability above 0; 0 stays 0."""
    with np.errstate(divide="ignore"):
        code = np.round(255 + STEP * np.log10(probability))
    return np.where(probability > 0, np.clip(code, 1, 255), 0).astype(np.uint8)


def expand(code: np.ndarray) -> np.ndarray:
    return np.where(code > 0, 10.0 ** ((code.astype(float) - 255) / STEP), 0.0)


class NgramTrie:
    """Words that follow a context, with their share of the context's occurrences.

    Level one holds the contexts and pointers to their successors, level two the successors. A successor is stored
    relative to its context's place, so that the whole level is one ascending sequence.
    """

    def __init__(self, context: np.ndarray, successor: np.ndarray, share: np.ndarray):
        """Parallel arrays ordered by (context, successor): 64-bit contexts and 32-bit successors."""
        first = np.concatenate([[True], context[1:] != context[:-1]]) if len(context) else np.zeros(0, bool)
        place = np.cumsum(first).astype(np.uint64) - np.uint64(1) if len(context) else np.zeros(0, np.uint64)
        self.contexts = EliasFano(context[first])
        self.pointers = EliasFano(np.append(np.flatnonzero(first), len(context)).astype(np.uint64))
        self.successors = EliasFano(place << np.uint64(32) | successor.astype(np.uint64))
        self.codes = quantise(share)

    def find(self, context: np.ndarray, successor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each pair the code of its share (0: never seen) and how many successors its context has."""
        contexts, pointers, level = self.contexts.values(), self.pointers.values().astype(np.int64), self.successors.values()
        if not len(contexts):
            return np.zeros(len(context), np.uint8), np.zeros(len(context), np.int64)
        place = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
        known = contexts[place] == context
        key = place.astype(np.uint64) << np.uint64(32) | successor.astype(np.uint64)
        at = np.minimum(np.searchsorted(level, key), len(level) - 1)
        code = np.where(known & (level[at] == key), self.codes[at], 0).astype(np.uint8)
        return code, np.where(known, pointers[place + 1] - pointers[place], 0)
