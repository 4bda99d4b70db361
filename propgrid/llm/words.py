"""Words of many texts as integer codes, computed with Arrow kernels instead of a loop over words."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc


@dataclass
class CodedWords:
    """All words of a slice of texts, in order.

    ``codes`` index ``vocabulary``; the words of text ``i`` are ``codes[starts[i]:starts[i + 1]]``.
    """

    codes: np.ndarray
    starts: np.ndarray
    vocabulary: pa.Array

    @property
    def rows(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def vocabulary_hashes(self) -> np.ndarray:
        """A stable 64-bit hash for each distinct word."""
        return hash_words(self.vocabulary)


def hash_words(words: pa.Array) -> np.ndarray:
    if len(words) == 0:
        return np.empty(0, np.uint64)
    return pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False)


def code_words(texts: pa.Array, lower: bool = True) -> CodedWords:
    """Split texts at ASCII white space; ``lower`` folds A-Z only. Texts must not be null."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    words = lists.flatten()
    counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    real = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
    if not real.all():  # white space at either end leaves an empty string
        ends = np.concatenate([[0], np.cumsum(counts)])
        before = np.concatenate([[0], np.cumsum(real)])
        starts = before[ends]
        words = words.filter(pa.array(real))
    else:
        starts = np.concatenate([[0], np.cumsum(counts)])
    coded = words.dictionary_encode()
    return CodedWords(coded.indices.to_numpy(zero_copy_only=False), starts.astype(np.int64), coded.dictionary)


def mix(values: np.ndarray) -> np.ndarray:
    """Finalise 64-bit hashes so that every bit depends on every other (the splitmix64 finaliser)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x
