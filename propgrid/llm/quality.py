"""Quality scores from Naive Bayes support vectors.

A text becomes indicators of its n-grams: single words, and runs of one to three word shapes, where a shape keeps case,
digits and punctuation and a repeated word has a shape of its own. Indicators are scaled by the log-count ratio of the
two classes, and a linear hinge-loss model on top is fitted by dual coordinate descent.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from propgrid.llm.tables import text_slices
from propgrid.llm.words import code_words, hash_words, mix

BUCKET_BITS = 18
LONGEST = 3
LETTERS = re.compile(r"[^\W\d_]+")
REPEATED = np.uint64(0x5EED)


def word_shape(word: str) -> str:
    """``The`` is Aa, ``THE!!`` A!!, ``2024.`` 9., ``x=1`` a=9; longer runs of one character end after three."""
    shape = LETTERS.sub(lambda m: "A" if m[0].isupper() else "a" if m[0].islower() else "Aa", word)
    return re.sub(r"(.)\1{3,}", r"\1\1\1", re.sub(r"\d+", "9", shape))


def ngram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, n-gram bucket) pairs, ordered by text."""
    words = code_words(texts, lower=False)
    shapes = pa.array([word_shape(w) for w in words.vocabulary.to_pylist()], pa.string()).dictionary_encode()
    of_word = hash_words(shapes.dictionary)[shapes.indices.to_numpy()] if len(shapes) else np.zeros(0, np.uint64)
    row, codes = words.rows, words.codes
    shape = of_word[codes]
    if len(codes) > 1:
        again = (codes[1:] == codes[:-1]) & (row[1:] == row[:-1])
        shape[1:][again] = REPEATED
    shift = np.uint64(64 - BUCKET_BITS)
    pairs = [row << BUCKET_BITS | (mix(words.vocabulary_hashes())[codes] >> shift).astype(np.int64)]
    gram = np.zeros(len(shape), np.uint64)
    for n in range(LONGEST):
        size = max(0, len(shape) - n)
        gram = mix(gram[:size] + shape[n:n + size] + np.uint64(n + 1))
        inside = row[:size] == row[n:n + size]
        pairs.append((row[:size] << BUCKET_BITS | (gram >> shift).astype(np.int64))[inside])
    distinct = np.unique(np.concatenate(pairs))
    return distinct >> BUCKET_BITS, distinct & ((1 << BUCKET_BITS) - 1)


@dataclass
class QualityModel:
    """Bucket weights with the log-count ratios folded in, and the line that turns margins into probabilities."""

    weight: np.ndarray
    bias: float
    slope: float
    level: float

    def margins(self, row: np.ndarray, bucket: np.ndarray, n: int) -> np.ndarray:
        sizes = np.maximum(1, np.bincount(row, minlength=n))
        return np.bincount(row, self.weight[bucket], n) / np.sqrt(sizes) + self.bias

    def score(self, texts: pa.Array) -> np.ndarray:
        odds = self.slope * self.margins(*ngram_buckets(texts), len(texts)) + self.level
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def log_count_ratio(row: np.ndarray, bucket: np.ndarray, sign: np.ndarray) -> np.ndarray:
    """How much likelier each n-gram is in class +1 than in class -1."""
    good, bad = (1 + np.bincount(bucket[sign[row] == s], minlength=1 << BUCKET_BITS) for s in (1, -1))
    return np.log(good / good.sum()) - np.log(bad / bad.sum())


def dual_descent(docs: list[tuple[np.ndarray, np.ndarray]], sign: np.ndarray, cost: np.ndarray, size: int,
                 rounds: int = 12, seed: int = 0) -> tuple[np.ndarray, float]:
    """Linear support vectors by dual coordinate descent (hinge loss); ``docs`` holds indices and values of each row."""
    weight, bias = np.zeros(size), 0.0
    alpha = np.zeros(len(docs))
    norms = np.array([1 + (v * v).sum() for _, v in docs])
    order = np.random.default_rng(seed)
    for _ in range(rounds):
        for i in order.permutation(len(docs)):
            at, value = docs[i]
            slope = sign[i] * (weight[at] @ value + bias) - 1
            new = min(max(alpha[i] - slope / norms[i], 0.0), cost[i])
            if new != alpha[i]:
                step = (new - alpha[i]) * sign[i]
                weight[at] += step * value
                bias += step
                alpha[i] = new
    return weight, bias


def fit_line(margin: np.ndarray, good: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and level of a logistic curve through margins, by Newton steps with smoothed targets."""
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    x, w = np.column_stack([margin, np.ones(len(margin))]), np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (p - target) + 1e-3 * w)
    return float(w[0]), float(w[1])


def fit_quality(sample: DataFrame, cost: float = 1.0) -> QualityModel:
    """Fit on a bounded labelled sample (doc_id, text, label); its n-gram buckets, not its texts, reach the driver.

    A fifth of the sample is left out of the first fit and sets the probabilities. With one class only, every text
    scores that class's share.
    """
    def buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            row, bucket = ngram_buckets(texts)
            ends = np.cumsum(np.bincount(row, minlength=len(texts)))
            blobs = [bucket[a:b].astype(np.int32).tobytes() for a, b in zip([0, *ends], ends)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(batch.schema.get_field_index("label")),
                                              pa.array(blobs, pa.binary())], ["doc_id", "label", "buckets"])

    rows = sorted(sample.mapInArrow(buckets, "doc_id long, label int, buckets binary").collect())
    sign = np.array([1 if r["label"] else -1 for r in rows])
    if len(set(sign)) < 2:
        return QualityModel(np.zeros(1 << BUCKET_BITS), 0.0, 0.0, 3.0 if (sign > 0).any() else -3.0)
    found = [np.frombuffer(r["buckets"], np.int32) for r in rows]

    def fit(chosen: np.ndarray) -> QualityModel:
        sizes = [len(found[i]) for i in chosen]
        row, bucket = np.repeat(np.arange(len(chosen)), sizes), np.concatenate([found[i] for i in chosen])
        own = sign[chosen]
        ratio = log_count_ratio(row, bucket, own)
        docs = [(found[i], ratio[found[i]] / np.sqrt(max(1, len(found[i])))) for i in chosen]
        share = {s: (own == s).mean() for s in (1, -1)}
        weight, bias = dual_descent(docs, own, np.array([cost / (2 * share[s]) for s in own]), 1 << BUCKET_BITS)
        return QualityModel(weight * ratio, bias, 1.0, 0.0)

    apart = np.arange(len(rows)) % 5 == 0
    first, held = fit(np.flatnonzero(~apart)), np.flatnonzero(apart)
    margin = first.margins(np.repeat(np.arange(len(held)), [len(found[i]) for i in held]),
                           np.concatenate([found[i] for i in held]), len(held))
    model = fit(np.arange(len(rows)))
    model.slope, model.level = fit_line(margin, sign[held] > 0)
    return model


def quality_scores(docs: DataFrame, model: QualityModel, threshold: float = 0.7) -> DataFrame:
    """Score every whole text: doc_id, score (0 to 1, higher is better), predicted (1 from ``threshold``).

    Null and empty texts have no n-gram and get the model's level. Repeated rows get the same score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            score = shared.value.score(texts)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score), pa.array(
                (score >= threshold).astype(np.int32))], ["doc_id", "score", "predicted"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double, predicted int")
