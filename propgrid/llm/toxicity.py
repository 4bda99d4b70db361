"""Toxicity scores by weak supervision.

Word and word-beginning lexicons are mined from labelled documents and dealt to many voters; the given label is one more
voter, which may be wrong. A generative label model estimates by expectation-maximisation how often each voter fires on
toxic and on clean documents, and discounts voters that fire together. Its posteriors are the targets of a linear
classifier, which scores every document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propgrid.llm.tables import stored, text_slices
from propgrid.llm.words import code_words

BEGINNINGS = (4, 5, 6)
EDGES = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum()) + "¡¿«»“”„’…"


def word_terms(word: str) -> list[str]:
    """What the lexicons can hold of a word: the word without punctuation at its ends, and its beginnings."""
    word = word.strip(EDGES).lower()
    return [word, *(f"{word[:n]}*" for n in BEGINNINGS if len(word) > n)] if word else []


def _term_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per slice and term: labelled documents that hold it, toxic and clean."""
    for batch, texts in text_slices(batches):
        labels = batch.column(batch.schema.get_field_index("label")).to_numpy().astype(np.int64)
        words = code_words(texts)
        terms: dict[str, int] = {}
        of_word = [[terms.setdefault(t, len(terms)) for t in word_terms(w)] for w in words.vocabulary.to_pylist()]
        row, term = _doc_terms(words.rows, words.codes, of_word, len(terms))
        toxic = np.bincount(term[labels[row] == 1], minlength=len(terms))
        clean = np.bincount(term[labels[row] == 0], minlength=len(terms))
        yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), pa.array(toxic), pa.array(clean)],
                                         ["term", "toxic", "clean"])


def _doc_terms(rows: np.ndarray, codes: np.ndarray, of_word: list[list[int]], n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, term) pairs, given the terms of each vocabulary word."""
    counts = np.array([len(t) for t in of_word], np.int64)
    starts = np.concatenate([[0], np.cumsum(counts)])
    flat = np.array([t for terms in of_word for t in terms], np.int64)
    with_terms = counts[codes] > 0
    rows, codes = rows[with_terms], codes[with_terms]
    repeat = counts[codes]
    within = np.arange(repeat.sum()) - np.repeat(np.cumsum(repeat) - repeat, repeat)
    pairs = np.unique(np.repeat(rows, repeat) * max(1, n) + flat[np.repeat(starts[codes], repeat) + within])
    return pairs // max(1, n), pairs % max(1, n)


def _hits(terms: dict[str, int], texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, lexicon term) pairs of a slice."""
    words = code_words(texts)
    of_word = [[terms[t] for t in word_terms(w) if t in terms] for w in words.vocabulary.to_pylist()]
    return _doc_terms(words.rows, words.codes, of_word, len(terms))


def label_model(votes: np.ndarray, prior: float, rounds: int = 30, start: np.ndarray | None = None,
                abstain: bool = False, times: np.ndarray | None = None) -> np.ndarray:
    """Posterior of the positive class for rows of 0/1 votes.

    Each voter has a firing rate per class. Voters whose errors correlate within the classes share their weight.
    ``start`` is a first guess of the posterior; without it, rows with many votes start as positive. A silent voter
    speaks for the class on which it fires less. With ``abstain`` silence says nothing, and a row without any vote is
    almost surely negative; one stray vote can then decide a row. ``times`` says how often each row occurs.
    """
    times = np.ones(len(votes)) if times is None else times
    share = times[:, None] / times.sum()
    fired = votes.sum(axis=1)
    guess = fired / max(1.0, np.quantile(fired, 1 - prior / 2, weights=times, method="inverted_cdf")) if start is None else start
    posterior = np.clip(guess, 0.01, 0.99)
    weight = np.ones(votes.shape[1])
    for _ in range(rounds):
        on, off = ((votes.T @ (p * times) + 0.5) / (p @ times + 1) for p in (posterior, 1 - posterior))
        expected = posterior[:, None] * on + (1 - posterior)[:, None] * off
        rest = votes - expected
        spread = np.maximum(np.sqrt((rest ** 2 * share).sum(0)), 1e-3)
        correlation = np.abs(rest.T @ (rest * share)) / np.outer(spread, spread)
        np.fill_diagonal(correlation, 0)
        weight = 1 / (1 + np.where(correlation > 0.1, correlation, 0).sum(0))
        odds = np.log(prior / (1 - prior)) + votes @ (weight * np.log(on / off))
        if abstain:
            odds[fired == 0] = np.log(0.01)
        else:
            odds += (1 - votes) @ (weight * np.log((1 - on) / (1 - off)))
        posterior = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return posterior


def fit_linear(rows: np.ndarray, terms: np.ndarray, target: np.ndarray, n_terms: int, penalty: float = 1e-4,
               steps: int = 400, times: np.ndarray | None = None) -> tuple[np.ndarray, float]:
    """Logistic regression on term indicators with soft targets, by accelerated gradient steps.

    ``times`` says how often each row occurs.
    """
    n = len(target)
    share = np.full(n, 1 / n) if times is None else times / times.sum()
    weight, last, bias, last_bias = np.zeros(n_terms), np.zeros(n_terms), 0.0, 0.0
    held = 1 + np.bincount(rows, minlength=n)  # a diagonal bound of the curvature sets the step of each weight
    size = 0.25 * np.bincount(terms, (held * share)[rows], n_terms) + penalty
    bias_size = 0.25 * (held @ share)
    for step in range(steps):
        push = step / (step + 3)
        ahead, ahead_bias = weight + push * (weight - last), bias + push * (bias - last_bias)
        margin = ahead_bias + np.bincount(rows, ahead[terms], n)
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - target) * share
        last, last_bias = weight, bias
        weight = ahead - (np.bincount(terms, error[rows], n_terms) + penalty * ahead) / size
        bias = ahead_bias - error.sum() / bias_size
    return weight, bias


@dataclass
class ToxicityModel:
    """Weights of lexicon terms and the bias of the linear classifier."""

    terms: dict[str, int]
    weight: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        row, term = _hits(self.terms, texts)
        margin = self.bias + np.bincount(row, self.weight[term], len(texts))
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def fit_toxicity(sample: DataFrame, voters: int = 48) -> ToxicityModel:
    """Fit on a bounded labelled sample (doc_id, text, label).

    A term enters the lexicon when it is clearly more common in toxic documents: its smoothed log odds exceed 1 and
    three standard errors; every such term is kept. Clean documents may hold it too, so wrong labels and quotes do not
    remove it. Only counts of terms and the lexicon hits of the sample reach the driver. A sample without toxic documents
    gives a model that scores everything low.
    """
    sample = stored(sample.dropDuplicates(["text"]), "toxicity-sample")
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    counts = (sample.mapInArrow(_term_counts, "term string, toxic long, clean long").groupBy("term")
              .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    error = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    mined = (counts.where((odds > 1) & (odds > 3 * error))
             .orderBy(F.desc(odds), "term").select("term").collect())
    terms = {r["term"]: i for i, r in enumerate(mined)}
    if not terms:
        return ToxicityModel({}, np.zeros(1), -5.0)

    def hits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            row, term = _hits(terms, texts)
            parts = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(texts)))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(parts, pa.array(term)), batch.column("label")],
                                             ["terms", "label"])

    rows = sample.mapInArrow(hits, "terms array<long>, label int").collect()
    found, labels = [r["terms"] for r in rows], np.array([r["label"] for r in rows], float)
    row = np.repeat(np.arange(len(found)), [len(t) for t in found])
    term = np.array([t for terms_ in found for t in terms_], np.int64)
    votes = np.zeros((len(found), voters))
    votes[row, term % voters] = 1  # neighbours in the ranking go to different voters
    votes = np.column_stack([votes[:, votes.any(axis=0)], labels])
    posterior = label_model(votes, min(0.5, max(0.01, toxic / max(1, toxic + clean))), start=labels)
    return ToxicityModel(terms, *fit_linear(row, term, posterior, len(terms)))


def toxicity_scores(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """Score every whole text: doc_id, score (0 to 1), predicted (1 from ``threshold``).

    Null and empty texts hold no lexicon term and score as clean. Repeated rows get the same score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            score = shared.value.score(texts)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score), pa.array(
                (score >= threshold).astype(np.int32))], ["doc_id", "score", "predicted"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double, predicted int")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            yield batch.filter(pa.array(shared.value.score(texts) < threshold))

    return docs.mapInArrow(run, docs.schema)
