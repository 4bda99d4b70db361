"""Labelled samples of bounded size, and the folds that keep held-out documents apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(folds: int) -> Column:
    """The fold of a document: CRC-32 of its id written as text, modulo ``folds``; fold 0 without an id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds, F.lit(0))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int, rows: int) -> DataFrame:
    """Up to ``rows`` labelled documents (doc_id, text, label) outside the held-out fold, chosen by a hash of the id.

    Rows with a null label or id are left out; a document labelled twice with different values counts as the larger.
    """
    known = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull()).where(fold(folds) != held_out)
             .groupBy("doc_id").agg(F.max(label).cast("int").alias("label")))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
