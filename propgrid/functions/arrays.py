"""Probability-array helpers (argmax, masked argmax) as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def argmax(arr: Column) -> Column:
    """0-based position of the largest element; the lowest position on ties."""
    return (F.array_position(arr, F.array_max(arr)) - 1).cast("int")


def thresholded_argmax(probs: Column, thresholds: list[float]) -> Column:
    """``struct<code, by_fallback>``: the most probable class among those reaching their
    threshold; with no such class, the most probable class overall."""
    th = F.array(*[F.lit(float(t)) for t in thresholds])
    masked = F.zip_with(probs, th, lambda p, t: F.when(p >= t, p).otherwise(F.lit(-1.0)))
    none = F.array_max(masked) < 0
    code = F.when(none, argmax(probs)).otherwise(argmax(masked))
    return F.struct(code.alias("code"), none.alias("by_fallback"))


def normalise(arr: Column, n: int) -> Column:
    """Divide by the sum so the elements add up to 1; an all-zero array becomes uniform."""
    total = F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(total > 0, F.transform(arr, lambda x: x / total)).otherwise(
        F.array_repeat(F.lit(1.0 / n), n))
