"""Exact-size, reproducible sampling, stratified splits and folds.

Rows are ordered by a seeded 64-bit hash of the key (ties broken by the key),
which does not depend on partitioning or input order.  A global rank in that
order is computed without a single-partition window:

1. each row's bucket is the top bits of its hash, so bucket order follows hash order;
2. rows are counted per (stratum, bucket) -- a table bounded by
   strata x buckets, which is broadcast with its running offsets;
3. the rank is the offset plus a ``row_number`` within (stratum, bucket).

The bucket count grows with the data so a window partition stays around
``rows_per_bucket`` rows.  Quotas (exact sizes per class) are derived from
per-class counts, a summary bounded by the number of classes.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 1_000_000


def hash_key(key: str, seed: int) -> Column:
    return F.xxhash64(F.col(key), F.lit(seed))


def _bucket_bits(n_rows: int, rows_per_bucket: int) -> int:
    return max(0, min(20, math.ceil(math.log2(max(1, n_rows) / rows_per_bucket)))) if n_rows > rows_per_bucket else 0


def hash_rank(df: DataFrame, key: str, seed: int, by: list[str] | None = None, n_rows: int | None = None,
              rows_per_bucket: int = ROWS_PER_BUCKET, out: str = "_rank") -> DataFrame:
    """Adds ``out``: 1-based rank of each row in seeded hash order within the strata ``by``."""
    by = list(by or [])
    if n_rows is None:
        n_rows = df.count()
    bits = _bucket_bits(n_rows, rows_per_bucket)
    d = df.withColumn("_h", hash_key(key, seed)).withColumn("_b", F.shiftright(F.col("_h"), 64 - bits) if bits else F.lit(0))
    counts = d.groupBy(*by, "_b").agg(F.count(F.lit(1)).alias("_cnt"))
    # The offsets table is bounded by strata x buckets; a constant partition key keeps it one group.
    w = Window.partitionBy(*(by or [F.lit(0)])).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*by, "_b", F.coalesce(F.sum("_cnt").over(w), F.lit(0)).alias("_off"))
    # strata x 2^bits rows at most: a proven bound, so the broadcast is safe.
    d = d.join(F.broadcast(offsets), by + ["_b"], "inner")
    rn = F.row_number().over(Window.partitionBy(*by, "_b").orderBy("_h", key))
    return d.withColumn(out, (F.col("_off") + rn).cast("long")).drop("_h", "_b", "_off")


def round_half_even(x: float) -> int:
    return int(round(x))


def sample_exact(df: DataFrame, key: str, frac: float = 0.8, seed: int = 133,
                 n_rows: int | None = None) -> DataFrame:
    """Exactly round(frac * n) rows (halves to even) without replacement, reproducible by seed."""
    n = df.count() if n_rows is None else n_rows
    m = round_half_even(frac * n)
    return hash_rank(df, key, seed, n_rows=n).where(F.col("_rank") <= m).drop("_rank")


def split_quotas(class_counts: dict[int, int], test: float = 0.2) -> dict[int, int]:
    """Training rows per class: test gets ceil(test * n); training rows are shared by largest remainder.

    Ties of the fractional part go to the lower class code."""
    n = sum(class_counts.values())
    n_test = math.ceil(test * n)
    n_train = n - n_test
    base = {c: (n_train * k) // n for c, k in class_counts.items()}
    left = n_train - sum(base.values())
    order = sorted(class_counts, key=lambda c: (-((n_train * class_counts[c]) % n), c))
    for c in order[:left]:
        base[c] += 1
    return base


def _class_counts(df: DataFrame, label: str) -> dict[int, int]:
    # One row per class: bounded by the number of classes.
    return {r[0]: r[1] for r in df.groupBy(label).count().collect()}


def stratified_split(df: DataFrame, key: str, label: str, test: float = 0.2, seed: int = 133) -> DataFrame:
    """Adds ``split`` ('train'/'test') with per-class train counts from ``split_quotas``."""
    counts = _class_counts(df, label)
    quotas = split_quotas(counts, test)
    q = df.sparkSession.createDataFrame([(c, n) for c, n in quotas.items()], f"{label} int, _quota long")
    ranked = hash_rank(df, key, seed, by=[label], n_rows=sum(counts.values()))
    return (ranked.join(F.broadcast(q), label, "left")
            .withColumn("split", F.when(F.col("_rank") <= F.col("_quota"), "train").otherwise("test"))
            .drop("_rank", "_quota"))


def stratified_folds(df: DataFrame, key: str, label: str, k: int = 3, seed: int = 133,
                     n_rows: int | None = None) -> DataFrame:
    """Adds ``fold`` in 0..k-1; within a class fold sizes differ by at most one."""
    ranked = hash_rank(df, key, seed, by=[label], n_rows=n_rows)
    return ranked.withColumn("fold", ((F.col("_rank") - 1) % k).cast("int")).drop("_rank")


def class_weights(df: DataFrame, label: str) -> DataFrame:
    """label, n_class, weight_balanced = n / (k * n_class), weight_max_ratio = max(n_class) / n_class."""
    g = df.groupBy(label).agg(F.count(F.lit(1)).cast("long").alias("n_class"))
    allw = Window.partitionBy(F.lit(1))  # at most one row per class
    n, k, mx = F.sum("n_class").over(allw), F.count(F.lit(1)).over(allw), F.max("n_class").over(allw)
    return g.select(label, "n_class", (n / (k * F.col("n_class"))).alias("weight_balanced"),
                    (mx / F.col("n_class")).alias("weight_max_ratio"))
