"""Whitening of embeddings from exact integer covariances.

Entries become integers. Tasks cut each dimension into bit planes and pack every plane over the rows into 64-bit words.
The number of ones that two planes share, weighted by their powers of two, gives the sum of products without rounding.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OFFSET, UNITS = 1_000_000, 64
LARGEST = 1e17  # larger entries don't fit into 64 bits
PLANE_ROWS = 4096


@dataclass(frozen=True)
class Whitening:
    """What turns integer vectors into components of variance 1."""

    rows: int
    low: np.ndarray  # smallest integer of each dimension
    sums: np.ndarray  # per dimension, of the integers above ``low``
    widest: int  # largest integer above ``low``
    axes: np.ndarray  # components x dimensions, each axis divided by its standard deviation
    explained: np.ndarray

    def deviations(self, integers: np.ndarray) -> np.ndarray:
        """rows * x - sum, exact: as 64-bit numbers where squares of a whole vector fit, else as Python numbers."""
        fits = (self.rows * max(1, self.widest)) ** 2 * len(self.low) < 2 ** 63
        kind = np.int64 if fits else object
        return (integers - self.low).astype(kind) * self.rows - self.sums.astype(kind)


def usable_vectors(table: DataFrame, key: str, column: str) -> DataFrame:
    """``key`` and the vector as integers ``x``, without vectors that are null or hold null or non-finite entries."""
    def whole(v: Column) -> Column:  # NaN counts as larger than any number
        return F.when(F.abs(v) < LARGEST, F.floor(v * UNITS).cast("long") + OFFSET)

    numbers = table.select(F.col(key).alias("key"), F.transform(F.col(column).cast("array<double>"), whole).alias("x"))
    return numbers.where(F.forall("x", lambda v: v.isNotNull()))


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def shared_ones(values: np.ndarray, bits: int) -> np.ndarray:
    """For each two dimensions and each sum of bit positions, how many ones their bit planes share in all rows."""
    rows, dims = values.shape
    planes = (values.T[:, None, :] >> np.arange(bits)[:, None] & 1).astype(np.uint8)
    packed = np.zeros((dims * bits, -(-rows // 64) * 8), np.uint8)
    packed[:, :-(-rows // 8)] = np.packbits(planes.reshape(dims * bits, rows), axis=1)
    words = packed.view(np.uint64)
    found = np.zeros((dims, dims, 2 * bits - 1), np.int64)
    for plane, own in enumerate(words):
        first, bit = divmod(plane, bits)
        ones = np.bitwise_count(words[first * bits:] & own).sum(axis=1, dtype=np.int64)
        found[first, first:, bit:bit + bits] += ones.reshape(-1, bits)
    return found


def _scatter(low: np.ndarray, bits: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(low), len(low), 2 * bits - 1), np.int64)
        for batch in batches:
            values = _matrix(batch.column(0)) - low
            for start in range(0, len(values), PLANE_ROWS):
                total += shared_ones(values[start:start + PLANE_ROWS], bits)
        first, second = np.triu_indices(len(low))
        yield pa.record_batch({"first": first.astype(np.int32), "second": second.astype(np.int32)}
                              | {f"ones{w}": total[first, second, w] for w in range(2 * bits - 1)})
    return run


def fit_whitening(vectors: DataFrame, components: int = 32) -> Whitening | None:
    """Covariance and its eigenvectors over all vectors of the commonest length; None if nothing varies.

    Only sums for each two dimensions reach the driver. Products are centred as whole numbers before they are divided.
    """
    length = vectors.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if length is None or not length["length"]:
        return None
    vectors = vectors.where(F.size("x") == length["length"])
    spans = (vectors.select(F.posexplode("x")).groupBy("pos")
             .agg(F.min("col").alias("low"), F.max("col").alias("high"), F.sum(F.col("col").cast("decimal(38,0)")).alias("sum"))
             .orderBy("pos").collect())
    n = length["count"]
    low = np.array([s["low"] for s in spans])
    sums = np.array([int(s["sum"]) - n * s["low"] for s in spans], object)
    widest = max(s["high"] - s["low"] for s in spans)
    if not widest:
        return None
    weights = range(2 * widest.bit_length() - 1)
    schema = "first int, second int, " + ", ".join(f"ones{w} long" for w in weights)
    ones = (vectors.select("x").mapInArrow(_scatter(low, widest.bit_length()), schema).groupBy("first", "second")
            .agg(*[F.sum(f"ones{w}").alias(f"ones{w}") for w in weights]).collect())
    covariance = np.zeros((len(low), len(low)))
    for row in ones:
        i, j, *counts = row
        products = sum(c << w for w, c in enumerate(counts))
        covariance[i, j] = covariance[j, i] = (n * products - sums[i] * sums[j]) / n ** 2
    values, axes = np.linalg.eigh(covariance)
    order = np.argsort(-values)[:components]
    order = order[values[order] > np.trace(covariance) * len(low) * np.finfo(float).eps]
    return Whitening(n, low, sums, widest, axes[:, order].T / np.sqrt(values[order])[:, None],
                     values[order] / np.trace(covariance))


def _project(model: Whitening) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            away = model.deviations(_matrix(batch.column(1)))
            size = (away ** 2).sum(axis=1)
            whitened = (away.astype(float) / model.rows) @ model.axes.T
            yield pa.record_batch({
                "key": batch.column(0), "deviation": pa.array([int(s) if s < 2 ** 63 else None for s in size], pa.int64()),
                "whitened": pa.ListArray.from_arrays(np.arange(len(size) + 1, dtype=np.int32) * whitened.shape[1],
                                                     whitened.ravel())})
    return run


def identity_error(whitened: DataFrame, components: int) -> float:
    """The largest entry of the whitened vectors' covariance minus the identity, measured on all rows."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, means, rows = np.zeros((components, components)), np.zeros(components), 0
        for batch in batches:
            values = _matrix(batch.column(0)) if batch.num_rows else np.zeros((0, components))
            total, means, rows = total + values.T @ values, means + values.sum(axis=0), rows + len(values)
        i, j = np.indices(total.shape).reshape(2, -1)
        yield pa.record_batch({"first": i, "second": j, "product": total.ravel(), "sum": means[i], "other": means[j],
                               "rows": np.full(len(i), rows)})

    schema = "first long, second long, product double, sum double, other double, rows long"
    sums = whitened.select("whitened").mapInArrow(run, schema).groupBy("first", "second").agg(
        *[F.sum(c).alias(c) for c in ("product", "sum", "other", "rows")])
    entry = (F.col("product") / F.col("rows") - F.col("sum") / F.col("rows") * F.col("other") / F.col("rows")
             - (F.col("first") == F.col("second")).cast("int"))
    return sums.agg(F.max(F.abs(entry))).first()[0]


def whiten(table: DataFrame, key: str = "vec_id", column: str = "embedding", components: int = 32) -> DataFrame:
    """One row for each vector and component: its value after whitening, and how much of the variance it explains.

    An entry c counts as floor(64 c) + 1,000,000. Returns ``key``, component (from 1, by falling variance), n (vectors),
    deviation (sum over dimensions of (n x - S)^2, S being the dimension's sum), whitened, explained and identity_error.

    Vectors that are null or hold null, non-finite or huge entries (1e17 and more) are left out, as are those whose length isn't the commonest.
    Repeated rows count each time. Directions without variance give no component, so equal vectors and an empty table
    give no rows. A deviation beyond 64 bits is null. Other columns are ignored.
    """
    vectors = usable_vectors(table, key, column)
    model = fit_whitening(vectors, components)
    schema = f"key {table.schema[key].dataType.simpleString()}, deviation long, whitened array<double>"
    if model is None:
        found, error, rows, explained = vectors.sparkSession.createDataFrame([], schema), 0.0, 0, [0.0]
    else:
        found = vectors.where(F.size("x") == len(model.low)).mapInArrow(_project(model), schema)
        error, rows, explained = identity_error(found, len(model.axes)), model.rows, model.explained.tolist()
    return found.select(F.col("key").alias(key), "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        key, (F.col("at") + 1).alias("component"), F.lit(rows).cast("long").alias("n"), "deviation", "whitened",
        F.array(*map(F.lit, explained))[F.col("at")].alias("explained"), F.lit(error).alias("identity_error"))
