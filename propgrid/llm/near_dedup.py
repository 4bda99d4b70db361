"""Near duplicates by one-permutation MinHash with optimal densification.

Texts with the same shingle set are one node. A node's signature comes from a single hash of its shingles: the hash
range is cut into bins, each keeps its smallest value, and an empty bin borrows from a randomly probed full one.
Bands of bins put nodes into buckets. In a bucket only links from a centre to the members are candidates, so their
number grows with the members and not with the pairs. Candidates are confirmed on the full shingle sets. Buckets that
then still hold several components get an exact prefix-filter join, so that no link between two members is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from propgrid.llm.components import connected_components
from propgrid.llm.tables import stored, text_slices
from propgrid.llm.words import code_words, mix

BIN_BITS = 7
ROWS_PER_BAND = 4
BANDS = (1 << BIN_BITS) // ROWS_PER_BAND


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, ascending: values and the start of each text's part.

    A text with fewer than ``width`` words has its whole word sequence as its only shingle; one without words has none.
    """
    words = code_words(texts)
    hashes = mix(words.vocabulary_hashes())[words.codes]
    counts = np.diff(words.starts)
    value = np.zeros(max(0, len(hashes) - width + 1), np.uint64)
    for k in range(width):
        value = value * np.uint64(0x9E3779B97F4A7C15) + hashes[k:k + len(value)]
    value = mix(value)
    parts = []
    for start, n in zip(words.starts[:-1], counts):
        if n >= width:
            part = np.sort(value[start:start + n - width + 1])
            if n > width:
                part = part[np.concatenate([[True], part[1:] != part[:-1]])]
        elif n:
            short = np.uint64(n)
            for h in hashes[start:start + n]:
                short = mix(np.array([short ^ h], np.uint64))[0]
            part = np.array([short])
        else:
            part = value[:0]
        parts.append(part)
    starts = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64)
    return (np.concatenate(parts) if parts else value[:0]), starts


def signatures(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One row of densified bin minima for each non-empty set."""
    sizes = np.diff(starts)
    bins = 1 << BIN_BITS
    row = np.repeat(np.arange(len(sizes)), sizes)
    cell = row * bins + (values >> np.uint64(64 - BIN_BITS)).astype(np.int64)
    first = np.concatenate([[True], cell[1:] != cell[:-1]]) if len(cell) else np.zeros(0, bool)
    table = np.zeros(len(sizes) * bins, np.uint64)
    full = np.zeros(len(table), bool)
    table[cell[first]], full[cell[first]] = values[first], True
    empty = np.flatnonzero(~full & np.repeat(sizes > 0, bins))
    attempt = 0
    while len(empty):  # each empty bin probes bins in an order of its own, the same for every set
        attempt += 1
        order = mix(np.arange(bins, dtype=np.uint64) + np.uint64(attempt * bins)) % np.uint64(bins)
        source = empty // bins * bins + order[empty % bins].astype(np.int64)
        found = full[source]
        table[empty[found]] = table[source[found]]
        empty = empty[~found]
    return table.reshape(len(sizes), bins)


def band_keys(table: np.ndarray) -> np.ndarray:
    """The bucket of each set in each band."""
    key = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(table), 1))
    for k in range(ROWS_PER_BAND):
        key = mix(key + table[:, k::ROWS_PER_BAND])
    return key.view(np.int64)


def _sum_parts(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    totals = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    return mix(totals[starts[1:]] - totals[starts[:-1]]).view(np.int64)


def _sign(width: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            values, starts = shingle_sets(texts, width)
            keys = band_keys(signatures(values, starts))
            bands = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, BANDS, dtype=np.int32), keys.ravel())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(starts)), pa.array(_sum_parts(values, starts)),
                 pa.array(_sum_parts(mix(values), starts)), bands], ["doc_id", "n_shingles", "node", "check", "bands"])
    return run


def _sets(width: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            values, starts = shingle_sets(texts, width)
            sets = [values[a:b].tobytes() for a, b in zip(starts[:-1], starts[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(_sum_parts(values, starts)), pa.array(sets, pa.binary())],
                                             ["node", "shingles"])
    return run


def _confirm(percent: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            same = []
            for left, right in zip(batch.column(2), batch.column(3)):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (left, right))
                short, long = (a, b) if len(a) < len(b) else (b, a)
                if 100 * len(short) < percent * len(long):
                    same.append(False)
                    continue
                at = np.searchsorted(long, short)
                both = int((long[np.minimum(at, len(long) - 1)] == short).sum())
                same.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select([0, 1]).filter(pa.array(same, pa.bool_()))
    return run


def _explode_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = pc.binary_length(batch.column(2)).to_numpy(zero_copy_only=False) // 8
        values = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.int64)
        row = np.repeat(np.arange(batch.num_rows), sizes)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)),
             pa.array(sizes[row], pa.int64()), pa.array(values)], ["node", "component", "size", "shingle"])


def star_candidates(buckets: DataFrame) -> DataFrame:
    """Pairs (a, b) of each bucket's centre with its other members.

    The centre is the node whose buckets are the fullest: the text from which a group of near copies was made shares
    more buckets with them than they share with each other.
    """
    weights = buckets.groupBy("node").agg(F.sum("count").alias("weight"))
    centres = (buckets.join(weights, "node").groupBy("bucket")
               .agg(F.max_by("node", F.struct("weight", "node")).alias("centre")))
    return (buckets.join(centres, "bucket").where("node <> centre")
            .select(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b")).distinct())


def open_nodes(buckets: DataFrame, labels: DataFrame) -> DataFrame:
    """Nodes (node, component) of buckets that hold several components: links between these may be untested."""
    marked = buckets.select("bucket", "node").join(labels, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    mixed = marked.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return (marked.join(mixed.where("low <> high").select("bucket"), "bucket", "left_semi")
            .select("node", "component").distinct())


def prefix_candidates(members: DataFrame, percent: int) -> DataFrame:
    """Every pair (a, b) from different components of ``members`` that can overlap enough, found without loss.

    With shingles ordered from rare to common, two sets that reach the threshold share one of the first
    (1 - t) n + 1 shingles of the larger and the first n - 2 t n / (1 + t) + 1 of the smaller, and what follows the
    first shared one is long enough. ``members`` has node,
    component and shingles. Texts of one template differ in rare shingles, so few pairs meet.
    """
    rows = stored(members.select("node", "component", "shingles").mapInArrow(
        _explode_sets, "node long, component long, size long, shingle long"), "shingles")
    common = rows.groupBy("shingle").count().where("count > 1")
    rare_first = Window.partitionBy("node").orderBy(F.col("count").asc_nulls_first(), "shingle")
    ranked = (rows.join(common, "shingle", "left").withColumn("place", F.row_number().over(rare_first))
              .where("count > 1").drop("count"))
    larger = ranked.where(F.col("place") <= F.col("size") - F.ceil(F.col("size") * percent / 100) + 1)
    smaller = ranked.where(F.col("place") <= F.col("size") - F.ceil(F.col("size") * 2 * percent / (100 + percent)) + 1)
    x, y = stored(larger, "larger").alias("x"), stored(smaller, "smaller").alias("y")
    return (x.join(y, F.col("x.shingle") == F.col("y.shingle"))
            .where("x.component <> y.component and struct(y.size, y.node) < struct(x.size, x.node)")
            .where(F.col("y.size") * 100 >= F.col("x.size") * percent)
            .where((1 + F.least(F.col("x.size") - F.col("x.place"), F.col("y.size") - F.col("y.place")))
                   * (100 + percent) >= percent * (F.col("x.size") + F.col("y.size")))
            .select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Link texts whose shingle sets overlap by ``percent`` of their union; one output row per input row.

    Columns: doc_id, n_shingles, component_id (smallest doc_id that links lead to), kept (doc_id = component_id).
    Texts are lower-cased for A-Z and split at ASCII white space. Null and wordless texts have no shingles, link with
    nothing and are kept. Rows without a doc_id never name a component that has one; where no row of a component has a
    doc_id, component_id is null and all are kept. Repeated rows get the same answer. Other columns are ignored.
    """
    signed = stored(docs.select("doc_id", "text").mapInArrow(
        _sign(shingle_words), "doc_id long, n_shingles long, node long, check long, bands array<long>"), "signatures")
    nodes = (signed.where("n_shingles > 0").groupBy("node", "check")
             .agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands")))
    filed = stored(nodes.select("node", "doc_id", F.explode("bands").alias("bucket")), "bands")
    shared = filed.groupBy("bucket").count().where("count > 1")
    buckets = stored(filed.join(shared, "bucket"), "buckets")
    owners = buckets.select("doc_id").distinct()
    texts = docs.select("doc_id", "text")
    sets = stored(texts.join(owners, texts["doc_id"].eqNullSafe(owners["doc_id"]), "left_semi")
                  .mapInArrow(_sets(shingle_words), "node long, shingles binary")
                  .join(buckets.select("node").distinct(), "node", "left_semi")
                  .groupBy("node").agg(F.first("shingles").alias("shingles")), "shingle-sets")
    left, right = (sets.select(F.col("node").alias(n), F.col("shingles").alias(f"set_{n}")) for n in "ab")

    def confirmed(pairs: DataFrame) -> DataFrame:
        both = pairs.join(left, "a").join(right, "b").select("a", "b", "set_a", "set_b")
        return stored(both.mapInArrow(_confirm(percent), "a long, b long"), "links")

    links = confirmed(star_candidates(buckets))
    rest = open_nodes(buckets, connected_components(links)).join(sets, "node")
    labels = connected_components(links.unionByName(confirmed(prefix_candidates(rest, percent))))

    named = signed.select("doc_id", "n_shingles", "node", "check").join(labels, "node", "left").withColumn(
        "component", F.when(F.col("n_shingles") > 0, F.coalesce("component", "node")))
    named = stored(named.select("doc_id", "n_shingles", "component"), "memberships")
    smallest = (named.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
                .withColumnRenamed("component", "same"))
    result = named.join(smallest, named["component"] == smallest["same"], "left").withColumn(
        "component_id", F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("component_id")))
    return result.select("doc_id", "n_shingles", "component_id",
                         F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()).alias("kept"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The documents that stay, one for each group of near copies, with all their columns.

    Ids should be unique: rows that repeat a kept id stay with it, as do rows without an id.
    """
    dropped = near_duplicates(docs, shingle_words, percent).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti")
