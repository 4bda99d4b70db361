"""Exact duplicates by an extendible-hash index, with DataFrame functions only.

Every text gets a 64-bit key. A directory maps key prefixes to buckets and doubles where a bucket holds too many
keys. The index lies in shared files sorted by bucket and key; each owner task builds one range of keys, and texts
that share a key but differ in their bytes are chained under it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propgrid.llm.tables import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def folded(text: Column) -> Column:
    """The text that is compared: A-Z in lower case, nothing else changed; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def split_directory(counts: dict[int, int], max_depth: int, capacity: int) -> list[int]:
    """The bucket of each of the ``2 ** max_depth`` finest prefixes.

    Starts with one bucket and splits an overfull one by one more bit until it fits or its prefix is the finest.
    """
    buckets = [0] * (1 << max_depth)
    pending, done = [(0, 1 << max_depth)], 0
    while pending:
        first, width = pending.pop()
        if width > 1 and sum(counts.get(p, 0) for p in range(first, first + width)) > capacity:
            half = width // 2
            pending += [(first + half, half), (first, half)]
        else:
            buckets[first:first + width] = [done] * width
            done += 1
    return buckets


def build_index(entries: DataFrame, texts: DataFrame, capacity: int = 100_000, max_depth: int = 10) -> DataFrame:
    """One row per distinct text: bucket, key, place in the key's chain, digest, keeper and group size.

    ``entries`` has a ``key`` per row, ``texts`` has ``key``, ``folded`` text and ``doc_id``. Equal texts meet in an
    aggregate on their bytes, which combines copies inside each reading task first, so a text with very many copies
    does not travel row by row.
    """
    prefix = F.shiftrightunsigned("key", 64 - max_depth).cast("int")
    found = entries.select("key").distinct().groupBy(prefix.alias("prefix")).count().collect()
    directory = split_directory({r["prefix"]: r["count"] for r in found}, max_depth, capacity)
    owners = F.array(*map(F.lit, directory))
    slots = (texts.groupBy("key", "folded").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
             .select("key", F.sha2("folded", 256).alias("text_sha256"), "keep_id", "group_size")
             .withColumn("bucket", F.get(owners, prefix)))
    chain = Window.partitionBy("bucket", "key").orderBy("text_sha256")
    index = slots.repartitionByRange("bucket", "key").withColumn("chain", F.row_number().over(chain) - 1)
    return stored(index, "exact-index")


def exact_duplicates(docs: DataFrame, capacity: int = 100_000) -> DataFrame:
    """Group texts that are equal after lower-casing A-Z; one output row per input row.

    Columns: doc_id, keep_id (largest doc_id of the group), group_size, kept, text_sha256. Null texts equal empty
    ones. Rows without a doc_id are never the keeper while a row with one has the same text; a group of such rows
    alone has a null keep_id and keeps all of them. Repeated rows that share the keeper's doc_id are all marked kept.
    Other columns are ignored; an empty table gives an empty result.
    """
    text = folded(F.col("text"))
    texts = docs.select("doc_id", text.alias("folded")).withColumn("key", F.xxhash64("folded"))
    entries = stored(texts.select("doc_id", "key", F.sha2("folded", 256).alias("text_sha256")), "exact-entries")
    index = build_index(entries, texts, capacity).select("key", "text_sha256", "keep_id", "group_size")
    return entries.join(index, ["key", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.coalesce(F.col("doc_id") == F.col("keep_id"), F.col("keep_id").isNull())
        .alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame, capacity: int = 100_000) -> DataFrame:
    """The documents that stay, with all their columns, one row for each distinct text.

    Of repeated rows with the keeper's doc_id and text, one stays.
    """
    keepers = exact_duplicates(docs, capacity).where("kept").select("doc_id", "text_sha256").distinct()
    keyed = docs.withColumn("__sha", F.sha2(folded(F.col("text")), 256))
    same = keyed["doc_id"].eqNullSafe(keepers["doc_id"]) & (keyed["__sha"] == keepers["text_sha256"])
    return keyed.join(keepers, same, "left_semi").dropDuplicates(["doc_id", "__sha"]).drop("__sha")
