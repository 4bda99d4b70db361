"""Phrases whose words stand together more often than their parts do, mined level by level over stored relations.

An occurrence relation lists where frequent groups of words stand. It is stored in blocks, each sorted by place. Places
count up by one inside a piece of text and leave one out between pieces, so that two groups follow each other in one
piece exactly if their places differ by one. Each level merge-joins the relation with itself at adjacent places, which
makes every group one word longer, counts the new groups over all blocks, and keeps the occurrences of frequent ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from propgrid.llm.tables import stored, text_slices
from propgrid.llm.words import hash_words, mix

BLOCK_WORDS = 1 << 18
# Tables of frequent groups up to this many rows (about 60 MB) are broadcast; larger ones are joined by a shuffle.
BROADCAST_GROUPS = 1_000_000

RELATION = "block long, lang string, steps array<int>, groups array<long>"
SPACE, BREAK = b" \t", b".,;:!?\n\x0b\x0c\r"


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All words of some texts in lower case (A-Z), the text of each, and its place among all words and breaks."""
    texts = pc.ascii_lower(texts)
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
    ends = ends - ends[0]
    kind = np.zeros(256, np.uint8)
    kind[list(SPACE)], kind[list(BREAK)] = 1, 2
    kinds = kind[data]
    inside = kinds == 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    borders = ends[:-1][ends[:-1] < len(data)]
    begins[borders] = inside[borders]
    starts = np.flatnonzero(begins)
    row = np.searchsorted(ends, starts, side="right") - 1
    kept = np.append(np.cumsum(inside, dtype=np.int32)[starts] - 1, np.count_nonzero(inside)).astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(kept), pa.py_buffer(data[inside]))
    piece = np.cumsum(kinds == 2, dtype=np.int32)[starts] + row
    return words, row, np.arange(len(starts)) + np.cumsum(np.diff(piece, prepend=0) > 0)


def _occurrences(salt: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def block(number: int, lang: str, parts: list[tuple[pa.Array, np.ndarray]]) -> pa.RecordBatch:
        coded = pa.chunked_array([words for words, _ in parts]).combine_chunks().dictionary_encode()
        codes = coded.indices.to_numpy(zero_copy_only=False)
        mark = hash_words(pa.array([lang]))[0] + np.uint64(salt)
        ids = mix(hash_words(coded.dictionary) ^ mix(np.array([mark]))).view(np.int64)
        steps = np.concatenate([steps for _, steps in parts]).astype(np.int32)
        return pa.record_batch({
            "block": [number], "lang": [lang], "steps": _list(steps), "groups": _list(ids[codes]),
            "words": _list(coded.dictionary), "ids": _list(ids),
            "times": _list(np.bincount(codes, minlength=len(ids)))})

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, waiting = count(TaskContext.get().partitionId() << 32), {}
        for batch in batches:
            for part, texts in text_slices([batch]):
                words, row, places = split_words(texts)
                langs = pc.fill_null(part.column(part.schema.get_field_index("lang")), "und").dictionary_encode()
                of_word = langs.indices.to_numpy(zero_copy_only=False)[row]
                for code in np.unique(of_word):
                    lang, own = langs.dictionary[int(code)].as_py(), np.flatnonzero(of_word == code)
                    # The first word of a slice never follows on another text, so it leaves a place out.
                    steps = np.minimum(np.diff(places[own], prepend=-2), 2)
                    parts = waiting.setdefault(lang, [])
                    parts.append((words.take(pa.array(own)), steps))
                    if sum(len(steps) for _, steps in parts) >= BLOCK_WORDS:
                        yield block(next(numbers), lang, waiting.pop(lang))
            batch = part = texts = None  # free the texts before the next batch arrives
            pa.default_memory_pool().release_unused()
        for lang, parts in waiting.items():
            yield block(next(numbers), lang, parts)
    return run


def _list(values: pa.Array | np.ndarray) -> pa.Array:
    """A column of one row that holds all values as a list."""
    return pa.ListArray.from_arrays(np.array([0, len(values)], np.int32), pa.array(values))


def merge_join(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of equal values in two sorted arrays without repeats."""
    at = np.searchsorted(right, left)
    found = np.flatnonzero(np.append(right, -1)[at] == left)
    return found, at[found]


def _joined(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, str, np.ndarray, np.ndarray, np.ndarray]]:
    """Each block's groups that follow each other: places, first and second group."""
    for batch in batches:
        for i in range(batch.num_rows):
            number, lang = batch.column(0)[i].as_py(), batch.column(1)[i].as_py()
            places = np.cumsum(batch.column(2)[i].values.to_numpy(), dtype=np.int64)
            groups = batch.column(3)[i].values.to_numpy()
            first, second = merge_join(places + 1, places)
            yield number, lang, places[first], groups[first], groups[second]
        batch = groups = None  # free the blocks before the next ones arrive
        pa.default_memory_pool().release_unused()


def _pair_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, _, _, first, second in _joined(batches):
        known, codes = np.unique(np.concatenate([first, second]), return_inverse=True)
        pairs, times = np.unique(codes[:len(first)] * len(known) + codes[len(first):], return_counts=True)
        yield pa.record_batch({"first": known[pairs // max(1, len(known))], "second": known[pairs % max(1, len(known))],
                               "times": times})


def _pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for number, lang, places, first, second in _joined(batches):
        for start in range(0, len(places), 1 << 17):
            part = slice(start, start + (1 << 17))
            size = len(places[part])
            yield pa.record_batch({"block": np.full(size, number), "lang": pa.repeat(lang, size),
                                   "place": places[part], "first": first[part], "second": second[part]})


def _to_block(rows: pa.Table) -> pa.Table:
    places = rows.column("place").to_numpy()
    order = np.argsort(places)
    return pa.table({"block": rows.column("block")[:1], "lang": rows.column("lang")[:1],
                     "steps": _list(np.diff(places[order], prepend=0).astype(np.int32)),
                     "groups": _list(rows.column("id").to_numpy()[order])})


def word_relation(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The stored relation of all words, and the vocabulary (id, lang, word, f).

    Words are numbered by a hash. Should two words of the corpus share a number, another hash is taken.
    """
    for salt in count():
        blocks = stored(docs.select("text", "lang").mapInArrow(
            _occurrences(salt), RELATION + ", words array<string>, ids array<long>, times array<long>"), "words", large_rows=True)
        one = blocks.select("lang", F.inline(F.arrays_zip("words", "ids", "times")))
        words = stored(one.groupBy(F.col("ids").alias("id"), "lang", F.col("words").alias("word"))
                       .agg(F.sum("times").alias("f")), "vocabulary")
        if words.groupBy("id").count().where("count > 1").isEmpty():
            return blocks.select("block", "lang", "steps", "groups"), words


def longer_groups(relation: DataFrame, groups: DataFrame, least: int) -> DataFrame:
    """Groups one word longer that occur at least ``least`` times, stored with new ids.

    ``starts`` and ``ends`` hold the counts of a group's first and last 1, 2, ... words, ``inside`` the ids of shorter
    groups of two or more words in it.
    """
    counted = (relation.mapInArrow(_pair_counts, "first long, second long, times long")
               .groupBy("first", "second").agg(F.sum("times").alias("f")).where(F.col("f") >= least))
    sides = [groups.select(F.col("id").alias(side), *[F.col(c).alias(f"{side}_{c}") for c in groups.columns if c != "id"])
             for side in ("first", "second")]
    found = stored(counted, "counted").join(sides[0], "first").join(sides[1], "second")
    own = F.when(F.size("first_words") > 1, F.array("first", "second")).otherwise(F.array().cast("array<long>"))
    # Ids of words are hashes; those of longer groups are even or odd by their level, and never equal on two levels.
    return stored(found.select(
        (F.monotonically_increasing_id() * 64 + F.size("first_words")).alias("id"), "first", "second",
        F.col("first_lang").alias("lang"), F.concat("first_words", F.slice("second_words", -1, 1)).alias("words"), "f",
        F.concat("first_starts", F.array("f")).alias("starts"), F.concat("second_ends", F.array("f")).alias("ends"),
        F.array_distinct(F.concat(own, "first_inside", "second_inside")).alias("inside")), "groups")


def occurrences_of(relation: DataFrame, groups: DataFrame) -> DataFrame:
    """The stored relation of the places where the given longer groups stand."""
    keys = groups.select("first", "second", "id")
    if keys.count() <= BROADCAST_GROUPS:
        keys = F.broadcast(keys)
    rows = relation.mapInArrow(_pairs, "block long, lang string, place long, first long, second long")
    return stored(rows.join(keys, ["first", "second"]).select("block", "lang", "place", "id")
                  .groupBy("block").applyInArrow(_to_block, RELATION), "relation", large_rows=True)


@contextmanager
def small_batches(spark: SparkSession, size: str = "8m") -> Iterator[None]:
    """Hand rows to Python in small batches meanwhile: a row holds a whole block, and tasks share an executor's memory."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, size)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def frequent_phrases(docs: DataFrame, least: int = 30, longest: int = 4) -> tuple[DataFrame, DataFrame]:
    """All phrases of 2 to ``longest`` words that occur ``least`` times in a language, and the vocabulary."""
    relation, vocabulary = word_relation(docs)
    groups = vocabulary.where(F.col("f") >= least).select(
        "id", "lang", F.array("word").alias("words"), "f", F.array("f").alias("starts"), F.array("f").alias("ends"),
        F.array().cast("array<long>").alias("inside"))
    levels = []
    for length in range(2, longest + 1):
        found = longer_groups(relation, groups, least)
        levels.append(found.drop("first", "second"))
        groups = levels[-1]
        if length < longest:
            relation = occurrences_of(relation, found)
    phrases = levels[0]
    for level in levels[1:]:
        phrases = phrases.unionByName(level)
    return phrases, vocabulary


def collocations(docs: DataFrame, least: int = 30, longest: int = 4, covered_percent: int = 80,
                 best: int = 2000) -> DataFrame:
    """The ``best`` phrases of each language by how firmly their words belong together.

    Texts are lower-cased (A-Z) and cut into pieces at ``.,;:!?`` and line ends; words lie between spaces and tabs. A
    phrase of up to ``longest`` words counts if it occurs ``least`` times, overlaps included. It is cut in two where its
    score, floor(2,000,000 * a / (l + r)), is lowest: a counts the phrase, l and r its two parts. Phrases inside a longer
    one with at least ``covered_percent`` % of their count are left out. Returns lang, rank, phrase, a, l, r, n (all
    words of the language) and score.

    Null languages count as ``und``. Null and empty texts add nothing, repeated rows count each time, and a text of any
    length is read whole by one task. Other columns are ignored; without frequent phrases the result is empty.
    """
    with small_batches(docs.sparkSession):
        phrases, vocabulary = frequent_phrases(docs, least, longest)
    covers = (phrases.select(F.explode("inside").alias("id"), "f").groupBy("id").agg(F.max("f").alias("around")))
    open_ends = phrases.join(covers, "id", "left").where(
        F.col("around").isNull() | (F.col("around").cast("decimal(20,0)") * 100 < F.col("f") * F.lit(covered_percent).cast("decimal(5,0)")))
    cuts = F.expr("""array_min(transform(sequence(1, size(words) - 1), k -> struct(
        cast(cast(f as decimal(20,0)) * 2000000 div
             (cast(starts[k - 1] as decimal(20,0)) + ends[size(words) - k - 1]) as long) as score,
        k, starts[k - 1] as l, ends[size(words) - k - 1] as r)))""")
    scored = open_ends.select("lang", F.array_join("words", " ").alias("phrase"), F.col("f").alias("a"), cuts.alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    totals = vocabulary.groupBy("lang").agg(F.sum("f").alias("n"))
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
