"""Pack tokenised documents into as few fixed-length sequences as possible.

Only the number of pieces of each length, at most one row per length, is planned on the driver. For the longest piece
left the plan looks for one, two or three lengths whose sum fills the rest exactly, and takes the best fit otherwise.
Each pattern is used as often as the counts allow. Tasks then look up the place of every piece.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from propgrid.llm.tables import stored, text_slices

CACHED_WORDS = 400_000


# How a byte-level BPE file splits a text before it joins bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_ranks(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """The byte string of each token. Byte-level files write unprintable bytes as the characters from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    return {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items()}


# The fast encoder's splitter runs out of stack on longer runs of white space.
LONG_SPACE = re.compile(r"\s{100000}")


class WordEncoder:
    """Token ids of texts as bytes (32 bits each, little-endian), encoding each distinct word once.

    ``path`` is a byte-level BPE file whose ids follow its merges. Its split pattern never joins tokens over a single
    space between two words, so a text's ids are those of its first word and of each further word with the space
    before it. Texts with other runs of white space, or with a special token, are encoded whole.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        words = {t: i for t, i in self.tokenizer.get_vocab(with_added_tokens=True).items() if t not in self.special}
        self.bpe = tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=byte_ranks(words),
                                     special_tokens={})
        self.widths = np.zeros(1 + max(words.values()), np.int64)
        for token, i in byte_ranks(words).items():
            self.widths[i] = len(token)
        self.known: dict[str, bytes | None] = {}

    def encode_whole(self, text: str) -> bytes:
        if any(t in text for t in self.special) or LONG_SPACE.search(text):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        else:
            ids = self.bpe.encode_ordinary(text)
        return array("I", ids).tobytes()

    def _learn(self, words: set[str]) -> None:
        """Encode new words in one go: joined by the spaces before them, then cut by the bytes that tokens stand for."""
        if len(self.known) > CACHED_WORDS:
            self.known = {}
        plain = [w for w in words if w and not w[0].isspace() and not w[-1].isspace()
                 and not any(t in w for t in self.special) and not LONG_SPACE.search(w)]
        self.known.update(dict.fromkeys(words))  # None: white space that may join with the space before or after
        ids = self.bpe.encode_to_numpy(" " + " ".join(plain)).astype("<u4") if plain else np.zeros(0, "<u4")
        ends = np.cumsum([len(w.encode()) + 1 for w in plain])
        cuts = (4 * (np.searchsorted(np.cumsum(self.widths[ids]), ends) + 1)).tolist()
        data = ids.tobytes()
        self.known.update((w, data[a:b]) for w, a, b in zip(plain, [0, *cuts], cuts))

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [text.split(" ") for text in texts]
        wanted = set()
        for words in split:
            wanted.update(words[1:])
        new = wanted.difference(self.known)
        if new:
            self._learn(new if len(self.known) <= CACHED_WORDS else wanted)
        out = []
        for text, (first, *words) in zip(texts, split):
            ids = list(map(self.known.__getitem__, words))
            whole = words and (not first or first[-1].isspace() or None in ids)
            out.append(self.encode_whole(text) if whole else self.encode_whole(first) + b"".join(ids))
        return out


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def _cut(path: str, limit: int, end_id: int, with_ids: bool) -> Callable[[Iterable[pa.RecordBatch]],
                                                                        Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, seen = word_encoder(path), TaskContext.get().partitionId(), Counter()
        end = np.array([end_id], "<u4").tobytes()
        for batch, texts in text_slices(batches):
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(texts.to_pylist())):
                ids += end
                total = len(ids) // 4
                start, piece = 0, 0
                while start < total:
                    length = (total - start) % limit or limit
                    own = ids[4 * start:4 * (start + length)]
                    rows.append((doc_id, piece, start, length, zlib.crc32(own), part, seen[length],
                                 own if with_ids else None))
                    seen[length] += 1
                    start, piece = start + length, piece + 1
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), PIECE_TYPES)], PIECE_NAMES)
    return run


PIECE_NAMES = ["doc_id", "piece", "start", "length", "ids_crc32", "part", "place", "ids"]
PIECE_TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary()]
PIECE_SCHEMA = ("doc_id long, piece int, start long, length long, ids_crc32 long, part int, place long, ids binary")


def token_pieces(docs: DataFrame, tokenizer_path: str, limit: int = 2048, end_id: int = 0,
                 with_ids: bool = True) -> DataFrame:
    """Token ids of each text plus ``end_id``, cut into pieces of at most ``limit``; the first piece may be shorter.

    ``ids`` holds 32-bit little-endian ids. ``part`` and ``place`` number the pieces of each length.
    """
    return stored(docs.select("doc_id", "text").mapInArrow(_cut(tokenizer_path, limit, end_id, with_ids),
                                                           PIECE_SCHEMA), "pieces")


def _exact_fill(counts: np.ndarray, gap: int) -> list[int] | None:
    """One, two or three available lengths that sum to ``gap``, the longest first."""
    if counts[gap]:
        return [gap]
    there = counts[:gap] > 0
    for first in [0, *np.flatnonzero(there)[::-1]]:  # 0: a pair; else the longest of a triple
        rest = gap - int(first)
        if first and 3 * first < gap:
            break
        pair = np.flatnonzero(there[1:rest] & there[1:rest][::-1]) + 1
        for a in pair[pair * 2 >= rest][::-1]:
            chosen = [int(x) for x in (first, a, rest - a) if x]
            if all(counts[x] >= n for x, n in Counter(chosen).items()):
                return chosen
    return None


def plan_sequences(pieces_of_length: dict[int, int], limit: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths and how many sequences use each; together they use every piece once."""
    counts = np.zeros(limit + 1, np.int64)
    for length, n in pieces_of_length.items():
        counts[length] = n
    plan = []
    while counts.any():
        pattern = [int(np.flatnonzero(counts)[-1])]
        counts[pattern[0]] -= 1
        gap = limit - pattern[0]
        while gap:
            chosen = _exact_fill(counts, gap)
            if chosen is None:
                fitting = np.flatnonzero(counts[:gap])
                if not len(fitting):
                    break
                chosen = [int(fitting[-1])]
            for length in chosen:
                counts[length] -= 1
            pattern += chosen
            gap -= sum(chosen)
        more = min(int(counts[length]) // n for length, n in Counter(pattern).items())
        for length in pattern:
            counts[length] -= more
        plan.append((tuple(pattern), 1 + more))
    return plan


def _places(plan: list[tuple[tuple[int, ...], int]]) -> tuple[np.ndarray, ...]:
    """Sorted runs of pieces: key of length and first rank, that rank, first sequence, offset in the sequence."""
    used: Counter = Counter()
    runs, sequence = [], 0
    for pattern, times in plan:
        offset = 0
        for length in pattern:
            runs.append((length << 44 | used[length], used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    runs.sort()
    return tuple(np.array(c, np.int64) for c in zip(*runs)) if runs else (np.zeros(0, np.int64),) * 4


def pack_pieces(pieces: DataFrame, limit: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the result of ``token_pieces``; sequences have no gaps."""
    counts = pieces.groupBy("part", "length").agg((F.max("place") + 1).alias("pieces"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = stored(counts.withColumn("first", F.coalesce(F.sum("pieces").over(before), F.lit(0))), "piece-counts")
    totals = {r["length"]: r["n"] for r in firsts.groupBy("length").agg(F.sum("pieces").alias("n")).collect()}
    runs = pieces.sparkSession.sparkContext.broadcast(_places(plan_sequences(totals, limit)))

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, ranks, sequences, offsets = runs.value
        for batch in batches:
            length, rank = (batch.column(batch.schema.get_field_index(n)).to_numpy() for n in ("length", "rank"))
            at = np.searchsorted(keys, length << 44 | rank, side="right") - 1
            kept = [batch.column(i) for i in range(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(sequences[at] + rank - ranks[at]), pa.array(offsets[at])],
                                             [*batch.schema.names[:-1], "sequence_id", "offset"])

    ranked = (pieces.join(firsts.select("part", "length", "first"), ["part", "length"])
              .select("doc_id", "piece", "start", "length", "ids_crc32", "ids",
                      (F.col("first") + F.col("place")).alias("rank")))
    return ranked.mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary, "
                                    "sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_path: str, limit: int = 2048, end_id: int = 0,
                   with_ids: bool = True) -> DataFrame:
    """Pack every document; one row per piece with its sequence and offset, ids included on request.

    Null and empty texts are the end id alone. Repeated rows and rows without a doc_id are packed like any other.
    Other columns are ignored; an empty table gives an empty result.
    """
    return pack_pieces(token_pieces(docs, tokenizer_path, limit, end_id, with_ids), limit)


def packed_sequences(packed: DataFrame) -> DataFrame:
    """The token ids of each sequence in order: (sequence_id, ids)."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(ordered.alias("parts")).select(
        "sequence_id", F.aggregate("parts", F.lit(b""), lambda all_ids, part: F.concat(all_ids, part["ids"])).alias("ids"))
