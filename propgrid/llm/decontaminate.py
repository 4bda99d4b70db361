"""Find benchmark items inside documents, allowing for edits, by the pigeonhole principle.

An item with an error budget of k is cut into k + 1 pieces: any passage within k edits holds one piece unchanged.
Piece hits come from one automaton over all pieces; each is verified with Myers' bit-parallel edit distance. Short items
must occur unchanged and as whole words.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propgrid.llm.tables import text_slices

BLOCK_CHARS = 4_000_000
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff"  # scripts without spaces between words
WORD = re.compile(rf"[{UNSPACED}]|[^\W{UNSPACED}]+")
LETTER = re.compile(rf"[^\W{UNSPACED}]")


def plain(text: str) -> str:
    """Lower case, single spaces."""
    return " ".join(text.lower().split())


def tells(item: str, shortest: int, fewest_words: int) -> bool:
    """Whether an item is long enough to recognise; a letter of a script without spaces counts as a word."""
    return len(item) >= shortest or len(WORD.findall(item)) >= fewest_words


def inside_word(text: str, at: int) -> bool:
    return 0 < at < len(text) and bool(LETTER.match(text, at - 1) and LETTER.match(text, at))


def pieces(item: str, errors: int) -> list[tuple[int, str]]:
    """``errors + 1`` pieces of nearly equal length with their offsets."""
    cuts = [len(item) * i // (errors + 1) for i in range(errors + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def letter_masks(item: str) -> dict[str, int]:
    masks: dict[str, int] = {}
    for i, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << i
    return masks


def best_match(masks: dict[str, int], length: int, text: str) -> tuple[int, int]:
    """Smallest edit distance between an item and any part of ``text``, and where that part ends (Myers, 1999).

    Bit i of ``up`` and ``down`` says that the distance rises or falls by one from row i to row i + 1.
    """
    ones, top = (1 << length) - 1, 1 << (length - 1)
    up, down, score = ones, 0, length
    best, end = length, 0
    for at, c in enumerate(text, 1):
        equal = masks.get(c, 0)
        across = (((equal & up) + up) ^ up) | equal | down
        right_up = down | (ones & ~(across | up))
        right_down = up & across
        if right_up & top:
            score += 1
        elif right_down & top:
            score -= 1
        right_up, right_down = right_up << 1, right_down << 1
        diagonal = equal | down
        up = (right_down | ~(diagonal | right_up)) & ones
        down = right_up & diagonal & ones
        if score < best:
            best, end = score, at
    return best, end


def _search(items: Broadcast, error_percent: int,
            shortest: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def budget(item: str) -> int:
        return len(item) * error_percent // 100 if len(item) >= shortest else 0

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found_at: dict[str, list[tuple[int, int]]] = {}
        masks = {}
        for k, (_, item) in enumerate(items.value):
            for offset, piece in pieces(item, budget(item)):
                found_at.setdefault(piece, []).append((k, offset))
        automaton = ahocorasick.Automaton()
        for piece, places in found_at.items():
            automaton.add_word(piece, (len(piece), places))
        automaton.make_automaton()
        for batch, texts in text_slices(batches):
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), texts.to_pylist()):
                text = plain(text)
                starts = {(k, last + 1 - size - offset) for last, (size, places) in automaton.iter(text)
                          for k, offset in places}
                best: dict[int, tuple[int, int]] = {}
                for k, start in starts:
                    item = items.value[k][1]
                    if len(item) < shortest:
                        end = start + len(item)
                        if not inside_word(text, start) and not inside_word(text, end):
                            best[k] = min(best.get(k, (0, end)), (0, end))
                        continue
                    errors = budget(item)
                    if k not in masks:
                        masks[k] = letter_masks(item)
                    low = max(0, start - errors)
                    distance, end = best_match(masks[k], len(item), text[low:start + len(item) + errors])
                    if distance <= errors:
                        best[k] = min(best.get(k, (distance, low + end)), (distance, low + end))
                rows += [(doc_id, items.value[k][0], *hit) for k, hit in sorted(best.items())]
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                             ["doc_id", "item_id", "edits", "end"])
    return run


def _blocks(benchmark: DataFrame, shortest: int, fewest_words: int) -> Iterator[list[tuple[int, str]]]:
    """Benchmark items in blocks of bounded size, so that any number of them can be searched for."""
    block, chars = [], 0
    for item_id, text in benchmark.select("item_id", "text").toLocalIterator():
        item = plain(text or "")
        if tells(item, shortest, fewest_words):
            block.append((item_id, item))
            chars += len(item)
        if chars >= BLOCK_CHARS:
            yield block
            block, chars = [], 0
    if block:
        yield block


def untold_items(benchmark: DataFrame, shortest: int = 40, fewest_words: int = 4) -> DataFrame:
    """The benchmark items (item_id, text) that are too short to tell and are not searched for."""
    told = F.udf(lambda text: tells(plain(text or ""), shortest, fewest_words), "boolean")
    return benchmark.select("item_id", "text").where(~told("text"))


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, error_percent: int = 5, shortest: int = 40,
                       fewest_words: int = 4) -> DataFrame:
    """Benchmark items (item_id, text) that occur in documents with at most ``error_percent`` edits per 100 characters.

    One row per document row and item: doc_id, item_id, edits (the fewest), end (of that passage, in characters of
    the lower-cased text with single spaces). Items under ``shortest`` characters match without edits, as whole
    words; those that also have under ``fewest_words`` words are too common to tell and match nothing (``untold_items``
    lists them). Null texts hold nothing. Repeated rows are reported each time. Each block of items
    costs one pass over the documents.
    """
    session = docs.sparkSession
    schema = "doc_id long, item_id long, edits long, end long"
    texts = docs.select("doc_id", "text")
    found = [texts.mapInArrow(_search(session.sparkContext.broadcast(block), error_percent, shortest), schema)
             for block in _blocks(benchmark, shortest, fewest_words)]
    return reduce(DataFrame.unionByName, found) if found else session.createDataFrame([], schema)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, error_percent: int = 5, shortest: int = 40) -> DataFrame:
    """The documents without any benchmark passage, all columns kept; rows without a doc_id are judged together."""
    hits = benchmark_passages(docs, benchmark, error_percent, shortest).select("doc_id").distinct()
    return docs.join(hits, docs["doc_id"].eqNullSafe(hits["doc_id"]), "left_anti")
