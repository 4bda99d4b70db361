"""Score every text with a word-pair model counted over the whole corpus.

Tasks code their texts in blocks and send each distinct word and word pair of a block once to the shard that owns it.
An owner sums the blocks' counts, builds its part of an n-gram trie and answers each block, so neither the vocabulary
nor the model has to fit into one machine. Contexts that make up a large share of the corpus are spread over all
shards by the word that follows.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propgrid.llm.ngram_trie import NgramTrie, expand
from propgrid.llm.tables import stored, text_slices
from propgrid.llm.words import code_words, mix

BLOCK_WORDS = 1_000_000
END = np.uint64(1)
CODEC = pa.Codec("zstd", 1)


def pack(values: np.ndarray) -> bytes:
    """Compressed bytes of an array, led by their plain length."""
    data = values.tobytes()
    return len(data).to_bytes(8, "little") + CODEC.compress(data, asbytes=True)


def unpack(blob: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(CODEC.decompress(blob[8:], int.from_bytes(blob[:8], "little"), asbytes=True), kind)


def in_fold(doc_ids: list[int | None], folds: int, fold: int) -> np.ndarray:
    """Documents whose id as text has this CRC-32 modulo ``folds``; ids that are null belong to fold 0."""
    return np.array([(0 if i is None else zlib.crc32(str(i).encode()) % folds) == fold for i in doc_ids], bool)


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as codes into the block's own vocabulary of word hashes; every text ends in END."""
    hashes, lengths, ids, size = [], [], [], 0

    def block() -> pa.RecordBatch:
        vocabulary, codes, counts = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
        order = np.argsort(-counts, kind="stable")  # frequent words get small codes, which compress well
        rank = np.empty(len(order), np.int32)
        rank[order] = np.arange(len(order))
        row = [ids, pack(np.concatenate(lengths)), pack(rank[codes]), pack(vocabulary[order])]
        return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, (
            pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.binary()))], ["doc_ids", "lengths", "codes", "words"])

    for batch, texts in text_slices(batches):
        words = code_words(texts)
        found = np.maximum(mix(words.vocabulary_hashes()), np.uint64(2))[words.codes]
        hashes.append(np.insert(found, words.starts[1:], END))
        lengths.append((np.diff(words.starts) + 1).astype(np.int32))
        ids += batch.column(0).to_pylist()
        size += len(hashes[-1])
        if size >= BLOCK_WORDS:
            yield block()
            hashes, lengths, ids, size = [], [], [], 0
    if ids:
        yield block()


def _rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Rows as Python values, one at a time: each may hold megabytes."""
    for i in range(batch.num_rows):
        yield tuple(c[i].as_py() for c in batch.columns)


def _trained(doc_ids: list[int | None], lengths: np.ndarray, folds: int, held_out: int) -> np.ndarray:
    """Which words of a block count for the model."""
    return np.repeat(~in_fold(doc_ids, folds, held_out), lengths)


def _ask_words(shards: int, folds: int, held_out: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, ids, lengths, codes, words in _rows(batch):
                words, codes = unpack(words, np.uint64), unpack(codes, np.int32)
                trained = _trained(ids, unpack(lengths, np.int32), folds, held_out)
                counts = np.bincount(codes[trained], minlength=len(words)).astype(np.int32)
                owner = (words % np.uint64(shards)).astype(np.int64)
                rows = [(s, block, pack(words[owner == s]), pack(counts[owner == s])) for s in np.unique(owner).tolist()]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["shard", "block", "words", "counts"])
    return run


def _answer_words(group: pa.Table) -> pa.Table:
    """Total count of every word that a block asked for; the first row also has the shard's tokens and vocabulary."""
    asked = [unpack(w, np.uint64) for w in group["words"].to_pylist()]
    counts = np.concatenate([unpack(c, np.int32) for c in group["counts"].to_pylist()])
    words, place = np.unique(np.concatenate(asked), return_inverse=True)
    totals = np.bincount(place, counts, len(words)).astype(np.int64)
    answers = np.split(totals[place], np.cumsum([len(a) for a in asked])[:-1])
    first = [1] + [0] * (len(asked) - 1)
    return pa.table({"shard": group["shard"], "block": group["block"], "counts": [pack(a) for a in answers],
                     "tokens": pa.array([int(totals.sum()) * x for x in first], pa.int64()),
                     "known": pa.array([int((totals > 0).sum()) * x for x in first], pa.int64())})


def _word_counts(words: np.ndarray, shards: int, answers: list) -> np.ndarray:
    owner = (words % np.uint64(shards)).astype(np.int64)
    counts = np.zeros(len(words), np.int64)
    for answer in answers:
        counts[owner == answer["shard"]] = unpack(answer["counts"], np.int64)
    return counts


class _Pairs:
    """The distinct word pairs of a block whose first word the model knows, each with the shard that owns it."""

    def __init__(self, lengths: np.ndarray, codes: np.ndarray, words: np.ndarray, counts: np.ndarray, tokens: int,
                 shards: int):
        inside = np.ones(len(codes), bool)
        inside[np.concatenate([[0], np.cumsum(lengths)[:-1]])] = False  # a first word has no context
        self.at = np.flatnonzero(inside)
        self.at = self.at[counts[codes[self.at - 1]] > 0]
        size = max(1, len(words))
        pair, self.place = np.unique(codes[self.at - 1].astype(np.int64) * size + codes[self.at], return_inverse=True)
        self.first, self.second = pair // size, pair % size
        self.context, self.successor = words[self.first], (words[self.second] >> np.uint64(32)).astype(np.uint32)
        self.hot = counts[self.first] * 4 * shards > tokens
        self.owner = ((self.context + self.hot * mix(words[self.second])) % np.uint64(shards)).astype(np.int64)


PairReader = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def _ask_pairs(shards: int, folds: int, held_out: int, tokens: int) -> PairReader:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, ids, lengths, codes, words, answers in _rows(batch):
                lengths, codes, words = unpack(lengths, np.int32), unpack(codes, np.int32), unpack(words, np.uint64)
                counts = _word_counts(words, shards, answers)
                pairs = _Pairs(lengths, codes, words, counts, tokens, shards)
                seen = np.bincount(pairs.place, _trained(ids, lengths, folds, held_out)[pairs.at], len(pairs.first))
                rows = []
                for s in np.unique(pairs.owner).tolist():
                    own = np.flatnonzero(pairs.owner == s)
                    context, sizes = np.unique(pairs.context[own], return_counts=True)
                    own = own[np.argsort(pairs.context[own], kind="stable")]
                    firsts = np.concatenate([[0], np.cumsum(sizes)[:-1]]).astype(np.int64)
                    rows.append((s, block, pack(context), pack(counts[pairs.first[own[firsts]]]),
                                 pack(sizes.astype(np.int32)), pack(pairs.successor[own]), pack(seen[own].astype(np.int32))))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], [
                        "shard", "block", "contexts", "totals", "sizes", "successors", "seen"])
    return run


def _answer_pairs(group: pa.Table) -> pa.Table:
    """Build the shard's trie from all blocks and look up every block's pairs in it."""
    read = {name: [unpack(b, kind) for b in group[name].to_pylist()] for name, kind in (
        ("contexts", np.uint64), ("totals", np.int64), ("sizes", np.int32), ("successors", np.uint32), ("seen", np.int32))}
    asked = [np.repeat(c, n) for c, n in zip(read["contexts"], read["sizes"])]
    context, successor = np.concatenate(asked), np.concatenate(read["successors"])
    total = np.concatenate([np.repeat(t, n) for t, n in zip(read["totals"], read["sizes"])])
    seen = np.concatenate(read["seen"])
    order = np.lexsort((successor, context))
    context, successor, total, seen = context[order], successor[order], total[order], seen[order]
    starts = np.flatnonzero(np.concatenate([[True], (context[1:] != context[:-1]) | (successor[1:] != successor[:-1])]))
    count = np.add.reduceat(seen, starts)
    kept = count > 0
    starts, count = starts[kept], count[kept]
    trie = NgramTrie(context[starts], successor[starts], count / np.maximum(1, total[starts]))
    rows = []
    for contexts, successors, sizes in zip(asked, read["successors"], read["sizes"]):
        code, variety = trie.find(contexts, successors)
        firsts = np.concatenate([[0], np.cumsum(sizes)[:-1]]).astype(np.int64)
        rows.append((pack(code), pack(variety[firsts].astype(np.int32))))
    codes, varieties = zip(*rows)
    return pa.table({"shard": group["shard"], "block": group["block"], "shares": codes, "variety": varieties})


def _score(shards: int, folds: int, held_out: int, tokens: int, known: int) -> PairReader:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, ids, lengths, codes, words, answers, found in _rows(batch):
                lengths, codes, words = unpack(lengths, np.int32), unpack(codes, np.int32), unpack(words, np.uint64)
                counts = _word_counts(words, shards, answers)
                single = (counts + 1) / (tokens + known + 1)
                pairs = _Pairs(lengths, codes, words, counts, tokens, shards)
                share, variety = np.zeros(len(pairs.first)), np.zeros(len(words), np.int64)
                for answer in found or []:
                    own = np.flatnonzero(pairs.owner == answer["shard"])
                    own = own[np.argsort(pairs.context[own], kind="stable")]
                    share[own] = expand(unpack(answer["shares"], np.uint8))
                    contexts = pairs.first[own]
                    firsts = np.concatenate([[True], contexts[1:] != contexts[:-1]])
                    variety[contexts[firsts]] += unpack(answer["variety"], np.int32)
                total = np.maximum(1, counts[pairs.first])
                new = variety[pairs.first] / (total + variety[pairs.first])  # how often a context meets a new word
                new = np.where(variety[pairs.first] > 0, new, 1.0)
                probability = single[codes]
                probability[pairs.at] = ((1 - new) * share + new * single[pairs.second])[pairs.place]
                starts = np.concatenate([[0], np.cumsum(lengths)[:-1]]).astype(np.int64)
                sums = [np.add.reduceat(x, starts) for x in (
                    (counts[codes] > 0).astype(np.int64), np.log10(single[codes]), np.log10(probability))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(in_fold(ids, folds, held_out)), pa.array(lengths.astype(np.int64)),
                     pa.array(sums[0]), pa.array(np.full(len(ids), tokens, np.int64)), pa.array(sums[1]), pa.array(sums[2])],
                    ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])
    return run


def corpus_scores(docs: DataFrame, folds: int = 7, held_out: int = 2) -> DataFrame:
    """log10 probability of every whole text, learnt from all documents outside one fold.

    Tokens are the words of a text, lower-cased for A-Z, and one end. ``base_score`` uses single words with one added
    to each count. ``score`` mixes in how often a word follows the one before it (Witten-Bell); a word never
    seen there gets its single-word probability times the context's share of new words. For a context that is spread over the shards, the number of words that follow it is summed
    over the shards a block asks, nearly always all. Null and empty texts are an end alone; repeated rows count and score each time. An empty
    table gives an empty result.
    """
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = stored(docs.select("doc_id", "text").mapInArrow(
        _blocks, "doc_ids array<long>, lengths binary, codes binary, words binary")
        .select(F.monotonically_increasing_id().alias("block"), "*"), "word-blocks")
    counts = stored(blocks.mapInArrow(_ask_words(shards, folds, held_out),
                                      "shard long, block long, words binary, counts binary")
                    .groupBy("shard").applyInArrow(_answer_words, "shard long, block long, counts binary, tokens long, "
                                                                  "known long"), "word-counts")
    tokens, known = counts.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("known"), F.lit(0))).first()
    by_block = counts.groupBy("block").agg(F.collect_list(F.struct("shard", "counts")).alias("answers"))
    counted = blocks.join(by_block, "block")
    found = stored(counted.mapInArrow(_ask_pairs(shards, folds, held_out, tokens),
                                      "shard long, block long, contexts binary, totals binary, sizes binary, "
                                      "successors binary, seen binary")
                   .groupBy("shard").applyInArrow(_answer_pairs, "shard long, block long, shares binary, variety binary"),
                   "pair-shares")
    shares = found.groupBy("block").agg(F.collect_list(F.struct("shard", "shares", "variety")).alias("found"))
    return counted.join(shares, "block", "left").mapInArrow(
        _score(shards, folds, held_out, tokens, known),
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
