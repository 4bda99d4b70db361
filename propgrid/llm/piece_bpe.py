"""Token ids under a SentencePiece vocabulary of the merge type (BPE), and the texts they decode to.

Adjacent symbols whose union is in the vocabulary wait on an agenda ordered by score; the best pair is joined until none
is left. No piece reaches from a word into the space after it, so words are encoded apart, each distinct one once. What
is new in an Arrow batch is also encoded by the sentencepiece library, and both must agree.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from propgrid.llm.tables import text_slices

SPACE = "▁"
CACHED_WORDS = 400_000
SHORT = 64
NEVER = 1 << 40
CHUNK = 1 << 20
WORD = re.compile(" +[^ ]*")
WORD_END = re.compile("(?<=[^ ]) ")


class PieceEncoder:
    """Encodes texts with the vocabulary of a model file, as bytes of little-endian 32-bit ids."""

    def __init__(self, path: str):
        self.library = library = SentencePieceProcessor(model_file=path)
        self.size = library.get_piece_size()
        plain = [i for i in range(self.size)
                 if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))]
        self.ids = {library.id_to_piece(i): i for i in plain}
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            raise ValueError("pieces that reach over the end of a word are not supported")
        self.byte_ids = np.array([library.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        # The best score has rank 0; equal scores share a rank.
        scores = np.array([library.get_score(i) for i in plain])
        self.ranks = dict(zip(self.ids, np.unique(-scores, return_inverse=True)[1].tolist()))
        # Characters outside the vocabulary are numbered after it.
        self.characters = np.arange(0x110000) + self.size
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self.characters[ord(piece)] = i
        pairs = sorted((self._key(piece[:cut], piece[cut:]), self.ranks[piece], i) for piece, i in self.ids.items()
                       for cut in range(1, len(piece)) if self._key(piece[:cut], piece[cut:]) is not None)
        self.pair_keys, self.pair_ranks, self.pair_ids = np.array([*pairs, (1 << 62, NEVER, -1)]).T.copy()
        self.known: dict[str, bytes] = {}

    def _key(self, first: str, second: str) -> int | None:
        numbers = [self.characters[ord(s)] if len(s) == 1 else self.ids.get(s) for s in (first, second)]
        return None if None in numbers else int(numbers[0]) << 31 | int(numbers[1])

    def _pairs(self, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and id of the union of symbols; ``NEVER`` where it isn't in the vocabulary."""
        keys = first << 31 | second
        at = np.searchsorted(self.pair_keys, keys)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NEVER), self.pair_ids[at]

    def merge_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Symbols left of all words in a row, and how many each word has.

        The agendas of all words lie side by side; each round joins the best pair of each word.
        """
        symbols = self.characters[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        agenda, joined = self._pairs(symbols, np.append(symbols[1:], 0))
        agenda[np.append(word[1:] != word[:-1], True)] = NEVER
        done = []
        while len(word):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.repeat(np.minimum.reduceat(agenda, starts), np.diff(np.append(starts, len(word))))
            over = best == NEVER
            done.append((word[over], symbols[over]))
            at = np.flatnonzero((agenda == best) & ~over)
            at = at[np.flatnonzero(np.diff(word[at], prepend=-1))]  # the leftmost of equal ones
            symbols[at], agenda[at] = joined[at], agenda[at + 1]
            kept = ~over
            kept[at + 1] = False
            new = (np.cumsum(kept) - 1)[at]
            word, symbols, agenda, joined = word[kept], symbols[kept], agenda[kept], joined[kept]
            for place in (new - 1, new):
                place = place[(place >= 0) & (place + 1 < len(word))]
                place = place[word[place] == word[place + 1]]
                agenda[place], joined[place] = self._pairs(symbols[place], symbols[place + 1])
        order = np.argsort(np.concatenate([w for w, _ in done]), kind="stable")
        sizes = np.bincount(np.concatenate([w for w, _ in done]), minlength=len(words))
        return np.concatenate([s for _, s in done])[order], sizes

    def merge_long(self, word: str) -> np.ndarray:
        """The same for one long word, with its agenda as a heap, so that time grows little faster than length."""
        symbols, ranks = list(word), self.ranks
        size = len(symbols)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        agenda = [(ranks[pair], i, i + 1, pair) for i in range(size - 1) if (pair := word[i:i + 2]) in ranks]
        heapify(agenda)
        while agenda:
            _, left, right, pair = heappop(agenda)
            # A symbol that was joined meanwhile is empty or longer, so the pair is no longer there.
            if not symbols[left] or not symbols[right] or len(symbols[left]) + len(symbols[right]) != len(pair):
                continue
            symbols[left], symbols[right] = pair, ""
            following, previous = after[right], before[left]
            after[left] = following
            if following < size:
                before[following] = left
            for first, second in ((previous, left), (left, following)):
                if first >= 0 and second < size and (joined := symbols[first] + symbols[second]) in ranks:
                    heappush(agenda, (ranks[joined], first, second, joined))
        return np.array([self.ids[s] if s in self.ids else self.characters[ord(s)] for s in symbols if s])

    def _spell(self, symbols: np.ndarray, sizes: np.ndarray) -> list[bytes]:
        """Ids of each word; a character outside the vocabulary becomes one id for each of its bytes."""
        unknown = np.flatnonzero(symbols >= self.size)
        if len(unknown):
            spelled = [chr(s - self.size).encode() for s in symbols[unknown].tolist()]
            widths = np.ones(len(symbols), np.int64)
            widths[unknown] = [len(s) for s in spelled]
            sizes = np.diff(np.append(0, np.cumsum(widths))[np.append(0, np.cumsum(sizes))])
            outside = np.repeat(symbols >= self.size, widths)
            symbols = np.repeat(symbols, widths)
            symbols[outside] = self.byte_ids[np.frombuffer(b"".join(spelled), np.uint8)]
        data, ends = symbols.astype("<u4").tobytes(), (4 * np.cumsum(sizes)).tolist()
        return [data[a:b] for a, b in zip([0, *ends], ends)]

    def _learn(self, new: set[str]) -> None:
        short = [word for word in new if len(word) <= SHORT]
        ids = dict(zip(short, self._spell(*self.merge_words([w.replace(" ", SPACE) for w in short])))) if short else {}
        for word in new.difference(short):
            symbols = self.merge_long(word.replace(" ", SPACE))
            ids[word] = self._spell(symbols, np.array([len(symbols)]))[0]
        self.known.update(ids)
        # The library puts a space before each text; a lone space can't be asked for in this way.
        ids.pop(" ", None)
        expected = self.library.encode([word[1:] for word in ids], num_threads=1)
        if array("I", chain.from_iterable(expected)).tobytes() != b"".join(ids.values()):
            raise ValueError("the sentencepiece library encodes some words differently")

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of whole texts without begin and end."""
        parts = [[] for _ in texts]
        for rows in self._portions(texts):
            wanted = set().union(*(words for _, words in rows))
            new = wanted.difference(self.known)
            if new:
                if len(self.known) > CACHED_WORDS:
                    self.known, new = {}, wanted
                self._learn(new)
            for i, words in rows:
                parts[i].append(b"".join(map(self.known.__getitem__, words)))
        return [b"".join(p) for p in parts]

    def _portions(self, texts: list[str]) -> Iterator[list[tuple[int, list[str]]]]:
        """Words of the texts, with the text's number, in portions of about ``CHUNK`` characters; long texts are cut."""
        rows, size = [], 0
        for i, text in enumerate(texts):
            text, start = " " + text.replace(SPACE, " ") if text else "", 0
            while start < len(text):
                border = WORD_END.search(text, start + CHUNK)
                end = border.start() if border else len(text)
                rows.append((i, WORD.findall(text, start, end)))
                size, start = size + end - start, end
                if size >= CHUNK:
                    yield rows
                    rows, size = [], 0
        yield rows


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    return PieceEncoder(path)


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """doc_id, ids (little-endian 32-bit numbers with begin and end) and decoded, the text that the ids stand for.

    Null and empty texts have only the begin and end ids and decode to an empty text. Texts of any length are encoded
    whole. Repeated rows give repeated results; other columns are ignored. ``model_path`` must exist on every executor.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model_path)
        begin, end = (array("I", [i]).tobytes() for i in (encoder.library.bos_id(), encoder.library.eos_id()))
        for batch, texts in text_slices(batches):
            ids = [begin + found + end for found in encoder.encode(texts.to_pylist())]
            decoded = encoder.library.decode([array("I", i).tolist() for i in ids], num_threads=1)
            yield pa.record_batch({"doc_id": batch.column(0), "ids": pa.array(ids, pa.binary()),
                                   "decoded": pa.array(decoded, pa.string())})
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, ids binary, decoded string")
