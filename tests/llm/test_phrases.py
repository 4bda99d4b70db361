"""Phrase mining against a count of every phrase, on made-up texts."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from propgrid.llm import phrases, tables
from propgrid.llm.phrases import collocations, split_words


def _brute(rows, least, longest, covered, best):
    """Every phrase counted in plain Python."""
    counts, totals = {}, Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        own = counts.setdefault(lang, Counter())
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            own.update(tuple(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    result = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered_by = {q[i:i + k] for q, b in candidates.items() for k in range(2, len(q)) for i in range(len(q) - k + 1)
                      if 100 * b >= covered * f[q[i:i + k]]}
        scored = []
        for p, a in candidates.items():
            if p not in covered_by:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        result += [(lang, i + 1, p.decode(), -a, l, r, totals[lang], -s)
                   for i, (s, a, p, l, r) in enumerate(sorted(scored)[:best])]
    return sorted(result)


def _mined(spark, rows, **settings):
    frame = spark.createDataFrame([(i, t, g, 1, 2) for i, (t, g) in enumerate(rows)],
                                  "doc_id long, text string, lang string, id long, block long")
    return sorted(tuple(r) for r in collocations(frame, **settings).collect())


def test_words_of_a_slice_of_texts():
    texts = pa.array(["first text", "Second, text", "", " third"])
    words, row, places = split_words(texts.slice(1))
    assert words.to_pylist() == ["second", "text", "third"]
    assert row.tolist() == [0, 0, 2] and set(np.diff(places)) == {2}


def test_phrases_equal_a_full_count(spark, monkeypatch):
    monkeypatch.setattr(tables, "SLICE_BYTES", 3000)  # several slices for each batch
    monkeypatch.setattr(phrases, "BLOCK_WORDS", 500)  # many blocks for each language
    rng = random.Random(3)
    words = ["a", "B", "cé", "dd", "\x1f", "EÉ", "f　g", "the", "of", "h"]
    rows = [(" ".join(rng.choices(words, k=rng.randint(0, 60))).replace(" h ", rng.choice([". ", " \t", "\n", "  "])),
             rng.choice(["en", "de", None, "und"])) for _ in range(300)]
    rows += [(None, "en"), ("", "fr"), (" .,\n ", "fr"), ("a B a B a B " * 200, "xx"), ("a B", None), ("a B", None)]
    for settings in ({"least": 5, "longest": 4, "covered_percent": 80, "best": 2000},
                     {"least": 20, "longest": 3, "covered_percent": 40, "best": 7}):
        assert _mined(spark, rows, **settings) == _brute(rows, settings["least"], settings["longest"],
                                                         settings["covered_percent"], settings["best"])


def test_large_tables_of_groups_are_joined_by_a_shuffle(spark, monkeypatch):
    monkeypatch.setattr(phrases, "BROADCAST_GROUPS", 0)
    rows = [("one two three one two. three", "en")] * 9 + [("two three four", "en")] * 4
    assert _mined(spark, rows, least=3) == _brute(rows, 3, 4, 80, 2000)


def test_no_frequent_phrase(spark):
    assert _mined(spark, [("a b c", "en"), (None, None)]) == []
    assert _mined(spark, []) == []
