"""Classifiers, language model and packing on small made-up rows."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from propgrid.llm.language_model import corpus_scores
from propgrid.llm.ngram_trie import EliasFano, NgramTrie, expand
from propgrid.llm.packing import WordEncoder, pack_documents, packed_sequences, plan_sequences
from propgrid.llm.quality import fit_quality, quality_scores
from propgrid.llm.toxicity import drop_toxic, fit_toxicity, label_model, toxicity_scores


def _sentence(rng, extra=()):
    words = [f"{a}{b}" for a in ("ba", "lo", "mi", "tu") for b in ("ra", "sen", "ti", "no", "ke")]
    chosen = rng.choices(words, k=rng.randint(5, 60)) + list(extra)
    rng.shuffle(chosen)
    return " ".join(chosen)


def test_every_telling_term_enters_the_lexicon(spark):
    # Made-up words: each of 4,500 stands in ten toxic documents and in no clean one.
    rows = [(i, " ".join(f"bad{n}" for n in range(i % 9 * 500, i % 9 * 500 + 500)), 1) for i in range(90)]
    rows = [(i, f"{text} copy{i}", label) for i, text, label in rows] + [(100 + i, f"fine text {i}", 0) for i in range(600)]
    model = fit_toxicity(spark.createDataFrame(rows, "doc_id long, text string, label int"))
    assert {f"bad{n}" for n in range(4500)} <= set(model.terms)


def test_toxicity_learns_words_and_beginnings(spark, docs_of):
    rng = random.Random(1)
    insults = ["grunk!", "Vlorpish", "vlorpen", "vlorpad", "snarf"]  # invented insults
    rows = [(i, _sentence(rng, rng.sample(insults, 3) if i % 5 == 0 else ()), int(i % 5 == 0)) for i in range(400)]
    model = fit_toxicity(spark.createDataFrame(rows, "doc_id long, text string, label int"))
    docs = docs_of((1, _sentence(rng, ["vlorpment", "snarf", "grunk"])), (2, _sentence(rng)), (3, None), (4, ""))
    assert {r.doc_id: r.predicted for r in toxicity_scores(docs, model).collect()} == {1: 1, 2: 0, 3: 0, 4: 0}
    kept = drop_toxic(docs, model)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 3, 4]


def test_toxicity_with_wrong_labels_and_quotes(spark, docs_of):
    rng = random.Random(7)
    insults = ["grunk", "vlorpish", "snarf", "dweezel"]  # invented insults
    rows = []
    for i in range(1500):
        toxic = i % 5 == 0
        words = rng.sample(insults, 2) if toxic else rng.sample(insults, 1) if rng.random() < 0.01 else ()
        rows.append((i, _sentence(rng, words), int(toxic != (rng.random() < 0.04))))  # 4 % of the labels are wrong
    model = fit_toxicity(spark.createDataFrame(rows, "doc_id long, text string, label int"))
    docs = docs_of(*((i, _sentence(rng, rng.sample(insults, 2) if i % 2 else ())) for i in range(200)))
    assert sum(r.predicted == r.doc_id % 2 for r in toxicity_scores(docs, model).collect()) >= 196


def test_toxicity_without_toxic_labels(spark, docs_of):
    model = fit_toxicity(spark.createDataFrame([(1, "a b", 0)], "doc_id long, text string, label int"))
    assert toxicity_scores(docs_of((1, "a b")), model).first().predicted == 0


def test_label_model_recovers_classes():
    rng = np.random.default_rng(0)
    truth = rng.random(3000) < 0.2
    votes = (rng.random((3000, 10)) < np.where(truth[:, None], 0.5, 0.002)).astype(float)
    assert ((label_model(votes, 0.2) > 0.5) == truth).mean() > 0.97


def test_label_model_estimates_how_often_voters_err():
    rng = np.random.default_rng(0)
    truth = rng.random(3000) < 0.2
    votes = (rng.random((3000, 10)) < np.where(truth[:, None], 0.5, 0.03)).astype(float)
    assert ((label_model(votes, 0.2) > 0.5) == truth).mean() > 0.97


def test_quality_held_out_accuracy(spark, docs_of):
    rng = random.Random(2)

    def text(good):
        plain = _sentence(rng)
        return plain.capitalize() + "." if good else rng.choice([plain.upper() + "!!", plain.replace(" ", " | "),
                                                                 " ".join([plain[:4]] * 30)])
    rows = [(i, text(i % 3 > 0), int(i % 3 > 0)) for i in range(500)]
    model = fit_quality(spark.createDataFrame(rows, "doc_id long, text string, label int"))
    test = [(i, text(i % 2)) for i in range(200)]
    scores = {r.doc_id: r for r in quality_scores(docs_of(*test, (900, None)), model).collect()}
    assert sum(scores[i].predicted == i % 2 for i, _ in test) >= 190
    assert 0 <= scores[900].score <= 1


def test_elias_fano_and_trie():
    rng = np.random.default_rng(1)
    for top in (1, 50, 10 ** 6, 2 ** 63):
        values = np.sort(rng.integers(0, top, 500, dtype=np.uint64))
        assert (EliasFano(values).values() == values).all()
    assert len(EliasFano(np.zeros(0, np.uint64)).values()) == 0
    trie = NgramTrie(np.array([5, 5, 9], np.uint64), np.array([1, 7, 1], np.uint32), np.array([0.25, 0.5, 1.0]))
    code, variety = trie.find(np.array([5, 9, 9, 6], np.uint64), np.array([7, 1, 7, 1], np.uint32))
    assert np.allclose(expand(code), [0.5, 1, 0, 0], rtol=0.04) and variety.tolist() == [2, 1, 1, 0]


def test_corpus_scores(docs_of):
    rng = random.Random(3)
    rows = [(i, _sentence(rng, ["New York"] * 3)) for i in range(60)] + [(60, None), (61, " "), (None, "x"), (60, None)]
    tokens = [(re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) + ["\n"], i) for i, t in rows]
    held = [i is not None and zlib.crc32(str(i).encode()) % 7 == 2 for _, i in tokens]
    counts = Counter(w for (words, _), out in zip(tokens, held) if not out for w in words)
    total = sum(counts.values())
    want = sorted((str(i), out, len(w), sum(counts[x] > 0 for x in w), total,
                   round(sum(math.log10((counts[x] + 1) / (total + len(counts) + 1)) for x in w), 6))
                  for (w, i), out in zip(tokens, held))
    found = corpus_scores(docs_of(*rows)).collect()
    assert sorted((str(r.doc_id), r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6))
                  for r in found) == want
    assert sum(r.score for r in found if r.held_out) > sum(r.base_score for r in found if r.held_out)
    assert corpus_scores(docs_of()).count() == 0


def test_rare_words_have_contexts(docs_of):
    ids = [i for i in range(40) if zlib.crc32(str(i).encode()) % 7 != 2]
    held = next(i for i in range(40) if zlib.crc32(str(i).encode()) % 7 == 2)
    rows = [(i, "zora quint" if n < 2 else "plain words here") for n, i in enumerate(ids)] + [(held, "plain unheard")]
    found = {r.doc_id: r for r in corpus_scores(docs_of(*rows)).collect()}
    assert found[ids[0]].score > found[ids[0]].base_score + 1  # the pair occurs twice in all
    assert found[held].score < found[held].base_score - 0.5  # "plain" is always followed by "words"


def test_word_encoder_equals_the_tokenizer(tokenizer_path):
    rng, whole, words = random.Random(4), Tokenizer.from_file(tokenizer_path), WordEncoder(tokenizer_path)
    parts = ["the", " ", "  ", "\n", "'s", "it's", "é", "日本", "12", "!?", "\t", " ", "a" * 50, "<|endoftext|>", "x.y"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 15))) for _ in range(800)]
    for text, ids in zip(texts, words.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)


def test_plan_uses_every_piece_and_few_sequences():
    rng = random.Random(5)
    lengths = Counter(min(256, int(rng.expovariate(1 / 60)) + 1) for _ in range(20_000))
    plan = plan_sequences(dict(lengths), 256)
    used = Counter()
    for pattern, times in plan:
        assert sum(pattern) <= 256
        for length in pattern:
            used[length] += times
    assert used == lengths
    assert sum(times for _, times in plan) <= 1.005 * sum(k * n for k, n in lengths.items()) / 256 + 1


def test_packing_round_trip(docs_of, tokenizer_path):
    rng = random.Random(6)
    rows = [(i, _sentence(rng)) for i in range(60)] + [(60, None), (61, ""), (62, "word " * 500), (None, "a"), (5, "b")]
    packed = pack_documents(docs_of(*rows), tokenizer_path, limit=128).collect()
    whole = Tokenizer.from_file(tokenizer_path)
    want = Counter(tuple(whole.encode(t or "", add_special_tokens=False).ids + [0]) for _, t in rows)
    texts, sequences = {}, {}
    for r in packed:
        ids = np.frombuffer(bytes(r.ids), "<u4").tolist()
        assert len(ids) == r.length and zlib.crc32(bytes(r.ids)) == r.ids_crc32
        if r.doc_id not in (5, None):
            texts.setdefault(r.doc_id, []).append((r.start, ids))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in texts.values():
        assert tuple(x for _, ids in sorted(parts) for x in ids) in want
    for places in sequences.values():
        ends = [0]
        for offset, length in sorted(places):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 128


def test_sequences_hold_all_ids(docs_of, tokenizer_path):
    packed = pack_documents(docs_of((1, "one two"), (2, "three")), tokenizer_path, limit=16)
    assert [len(r.ids) // 4 for r in packed_sequences(packed).collect()] == [packed.agg({"length": "sum"}).first()[0]]
    assert pack_documents(docs_of(), tokenizer_path).count() == 0


def test_very_long_runs_of_white_space_are_encoded(tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for text in (" " * 1_100_000 + "x", "a b\n" + "\n" * 1_000_000 + "c d"):
        ids = np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        assert WordEncoder(tokenizer_path).encode([text]) == [ids]
