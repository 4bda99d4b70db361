"""Exact and near duplicates against brute force on small made-up texts."""

import random

import pytest

from propgrid.llm.components import connected_components
from propgrid.llm.exact_dedup import drop_exact_duplicates, exact_duplicates, split_directory
from propgrid.llm.near_dedup import drop_near_duplicates, near_duplicates


def test_exact_groups_odd_rows_and_hot_text(docs_of):
    docs = docs_of((1, "Same Text"), (2, "same text"), (3, "SAME TEXT "), (4, None), (5, ""), (None, "same text"),
                   (6, "É"), (7, "é"), (8, "x"), (8, "x"), *((100 + i, "hot") for i in range(50)))
    rows = exact_duplicates(docs, capacity=2).collect()
    keep = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in rows}
    assert len(rows) == 60
    assert keep[1] == (2, 3, False) and keep[2] == (2, 3, True) and keep[None] == (2, 3, False)
    assert keep[3] == (3, 1, True) and keep[4] == (5, 2, False) and keep[5] == (5, 2, True)
    assert keep[6][2] and keep[7][2]  # only A-Z are folded
    assert keep[8] == (8, 2, True) and keep[100] == (149, 50, False)
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 5, 6, 7, 8, 149]


def test_exact_on_empty_table(docs_of):
    assert exact_duplicates(docs_of()).count() == 0


def test_directory_splits_only_overfull_buckets():
    directory = split_directory({0: 5, 1: 5, 6: 1}, max_depth=3, capacity=5)
    assert directory[0] != directory[1]
    assert len(set(directory[4:])) == 1


def _shingles(text, width):
    words = (text or "").lower().split()
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def _components(rows, width):
    sets = [(i, _shingles(t, width)) for i, t in rows]
    label = {i: i for i, _ in sets}
    for i, a in sets:
        for j, b in sets:
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = {k: low if v == high else v for k, v in label.items()}
    return label


def test_near_duplicates_match_brute_force(docs_of):
    random.seed(5)
    rows, base = [], [f"w{random.randrange(3000)}" for _ in range(200)]
    for i in range(150):  # a large group: each copy differs from the first text, and more from the other copies
        words = list(base)
        for _ in range(random.choice([0, 1, 3, 5, 7, 9])):
            words[random.randrange(len(words))] = f"n{random.randrange(10 ** 6)}"
        rows.append((i + 10, " ".join(words)))
    for i in range(40):
        text = [f"v{random.randrange(500)}" for _ in range(random.choice([1, 2, 4, 9, 30]))]
        rows += [(1000 + 3 * i, " ".join(text)), (1001 + 3 * i, " ".join(text[:-1])), (1002 + 3 * i, " ".join(text).upper())]
    rows += [(2000, None), (2001, ""), (2002, " \t\n")]
    found = {r.doc_id: r.component_id for r in near_duplicates(docs_of(*rows), shingle_words=4).collect()}
    assert found == _components(rows, 4)


def test_near_duplicates_odd_rows(docs_of):
    text = " ".join(f"a{i}" for i in range(40))
    docs = docs_of((5, text), (5, text), (None, text), (7, text + " more"), (None, "other words here"), (9, None))
    rows = near_duplicates(docs).collect()
    assert sorted((str(r.doc_id), str(r.component_id), r.kept) for r in rows) == sorted([
        ("5", "5", True), ("5", "5", True), ("None", "5", False), ("7", "5", False), ("None", "None", True),
        ("9", "9", True)])
    assert drop_near_duplicates(docs).columns == docs.columns
    assert near_duplicates(docs_of()).count() == 0


@pytest.mark.parametrize("links, want", [
    ([(i, i + 1) for i in range(30)], {i: 0 for i in range(31)}),
    ([(9, i) for i in range(20, 40)] + [(1, 2)], {**{i: 9 for i in [9, *range(20, 40)]}, 1: 1, 2: 1}),
])
def test_components(spark, links, want):
    frame = spark.createDataFrame(links, "a long, b long")
    assert {r.node: r.component for r in connected_components(frame).collect()} == want
