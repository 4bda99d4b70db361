"""Searches and reviews on small made-up rows."""

import random

import pytest
from propgrid.plans import learn
from propgrid.presets import CATEGORICAL_FEATURES, NUMERIC_FEATURES


@pytest.fixture(scope="module")
def rated(spark):
    # Made-up ratings that follow the year of construction; every 20th is wrong.
    rng, rows = random.Random(8), []
    for i in range(240):
        age = rng.random()
        code = int(age * 6) if i % 20 else 5 - int(age * 6)
        rows.append((i, code, *["nan"] * len(CATEGORICAL_FEATURES), age, *[rng.random()] * (len(NUMERIC_FEATURES) - 1)))
    columns = ["propid long", "condition_code int", *[f"{c} string" for c in CATEGORICAL_FEATURES],
               *[f"{c} double" for c in NUMERIC_FEATURES]]
    return spark.createDataFrame(rows, ", ".join(columns)).persist()


def test_a_stopped_search_goes_on(spark, rated, tmp_path, monkeypatch):
    monkeypatch.setattr(learn, "N_FOLDS", 2)
    whole = learn.successive_halving(spark, rated, str(tmp_path / "a"), trials=4, rounds=2, keep=2).collect()
    assert [(r.rung, r.rounds) for r in whole] == [(0, 2)] * 4 + [(1, 4)] * 2 + [(2, 8)]
    assert [sum(r.promoted for r in whole if r.rung == rung) for rung in range(3)] == [2, 1, 0]
    stored = spark.read.parquet(str(tmp_path / "a"))
    stored.where("rung = 0 and trial < 3").write.parquet(str(tmp_path / "b"))  # stopped within the first rung
    tried = []
    monkeypatch.setattr(learn, "cross_validate_all", lambda rows, settings, f=learn.cross_validate_all: (
        tried.append(len(settings)), f(rows, settings))[1])
    again = learn.successive_halving(spark, rated, str(tmp_path / "b"), trials=4, rounds=2, keep=2).collect()
    assert again == whole and tried == [1, 2, 1]
