import datetime as dt

import pytest
from pyspark.sql import functions as F

from propgrid.operators.records import (accepted_rows, duplicate_key_report, invalid_labels, latest_records,
                                        merge_latest, rejected_rows, validate_records)
from propgrid.plans.records import upsert_current

T0 = dt.datetime(2024, 1, 1)
T1 = dt.datetime(2024, 6, 1)
SCHEMA = "propid long, lat double, lon double, taxamt double, condition_cat string, load_ts timestamp"


def rows(spark, data):
    return spark.createDataFrame(data, SCHEMA)


def test_latest_picks_newest_then_tax_then_label(spark):
    df = rows(spark, [
        (1, 30.0, -90.0, 100.0, "Good", T0),
        (1, 30.0, -90.0, 50.0, "Poor", T1),      # newest wins
        (2, 30.0, -90.0, None, "Good", T1),
        (2, 30.0, -90.0, 10.0, "Fair", T1),      # same load: larger tax (NULL lowest)
        (3, 30.0, -90.0, 10.0, None, T1),
        (3, 30.0, -90.0, 10.0, "Average", T1),   # same load and tax: larger label (NULL lowest)
        (3, 30.0, -90.0, 10.0, "Average", T1),   # exact copy counts in n_versions
    ])
    out = {r.propid: r for r in latest_records(df).collect()}
    assert out[1].condition_cat == "Poor" and out[1].n_versions == 2
    assert out[2].taxamt == 10.0
    assert out[3].condition_cat == "Average" and out[3].n_versions == 3


def test_latest_is_idempotent_and_batch_independent(spark):
    df = rows(spark, [(k % 7, 30.0 + k, -90.0, float(k % 3), ["Good", None, "Poor"][k % 3], T0 + dt.timedelta(days=k % 4))
                      for k in range(60)])
    once = latest_records(df)
    a, b = df.where(F.col("lat") < 60), df.where(F.col("lat") >= 60)
    merged = merge_latest(latest_records(a), b)
    assert sorted(once.collect()) == sorted(merged.collect())
    again = latest_records(once.drop("n_versions"))
    assert sorted(again.drop("n_versions").collect()) == sorted(once.drop("n_versions").collect())
    assert again.where("n_versions != 1").count() == 0


def test_ingest_rejects_bad_locations(spark):
    # Made-up coordinates covering each rejection rule.
    df = rows(spark, [(1, None, -90.0, 1.0, None, T0), (2, float("nan"), -90.0, 1.0, None, T0),
                      (3, 91.0, -90.0, 1.0, None, T0), (4, 30.0, -181.0, 1.0, None, T0),
                      (5, 0.0, 0.0, 1.0, None, T0), (6, 30.0, -90.0, 1.0, "weird", T0)])
    v = validate_records(df)
    acc, rej = accepted_rows(v), rejected_rows(v)
    assert [r.propid for r in acc.collect()] == [6]
    assert acc.first().ingest_ok is True
    assert acc.count() + rej.count() == df.count()
    assert rej.where(F.col("reject_reason").isNull()).count() == 0


def test_duplicate_report_and_invalid_labels(spark):
    df = rows(spark, [(1, 30.0, -90.0, 1.0, "Good", T0), (1, 30.0, -90.0, 1.0, "Good", T0),
                      (2, 30.0, -90.0, 1.0, None, T0), (2, 30.0, -90.0, 2.0, "Good", T1),
                      (3, 30.0, -90.0, 1.0, "good", T0), (4, 30.0, -90.0, 1.0, " Fair", T0)])
    rep = {r.propid: r for r in duplicate_key_report(df).collect()}
    assert set(rep) == {1, 2}
    assert (rep[1].n_rows, rep[1].n_distinct, rep[1].label_changed) == (2, 1, False)
    assert (rep[2].n_rows, rep[2].n_distinct, rep[2].label_changed) == (2, 2, True)
    assert rep[2].first_load == T0 and rep[2].last_load == T1
    bad = {r.value: (r.n_rows, r.n_props) for r in invalid_labels(df).collect()}
    assert bad == {"good": (1, 1), " Fair": (1, 1)}


def test_upsert_merges_versions_and_refuses_a_damaged_target(spark, tmp_path):
    v0, v1, v2 = (str(tmp_path / v) for v in ("v0", "v1", "v2"))
    upsert_current(spark, v0, rows(spark, [(1, 30.0, -90.0, 1.0, "Good", T0), (2, 30.0, -90.0, 1.0, "Good", T0)]), v1)
    upsert_current(spark, v1, rows(spark, [(1, 30.0, -90.0, 2.0, "Poor", T1), (3, 30.0, -90.0, 1.0, "Fair", T1)]), v2)
    merged = {r.propid: (r.condition_cat, r.n_versions) for r in spark.read.parquet(v2).collect()}
    assert merged == {1: ("Poor", 2), 2: ("Good", 1), 3: ("Fair", 1)}
    damaged = tmp_path / "damaged"
    damaged.mkdir()
    (damaged / "part-0.parquet").write_bytes(b"damaged on purpose")
    with pytest.raises(Exception, match="(?i)parquet"):
        upsert_current(spark, str(damaged), rows(spark, [(1, 30.0, -90.0, 1.0, "Good", T0)]), str(tmp_path / "v3"))


def test_chosen_columns_come_from_the_same_current_row(spark):
    rows = [(1, 5, 1.0, "Good", 7.0, "x"), (1, 5, 1.0, "Good", 8.0, "a"), (1, 4, 9.0, "Poor", 9.0, "z"), (2, 1, None, None, None, "q")]
    df = spark.createDataFrame(rows, "propid long, load_ts int, taxamt double, condition_cat string, lat double, note string")
    whole = latest_records(df, count_col=None)
    for columns in (["lat"], ["condition_cat"], ["note", "lat"], []):
        few = latest_records(df, count_col=None, columns=columns)
        assert few.columns == ["propid", *columns]
        assert sorted(few.collect(), key=str) == sorted(whole.select("propid", *columns).collect(), key=str)
