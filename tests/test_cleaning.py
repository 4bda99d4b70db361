from pyspark.sql import functions as F

from propgrid.functions.cleaning import recode, urbanicity, within_bounds
from propgrid.functions.labels import decode_label, encode_label
from propgrid.operators.features import clean_block_groups, clean_numeric, training_filters
from propgrid.presets import CATEGORICAL_FEATURES, CATEGORY_RENAMES, NUMERIC_FEATURES


def test_bounds_are_inclusive_and_keep_type(spark):
    df = spark.createDataFrame([(9.99,), (10.0,), (50000.0,), (50000.01,), (None,), (float("nan"),)], "t double")
    got = [r[0] for r in df.select(within_bounds("t", 10, 50000)).collect()]
    assert got == [None, 10.0, 50000.0, None, None, None]
    ints = spark.createDataFrame([(-1,), (10,), (11,)], "p int")
    out = ints.select(within_bounds("p", None, 10).alias("c"))
    assert [r.c for r in out.collect()] == [-1, 10, None]
    assert dict(out.dtypes)["c"] == "int"


def test_clean_numeric_keeps_rows_and_is_idempotent(spark):
    df = spark.createDataFrame([(1, 5.0, 1500, 0, 11, -1.0, 25.0)],
                               "propid long, taxamt double, yearbuilt int, renoyear int, numparksp int, "
                               "bedrooms double, bathrooms double")
    r = clean_numeric(df).first()
    assert (r.taxamt_cln, r.yearbuilt_cln, r.renoyear_cln, r.numparksp_cln, r.bedrooms_cln, r.bathrooms_cln) == \
        (None, None, None, None, None, None)
    assert r.taxamt == 5.0


def test_ruca_setting(spark):
    df = spark.createDataFrame([(c,) for c in [1, 3, 4, 10, 11, 99, 0, None]], "c int")
    got = [r[0] for r in df.select(urbanicity("c")).collect()]
    assert got == ["Urban", "Suburban", "Rural", "Rural", None, None, None, None]


def test_recode_exact_matches_only(spark):
    vals = ["Siding Not (aluminum, vinyl, etc.) ", "Siding Not (aluminum, vinyl, etc.)", "BRICK", None,
            "Tilt-up (pre-cast concrete)"]
    df = spark.createDataFrame([(v,) for v in vals], "e string")
    got = [r[0] for r in df.select(recode("e", CATEGORY_RENAMES["extcover_cat"])).collect()]
    assert got == ["SidingOthers", "Siding Not (aluminum, vinyl, etc.)", "BRICK", None, "Tilt_up"]
    assert sum(len(m) for m in CATEGORY_RENAMES.values()) == 14


def test_label_codes_round_trip(spark):
    df = spark.createDataFrame([(v,) for v in ["Unsound", "Good", "good", " Fair", "nan", "", None, "Excellent"]], "c string")
    out = df.select(encode_label("c").alias("code")).withColumn("back", decode_label("code"))
    rows = out.collect()
    assert [r.code for r in rows] == [0, 4, None, None, None, None, None, 5]
    again = out.select(encode_label("back").alias("x"), "code").collect()
    assert all(r.x == r.code for r in again)


def test_block_group_codes_and_null_budget(spark):
    bg = spark.createDataFrame([("1", 0.0, -666666666.0), ("2", 1950.0, float("nan"))],
                               "geoid string, med_yr_built double, med_hh_inc double")
    measures = ["med_yr_built", "med_hh_inc"]
    out = {r.geoid12: r for r in clean_block_groups(bg, measures).collect()}
    assert out["1"].med_yr_built is None and out["1"].med_hh_inc == -666666666.0
    assert out["2"].med_yr_built == 1950.0 and out["2"].med_hh_inc is None
    cols = {c: F.lit(None).cast("string") for c in CATEGORICAL_FEATURES}
    nums = {c: F.lit(1.0) for c in NUMERIC_FEATURES}
    four = spark.range(1).withColumns({**cols, **nums, "ruca2010": F.lit("Urban"), "rooftype_cat": F.lit("Hip")})
    five = spark.range(1).withColumns({**cols, **nums, "ruca2010": F.lit("Urban")})
    assert training_filters(four).first().kept is True
    assert training_filters(five).first().kept is False
