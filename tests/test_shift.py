import math

from pyspark.sql import functions as F

from propgrid.operators.shift import feature_shift


def shifts(df, first="rated"):
    return {r.variable: r for r in feature_shift(df, F.expr(first), ["x", "y"], ["c"]).collect()}


def test_shift_of_numbers_and_categories(spark):
    rows = [(True, 1.0, 5.0, "a"), (True, 3.0, 5.0, "a"), (True, None, 5.0, "b"), (True, float("nan"), 5.0, "nan"),
            (False, 4.0, 5.0, "nan"), (False, 8.0, 5.0, "c")]
    df = spark.createDataFrame(rows, "rated boolean, x double, y double, c string")
    found = shifts(df)
    assert math.isclose(found["x"].shift, (6 - 2) / math.sqrt((1 + 4) / 2))
    assert (found["x"].first_missing_pct, found["x"].second_missing_pct) == (50.0, 0.0)
    assert found["y"].shift is None  # both variances are 0
    assert math.isclose(found["c"].shift, (0.5 + 0.25 + 0.25 + 0.5) / 2)
    assert (found["c"].first_missing_pct, found["c"].second_missing_pct) == (25.0, 50.0)
    swapped = shifts(df, "not rated")
    assert math.isclose(swapped["x"].shift, -found["x"].shift) and math.isclose(swapped["c"].shift, found["c"].shift)


def test_an_empty_group_has_no_shift(spark):
    found = shifts(spark.createDataFrame([(True, 1.0, 5.0, "a")], "rated boolean, x double, y double, c string"))
    assert all(r.shift is None and r.second_missing_pct is None and r.first_missing_pct == 0 for r in found.values())
