"""Reports on tables without rows, and exports of zones without statistics."""

import json

from propgrid.operators.features import null_counts
from propgrid.operators.profile import profile_numeric
from propgrid.operators.scoring import class_summary
from propgrid.plans.training import attrition_counts
from propgrid.presets import CATEGORICAL_FEATURES, NUMERIC_FEATURES


def _empty(spark, schema):
    return spark.createDataFrame([], schema)


def test_reports_without_rows_have_null_shares(spark):
    features = ", ".join([f"{c} string" for c in CATEGORICAL_FEATURES] + [f"{c} double" for c in NUMERIC_FEATURES])
    assert {r.null_pct for r in null_counts(_empty(spark, features)).collect()} == {None}
    assert profile_numeric(_empty(spark, "lat double"), ["lat"]).first().null_pct is None
    assert attrition_counts(_empty(spark, "complete boolean, kept boolean")).first().kept_pct is None
    assert {r.pct for r in class_summary(_empty(spark, "condition_num int, condition_cat string"), spark).collect()} == {None}
