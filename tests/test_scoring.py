
from pyspark.sql import functions as F

from propgrid.operators.scoring import complete_with, zone_scorecard


def test_scorecard_examples(spark):
    rows = [("z1", "Good", None), ("z1", "Good", None), ("z1", None, "Poor"), ("z1", "good", "Average"),
            ("z2", "Unsound", None), ("z2", "Unsound", None), ("z2", "Poor", None)]
    df = spark.createDataFrame(rows, "zone string, condition_cat string, pred string")
    done = complete_with(df, F.col("pred"))
    zones = spark.createDataFrame([("z1",), ("z2",), ("z3",)], "zone string")
    card = {r.zone: r for r in zone_scorecard(done, zones, "zone").collect()}
    z1, z2, z3 = card["z1"], card["z2"], card["z3"]
    assert (z1.n, z1.missing, z1.score, z1.good_pct, z1.missing_pct) == (4, 2, 4.0, 50.0, 50.0)
    assert (z2.score, z2.unsound_pct, z2.missing) == (1.333, 66.667, 0)
    assert all(z3[c] is None for c in z3.asDict() if c != "zone")
    assert z1.unsound + z1.poor + z1.fair + z1.average + z1.good + z1.excellent == z1.n


def test_completion_keeps_observed_labels(spark):
    df = spark.createDataFrame([("Good", "Poor"), (None, "Poor"), ("nan", "Fair")], "condition_cat string, pred string")
    out = [(r.condition_complete, r.condition_num) for r in complete_with(df, F.col("pred")).collect()]
    assert out == [("Good", 4), ("Poor", 1), ("Fair", 2)]
