from pyspark.sql import functions as F

from propgrid.plans.training import filtered_features
from propgrid.presets import CATEGORICAL_FEATURES, NUMERIC_FEATURES


def test_features_that_a_job_has_are_not_made_again(spark):
    features = spark.range(4).select(
        F.col("id").alias("propid"), F.when(F.col("id") > 0, 2).alias("condition_code"),
        *[F.when(F.col("id") != 1, "a").alias(c) for c in CATEGORICAL_FEATURES],
        *[F.when(F.col("id") != 2, 1.0).alias(c) for c in NUMERIC_FEATURES])
    flags = filtered_features(spark, "/no/such/folder", features).collect()
    assert sorted((r.propid, r.complete, r.kept) for r in flags) == [(1, True, False), (2, False, False), (3, True, True)]
