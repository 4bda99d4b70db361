"""Training-set jobs: population, filters, exact sample, stratified split and folds."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propgrid.functions.labels import encode_label, is_observed
from propgrid.operators.features import clean_numeric, feature_manifest, fill_categories, model_features, training_filters
from propgrid.operators.sampling import class_weights, sample_exact, stratified_folds, stratified_split
from propgrid.plans.common import current_records
from propgrid.plans.profiling import write_profiles
from propgrid.plans.spatial_jobs import enriched_properties
from propgrid.presets import (CATEGORICAL_FEATURES, LABEL, N_FOLDS, NULL_BUDGET, NUMERIC_FEATURES, PROFILE_CATEGORICAL,
                              SAMPLE_FRACTION, SPLIT_SEED, TEST_FRACTION)
from propgrid.session import scratch_path
from propgrid.sources.sinks import read_csv, to_report_lines, write_csv, write_json_rows, write_table, write_text_report

FEATURES = CATEGORICAL_FEATURES + NUMERIC_FEATURES


def labelled_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """propid and condition_code of current records with an observed label."""
    cur = current_records(spark, data_dir, ["condition_cat"]).where(is_observed("condition_cat"))
    return cur.select("propid", encode_label("condition_cat").alias("condition_code"))


def sample_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return sample_exact(labelled_population(spark, data_dir), "propid", SAMPLE_FRACTION, SPLIT_SEED)


def stratified_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return stratified_split(labelled_population(spark, data_dir), "propid", "condition_code", TEST_FRACTION,
                            SPLIT_SEED)


def stratified_folds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stratified_folds(labelled_population(spark, data_dir), "propid", "condition_code", N_FOLDS, SPLIT_SEED)


def class_weights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return class_weights(labelled_population(spark, data_dir), "condition_code")


def filtered_features(spark: SparkSession, data_dir: str, features: DataFrame | None = None) -> DataFrame:
    """Labelled feature rows with ``complete`` and ``kept`` flags (categories still NULL).

    ``features`` are the feature rows of all current properties, if a job has them already. Otherwise only labelled
    properties are placed in the census layers."""
    if features is None:
        labelled = current_records(spark, data_dir).where(is_observed(LABEL))
        features = model_features(labelled, enriched_properties(spark, data_dir, labelled), fill_missing=False)
    return training_filters(features.where(F.col("condition_code").isNotNull()), NULL_BUDGET)


def attrition_counts(flags: DataFrame) -> DataFrame:
    """labelled_rows, complete_rows, kept_rows, kept_pct, null_budget, train_rows, test_rows."""
    c = flags.agg(F.count(F.lit(1)).alias("labelled_rows"), F.count_if("complete").alias("complete_rows"),
                  F.count_if("kept").alias("kept_rows"))
    kept = F.col("kept_rows")
    # m = round(0.8 * kept) with halves to even; test = ceil(0.2 * m).
    m = F.bround(kept * F.lit(SAMPLE_FRACTION), 0).cast("long")
    test = F.ceil(m * F.lit(TEST_FRACTION)).cast("long")
    return c.select(F.col("labelled_rows").cast("long"), F.col("complete_rows").cast("long"),
                    kept.cast("long").alias("kept_rows"),
                    F.round(F.try_divide(kept, F.col("labelled_rows")) * 100, 2).alias("kept_pct"),
                    F.lit(NULL_BUDGET).alias("null_budget"), (m - test).alias("train_rows"), test.alias("test_rows"))


def write_attrition(spark: SparkSession, flags: DataFrame, out_dir: str) -> DataFrame:
    """Store the one-row report as text beside the splits and return it."""
    report = attrition_counts(flags)
    row = report.first()
    write_text_report(spark, to_report_lines(row.asDict()), os.path.join(out_dir, "attrition_report"))
    return spark.createDataFrame([row], report.schema)


def attrition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_attrition(spark, filtered_features(spark, data_dir), scratch_path(spark, "attrition"))


def training_table(flags: DataFrame) -> DataFrame:
    """Kept rows sampled to exactly round(0.8 n) and split 80/20 within classes."""
    kept = fill_categories(flags.where("kept").drop("complete", "kept")).persist()
    n = kept.count()
    sampled = sample_exact(kept, "propid", SAMPLE_FRACTION, SPLIT_SEED, n_rows=n)
    split = stratified_split(sampled, "propid", "condition_code", TEST_FRACTION, SPLIT_SEED)
    return split.select("propid", "condition_code", "split", *FEATURES)


def prepare(spark: SparkSession, data_dir: str, out_dir: str, run_date: dt.date | None = None,
            features: DataFrame | None = None) -> str:
    """The whole preparation stage: profiles, manifest, splits (partitioned by split), report and a CSV export."""
    write_profiles(spark, data_dir, os.path.join(out_dir, "profiles"), run_date)
    flags = filtered_features(spark, data_dir, features).persist()
    write_json_rows(feature_manifest(spark, flags), os.path.join(out_dir, "feature_manifest"))
    splits = os.path.join(out_dir, "splits")
    write_table(training_table(flags), splits, partition_by=["split"])
    write_attrition(spark, flags, out_dir)
    write_csv(flags.drop("complete", "kept"), os.path.join(out_dir, "export"), run_date, "labelled_properties")
    flags.unpersist()
    return splits


def compact(features: DataFrame) -> DataFrame:
    """Every number as the nearest 32-bit float; keys, codes and categories unchanged."""
    return features.withColumns({c: F.col(c).cast("float") for c in NUMERIC_FEATURES})


def compact_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """All labelled rows that pass the training filters, stored with 32-bit numbers."""
    kept = fill_categories(filtered_features(spark, data_dir).where("kept")).select("propid", "condition_code", *FEATURES)
    return spark.read.parquet(write_table(compact(kept), scratch_path(spark, "compact-training")))


EXPORT_COLUMNS = ["propid", "ruca2010", LABEL, *[c for c in PROFILE_CATEGORICAL if c != LABEL], *NUMERIC_FEATURES]


def export_labelled_training_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every property with any condition label and its model variables as delivered, exported as CSV and read back."""
    labelled = current_records(spark, data_dir).where(F.col("condition_cat").isNotNull())
    rows = clean_numeric(labelled).join(enriched_properties(spark, data_dir), "propid", "left").select(*EXPORT_COLUMNS)
    path = write_csv(rows, scratch_path(spark, "export"), name="labelled_properties")
    return read_csv(spark, path, rows.schema)


def read_splits(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.parquet(path)
    return df.select("propid", "condition_code", "split", *FEATURES)


def prepare_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_splits(spark, prepare(spark, data_dir, scratch_path(spark, "prepare")))

