"""Record-level jobs: ingest, upsert of current records and delivery validation reports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propgrid.functions.labels import is_observed
from propgrid.operators.profile import approx_distinct_by
from propgrid.operators.records import (accepted_rows, duplicate_key_report, invalid_labels, latest_records,
                                        merge_latest, rejected_rows, validate_records)
from propgrid.operators.scoring import label_coverage
from propgrid.plans.common import current_records
from propgrid.session import path_exists, scratch_path
from propgrid.sources.sinks import write_table
from propgrid.sources.tables import PROPERTY_COLUMNS, read_properties


def ingest(spark: SparkSession, data_dir: str, out_dir: str) -> tuple[str, str]:
    """Read with the declared schema, validate every row once, and write accepted rows
    and the quarantine (with ``reject_reason``) as two tables; returns their paths."""
    validated = validate_records(read_properties(spark, data_dir)).persist()
    accepted_path, quarantine_path = os.path.join(out_dir, "properties"), os.path.join(out_dir, "quarantine")
    write_table(accepted_rows(validated), accepted_path)
    write_table(rejected_rows(validated), quarantine_path)
    validated.unpersist()
    return accepted_path, quarantine_path


def ingest_property_records(spark: SparkSession, data_dir: str) -> DataFrame:
    accepted, _ = ingest(spark, data_dir, scratch_path(spark, "ingest"))
    return spark.read.parquet(accepted).select(*PROPERTY_COLUMNS, "ingest_ok")


def upsert_current(spark: SparkSession, target: str, updates: DataFrame, new_version: str) -> str:
    """Merge ``updates`` into the current-record table at ``target`` by propid, writing the
    merged table to ``new_version`` (readers switch to it; the old version stays intact).
    Without a target the updates are the first version; a target that cannot be read is an error."""
    if path_exists(spark, target):
        merged = merge_latest(spark.read.parquet(target), updates)
    else:
        merged = latest_records(updates)
    write_table(merged, new_version)
    return new_version


def latest_property_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current record per property with ``n_versions``: deliveries of the earlier half of the time covered
    make the first version, and the later ones are merged into it by ``propid``."""
    root = scratch_path(spark, "current")
    first, second = (os.path.join(root, v) for v in ("v1", "v2"))
    records = read_properties(spark, data_dir)
    seconds = F.unix_micros("load_ts")
    middle = records.agg((F.min(seconds) / 2 + F.max(seconds) / 2).cast("long")).first()[0] or 0
    early = F.coalesce(seconds <= middle, F.lit(True))
    upsert_current(spark, os.path.join(root, "v0"), records.where(early), first)
    return spark.read.parquet(upsert_current(spark, first, records.where(~early), second))


def duplicate_propid_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_key_report(read_properties(spark, data_dir))


def invalid_condition_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each invalid label; the rows themselves are stored apart from those to score."""
    records, out = read_properties(spark, data_dir), scratch_path(spark, "labels")
    to_score, held_back = quarantine_invalid_labels(records)
    write_table(to_score, os.path.join(out, "to_score"))
    return invalid_labels(spark.read.parquet(write_table(held_back, os.path.join(out, "quarantine"))))


def quarantine_invalid_labels(df: DataFrame, label: str = "condition_cat") -> tuple[DataFrame, DataFrame]:
    """(rows to score, rows held back): a non-NULL label that is not a level is held back."""
    bad = F.col(label).isNotNull() & ~is_observed(label)
    return df.where(~bad), df.where(bad)


def county_label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_coverage(current_records(spark, data_dir, ["county_fips", "condition_cat"]), "county_fips")


def approx_distinct_props_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_by(read_properties(spark, data_dir), "county_fips", "propid")
