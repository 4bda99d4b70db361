"""Profiles of raw deliveries, written as dated CSV reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propgrid.operators.profile import (STATE, add_deliveries, approx_quantiles, delivery_sketches, profile_categorical,
                                        profile_numeric, read_states, utc_month)
from propgrid.presets import PROFILE_CATEGORICAL, PROFILE_NUMERIC
from propgrid.session import path_exists, scratch_path
from propgrid.sources.sinks import write_csv, write_table
from propgrid.sources.tables import read_properties


def write_profiles(spark: SparkSession, data_dir: str, out_dir: str, run_date: dt.date | None = None) -> dict:
    raw = read_properties(spark, data_dir)
    return {"numeric": write_csv(profile_numeric(raw, PROFILE_NUMERIC), out_dir, run_date, "numeric_profile"),
            "categorical": write_csv(profile_categorical(raw, PROFILE_CATEGORICAL), out_dir, run_date,
                                     "categorical_profile")}


def profile_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    df = profile_numeric(read_properties(spark, data_dir), PROFILE_NUMERIC)
    write_csv(df, scratch_path(spark, "profiles"), name="numeric_profile")
    return df


def profile_categorical_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    df = profile_categorical(read_properties(spark, data_dir), PROFILE_CATEGORICAL)
    write_csv(df, scratch_path(spark, "profiles"), name="categorical_profile")
    return df


def approx_numeric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_quantiles(read_properties(spark, data_dir), PROFILE_NUMERIC)




def update_profile_history(rows: DataFrame, history: str) -> DataFrame:
    """Add the deliveries in ``rows`` to the profile stored in the ``history`` folder, and return the whole history.

    A delivery is a calendar month (UTC) of load times. Months up to the last one stored are skipped, so that a repeated
    run adds nothing twice.
    """
    spark = rows.sparkSession
    known = spark.read.schema(STATE).parquet(history) if path_exists(spark, history) else spark.createDataFrame([], STATE)
    last = known.agg(F.max("month")).first()[0]
    new = rows if last is None else rows.where(utc_month("load_ts") > F.lit(last))
    states = add_deliveries(known, delivery_sketches(new, PROFILE_NUMERIC, PROFILE_CATEGORICAL))
    write_table(states.coalesce(1), history, mode="append")
    return read_states(spark.read.schema(STATE).parquet(history))


def delivery_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the raw columns' profile develops with every monthly delivery."""
    return update_profile_history(read_properties(spark, data_dir), scratch_path(spark, "profile-history"))
