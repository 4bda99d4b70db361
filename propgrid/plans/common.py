"""Inputs shared by the jobs: current records and the census layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propgrid.operators.features import Layers
from propgrid.operators.records import latest_records
from propgrid.presets import ELIGIBLE_STATEFP
from propgrid.sources.tables import read_properties, read_table


def current_records(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """One current record per property: ``propid`` with all columns, or with those named."""
    return latest_records(read_properties(spark, data_dir), count_col=None, columns=columns)


def census_layers(spark: SparkSession, data_dir: str) -> Layers:
    return Layers(read_table(spark, data_dir, "tracts_2010"), read_table(spark, data_dir, "block_groups"),
                  read_table(spark, data_dir, "acs_tracts"), read_table(spark, data_dir, "ruca_codes"))


def eligible_state_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """State polygons of the 50 states and DC (territories dropped)."""
    return read_table(spark, data_dir, "state_shapes").where(F.col("statefp").isin(ELIGIBLE_STATEFP))
