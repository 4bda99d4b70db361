"""Reading the input tables with declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared schema of the delivered property records.
PROPERTY_SCHEMA = T.StructType([
    T.StructField("propid", T.LongType(), False),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("county_fips", T.StringType()),
    T.StructField("taxamt", T.DoubleType()),
    T.StructField("bedrooms", T.DoubleType()),
    T.StructField("bathrooms", T.DoubleType()),
    T.StructField("numfloors_num", T.DoubleType()),
    T.StructField("livingarea_num", T.DoubleType()),
    T.StructField("numbldgs", T.IntegerType()),
    T.StructField("numunits_num", T.IntegerType()),
    T.StructField("yearbuilt", T.IntegerType()),
    T.StructField("renoyear", T.IntegerType()),
    T.StructField("numparksp", T.IntegerType()),
    T.StructField("totrooms", T.IntegerType()),
    T.StructField("condition_cat", T.StringType()),
    T.StructField("basmnttype_cat", T.StringType()),
    T.StructField("consttype_cat", T.StringType()),
    T.StructField("extcover_cat", T.StringType()),
    T.StructField("fueltype_cat", T.StringType()),
    T.StructField("heattype_cat", T.StringType()),
    T.StructField("rooftype_cat", T.StringType()),
    T.StructField("assessed_date", T.DateType()),
    T.StructField("load_ts", T.TimestampType(), False),
])

PROPERTY_COLUMNS = [f.name for f in PROPERTY_SCHEMA.fields]


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of one Parquet file (or folder) per table."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType | None = None,
               fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Load one table; with a schema the reader skips inference and keeps id columns as text."""
    reader = spark.read.options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "parquet":
        return reader.parquet(table_path(data_dir, name))
    if fmt == "csv":
        return reader.option("header", True).csv(os.path.join(data_dir, name))
    return reader.format(fmt).load(os.path.join(data_dir, name))


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL, so NaN never counts as a value or sorts above every number."""
    return F.when(~F.isnan(c), c)


def read_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw property deliveries with the declared schema, values as delivered (NaN kept)."""
    return read_table(spark, data_dir, "property_records", schema=PROPERTY_SCHEMA)


def scan_table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None,
               where: Column | str | None = None) -> DataFrame:
    """Table read with an optional projection and filter, both pushed to the Parquet scan."""
    df = read_table(spark, data_dir, name)
    if where is not None:
        df = df.where(where)
    if columns is not None:
        df = df.select(*columns)
    return df
