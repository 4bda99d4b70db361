"""Streaming upsert of current property records and streaming hexagon counts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propgrid.functions.labels import is_observed
from propgrid.operators.hexgrid import points_to_cells
from propgrid.operators.records import latest_records
from propgrid.presets import HEX_RESOLUTION
from propgrid.session import scratch_path
from propgrid.sources.tables import PROPERTY_SCHEMA

LATEST_COLUMNS = ["propid", "lat", "lon", "county_fips", "taxamt", "condition_cat", "load_ts"]


# Files that one micro-batch reads at most.
FILES_PER_BATCH = 64


def table_files(data_dir: str) -> str:
    """A pattern for the property table, whether it is one file or a folder of part files."""
    return os.path.join(data_dir, "property_records*.parquet")


def delivery_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None,
                    file_glob: str | None = None) -> DataFrame:
    """Property deliveries read as a stream with the declared schema from the folder ``source``
    (new files are picked up as they land); ``file_glob`` limits the files read."""
    r = spark.readStream.schema(PROPERTY_SCHEMA)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        r = r.option("pathGlobFilter", file_glob)
    return r.parquet(source)


def _batch_path(target: str, batch_id: int) -> str:
    return os.path.join(target, f"batch_id={batch_id}")


def run_to_end(stream: DataFrame, handler, checkpoint: str, available_now: bool = True):
    """Process everything available, then stop; progress lives in ``checkpoint``."""
    w = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    q = w.start()
    if available_now:
        q.awaitTermination()
    return q


def upsert_latest_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True,
                         file_glob: str | None = None):
    """Keep ``target`` holding every batch's current records; see ``read_latest``."""
    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        latest_records(batch.select(*LATEST_COLUMNS), count_col=None).write.mode("overwrite").parquet(
            _batch_path(target, batch_id))
    return run_to_end(delivery_stream(spark, source, max_files_per_trigger, file_glob), merge_batch, checkpoint,
                      available_now)


def read_latest(spark: SparkSession, target: str) -> DataFrame:
    """Current record per property over all committed batches (later versions always win)."""
    return latest_records(spark.read.parquet(target).drop("batch_id"), count_col=None).select(*LATEST_COLUMNS)


def hex_counts_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                      resolution: int = HEX_RESOLUTION, max_files_per_trigger: int | None = None,
                      available_now: bool = True, file_glob: str | None = None):
    """Per batch: rows and labelled rows per (cell, property), so distinct properties stay exact."""
    def count_batch(batch: DataFrame, batch_id: int) -> None:
        located = batch.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()
                              & ~F.isnan("lat") & ~F.isnan("lon"))
        cells = points_to_cells(located.select("propid", "lat", "lon", "condition_cat"), resolution)
        counts = cells.groupBy("cell_id", "propid").agg(
            F.count(F.lit(1)).alias("n_rows"), F.count_if(is_observed("condition_cat")).alias("n_labelled_rows"))
        counts.write.mode("overwrite").parquet(_batch_path(target, batch_id))
    return run_to_end(delivery_stream(spark, source, max_files_per_trigger, file_glob), count_batch, checkpoint,
                      available_now)


def read_hex_counts(spark: SparkSession, target: str) -> DataFrame:
    per_prop = spark.read.parquet(target).groupBy("cell_id", "propid").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_labelled_rows").alias("n_labelled_rows"))
    return per_prop.groupBy("cell_id").agg(F.sum("n_rows").cast("long").alias("n_rows"),
                                           F.count(F.lit(1)).cast("long").alias("n_props"),
                                           F.sum("n_labelled_rows").cast("long").alias("n_labelled_rows"))


def stream_latest_property_records(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_path(spark, "stream_latest")
    upsert_latest_stream(spark, table_files(data_dir), os.path.join(root, "target"), os.path.join(root, "checkpoint"),
                         max_files_per_trigger=FILES_PER_BATCH)
    return read_latest(spark, os.path.join(root, "target"))


def stream_hex_cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_path(spark, "stream_hex")
    hex_counts_stream(spark, table_files(data_dir), os.path.join(root, "target"), os.path.join(root, "checkpoint"),
                      max_files_per_trigger=FILES_PER_BATCH)
    return read_hex_counts(spark, os.path.join(root, "target"))
