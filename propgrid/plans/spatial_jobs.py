"""Jobs that place properties in census polygons."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propgrid.operators.features import enrich
from propgrid.operators.scoring import label_coverage
from propgrid.operators.spatial import PolygonIndex
from propgrid.plans.common import census_layers, current_records, eligible_state_shapes
from propgrid.presets import BLOCK_GROUP_MEASURES, ELIGIBLE_STATEFP
from propgrid.session import scratch_path
from propgrid.sources.sinks import write_table
from propgrid.sources.tables import read_table


def _points(spark, data_dir):
    return current_records(spark, data_dir, ["lon", "lat"])


def points_in_tracts(spark: SparkSession, data_dir: str) -> DataFrame:
    tracts = read_table(spark, data_dir, "tracts_2010").dropDuplicates(["geoid10"])
    idx = PolygonIndex(tracts, ["geoid10", "statefp10"])
    return idx.join(_points(spark, data_dir), how="left", predicate="intersects").select(
        "propid", "geoid10", "statefp10")


def points_within_tracts(spark: SparkSession, data_dir: str) -> DataFrame:
    tracts = read_table(spark, data_dir, "tracts_2010").dropDuplicates(["geoid10"])
    idx = PolygonIndex(tracts, ["geoid10"])
    return idx.join(_points(spark, data_dir), how="inner", predicate="within").select("propid", "geoid10")


def points_in_block_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    bg = read_table(spark, data_dir, "block_groups").select(F.col("geoid").alias("geoid12"), "geometry")
    idx = PolygonIndex(bg, ["geoid12"])
    return idx.join(_points(spark, data_dir), how="left", predicate="intersects").select("propid", "geoid12")


def enriched_properties(spark: SparkSession, data_dir: str, current: DataFrame | None = None) -> DataFrame:
    """Census data of every current property, or of the ``current`` records given.

    A job that also needs other columns gives its records, so that deliveries are merged once for both."""
    return enrich(_points(spark, data_dir) if current is None else current, census_layers(spark, data_dir))


def write_side_tables(enriched: DataFrame, out_dir: str) -> dict:
    """The three side tables keyed by propid (tract + RUCA, block group, tract poverty);
    overwritten on re-run, never appended."""
    parts = {
        "ruca": enriched.select("propid", "geoid10", "ruca2010"),
        "acs_bg": enriched.select("propid", "geoid12", *BLOCK_GROUP_MEASURES),
        "acs_tract": enriched.select("propid", "poverty_pct"),
    }
    return {k: write_table(v, os.path.join(out_dir, k), mode="overwrite") for k, v in parts.items()}


def enrich_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    out = scratch_path(spark, "enrich")
    e = enriched_properties(spark, data_dir)
    path = write_table(e, os.path.join(out, "enriched"))
    write_side_tables(spark.read.parquet(path), out)
    return spark.read.parquet(path)


def location_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per first failing location check: null_coordinates, zero_point, outside_states,
    territory, outside_tracts, else ok.

    One pass: the state join and the tract semi-join read the same current
    records (their shuffle is reused) and a single aggregate by property
    combines the flags, so no subset is recomputed per check."""
    pts = _points(spark, data_dir)
    lat, lon = F.col("lat"), F.col("lon")
    missing = lat.isNull() | lon.isNull() | F.isnan(lat) | F.isnan(lon)
    base = pts.withColumn("_kind", F.when(missing, "null_coordinates").when((lat == 0) & (lon == 0), "zero_point"))
    states = read_table(spark, data_dir, "state_shapes")
    # States are large: finer tiles leave most points in tiles wholly inside one state.
    in_states = PolygonIndex(states, ["statefp"], tiles_per_extent=8).join(base, how="left").select(
        "propid", "_kind", "statefp", F.lit(None).cast("boolean").alias("_tract"))
    tracts = PolygonIndex(read_table(spark, data_dir, "tracts_2010").dropDuplicates(["geoid10"]), ["geoid10"])
    in_tracts = tracts.join(base, how="left_semi").select(
        "propid", "_kind", F.lit(None).cast("string").alias("statefp"), F.lit(True).alias("_tract"))
    flags = in_states.unionByName(in_tracts).groupBy("propid").agg(
        F.max("_kind").alias("kind"), F.count("statefp").alias("n_states"),
        F.max(F.col("statefp").isin(ELIGIBLE_STATEFP)).alias("eligible"),
        F.max("_tract").alias("in_tract"))
    status = (F.when(F.col("kind").isNotNull(), F.col("kind"))
              .when(F.col("n_states") == 0, "outside_states")
              .when(~F.col("eligible"), "territory")
              .when(F.col("in_tract").isNull(), "outside_tracts")
              .otherwise("ok"))
    return flags.groupBy(status.alias("status")).agg(F.count(F.lit(1)).cast("long").alias("n_props"))


def zone_label_coverage(points: DataFrame, zones: DataFrame, key: str, tiles_per_extent: float = 1.0) -> DataFrame:
    """Per zone: properties strictly inside, observed labels and their share; empty zones have 0, 0 and NULL."""
    inside = PolygonIndex(zones, [key], tiles_per_extent=tiles_per_extent).join(points, how="inner", predicate="within")
    out = zones.select(key).join(label_coverage(inside, key), key, "left")
    return out.na.fill(0, ["n", "labelled"]).select(key, "n", "labelled", "labelled_pct")


def state_label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label coverage of the eligible states. States are large: finer tiles leave most points in wholly inside ones."""
    points = current_records(spark, data_dir, ["lon", "lat", "condition_cat"])
    return zone_label_coverage(points, eligible_state_shapes(spark, data_dir), "statefp", tiles_per_extent=8)


def zcta_label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label coverage of the ZIP code tabulation areas."""
    points = current_records(spark, data_dir, ["lon", "lat", "condition_cat"])
    return zone_label_coverage(points, read_table(spark, data_dir, "zcta_shapes"), "zcta5")
