"""Census-layer jobs: lookups, layer preparation and geometry validation."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propgrid.functions.cleaning import ruca_clean
from propgrid.operators.features import clean_block_groups, ruca_urbanicity
from propgrid.plans.common import eligible_state_shapes
from propgrid.session import scratch_path
from propgrid.sources.sinks import write_table
from propgrid.sources.tables import read_table
from propgrid.sources.wkb import decode_layer

# Polygon layers and the id column of each.
POLYGON_LAYERS = {"state_shapes": "statefp", "tracts_2010": "geoid10", "acs_tracts": "geoid",
                  "block_groups": "geoid", "zcta_shapes": "zcta5"}


def ruca_urbanicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ruca_urbanicity(read_table(spark, data_dir, "ruca_codes"))


def clean_block_group_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_block_groups(read_table(spark, data_dir, "block_groups"))


def ruca_lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer comparison of tract ids with lookup ids: missing, orphan, sentinel or ok."""
    tracts = read_table(spark, data_dir, "tracts_2010").select(F.col("geoid10").alias("geoid")).distinct() \
        .withColumn("_t", F.lit(True))
    ruca = read_table(spark, data_dir, "ruca_codes").select("geoid", ruca_clean("ruca2010").alias("_code")) \
        .withColumn("_r", F.lit(True))
    j = tracts.join(ruca, "geoid", "full")
    in_t, in_r = F.coalesce(F.col("_t"), F.lit(False)), F.coalesce(F.col("_r"), F.lit(False))
    status = (F.when(in_t & ~in_r, "missing_code").when(~in_t & in_r, "orphan_code")
              .when(F.col("_code").isNull(), "sentinel").otherwise("ok"))
    return j.select("geoid", in_t.alias("in_tracts"), in_r.alias("in_ruca"), status.alias("status"))


def geometry_report(decoded: DataFrame, layer: str, id_col: str) -> DataFrame:
    """Shape, counts, bounding box and ring validity of each decoded feature."""
    rings = F.col("geom.rings")
    xs = F.flatten(F.transform(rings, lambda r: r["x"]))
    ys = F.flatten(F.transform(rings, lambda r: r["y"]))
    ring_ok = F.forall(rings, lambda r: (F.size(r["x"]) >= 4) & (F.element_at(r["x"], 1) == F.element_at(r["x"], -1))
                       & (F.element_at(r["y"], 1) == F.element_at(r["y"], -1)))
    return decoded.select(
        F.lit(layer).alias("layer"), F.col(id_col).cast("string").alias("feature_id"),
        F.col("geom.geom_type").alias("geom_type"), F.col("geom.n_parts").alias("n_parts"),
        F.size(rings).cast("int").alias("n_rings"),
        F.aggregate(rings, F.lit(0), lambda acc, r: acc + F.size(r["x"])).cast("int").alias("n_vertices"),
        F.array_min(xs).alias("min_lon"), F.array_min(ys).alias("min_lat"),
        F.array_max(xs).alias("max_lon"), F.array_max(ys).alias("max_lat"),
        F.coalesce(ring_ok & (F.size(rings) > 0), F.lit(False)).alias("valid"))


def decode_layers(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Store each polygon layer with decoded geometry and return the per-feature report."""
    reports = []
    for layer, id_col in POLYGON_LAYERS.items():
        path = os.path.join(out_dir, layer)
        write_table(decode_layer(read_table(spark, data_dir, layer)), path)
        reports.append(geometry_report(spark.read.parquet(path), layer, id_col))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def decode_polygon_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report of every feature; invalid ones are also stored as a table of their own."""
    out = scratch_path(spark, "layers")
    report = spark.read.parquet(write_table(decode_layers(spark, data_dir, out), os.path.join(out, "report")))
    write_table(invalid_features(report), os.path.join(out, "invalid_features"))
    return report


def invalid_features(report: DataFrame) -> DataFrame:
    return report.where(~F.col("valid"))


def eligible_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return eligible_state_shapes(spark, data_dir).select("statefp", "stusps", "name")
