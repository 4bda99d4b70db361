"""Cleaning, recoding, enrichment and the model-ready feature row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propgrid.functions.cleaning import positive_or_null, recode, ruca_clean, urbanicity, within_bounds
from propgrid.functions.labels import encode_label
from propgrid.operators.spatial import PolygonIndex
from propgrid.presets import (BLOCK_GROUP_MEASURES, CATEGORICAL_FEATURES, CATEGORY_RENAMES,
                              NUMERIC_BOUNDS, NUMERIC_FEATURES)


def clean_numeric(df: DataFrame, bounds: dict = NUMERIC_BOUNDS, suffix: str = "_cln") -> DataFrame:
    """Adds ``<col>_cln``: the raw value within inclusive bounds, else NULL; raw columns and rows kept."""
    return df.withColumns({f"{c}{suffix}": within_bounds(c, lo, hi) for c, (lo, hi) in bounds.items()})


def recode_categories(df: DataFrame, renames: dict = CATEGORY_RENAMES) -> DataFrame:
    """Exact-match renames per column; other values pass through unchanged."""
    return df.withColumns({c: recode(c, m) for c, m in renames.items()})


def ruca_urbanicity(ruca: DataFrame) -> DataFrame:
    """geoid, ruca2010 (99 as NULL) and its Urban/Suburban/Rural setting."""
    return ruca.select(F.col("geoid").cast("string").alias("geoid"),
                       ruca_clean("ruca2010").cast("int").alias("ruca2010"),
                       urbanicity("ruca2010").alias("urbanicity"))


def clean_block_groups(bg: DataFrame, measures: list[str] = BLOCK_GROUP_MEASURES) -> DataFrame:
    """geoid12 and the measures; NaN is NULL and non-positive median build years are NULL."""
    cols = []
    for m in measures:
        v = F.col(m).cast("double")
        v = positive_or_null(v) if m == "med_yr_built" else F.when(~F.isnan(v), v)
        cols.append(v.alias(m))
    return bg.select(F.col("geoid").alias("geoid12"), *cols)


class Layers:
    """The census polygon layers in one index, so that points are placed in all of them by one join.

    Each polygon has its ``layer``, its ``id`` there and that layer's attributes; attributes of other layers are NULL.
    """

    def __init__(self, tracts: DataFrame, block_groups: DataFrame, acs_tracts: DataFrame,
                 ruca: DataFrame, tile: float | None = None):
        def tagged(layer: DataFrame, name: str, key: str, attrs: list[str]) -> DataFrame:
            return layer.select(F.lit(name).alias("layer"), F.col(key).alias("id"), *attrs, "geometry")

        codes = ruca.select(F.col("geoid").alias("geoid10"), F.col("ruca2010").cast("int").alias("ruca2010"))
        # Copies of a tract row are dropped before indexing.
        coded = tracts.dropDuplicates(["geoid10"]).join(codes, "geoid10", "left")
        polygons = (tagged(coded, "tract", "geoid10", ["ruca2010"])
                    .unionByName(tagged(block_groups, "block_group", "geoid", BLOCK_GROUP_MEASURES), allowMissingColumns=True)
                    .unionByName(tagged(acs_tracts, "acs_tract", "geoid", ["poverty_pct"]), allowMissingColumns=True))
        self.index = PolygonIndex(polygons, ["layer", "id", "ruca2010", *BLOCK_GROUP_MEASURES, "poverty_pct"], tile=tile,
                                  tiles_per_extent=1 / 8, store=True)


def enrich(points: DataFrame, layers: Layers, key: str = "propid") -> DataFrame:
    """Per point: tract id, raw RUCA code, block-group id and raw measures, tract poverty share.

    ``points`` has one row for each key. Matching includes the boundary; when several polygons of a layer match, the lowest
    id wins. One join finds the polygons of all layers.
    """
    def lowest(layer: str, *attrs: str) -> Column:
        own = F.filter("_places", lambda p: p["layer"] == layer)
        return F.array_min(F.transform(own, lambda p: F.struct(*[p[a].alias(a) for a in ("id", *attrs)]))).alias(layer)

    picked = layers.index.gather(points.select(key, "lon", "lat"), "_places").select(
        key, lowest("tract", "ruca2010"), lowest("block_group", *BLOCK_GROUP_MEASURES), lowest("acs_tract", "poverty_pct"))
    return picked.select(key, F.col("tract.id").alias("geoid10"), "tract.ruca2010", F.col("block_group.id").alias("geoid12"),
                         *[F.col(f"block_group.{c}").alias(c) for c in BLOCK_GROUP_MEASURES], "acs_tract.poverty_pct")


def model_features(current: DataFrame, enriched: DataFrame, key: str = "propid",
                   fill_missing: bool = True) -> DataFrame:
    """One row per key: label code, six text categories ('nan' for missing), fifteen numbers.

    With ``fill_missing=False`` missing categories stay NULL (see ``fill_categories``)."""
    df = current.join(enriched, key, "left")
    df = clean_numeric(df)
    df = recode_categories(df)
    cats = {
        "ruca2010": urbanicity(ruca_clean("ruca2010")),
        "basmnttype_cat": F.col("basmnttype_cat"), "consttype_cat": F.col("consttype_cat"),
        "extcover_cat": F.col("extcover_cat"), "heattype_cat": F.col("heattype_cat"),
        "rooftype_cat": F.col("rooftype_cat"),
    }
    nums = {f"{c}_cln": F.col(f"{c}_cln").cast("double") for c in
            ["taxamt", "yearbuilt", "renoyear", "numparksp", "bedrooms", "bathrooms"]}
    for m in BLOCK_GROUP_MEASURES:
        v = F.col(m).cast("double")
        nums[m] = positive_or_null(v) if m == "med_yr_built" else F.when(~F.isnan(v), v)
    p = F.col("poverty_pct").cast("double")
    nums["poverty_pct"] = F.when(~F.isnan(p), p)
    return df.select(
        key, encode_label("condition_cat").alias("condition_code"),
        *[(F.coalesce(cats[c].cast("string"), F.lit("nan")) if fill_missing else cats[c].cast("string")).alias(c)
          for c in CATEGORICAL_FEATURES],
        *[nums[c].alias(c) for c in NUMERIC_FEATURES],
    )


def fill_categories(features: DataFrame) -> DataFrame:
    """Missing categories become the level 'nan', as the model expects."""
    return features.withColumns({c: F.coalesce(F.col(c), F.lit("nan")) for c in CATEGORICAL_FEATURES})


def feature_manifest(spark, features: DataFrame | None = None) -> DataFrame:
    """position, variable, role of the features in model order.

    With ``features`` (a model-feature frame) the roles are read from its schema
    -- text columns are categorical, numbers numeric -- so the manifest always
    describes the frame the model is trained on; no rows are read."""
    order = CATEGORICAL_FEATURES + NUMERIC_FEATURES
    if features is not None:
        types = dict(features.dtypes)
        roles = [(c, "categorical" if types[c] == "string" else "numeric") for c in order]
    else:
        roles = [(c, "categorical" if c in CATEGORICAL_FEATURES else "numeric") for c in order]
    rows = [(i + 1, c, r) for i, (c, r) in enumerate(roles)]
    return spark.createDataFrame(rows, "position int, variable string, role string")


def null_counts(features: DataFrame) -> DataFrame:
    """variable, n_rows, n_null, null_pct for each feature ('nan' is missing for categories)."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    for c in CATEGORICAL_FEATURES:
        aggs.append(F.count_if(F.col(c) == "nan").alias(c))
    for c in NUMERIC_FEATURES:
        aggs.append(F.count_if(F.col(c).isNull()).alias(c))
    wide = features.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("variable"), F.col(c).alias("n_null"))
                     for c in CATEGORICAL_FEATURES + NUMERIC_FEATURES])
    return wide.select(F.col("_n").cast("long").alias("n_rows"), F.inline(rows)).select(
        "variable", "n_rows", F.col("n_null").cast("long").alias("n_null"),
        (F.try_divide("n_null", "n_rows") * 100).alias("null_pct"))


def training_filters(features: DataFrame, null_budget: int = 4) -> DataFrame:
    """Adds ``complete`` (no NULL number) and ``kept`` (complete, at most ``null_budget`` NULL categories).

    Expects categories before missing values are filled."""
    complete = F.lit(True)
    for c in NUMERIC_FEATURES:
        complete = complete & F.col(c).isNotNull()
    n_missing = sum(F.col(c).isNull().cast("int") for c in CATEGORICAL_FEATURES)
    return features.withColumns({"complete": complete, "kept": complete & (n_missing <= null_budget)})
