"""Property-record validation, de-duplication and upsert.

Deliveries repeat: exact copies and later corrections of the same property.
Every later job reads the *current* record per property, chosen by
``latest_records``.  The choice is an aggregate (``max_by``) rather than a
window, so a property delivered millions of times is reduced map-side before
the shuffle and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propgrid.functions.labels import is_observed
from propgrid.presets import CONDITION_LEVELS

# Order that decides the current version: newest delivery, then larger tax
# amount, then larger label text; NULL is lowest in each (struct ordering).
VERSION_ORDER = ["load_ts", "taxamt", "condition_cat"]


def latest_records(df: DataFrame, key: str = "propid", order: list[str] = VERSION_ORDER,
                   count_col: str | None = "n_versions", weight_col: str | None = None,
                   columns: list[str] | None = None) -> DataFrame:
    """One row per key: the row that is greatest by ``order`` (remaining columns break full ties).

    ``columns`` names the value columns to return. Columns ranked after the last of them are then never read: the
    greatest row, cut short, is the greatest of the rows cut short.

    ``count_col`` counts the input rows per key; when the input already carries
    per-row counts (a previous merge result), ``weight_col`` names them and
    they are summed, so merging in several batches gives the same counts.
    """
    value_cols = [c for c in df.columns if c not in (key, weight_col)]
    ranked = order + [c for c in value_cols if c not in order]
    if columns is not None:
        ranked = ranked[:1 + max((ranked.index(c) for c in columns if c != key), default=0)]
        value_cols = [c for c in columns if c != key]
    # The whole row, led by the ordering columns, is the sort key: the pick is
    # independent of input order and the buffer holds one row per key.
    aggs = [F.max(F.struct(*[F.col(c) for c in ranked])).alias("_row")]
    if count_col:
        aggs.append((F.sum(weight_col) if weight_col else F.count(F.lit(1))).cast("long").alias(count_col))
    out = df.groupBy(key).agg(*aggs)
    cols = [F.col(key)] + [F.col("_row")[c].alias(c) for c in value_cols]
    if count_col:
        cols.append(F.col(count_col))
    return out.select(*cols)


def merge_latest(target: DataFrame, updates: DataFrame, key: str = "propid",
                 order: list[str] = VERSION_ORDER, count_col: str = "n_versions") -> DataFrame:
    """Upsert: current records of ``target`` merged with raw ``updates`` rows by key.

    ``target`` carries ``count_col``; update rows count one each.  The result
    equals ``latest_records`` over all rows ever merged.
    """
    upd = updates.withColumn(count_col, F.lit(1).cast("long"))
    both = target.unionByName(upd.select(*target.columns))
    return latest_records(both, key, order, count_col=count_col, weight_col=count_col).select(*target.columns)


# Reasons a delivered row is rejected at ingest, checked in this order.
def rejection_reason(lat: str = "lat", lon: str = "lon") -> Column:
    la, lo = F.col(lat), F.col(lon)
    return (F.when(la.isNull() | F.isnan(la), F.lit("missing_lat"))
            .when(lo.isNull() | F.isnan(lo), F.lit("missing_lon"))
            .when((la < -90) | (la > 90), F.lit("lat_out_of_range"))
            .when((lo < -180) | (lo > 180), F.lit("lon_out_of_range"))
            .when((la == 0) & (lo == 0), F.lit("zero_point")))


def validate_records(df: DataFrame) -> DataFrame:
    """Adds ``reject_reason`` (NULL for accepted rows); one pass decides both outputs."""
    return df.withColumn("reject_reason", rejection_reason())


def accepted_rows(validated: DataFrame) -> DataFrame:
    return (validated.where(F.col("reject_reason").isNull()).drop("reject_reason")
            .withColumn("ingest_ok", F.lit(True)))


def rejected_rows(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("reject_reason").isNotNull())


def duplicate_key_report(df: DataFrame, key: str = "propid", ts: str = "load_ts",
                         label: str = "condition_cat") -> DataFrame:
    """Keys delivered more than once: rows, distinct full rows, first/last load, label change.

    Exact copies collapse in a first aggregate over the full row (NULL equals
    NULL and NaN equals NaN in grouping), then a second aggregate by key; both
    combine map-side, so a hot key stays cheap.
    """
    distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    lab = F.struct(F.col(label).alias("v"))
    per_key = distinct_rows.groupBy(key).agg(
        F.sum("_n").cast("long").alias("n_rows"),
        F.count(F.lit(1)).cast("long").alias("n_distinct"),
        F.min(ts).alias("first_load"),
        F.max(ts).alias("last_load"),
        F.min(lab).alias("_lo"),
        F.max(lab).alias("_hi"),
    )
    return (per_key.where(F.col("n_rows") > 1)
            .select(key, "n_rows", "n_distinct", "first_load", "last_load",
                    (~F.col("_lo.v").eqNullSafe(F.col("_hi.v"))).alias("label_changed")))


def invalid_labels(df: DataFrame, label: str = "condition_cat", key: str = "propid",
                   levels: list[str] = CONDITION_LEVELS) -> DataFrame:
    """Non-NULL labels that are not exactly a level, with row and distinct-key counts."""
    bad = df.where(F.col(label).isNotNull() & ~is_observed(label, levels))
    return (bad.groupBy(F.col(label).alias("value"))
            .agg(F.count(F.lit(1)).cast("long").alias("n_rows"),
                 F.countDistinct(key).cast("long").alias("n_props")))
