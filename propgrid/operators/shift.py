"""How far the features of two groups of rows lie apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _numeric_shift(rows: DataFrame, names: list[str]) -> DataFrame:
    """One aggregate for all numbers: the difference of means in pooled standard deviations."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    for c in names:
        value = F.when(~F.isnan(c), F.col(c))
        aggs.append(F.struct(F.lit(c).alias("variable"), F.count(value).alias("known"), F.avg(value).alias("mean"),
                             F.var_pop(value).alias("variance")).alias(c))
    long = rows.groupBy("_first").agg(*aggs).select("_first", "_n", F.inline(F.array(*names)))
    missing = F.try_divide(F.col("_n") - F.col("known"), F.col("_n")) * 100

    def of(first: bool, value: Column) -> Column:
        return F.max(F.when(F.col("_first") == first, value))

    sides = long.groupBy("variable").agg(
        of(True, missing).alias("first_missing_pct"), of(False, missing).alias("second_missing_pct"),
        (of(False, F.col("mean")) - of(True, F.col("mean"))).alias("_by"),
        F.sqrt((of(True, F.col("variance")) + of(False, F.col("variance"))) / 2).alias("_spread"))
    return sides.select("variable", "first_missing_pct", "second_missing_pct", F.try_divide("_by", "_spread").alias("shift"))


def _categorical_shift(rows: DataFrame, names: list[str], missing: str) -> DataFrame:
    """Total variation distance: half the summed differences of each value's shares."""
    values = F.array(*[F.struct(F.lit(c).alias("variable"), F.col(c).alias("value")) for c in names])
    counts = rows.select("_first", F.inline(values)).groupBy("variable", "value").agg(
        F.count_if("_first").alias("a"), F.count_if(~F.col("_first")).alias("b"))
    # One row per variable.
    totals = rows.groupBy().agg(F.count_if("_first").alias("all_a"), F.count_if(~F.col("_first")).alias("all_b")).select(
        "all_a", "all_b", F.explode(F.array(*map(F.lit, names))).alias("variable"))
    a, b = F.try_divide("a", "all_a"), F.try_divide("b", "all_b")
    lost = (F.col("value") == missing).cast("int") * 100
    return counts.join(F.broadcast(totals), "variable").groupBy("variable").agg(
        F.sum(lost * a).alias("first_missing_pct"),
        F.sum(lost * b).alias("second_missing_pct"), (F.sum(F.abs(a - b)) / 2).alias("shift"))


def feature_shift(features: DataFrame, first: Column, numeric: list[str], categorical: list[str],
                  missing: str = "nan") -> DataFrame:
    """Per feature, the share missing in the rows where ``first`` holds and in the others, and the shift between them.

    ``missing`` is the text that stands for a missing category. What an empty group would have to give is NULL.
    """
    rows = features.select(first.alias("_first"), *numeric, *categorical)
    return _numeric_shift(rows, numeric).unionByName(_categorical_shift(rows, categorical, missing))
