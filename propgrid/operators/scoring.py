"""Zone scorecards and coverage summaries of completed condition ratings.

A scorecard is one grouped aggregate (every count in one pass with
``count_if``) followed by one left join that keeps empty zones.  The
aggregate combines map-side, so a zone holding a third of all properties
costs the same as any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propgrid.functions.labels import encode_label, is_observed
from propgrid.presets import CONDITION_LEVELS


def round_half_even(c: Column, digits: int = 3) -> Column:
    """Round a double to ``digits`` decimals, halves to even on the scaled value."""
    scale = 10.0 ** digits
    return F.rint(c * scale) / scale


def complete_with(df: DataFrame, prediction: Column, label: str = "condition_cat",
                  levels: list[str] = CONDITION_LEVELS) -> DataFrame:
    """Adds ``condition_complete`` (observed label, else the predicted label) and ``condition_num``."""
    complete = F.when(is_observed(label, levels), F.col(label)).otherwise(prediction)
    return df.withColumn("condition_complete", complete).withColumn(
        "condition_num", encode_label("condition_complete", levels))


def zone_stats(assigned: DataFrame, zone: str, label: str = "condition_cat",
               complete: str = "condition_complete", levels: list[str] = CONDITION_LEVELS) -> DataFrame:
    """Per zone: n, missing, a count per level, shares (pct of n) and score = mean(code + 1)."""
    code = encode_label(complete, levels)
    names = [lv.lower() for lv in levels]
    aggs = [F.count(F.lit(1)).alias("n"), F.count_if(~is_observed(label, levels)).alias("missing")]
    aggs += [F.count_if(code == i).alias(nm) for i, nm in enumerate(names)]
    aggs.append(F.sum(code + 1).alias("_score_sum"))
    g = assigned.groupBy(zone).agg(*aggs)
    n = F.col("n")
    cols = [zone, n.cast("long").alias("n"), F.col("missing").cast("long").alias("missing")]
    cols += [F.col(nm).cast("long").alias(nm) for nm in names]
    cols.append(round_half_even(F.col("_score_sum").cast("double") / n).alias("score"))
    cols += [round_half_even(F.col(nm).cast("double") / n * 100).alias(f"{nm}_pct") for nm in names + ["missing"]]
    return g.select(*cols)


def zone_scorecard(assigned: DataFrame, zones: DataFrame, zone: str, **kw) -> DataFrame:
    """Every zone of ``zones`` with its statistics; zones without rows keep NULL statistics (n too)."""
    stats = zone_stats(assigned, zone, **kw)
    return zones.select(zone).join(stats, zone, "left")


def label_coverage(df: DataFrame, group: str, label: str = "condition_cat",
                   levels: list[str] = CONDITION_LEVELS) -> DataFrame:
    """Per group: n, labelled (observed label) and labelled_pct."""
    g = df.groupBy(group).agg(F.count(F.lit(1)).cast("long").alias("n"),
                              F.count_if(is_observed(label, levels)).cast("long").alias("labelled"))
    return g.withColumn("labelled_pct", F.col("labelled") / F.col("n") * 100)


def class_summary(completed: DataFrame, spark, label: str = "condition_cat",
                  levels: list[str] = CONDITION_LEVELS) -> DataFrame:
    """condition_code, n, observed, pct for every level, all levels present."""
    g = completed.groupBy(F.col("condition_num").alias("condition_code")).agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.count_if(is_observed(label, levels)).cast("long").alias("observed"))
    codes = spark.range(len(levels)).select(F.col("id").cast("int").alias("condition_code"))
    out = codes.join(g, "condition_code", "left").na.fill(0, ["n", "observed"])
    total = F.sum("n").over(Window.partitionBy(F.lit(1)))
    return out.select("condition_code", "n", "observed", (F.try_divide("n", total) * 100).alias("pct"))


def class_distribution(df: DataFrame, group: str, code: str = "condition_code") -> DataFrame:
    """group, code, n, pct = n / rows of the group * 100 (NULL group is its own group)."""
    g = df.groupBy(group, code).agg(F.count(F.lit(1)).cast("long").alias("n"))
    total = F.sum("n").over(Window.partitionBy(group))
    return g.select(group, code, "n", (F.col("n") / total * 100).alias("pct"))
