"""Column profiles of raw deliveries: one scan each, bounded output.

The numeric profile computes every statistic of every column in a single
aggregate and turns the one wide row into one row per column, instead of a
scan per column.  The categorical profile unpivots and counts with map-side
combining, so a dominant value (usually NULL) costs nothing extra.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def _present(df: DataFrame, cols: list[str]) -> list[str]:
    present = [c for c in cols if c in df.columns]
    missing = [c for c in cols if c not in df.columns]
    if missing:
        log.warning("profile skips absent columns: %s", ", ".join(missing))
    return present


def _value(df: DataFrame, c: str):
    """Column as double with NaN as NULL."""
    v = F.col(c).cast("double")
    return F.when(~F.isnan(v), v)


def profile_numeric(df: DataFrame, cols: list[str]) -> DataFrame:
    """variable, mean, min, max, total_rows, notnull_rows, null_rows, null_pct per present column."""
    cols = _present(df, cols)
    aggs = [F.count(F.lit(1)).alias("_total")]
    for i, c in enumerate(cols):
        v = _value(df, c)
        aggs += [F.avg(v).alias(f"_mean{i}"), F.min(v).alias(f"_min{i}"), F.max(v).alias(f"_max{i}"),
                 F.count(v).alias(f"_nn{i}")]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("variable"), F.col(f"_mean{i}").alias("mean"),
                              F.col(f"_min{i}").alias("min"), F.col(f"_max{i}").alias("max"),
                              F.col(f"_nn{i}").alias("notnull_rows"))
                     for i, c in enumerate(cols)])
    long = wide.select(F.col("_total").alias("total_rows"), F.inline(rows))
    return long.select(
        "variable", "mean", "min", "max",
        F.col("total_rows").cast("long").alias("total_rows"),
        F.col("notnull_rows").cast("long").alias("notnull_rows"),
        (F.col("total_rows") - F.col("notnull_rows")).cast("long").alias("null_rows"),
        (F.try_divide(F.col("total_rows") - F.col("notnull_rows"), F.col("total_rows")) * 100).alias("null_pct"),
    )


def profile_categorical(df: DataFrame, cols: list[str]) -> DataFrame:
    """variable, item, freq, pct: every stored value (NULL is one group) of every present column."""
    cols = _present(df, cols)
    pairs = F.array(*[F.struct(F.lit(c).alias("variable"), F.col(c).cast("string").alias("item"))
                      for c in cols])
    counts = (df.select(F.inline(pairs))
              .groupBy("variable", "item").agg(F.count(F.lit(1)).cast("long").alias("freq")))
    total = F.sum("freq").over(Window.partitionBy("variable"))
    return counts.select("variable", "item", "freq", (F.col("freq") / total * 100).alias("pct"))


def approx_quantiles(df: DataFrame, cols: list[str], probs=(0.25, 0.5, 0.75),
                     accuracy: int = 10000) -> DataFrame:
    """variable, n_values (exact) and approximate quantiles from mergeable sketches.

    The rank error is at most n_values / accuracy; each quantile is a value of the column.
    """
    cols = _present(df, cols)
    aggs = []
    for i, c in enumerate(cols):
        v = _value(df, c)
        aggs += [F.count(v).alias(f"_n{i}"), F.percentile_approx(v, list(probs), accuracy).alias(f"_q{i}")]
    wide = df.agg(*aggs)
    names = [f"q{int(round(p * 100))}" for p in probs]
    rows = F.array(*[F.struct(F.lit(c).alias("variable"), F.col(f"_n{i}").cast("long").alias("n_values"),
                              *[F.col(f"_q{i}")[j].alias(n) for j, n in enumerate(names)])
                     for i, c in enumerate(cols)])
    return wide.select(F.inline(rows))


def approx_distinct_by(df: DataFrame, group: str, key: str, rsd: float = 0.01,
                       count_name: str = "approx_props") -> DataFrame:
    """Per group: exact row count and a HyperLogLog++ estimate of distinct keys."""
    return df.groupBy(group).agg(F.count(F.lit(1)).cast("long").alias("n_rows"),
                                 F.approx_count_distinct(key, rsd).cast("long").alias(count_name))


STATE = "month date, variable string, n_rows long, n_null long, distinct binary, ranks binary"
DISTINCT_BITS = 14  # a standard error of 0.8 %, 16 kB for each column
RANK_SIZE = 800  # a rank error of about 0.4 %


def utc_month(time: str):
    """First day of a timestamp's calendar month in UTC, whatever the session's time zone."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int")), "month")


def delivery_sketches(rows: DataFrame, numeric: list[str], text: list[str], time: str = "load_ts") -> DataFrame:
    """Counts and mergeable sketches of each column for each month's delivery, from one aggregate over the rows."""
    values = {c: _value(rows, c) for c in numeric} | {c: F.col(c).cast("string") for c in text}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, (c, v) in enumerate(values.items()):
        ranks = F.kll_sketch_agg_double(v, F.lit(RANK_SIZE)) if c in numeric else F.lit(None).cast("binary")
        hashed = F.when(v.isNotNull(), F.xxhash64(v))
        aggs += [F.count(v).alias(f"_n{i}"), F.hll_sketch_agg(hashed, F.lit(DISTINCT_BITS)).alias(f"_d{i}"), ranks.alias(f"_r{i}")]
    wide = rows.groupBy(utc_month(time).alias("month")).agg(*aggs)
    return wide.select("month", F.inline(F.array(*[
        F.struct(F.lit(c).alias("variable"), F.col("_rows").alias("n_rows"), (F.col("_rows") - F.col(f"_n{i}")).alias("n_null"),
                 F.col(f"_d{i}").alias("distinct"), F.when(F.col(f"_n{i}") > 0, F.col(f"_r{i}")).alias("ranks"))
        for i, c in enumerate(values)])))


def add_deliveries(known: DataFrame, sketches: DataFrame) -> DataFrame:
    """The profile's state after each new delivery: all rows up to the end of its month.

    ``known`` has the states stored so far; only its last month is used, and earlier deliveries aren't read again.
    """
    last = known.agg(F.max("month")).first()[0]
    rows = sketches if last is None else known.where(F.col("month") == F.lit(last)).unionByName(sketches)
    so_far = Window.partitionBy("variable").orderBy("month")
    states = rows.select("month", "variable", F.sum("n_rows").over(so_far).alias("n_rows"), F.sum("n_null").over(so_far).alias("n_null"),
                         F.hll_union_agg("distinct").over(so_far).alias("distinct"),
                         F.kll_merge_agg_double("ranks").over(so_far).alias("ranks"))
    return states if last is None else states.where(F.col("month") > F.lit(last))


def read_states(states: DataFrame, probs=(0.25, 0.5, 0.75)) -> DataFrame:
    """month, variable, n_rows, n_null, estimated n_distinct and quantiles (NULL for text and for columns without values)."""
    ranked = F.col("ranks").isNotNull() & (F.kll_sketch_get_n_double("ranks") > 0)
    return states.select("month", "variable", "n_rows", "n_null", F.hll_sketch_estimate("distinct").alias("n_distinct"),
                         *[F.when(ranked, F.kll_sketch_get_quantile_double("ranks", F.lit(p))).alias(f"q{round(p * 100)}")
                           for p in probs])
