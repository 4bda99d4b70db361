"""Clusters of high or low values among neighbouring hexagon cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A cell itself and the six cells that share an edge with it, in axial coordinates.
NEIGHBOURHOOD = [(0, 0), (1, 0), (-1, 0), (0, 1), (0, -1), (1, -1), (-1, 1)]


def hotspots(cells: DataFrame, value: str, limit: float = 1.96) -> DataFrame:
    """Getis-Ord statistic of each cell of ``cells`` (cell_id, q, r, value) and its neighbours among them.

    Each cell adds its value to its seven receivers, so neighbours meet in one aggregate and not in a join. ``z`` is
    NULL where all values are equal or a neighbourhood is the whole table; a cell without neighbours is in no cluster.
    """
    total = cells.agg(F.count(F.lit(1)).alias("n"), F.avg(value).alias("mean"), F.stddev_pop(value).alias("spread")).first()
    receivers = F.array(*[F.struct((F.col("q") + dq).alias("q"), (F.col("r") + dr).alias("r"),
                                   F.when(F.lit(dq == dr == 0), F.col("cell_id")).alias("cell_id"))
                          for dq, dr in NEIGHBOURHOOD])
    local = (cells.select(F.col(value).alias("_value"), F.inline(receivers)).groupBy("q", "r")
             .agg(F.max("cell_id").alias("cell_id"), F.count(F.lit(1)).alias("n_cells"), F.avg("_value").alias("local_score"))
             .where("cell_id is not null"))
    k, n = F.col("n_cells"), F.lit(total["n"])
    error = F.lit(total["spread"]) * F.sqrt(k * F.try_divide(n - k, n - 1))
    z = F.try_divide(k * (F.col("local_score") - F.lit(total["mean"])), error)
    return local.withColumn("z", z).select(
        "cell_id", "n_cells", "local_score", "z",
        F.when((k > 1) & (F.col("z") >= limit), "good").when((k > 1) & (F.col("z") <= -limit), "poor")
        .otherwise("none").alias("cluster"))
