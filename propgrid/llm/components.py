"""Connected components of a large undirected graph by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propgrid.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` (a, b) to one row (node, component) for each linked node.

    Each round maps every node to its smallest neighbour, or itself, and replaces links by links between the images.
    The graph shrinks by a constant factor each round, a star in one round, until no link is left; the maps are then
    composed. No step gathers a node's neighbours.
    """
    maps: list[DataFrame] = []
    edges = stored(links.where("a <> b").select("a", "b").distinct(), "component-links")
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hook = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
                      .select("node", F.least("node", "low").alias("component")), "component-map")
        maps.append(hook)
        at_a = hook.select(F.col("node").alias("a"), F.col("component").alias("to_a"))
        at_b = hook.select(F.col("node").alias("b"), F.col("component").alias("to_b"))
        edges = stored(edges.join(at_a, "a").join(at_b, "b").where("to_a <> to_b")
                       .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(),
                       "component-links")
    if not maps:
        return links.select(F.col("a").alias("node"), F.col("a").alias("component")).where("false")
    result = maps[0]
    for hook in maps[1:]:
        further = hook.select(F.col("node").alias("component"), F.col("component").alias("next"))
        result = result.join(further, "component", "left").select("node", F.coalesce("next", "component")
                                                                  .alias("component"))
    return stored(result, "components") if len(maps) > 1 else result
