"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from presstone.operators.joins import salted_join
from presstone.sources.scratch import stage, staged


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node in its connected component.

    ``edges`` has columns ``high`` and ``low``, with ``low < high``. The number of iterations is
    logarithmic in component size, and high-degree nodes are spread across tasks by salting.
    """
    edges = stage(edges.select("high", "low").distinct())
    while not _is_star_forest(edges):
        with staged(_large_star(edges)) as large_star_edges:
            edges = stage(_small_star(large_star_edges))
    return edges.select(col("high").alias("node"), col("low").alias("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("n")
    )
    return degrees.filter((col("is_high") == 1) & (col("n") > 1)).count() == 0


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    new_low = coalesce("lowest", "low").alias("low")
    return (
        salted_join(edges, min_neighbours, "low", "left")
        .select("high", new_low)
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    joined = salted_join(edges, _find_min_neighbours(edges), "high")
    return joined.select(new_high.alias("high"), col("lowest").alias("low")).distinct()
