"""Connected components by alternating large-star and small-star steps.

Follows Kiveris et al., "Connected components in MapReduce and beyond" (2014). Convergence usually
takes O(log n) rounds. Neither step increases the edge count, and both salt high-degree nodes.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from screenreach.operators.joins import salted_join
from screenreach.session import materialise


def _find_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's children to its minimum parent."""
    grandparents = _find_min_parents(edges).withColumnRenamed("node", "parent")
    joined = salted_join(edges, grandparents, "parent", ["node"])
    return joined.select("node", coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    joined = salted_join(edges, _find_min_parents(edges), "node", ["parent"])
    child = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    return joined.select(child.alias("node"), col("lowest").alias("parent"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has degree 1."""
    nodes = edges.select(posexplode(array("parent", "node")).alias("is_child", "end"))
    stats = nodes.groupBy("end").agg(
        F.max("is_child").alias("is_child"), count("*").alias("uses")
    )
    return stats.filter("is_child = 1 AND uses > 1").count() == 0


def connected_components(pairs: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column edge list with its minimum reachable id (``component``).

    The minimum node of each component is omitted. Self-loops and edges with a null are ignored.
    """
    endpoints = greatest(*pairs.columns).alias("node"), least(*pairs.columns).alias(
        "parent"
    )
    edges = materialise(pairs.select(*endpoints).filter("node != parent").distinct())
    steps = cycle([_small_star, _large_star])
    while not _is_star_forest(edges):
        edges = materialise(next(steps)(edges).distinct())
    return edges.withColumnRenamed("parent", "component")
