"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations is logarithmic in the component size, even for long chains. No task loads
a whole component: neighbours are reduced by aggregation, and joins are salted on skewed nodes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsift.cluster.workspace import materialize
from claimsift.operators.joins import salted_join


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with its minimum neighbour, if it has a smaller one."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = salted_join(edges, min_neighbours, ["root"], "left", spread="node")
    return joined.select("node", F.coalesce("lowest", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    joined = salted_join(
        edges, _min_neighbours(edges), ["node"], "inner", spread="root"
    )
    child = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(child.alias("node"), F.col("lowest").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has degree 1."""
    nodes = edges.select(F.posexplode(F.array("root", "node")).alias("points", "end"))
    degrees = nodes.groupBy("end").agg(
        F.max("points").alias("points"), F.count("*").alias("degree")
    )
    return degrees.where("points = 1 and degree > 1").count() == 0


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the minimum node in its component.

    Root nodes have no row of their own in the result.
    """
    cols = pairs.columns
    edges = pairs.select(F.greatest(*cols).alias("node"), F.least(*cols).alias("root"))
    edges = materialize(edges.where("node != root"), "edges")
    while not _is_star_forest(edges):
        for step in (_small_star, _large_star):
            edges = materialize(step(edges), "edges")
    return edges
