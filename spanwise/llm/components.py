"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, when

from spanwise.functions.columns import explode_rows
from spanwise.operators.lookups import join_on_keys
from spanwise.sources.scratch import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's ``root``, given edges from ``high`` to a smaller ``low``.

    The root is the smallest node in its component and has no output row. The number of iterations
    is logarithmic in practice, and no step collects all of a node's neighbors in one task.
    """
    edges = materialize(input_edges.select("high", "low").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)).distinct())
    return edges.toDF("node", "root")


def _parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("parent"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the smallest node in its neighborhood."""
    joined = join_on_keys(edges, _parents(edges).toDF("low", "parent"), ["low"])
    return joined.select("high", coalesce("parent", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    joined = join_on_keys(edges, _parents(edges), ["high"], "inner")
    high = when(col("low") == col("parent"), col("high")).otherwise(col("low"))
    return joined.select(high.alias("high"), col("parent").alias("low"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with an outgoing edge has no other edges."""
    endpoints = edges.select(
        explode_rows(
            {"node": col("high"), "points": True}, {"node": col("low"), "points": False}
        )
    )
    violates_star = (bool_or("points") & (count("*") > 1)).alias("tangled")
    return endpoints.groupBy("node").agg(violates_star).where("tangled").count() == 0
