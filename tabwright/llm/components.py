"""Connected components by alternating large-star and small-star steps (Kiveris et al. 2014).

Both steps are written as a minimum per node and a join, so no node's neighbours are ever gathered in a list. Every
round is written to the shared folder, which keeps plans short and survives the loss of executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from tabwright.llm.corpus import settle
from tabwright.session import new_scratch_dir, scratch_space


def _min_neighbours(edges: DataFrame, node: str) -> DataFrame:
    """Written out, so that both sides of the next join are plain shuffles and a hub's partition can be split."""
    return settle(
        edges.groupBy(col("high").alias(node)).agg(F.min("low").alias("least"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Hand each node's larger neighbours to its least neighbour."""
    moved = edges.join(_min_neighbours(edges, "low"), "low", "left")
    return moved.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Hand each node and its smaller neighbours to the least of them."""
    moved = edges.join(_min_neighbours(edges, "high"), "high")
    high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return moved.select(high.alias("high"), col("least").alias("low")).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Whether every node that has an edge downwards has no other edge."""
    ends = edges.selectExpr("stack(2, high, true, low, false) AS (node, points_down)")
    is_inner = bool_or("points_down") & (count("*") > 1)
    return (
        ends.groupBy("node")
        .agg(is_inner.alias("is_inner"))
        .filter("is_inner")
        .isEmpty()
    )


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for a table of two integer columns. The root is the component's least node and has no row itself."""
    ends = greatest(*links.columns).alias("high"), least(*links.columns).alias("low")
    edges = settle(links.select(*ends).filter("high > low").distinct())
    while not _has_converged(edges):
        folder = new_scratch_dir(links.sparkSession, "edges")
        with scratch_space(links.sparkSession):
            edges = settle(_small_star(settle(_large_star(edges))), folder)
    return edges.toDF("node", "root")
