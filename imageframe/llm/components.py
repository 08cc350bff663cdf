"""Distributed connected components on Spark DataFrames."""

from __future__ import annotations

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

from imageframe.llm.frames import materialize
from imageframe.llm.skew import join_lookup, with_group_totals


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest id in its neighbourhood."""
    min_neighbours = edges.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("lowest")
    )
    joined = join_lookup(edges, min_neighbours, ["root"], spread_by="node")
    return joined.select("node", coalesce("lowest", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest id among them."""
    edges = with_group_totals(
        edges, ["node"], F.min("root").alias("lowest"), spread_by="root"
    )
    child = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return edges.select(child.alias("node"), col("lowest").alias("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(posexplode(array("root", "node")).alias("is_leaf", "id"))
    node_stats = endpoints.groupBy("id").agg(
        F.max("is_leaf").alias("is_leaf"), count("*").alias("degree")
    )
    return node_stats.filter((col("is_leaf") == 1) & (col("degree") > 1)).count() == 0


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map every non-root ``node`` to its ``root``, the smallest id in its component.

    Alternates large-star and small-star steps (Kiveris et al. 2014) until the graph is a star
    forest, which takes few iterations even for long chains. Both steps use a partial min
    aggregation and a salted join, so a high-degree node's neighbours are never collected in one
    task. Edges with a null endpoint, self-loops and duplicate edges are ignored.
    """
    edges = edges.filter(col(src_col) != col(dst_col))
    edges = edges.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    while True:
        edges = materialize(_small_star(_large_star(edges)).distinct(), "components")
        if _is_star_forest(edges):
            return edges
