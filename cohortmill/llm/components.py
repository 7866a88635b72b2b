"""Distributed connected components, computed without collecting the graph to the driver."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmill.llm.corpus import stored
from cohortmill.operators.joins import skew_aware_join


def find_component_roots(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Return ``node, root`` for each non-root node, where ``root`` is the smallest node in its component.

    Alternates large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014)
    until every component is a star. The edge count never grows, and a long chain converges in a logarithmic number of
    steps. Each step is materialized, so losing an executor only recomputes part of one step. Self-loops and edges
    with a null endpoint are ignored.
    """
    parent_edges = stored(_orient_edges(edges, F.col(src), F.col(dst)))
    while not _is_star_forest(parent_edges):
        parent_edges = stored(_small_star(stored(_large_star(parent_edges))))
    return parent_edges.withColumnRenamed("parent", "root")


def _orient_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    endpoints = F.greatest(src, dst).alias("node"), F.least(src, dst).alias("parent")
    return edges.where(src != dst).select(*endpoints).distinct()


def _min_parents(edges: DataFrame, join_key: str) -> DataFrame:
    return stored(
        edges.groupBy("node")
        .agg(F.min("parent").alias("lowest"))
        .withColumnRenamed("node", join_key)
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = skew_aware_join(
        edges, _min_parents(edges, "parent"), ["parent"], "left"
    )
    return joined_df.select("node", F.coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    joined_df = skew_aware_join(edges, _min_parents(edges, "node"), ["node"])
    src = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return _orient_edges(joined_df, src, F.col("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one edge."""
    endpoints_df = edges.select(
        F.posexplode(F.array("node", "parent")).alias("side", "end")
    )
    has_extra_edges = F.bool_or(F.col("side") == 0) & (F.count("*") > 1)
    return (
        endpoints_df.groupBy("end")
        .agg(has_extra_edges.alias("tangled"))
        .where("tangled")
        .isEmpty()
    )
