"""Graph algorithms that converge in far fewer iterations than the length of the longest path.

Each iteration replaces the previous one in the shared checkpoint directory, so losing an executor
costs at most one iteration.
"""

from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlake.functions.numbers import total
from campaignlake.operators.joins import lookup_join
from campaignlake.storage.scratch import (
    can_broadcast,
    materialize,
    replace_materialized,
)

# Maximum ratio of an iteration's join output to the number of known paths before the stride is reduced.
MAX_JOIN_GROWTH = 8


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return (node, component) for a two-column undirected edge list, labelling components by their minimum node.

    Minimum nodes and isolated nodes are omitted. Implements the alternating large-star and
    small-star algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    """
    src, dst = input_edges.columns
    edges = input_edges.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    edges = materialize(edges.filter(F.col("high") != F.col("low")).distinct())
    while not _is_star_forest(edges):
        # The minimum-neighbour lookup is no larger than the edge list, so it can be broadcast if the edges can.
        join_hint = (
            F.broadcast if can_broadcast(edges) else lambda neighbours: neighbours
        )
        edges = replace_materialized(
            edges, _small_star(_large_star(edges, join_hint), join_hint)
        )
    return edges.toDF("node", "component")


def shortest_path_lengths(edges: DataFrame) -> DataFrame:
    """Return (source, target, hops) for each reachable pair of distinct nodes in a two-column directed edge list.

    Once all paths of up to n hops are known, each longer shortest path of up to 2n hops consists of
    a path of exactly n hops followed by a known path, so each iteration can double the depth covered.
    """
    distinct_edges = (
        edges.toDF("source", "target")
        .filter(F.col("source") != F.col("target"))
        .distinct()
    )
    paths = materialize(distinct_edges.withColumn("hops", F.lit(1)))
    depth = 1
    while True:
        frontier = paths.filter(F.col("hops") == depth).select(
            "source", F.col("target").alias("via")
        )
        outgoing_paths = paths.withColumnRenamed("source", "via")
        stride = min(_choose_stride(frontier, outgoing_paths), depth)
        if not stride:
            return paths
        joined = lookup_join(
            frontier, outgoing_paths.filter(F.col("hops") <= stride), ["via"], "inner"
        )
        extended_paths = joined.select(
            "source", "target", (F.col("hops") + depth).alias("hops")
        )
        candidates = paths.unionByName(
            extended_paths.filter(F.col("source") != F.col("target"))
        )
        paths = replace_materialized(
            paths,
            candidates.groupBy("source", "target").agg(F.min("hops").alias("hops")),
        )
        depth += stride


def _choose_stride(frontier: DataFrame, outgoing_paths: DataFrame) -> int:
    """Return the number of hops to extend the frontier by, or 0 if it cannot be extended.

    Path doubling is cheap on a chain, but on a dense graph it reaches each pair through many routes.
    The stride is therefore the largest power of two that keeps the join within ``MAX_JOIN_GROWTH``.
    """
    path_counts = (
        outgoing_paths.groupBy("via", F.ceil(F.log2("hops")).alias("power"))
        .agg(F.count("*").alias("leaving"))
        .join(
            frontier.groupBy("via").agg(F.count("*").alias("arriving")), "via", "left"
        )
        .groupBy("power")
        .agg(
            F.sum("leaving").alias("known"),
            total(F.col("leaving") * F.col("arriving")).alias("joined"),
        )
    )
    # Safe to collect: there is only one row per power of two.
    buckets = sorted(path_counts.collect())
    max_join_rows = MAX_JOIN_GROWTH * sum(bucket.known for bucket in buckets)
    join_sizes = list(accumulate(bucket.joined for bucket in buckets))
    valid_strides = [
        2**bucket.power
        for bucket, size in zip(buckets, join_sizes, strict=True)
        if size <= max_join_rows
    ]
    return max(valid_strides, default=1) if any(join_sizes) else 0


def _get_min_neighbours(edges: DataFrame, node_alias: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_alias)).agg(
        F.min(edges["low"]).alias("least")
    )


def _large_star(
    edges: DataFrame, join_hint: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    joined = lookup_join(edges, join_hint(_get_min_neighbours(edges, "low")), ["low"])
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(
    edges: DataFrame, join_hint: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    joined = lookup_join(edges, join_hint(_get_min_neighbours(edges, "high")), ["high"])
    high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    return joined.select(high.alias("high"), F.col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("degree")
    )
    return degrees.filter((F.col("is_high") == 1) & (F.col("degree") > 1)).isEmpty()
