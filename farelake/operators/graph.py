"""Graph algorithms implemented as iterative joins. Each runs to convergence with no iteration limit.

Every iteration checkpoints to shared storage, which truncates lineage and survives executor loss,
and deletes the previous checkpoint. Minima are computed by aggregation and Spark splits skewed
joins on high-degree nodes, so a node's edges do not have to fit in one task.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    struct,
    when,
)

from farelake.sources.scratch import Scratch, materialize


def propagate_min_labels(
    seeds: DataFrame, edges: DataFrame, scope: Sequence[str], label_expr: Column
) -> DataFrame:
    """Compute each node's minimum label over all paths, for many independent graphs at once.

    `scope` lists the columns that identify a graph. `seeds` has node and label, and `edges` has
    node and target. `label_expr` computes a target's label from `label` and the edge's columns, or
    null if the edge cannot be traversed. It must be monotonic: a lower label must never give a
    worse result. Uses Bellman-Ford, relaxing only edges from nodes that have just improved.

    Whenever at least half of the remaining graphs have converged, their labels and edges are
    removed from the working set. An iteration thus reads at most twice the number of active graphs.
    """
    key = [*scope, "node"]
    # False sorts first, so a tie with the current label does not count as an improvement.
    min_label = F.min(struct("label", "improved")).alias("lowest")
    labels = candidates = seeds.select(*key, "label", lit(True).alias("improved"))
    converged = []
    with Scratch() as scratch:
        while True:
            updated_labels = (
                candidates.groupBy(*key).agg(min_label).select(*key, "lowest.*")
            )
            labels = _next_pass(labels, updated_labels, scratch)
            graphs = labels.groupBy(*scope).agg(bool_or("improved").alias("changing"))
            n_active, n_graphs = graphs.agg(count_if("changing"), count("*")).first()
            if not n_active:
                return materialize(
                    reduce(DataFrame.unionByName, converged, labels).drop("improved")
                )
            current_labels = labels.withColumn("improved", lit(False))
            if 2 * n_active <= n_graphs:
                active_graphs = graphs.filter("changing")
                converged.append(
                    scratch.materialize(
                        current_labels.join(active_graphs, [*scope], "left_anti")
                    )
                )
                current_labels = current_labels.join(
                    active_graphs, [*scope], "left_semi"
                )
                edges = _next_pass(
                    edges, edges.join(active_graphs, [*scope], "left_semi"), scratch
                )
            frontier_edges = labels.filter("improved").join(edges, key)
            messages = frontier_edges.select(
                *scope,
                col("target").alias("node"),
                label_expr.alias("label"),
                "improved"
            )
            candidates = current_labels.unionByName(
                messages.filter(col("label").isNotNull())
            )


def _next_pass(old: DataFrame, new: DataFrame, scratch: Scratch) -> DataFrame:
    materialized = scratch.materialize(new)
    scratch.release(old)
    return materialized


def _orient_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    endpoints = greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias(
        "parent"
    )
    return edges.select(*endpoints).distinct()


def _find_min_parents(edges: DataFrame, scratch: Scratch) -> DataFrame:
    return scratch.materialize(
        edges.groupBy("node").agg(F.min("parent").alias("lowest"))
    )


def _large_star(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Reconnect each node to its parent's minimum parent, if there is one."""
    grandparents = _find_min_parents(edges, scratch).withColumnRenamed("node", "parent")
    joined = edges.join(grandparents, "parent", "left")
    return joined.select("node", coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Connect each node and all its other parents to its minimum parent."""
    member = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    joined = edges.join(_find_min_parents(edges, scratch), "node")
    return _orient_edges(joined.withColumn("member", member), "member", "lowest")


def _are_stars(edges: DataFrame) -> bool:
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("is_child", "member")
    )
    degrees = endpoints.groupBy("member").agg(
        F.sum("is_child").alias("up"), count("*").alias("links")
    )
    return degrees.filter((col("up") > 0) & (col("links") > 1)).isEmpty()


def connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str, scratch: Scratch
) -> DataFrame:
    """Return each `node` with its `component`, the smallest node in its connected component.

    Uses the alternating large-star and small-star algorithm of Kiveris et al. (2014), whose iteration
    count is logarithmic in path length. The result is valid only for the lifetime of `scratch`.
    """
    oriented_edges = scratch.materialize(_orient_edges(input_edges, src_col, dst_col))
    edges = oriented_edges.filter(col("node") != col("parent"))
    while not _are_stars(edges):
        with Scratch() as iteration_scratch:
            contracted = _small_star(
                _large_star(edges, iteration_scratch), iteration_scratch
            )
            edges = _next_pass(edges, contracted, scratch)
    nodes = oriented_edges.select(explode(array("node", "parent")).alias("node"))
    edges_with_self_loops = edges.unionByName(nodes.withColumn("parent", col("node")))
    return edges_with_self_loops.groupBy("node").agg(F.min("parent").alias("component"))
