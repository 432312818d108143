"""Connected components of a graph.

Uses randomized contraction, following Bögeholz, Brand and Todor, "In-database connected component
analysis" (ICDE 2020): every node merges into its lowest-ranking neighbour until no edges remain. Random
ranks shrink any graph, including long chains, by a constant factor per iteration, so the number of
iterations is logarithmic and their total cost is a small multiple of the first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guildhall.sources.scratch import Scratch


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Label each `node` of the undirected edges (`node`, `neighbour`) with a representative of its `component`."""
    edges = scratch.keep(edges)
    merges = []
    while not edges.isEmpty():
        # Use each seed for two iterations: the first gives a high-degree node the lowest rank in its
        # neighbourhood, and the second merges all its neighbours into it.
        merges.append(scratch.keep(_merge_targets(edges, seed=len(merges) // 2)))
        edges = scratch.keep(_contract(edges, merges[-1]))
    if not merges:
        return edges.toDF("node", "component")

    labels = merges.pop()
    for merge in reversed(merges):
        final_labels = labels.toDF("component", "final")
        joined = merge.join(final_labels, "component", "left")
        labels = joined.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return scratch.keep(labels)


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-ranking node among itself and its neighbours. Seed 0 ranks by id."""
    ranked_endpoints = [
        F.struct(
            (F.xxhash64(column, F.lit(seed)) if seed else F.col(column)).alias("rank"),
            F.col(column).alias("id"),
        )
        for column in ("node", "neighbour")
    ]
    return (
        edges.select(
            F.least(*ranked_endpoints).alias("lower"),
            F.explode(F.array("node", "neighbour")).alias("end"),
        )
        .groupBy(F.col("end").alias("node"))
        .agg(F.min_by("lower.id", "lower.rank").alias("component"))
    )


def _contract(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Replace each endpoint with its merge target, dropping self-loops and duplicate edges."""
    return (
        edges.join(targets.toDF("node", "one"), "node")
        .join(targets.toDF("neighbour", "other"), "neighbour")
        .filter(F.col("one") != F.col("other"))
        .select(
            F.greatest("one", "other").alias("node"),
            F.least("one", "other").alias("neighbour"),
        )
        .distinct()
    )
