"""Connected components by randomised contraction (Boegeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyguard.operators.joins import lookup_join
from tallyguard.runtime.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges (``a``, ``b``) with its ``component``, a member node's id.

    Each iteration merges every node into the neighbour with the lowest hash, itself included, and
    drops the resulting self-loops. Reseeding the hash each time shrinks the graph by a constant
    factor in expectation, so even long chains converge in O(log n) iterations. No step collects
    adjacency lists, so high-degree nodes are safe.
    """
    mappings = []
    edges = materialize(edges)
    while not mappings or not edges.isEmpty():
        merge_targets = materialize(_find_merge_targets(edges, seed=len(mappings)))
        edges = materialize(_contract_edges(edges, merge_targets))
        mappings.append(merge_targets)

    labels = mappings.pop()
    for merge_targets in reversed(mappings):
        final_labels = labels.select(
            F.col("node").alias("component"), F.col("component").alias("final")
        )
        labels = lookup_join(merge_targets, final_labels, ["component"]).select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return labels


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    def rank_node(endpoint: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("rank"),
            F.col(endpoint).alias("node"),
        )

    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(rank_node("a"), rank_node("b")).alias("best"),
    )
    return candidates.groupBy("node").agg(F.min("best")["node"].alias("component"))


def _contract_edges(edges: DataFrame, merge_targets: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = lookup_join(
            edges, merge_targets.toDF(endpoint, f"merged_{endpoint}"), [endpoint]
        )
    endpoints = ("merged_a", "merged_b")
    return (
        edges.select(F.least(*endpoints).alias("a"), F.greatest(*endpoints).alias("b"))
        .filter(F.col("a") != F.col("b"))
        .distinct()
    )
