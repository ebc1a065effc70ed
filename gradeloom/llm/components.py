"""Local and distributed connected components."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeloom.execution import materialize_with_size
from gradeloom.operators.joins import LookupTable, join_lookup


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the index pairs, updating ``roots`` in place to each component's smallest index."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``(node, leader)`` for each node of the ``(a, b)`` edges, one leader per component.

    Each round contracts every node into its first neighbour under a random ordering, converging in
    a logarithmic number of rounds (Bögeholz, Brand and Todor, 2020). Each ordering is used for
    two rounds so that star graphs contract fully. Every round is checkpointed, and no task needs
    all edges of a node.
    """

    def normalize_edges(edges: DataFrame) -> tuple[DataFrame, int]:
        canonical = edges.filter("a != b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        return materialize_with_size(canonical.distinct())

    edges, edge_count = normalize_edges(input_edges)
    round_labels = []
    while edge_count:
        hash_sql = f"xxhash64({len(round_labels) // 2}, {{}})".format
        endpoints = edges.selectExpr(
            "explode(array(a, b)) AS node",
            f"if({hash_sql('a')} < {hash_sql('b')}, a, b) AS first",
        )
        leaders = endpoints.groupBy("node").agg(
            F.expr(f"min_by(first, {hash_sql('first')}) AS leader")
        )
        leader_lookup = LookupTable(leaders, ["node"])
        a_labeled = leader_lookup.attach(edges.selectExpr("a AS node", "b"))
        both_labeled = leader_lookup.attach(
            a_labeled.selectExpr("leader AS a", "b AS node")
        )
        edges, edge_count = normalize_edges(both_labeled.selectExpr("a", "leader AS b"))
        round_labels.append(leader_lookup.table)
    labels = (
        round_labels.pop()
        if round_labels
        else edges.selectExpr("a AS node", "b AS leader")
    )
    for previous_labels in reversed(round_labels):
        final_labels = labels.selectExpr("node AS leader", "leader AS final")
        labels = join_lookup(previous_labels, final_labels, ["leader"]).selectExpr(
            "node", "coalesce(final, leader) AS leader"
        )
    return labels
