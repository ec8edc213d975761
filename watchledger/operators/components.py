"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from watchledger.operators.skew import lookup
from watchledger.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the connected components of an undirected graph with edge columns ``a`` and ``b``.

    Returns ``node`` and ``component`` for every node that has a neighbour other than itself.
    ``component`` is a representative node of the component.

    In each iteration, every node merges into the member of its neighbourhood with the lowest hash.
    This removes a constant fraction of the nodes in expectation, so chains need a logarithmic
    number of iterations. Neighbourhoods are only aggregated, so high-degree nodes cause no skew.
    """
    merge_history = []
    edges = _deduplicate_edges(edges)
    while not edges.isEmpty():
        merge_targets = _choose_merge_targets(edges, salt=len(merge_history))
        merge_history.append(merge_targets)
        edges = _deduplicate_edges(
            edges.transform(lookup, merge_targets.toDF("a", "new_a"), ["a"])
            .transform(lookup, merge_targets.toDF("b", "new_b"), ["b"])
            .selectExpr("new_a as a", "new_b as b")
        )

    labels = merge_history.pop() if merge_history else edges.toDF("node", "component")
    for merge_targets in reversed(merge_history):
        labels = lookup(
            merge_targets, labels.toDF("component", "merged_into"), ["component"]
        ).selectExpr("node", "coalesce(merged_into, component) as component")
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.filter("a != b").selectExpr(
        "least(a, b) as a", "greatest(a, b) as b"
    )
    return materialize(canonical_edges.distinct())


def _choose_merge_targets(edges: DataFrame, salt: int) -> DataFrame:
    min_hash_endpoint = f"if(xxhash64({salt}, a) <= xxhash64({salt}, b), a, b)"
    return (
        edges.selectExpr(
            "explode(array(a, b)) as node", f"{min_hash_endpoint} as target"
        )
        .groupBy("node")
        .agg(expr(f"min(struct(xxhash64({salt}, target), target)).target as component"))
    )
