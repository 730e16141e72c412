"""Connected components by randomised contraction, for graphs of any size or topology.

Each iteration merges every node into one of its neighbours, chosen by a hash seeded with the
iteration number, and drops the resulting self-loops. The graph shrinks by a constant factor each
time, so long chains take a logarithmic number of iterations, and no node's adjacency list is ever
collected in one task. See Bögeholz, Brand and Todor, "In-database connected component analysis"
(ICDE 2020).
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.operators.joins import (
    join_matching_nulls,
    compute_salt_counts,
    salted_join,
)
from spendlens.workspace import checkpointed

_ENDPOINT_COLUMNS = ("one", "other")


def with_connected_component(
    nodes: DataFrame, node_col: str, edges: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Add ``component``, the ID of a representative node of each node's connected component.

    ``edges`` has the ``scope`` columns and two non-null node IDs, ``one`` and ``other``. Edges are
    undirected and apply only within their scope. The first iteration merges each ``one`` into an
    ``other``, so star graphs with their hub in ``other`` converge immediately. A hub's edges, and
    the nodes merged into it, are salted across many tasks.
    """
    edges = _deduplicate_edges(edges, scope, F.col("one"), F.col("other"))
    merge_maps = [
        _find_merge_targets(
            edges, scope, F.expr("if(node = one, named_struct('name', other), NULL)")
        )
    ]
    endpoints = _explode_endpoints(edges)
    while not (edges := _contract_edges(edges, merge_maps[-1], scope)).isEmpty():
        candidates = (
            F.struct(
                F.xxhash64(F.lit(len(merge_maps) - 1), endpoint),
                F.col(endpoint).alias("name"),
            )
            for endpoint in _ENDPOINT_COLUMNS
        )
        merge_maps.append(_find_merge_targets(edges, scope, F.least(*candidates)))
        endpoints = endpoints.union(_explode_endpoints(edges))
    composed_map = merge_maps.pop()
    if merge_maps:
        # Only neighbours merge into a node, so a single degree count finds the hot targets of every iteration.
        salts = checkpointed(compute_salt_counts(endpoints, [*scope, "node"]))
        join_salted_by_node = partial(
            salted_join, spread_by=["node"], match_nulls=True, salts=salts
        )
        # Each map is smaller than the previous one, so compose them in reverse and shuffle the nodes only once.
        for merge_map in reversed(merge_maps):
            composed_map = _renamed(
                merge_map, "target", composed_map, scope, join_salted_by_node
            )
    return _renamed(
        nodes.withColumn("component", F.col(node_col)),
        "component",
        composed_map,
        scope,
        join_matching_nulls,
    )


def _explode_endpoints(edges: DataFrame) -> DataFrame:
    return edges.select("*", F.explode(F.array(*_ENDPOINT_COLUMNS)).alias("node"))


def _deduplicate_edges(
    edges: DataFrame, scope: Sequence[str], src: Column, dst: Column
) -> DataFrame:
    non_loop_edges = edges.filter("one <> other").select(
        *scope, src.alias("one"), dst.alias("other")
    )
    return checkpointed(non_loop_edges.distinct()).withColumn(
        "link", F.xxhash64(*_ENDPOINT_COLUMNS)
    )


def _contract_edges(
    edges: DataFrame, merges: DataFrame, scope: Sequence[str]
) -> DataFrame:
    salts = compute_salt_counts(_explode_endpoints(edges), [*scope, "node"])
    join_salted_by_edge = partial(
        salted_join, spread_by=["link"], match_nulls=True, salts=salts
    )
    for endpoint in _ENDPOINT_COLUMNS:
        edges = _renamed(edges, endpoint, merges, scope, join_salted_by_edge)
    return _deduplicate_edges(
        edges, scope, F.least(*_ENDPOINT_COLUMNS), F.greatest(*_ENDPOINT_COLUMNS)
    )


def _find_merge_targets(
    edges: DataFrame, scope: Sequence[str], candidate: Column
) -> DataFrame:
    """Map each ``node`` in ``edges`` to a ``target``: the ``name`` of its minimum ``candidate``, or itself if none."""
    return (
        _explode_endpoints(edges)
        .groupBy(*scope, "node")
        .agg(F.coalesce(F.min(candidate)["name"], "node").alias("target"))
    )


def _renamed(
    rows: DataFrame,
    column: str,
    merges: DataFrame,
    scope: Sequence[str],
    join: Callable,
) -> DataFrame:
    lookup = merges.withColumnRenamed("target", "new_name").withColumnRenamed(
        "node", column
    )
    joined = join(rows, lookup, [*scope, column], how="left")
    return joined.withColumn(column, F.coalesce("new_name", column)).drop("new_name")
