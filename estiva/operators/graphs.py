"""Graph algorithms built on iterative joins. Each pass is materialized to truncate the lineage."""

from __future__ import annotations

from collections import defaultdict
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode,
    struct,
    when,
)

from estiva.operators.joins import salted_join
from estiva.operators.ordered import add_row_number
from estiva.session import materialize

# A graph that needs more passes than this has deep chains of nodes with multiple parents.
PLAIN_PASSES = 6
NODES_PER_RANGE = 100_000

_MAX_DEPTH = 2**31 - 1


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every non-root node of the undirected edges ``(a, b)``.

    A component's root is its smallest node. Uses the alternating large-star/small-star algorithm
    of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
    increases, and even a chain of n nodes converges in about log(n) passes.
    """
    edges = materialize(
        input_edges.where(col("a") != col("b"))
        .select(greatest("a", "b").alias("node"), least("a", "b").alias("root"))
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "lowest")
    return salted_join(edges, min_neighbours, ["root"], "left").select(
        "node", coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    source_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return (
        salted_join(edges, min_neighbours, ["node"])
        .select(source_node.alias("node"), col("lowest").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root appears in exactly one edge."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("points", "end"))
    return (
        endpoints.groupBy("end")
        .agg(F.max("points").alias("points"), F.count("*").alias("n_edges"))
        .where((col("points") == 1) & (col("n_edges") > 1))
        .isEmpty()
    )


def dependency_depths(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``(node, depth)``, the length of each node's longest ``(node, parent)`` edge path.

    The depth is null for nodes in a cycle and for their descendants.

    Each node tracks lower bounds on its depth: an ``ancestor``'s depth plus ``distance``, or just
    ``distance`` if the ancestor is null. Each pass uses pointer jumping: an ancestor with at most
    one unresolved ancestor of its own is replaced by its bounds. The number of bounds never
    increases, and chains are halved on each pass instead of being traversed edge by edge. Chains
    of nodes with multiple parents can't be halved, so in two of every three later passes each task
    instead resolves the nodes that depend only on resolved nodes and on its own node range.
    """
    null_ancestor = lit(None).cast(nodes.schema["node"].dataType)
    bounds = nodes.select(
        "node", null_ancestor.alias("ancestor"), lit(0).alias("distance")
    ).union(edges.select("node", "parent", lit(1).cast("bigint")).distinct())
    prev_n_resolved, node_ranges = 0, None
    for n_passes in count(1):
        bounds = materialize(bounds)
        state = bounds.groupBy("node").agg(
            F.count("ancestor").alias("n_waiting"),
            F.max(when(isnull("ancestor"), col("distance"))).alias("floor"),
            F.max("ancestor").alias("next"),
            F.max(when(isnotnull("ancestor"), col("distance"))).alias("step"),
        )
        is_resolved = col("n_waiting") == 0
        n_resolved, n_nodes = state.agg(count_if(is_resolved), F.count("*")).first()
        # Every pass resolves a node unless cycles block the rest, so stop once progress stalls.
        if n_resolved in (prev_n_resolved, n_nodes):
            depth = when(is_resolved, col("floor").cast("int"))
            return state.select("node", depth.alias("depth"))
        prev_n_resolved = n_resolved
        if n_passes < PLAIN_PASSES or n_passes % 3 == 2:
            bounds = _skip_ancestors(bounds, state.where(col("n_waiting") <= 1))
            continue
        if node_ranges is None:
            node_ranges = _assign_node_ranges(nodes)
        bounds = (
            _skip_ancestors(bounds, state.where(is_resolved))
            .join(node_ranges, "node")
            .groupBy("range")
            .applyInArrow(_propagate_depths_in_range, bounds.schema)
        )


def _skip_ancestors(bounds: DataFrame, skippable: DataFrame) -> DataFrame:
    def build_bound(ancestor: Column, extra_distance: Column | int) -> Column:
        # Distances in a cycle double on every pass, so cap them to prevent overflow.
        distance = least(col("distance") + extra_distance, lit(_MAX_DEPTH))
        return struct(ancestor.alias("ancestor"), distance.alias("distance"))

    unchanged = array(build_bound(col("ancestor"), 0))
    inherited = array(
        build_bound(lit(None), col("floor")),
        build_bound(col("next"), coalesce("step", "floor")),
    )
    return (
        salted_join(
            bounds,
            skippable.withColumnRenamed("node", "ancestor"),
            ["ancestor"],
            "left",
        )
        .select("node", inline(when(isnull("floor"), unchanged).otherwise(inherited)))
        .groupBy("node", "ancestor")
        .agg(F.max("distance").alias("distance"))
    )


def _assign_node_ranges(nodes: DataFrame) -> DataFrame:
    numbered = add_row_number(nodes.select("node"), ["node"])
    return numbered.select("node", ceil(col("place") / NODES_PER_RANGE).alias("range"))


def _propagate_depths_in_range(table: pa.Table) -> pa.Table:
    """Propagate depths from resolved nodes to their descendants in the same range."""
    table = table.select(["node", "ancestor", "distance"])
    bounds = defaultdict(dict)
    descendants = defaultdict(list)
    for node, ancestor, distance in zip(*table.to_pydict().values()):
        bounds[node][ancestor] = distance
        descendants[ancestor].append(node)
    resolved = [node for node, node_bounds in bounds.items() if len(node_bounds) == 1]
    while resolved:
        ancestor = resolved.pop()
        for node in descendants[ancestor]:
            node_bounds = bounds[node]
            node_bounds[None] = max(
                node_bounds[None], bounds[ancestor][None] + node_bounds.pop(ancestor)
            )
            if len(node_bounds) == 1:
                resolved.append(node)
    rows = [
        (node, *bound)
        for node, node_bounds in bounds.items()
        for bound in node_bounds.items()
    ]
    return pa.table(list(zip(*rows)), schema=table.schema)
