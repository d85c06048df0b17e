"""Iterative graph algorithms. Edges are directed from ``node`` to ``upstream``.

Each iteration is checkpointed to the shared directory, so query plans stay small and losing an
executor affects only the current iteration.
"""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from loadmark.operators.combine import union_all
from loadmark.operators.skew import lookup_join, salted_join
from loadmark.session import materialize

# Path doubling is used only while the frontier has at most this many paths per edge.
NARROW_FRONTIER = 8


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Return every reachable pair of nodes with the minimum number of ``hops`` between them.

    Uses path doubling: a shortest path of up to twice the known length is a path of exactly that
    length followed by a known path, so a chain of n edges takes log n iterations. In a dense graph
    this would generate many duplicate paths, so paths are extended one edge at a time instead.
    """
    edges, edge_count = _shortest_paths(
        edges.select("node", "upstream", lit(1).alias("hops")), reach=1
    )
    paths = edges
    new_paths = edges
    reach = 1
    frontier_size = edge_count
    while frontier_size:
        suffixes, step = (
            (paths, reach)
            if frontier_size <= NARROW_FRONTIER * edge_count
            else (edges, 1)
        )
        frontier = new_paths.filter(col("hops") == reach).selectExpr(
            "node", "upstream AS via"
        )
        joined_df = salted_join(
            frontier, suffixes.withColumnRenamed("node", "via"), "via", "node"
        )
        extended_df = joined_df.select(
            "node", "upstream", (col("hops") + reach).alias("hops")
        )
        reach += step
        new_paths, frontier_size = _shortest_paths(
            paths.union(extended_df), reach, known=reach - step
        )
        paths = paths.union(new_paths)
    return paths


def min_upstream_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each node's minimum ``label`` over itself and all nodes reachable from it.

    Labels propagate downstream until convergence, so the state is one row per node and the
    transitive closure is never built. Pointer jumping speeds up long chains: each node keeps a
    shortcut to an ancestor, and the distance it covers doubles every iteration.
    """
    edges = materialize(edges.select("node", "upstream").distinct())
    shortcuts = edges.groupBy("node").agg(F.min("upstream").alias("shortcut"))
    state = materialize(
        labels.join(shortcuts, "node", "full").withColumn("improved", lit(True))
    )
    while True:
        state, num_updated = _checkpoint_iteration(
            _propagate_labels(edges, state), col("improved")
        )
        if not num_updated:
            return state.select("node", "label").dropna(subset="label")


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return the nodes of each multi-node component, with its minimum node as ``group``.

    Under any node ordering, nodes in a strongly connected component share the same minimum ancestor
    and minimum descendant, so each iteration removes edges whose endpoints differ in either. A
    component is complete when both minimums are the same node. A random ordering keeps the number
    of iterations logarithmic.
    """
    edges = materialize(
        _trim_dangling_edges(
            edges.select("node", "upstream").filter("node != upstream")
        )
    )
    components = []
    while not (components and edges.isEmpty()):
        min_labels = materialize(
            _min_ancestor_and_descendant(edges, seed=len(components))
        )
        components.append(
            min_labels.filter("above = below").selectExpr("node", "above.node AS root")
        )
        unresolved_df = min_labels.filter("above != below")
        edges = lookup_join(edges, unresolved_df, ["node"], "inner")
        upstream_df = unresolved_df.withColumnRenamed("node", "upstream")
        edges = lookup_join(
            edges, upstream_df, upstream_df.columns, "left_semi"
        ).select("node", "upstream")
        edges = materialize(_trim_dangling_edges(materialize(edges)))
    members = union_all(components)
    groups = members.groupBy("root").agg(
        F.min("node").alias("group"), count("*").alias("size")
    )
    return lookup_join(members, groups.filter("size > 1"), ["root"], "inner").select(
        "node", "group"
    )


def node_depths(edges: DataFrame) -> DataFrame:
    """Return the longest path length from each node with an upstream. The graph must be acyclic.

    Each iteration propagates depths from the nodes whose depth just increased. Pointer jumping
    speeds up long chains: each node keeps a shortcut to an ancestor, and the distance it covers
    doubles every iteration.
    """
    edges = materialize(edges.select("node", "upstream").distinct())
    one = lit(1)
    min_upstream = F.min("upstream").alias("upstream")
    state = edges.groupBy("node").agg(
        min_upstream, one.alias("distance"), one.alias("depth")
    )
    state, num_updated = _checkpoint_iteration(
        state.withColumn("grew", lit(True)), col("grew")
    )
    while num_updated:
        upstream_df = state.select(
            col("node").alias("upstream"), struct("*").alias("above")
        )
        via_edge = lookup_join(
            edges, upstream_df.filter("above.grew"), ["upstream"], "inner"
        )
        via_shortcut = lookup_join(state, upstream_df, ["upstream"]).select(
            "node",
            coalesce("above.upstream", "upstream").alias("upstream"),
            (col("distance") + coalesce("above.distance", lit(0))).alias("distance"),
            "depth",
            (col("above.depth") + col("distance")).alias("offer"),
        )
        messages = union_all(
            [via_shortcut, via_edge.selectExpr("node", "above.depth + 1 AS offer")]
        )
        agg_df = messages.groupBy("node").agg(
            *(F.max(name).alias(name) for name in messages.columns[1:])
        )
        is_deeper = coalesce(col("offer") > col("depth"), lit(False))
        next_state = agg_df.withColumns(
            {"grew": is_deeper, "depth": greatest("depth", "offer")}
        )
        state, num_updated = _checkpoint_iteration(
            next_state.drop("offer"), col("grew")
        )
    return state.select("node", "depth")


def _min_ancestor_and_descendant(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node's minimum ancestor (``above``) and descendant (``below``) by random rank."""

    def tag(name: str, is_upward: bool) -> Column:
        return struct(col(name).alias("name"), lit(is_upward).alias("is_upward"))

    # Process the graph and its reverse together as a single graph.
    upward_edges = edges.select(tag("node", True), tag("upstream", True)).toDF(
        "node", "upstream"
    )
    all_edges = upward_edges.union(
        edges.select(tag("upstream", False), tag("node", False))
    )
    nodes = all_edges.select(
        explode(array("node", "upstream")).alias("node")
    ).distinct()
    name = col("node.name")
    label = struct(xxhash64(name, lit(seed)).alias("draw"), name.alias("node"))
    min_labels = min_upstream_labels(all_edges, nodes.withColumn("label", label))
    is_upward = col("node.is_upward")
    label = col("label")
    agg_exprs = F.max(when(is_upward, label)), F.max(when(~is_upward, label))
    return min_labels.groupBy(name).agg(*agg_exprs).toDF("node", "above", "below")


def _trim_dangling_edges(edges: DataFrame) -> DataFrame:
    """Drop edges with no predecessor or no successor, since they cannot be part of a cycle."""
    nodes_with_in_edges = edges.select(col("upstream").alias("node")).distinct()
    nodes_with_out_edges = edges.select(col("node").alias("upstream")).distinct()
    edges_with_predecessor = lookup_join(
        edges, nodes_with_in_edges, ["node"], "left_semi"
    )
    return lookup_join(
        edges_with_predecessor, nodes_with_out_edges, ["upstream"], "left_semi"
    )


def _shortest_paths(
    paths: DataFrame, reach: int, known: int = 0
) -> tuple[DataFrame, int]:
    """Return shortest paths longer than ``known`` hops and the count with ``reach`` hops."""
    shortest_df = paths.groupBy("node", "upstream").agg(F.min("hops").alias("hops"))
    return _checkpoint_iteration(
        shortest_df.filter(col("hops") > known), col("hops") == reach
    )


def _checkpoint_iteration(df: DataFrame, condition: Column) -> tuple[DataFrame, int]:
    """Materialize an iteration's result, counting rows matching ``condition`` during the write."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, count_if(condition).alias("rows"))
    )
    return materialized_df, observation.get["rows"]


def _propagate_labels(edges: DataFrame, state: DataFrame) -> DataFrame:
    upstream_df = state.toDF(
        *("upstream" if c == "node" else f"{c}_above" for c in state.columns)
    )
    label = col("label")
    upstream_label = col("label_above")
    via_edge = lookup_join(
        edges, upstream_df.filter("improved_above"), ["upstream"], "inner"
    ).select("node", upstream_label)
    shortcuts = state.withColumnRenamed("shortcut", "upstream")
    via_shortcut = lookup_join(shortcuts, upstream_df, ["upstream"]).select(
        "node",
        "label",
        upstream_label,
        coalesce("shortcut_above", "upstream").alias("shortcut"),
    )
    agg_df = (
        via_shortcut.unionByName(via_edge, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            *(F.min(name).alias(name) for name in ("label", "label_above", "shortcut"))
        )
    )
    min_label = least(label, upstream_label)
    return agg_df.select(
        "node",
        min_label.alias("label"),
        "shortcut",
        (~min_label.eqNullSafe(label)).alias("improved"),
    )
