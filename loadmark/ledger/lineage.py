"""Table-level lineage, derived from the sources recorded for each target's runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    split,
    struct,
    when,
)

from loadmark.ledger.store import COMPLETE, SOURCE_SEPARATOR, get_last_successful_runs
from loadmark.operators.dedupe import last_per_key
from loadmark.operators.graph import (
    transitive_closure,
    strongly_connected_components,
    node_depths,
    min_upstream_labels,
)
from loadmark.operators.skew import lookup_join
from loadmark.session import materialize


def get_lineage_edges(runs: DataFrame) -> DataFrame:
    """Return one edge per target (``node``) and direct source table (``upstream``)."""
    sources = explode(split("sources", SOURCE_SEPARATOR))
    return (
        get_last_successful_runs(runs, "sources")
        .select(col("target_table").alias("node"), sources.alias("upstream"))
        .filter(col("upstream") != "")
    )


def build_lineage(runs: DataFrame) -> DataFrame:
    """Return each target's transitive upstream tables, with ``is_origin`` flagging root sources."""
    paths = transitive_closure(get_lineage_edges(runs))
    derived_tables = (
        paths.select(col("node").alias("upstream"))
        .distinct()
        .withColumn("is_fed", lit(True))
    )
    return lookup_join(paths, derived_tables, ["upstream"]).select(
        col("node").alias("target_table"),
        "upstream",
        "hops",
        col("is_fed").isNull().alias("is_origin"),
    )


def compute_effective_watermarks(runs: DataFrame) -> DataFrame:
    """Return the minimum watermark across each target and its upstream tables.

    ``held_back_by`` names the table with that watermark.
    """
    watermarks = (
        get_last_successful_runs(runs, "data_max_date")
        .select(
            col("target_table").alias("node"), col("data_max_date").alias("own_mark")
        )
        .dropna(subset="own_mark")
    )
    label = struct(col("own_mark").alias("mark"), col("node").alias("holder"))
    min_watermarks = min_upstream_labels(
        get_lineage_edges(runs), watermarks.select("node", label.alias("label"))
    )
    is_own_watermark = col("label.mark") == col("own_mark")
    return watermarks.join(min_watermarks, "node").select(
        col("node").alias("target_table"),
        "own_mark",
        col("label.mark").alias("effective_mark"),
        when(is_own_watermark, col("node"))
        .otherwise(col("label.holder"))
        .alias("held_back_by"),
    )


def compute_run_order(runs: DataFrame) -> DataFrame:
    """Compute the topological load order from the sources and status of each target's latest run.

    Targets in a dependency cycle form a ``run_group`` and share a ``wave`` (topological level).
    ``blocked_by`` is the first other upstream target, by name, whose latest run did not complete.
    """
    run_history = runs.selectExpr(
        "target_table AS node", "etl_runs_key", "status", "sources"
    )
    targets = materialize(last_per_key(run_history, ["node"], ["etl_runs_key"]))
    sources = split("sources", SOURCE_SEPARATOR)
    source_edges = targets.select("node", explode(sources).alias("upstream"))
    target_names = targets.selectExpr("node AS upstream")
    edges = materialize(
        lookup_join(source_edges, target_names, ["upstream"], "left_semi")
    )

    node = col("node")
    failed_node = when(col("status") != COMPLETE, col("node"))
    members = materialize(
        targets.join(strongly_connected_components(edges), "node", "left").select(
            "node",
            "status",
            coalesce("group", "node").alias("group"),
            failed_node.alias("failed"),
            array_contains(sources, node).alias("feeds_itself"),
        )
    )
    with_group_stats = lookup_join(
        members, _summarize_run_groups(members, edges), ["group"]
    )
    other_failed = when(col("first_failed") != node, col("first_failed"))
    return with_group_stats.select(
        node.alias("target_table"),
        col("status").alias("last_status"),
        col("group").alias("run_group"),
        "group_size",
        ((col("group_size") > 1) | col("feeds_itself")).alias("on_cycle"),
        (coalesce("depth", lit(0)) + 1).alias("wave"),
        least("failed_above", coalesce(other_failed, "second_failed")).alias(
            "blocked_by"
        ),
    )


def _summarize_run_groups(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each group's size, depth, first two failed members and first upstream failure."""
    group_stats = members.groupBy("group").agg(
        count("*").alias("group_size"), F.min("failed").alias("first_failed")
    )
    remaining_failures = lookup_join(members, group_stats, ["group"]).filter(
        "failed > first_failed"
    )
    second_failures = remaining_failures.groupBy("group").agg(
        F.min("failed").alias("second_failed")
    )

    upstream_groups = members.selectExpr("node AS upstream", "group AS group_above")
    member_edges = lookup_join(edges, members.select("node", "group"), ["node"])
    group_edges = lookup_join(member_edges, upstream_groups, ["upstream"]).filter(
        "group != group_above"
    )
    group_edges = materialize(
        group_edges.selectExpr("group AS node", "group_above AS upstream")
    )

    failures = group_stats.selectExpr("group AS upstream", "first_failed")
    parent_failures = lookup_join(group_edges, failures, ["upstream"]).groupBy("node")
    upstream_failures = min_upstream_labels(
        group_edges, parent_failures.agg(F.min("first_failed").alias("label"))
    )
    return (
        group_stats.join(second_failures, "group", "left")
        .join(node_depths(group_edges).toDF("group", "depth"), "group", "left")
        .join(upstream_failures.toDF("group", "failed_above"), "group", "left")
    )
