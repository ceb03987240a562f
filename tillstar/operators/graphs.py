"""Graph operators for hierarchies and connected components, with iteration counts logarithmic in depth.

Each iteration is checkpointed to scratch storage, which truncates lineage and lets it be retried on its own.
No operator enumerates all node pairs of a tree or component, and all joins tolerate skew from a high-degree node.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import cycle

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    least,
    lit,
    struct,
    try_add,
    try_sum,
    when,
)

from tillstar.operators.joins import balanced_join
from tillstar.storage.scratch import materialize


def find_roots(nodes: DataFrame) -> DataFrame:
    """Add `root` and `depth` to rows of (`id`, `parent`) with unique ids.

    A node whose parent is not among the nodes is a root. Both columns are null for a node that is on
    a cycle or leads into one. Uses pointer jumping: each iteration doubles the distance traversed.
    """
    parents_df = nodes.select(col("id").alias("parent"), lit(1).alias("depth"))
    has_parent = col("depth").isNotNull()
    initial_df = _look_up(nodes, parents_df, "parent", "id").select(
        "id",
        "parent",
        when(has_parent, col("parent")).otherwise(col("id")).alias("root"),
        coalesce("depth", lit(0)).alias("depth"),
        (~has_parent).alias("arrived"),
    )
    progress_conditions = {"arrived": col("arrived"), "climbing": ~col("arrived")}
    current_df, counts = _checkpoint_iteration(initial_df, **progress_conditions)
    resolved_dfs = []
    # If any unresolved node can reach a root, the one nearest to it is resolved in the next iteration.
    while counts["arrived"] and counts["climbing"]:
        ancestors_df = _union([*resolved_dfs, current_df]).selectExpr(
            "id AS root", "root AS next_root", "depth AS further", "arrived"
        )
        unresolved_df = current_df.where("NOT arrived").drop("arrived")
        advanced_df = _look_up(unresolved_df, ancestors_df, "root", "id").selectExpr(
            "id", "parent", "next_root AS root", "depth + further AS depth", "arrived"
        )
        resolved_dfs.append(current_df.where("arrived"))
        current_df, counts = _checkpoint_iteration(advanced_df, **progress_conditions)
    return _union([*resolved_dfs, current_df]).selectExpr(
        "id",
        "parent",
        "if(arrived, root, NULL) AS root",
        "if(arrived, depth, NULL) AS depth",
    )


def compute_subtree_totals(nodes: DataFrame, value_columns: Sequence[str]) -> DataFrame:
    """Sum each value column over every node's subtree, given rows of (`id`, `parent`, values) with unique ids.

    A subtree is a node and all nodes that reach it by following parents, so the nodes of a cycle
    share one. Returns `id`, the value columns, which must not be null, and a `tree_` column for each.

    After iteration k, a node holds the total of its descendants less than 2^k levels below and points
    to the ancestor 2^k levels up. Propagating the total to that ancestor doubles both distances.
    """
    total_columns = [f"tree_{column}" for column in value_columns]
    initial_df = nodes.select(
        "id", col("parent").alias("target"), col("id").alias("lowest"), *value_columns
    )
    active_df = materialize(
        initial_df.withColumns(dict(zip(total_columns, map(col, value_columns)))),
        "graph",
    )
    is_resolved = col("target").isNull() & ~col("reached")
    resolved_dfs, prev_reached_count = [], None
    while True:
        current_df, counts = _checkpoint_iteration(
            _propagate_totals(active_df, value_columns, total_columns),
            pointing=col("target").isNotNull(),
            reached=col("reached"),
            relabelled=col("reached") & col("relabelled"),
        )
        resolved_dfs.append(current_df.where(is_resolved))
        active_df = current_df.where(~is_resolved)
        # The number of nodes with incoming pointers decreases each iteration until only cycles remain.
        only_cycles_remain = (
            counts["reached"] == prev_reached_count and not counts["relabelled"]
        )
        if only_cycles_remain or not counts["pointing"]:
            break
        prev_reached_count = counts["reached"]
    if counts["pointing"]:
        active_df = _resolve_cycles(active_df, value_columns, total_columns)
    return _union(
        [
            df.select("id", *value_columns, *total_columns)
            for df in (*resolved_dfs, active_df)
        ]
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (`id`, `component`) for the nodes in edges (`a`, `b`), labelling each component by its minimum id.

    The minimum node itself is omitted. This alternates the large-star and small-star steps of Kiveris
    et al., "Connected Components in MapReduce and Beyond" (2014), which never add edges.
    """
    oriented_edges = edges.where("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    links = materialize(oriented_edges.distinct(), "graph")
    unchanged_iterations = 0
    for step in cycle((_small_star, _large_star)):
        lowest_neighbours = links.groupBy("high").agg(F.min("low").alias("lowest"))
        updated_edges = step(links, lowest_neighbours)
        deduplicated_edges = updated_edges.groupBy("high", "low").agg(
            bool_or("moved").alias("moved")
        )
        links, counts = _checkpoint_iteration(deduplicated_edges, moved=col("moved"))
        unchanged_iterations = 0 if counts["moved"] else unchanged_iterations + 1
        if unchanged_iterations == 2:
            return links.selectExpr("high AS id", "low AS component")


def _large_star(links: DataFrame, lowest_neighbours: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's lowest neighbour, if it has a lower one."""
    neighbours_by_low = lowest_neighbours.withColumnRenamed("high", "low")
    return _look_up(links, neighbours_by_low, "low", "high").selectExpr(
        "high", "coalesce(lowest, low) AS low", "lowest IS NOT NULL AS moved"
    )


def _small_star(links: DataFrame, lowest_neighbours: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to its lowest neighbour."""
    return _look_up(links, lowest_neighbours, "high", "low").selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low", "low != lowest AS moved"
    )


def _propagate_totals(
    active_df: DataFrame, value_columns: Sequence[str], total_columns: Sequence[str]
) -> DataFrame:
    """Run one pointer-jumping iteration, also tracking the `lowest` id on each path to label cycles.

    Totals accumulate repeatedly within a cycle and may overflow; `_resolve_cycles` replaces them.
    """
    incoming_df = (
        active_df.where("target IS NOT NULL")
        .groupBy(col("target").alias("id"))
        .agg(
            struct(*(try_sum(total).alias(total) for total in total_columns)).alias(
                "handed"
            )
        )
    )
    ancestors_df = active_df.selectExpr(
        "id AS target", "target AS next_target", "lowest AS loop"
    )
    advanced_df = _look_up(active_df.drop("loop"), ancestors_df, "target", "id")
    dtypes = dict(active_df.dtypes)
    has_incoming = col("handed").isNotNull()
    updated_totals = (
        when(has_incoming, try_add(total, f"handed.{total}").try_cast(dtypes[total]))
        .otherwise(col(total))
        .alias(total)
        for total in total_columns
    )
    return advanced_df.join(incoming_df, "id", "left").select(
        "id",
        col("next_target").alias("target"),
        least("lowest", "loop").alias("lowest"),
        "loop",
        (col("loop") < col("lowest")).alias("relabelled"),
        has_incoming.alias("reached"),
        *value_columns,
        *updated_totals,
    )


def _resolve_cycles(
    active_df: DataFrame, value_columns: Sequence[str], total_columns: Sequence[str]
) -> DataFrame:
    """Set each cycle node's totals to the sums over all nodes that are on that cycle or lead into it."""
    sums = struct(
        *(
            F.sum(value).alias(total)
            for value, total in zip(value_columns, total_columns)
        )
    )
    cycle_totals_df = active_df.groupBy("loop").agg(sums.alias("whole"))
    dtypes = dict(active_df.dtypes)
    updated_totals = {
        total: when(col("reached"), col("whole")[total].cast(dtypes[total])).otherwise(
            col(total)
        )
        for total in total_columns
    }
    return _look_up(active_df, cycle_totals_df, "loop", "id").withColumns(
        updated_totals
    )


def _look_up(
    rows: DataFrame, nodes: DataFrame, join_key: str, spread_by: str
) -> DataFrame:
    """Left-join `rows` to `nodes`, which must be unique on `join_key`, handling skewed keys in `rows`."""
    return balanced_join(rows, nodes, join_key, "left", [spread_by], unique="right")


def _checkpoint_iteration(
    rows: DataFrame, **conditions: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize one iteration, counting the rows that match each condition during the write."""
    observation = Observation()
    count_exprs = [
        count_if(condition).alias(name) for name, condition in conditions.items()
    ]
    return (
        materialize(rows.observe(observation, *count_exprs), "graph"),
        observation.get,
    )


def _union(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
