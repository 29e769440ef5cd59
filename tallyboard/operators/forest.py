"""Traverse parent-child hierarchies of any depth, including dangling references and cycles.

Both operators take one row per node with the columns ``id`` and ``parent``. Most nodes are leaves,
which are resolved in a single step. For the rest, each iteration of pointer jumping quadruples the
distance a pointer covers, so a chain of a thousand edges takes about five iterations and a chain of
a million about ten. Resolved nodes are excluded from later iterations, and the transitive closure
is never built.

Both use the same termination condition. The nodes reached by an iteration's last hop are a subset
of those reached by the previous hop. If the two sets are the same size, jumping only permutes them,
so they are exactly the nodes in cycles and every other path is resolved.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    least,
    lit,
    nvl2,
    posexplode,
    when,
)

from tallyboard.operators.joins import join_on_keys, drop_null_keys
from tallyboard.sources.scratch import materialize

ROOTED = "rooted"
ORPHANED = "orphaned"
IN_CYCLE = "in_loop"
BELOW_CYCLE = "below_loop"


def find_roots(nodes: DataFrame) -> DataFrame:
    """Return each node's ``outcome``, topmost ancestor ``root_id`` and ``depth`` below it.

    The outcome is ``rooted`` if the ancestor path ends at a node without a parent, and ``orphaned``
    if it ends at one whose parent does not exist. It is ``in_loop`` if the path returns to the node
    and ``below_loop`` if it enters a cycle elsewhere; these two have a null root and depth.
    """
    parents, leaves = _split_parents_and_leaves(nodes.select("id", "parent"))
    resolved_parents = _find_roots_by_pointer_jumping(parents)
    outcome = (
        when(isnull("parent"), ROOTED)
        .when(isnull("outcome"), ORPHANED)
        .when(col("outcome") == IN_CYCLE, BELOW_CYCLE)
        .otherwise(col("outcome"))
    )
    joined_leaves = join_on_keys(
        leaves, resolved_parents, ["parent"], "left", ["id"], salted=True
    )
    root = nvl2("outcome", "root_id", "id")
    depth = nvl2("outcome", col("depth") + 1, lit(0))
    return resolved_parents.union(joined_leaves.select("id", outcome, root, depth))


def _split_parents_and_leaves(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the nodes into those with children and those without."""
    nodes = drop_null_keys(nodes, ["id"])
    by_parent = drop_null_keys(nodes, ["parent"]).groupBy(col("parent").alias("id"))
    flagged = nodes.join(by_parent.agg(lit(True).alias("is_parent")), "id", "left")
    flagged = materialize(flagged, "nodes")
    parents = flagged.where("is_parent")
    leaves = flagged.where(isnull("is_parent"))
    return parents.drop("is_parent"), leaves.drop("is_parent")


def _find_roots_by_pointer_jumping(nodes: DataFrame) -> DataFrame:
    """Compute :func:`find_roots` using only pointer jumping."""
    paths = materialize(_init_paths(nodes), "walks")
    resolved_dfs = []
    while True:
        all_paths = reduce(DataFrame.union, resolved_dfs, paths)
        resolved_dfs.append(paths.where(isnotnull("outcome")))
        extended = materialize(
            _extend_paths(paths.where(isnull("outcome")), all_paths), "walks"
        )
        paths = extended.drop("passed")
        prev_hop_count, last_hop_count = extended.agg(
            count_distinct("passed"), count_distinct(_top_if_unresolved())
        ).first()
        if prev_hop_count == last_hop_count:
            break

    unresolved = paths.where(isnull("outcome"))
    cycle_nodes = unresolved.select(
        col("top").alias("id"), lit(IN_CYCLE).alias("outcome")
    ).distinct()
    cycle_outcomes = join_on_keys(unresolved.select("id"), cycle_nodes, ["id"], "left")
    resolved = reduce(DataFrame.union, resolved_dfs, paths.where(isnotnull("outcome")))
    return resolved.select(
        "id", "outcome", col("top").alias("root_id"), col("depth").cast("int")
    ).unionByName(
        cycle_outcomes.fillna({"outcome": BELOW_CYCLE}), allowMissingColumns=True
    )


def _init_paths(nodes: DataFrame) -> DataFrame:
    """Initialize each path with one edge, or zero edges if the parent is null or missing."""
    parent_lookup = nodes.select(col("id").alias("parent"), lit(True).alias("known"))
    return join_on_keys(
        nodes.select("id", "parent"), parent_lookup, ["parent"], "left"
    ).select(
        "id",
        nvl2("known", "parent", "id").alias("top"),
        isnotnull("known").cast("long").alias("depth"),
        when(isnull("parent"), ROOTED).when(isnull("known"), ORPHANED).alias("outcome"),
    )


def _extend_paths(paths: DataFrame, all_paths: DataFrame) -> DataFrame:
    """Extend each path three times by the path from its ``top``. Paths at a root are unchanged."""
    next_hop = all_paths.toDF("top", "next_top", "next_depth", "next_outcome")
    for _ in range(3):
        paths = join_on_keys(paths, next_hop, ["top"]).select(
            "id",
            col("next_top").alias("top"),
            (col("depth") + col("next_depth")).alias("depth"),
            col("next_outcome").alias("outcome"),
            _top_if_unresolved().alias("passed"),
        )
    return paths


def _top_if_unresolved() -> Column:
    return when(isnull("outcome"), col("top"))


def compute_subtree_totals(nodes: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return each node's ``id`` and the sums of non-null ``measures`` over it and its descendants.

    Each node is counted once, so all nodes in a cycle share the total of the cycle and its
    descendants. References to missing parents are ignored.
    """
    parents, leaves = _split_parents_and_leaves(nodes.select("id", "parent", *measures))
    parent_measures = parents.withColumn("is_node", lit(True))
    leaf_measures = leaves.select(col("parent").alias("id"), *measures)
    partial_totals = (
        parent_measures.unionByName(leaf_measures, allowMissingColumns=True)
        .groupBy("id")
        .agg(
            F.max("parent").alias("parent"),
            *_build_sum_aggregates(measures),
            F.max("is_node").alias("is_node"),
        )
        .where("is_node")
    )
    totals = _sum_by_pointer_jumping(
        materialize(partial_totals.drop("is_node"), "families"), measures
    )
    return totals.union(leaves.drop("parent"))


def _sum_by_pointer_jumping(nodes: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute :func:`compute_subtree_totals` using only pointer jumping."""
    state = nodes.select(
        "id",
        *measures,
        lit(True).alias("is_node"),
        col("parent").alias("up"),
        col("parent").alias("least"),
    )
    resolved_dfs = []
    while True:
        resolved_dfs.append(
            state.where(isnull("up")).select("id", *measures, "is_node")
        )
        state = materialize(
            _propagate_to_ancestors(state.where(isnotnull("up")), measures), "subtrees"
        )
        prev_hop_count, last_hop_count, unlabeled_count = state.agg(
            count_if("passed"),
            count_if("reached"),
            count_if(col("reached") & ~col("loop_is_named")),
        ).first()
        if prev_hop_count == last_hop_count and not unlabeled_count:
            break

    resolved_dfs.append(state.where(isnull("up")).select("id", *measures, "is_node"))
    tree_totals = (
        reduce(DataFrame.union, resolved_dfs)
        .groupBy("id")
        .agg(*_build_sum_aggregates(measures), bool_or("is_node").alias("is_node"))
        .where("is_node")
        .drop("is_node")
    )
    if not last_hop_count:
        return tree_totals
    unresolved = state.where(isnotnull("up"))
    component_nodes = join_on_keys(nodes, unresolved.select("id", "loop"), ["id"])
    cycle_totals = component_nodes.groupBy("loop").agg(*_build_sum_aggregates(measures))
    cycle_nodes = join_on_keys(
        unresolved.where("reached").select("id", "loop"), cycle_totals, ["loop"]
    )
    cycle_descendants = unresolved.where(~col("reached"))
    return tree_totals.union(cycle_nodes.drop("loop")).union(
        cycle_descendants.select("id", *measures)
    )


def _propagate_to_ancestors(
    active_nodes: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Run one :func:`compute_subtree_totals` iteration on nodes that still have an ancestor ``up``.

    Invariant: if ``up`` is m edges away, a node's measures cover its descendants fewer than m edges
    down, and ``least`` is the minimum id among its first m ancestors. Adding the measures to the
    ancestors at m, 2m and 3m extends the invariant to 4m. Once consecutive segments of a cycle have
    the same minimum id, that id labels the cycle. The sums of nodes in a cycle overcount and are
    replaced at the end.
    """
    hops = active_nodes.select(
        "id", *measures, col("up").alias("up1"), col("least").alias("least1")
    )
    for hop in (1, 2, 3):
        next_hop = active_nodes.select("id", "up", "least")
        next_hop = next_hop.toDF(f"up{hop}", f"up{hop + 1}", f"least{hop + 1}")
        hops = join_on_keys(hops, next_hop, [f"up{hop}"], "left")

    exploded_hops = hops.select(
        "*",
        posexplode(array("id", "up1", "up2", "up3", "up4")).alias("jump", "visited"),
    ).where(isnotnull("visited"))
    hop = col("jump")

    def get_origin_value(value: Column) -> Column:
        return F.max(when(hop == 0, value))

    return exploded_hops.groupBy(col("visited").alias("id")).agg(
        *(F.sum(when(hop < 4, col(name))).alias(name) for name in measures),
        bool_or(hop == 0).alias("is_node"),
        get_origin_value(col("up4")).alias("up"),
        get_origin_value(least("least1", "least2", "least3", "least4")).alias("least"),
        get_origin_value(col("least4")).alias("loop"),
        get_origin_value(col("least3") == col("least4")).alias("loop_is_named"),
        bool_or(hop == 3).alias("passed"),
        bool_or(hop == 4).alias("reached"),
    )


def _build_sum_aggregates(measures: Sequence[str]) -> list[Column]:
    return [F.sum(name).alias(name) for name in measures]
