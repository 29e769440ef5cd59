"""Connected components by randomized contraction.

Each iteration merges every node into its neighbor with the lowest seeded hash and drops the
resulting self-loops. The graph shrinks by a constant fraction regardless of topology, so the iteration
count is logarithmic even for a long path, where label propagation needs one iteration per edge. See
Boegeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tallyboard.operators.joins import join_on_keys, drop_null_keys
from tallyboard.sources.scratch import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return the ``component`` and component ``size`` for each ``node`` in the edges (``a``, ``b``).

    A component is identified by its smallest node. A self-loop adds a node without connecting it.
    """
    edges_df = _materialize_edges(edges_df)
    leader_dfs = []
    while True:
        leaders_df = materialize(
            _choose_leaders(edges_df, seed=len(leader_dfs)), "leaders"
        )
        leader_dfs.append(leaders_df)
        for endpoint in ("a", "b"):
            joined_df = join_on_keys(
                edges_df, leaders_df, [endpoint], right_keys=["node"]
            )
            edges_df = joined_df.drop(endpoint).withColumnRenamed("leader", endpoint)
        edges_df = _materialize_edges(edges_df.where(col("a") != col("b")))
        if edges_df.isEmpty():
            break

    labels_df = leader_dfs.pop()
    for previous_df in reversed(leader_dfs):
        labels_df = _compose_leaders(previous_df, labels_df)
    labels_df = materialize(labels_df, "components")
    components_df = labels_df.groupBy("leader").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return join_on_keys(labels_df, components_df, ["leader"]).drop("leader")


def _materialize_edges(edges_df: DataFrame) -> DataFrame:
    """Deduplicate edges, ignoring direction, and materialize the result."""
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return materialize(edges_df.select(*endpoints).distinct(), "links")


def _choose_leaders(edges_df: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to the ``leader`` it merges into."""

    def with_hash(col_name: str) -> Column:
        return struct(
            xxhash64(lit(seed), col_name).alias("draw"), col(col_name).alias("node")
        )

    min_endpoint = least(with_hash("a"), with_hash("b")).alias("lower_end")
    candidates_df = edges_df.select(
        explode(array("a", "b")).alias("node"), min_endpoint
    )
    leader = F.min("lower_end")["node"].alias("leader")
    leaders_df = drop_null_keys(candidates_df, ["node"]).groupBy("node").agg(leader)
    # A leader may have its own leader. Compressing these paths saves whole iterations.
    return reduce(_compose_leaders, [leaders_df] * 4)


def _compose_leaders(first: DataFrame, then: DataFrame) -> DataFrame:
    """Replace each ``leader`` in ``first`` with its own leader in ``then``, if it has one."""
    joined_df = join_on_keys(first, then.toDF("leader", "higher"), ["leader"], "left")
    return joined_df.select("node", coalesce("higher", "leader").alias("leader"))
