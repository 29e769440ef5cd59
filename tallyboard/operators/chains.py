"""Join a sequence of tables and audit each join for dropped rows and fan-out."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tallyboard.functions.numbers import sum_or_zero
from tallyboard.operators.columns import resolve_name_collisions
from tallyboard.operators.joins import join_on_keys


class JoinStep(NamedTuple):
    """One step of a join chain: join ``table`` where ``left_key`` equals its ``right_key``."""

    name: str
    table: DataFrame
    left_key: str
    right_key: str


def join_chain(
    base_df: DataFrame, steps: Sequence[JoinStep], largest: str | None = None
) -> DataFrame:
    """Inner-join the tables in sequence, dropping each step's right join key.

    The step named by ``largest`` is deferred until another needs its columns, or to the end. The
    result is the same, but its table is shuffled once rather than again for every later step.
    """
    chain_df = base_df
    output_cols = base_df.columns
    deferred_step = None
    for step in steps:
        rename_map = resolve_name_collisions(
            output_cols, step.table.drop(step.right_key).columns
        )
        output_cols = [*output_cols, *rename_map.values()]
        right_df = step.table.withColumnsRenamed({step.right_key: "_key", **rename_map})
        if step.left_key not in chain_df.columns and deferred_step:
            chain_df = _join_largest(chain_df, deferred_step)
            deferred_step = None
        if step.name == largest and not deferred_step:
            deferred_step = JoinStep(step.name, right_df, step.left_key, "_key")
        else:
            chain_df = join_on_keys(
                chain_df, right_df, [step.left_key], right_keys=["_key"]
            )
    return (
        _join_largest(chain_df, deferred_step) if deferred_step else chain_df
    ).select(*output_cols)


def _join_largest(chain_df: DataFrame, step: JoinStep) -> DataFrame:
    _, largest_df, chain_key, largest_key = step
    return join_on_keys(
        largest_df,
        chain_df,
        [largest_key],
        right_keys=[chain_key],
        keep_right_keys=True,
        salted=True,
    ).drop(largest_key)


def audit_join_chain(base_df: DataFrame, steps: Sequence[JoinStep]) -> DataFrame:
    """Count the input, output, unmatched and fanned-out rows at each step of a :func:`join_chain`.

    The full join is never computed. Each table is aggregated to counts per join key, and each
    joined row is weighted by the product of its counts. The cost therefore depends on the number
    of distinct keys, even if the full join would produce trillions of rows.
    """

    def count_by_join_keys(
        df: DataFrame, weight: Column, remaining_steps: Sequence[JoinStep]
    ) -> DataFrame:
        join_keys = [
            name
            for name in df.columns
            if any(name == step.left_key for step in remaining_steps)
        ]
        return df.groupBy(*join_keys).agg(F.sum(weight).alias("_rows"))

    output_cols = base_df.columns
    chain_df = count_by_join_keys(base_df, lit(1), steps)
    row_count = col("_rows")
    match_count = col("_partners")
    audit_dfs = []
    for step_no, step in enumerate(steps, start=1):
        rename_map = resolve_name_collisions(
            output_cols, step.table.drop(step.right_key).columns
        )
        output_cols = [*output_cols, *rename_map.values()]
        remaining_steps = steps[step_no:]
        join_key = col(step.right_key).alias("_key")
        count_expr = count("*").alias("_partners")

        key_counts_df = step.table.groupBy(join_key).agg(count_expr)
        audit_dfs.append(
            join_on_keys(
                chain_df, key_counts_df, [step.left_key], "left", ["_key"]
            ).agg(
                lit(step_no).alias("step_no"),
                lit(step.name).alias("right_table"),
                sum_or_zero(row_count).alias("rows_in"),
                sum_or_zero(row_count * match_count).alias("rows_out"),
                sum_or_zero(when(match_count.isNull(), row_count)).alias(
                    "rows_unmatched"
                ),
                sum_or_zero(when(match_count > 1, row_count)).alias("rows_multiplied"),
            )
        )

        required_keys = {later_step.left_key for later_step in remaining_steps}
        new_keys = [
            col(old).alias(new)
            for old, new in rename_map.items()
            if new in required_keys
        ]
        right_counts_df = step.table.groupBy(join_key, *new_keys).agg(count_expr)
        matched_df = join_on_keys(
            chain_df, right_counts_df, [step.left_key], right_keys=["_key"]
        )
        chain_df = count_by_join_keys(
            matched_df, row_count * match_count, remaining_steps
        )
    return reduce(DataFrame.union, audit_dfs)
