"""Join operators. Null keys never match, and duplicate keys multiply rows."""

import re
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    isnotnull,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
)

from tallyboard.functions.numbers import sum_or_zero
from tallyboard.operators.columns import resolve_name_collisions
from tallyboard.operators.skew import HotKeys, find_hot_keys

# Maximum size of a broadcast table, measured as serialized JSON.
BROADCAST_BYTES = 32 * 1024 * 1024

RANGE_BANDS = 64
NUM_SALT_BUCKETS = 64


def join_on_condition(
    left: DataFrame, right: DataFrame, condition: Column | str
) -> DataFrame:
    """Inner join on an arbitrary condition, keeping the columns of both sides.

    Right columns with conflicting names get the suffix ``_right``, and ``condition`` must use the
    suffixed names. Without an equality predicate, Spark has to compare every pair of rows, so one
    side must be small enough to broadcast. To compare two large tables, use :func:`range_join`.
    """
    condition = expr(condition) if isinstance(condition, str) else condition
    right = right.toDF(*resolve_name_collisions(left.columns, right.columns).values())
    joined = left.join(right, condition)
    if joined.isStreaming or not _is_cartesian_join(joined):
        return joined
    if is_broadcastable(right):
        return left.join(broadcast(right), condition)
    if is_broadcastable(left):
        return broadcast(left).join(right, condition)
    raise ValueError(
        "two large tables can only be joined on a condition that holds an equality"
    )


def _is_cartesian_join(joined: DataFrame) -> bool:
    plan = joined._jdf.queryExecution().sparkPlan().toString()
    top_join = re.search(r"CartesianProduct|\w+Join", plan)
    return bool(top_join) and top_join[0] in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
    )


def join_on_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    right_keys: Sequence[str] | None = None,
    keep_right_keys: bool = False,
    salted: bool = False,
) -> DataFrame:
    """Perform a skew-tolerant equi-join that splits hot keys across tasks.

    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``. The result has the left columns followed
    by the right non-key columns; conflicting names get the suffix ``_right``.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle and nothing downstream relies on that shuffle. An adjacent aggregation or join on the
    same key prevents this. The keys are therefore packed into a struct used only by this join, so
    it always gets its own shuffles. Spark still broadcasts a side that it measures to be small. The
    original keys are also compared, so a filter on one side's key can be pushed down to the other.

    Spark measures partitions after compression, so it misses skew caused by many identical rows. If
    the left side may have such skew, set ``salted`` to detect its hot keys by sampling and salt
    them. Left rows with a null key are always salted, or dropped before the shuffle.
    """
    right_keys = right_keys or keys
    key_schema = left.select(*keys).union(right.select(*right_keys)).schema
    right = drop_null_keys(right, right_keys)
    if how in ("inner", "semi"):
        left = drop_null_keys(left, keys)

    right_output = right if keep_right_keys else right.drop(*right_keys)
    output_names = resolve_name_collisions(left.columns, right_output.columns)
    key_aliases = {f"_right_key_{index}": key for index, key in enumerate(right_keys)}
    right = right.select(
        struct(*right_keys).cast(key_schema).alias("_right_key"),
        *(col(key).alias(name) for name, key in key_aliases.items()),
        *(col(old).alias(new) for old, new in output_names.items()),
    )
    left = left.withColumn("_left_key", struct(*keys).cast(key_schema))
    hot_keys = (
        find_hot_keys(drop_null_keys(left, keys), col("_left_key")) if salted else None
    )
    if hot_keys or how in ("left", "anti"):
        left, right = _add_salt(left, right, _has_non_null_keys(keys), hot_keys)
    key_pairs = zip(["_left_key", *keys], ["_right_key", *key_aliases])
    joined = left.join(
        right,
        [col(left_key) == col(right_key) for left_key, right_key in key_pairs],
        how,
    )
    return joined.drop("_left_key", "_right_key", *key_aliases)


def _add_salt(
    left: DataFrame, right: DataFrame, has_key: Column, hot_keys: HotKeys | None
) -> tuple[DataFrame, DataFrame]:
    """Salt left rows with hot or null keys, and replicate hot-key right rows for every salt."""
    left_key = col("_left_key")
    right_key = col("_right_key")
    # Unlike a random number, a row's input partition ID is stable across task retries.
    partition_id = spark_partition_id()
    salt = when(has_key, 0).otherwise(partition_id)
    if hot_keys:
        salt = when(
            hot_keys.include(left_key), partition_id % hot_keys.parts
        ).otherwise(salt)
        salts = sequence(
            lit(0), when(hot_keys.include(right_key), hot_keys.parts - 1).otherwise(0)
        )
        right = _apply_join_hint(right.withColumn("_salt", explode(salts)))
    else:
        right = right.withColumn("_salt", lit(0))
    return (
        left.withColumn("_left_key", struct(left_key, salt)),
        right.withColumn("_right_key", struct(right_key, "_salt")).drop("_salt"),
    )


def range_join(left: DataFrame, right: DataFrame, value: str, limit: str) -> DataFrame:
    """Inner join on ``left[value] <= right[limit]``, where both columns are numeric.

    The quantiles of ``limit`` define range buckets. Each left row falls in one bucket and each
    right row is replicated to every bucket up to its own, which turns the comparison into an
    equi-join. Only pairs in a right row's own bucket can fail the range predicate.
    """
    left = drop_null_keys(left, [value])
    right = drop_null_keys(right, [limit])
    probabilities = [bucket / RANGE_BANDS for bucket in range(1, RANGE_BANDS + 1)]
    bounds = set(right.approxQuantile(limit, probabilities, 0.1 / RANGE_BANDS))

    def bucketize(name: str) -> Column:
        return sum(
            ((col(name).cast("double") > bound).cast("int") for bound in bounds), lit(0)
        )

    bucketed = left.withColumn("_band", bucketize(value))
    replicated = right.withColumn(
        "_offered", explode(sequence(lit(0), bucketize(limit)))
    )
    replicated = _apply_join_hint(replicated)
    within_limit = col(value) <= col(
        resolve_name_collisions(left.columns, right.columns)[limit]
    )
    joined = join_on_condition(
        bucketed, replicated, (col("_band") == col("_offered")) & within_limit
    )
    return joined.drop("_band", "_offered")


def enrich_stream(stream: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Left-join a stream to a static table without sending a hot key to one task.

    Stateful streams run without adaptive query execution, so the table is explicitly broadcast if
    it is a fixed set of files within the size limit. Otherwise, as with a database table that may
    grow, each key is salted across :data:`NUM_SALT_BUCKETS` replicas of its table rows.
    """
    if table.inputFiles() and is_broadcastable(table):
        return stream.join(broadcast(table), key, "left")
    replicated = table.withColumn(
        "_salt", explode(sequence(lit(0), lit(NUM_SALT_BUCKETS - 1)))
    )
    salted = stream.withColumn("_salt", spark_partition_id() % NUM_SALT_BUCKETS)
    return salted.join(replicated.hint("merge"), [key, "_salt"], "left").drop("_salt")


def is_broadcastable(table: DataFrame) -> bool:
    """Measure whether the table, serialized as JSON, fits within :data:`BROADCAST_BYTES`."""
    row_json = to_json(struct("*"), {"ignoreNullFields": "false"})
    return table.agg(sum_or_zero(octet_length(row_json))).first()[0] <= BROADCAST_BYTES


def _apply_join_hint(exploded: DataFrame) -> DataFrame:
    """Add a broadcast or merge hint, since Spark's size estimate ignores rows added by explode."""
    return exploded.hint("broadcast" if is_broadcastable(exploded) else "merge")


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows in which any of the ``keys`` is null.

    Spark infers this filter for some join types but not others. Applying it up front to a table
    that feeds two joins keeps their input plans identical, so they share one scan and shuffle.
    """
    return df.where(_has_non_null_keys(keys))


def _has_non_null_keys(keys: Sequence[str]) -> Column:
    return reduce(and_, (isnotnull(key) for key in keys))
