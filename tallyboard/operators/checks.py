"""Generic data quality checks: column profiling, orphaned keys and table diffs."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat,
    concat_ws,
    count,
    first,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    struct,
    to_json,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StringType,
    StructType,
    TimestampType,
)

from tallyboard.functions.maps import map_as_json
from tallyboard.functions.numbers import sum_or_zero
from tallyboard.operators.bloom import mark_possible_matches
from tallyboard.operators.columns import column
from tallyboard.operators.skew import find_hot_keys


def profile_columns(df: DataFrame) -> DataFrame:
    """Return the row, null, empty and exact distinct counts for each column.

    A single scan unpivots the table to (column, value) pairs, which are counted before the shuffle.
    Multiple ``count_distinct`` calls in one query would copy every full-width row once per column.
    """
    string_values = array(
        [_to_comparable_string(column(f.name), f.dataType) for f in df.schema]
    )
    unpivoted_df = df.select(
        posexplode(string_values).alias("place", "text"), lit(1).alias("rows")
    )
    # Add a zero-count row per column so every column is reported even for an empty table.
    positions_df = df.sparkSession.range(len(df.columns), numPartitions=1)
    padding_df = positions_df.select(col("id").cast("int"), lit(None), lit(0))
    value_counts_df = (
        unpivoted_df.union(padding_df)
        .groupBy("place", "text")
        .agg(F.sum("rows").alias("rows"))
    )
    col_name = get(lit(df.columns), col("place")).alias("column_name")
    return value_counts_df.groupBy(col_name).agg(
        sum_or_zero("rows").alias("row_count"),
        sum_or_zero(when(isnull("text"), col("rows"))).alias("null_count"),
        sum_or_zero(when(col("text") == "", col("rows"))).alias("empty_count"),
        count("text").alias("distinct_count"),
    )


def _to_comparable_string(value: Column, data_type: DataType) -> Column:
    """Encode values as strings that match iff the values do. Only empty strings and maps yield ``""``."""
    match data_type:
        case StringType():
            return value
        case MapType():
            return when(size(value) == 0, "").otherwise(map_as_json(value))
        case ArrayType() | StructType():
            return to_json(value)
        case BinaryType():
            return concat(lit("0x"), F.hex(value))
        case DoubleType() | FloatType():
            # Adding zero normalizes -0.0 to 0.0.
            return (value + 0.0).cast("string")
        case TimestampType():
            # Use epoch time, since local time is ambiguous when daylight saving time ends.
            return unix_micros(value).cast("string")
    return value.cast("string")


def find_orphaned_keys(
    child_tables: Mapping[str, DataFrame], parent_keys_df: DataFrame
) -> DataFrame:
    """Find non-null foreign keys that are missing from the single-column ``parent_keys_df``.

    ``child_tables`` maps each foreign key column to its table. The result has one row per
    ``column_name`` and ``missing_value`` with its ``row_count``. Keys are aggregated before the
    anti join, so hot keys do not cause skew.
    """
    foreign_key_dfs = [
        child_df.select(
            lit(name).alias("column_name"), col(name).alias("missing_value")
        )
        for name, child_df in child_tables.items()
    ]
    key_counts_df = (
        reduce(DataFrame.union, foreign_key_dfs)
        .where(isnotnull("missing_value"))
        .groupBy("column_name", "missing_value")
        .agg(count("*").alias("row_count"))
    )
    orphaned_df = key_counts_df.join(
        parent_keys_df.toDF("missing_value").distinct(), "missing_value", "anti"
    )
    return orphaned_df.select(*key_counts_df.columns)


def compare_by_key(left_df: DataFrame, right_df: DataFrame, key: str) -> DataFrame:
    """Return ``in_left``, ``in_right`` and comma-separated ``changed_columns`` for each ``key``.

    Left rows that share a key must be exact duplicates; the right may have any number of versions.
    A column is reported as changed if any right version differs from the left row, using null-safe
    equality.

    If a Bloom filter shows that a key is absent on the right, only the key is shuffled. Map-side
    aggregation is limited to hot keys, since it would only widen the other rows.
    """
    value_cols = [name for name in left_df.columns if name != key]
    row_struct = struct(*value_cols)
    # Cast to a common type so that equal keys have equal hashes.
    common_key = col(key).cast(
        left_df.select(key).union(right_df.select(key)).schema[0].dataType
    )
    marked_df = mark_possible_matches(
        left_df, struct(common_key), right_df.select(common_key), "_shared"
    )
    combined_df = marked_df.select(
        key, when(col("_shared"), row_struct).alias("left")
    ).unionByName(
        right_df.select(key, row_struct.alias("right")), allowMissingColumns=True
    )
    # Fix the partition count: key-only rows compress so well that Spark would put too many in a task.
    num_partitions = int(left_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_keys = [
        keys for df in (left_df, right_df) if (keys := find_hot_keys(df, common_key))
    ]
    if not hot_keys:
        return _compare_sides(
            combined_df.repartition(num_partitions, key), key, value_cols
        )
    is_hot = reduce(or_, (keys.include(common_key) for keys in hot_keys))
    non_hot_diff_df = _compare_sides(
        combined_df.where(~is_hot).repartition(num_partitions, key), key, value_cols
    )
    return non_hot_diff_df.union(
        _compare_sides(combined_df.where(is_hot), key, value_cols)
    )


def _compare_sides(
    combined_df: DataFrame, key: str, value_cols: list[str]
) -> DataFrame:
    """Diff both sides in one aggregation by comparing each left value to the right min and max."""
    left_row = first("left", ignorenulls=True)

    def has_changed(name: str) -> Column:
        # Wrap values in an array so that min and max include nulls and comparison is null-safe.
        right_value = when(isnotnull("right"), array(col("right")[name]))
        left_value = array(left_row[name])
        return (F.min(right_value) != left_value) | (F.max(right_value) != left_value)

    return combined_df.groupBy(key).agg(
        bool_or(isnull("right")).alias("in_left"),
        bool_or(isnotnull("right")).alias("in_right"),
        concat_ws(",", *(when(has_changed(name), name) for name in value_cols)).alias(
            "changed_columns"
        ),
    )
