"""Split a DataFrame into contiguous shards of nearly equal size, using only built-in expressions.

Rows are range-partitioned by sort key. A running sum within each partition, plus the totals of the
preceding partitions, gives each row a global byte offset. Shard boundaries are evenly spaced over
those offsets.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    count,
    greatest,
    least,
    lit,
    octet_length,
    spark_partition_id,
    struct,
    zeroifnull,
)

from tallyboard.sources.scratch import materialize

# Storage overhead per document: 8 bytes each for its id and its length.
RECORD_OVERHEAD = 16


def stored_size(text_col: str = "text") -> Column:
    """Return a document's stored size in bytes: its UTF-8 length (0 if null) plus the overhead."""
    return zeroifnull(octet_length(text_col)).cast("long") + RECORD_OVERHEAD


def assign_shards(
    df: DataFrame,
    n_shards: int,
    size: Column | None = None,
    *,
    order_col: str = "doc_id"
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a consecutive zero-based ``slot`` within it.

    Shards and slots are ordered by ``order_col``. A row is assigned to the shard containing its
    middle byte, so no shard deviates from the mean size by more than the largest row. Shards may be
    empty if there are too few rows or a row is larger than a shard.

    Args:
        size: Row size expression; defaults to :func:`stored_size`. Null or negative counts as 0.

    Nulls in ``order_col`` sort first, and ties are broken by size. Duplicate rows each get a slot.
    All columns are preserved, except that existing ``shard`` and ``slot`` columns are overwritten.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    size = greatest((stored_size() if size is None else size).cast("long"), lit(0))
    packed = df.select(order_col, size, struct("*")).toDF("key", "size", "row")
    # Range bounds are sampled, so materialize the partitions to keep downstream reads consistent.
    partitioned = packed.repartitionByRange("key", "size").withColumn(
        "range", spark_partition_id()
    )
    partitioned = materialize(partitioned, "ranges")

    # One row per partition, so this window and the broadcasts are bounded by the number of tasks.
    partition_totals = partitioned.groupBy("range").agg(
        F.sum("size").alias("bytes"), count("*").alias("rows")
    )
    preceding_window = Window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    partition_offsets = partition_totals.select(
        "range",
        zeroifnull(F.sum("bytes").over(preceding_window)).alias("bytes_before"),
        zeroifnull(F.sum("rows").over(preceding_window)).alias("rows_before"),
        greatest(F.sum("bytes").over(Window.partitionBy()), lit(1)).alias("total"),
    )

    running_window = (
        Window.partitionBy("range")
        .orderBy("key", "size")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    end_offset = col("bytes_before") + F.sum("size").over(running_window)
    doubled_midpoint = (2 * end_offset - col("size")).cast("decimal(20, 0)")
    shard = call_function("div", doubled_midpoint * n_shards, 2 * col("total"))
    sharded = partitioned.join(broadcast(partition_offsets), "range").select(
        "row",
        least(shard, lit(n_shards - 1)).cast("int").alias("shard"),
        (col("rows_before") + count("*").over(running_window)).alias("number"),
    )
    shard_starts = sharded.groupBy("shard").agg(F.min("number").alias("first"))
    row = col("row").withField("shard", col("shard"))
    row = row.withField("slot", col("number") - col("first"))
    return (
        sharded.join(broadcast(shard_starts), "shard")
        .select(row.alias("row"))
        .select("row.*")
    )


def write_shards(df: DataFrame, path: str, n_shards: int, **options) -> None:
    """Write each shard from :func:`assign_shards` as one Parquet file in ``path/shard=N``.

    Rows are sorted by ``slot``. Each shard is written by a single task, so set ``n_shards`` high
    enough for the data volume. The path must not already exist.
    """
    sharded = assign_shards(df, n_shards, **options).repartitionById(n_shards, "shard")
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
