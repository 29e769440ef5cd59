"""Window functions over groups that may be too large for one task.

``Window.partitionBy(key)`` sorts all rows of a key in one task, and a single item or person can
account for a third of a table. :func:`apply_over_ordered_groups` isolates these skewed groups and
range-partitions them into chunks. The window runs within each chunk, and one summary row per chunk
passes its partial aggregate to the other chunks. All other groups use a standard window. The result
is identical to that of a standard window, regardless of the chunk boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lag,
    spark_partition_id,
    struct,
    zeroifnull,
)

from tallyboard.operators.skew import find_hot_keys
from tallyboard.sources.scratch import materialize

Aggregate = Callable[[Column], Column]


@dataclass(frozen=True)
class Sequences:
    """Rows ordered within their groups. Chained methods share a single shuffle."""

    table: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    is_cut: bool = False

    def rows(self) -> DataFrame:
        """Return the DataFrame with the added columns."""
        return self.table.drop("_chunk")

    def where(self, condition: Column) -> "Sequences":
        """Filter rows by ``condition``."""
        return replace(self, table=self.table.where(condition))

    def without_copies(self) -> "Sequences":
        """Deduplicate each group by sort key. Duplicates are adjacent, so this adds no shuffle."""
        if self.is_cut:
            return self
        sort_key = struct(*self.order)
        is_duplicate = sort_key.eqNullSafe(lag(sort_key).over(self._ordered()))
        flagged = self.table.withColumn("_is_copy", is_duplicate)
        return replace(self, table=flagged.where(~col("_is_copy")).drop("_is_copy"))

    def with_previous(self, name: str, columns: Sequence[str]) -> "Sequences":
        """Add the previous row's ``columns`` as a struct, which is null in a group's first row."""
        row = struct(*columns)
        sortable_row = struct(struct(*self.order).alias("position"), row.alias("row"))
        local = lag(row).over(self._ordered())
        return self._add(
            name, local, sortable_row, F.max, lambda prev: coalesce(local, prev.row)
        )

    def with_running_sum(self, name: str, value: Column) -> "Sequences":
        """Add the running sum of ``value`` through the current row, ignoring nulls."""
        local = F.sum(value).over(self._so_far())
        return self._add(
            name, local, value, F.sum, lambda prev: local + zeroifnull(prev)
        )

    def with_running_max(self, name: str, value: Column) -> "Sequences":
        """Add the running maximum of ``value`` through the current row, ignoring nulls."""
        local = F.max(value).over(self._so_far())
        return self._add(name, local, value, F.max, lambda prev: greatest(local, prev))

    def with_total(self, name: str, value: Column) -> "Sequences":
        """Add the sum of ``value`` over the whole group."""
        local = F.sum(value).over(self._chunk())
        return self._add(
            name, local, value, F.sum, lambda total: total, whole_group=True
        )

    def _chunk(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, *(["_chunk"] if self.is_cut else []))

    def _ordered(self) -> WindowSpec:
        return self._chunk().orderBy(*self.order)

    def _so_far(self) -> WindowSpec:
        return self._ordered().rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def _add(
        self,
        name: str,
        local: Column,
        value: Column,
        aggregate: Aggregate,
        combine: Callable[[Column], Column],
        whole_group: bool = False,
    ) -> "Sequences":
        """Add the window result ``local``, combined with ``aggregate(value)`` of earlier chunks."""
        if not self.is_cut:
            return replace(self, table=self.table.withColumn(name, local))
        summary_window = Window.partitionBy(*self.keys)
        if not whole_group:
            summary_window = summary_window.orderBy("_chunk").rowsBetween(
                Window.unboundedPreceding, -1
            )
        chunk_keys = [*self.keys, "_chunk"]
        summaries = (
            self.table.groupBy(*chunk_keys)
            .agg(aggregate(value).alias("_carried"))
            .withColumn("_carried", aggregate(col("_carried")).over(summary_window))
        )
        key_aliases = {key: f"_summary_{key}" for key in chunk_keys}
        join_condition = [
            col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
        ]
        summaries = materialize(summaries.withColumnsRenamed(key_aliases), "chunks")
        # Safe to broadcast: there are at most skew.MAX_PARTITIONS + skew.MOST_HOT_KEYS summaries.
        joined = self.table.join(broadcast(summaries), join_condition, "left")
        combined = joined.withColumn(name, combine(col("_carried")))
        return replace(self, table=combined.drop("_carried", *key_aliases.values()))


def apply_over_ordered_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    transform: Callable[[Sequences], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to the rows, grouped by ``keys`` and sorted ascending by ``order_by``.

    Rows that tie on ``order_by`` must be duplicates, which ``transform`` must drop first. It must
    process groups independently, since it runs once on regular groups and once on any skewed ones.
    """
    key = struct(*keys)
    hot_keys = find_hot_keys(df, key)
    if hot_keys is None:
        return transform(Sequences(df, keys, order_by))

    # Ranges cannot split duplicates, so deduplicate first. Materializing pins the chunk boundaries.
    partitioned = (
        df.where(hot_keys.include(key))
        .distinct()
        .repartitionByRange(hot_keys.parts, *keys, *order_by)
    )
    chunked = materialize(
        partitioned.withColumn("_chunk", spark_partition_id()), "large_groups"
    )
    regular_result = transform(
        Sequences(df.where(~hot_keys.include(key)), keys, order_by)
    )
    return regular_result.unionByName(
        transform(Sequences(chunked, keys, order_by, is_cut=True))
    )
