"""Balanced range partitioning for parallel JDBC reads.

Spark's ``partitionColumn`` supports neither timestamps without a time zone nor strings, which are
the key types of the tracker's tables. It also uses equal-width ranges regardless of data skew.
Here the database computes the boundaries, and each connection reads a range that can use an index.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from decimal import Decimal
from functools import cached_property
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

Bound = int | float | Decimal | str | date

# Approximate number of rows sampled on PostgreSQL to find boundaries. Affects only load balancing.
SAMPLE_SIZE = 1_000_000

_ALL_ROWS_PREDICATE = "1 = 1"


@dataclass(frozen=True)
class Split:
    """The partition column for a parallel read; choose one that is indexed and stable.

    A numeric, date, timestamp or string column is split into ranges with equal row counts.
    ``lower`` and ``upper`` are always used as boundaries if there are enough connections. They are
    not filters: rows outside them are partitioned too. A skewed value (or null) that spans more
    than one partition is split further on the table's other columns.
    """

    column: str
    lower: Bound | None = None
    upper: Bound | None = None


def can_split(dtype: DataType) -> bool:
    """Return whether a column of this type can be used for range partitioning."""
    return isinstance(
        dtype, NumericType | DateType | TimestampType | TimestampNTZType | StringType
    )


class SplitColumn(NamedTuple):
    """A column's SQL expression in the database's dialect, and its data type."""

    sql: str
    kind: DataType

    @classmethod
    def of(cls, field: StructField, quote: str, dialect: str) -> "SplitColumn":
        name = quote + field.name.replace(quote, 2 * quote) + quote
        if dialect == "derby" and isinstance(field.dataType, StringType):
            # Derby stores Spark strings as CLOBs, which it cannot compare.
            name = f"CAST({name} AS VARCHAR(255))"
        return cls(name, field.dataType)

    def parse(self, value: Bound) -> str | Decimal | datetime:
        if isinstance(self.kind, StringType):
            return str(value)
        parse = (
            Decimal if isinstance(self.kind, NumericType) else datetime.fromisoformat
        )
        return parse(str(value))

    def literal(self, value: Bound) -> str | None:
        """Return ``value`` as a SQL literal, or ``None`` if it is not portable across databases."""
        value = self.parse(value)
        if isinstance(value, str):
            return None if "\\" in value else "'" + value.replace("'", "''") + "'"
        if isinstance(value, Decimal):
            return str(value) if value.is_finite() else None
        # Use JDBC escape syntax, which each driver translates to its native literal format.
        return (
            f"{{d '{value.date()}'}}"
            if isinstance(self.kind, DateType)
            else f"{{ts '{value}'}}"
        )


@dataclass(frozen=True)
class RangePartitioner:
    """Computes partition boundaries for ``table``, using ``scan`` to run database subqueries."""

    table: str
    dialect: str
    scan: Callable[[str], DataFrame]

    def conditions(
        self,
        columns: Sequence[SplitColumn],
        num_partitions: int,
        bounds: Sequence[Bound | None] = (),
    ) -> list[str]:
        """Return up to ``num_partitions`` SQL predicates. Every row matches exactly one."""
        column = columns[0]
        sorted_bounds = sorted(
            {column.parse(bound) for bound in bounds if bound is not None}
        )
        boundaries = list(filter(None, map(column.literal, sorted_bounds)))[
            : num_partitions - 1
        ]
        if not boundaries:
            return self._divided(_ALL_ROWS_PREDICATE, columns, num_partitions)
        # Each range excludes all earlier ones, regardless of how the database sorts the bounds.
        lower_bound_predicates = [
            f"{column.sql} >= {boundary}" for boundary in boundaries
        ]
        inner_ranges = [
            f"{lower_bound_predicates[0]} AND {column.sql} < {boundary}"
            for boundary in boundaries[1:]
        ]
        ranges = [
            _build_upper_bound_predicate(column, boundaries[0]),
            *inner_ranges,
            " AND ".join(lower_bound_predicates),
        ]
        row_counts = [self._count(predicate) for predicate in ranges]
        partition_counts = [1] * len(ranges)
        for _ in range(num_partitions - len(ranges)):
            partition_counts[
                max(
                    range(len(ranges)),
                    key=lambda i: row_counts[i] / partition_counts[i],
                )
            ] += 1
        predicates_by_range = (
            self._divided(predicate, columns, n)
            for predicate, n in zip(ranges, partition_counts)
        )
        return [
            predicate for predicates in predicates_by_range for predicate in predicates
        ]

    def _divided(
        self, predicate: str, columns: Sequence[SplitColumn], num_partitions: int
    ) -> list[str]:
        if num_partitions == 1 or not columns:
            return [predicate]
        column, *other_columns = columns
        predicates, remaining_range = [], predicate
        for value, group in groupby(self._quantiles(predicate, column, num_partitions)):
            num_quantiles = len(list(group))
            if value is None:
                predicates += self._divided(
                    f"{predicate} AND {column.sql} IS NULL",
                    other_columns,
                    num_quantiles,
                )
                remaining_range = f"{predicate} AND {column.sql} IS NOT NULL"
            elif boundary := column.literal(value):
                upper_bound_predicate = (
                    _build_upper_bound_predicate(column, boundary)
                    if remaining_range == predicate
                    else f"{column.sql} < {boundary}"
                )
                predicates.append(f"{remaining_range} AND {upper_bound_predicate}")
                if num_quantiles > 1:
                    equality_predicate = (
                        f"{remaining_range} AND {column.sql} = {boundary}"
                    )
                    predicates += self._divided(
                        equality_predicate, other_columns, num_quantiles - 1
                    )
                    predicate = remaining_range = (
                        f"{predicate} AND {column.sql} > {boundary}"
                    )
                else:
                    remaining_range = f"{predicate} AND {column.sql} >= {boundary}"
        return [*predicates, remaining_range]

    def _quantiles(
        self, predicate: str, column: SplitColumn, num_partitions: int
    ) -> list[str | None]:
        """Return the quantiles of the rows matching ``predicate`` as strings, nulls first."""
        row_count = self._count(predicate)
        null_count = self._count(f"{predicate} AND {column.sql} IS NULL")
        ranks = sorted(
            {
                row_count * i // num_partitions + 1 - null_count
                for i in range(1, num_partitions)
            }
        )
        ordered_query = (
            f"SELECT {column.sql} AS cut FROM {self._sample} "
            f"WHERE {predicate} AND {column.sql} IS NOT NULL ORDER BY 1"
        )
        ranked_query = (
            f"SELECT cut, ROW_NUMBER() OVER () AS place FROM ({ordered_query}) ordered"
        )
        ranks_sql = ", ".join(map(str, ranks))
        quantiles_df = self.scan(
            f"(SELECT * FROM ({ranked_query}) numbered WHERE place IN ({ranks_sql})) cuts"
        )
        values_by_rank = dict(quantiles_df.selectExpr("place", "string(cut)").collect())
        return [
            values_by_rank.get(rank)
            for rank in ranks
            if rank < 1 or rank in values_by_rank
        ]

    def _count(self, predicate: str) -> int:
        query = f"(SELECT COUNT(*) AS n FROM {self._sample} WHERE {predicate}) counted"
        return self.scan(query).first()[0]

    @cached_property
    def _sample(self) -> str:
        if self.dialect != "postgresql":
            return self.table
        name = self.table.replace("'", "''")
        stats_df = self.scan(
            f"(SELECT reltuples FROM pg_class WHERE oid = '{name}'::regclass) size"
        )
        if (estimated_rows := stats_df.first()[0]) <= SAMPLE_SIZE:
            return self.table
        return f"{self.table} TABLESAMPLE SYSTEM ({100 * SAMPLE_SIZE / estimated_rows:.9f}) REPEATABLE (0)"


def _build_upper_bound_predicate(column: SplitColumn, boundary: str) -> str:
    return f"({column.sql} < {boundary} OR {column.sql} IS NULL)"
