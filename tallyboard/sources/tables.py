"""Table lookup by name, so the same job can run against a Parquet directory or a database."""

import os
from collections.abc import Callable, Hashable
from contextlib import AbstractContextManager
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tallyboard.sources.database import Database
from tallyboard.sources.parquet import ParquetTable

# Where tables are stored: a database, or a directory that holds each table as ``NAME.parquet``.
Location = str | os.PathLike | Database


class Table(Protocol):
    """The interface for a job's source and target tables."""

    @property
    def address(self) -> Hashable:
        """An identifier that is equal for all handles to the same table."""

    def exists(self) -> bool:
        """Return whether the table is readable."""

    def read(self) -> DataFrame:
        """Read all rows."""

    def snapshot(self) -> AbstractContextManager[DataFrame]:
        """Return a snapshot that excludes rows added during the ``with`` block."""

    def layout(self) -> list[str]:
        """Return the partition columns. Each partition can be rewritten independently."""

    def settle(self) -> None:
        """Complete any write left unfinished by an interrupted job."""

    def write(self, df: DataFrame, mode: str, once_as: str | None = None) -> None:
        """Write ``df`` with save mode ``overwrite``, ``append``, ``ignore`` or ``error``.

        ``once_as`` is an idempotency key: only one append with a given key takes effect.
        """

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Overwrite the table with ``transform(df)``, without data loss if interrupted."""


def open_table(spark: SparkSession, location: Location, name: str) -> Table:
    """Return a handle to the table ``name`` without reading it. The table need not exist."""
    if isinstance(location, Database):
        return location.table(spark, name)
    return ParquetTable(spark, f"{os.fspath(location).rstrip('/')}/{name}.parquet")


def read_table(spark: SparkSession, location: Location, name: str) -> DataFrame:
    """Read the table ``name`` as a DataFrame."""
    return open_table(spark, location, name).read()


def read_tables(
    spark: SparkSession, location: Location, *names: str
) -> list[DataFrame]:
    """Read each of the named tables as a DataFrame."""
    return [read_table(spark, location, name) for name in names]


def require_existing(table: Table) -> None:
    """Raise ``ValueError`` if the table is missing, as creating it could hide a mistyped name."""
    if not table.exists():
        raise ValueError(f"{table} does not exist")
