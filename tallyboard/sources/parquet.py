"""A table stored as plain Parquet on a shared file system or object store."""

import hashlib
import logging
import secrets
from collections.abc import Callable
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass, field, replace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tallyboard.operators.columns import align_to_schema
from tallyboard.sources import files

log = logging.getLogger(__name__)

# Limits the micro-batch size when streaming a backlog, so an interruption loses little work.
BATCH_BYTES_PER_CORE = 2**29

# Marker files for a staged write. In order: staging is complete, the write overwrites only the
# partitions it has rows for, no old data remains to be cleared, and the files have been published.
_READY = "_READY"
_PARTIAL = "_PARTIAL"
_CLEARED = "_CLEARED"
_PUBLISHED = "_PUBLISHED"

# File name prefix of the commit marker that records an append's idempotency key.
_COMMIT_MARKER_PREFIX = "_RECEIPT-"


@dataclass(frozen=True)
class ParquetTable:
    """A Parquet file or directory. Supports only one writer at a time.

    Args:
        schema: An explicit schema. If omitted, it is inferred from the files.
        partition_by: The partition column. By default, writes preserve the table's existing
            partitioning.
    """

    spark: SparkSession = field(repr=False)
    path: str
    schema: StructType | None = field(default=None, repr=False)
    partition_by: str | None = None

    @property
    def address(self) -> str:
        """The fully qualified path, independent of how the table's path was specified."""
        return files.qualify_path(self.spark, self.path)

    def exists(self) -> bool:
        """Return whether the table is readable. An empty directory requires an explicit schema."""
        is_readable = files.exists if self.schema else files.holds_data
        staging_path = self._unpublished()
        return any(
            is_readable(self.spark, path) for path in (self.path, staging_path) if path
        )

    def read(self) -> DataFrame:
        """Read all rows, reflecting any interrupted :meth:`rewrite` that was fully staged."""
        staging_path = self._unpublished()
        if not staging_path or not files.list_data_files(self.spark, staging_path):
            return self._load(self.path)
        dfs = [self._load(staging_path)]
        if files.holds_data(self.spark, self.path):
            if self._is_marked(staging_path, _CLEARED):
                dfs.append(self._load(self.path))
            elif self._is_marked(staging_path, _PARTIAL):
                staged_partitions = dfs[0].select(*self._layout(staging_path))
                dfs.append(
                    _filter_by_partitions(
                        self._load(self.path), staged_partitions, "anti"
                    )
                )
        return reduce(DataFrame.unionByName, dfs)

    def layout(self) -> list[str]:
        """Return the partition columns, outermost first."""
        if self.partition_by:
            return [self.partition_by]
        staging_path = self._unpublished()
        return (staging_path and self._layout(staging_path)) or self._layout(self.path)

    def snapshot(self) -> AbstractContextManager[DataFrame]:
        """Snapshot the current rows. Spark lists the files only once, so no copy is needed."""
        return nullcontext(self.read())

    def read_stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a stream: existing files first, then new files as they arrive."""
        reader = self.spark.readStream.schema(self.schema or self.read().schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        else:
            cores = self.spark.sparkContext.defaultParallelism
            reader = reader.option("maxBytesPerTrigger", cores * BATCH_BYTES_PER_CORE)
        # By default, Spark skips files that arrive with a modification time over a week old.
        reader = reader.option("maxFileAge", "36500d")
        if not files.is_file(self.spark, self.path):
            return reader.parquet(self.path)
        # The file source requires a directory or a glob, so pass a single file as a glob.
        folder, _, name = self.address.rpartition("/")
        return reader.parquet(f"{folder}/{{{name}}}")

    def write(self, df: DataFrame, mode: str, once_as: str | None = None) -> None:
        """Write ``df`` with save mode ``overwrite``, ``append``, ``ignore`` or ``error``.

        Appends match columns by name and cast them to the table's types. A failed overwrite
        preserves the existing rows, as in :meth:`rewrite`. With the idempotency key ``once_as``,
        an append is atomic and is skipped if that key has already been committed.
        """
        self.settle()
        if mode == "append" and once_as is not None:
            commit_marker = (
                _COMMIT_MARKER_PREFIX + hashlib.sha256(once_as.encode()).hexdigest()
            )
            if not self._is_marked(self._receipts, commit_marker):
                self._append(df, commit_marker)
        elif not self.exists():
            # An interrupted write may leave an empty directory, which Spark treats as a table.
            mode = "append" if mode in ("ignore", "error") else mode
            self._writer(df).mode(mode).parquet(self.path)
        elif mode == "overwrite":
            self._stage_and_publish(df)
        elif mode == "append":
            self._append(df)
        else:
            self._writer(df).mode(mode).parquet(self.path)

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        partitions: DataFrame | None = None,
    ) -> None:
        """Overwrite the table with ``transform(df)``, without data loss if the job is interrupted.

        The new rows are written once to a sibling staging directory, then moved into the table.
        During the move, :meth:`read` returns the new rows. If the move is interrupted, the next
        writer completes it.

        If ``partitions`` supplies values for the :meth:`layout` columns, only those partitions are
        rewritten. The transform must then leave each of them non-empty and add no other partition.
        """
        self.settle()
        df = self.read()
        if partitions is None:
            self._stage_and_publish(align_to_schema(transform(df), df.schema))
        else:
            transformed_df = transform(_filter_by_partitions(df, partitions, "semi"))
            self._stage_and_publish(
                align_to_schema(transformed_df, df.schema), _PARTIAL
            )

    def settle(self) -> None:
        """Complete any interrupted write, so that subsequent reads see stable file paths."""
        if staging_path := self._unpublished():
            self._publish(staging_path, self.read().schema)
            log.warning(
                "Finished a stopped write to %s; %s can be removed",
                self.path,
                staging_path,
            )

    def partitioned(self, column: str, schema: StructType) -> "ParquetTable":
        """Return a handle to this table that partitions by ``column`` and reads with ``schema``."""
        return replace(self, partition_by=column, schema=schema)

    def partitions(self) -> list[str]:
        """Return the sorted values of the partitions that contain data files."""
        folders = files.glob_paths(self.spark, f"{self.path}/{self.partition_by}=*")
        data_folders = (
            folder for folder in folders if files.holds_data(self.spark, folder)
        )
        return sorted(folder.rpartition("=")[2] for folder in data_folders)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        writer = self._writer(df).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").parquet(self.path)

    def replace_partition(self, value: int | date, df: DataFrame) -> None:
        """Overwrite a single partition with ``df``, even if ``df`` is empty."""
        folder = f"{self.path}/{self.partition_by}={value}"
        df.drop(self.partition_by).write.mode("overwrite").parquet(folder)

    @property
    def _staging_prefix(self) -> str:
        return f"{self.path.rstrip('/')}.staged"

    @property
    def _receipts(self) -> str:
        return f"{self.path.rstrip('/')}.receipts"

    def _load(self, path: str) -> DataFrame:
        if not self.schema:
            return self.spark.read.parquet(path)
        df = self.spark.read.schema(self.schema).parquet(path)
        # Restore the column order, since Spark moves partition columns to the end.
        return df.select(*self.schema.names) if self.partition_by else df

    def _writer(self, df: DataFrame, like: str | None = None) -> DataFrameWriter:
        """Build a writer with the declared partitioning, or else that of ``like`` or the table."""
        partition_cols = (
            [self.partition_by]
            if self.partition_by
            else self._layout(like or self.path)
        )
        writer = df.write.option("partitionOverwriteMode", "static")
        # Writes with the same attempt ID share a temporary directory. Use a random ID so that an
        # append does not also commit files left there by a killed application.
        writer = writer.option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        )
        return writer.partitionBy(
            [name for name in partition_cols if name in df.columns]
        )

    def _layout(self, path: str) -> list[str]:
        """Infer the partition columns from the directories under ``path``, outermost first."""
        columns = []
        while folders := files.glob_paths(self.spark, f"{path}/*=*"):
            path = folders[0]
            columns.append(path.rpartition("/")[2].partition("=")[0])
        return columns

    def _append(self, df: DataFrame, *commit_markers: str) -> None:
        if self.exists():
            df = align_to_schema(df, self.read().schema, by_name=True)
        if files.is_file(self.spark, self.path):
            # A single file cannot be appended to, so rewrite it as a directory.
            self._stage_and_publish(self.read().union(df), *commit_markers)
        elif commit_markers:
            self._stage_and_publish(df, _CLEARED, *commit_markers)
        else:
            self._writer(df).mode("append").parquet(self.path)

    def _stage_and_publish(self, df: DataFrame, *markers: str) -> None:
        staging_dir = files.ManagedDirectory(self.spark, self._staging_prefix)
        try:
            self._writer(df).mode("append").parquet(staging_dir.path)
        except Exception:
            staging_dir.remove()
            raise
        for marker in (*markers, _READY):
            files.touch(self.spark, f"{staging_dir.path}/{marker}")
        self._publish(staging_dir.path, df.schema)
        staging_dir.remove(first=_READY)

    def _is_marked(self, folder: str, marker: str) -> bool:
        return files.exists(self.spark, f"{folder}/{marker}")

    def _unpublished(self) -> str | None:
        """Return the path of a fully staged but unpublished write, if there is one."""
        for marker in files.glob_paths(
            self.spark, f"{self._staging_prefix}-*/{_READY}"
        ):
            folder = marker.removesuffix(f"/{_READY}")
            if not self._is_marked(folder, _PUBLISHED):
                return folder
        return None

    def _publish(self, staging_path: str, schema: StructType) -> None:
        """Clear old data, move staged files and record commit markers. Each step is idempotent."""
        if not self._is_marked(staging_path, _CLEARED):
            self._make_room(
                staging_path, replace(self, schema=schema)._load(staging_path).limit(0)
            )
            files.touch(self.spark, f"{staging_path}/{_CLEARED}")
        files.move_data_files(self.spark, staging_path, self.path)
        for marker in files.glob_paths(
            self.spark, f"{staging_path}/{_COMMIT_MARKER_PREFIX}*"
        ):
            files.touch(self.spark, f"{self._receipts}/{marker.rpartition('/')[2]}")
        files.touch(self.spark, f"{staging_path}/{_PUBLISHED}")

    def _make_room(self, staging_path: str, empty_df: DataFrame) -> None:
        """Truncate the table, or the partitions being replaced, by writing ``empty_df``."""
        if not self._is_marked(staging_path, _PARTIAL):
            self._writer(empty_df, like=staging_path).mode("overwrite").parquet(
                self.path
            )
            return
        writer = empty_df.drop(*self._layout(staging_path)).write.mode("overwrite")
        for folder in {
            name.rpartition("/")[0]
            for name in files.list_data_files(self.spark, staging_path)
        }:
            writer.parquet(f"{self.path}/{folder}")


def _filter_by_partitions(df: DataFrame, partitions: DataFrame, how: str) -> DataFrame:
    aliases = {name: f"_partition_{i}" for i, name in enumerate(partitions.columns)}
    join_conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()
    ]
    return df.join(
        partitions.distinct().withColumnsRenamed(aliases), join_conditions, how
    )
