"""Parquet sink for the streaming jobs.

Parquet cannot be updated in place, and rewriting a large table would cost far more than processing
a micro-batch. Each batch therefore writes only its own rows, to a directory named after its ID. A
replayed batch overwrites its directory, which gives every job exactly-once semantics. Jobs locate
the few directories they need by batch ID, so their cost does not grow with the batch history.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructField, StructType

from tallyboard.operators.slices import build_pushdown_filter
from tallyboard.sources import files
from tallyboard.sources.scratch import frozen

# Keyed tables are compacted into a full snapshot after this many batches, which bounds read cost.
SNAPSHOT_EVERY = 16

# Directory name prefixes, each followed by the batch ID.
_APPENDED = "batch="
_CHANGES = "changes-"
_SNAPSHOT = "snapshot-"

_COMPLETE = "_COMPLETE"
_IS_KEY_COLUMN = "is_key"
_TOMBSTONE = "_removed"


class _Folder(NamedTuple):
    batch: int
    kind: str
    path: str


@dataclass(frozen=True)
class LiveTable:
    """A table that a single streaming job appends to or upserts into, allowing concurrent reads.

    Directories older than the latest ``snapshot-N`` are never read again and may be expired.
    """

    spark: SparkSession = field(repr=False)
    path: str

    def beside(self, name: str) -> "LiveTable":
        """Return an auxiliary table stored under this table's path."""
        return LiveTable(self.spark, f"{self.path}/_{name}")

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch. External readers see a table partitioned by ``batch``."""
        self._require_turn(_APPENDED, batch_id)
        self._write(df, _APPENDED, batch_id, keys=[])

    def update(
        self,
        df: DataFrame,
        batch_id: int,
        keys: Sequence[str],
        removed: DataFrame | None = None,
        sort_by: str | None = None,
    ) -> None:
        """Upsert a batch, replacing all existing rows with the same ``keys`` (null-safe).

        Existing rows whose keys appear in ``removed`` are deleted. Files are sorted by ``sort_by``
        (default: the first key), so that a filter on that column skips most Parquet pages.
        """
        self._require_turn(_CHANGES, batch_id)
        sort_col = sort_by or keys[0]
        changes_df = df.withColumn(_TOMBSTONE, lit(False))
        if removed is not None:
            tombstones_df = removed.select(*keys, lit(True).alias(_TOMBSTONE))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._write(changes_df.sortWithinPartitions(sort_col), _CHANGES, batch_id, keys)
        paths = self._folders_before(batch_id + 1)
        if len(paths) > SNAPSHOT_EVERY:
            snapshot_df = (
                self._load(paths)
                .repartitionByRange(sort_col, *keys)
                .sortWithinPartitions(sort_col)
            )
            self._write(snapshot_df, _SNAPSHOT, batch_id, keys)

    def fold(
        self,
        df: DataFrame,
        batch_id: int,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Apply ``combine`` to a batch and the stored rows for its keys, then upsert the result.

        A replayed batch starts from the state that preceded it, so nothing is double-counted.
        """
        if not self._folders_before(batch_id):
            self.update(combine(df), batch_id, keys)
            return
        with frozen(df) as batch_df, frozen(
            self.look_up(batch_df, batch_id, keys)
        ) as stored_df:
            self.update(
                combine(batch_df.unionByName(stored_df)),
                batch_id,
                keys,
                removed=stored_df,
            )

    def look_up(self, df: DataFrame, batch_id: int, keys: Sequence[str]) -> DataFrame:
        """Return the rows stored before ``batch_id`` whose keys appear in ``df``.

        ``df`` must have the same columns as the table.
        """
        stored_df = self.before(batch_id)
        if stored_df is None:
            return df.limit(0)
        keys_df = df.select(struct(*keys).alias("_key")).distinct()
        candidates_df = stored_df.where(build_pushdown_filter(df, keys[0]))
        return candidates_df.join(keys_df, struct(*keys) == col("_key"), "semi")

    def before(self, batch_id: int) -> DataFrame | None:
        """Return the table state before ``batch_id``, or None if there were no earlier updates."""
        paths = self._folders_before(batch_id)
        return self._load(paths) if paths else None

    def read(self) -> DataFrame:
        """Read the table as of the last complete batch."""
        folders = self._complete_folders()
        if not folders:
            raise ValueError(f"no batch has been written to {self.path} yet")
        return self._load(_get_paths_since_snapshot(folders))

    def _load(self, paths: list[str]) -> DataFrame:
        file_schema = self.spark.read.parquet(paths[-1]).drop(_TOMBSTONE).schema
        keys = [
            column.name for column in file_schema if column.metadata[_IS_KEY_COLUMN]
        ]
        schema = StructType(
            [StructField(column.name, column.dataType) for column in file_schema]
        )
        if not keys:
            return self.spark.read.schema(schema).parquet(*paths)
        reader = self.spark.read.schema(schema.add(_TOMBSTONE, "boolean"))
        base_df, *change_dfs = (reader.parquet(path) for path in paths)
        current_df = (
            _apply_changes(base_df, change_dfs, keys) if change_dfs else base_df
        )
        return current_df.where(~col(_TOMBSTONE).eqNullSafe(True)).drop(_TOMBSTONE)

    def _require_turn(self, kind: str, batch_id: int) -> None:
        if self._is_complete(kind, batch_id - 1):
            is_ahead = self._is_complete(kind, batch_id + 1)
        else:
            is_ahead = any(
                folder.batch > batch_id for folder in self._complete_folders()
            )
        if is_ahead:
            raise ValueError(
                f"{self.path} is ahead of the job; was its checkpoint lost?"
            )

    def _write(
        self, df: DataFrame, kind: str, batch_id: int, keys: Sequence[str]
    ) -> None:
        path = f"{self.path}/{kind}{batch_id}"
        # Record the key columns in the column metadata, so a reader needs only the path.
        tagged_cols = [
            df[name].alias(name, metadata={_IS_KEY_COLUMN: name in keys})
            for name in df.columns
        ]
        df.select(tagged_cols).write.mode("overwrite").parquet(path)
        files.touch(self.spark, f"{path}/{_COMPLETE}")

    def _is_complete(self, kind: str, batch_id: int) -> bool:
        return files.exists(self.spark, f"{self.path}/{kind}{batch_id}/{_COMPLETE}")

    def _folders_before(self, batch_id: int) -> list[str]:
        """Return the paths of the latest snapshot (if any) and later changes before ``batch_id``."""
        if self._is_complete(_SNAPSHOT, batch_id - 1):
            return [f"{self.path}/{_SNAPSHOT}{batch_id - 1}"]
        if self._is_complete(_CHANGES, batch_id - 1):
            return [
                *self._folders_before(batch_id - 1),
                f"{self.path}/{_CHANGES}{batch_id - 1}",
            ]
        return []

    def _complete_folders(self) -> list[_Folder]:
        """List complete directories by batch ID; a snapshot sorts after the changes it includes."""
        markers = files.glob_paths(self.spark, f"{self.path}/*/{_COMPLETE}")
        matches = (
            re.fullmatch(r"(.*/([a-z]+[-=])(\d+))/\w+", marker) for marker in markers
        )
        return sorted(
            _Folder(int(match[3]), match[2], match[1]) for match in matches if match
        )


def read_live_table(table: LiveTable) -> DataFrame:
    """Read the current state of a table maintained by a streaming job."""
    return table.read()


def _get_paths_since_snapshot(folders: list[_Folder]) -> list[str]:
    """Return the paths of the latest snapshot, if any, and all later directories."""
    start = max(
        (i for i, folder in enumerate(folders) if folder.kind == _SNAPSHOT), default=0
    )
    return [folder.path for folder in folders[start:]]


def _apply_changes(
    base_df: DataFrame, change_dfs: list[DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Upsert the changes into ``base_df`` by key. It is not shuffled if few keys changed."""
    indexed_dfs = [df.withColumn("_batch", lit(i)) for i, df in enumerate(change_dfs)]
    changes_df = reduce(DataFrame.union, indexed_dfs)
    key = struct(*keys)
    max_batch_df = changes_df.groupBy(key.alias("_key")).agg(
        F.max("_batch").alias("_last")
    )
    same_key = key == col("_key")
    latest_df = changes_df.join(
        max_batch_df, same_key & (col("_batch") == col("_last")), "semi"
    )
    return base_df.join(max_batch_df, same_key, "anti").union(latest_df.drop("_batch"))
