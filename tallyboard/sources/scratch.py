"""Scratch storage that is accessible to all executors and survives executor loss.

Data is stored under the shared directory configured in ``spark.checkpoint.dir``.
"""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyboard.sources.files import ManagedDirectory
from tallyboard.sources.parquet import ParquetTable

_created_directories: list[ManagedDirectory] = []


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return an unused path in the shared scratch directory."""
    scratch_dir = _create_scratch_directory(spark)
    _created_directories.append(scratch_dir)
    return f"{scratch_dir.path}/{label}"


def new_scratch_table(spark: SparkSession, label: str) -> ParquetTable:
    """A table in the shared folder that does not exist yet."""
    return ParquetTable(spark, new_scratch_path(spark, label))


def create_working_copy(rows: DataFrame, label: str) -> ParquetTable:
    """Copy ``rows`` to a scratch table that a job can modify without affecting the source."""
    return _write_scratch_table(rows, new_scratch_path(rows.sparkSession, label))


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back to truncate their lineage.

    The table survives executor loss. It also gives Spark accurate size statistics, whereas a
    checkpoint inherits an estimate that becomes hugely inflated over a series of joins.
    """
    return create_working_copy(rows, label).read()


@contextmanager
def frozen(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but the copy is removed at the end of the ``with`` block."""
    scratch_dir = _create_scratch_directory(rows.sparkSession)
    try:
        yield _write_scratch_table(rows, f"{scratch_dir.path}/frozen").read()
    finally:
        scratch_dir.remove()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, remove the scratch directories created inside the ``with`` block."""
    initial_count = len(_created_directories)
    try:
        yield
    finally:
        while len(_created_directories) > initial_count:
            _created_directories.pop().remove()


def remove_scratch() -> None:
    """Remove the scratch directories created by this process. Any unread results are lost."""
    while _created_directories:
        _created_directories.pop().remove()


def _write_scratch_table(rows: DataFrame, path: str) -> ParquetTable:
    rows.write.parquet(path)
    return ParquetTable(rows.sparkSession, path, rows.schema)


def _create_scratch_directory(spark: SparkSession) -> ManagedDirectory:
    return ManagedDirectory(spark, f"{_get_scratch_root(spark).rstrip('/')}/tallyboard")


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyboard-"))
    return sc.getCheckpointDir()
