"""Helpers for starting streaming queries that can resume from a checkpoint."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyboard.sources.parquet import ParquetTable
from tallyboard.sources.scratch import new_scratch_path
from tallyboard.sources.tables import Location, open_table
from tallyboard.streaming.sink import LiveTable

_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Run:
    """Checkpoint and trigger configuration for a streaming job.

    Args:
        checkpoint: A shared directory for the job's progress and state. Reusing the directory
            resumes the job where it stopped.
        every: The trigger interval, such as ``"1 minute"``. If omitted, the job processes all
            available data and then stops.
    """

    checkpoint: str
    every: str | None = None

    def start(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Pass each batch's new or changed rows to ``process_batch``, which must be idempotent."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        with _default_settings(stream_df.sparkSession, _STATE_STORE_CONFIG):
            return writer.option("checkpointLocation", self.checkpoint).start()


def create_trial_run(spark: SparkSession) -> Run:
    """Create a run with a fresh checkpoint in scratch storage."""
    return Run(new_scratch_path(spark, "checkpoint"))


def create_trial_table(spark: SparkSession, label: str) -> LiveTable:
    """Create an empty live table in scratch storage."""
    return LiveTable(spark, new_scratch_path(spark, label))


def stream_table(spark: SparkSession, location: Location, name: str) -> DataFrame:
    """Read the Parquet table ``name`` as a stream."""
    table = open_table(spark, location, name)
    if not isinstance(table, ParquetTable):
        raise TypeError(
            "a database table cannot be streamed; extract it incrementally first"
        )
    return table.read_stream()


@contextmanager
def _default_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys, so a query can copy them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
