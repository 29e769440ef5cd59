"""Streaming ingestion: load raw entries and merge updates into an archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tallyboard.jobs.load import select_valid_workitems, validate_entries, rejected
from tallyboard.jobs.merge import create_scratch_archive, merge_into
from tallyboard.operators.columns import align_to_schema
from tallyboard.operators.merge import find_new_rows
from tallyboard.operators.slices import build_pushdown_filter
from tallyboard.sources.tables import Location, Table, require_existing
from tallyboard.streaming.runs import (
    Run,
    stream_table,
    create_trial_run,
    create_trial_table,
)
from tallyboard.streaming.sink import LiveTable
from tallyboard.workitem import UPDATES_TABLE


def keep_loading(
    entries: DataFrame, target: LiveTable, quarantine: LiveTable, run: Run
) -> StreamingQuery:
    """Append valid entries as typed work items with their ``entry_id``, and quarantine the rest."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            target.append(select_valid_workitems(batch_df, "entry_id"), batch_id)
            quarantine.append(rejected(batch_df), batch_id)
        finally:
            batch_df.unpersist()

    return run.start(validate_entries(entries), process_batch)


def stream_load_workitems(spark: SparkSession, location: Location) -> DataFrame:
    """Trial run: ingest the raw entries and return each one's outcome, loaded or rejected."""
    target = create_trial_table(spark, "workitem")
    quarantine = create_trial_table(spark, "quarantine")
    entries = stream_table(spark, location, "workitem_intake")
    keep_loading(
        entries, target, quarantine, create_trial_run(spark)
    ).awaitTermination()

    output_cols = ["id", "story_point", "progress", "due_date", "overdue"]
    loaded_df = target.read().select(
        "entry_id", lit("loaded").alias("outcome"), *output_cols
    )
    rejected_df = quarantine.read().select("entry_id", lit("rejected").alias("outcome"))
    return loaded_df.unionByName(rejected_df, allowMissingColumns=True)


def keep_merging(
    rows: DataFrame,
    target: Table,
    run: Run,
    by_name: bool = False,
    narrow_by: str | None = None,
) -> StreamingQuery:
    """Merge incoming rows into an existing table, storing each distinct row once.

    The first batch also deduplicates the target. Later batches append only new rows. Rows are
    deduplicated against the target itself, so the job is stateless and replaying a batch is
    idempotent.

    Duplicates match on every column, so a batch reads only the target rows that share its
    ``narrow_by`` values. This defaults to the first column; choose one that is indexed or that
    increases over time.
    """
    require_existing(target)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id == 0:
            merge_into(target, batch_df, by_name)
            return
        target_df = target.read()
        batch_df = align_to_schema(batch_df, target_df.schema, by_name)
        pruned_df = target_df.where(
            build_pushdown_filter(batch_df, narrow_by or target_df.columns[0])
        )
        target.write(find_new_rows(pruned_df, batch_df), "append")

    return run.start(rows, process_batch)


def stream_merge_distinct(spark: SparkSession, location: Location) -> DataFrame:
    """Trial run: stream the update log into a copy of the archive."""
    updates = stream_table(spark, location, UPDATES_TABLE)
    archive = create_scratch_archive(spark, location)
    keep_merging(updates, archive, create_trial_run(spark)).awaitTermination()
    return archive.read()
