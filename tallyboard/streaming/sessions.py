"""Streaming sessionization of editor activity.

Spark's ``session_window`` shuffles all of an editor's updates to one task and, without a watermark
that drops late rows, emits every session in every batch. Instead, each batch is pre-aggregated into
tumbling windows (slots) as long as the session gap. A slot cannot contain a gap between sessions,
so each forms one partial session, and even a constantly active service account produces only 48 a
day. These partial sessions are then merged with the stored sessions.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnotnull
from pyspark.sql.streaming import StreamingQuery

from tallyboard.functions.times import MINUTE, at, floor_time, seconds
from tallyboard.sources.scratch import frozen
from tallyboard.sources.tables import Location
from tallyboard.streaming.activity import deduplicate_updates
from tallyboard.streaming.runs import (
    Run,
    stream_table,
    create_trial_run,
    create_trial_table,
)
from tallyboard.streaming.sink import LiveTable
from tallyboard.workitem import UPDATES_TABLE

# Inactivity timeout. A longer gap ends a session; a gap of exactly this length does not.
SESSION_GAP = 30 * MINUTE


def sessionize_by_slot(updates: DataFrame) -> DataFrame:
    """Build one session per editor and slot, spanning the first to the last update in the slot."""
    slot = floor_time(col("updateddate"), SESSION_GAP).alias("slot")
    return (
        updates.groupBy("updatedby", slot)
        .agg(
            F.min("updateddate").alias("session_start"),
            F.max("updateddate").alias("session_end"),
            count("*").alias("saves"),
        )
        .drop("slot")
    )


def merge_sessions(sessions: DataFrame) -> DataFrame:
    """Merge each editor's sessions that overlap or are at most ``SESSION_GAP`` apart."""
    window = Window.partitionBy("updatedby").orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = col("session_start") > max_previous_end + seconds(SESSION_GAP)
    return (
        sessions.withColumn("after_gap", is_new_session)
        .withColumn("session", count_if("after_gap").over(window))
        .groupBy("updatedby", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("saves").alias("saves"),
        )
        .drop("session")
    )


def keep_sessions(updates: DataFrame, report: LiveTable, run: Run) -> StreamingQuery:
    """Maintain each editor's sessions. A late-arriving update may merge two sessions.

    Each batch replaces only the sessions within ``SESSION_GAP`` of its time range for that editor.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with frozen(sessionize_by_slot(batch_df)) as slots_df:
            adjacent_df = _find_adjacent_sessions(report.before(batch_id), slots_df)
            merged_df = merge_sessions(slots_df.unionByName(adjacent_df))
            keys = ["updatedby", "session_start"]
            report.update(
                merged_df, batch_id, keys, removed=adjacent_df, sort_by="session_end"
            )

    return run.start(
        deduplicate_updates(updates.where(isnotnull("updatedby")), "updatedby"),
        process_batch,
    )


def stream_edit_sessions(spark: SparkSession, location: Location) -> DataFrame:
    """Trial run: stream the update log into the editor sessions report."""
    updates = stream_table(spark, location, UPDATES_TABLE)
    report = create_trial_table(spark, "sessions")
    keep_sessions(updates, report, create_trial_run(spark)).awaitTermination()
    return report.read()


def _find_adjacent_sessions(
    existing_df: DataFrame | None, slots_df: DataFrame
) -> DataFrame:
    """Return stored sessions within ``SESSION_GAP`` of the range of their editor's new slots."""
    ranges_df = slots_df.groupBy(col("updatedby").alias("editor")).agg(
        (F.min("session_start") - seconds(SESSION_GAP)).alias("since"),
        (F.max("session_end") + seconds(SESSION_GAP)).alias("until"),
    )
    lower_bound = (
        existing_df and ranges_df.agg(F.min("since").cast("timestamp_ntz")).first()[0]
    )
    if not lower_bound:
        return slots_df.limit(0)
    join_condition = expr(
        "updatedby = editor AND session_end >= since AND session_start <= until"
    )
    return existing_df.where(col("session_end") >= at(lower_bound)).join(
        ranges_df, join_condition, "semi"
    )
