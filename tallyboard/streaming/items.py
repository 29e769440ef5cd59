"""Streaming reports based on each item's latest state.

Spark's state store holds one update per item. Each micro-batch upserts its changed items into a
live state table, and updates only the report rows affected by them or by advancing event time.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, extract, lit
from pyspark.sql.streaming import StreamingQuery

from tallyboard.functions.times import at
from tallyboard.operators.latest import latest
from tallyboard.plans.kpis import compute_dashboard_kpis, is_reported
from tallyboard.sources.scratch import frozen
from tallyboard.sources.tables import Location
from tallyboard.streaming.runs import (
    Run,
    stream_table,
    create_trial_run,
    create_trial_table,
)
from tallyboard.streaming.sink import LiveTable
from tallyboard.workitem import UPDATE_ORDER, UPDATES_TABLE, is_in_progress

STALL_DAYS = 14

_STALLED_ITEM_COLUMNS = ("id", "projectid", "assignee", "updateddate")


def keep_dashboard(
    updates: DataFrame, states: LiveTable, report: LiveTable, run: Run
) -> StreamingQuery:
    """Maintain the five KPIs, counting each item once by its latest stage and assignee.

    Each batch retracts its items' previous states from the counts and adds their new states.
    """

    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy("kpi", "dim").agg(F.sum("n").alias("n")).where(is_reported())

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with frozen(batch_df) as changed_df:
            previous_kpis_df = compute_dashboard_kpis(
                states.look_up(changed_df, batch_id, ["id"])
            )
            delta_df = compute_dashboard_kpis(changed_df).union(
                previous_kpis_df.withColumn("n", -col("n"))
            )
            report.fold(delta_df, batch_id, ["dim", "kpi"], sum_counts)
            states.update(changed_df, batch_id, ["id"])

    return run.start(
        latest(updates, ["id"], UPDATE_ORDER, carry=["stage", "assignee"]),
        process_batch,
    )


def stream_kpi_dashboard(spark: SparkSession, location: Location) -> DataFrame:
    """Trial run: stream the update log into the five dashboard KPIs."""
    updates = stream_table(spark, location, UPDATES_TABLE)
    report = create_trial_table(spark, "kpis")
    states = create_trial_table(spark, "items")
    keep_dashboard(updates, states, report, create_trial_run(spark)).awaitTermination()
    return report.read()


def keep_stalled_items(
    updates: DataFrame,
    states: LiveTable,
    report: LiveTable,
    run: Run,
    days: int = STALL_DAYS,
) -> StreamingQuery:
    """Maintain a report of in-progress items that have not been updated for ``days`` days.

    Idle time is measured against the maximum event time seen. An update to any item can therefore
    mark another as stalled, and an item's own update clears it again. ``states`` holds in-progress
    items sorted by last update, and each batch reads only those that have just crossed the idle
    threshold. Read the report with :func:`read_stalled_items`.
    """
    event_time = col("updateddate")
    clock_table = report.beside("clock")
    idle_threshold = timedelta(days=days)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with frozen(batch_df) as changed_df:
            event_times_df = changed_df.select(
                lit("newest save").alias("clock"), event_time
            )
            clock_table.fold(
                _get_latest_clock_record(event_times_df),
                batch_id,
                ["clock"],
                _get_latest_clock_record,
            )
            previous_max_time, max_time = (
                _get_max_event_time(clock_table.before(i))
                for i in (batch_id, batch_id + 1)
            )

            in_progress_df = candidates_df = changed_df.where(is_in_progress()).select(
                *_STALLED_ITEM_COLUMNS
            )
            states.update(
                in_progress_df,
                batch_id,
                ["id"],
                removed=changed_df,
                sort_by="updateddate",
            )
            if previous_max_time:
                after_cutoff_df = states.before(batch_id + 1).where(
                    event_time > at(previous_max_time - idle_threshold)
                )
                candidates_df = after_cutoff_df.union(
                    in_progress_df.where(
                        event_time <= at(previous_max_time - idle_threshold)
                    )
                )
            stalled_df = (
                candidates_df.where(event_time <= at(max_time - idle_threshold))
                if max_time
                else candidates_df
            )
            report.update(stalled_df, batch_id, ["id"], removed=changed_df)

    timestamped_df = updates.where(event_time.isNotNull())
    latest_df = latest(
        timestamped_df, ["id"], UPDATE_ORDER, carry=["projectid", "assignee", "status"]
    )
    return run.start(latest_df, process_batch)


def read_stalled_items(report: LiveTable) -> DataFrame:
    """Read the stalled items report, adding each item's idle time in whole days."""
    max_time = report.beside("clock").read().select("updateddate").scalar()
    idle_days = extract(lit("day"), max_time - col("updateddate"))
    return report.read().withColumn("idle_days", idle_days)


def stream_stalled_items(spark: SparkSession, location: Location) -> DataFrame:
    """Trial run: stream the update log into the report of items idle for two weeks."""
    updates = stream_table(spark, location, UPDATES_TABLE)
    report = create_trial_table(spark, "stalled")
    states = create_trial_table(spark, "items")
    keep_stalled_items(
        updates, states, report, create_trial_run(spark)
    ).awaitTermination()
    return read_stalled_items(report)


def _get_latest_clock_record(ticks: DataFrame) -> DataFrame:
    return latest(ticks, ["clock"], ["updateddate"])


def _get_max_event_time(clock_df: DataFrame | None) -> datetime | None:
    return (
        clock_df and clock_df.agg(F.max("updateddate").cast("timestamp_ntz")).first()[0]
    )
