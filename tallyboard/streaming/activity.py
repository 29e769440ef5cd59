"""Streaming activity reports. Each micro-batch writes only the report rows that it changes."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    current_timestamp,
    explode,
    isnotnull,
)
from pyspark.sql.streaming import StreamingQuery

from tallyboard.functions.times import HOUR, MINUTE, format_date, floor_time, seconds
from tallyboard.operators.joins import enrich_stream
from tallyboard.plans.activity import aggregate_effort_by_hour, build_effort_aggregates
from tallyboard.sources.tables import Location, Table, open_table
from tallyboard.streaming.runs import (
    Run,
    stream_table,
    create_trial_run,
    create_trial_table,
)
from tallyboard.streaming.sink import LiveTable
from tallyboard.workitem import UPDATES_TABLE

ANCHOR_STEP = 15 * MINUTE


def deduplicate_updates(updates: DataFrame, *columns: str) -> DataFrame:
    """Drop updates with a null timestamp and remove duplicates, however late they arrive.

    ``dropDuplicates`` would shuffle every copy of an update to one task, whereas an aggregation
    combines them before the shuffle. The current timestamp is fixed for each batch and its replays,
    so an update is new if and only if all its copies have the same ``seen_at``.
    """
    return (
        updates.where(isnotnull("updateddate"))
        .withColumn("seen_at", current_timestamp())
        .groupBy("update_id", "updateddate", *columns)
        .agg((F.min("seen_at") == F.max("seen_at")).alias("is_new"))
        .where("is_new")
        .drop("is_new")
    )


def keep_hourly_effort(
    updates: DataFrame, report: LiveTable, run: Run
) -> StreamingQuery:
    """Incrementally aggregate effort by clock hour and status, counting each update once."""
    keys = ["hour_start", "status"]

    def sum_measures(df: DataFrame) -> DataFrame:
        measures = df.drop(*keys).columns
        return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in measures))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        report.fold(aggregate_effort_by_hour(batch_df), batch_id, keys, sum_measures)

    return run.start(
        deduplicate_updates(updates, "status", "story_point", "hours"), process_batch
    )


def stream_hourly_effort(spark: SparkSession, location: Location) -> DataFrame:
    """Trial run: stream the update log into the hourly effort report."""
    updates = stream_table(spark, location, UPDATES_TABLE)
    report = create_trial_table(spark, "hourly_effort")
    keep_hourly_effort(updates, report, create_trial_run(spark)).awaitTermination()
    return report.read()


def aggregate_effort_by_sliding_window(updates: DataFrame) -> DataFrame:
    """Aggregate effort by status over one-hour windows that slide every 15 minutes.

    Both bounds are inclusive. Spark's sliding windows are end-exclusive, so the window starts
    (``anchor``) are generated here: four per row, or five for a row exactly on a quarter hour.
    """
    event_time = col("updateddate")
    bucketed_df = updates.where(event_time.isNotNull()).withColumn(
        "quarter", floor_time(event_time, ANCHOR_STEP)
    )
    window_starts = [
        col("quarter") - seconds(offset) for offset in range(0, HOUR + 1, ANCHOR_STEP)
    ]
    return (
        bucketed_df.withColumn("anchor", explode(array(*window_starts)))
        .where(event_time <= col("anchor") + seconds(HOUR))
        .groupBy("anchor", "status")
        .agg(*build_effort_aggregates())
    )


def keep_rolling_effort(
    updates: DataFrame, report: LiveTable, run: Run
) -> StreamingQuery:
    """Incrementally aggregate effort over one-hour windows that slide every 15 minutes."""
    return run.start(
        aggregate_effort_by_sliding_window(updates),
        partial(report.update, keys=["anchor", "status"]),
    )


def stream_rolling_hour_effort(spark: SparkSession, location: Location) -> DataFrame:
    """Trial run: stream the update log into the rolling-hour effort report."""
    updates = stream_table(spark, location, UPDATES_TABLE)
    report = create_trial_table(spark, "rolling_effort")
    keep_rolling_effort(updates, report, create_trial_run(spark)).awaitTermination()
    return report.read()


def keep_plan_counts(
    updates: DataFrame, tenants: Table, report: LiveTable, run: Run
) -> StreamingQuery:
    """Incrementally count rows by plan, status and day. Unmatched tenants get a null plan.

    A ``tenants`` table in a database is re-read for each batch. If it is stored as Parquet, restart
    the job to pick up changes.
    """
    plans_df = tenants.read().select("tenantid", "plan_name")
    timestamped_df = updates.where(isnotnull("updateddate")).select(
        "tenantid", "status", "updateddate"
    )
    keys = ["plan_name", "status", "date_column"]
    counts_df = (
        enrich_stream(timestamped_df, plans_df, "tenantid")
        .withColumn("date_column", format_date(col("updateddate")))
        .groupBy(*keys)
        .agg(count("*").alias("item_count"))
    )
    return run.start(counts_df, partial(report.update, keys=keys))


def stream_daily_status_by_plan(spark: SparkSession, location: Location) -> DataFrame:
    """Trial run: stream the update log into the daily status counts per subscription plan."""
    updates = stream_table(spark, location, UPDATES_TABLE)
    report = create_trial_table(spark, "plan_counts")
    tenants = open_table(spark, location, "tenants")
    keep_plan_counts(
        updates, tenants, report, create_trial_run(spark)
    ).awaitTermination()
    return report.read()
