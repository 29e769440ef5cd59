"""Delivery metrics from the update log: cycle time, velocity, backlog and cumulative flow.

Updates with a null timestamp are ignored, and duplicate rows do not affect the results. All window
functions run over daily or weekly aggregates, so the date range bounds their partition size.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    explode,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    sequence,
    unix_date,
    when,
)

from tallyboard.functions.numbers import sum_or_zero
from tallyboard.functions.times import DateLike, at, hours_between, week_start
from tallyboard.operators.joins import join_on_keys
from tallyboard.operators.latest import get_earliest_records, latest
from tallyboard.operators.ordered import compute_exact_stats
from tallyboard.operators.slices import Slice
from tallyboard.periods import DEFAULT_FIRST_DAY, DEFAULT_LAST_DAY
from tallyboard.sources.tables import Location, read_table
from tallyboard.workitem import UPDATE_ORDER, UPDATES_TABLE, is_done, is_in_progress

VELOCITY_WEEKS = 4


def get_work_intervals(updates: DataFrame) -> DataFrame:
    """Return the first in-progress timestamp and the next done timestamp per project and id.

    Items missing either timestamp are excluded.
    """
    item_keys = ["projectid", "id"]
    in_progress = updates.where(is_in_progress())
    start_times = in_progress.groupBy(*item_keys).agg(
        F.min("updateddate").alias("started")
    )
    done_updates = updates.where(is_done()).select(*item_keys, "updateddate")
    return (
        join_on_keys(done_updates, start_times, item_keys, salted=True)
        .where(col("updateddate") >= col("started"))
        .groupBy(*item_keys, "started")
        .agg(F.min("updateddate").alias("finished"))
    )


def describe_cycle_times(updates: DataFrame) -> DataFrame:
    """Compute the finished item count and the mean, median and p90 cycle time per project."""
    hours = hours_between(col("started"), col("finished")).alias("hours")
    cycle_times = get_work_intervals(updates).select("projectid", hours)
    quantiles = {"median_hours": 0.5, "p90_hours": 0.9}
    stats = compute_exact_stats(cycle_times, ["projectid"], "hours", quantiles)
    return stats.withColumnsRenamed({"count": "finished_items", "mean": "mean_hours"})


def cycle_time_by_project(spark: SparkSession, location: Location) -> DataFrame:
    """Report cycle time per project, measured from first in progress to done."""
    return describe_cycle_times(read_table(spark, location, UPDATES_TABLE))


def compute_velocity(updates: DataFrame) -> DataFrame:
    """Compute completed items and points per project and week, with a four-week rolling mean.

    An item counts once, at its first update in stage ``Done``. Weeks start on Monday. A week with
    no completions produces no row but counts as 0 in the mean.
    """
    done_updates = updates.where(is_done() & isnotnull("updateddate"))
    weekly_totals = (
        get_earliest_records(
            done_updates, ["id"], UPDATE_ORDER, carry=["projectid", "story_point"]
        )
        .groupBy("projectid", week_start(col("updateddate")).alias("week_start"))
        .agg(
            count("*").alias("completed_items"),
            sum_or_zero("story_point").alias("story_points"),
        )
    )
    window = Window.partitionBy("projectid").orderBy(unix_date("week_start"))
    rolling_sum = F.sum("story_points").over(
        window.rangeBetween(-7 * (VELOCITY_WEEKS - 1), 0)
    )
    return weekly_totals.withColumn("four_week_mean", rolling_sum / VELOCITY_WEEKS)


def weekly_velocity(spark: SparkSession, location: Location) -> DataFrame:
    """Report the items and story points completed per project and week."""
    return compute_velocity(read_table(spark, location, UPDATES_TABLE))


def compute_weekly_backlog(updates: DataFrame) -> DataFrame:
    """Count items created and completed per project and week, with the end-of-week ``backlog``.

    Items are keyed by project and id. An item is created at its earliest known timestamp and
    completed at its first update in stage ``Done``. A week with neither event produces no row.
    """
    updated_at = col("updateddate")
    lifecycles = updates.groupBy("projectid", "id").agg(
        F.min(least("createddate", updated_at)).alias("created"),
        F.min(when(is_done(), updated_at)).alias("completed"),
    )
    event = col("event")
    weekly_counts = (
        lifecycles.unpivot("projectid", ["created", "completed"], "event", "moment")
        .where(isnotnull("moment"))
        .groupBy("projectid", week_start(col("moment")).alias("week_start"))
        .agg(
            count_if(event == "created").alias("created_items"),
            count_if(event == "completed").alias("completed_items"),
        )
    )
    window = Window.partitionBy("projectid").orderBy("week_start")
    net_change = col("created_items") - col("completed_items")
    return weekly_counts.withColumn("backlog", F.sum(net_change).over(window))


def weekly_backlog(spark: SparkSession, location: Location) -> DataFrame:
    """Report items created versus completed, and the resulting backlog, per project and week."""
    return compute_weekly_backlog(read_table(spark, location, UPDATES_TABLE))


def build_daily_snapshots(
    updates: DataFrame, first_day: DateLike, last_day: DateLike
) -> DataFrame:
    """Compute end-of-day item counts and story points per project and stage over a date range.

    An item's last update of a day is valid until the next day it is updated. Items are aggregated
    by project, stage and validity interval, and the intervals are exploded into days only after the
    last shuffle. This avoids materializing one row per item and day.
    """
    period = Slice.days(first_day, last_day)
    start_date = lit(period.start.date())
    end_date = lit(period.end.date())
    history = updates.where(col("updateddate") <= at(period.end))
    # Clamp earlier updates to the first day so that the latest state carries into the range.
    history = history.withColumn(
        "since", greatest(col("updateddate").cast("date"), start_date)
    )
    states = latest(
        history,
        ["id", "since"],
        UPDATE_ORDER,
        carry=["projectid", "stage", "story_point"],
    )
    next_update_date = lead("since").over(Window.partitionBy("id").orderBy("since"))
    return (
        states.withColumn("until", coalesce(date_sub(next_update_date, 1), end_date))
        .where(col("since") <= col("until"))
        .groupBy("projectid", "stage", "since", "until")
        .agg(count("*").alias("items"), sum_or_zero("story_point").alias("points"))
        .repartition("projectid", "stage")
        .withColumn("report_day", explode(sequence("since", "until")))
        .groupBy("report_day", "projectid", "stage")
        .agg(F.sum("items").alias("item_count"), F.sum("points").alias("story_points"))
    )


def cumulative_flow(
    spark: SparkSession,
    location: Location,
    first_day: DateLike = DEFAULT_FIRST_DAY,
    last_day: DateLike = DEFAULT_LAST_DAY,
) -> DataFrame:
    """Return end-of-day snapshots of each project's board, for flow and burndown charts."""
    return build_daily_snapshots(
        read_table(spark, location, UPDATES_TABLE), first_day, last_day
    )
