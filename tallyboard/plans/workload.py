"""Workload reports: open items by assignee, aging, overdue items and estimated vs. logged time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    explode_outer,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    row_number,
    sequence,
)

from tallyboard.functions.numbers import is_finite, sum_or_zero
from tallyboard.functions.parsing import parse_date_strict
from tallyboard.functions.times import (
    DateLike,
    DateTimeLike,
    at,
    parse_day,
    parse_datetime,
    week_start,
    count_working_days,
)
from tallyboard.operators.joins import join_on_keys, drop_null_keys
from tallyboard.operators.latest import latest
from tallyboard.operators.ordered import count_overlaps
from tallyboard.operators.slices import get_current_time
from tallyboard.periods import DEFAULT_FIRST_DAY, DEFAULT_LAST_DAY
from tallyboard.sources.tables import Location, read_table, read_tables
from tallyboard.workitem import is_done, is_open


def compare_estimates(items_df: DataFrame) -> DataFrame:
    """Compare estimated and logged hours per project and type for completed rows that have both."""
    is_eligible = (
        is_done() & (col("hours") > 0) & is_finite("hours") & is_finite("logged_time")
    )
    return (
        items_df.where(is_eligible)
        .groupBy("projectid", "workitemtypeid")
        .agg(
            count("*").alias("item_count"),
            F.sum("hours").alias("estimated_time"),
            F.sum("logged_time").alias("logged_time"),
            (F.sum("logged_time") / F.sum("hours")).alias("overrun_ratio"),
            count_if(col("logged_time") > col("hours")).alias("items_over"),
        )
    )


def estimate_vs_logged_time(spark: SparkSession, location: Location) -> DataFrame:
    """Report estimated vs. logged hours for completed work items."""
    return compare_estimates(read_table(spark, location, "workitem"))


def count_overdue_items(
    items_df: DataFrame, summary_df: DataFrame, now: DateTimeLike
) -> DataFrame:
    """Count open items due before ``now`` per assignee, with the earliest due date.

    Uses the latest record for each item id. An item counts once for each of its assignees in the
    summary, or under a null assignee if it is missing from the summary.
    """
    items_df = drop_null_keys(items_df, ["id"])
    summary_df = drop_null_keys(summary_df, ["id"])
    is_overdue = is_open() & (col("due_date") < at(parse_datetime(now)))
    overdue_df = latest(items_df, ["id"], ["updateddate", "stage", "due_date"]).where(
        is_overdue
    )
    assignments_df = summary_df.select("id", "assignee").distinct()
    # Use inner and anti joins, since Spark cannot split a skewed key on the right of a left join.
    matched_df = join_on_keys(assignments_df, overdue_df, ["id"]).select(
        "assignee", "due_date"
    )
    unmatched_df = overdue_df.join(assignments_df.select("id").distinct(), "id", "anti")
    return (
        matched_df.union(unmatched_df.select(lit(None), "due_date"))
        .groupBy("assignee")
        .agg(count("*").alias("late_items"), F.min("due_date").alias("oldest_due"))
    )


def overdue_by_assignee(
    spark: SparkSession, location: Location, now: DateTimeLike | None = None
) -> DataFrame:
    """Report overdue open items per assignee as of ``now`` (default: the current time)."""
    now = now or get_current_time(spark)
    return count_overdue_items(
        *read_tables(spark, location, "workitem", "workitem_summary"), now
    )


def count_open_items_by_age(items_df: DataFrame, today: DateLike) -> DataFrame:
    """Count open rows per project and stage, bucketed by calendar days since creation.

    Rows created after ``today`` are excluded.
    """
    age_days = datediff(lit(parse_day(today)), col("createddate").cast("date"))
    return (
        items_df.where(is_open() & (age_days.isNull() | (age_days >= 0)))
        .groupBy("projectid", "stage")
        .agg(
            count_if(age_days.between(0, 6)).alias("days_0_6"),
            count_if(age_days.between(7, 29)).alias("days_7_29"),
            count_if(age_days.between(30, 89)).alias("days_30_89"),
            count_if(age_days >= 90).alias("days_90_up"),
            count_if(age_days.isNull()).alias("undated"),
        )
    )


def open_item_aging(
    spark: SparkSession, location: Location, today: DateLike | None = None
) -> DataFrame:
    """Report open items by project, stage and age as of ``today`` (default: the current date)."""
    today = today or get_current_time(spark).date()
    return count_open_items_by_age(read_table(spark, location, "workitem"), today)


def rank_assignees_by_open_items(summary_df: DataFrame, top_n: int) -> DataFrame:
    """Return each tenant's ``top_n`` assignees by open row count, with their share of the total.

    Ties are broken by assignee name.
    """
    counts_df = (
        summary_df.where(is_open() & isnotnull("assignee"))
        .groupBy("tenantid", "assignee")
        .agg(count("*").alias("open_items"))
    )
    # Spark applies the rank limit within each task before the shuffle. Computing the total with a
    # window would prevent that and shuffle all of a large tenant's assignees to one task.
    rank_window = Window.partitionBy("tenantid").orderBy(desc("open_items"), "assignee")
    ranked_df = counts_df.withColumn("place", row_number().over(rank_window))
    totals_df = counts_df.groupBy("tenantid").agg(F.sum("open_items").alias("total"))
    share = (col("open_items") / col("total")).alias("share")
    return (
        ranked_df.where(col("place") <= top_n)
        .join(totals_df, "tenantid")
        .select("tenantid", "place", "assignee", "open_items", share)
    )


def top_assignees_per_tenant(
    spark: SparkSession, location: Location, top_n: int = 5
) -> DataFrame:
    """Report the assignees with the most open items in each tenant."""
    return rank_assignees_by_open_items(
        read_table(spark, location, "workitem_summary"), top_n
    )


def compute_team_workload(
    summary_df: DataFrame, employees_df: DataFrame, managers_df: DataFrame
) -> DataFrame:
    """Aggregate assignee KPIs by direct manager, grouping work with no known manager under null."""
    assignee_kpis_df = summary_df.groupBy(col("assignee").alias("login")).agg(
        count("*").alias("total_items"),
        count_if(is_done()).alias("completed_items"),
        count_if(is_open()).alias("open_items"),
    )
    kpi_cols = assignee_kpis_df.columns[1:]
    team_kpis_df = (
        assignee_kpis_df.join(
            employees_df.select("login", "manager_id"), "login", "left"
        )
        .groupBy("manager_id")
        .agg(
            count("login").alias("assignees"),
            *(F.sum(name).alias(name) for name in kpi_cols)
        )
    )
    latest_managers_df = latest(managers_df, ["id"], ["recorded_at", "manager_name"])
    joined_df = team_kpis_df.join(
        latest_managers_df, col("manager_id") == col("id"), "left"
    )
    return joined_df.select("manager_id", "manager_name", "assignees", *kpi_cols)


def manager_team_workload(spark: SparkSession, location: Location) -> DataFrame:
    """Report assignee KPIs rolled up to each assignee's manager."""
    return compute_team_workload(
        *read_tables(spark, location, "workitem_summary", "employees", "managers")
    )


def count_custom_fields(items_df: DataFrame) -> DataFrame:
    """Count total and completed rows and sum story points per tenant, custom field and value."""
    exploded_fields = explode("customfields").alias("field_name", "field_value")
    return (
        items_df.select("tenantid", "stage", "story_point", exploded_fields)
        .groupBy("tenantid", "field_name", "field_value")
        .agg(
            count("*").alias("item_count"),
            count_if(is_done()).alias("completed_items"),
            F.sum("story_point").alias("story_points"),
        )
    )


def custom_field_breakdown(spark: SparkSession, location: Location) -> DataFrame:
    """Report item counts and story points per tenant, custom field and value."""
    return count_custom_fields(read_table(spark, location, "workitem"))


def count_schedule_overlaps(items_df: DataFrame, summary_df: DataFrame) -> DataFrame:
    """Count overlaps among each assignee's open, scheduled items, per assignee and item.

    An item's schedule runs from the start date to the due date of its latest record. Items that
    are due before they start are excluded.
    """
    schedules_df = latest(items_df, ["id"], ["updateddate", "start_date", "due_date"])
    schedules_df = schedules_df.where(col("start_date") <= col("due_date")).drop(
        "updateddate"
    )
    assignments_df = (
        summary_df.where(is_open() & isnotnull("assignee"))
        .select("assignee", "id")
        .distinct()
    )
    joined_df = join_on_keys(assignments_df, schedules_df, ["id"])
    return count_overlaps(
        joined_df, ["assignee"], "id", "start_date", "due_date", "overlapping_items"
    )


def assignee_schedule_overlaps(spark: SparkSession, location: Location) -> DataFrame:
    """Report how many of the same assignee's other open items overlap each open item's schedule."""
    return count_schedule_overlaps(
        *read_tables(spark, location, "workitem", "workitem_summary")
    )


def compute_weekly_workload(
    items_df: DataFrame,
    summary_df: DataFrame,
    output_df: DataFrame,
    first_day: DateLike,
    last_day: DateLike,
) -> DataFrame:
    """Compute planned and reported hours per employee and week within a date range.

    Each item's latest estimate is allocated evenly across its assignees and scheduled working days
    (Monday to Friday). Days are counted rather than exploded, so a schedule of any length yields
    at most one row per assignee and week in the range. Reported entries are deduplicated, and
    those without a valid date are excluded.
    """
    range_start = lit(parse_day(first_day))
    range_end = lit(parse_day(last_day))
    start = col("start_date").cast("date")
    due = col("due_date").cast("date")
    overlap_start = greatest(start, range_start)
    overlap_end = least(due, range_end)
    week = col("week_start")
    schedules_df = latest(
        items_df, ["id"], ["updateddate", "start_date", "due_date", "hours"]
    ).where(
        is_finite("hours")
        & (col("hours") > 0)
        & (start <= due)
        & (overlap_start <= overlap_end)
    )
    assignments_df = (
        drop_null_keys(summary_df, ["id", "assignee"])
        .select("id", "assignee")
        .distinct()
    )
    assigned_schedules_df = schedules_df.join(
        assignments_df.groupBy("id").agg(count("*").alias("holders")), "id"
    )
    working_days = count_working_days(
        greatest(overlap_start, week), least(overlap_end, date_add(week, 6))
    )
    allocated_hours = (
        col("hours") / col("holders") / count_working_days(start, due) * working_days
    )
    week_starts = sequence(
        week_start(overlap_start), overlap_end, expr("INTERVAL 7 DAY")
    )
    planned_df = (
        join_on_keys(assignments_df, assigned_schedules_df, ["id"])
        .withColumn("week_start", explode_outer(week_starts))
        .where(working_days > 0)
        .select(col("assignee").alias("login"), week, allocated_hours.alias("planned"))
    )

    work_date = parse_date_strict(col("work_date"))
    is_eligible = (
        isnotnull("login")
        & is_finite("hours_worked")
        & work_date.between(range_start, range_end)
    )
    entries_df = output_df.where(is_eligible).distinct()
    reported_df = entries_df.select(
        "login", week_start(work_date).alias("week_start"), "hours_worked"
    )
    return (
        planned_df.unionByName(reported_df, allowMissingColumns=True)
        .groupBy("login", "week_start")
        .agg(
            count("planned").alias("planned_items"),
            sum_or_zero("planned").alias("planned_hours"),
            sum_or_zero("hours_worked").alias("reported_hours"),
        )
    )


def planned_vs_reported_hours(
    spark: SparkSession,
    location: Location,
    first_day: DateLike = DEFAULT_FIRST_DAY,
    last_day: DateLike = DEFAULT_LAST_DAY,
) -> DataFrame:
    """Compare planned and reported hours per employee and week."""
    tables = read_tables(
        spark, location, "workitem", "workitem_summary", "employee_output"
    )
    return compute_weekly_workload(*tables, first_day, last_day)
