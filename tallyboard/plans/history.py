"""Item histories reconstructed from the update log.

A history is an item's deduplicated updates with a non-null timestamp, ordered by timestamp and then
``update_id``. Arrival order has no effect. A null status is treated as a distinct status.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    try_divide,
    when,
)

from tallyboard.functions.numbers import sum_or_zero
from tallyboard.functions.times import DateTimeLike, at, hours_between, parse_datetime
from tallyboard.operators.latest import latest
from tallyboard.operators.ordered import as_of_join
from tallyboard.operators.sequences import Sequences, apply_over_ordered_groups
from tallyboard.operators.slices import get_current_time
from tallyboard.sources.tables import Location, read_table, read_tables
from tallyboard.workitem import DONE, DROPPED, UPDATE_ORDER, UPDATES_TABLE, is_open

# Columns whose changes are recorded in the audit trail.
AUDITED_TEXT_COLUMNS = ("name", "description", "status", "stage", "assignee")
AUDITED_NUMERIC_COLUMNS = ("story_point", "hours")

_FIELD_CHANGE_TYPE = (
    "struct<column_name: string, old_text: string, new_text: string, "
    "old_number: double, new_number: double>"
)


def apply_over_histories(
    updates: DataFrame,
    columns: Sequence[str],
    transform: Callable[[Sequences], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to each item's history, pruning to ``columns`` before the shuffle."""
    pruned = updates.where(isnotnull("updateddate")).select(
        "id", *UPDATE_ORDER, *columns
    )
    return apply_over_ordered_groups(
        pruned,
        ["id"],
        UPDATE_ORDER,
        lambda ordered: transform(ordered.without_copies()),
    )


def find_status_periods(updates: DataFrame) -> DataFrame:
    """Number each item's contiguous status periods, one per row; the last has null ``valid_to``."""
    return apply_over_histories(updates, ["status"], _build_status_periods)


def _build_status_periods(histories: Sequences) -> DataFrame:
    updates = (
        histories.with_previous("previous", ["status"])
        .with_running_sum("period_no", _is_status_start().cast("int"))
        .rows()
    )
    # Each update belongs to the current period, and a status change also closes the previous one.
    period_no = col("period_no").cast("int")
    current_period = struct(
        period_no.alias("period_no"), "status", lit(False).alias("closes")
    )
    closed_period = struct(
        (period_no - 1).alias("period_no"), "previous.status", lit(True).alias("closes")
    )
    periods = when(_is_status_change(), array(current_period, closed_period)).otherwise(
        array(current_period)
    )
    updated_at = col("updateddate")
    closes_period = col("closes")
    return (
        updates.select("id", updated_at, inline(periods))
        .groupBy("id", "period_no", "status")
        .agg(
            F.min(updated_at).alias("valid_from"),
            F.max(when(closes_period, updated_at)).alias("valid_to"),
            count_if(~closes_period).alias("versions"),
        )
    )


def status_periods(spark: SparkSession, location: Location) -> DataFrame:
    """Convert the update log to an SCD Type 2 table with one row per contiguous status period."""
    return find_status_periods(read_table(spark, location, UPDATES_TABLE))


def count_transitions(updates: DataFrame) -> DataFrame:
    """Count transitions per tenant and status pair, with mean and max hours in the old status."""
    transitions = apply_over_histories(
        updates, ["tenantid", "status"], _get_status_transitions
    )
    wait_hours = hours_between(col("entered.updateddate"), col("updateddate"))
    return transitions.groupBy(
        "tenantid",
        col("previous.status").alias("from_status"),
        col("status").alias("to_status"),
    ).agg(
        count("*").alias("moves"),
        avg(wait_hours).alias("mean_wait_hours"),
        F.max(wait_hours).alias("max_wait_hours"),
    )


def _get_status_transitions(histories: Sequences) -> DataFrame:
    """Return the updates that change status, with the old status's start time in ``entered``."""
    return (
        histories.with_previous("previous", ["status"])
        .where(_is_status_start())
        .with_previous("entered", ["updateddate"])
        .rows()
        .where(isnotnull("previous"))
    )


def status_transitions(spark: SparkSession, location: Location) -> DataFrame:
    """Report status transition counts and the wait times preceding them, per tenant."""
    return count_transitions(read_table(spark, location, UPDATES_TABLE))


def sum_time_in_status(updates: DataFrame, now: DateTimeLike) -> DataFrame:
    """Sum the hours spent per project and status, with each status's share of the project total.

    An update's status and project apply until the item's next update, or until ``now`` for the last
    one. Updates after ``now`` are ignored, and time in stage ``Done`` or ``Dropped`` is excluded.
    """
    cutoff = at(parse_datetime(now))
    filtered = updates.where(col("updateddate") <= cutoff)
    state_columns = ["projectid", "status", "stage"]

    def with_previous_state(histories: Sequences) -> DataFrame:
        return histories.with_previous(
            "earlier", [*state_columns, "updateddate"]
        ).rows()

    closed_intervals = apply_over_histories(
        filtered, state_columns, with_previous_state
    ).where(isnotnull("earlier"))
    current_states = latest(filtered, ["id"], UPDATE_ORDER, state_columns).select(
        *state_columns, "updateddate"
    )
    intervals = closed_intervals.select(
        "earlier.*", col("updateddate").alias("until")
    ).union(
        current_states.withColumn(
            "until", cutoff.cast(updates.schema["updateddate"].dataType)
        )
    )
    totals = (
        intervals.where(isnull("stage") | ~col("stage").isin(DONE, DROPPED))
        .groupBy("projectid", "status")
        .agg(F.sum(hours_between(col("updateddate"), col("until"))).alias("hours"))
    )
    # Each window partition holds only one row per status.
    project_hours = F.sum("hours").over(Window.partitionBy("projectid"))
    return totals.withColumn("share", try_divide("hours", project_hours))


def time_in_status(
    spark: SparkSession, location: Location, now: DateTimeLike | None = None
) -> DataFrame:
    """Report the time that each project's unfinished items spend in each status."""
    return sum_time_in_status(
        read_table(spark, location, UPDATES_TABLE), now or get_current_time(spark)
    )


def get_state_at_due_date(items: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the latest update at or before each id's due date, or nulls if there is none."""
    joined = as_of_join(
        items, updates, ["id"], "due_date", UPDATE_ORDER, carry=["status", "stage"]
    )
    return joined.select(
        "id", "due_date", "update_id", "updateddate", "status", "stage"
    )


def status_at_due_date(spark: SparkSession, location: Location) -> DataFrame:
    """Report each item's status and stage as of its due date."""
    return get_state_at_due_date(
        *read_tables(spark, location, "workitem", UPDATES_TABLE)
    )


def count_rework(updates: DataFrame) -> DataFrame:
    """Count the updates that reopen, reassign or re-estimate an item, per project.

    Changes to or from null are not counted. A change is attributed to the later update's project.
    """
    tracked_columns = ["stage", "assignee", "story_point"]
    lagged = apply_over_histories(
        updates,
        ["projectid", *tracked_columns],
        lambda histories: histories.with_previous("previous", tracked_columns).rows(),
    )
    points = col("story_point")
    prev_points = col("previous.story_point")
    return lagged.groupBy("projectid").agg(
        count_if((col("previous.stage") == DONE) & is_open()).alias("reopenings"),
        count_if(col("previous.assignee") != col("assignee")).alias("reassignments"),
        count_if(points != prev_points).alias("reestimates"),
        sum_or_zero(when(points != prev_points, points - prev_points)).alias(
            "points_added"
        ),
    )


def rework_by_project(spark: SparkSession, location: Location) -> DataFrame:
    """Report reopenings, reassignments and estimate changes per project."""
    return count_rework(read_table(spark, location, UPDATES_TABLE))


def list_field_changes(updates: DataFrame) -> DataFrame:
    """Return one row per update and changed audited field, with the old and new values.

    Comparisons are null-safe. Text and numeric values each have their own pair of columns.
    """
    audited_columns = [*AUDITED_TEXT_COLUMNS, *AUDITED_NUMERIC_COLUMNS]
    lagged = apply_over_histories(
        updates,
        ["updatedby", *audited_columns],
        lambda histories: histories.with_previous(
            "previous", ["update_id", *audited_columns]
        ).rows(),
    )

    def build_field_change(name: str) -> Column:
        old = col("previous")[name]
        new = col(name)
        null = lit(None)
        values = (
            (old, new, null, null)
            if name in AUDITED_TEXT_COLUMNS
            else (null, null, old, new)
        )
        return when(
            ~old.eqNullSafe(new), struct(lit(name), *values).cast(_FIELD_CHANGE_TYPE)
        )

    return (
        lagged.where(isnotnull("previous"))
        .withColumn("change", explode(array(*map(build_field_change, audited_columns))))
        .where(isnotnull("change"))
        .select(
            *("update_id", "change.column_name", "id"),
            col("previous.update_id").alias("previous_update_id"),
            *("updatedby", "updateddate", "change.old_text", "change.new_text"),
            *("change.old_number", "change.new_number"),
        )
    )


def field_change_log(spark: SparkSession, location: Location) -> DataFrame:
    """Return the audit trail of field changes, with editor, timestamp, and old and new values."""
    return list_field_changes(read_table(spark, location, UPDATES_TABLE))


def _is_status_change() -> Column:
    return isnotnull("previous") & ~col("status").eqNullSafe(col("previous.status"))


def _is_status_start() -> Column:
    return isnull("previous") | _is_status_change()
