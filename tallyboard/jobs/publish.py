"""Idempotent jobs that overwrite a target with a derived table."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct

from tallyboard.functions.times import DateTimeLike
from tallyboard.operators.latest import latest
from tallyboard.operators.slices import Slice
from tallyboard.operators.views import run_sql
from tallyboard.periods import DEFAULT_ANCHOR
from tallyboard.plans.activity import aggregate_effort_by_second
from tallyboard.sources.scratch import new_scratch_table
from tallyboard.sources.tables import Location, Table, open_table
from tallyboard.workitem import IN_PROGRESS, UPDATE_ORDER, UPDATES_TABLE

STATUS_DETAIL_SQL = """
    SELECT createddate, name, description, status, count(*) AS item_count
    FROM source
    WHERE status = :status
    GROUP BY ALL
"""


def publish(
    source: Table, target: Table, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to the source and overwrite the target's schema and data."""
    if source.address == target.address:
        raise ValueError(
            "a result cannot be published over the table that it is made from"
        )
    target.write(transform(source.read()), "overwrite")
    return target.read()


def copy_table(source: Table, target: Table, mode: str = "error") -> DataFrame:
    """Copy a table using save mode ``overwrite``, ``append``, ``ignore`` or ``error``."""
    if source.address == target.address:
        raise ValueError("a table cannot be copied onto itself")
    target.write(source.read(), mode)
    return target.read()


def publish_effort(source: Table, target: Table, anchor: DateTimeLike) -> DataFrame:
    """Publish the effort per status and second over the rest of the anchor's hour."""
    period = Slice.rest_of_hour(anchor)
    return publish(
        source, target, lambda updates: aggregate_effort_by_second(updates, period)
    )


def publish_hourly_effort(
    spark: SparkSession, location: Location, anchor: DateTimeLike = DEFAULT_ANCHOR
) -> DataFrame:
    """Dry run: publish the rest-of-hour effort report and read it back."""
    target = new_scratch_table(spark, "hourly_effort")
    return publish_effort(open_table(spark, location, UPDATES_TABLE), target, anchor)


def publish_sql(
    source: Table,
    target: Table,
    sql: str,
    view: str = "source",
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Publish the result of a Spark SQL statement, with the source registered as ``view``."""
    return publish(
        source, target, lambda df: run_sql(df.sparkSession, sql, {view: df}, parameters)
    )


def publish_in_progress_detail(spark: SparkSession, location: Location) -> DataFrame:
    """Dry run: publish in-progress row counts by creation time, name and description."""
    source = open_table(spark, location, UPDATES_TABLE)
    target = new_scratch_table(spark, "status_detail")
    return publish_sql(
        source, target, STATUS_DETAIL_SQL, parameters={"status": IN_PROGRESS}
    )


def summarize_items(updates: DataFrame) -> DataFrame:
    """Return one row per id with its latest values and its count of distinct updates."""
    state_cols = ["tenantid", "projectid", "stage", "assignee"]
    latest_df = latest(updates, ["id"], UPDATE_ORDER, carry=state_cols)
    # Count distinct updates separately so that the count shuffles only two narrow columns.
    version_counts_df = updates.groupBy("id").agg(
        count_distinct("update_id").alias("versions")
    )
    return latest_df.join(version_counts_df, "id").select(
        "id", *state_cols, "updateddate", "versions"
    )


def rebuild_summary(source: Table, target: Table) -> DataFrame:
    """Overwrite the dashboard summary with one row per item, derived from the update log."""
    return publish(source, target, summarize_items)


def rebuild_workitem_summary(spark: SparkSession, location: Location) -> DataFrame:
    """Dry run: rebuild the summary with exactly one row per work item."""
    return rebuild_summary(
        open_table(spark, location, UPDATES_TABLE), new_scratch_table(spark, "summary")
    )
