"""Time-dependent reports, pinned to the default reporting period's anchor timestamp.

Like the other reports for that period, these return the same rows regardless of when they run.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyboard.models import finish
from tallyboard.periods import DEFAULT_ANCHOR, DEFAULT_REPORT_DAY
from tallyboard.plans import extracts, history, workload
from tallyboard.sources.tables import Location


def updates_last_hour(spark: SparkSession, location: Location) -> DataFrame:
    """Return rows updated in the hour ending at the anchor timestamp."""
    return extracts.updates_last_hour(spark, location, now=DEFAULT_ANCHOR)


def managers_saved_today(spark: SparkSession, location: Location) -> DataFrame:
    """Return manager records saved between midnight and the anchor timestamp."""
    return extracts.managers_today_so_far(spark, location, now=DEFAULT_ANCHOR)


def overdue_by_assignee(spark: SparkSession, location: Location) -> DataFrame:
    """Report each assignee's open work items that were due before the anchor timestamp."""
    return workload.overdue_by_assignee(spark, location, now=DEFAULT_ANCHOR)


def open_item_aging(spark: SparkSession, location: Location) -> DataFrame:
    """Report open work items by project, stage and age as of the report date."""
    return workload.open_item_aging(spark, location, today=DEFAULT_REPORT_DAY)


def time_in_status(spark: SparkSession, location: Location) -> DataFrame:
    """Report time in status for each project's unfinished items as of the anchor timestamp."""
    return history.time_in_status(spark, location, now=DEFAULT_ANCHOR)


def forecast_project_finish(spark: SparkSession, location: Location) -> DataFrame:
    """Forecast each project's completion as of the start of the report date."""
    return finish.forecast_project_finish(spark, location, today=DEFAULT_REPORT_DAY)
