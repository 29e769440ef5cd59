"""Work item schema and the stage and status values used by the reports."""

from pyspark.sql import Column
from pyspark.sql.functions import col
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The stage (board column) of completed items, and the status (workflow state) of active items.
DONE = "Done"
IN_PROGRESS = "In-Progress"

# The stage of abandoned items.
DROPPED = "Dropped"

# The fields of the work item table in storage order, followed by the non-nullable fields.
FIELD_TYPES = {
    "id": StringType(),
    "projectid": StringType(),
    "tenantid": StringType(),
    "workitemid": StringType(),
    "parentid": StringType(),
    "budget_type": StringType(),
    "story_point": DoubleType(),
    "progress": IntegerType(),
    "name": StringType(),
    "description": StringType(),
    "start_date": TimestampNTZType(),
    "due_date": TimestampNTZType(),
    "createdby": StringType(),
    "createddate": TimestampNTZType(),
    "updatedby": StringType(),
    "updateddate": TimestampNTZType(),
    "prioritiesid": StringType(),
    "sectionid": StringType(),
    "hours": DoubleType(),
    "workitemtypeid": StringType(),
    "workitemstatusid": StringType(),
    "workflowid": StringType(),
    "stage": StringType(),
    "display_order": IntegerType(),
    "overdue": BooleanType(),
    "logged_time": DoubleType(),
    "subworkitem_logged_time": DoubleType(),
    "time_entry_count": IntegerType(),
    "subworkitem_time_entry_count": IntegerType(),
    "status": StringType(),
    "customfields": MapType(StringType(), StringType()),
}
REQUIRED_FIELDS = ("id", "projectid", "tenantid", "workitemid", "createdby", "overdue")

WORKITEM_SCHEMA = StructType(
    [
        StructField(name, dtype, name not in REQUIRED_FIELDS)
        for name, dtype in FIELD_TYPES.items()
    ]
)

# The update log, which gets one row each time an item is saved.
UPDATES_TABLE = "workitem_updates"

# Sort key for an item's updates in that log. A null timestamp sorts as the oldest.
UPDATE_ORDER = ("updateddate", "update_id")


def is_done() -> Column:
    """Return whether the stage is exactly ``Done``, or null if the stage is null."""
    return col("stage") == DONE


def is_open() -> Column:
    """Return whether the stage is not ``Done``. A null stage is neither open nor done."""
    return col("stage") != DONE


def is_in_progress() -> Column:
    """Return whether the status is exactly ``In-Progress``, or null if the status is null."""
    return col("status") == IN_PROGRESS
