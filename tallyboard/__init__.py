"""Loading, merging and reporting for a multi-tenant work tracker, on Apache Spark."""

from tallyboard.sources.database import Database, DatabaseTable
from tallyboard.sources.parquet import ParquetTable
from tallyboard.sources.scratch import remove_scratch, scratch_scope
from tallyboard.sources.splits import Split
from tallyboard.sources.tables import Location, Table, open_table, read_table
from tallyboard.streaming.runs import Run
from tallyboard.streaming.sink import LiveTable
from tallyboard.workitem import WORKITEM_SCHEMA

__all__ = [
    "WORKITEM_SCHEMA",
    "Database",
    "DatabaseTable",
    "LiveTable",
    "Location",
    "ParquetTable",
    "Run",
    "Split",
    "Table",
    "open_table",
    "read_table",
    "remove_scratch",
    "scratch_scope",
]
