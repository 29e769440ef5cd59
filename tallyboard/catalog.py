"""Registry of the reports and jobs exposed by the CLI."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module, resources
from types import ModuleType

from pyspark.sql import DataFrame

from tallyboard import anchored, jobs, models, plans, streaming
from tallyboard.jobs import (
    clean,
    incremental,
    layout,
    load,
    mart,
    merge,
    publish,
    retention,
)
from tallyboard.plans import estimates, extracts
from tallyboard.plans.activity import query_tables
from tallyboard.streaming import activity, ingest, items, sessions, sink

Report = Callable[..., DataFrame]

JOBS = (
    load.load_entries,
    load.load_typed_rows,
    publish.copy_table,
    publish.publish_effort,
    publish.publish_sql,
    publish.rebuild_summary,
    merge.merge_rows,
    merge.add_missing_rows,
    merge.upsert_items,
    incremental.extract_new_rows,
    incremental.backfill_effort,
    incremental.publish_daily_counts,
    incremental.restate_daily_counts,
    layout.lay_out_by_day,
    retention.archive_saves,
    retention.offboard,
    clean.publish_clean_items,
    mart.publish_mart,
    extracts.extract_days,
    extracts.extract_recent,
    query_tables,
    estimates.store_daily_sketches,
    estimates.active_between,
    ingest.keep_loading,
    ingest.keep_merging,
    activity.keep_hourly_effort,
    activity.keep_rolling_effort,
    activity.keep_plan_counts,
    items.keep_dashboard,
    items.keep_stalled_items,
    items.read_stalled_items,
    sessions.keep_sessions,
    sink.read_live_table,
)


def discover_reports() -> dict[str, Report]:
    """Map names to public functions that need only ``(spark, location)`` and return a DataFrame."""
    reports = {}
    for package in (plans, models, jobs, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            reports |= _find_module_reports(import_module(module.name))
    return reports


def with_standard_period(report: Report) -> Report:
    """Return the report pinned to the default period, even if it normally uses the current time."""
    return getattr(anchored, report.__name__, report)


def get_sql_definition(report: Report) -> str | None:
    """Return the report's equivalent DuckDB SQL for the default period, or None if it has none."""
    package, _, _ = report.__module__.rpartition(".")
    sql_file = resources.files(package) / "sql" / f"{report.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None


def _find_module_reports(module: ModuleType) -> dict[str, Report]:
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and _is_report(inspect.signature(function))
    }


def _is_report(signature: inspect.Signature) -> bool:
    required = [p.name for p in signature.parameters.values() if p.default is p.empty]
    return (
        required == ["spark", "location"] and signature.return_annotation is DataFrame
    )
