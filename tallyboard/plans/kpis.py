"""Headline KPIs: total and completed work items, with breakdowns by stage and assignee.

Each KPI counts rows of a table with ``stage`` and ``assignee`` columns. Labels are matched exactly,
so a lowercase ``done`` stage counts as open. A null stage or assignee forms its own group.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    get,
    grouping,
    grouping_id,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from tallyboard.sources.tables import Location, read_table
from tallyboard.workitem import is_done, is_open

SUMMARY_TABLE = "workitem_summary"


def compute_dashboard_kpis(items: DataFrame) -> DataFrame:
    """Compute the five KPIs as rows of (``kpi``, ``dim``, ``n``).

    ``total`` and ``completed`` have a null ``dim`` and appear even when 0. ``by_stage``,
    ``by_assignee`` and ``open_by_assignee`` have one row per stage or assignee with a non-zero
    count. All are computed in one scan and one shuffle, so they are consistent with each other even
    during concurrent writes to the source.
    """
    counts = (
        _with_placeholder_row(items.select("stage", "assignee"))
        .groupingSets([[], ["stage"], ["assignee"]], "stage", "assignee")
        .agg(
            (grouping("stage") == 0).alias("per_stage"),
            (grouping("assignee") == 0).alias("per_assignee"),
            *_build_count_aggregates(),
        )
    )

    def build_kpi(name: str, dim: Column, count_column: str) -> Column:
        return struct(
            lit(name).alias("kpi"), dim.alias("dim"), col(count_column).alias("n")
        )

    stage = col("stage")
    assignee = col("assignee")
    null_dim = lit(None).cast("string")
    stage_kpis = array(build_kpi("by_stage", stage, "total_items"))
    assignee_kpis = array(
        build_kpi("by_assignee", assignee, "total_items"),
        build_kpi("open_by_assignee", assignee, "open_items"),
    )
    overall_kpis = array(
        build_kpi("total", null_dim, "total_items"),
        build_kpi("completed", null_dim, "completed_items"),
    )
    kpis = when(col("per_stage"), stage_kpis).when(col("per_assignee"), assignee_kpis)
    return counts.select(inline(kpis.otherwise(overall_kpis))).where(is_reported())


def is_reported() -> Column:
    """Return a predicate for the dashboard rows to show: non-zero counts and the overall totals."""
    return (col("n") > 0) | col("kpi").isin("total", "completed")


def kpi_dashboard(
    spark: SparkSession, location: Location, table: str = SUMMARY_TABLE
) -> DataFrame:
    """Report the five KPIs: total, completed, by stage, by assignee and open by assignee."""
    return compute_dashboard_kpis(read_table(spark, location, table))


def total_items(
    spark: SparkSession, location: Location, table: str = SUMMARY_TABLE
) -> DataFrame:
    """Count all work items."""
    return read_table(spark, location, table).agg(count("*").alias("item_count"))


def completed_items(
    spark: SparkSession, location: Location, table: str = SUMMARY_TABLE
) -> DataFrame:
    """Count completed work items."""
    return (
        read_table(spark, location, table)
        .where(is_done())
        .agg(count("*").alias("item_count"))
    )


def items_by_stage(
    spark: SparkSession, location: Location, table: str = SUMMARY_TABLE
) -> DataFrame:
    """Count work items per stage."""
    return _count_by(read_table(spark, location, table), "stage", "workitemsByStatus")


def items_by_assignee(
    spark: SparkSession, location: Location, table: str = SUMMARY_TABLE
) -> DataFrame:
    """Count work items per assignee."""
    return _count_by(
        read_table(spark, location, table), "assignee", "totalWorkitemByAssignee"
    )


def open_items_by_assignee(
    spark: SparkSession, location: Location, table: str = SUMMARY_TABLE
) -> DataFrame:
    """Count open work items per assignee, omitting assignees with none."""
    open_items = read_table(spark, location, table).where(is_open())
    return _count_by(open_items, "assignee", "openWorkitemByAssignee")


def compute_kpis_by_scope(items: DataFrame) -> DataFrame:
    """Roll up item counts, distinct assignees and completion rate by project, tenant and overall."""
    scope = get(lit(["project", "tenant", None, "all"]), grouping_id().cast("int"))
    return (
        _with_placeholder_row(
            items.select("tenantid", "projectid", "stage", "assignee")
        )
        .rollup("tenantid", "projectid")
        .agg(
            scope.alias("scope"),
            *_build_count_aggregates(),
            count_distinct("assignee").alias("assignees"),
        )
        .where((col("total_items") > 0) | (col("scope") == "all"))
        .select(
            "scope",
            "tenantid",
            "projectid",
            "total_items",
            "completed_items",
            "open_items",
            "assignees",
            try_divide("completed_items", "total_items").alias("completion_rate"),
        )
    )


def tenant_project_kpis(
    spark: SparkSession, location: Location, table: str = SUMMARY_TABLE
) -> DataFrame:
    """Report the dashboard totals per project, per tenant and overall."""
    return compute_kpis_by_scope(read_table(spark, location, table))


def _count_by(items: DataFrame, key: str, alias: str) -> DataFrame:
    return items.groupBy(key).agg(count("*").alias(alias))


def _with_placeholder_row(items: DataFrame) -> DataFrame:
    """Add an uncounted placeholder row, since grouping sets give no grand total on empty input."""
    placeholder = items.sparkSession.sql("SELECT false AS is_item")
    return items.withColumn("is_item", lit(True)).unionByName(
        placeholder, allowMissingColumns=True
    )


def _build_count_aggregates() -> list[Column]:
    return [
        count_if("is_item").alias("total_items"),
        count_if(is_done()).alias("completed_items"),
        count_if(is_open()).alias("open_items"),
    ]
