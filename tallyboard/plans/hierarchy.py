"""Reports that traverse graphs to any depth: parent items, reporting lines and item handovers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, zeroifnull

from tallyboard.functions.numbers import sum_or_zero
from tallyboard.operators.components import connected_components
from tallyboard.operators.forest import find_roots, compute_subtree_totals
from tallyboard.operators.joins import join_on_keys, drop_null_keys
from tallyboard.operators.latest import latest
from tallyboard.sources.tables import Location, read_table, read_tables
from tallyboard.workitem import UPDATES_TABLE, is_open


def resolve_item_hierarchy(items: DataFrame) -> DataFrame:
    """Return each id's root and depth based on its latest parent, or the reason it has no root."""
    latest_items = latest(items, ["id"], ["updateddate", "parentid"])
    return find_roots(latest_items.select("id", col("parentid").alias("parent")))


def workitem_hierarchy(spark: SparkSession, location: Location) -> DataFrame:
    """Report each work item's root and depth, flagging broken parent links and cycles."""
    return resolve_item_hierarchy(read_table(spark, location, "workitem"))


def roll_up_effort(items: DataFrame) -> DataFrame:
    """Total the items, estimated hours and logged time of each subtree, using the latest rows."""
    nodes = latest(
        items, ["id"], ["updateddate", "parentid", "hours", "logged_time"]
    ).select(
        "id",
        col("parentid").alias("parent"),
        lit(1).cast("long").alias("subtree_items"),
        zeroifnull("hours").alias("estimated_time"),
        zeroifnull("logged_time").alias("logged_time"),
    )
    return compute_subtree_totals(
        nodes, ["subtree_items", "estimated_time", "logged_time"]
    )


def subtree_effort_rollup(spark: SparkSession, location: Location) -> DataFrame:
    """Roll up estimated and logged time over each work item and all its descendants."""
    return roll_up_effort(read_table(spark, location, "workitem"))


def roll_up_organisation(
    managers: DataFrame, employees: DataFrame, summary: DataFrame
) -> DataFrame:
    """Count managers, employees and open rows per manager's subtree, by latest reporting line."""
    open_counts = (
        summary.where(is_open()).groupBy(col("assignee").alias("login")).count()
    )
    team_totals = (
        employees.join(open_counts, "login", "left")
        .groupBy(col("manager_id").alias("id"))
        .agg(count("*").alias("people"), sum_or_zero("count").alias("work"))
    )
    latest_managers = latest(
        managers.where(isnotnull("id")), ["id"], ["recorded_at", "reports_to"]
    )
    nodes = latest_managers.join(team_totals, "id", "left").select(
        "id",
        col("reports_to").alias("parent"),
        lit(1).cast("long").alias("org_managers"),
        zeroifnull("people").alias("org_employees"),
        zeroifnull("work").alias("open_items"),
    )
    return compute_subtree_totals(
        nodes, ["org_managers", "org_employees", "open_items"]
    )


def manager_org_rollup(spark: SparkSession, location: Location) -> DataFrame:
    """Roll up headcount and open items under each manager across all reporting levels."""
    tables = read_tables(spark, location, "managers", "employees", "workitem_summary")
    return roll_up_organisation(*tables)


def find_teams(updates: DataFrame) -> DataFrame:
    """Group assignees into connected components, linking those ever assigned the same item.

    Each assignee of an item is linked only to its first assignee in name order. This yields the
    same components as linking every pair, with just one edge per assignment.
    """
    assignments = (
        drop_null_keys(updates, ["id", "assignee"]).select("id", "assignee").distinct()
    )
    item_stats = assignments.groupBy("id").agg(
        F.min("assignee").alias("first"), count("*").alias("count")
    )
    edges = join_on_keys(
        assignments, item_stats.where(col("count") > 1), ["id"], "left"
    ).select(col("assignee").alias("a"), coalesce("first", "assignee").alias("b"))
    return connected_components(edges).toDF("assignee", "group_id", "group_size")


def collaboration_groups(spark: SparkSession, location: Location) -> DataFrame:
    """Infer teams as groups of assignees connected by item handovers."""
    return find_teams(read_table(spark, location, UPDATES_TABLE))
