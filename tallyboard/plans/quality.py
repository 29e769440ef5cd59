"""Data quality reports: invalid input, referential integrity, reconciliation and late arrivals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    lower,
    nullif,
    posexplode,
    regexp_replace,
    struct,
    when,
    zeroifnull,
)

from tallyboard.functions.numbers import sum_or_zero
from tallyboard.functions.parsing import parse_date_strict
from tallyboard.functions.times import HOUR, floor_time, seconds_between
from tallyboard.operators.checks import (
    compare_by_key,
    find_orphaned_keys,
    profile_columns,
)
from tallyboard.operators.intake import normalize_entries, faults, is_valid
from tallyboard.operators.joins import join_on_keys
from tallyboard.operators.latest import latest
from tallyboard.sources.tables import Location, read_table, read_tables
from tallyboard.workitem import UPDATES_TABLE, WORKITEM_SCHEMA

# Absolute tolerance, in hours, for comparing sums of logged time.
TIME_TOLERANCE = 0.001


def list_validation_errors(raw_df: DataFrame) -> DataFrame:
    """Return one row per work-item schema violation in each raw entry."""
    # Apply the cheap validity check first to avoid building an error list for most entries.
    invalid_df = normalize_entries(raw_df, WORKITEM_SCHEMA).where(
        ~is_valid(WORKITEM_SCHEMA)
    )
    return invalid_df.select("entry_id", inline_outer(faults(WORKITEM_SCHEMA)))


def intake_rejects(
    spark: SparkSession, location: Location, table: str = "workitem_intake"
) -> DataFrame:
    """Report all validation errors in the raw entries so they can be fixed upstream."""
    return list_validation_errors(read_table(spark, location, table))


def validate_dates(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Parse ``input_col`` as ``yyyy-MM-dd`` into ``output_col`` and add an ``is_valid`` flag."""
    parsed_date = parse_date_strict(col(input_col))
    return df.withColumns(
        {"is_valid": parsed_date.isNotNull(), output_col: parsed_date}
    )


def validate_work_dates(spark: SparkSession, location: Location) -> DataFrame:
    """Flag each manually entered work date as valid or invalid."""
    work_dates_df = read_table(spark, location, "employee_output").select(
        "output_id", "work_date"
    )
    return validate_dates(work_dates_df, "work_date", "work_day")


def workitem_column_profile(
    spark: SparkSession, location: Location, table: str = "workitem"
) -> DataFrame:
    """Report null, empty and distinct value counts for every column."""
    return profile_columns(read_table(spark, location, table))


def find_label_variants(df: DataFrame, columns: list[str]) -> DataFrame:
    """Find labels that differ from ``usual_label`` only in case, whitespace or punctuation.

    ``usual_label`` is the most frequent spelling. KPIs match labels exactly, so each variant
    causes an undercount of ``row_count`` rows.
    """
    normalized_label = regexp_replace(lower("label"), r"[^\p{L}\p{N}]", "")
    labels_df = (
        df.unpivot([], columns, "column_name", "label")
        .groupBy("column_name", "label")
        .agg(count("*").alias("row_count"))
        .where(isnotnull("label"))
        .withColumn("letters", normalized_label)
    )
    top_label = F.min(struct(-col("row_count"), "label"))["label"]
    canonical_df = labels_df.groupBy("column_name", "letters").agg(
        top_label.alias("usual_label")
    )
    joined_df = join_on_keys(labels_df, canonical_df, ["column_name", "letters"])
    variants_df = joined_df.where(col("label") != col("usual_label"))
    return variants_df.select("column_name", "label", "usual_label", "row_count")


def misspelt_labels(
    spark: SparkSession, location: Location, table: str = UPDATES_TABLE
) -> DataFrame:
    """Report status and stage label variants with their likely canonical spelling."""
    return find_label_variants(read_table(spark, location, table), ["status", "stage"])


def count_rule_violations(items_df: DataFrame) -> DataFrame:
    """Count violating rows per tenant and rule, with the minimum id as an example."""
    rules = {
        "progress_out_of_range": ~col("progress").between(0, 100),
        "negative_estimate": (col("hours") < 0) | (col("story_point") < 0),
        "due_before_start": col("due_date") < col("start_date"),
        "updated_before_created": col("updateddate") < col("createddate"),
        "time_without_bookings": (col("logged_time") > 0)
        & (col("time_entry_count") == 0),
        "own_parent": col("parentid") == col("id"),
    }
    violations = array([when(is_violated, name) for name, is_violated in rules.items()])
    return (
        items_df.select("tenantid", "id", explode(violations).alias("rule"))
        .where(isnotnull("rule"))
        .groupBy("tenantid", "rule")
        .agg(count("*").alias("row_count"), F.min("id").alias("example_id"))
    )


def implausible_values(spark: SparkSession, location: Location) -> DataFrame:
    """Report per-tenant counts of work items that are well typed but violate business rules."""
    return count_rule_violations(read_table(spark, location, "workitem"))


def find_orphaned_references(
    items_df: DataFrame,
    summary_df: DataFrame,
    tenants_df: DataFrame,
    employees_df: DataFrame,
) -> DataFrame:
    """Find orphaned parent, tenant and login foreign keys, with row counts."""
    login_references = {
        "createdby": items_df,
        "updatedby": items_df,
        "assignee": summary_df,
    }
    return (
        find_orphaned_keys({"parentid": items_df}, items_df.select("id"))
        .union(
            find_orphaned_keys({"tenantid": items_df}, tenants_df.select("tenantid"))
        )
        .union(find_orphaned_keys(login_references, employees_df.select("login")))
    )


def broken_references(spark: SparkSession, location: Location) -> DataFrame:
    """Report references to parent items, tenants and employees that do not exist."""
    table_names = "workitem", "workitem_summary", "tenants", "employees"
    return find_orphaned_references(*read_tables(spark, location, *table_names))


def reconcile(items_df: DataFrame, summary_df: DataFrame) -> DataFrame:
    """Find ids missing from either table, or whose summary rows differ from the latest stage.

    Both sides are reduced to one row per id before the join.
    """
    latest_df = latest(items_df, ["id"], ["updateddate", "stage"]).withColumn(
        "is_stored", lit(True)
    )
    # Wrap the stage in an array so that min and max include nulls and comparisons are null-safe.
    stage_array = array("stage")
    summary_stats_df = summary_df.groupBy("id").agg(
        count("*").alias("summary_rows"),
        F.min(stage_array).alias("least"),
        F.max(stage_array).alias("greatest"),
    )
    mismatch_type = (
        when(isnull("summary_rows"), "missing_in_summary")
        .when(isnull("is_stored"), "missing_in_workitem")
        .when(
            (col("least") != stage_array) | (col("greatest") != stage_array),
            "stage_differs",
        )
    )
    return (
        latest_df.join(summary_stats_df, "id", "full")
        .select(
            "id",
            mismatch_type.alias("problem"),
            col("stage").alias("stored_stage"),
            zeroifnull("summary_rows").alias("summary_rows"),
        )
        .where(isnotnull("problem"))
    )


def reconcile_summary(spark: SparkSession, location: Location) -> DataFrame:
    """Report mismatches between the dashboard summary and the work-item table."""
    return reconcile(*read_tables(spark, location, "workitem", "workitem_summary"))


def diff_saves(updates_df: DataFrame, archive_df: DataFrame) -> DataFrame:
    """Find updates that exist in only one table or differ between them, listing changed columns."""
    diff_type = (
        when(~col("in_right"), "only_updates")
        .when(~col("in_left"), "only_archive")
        .when(col("changed_columns") != "", "changed")
    )
    return (
        compare_by_key(updates_df, archive_df, "update_id")
        .select(
            "update_id",
            diff_type.alias("difference"),
            when(diff_type == "changed", col("changed_columns")).alias(
                "changed_columns"
            ),
        )
        .where(isnotnull("difference"))
    )


def archive_diff(spark: SparkSession, location: Location) -> DataFrame:
    """Preview an archive merge by reporting new, archive-only and conflicting updates."""
    return diff_saves(*read_tables(spark, location, UPDATES_TABLE, "workitem_archive"))


def count_late_arrivals(updates_df: DataFrame) -> DataFrame:
    """Count late-arriving and future-dated updates per event date.

    An update is late if it was loaded after the hour or day of its event time had ended.
    """
    event_time = col("updateddate")
    load_time = col("loaded_at")
    deduped_df = (
        updates_df.where(event_time.isNotNull())
        .select("update_id", event_time, load_time)
        .distinct()
    )
    return deduped_df.groupBy(event_time.cast("date").alias("report_day")).agg(
        count("*").alias("updates"),
        count_if(floor_time(load_time, HOUR) > event_time).alias("missed_hour"),
        count_if(load_time.cast("date") > event_time.cast("date")).alias("missed_day"),
        count_if(event_time > load_time).alias("ahead_of_arrival"),
        F.max(seconds_between(event_time, load_time)).alias("max_delay_seconds"),
    )


def late_arrival_report(spark: SparkSession, location: Location) -> DataFrame:
    """Report daily counts of late-arriving rows that an hourly or daily batch would have missed."""
    return count_late_arrivals(read_table(spark, location, UPDATES_TABLE))


def audit_child_time(items_df: DataFrame) -> DataFrame:
    """Find items whose stored sub-item time differs from the total logged on direct children."""
    order_cols = ["updateddate", "parentid", "logged_time", "subworkitem_logged_time"]
    latest_df = latest(items_df, ["id"], order_cols)
    # Emit each item under both its own id and its parent's, so one aggregation replaces a self-join.
    roles = posexplode(array("id", nullif("parentid", "id"))).alias("role", "owner")
    is_child = col("role") == 1
    return (
        latest_df.select(roles, "logged_time", "subworkitem_logged_time")
        .groupBy(col("owner").alias("id"))
        .agg(
            bool_or(~is_child).alias("is_item"),
            count_if(is_child).alias("children"),
            sum_or_zero(when(~is_child, col("subworkitem_logged_time"))).alias(
                "stored_time"
            ),
            sum_or_zero(when(is_child, col("logged_time"))).alias("child_time"),
        )
        .where("is_item")
        .where(F.abs(col("child_time") - col("stored_time")) > TIME_TOLERANCE)
        .drop("is_item")
    )


def child_time_audit(spark: SparkSession, location: Location) -> DataFrame:
    """Report items whose stored sub-item time differs from the time logged on their children."""
    return audit_child_time(read_table(spark, location, "workitem"))
