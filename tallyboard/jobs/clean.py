"""Publish a cleaned work-item table for reporting, with an audit log of every repair."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat_ws,
    inline,
    isnull,
    lit,
    nullif,
    struct,
    translate,
    when,
)

from tallyboard.functions.maps import comparable, from_comparable
from tallyboard.functions.numbers import is_finite
from tallyboard.operators.columns import convert_nested_columns
from tallyboard.operators.joins import join_on_keys
from tallyboard.operators.latest import latest
from tallyboard.sources.scratch import frozen, new_scratch_table
from tallyboard.sources.tables import Location, Table, open_table

# Columns included in the job's result, and the subset it can repair.
TRACKED_COLUMNS = (
    "projectid",
    "tenantid",
    "parentid",
    "progress",
    "start_date",
    "due_date",
    "updateddate",
    "hours",
    "stage",
    "status",
)
REPAIRABLE_COLUMNS = ("parentid", "progress", "due_date", "hours", "stage", "status")

# Characters ignored when comparing labels: space, hyphen and non-breaking hyphen.
LABEL_SEPARATORS = " -\u2011"


def get_latest_records(items_df: DataFrame) -> DataFrame:
    """Return the latest record per id by ``updateddate``, breaking ties on the other columns."""
    order_columns = dict.fromkeys(
        ["updateddate", *TRACKED_COLUMNS, *items_df.drop("id").columns]
    )
    latest_df = latest(
        convert_nested_columns(items_df, comparable), ["id"], list(order_columns)
    ).select(items_df.columns)
    return convert_nested_columns(latest_df, from_comparable, items_df.schema)


def find_repairs(items_df: DataFrame, placeholder: float) -> DataFrame:
    """Return ``old`` and ``new`` structs of :data:`REPAIRABLE_COLUMNS` per ``id`` needing repair.

    Stage and status are standardized to their most frequent spelling. Invalid values are set to
    null: blank labels, unknown or self-referencing parents, progress outside 0 to 100, hours that
    are negative, non-finite or equal to ``placeholder``, and due dates before the start date.
    """
    df = items_df.select("id", "start_date", *REPAIRABLE_COLUMNS)
    parents_df = items_df.select("id", col("id").alias("known_parent"))
    df = join_on_keys(df, parents_df, ["parentid"], "left", ["id"], salted=True)
    for column in ("stage", "status"):
        keyed_df = df.withColumn("letters", _normalize_label(column))
        df = join_on_keys(
            keyed_df, _most_frequent_spellings(items_df, column), ["letters"], "left"
        )

    hours = col("hours")
    due_date = col("due_date")
    repair_exprs = {
        "parentid": nullif("known_parent", "id"),
        "progress": when(col("progress").between(0, 100), col("progress")),
        "due_date": when(due_date < col("start_date"), None).otherwise(due_date),
        "hours": when(
            is_finite("hours") & (hours >= 0) & (hours != placeholder), hours
        ),
        "stage": col("usual_stage"),
        "status": col("usual_status"),
    }
    new_values = struct(
        *(repair_exprs[name].alias(name) for name in REPAIRABLE_COLUMNS)
    )
    return df.select(
        "id", struct(*REPAIRABLE_COLUMNS).alias("old"), new_values.alias("new")
    ).where("old != new")


def publish_clean_items(
    source: Table, target: Table, repairs: Table, placeholder: float = 9999
) -> DataFrame:
    """Overwrite the target with one cleaned row per work item and log each change to ``repairs``.

    Cleaning is idempotent; see :func:`find_repairs` for the rules. Returns the tracked columns read
    back from the target, plus a ``repaired`` column listing those that changed.
    """
    if len({source.address, target.address, repairs.address}) < 3:
        raise ValueError(
            "the source, the clean table and the repair record must be three tables"
        )
    with (
        frozen(get_latest_records(source.read())) as items_df,
        frozen(find_repairs(items_df, placeholder)) as repairs_df,
    ):
        repair_exprs = {
            name: when(isnull("new"), col(name)).otherwise(col("new")[name])
            for name in REPAIRABLE_COLUMNS
        }
        repairs.write(_explode_changes(repairs_df), "overwrite")
        clean_df = items_df.join(repairs_df, "id", "left").withColumns(repair_exprs)
        target.write(clean_df.select(items_df.columns), "overwrite")

    repaired_names = [
        when(bool_or(col("column_name") == name), name) for name in REPAIRABLE_COLUMNS
    ]
    summary_df = (
        repairs.read()
        .groupBy("id")
        .agg(concat_ws(",", *repaired_names).alias("repaired"))
    )
    return target.read().select("id", *TRACKED_COLUMNS).join(summary_df, "id", "left")


def publish_clean_workitems(spark: SparkSession, location: Location) -> DataFrame:
    """Dry run: publish a cleaned work-item table and report what was repaired."""
    output_tables = new_scratch_table(spark, "clean"), new_scratch_table(
        spark, "repairs"
    )
    return publish_clean_items(open_table(spark, location, "workitem"), *output_tables)


def _normalize_label(column: str) -> Column:
    """Lowercase ASCII letters and remove separators, returning null if the result is empty."""
    normalized = translate(
        column, string.ascii_uppercase + LABEL_SEPARATORS, string.ascii_lowercase
    )
    return nullif(normalized, lit(""))


def _most_frequent_spellings(items_df: DataFrame, column: str) -> DataFrame:
    most_frequent = F.min(struct(-col("count"), column))[column].alias(
        f"usual_{column}"
    )
    return (
        items_df.groupBy(column)
        .count()
        .groupBy(_normalize_label(column).alias("letters"))
        .agg(most_frequent)
    )


def _explode_changes(repairs: DataFrame) -> DataFrame:
    def build_change_struct(name: str) -> Column:
        old, new = (col(version)[name].cast("string") for version in ("old", "new"))
        return struct(
            lit(name).alias("column_name"), old.alias("old"), new.alias("new")
        )

    changes_df = repairs.select(
        "id", inline(array(*map(build_change_struct, REPAIRABLE_COLUMNS)))
    )
    return changes_df.where("not old <=> new").toDF(
        "id", "column_name", "old_value", "new_value"
    )
