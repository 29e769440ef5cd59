"""Jobs that merge or upsert rows into an existing table.

The target must exist. An interrupted run loses no data, and a rerun either completes the work or is
a no-op; see ``rewrite`` on the Parquet and database tables.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, struct, when

from tallyboard.operators.columns import align_to_schema
from tallyboard.operators.joins import join_on_keys
from tallyboard.operators.latest import latest
from tallyboard.operators.merge import (
    distinct_rows,
    find_candidate_duplicate_keys,
    merge_distinct,
    find_new_rows,
)
from tallyboard.sources.scratch import frozen, materialize, create_working_copy
from tallyboard.sources.tables import (
    Location,
    Table,
    open_table,
    read_table,
    require_existing,
)
from tallyboard.workitem import UPDATE_ORDER, UPDATES_TABLE

# Columns that an upsert overwrites with values from the item's latest update.
UPSERT_COLUMNS = ("projectid", "status", "stage", "story_point", "hours", "updateddate")


def merge_rows(
    source: Table,
    target: Table,
    where: Column | str | None = None,
    by_name: bool = False,
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Merge the source rows matching ``where`` into the target, deduplicating on all columns.

    Existing duplicates in the target are removed too. A changed row is added without replacing the
    old one. ``transform``, if given, is applied to the incoming rows first; columns are then
    matched by position unless ``by_name`` is set. Nothing is written if casting to the target
    schema would change an incoming value.
    """
    require_existing(target)
    incoming_df = source.read() if where is None else source.read().where(where)
    merge_into(target, transform(incoming_df) if transform else incoming_df, by_name)
    return target.read()


def merge_into(target: Table, incoming_df: DataFrame, by_name: bool = False) -> None:
    """Merge and deduplicate rows, rewriting only where the target already contains duplicates.

    A table or partition without duplicates, which is the state after any merge, keeps its files and
    only has the missing rows appended.
    """
    target.settle()
    existing_df = target.read()
    partition_cols = target.layout()
    incoming_df = align_to_schema(incoming_df, existing_df.schema, by_name)
    duplicate_keys_df = find_candidate_duplicate_keys(existing_df, partition_cols)
    if partition_cols:
        with frozen(duplicate_keys_df.distinct()) as partitions_df:
            if not partitions_df.isEmpty():
                target.rewrite(distinct_rows, partitions_df)
    elif not duplicate_keys_df.isEmpty():
        target.rewrite(lambda df: merge_distinct(df, incoming_df))
        return
    target.write(find_new_rows(target.read(), incoming_df), "append")


def transform_and_merge(spark: SparkSession, location: Location) -> DataFrame:
    """Dry run: merge each work item's stage and last editor into a copy of the summary."""

    def with_owner(items_df: DataFrame) -> DataFrame:
        owner = coalesce("updatedby", "createdby").alias("owner")
        return items_df.select("id", "tenantid", "projectid", "stage", owner)

    summary = create_working_copy(
        read_table(spark, location, "workitem_summary"), "summary"
    )
    return merge_rows(
        open_table(spark, location, "workitem"), summary, transform=with_owner
    )


def filter_and_merge(
    spark: SparkSession, location: Location, item: str = "28"
) -> DataFrame:
    """Dry run: merge the updates of one work item into a copy of the archive."""
    updates = open_table(spark, location, UPDATES_TABLE)
    return merge_rows(
        updates, create_scratch_archive(spark, location), col("id") == item
    )


def merge_distinct_rows(spark: SparkSession, location: Location) -> DataFrame:
    """Dry run: merge the whole update log into a copy of the archive."""
    return merge_rows(
        open_table(spark, location, UPDATES_TABLE),
        create_scratch_archive(spark, location),
    )


def add_missing_rows(
    source: Table,
    target: Table,
    where: Column | str | None = None,
    by_name: bool = False,
) -> DataFrame:
    """Append the distinct source rows that match ``where`` and are missing from the target.

    On an already deduplicated target, such as one written by :func:`merge_rows`, this gives the
    same result without scanning for duplicates. Use it for routine merges into a large table.
    """
    require_existing(target)
    target.settle()
    with source.snapshot() as source_df:
        incoming_df = source_df if where is None else source_df.where(where)
        target.write(find_new_rows(target.read(), incoming_df, by_name), "append")
    return target.read()


def append_unarchived_updates(spark: SparkSession, location: Location) -> DataFrame:
    """Dry run: append the missing updates to a copy of the archive without rewriting it."""
    return add_missing_rows(
        open_table(spark, location, UPDATES_TABLE),
        create_scratch_archive(spark, location),
    )


def create_scratch_archive(spark: SparkSession, location: Location) -> Table:
    """Copy the archive to scratch space as the merge target for a dry run."""
    return create_working_copy(
        read_table(spark, location, "workitem_archive"), "archive"
    )


def upsert_latest_updates(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Upsert the latest update for each id into the existing rows.

    A row is updated only if it is strictly older than the update, with null timestamps sorting
    first. Only :data:`UPSERT_COLUMNS` are overwritten, and no rows are deleted. Inserted rows take
    every column available in the log and are null elsewhere.
    """
    common_cols = [name for name in existing_df.columns if name in updates_df.columns]
    value_cols = [name for name in common_cols if name not in ("id", *UPDATE_ORDER)]
    latest_df = materialize(
        latest(updates_df, ["id"], UPDATE_ORDER, value_cols).select(*common_cols),
        "newest",
    )

    incoming_ts = col("save.updateddate")
    existing_ts = col("updateddate")
    is_stale = (existing_ts < incoming_ts) | (
        existing_ts.isNull() & incoming_ts.isNotNull()
    )
    update_exprs = {
        name: when(is_stale, col("save")[name]).otherwise(col(name))
        for name in UPSERT_COLUMNS
    }
    changes_df = latest_df.select("id", struct(*UPSERT_COLUMNS).alias("save"))
    # Use a left join plus an anti join, since Spark cannot split a skewed key in a full outer join.
    joined_df = join_on_keys(existing_df, changes_df, ["id"], "left", salted=True)
    inserts_df = latest_df.join(existing_df.select("id").distinct(), "id", "anti")
    return (
        joined_df.withColumns(update_exprs)
        .drop("save")
        .unionByName(inserts_df, allowMissingColumns=True)
    )


def upsert_items(source: Table, target: Table) -> DataFrame:
    """Upsert the update log into a work-item table: update stale rows and insert new ids."""
    require_existing(target)
    target.rewrite(
        lambda existing_df: upsert_latest_updates(existing_df, source.read())
    )
    return target.read()


def upsert_workitem_state(spark: SparkSession, location: Location) -> DataFrame:
    """Dry run: upsert the update log into a copy of the work items' state."""
    state_df = read_table(spark, location, "workitem").select(
        "id", *UPSERT_COLUMNS, "logged_time"
    )
    return upsert_items(
        open_table(spark, location, UPDATES_TABLE),
        create_working_copy(state_df, "item_state"),
    )
