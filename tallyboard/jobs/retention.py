"""Data retention jobs: archive old updates and offboard tenants.

Both copy the rows, verify the copy, and only then delete the originals in one staged rewrite. An
interrupted run therefore loses no data, and a rerun either completes the work or is a no-op.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    regexp_replace,
    sha2,
    struct,
    substring,
)

from tallyboard.functions.times import DateTimeLike, at, parse_datetime
from tallyboard.jobs.merge import create_scratch_archive, merge_into
from tallyboard.operators.bloom import mark_possible_matches
from tallyboard.operators.joins import join_on_keys, drop_null_keys
from tallyboard.operators.merge import except_all, find_new_rows
from tallyboard.periods import DEFAULT_FIRST_DAY
from tallyboard.sources.parquet import ParquetTable
from tallyboard.sources.scratch import frozen, new_scratch_path, create_working_copy
from tallyboard.sources.tables import (
    Location,
    Table,
    open_table,
    read_table,
    require_existing,
)
from tallyboard.workitem import UPDATE_ORDER, UPDATES_TABLE

# Tables that contain a tenant's work-item data.
TENANT_TABLES = ("workitem", UPDATES_TABLE, "workitem_archive", "workitem_summary")


def archive_saves(log: Table, archive: Table, cut_off: DateTimeLike) -> DataFrame:
    """Move updates loaded before ``cut_off`` to the archive, except each item's latest update.

    The archive is deduplicated, while duplicates remaining in the log are preserved. Returns the
    union of both tables, with ``stored_in`` identifying each row's table.
    """
    is_expired = col("loaded_at") < at(parse_datetime(cut_off))
    if log.address == archive.address:
        raise ValueError("a log cannot be its own archive")
    for table in (log, archive):
        require_existing(table)
        table.settle()

    newest = (
        drop_null_keys(log.read(), ["id"])
        .groupBy("id")
        .agg(
            F.max(struct(*UPDATE_ORDER)).alias("newest"),
            bool_or(is_expired).alias("has_old"),
        )
    )
    is_candidate = is_expired & isnotnull("id")
    with (
        frozen(newest.where("has_old").drop("has_old")) as newest,
        _split_updates(log.read().where(is_candidate), newest) as split,
        frozen(split.moving) as to_archive_df,
    ):
        merge_into(archive, to_archive_df)
        if not find_new_rows(archive.read(), to_archive_df).isEmpty():
            raise RuntimeError(
                "the archive lacks moved rows, so the log is left as it is"
            )
        if not to_archive_df.isEmpty():
            log.rewrite(
                lambda df: df.where(~is_candidate.eqNullSafe(True)).union(split.staying)
            )
    retained_df = log.read().withColumn("stored_in", lit("log"))
    return retained_df.union(archive.read().withColumn("stored_in", lit("archive")))


def archive_old_updates(
    spark: SparkSession,
    location: Location,
    cut_off: DateTimeLike = f"{DEFAULT_FIRST_DAY}T00:00",
) -> DataFrame:
    """Dry run: move old updates from a copy of the update log to a copy of the archive."""
    log = create_working_copy(read_table(spark, location, UPDATES_TABLE), "log")
    return archive_saves(log, create_scratch_archive(spark, location), cut_off)


def offboard(
    spark: SparkSession,
    location: Location,
    tenants: Sequence[str] | DataFrame,
    exports: str,
    tables: Sequence[str] = TENANT_TABLES,
) -> DataFrame:
    """Export and then delete the given tenants' rows from each table, and return an audit report.

    ``tenants`` is a list of ids or a single-column DataFrame. Each tenant's rows are written to
    ``exports/TABLE/export=NAME``, where the name starts with the tenant id. The report counts the
    exported and retained rows and items per table and tenant, read back after the writes.
    """
    if not isinstance(tenants, DataFrame):
        tenants = spark.range(1).select(
            explode(lit(list(tenants)).cast("array<string>"))
        )
    tables_by_name = {name: open_table(spark, location, name) for name in tables}
    for table in tables_by_name.values():
        require_existing(table)
        table.settle()

    audit_dfs = []
    offboarding_df = (
        tenants.toDF("tenantid").select(col("tenantid").cast("string")).distinct()
    )
    with frozen(
        offboarding_df.withColumn("_export", _export_folder_name())
    ) as offboarding_df:
        for name, table in tables_by_name.items():
            exported_df = _move_to_tenant_exports(
                table, offboarding_df, ParquetTable(spark, f"{exports}/{name}")
            )
            audit_df = _count_exported_and_retained(exported_df, table.read())
            audit_dfs.append(audit_df.select(lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.union, audit_dfs)


def offboard_tenants(
    spark: SparkSession, location: Location, plan: str = "free"
) -> DataFrame:
    """Dry run: offboard the tenants on one plan from copies of the work-item tables."""
    scratch_path = new_scratch_path(spark, "tables")
    for name in TENANT_TABLES:
        open_table(spark, scratch_path, name).write(
            read_table(spark, location, name), "error"
        )
    offboarding_df = read_table(spark, location, "tenants").where(
        col("plan_name") == plan
    )
    return offboard(
        spark,
        scratch_path,
        offboarding_df.select("tenantid"),
        new_scratch_path(spark, "exports"),
    )


class _UpdateSplit(NamedTuple):
    moving: DataFrame
    staying: DataFrame


@contextmanager
def _split_updates(saves: DataFrame, newest: DataFrame) -> Iterator[_UpdateSplit]:
    """Yield the updates split into those superseded by their item's ``newest`` and the rest.

    A Bloom filter rules out most updates as the latest, so only the remaining candidates are
    shuffled. They are materialized first because the salted join reads them twice. The join result
    is also materialized, since both outputs use it.
    """
    sort_key = struct(*UPDATE_ORDER)
    flagged_df = mark_possible_matches(saves, struct("id", sort_key), newest, "_fits")
    superseded_df = flagged_df.where(~col("_fits")).drop("_fits")
    is_earlier = (sort_key < col("newest")).eqNullSafe(True)
    with frozen(flagged_df.where("_fits").drop("_fits")) as candidates_df:
        joined_df = join_on_keys(candidates_df, newest, ["id"], "left", salted=True)
        with frozen(
            joined_df.withColumn("_earlier", is_earlier).drop("newest")
        ) as compared_df:
            yield _UpdateSplit(
                superseded_df.union(compared_df.where("_earlier").drop("_earlier")),
                compared_df.where(~col("_earlier")).drop("_earlier"),
            )


def _move_to_tenant_exports(
    table: Table, offboarding_df: DataFrame, folder: ParquetTable
) -> DataFrame:
    """Move the offboarded tenants' rows from the table to their exports and read the exports back.

    ``offboarding_df`` has one row per ``tenantid``, with the export partition name in ``_export``.
    """
    observation = Observation()
    tenant_rows_df = join_on_keys(table.read(), offboarding_df, ["tenantid"])
    tenant_rows_df = tenant_rows_df.withColumn("export", col("_export")).drop("_export")
    with frozen(
        tenant_rows_df.observe(observation, count("*").alias("rows"))
    ) as tenant_rows_df:
        export_table = folder.partitioned("export", tenant_rows_df.schema)
        # Append only missing rows, so data exported by an earlier run is never overwritten.
        missing_df = (
            except_all(tenant_rows_df, export_table.read())
            if export_table.exists()
            else tenant_rows_df
        )
        export_table.write(missing_df.hint("rebalance", "export"), "append")
        exported_df = export_table.read()
        if not except_all(tenant_rows_df, exported_df).isEmpty():
            raise RuntimeError(f"{export_table.path} lacks rows, so none is erased")
        if observation.get["rows"]:
            table.rewrite(
                lambda df: join_on_keys(df, offboarding_df, ["tenantid"], "anti")
            )
    return exported_df


def _export_folder_name() -> Column:
    """Build a unique, path-safe folder name for any tenant id."""
    sanitized_id = substring(regexp_replace("tenantid", "[^A-Za-z0-9-]", "_"), 1, 40)
    return concat_ws("_", sanitized_id, substring(sha2("tenantid", 256), 1, 32))


def _count_exported_and_retained(
    exported_df: DataFrame, retained_df: DataFrame
) -> DataFrame:
    dfs_by_side = {"exported": exported_df, "kept": retained_df}
    labeled_dfs = (
        dfs_by_side[side].select("tenantid", "id", lit(side).alias("side"))
        for side in dfs_by_side
    )
    per_item_df = (
        reduce(DataFrame.union, labeled_dfs)
        .groupBy("tenantid", "id")
        .agg(*(count_if(col("side") == side).alias(side) for side in dfs_by_side))
    )
    agg_exprs = []
    for side in dfs_by_side:
        agg_exprs.append(F.sum(side).alias(f"{side}_rows"))
        agg_exprs.append(count_if(col(side) > 0).alias(f"{side}_items"))
    return per_item_df.groupBy("tenantid").agg(*agg_exprs)
