"""Partition a log by arrival date and write a manifest of the partitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, isnull

from tallyboard.operators.merge import digest
from tallyboard.sources.parquet import ParquetTable
from tallyboard.sources.scratch import new_scratch_table
from tallyboard.sources.tables import Location, Table, open_table
from tallyboard.workitem import UPDATES_TABLE


def lay_out_by_day(
    source: Table, target: ParquetTable, column: str = "loaded_at"
) -> DataFrame:
    """Partition the log by ``arrival_day``, derived from ``column``, and return the manifest.

    Each partition can be read independently. The manifest is written to ``_manifest`` last, after
    the output is validated against the source, so its presence indicates a complete write. Each run
    overwrites the entire target; rerun the job if it is interrupted.
    """
    if source.address == target.address:
        raise ValueError("a table cannot be laid out over itself")
    with source.snapshot() as source_df:
        dated_df = source_df.withColumn("arrival_day", col(column).cast("date"))
        partitioned_table = target.partitioned("arrival_day", dated_df.schema)
        # Unlike repartition, the rebalance hint splits a skewed day across multiple files.
        partitioned_table.write(dated_df.hint("rebalance", "arrival_day"), "overwrite")
        written_df = partitioned_table.read()
        if digest(written_df.select(source_df.columns)) != digest(source_df):
            raise RuntimeError(f"the rows in {target.path} differ from their source")

    manifest = ParquetTable(target.spark, f"{target.path}/_manifest")
    manifest.write(describe_days(written_df), "overwrite")
    return manifest.read()


def describe_days(df: DataFrame) -> DataFrame:
    """Return row, update and item counts and the ``updateddate`` range per ``arrival_day``."""
    return df.groupBy("arrival_day").agg(
        count("*").alias("row_count"),
        count_if(isnull("updateddate")).alias("undated_rows"),
        count_distinct("update_id").alias("updates"),
        count_distinct("id").alias("items"),
        F.min("updateddate").alias("first_updated"),
        F.max("updateddate").alias("last_updated"),
    )


def partition_update_log(spark: SparkSession, location: Location) -> DataFrame:
    """Dry run: partition the update log by arrival date and return the manifest."""
    return lay_out_by_day(
        open_table(spark, location, UPDATES_TABLE), new_scratch_table(spark, "days")
    )
