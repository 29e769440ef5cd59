"""Approximate reports that shuffle fixed-size sketches instead of raw values."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from tallyboard.functions.numbers import is_finite
from tallyboard.functions.times import DateLike, parse_day
from tallyboard.sources.scratch import new_scratch_table
from tallyboard.sources.tables import Location, Table, open_table, read_table
from tallyboard.workitem import UPDATES_TABLE, is_done

# HyperLogLog with 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
SKETCH_LG_K = 14

ACTIVE_WINDOW_DAYS = (1, 7, 28)

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# A frequent-items sketch that tracks this many values overcounts by under 0.05% of the rows.
MAX_TRACKED_VALUES = 6000
COUNT_ERROR = 0.0005

# Number of intermediate groups used to merge the sketches from many thousands of tasks.
MERGE_GROUPS = 64


def build_distinct_sketch(column: str) -> Column:
    """Aggregate the column's distinct non-null values into a HyperLogLog sketch."""
    # Hash first: the sketch would otherwise ignore empty strings, which count as values here.
    return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), SKETCH_LG_K)


def estimate_distinct_count(sketch: Column) -> Column:
    """Estimate a sketch's distinct count, independent of duplicates and insertion order."""
    # Self-union because an unmerged sketch uses an estimator that depends on insertion order.
    return hll_sketch_estimate(hll_union(sketch, sketch))


def estimate_distinct_by_stage(updates: DataFrame) -> DataFrame:
    """Count rows exactly and estimate distinct assignees and items per tenant and stage."""
    return updates.groupBy("tenantid", "stage").agg(
        count("*").alias("row_count"),
        estimate_distinct_count(build_distinct_sketch("assignee")).alias(
            "approx_assignees"
        ),
        estimate_distinct_count(build_distinct_sketch("id")).alias("approx_items"),
    )


def approx_distinct_assignees(spark: SparkSession, location: Location) -> DataFrame:
    """Estimate the number of distinct assignees and items seen in each stage, per tenant."""
    return estimate_distinct_by_stage(read_table(spark, location, UPDATES_TABLE))


def store_daily_sketches(source: Table, target: Table) -> DataFrame:
    """Write one row per day of the update log, with its row count and a sketch of its item ids."""
    daily_sketches = (
        source.read()
        .where(isnotnull("updateddate"))
        .groupBy(col("updateddate").cast("date").alias("report_day"))
        .agg(count("*").alias("row_count"), build_distinct_sketch("id").alias("items"))
    )
    target.write(daily_sketches, "overwrite")
    return target.read()


def active_between(
    sketches: Table, first_day: DateLike, last_day: DateLike
) -> DataFrame:
    """Estimate the number of distinct items updated in a date range from the daily sketches."""
    in_range = col("report_day").between(parse_day(first_day), parse_day(last_day))
    filtered = sketches.read().where(in_range)
    return filtered.agg(estimate_distinct_count(hll_union_agg("items")).alias("items"))


def estimate_active_items(sketches: DataFrame) -> DataFrame:
    """Estimate active item counts over the trailing windows of each day that has a sketch."""
    # Explode each day to the report days that include it; a window function would run in one task.
    age = col("age")
    exploded = sketches.withColumn(
        "age", explode(lit(list(range(max(ACTIVE_WINDOW_DAYS)))))
    )
    merged = {
        days: hll_union_agg(when(age < days, col("items")))
        for days in ACTIVE_WINDOW_DAYS
    }
    estimates = [
        estimate_distinct_count(sketch).alias(f"items_{days}d")
        for days, sketch in merged.items()
    ]
    return (
        exploded.groupBy(date_add("report_day", age).alias("report_day"))
        .agg(F.max(when(age == 0, col("row_count"))).alias("row_count"), *estimates)
        .where(isnotnull("row_count"))
    )


def approx_active_items(spark: SparkSession, location: Location) -> DataFrame:
    """Estimate 1-day, 7-day and 28-day active item counts from daily sketches."""
    updates = open_table(spark, location, UPDATES_TABLE)
    return estimate_active_items(
        store_daily_sketches(updates, new_scratch_table(spark, "daily_items"))
    )


def estimate_time_quantiles(items: DataFrame) -> DataFrame:
    """Count completed rows and estimate p50, p90 and p99 logged time per item type and size."""
    quantiles = percentile_approx("logged_time", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        items.where(is_done() & is_finite("logged_time"))
        .groupBy("workitemtypeid", "story_point")
        .agg(
            count("*").alias("item_count"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(["p50", "p90", "p99"])
            ),
        )
    )


def approx_effort_quantiles(spark: SparkSession, location: Location) -> DataFrame:
    """Estimate logged-time percentiles of completed items per item type and story-point size."""
    return estimate_time_quantiles(read_table(spark, location, "workitem"))


def find_frequent_values(df: DataFrame, columns: list[str], share: float) -> DataFrame:
    """Find the non-null values of each string column that occur in at least ``share`` of the rows.

    There are no false negatives. Counts are overestimated by less than :data:`COUNT_ERROR` of the
    rows, so values within that margin below the threshold may also be reported. A single scan
    shuffles one sketch per column per task, whereas exact counting would shuffle every distinct id.
    """
    if share <= 2 * COUNT_ERROR:
        raise ValueError(f"the share must exceed {2 * COUNT_ERROR}")
    max_results = int(1 / (share - COUNT_ERROR)) + 1
    max_tracked = lit(MAX_TRACKED_VALUES)
    sketch = call_function("approx_top_k_accumulate", col("key_value"), max_tracked)
    merged = call_function("approx_top_k_combine", col("sketch"), max_tracked)
    top_k = call_function("approx_top_k_estimate", col("sketch"), lit(max_results))
    return (
        df.unpivot([], columns, "column_name", "key_value")
        .withColumn("merge_group", pmod(spark_partition_id(), lit(MERGE_GROUPS)))
        .groupBy("column_name", "merge_group")
        .agg(count("*").alias("rows"), sketch.alias("sketch"))
        .groupBy("column_name")
        .agg(F.sum("rows").alias("rows"), merged.alias("sketch"))
        .select("column_name", "rows", inline(top_k).alias("key_value", "approx_rows"))
        .where(isnotnull("key_value") & (col("approx_rows") / col("rows") >= share))
        .drop("rows")
    )


def approx_busiest_keys(
    spark: SparkSession, location: Location, share: float = 0.005
) -> DataFrame:
    """Find the most frequent items, projects and editors (heavy hitters) in the update log."""
    updates = read_table(spark, location, UPDATES_TABLE)
    return find_frequent_values(updates, ["id", "projectid", "updatedby"], share)
