"""Reports that join managers to their ranks, awards and the hours reported to them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnotnull, substring_index

from tallyboard.functions.numbers import sum_or_zero
from tallyboard.functions.parsing import parse_date_strict
from tallyboard.operators.chains import JoinStep, audit_join_chain, join_chain
from tallyboard.operators.joins import join_on_keys, join_on_condition, range_join
from tallyboard.sources.tables import Location, read_table, read_tables

# One step of a join chain: (right table name, left join key, right join key).
JoinSpec = tuple[str, str, str]

OUTPUT_JOIN_CHAIN = (
    ("employee_output", "id", "id"),
    ("manager_ranks", "id", "id"),
    ("rank_levels", "rank_no", "rank_no"),
)


def managers_with_ranks(
    spark: SparkSession,
    location: Location,
    managers_table: str = "managers",
    ranks_table: str = "manager_ranks",
) -> DataFrame:
    """Join each manager record to all of that manager's rank records."""
    return join_on_keys(
        *read_tables(spark, location, managers_table, ranks_table), ["id"]
    )


def manager_rank_report(
    spark: SparkSession,
    location: Location,
    managers_table: str = "managers",
    ranks_table: str = "manager_ranks",
    levels_table: str = "rank_levels",
) -> DataFrame:
    """Join ranked managers to the rank level whose ``rank_no`` equals the manager's ``id``.

    The level's join key is kept as ``rank_no_right``. To look up the title for a manager's
    rank, use :func:`manager_output_chain`.
    """
    ranked_df = managers_with_ranks(spark, location, managers_table, ranks_table)
    levels_df = read_table(spark, location, levels_table)
    return join_on_keys(
        ranked_df, levels_df, ["id"], right_keys=["rank_no"], keep_right_keys=True
    )


def manager_output_chain(
    spark: SparkSession,
    location: Location,
    base_table: str = "managers",
    join_specs: Sequence[JoinSpec] = OUTPUT_JOIN_CHAIN,
    largest_table: str | None = "employee_output",
) -> DataFrame:
    """Join tables in sequence; by default managers, employee output, ranks and rank levels.

    Each join spec gives the table to join, the left key and the right key. ``largest_table``
    is an optimization hint and does not change the result.
    """
    return join_chain(
        read_table(spark, location, base_table),
        _build_join_steps(spark, location, join_specs),
        largest_table,
    )


def join_chain_audit(
    spark: SparkSession,
    location: Location,
    base_table: str = "managers",
    join_specs: Sequence[JoinSpec] = OUTPUT_JOIN_CHAIN,
) -> DataFrame:
    """Report where a join chain drops rows or fans out on duplicate keys, without running it."""
    return audit_join_chain(
        read_table(spark, location, base_table),
        _build_join_steps(spark, location, join_specs),
    )


def rank_award_join(
    spark: SparkSession, location: Location, condition: str = ""
) -> DataFrame:
    """Join each rank record to every award whose rank threshold it meets.

    A SQL ``condition`` overrides this rule and can reference the threshold as ``rank_no_right``.
    """
    ranks_df, awards_df = read_tables(spark, location, "manager_ranks", "rank_awards")
    if condition:
        return join_on_condition(ranks_df, awards_df, condition)
    return range_join(ranks_df, awards_df, value="rank_no", limit="rank_no")


def aggregate_monthly_output(output_df: DataFrame, managers_df: DataFrame) -> DataFrame:
    """Aggregate entries, distinct employees, hours and cumulative hours per known manager and month.

    Entries are deduplicated, and those without a valid ``work_date`` are excluded.
    """
    valid_df = output_df.where(
        parse_date_strict(col("work_date")).isNotNull() & isnotnull("id")
    )
    monthly_df = (
        valid_df.distinct()
        .groupBy("id", substring_index("work_date", "-", 2).alias("work_month"))
        .agg(
            count("*").alias("entries"),
            count_distinct("login").alias("people"),
            sum_or_zero("hours_worked").alias("hours_worked"),
        )
    )
    # Pre-aggregation avoids skew: the join and window process only one row per manager and month.
    running_window = Window.partitionBy("id").orderBy("work_month")
    matched_df = monthly_df.join(managers_df.select("id").distinct(), "id", "semi")
    return matched_df.withColumn(
        "hours_to_date", F.sum("hours_worked").over(running_window)
    )


def manager_monthly_output(spark: SparkSession, location: Location) -> DataFrame:
    """Return the monthly hours reported to each known manager, with a running total."""
    return aggregate_monthly_output(
        *read_tables(spark, location, "employee_output", "managers")
    )


def _build_join_steps(
    spark: SparkSession, location: Location, join_specs: Sequence[JoinSpec]
) -> list[JoinStep]:
    return [
        JoinStep(name, read_table(spark, location, name), *keys)
        for name, *keys in join_specs
    ]
