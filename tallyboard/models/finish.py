"""Forecast when each project's open items will be completed.

Many open items are never completed, so training on completed items alone would be far too
optimistic. A Kaplan-Meier curve includes unfinished items as censored observations and gives the
probability that an item of any age is completed within a given number of days, or ever. Each
project scales the hazard by its own pace. Assuming items are independent and worked on in parallel,
the CDF of the last completion is a product over items. This needs no simulation and is deterministic.
"""

from collections.abc import Callable
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    exp,
    expm1,
    get,
    isnotnull,
    least,
    lit,
    log1p,
    sort_array,
    split,
    struct,
    when,
)

from tallyboard.functions.times import DateLike, at, parse_day
from tallyboard.operators.slices import get_current_time
from tallyboard.sources.scratch import materialize
from tallyboard.sources.tables import Location, read_tables
from tallyboard.workitem import (
    DONE,
    DROPPED,
    UPDATE_ORDER,
    UPDATES_TABLE,
    is_done,
    is_in_progress,
    is_open,
)

# Maps each forecast column to the probability that the last completion occurs on or before it.
FINISH_QUANTILES = {"earliest_finish": 0.1, "likely_finish": 0.5, "latest_finish": 0.9}

# Number of completed items at which a project's own pace and the global pace have equal weight.
PACE_PRIOR_WEIGHT = 20


def forecast_completion(
    updates_df: DataFrame, items_df: DataFrame, today: DateLike
) -> DataFrame:
    """Forecast completion counts and dates for projects with open items at the start of ``today``.

    ``expected_done`` is the expected number of ``open_items`` that will ever be completed.
    ``earliest_finish``, ``likely_finish`` and ``latest_finish`` are the 10%, 50% and 90% quantiles
    of the last completion date, conditional on at least one completion.
    ``finished_items`` is the number of completed items behind the pace estimate.
    """
    as_of_date = parse_day(today)
    progress_df = materialize(
        _get_item_progress(updates_df, items_df, as_of_date), "progress"
    )
    cycle_hazard, lead_hazard = (
        _fit_remaining_hazard(progress_df, name) for name in ("cycle_days", "lead_days")
    )

    finished_count = count_if("is_finished")
    expected_count = F.sum(lead_hazard(lit(-1)) - lead_hazard(col("lead_days")))
    pace_df = progress_df.groupBy("projectid").agg(
        finished_count.alias("finished_items"),
        (
            (finished_count + PACE_PRIOR_WEIGHT) / (expected_count + PACE_PRIOR_WEIGHT)
        ).alias("pace"),
    )
    # Use cycle time for started items and lead time for unstarted ones.
    grouped_items = progress_df.where(is_open() & (col("stage") != DROPPED)).groupBy(
        "projectid",
        isnotnull("cycle_days").alias("is_started"),
        coalesce("cycle_days", "lead_days").alias("age"),
    )
    # A project has at most two cohorts per day of age, so row size is bounded by the date range.
    cohorts = sort_array(collect_list(struct("is_started", "age", "count")))
    projects_df = (
        grouped_items.count()
        .groupBy("projectid")
        .agg(F.sum("count").alias("open_items"), cohorts.alias("alike"))
        .join(pace_df, "projectid")
    )

    def sum_over_items(term: Callable[[Column], Column]) -> Column:
        return aggregate(
            "alike", lit(0.0), lambda acc, cohort: acc + cohort["count"] * term(cohort)
        )

    def remaining_hazard(cohort: Column, days_ahead: Column | int = 0) -> Column:
        age = cohort["age"] + days_ahead
        baseline_hazard = when(cohort["is_started"], cycle_hazard(age)).otherwise(
            lead_hazard(age)
        )
        return col("pace") * baseline_hazard

    def completion_cdf(days_ahead: Column) -> Column:
        def log_prob_not_done_later(cohort: Column) -> Column:
            total_hazard = remaining_hazard(cohort)
            tail_hazard = remaining_hazard(cohort, days_ahead)
            prob_done_later = exp(tail_hazard - total_hazard) * -expm1(-tail_hazard)
            # Spark returns null for log(0).
            return coalesce(log1p(-prob_done_later), lit(-np.inf))

        return 1 - expm1(sum_over_items(log_prob_not_done_later)) / expm1(
            -col("hazard")
        )

    (max_lead_days,) = progress_df.agg(F.max("lead_days")).first()
    horizon = min(8 * ((max_lead_days or 0) + 2), (date.max - as_of_date).days)
    finish_dates = [
        date_add(
            lit(as_of_date),
            _days_to_reach_probability(completion_cdf, probability, horizon),
        ).alias(name)
        for name, probability in FINISH_QUANTILES.items()
    ]
    expected_done = sum_over_items(
        lambda cohort: -expm1(-remaining_hazard(cohort))
    ).alias("expected_done")
    return projects_df.withColumn("hazard", sum_over_items(remaining_hazard)).select(
        "projectid", "open_items", expected_done, "finished_items", *finish_dates
    )


def forecast_project_finish(
    spark: SparkSession, location: Location, today: DateLike | None = None
) -> DataFrame:
    """Read the work item history and forecast a completion date range for each project."""
    today = today or get_current_time(spark).date()
    return forecast_completion(
        *read_tables(spark, location, UPDATES_TABLE, "workitem"), today
    )


def _days_to_reach_probability(
    cdf: Callable[[Column], Column], probability: float, horizon: int
) -> Column:
    """Return the whole days that pass before ``cdf`` reaches ``probability``, capped at ``horizon``.

    The binary search runs within each row, so candidate days are never materialized.
    """

    def advance(days: Column, step: Column) -> Column:
        candidate = days + step
        return when(
            (candidate <= horizon) & (cdf(candidate) < probability), candidate
        ).otherwise(days)

    steps = [2**power for power in range(horizon.bit_length(), -1, -1)]
    return aggregate(lit(steps), lit(0), advance)


def _get_item_progress(
    updates_df: DataFrame, items_df: DataFrame, today: date
) -> DataFrame:
    """Return one row per item as of the start of ``today``, using item rows if updates were purged.

    ``cycle_days`` is measured from the start of work and ``lead_days`` from creation. Both end on
    the first completion date, or yesterday if the item was never completed or has been reopened.
    """
    common_cols = ["id", "projectid", "status", "stage", "createddate", "updateddate"]
    versions_df = updates_df.select(*common_cols, "update_id").unionByName(
        items_df.select(*common_cols), allowMissingColumns=True
    )
    updated_at = col("updateddate")
    created_at = least(F.min("createddate"), F.min(updated_at))
    latest_version = F.max(struct(*UPDATE_ORDER, "projectid", "stage"))
    started_at = F.min(when(is_in_progress(), updated_at))
    finished_at = when(
        latest_version["stage"] == DONE, F.min(when(is_done(), updated_at))
    )
    end_date = coalesce(finished_at.cast("date"), date_sub(lit(today), 1))

    def days_since(start: Column) -> Column:
        days = datediff(end_date, start.cast("date"))
        return when(days >= 0, days)

    return (
        versions_df.where(coalesce(updated_at, "createddate") < at(today))
        .groupBy("id")
        .agg(
            latest_version.alias("newest"),
            finished_at.isNotNull().alias("is_finished"),
            days_since(started_at).alias("cycle_days"),
            days_since(created_at).alias("lead_days"),
        )
        .select(
            "newest.projectid", "newest.stage", "is_finished", "cycle_days", "lead_days"
        )
    )


def _fit_remaining_hazard(
    progress_df: DataFrame, duration_col: str
) -> Callable[[Column], Column]:
    """Fit an open item's remaining cumulative hazard, -log P(never completed), by age in days.

    The curve ends at the slowest completion, so its size is bounded by the date range. Beyond that,
    a decaying tail assumes 0.5 further completions across all unfinished items.
    """
    counts = progress_df.where(isnotnull(duration_col)).groupBy(duration_col)
    counts = counts.agg(count("*"), count_if("is_finished")).collect()
    ages, observed, completed = np.array(counts, np.int64).reshape(-1, 3).T
    at_risk = np.bincount(ages, observed, 1)[::-1].cumsum()[::-1]
    # Adding 0.5 keeps the completion probability below 1 when the last at-risk items all finish.
    daily_hazard = np.trim_zeros(
        -np.log1p(-np.bincount(ages, completed, 1) / (at_risk + 0.5)), "b"
    )
    remaining = (
        np.append(daily_hazard, 0.5 / (observed.sum() - completed.sum() + 1))[::-1]
        .cumsum()[::-1]
        .tolist()
    )
    # Pass the curve as one string, since a list literal costs one JVM call per element.
    curve = split(lit(" ".join(map(repr, remaining))), " ").cast("array<double>")

    def remaining_hazard(age: Column) -> Column:
        return coalesce(
            get(curve, age + 1), remaining[-1] * (len(remaining) / (age + 2)) ** 2
        )

    return remaining_hazard
