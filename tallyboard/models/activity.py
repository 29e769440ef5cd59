"""Forecast of daily update counts per status."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    explode,
    floor,
    get,
    isnotnull,
    lit,
    pmod,
    when,
    zeroifnull,
)

from tallyboard.functions.numbers import sum_or_zero
from tallyboard.functions.times import DateLike, at, parse_day
from tallyboard.periods import FORECAST_FROM
from tallyboard.sources.scratch import materialize
from tallyboard.sources.tables import Location, read_table
from tallyboard.workitem import UPDATES_TABLE

# Weekly exponential decay factors for a status's level and its day-of-week seasonality.
LEVEL_DECAY = 0.6
SHAPE_DECAY = 0.9

# Prior strength: the update count at which per-status and global seasonality get equal weight.
SHAPE_PRIOR = 500


def forecast_counts(updates: DataFrame, first_day: DateLike, days: int) -> DataFrame:
    """Return actual and forecast daily counts for ``days`` days, per status seen before ``first_day``.

    Activity has weekly seasonality, so the forecast is a status's recent weekly update count times
    the weekday's share of the week. Shares of rare statuses are shrunk towards the global shares.
    All earlier weeks are used, with recent ones weighted most; data from ``first_day`` onward does
    not affect the forecast.
    """
    start = parse_day(first_day)
    in_range = updates.where(col("updateddate") < at(start + timedelta(days=days)))
    offset = datediff(col("updateddate").cast("date"), lit(start))
    daily = (
        in_range.where(isnotnull("status"))
        .groupBy("status", offset.alias("offset"))
        .count()
    )
    daily = materialize(daily, "daily_counts")

    offset, count = col("offset"), col("count")
    history = daily.where(offset < 0)
    weeks_ago = floor((-offset - 1) / 7)
    level_count, seasonal_count = (
        count * F.pow(decay, weeks_ago) for decay in (LEVEL_DECAY, SHAPE_DECAY)
    )
    weekday_counts = array(
        [sum_or_zero(when(pmod(offset, 7) == day, seasonal_count)) for day in range(7)]
    )
    global_counts, min_offset = history.agg(weekday_counts, F.min(offset)).first()
    global_shares = lit([(n + 1) / (sum(global_counts) + 7) for n in global_counts])
    effective_weeks = (
        sum(LEVEL_DECAY ** (day // 7) for day in range(-(min_offset or -1))) / 7
    )

    status_stats = history.groupBy("status").agg(
        (F.sum(level_count) / effective_weeks).alias("per_week"),
        weekday_counts.alias("per_weekday"),
        F.sum(seasonal_count).alias("evidence"),
    )
    weekday = pmod(offset, 7)
    smoothed_count = get("per_weekday", weekday) + SHAPE_PRIOR * get(
        global_shares, weekday
    )
    weekday_share = smoothed_count / (col("evidence") + SHAPE_PRIOR)
    return (
        status_stats.withColumn("offset", explode(lit(list(range(days)))))
        .join(daily.where(offset >= 0), ["status", "offset"], "left")
        .select(
            "status",
            date_add(lit(start), offset).alias("report_day"),
            zeroifnull(count).alias("actual_count"),
            (col("per_week") * weekday_share).alias("forecast_count"),
        )
    )


def forecast_daily_status_counts(
    spark: SparkSession,
    location: Location,
    first_day: DateLike = FORECAST_FROM,
    days: int = 14,
) -> DataFrame:
    """Forecast daily status counts, two weeks ahead by default, alongside the actual counts."""
    return forecast_counts(read_table(spark, location, UPDATES_TABLE), first_day, days)
