"""Feature engineering shared by the models that score a work item at planning time."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, log, when, zeroifnull

from tallyboard.functions.numbers import is_finite
from tallyboard.functions.times import DateLike, at, parse_day
from tallyboard.operators.joins import join_on_keys
from tallyboard.sources.scratch import materialize

# Categorical features available at planning time.
CATEGORICAL_COLUMNS = ("workitemtypeid", "prioritiesid", "budget_type", "workflowid")

# Smoothing weight: a category with this many rows has its effect shrunk by half.
CATEGORY_PRIOR = 10

# Placeholders users enter for a missing estimate. Non-positive values also count as missing.
SENTINEL_VALUES = (9999,)


def is_created_before(day: DateLike) -> Column:
    """Return whether the item was created before ``day``, or null if unknown."""
    return col("createddate") < at(parse_day(day))


def build_size_features(placeholders: Sequence[float]) -> list[Column]:
    """Build log-transformed estimated hours and story points, plus missing-value indicators."""
    log_hours = _log_size("hours", placeholders)
    log_points = _log_size("story_point", placeholders)
    # Story points are far more predictive when hours are missing, so add an interaction term.
    points_without_hours = when(log_hours.isNull(), log_points)
    missing_flags = [
        log_hours.isNull(),
        log_points.isNull(),
        log_hours.isNull() & log_points.isNull(),
    ]
    return [log_hours, log_points, points_without_hours, *missing_flags]


def code_effects(train_df: DataFrame, residual: Column) -> DataFrame:
    """Compute the smoothed mean residual (``effect``) per categorical column (``code``) and ``value``.

    This target encoding stays in a DataFrame and gives one feature per column at any cardinality.
    """
    unpivoted_df = train_df.withColumn("residual", residual).unpivot(
        "residual", CATEGORICAL_COLUMNS, "code", "value"
    )
    effect = (F.sum("residual") / (count("*") + CATEGORY_PRIOR)).alias("effect")
    return materialize(
        unpivoted_df.groupBy("code", "value").agg(effect), "code_effects"
    )


def encode_categoricals(df: DataFrame, effects_df: DataFrame) -> DataFrame:
    """Replace each categorical value with its effect. Null and unseen values become null."""
    for col_name in CATEGORICAL_COLUMNS:
        lookup_df = effects_df.where(col("code") == col_name).drop("code")
        joined_df = join_on_keys(df, lookup_df, [col_name], "left", ["value"])
        df = joined_df.drop(col_name).withColumnRenamed("effect", col_name)
    return df


def assemble_features(df: DataFrame, features: Sequence[Column]) -> DataFrame:
    """Add a ``features`` vector column, encoding null and false as 0."""
    return df.withColumn(
        "features", array_to_vector(array(*map(_to_double_or_zero, features)))
    )


def build_linear_predictor(
    features: Sequence[Column], weights: Sequence[float], intercept: float
) -> Column:
    """Build a column expression for a fitted linear model, so scoring needs no vectors or UDFs."""
    terms = (
        _to_double_or_zero(feature) * float(weight)
        for feature, weight in zip(features, weights)
    )
    return sum(terms, lit(intercept))


def _to_double_or_zero(feature: Column) -> Column:
    return zeroifnull(feature.cast("double"))


def _log_size(col_name: str, placeholders: Sequence[float]) -> Column:
    return when(is_finite(col_name) & ~col(col_name).isin(*placeholders), log(col_name))
