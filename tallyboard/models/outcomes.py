"""Predict logged hours and overdue risk for newly planned items."""

import sys
from collections.abc import Callable, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    exp,
    greatest,
    isnull,
    least,
    lit,
    log,
    log1p,
    when,
)

from tallyboard.functions.numbers import is_finite
from tallyboard.functions.times import DateLike, hours_between
from tallyboard.models.features import (
    CATEGORICAL_COLUMNS,
    SENTINEL_VALUES,
    code_effects,
    is_created_before,
    build_size_features,
    build_linear_predictor,
    encode_categoricals,
    assemble_features,
)
from tallyboard.periods import SCORE_FROM
from tallyboard.sources.tables import Location, read_table
from tallyboard.workitem import is_done

# The smallest time entry, added before the log transform to avoid log(0).
MIN_LOGGED_HOURS = 0.25

# A small ridge penalty that bounds the coefficients of rare or collinear features.
REG_PARAM = 0.003


def predict_time(
    items: DataFrame,
    score_from: DateLike,
    placeholders: Sequence[float] = SENTINEL_VALUES,
) -> DataFrame:
    """Compute ``predicted_time`` for items created on or after ``score_from``, training on earlier ones.

    Overruns are multiplicative, so this fits a linear regression to the log of the time that
    completed items took. The back-transformed prediction is the median, which minimizes absolute
    error. Estimates listed in ``placeholders`` are treated as missing.
    """
    is_before_cutoff = is_created_before(score_from)
    hours = greatest("logged_time", lit(0.0))
    train_df = items.where(is_before_cutoff & is_done() & is_finite("logged_time"))
    train_df = train_df.withColumn("label", log(hours + MIN_LOGGED_HOURS))
    scoring_df = items.where(~is_before_cutoff)

    min_hours, max_hours = train_df.agg(F.min(hours), F.max(hours)).first()
    if min_hours == max_hours:
        prediction = lit(max_hours or 0.0)
    else:
        estimator = LinearRegression(solver="normal", regParam=REG_PARAM)
        scoring_df, log_time = _fit_and_predict(
            estimator, build_size_features(placeholders), train_df, scoring_df
        )
        capped_time = least(exp(log_time), lit(sys.float_info.max))
        prediction = greatest(capped_time - MIN_LOGGED_HOURS, lit(0.0))
    return scoring_df.select(
        "id", "stage", "logged_time", prediction.alias("predicted_time")
    )


def predict_logged_time(
    spark: SparkSession,
    location: Location,
    score_from: DateLike = SCORE_FROM,
    placeholders: Sequence[float] = SENTINEL_VALUES,
) -> DataFrame:
    """Predict the actual hours for new items, training on completed ones."""
    return predict_time(
        read_table(spark, location, "workitem"), score_from, placeholders
    )


def score_lateness(
    items: DataFrame,
    score_from: DateLike,
    placeholders: Sequence[float] = SENTINEL_VALUES,
) -> DataFrame:
    """Compute the overdue ``risk`` for items created on or after ``score_from``.

    Fits a logistic regression on schedule, size and categorical features. The calendar date is
    excluded because the model would only learn from it that recent items are not yet due.
    """
    is_before_cutoff = is_created_before(score_from)
    train_df = items.where(is_before_cutoff).withColumn(
        "label", col("overdue").cast("double")
    )
    scoring_df = items.where(~is_before_cutoff)

    (overdue_rate,) = train_df.agg(avg("label")).first()
    if overdue_rate in (None, 0, 1):
        risk = lit(0.5 if overdue_rate is None else overdue_rate)
    else:
        features = [*_build_schedule_features(), *build_size_features(placeholders)]
        estimator = LogisticRegression(regParam=REG_PARAM, maxIter=30, tol=1e-4)
        scoring_df, risk = _fit_and_predict(
            estimator, features, train_df, scoring_df, _sigmoid
        )
    return scoring_df.select("id", "overdue", risk.alias("risk"))


def predict_overdue(
    spark: SparkSession,
    location: Location,
    score_from: DateLike = SCORE_FROM,
    placeholders: Sequence[float] = SENTINEL_VALUES,
) -> DataFrame:
    """Predict the risk that each newly planned item will miss its due date."""
    return score_lateness(
        read_table(spark, location, "workitem"), score_from, placeholders
    )


def _fit_and_predict(
    estimator: LinearRegression | LogisticRegression,
    features: list[Column],
    train_df: DataFrame,
    scoring_df: DataFrame,
    inverse_link: Callable[[Column], Column] = lambda x: x,
) -> tuple[DataFrame, Column]:
    """Fit, encode categoricals on residuals and refit. Return encoded scoring rows and the prediction."""

    def fit_predictor(df: DataFrame, feature_cols: list[Column]) -> Column:
        model = estimator.fit(assemble_features(df, feature_cols))
        return inverse_link(
            build_linear_predictor(feature_cols, model.coefficients, model.intercept)
        )

    effects_df = code_effects(
        train_df, col("label") - fit_predictor(train_df, features)
    )
    prediction = fit_predictor(
        encode_categoricals(train_df, effects_df),
        [*features, *map(col, CATEGORICAL_COLUMNS)],
    )
    return encode_categoricals(scoring_df, effects_df), prediction


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _build_schedule_features() -> list[Column]:
    """Build time-to-due features from creation and planned start, flagging missing or invalid dates."""
    due_date = col("due_date")
    created_at = col("createddate")
    features = [due_date.isNull(), isnull("start_date")]
    for start in (created_at, coalesce("start_date", created_at)):
        hours_to_due = hours_between(start, due_date)
        log_hours = when(hours_to_due > 0, log1p(hours_to_due))
        # The quadratic term lets the effect level off, so distant due dates do not dilute it.
        features += [hours_to_due <= 0, log_hours, log_hours**2]
    return features
