"""Run user-supplied SQL against DataFrames."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def run_sql(
    spark: SparkSession,
    query: str,
    views: Mapping[str, DataFrame],
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Register each DataFrame as a temporary view under its name, then run the Spark SQL ``query``.

    ``parameters`` fill the ``:name`` markers. They are bound as values and never parsed as SQL.
    """
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query, args=dict(parameters or {}))
