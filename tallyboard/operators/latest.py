"""Select one row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct


def latest(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return the latest record for each key by the ``order_by`` columns, with nulls lowest.

    The result has the ``keys``, ``order_by`` and ``carry`` columns. This uses an aggregation rather
    than a window, so each task shuffles one row per key however often the key occurs, and it also
    works on streaming DataFrames.
    """
    max_row = F.max(struct(*order_by, *carry)).alias("_greatest")
    return df.groupBy(*keys).agg(max_row).select(*keys, "_greatest.*")


def get_earliest_records(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return the earliest record for each key; otherwise the same as :func:`latest`."""
    min_row = F.min(struct(*order_by, *carry)).alias("_least")
    return df.groupBy(*keys).agg(min_row).select(*keys, "_least.*")


def get_first_n_rows(df: DataFrame, key: str, count: int = 20) -> DataFrame:
    """Return the first ``count`` rows by ascending ``key``, nulls first, without a full sort.

    A key-only scan finds the cutoff value. Filtering on it means the other columns are read only
    from row groups that can contain matching rows.
    """
    cutoff = df.select(key).orderBy(key).limit(count).agg(F.max(key)).scalar()
    return df.where(isnull(key) | (col(key) <= cutoff)).orderBy(key).limit(count)
