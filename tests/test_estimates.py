"""Test the approximate reports against exact results computed with pandas."""

import math
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallyboard import open_table, read_table
from tallyboard.plans import estimates
from tests.helpers import assert_rows


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(request, samples, awkward, empty):
    return {"sample": samples / "sf0.1", "awkward": awkward, "empty": empty}[
        request.param
    ]


def is_within_tolerance(estimate: int, exact: int, rel_tol: float) -> bool:
    return abs(estimate - exact) <= max(2, rel_tol * exact)


def group_by_keys(pdf: pd.DataFrame, *keys: str) -> dict[tuple, pd.DataFrame]:
    groups = pdf.groupby(list(keys), dropna=False)
    return {
        tuple(None if pd.isna(part) else part for part in key): group
        for key, group in groups
    }


def test_approx_distinct_assignees_and_items_per_stage(spark, folder):
    groups = group_by_keys(
        pd.read_parquet(folder / "workitem_updates.parquet"), "tenantid", "stage"
    )
    rows = estimates.approx_distinct_assignees(spark, folder).collect()
    assert len(rows) == len(groups)
    for row in rows:
        group = groups[row.tenantid, row.stage]
        assert row.row_count == len(group)
        assert is_within_tolerance(row.approx_assignees, group.assignee.nunique(), 0.1)
        assert is_within_tolerance(row.approx_items, group.id.nunique(), 0.1)


def test_distinct_estimates_ignore_duplicates_and_row_order(spark, samples):
    updates = read_table(spark, samples / "sf0.1", "workitem_updates")
    actual = estimates.estimate_distinct_by_stage(updates.union(updates).repartition(5))
    assert_rows(
        actual.drop("row_count"),
        estimates.estimate_distinct_by_stage(updates).drop("row_count"),
    )


def test_approx_active_items_over_1_7_and_28_day_windows(spark, folder):
    updates = pd.read_parquet(folder / "workitem_updates.parquet").dropna(
        subset="updateddate"
    )
    ids_by_day = {
        day: list(ids) for day, ids in updates.id.groupby(updates.updateddate.dt.date)
    }
    rows = estimates.approx_active_items(spark, folder).collect()
    assert {row.report_day: row.row_count for row in rows} == {
        d: len(v) for d, v in ids_by_day.items()
    }
    for row in rows:
        for days in (1, 7, 28):
            window = [
                ids_by_day.get(row.report_day - timedelta(lag), [])
                for lag in range(days)
            ]
            assert is_within_tolerance(
                row[f"items_{days}d"], len(set().union(*window)), 0.05
            )


def test_estimates_date_range_from_stored_sketches(spark, samples, stored):
    source = open_table(spark, samples / "sf0.01", "workitem_updates")
    sketches = stored("days")
    estimates.store_daily_sketches(source, sketches)
    (estimate,) = estimates.active_between(sketches, "2023-08-03", "2023-09-20").first()
    in_range_df = source.read().where(
        "to_date(updateddate) BETWEEN '2023-08-03' AND '2023-09-20'"
    )
    assert is_within_tolerance(
        estimate, in_range_df.select("id").distinct().count(), 0.05
    )


def test_quantile_rank_error_is_within_half_a_percent(spark, folder):
    groups = {}
    for item in read_table(spark, folder, "workitem").where("stage = 'Done'").collect():
        if item.logged_time is not None and math.isfinite(item.logged_time):
            groups.setdefault(get_type_and_size_key(item), []).append(item.logged_time)
    rows = estimates.approx_effort_quantiles(spark, folder).collect()
    assert len(rows) == len(groups)
    for row in rows:
        times = sorted(groups[get_type_and_size_key(row)])
        assert row.item_count == len(times)
        for quantile, value in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            min_rank = max(1, math.floor((quantile - 0.005) * len(times)))
            assert (
                value
                in times[min_rank - 1 : math.ceil((quantile + 0.005) * len(times))]
            )


def get_type_and_size_key(row) -> tuple:
    """Return a (type, story points) key, normalized so NaN equals NaN and -0.0 equals 0.0."""
    return row.workitemtypeid, row.story_point is None or str(row.story_point + 0.0)


def test_finds_all_heavy_hitters_with_counts_within_tolerance(spark, folder):
    updates = pd.read_parquet(folder / "workitem_updates.parquet")
    rows = estimates.approx_busiest_keys(spark, folder).collect()
    for column in ("id", "projectid", "updatedby"):
        exact = updates[column].value_counts()
        approx = {
            row.key_value: row.approx_rows for row in rows if row.column_name == column
        }
        assert set(exact[exact >= 0.005 * len(updates)].index) <= set(approx)
        assert all(exact[list(approx)] >= 0.004 * len(updates))
        assert all(
            np.abs(exact[list(approx)] - list(approx.values())) <= 0.001 * len(updates)
        )


def test_finds_key_at_frequency_threshold_in_a_million_rows(spark):
    row_id = col("id")
    key = when(row_id % 200 == 0, "at").when(row_id % 260 == 1, "under")
    df = spark.range(1_000_000, numPartitions=100).select(
        key.otherwise(F.hex("id")).alias("key")
    )
    (row,) = estimates.find_frequent_values(df, ["key"], 0.005).collect()
    assert row.key_value == "at" and 5000 <= row.approx_rows <= 5500
