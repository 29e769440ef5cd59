"""Tests for day, date-range and hour slices: bounds, row-count audits and predicate pushdown."""

import logging
from datetime import date, timedelta

import pytest

from tallyboard.operators.slices import (
    Slice,
    get_current_time,
    is_on_days,
    filter_by_period,
    with_day_and_time,
)
from tallyboard.plans import activity, extracts
from tallyboard.sources.parquet import ParquetTable
from tests.helpers import (
    assert_rows,
    get_executed_plan,
    moment,
    settings,
    table,
    write_parquet_file,
)

ANCHOR = "2023-10-24T14:35:36.784"
ONE_MICROSECOND = timedelta(microseconds=1)


@pytest.mark.parametrize(
    ("period", "first", "last"),
    [
        (Slice.day("2023-10-23"), "2023-10-23T00:00", "2023-10-23T23:59:59.999999"),
        (
            Slice.days("2023-09-14", "2023-10-23"),
            "2023-09-14T00:00",
            "2023-10-23T23:59:59.999999",
        ),
        (
            Slice.rest_of_hour(ANCHOR),
            "2023-10-24T14:35:00.784",
            "2023-10-24T14:59:59.784",
        ),
        (Slice.rolling_hour(ANCHOR), ANCHOR, "2023-10-24T15:35:36.784"),
        (
            Slice.rolling_hour("2023-10-24T23:30"),
            "2023-10-24T23:30",
            "2023-10-25T00:30",
        ),
        (Slice.look_back(ANCHOR), "2023-10-24T13:35:36.784", ANCHOR),
        (Slice.today_so_far(ANCHOR), "2023-10-24T00:00", ANCHOR),
    ],
)
def test_bounds_are_inclusive_with_microsecond_precision(spark, period, first, last):
    in_range = [moment(first), moment(last), moment(last)]
    out_of_range = [
        moment(first) - ONE_MICROSECOND,
        moment(last) + ONE_MICROSECOND,
        None,
    ]
    df = table(spark, "at timestamp_ntz", zip(in_range + out_of_range))
    assert_rows(filter_by_period(df, "at", period), zip(in_range))


@pytest.mark.parametrize(
    ("kind", "time"),
    [("timestamp", "23:30:00"), ("string", "23:30:00"), ("date", "00:00:00")],
)
def test_day_filter_supports_timestamp_string_and_date_columns(spark, kind, time):
    raw_df = table(
        spark, "at string", [(f"2023-10-{day} 23:30:00",) for day in (22, 23, 24)]
    )
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        day_df = filter_by_period(
            raw_df.select(raw_df.at.cast(kind)), "at", Slice.day("2023-10-23")
        )
        assert_rows(with_day_and_time(day_df, "at").drop("at"), [("2023-10-23", time)])


def test_reversed_range_is_empty(spark):
    df = table(spark, "at timestamp_ntz", [(moment("2023-10-01"),)])
    assert filter_by_period(df, "at", Slice.days("2023-10-23", "2023-09-14")).isEmpty()


def test_filters_non_contiguous_days(spark):
    timestamps = [moment(f"2023-10-0{day}T12:00") for day in range(1, 8)]
    df = table(spark, "at timestamp_ntz", zip([*timestamps, None]))
    filtered_df = df.where(is_on_days("at", ["2023-10-06", "2023-10-02", "2023-10-03"]))
    assert_rows(filtered_df, zip([timestamps[1], timestamps[2], timestamps[5]]))
    assert df.where(is_on_days("at", [])).isEmpty()


def test_audit_logs_row_counts_before_and_after_filter(spark, caplog):
    df = table(
        spark,
        "at timestamp_ntz",
        zip([moment("2023-10-23"), moment("2023-10-24"), None]),
    )
    with caplog.at_level(logging.INFO, "tallyboard"):
        filter_by_period(df, "at", Slice.day("2023-10-23"), audit=True)
    assert "3 rows before the filter, 1 after" in caplog.text


@pytest.mark.parametrize(
    ("report", "argument"),
    [
        (extracts.updates_on_day, "day"),
        (extracts.updates_in_date_range, "first_day"),
        (activity.daily_status_counts, "last_day"),
        (activity.in_progress_story_points, "first_day"),
        (activity.effort_rolling_hour, "anchor"),
    ],
)
def test_invalid_date_is_rejected_before_reading(spark, tmp_path, report, argument):
    with pytest.raises(ValueError, match="2023-9-4"):
        report(spark, tmp_path / "nowhere", **{argument: "2023-9-4"})


def test_extract_recent_defaults_to_current_time(spark, tmp_path):
    now = get_current_time(spark)
    times = [now + timedelta(minutes=minutes) for minutes in (-90, -30, 30)]
    path = write_parquet_file(tmp_path / "t.parquet", "at timestamp_ntz", zip(times))
    recent_df = extracts.extract_recent(
        ParquetTable(spark, path), "at", timedelta(hours=1)
    )
    assert_rows(recent_df, [(times[1],)])


@pytest.mark.parametrize(
    "report",
    [
        extracts.updates_on_day,
        extracts.updates_last_hour,
        extracts.hour_slice_rows,
        activity.daily_status_counts,
        activity.effort_rest_of_hour,
        activity.tenant_local_daily_counts,
    ],
)
def test_both_bounds_are_pushed_down_to_parquet_scan(spark, samples, report):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_executed_plan(report(spark, samples / "sf0.001"))
    assert (
        "GreaterThanOrEqual(updateddate," in plan
        and "LessThanOrEqual(updateddate," in plan
    )


def test_filters_thousands_of_non_contiguous_days(spark):
    midnight_expr = "TIMESTAMP_NTZ '2000-01-01' + make_dt_interval(id) AS at"
    df = spark.range(10_000).selectExpr("id", midnight_expr)
    filtered_df = df.where(
        is_on_days("at", (date(2000, 1, 1) + timedelta(2 * n) for n in range(5000)))
    )
    assert_rows(filtered_df.select("id"), zip(range(0, 10_000, 2)))


def test_audit_reports_counts_without_logging_config(spark, samples, capsys, caplog):
    counts = []
    day_df = extracts.updates_on_day(spark, samples / "sf0.001", audit=counts.append)
    assert counts[0].before > counts[0].after == day_df.count()
    with caplog.at_level(logging.WARNING, "tallyboard"):
        extracts.updates_on_day(spark, samples / "sf0.001")
    assert f"{counts[0].before} rows before the filter" in capsys.readouterr().err


def test_last_hour_ends_at_current_time_by_default(spark, tmp_path):
    times = [get_current_time(spark) - timedelta(minutes=5), moment(ANCHOR)]
    write_parquet_file(
        tmp_path / "workitem_updates.parquet", "updateddate timestamp_ntz", zip(times)
    )
    assert_rows(extracts.updates_last_hour(spark, tmp_path), [(times[0],)])
