"""Test reports on a small tracker dataset against results derived by hand from their requirements.

The dataset has ties, nulls, duplicate rows and dangling references. 2 October 2023 was a Monday.
"""

from datetime import date, datetime

import pytest

from tallyboard import catalog
from tests.awkward import TABLE_SCHEMAS
from tests.helpers import assert_rows, entry, settings, write_parquet_file


def day(day_of_month: int) -> date:
    return date(2023, 10, day_of_month)


def at(day_of_month: int, hour: int = 0) -> datetime:
    return datetime(2023, 10, day_of_month, hour)


def rows(columns: str, *values: tuple, **common_fields) -> list[dict]:
    return [
        common_fields | dict(zip(columns.split(), row, strict=True)) for row in values
    ]


DEFAULT_PROJECT_KEYS = {"tenantid": "t", "projectid": "p"}

# Item a is completed, reopened and reassigned at the same timestamp. Item b stays blocked; c has a null updateddate.
UPDATE_ROWS = rows(
    "update_id id updateddate loaded_at status stage assignee story_point",
    (1, "a", at(2), at(2), "Open", "To-Do", "ann", 2.0),
    (2, "a", at(2, 6), at(2, 8), "In-Progress", "Doing", "ann", 2.0),
    (2, "a", at(2, 6), at(2, 8), "In-Progress", "Doing", "ann", 2.0),
    (3, "a", at(3), at(5), "Done", "Done", "ann", 2.0),
    (4, "a", at(3), at(3), "Open", "To-Do", "bo", 5.0),
    (5, "b", at(2), at(1, 23), "Open", "To-Do", "cy", None),
    (6, "b", at(2, 1), at(2, 1), "Blocked", "To-Do", "cy", None),
    (7, "c", None, at(4), "open ", None, None, None),
    **DEFAULT_PROJECT_KEYS,
)

# Item a has an older version. Its child b is duplicated, c is orphaned and d is its own parent.
ITEMS = rows(
    "id parentid updateddate stage hours logged_time start_date due_date createddate customfields",
    ("a", None, at(1), "Done", 4.0, 6.0, None, None, at(1), None),
    ("a", None, at(3), "To-Do", 12.0, 7.0, at(5), at(9), at(1), {"team": "web"}),
    ("b", "a", at(2), "To-Do", 3.0, 2.0, at(2), at(2, 1), at(18), {"team": None}),
    ("b", "a", at(2), "To-Do", 3.0, 2.0, at(2), at(2, 1), at(18), {"team": None}),
    ("c", "gone", None, "Done", 6.0, 3.0, at(9), at(9), None, {"team": "web"}),
    ("d", "d", None, "Doing", None, None, None, None, None, {}),
    **DEFAULT_PROJECT_KEYS,
    createdby="ann",
)

TRACKER_TABLES = {
    "workitem": ITEMS,
    "workitem_updates": UPDATE_ROWS,
    "workitem_archive": [
        *UPDATE_ROWS[:6],
        UPDATE_ROWS[6] | {"hours": 1.0},
        UPDATE_ROWS[0] | {"update_id": 0},
    ],
    "workitem_summary": rows(
        "id stage assignee",
        ("a", "To-Do", "ann"),
        ("a", "To-Do", "bo"),
        ("a", "To-Do", "bo"),
        ("c", "Doing", "ann"),
        ("d", "Doing", None),
        ("e", "Done", "left"),
        **DEFAULT_PROJECT_KEYS,
    ),
    # The invalid value is synthetic test data.
    "workitem_intake": [entry(1), entry(2, progress="x", id=None), (3, at(1), None)],
    "tenants": [("other", None, None, None)],
    "employees": [("ann", "Ann", 1), ("bo", "Bo", 2), ("cy", None, None)],
    "managers": [
        (1, "Old", "ops", None, at(1)),
        (1, "New", "dev", None, at(3)),
        (2, "Two", None, 1, None),
        (None, "Nobody", None, None, None),
    ],
    "employee_output": [
        (1, 2, "bo", "2023-09-30", 1.0),
        (1, 2, "bo", "2023-09-30", 1.0),
        (2, 2, "bo", "2023-10-03", 2.5),
        (3, None, "ann", "2023-02-30", 8.0),
    ],
    "manager_ranks": [(2, 1), (2, 5), (None, 2), (9, None)],
    "rank_levels": [(1, "Top"), (2, "Next"), (None, "None")],
    "rank_awards": [(2, "Gold"), (None, "None")],
}

TWO = (2, "Two", None, 1, None)

OPTIONS = {
    "overdue_by_assignee": {"now": "2023-10-24T00:00"},
    "open_item_aging": {"today": "2023-10-24"},
    "time_in_status": {"now": "2023-10-04T00:00"},
    "cumulative_flow": {"first_day": "2023-10-01", "last_day": "2023-10-03"},
}

EXPECTED = {
    "estimate_vs_logged_time": [("p", None, 2, 10.0, 9.0, 0.9, 1)],
    "overdue_by_assignee": [("ann", 1, at(9)), ("bo", 1, at(9)), (None, 1, at(2, 1))],
    "open_item_aging": [("p", "To-Do", 2, 1, 0, 0, 0), ("p", "Doing", 0, 0, 0, 0, 1)],
    "top_assignees_per_tenant": [("t", 1, "ann", 2, 0.5), ("t", 2, "bo", 2, 0.5)],
    "manager_team_workload": [
        (1, "New", 1, 2, 0, 2),
        (2, "Two", 1, 2, 0, 2),
        (None, None, 1, 2, 1, 1),
    ],
    "custom_field_breakdown": [
        ("t", "team", "web", 2, 1, None),
        ("t", "team", None, 2, 0, None),
    ],
    "assignee_schedule_overlaps": [
        ("ann", "a", at(5), at(9), 1),
        ("ann", "c", at(9), at(9), 1),
        ("bo", "a", at(5), at(9), 0),
    ],
    "planned_vs_reported_hours": [
        ("ann", day(2), 1, 4.0, 0.0),
        ("ann", day(9), 2, 8.0, 0.0),
        ("bo", date(2023, 9, 25), 0, 0.0, 1.0),
        ("bo", day(2), 1, 4.0, 2.5),
        ("bo", day(9), 1, 2.0, 0.0),
    ],
    "intake_rejects": [
        (2, "id", "missing", None),
        (2, "progress", "bad_type", "x"),
        (3, None, "value_count", None),
    ],
    "validate_work_dates": [
        *[(1, "2023-09-30", True, date(2023, 9, 30))] * 2,
        (2, "2023-10-03", True, day(3)),
        (3, "2023-02-30", False, None),
    ],
    "misspelt_labels": [("status", "open ", "Open", 1)],
    "implausible_values": [
        ("t", "updated_before_created", 2, "b"),
        ("t", "own_parent", 1, "d"),
    ],
    "broken_references": [
        ("parentid", "gone", 1),
        ("tenantid", "t", 6),
        ("assignee", "left", 1),
    ],
    "reconcile_summary": [
        ("b", "missing_in_summary", "To-Do", 0),
        ("c", "stage_differs", "Done", 1),
        ("e", "missing_in_workitem", None, 1),
    ],
    "archive_diff": [
        (0, "only_archive", None),
        (6, "changed", "hours"),
        (7, "only_updates", None),
    ],
    "late_arrival_report": [
        (day(2), 4, 1, 0, 1, 7200.0),
        (day(3), 2, 1, 1, 0, 172_800.0),
    ],
    "child_time_audit": [("a", 1, 0.0, 2.0)],
    "status_periods": [
        ("a", 1, "Open", at(2), at(2, 6), 1),
        ("a", 2, "In-Progress", at(2, 6), at(3), 1),
        ("a", 3, "Done", at(3), at(3), 1),
        ("a", 4, "Open", at(3), None, 1),
        ("b", 1, "Open", at(2), at(2, 1), 1),
        ("b", 2, "Blocked", at(2, 1), None, 1),
    ],
    "status_transitions": [
        ("t", "Open", "In-Progress", 1, 6.0, 6.0),
        ("t", "In-Progress", "Done", 1, 18.0, 18.0),
        ("t", "Done", "Open", 1, 0.0, 0.0),
        ("t", "Open", "Blocked", 1, 1.0, 1.0),
    ],
    "time_in_status": [
        ("p", "Open", 31.0, 31 / 96),
        ("p", "In-Progress", 18.0, 18 / 96),
        ("p", "Blocked", 47.0, 47 / 96),
    ],
    "status_at_due_date": [
        ("a", at(9), 4, at(3), "Open", "To-Do"),
        ("b", at(2, 1), 6, at(2, 1), "Blocked", "To-Do"),
        ("c", at(9), None, None, None, None),
    ],
    "rework_by_project": [("p", 1, 1, 1, 3.0)],
    "field_change_log": [
        (2, "status", "a", 1, None, at(2, 6), "Open", "In-Progress", None, None),
        (2, "stage", "a", 1, None, at(2, 6), "To-Do", "Doing", None, None),
        (3, "status", "a", 2, None, at(3), "In-Progress", "Done", None, None),
        (3, "stage", "a", 2, None, at(3), "Doing", "Done", None, None),
        (4, "status", "a", 3, None, at(3), "Done", "Open", None, None),
        (4, "stage", "a", 3, None, at(3), "Done", "To-Do", None, None),
        (4, "assignee", "a", 3, None, at(3), "ann", "bo", None, None),
        (4, "story_point", "a", 3, None, at(3), None, None, 2.0, 5.0),
        (6, "status", "b", 5, None, at(2, 1), "Open", "Blocked", None, None),
    ],
    "cycle_time_by_project": [("p", 1, 18.0, 18.0, 18.0)],
    "weekly_velocity": [("p", day(2), 1, 2.0, 0.5)],
    "weekly_backlog": [("p", day(2), 2, 1, 1)],
    "cumulative_flow": [
        (day(2), "p", "Doing", 1, 2.0),
        (day(2), "p", "To-Do", 1, 0.0),
        (day(3), "p", "To-Do", 2, 5.0),
    ],
    "workitem_hierarchy": [
        ("a", "rooted", "a", 0),
        ("b", "rooted", "a", 1),
        ("c", "orphaned", "c", 0),
        ("d", "in_loop", None, None),
    ],
    "subtree_effort_rollup": [
        ("a", 2, 15.0, 9.0),
        ("b", 1, 3.0, 2.0),
        ("c", 1, 6.0, 3.0),
        ("d", 1, 0.0, 0.0),
    ],
    "manager_org_rollup": [(1, 2, 2, 4), (2, 1, 1, 2)],
    "collaboration_groups": [("ann", "ann", 2), ("bo", "ann", 2), ("cy", "cy", 1)],
    "managers_with_ranks": [(*TWO, 1), (*TWO, 5)],
    "manager_rank_report": [(*TWO, 1, 2, "Next"), (*TWO, 5, 2, "Next")],
    "manager_output_chain": [
        *[(*TWO, 1, "bo", "2023-09-30", 1.0, 1, "Top")] * 2,
        (*TWO, 2, "bo", "2023-10-03", 2.5, 1, "Top"),
    ],
    "join_chain_audit": [
        (1, "employee_output", 4, 3, 3, 1),
        (2, "manager_ranks", 3, 6, 0, 3),
        (3, "rank_levels", 6, 3, 3, 0),
    ],
    "rank_award_join": [(2, 1, 2, "Gold"), (None, 2, 2, "Gold")],
    "manager_monthly_output": [
        (2, "2023-09", 1, 1, 1.0, 1.0),
        (2, "2023-10", 1, 1, 2.5, 3.5),
    ],
}


@pytest.fixture(scope="module")
def tracker(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("tracker")
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet_file(data_dir / f"{name}.parquet", schema, TRACKER_TABLES[name])
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield data_dir


@pytest.mark.parametrize("name", EXPECTED)
def test_report_returns_expected_rows(spark, tracker, name):
    assert_rows(
        catalog.discover_reports()[name](spark, tracker, **OPTIONS.get(name, {})),
        EXPECTED[name],
    )


def test_profiles_string_numeric_and_map_columns(spark, tracker):
    profile_df = catalog.discover_reports()["workitem_column_profile"](spark, tracker)
    assert_rows(
        profile_df.where("column_name IN ('parentid', 'hours', 'customfields')"),
        [("parentid", 6, 2, 0, 3), ("hours", 6, 1, 0, 4), ("customfields", 6, 1, 1, 3)],
    )
