"""Test the dashboard KPIs on a table small enough to verify by hand."""

import pytest

from tallyboard.plans import kpis
from tests.helpers import assert_rows, get_executed_plan, table

ITEMS = [
    ("Done", "a"),
    ("To-Do", "a"),
    ("Done", "b"),
    (None, "b"),
    ("done", "c"),
    ("To-Do", None),
]

EXPECTED = {
    "total": {None: 6},
    "completed": {None: 2},
    "by_stage": {"Done": 2, "To-Do": 2, "done": 1, None: 1},
    "by_assignee": {"a": 2, "b": 2, "c": 1, None: 1},
    "open_by_assignee": {"a": 1, "c": 1, None: 1},
}


@pytest.fixture
def board(spark, database):
    df = table(spark, "stage string, assignee string", ITEMS)
    database.table(spark, "board").write(df, "error")
    return spark, database, "board"


def test_dashboard_computes_kpis_from_database_table(board):
    expected = [
        (kpi, dim, n) for kpi, counts in EXPECTED.items() for dim, n in counts.items()
    ]
    assert_rows(kpis.kpi_dashboard(*board), expected)


def test_each_kpi_can_be_computed_individually(board):
    assert_rows(kpis.total_items(*board), [(6,)])
    assert_rows(kpis.completed_items(*board), [(2,)])
    assert_rows(kpis.items_by_stage(*board), EXPECTED["by_stage"].items())
    assert_rows(kpis.items_by_assignee(*board), EXPECTED["by_assignee"].items())
    assert_rows(
        kpis.open_items_by_assignee(*board), EXPECTED["open_by_assignee"].items()
    )


def test_dashboard_uses_one_column_pruned_scan_and_one_shuffle(spark, samples):
    plan = get_executed_plan(kpis.kpi_dashboard(spark, samples / "sf0.001"))
    assert plan.count("FileScan") == plan.count("Exchange hashpartitioning") == 1
    assert "ReadSchema: struct<stage:string,assignee:string>" in plan
