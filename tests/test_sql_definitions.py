"""Tests that compare every exact report and trial run with its reference SQL, run in DuckDB."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tallyboard import catalog
from tests.helpers import assert_matches_sql, plans_run, settings

REPORTS_WITH_SQL = {
    name: report
    for name, report in catalog.discover_reports().items()
    if catalog.get_sql_definition(report)
}

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)

# Differs from the test session in every setting that could change a result or mask a bug.
ALTERNATE_SPARK_CONFIG = {
    "spark.sql.session.timeZone": "America/New_York",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "3",
}

parametrize_reports = pytest.mark.parametrize(
    "report", REPORTS_WITH_SQL.values(), ids=REPORTS_WITH_SQL
)


def check(spark, report, folder: Path) -> None:
    result = catalog.with_standard_period(report)(spark, folder)
    assert_matches_sql(result, catalog.get_sql_definition(report), folder)


@parametrize_reports
def test_matches_sql_on_sample_tables(spark, samples, report):
    """Check the samples and, if present, their ``odd`` copy (nulls and duplicates) concurrently."""
    folders = [samples / "sf0.01", *samples.glob("odd")]
    with plans_run(spark) as plans, ThreadPoolExecutor() as pool:
        list(
            pool.map(lambda folder: check(spark.newSession(), report, folder), folders)
        )
    assert plans and not [
        op for op in UNSCALABLE_OPERATORS for plan in plans if op in plan
    ]


@parametrize_reports
def test_matches_sql_on_edge_case_tables(spark, awkward, small_tasks, report):
    with settings(spark, ALTERNATE_SPARK_CONFIG):
        check(spark, report, awkward)


@parametrize_reports
def test_matches_sql_on_empty_tables(spark, empty, report):
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        check(spark, report, empty)


def test_every_sql_definition_belongs_to_a_report():
    packages = {
        Path(inspect.getfile(report)).parent
        for report in catalog.discover_reports().values()
    }
    assert {
        file.stem for package in packages for file in package.glob("sql/*.sql")
    } == set(REPORTS_WITH_SQL)
