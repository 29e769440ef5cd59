"""Tests for the CLI, run in-process with the test Spark session."""

import pytest

from tallyboard import catalog
from tallyboard.cli import main
from tallyboard.streaming.sink import LiveTable
from tests.helpers import UPDATE_SCHEMA, assert_rows, moment, save, write_parquet_file

UPDATE_ROWS = [
    save(1, "28", "2023-10-23T10:00", status="Open"),
    save(2, "x", "2023-10-24T10:00"),
]


@pytest.fixture
def saves(spark, tmp_path) -> str:
    write_parquet_file(
        tmp_path / "workitem_updates.parquet" / "part.parquet",
        UPDATE_SCHEMA,
        UPDATE_ROWS,
    )
    return str(tmp_path / "workitem_updates.parquet")


def test_every_command_is_listed_and_has_help(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    for name in [*catalog.discover_reports(), *(job.__name__ for job in catalog.JOBS)]:
        with pytest.raises(SystemExit) as exc_info:
            main([name, "--help"])
        assert exc_info.value.code == 0 and name in help_text


def test_prints_report_with_options_applied(saves, tmp_path, capsys):
    main(
        ["daily_status_counts", "--location", str(tmp_path), "--last-day", "2023-10-23"]
    )
    stdout = capsys.readouterr().out
    assert "2023-10-23" in stdout and "2023-10-24" not in stdout


def test_copies_table_to_database_and_exports_query_result(
    spark, saves, tmp_path, database
):
    db_args = ["--db-url", database.url, "--db-connections", "2"]
    main(["copy_table", "--source", saves, "--target", "db:app.saves", *db_args])
    sql_args = ["--sql", "SELECT update_id FROM saves WHERE id = :item"]
    input_args = ["--tables", '["app.saves"]', "--parameters", '{"item": "28"}']
    output_args = ["--output", str(tmp_path / "answer")]
    main(
        [
            "query_tables",
            "--location",
            "db:",
            *sql_args,
            *input_args,
            *output_args,
            *db_args,
        ]
    )
    assert_rows(spark.read.parquet(str(tmp_path / "answer")), [(1,)])


def test_stream_processes_available_data_and_terminates(spark, saves, tmp_path):
    report = str(tmp_path / "report")
    checkpoint = str(tmp_path / "checkpoint")
    main(
        [
            "keep_hourly_effort",
            "--updates",
            saves,
            "--report",
            report,
            "--checkpoint",
            checkpoint,
        ]
    )
    hours_df = LiveTable(spark, report).read().select("hour_start")
    assert_rows(
        hours_df, [(moment("2023-10-23T10:00"),), (moment("2023-10-24T10:00"),)]
    )


def test_database_location_requires_db_url(spark):
    with pytest.raises(SystemExit, match="needs --db-url"):
        main(["kpi_dashboard", "--location", "db:"])
