"""Tests for JDBC tables, using Spark's embedded Derby database."""

from dataclasses import replace
from datetime import date
from decimal import Decimal
from unittest.mock import Mock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, spark_partition_id
from pyspark.sql.types import StringType, StructField

from tallyboard import Database, DatabaseTable, Split, read_table
from tallyboard.jobs.merge import merge_rows
from tallyboard.operators.slices import Slice, filter_by_period
from tallyboard.sources import retry, splits
from tallyboard.sources.retry import read_with_retry
from tests.helpers import assert_rows, get_executed_plan, plans_run, table

ID_LABEL_SCHEMA = "id int, label string"

# Dummy value for tests; not a real credential.
PASSWORD = "not-a-real-password"


def list_table_names(spark, database) -> list[str]:
    subquery = "(SELECT tablename FROM sys.systables WHERE tabletype = 'T') listing"
    return [name for (name,) in spark.read.jdbc(database.url, subquery).collect()]


@pytest.fixture
def saves(spark, awkward):
    # Derby does not support NaN or infinity.
    return read_table(spark, awkward, "workitem_updates").drop("hours", "story_point")


def test_partitioned_reads_return_each_row_exactly_once(spark, database, saves):
    database.table(spark, "saves").write(saves, "error")
    split_specs = [
        None,
        Split("updateddate", "2023-09-14", "2023-10-23"),
        Split("updateddate"),
        Split("update_id", 100, 200),
        Split("id"),
        Split("assignee"),
    ]
    for connections, split in enumerate(split_specs, start=2):
        result_df = (
            replace(database, connections=connections)
            .table(spark, "saves", split)
            .read()
        )
        assert result_df.dtypes == saves.dtypes
        assert result_df.rdd.getNumPartitions() == connections
        assert_rows(result_df, saves)


def test_period_filter_is_pushed_down(spark, database, saves):
    # Predicate pushdown is enabled by default for every database except Derby.
    db_table = replace(database, options={"pushDownPredicate": "true"}).table(
        spark, "saves"
    )
    db_table.write(saves, "error")
    period = Slice.rest_of_hour("2023-10-24T14:35:36.784")
    filtered_df = filter_by_period(db_table.read(), "updateddate", period)
    assert "*GreaterThanOrEqual(updateddate," in get_executed_plan(filtered_df)
    assert_rows(filtered_df, filter_by_period(saves, "updateddate", period))


def test_retried_task_does_not_duplicate_rows(spark, database, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc
    write_counts = iter([2, 1])

    def write_repeatedly(*args):
        for _ in range(next(write_counts)):
            original_jdbc(*args)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_repeatedly)
    target = database.table(spark, "items")
    target.write(table(spark, ID_LABEL_SCHEMA, [(1, "a"), (1, "a")]), "append")
    assert_rows(target.read(), [(1, "a"), (1, "a")])


def test_failed_append_adds_no_rows_and_is_not_retried(spark, database, monkeypatch):
    target = database.table(spark, "items")
    target.write(table(spark, ID_LABEL_SCHEMA, [(1, "a")]), "error")
    original_jdbc, calls = DataFrameWriter.jdbc, []

    def write_then_fail(*args):
        calls.append(original_jdbc(*args))
        raise ConnectionError

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_then_fail)
    with pytest.raises(ConnectionError):
        target.write(table(spark, ID_LABEL_SCHEMA, [(2, "b")]), "append")
    assert len(calls) == 1
    assert_rows(target.read(), [(1, "a")])
    assert list_table_names(spark, database) == ["ITEMS"]


def test_rewrite_preserves_constraints_and_rolls_back_on_violation(spark, database):
    target = database.table(spark, "tracker.items")
    target._execute('CREATE TABLE tracker.items ("id" INT PRIMARY KEY)')
    target.write(table(spark, "id int", [(1,), (2,)]), "append")
    target.rewrite(lambda df: df.select(col("id") + 1))
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        target.rewrite(lambda df: df.union(df))
    assert_rows(target.read(), [(2,), (3,)])


def test_merge_into_table_with_native_database_types(spark, database):
    source = database.table(spark, "arrived")
    target = database.table(spark, "kept")
    target._execute(
        "CREATE TABLE kept (id VARCHAR(36), hours DECIMAL(6, 2), due DATE, rank SMALLINT)",
        "INSERT INTO kept VALUES ('28', 1.5, '2023-10-24', 1)",
    )
    due = date(2023, 10, 24)
    source_rows = [("28", 1.5, due, 1), ("3f", 2.25, due, 2)]
    source.write(
        table(spark, "id string, hours double, due date, rank long", source_rows),
        "error",
    )
    expected = [("28", Decimal("1.5"), due, 1), ("3f", Decimal("2.25"), due, 2)]
    assert_rows(merge_rows(source, target, by_name=True), expected)


@pytest.mark.parametrize("permanent", [False, True])
def test_table_is_registered_in_catalog_only_on_request(spark, database, permanent):
    target = database.table(spark, "items")
    name = f"registered_{permanent}"
    target.write(table(spark, ID_LABEL_SCHEMA, [(1, "a")]), "overwrite")
    assert not spark.catalog.tableExists("items") and not spark.catalog.tableExists(
        name
    )
    target.register(name, permanent)
    assert_rows(spark.table(name), [(1, "a")])

    target.write(table(spark, "done boolean", [(True,)]), "overwrite")
    target.register(name, permanent)
    assert_rows(spark.table(name), [(True,)])


def test_register_does_not_drop_existing_managed_table(spark, database):
    spark.range(3).write.saveAsTable("taken")
    target = database.table(spark, "items")
    target.write(table(spark, ID_LABEL_SCHEMA), "error")
    with pytest.raises(AnalysisException, match="already exists"):
        target.register("taken", permanent=True)
    assert spark.table("taken").count() == 3


def test_password_is_never_exposed_or_persisted(spark, database, caplog):
    authenticated_db = replace(database, user="app", password=PASSWORD, max_attempts=2)
    target = authenticated_db.table(spark, "items")
    with pytest.raises(Py4JJavaError) as exc_info:
        target.read()
    target.write(table(spark, ID_LABEL_SCHEMA, [(1, "a")]), "error")
    plans = target.read()._jdf.queryExecution().toString()
    assert "Attempt 1 of 2 failed" in caplog.text
    assert PASSWORD not in f"{target} {plans} {exc_info.value} {caplog.text}"
    with pytest.raises(ValueError, match="would store the password"):
        target.register("items", permanent=True)


def test_exists_raises_when_database_is_unreachable(spark):
    with pytest.raises(Py4JJavaError):
        Database("jdbc:derby:memory:never_made").table(spark, "items").exists()


def test_error_names_missing_postgresql_driver(spark):
    # No connection is attempted because Spark does not bundle the PostgreSQL JDBC driver.
    with pytest.raises(Py4JJavaError, match="ClassNotFoundException: org.postgresql"):
        Database("jdbc:postgresql://db.invalid/tracker").table(spark, "items").exists()


def test_retry_stops_after_first_success():
    read = Mock(side_effect=[OSError(), OSError(), "rows", OSError()])
    assert read_with_retry(read, max_attempts=5) == ("rows", 3)
    assert read.call_count == 3


def test_raises_last_error_when_retries_are_exhausted():
    with pytest.raises(OSError, match="second"):
        read_with_retry(
            Mock(side_effect=[OSError("first"), OSError("second"), "rows"]), 2
        )


@pytest.mark.parametrize("error", [MemoryError, KeyboardInterrupt])
def test_fatal_error_is_not_retried(error):
    with pytest.raises(error):
        read_with_retry(Mock(side_effect=[error, "rows"]), 2)


def test_rejects_max_attempts_below_one_before_reading():
    read = Mock()
    with pytest.raises(ValueError):
        read_with_retry(read, 0)
    read.assert_not_called()


def test_exponential_backoff_is_capped_at_sixty_seconds(monkeypatch):
    delays = []
    monkeypatch.setattr(retry, "time", Mock(sleep=delays.append))
    read_with_retry(Mock(side_effect=[*[OSError()] * 8, "rows"]), 9, wait=True)
    assert delays == [1, 2, 4, 8, 16, 32, 60, 60]


@pytest.mark.parametrize(
    ("split", "connections"),
    [
        (Split("updateddate", "2023-09-14", "2023-10-23"), 4),
        (Split("id"), 24),
        (Split("status"), 12),
        (Split("mostly_null"), 6),
    ],
)
def test_no_partition_exceeds_twice_the_mean_size(
    spark, samples, database, split, connections
):
    updates_df = read_table(spark, samples / "sf0.001", "workitem_updates").selectExpr(
        "update_id",
        "id",
        "status",
        "updateddate",
        "if(update_id % 3 = 0, id, null) AS mostly_null",
    )
    db_table = replace(database, connections=connections).table(spark, "saves", split)
    db_table.write(updates_df, "error")
    sizes = [
        count
        for _, count in db_table.read().groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(sizes) == updates_df.count() and max(sizes) <= 2 * sum(sizes) / connections
    )


def test_plain_file_scan_is_not_materialized_before_write(spark, database, saves):
    with plans_run(spark) as plans:
        database.table(spark, "saves").write(saves, "error")
    assert not any("InsertIntoHadoopFsRelationCommand" in plan for plan in plans)


def test_postgresql_write_statements_and_jdbc_options(spark, monkeypatch):
    database = Database("jdbc:postgresql://db.invalid/tracker", move_timeout=7200)
    calls = []
    monkeypatch.setattr("tallyboard.sources.database.uuid4", lambda: Mock(hex="1"))
    monkeypatch.setattr(
        DatabaseTable, "_execute", lambda _, *sql, **kwargs: calls.append((sql, kwargs))
    )
    for name, result in {
        "exists": True,
        "_fill": None,
        "_scan": table(spark, ID_LABEL_SCHEMA),
    }.items():
        monkeypatch.setattr(DatabaseTable, name, Mock(return_value=result))
    for mode in ("overwrite", "append"):
        database.table(spark, 'app."Items"').write(table(spark, ID_LABEL_SCHEMA), mode)

    timeout_kwargs = {"timeout": 7200}
    drop_staging_call = (("DROP TABLE app.staged_1",), {})
    assert calls == [
        (
            ('DROP TABLE app."Items"', 'ALTER TABLE app.staged_1 RENAME TO "Items"'),
            timeout_kwargs,
        ),
        drop_staging_call,
        (('CREATE TABLE app.staged_1 AS SELECT * FROM app."Items" WITH NO DATA',), {}),
        (('INSERT INTO app."Items" SELECT * FROM app.staged_1',), timeout_kwargs),
        drop_staging_call,
    ]
    expected = {
        "queryTimeout": "300",
        "reWriteBatchedInserts": "true",
        "stringtype": "unspecified",
    }
    assert expected.items() <= database.properties().items()


def test_postgresql_uses_plain_range_predicates_from_table_sample(spark):
    boundaries_df = table(spark, "place long, cut string", [(11, "a"), (21, "o'k")])
    scalar_results = [Mock(first=lambda value=value: [value]) for value in (1e9, 30, 0)]
    scan = Mock(side_effect=[*scalar_results, boundaries_df])
    column = splits.SplitColumn.of(StructField("id", StringType()), '"', "postgresql")
    assert splits.RangePartitioner("items", "postgresql", scan).conditions(
        [column], 3
    ) == [
        """1 = 1 AND ("id" < 'a' OR "id" IS NULL)""",
        """1 = 1 AND "id" >= 'a' AND "id" < 'o''k'""",
        """1 = 1 AND "id" >= 'o''k'""",
    ]
    assert "items TABLESAMPLE SYSTEM (0.100000000)" in scan.call_args.args[0]
