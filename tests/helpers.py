"""Helpers for building small test tables and comparing results."""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from itertools import takewhile
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyboard.workitem import FIELD_TYPES, REQUIRED_FIELDS

UPDATE_SCHEMA = (
    "update_id long, id string, tenantid string, projectid string, name string, "
    "description string, status string, stage string, assignee string, story_point double, "
    "hours double, createddate timestamp_ntz, updatedby string, updateddate timestamp_ntz, "
    "loaded_at timestamp_ntz"
)
RAW_ENTRY_SCHEMA = (
    "entry_id long, received_at timestamp_ntz, field_values array<string>"
)

_DUCKDB_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def moment(text: str | None) -> datetime | None:
    return text and datetime.fromisoformat(text)


def _build_arrow_table(
    schema: str | StructType, rows: Iterable
) -> tuple[pa.Table, StructType]:
    spark_schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    records = [
        row if isinstance(row, dict) else dict(zip(spark_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema


def table(
    spark: SparkSession, schema: str | StructType, rows: Iterable = ()
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    return spark.createDataFrame(*_build_arrow_table(schema, rows))


def write_parquet_file(
    path: Path, schema: str | StructType, rows: Iterable = ()
) -> str:
    """Write the rows as one Parquet file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_build_arrow_table(schema, rows)[0], path)
    return str(path)


def save(
    update_id: int, item: str, updated: str | None, loaded: str = "2023-11-01", **values
) -> dict:
    """Build an update log row."""
    base_row = {"update_id": update_id, "id": item, "tenantid": "t", "projectid": "p"}
    return {
        **base_row,
        "updateddate": moment(updated),
        "loaded_at": moment(loaded),
        **values,
    }


def log(spark: SparkSession, *updates: dict) -> DataFrame:
    """Create an update log DataFrame from the given rows."""
    return table(spark, UPDATE_SCHEMA, updates)


def entry(entry_id: int, **values: str | None) -> tuple:
    """Build a raw entry with valid defaults, overridden by ``values``."""
    required = dict.fromkeys(REQUIRED_FIELDS, "x") | {
        "id": str(entry_id),
        "overdue": "false",
    }
    return (
        entry_id,
        moment("2023-10-01"),
        [(required | values).get(name) for name in FIELD_TYPES],
    )


def assert_rows(actual: DataFrame, expected: DataFrame | Iterable[tuple]) -> None:
    """Assert that rows match in any order, including duplicates, with a float tolerance of 1e-9."""
    expected_rows = expected.collect() if isinstance(expected, DataFrame) else expected
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_sort_key)
        for rows in (actual.collect(), expected_rows)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, sql: str, folder: Path) -> None:
    """Assert that DuckDB returns the same column names, types and rows on the folder's tables."""
    with connect_duckdb(folder) as connection:
        result = connection.sql(sql)
        types = [
            _DUCKDB_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        assert actual.dtypes == list(
            zip(result.columns, types)
        ), f"{actual.dtypes} != {types}"
        assert_rows(actual, result.fetchall())


def connect_duckdb(folder: Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet file in ``folder``."""
    connection = duckdb.connect()
    for file in Path(folder).glob("*.parquet"):
        connection.read_parquet(str(file)).create_view(file.stem)
    return connection


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def plans_run(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the plan of each query and write in the block."""
    store = spark._jsparkSession.sharedState().statusStore()

    def iter_newest_first() -> Iterator:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = store.executionsList()
        return map(executions.apply, reversed(range(executions.size())))

    plans = []
    last_id = next((execution.executionId() for execution in iter_newest_first()), -1)
    yield plans
    executions = takewhile(
        lambda execution: execution.executionId() > last_id, iter_newest_first()
    )
    plans.extend(execution.physicalPlanDescription() for execution in executions)


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with the metrics of each stage run in the block."""
    context = spark._jsc.sc()
    no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)

    def iter_newest_first() -> Iterator:
        context.listenerBus().waitUntilEmpty()
        all_stages = context.statusStore().stageList(
            None, False, False, no_quantiles, []
        )
        return map(all_stages.apply, range(all_stages.size()))

    stages = []
    last_id = next((stage.stageId() for stage in iter_newest_first()), -1)
    yield stages
    stages.extend(
        takewhile(lambda stage: stage.stageId() > last_id, iter_newest_first())
    )


def get_bytes_read(spark: SparkSession) -> int:
    """Return the total bytes that this session's JVM has read from files so far."""
    statistics = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    return sum(fs_stats.getBytesRead() for fs_stats in statistics)


def stop(*_, **__) -> None:
    """Simulate a job interruption when patched in for one of its steps."""
    raise InterruptedError("stopped by the test")


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Override the session configuration for the duration of a ``with`` block."""
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return (
        non_floats,
        [f"{value + 0.0:.6e}" for value in row if isinstance(value, float)],
        repr(row),
    )


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
