"""Tests for behavior shared by Parquet and database tables, and for Parquet crash recovery."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from tallyboard import ParquetTable
from tallyboard.sources import files, scratch
from tests.helpers import assert_rows, plans_run, stop, table, write_parquet_file

ID_LABEL_SCHEMA = "id int, label string"


def test_supports_all_write_modes(spark, stored):
    target = stored("items")
    df = table(spark, ID_LABEL_SCHEMA, [(1, "a "), (1, "a "), (2, None)])
    assert not target.exists()
    target.write(df, "ignore")
    target.write(table(spark, ID_LABEL_SCHEMA, [(9, "ignored")]), "ignore")
    assert_rows(target.read(), df)

    target.write(table(spark, "label string, id long", [("", 1)]), "append")
    assert_rows(target.read(), [(1, "a "), (1, "a "), (2, None), (1, "")])

    with pytest.raises(Exception, match="already exists"):
        target.write(df, "error")

    target.write(table(spark, "done boolean"), "overwrite")
    assert target.read().dtypes == [("done", "boolean")] and target.read().isEmpty()


def test_failed_overwrite_preserves_existing_rows(spark, stored):
    target = stored("report", table(spark, ID_LABEL_SCHEMA, [(1, "a")]))
    failing_df = spark.range(2).where(
        "assert_true(id < 1, 'stopped by the test') IS NULL"
    )
    with pytest.raises(Exception, match="stopped by the test"):
        target.write(failing_df, "overwrite")
    assert_rows(target.read(), [(1, "a")])


def test_append_to_single_file_preserves_rows_and_map_columns(spark, tmp_path):
    path = write_parquet_file(
        tmp_path / "t.parquet", "fields map<string, string>", [({"a": "1"},)]
    )
    target = ParquetTable(spark, path)
    target.write(table(spark, "fields string", [('{"b":null}',)]), "append")
    assert_rows(target.read(), [({"a": "1"},), ({"b": None},)])


@pytest.mark.parametrize("mode", ["append", "ignore", "error", "overwrite"])
def test_ignores_uncommitted_files_from_interrupted_write(spark, tmp_path, mode):
    uncommitted_dir = tmp_path / "_temporary" / "0" / "task_202310240000_0001_m_000000"
    write_parquet_file(
        uncommitted_dir / "part-00000.parquet", ID_LABEL_SCHEMA, [(1, "a")]
    )
    target = ParquetTable(spark, str(tmp_path))
    assert not target.exists()
    target.write(table(spark, ID_LABEL_SCHEMA, [(1, "a")]), mode)
    assert_rows(target.read(), [(1, "a")])


def test_rewrite_interrupted_during_publish_loses_no_rows(spark, tmp_path, monkeypatch):
    target = ParquetTable(spark, str(tmp_path / "t"))
    target.write(table(spark, ID_LABEL_SCHEMA, [(1, "a")]), "error")

    def truncate_target_and_interrupt(*_):
        table(spark, ID_LABEL_SCHEMA).write.mode("overwrite").parquet(target.path)
        stop()

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ParquetTable, "_publish", truncate_target_and_interrupt)
        target.rewrite(lambda df: df.union(table(spark, ID_LABEL_SCHEMA, [(2, "b")])))
    assert_rows(target.read(), [(1, "a"), (2, "b")])

    target.rewrite(lambda df: df.union(table(spark, ID_LABEL_SCHEMA, [(3, "c")])))
    for result_df in (target.read(), spark.read.parquet(target.path)):
        assert_rows(result_df, [(1, "a"), (2, "b"), (3, "c")])


def test_writes_preserve_partition_layout_of_externally_created_table(spark, tmp_path):
    schema = "id int, tenant string, year int"
    path = tmp_path / "t"
    table(spark, schema, [(1, "a/*", 2023)]).write.partitionBy(
        "tenant", "year"
    ).parquet(str(path))
    target = ParquetTable(spark, str(path))
    target.write(table(spark, schema, [(2, None, 2024)]), "append")
    assert_rows(target.read(), [(1, "a/*", 2023), (2, None, 2024)])

    target.rewrite(lambda df: df.withColumn("id", -df.id))
    assert_rows(target.read(), [(-1, "a/*", 2023), (-2, None, 2024)])
    assert {file.parent.name for file in path.rglob("*.parquet")} == {
        "year=2023",
        "year=2024",
    }


def test_successful_rewrite_removes_staging_files(spark, tmp_path):
    target = ParquetTable(
        spark,
        write_parquet_file(
            tmp_path / "t.parquet", ID_LABEL_SCHEMA, [(1, "a"), (1, "a")]
        ),
    )
    target.rewrite(lambda df: df.distinct())
    assert [path.name for path in tmp_path.iterdir()] == ["t.parquet"]


def test_snapshot_is_deleted_on_context_exit(spark):
    with scratch.frozen(table(spark, ID_LABEL_SCHEMA, [(1, "a")])) as snapshot_df:
        file = Path(snapshot_df.inputFiles()[0].removeprefix("file://"))
        assert file.exists()
    assert not file.exists()


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(cluster_session, "rows")


def test_rewrite_writes_rows_only_once(spark, tmp_path):
    target = ParquetTable(
        spark, write_parquet_file(tmp_path / "t.parquet", ID_LABEL_SCHEMA, [(1, "a")])
    )
    with plans_run(spark) as plans:
        target.rewrite(lambda df: df.union(df))
    assert sum("Scan parquet" in plan and "InsertInto" in plan for plan in plans) == 1


@pytest.mark.parametrize("step", ["_CLEARED", "_PUBLISHED"])
def test_interrupted_partition_rewrite_loses_no_rows(
    spark, tmp_path, monkeypatch, step
):
    target = ParquetTable(spark, str(tmp_path / "t"), partition_by="label")
    original_touch = files.touch
    target.write(
        table(spark, ID_LABEL_SCHEMA, [(1, "a"), (1, "a"), (2, "b"), (2, "b")]), "error"
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            files,
            "touch",
            lambda *args: stop() if step in args[1] else original_touch(*args),
        )
        target.rewrite(lambda df: df.distinct(), table(spark, "label string", [("a",)]))
    assert_rows(target.read(), [(1, "a"), (2, "b"), (2, "b")])
    target.settle()
    assert_rows(spark.read.parquet(target.path), [(1, "a"), (2, "b"), (2, "b")])


def test_scratch_scope_removes_only_its_own_tables(spark):
    df = table(spark, ID_LABEL_SCHEMA, [(1, "a")])
    outer = scratch.create_working_copy(df, "outer")
    with scratch.scratch_scope():
        inner = scratch.create_working_copy(df, "inner")
    assert outer.exists() and not inner.exists()
