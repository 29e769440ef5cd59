"""Test the load, publish and incremental batch jobs, including reruns and interruptions."""

import json
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from tallyboard import WORKITEM_SCHEMA, ParquetTable
from tallyboard.jobs import incremental, publish
from tallyboard.jobs.load import (
    select_valid_workitems,
    validate_entries,
    load_entries,
    load_typed_rows,
)
from tallyboard.plans.activity import sql_over_views
from tallyboard.sources import files
from tests.helpers import (
    RAW_ENTRY_SCHEMA,
    assert_rows,
    entry,
    log,
    moment,
    save,
    stop,
    table,
)

# The invalid values are synthetic.
ENTRIES = [
    entry(1, progress="75", customfields='{"b": null, "a": "1"}'),
    entry(2, id="1", name=""),
    entry(3, progress="most", tenantid=None),
    (4, moment("2023-10-01"), ["too", "few"]),
]


def list_files_by_day(folder: Path) -> dict[str, set[str]]:
    return {
        day.name[-2:]: {f.name for f in day.glob("*.parquet")}
        for day in folder.glob("*=*")
    }


def test_every_entry_is_loaded_or_quarantined_after_failed_run(spark, stored):
    source = stored("intake", table(spark, RAW_ENTRY_SCHEMA, ENTRIES))
    quarantine = stored("refused")
    with pytest.raises(InterruptedError):
        load_entries(source, Mock(write=stop), quarantine)
    loaded = load_entries(source, stored("items"), quarantine)

    assert loaded.columns == WORKITEM_SCHEMA.names
    assert_rows(
        loaded.select("id", "name", "progress", "customfields"),
        [("1", None, 75, '{"a":"1","b":null}'), ("1", "", None, None)],
    )
    quarantined = quarantine.read().orderBy("entry_id").collect()
    assert [json.loads(row.field_values) for row in quarantined] == [
        ENTRIES[2][2],
        ENTRIES[3][2],
    ]
    reasons = [
        [error["reason"] for error in json.loads(row.faults)] for row in quarantined
    ]
    assert reasons == [["missing", "bad_type"], ["value_count"]]


def test_validation_accepts_one_string_column_per_field(spark):
    schema = ", ".join(f"{name} string" for name in WORKITEM_SCHEMA.names)
    raw_df = table(spark, schema, [values for _, _, values in ENTRIES[:3]])
    assert [row.is_valid for row in validate_entries(raw_df).collect()] == [
        True,
        True,
        False,
    ]


def test_publish_overwrites_schema_and_is_idempotent(spark, stored):
    updates = log(
        spark,
        save(1, "a", "2023-10-24T14:40:00.1", story_point=2.0),
        save(2, "b", "2023-10-24T14:40:00.9", story_point=3.0),
        save(3, "c", "2023-10-24T15:00:00", story_point=8.0),
    )
    source = stored("saves", updates)
    target = stored("report", table(spark, "old int", [(1,)]))
    for _ in range(2):
        report = publish.publish_effort(source, target, "2023-10-24T14:35:36.784")
        assert_rows(report, [(None, "14:40:00", "2023-10-24", 5.0, 2, None)])


def test_publish_rejects_overwriting_source_table(spark, stored):
    source = stored("saves", log(spark, save(1, "a", None)))
    with pytest.raises(ValueError, match="made from"):
        publish.publish_sql(source, stored("saves"), "SELECT id FROM source")
    assert source.read().count() == 1


def test_query_parameters_prevent_sql_injection(spark, samples):
    assert sql_over_views(spark, samples / "sf0.001", status="x' OR 1 = 1 --").isEmpty()


def test_extract_copies_each_row_exactly_once_across_interruptions(
    spark, stored, tmp_path
):
    early = save(1, "a", None, loaded="2023-10-01")
    late = save(2, "a", "2020-01-01", loaded="2023-10-03")
    source = stored("saves", log(spark, early, early, late))
    watermarks = stored("marks")
    target = ParquetTable(spark, str(tmp_path / "copy"))

    def extract(cutoff=None, watermarks=watermarks):
        copied = incremental.extract_new_rows(source, target, watermarks, cutoff)
        return copied.select("update_id", "run_no")

    assert_rows(extract("2023-10-01T00:00"), [(1, 1), (1, 1)])
    with pytest.raises(InterruptedError):
        extract(watermarks=Mock(wraps=watermarks, write=stop))
    assert_rows(extract(), [(1, 1), (1, 1), (2, 2)])

    # A duplicate arrives late, with a load timestamp equal to the watermark.
    source.write(log(spark, late), "append")
    for _ in range(2):
        assert_rows(extract(), [(1, 1), (1, 1), (2, 2), (2, 3)])

    with pytest.raises(ValueError, match="ahead of its marks"):
        extract(watermarks=stored("other_marks"))


def test_backfill_fills_missing_days_and_reprocesses_requested_day(spark, tmp_path):
    source, target = (
        ParquetTable(spark, str(tmp_path / name)) for name in ("saves", "effort")
    )

    def backfill(*days: int, reprocess_day=None):
        updates = [save(day, "a", f"2023-10-0{day}T10:30") for day in days]
        source.write(log(spark, *updates), "overwrite")
        report = incremental.backfill_effort(source, target, reprocess_day)
        return {int(row.date_column[-2:]): row.status_count for row in report.collect()}

    assert backfill(1, 3) == {1: 1, 3: 1}
    files_before = list_files_by_day(tmp_path / "effort")
    # Simulate an interrupted run that left the second day's partition without data files.
    (tmp_path / "effort" / "date_column=2023-10-02" / "_temporary").mkdir(parents=True)
    assert backfill(1, 1, 2, 3, 3) == {1: 1, 2: 1, 3: 1}
    assert backfill(1, 1, 2, 3, 3, reprocess_day="2023-10-01") == {1: 2, 2: 1, 3: 1}
    assert backfill(1, 3, reprocess_day="2023-10-02") == {1: 2, 3: 1}
    assert list_files_by_day(tmp_path / "effort")["03"] == files_before["03"]


def test_interrupted_backfill_keeps_completed_batches(spark, tmp_path, monkeypatch):
    source, target = (
        ParquetTable(spark, str(tmp_path / name)) for name in ("saves", "effort")
    )
    source.write(
        log(spark, *(save(day, "a", f"2023-10-0{day}") for day in range(1, 6))), "error"
    )
    side_effects = iter([ParquetTable.replace_partitions, stop])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            ParquetTable, "replace_partitions", lambda *args: next(side_effects)(*args)
        )
        incremental.backfill_effort(source, target, days_at_once=2)
    assert set(list_files_by_day(tmp_path / "effort")) == {"01", "02"}

    report = incremental.backfill_effort(source, target, days_at_once=2)
    assert_rows(report.select("status_count"), [(1,)] * 5)


def test_restatement_rewrites_only_partitions_with_new_rows(spark, tmp_path):
    source, target = (
        ParquetTable(spark, str(tmp_path / name)) for name in ("saves", "counts")
    )
    updates = [
        save(1, "a", "2023-10-01", loaded="2023-10-01", status="Open"),
        save(2, "a", "2023-10-02", loaded="2023-10-02", status="Open"),
        save(3, "a", "2023-10-02", loaded="2023-10-05", status="Done"),
    ]
    source.write(log(spark, *updates), "error")
    args = source, target, "2023-10-01", "2023-10-04", "2023-10-05T00:00"
    with pytest.raises(ValueError, match="does not exist"):
        incremental.restate_daily_counts(*args)

    incremental.publish_daily_counts(*args)
    files_before = list_files_by_day(tmp_path / "counts")
    assert_rows(
        incremental.restate_daily_counts(*args),
        [
            ("Open", "2023-10-01", 1, 1, False),
            ("Open", "2023-10-02", 1, 1, True),
            ("Done", "2023-10-02", 1, 0, True),
        ],
    )
    assert list_files_by_day(tmp_path / "counts")["01"] == files_before["01"]


@pytest.mark.parametrize("step", ["_READY", "_CLEARED", ".receipts", "_PUBLISHED"])
@pytest.mark.parametrize("file", ["items", "items/old.parquet"])
def test_retried_load_writes_each_entry_exactly_once(
    spark, tmp_path, monkeypatch, file, step
):
    tables = [
        ParquetTable(spark, str(tmp_path / name))
        for name in ("intake", "items", "refused")
    ]
    tables[0].write(
        table(spark, RAW_ENTRY_SCHEMA, [entry(1), entry(2, id="1")]), "error"
    )
    (tmp_path / file).parent.mkdir(exist_ok=True)
    existing = select_valid_workitems(
        validate_entries(table(spark, RAW_ENTRY_SCHEMA, [entry(0, id="old")]))
    )
    pq.write_table(existing.toArrow(), tmp_path / file)
    real_touch = files.touch
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            files,
            "touch",
            lambda *args: stop() if step in args[1] else real_touch(*args),
        )
        load_entries(*tables)
    assert_rows(load_entries(*tables).select("id"), [("1",), ("1",), ("old",)])


def test_completed_load_reruns_only_under_new_name(spark, stored):
    source = stored("intake", table(spark, RAW_ENTRY_SCHEMA, [entry(1)]))
    tables = source, stored("items"), stored("refused")
    assert [load_entries(*tables, name).count() for name in (None, None, "again")] == [
        1,
        1,
        2,
    ]


def test_typed_load_enforces_schema_and_quarantines_invalid_rows(spark, stored):
    def make_row(**overrides) -> list:
        required = dict.fromkeys(
            ("id", "projectid", "tenantid", "workitemid", "createdby"), "x"
        )
        return list(
            map((required | {"overdue": False} | overrides).get, WORKITEM_SCHEMA.names)
        )

    tables = stored("items"), stored("refused")
    string_df = table(
        spark, ", ".join(f"{name} string" for name in WORKITEM_SCHEMA.names)
    )
    for invalid in (
        [make_row()[:-1]],
        [make_row(due_date="soon")],
        string_df,
        string_df.drop("id"),
    ):
        with pytest.raises(ValueError):
            load_typed_rows(invalid, *tables)
    assert not any(target.exists() for target in tables)

    loaded = load_typed_rows(
        [make_row(customfields={"a": None}), make_row(id=None, hours=2.0)], *tables
    )
    assert_rows(
        loaded.select("id", "hours", "customfields", "outcome"),
        [("x", None, '{"a":null}', "stored"), (None, 2.0, None, "rejected")],
    )


def test_extract_copies_late_arriving_rows_behind_watermark(spark, tmp_path):
    source, *outputs = (
        ParquetTable(spark, f"{tmp_path}/{name}") for name in ("in", "to", "marks")
    )
    for update_id, loaded_at in enumerate(
        ["2099-01-01T10:00", "2099-01-01T09:59", "2023-10-01"], 1
    ):
        source.write(log(spark, save(update_id, "a", None, loaded=loaded_at)), "append")
        copied = incremental.extract_new_rows(source, *outputs)
    assert_rows(copied.select("update_id", "run_no"), [(1, 1), (2, 2), (3, 3)])


def test_long_backfill_commits_in_batches_by_default(spark, tmp_path, monkeypatch):
    source, target = (
        ParquetTable(spark, str(tmp_path / name)) for name in ("saves", "effort")
    )
    source.write(
        log(spark, *(save(n, "a", f"2023-10-{n:02}") for n in range(1, 32))), "error"
    )
    side_effects = iter([ParquetTable.replace_partitions, stop])
    monkeypatch.setattr(
        ParquetTable, "replace_partitions", lambda *args: next(side_effects)(*args)
    )
    with pytest.raises(InterruptedError):
        incremental.backfill_effort(source, target)
    assert len(list_files_by_day(tmp_path / "effort")) == incremental.DAYS_PER_BATCH
