"""Tests for the archive, offboarding, cleaning and layout jobs, including failures and reruns."""

import random
from unittest.mock import Mock

import pytest

from tallyboard import ParquetTable, open_table
from tallyboard.jobs import clean, layout, mart, retention
from tallyboard.operators import bloom
from tests.helpers import (
    assert_rows,
    log,
    plans_run,
    save,
    settings,
    stages_run,
    stop,
    table,
    write_parquet_file,
)

CUT_OFF = "2023-10-05T00:00"


def test_old_updates_are_archived_before_deletion_from_log(spark, stored):
    old, latest = (save(n, "a", f"2023-10-0{n}", loaded="2023-10-03") for n in (1, 2))
    recent = save(3, "a", None, loaded=CUT_OFF)
    updates = stored("saves", log(spark, old, old, latest, latest, recent))
    archive = stored("archive", log(spark))
    with pytest.raises(RuntimeError, match="lacks moved rows"):
        retention.archive_saves(updates, Mock(wraps=archive, write=Mock()), CUT_OFF)
    with pytest.raises(InterruptedError):
        retention.archive_saves(Mock(wraps=updates, rewrite=stop), archive, CUT_OFF)
    assert updates.read().count() == 5

    for _ in range(2):
        locations = retention.archive_saves(updates, archive, CUT_OFF).select(
            "update_id", "stored_in"
        )
        assert_rows(locations, [(1, "archive"), (2, "log"), (2, "log"), (3, "log")])


def test_archiving_shuffles_archived_rows_only_for_merge_and_verification(
    spark, tmp_path
):
    # Use random descriptions so that compression cannot mask shuffled rows.
    rng = random.Random(0)
    num_items = 40
    length = 4000
    days = [f"2023-10-0{day}" for day in range(1, 9)]
    rows = [
        save(
            n,
            str(n % num_items),
            day,
            loaded=day,
            description=rng.randbytes(length // 2).hex(),
        )
        for n, day in enumerate(sorted(days * num_items))
    ]
    updates, archive = (
        open_table(spark, tmp_path, name) for name in ("saves", "archive")
    )
    updates.write(log(spark, *rows), "error")
    archive.write(log(spark), "error")
    no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with settings(spark, no_broadcast_conf), stages_run(spark) as stages:
        retention.archive_saves(updates, archive, CUT_OFF)
    num_archived = 4 * num_items
    assert_rows(archive.read(), log(spark, *rows[:num_archived]))
    assert_rows(updates.read(), log(spark, *rows[num_archived:]))
    assert (
        0
        < sum(stage.shuffleWriteBytes() for stage in stages)
        < 3.5 * num_archived * length
    )


@pytest.mark.parametrize("words", [1, bloom.FILTER_WORDS])
def test_archiving_is_unaffected_by_bloom_filter_saturation(
    spark, tmp_path, monkeypatch, words
):
    monkeypatch.setattr(bloom, "FILTER_WORDS", words)
    old = [save(n, str(n % 200), None, loaded="2023-10-01") for n in range(400)]
    edge_cases = [
        *(save(n, None, None, loaded="2023-10-01") for n in (400, 401)),
        save(-1, "0", None, loaded=None),
        save(None, "unnumbered", None, loaded="2023-10-01"),
    ]
    updates, archive = (
        open_table(spark, tmp_path, name) for name in ("saves", "archive")
    )
    updates.write(log(spark, *old, *edge_cases), "error")
    archive.write(log(spark, old[0], save(500, "gone", None)), "error")
    retention.archive_saves(updates, archive, CUT_OFF)
    assert_rows(archive.read(), log(spark, *old[:200], save(500, "gone", None)))
    assert_rows(updates.read(), log(spark, *old[200:], *edge_cases))


def test_archiving_scans_log_at_most_four_times(spark, tmp_path):
    old = [save(n, "a", None, loaded="2023-10-01") for n in range(2)]
    recent = [save(n, "b", None) for n in range(2, 1000)]
    updates, archive = (
        open_table(spark, tmp_path, name) for name in ("saves", "archive")
    )
    # Write a single file so that no scan can skip the recent updates.
    updates.write(log(spark, *old, *recent).coalesce(1), "error")
    archive.write(log(spark), "error")
    with stages_run(spark) as stages:
        retention.archive_saves(updates, archive, CUT_OFF)
    assert_rows(archive.read(), log(spark, old[0]))
    assert 1 <= sum(stage.inputRecords() for stage in stages) // len(old + recent) <= 4


def test_archiving_retains_duplicates_and_ties_of_latest_update_for_hot_key(
    spark, stored, small_tasks, monkeypatch
):
    monkeypatch.setattr(bloom, "FILTER_WORDS", 1)
    archived = [save(n, "hot", None, loaded="2023-10-01") for n in range(100)]
    retained = [
        *(
            save(0, "hot", "2023-10-01", "2023-10-01", name=name)
            for name in ("a", "a", "", None)
        ),
        *(save(n, str(n), None, loaded="2023-10-01") for n in range(100, 200)),
        save(200, None, None, loaded="2023-10-01"),
        save(201, "hot", None, loaded=None),
    ]
    updates = stored("saves", log(spark, *archived, *archived, *retained))
    archive = stored("archive", log(spark))
    retention.archive_saves(updates, archive, CUT_OFF)
    assert_rows(archive.read(), log(spark, *archived))
    assert_rows(updates.read(), log(spark, *retained))


def test_offboarding_exports_each_tenant_exactly_once(spark, tmp_path, monkeypatch):
    rows = [("a", "x/1"), ("a", "x/1"), ("b", "x_1"), ("c", ""), ("d", "stays")]
    items = open_table(spark, tmp_path, "items")
    items.write(table(spark, "id string, tenantid string", rows), "error")
    args = spark, tmp_path, ["x/1", "x_1", "", "idle"], str(tmp_path / "out"), ["items"]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ParquetTable, "rewrite", stop)
        retention.offboard(*args)

    expected = [
        ("x/1", 2, 1, 0, 0),
        ("x_1", 1, 1, 0, 0),
        ("", 1, 1, 0, 0),
        ("stays", 0, 0, 1, 1),
    ]
    for _ in range(2):
        assert_rows(retention.offboard(*args).drop("table_name"), expected)
    assert_rows(items.read(), rows[-1:])
    assert len(list((tmp_path / "out" / "items").glob("export=*"))) == 3


def test_offboarding_computes_export_names_once_and_avoids_extra_scans(spark, tmp_path):
    rows = [(str(n), "goes") for n in range(500)]
    table_names = ["items", "saves"]
    for name in table_names:
        write_parquet_file(
            tmp_path / f"{name}.parquet", "id string, tenantid string", rows
        )
    with plans_run(spark) as plans, stages_run(spark) as stages:
        summary = retention.offboard(
            spark, tmp_path, ["goes"], str(tmp_path / "out"), table_names
        )
    assert_rows(summary, [(name, "goes", 500, 500, 0, 0) for name in table_names])
    # Each row is read for staging, for export, for both sides of verification, and for deletion.
    assert (
        1
        <= sum(stage.inputRecords() for stage in stages)
        // (len(table_names) * len(rows))
        <= 5
    )
    assert sum("sha2(" in plan for plan in plans) == 1


@pytest.mark.parametrize("leaving", [["goes", "goes", None], []])
def test_offboarding_modifies_only_affected_rows_and_tables(spark, tmp_path, leaving):
    tenant_rows = [("a", "goes"), ("a", "goes"), (None, "goes")]
    other_rows = [("a", None), ("a", "Goes")]
    contents = {
        "mixed": tenant_rows + other_rows,
        "unaffected": other_rows,
        "empty": [],
    }
    for name, rows in contents.items():
        write_parquet_file(
            tmp_path / f"{name}.parquet", "id string, tenantid string", rows
        )
    summary = retention.offboard(
        spark, tmp_path, leaving, str(tmp_path / "out"), list(contents)
    )
    retained = [
        (name, tenant, 0, 0, 1, 1)
        for name in ("mixed", "unaffected")
        for _, tenant in other_rows
    ]
    assert_rows(
        summary,
        [*retained, ("mixed", "goes", *((3, 2, 0, 0) if leaving else (0, 0, 3, 2)))],
    )
    assert_rows(
        open_table(spark, tmp_path, "mixed").read(),
        other_rows if leaving else tenant_rows + other_rows,
    )
    # A rewrite would have replaced the single file with a directory.
    assert (tmp_path / "unaffected.parquet").is_file() and (
        tmp_path / "empty.parquet"
    ).is_file()


def test_offboarding_deletes_nothing_if_export_drops_a_duplicate(
    spark, tmp_path, monkeypatch
):
    rows = [("a", "goes"), ("a", "goes")]
    write = ParquetTable.write
    write_parquet_file(tmp_path / "items.parquet", "id string, tenantid string", rows)
    monkeypatch.setattr(
        ParquetTable, "write", lambda self, df, mode: write(self, df.limit(1), mode)
    )
    with pytest.raises(RuntimeError, match="lacks rows"):
        retention.offboard(spark, tmp_path, ["goes"], str(tmp_path / "out"), ["items"])
    assert_rows(open_table(spark, tmp_path, "items").read(), rows)


def test_cleaning_is_idempotent(spark, awkward, tmp_path):
    first_pass, second_pass, repairs = (
        open_table(spark, tmp_path, name) for name in ("1", "2", "repairs")
    )
    clean.publish_clean_items(
        open_table(spark, awkward, "workitem"), first_pass, repairs
    )
    assert ("progress", "150", None) in repairs.read().drop("id").collect()
    clean.publish_clean_items(first_pass, second_pass, repairs)
    assert repairs.read().isEmpty() and len(second_pass.read().columns) == 31
    assert_rows(second_pass.read(), first_pass.read())


def test_interrupted_partitioning_writes_no_manifest_and_can_be_rerun(
    spark, tmp_path, monkeypatch
):
    source, target = (
        ParquetTable(spark, str(tmp_path / name)) for name in ("saves", "days")
    )
    first, second = (save(n, "a", None, loaded=f"2023-10-0{n}T23:59") for n in (1, 2))
    source.write(log(spark, first, first, second), "error")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(layout, "describe_days", stop)
        layout.lay_out_by_day(source, target)
    assert not (tmp_path / "days" / "_manifest").exists()

    assert_rows(
        layout.lay_out_by_day(source, target)["row_count", "updates"], [(2, 1), (1, 1)]
    )
    partition_df = spark.read.parquet(f"{target.path}/arrival_day=2023-10-01")
    assert_rows(partition_df, log(spark, first, first))


@pytest.mark.parametrize(("days", "found"), [(["k", "k"], 2), (["other"], 0)])
def test_integrity_check_rejects_missing_or_duplicate_dimension_keys(
    spark, days, found
):
    key_schemas = {name: f"{key} string" for name, (key, *_) in mart.DIMENSIONS.items()}
    tables = {
        name: table(spark, schema, [("k",)]) for name, schema in key_schemas.items()
    }
    tables[mart.FACT_TABLE] = table(
        spark, ", ".join(key_schemas.values()), [("k",) * 4]
    )
    with pytest.raises(ValueError, match=f"day_key k has {found} dimension rows"):
        mart.check_referential_integrity(
            tables | {"dim_day": table(spark, "day_key string", zip(days))}
        )
