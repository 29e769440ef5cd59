"""Test the union, deduplication and merge operators, and the merge and upsert jobs."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyboard import ParquetTable
from tallyboard.jobs.merge import merge_rows, upsert_items
from tallyboard.operators.latest import get_first_n_rows
from tallyboard.operators.merge import (
    distinct_rows,
    merge_distinct,
    union_all,
    find_new_rows,
)
from tests import helpers
from tests.helpers import assert_rows, log, moment, save, stages_run, table

ID_LABEL_SCHEMA = "id int, label string"
pairs = st.lists(
    st.tuples(st.sampled_from([None, 1, 2]), st.sampled_from([None, "", "a", "a "]))
)


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(old=pairs, new=pairs)
def test_merge_matches_set_union(spark, old, new):
    existing = table(spark, ID_LABEL_SCHEMA, old)
    incoming = table(spark, ID_LABEL_SCHEMA, new)
    assert_rows(merge_distinct(existing, incoming), {*old, *new})
    assert_rows(find_new_rows(existing, incoming), {*new} - {*old})


def test_find_new_rows_avoids_shuffling_existing_table(spark):
    no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with helpers.settings(spark, no_broadcast_conf), stages_run(spark) as stages:
        new_df = find_new_rows(spark.range(50_000), spark.range(49_900, 50_100))
        assert_rows(new_df, zip(range(50_000, 50_100)))
    assert 0 < sum(stage.shuffleWriteRecords() for stage in stages) < 1000


def test_deduplication_ignores_map_entry_order(spark):
    maps = [{"a": "1", "b": "2"}, {"b": "2", "a": "1"}, None, None, {}, {"a": None}]
    distinct_df = distinct_rows(
        table(spark, "`odd.name` map<string, string>", zip(maps))
    )
    assert_rows(distinct_df, zip([maps[0], None, {}, {"a": None}]))


def test_union_matches_columns_by_position_unless_by_name(spark):
    existing = table(spark, "a string, b string")
    incoming = table(spark, "B string, A string", [("1", "2")])
    assert_rows(union_all(existing, incoming), [("1", "2")])
    assert_rows(union_all(existing, incoming, by_name=True), [("2", "1")])


@pytest.mark.parametrize(
    ("keys", "first"),
    [
        ([5, 2, 2, 2, 2, 1], [1, 2, 2]),
        ([1, None, None, None, None], [None] * 3),
        ([4], [4]),
    ],
)
def test_get_first_n_rows_returns_smallest_keys(spark, keys, first):
    assert_rows(
        get_first_n_rows(table(spark, "key int", zip(keys)), "key", count=3), zip(first)
    )


def test_merge_deduplicates_and_is_idempotent(spark, stored):
    target = stored(
        "archive", table(spark, ID_LABEL_SCHEMA, [(1, "a"), (1, "a"), (2, None)])
    )
    incoming = [(1, "b"), (2, None), (3, "c"), (3, "c"), (4, "skipped")]
    source = stored("saves", table(spark, "n int, text string", incoming))
    for _ in range(2):
        assert_rows(
            merge_rows(source, target, "n < 4"),
            [(1, "a"), (1, "b"), (2, None), (3, "c")],
        )


def test_merge_requires_existing_target_with_same_column_count(spark, stored):
    source = stored("saves", table(spark, ID_LABEL_SCHEMA, [(1, "a")]))
    with pytest.raises(ValueError, match="does not exist"):
        merge_rows(source, stored("mistyped"))
    narrow_target = stored("narrow", table(spark, "id int", [(9,)]))
    with pytest.raises(ValueError, match="1 columns"):
        merge_rows(source, narrow_target)
    assert_rows(narrow_target.read(), [(9,)])


def test_failed_merge_leaves_target_unchanged(spark, stored):
    target = stored("archive", table(spark, ID_LABEL_SCHEMA, [(1, "a")]))
    source = stored("saves", table(spark, ID_LABEL_SCHEMA, [(2, "b"), (3, "c")]))
    with pytest.raises(Exception, match="stopped by the test"):
        merge_rows(source, target, "assert_true(id < 3, 'stopped by the test') IS NULL")
    assert_rows(target.read(), [(1, "a")])
    assert_rows(merge_rows(source, target), [(1, "a"), (2, "b"), (3, "c")])


def test_upsert_updates_only_strictly_older_rows(spark, stored):
    schema = (
        "id string, projectid string, status string, stage string, story_point double, "
        "hours double, updateddate timestamp_ntz, logged_time double"
    )
    last_updated = {
        "stale": "2023-10-01",
        "level": "2023-10-02",
        "undated": None,
        "unsaved": None,
    }
    items = [
        {
            "id": item_id,
            "status": "old",
            "updateddate": moment(updated_at),
            "logged_time": 1.0,
        }
        for item_id, updated_at in [*last_updated.items(), ("stale", "2023-10-01")]
    ]
    updates = [
        save(update_id, item_id, "2023-10-02", status="new")
        for update_id, item_id in enumerate(["stale", "level", "undated", "unknown"])
    ]
    source = stored(
        "saves", log(spark, *updates, save(9, "stale", None, status="undated"))
    )
    target = stored("items", table(spark, schema, items))
    expected = [
        *[("stale", "new", 1.0)] * 2,
        ("level", "old", 1.0),
        ("undated", "new", 1.0),
        ("unsaved", "old", 1.0),
        ("unknown", "new", None),
    ]
    for _ in range(2):
        assert_rows(
            upsert_items(source, target).select("id", "status", "logged_time"), expected
        )


def test_deduplication_ignores_nested_map_entry_order(spark):
    def make_row(entries: dict) -> tuple:
        return [entries, None], (entries,), {"outer": entries}

    map_type = "map<string, int>"
    schema = (
        f"a array<{map_type}>, b struct<inner: {map_type}>, c map<string, {map_type}>"
    )
    rows = [make_row({"x": 1, "y": 2}), (None, None, None)]
    assert_rows(
        distinct_rows(table(spark, schema, [*rows, make_row({"y": 2, "x": 1})])), rows
    )


def test_union_widens_column_types(spark):
    existing = table(spark, "n int, code int", [(1, 1)])
    incoming = table(spark, "n double, code string", [(1.25, "01"), (1.75, "x")])
    assert_rows(union_all(existing, incoming), [(1.0, "1"), (1.25, "01"), (1.75, "x")])


@pytest.mark.parametrize(
    ("kept", "incoming"),
    [
        ("1", "1.25D"),
        ("DATE '2023-10-24'", "TIMESTAMP_NTZ '2023-10-24 12:00:00'"),
        ("1.5BD", "1.55BD"),
        ("1", "4294967297L"),
    ],
)
def test_merge_rejects_lossy_cast_without_writing(spark, stored, kept, incoming):
    target_df, source_df = (
        spark.sql(f"SELECT {value} AS amount") for value in (kept, incoming)
    )
    target = stored("kept", target_df)
    source = stored("new", source_df)
    with pytest.raises(ValueError, match="would change values of amount"):
        merge_rows(source, target)
    assert_rows(target.read(), target_df)


def test_merge_applies_transform_only_to_incoming_rows(spark, stored):
    target = stored("kept", table(spark, ID_LABEL_SCHEMA, [(1, "A")]))
    source = stored("new", table(spark, "label string", [("B",), ("b",)]))
    merged = merge_rows(
        source, target, transform=lambda df: df.selectExpr("2", "lower(label)")
    )
    assert_rows(merged, [(1, "A"), (2, "b")])


def test_merge_rewrites_only_partitions_with_duplicates(spark, tmp_path):
    source, target = (
        ParquetTable(spark, str(tmp_path / name)) for name in ("new", "kept")
    )
    existing = [
        (1, "still"),
        (2, "gains"),
        (3, "a/b"),
        (3, "a/b"),
        (4, None),
        (4, None),
    ]
    table(spark, ID_LABEL_SCHEMA, existing).write.partitionBy("label").parquet(
        target.path
    )
    source.write(
        table(spark, ID_LABEL_SCHEMA, [(1, "still"), (5, "gains"), (6, "fresh")]),
        "error",
    )
    files_before = set((tmp_path / "kept").rglob("*.parquet"))
    assert_rows(merge_rows(source, target), {*existing, (5, "gains"), (6, "fresh")})
    assert {f.parent.name for f in files_before if f.exists()} == {
        "label=still",
        "label=gains",
    }
