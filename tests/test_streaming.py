"""Tests for streaming jobs across micro-batches, including failures between write and commit."""

from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyboard import ParquetTable, catalog, open_table, read_table
from tallyboard.jobs.load import select_valid_workitems, validate_entries, rejected
from tallyboard.operators import joins
from tallyboard.streaming import activity, ingest, items, sessions, sink
from tallyboard.streaming.runs import Run
from tallyboard.streaming.sink import LiveTable
from tests.helpers import (
    UPDATE_SCHEMA,
    assert_matches_sql,
    assert_rows,
    get_bytes_read,
    log,
    moment,
    plans_run,
    save,
    settings,
    stop,
    table,
    write_parquet_file,
)


class InterruptedRun(Run):
    """A run that fails after writing the second batch, before Spark commits it."""

    def start(self, stream, handler):
        def handle_and_fail(batch_df, batch_id):
            handler(batch_df, batch_id)
            if batch_id == 1:
                stop()

        return super().start(stream, handle_and_fail)


@dataclass
class StreamHarness:
    """Manages the input directory, tables and checkpoint of a streaming job under test."""

    spark: SparkSession
    home: Path
    tables: Path

    def live(self, name: str) -> LiveTable:
        return LiveTable(self.spark, str(self.home / name))

    def plain(self, name: str) -> ParquetTable:
        return ParquetTable(self.spark, str(self.home / name))

    def catch_up(
        self, job: Callable, *targets, run_type: type[Run] = Run
    ) -> StreamingQuery:
        stream = self.plain("arrivals").read_stream(files_per_batch=1)
        query = job(stream, *targets, run_type(str(self.home / "checkpoint")))
        query.awaitTermination()
        return query

    def send(self, *updates: dict) -> None:
        write_parquet_file(
            self.home / "arrivals" / f"{updates[0]['update_id']}.parquet",
            UPDATE_SCHEMA,
            updates,
        )

    def replay(self, name: str, job: Callable, *targets) -> None:
        """Stream a whole table in three micro-batches, forcing a retry of the second."""
        source = pq.read_table(self.tables / f"{name}.parquet")
        (self.home / "arrivals").mkdir()
        for part in range(3):
            chunk = source.take(list(range(part, len(source), 3)))
            pq.write_table(chunk, self.home / "arrivals" / f"{part}.parquet")
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            self.catch_up(job, *targets, run_type=InterruptedRun)
        self.catch_up(job, *targets)

    def check(self, result: DataFrame, report: Callable) -> None:
        assert_matches_sql(result, catalog.get_sql_definition(report), self.tables)


@pytest.fixture
def feed(spark, tmp_path, awkward):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield StreamHarness(spark, tmp_path, awkward)


def test_rolling_effort_recovers_from_failure(feed):
    feed.replay("workitem_updates", activity.keep_rolling_effort, feed.live("report"))
    feed.check(feed.live("report").read(), activity.stream_rolling_hour_effort)


def test_plan_counts_recover_from_failure_without_broadcast_join(feed, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    tenants = open_table(feed.spark, feed.tables, "tenants")
    feed.replay(
        "workitem_updates", activity.keep_plan_counts, tenants, feed.live("report")
    )
    feed.check(feed.live("report").read(), activity.stream_daily_status_by_plan)


def test_dashboard_recovers_from_failure(feed):
    feed.replay(
        "workitem_updates",
        items.keep_dashboard,
        feed.live("states"),
        feed.live("report"),
    )
    feed.check(feed.live("report").read(), items.stream_kpi_dashboard)


def test_stalled_items_report_recovers_from_failure(feed):
    targets = feed.live("states"), feed.live("report")
    feed.replay("workitem_updates", items.keep_stalled_items, *targets)
    feed.check(
        items.read_stalled_items(feed.live("report")), items.stream_stalled_items
    )


def test_sessions_recover_from_failure(feed):
    feed.replay("workitem_updates", sessions.keep_sessions, feed.live("report"))
    feed.check(feed.live("report").read(), sessions.stream_edit_sessions)


def test_running_stream_merges_new_files_into_database(feed, spark, database):
    first, second, third = (
        save(update_id, "a", "2023-10-01") for update_id in (1, 2, 3)
    )
    archive = database.table(spark, "archive")
    archive.write(log(spark, first, first), "error")
    feed.send(second, first)
    run = Run(str(feed.home / "checkpoint"), every="100 milliseconds")
    query = ingest.keep_merging(feed.plain("arrivals").read_stream(), archive, run)
    try:
        query.processAllAvailable()
        feed.plain("arrivals").write(log(spark, third, second).coalesce(1), "append")
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(archive.read(), log(spark, first, second, third))


def test_load_recovers_from_failure_and_writes_plain_parquet(feed, spark):
    target = feed.live("items")
    quarantine = feed.live("refused")
    feed.replay("workitem_intake", ingest.keep_loading, target, quarantine)
    validated_df = validate_entries(read_table(spark, feed.tables, "workitem_intake"))
    assert_rows(
        spark.read.parquet(target.path).drop("batch"),
        select_valid_workitems(validated_df, "entry_id"),
    )
    assert_rows(quarantine.read(), rejected(validated_df))


def test_batch_is_deduplicated_before_reaching_state_store(feed):
    feed.send(*[save(1, "a", "2023-10-01T12:30")] * 1000)
    query = feed.catch_up(activity.keep_hourly_effort, feed.live("report"))
    assert_rows(feed.live("report").read().select("status_count"), [(1,)])
    (state,) = query.lastProgress["stateOperators"]
    assert 0 < state["customMetrics"]["rocksdbGetCount"] < 10


def test_item_stalls_as_event_time_advances_and_clears_when_updated(feed):
    def send_and_read_stalled(*updates: dict) -> DataFrame:
        feed.send(*updates)
        feed.catch_up(
            items.keep_stalled_items, feed.live("states"), feed.live("report")
        )
        return items.read_stalled_items(feed.live("report")).select("id", "idle_days")

    started = save(1, "a", "2023-10-01T12:00", status="In-Progress")
    assert_rows(
        send_and_read_stalled(started, save(2, "b", "2023-10-15T11:59:59.999999")), []
    )
    assert_rows(send_and_read_stalled(save(3, "b", "2023-10-15T12:00")), [("a", 14)])
    assert_rows(
        send_and_read_stalled(save(4, "a", "2023-10-02T12:00", status="In-Progress")),
        [],
    )


def test_late_update_merges_two_sessions(feed):
    def send_and_read_sessions(*updates: dict) -> DataFrame:
        feed.send(*(update | {"updatedby": "ann"} for update in updates))
        feed.catch_up(sessions.keep_sessions, feed.live("report"))
        return feed.live("report").read()

    start = "2023-10-01T23:40"
    end = "2023-10-02T00:40"
    assert send_and_read_sessions(save(1, "a", start), save(2, "a", end)).count() == 2
    merged_df = send_and_read_sessions(save(3, "a", "2023-10-02T00:10"))
    assert_rows(merged_df, [("ann", moment(start), moment(end), 3)])


def test_live_table_upserts_by_key_across_snapshots(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sink, "SNAPSHOT_EVERY", 2)
    live_table = LiveTable(spark, str(tmp_path))
    expected = {}
    for batch_id, keys in enumerate([[1, 2, None], [2], [None, 3], [], [1]]):
        changes = dict.fromkeys(keys, batch_id)
        live_table.update(
            table(spark, "key int, value int", changes.items()), batch_id, ["key"]
        )
        expected |= changes
        assert_rows(live_table.read(), expected.items())
    assert (tmp_path / "snapshot-2").exists()

    with pytest.raises(ValueError, match="checkpoint lost"):
        live_table.update(table(spark, "key int, value int"), 0, ["key"])


def test_later_batches_do_not_list_earlier_batch_directories(
    spark, tmp_path, monkeypatch
):
    appended, totals = (
        LiveTable(spark, str(tmp_path / name)) for name in ("added", "totals")
    )
    batch_df = table(spark, "key int, n long", [(1, 1)])
    for batch_id in range(3):
        appended.append(batch_df, batch_id)
        totals.fold(
            batch_df,
            batch_id,
            ["key"],
            lambda df: df.groupBy("key").sum("n").toDF("key", "n"),
        )
        monkeypatch.setattr(LiveTable, "_complete_folders", stop)
    assert_rows(totals.before(3), [(1, 3)])


def test_key_lookup_reads_small_fraction_of_large_table(spark, tmp_path):
    live_table = LiveTable(spark, str(tmp_path))
    df = spark.range(1_000_000, numPartitions=2).selectExpr("id", "xxhash64(id) AS n")
    live_table.update(df, 0, ["id"])
    bytes_before = get_bytes_read(spark)
    matched_df = live_table.look_up(
        table(spark, "id long, n long", [(5, 0), (999_000, 0)]), 1, ["id"]
    )
    assert len(matched_df.collect()) == 2
    table_bytes = sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
    assert 0 < get_bytes_read(spark) - bytes_before < table_bytes / 10


@pytest.mark.parametrize(
    ("job", "tables", "pushed", "most_rows"),
    [
        (items.keep_dashboard, ("states", "report"), "EqualTo(id,7)", 12),
        (
            items.keep_stalled_items,
            ("states", "report"),
            "GreaterThan(updateddate,2023-10-14",
            4,
        ),
        (
            sessions.keep_sessions,
            ("report",),
            "GreaterThanOrEqual(session_end,2023-10-28",
            1,
        ),
    ],
)
def test_small_batch_reads_and_writes_only_affected_rows(
    feed, job, tables, pushed, most_rows
):
    def make_update(update_id: int, item_id: int, day: int) -> dict:
        state = {"status": "In-Progress", "stage": "Doing", "assignee": str(item_id)}
        return save(
            update_id, str(item_id), f"2023-10-{day:02}", updatedby="ann", **state
        )

    feed.send(*(make_update(n, n, 1 + n // 3) for n in range(84)))
    feed.catch_up(job, *map(feed.live, tables))
    feed.send(make_update(99, 7, 29))
    with settings(feed.spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        with plans_run(feed.spark) as plans:
            feed.catch_up(job, *map(feed.live, tables))
    assert any(pushed in plan for plan in plans)
    assert pq.read_table(feed.home / "report" / "changes-1").num_rows <= most_rows


def test_merge_pushes_batch_values_down_to_target_scan(feed, spark):
    archive = feed.plain("archive")
    archive.write(log(spark), "error")
    for update_id in (1, 2):
        feed.send(save(update_id, "a", None))
        with plans_run(spark) as plans:
            feed.catch_up(ingest.keep_merging, archive)
    assert any("EqualTo(update_id,2)" in plan for plan in plans)
