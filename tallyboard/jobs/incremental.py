"""Restartable jobs that write Parquet tables incrementally.

Tables are partitioned by run or by day, and each partition is always overwritten in full.
Reprocessing a partition therefore never creates duplicate rows.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    lit,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tallyboard.functions.times import (
    DateLike,
    DateTimeLike,
    at,
    format_date,
    parse_datetime,
)
from tallyboard.operators.merge import except_all
from tallyboard.operators.slices import Slice, is_on_days, filter_by_period
from tallyboard.periods import (
    DEFAULT_ANCHOR,
    DEFAULT_FIRST_DAY,
    DEFAULT_LAST_DAY,
    DEFAULT_REPORT_DAY,
)
from tallyboard.plans.activity import count_by_status_and_day, aggregate_effort_by_hour
from tallyboard.sources.parquet import ParquetTable
from tallyboard.sources.scratch import frozen, new_scratch_table
from tallyboard.sources.tables import Location, Table, open_table, require_existing
from tallyboard.workitem import UPDATES_TABLE

# Days committed per backfill batch, which bounds the progress lost if the job is interrupted.
DAYS_PER_BATCH = 28

DAILY_COUNTS_SCHEMA = "status string, date_column string, item_count long, first_count long, restated boolean"


def extract_new_rows(
    source: Table,
    target: ParquetTable,
    marks: Table,
    cut_off: DateTimeLike | None = None,
) -> DataFrame:
    """Copy rows that arrived since the last run, up to ``cut_off``, and tag them with ``run_no``.

    ``marks`` stores one watermark per completed run: the latest ``loaded_at`` copied so far. The
    watermark is written after the data, so an interrupted run is retried with the same number and
    overwrites its own partition. Filtering on arrival time instead of ``updateddate`` captures late
    and undated rows. Rows that appear behind the watermark, such as those from concurrent writers,
    are detected by reconciling row counts.
    """
    upper_bound = None if cut_off is None else parse_datetime(cut_off)
    source_df = source.read()
    target = target.partitioned("run_no", source_df.withColumn("run_no", lit(0)).schema)
    last_run, watermark = _get_last_watermark(marks)
    if any(int(run) > last_run + 1 for run in target.partitions()):
        raise ValueError(f"{target.path} is ahead of its marks; were they lost?")

    pending_df = (
        source_df
        if upper_bound is None
        else source_df.where(col("loaded_at") <= at(upper_bound))
    )
    if watermark is not None:
        copied_df = target.read().where(col("run_no") <= last_run).drop("run_no")
        pending_df = pending_df.where(col("loaded_at") > at(watermark)).union(
            _find_late_arrivals(watermark, pending_df, copied_df)
        )
    target.replace_partition(last_run + 1, pending_df)

    written_df = target.read().where(col("run_no") == last_run + 1)
    new_watermark = (
        F.max("loaded_at")
        if watermark is None
        else coalesce(F.max("loaded_at"), at(watermark))
    )
    watermark_df = written_df.agg(
        lit(last_run + 1).alias("run_no"),
        new_watermark.cast(source_df.schema["loaded_at"].dataType).alias(
            "loaded_until"
        ),
        count("*").alias("rows_copied"),
    )
    marks.write(watermark_df, "append")
    return target.read()


def _get_last_watermark(marks: Table) -> tuple[int, datetime | None]:
    if not marks.exists():
        return 0, None
    watermark = F.max("loaded_until").cast("timestamp_ntz")
    return marks.read().agg(zeroifnull(F.max("run_no")), watermark).first()


def _find_late_arrivals(
    watermark: datetime, source_df: DataFrame, copied_df: DataFrame
) -> DataFrame:
    """Return rows at or before the watermark that only became visible after it was recorded.

    Compare daily row counts and ``loaded_at`` checksums first, which scans only that column. Full
    rows are compared only for days that do not match.
    """
    source_df = source_df.where(col("loaded_at") <= at(watermark))
    loaded_at = col("loaded_at")

    def compute_checksums(df: DataFrame) -> DataFrame:
        by_day = df.groupBy(loaded_at.cast("date").alias("day"))
        return by_day.agg(count("*"), F.sum(F.hash(loaded_at).cast("decimal(18, 0)")))

    is_mismatched_day = is_on_days(
        "loaded_at",
        _collect_distinct_dates(
            compute_checksums(source_df).subtract(compute_checksums(copied_df)), "day"
        ),
    )
    return except_all(
        source_df.where(is_mismatched_day), copied_df.where(is_mismatched_day)
    )


def incremental_extract(spark: SparkSession, location: Location) -> DataFrame:
    """Dry run: extract the log in three runs, up to the period start, the anchor and the end."""
    updates = open_table(spark, location, UPDATES_TABLE)
    target = new_scratch_table(spark, "extract")
    marks = new_scratch_table(spark, "marks")
    for cut_off in (f"{DEFAULT_FIRST_DAY}T00:00", DEFAULT_ANCHOR):
        extract_new_rows(updates, target, marks, cut_off)
    return extract_new_rows(updates, target, marks)


def backfill_effort(
    source: Table,
    target: ParquetTable,
    day: DateLike | None = None,
    days_at_once: int = DAYS_PER_BATCH,
) -> DataFrame:
    """Backfill effort by hour and status into daily partitions.

    Existing partitions are skipped, so an interrupted backfill can resume. All missing days are
    computed in one scan and committed in batches of ``days_at_once``. If ``day`` is given, only
    that partition is recomputed and overwritten.
    """
    period = None if day is None else Slice.day(day)
    updates_df = source.read()
    target = target.partitioned("date_column", _build_hourly_report(updates_df).schema)
    if period:
        day_report_df = _build_hourly_report(
            filter_by_period(updates_df, "updateddate", period)
        )
        target.replace_partition(
            period.start.date(), _repartition_by_day(day_report_df)
        )
    else:
        pending_df = updates_df.where(~is_on_days("updateddate", target.partitions()))
        with frozen(_build_hourly_report(pending_df)) as report_df:
            days = _collect_distinct_dates(report_df, "hour_start")
            for offset in range(0, len(days) or 1, days_at_once):
                is_in_batch = is_on_days(
                    "hour_start", days[offset : offset + days_at_once]
                )
                target.replace_partitions(
                    _repartition_by_day(report_df.where(is_in_batch))
                )
    return target.read()


def _collect_distinct_dates(df: DataFrame, column: str) -> list[date]:
    """Collect a timestamp column's distinct dates, sorted. The date range bounds the list size."""
    return sorted(df.agg(collect_set(col(column).cast("date"))).first()[0])


def _build_hourly_report(updates_df: DataFrame) -> DataFrame:
    return aggregate_effort_by_hour(updates_df).select(
        format_date(col("hour_start")).alias("date_column"), "*"
    )


def backfill_hourly_effort(spark: SparkSession, location: Location) -> DataFrame:
    """Dry run: backfill the hourly effort report over the full history."""
    return backfill_effort(
        open_table(spark, location, UPDATES_TABLE), new_scratch_table(spark, "effort")
    )


def publish_daily_counts(
    source: Table,
    target: ParquetTable,
    first_day: DateLike,
    last_day: DateLike,
    published_at: DateTimeLike,
) -> DataFrame:
    """Publish counts by status for rows loaded before ``published_at``, partitioned by day."""
    period = Slice.days(first_day, last_day)
    publish_time = parse_datetime(published_at)
    target = target.partitioned("date_column", StructType.fromDDL(DAILY_COUNTS_SCHEMA))
    loaded_df = filter_by_period(source.read(), "updateddate", period).where(
        col("loaded_at") < at(publish_time)
    )
    return _write_daily_counts(loaded_df, target, publish_time, restated=False)


def restate_daily_counts(
    source: Table,
    target: ParquetTable,
    first_day: DateLike,
    last_day: DateLike,
    published_at: DateTimeLike,
    last_restated_at: DateTimeLike | None = None,
) -> DataFrame:
    """Restate the published daily counts, overwriting only partitions with late-arriving rows.

    A day is affected if it has rows loaded since ``last_restated_at``, which defaults to
    ``published_at``. Affected days are recomputed from the source, so the job is safe to rerun or
    interrupt. ``first_count`` preserves the originally published count.
    """
    period = Slice.days(first_day, last_day)
    publish_time = parse_datetime(published_at)
    since = parse_datetime(last_restated_at or published_at)
    target = target.partitioned("date_column", StructType.fromDDL(DAILY_COUNTS_SCHEMA))
    require_existing(target)
    period_df = filter_by_period(source.read(), "updateddate", period)
    affected_days = _collect_distinct_dates(
        period_df.where(col("loaded_at") >= at(since)), "updateddate"
    )
    affected_df = period_df.where(is_on_days("updateddate", affected_days))
    return _write_daily_counts(affected_df, target, publish_time, restated=True)


def _write_daily_counts(
    df: DataFrame, target: ParquetTable, published_at: datetime, restated: bool
) -> DataFrame:
    first_count = count_if(col("loaded_at") < at(published_at)).alias("first_count")
    report_df = count_by_status_and_day(df, "updateddate", first_count)
    target.replace_partitions(
        _repartition_by_day(report_df.withColumn("restated", lit(restated)))
    )
    return target.read()


def restate_late_days(spark: SparkSession, location: Location) -> DataFrame:
    """Dry run: publish the daily status report, then restate it for late-arriving rows."""
    tables = open_table(spark, location, UPDATES_TABLE), new_scratch_table(
        spark, "daily_counts"
    )
    publish_daily_counts(
        *tables, DEFAULT_FIRST_DAY, DEFAULT_LAST_DAY, f"{DEFAULT_REPORT_DAY}T00:00"
    )
    return restate_daily_counts(
        *tables, DEFAULT_FIRST_DAY, DEFAULT_LAST_DAY, f"{DEFAULT_REPORT_DAY}T00:00"
    )


def _repartition_by_day(report_df: DataFrame) -> DataFrame:
    """Colocate each day's few report rows in one partition so readers never see a partial day."""
    num_partitions = report_df.sparkSession.sparkContext.defaultParallelism
    return report_df.repartition(num_partitions, "date_column")
