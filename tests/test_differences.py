"""Tests for diffing the update log against the archive."""

import math
import random

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tallyboard.operators import bloom
from tallyboard.plans.quality import diff_saves
from tests.helpers import assert_rows, log, save, stages_run, table


def test_payloads_of_unarchived_updates_are_not_shuffled(spark):
    # Use random descriptions so that compression cannot hide shuffled rows.
    rng, length = random.Random(0), 4000
    rows = [
        save(n, "a", None, description=rng.randbytes(length // 2).hex())
        for n in range(300)
    ]
    expected = [(n, "only_updates", None) for n in range(10, 300)]
    with stages_run(spark) as stages:
        assert_rows(diff_saves(log(spark, *rows), log(spark, *rows[:10])), expected)
    assert (
        0 < sum(stage.shuffleWriteBytes() for stage in stages) < len(rows) * length / 4
    )


def test_small_shuffle_partitions_are_not_coalesced(spark):
    diff_df = diff_saves(
        log(spark, *(save(n, "a", None) for n in range(200))), log(spark)
    )
    partition_ids = {
        pid for _, pid in diff_df.select("update_id", spark_partition_id()).collect()
    }
    assert len(partition_ids) == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_hot_keys_in_either_table_are_aggregated_before_shuffle(spark, small_tasks):
    schema = "update_id long, name string"
    updates_df = table(
        spark, schema, [(1, "a"), (2, "a"), (3, "a"), *2000 * [(None, "a")]]
    )
    archive_df = table(
        spark, schema, [(3, "a"), (4, "a"), *((1, str(n)) for n in range(2000))]
    )
    expected = [(1, "changed", "name"), (4, "only_archive", None)]
    expected += [(key, "only_updates", None) for key in (2, None)]
    with stages_run(spark) as stages:
        assert_rows(
            diff_saves(updates_df.coalesce(2), archive_df.coalesce(2)), expected
        )
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 100


@pytest.mark.parametrize("words", [1, bloom.FILTER_WORDS])
@pytest.mark.parametrize("key_type", ["long", "int"])
def test_edge_case_diff_is_unaffected_by_bloom_saturation(
    spark, monkeypatch, words, key_type
):
    monkeypatch.setattr(bloom, "FILTER_WORDS", words)
    schema = "update_id long, name string, hours double"
    shared = [(1, None, None), (2, "", math.nan), (3, "a", 1.0)]
    updates_only = [(n, None, None) for n in range(100, 200)]
    archive_only = [(n, "a", 1.0) for n in range(200, 400)]
    update_variants = [(None, "a", 1.0), (4, None, 0.0)]
    archive_variants = [(None, "A", 1.0), (4, "", -0.0), (3, None, 1.0), (3, "a", 2.0)]
    updates_df = table(spark, schema, 2 * (shared + updates_only + update_variants))
    archive_df = table(spark, schema, 2 * (shared + archive_only + archive_variants))
    assert_rows(
        diff_saves(
            updates_df,
            archive_df.withColumn("update_id", col("update_id").cast(key_type)),
        ),
        [
            (None, "changed", "name"),
            (3, "changed", "name,hours"),
            (4, "changed", "name"),
            *((key, "only_updates", None) for key, *_ in updates_only),
            *((key, "only_archive", None) for key, *_ in archive_only),
        ],
    )


def test_diff_against_empty_table_reports_every_row(spark):
    updates_df = log(spark, save(1, "a", None), save(None, None, None))
    assert_rows(
        diff_saves(updates_df, log(spark)),
        [(key, "only_updates", None) for key in (1, None)],
    )
    assert_rows(
        diff_saves(log(spark), updates_df),
        [(key, "only_archive", None) for key in (1, None)],
    )
