"""Test join results against nested-loop implementations, and join plans under data skew."""

import random

import pytest
from pyspark.sql.functions import col, md5, spark_partition_id, when

from tallyboard.operators import joins
from tallyboard.operators.chains import JoinStep, audit_join_chain, join_chain
from tallyboard.plans import staff
from tests.helpers import assert_rows, get_executed_plan, settings, table


def generate_key_pairs(seed: int, count: int) -> list[tuple]:
    choice = random.Random(seed).choice
    keys = [None, 1, 1, 1, 2, 3, 4, 5, 6]
    return [(choice(keys), choice(keys)) for _ in range(count)]


@pytest.mark.parametrize(
    ("how", "expected"),
    [
        ("inner", [(1, "a", "x"), (1, "a", "y"), (1, "b", "x"), (1, "b", "y")]),
        ("semi", [(1, "a"), (1, "b")]),
        ("anti", [(None, "c"), (2, "d")]),
    ],
)
def test_null_keys_never_match_and_duplicate_keys_fan_out(spark, how, expected):
    left = table(
        spark, "id int, name string", [(1, "a"), (1, "b"), (None, "c"), (2, "d")]
    )
    right = table(spark, "id long, label string", [(1, "x"), (1, "y"), (None, "z")])
    assert_rows(joins.join_on_keys(left, right, ["id"], how), expected)


def test_join_condition_resolves_conflicting_columns_by_suffix(spark):
    df = table(spark, "n int, n_right int", [(1, 0), (2, 0), (None, 0)])
    joined = joins.join_on_condition(df, df.select("n"), "n < n_right_right")
    assert joined.columns == ["n", "n_right", "n_right_right"]
    assert_rows(joined, [(1, 0, 2)])


@pytest.mark.parametrize("seed", range(2))
def test_join_chain_and_audit_match_nested_loop_join(spark, small_tasks, seed):
    base_rows, *right_tables = (generate_key_pairs(10 * seed + n, 12) for n in range(4))
    # Each step gives the index of its left join key in the joined row: a, then c, then b.
    join_specs = list(zip(right_tables, "cde", (0, 2, 1)))
    steps = [
        JoinStep(
            name, table(spark, f"key long, {name} long", rows), "abc"[key_idx], "key"
        )
        for rows, name, key_idx in join_specs
    ]
    expected, expected_audit = base_rows, []
    for step_no, (rows, name, key_idx) in enumerate(join_specs, start=1):
        matches = [
            [v for key, v in rows if key is not None and key == row[key_idx]]
            for row in expected
        ]
        counts = [len(values) for values in matches]
        unmatched = counts.count(0)
        fanned_out = sum(count > 1 for count in counts)
        expected_audit.append(
            (step_no, name, len(expected), sum(counts), unmatched, fanned_out)
        )
        expected = [
            (*row, value) for row, values in zip(expected, matches) for value in values
        ]

    base_df = table(spark, "a long, b long", base_rows)
    for largest_table in (None, *"cde"):
        assert_rows(join_chain(base_df, steps, largest_table), expected)
    assert_rows(audit_join_chain(base_df, steps), expected_audit)


@pytest.mark.parametrize(
    ("limit", "method"), [(10**6, "BroadcastHashJoin"), (0, "SortMergeJoin")]
)
def test_range_join_broadcasts_only_below_size_threshold(
    spark, monkeypatch, limit, method
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    values = [None, -5, *range(100), 2**62, 2**62 + 1]
    bounds = [None, 3, 3, *range(0, 100, 7), 2**62]
    left = table(spark, "v long", zip(values))
    right = table(spark, "v long", zip(bounds))
    joined = joins.range_join(left, right, "v", "v")
    assert_rows(
        joined, [(v, bound) for v in values[1:] for bound in bounds[1:] if v <= bound]
    )
    assert method in get_executed_plan(joined)


def test_skew_join_applies_with_aggregation_on_join_key(spark):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    df = spark.range(60_000, numPartitions=8).select(key, md5(col("id").cast("string")))
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50KB",
    }
    with settings(spark, skew_conf):
        joined = joins.join_on_keys(df, df.groupBy("key").count(), ["key"])
        assert "skew=true" in get_executed_plan(joined)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salting_spreads_identical_rows_across_partitions(spark, monkeypatch, how):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    key = when(col("id") % 2 == 0, 0).otherwise(col("id")).alias("key")
    skewed_df = spark.range(200_000, numPartitions=16).select(key)
    lookup_df = spark.range(300_000).select(
        (col("id") % 150_000).cast("int").alias("key"), "id"
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined = joins.join_on_keys(skewed_df, lookup_df, ["key"], how, salted=True)
        partition_sizes = [
            n for _, n in joined.groupBy(spark_partition_id()).count().collect()
        ]
    unsalted = skewed_df.join(lookup_df, "key", how)
    assert (
        sum(partition_sizes) == unsalted.count()
        and joined.exceptAll(unsalted).isEmpty()
    )
    assert max(partition_sizes) < 0.3 * sum(partition_sizes)


def test_null_join_keys_do_not_cause_partition_skew(spark):
    df = spark.range(16_000, numPartitions=16).select(
        when(col("id") < 0, 1).alias("id")
    )
    conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, conf):
        joined = joins.join_on_keys(df, spark.range(10), ["id"], "left")
        partition_sizes = [
            n for _, n in joined.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 16_000 and max(partition_sizes) <= 5000


def test_join_key_filter_is_pushed_down_to_every_scan(spark, samples):
    report = staff.manager_rank_report(spark, samples / "sf0.01").where("id = 7")
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert plan.count("EqualTo(id,7)") == 2 and plan.count("EqualTo(rank_no,7)") == 1


def test_joining_two_large_tables_requires_equality_condition(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    with pytest.raises(ValueError, match="holds an equality"):
        joins.join_on_condition(spark.range(9), spark.range(9), "id < id_right")
    assert (
        joins.join_on_condition(spark.range(9), spark.range(9), "id = id_right").count()
        == 9
    )
