"""Tests that compare ordered-group operators with brute-force results on skewed data."""

import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallyboard.operators import skew
from tallyboard.operators.ordered import as_of_join, count_overlaps, compute_exact_stats
from tallyboard.operators.sequences import apply_over_ordered_groups
from tests.helpers import assert_rows, get_executed_plan, table

KEYS = [*["hot"] * 10, *[None] * 6, *"abcdefghijklmn"]


def generate_rows(count: int, upper_bound: int, seed: int = 0) -> list[tuple]:
    """Generate random (key, sequence number, value) rows with skewed keys."""
    rng = random.Random(seed)
    return [(rng.choice(KEYS), n, rng.randrange(upper_bound)) for n in range(count)]


@pytest.mark.parametrize("most_large", [skew.MOST_HOT_KEYS, 1])
def test_split_groups_match_plain_window_results(
    spark, small_tasks, monkeypatch, most_large
):
    monkeypatch.setattr(skew, "MOST_HOT_KEYS", most_large)
    rows = generate_rows(400, 1000)
    expected = []
    for key in set(KEYS):
        seq_nums, values = zip(
            *[(n, value) for row_key, n, value in rows if row_key == key and n % 5]
        )
        running_aggs = accumulate(values), accumulate(values, max)
        expected += [
            (key, *row, sum(values))
            for row in zip(seq_nums, [None, *values], *running_aggs)
        ]

    def transform(ordered):
        return (
            ordered.without_copies()
            .where(col("n") % 5 > 0)
            .with_previous("previous", ["value"])
            .with_running_sum("so_far", col("value"))
            .with_running_max("record", col("value"))
            .with_total("total", col("value"))
            .rows()
            .select("key", "n", "previous.value", "so_far", "record", "total")
        )

    duplicated_df = table(
        spark, "key string, n int, value int", rows + rows[::7] + rows[1:2] * 200
    )
    assert_rows(
        apply_over_ordered_groups(duplicated_df, ["key"], ["n"], transform), expected
    )


def test_hot_key_is_split_across_window_partitions(spark):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 1000).alias("key")
    df = spark.range(300_000).select(key, "id")

    def get_window_sizes(ordered):
        return (
            ordered.table.groupBy(*ordered.table.drop("id").columns)
            .count()
            .select("count")
        )

    sizes = apply_over_ordered_groups(df, ["key"], ["id"], get_window_sizes)
    total, largest = sizes.agg(F.sum("count"), F.max("count")).first()
    assert total == 300_000 and largest < 25_000


def test_unskewed_groups_use_single_shuffle(spark):
    df = spark.range(1000).select((col("id") % 100).alias("key"), "id")

    def transform(ordered):
        return ordered.without_copies().with_previous("previous", ["id"]).rows()

    assert (
        get_executed_plan(
            apply_over_ordered_groups(df, ["key"], ["id"], transform)
        ).count("Exchange")
        == 1
    )


def test_as_of_join_matches_latest_event_at_or_before_each_time(spark, small_tasks):
    events = [*generate_rows(300, 40), ("hot", 999, None)]
    lookups = [(key, time) for key, _, time in generate_rows(150, 40, seed=1)] + [
        ("z", 1),
        ("a", None),
    ]
    expected = []
    for key, due in {pair for pair in lookups if pair[1] is not None}:
        candidates = [
            (time, n)
            for event_key, n, time in events[:-1]
            if event_key == key and time <= due
        ]
        expected.append((key, due, *max(candidates, default=(None, None))))

    lookups_df = table(spark, "key string, due int", lookups)
    events_df = table(spark, "key string, n int, time int", events + events[::3])
    assert_rows(
        as_of_join(lookups_df, events_df, ["key"], "due", ["time", "n"]), expected
    )


def test_overlap_counts_match_pairwise_comparison(spark, small_tasks):
    intervals = [
        (key, n, start, start + n % 4) for key, n, start in generate_rows(200, 30)
    ]
    expected = [
        (
            key,
            n,
            start,
            end,
            sum(k == key and s <= end and start <= e for k, _, s, e in intervals) - 1,
        )
        for key, n, start, end in intervals
    ]
    df = table(spark, "key string, n int, start int, end int", intervals)
    assert_rows(count_overlaps(df, ["key"], "n", "start", "end", "others"), expected)


def test_exact_quantiles_match_numpy(spark, small_tasks):
    rows = [(key, value / 4) for key, _, value in generate_rows(500, 150)] + [
        ("lone", 2.0)
    ]
    probabilities = {"least": 0.0, "median": 0.5, "p90": 0.9, "greatest": 1.0}
    expected = []
    for key in {key for key, _ in rows}:
        values = [value for row_key, value in rows if row_key == key]
        quantiles = np.quantile(values, list(probabilities.values()))
        expected.append((key, len(values), np.mean(values), *quantiles))

    with_nulls = table(
        spark, "key string, value double", [*rows, ("hot", None), ("void", None)]
    )
    assert_rows(
        compute_exact_stats(with_nulls, ["key"], "value", probabilities), expected
    )
