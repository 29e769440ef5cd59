"""Operators that depend on the order within a group: as-of joins, overlaps and exact quantiles.

Each makes one ordered pass using :mod:`tallyboard.operators.sequences`. None of them self-joins a
group or holds a group in memory.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    floor,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from tallyboard.operators.sequences import Sequences, apply_over_ordered_groups
from tallyboard.sources.scratch import materialize


def as_of_join(
    lookups: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    as_of_col: str,
    order_by: Sequence[str],
    carry: Sequence[str] = (),
) -> DataFrame:
    """For each distinct key and ``as_of_col``, return its latest event at or before that time.

    ``order_by`` is the event time followed by any tie-breakers; events that tie on all of them must
    be duplicates. The result has the keys, ``as_of_col`` and the event's ``order_by`` and ``carry``
    columns, which are null if no event matches. Lookups and events with a null time are dropped.
    """
    time_col, *tie_breakers = order_by
    event_rows = events.select(*keys, *order_by, *carry, lit(False).alias("_asked"))
    lookup_rows = lookups.select(
        *keys, col(as_of_col).alias(time_col), lit(True).alias("_asked")
    )
    timeline = event_rows.unionByName(lookup_rows, allowMissingColumns=True).where(
        isnotnull(time_col)
    )

    def match_latest_event(groups: Sequences) -> DataFrame:
        event = when(~col("_asked"), struct(*order_by, *carry))
        matched = (
            groups.without_copies()
            .with_running_max("_last", event)
            .rows()
            .where("_asked")
        )
        return matched.select(*keys, col(time_col).alias(as_of_col), "_last.*")

    return apply_over_ordered_groups(
        timeline, keys, [time_col, "_asked", *tie_breakers], match_latest_event
    )


def count_overlaps(
    intervals: DataFrame,
    keys: Sequence[str],
    id_col: str,
    start_col: str,
    end_col: str,
    output_col: str,
) -> DataFrame:
    """For each interval, count the others in its group that overlap it, endpoints inclusive.

    ``id_col`` identifies an interval within its group. The overlap count is the number of intervals
    started by its end, minus those ended before its start, minus itself. Both are running counts.
    """
    endpoints = array(
        struct(col(start_col).alias("_time"), lit(0).alias("_is_end")),
        struct(col(end_col).alias("_time"), lit(1).alias("_is_end")),
    )
    intervals = materialize(
        intervals.select(*keys, id_col, start_col, end_col), "intervals"
    )
    timeline = intervals.select(*keys, id_col, inline(endpoints))

    def sweep_endpoints(groups: Sequences) -> DataFrame:
        is_end = col("_is_end")
        contribution = when(is_end == 1, col("_started") - 1).otherwise(-col("_ended"))
        return (
            groups.with_running_sum("_started", 1 - is_end)
            .with_running_sum("_ended", is_end)
            .rows()
            .groupBy(*keys, id_col)
            .agg(
                F.min("_time").alias(start_col),
                F.max("_time").alias(end_col),
                F.sum(contribution).alias(output_col),
            )
        )

    return apply_over_ordered_groups(
        timeline, keys, ["_time", "_is_end", id_col], sweep_endpoints
    )


def compute_exact_stats(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute each group's ``count``, ``mean`` and named exact quantiles of non-null ``value_col``.

    Quantile p is interpolated at position p * (n - 1) of the sorted values, as in Spark's
    ``percentile``. That function keeps a group's values in one task's memory; this one ranks them.
    """
    value_counts = (
        df.where(isnotnull(value_col))
        .groupBy(*keys, value_col)
        .agg(count("*").alias("_times"))
    )
    freq = col("_times")
    cum_freq = col("_reached")

    def get_value_at(position: Column) -> Column:
        return F.max(
            when(position.between(cum_freq - freq, cum_freq - 1), col(value_col))
        )

    def compute_quantile(probability: float) -> Column:
        position = (col("_size") - 1) * probability
        lower = get_value_at(floor(position))
        upper = get_value_at(ceil(position))
        return lower + F.max(position - floor(position)) * (upper - lower)

    def aggregate_stats(groups: Sequences) -> DataFrame:
        ranked = (
            groups.with_running_sum("_reached", freq).with_total("_size", freq).rows()
        )
        return ranked.groupBy(*keys).agg(
            F.sum(freq).alias("count"),
            (F.sum(col(value_col) * freq) / F.sum(freq)).alias("mean"),
            *(
                compute_quantile(probability).alias(name)
                for name, probability in quantiles.items()
            ),
        )

    return apply_over_ordered_groups(
        materialize(value_counts, "tally"), keys, [value_col], aggregate_stats
    )
