"""Finding the keys that hold too many rows for one task."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, xxhash64

# One row in this many is sampled. The sample steers how work is divided, never what comes of it.
SAMPLE_EVERY = 4096

# A key is hot if it holds more than one core's share of the table. One with fewer sampled rows than
# the first of these never is, and one with as many as the second always is.
MIN_HOT_KEY_ROWS = 4
ALWAYS_HOT_FROM = 250

# Only the hottest so many keys are named. Any other holds under 0.025% of the table.
MOST_HOT_KEYS = 4096

# The rows of the hot keys are spread over at least this many parts per core, up to a limit.
PARTITIONS_PER_CORE = 4
MAX_PARTITIONS = 65_536


class HotKeys(NamedTuple):
    """The hashes of a table's hot keys, and the number of parts to spread their rows over."""

    hashes: list[int]
    parts: int

    def include(self, key: Column) -> Column:
        """Whether ``key`` is hot; never null."""
        return xxhash64(key).isin(self.hashes)


def find_hot_keys(rows: DataFrame, key: Column) -> HotKeys | None:
    """The hot values of ``key``, if there are any. This runs one job over the key's columns."""
    sample = rows.select(xxhash64(key).alias("hash")).sample(1 / SAMPLE_EVERY, seed=0)
    counts = dict(
        sample.rollup("hash").count().orderBy(desc("count")).take(MOST_HOT_KEYS + 1)
    )
    cores = rows.sparkSession.sparkContext.defaultParallelism
    fair_share = counts.pop(None, 0) / cores
    threshold = max(MIN_HOT_KEY_ROWS, min(fair_share, ALWAYS_HOT_FROM))
    hot = {key_hash: count for key_hash, count in counts.items() if count >= threshold}
    if not hot:
        return None
    sampled = sum(hot.values())
    parts = max(PARTITIONS_PER_CORE * cores, sampled // ALWAYS_HOT_FROM)
    return HotKeys(list(hot), min(parts, sampled, MAX_PARTITIONS))
