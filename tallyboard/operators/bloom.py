"""A Bloom filter for pruning most unmatched rows before a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    struct,
    xxhash64,
)

# Maximum filter size in 64-bit words, regardless of input cardinality. Must be a power of two.
FILTER_WORDS = 2**20

# Each value sets up to this many bits, all in one word.
BITS_PER_VALUE = 4


def mark_possible_matches(
    df: DataFrame, value: Column, lookup_df: DataFrame, name: str
) -> DataFrame:
    """Add a boolean column ``name`` that is false only if no row of ``lookup_df`` equals ``value``.

    ``value`` must be a struct with the same types as ``lookup_df``. Matching is null-safe and the
    flag is never null. False positives are possible, at a rate of about 50% for 30 million distinct
    lookup rows, so an exact comparison must follow.
    """
    word_index = col("_hash").bitwiseAND(FILTER_WORDS - 1)
    mask = _build_bit_mask(col("_hash"))
    hashes_df = lookup_df.select(xxhash64(struct("*")).alias("_hash"))
    filter_df = hashes_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    return (
        df.withColumn("_hash", xxhash64(value))
        .join(broadcast(filter_df), word_index == col("_word"), "left")
        .withColumn(name, col("_bits").bitwiseAND(mask).eqNullSafe(mask))
        .drop("_hash", "_word", "_bits")
    )


def _build_bit_mask(value_hash: Column) -> Column:
    """Build a bit mask from the upper half of the hash. The lower half selects the word."""
    one = lit(1).cast("long")
    mask = lit(0).cast("long")
    for i in range(BITS_PER_VALUE):
        bit_index = shiftright(value_hash, 32 + 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(call_function("shiftleft", one, bit_index))
    return mask
