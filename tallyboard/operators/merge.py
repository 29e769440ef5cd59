"""Union tables and deduplicate whole rows.

Rows are equal if all their columns are equal. Comparisons are null-safe, and maps are equal if they
contain the same entries in any order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, struct, xxhash64

from tallyboard.functions.maps import comparable, from_comparable
from tallyboard.operators.bloom import mark_possible_matches
from tallyboard.operators.columns import (
    align_to_schema,
    column,
    convert_nested_columns,
    match_columns,
)


def union_all(
    existing: DataFrame, incoming: DataFrame, by_name: bool = False
) -> DataFrame:
    """Union both tables using the column names of ``existing``, widening types as needed.

    Columns match by position unless ``by_name`` is set. String is treated as the widest type.
    """
    incoming = match_columns(incoming, existing.schema, by_name)
    string_casts = {
        name: column(name).cast("string")
        for (name, existing_type), (_, incoming_type) in zip(
            existing.dtypes, incoming.dtypes
        )
        if existing_type != incoming_type and "string" in (existing_type, incoming_type)
    }
    return existing.withColumns(string_casts).union(incoming.withColumns(string_casts))


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Remove duplicate rows. Each task deduplicates locally before the single shuffle."""
    deduplicated = convert_nested_columns(rows, comparable).distinct()
    return convert_nested_columns(deduplicated, from_comparable, rows.schema)


def merge_distinct(
    existing: DataFrame, incoming: DataFrame, by_name: bool = False
) -> DataFrame:
    """Union and deduplicate both tables. This is not an upsert: a changed row is a new row."""
    return distinct_rows(union_all(existing, incoming, by_name))


def except_all(rows: DataFrame, other: DataFrame) -> DataFrame:
    """Return the multiset difference: each row of ``other`` removes one equal row from ``rows``."""
    difference = convert_nested_columns(rows, comparable).exceptAll(
        convert_nested_columns(other, comparable)
    )
    return convert_nested_columns(difference, from_comparable, rows.schema)


def digest(rows: DataFrame) -> str:
    """Return an order-independent checksum made of the row count and the sum of row hashes."""
    hashes = convert_nested_columns(rows, comparable).select(
        _row_hash(rows).cast("decimal(28, 0)")
    )
    row_count, hash_sum = hashes.toDF("hash").agg(count("*"), F.sum("hash")).first()
    return f"{row_count} rows, {hash_sum}"


def find_candidate_duplicate_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``keys`` of possible duplicates, shuffling row hashes instead of whole rows."""
    hashed = convert_nested_columns(rows, comparable).select(
        *keys, _row_hash(rows).alias("_hash")
    )
    hash_counts = hashed.groupBy(*keys, "_hash").agg(count("*").alias("_copies"))
    return hash_counts.where(col("_copies") > 1).select(*keys)


def find_new_rows(
    existing: DataFrame, incoming: DataFrame, by_name: bool = False
) -> DataFrame:
    """Return the distinct rows of an ``incoming`` batch that are not in a large ``existing`` table.

    A Bloom filter built from the batch prunes the table to candidate matches. Only those and the
    batch are shuffled, and only once. Whole rows are then compared, so hash collisions do not
    affect the result.
    """

    def pack_rows(rows: DataFrame) -> DataFrame:
        return convert_nested_columns(rows, comparable).select(struct("*").alias("row"))

    batch = pack_rows(align_to_schema(incoming, existing.schema, by_name))
    flagged = mark_possible_matches(
        pack_rows(existing), struct("row"), batch, "is_similar"
    )
    candidates = flagged.where("is_similar")
    combined = batch.withColumn("stored", lit(False)).union(
        candidates.select("row", lit(True))
    )
    new_rows = (
        combined.groupBy("row")
        .agg(bool_or("stored").alias("stored"))
        .where(~col("stored"))
    )
    return convert_nested_columns(
        new_rows.select("row.*"), from_comparable, existing.schema
    )


def _row_hash(rows: DataFrame) -> Column:
    # Spark's hash skips nulls, so include a null indicator for each column.
    values = [column(name) for name in rows.columns]
    return xxhash64(*values, *(value.isNull() for value in values))
