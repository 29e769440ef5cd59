"""Pass texts from Spark to Python in slices of bounded size, and join the results back."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
)
from pyspark.sql.types import StructType

from tallyboard.llm.arrays import Ragged
from tallyboard.sources.scratch import materialize

# Target size of a slice of texts, chosen so that its arrays fit in the CPU cache.
SLICE_BYTES = 2**17

# Minimum size counted per text, which also caps the number of rows in a slice.
MIN_TEXT_BYTES = 2**9

# Maximum number of keys to broadcast; larger inputs use a shuffle join.
MAX_BROADCAST_KEYS = 1_000_000

TextBatchFn = Callable[[list[str]], pa.Array]


def clean_text(text_col: str) -> Column:
    """Return the column as valid UTF-8, replacing nulls with empty strings."""
    return coalesce(make_valid_utf8(col(text_col).cast("string")), lit(""))


def document_key(id_col: str, text_col: str) -> list[Column]:
    """Return the integer ``doc_id`` and a CRC-32 ``variant`` to distinguish texts sharing an id."""
    variant = crc32(coalesce(col(text_col).cast("string"), lit("")).cast("binary"))
    return [col(id_col).cast("long").alias("doc_id"), variant.alias("variant")]


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split rows into ranges whose total size, excluding the last row, is at most ``limit``."""
    slice_ids = (np.cumsum(sizes) - sizes) // limit
    return pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(sizes)]
    )


def slice_texts(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Return row ranges of about ``limit`` bytes each, without splitting any text."""
    return slice_by_size(
        np.maximum(Ragged.of_bytes(texts).lengths, MIN_TEXT_BYTES), limit
    )


def map_texts(
    batch_fn: TextBatchFn, result_type: str, text_col: str, limit: int = SLICE_BYTES
) -> Column:
    """Apply ``batch_fn`` to the text column as an Arrow UDF. No other column leaves the JVM."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for start, stop in slice_texts(texts, limit):
                yield batch_fn(texts[start:stop].to_pylist())
            # The Python worker is reused and would otherwise retain its peak memory allocation.
            pa.default_memory_pool().release_unused()

    return arrow_udf(process_batches, result_type)(clean_text(text_col))


def with_struct_fields(df: DataFrame, struct_col: Column, schema_ddl: str) -> DataFrame:
    """Add a column for each field of ``struct_col``, replacing any column of the same name."""
    return df.withColumns(
        {name: struct_col[name] for name in StructType.fromDDL(schema_ddl).names}
    )


def to_struct_array(**fields) -> pa.StructArray:
    """Build an Arrow struct array from columns of equal length."""
    return pa.record_batch(fields).to_struct_array()


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input already sorted by ``key`` so that no group is split across batches."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start:
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def estimate_num_partitions(df: DataFrame) -> int:
    """Return the partition count for small but CPU-heavy stages, where Spark would use too few."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_and_sort(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` and sort within partitions, as :func:`rebatch_by_key` requires."""
    return df.repartition(estimate_num_partitions(df), key).sortWithinPartitions(key)


def broadcast_if_small(df: DataFrame, label: str) -> DataFrame:
    """Materialize a narrow join input and broadcast it if small, to avoid shuffling the corpus."""
    materialized_df = materialize(df, label)
    return (
        broadcast(materialized_df)
        if materialized_df.count() <= MAX_BROADCAST_KEYS
        else materialized_df
    )
