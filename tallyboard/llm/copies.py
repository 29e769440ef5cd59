"""Deduplicate labelled texts so that a model is trained on each text only once.

Near-duplicates are detected with MinHash: a text's character shingles are hashed into bins, and
each bin keeps its minimum hash. See Li, Owen and Zhang, "One permutation hashing" (NIPS 2012).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_min,
    col,
    count,
    explode,
    least,
    lit,
    sequence,
    size,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallyboard.llm.arrays import Ragged, hash_byte_ngrams
from tallyboard.llm.batches import clean_text, broadcast_if_small, map_texts
from tallyboard.llm.characters import CONTEXT_CHARACTERS, normalize_texts
from tallyboard.llm.training import Sample, sample_per_label
from tallyboard.operators.joins import join_on_keys
from tallyboard.sources.scratch import materialize

# LSH banding: texts become candidates if they match in all bins of at least one band.
NUM_BANDS = 20
BINS_PER_BAND = 3
NUM_BINS = NUM_BANDS * BINS_PER_BAND

# Near-duplicates must match in at least this fraction of the bins that are non-empty in either text.
MIN_SIMILARITY = 0.5

_EMPTY_BIN = 2**31 - 1


def sample_deduplicated(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    per_label: int,
    id_col: str,
    text_col: str,
) -> Sample:
    """Remove exact and near-duplicates within each label, then apply :func:`sample_per_label`.

    The sample's ``doc_id`` is a hash of the text, so distinct texts sharing an id are all eligible.
    """
    non_null_docs = docs.where(col(text_col).isNotNull())
    texts = non_null_docs.select(
        col(id_col).alias("doc_id"), clean_text(text_col).alias("text")
    )
    texts = texts.withColumn("text_hash", xxhash64("text"))
    valid_labels = (
        labels.select(id_col, label_col).toDF("doc_id", "label").dropna().distinct()
    )
    labelled = texts.join(broadcast_if_small(valid_labels, "known"), "doc_id")
    sketch = map_texts(_compute_minhash_sketches, "array<int>", "text").alias("sketch")
    sketches = labelled.select("label", "text_hash", sketch).dropDuplicates(
        ["label", "text_hash"]
    )
    sketches = materialize(sketches, "sketches")
    near_duplicates = broadcast_if_small(_find_near_duplicates(sketches), "copies")
    deduplicated = sketches.join(near_duplicates, ["label", "text_hash"], "anti")
    return sample_per_label(
        texts, deduplicated, "label", per_label, "text_hash", "text"
    )


def _find_near_duplicates(sketches: DataFrame) -> DataFrame:
    """Return the ``label`` and ``text_hash`` of each near-duplicate text.

    A text is compared only with the text that has the lowest hash in each of its LSH buckets.
    """

    def hash_band(band_index: Column) -> Column:
        bins = F.slice("sketch", band_index * BINS_PER_BAND + 1, BINS_PER_BAND)
        return when(array_min(bins) < _EMPTY_BIN, xxhash64("label", band_index, bins))

    band_keys = array_compact(
        transform(sequence(lit(0), lit(NUM_BANDS - 1)), hash_band)
    )
    bands = sketches.select("label", "text_hash", explode(band_keys).alias("band"))
    buckets = bands.groupBy("band").agg(
        F.min("text_hash").alias("first"), count("*").alias("n")
    )
    buckets = broadcast_if_small(buckets.where("n > 1").drop("n"), "bands")
    pairs = (
        bands.join(buckets, "band").where("text_hash != first").drop("band").distinct()
    )
    pairs = materialize(pairs.join(sketches, ["label", "text_hash"]), "pairs")
    pairs = join_on_keys(
        pairs, sketches.toDF("label", "first", "other"), ["label", "first"]
    )

    bin_matches = zip_with(
        "sketch", "other", lambda a, b: when(least(a, b) < _EMPTY_BIN, a == b)
    )
    similarity = size(F.filter(bin_matches, lambda x: x)) / size(
        array_compact(bin_matches)
    )
    return (
        pairs.where(similarity >= MIN_SIMILARITY)
        .select("label", "text_hash")
        .distinct()
    )


def _compute_minhash_sketches(texts: list[str]) -> pa.ListArray:
    """Compute each text's minimum hash per bin, using the same normalized text as the model."""
    normalized = normalize_texts(texts)
    hashes = hash_byte_ngrams(normalized.values.astype(np.uint8), CONTEXT_CHARACTERS)
    text_indices = normalized.owners
    valid_starts = np.flatnonzero(
        text_indices[: len(hashes)] == text_indices[CONTEXT_CHARACTERS - 1 :]
    )
    hashes = (hashes[valid_starts] >> 34).astype(np.int32)
    min_hashes = np.full(len(texts) * NUM_BINS, _EMPTY_BIN, np.int32)
    np.minimum.at(
        min_hashes, text_indices[valid_starts] * NUM_BINS + hashes % NUM_BINS, hashes
    )
    return Ragged.of_lengths(min_hashes, [NUM_BINS] * len(texts)).to_arrow()
