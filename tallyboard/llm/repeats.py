"""Exact substring deduplication using suffix arrays.

Building one corpus-wide suffix array column by column would take a full pass over the corpus per
byte of the longest text, so the work is partitioned first:

1. Each window of ``length`` bytes gets an *anchor*: its minimizer, the n-gram with the lowest hash.
   Equal windows have equal anchors, and adjacent windows with the same anchor form a *fragment*.
2. Fragment digests are shuffled by anchor. Identical fragments are deduplicated, keeping the first
   occurrence, and a fragment with a unique anchor skips the suffix sort.
3. Tasks sort the suffixes of the remaining fragments (:mod:`tallyboard.llm.bwt`). Suffixes with a
   common prefix of ``length`` bytes are then adjacent, and all but the earliest are duplicates.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    col,
    collect_list,
    expr,
    lag,
    last,
    lit,
    make_valid_utf8,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tallyboard.llm.arrays import (
    Ragged,
    hash_byte_ngrams,
    run_start_mask,
    merge_spans,
    mix64,
    ranges,
    run_bounds,
)
from tallyboard.llm.batches import (
    clean_text,
    document_key,
    repartition_and_sort,
    slice_by_size,
    to_struct_array,
    rebatch_by_key,
)
from tallyboard.llm.bwt import to_arrow_uri, build_suffix_array
from tallyboard.sources.files import qualify_path
from tallyboard.sources.scratch import materialize, new_scratch_path

# Number of windows hashed per block, regardless of text length.
BLOCK_WINDOWS = 2**16

# Approximate size in bytes of each collection of fragments that a task sorts at once.
COLLECTION_BYTES = 2**19

# An anchor with this many fragments (e.g. from a common line) is a hot key, so its windows are
# distributed individually to avoid skew. Hot anchors are detected by sampling one text in
# SAMPLE_EVERY; the sample affects only partitioning, not results.
CROWDED_FRAGMENTS = 4096
SAMPLE_EVERY = 64

# Maximum size of the hot-anchor bitmap, in 64-bit words.
BITMAP_WORDS = 2**20

_DOCUMENT_KEY = ["doc_id", "variant"]
_POSITION_KEY = [*_DOCUMENT_KEY, "start"]
_SPAN_SCHEMA = "doc_id long, variant long, start int, size int"
_FRAGMENT_SCHEMA = f"anchor long, digest long, {_SPAN_SCHEMA}"
_FRAGMENT_BYTES_SCHEMA = (
    "anchor long, doc_id long, variant long, start int, data binary"
)
_REMOVAL_SCHEMA = "kept binary, removed array<struct<start: long, end: long>>"


def remove_repeats(
    docs: DataFrame,
    length: int = 100,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every substring of ``length`` UTF-8 bytes that also occurs earlier in the corpus.

    Earlier means in a document with a smaller id, or at a lower offset in the same one. Matches may
    overlap, never cross document boundaries, and are computed against the original input.

    Returns:
        One row per input row: the id, ``n_bytes``, the maximal ``removed`` byte spans, the ``kept``
        bytes, and those bytes decoded as ``text``, with U+FFFD where a removal split a character.

    Null text is treated as empty, and texts are never truncated. Duplicate rows count as one
    document and each get its result; different texts with the same integer id are ordered by
    CRC-32. Rows with a null id cannot be ordered, so they are kept intact and excluded from
    matching. Other columns are ignored.
    """
    if not 1 <= length <= 2**14:
        raise ValueError("length must be between 1 and 16384")
    spark = docs.sparkSession
    data = clean_text(text_col).cast("binary").alias("data")
    texts = docs.select(*document_key(id_col, text_col), data)
    texts_with_id = texts.where(col("doc_id").isNotNull())

    extract_fragments = partial(
        _extract_fragments,
        length=length,
        crowded=_build_duplicate_anchor_bitmap(texts_with_id, length),
    )
    candidates = materialize(
        _find_candidate_fragments(
            texts_with_id.mapInArrow(extract_fragments, _FRAGMENT_SCHEMA)
        ),
        "suspects",
    )

    # Repartition once so that both joins below reuse the same shuffle.
    partitioned_texts = texts_with_id.repartition(*_DOCUMENT_KEY)
    scratch_uri = to_arrow_uri(qualify_path(spark, new_scratch_path(spark, "suffixes")))
    distinct_fragments = repartition_and_sort(
        _with_fragment_bytes(candidates.where(~col("is_copy")), partitioned_texts),
        "anchor",
    )
    repeats = distinct_fragments.mapInArrow(
        partial(_find_repeats, length=length, folder=scratch_uri), _SPAN_SCHEMA
    )
    spans = repeats.union(candidates.where("is_copy").select(repeats.columns))
    spans_by_doc = spans.groupBy(_DOCUMENT_KEY).agg(
        collect_list(struct("start", "size")).alias("spans")
    )
    texts_with_spans = partitioned_texts.join(
        spans_by_doc, _DOCUMENT_KEY, "left"
    ).unionByName(texts.where(col("doc_id").isNull()), allowMissingColumns=True)
    result = arrow_udf(_remove_spans, _REMOVAL_SCHEMA)("data", "spans")
    return texts_with_spans.select(
        col("doc_id").alias(id_col),
        F.length("data").cast("long").alias("n_bytes"),
        result["removed"].alias("removed"),
        result["kept"].alias("kept"),
        make_valid_utf8(result["kept"].cast("string")).alias("text"),
    )


def _build_duplicate_anchor_bitmap(texts: DataFrame, length: int) -> dict[int, int]:
    """Return the hot-anchor bitmap's nonzero words by index. False positives only cost time."""
    sample = texts.where(pmod(xxhash64("doc_id"), lit(SAMPLE_EVERY)) == 0)
    fragments = sample.mapInArrow(
        partial(_extract_fragments, length=length, crowded={}), _FRAGMENT_SCHEMA
    )
    anchor_counts = fragments.groupBy("anchor").count()
    hot_anchors = anchor_counts.where(col("count") * SAMPLE_EVERY >= CROWDED_FRAGMENTS)
    word_idx = shiftright("anchor", 6).bitwiseAND(BITMAP_WORDS - 1)
    bits = bit_or(expr("shiftleft(1L, int(anchor & 63))"))
    return dict(hot_anchors.groupBy(word_idx).agg(bits).collect())


def _extract_fragments(
    batches: Iterator[pa.RecordBatch], length: int, crowded: dict[int, int]
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's fragments, with in-batch duplicates as merged spans with a null digest."""
    bitmap = np.zeros(BITMAP_WORDS, np.int64)
    bitmap[list(crowded)] = list(crowded.values())
    for batch in batches:
        batch = batch.sort_by([(name, "ascending") for name in _DOCUMENT_KEY])
        texts = Ragged.of_bytes(batch["data"])
        block_offsets = range(0, len(texts.values) - length + 1, BLOCK_WINDOWS)
        blocks = [
            _extract_block_fragments(texts, offset, length, bitmap)
            for offset in block_offsets
        ]
        if not blocks:
            continue
        anchors, digests, starts, ends = map(np.concatenate, zip(*blocks))
        spans = _to_document_spans(texts, batch, starts, ends)
        _, first_indices, group_ids = np.unique(
            digests, return_index=True, return_inverse=True
        )
        earliest = first_indices[group_ids]
        position_differs = [
            spans[name] != spans[name][earliest] for name in _POSITION_KEY
        ]
        is_copy = (anchors == anchors[earliest]) & np.any(position_differs, axis=0)
        yield pa.record_batch({"anchor": anchors, "digest": digests, **spans}).filter(
            ~is_copy
        )

        # Shorten spans by one byte so that they are not merged across adjacent texts.
        starts, inclusive_ends = merge_spans(starts[is_copy], ends[is_copy] - 1)
        spans = _to_document_spans(texts, batch, starts, inclusive_ends + 1)
        doc_id_hashes = mix64(spans["doc_id"].view(np.uint64)).view(np.int64)
        shuffle_keys = doc_id_hashes + spans["variant"] + spans["start"]
        null_digests = pa.nulls(len(starts), pa.int64())
        yield pa.record_batch({"anchor": shuffle_keys, "digest": null_digests, **spans})


def _extract_block_fragments(
    texts: Ragged, offset: int, length: int, bitmap: np.ndarray
) -> tuple:
    """Return the anchor, digest, start and end of each fragment whose windows start in a block."""
    anchor_length = -(-length // 2)
    max_anchor_offset = length - anchor_length
    ngram_hashes = hash_byte_ngrams(
        texts.values[offset : offset + BLOCK_WINDOWS + length - 1], anchor_length
    )
    anchor_positions = _sliding_argmin(ngram_hashes, max_anchor_offset + 1)

    is_start = run_start_mask(anchor_positions)
    texts_in_block = slice(
        *np.searchsorted(texts.offsets, (offset, offset + len(is_start)))
    )
    is_start[texts.offsets[texts_in_block] - offset] = True
    starts = np.flatnonzero(is_start)
    text_stops = (
        texts.offsets[texts.owner_of(offset + starts) + 1] - offset - length + 1
    )
    window_counts = (
        np.minimum(np.append(starts[1:], len(is_start)), text_stops) - starts
    )
    starts = starts[window_counts > 0]
    window_counts = window_counts[window_counts > 0]
    anchors = ngram_hashes.view(np.int64)[anchor_positions[starts]]

    is_hot = bitmap[anchors >> 6 & (len(bitmap) - 1)] >> (anchors & 63) & 1
    split_counts = np.where(is_hot, window_counts, 1)
    starts = ranges(starts, split_counts)
    window_counts = np.repeat(window_counts // split_counts, split_counts)
    last_starts = starts + window_counts - 1

    # A fragment is shorter than two windows, so its first and last windows cover all its bytes.
    digests = window_counts.view(np.uint64)
    for shift in (*range(0, max_anchor_offset, anchor_length), max_anchor_offset):
        digests = mix64(
            mix64(digests + ngram_hashes[starts + shift])
            + ngram_hashes[last_starts + shift]
        )
    digests = digests.view(np.int64)
    anchors = np.where(
        np.repeat(is_hot, split_counts), digests, np.repeat(anchors, split_counts)
    )
    return anchors, digests, offset + starts, offset + last_starts + length


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each window of ``width`` hashes, the first on ties."""
    packed_minima = hashes >> 24 << 24 | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        packed_minima = np.minimum(packed_minima[:-step], packed_minima[step:])
        current_width += step
    return (packed_minima & (2**24 - 1)).view(np.int64)


def _to_document_spans(
    texts: Ragged, batch: pa.RecordBatch, starts: np.ndarray, ends: np.ndarray
) -> dict:
    """Convert offsets in the concatenated texts to spans of the documents in ``batch``."""
    row_indices = texts.owner_of(starts)
    return {
        **{name: batch[name].to_numpy()[row_indices] for name in _DOCUMENT_KEY},
        "start": (starts - texts.offsets[row_indices]).astype(np.int32),
        "size": (ends - starts).astype(np.int32),
    }


def _find_candidate_fragments(fragments: DataFrame) -> DataFrame:
    """Return duplicate fragments, and originals that share an anchor with a different fragment."""
    anchor_window = Window.partitionBy("anchor").orderBy("digest", *_POSITION_KEY)
    unbounded_window = anchor_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    same_digest, same_id, same_variant, same_start = (
        lag(name).over(anchor_window) == col(name)
        for name in ("digest", *_POSITION_KEY)
    )
    flags = {
        "is_copy": col("digest").isNull() | same_digest.eqNullSafe(True),
        "is_twin": (same_digest & same_id & same_variant & same_start).eqNullSafe(True),
        "has_rival": ~same_digest
        | (last("digest").over(unbounded_window) != col("digest")),
    }
    candidates = fragments.withColumns(flags).where(
        "(is_copy or has_rival) and not is_twin"
    )
    anchor = when(~col("is_copy"), col("anchor")).alias("anchor")
    return candidates.select(anchor, *_POSITION_KEY, "size", "is_copy")


def _with_fragment_bytes(fragments: DataFrame, texts: DataFrame) -> DataFrame:
    fragment_spans = collect_list(struct("anchor", "start", "size")).alias("wanted")
    spans_by_doc = fragments.groupBy(_DOCUMENT_KEY).agg(fragment_spans)
    joined = texts.join(spans_by_doc, _DOCUMENT_KEY).dropDuplicates(_DOCUMENT_KEY)
    return joined.mapInArrow(_slice_fragments, _FRAGMENT_BYTES_SCHEMA)


def _slice_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extract each fragment's bytes. Spark's ``substring`` would copy the whole text each time."""
    for batch in batches:
        texts = Ragged.of_bytes(batch["data"])
        row_indices = np.repeat(np.arange(len(batch)), batch["wanted"].value_lengths())
        anchors, starts, sizes = batch["wanted"].flatten().flatten()
        buffer_starts = texts.offsets[row_indices] + starts.to_numpy()
        buffer_stops = np.minimum(
            buffer_starts + sizes.to_numpy(), texts.offsets[row_indices + 1]
        )
        data = [
            texts.values[start:stop].tobytes()
            for start, stop in zip(buffer_starts, buffer_stops)
        ]
        key_columns = batch.select(_DOCUMENT_KEY).take(row_indices).columns
        columns = [anchors, *key_columns, starts, pa.array(data, pa.binary())]
        yield pa.record_batch(columns, ["anchor", *_POSITION_KEY, "data"])


def _find_repeats(
    batches: Iterator[pa.RecordBatch], length: int, folder: str
) -> Iterator[pa.RecordBatch]:
    """Yield the spans of windows that duplicate an earlier window with the same anchor."""
    for batch in rebatch_by_key(batches, "anchor"):
        bounds = run_bounds(batch["anchor"].to_numpy())
        group_bytes = np.diff(Ragged.of_bytes(batch["data"]).offsets[bounds])
        for start, stop in slice_by_size(group_bytes, COLLECTION_BYTES):
            chunk = batch[bounds[start] : bounds[stop]]
            chunk = chunk.sort_by([(name, "ascending") for name in _POSITION_KEY])
            repeat_starts, earliest_starts = _find_repeated_windows(
                Ragged.of_bytes(chunk["data"]), length, folder
            )
            # Exclude self-matches, which occur when duplicate rows are fragmented differently.
            repeat_spans, earliest_spans = (
                _fragment_to_document_spans(chunk, offsets, offsets)
                for offsets in (repeat_starts, earliest_starts)
            )
            repeat_starts = repeat_starts[
                np.any(
                    [
                        repeat_spans[name] != earliest_spans[name]
                        for name in _POSITION_KEY
                    ],
                    axis=0,
                )
            ]
            starts, inclusive_ends = merge_spans(
                repeat_starts, repeat_starts + length - 1
            )
            yield pa.record_batch(
                _fragment_to_document_spans(chunk, starts, inclusive_ends + 1)
            )


def _fragment_to_document_spans(
    batch: pa.RecordBatch, starts: np.ndarray, ends: np.ndarray
) -> dict:
    """Convert offsets in the concatenated fragments of ``batch`` to document spans."""
    fragments = Ragged.of_bytes(batch["data"])
    spans = _to_document_spans(fragments, batch, starts, ends)
    spans["start"] += batch["start"].to_numpy()[fragments.owner_of(starts)]
    return spans


def _find_repeated_windows(
    fragments: Ragged, length: int, folder: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets of each repeated ``length``-byte window and of its first occurrence."""
    suffixes = build_suffix_array(fragments, folder)
    matches_previous = suffixes.commons >= length
    in_run = matches_previous | np.append(matches_previous[1:], True)
    starts = suffixes.starts[in_run]
    is_run_start = ~matches_previous[in_run]
    earliest = np.minimum.reduceat(starts, np.flatnonzero(is_run_start))[
        np.cumsum(is_run_start) - 1
    ]
    return starts[starts != earliest], earliest[starts != earliest]


def _remove_spans(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Remove the spans from each text, yielding the remaining bytes and the merged spans."""
    for data, spans in batches:
        for start, stop in slice_by_size(
            Ragged.of_bytes(data).lengths, COLLECTION_BYTES
        ):
            yield _remove_spans_from_slice(
                Ragged.of_bytes(data[start:stop]), spans[start:stop]
            )


def _remove_spans_from_slice(texts: Ragged, spans: pa.ListArray) -> pa.StructArray:
    # Pad each text by one position so that spans are not merged across adjacent texts.
    padded = Ragged.of_lengths(texts.values, texts.lengths + 1)
    starts, sizes = (field.to_numpy() for field in spans.flatten().flatten())
    starts = starts + np.repeat(padded.offsets[:-1], spans.value_lengths().fill_null(0))
    starts, ends = merge_spans(starts, starts + sizes)
    row_indices = padded.owner_of(starts)
    sizes = ends - starts
    starts = starts - padded.offsets[row_indices]
    span_offsets = np.searchsorted(row_indices, np.arange(texts.size + 1))

    boundaries = (
        texts.offsets[row_indices] + np.stack((starts, starts + sizes))
    ).T.ravel()
    run_lengths = np.diff(boundaries, prepend=0, append=len(texts.values))
    kept_bytes = texts.values[
        np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    ]
    kept_offsets = texts.offsets - np.append(0, np.cumsum(sizes))[span_offsets]
    buffers = [
        None,
        pa.py_buffer(kept_offsets.astype(np.int32)),
        pa.py_buffer(kept_bytes),
    ]
    removed_spans = to_struct_array(start=starts, end=starts + sizes)
    return to_struct_array(
        kept=pa.Array.from_buffers(pa.binary(), texts.size, buffers),
        removed=Ragged(removed_spans, span_offsets).to_arrow(),
    )
