"""Detect documents that contain an exact or approximate match of a benchmark item.

Items are grouped by length, and each group scans the texts with its own sliding window size:

1. A prefilter skips windows that share too few n-grams with the whole group to match any of its
   items. It has no false negatives, and only excerpts around the remaining windows are shuffled.
2. Those windows are embedded by random walks and hashed (:mod:`tallyboard.llm.cgk`) to find the
   candidate items for each.
3. Candidates are verified by exact edit distance.

Long items are split into chunks for the search. If an item is within the allowed edit ratio, so is
at least one of its chunks. The reported distance is always that of the full item.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    ceil,
    col,
    count,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from tallyboard.llm.arrays import (
    Ragged,
    hash_byte_ngrams,
    merge_spans,
    ranges,
    run_bounds,
)
from tallyboard.llm.batches import (
    clean_text,
    broadcast_if_small,
    map_texts,
    estimate_num_partitions,
    slice_texts,
)
from tallyboard.llm.cgk import (
    BenchmarkItem,
    ItemGroup,
    CgkIndex,
    as_symbols,
    substring_edit_distance,
)
from tallyboard.llm.characters import as_text, code_points, normalize_texts
from tallyboard.sources.scratch import materialize

# Maximum characters and allowed edits per item chunk. Above these limits, the walks over a chunk
# and its edited copy would too rarely stay synchronized.
PIECE_CHARACTERS = 320
PIECE_EDITS = 16

# Maximum length ratio between a group's chunks, and the approximate total characters per group.
MAX_GROUP_LENGTH_RATIO = 1.2
GROUP_CHARACTERS = 2**14

# Number of groups that a task scans its texts for at a time, which bounds bitmap memory.
GROUPS_PER_SCAN = 256

# A benchmark is broadcast if it fits within GROUPS_PER_SCAN and BROADCAST_BYTES. A larger one is
# shuffle-joined to tiles (hash buckets) of the corpus, each small enough to fit in task memory.
BROADCAST_BYTES = 2**23
TILE_BYTES = 2**25

# Target number of characters per partition when grouping items.
PART_CHARACTERS = 2**22

# Each group's n-grams are recorded in a bitmap with 2**SLOT_BITS slots.
SLOT_BITS = 20

# Number of windows embedded at a time.
BLOCK_WINDOWS = 1024

_EXCERPT_SCHEMA = (
    "doc_id long, text_hash long, group long, excerpt string, first long, windows long"
)
_MATCH_SCHEMA = "doc_id long, text_hash long, item_id long, distance int"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    edit_share: float = 0.05,
    recall: float = 0.99,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Find the benchmark items (``item_id``, ``text``) that occur in each document.

    Texts are normalized to lowercase letters and digits, with one space between words. An item
    matches if any substring of a text is within its allowed edit distance.

    Args:
        edit_share: The maximum edit distance, as a fraction of the item's length.
        recall: The target recall for matches at the maximum edit distance. Closer matches have
            higher recall, exact matches are always found, and there are no false positives.

    Returns:
        One row per document and item: ``doc_id``, ``text_hash``, ``item_id`` and the minimum
        ``distance`` found. The hash distinguishes rows whose integer ids are null or duplicated.

    Texts and items that are null or have no letter or digit match nothing, and long ones are never
    truncated. Duplicate rows on either side count once. Other columns are ignored.
    """
    if not (0 <= edit_share < 0.5 and 0 < recall < 1):
        raise ValueError("need 0 <= edit_share < 0.5 and 0 < recall < 1")
    texts = docs.select(
        *_document_key_columns(docs, id_col, text_col),
        clean_text(text_col).alias("text"),
    )
    groups = _build_item_groups(benchmark, edit_share)
    excerpts = materialize(_scan(texts, groups), "excerpts")
    matches = _colocate_with_groups(excerpts, groups).mapInArrow(
        partial(_find_verified_matches, recall=recall), _MATCH_SCHEMA
    )
    grouped_matches = matches.groupBy("doc_id", "text_hash", "item_id")
    return grouped_matches.agg(F.min("distance").alias("distance"))


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    **options,
) -> DataFrame:
    """Add ``contaminated``, ``n_items`` and the closest match's ``item_id`` and ``distance``.

    See :func:`find_contamination`. All rows are kept, and columns with those names are overwritten.
    """
    matches = find_contamination(
        docs, benchmark, id_col=id_col, text_col=text_col, **options
    )
    match_stats = matches.groupBy(struct("doc_id", "text_hash").alias("identity")).agg(
        count("*").alias("items"), F.min(struct("distance", "item_id")).alias("closest")
    )
    match_stats = broadcast_if_small(match_stats, "contaminated")
    flags = {
        "contaminated": match_stats["items"].isNotNull(),
        "n_items": zeroifnull(match_stats["items"]),
        "item_id": match_stats["closest"]["item_id"],
        "distance": match_stats["closest"]["distance"],
    }
    join_condition = (
        struct(*_document_key_columns(docs, id_col, text_col))
        == match_stats["identity"]
    )
    flagged = docs.join(match_stats, join_condition, "left").withColumns(flags)
    return flagged.drop(*(match_stats[name] for name in match_stats.columns))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    **options,
) -> DataFrame:
    """Drop the rows in which :func:`find_contamination` finds an item, keeping all columns."""
    matches = find_contamination(
        docs, benchmark, id_col=id_col, text_col=text_col, **options
    )
    matched_keys = matches.select(struct("doc_id", "text_hash").alias("identity"))
    matched_keys = broadcast_if_small(matched_keys, "contaminated")
    join_condition = (
        struct(*_document_key_columns(docs, id_col, text_col))
        == matched_keys["identity"]
    )
    return docs.join(matched_keys, join_condition, "anti")


def _document_key_columns(
    docs: DataFrame, id_col: str, text_col: str
) -> tuple[Column, Column]:
    return docs[id_col].cast("long").alias("doc_id"), xxhash64(docs[text_col]).alias(
        "text_hash"
    )


def _normalize_batch(texts: list[str]) -> pa.Array:
    codes, offsets = normalize_texts(texts)
    return pa.array(
        [as_text(codes[start:stop]).strip() for start, stop in pairwise(offsets)]
    )


def _build_item_groups(benchmark: DataFrame, edit_share: float) -> DataFrame:
    """Materialize one row per :class:`ItemGroup`, with its ``group`` id and JSON ``members``."""
    text = map_texts(_normalize_batch, "string", "text").alias("text")
    items = materialize(benchmark.select(col("item_id").cast("long"), text), "items")
    max_chunk_size = int(
        min(PIECE_CHARACTERS, PIECE_EDITS / edit_share if edit_share else math.inf)
    )
    items = items.where("text != ''").withColumn(
        "pieces", ceil(length("text") / max_chunk_size)
    )
    num_partitions = _total_size(items, length("text")) // PART_CHARACTERS + 1
    sort_keys = length("text") / col("pieces"), xxhash64("text", "item_id")
    sorted_items = items.repartitionByRange(
        num_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    groups = sorted_items.mapInArrow(
        partial(_serialize_groups, edit_share=edit_share), "members string"
    )
    return materialize(
        groups.withColumn("group", monotonically_increasing_id()), "groups"
    )


def _total_size(df: DataFrame, size: Column) -> int:
    return df.agg(F.sum(size)).first()[0] or 0


def _serialize_groups(
    batches: Iterator[pa.RecordBatch], edit_share: float
) -> Iterator[pa.RecordBatch]:
    items = (item for batch in batches for item in zip(*batch.to_pydict().values()))
    for group in _group_pieces(items, edit_share):
        yield pa.record_batch({"members": [group.to_json()]})


def _deserialize_groups(
    batch: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[int, ItemGroup]]:
    for group_id, members in zip(batch["group"], batch["members"]):
        yield group_id.as_py(), ItemGroup.from_json(members.as_py())


def _group_pieces(items: Iterator[tuple], edit_share: float) -> Iterator[ItemGroup]:
    """Split ``(item_id, text, num_chunks)`` items into chunks and group consecutive chunks."""
    group, num_chars = ItemGroup(), 0
    for item_id, text, num_chunks in items:
        item = BenchmarkItem(item_id, text, int(edit_share * len(text)))
        for start, stop in pairwise(
            len(text) * i // num_chunks for i in range(num_chunks + 1)
        ):
            is_full = num_chars >= GROUP_CHARACTERS
            if group.texts and (
                is_full or stop - start > MAX_GROUP_LENGTH_RATIO * len(group.texts[0])
            ):
                yield group
                group, num_chars = ItemGroup(), 0
            if group.items[-1:] != [item]:
                group.items.append(item)
            group.texts.append(text[start:stop])
            group.edits.append(int(edit_share * (stop - start)))
            group.owners.append(len(group.items) - 1)
            num_chars += stop - start
    if group.texts:
        yield group


def _scan(texts: DataFrame, groups: DataFrame) -> DataFrame:
    """Extract candidate excerpts from all texts for all groups."""
    benchmark_bytes = _total_size(groups, octet_length("members"))
    if benchmark_bytes <= BROADCAST_BYTES and groups.count() <= GROUPS_PER_SCAN:
        groups_by_id = dict(_deserialize_groups(groups.toArrow()))
        return texts.mapInArrow(
            partial(_extract_candidate_excerpts, numbered=groups_by_id), _EXCERPT_SCHEMA
        )

    num_tiles = max(
        _total_size(texts, octet_length("text")) // TILE_BYTES + 1,
        estimate_num_partitions(texts),
    )
    # Deduplicate first, since duplicate rows would all hash to one tile and cause skew.
    tiled = texts.withColumn(
        "tile", pmod(xxhash64("doc_id", "text_hash"), lit(num_tiles))
    )
    tiled = tiled.where("text != ''").distinct()
    replicated_groups = groups.withColumn(
        "tile", explode(sequence(lit(0), lit(num_tiles - 1)))
    )
    combined = tiled.unionByName(
        replicated_groups, allowMissingColumns=True
    ).repartition(num_tiles, "tile")
    combined = combined.sortWithinPartitions("tile", asc_nulls_first("group"))
    return combined.mapInArrow(
        partial(_extract_tile_excerpts, at_once=GROUPS_PER_SCAN), _EXCERPT_SCHEMA
    )


def _extract_tile_excerpts(
    batches: Iterator[pa.RecordBatch], at_once: int
) -> Iterator[pa.RecordBatch]:
    """Buffer each tile's texts, which sort first, then scan them ``at_once`` groups at a time."""
    buffered_tile, texts = None, []
    for (tile, is_group), runs in groupby(
        _iter_key_runs(batches, "tile"), itemgetter(0)
    ):
        if not is_group:
            buffered_tile = tile
            texts = [batch.select(["doc_id", "text_hash", "text"]) for _, batch in runs]
        elif tile == buffered_tile:
            pending_groups = (
                entry for _, batch in runs for entry in _deserialize_groups(batch)
            )
            while groups_by_id := dict(islice(pending_groups, at_once)):
                yield from _extract_candidate_excerpts(texts, groups_by_id)


def _iter_key_runs(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Yield ``((key_value, is_group), rows)`` for each run with the same ``key`` and row type."""
    for batch in batches:
        keys = batch[key].to_numpy()
        is_group = batch["members"].is_valid().to_numpy(zero_copy_only=False)
        for start, stop in pairwise(run_bounds(2 * keys + is_group)):
            yield (keys[start], is_group[start]), batch[start:stop]


def _colocate_with_groups(excerpts: DataFrame, groups: DataFrame) -> DataFrame:
    """Repartition so that, in each partition, a group's ``members`` row precedes its excerpts."""
    num_partitions = estimate_num_partitions(excerpts)
    num_salts = ceil(count("*") * num_partitions / max(1, excerpts.count())).alias(
        "parts"
    )
    salt_counts = broadcast_if_small(excerpts.groupBy("group").agg(num_salts), "parts")
    salt = pmod(xxhash64("doc_id", "text_hash"), "parts")
    all_salts = explode(sequence(lit(0), col("parts") - 1))
    salted_excerpts = excerpts.join(salt_counts, "group").withColumn("part", salt)
    replicated_groups = groups.join(salt_counts, "group").withColumn("part", all_salts)
    combined = salted_excerpts.unionByName(replicated_groups, allowMissingColumns=True)
    # Range partitioning gives each task few groups to index and splits skewed groups across tasks.
    combined = combined.repartitionByRange(num_partitions, "group", "part")
    return combined.sortWithinPartitions("group", col("members").isNull())


def _ngram_filter_params(group: ItemGroup) -> tuple[int, int]:
    """Return ``n`` and the minimum number of n-grams a window inside a match shares with its item.

    An edit changes at most ``n`` n-grams. Longer n-grams are more selective, so they are preferred
    as long as enough remain intact.
    """
    for n in range(8, 0, -1):
        min_shared = group.window - n + 1 - max(group.edits) * n
        if min_shared >= group.window / 5:
            break
    return n, min_shared


def _extract_candidate_excerpts(
    batches: Iterable[pa.RecordBatch], numbered: dict[int, ItemGroup]
) -> Iterator[pa.RecordBatch]:
    """Yield runs of candidate windows, with enough surrounding text to verify a match."""
    group_ids = np.array(list(numbered), np.int64)
    groups = list(numbered.values())
    filter_params = [_ngram_filter_params(group) for group in groups]
    window_params = [
        (group.window, group.stride, group.longest_match) for group in groups
    ]
    # Pack the bitmaps of eight groups into each byte table, so one lookup covers all eight.
    tables = np.zeros((-(-len(groups) // 8), 2**SLOT_BITS), np.uint8)
    for group_index, (group, (n, _)) in enumerate(zip(groups, filter_params)):
        tables[group_index // 8, _hash_ngram_slots(code_points(group.texts), n)] |= (
            1 << group_index % 8
        )

    for batch in batches:
        candidates = []
        for start_row, stop_row in slice_texts(batch["text"]):
            texts = normalize_texts(batch["text"][start_row:stop_row].to_pylist())
            slots = {
                n: _hash_ngram_slots(texts, n) for n in {n for n, _ in filter_params}
            }
            cache_key = None
            for group_index, ((n, min_shared), (width, stride, max_match)) in enumerate(
                zip(filter_params, window_params)
            ):
                if cache_key != (group_index // 8, n):
                    cache_key = (group_index // 8, n)
                    group_bits = tables[group_index // 8].take(slots[n])
                hits = np.flatnonzero((group_bits & 1 << group_index % 8) != 0)
                for row, first, last in _find_candidate_ranges(
                    texts, hits, n, min_shared, width
                ):
                    start = max(texts.offsets[row], first - max_match + width)
                    excerpt = as_text(
                        texts.values[
                            start : min(texts.offsets[row + 1], last + max_match)
                        ]
                    )
                    num_windows = (last - first) // stride + 1
                    candidates.append(
                        (
                            start_row + row,
                            group_index,
                            excerpt,
                            first - start,
                            num_windows,
                        )
                    )
        if candidates:
            rows, group_indices, *rest = zip(*candidates)
            columns = [
                *batch.drop_columns("text").take(list(rows)),
                group_ids.take(group_indices),
                *rest,
            ]
            names = ["doc_id", "text_hash", "group", "excerpt", "first", "windows"]
            yield pa.record_batch(dict(zip(names, columns)))


def _hash_ngram_slots(texts: Ragged, n: int) -> np.ndarray:
    return (hash_byte_ngrams(as_symbols(texts.values), n) >> (64 - SLOT_BITS)).view(
        np.int64
    )


def _find_candidate_ranges(
    texts: Ragged, hits: np.ndarray, n: int, min_shared: int, width: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (text index, first start, last start) per run of windows with ``min_shared`` hits or more."""
    if min_shared > 0:
        end_hits = hits[min_shared - 1 :]
        dense = np.flatnonzero(end_hits - hits[: len(end_hits)] <= width - n)
        starts = end_hits[dense] + n - width
        ends = hits[dense]
    else:
        starts = texts.offsets[:-1]
        ends = texts.offsets[1:] - 1
    if len(starts):
        rows = texts.owner_of(ends)
        starts = np.maximum(starts, texts.offsets[rows])
        ends = np.minimum(ends, texts.offsets[rows + 1] - 1 - width)
        starts, stops = merge_spans(starts[starts <= ends], ends[starts <= ends] + 1)
        yield from zip(texts.owner_of(starts), starts, stops - 1)


def _find_verified_matches(
    batches: Iterator[pa.RecordBatch], recall: float
) -> Iterator[pa.RecordBatch]:
    """Yield verified matches. Each group's ``members`` row must precede its excerpts."""
    indexed_group_id = None
    for (group_id, is_group), batch in _iter_key_runs(batches, "group"):
        if group_id != indexed_group_id:
            indexed_group_id, group = next(_deserialize_groups(batch))
            index = CgkIndex(group, recall)
        if not is_group:
            distances = _compute_edit_distances(batch, group, index)
            matched = batch.take(pa.array([row for row, _ in distances], pa.int64()))
            item_ids = [group.items[item].item_id for _, item in distances]
            yield pa.record_batch(
                {
                    "doc_id": matched["doc_id"],
                    "text_hash": matched["text_hash"],
                    "item_id": pa.array(item_ids, pa.int64()),
                    "distance": pa.array(distances.values(), pa.int32()),
                }
            )


def _compute_edit_distances(
    batch: pa.RecordBatch, group: ItemGroup, index: CgkIndex
) -> dict[tuple[int, int], int]:
    """Return the edit distance of each colliding (excerpt, item) pair within the item's limit."""
    excerpts = batch["excerpt"].to_pylist()
    width = group.window
    max_match = group.longest_match
    texts = code_points(excerpts)
    counts = batch["windows"].to_numpy()
    window_rows = np.repeat(np.arange(len(batch)), counts)
    starts = ranges(batch["first"].to_numpy(), counts, group.stride)
    symbols = as_symbols(texts.values)
    positions = texts.offsets[window_rows] + starts
    windows = np.lib.stride_tricks.sliding_window_view(symbols, width)
    collisions = defaultdict(list)
    chunk_to_item = np.array(group.owners)
    for offset in range(0, len(positions), BLOCK_WINDOWS):
        # Repetitive text has many identical windows, so deduplicate them before embedding.
        block = windows[positions[offset : offset + BLOCK_WINDOWS]]
        window_bytes = block.view(f"V{width}").ravel()
        _, first_indices, inverse = np.unique(
            window_bytes, return_index=True, return_inverse=True
        )
        hits, chunks = index.candidates(block[first_indices])
        bounds = np.searchsorted(hits, (inverse, inverse + 1))
        hits = offset + np.repeat(np.arange(len(block)), bounds[1] - bounds[0])
        items = chunk_to_item[chunks[ranges(bounds[0], bounds[1] - bounds[0])]]
        for row, item, start in zip(
            window_rows[hits].tolist(), items.tolist(), starts[hits].tolist()
        ):
            collisions[row, item].append(start)

    distances = {}
    for (row, item), hit_starts in collisions.items():
        spans = merge_spans(
            np.maximum(np.subtract(hit_starts, max_match), 0),
            np.add(hit_starts, 2 * max_match),
        )
        substrings = (
            excerpts[row][span_start:span_stop] for span_start, span_stop in zip(*spans)
        )
        distance = min(
            substring_edit_distance(group.items[item].text, substring)
            for substring in substrings
        )
        if distance <= group.items[item].edits:
            distances[row, item] = distance
    return distances
