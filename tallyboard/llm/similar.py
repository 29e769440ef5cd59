"""Similarity self-join of documents on the Jaccard similarity of their word n-gram sets.

Implements the chosen-path join (CPSJoin) of Christiani, Pagh and Sivertsen, "Scalable and robust
set similarity join" (ICDE 2018). Each run starts with all sets in one bucket and splits it on
sampled tokens, so sets that share a token stay together. Large buckets are split recursively and
small ones are compared by brute force. Runs are repeated until a pair at the threshold is found
with the target recall.

Identical sets are deduplicated first. Pairs exist only as in-memory matrices within a task, which
emits each set's match count and the minimum set id of its local connected component.
"""

import hashlib
import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    first,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    signum,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tallyboard.llm.arrays import (
    Ragged,
    distinct,
    mix64,
    intersection_sizes,
    run_bounds,
)
from tallyboard.llm.batches import (
    document_key,
    repartition_and_sort,
    broadcast_if_small,
    map_texts,
    to_struct_array,
    rebatch_by_key,
)
from tallyboard.llm.characters import CHAR_CLASSES, code_points, split_words
from tallyboard.operators.components import connected_components
from tallyboard.operators.joins import join_on_keys
from tallyboard.sources.scratch import materialize

# Default join options.
THRESHOLD = 0.8
SHINGLE_SIZE = 5
RECALL = 0.9999
SMALL_BUCKET_SIZE = 256

# Number of MinHash functions. Each bucket split uses one of them.
NUM_HASHES = 128

# Bits per MinHash value in the sketch used to filter candidates before fetching their shingles.
SKETCH_BITS = 4

# Buckets are compared in blocks of about this many sets or tokens, whichever limit is hit first.
BLOCK_SETS = 512
BLOCK_TOKENS = 2**19

# Bucket depth assumed when planning the initial runs. More runs are added if buckets go deeper.
USUAL_DEPTH = 5

_SIGNATURE_SCHEMA = "fingerprint binary, size int, minima array<int>, sketch binary"


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    *,
    words: int = SHINGLE_SIZE,
    recall: float = RECALL,
    small_bucket: int = SMALL_BUCKET_SIZE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Args:
        words: Number of words per shingle. Text is lowercased and split on whitespace; a text with
            fewer words yields a single shingle.
        recall: Minimum probability of finding any given matching pair. There are no false
            positives.
        small_bucket: Size above which a bucket is split again. It doubles at each level, so
            splitting terminates even for a group of near-duplicates that no token separates.

    Returns:
        One row per input row with the id, ``class_id`` (the minimum id in its connected component)
        and ``n_links`` (the number of other rows it matches, including exact duplicates).

    Null texts and texts with no words form singleton clusters, and texts are never truncated.
    Repeated rows count as duplicates of each other. Different texts with the same integer id are
    clustered independently, though their clusters may then share a ``class_id``. Rows with a null
    id are excluded from matching and get a null ``class_id``. Other columns are ignored.
    """
    clusters = _assign_clusters(
        docs, id_col, text_col, threshold, words, recall, small_bucket
    )
    return clusters.select(
        col("document.doc_id").alias(id_col),
        col("leader.doc_id").alias("class_id"),
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **options
) -> DataFrame:
    """Keep the row with the minimum id in each :func:`cluster_near_duplicates` cluster.

    All columns are preserved. If that id has several texts in the cluster, the lowest CRC-32 breaks
    the tie. Rows with a null id and documents with no words are always kept.
    """
    matched = _assign_clusters(docs, id_col, text_col, **options).where("n_links > 0")
    counts = matched.groupBy("document", "leader").count()
    duplicates = materialize(counts.where("document != leader or count > 1"), "surplus")
    duplicate_keys = broadcast_if_small(duplicates.select("document"), "taken")
    repeated_leaders = broadcast_if_small(
        duplicates.where("document = leader").select("document"), "repeated"
    )
    rows = docs.select(struct(*document_key(id_col, text_col)), struct("*"))
    rows = rows.toDF("document", "row")
    deduped_leaders = rows.join(repeated_leaders, "document", "semi").dropDuplicates(
        ["document"]
    )
    return (
        rows.join(duplicate_keys, "document", "anti")
        .union(deduped_leaders)
        .select("row.*")
    )


def _assign_clusters(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    threshold: float = THRESHOLD,
    words: int = SHINGLE_SIZE,
    recall: float = RECALL,
    small_bucket: int = SMALL_BUCKET_SIZE,
) -> DataFrame:
    """Return each row's ``document`` key, its cluster's minimum key (``leader``) and match count."""
    if not (0 < threshold <= 1 and 0 < recall < 1 and words >= 1 and small_bucket >= 1):
        raise ValueError("need 0 < threshold <= 1, 0 < recall < 1, and positive sizes")
    texts = docs.select(struct(*document_key(id_col, text_col)), text_col)
    texts = texts.toDF("document", "text")
    signature = map_texts(
        partial(_compute_signatures, words=words),
        _SIGNATURE_SCHEMA,
        "text",
        limit=2**18,
    )
    signature = when(
        col("document.doc_id").isNotNull() & (signature["size"] > 0), signature
    )
    rows = texts.select("document", signature.alias("summary")).select(
        "document", "summary.*"
    )
    rows = materialize(rows, "summaries")
    sets = (
        rows.where("size > 0")
        .groupBy("fingerprint")
        .agg(
            F.min("document").alias("original"),
            F.count("*").alias("copies"),
            *(first(name).alias(name) for name in ("size", "minima", "sketch")),
        )
    )
    # Materialize the generated ids immediately so they stay stable if a later task is retried.
    sets = materialize(sets.withColumn("set_id", monotonically_increasing_id()), "sets")

    tiles = _assign_tiles(
        _assign_leaf_buckets(sets, threshold, recall, small_bucket), sets
    )
    sketch_filter = partial(
        _filter_by_sketch, least_agreement=_min_sketch_agreement(threshold, recall)
    )
    candidates = repartition_and_sort(tiles, "tile").mapInArrow(
        sketch_filter, tiles.drop("sketch").schema
    )
    candidates = materialize(candidates, "screened")
    candidate_sets = sets.join(candidates.select("set_id").distinct(), "set_id", "semi")
    with_shingles = join_on_keys(
        candidates, _recompute_shingles(candidate_sets, texts, words), ["set_id"]
    )
    matches = repartition_and_sort(with_shingles, "tile").mapInArrow(
        partial(_verify_candidates, threshold=threshold),
        "set_id long, root long, links long",
    )

    clusters = sets.select("fingerprint", "set_id", "original", "copies").join(
        _build_clusters(matches, sets), "set_id", "left"
    )
    joined = join_on_keys(
        rows.select("document", "fingerprint"), clusters, ["fingerprint"], "left"
    )
    return joined.select(
        "document",
        coalesce("leader", "original", "document").alias("leader"),
        (zeroifnull(col("copies") - 1) + zeroifnull("links")).alias("n_links"),
    )


def runs_needed(threshold: float, recall: float, depth: int) -> int:
    """Return the number of runs needed to reach ``recall`` for pairs at the threshold and depth."""
    agreement = np.arange(NUM_HASHES + 1) / NUM_HASHES
    frac_part, int_part = math.modf(1 / threshold)
    survival_prob = np.ones(NUM_HASHES + 1)
    for _ in range(depth):
        miss_prob = 1 - agreement * survival_prob
        survival_prob = 1 - miss_prob**int_part * (
            1 - frac_part + frac_part * miss_prob
        )
    survival_prob[: _min_sketch_agreement(threshold, recall)] = 0
    agreement_probs = _agreement_probabilities(threshold)
    runs = 1
    while agreement_probs @ (1 - survival_prob) ** runs > 1 - recall:
        runs += 1
    return runs


def _agreement_probabilities(threshold: float) -> np.ndarray:
    """Return the binomial PMF of the number of equal MinHash values for a pair at the threshold."""
    num_equal = np.arange(NUM_HASHES + 1)
    coefficients = np.array(
        [math.comb(NUM_HASHES, k) for k in range(NUM_HASHES + 1)], float
    )
    return (
        coefficients
        * threshold**num_equal
        * (1 - threshold) ** (NUM_HASHES - num_equal)
    )


def _min_sketch_agreement(threshold: float, recall: float) -> int:
    """Return the sketch agreement cutoff that uses at most 1% of the false-negative budget."""
    cutoff = int(
        np.searchsorted(
            np.cumsum(_agreement_probabilities(threshold)), (1 - recall) / 100
        )
    )
    if not cutoff:
        raise ValueError(
            f"a threshold of {threshold} is too low for a recall of {recall}"
        )
    return cutoff


def _assign_leaf_buckets(
    sets: DataFrame, threshold: float, recall: float, small_bucket: int
) -> DataFrame:
    """Return one row per ``set_id`` and leaf ``bucket`` that it shares with another set."""
    leaves = []
    completed_runs = 0
    max_depth = USUAL_DEPTH
    sets = sets.select("set_id", "size", "minima")
    while completed_runs < (required_runs := runs_needed(threshold, recall, max_depth)):
        members = sets.withColumn(
            "buckets", sequence(lit(completed_runs), lit(required_runs - 1))
        )
        completed_runs, depth = required_runs, 0
        while True:
            children = _split_buckets(members, threshold)
            is_small = col("sets") <= small_bucket * 2**depth
            leaves.append(children.where(is_small))
            oversized = children.where(~is_small)
            depth = depth + 1
            if oversized.isEmpty():
                break
            buckets = oversized.groupBy("set_id").agg(
                collect_list("bucket").alias("buckets")
            )
            members = materialize(
                members.drop("buckets").join(buckets, "set_id"), "members"
            )
        max_depth = max(max_depth, depth)
    return reduce(DataFrame.union, leaves)


def _split_buckets(members: DataFrame, threshold: float) -> DataFrame:
    """Split each bucket on an average of ``1 / threshold`` MinHashes and drop singleton buckets."""
    uniform_hash = pmod(xxhash64("bucket"), lit(2**20)) / 2**20
    branches = sequence(lit(1), floor(uniform_hash + 1 / threshold).cast("int"))
    minhash = get(
        "minima", pmod(xxhash64("bucket", "branch"), lit(NUM_HASHES)).cast("int")
    )
    children = (
        members.withColumn("bucket", explode("buckets"))
        .withColumn("branch", explode(branches))
        .select("set_id", "size", xxhash64("bucket", "branch", minhash).alias("bucket"))
    )
    num_blocks = ceil(greatest(F.count("*") / BLOCK_SETS, F.sum("size") / BLOCK_TOKENS))
    sizes = children.groupBy("bucket").agg(
        F.count("*").alias("sets"), num_blocks.alias("blocks")
    )
    shared_buckets = join_on_keys(
        children.drop("size"), sizes.where("sets > 1"), ["bucket"]
    )
    return materialize(shared_buckets, "buckets")


def _assign_tiles(leaves: DataFrame, sets: DataFrame) -> DataFrame:
    """Return one row per set and ``tile``, where a tile is one block or block pair of a bucket.

    Two rows in a tile are compared only if their ``side`` values sum to 0 and they have no
    ``earlier`` bucket in common, so each pair is counted once even if it shares several buckets.
    """
    set_buckets = leaves.groupBy("set_id").agg(
        collect_list(struct("bucket", "blocks")).alias("own")
    )
    block = pmod(xxhash64("set_id"), "blocks")
    other_block = col("other")
    return (
        sets.join(set_buckets, "set_id")
        .select(
            "set_id",
            "copies",
            "sketch",
            col("own.bucket").alias("buckets"),
            inline("own"),
        )
        .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .select(
            xxhash64(
                "bucket", least(block, other_block), greatest(block, other_block)
            ).alias("tile"),
            signum(block - other_block).cast("byte").alias("side"),
            F.filter("buckets", lambda x: x < col("bucket")).alias("earlier"),
            "set_id",
            "copies",
            "sketch",
        )
    )


def _recompute_shingles(
    candidate_sets: DataFrame, texts: DataFrame, words: int
) -> DataFrame:
    """Recompute ``shingles`` per candidate ``set_id``, which is cheaper than storing them all."""
    keys = broadcast_if_small(
        candidate_sets.select(col("original").alias("document"), "set_id"), "wanted"
    )
    candidate_texts = texts.join(keys, "document").dropDuplicates(["set_id"])
    shingles = map_texts(
        lambda batch: _hash_shingles(batch, words).to_arrow(), "array<long>", "text"
    )
    return candidate_texts.select("set_id", shingles.alias("shingles"))


def _build_clusters(matches: DataFrame, sets: DataFrame) -> DataFrame:
    """Merge per-tile components that share a set; return ``leader`` and ``links`` per matched set."""
    aggs = F.sum("links").alias("links"), F.min("root").alias("node")
    matched = matches.groupBy("set_id").agg(*aggs, collect_set("root").alias("roots"))
    matched = materialize(
        matched.join(sets.select("set_id", "original"), "set_id"), "linked"
    )
    edges = matched.select(col("node").alias("a"), explode("roots").alias("b")).where(
        "a != b"
    )
    joined = join_on_keys(
        matched.drop("roots"), connected_components(edges), ["node"], "left"
    )
    joined = joined.withColumn("component", coalesce("component", "node"))
    leaders = joined.groupBy("component").agg(F.min("original").alias("leader"))
    return join_on_keys(joined, leaders, ["component"]).select(
        "set_id", "leader", "links"
    )


def _hash_shingles(texts: list[str], words: int) -> Ragged:
    """Return the sorted, distinct 64-bit shingle hashes of each text."""
    codes, offsets = code_points([f"{text.lower()} " for text in texts])
    tokenized = split_words(codes, CHAR_CLASSES.take(codes))
    doc_words = Ragged(tokenized.hashes, np.searchsorted(tokenized.starts, offsets))
    # Zero-pad each text so that one shorter than the shingle size still yields a shingle.
    padded = np.insert(tokenized.hashes, np.repeat(doc_words.offsets[1:], words), 0)
    shingles = np.zeros(len(padded) - words + 1, np.uint64)
    for shift in range(words):
        shingles = mix64(shingles + padded[shift : shift + len(shingles)])
    starts = doc_words.offsets[:-1] + words * np.arange(doc_words.size)
    counts = np.maximum(doc_words.lengths - words + 1, doc_words.lengths > 0)
    sets = [
        distinct(shingles[start : start + count])
        for start, count in zip(starts, counts)
    ]
    return Ragged.of_lengths(
        np.concatenate(sets).view(np.int64), [len(hashes) for hashes in sets]
    )


def _compute_signatures(texts: list[str], words: int) -> pa.StructArray:
    """Compute each shingle set's fingerprint, size, MinHash signature and b-bit MinHash sketch."""
    sets = _hash_shingles(texts, words)
    tokens = sets.values.astype(np.uint32)
    non_empty = sets.lengths > 0
    factors = mix64(np.arange(1, NUM_HASHES + 1, dtype=np.uint64)).astype(np.uint32) | 1
    starts = sets.offsets[:-1][non_empty]
    minhashes = np.zeros((sets.size, NUM_HASHES), np.uint32)
    minhashes[non_empty] = np.transpose(
        [np.minimum.reduceat(tokens * factor, starts) for factor in factors]
    )
    bit_planes = (
        minhashes[:, None, :] >> np.arange(SKETCH_BITS, dtype=np.uint32)[:, None] & 1
    )
    return to_struct_array(
        fingerprint=[
            hashlib.blake2b(sets.values[start:stop], digest_size=16).digest()
            for start, stop in pairwise(sets.offsets)
        ],
        size=sets.lengths.astype(np.int32),
        minima=Ragged.of_lengths(
            minhashes.view(np.int32).ravel(), [NUM_HASHES] * sets.size
        ).to_arrow(),
        sketch=[packed.tobytes() for packed in np.packbits(bit_planes, axis=2)],
    )


def _tile_pair_mask(sides: np.ndarray, earlier_buckets: Ragged) -> np.ndarray:
    """Return a mask of the row pairs to compare in this tile and no other."""
    mask = (sides[:, None] + sides == 0) & (
        intersection_sizes(earlier_buckets, earlier_buckets) == 0
    )
    np.fill_diagonal(mask, False)
    return mask


def _filter_by_sketch(
    batches: Iterator[pa.RecordBatch], least_agreement: int
) -> Iterator[pa.RecordBatch]:
    """Keep rows in at least one candidate pair whose sketches meet the agreement cutoff."""
    for batch in rebatch_by_key(batches, "tile"):
        sides = batch["side"].to_numpy()
        earlier_buckets = Ragged.of_lists(batch["earlier"])
        sketches = Ragged.of_bytes(batch["sketch"]).values.view(np.uint64)
        sketches = (
            sketches.reshape(len(batch), SKETCH_BITS, -1).transpose(1, 2, 0).copy()
        )
        is_candidate = np.zeros(len(batch), bool)
        for start, stop in pairwise(run_bounds(batch["tile"].to_numpy()).tolist()):
            bit_planes = sketches[:, :, start:stop]
            diff_bits = reduce(
                np.bitwise_or,
                (plane[:, None] ^ plane[:, :, None] for plane in bit_planes),
            )
            hamming_distance = np.bitwise_count(diff_bits).sum(axis=0, dtype=np.uint8)
            is_similar = hamming_distance <= NUM_HASHES - least_agreement
            if np.count_nonzero(is_similar) > stop - start:
                is_similar &= _tile_pair_mask(
                    sides[start:stop], earlier_buckets.part(start, stop)
                )
                is_candidate[start:stop] = is_similar.any(axis=1)
        yield batch.drop_columns("sketch").filter(is_candidate)


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    """Check exact Jaccard similarity; yield each matched set's per-tile match count and root."""
    for batch in rebatch_by_key(batches, "tile"):
        sides, ids, copies = (
            batch[name].to_numpy() for name in ("side", "set_id", "copies")
        )
        earlier_buckets = Ragged.of_lists(batch["earlier"])
        shingles = Ragged.of_lists(batch["shingles"])
        roots = ids.copy()
        match_counts = np.zeros_like(copies)
        for start, stop in pairwise(run_bounds(batch["tile"].to_numpy()).tolist()):
            sets = shingles.part(start, stop)
            overlap = intersection_sizes(sets, sets)
            adjacency = (
                overlap / (sets.lengths[:, None] + sets.lengths - overlap) >= threshold
            )
            adjacency &= _tile_pair_mask(
                sides[start:stop], earlier_buckets.part(start, stop)
            )
            match_counts[start:stop] = adjacency @ copies[start:stop]
            roots[start:stop] = _connected_components(adjacency, ids[start:stop])
        yield pa.record_batch(
            {"set_id": ids, "root": roots, "links": match_counts}
        ).filter(match_counts > 0)


def _connected_components(adjacency: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Label each row of an adjacency matrix with the minimum id in its connected component."""
    roots = ids.copy()
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        root = ids[unvisited].min()
        frontier = ids == root
        while frontier.any():
            roots[frontier], unvisited[frontier] = root, False
            frontier = adjacency[frontier].any(axis=0) & unvisited
    return roots
