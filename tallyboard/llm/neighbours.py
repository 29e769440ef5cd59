"""Approximate maximum inner product search (MIPS).

An extra coordinate maps all vectors onto a sphere, where a larger inner product means a smaller
distance. A few Gaussian random projections preserve squared distances up to a chi-square factor,
and a kd-tree indexes the projected points. Each query scores candidates from the nearest leaf
outwards, and stops early once a better vector is unlikely to project that far. See Sun, Wang, Qin,
Zhang and Lin, "SRS: solving c-approximate nearest neighbor queries with a tiny index" (PVLDB 2014).

The index is partitioned into shards and the queries into blocks to bound the input of each task.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    greatest,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from tallyboard.llm.arrays import Ragged, ranges, run_bounds
from tallyboard.llm.batches import estimate_num_partitions
from tallyboard.sources.scratch import materialize

NUM_PROJECTIONS = 8
LEAF_SIZE = 64

# Target number of vector components per index shard and per query block.
SHARD_COMPONENTS = 2**19
BLOCK_COMPONENTS = 2**17

# Minimum dimension assumed when sizing shards and blocks, so their row counts are bounded too.
MIN_COMPONENTS = 32

# Upper bound on the rounding error in a normalised score or distance.
TOLERANCE = 1e-9

_LEAF_SCHEMA = (
    "width int, shard int, radius double, low array<double>, high array<double>, "
    "ids array<long>, vectors array<double>"
)


def build_index(
    vectors: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Build a kd-tree per shard of ``vectors`` and return the leaves as a table that can be saved.

    Rows with a null id are dropped, as are vectors that are null, all zero, or contain a null or
    non-finite component. Rows are deduplicated by integer id, keeping the lexicographically largest
    vector. Other columns are ignored.
    """
    sharded = _partition_vectors(vectors, id_col, vector_col, "shard", SHARD_COMPONENTS)
    return materialize(
        sharded.groupBy("width", "shard").applyInArrow(_build_leaf_table, _LEAF_SCHEMA),
        "index",
    )


def find_nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    k: int = 20,
    *,
    confidence: float = 0.95,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return the top ``k`` matches per query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Args:
        confidence: Minimum probability of finding each true neighbour. A value of 1 makes the
            search exhaustive, which is useful for measuring recall.

    The score is the exact inner product in double precision, and ties go to the smaller id. A query
    is compared with vectors of the same dimension, excluding the one with its own id; if there are
    fewer than ``k``, all are returned. Queries are filtered and deduplicated as in
    :func:`build_index`.
    """
    if k < 1 or not 0 < confidence <= 1:
        raise ValueError("need k >= 1 and 0 < confidence <= 1")
    query_blocks = _partition_vectors(
        queries, id_col, vector_col, "block", BLOCK_COMPONENTS
    )
    chi2_quantile = chi_square_quantile(confidence, NUM_PROJECTIONS)
    candidates = (
        _replicate_and_group(index, query_blocks, "block")
        .cogroup(_replicate_and_group(query_blocks, index, "shard"))
        .applyInArrow(
            lambda leaves, block: _search_shard(leaves, block, k, chi2_quantile),
            "query_id long, vec_id long, score double",
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute a chi-square quantile by bisection. The degrees of freedom ``dof`` must be even."""
    if probability == 1:
        return math.inf
    low, high = 0.0, 100.0 + 10 * dof
    while high - low > TOLERANCE:
        mid = (low + high) / 2
        terms = (
            (mid / 2) ** order / math.factorial(order) for order in range(dof // 2)
        )
        is_too_low = 1 - math.exp(-mid / 2) * sum(terms) < probability
        low, high = (mid, high) if is_too_low else (low, mid)
    return high


def _partition_vectors(
    df: DataFrame, id_col: str, vector_col: str, partition_col: str, target_size: int
) -> DataFrame:
    """Filter, deduplicate and hash-partition vectors by id within each ``width``.

    Each partition holds about ``target_size`` vector components.
    """
    vector = col(vector_col).cast("array<double>")
    is_finite = forall(vector, lambda component: F.abs(component) < math.inf)
    valid = df.where(isnotnull(id_col) & is_finite & exists(vector, lambda x: x != 0))
    deduplicated = (
        valid.groupBy(col(id_col).cast("long")).agg(F.max(vector)).toDF("id", "vector")
    )
    vectors = materialize(deduplicated.withColumn("width", size("vector")), "vectors")
    n_partitions = ceil(
        count("*") * greatest("width", lit(MIN_COMPONENTS)) / target_size
    )
    partition_counts = vectors.groupBy("width").agg(n_partitions.alias("parts"))
    partition_id = pmod(xxhash64("id"), "parts").cast("int").alias(partition_col)
    return vectors.join(broadcast(partition_counts), "width").select(
        "width", partition_id, "id", "vector"
    )


def _replicate_and_group(
    df: DataFrame, other: DataFrame, partition_col: str
) -> GroupedData:
    """Replicate rows to each same-width partition of ``other``; group by width, shard and block."""
    max_ids = other.groupBy(col("width").alias("of_width")).agg(
        F.max(partition_col).alias("last")
    )
    replicated = df.join(broadcast(max_ids), col("width") == col("of_width"))
    replicated = replicated.withColumn(partition_col, explode(sequence(lit(0), "last")))
    keys = "width", "shard", "block"
    return (
        replicated.drop("of_width", "last")
        .repartition(estimate_num_partitions(df), *keys)
        .groupBy(*keys)
    )


def _to_matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().reshape(-1, width)


def _project_points(points: np.ndarray) -> np.ndarray:
    """Lift points from the unit ball onto the unit sphere and apply the random projection."""
    extra_coord = np.sqrt(np.maximum(1 - (points**2).sum(axis=1), 0))
    projection = np.random.default_rng(0).standard_normal(
        (points.shape[1] + 1, NUM_PROJECTIONS)
    )
    return np.column_stack((points, extra_coord)) @ projection


def _norms(vectors: np.ndarray) -> np.ndarray:
    max_abs = np.abs(vectors).max(axis=1)
    return max_abs * np.linalg.norm(vectors / max_abs[:, None], axis=1)


def _kd_leaves(points: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
    """Yield each leaf's row indices, splitting nodes at the median of the highest-variance axis."""
    if len(rows) <= LEAF_SIZE:
        yield rows
        return
    axis_values = points[rows, points[rows].var(axis=0).argmax()]
    for half in np.array_split(rows[np.argsort(axis_values, kind="stable")], 2):
        yield from _kd_leaves(points, half)


def _build_leaf_table(shard: pa.Table) -> pa.Table:
    """Build a shard's kd-tree and return each leaf's bounding box, ids and original vectors."""
    shard, width = shard.sort_by("id"), shard["width"][0].as_py()
    vectors = _to_matrix(shard["vector"], width)
    radius = _norms(vectors).max()
    points = _project_points(vectors / radius)
    leaves = list(_kd_leaves(points, np.arange(len(points))))
    order, offsets = Ragged.of_lengths(
        np.concatenate(leaves), [len(rows) for rows in leaves]
    )
    return pa.table(
        {
            "width": shard["width"][: len(leaves)],
            "shard": shard["shard"][: len(leaves)],
            "radius": np.full(len(leaves), radius),
            "low": [points[rows].min(axis=0) for rows in leaves],
            "high": [points[rows].max(axis=0) for rows in leaves],
            "ids": Ragged(shard["id"].to_numpy()[order], offsets).to_arrow(),
            "vectors": Ragged(vectors[order].ravel(), offsets * width).to_arrow(),
        }
    )


class _TopK:
    """Tracks the running top ``k`` matches for each query in a block."""

    def __init__(self, n_queries: int, k: int):
        self.k = k
        self.floors = np.full(n_queries, -np.inf)
        self.rows = np.empty(0, np.int64)
        self.ids = np.empty(0, np.int64)
        self.scores = np.empty(0)

    def offer(
        self, candidates: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    ) -> None:
        rows, ids, scores = map(
            np.concatenate, zip((self.rows, self.ids, self.scores), *candidates)
        )
        order = np.lexsort((ids, -scores, rows))
        bounds = run_bounds(rows[order])
        top_idx = order[ranges(bounds[:-1], np.minimum(np.diff(bounds), self.k))]
        self.rows, self.ids, self.scores = rows[top_idx], ids[top_idx], scores[top_idx]
        kth_idx = order[bounds[:-1][np.diff(bounds) >= self.k] + self.k - 1]
        self.floors[rows[kth_idx]] = scores[kth_idx]


def _search_shard(
    leaves: pa.Table, block: pa.Table, k: int, chi2_quantile: float
) -> pa.Table:
    """Return the top ``k`` matches in one shard for each query in a block."""
    top_k = _TopK(len(block), k)
    query_ids = block["id"].to_numpy()
    if len(leaves) and len(block):
        queries = _to_matrix(block["vector"], block["width"][0].as_py())
        _scan_leaves_by_distance(leaves, query_ids, queries, top_k, chi2_quantile)
    return pa.table(
        {"query_id": query_ids[top_k.rows], "vec_id": top_k.ids, "score": top_k.scores}
    )


def _scan_leaves_by_distance(
    leaves: pa.Table,
    query_ids: np.ndarray,
    queries: np.ndarray,
    top_k: _TopK,
    chi2_quantile: float,
) -> None:
    """Scan leaves in order of projected distance from each query, in batches of increasing size."""
    ids = Ragged.of_lists(leaves["ids"].combine_chunks())
    vectors = _to_matrix(leaves["vectors"], queries.shape[1])
    norms = _norms(queries)
    scales = leaves["radius"][0].as_py() * norms
    points = _project_points(queries / norms[:, None])[:, None]
    low, high = (_to_matrix(leaves[name], NUM_PROJECTIONS) for name in ("low", "high"))
    distances = ((points - points.clip(low, high)) ** 2).sum(axis=2)
    first_ids = np.broadcast_to(ids.values[ids.offsets[:-1]], distances.shape)
    leaf_ranks = np.lexsort((first_ids, distances)).argsort(axis=1)

    def score_leaf(
        query_idx: np.ndarray, leaf: slice
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        # A matrix product may round equal scores differently, so use it only as a prefilter and
        # sum the final scores in a fixed order.
        is_not_self = query_ids[query_idx, None] != ids.values[leaf]
        approx_scores = queries[query_idx] @ vectors[leaf].T
        thresholds = top_k.floors[query_idx] - TOLERANCE * scales[query_idx]
        rows, cols = np.nonzero(is_not_self & (approx_scores >= thresholds[:, None]))
        scores = np.cumsum(queries[query_idx[rows]] * vectors[leaf][cols], axis=1)[
            :, -1
        ].copy()
        return query_idx[rows], ids.values[leaf][cols], scores

    n_scanned = 0
    while True:
        batch_size = min(max(n_scanned, 1), 16)
        in_range = (
            distances
            <= chi2_quantile * (2 - 2 * top_k.floors / scales + TOLERANCE)[:, None]
        )
        to_scan = (
            in_range & (leaf_ranks >= n_scanned) & (leaf_ranks < n_scanned + batch_size)
        )
        if not to_scan.any():
            return
        top_k.offer(
            [
                score_leaf(
                    np.flatnonzero(to_scan[:, leaf]),
                    slice(*ids.offsets[leaf : leaf + 2]),
                )
                for leaf in np.flatnonzero(to_scan.any(axis=0))
            ]
        )
        n_scanned += batch_size
