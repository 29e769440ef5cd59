"""Tests for vector search, using brute-force scoring as the reference."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tallyboard import read_table
from tallyboard.llm import neighbours, queries
from tests.helpers import assert_rows, table
from tests.llm.corpus import with_colliding_columns

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(vectors: np.ndarray, k: int) -> list[tuple]:
    """Return the exact top-k neighbours of every 20th vector by inner product."""
    top_k = []
    for query_id in range(0, len(vectors), 20):
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1].tolist()
        ranked = sorted(
            set(range(len(vectors))) - {query_id}, key=lambda key: (-scores[key], key)
        )
        top_k += [
            (query_id, rank, key, scores[key]) for rank, key in enumerate(ranked[:k], 1)
        ]
    return top_k


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    """Return the fraction of true neighbours retrieved with exactly matching scores."""
    retrieved, relevant = (
        {(row[0], *row[2:]) for row in rows} for rows in (actual, expected)
    )
    return len(retrieved & relevant) / len(relevant)


def generate_clustered_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(12, 24))[rng.integers(12, size=count)]
    vectors += 0.15 * rng.normal(size=vectors.shape)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_search_handles_varying_norms_and_ties_across_shards_and_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "SHARD_COMPONENTS", 2**15)
    monkeypatch.setattr(neighbours, "BLOCK_COMPONENTS", 2**11)
    vectors = generate_clustered_vectors(3000) * np.linspace(0.8, 1, 3000)[:, None]
    vectors[::3] = vectors[-1]
    vectors_df = table(spark, EMBEDDING_SCHEMA, enumerate(vectors.tolist()))
    index = neighbours.build_index(vectors_df)
    query_df = vectors_df.where("vec_id % 20 = 0")
    expected = brute_force_neighbours(vectors, 10)
    assert_rows(
        neighbours.find_nearest_neighbours(index, query_df, 10, confidence=1), expected
    )
    assert (
        recall(
            neighbours.find_nearest_neighbours(index, query_df, 10).collect(), expected
        )
        >= 0.95
    )


def test_early_stopping_skips_leaves_of_other_clusters():
    vectors = generate_clustered_vectors(4096)
    keys = {"width": [24] * 4096, "shard": [0] * 4096, "id": range(4096)}
    shard = pa.table({**keys, "vector": vectors.tolist()})
    leaves = neighbours._build_leaf_table(shard)
    # Inflate the scores of leaves outside the query's cluster so they rank first if scanned.
    leaf_vectors = [
        np.reshape(leaf, (-1, 24)) for leaf in leaves["vectors"].to_pylist()
    ]
    boosted = [
        leaf + 9 * vectors[0] * ((leaf @ vectors[0]).max() < 0) for leaf in leaf_vectors
    ]
    leaves = leaves.drop_columns("vectors").append_column(
        "vectors", [list(map(np.ravel, boosted))]
    )
    quantile = neighbours.chi_square_quantile(0.95, neighbours.NUM_PROJECTIONS)
    assert quantile == pytest.approx(15.507, abs=0.001)
    assert (
        max(
            neighbours._search_shard(leaves, shard[:1], 5, quantile)[
                "score"
            ].to_pylist()
        )
        <= 1
    )
    assert (
        max(
            neighbours._search_shard(leaves, shard[:1], 5, math.inf)[
                "score"
            ].to_pylist()
        )
        > 1
    )


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    valid_rows = [
        (10, [1.0, 0.0]),
        (10, [1.0, 0.0]),
        (11, [-2.0, 5.0]),
        (12, [-2.0, 1.0]),
    ]
    rows = [*enumerate(invalid_vectors), *valid_rows, (None, [1.0, 1.0]), (13, [1.0])]
    vectors_df = with_colliding_columns(table(spark, EMBEDDING_SCHEMA, rows))
    result_df = neighbours.find_nearest_neighbours(
        neighbours.build_index(vectors_df), vectors_df.where("vec_id != 11")
    )
    assert_rows(
        result_df,
        [(10, 1, 11, -2.0), (10, 2, 12, -2.0), (12, 1, 11, 9.0), (12, 2, 10, -2.0)],
    )
    empty_df = table(spark, EMBEDDING_SCHEMA)
    assert neighbours.find_nearest_neighbours(
        neighbours.build_index(empty_df), vectors_df
    ).isEmpty()


def test_recall_on_sample_tables(spark, samples):
    rows = (
        read_table(spark, samples / "sf0.1", "embeddings").orderBy("vec_id").collect()
    )
    expected = brute_force_neighbours(np.array([row.embedding for row in rows]), 20)
    actual = queries.nearest_embeddings(spark, samples / "sf0.1").collect()
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.95
