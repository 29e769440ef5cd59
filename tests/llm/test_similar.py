"""Tests for the Chosen Path similarity join, using all-pairs comparison as the reference."""

import random
import zlib

import pytest

from tallyboard import read_table
from tallyboard.llm import queries, similar
from tests.helpers import assert_rows, settings, table
from tests.llm.corpus import (
    documents,
    create_edge_case_documents,
    generate_sentence,
    with_colliding_columns,
)


def brute_force_near_duplicates(
    rows: list[tuple], threshold: float = 0.8
) -> list[tuple]:
    shingles = {}
    for key, text in rows:
        words = text.lower().split()
        shingles[key] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}
    adjacency = {
        key: [
            other_key
            for other_key, b in shingles.items()
            if len(a & b) / len(a | b) >= threshold
        ]
        for key, a in shingles.items()
    }
    cluster_ids = {}
    for root in sorted(shingles):
        stack = [root]
        while stack:
            if (key := stack.pop()) not in cluster_ids:
                cluster_ids[key] = root
                stack += adjacency[key]
    return [(key, cluster_ids[key], len(adjacency[key]) - 1) for key in shingles]


def generate_near_duplicates(count: int, seed: int) -> list[str]:
    """Generate texts that each differ from an earlier one by at most two words."""
    rng = random.Random(seed)
    texts = [generate_sentence(90, seed).split()]
    while len(texts) < count:
        texts.append(rng.choice(texts).copy())
        for _ in range(rng.randrange(3)):
            texts[-1][rng.randrange(90)] = f"w{rng.randrange(1000)}"
    return [" ".join(words) for words in texts]


def test_counts_each_link_once_across_deep_buckets_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(similar, "BLOCK_SETS", 12)
    monkeypatch.setattr(similar, "USUAL_DEPTH", 1)
    texts = [
        *generate_near_duplicates(120, 0),
        *generate_near_duplicates(15, 1),
        *generate_near_duplicates(2, 2),
        *(generate_sentence(40, n) for n in range(3, 20)),
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        clusters_df = similar.cluster_near_duplicates(
            documents(spark, texts), small_bucket=24
        )
        assert_rows(clusters_df, brute_force_near_duplicates(list(enumerate(texts))))


def test_links_pairs_at_threshold_but_not_below(spark):
    originals = [generate_sentence(104, seed).split() for seed in range(200)]
    truncated = [words[: 84 - i % 2] for i, words in enumerate(originals)]
    clusters_df = similar.cluster_near_duplicates(
        documents(spark, map(" ".join, originals + truncated))
    )
    expected = [(doc_id, doc_id % 200, 1) for doc_id in range(0, 400, 2)]
    assert_rows(clusters_df.where("n_links > 0"), expected)


def test_higher_recall_or_depth_requires_more_runs():
    baseline = similar.runs_needed(0.8, 0.99, 2)
    assert (
        similar.runs_needed(0.8, 0.9999, 2)
        > baseline
        < similar.runs_needed(0.8, 0.99, 9)
    )
    assert similar.runs_needed(1, 0.9999, 9) == 1
    with pytest.raises(ValueError, match="too low"):
        similar.runs_needed(0.01, 0.9999, 1)


def test_assigns_clusters_to_edge_case_rows(spark):
    singletons = [(key, key, 0) for key in (1, 2, 3, 4, 8, None, None)]
    duplicates = [(5, 5, 1), (5, 5, 1), (-(2**62), -(2**62), 1), (7, -(2**62), 1)]
    assert_rows(
        similar.cluster_near_duplicates(create_edge_case_documents(spark)),
        singletons + duplicates,
    )


def test_texts_with_same_id_are_deduplicated_independently(spark):
    first, second, third, fourth = (generate_sentence(60, seed) for seed in range(4))
    retained, dropped = sorted(
        (fourth, f"{fourth} x"), key=lambda text: zlib.crc32(text.encode())
    )
    expected = [
        (1, first),
        (2, "short"),
        (2, None),
        (3, second),
        (3, third),
        (5, retained),
    ]
    duplicates = [
        (2, first),
        (4, f"{second} x"),
        (4, f"{third} x"),
        (5, dropped),
        (5, retained),
    ]
    docs_df = with_colliding_columns(
        table(spark, "doc_id long, text string", duplicates + expected)
    )
    pairs = [(1, 1, 1), (2, 1, 1), *[(3, 3, 1), (4, 3, 1)] * 2]
    assert_rows(
        similar.cluster_near_duplicates(docs_df),
        pairs + [(2, 2, 0)] * 2 + [(5, 5, 2)] * 3,
    )
    deduped_df = similar.drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert_rows(deduped_df.select("doc_id", "text"), expected)


def test_report_matches_reference_on_sample_tables(spark, samples):
    rows = (
        read_table(spark, samples / "sf0.001", "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert_rows(
        queries.near_duplicate_classes(spark, samples / "sf0.001"),
        brute_force_near_duplicates(rows),
    )
