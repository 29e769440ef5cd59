"""Tests for suffix arrays and substring deduplication, using brute force as the reference."""

import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tallyboard import read_table
from tallyboard.llm import bwt, queries, repeats
from tallyboard.llm.arrays import Ragged
from tests.helpers import assert_rows, settings, table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    generate_sentence,
)


def brute_force_remove_repeats(
    rows: list[tuple], length: int
) -> dict[int, tuple[bytes, int]]:
    """Return the retained bytes and the number of removed spans for each document."""
    seen, results = set(), {}
    for doc_id, text in sorted(dict(rows).items()):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removal_mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        retained = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results[doc_id] = retained, (b"\0" + removal_mask).count(b"\0\1")
    return results


@pytest.mark.parametrize(
    ("block_rows", "longest"),
    [(1, 0), (7, 0), (1000, 0), (100, 254), (100, 255), (1000, 300)],
)
def test_suffix_and_lcp_arrays_match_brute_force(
    tmp_path, monkeypatch, block_rows, longest
):
    monkeypatch.setattr(bwt, "BLOCK_ROWS", block_rows)
    rng = random.Random(block_rows)
    texts = [
        "",
        *("".join(rng.choices("aab\0é", k=rng.randrange(12))) for _ in range(20)),
    ] * 2
    texts += ["a" * longest, "".join(rng.choices("ab", k=longest))] * 2
    strings = Ragged.of_bytes(pa.array(texts))
    entries = sorted(
        (
            data[start:],
            text_index,
            offset + start,
            data[start - 1] if start else bwt.MARKER,
        )
        for text_index, (offset, data) in enumerate(
            zip(strings.offsets, map(str.encode, texts))
        )
        for start in range(len(data) + 1)
    )
    suffixes, _, starts, symbols = zip(*entries)

    suffix_array = bwt.build_suffix_array(strings, tmp_path.as_uri())
    assert (tuple(suffix_array.starts), tuple(suffix_array.symbols)) == (
        starts,
        symbols,
    )
    lcp_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip((b"", *suffixes), suffixes)
    ]
    assert suffix_array.commons.tolist() == lcp_lengths
    assert not list(tmp_path.iterdir())


def test_converts_hadoop_paths_to_arrow_uris():
    # The bucket and host names are placeholders.
    assert (
        bwt.to_arrow_uri("s3a://bucket/s3a/my folder") == "s3://bucket/s3a/my%20folder"
    )
    assert bwt.to_arrow_uri("hdfs://host:8020/scratch") == "hdfs://host:8020/scratch"
    assert bwt.to_arrow_uri("file:/shared/100%") == "file:/shared/100%25"


@pytest.mark.parametrize(("length", "crowded"), [(1, 10**6), (7, 10**6), (20, 3)])
def test_deduplication_is_exact_regardless_of_partitioning(
    spark, monkeypatch, length, crowded
):
    overrides = {"BLOCK_WINDOWS": 50, "COLLECTION_BYTES": 2000, "SAMPLE_EVERY": 1}
    for name, value in (overrides | {"CROWDED_FRAGMENTS": crowded}).items():
        monkeypatch.setattr(repeats, name, value)
    rng = random.Random(length)
    fragments = [
        "a" * 30,
        "ab" * 14,
        "é",
        "b",
        *(generate_sentence(5, seed) for seed in range(6)),
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(60)]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "9"}):
        rows = repeats.remove_repeats(
            documents(spark, texts).repartition(3), length
        ).collect()
    actual = {row.doc_id: (row.kept, len(row.removed)) for row in rows}
    assert actual == brute_force_remove_repeats(list(enumerate(texts)), length)


def test_matches_respect_document_boundaries_but_may_split_characters(spark):
    deduped_df = repeats.remove_repeats(
        documents(spark, ["abc", "def", "bcde", "xyzé", "xyzñ!"]), 4
    )
    rows = deduped_df.orderBy("doc_id").collect()
    assert [row.text for row in rows] == ["abc", "def", "bcde", "xyzé", "�!"]
    assert rows[-1].removed == [(0, 4)]


def test_handles_edge_case_rows_and_empty_input(spark):
    expected = brute_force_remove_repeats(
        [row for row in EDGE_CASE_ROWS if row[0] is not None], 100
    )
    assert_rows(
        repeats.remove_repeats(create_edge_case_documents(spark)).select(
            "doc_id", "kept"
        ),
        [
            (key, expected[key][0] if key else (text or "").encode())
            for key, text in EDGE_CASE_ROWS
        ],
    )
    assert repeats.remove_repeats(documents(spark, [])).isEmpty()


def test_duplicate_rows_do_not_self_match_across_block_boundaries(spark):
    rows = [(key, generate_sentence(15_000, key)) for key in range(2)]
    docs_df = table(spark, "doc_id long, text string", rows * 3).coalesce(1)
    assert_rows(repeats.remove_repeats(docs_df).select("doc_id", "text"), rows * 3)


def test_texts_with_same_id_are_ordered_by_checksum(spark):
    long_text = generate_sentence(200, 1)
    shared_suffix = generate_sentence(40, 2)
    rows = [
        (1, long_text),
        (2, long_text),
        (2, "short"),
        *((3, generate_sentence(n, n) + shared_suffix) for n in (5, 6, 7)),
    ]
    rows.sort(key=lambda row: (row[0], zlib.crc32(row[1].encode())))
    reference = brute_force_remove_repeats(
        [(i, text) for i, (_, text) in enumerate(rows)], 100
    )
    deduped_df = repeats.remove_repeats(
        table(spark, "doc_id long, text string", rows[::-1] * 2)
    )
    expected = [(key, reference[i][0]) for i, (key, _) in enumerate(rows)]
    assert_rows(deduped_df.select("doc_id", "kept"), expected * 2)


def test_report_matches_reference_on_sample_tables(spark, samples):
    rows = (
        read_table(spark, samples / "sf0.001", "documents")
        .select("doc_id", "text")
        .collect()
    )
    sizes = {key: len(text.encode()) for key, text in rows}
    expected = [
        (
            key,
            sizes[key],
            sizes[key] - len(retained),
            n_spans,
            hashlib.sha256(retained).hexdigest(),
        )
        for key, (retained, n_spans) in brute_force_remove_repeats(rows, 100).items()
    ]
    assert_rows(queries.repeated_strings(spark, samples / "sf0.001"), expected)
