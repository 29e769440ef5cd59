"""Tests for benchmark contamination, using injected items and a dynamic programming reference."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyboard import read_table
from tallyboard.llm import cgk, contamination, queries
from tests.helpers import assert_rows, table
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    generate_sentence,
    with_colliding_columns,
)

ITEM_SCHEMA = "item_id long, text string"


def min_edit_distance(item: str, text: str) -> int:
    row = [0] * (len(text) + 1)
    for i, item_char in enumerate(item, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (item_char != text_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    for _ in range(num_edits):
        pos, (num_deleted, inserted) = rng.randrange(len(text)), rng.choice(
            [(0, "x"), (1, "x"), (1, "")]
        )
        text = text[:pos] + inserted + text[pos + num_deleted :]
    return text


@settings(deadline=None, derandomize=True, database=None)
@given(item=st.text("abc", min_size=1, max_size=70), text=st.text("abc", max_size=90))
def test_bit_vector_edit_distance_matches_reference(item, text):
    assert cgk.substring_edit_distance(item, text) == min_edit_distance(item, text)


def test_cgk_embeddings_resynchronize_after_deletion():
    rng = np.random.default_rng(0)
    text = rng.integers(1, 27, 301, np.uint8)
    windows = np.array([text[:-1], np.delete(text, 10), text[:0:-1]])
    random_bits = rng.integers(0, 2, (500, 200, 256), np.uint8)
    original, near, far = np.moveaxis(cgk.embed(windows, random_bits), 2, 0)
    assert (
        np.median((original != near).sum(axis=0))
        < 20
        < 400
        < np.median((original != far).sum(axis=0))
    )


def test_near_duplicates_meet_recall_target_without_false_positives(spark, monkeypatch):
    monkeypatch.setattr(contamination, "GROUPS_PER_SCAN", 9)
    rng = random.Random(0)
    items = [
        generate_sentence(words, words).lower().rstrip(".") for words in range(4, 84, 4)
    ]
    max_edits = [len(item) // 20 for item in items]
    cases = [
        (kind, item_id, passage)
        for item_id, (item, num_edits) in enumerate(zip(items, max_edits))
        for kind, passage in (
            ("same", item.upper().replace(" ", " ,\n")),
            ("part", item[: len(item) * 3 // 4]),
            ("far", apply_random_edits(item, len(item) // 3, rng)),
            *(("near", apply_random_edits(item, num_edits, rng)) for _ in range(15)),
        )
    ]
    texts = [
        f"{generate_sentence(n % 9, 999 + n)} {case[2]} {generate_sentence(9, -999)}"
        for n, case in enumerate(cases)
    ]
    benchmark = table(spark, ITEM_SCHEMA, enumerate(items))
    matches = contamination.find_contamination(
        documents(spark, texts), benchmark
    ).collect()

    assert all(row.item_id == cases[row.doc_id][1] for row in matches)
    assert all(row.distance <= max_edits[row.item_id] for row in matches)
    kinds = [cases[row.doc_id][0] for row in matches]
    assert set(kinds) == {"same", "near"} and kinds.count("same") == len(items)
    assert kinds.count("near") >= 0.98 * 15 * len(items)


def test_long_items_match_up_to_max_edit_distance(spark):
    def corrupt_text(item: str, num_edits: int, step: int) -> str:
        # Deliberately corrupt the synthetic text. No item contains an "x".
        positions = range(0, num_edits * step, step)
        return "".join(
            "x" if pos in positions else char for pos, char in enumerate(item)
        )

    items = [
        f"{generate_sentence(size, size).lower()[: size - 1]}a"
        for size in (340, 1000, 20_000)
    ]
    passages, expected = [], []
    for item_id, item in enumerate(items):
        max_edits = len(item) // 20
        for num_edits, step in ((0, 1), (17, 19), (max_edits, 20), (max_edits, 1)):
            expected.append((len(passages), item_id, num_edits))
            passages.append(corrupt_text(item, num_edits, step))
        passages += corrupt_text(item, max_edits + 1, 2), item[: len(item) * 2 // 3]
    docs = documents(
        spark,
        (
            f"{generate_sentence(30, 1)} {passage} {generate_sentence(30, 2)}"
            for passage in passages
        ),
    )
    matches = contamination.find_contamination(
        docs, table(spark, ITEM_SCHEMA, enumerate(items))
    )
    assert_rows(matches.select("doc_id", "item_id", "distance"), expected)


def test_large_benchmark_stays_on_executors_without_extra_scans(spark, monkeypatch):
    items = [generate_sentence(words, words) for words in range(6, 90, 3)]
    benchmark = table(spark, ITEM_SCHEMA, enumerate(items))
    texts = [
        *(f"{generate_sentence(9, 999)} {item}" for item in items),
        generate_sentence(50, 1000),
        None,
    ]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = documents(spark, texts).mapInArrow(count_rows, "doc_id long, text string")
    with monkeypatch.context() as patch:
        patch.setattr(contamination, "GROUPS_PER_SCAN", 2)
        patch.setattr(contamination, "PART_CHARACTERS", 3000, raising=False)
        for method_name in ("toLocalIterator", "toArrow", "toPandas"):
            patch.setattr(
                type(docs), method_name, lambda _: pytest.fail("the items were fetched")
            )
        matches = contamination.find_contamination(docs, benchmark).collect()
    expected = [(item_id, item_id, 0) for item_id in range(len(items))]
    assert (
        sorted((row.doc_id, row.item_id, row.distance) for row in matches) == expected
    )
    assert rows_read.value <= 2 * len(texts)


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    items = [
        (1, None),
        (2, " ..."),
        (None, LONG_TEXT[-200:]),
        *[(4, generate_sentence(60, 6))] * 2,
    ]
    benchmark = with_colliding_columns(table(spark, ITEM_SCHEMA, items))
    docs = create_edge_case_documents(spark)
    flagged_docs = contamination.flag_contaminated(docs, benchmark)
    assert flagged_docs.columns == [
        *docs.columns,
        "contaminated",
        "n_items",
        "item_id",
        "distance",
    ]
    assert_rows(
        flagged_docs.where("contaminated").select(
            "doc_id", "n_items", "item_id", "distance"
        ),
        [(-(2**62), 1, 4, 0), (7, 1, 4, 0), (None, 1, 4, 0), (8, 1, None, 0)],
    )
    clean_docs = contamination.drop_contaminated(docs, benchmark).select(
        "doc_id", "text"
    )
    assert_rows(
        clean_docs,
        [
            row
            for row in EDGE_CASE_ROWS
            if row[1] not in (LONG_TEXT, generate_sentence(60, 6))
        ],
    )
    empty_benchmark = table(spark, ITEM_SCHEMA)
    assert contamination.drop_contaminated(docs, empty_benchmark).count() == len(
        EDGE_CASE_ROWS
    )


def test_report_matches_substring_search_on_sample_tables(spark, samples):
    folder = samples / "sf0.01"
    items = [row.text for row in read_table(spark, folder, "benchmark").collect()]
    rows = read_table(spark, folder, "documents").collect()
    expected = [(row.doc_id, sum(item in row.text for item in items)) for row in rows]
    report = queries.benchmark_contamination(spark, folder)
    assert_rows(report.select("doc_id", "n_items"), expected)
