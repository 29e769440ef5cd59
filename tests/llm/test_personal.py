"""Tests for PII detection and masking. All addresses and numbers are synthetic."""

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyboard import read_table
from tallyboard.llm import personal, queries, segments, specimens
from tests.helpers import assert_rows
from tests.llm.corpus import (
    LONG_TEXT,
    documents,
    create_edge_case_documents,
    generate_sentence,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = [
    *"a_@.+- (é0",
    "1.2",
    "255.",
    "256",
    "x@y.z",
    "4111 1111 1111 1111",
    "+1 (555) 01",
]


def find_reference_spans(text: str) -> list[tuple]:
    spans = []
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(char) for char in reversed(match[0]) if char.isdigit()]
            luhn = sum(digits[::2]) + sum(
                2 * digit - 9 * (digit > 4) for digit in digits[1::2]
            )
            is_valid = {
                "email": True,
                "ip": kind == "ip" and max(map(int, match[0].split("."))) <= 255,
                "card": 12 <= len(digits) <= 19 and luhn % 10 == 0,
                "phone": 9 <= len(digits) <= 15,
            }
            spans += [(kind, *match.span())] * is_valid[kind]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    return personal.fit_pii_model(
        documents(spark, (generate_sentence(50, seed) for seed in range(50)))
    )


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(text=st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join))
def test_pattern_spans_match_reference_regexes(model, text):
    (spans,) = personal.find_spans([text], model)
    assert [span[:3] for span in spans if span.by_pattern] == find_reference_spans(text)


def test_dynamic_programming_matches_brute_force_segmentation():
    rng, text = np.random.default_rng(0), "a 1-2 b 3"
    weights = rng.normal(0, 0.3, (2**segments.FEATURE_BITS, 2))
    model = segments.SegmentModel(weights, rng.normal(size=(3, 3)))
    tokens = segments.Tokens([(text, 0, len(text))])
    scores = model.scores(*tokens.candidates(np.arange(tokens.size)))

    def enumerate_paths(start: int, prev_label: int) -> list[tuple[float, list]]:
        return [
            (
                scores[span] + model.transitions[prev_label, span[2]] + score,
                [span, *rest],
            )
            for span in np.ndindex(scores.shape)
            if span[0] - span[1] == start and scores[span] > -1e6
            for score, rest in enumerate_paths(span[0] + 1, span[2])
        ] or [(0, [])]

    paths = enumerate_paths(0, segments.OUTSIDE_LABEL)
    expected = np.zeros_like(scores)
    for score, spans in paths:
        expected[tuple(zip(*spans))] += np.exp(score)
    expected /= sum(np.exp(score) for score, _ in paths)
    assert np.allclose(
        segments.marginals(tokens, scores, model.transitions)[0], expected
    )
    best = [
        (tokens.starts[e - n], tokens.ends[e], label)
        for e, n, label in max(paths)[1]
        if label
    ]
    assert (
        sorted(entity for _, entity in model.entities([(text, 0, len(text))])) == best
    )


def test_model_generalises_to_unseen_values(model):
    examples = specimens.generate_examples(
        [generate_sentence(30, seed) for seed in range(70, 90)], 500, seed=1
    )
    predicted = set(model.entities([(text, 0, len(text)) for text, _ in examples]))
    expected = {
        (i, entity) for i, (_, entities) in enumerate(examples) for entity in entities
    }
    assert len(predicted & expected) >= 0.95 * max(len(predicted), len(expected))


def test_masks_pii_missed_by_patterns_without_false_positives(spark, model):
    non_pii_text = (
        "Version 4.0 of 2023-10-24 cost 1,250.00 and came 3rd, see page 12-14."
    )
    cases = {
        "Write to ann.lee@example.org, please.": "Write to [EMAIL], please.",
        "Or to ann [at] example [dot] org instead.": "Or to [EMAIL] instead.",
        "Call (202) 555-0143 or +1 202 555 0144 today": "Call [PHONE] or [PHONE] today",
        "paid 4111111111111111 4111111111111112 twice": "paid [CARD] [CARD] twice",
        "from 192.0.2.7 with 000-12-3456.": "from [IP] with [SSN].",
        f"{LONG_TEXT} 192.0.2.7": f"{LONG_TEXT} [IP]",
        non_pii_text: non_pii_text,
    }
    masked_df = personal.mask_pii(documents(spark, cases), model)
    assert_rows(masked_df, enumerate(cases.values()))


def test_obfuscated_email_masking_is_case_insensitive(spark, model):
    variants = (
        "john at example dot com",
        "john AT example DOT com",
        "John At Example Dot Com",
    )
    docs_df = documents(spark, (f"Write to {variant} today" for variant in variants))
    masked_df = personal.mask_pii(docs_df, model)
    assert_rows(masked_df, enumerate(["Write to [EMAIL] today"] * len(variants)))


@pytest.mark.parametrize("trained", [True, False], ids=["trained", "random"])
def test_cue_window_scan_matches_full_text_scan(model, monkeypatch, trained):
    rng = np.random.default_rng(0)
    if not trained:
        # Random weights cause a wide range of candidate spans to be labelled as entities.
        shapes = model.weights.shape, model.transitions.shape
        model = segments.SegmentModel(*(rng.normal(size=shape) for shape in shapes))
    values = [
        *(
            text
            for text, _ in specimens.generate_examples([generate_sentence(30, 0)], 30)
        ),
        *(
            "john AT example DOT com",
            "john at example [dot] com",
            "john At example(DOT)com",
        ),
        *(f"{'a' * 90} [at] {'b' * 90} [dot] org", "٢٠٢-٥٥٥", "x²", "𝟙𝟚", "_at_", "AT"),
    ]
    texts = [
        f"{generate_sentence(40, n)} {value} {generate_sentence(40, -n)}"
        for n, value in enumerate(values)
    ] + values
    windowed_spans = personal.find_spans(texts, model)
    monkeypatch.setattr(personal, "cued_stretches", lambda text: [(text, 0, len(text))])
    assert windowed_spans == personal.find_spans(texts, model)


def test_long_non_matching_runs_are_scanned_once(model):
    texts = ["a" * 300_000 + " @", "7" * 300_000, "0" * 5000 + ".1.2.3"]
    actual = personal.find_spans(texts, model)
    assert [[span.kind for span in spans if span.by_pattern] for spans in actual] == [
        [],
        [],
        ["ip"],
    ]


def test_masking_leaves_edge_case_rows_unchanged(spark, model):
    docs_df = create_edge_case_documents(spark)
    assert_rows(personal.mask_pii(docs_df, model), docs_df)
    assert_rows(docs_df.select(personal.detect_pii_spans(model)).distinct(), [([],)])


def test_report_matches_reference_on_sample_tables(spark, samples):
    texts = dict(
        read_table(spark, samples / "sf0.01", "documents")["doc_id", "text"].collect()
    )
    rows = queries.personal_data(spark, samples / "sf0.01").collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = find_reference_spans(texts[row.doc_id])
        expected = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert list(row[1:5]) == [
            [span[0] for span in spans].count(k) for k in REFERENCE_PATTERNS
        ]
        assert [
            entry for entry in row.spans.split(",") if entry in expected
        ] == expected
