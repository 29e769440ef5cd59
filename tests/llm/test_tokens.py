"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import base64
import hashlib
import os
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyboard import read_table
from tallyboard.llm import queries, tokens
from tests.helpers import assert_rows, table
from tests.llm.corpus import EDGE_CASE_ROWS, documents, create_edge_case_documents

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r'.,1aZé日😀\0\x1c\x85\xa0　",
    "'s",
    "'ll",
    "the",
    "   ",
    "<|endoftext|>",
]
edge_case_texts = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join), min_size=1
)


@pytest.fixture(scope="module")
def codec():
    return tokens.BytePairCodec.from_ranks()


@pytest.fixture(scope="module")
def encode():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], tokens.DEFAULT_RANKS)
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    options = {
        "pat_str": tokens.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("ranks", **options).encode_ordinary


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(texts=edge_case_texts)
def test_ids_and_offsets_match_full_text_encoding(codec, encode, texts):
    for text, encoded in zip(texts, codec.encode(texts).to_pylist()):
        assert encoded["ids"] == encode(text)
        assert (
            list(zip(encoded["starts"], encoded["ends"]))
            == codec.tokenizer.encode(text).offsets
        )


def test_word_cache_eviction_does_not_affect_encoding(codec, encode, monkeypatch):
    monkeypatch.setattr(tokens, "MEMORY_BYTES", 20)
    for text in ("one two one", "two three", "one"):
        assert codec.encode([text]).field("ids").to_pylist() == [encode(text)]


def test_edge_case_rows_round_trip(spark, codec, encode):
    ids_df = create_edge_case_documents(spark).select(
        tokens.encode_text(codec)["ids"].alias("ids")
    )
    expected = [(encode(text or ""), text or "") for _, text in EDGE_CASE_ROWS]
    assert_rows(ids_df.select("ids", tokens.decode_to_text(codec)), expected)
    assert not documents(spark, []).select(tokens.round_trip(codec)).collect()


def test_multi_token_character_is_decoded_or_replaced_if_truncated(
    spark, codec, encode
):
    token_ids = encode("a𓀀")
    ids_df = table(spark, "ids array<long>", [(token_ids,), (token_ids[:-1],), (None,)])
    assert len(token_ids) > 2
    assert_rows(ids_df.select(tokens.decode_to_text(codec)), [("a𓀀",), ("a�",), ("",)])


@pytest.mark.parametrize("unknown", [-1, 10**6, None])
def test_decode_rejects_unknown_token_id(codec, unknown):
    with pytest.raises(ValueError, match="vocabulary"):
        codec.decode(pa.array([[1, unknown]]))


def test_report_matches_reference_on_sample_tables(spark, samples, encode):
    def hash_text(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    for row in read_table(spark, samples / "sf0.01", "documents").collect():
        ids = encode(row.text)
        expected.append(
            (
                row.doc_id,
                len(ids),
                hash_text(",".join(map(str, ids))),
                hash_text(row.text),
            )
        )
    assert_rows(queries.token_round_trips(spark, samples / "sf0.01"), expected)
