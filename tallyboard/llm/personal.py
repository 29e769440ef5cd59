"""PII detection and masking for email addresses, IP addresses, and card, phone and US social
security numbers.

Strict regexes match well-formed values. A semi-Markov model (:mod:`tallyboard.llm.segments`)
detects what they miss: spelt-out addresses, national phone numbers, IPv6, mistyped card numbers,
and adjacent values that a regex would match as one.
"""

import re
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    length,
    lit,
    pmod,
    substring,
    xxhash64,
)

from tallyboard.llm import specimens
from tallyboard.llm.batches import clean_text, map_texts
from tallyboard.llm.segments import SegmentModel, cued_stretches, fit_segments, luhn_sum

PII_TYPES = tuple(specimens.PII_TEMPLATES)

# Strict regexes. The email domain is optional and an IP address must start a run of digits only to
# avoid rescanning long runs that fail to match; the results are the same.
EMAIL_PATTERN = re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
IP_PATTERN = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Length of the training excerpt taken from each sampled text.
PHRASE_CHARACTERS = 200

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"
_SPAN_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "by_pattern": pa.bool_(),
    }
)


class Span(NamedTuple):
    """A PII match between code point offsets ``start`` (inclusive) and ``end`` (exclusive)."""

    kind: str
    start: int
    end: int
    by_pattern: bool


def fit_pii_model(
    docs: DataFrame,
    *,
    max_texts: int = 1000,
    n_examples: int = 3000,
    text_col: str = "text",
) -> SegmentModel:
    """Train on ``n_examples`` synthetic values embedded in excerpts of up to ``max_texts`` texts.

    The model is independent of row order, and an empty table still produces a usable model.
    """
    text = clean_text(text_col)
    start = pmod(F.hash(text), greatest(length(text) - PHRASE_CHARACTERS, lit(1))) + 1
    # Downsample first; otherwise every partition would send its own top N rows to the driver.
    sampled = docs.where(
        pmod(xxhash64(text), lit(docs.count() // (2 * max_texts) + 1)) == 0
    )
    phrases = sampled.select(substring(text, start, PHRASE_CHARACTERS).alias("phrase"))
    rows = phrases.where("phrase != ''").orderBy(xxhash64("phrase")).take(max_texts)
    return fit_segments(
        specimens.generate_examples([row.phrase for row in rows], n_examples),
        len(PII_TYPES),
    )


def detect_pii_spans(model: SegmentModel, text_col: str = "text") -> Column:
    """Return an array column of :class:`Span` values, sorted by start, then :data:`PII_TYPES`.

    Includes every strict regex match, plus every model span not contained in one. Texts are never
    truncated, null or empty texts have no spans, and identical texts have identical spans.
    """
    return map_texts(
        partial(_find_spans_batch, model=model), _SPANS_SCHEMA, text_col, limit=2**20
    )


def mask_pii(docs: DataFrame, model: SegmentModel, text_col: str = "text") -> DataFrame:
    """Replace each span from :func:`detect_pii_spans` with a type placeholder such as ``[EMAIL]``.

    Overlapping spans are merged and take the type of the first. All rows are preserved, and other
    columns and null texts are unchanged.
    """
    masked = map_texts(
        partial(_mask_batch, model=model), "string", text_col, limit=2**20
    )
    return docs.withColumn(text_col, coalesce(masked, col(text_col)))


def find_regex_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches per PII type, skipping any that are invalid."""
    for match in EMAIL_PATTERN.finditer(text) if "@" in text else ():
        if match[1]:
            yield Span("email", *match.span(), True)
    for match in IP_PATTERN.finditer(text):
        octets = [octet.lstrip("0") or "0" for octet in match[0].split(".")]
        if all(len(octet) <= 3 and int(octet) <= 255 for octet in octets):
            yield Span("ip", *match.span(), True)
    for match in CARD_PATTERN.finditer(text):
        if (
            12 <= len(digits := _extract_digits(match)) <= 19
            and luhn_sum(digits) % 10 == 0
        ):
            yield Span("card", *match.span(), True)
    for match in PHONE_PATTERN.finditer(text):
        if 9 <= len(_extract_digits(match)) <= 15:
            yield Span("phone", *match.span(), True)


def find_spans(texts: list[str], model: SegmentModel) -> list[list[Span]]:
    """Return the PII spans of each text, as described in :func:`detect_pii_spans`."""
    regions = [
        (row, region)
        for row, text in enumerate(texts)
        for region in cued_stretches(text)
    ]
    spans: list[list[Span]] = [[] for _ in texts]
    for row in {row for row, _ in regions}:
        spans[row].extend(find_regex_spans(texts[row]))
    for region_idx, (start, end, label) in model.entities(
        [region for _, region in regions]
    ):
        spans[regions[region_idx][0]].append(
            Span(PII_TYPES[label - 1], start, end, False)
        )
    return [
        _combine_spans(text_spans) if text_spans else text_spans for text_spans in spans
    ]


def _extract_digits(match: re.Match) -> str:
    return re.sub("[^0-9]", "", match[0])


def _combine_spans(spans: list[Span]) -> list[Span]:
    combined, max_end = [], 0
    for span in sorted(spans, key=lambda span: (span.start, not span.by_pattern)):
        if span.by_pattern or span.end > max_end:
            combined.append(span)
            max_end = max(max_end, span.end)
    return sorted(
        combined, key=lambda span: (span.start, PII_TYPES.index(span.kind), span.end)
    )


def _find_spans_batch(texts: list[str], model: SegmentModel) -> pa.Array:
    return pa.array(find_spans(texts, model), pa.list_(_SPAN_ARROW_TYPE))


def _mask_batch(texts: list[str], model: SegmentModel) -> pa.Array:
    """Mask each text's spans, returning null for texts without PII to avoid sending them back."""
    results = []
    for text, spans in zip(texts, find_spans(texts, model)):
        parts, offset = [], 0
        for span in spans:
            if span.start >= offset:
                parts += text[offset : span.start], f"[{span.kind.upper()}]"
            offset = max(offset, span.end)
        results.append("".join(parts) + text[offset:] if spans else None)
    return pa.array(results, pa.string())
