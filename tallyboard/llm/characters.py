"""Characters, words and character n-grams of a batch of texts, as flat arrays."""

import sys
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tallyboard.llm.arrays import Ragged, distinct, mix64, ranges

LETTER, CAPITAL, DIGIT, SPACE, STOP, PUNCTUATION, SYMBOL = range(7)

# Sentence-ending punctuation, and other punctuation common in prose.
SENTENCE_TERMINATORS = ".!?…。！？।؟"
PUNCTUATION_MARKS = ",;:'\"()-–—‘’“”«»¿¡、，"

# The n-grams of a long text are hashed in blocks of this many characters.
BLOCK_CHARACTERS = 2**18

# Length of an n-gram's context window, measured from the start of the n-gram.
CONTEXT_CHARACTERS = 16


def _build_char_class_table() -> np.ndarray:
    characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    char_classes = np.full(len(characters), SYMBOL, np.uint8)
    char_classes[np.strings.isalpha(characters)] = LETTER
    char_classes[(char_classes == LETTER) & np.strings.isupper(characters)] = CAPITAL
    char_classes[np.strings.isdecimal(characters)] = DIGIT
    char_classes[np.strings.isspace(characters)] = SPACE
    char_classes[list(map(ord, SENTENCE_TERMINATORS))] = STOP
    char_classes[list(map(ord, PUNCTUATION_MARKS))] = PUNCTUATION
    return char_classes


# Lookup table from Unicode code point to character class.
CHAR_CLASSES = _build_char_class_table()


class Words(NamedTuple):
    """Start positions and 64-bit hashes of whitespace-delimited words."""

    starts: np.ndarray
    hashes: np.ndarray


def code_points(texts: Sequence[str]) -> Ragged:
    """Return the code points of each text."""
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    return Ragged.of_lengths(codes, [len(text) for text in texts])


def as_text(codes: np.ndarray) -> str:
    """Decode an array of code points to a string."""
    return codes.astype("<u4").tobytes().decode("utf-32-le")


def normalize_texts(texts: Sequence[str]) -> Ragged:
    """Lowercase each text and keep only its alphanumeric runs, with one space around each run."""
    codes, offsets = code_points([f" {text.lower()} " for text in texts])
    in_word = CHAR_CLASSES.take(codes) <= DIGIT
    keep_mask = in_word.copy()
    keep_mask[1:] |= in_word[:-1]
    keep_mask[offsets[:-1]] = True
    dropped_before = np.searchsorted(np.flatnonzero(~keep_mask), offsets)
    return Ragged(
        np.maximum(codes * in_word, ord(" "))[keep_mask], offsets - dropped_before
    )


def split_words(codes: np.ndarray, char_classes: np.ndarray) -> Words:
    """Split texts on whitespace and hash each word. Every text must end in whitespace."""
    in_word = char_classes != SPACE
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    positions = ranges(np.ones_like(starts), lengths).view(np.uint64)
    char_hashes = mix64(positions << 32 | codes[in_word])
    return Words(starts, np.add.reduceat(char_hashes, np.cumsum(lengths) - lengths))


def hash_ngram_sets(texts: Ragged, ngram_sizes: Sequence[int], num_bits: int) -> Ragged:
    """Return each text's sorted, distinct ``num_bits``-bit hashes of n-grams of the given sizes."""
    key_type = np.uint32 if texts.size << num_bits < 2**32 else np.uint64
    text_keys = np.repeat(
        np.arange(texts.size, dtype=key_type) << num_bits, texts.lengths
    )
    keys = np.empty(0, key_type)
    for start in range(0, len(text_keys), BLOCK_CHARACTERS):
        block = slice(start, start + BLOCK_CHARACTERS + max(ngram_sizes) - 1)
        codes = texts.values[block]
        block_keys = text_keys[block]
        key_arrays = [keys]
        hashes = np.ones(len(codes) + 1, np.uint32)
        for n in range(1, min(max(ngram_sizes), len(codes)) + 1):
            hashes = _extend_hashes(hashes[:-1], codes[n - 1 :])
            if n in ngram_sizes:
                start_keys = block_keys[: len(hashes)]
                key_arrays.append(
                    (start_keys | hashes >> (32 - num_bits))[
                        start_keys == block_keys[n - 1 :]
                    ]
                )
        keys = distinct(np.concatenate(key_arrays))
    offsets = np.searchsorted(
        keys, np.arange(texts.size + 1, dtype=key_type) << num_bits
    )
    return Ragged((keys & (2**num_bits - 1)).astype(np.int32), offsets)


def iter_ngram_occurrences(
    texts: Ragged,
    ngram_sizes: Sequence[int],
    num_bits: int,
    hash_filter: np.ndarray | None = None,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield text indices and n-gram hashes, with one pair per context of an n-gram in a text.

    A stem therefore counts in each word that it starts, but a repeated line counts only once per
    block. Blocks are aligned to the start of each text, so results do not depend on adjacent texts.
    If the lookup table ``hash_filter`` is given, hashes whose entry is zero are skipped.
    """
    extra_blocks = np.maximum(texts.lengths - 1, 0) // BLOCK_CHARACTERS
    split_points = ranges(
        texts.offsets[:-1] + BLOCK_CHARACTERS, extra_blocks, BLOCK_CHARACTERS
    )
    codes = np.pad(texts.values, (0, max(ngram_sizes)))
    for start, stop in pairwise([0, *split_points.tolist(), len(texts.values)]):
        hashes, ngrams_by_size = np.ones(stop - start, np.uint32), {}
        for n in range(1, max(ngram_sizes) + 1):
            hashes = _extend_hashes(hashes, codes[start + n - 1 : stop + n - 1])
            if n in ngram_sizes:
                ngrams_by_size[n] = hashes >> (32 - num_bits)
        positions = np.arange(start, stop)
        if hash_filter is not None:
            positions = positions[
                np.any(
                    [hash_filter.take(ngrams) for ngrams in ngrams_by_size.values()],
                    axis=0,
                )
            ]
        positions, text_indices = _deduplicate_by_context(texts, positions)
        for n, ngrams in ngrams_by_size.items():
            selected = ngrams[positions - start]
            keep_mask = positions + n <= texts.offsets[text_indices + 1]
            if hash_filter is not None:
                keep_mask &= hash_filter.take(selected) != 0
            yield text_indices[keep_mask], selected[keep_mask]


def _deduplicate_by_context(
    texts: Ragged, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first of the ``positions`` for each text and context, along with its text index."""
    text_indices = texts.owner_of(positions)
    last_positions = texts.offsets[text_indices + 1] - 1
    contexts = np.ones(len(positions), np.uint32)
    for shift in range(CONTEXT_CHARACTERS):
        contexts = _extend_hashes(
            contexts, texts.values.take(np.minimum(positions + shift, last_positions))
        )
    _, first_indices = np.unique(text_indices << 32 | contexts, return_index=True)
    return positions[first_indices], text_indices[first_indices]


def _extend_hashes(hashes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Return the 32-bit string hashes after appending one character to each string."""
    return ((hashes ^ hashes >> 15) + codes) * 0x9E3779B1
