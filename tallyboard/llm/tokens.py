"""Byte-level BPE: encode texts to token ids with character offsets, and decode them back.

The ``tokenizers`` library handles splitting and merging, using an alphabet that maps each byte to a
printable character. Words repeat heavily in a corpus, so each task encodes a distinct word once,
caches its ids and gathers the results with Arrow.
"""

import base64
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from tallyboard.llm.arrays import Ragged
from tallyboard.llm.batches import map_texts, slice_by_size, to_struct_array

# GPT-2 pre-tokenization pattern. Tokens never cross a match boundary.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

DEFAULT_RANKS = "byte_bpe_multi_50k.tiktoken"

# Texts are encoded this many bytes at a time.
SLICE_BYTES = 2**21

# A task clears its cache of encoded words once it exceeds this many bytes.
MEMORY_BYTES = 2**25

_ENCODING_SCHEMA = "ids array<int>, starts array<int>, ends array<int>"


def byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible, otherwise the next unused one from U+0100."""
    fallback_chars = map(chr, range(256, 512))
    latin1_chars = map(chr, range(256))
    return [
        char if char.isprintable() and char != " " else next(fallback_chars)
        for char in latin1_chars
    ]


class BytePairCodec:
    """Wraps a ``tokenizer`` without special tokens and its id-to-bytes lookup array, ``spells``."""

    def __init__(self, tokenizer: Tokenizer, token_bytes: pa.Array):
        self.tokenizer = tokenizer
        self.spells = token_bytes
        self._forget()

    @classmethod
    def from_ranks(cls, path: str | os.PathLike | None = None) -> "BytePairCodec":
        """Load a tiktoken-format file of base64 tokens and their ranks.

        Defaults to :data:`DEFAULT_RANKS` in the ``TOKENIZER_DIR`` directory. Only the calling
        process reads the file.
        """
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError("name a file of ranks, or set TOKENIZER_DIR to its folder")
        contents = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS)
        ).read_bytes()
        alphabet, ranks = byte_alphabet(), {}
        for token, rank in map(bytes.split, filter(None, contents.splitlines())):
            ranks["".join(alphabet[byte] for byte in base64.b64decode(token))] = int(
                rank
            )

        # The file has no merge list: any two tokens that form a token can merge, at its rank.
        merges = [
            (token[:split], token[split:])
            for token in sorted(ranks, key=ranks.get)
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [
                pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
            ]
        )
        char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
        id_to_bytes = {
            rank: bytes(map(char_to_byte.get, token)) for token, rank in ranks.items()
        }
        return cls(
            tokenizer,
            pa.array(
                map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.large_binary()
            ),
        )

    def encode(self, texts: list[str]) -> pa.StructArray:
        """Encode each text to token ids with start and end offsets in code points."""
        data = _encode_utf8(texts)
        ids = self._ids(data)
        bounds = np.append(
            0, np.cumsum(Ragged.of_bytes(self.spells).lengths.take(ids.values))
        )
        # Number of characters that start before each byte offset.
        char_counts = np.append(0, np.cumsum(data.values >> 6 != 0b10))
        text_starts = np.repeat(char_counts[data.offsets[:-1]], ids.lengths)
        starts = char_counts[bounds[:-1] + 1] - 1 - text_starts
        ends = char_counts[bounds[1:]] - text_starts
        return to_struct_array(
            ids=ids.to_arrow(),
            starts=Ragged(starts.astype(np.int32), ids.offsets).to_arrow(),
            ends=Ragged(ends.astype(np.int32), ids.offsets).to_arrow(),
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        ids = Ragged.of_lists(id_lists)
        in_range = (ids.values >= 0) & (ids.values < len(self.spells))
        if (
            not in_range.all()
            or (token_bytes := self.spells.take(ids.values)).null_count
        ):
            raise ValueError("a token id is null or not in the vocabulary")
        data, offsets = Ragged.of_bytes(token_bytes)
        return _to_binary_array(data, offsets[ids.offsets], pa.large_binary()).cast(
            pa.binary()
        )

    def round_trip(self, texts: list[str]) -> pa.StructArray:
        ids = self._ids(_encode_utf8(texts)).to_arrow()
        return to_struct_array(ids=ids, decoded=self.decode(ids))

    def _ids(self, texts: Ragged) -> Ragged:
        words = _pretokenize(texts)
        dict_array = words.values.dictionary_encode()
        ids_per_word = Ragged.of_lists(
            self._word_ids(dict_array.dictionary).take(dict_array.indices)
        )
        return Ragged(ids_per_word.values, ids_per_word.offsets[words.offsets])

    def _word_ids(self, words: pa.Array) -> pa.ListArray:
        if self._known_words.nbytes + self._known_ids.nbytes > MEMORY_BYTES:
            self._forget()
        cache_indices = (
            pc.index_in(words, self._known_words).fill_null(-1).to_numpy().copy()
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_words) + np.arange(
            len(new_words)
        )
        (encoding,) = self.tokenizer.encode_batch_fast(
            [new_words.to_pylist()], is_pretokenized=True
        )
        ids = np.array(encoding.ids, np.int32)
        ends = np.cumsum(Ragged.of_bytes(self.spells).lengths.take(ids))
        new_ids = Ragged(
            ids, np.searchsorted(ends, Ragged.of_bytes(new_words).offsets, "right")
        )
        self._known_words = pa.concat_arrays([self._known_words, new_words])
        self._known_ids = pa.concat_arrays([self._known_ids, new_ids.to_arrow()])
        return self._known_ids.take(cache_indices)

    def _forget(self) -> None:
        self._known_words = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.list_(pa.int32()))


def encode_text(codec: BytePairCodec, text_col: str = "text") -> Column:
    """Encode text to a struct of token ``ids`` and their ``starts`` and ``ends`` in code points.

    If a character is split across tokens, each of them spans the whole character. Texts are never
    truncated, null or empty texts have no tokens, and special tokens are treated as plain text.
    """
    return map_texts(codec.encode, _ENCODING_SCHEMA, text_col, SLICE_BYTES)


def decode_to_bytes(codec: BytePairCodec, ids_col: str = "ids") -> Column:
    """Decode token id arrays to bytes. A null array gives empty bytes; an unknown id raises."""

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for start, stop in slice_by_size(
                Ragged.of_lists(id_lists).lengths, SLICE_BYTES // 4
            ):
                yield codec.decode(id_lists[start:stop])

    return arrow_udf(decode, "binary")(ids_col)


def decode_to_text(codec: BytePairCodec, ids_col: str = "ids") -> Column:
    """Return the result of :func:`decode_to_bytes` as a string.

    Bytes are concatenated before UTF-8 decoding, so characters split across tokens are restored.
    Incomplete characters are replaced with U+FFFD.
    """
    return make_valid_utf8(decode_to_bytes(codec, ids_col).cast("string"))


def round_trip(codec: BytePairCodec, text_col: str = "text") -> Column:
    """Return a struct of the :func:`encode_text` ``ids`` and their ``decoded`` bytes in one pass."""
    return map_texts(
        codec.round_trip, "ids array<int>, decoded binary", text_col, SLICE_BYTES
    )


def _encode_utf8(texts: list[str]) -> Ragged:
    return Ragged.of_bytes(pa.array(texts, pa.large_string()))


def _to_binary_array(
    data: np.ndarray, offsets: np.ndarray, kind: pa.DataType
) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def _pretokenize(texts: Ragged) -> Ragged:
    """Split each text into short strings at positions where :data:`SPLIT_PATTERN` always splits.

    Splits occur before a space or newline adjacent to a visible ASCII character, and between an
    ASCII letter and a following visible ASCII non-letter.
    """
    data = texts.values
    is_visible = np.pad((data > ord(" ")) & (data < 127), 1)
    is_letter = np.pad((data | 32 >= ord("a")) & (data | 32 <= ord("z")), 1)
    is_whitespace = (data == ord(" ")) | (data == ord("\n"))
    is_word_end = is_letter[:-2] & (is_visible & ~is_letter)[1:-1]
    is_boundary = np.append(
        is_whitespace & (is_visible[:-2] | is_visible[2:]) | is_word_end, True
    )
    is_boundary[texts.offsets] = True
    bounds = np.flatnonzero(is_boundary)
    return Ragged(
        _to_binary_array(data, bounds, pa.large_string()),
        np.searchsorted(bounds, texts.offsets),
    )
