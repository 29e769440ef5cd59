"""Suffix array of a collection of short strings, built column by column with sequential file I/O.

Step ``j`` inserts the suffix of length ``j`` of every string into the collection's Burrows-Wheeler
transform (BWT). Each step streams the previous step's file once and writes the next, so only one
block is in memory. Longest common prefix (LCP) values are updated in the same pass. See Cox,
Garofalo, Rosone and Sciortino, "Lightweight LCP construction for very large collections of strings"
(JDA 2016).

A file stores one packed word per row. The low byte is the symbol preceding the row's suffix, and
the high bits are the LCP with the previous row, so short strings take two bytes per row. Suffix
start positions are not tracked during construction; they are recovered from the final BWT.
"""

import re
from typing import NamedTuple
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

from tallyboard.llm.arrays import Ragged, run_start_mask

# Sentinel that precedes the start of every string. UTF-8 never uses this byte.
MARKER = 255

# Number of file rows that a step holds in memory at once.
BLOCK_ROWS = 2**18


class SortedSuffixes(NamedTuple):
    """Each suffix's start position, LCP with the previous suffix, and preceding symbol."""

    starts: np.ndarray
    commons: np.ndarray
    symbols: np.ndarray


class _Step(NamedTuple):
    """The insertions and LCP updates of one step, ordered by row of its output file."""

    inserted_rows: np.ndarray
    suffixes: np.ndarray
    symbols: np.ndarray
    changed_rows: np.ndarray
    commons: np.ndarray


def to_arrow_uri(path: str) -> str:
    """Convert a fully qualified Hadoop path to a URI for Arrow, whose only S3 scheme is ``s3``."""
    return quote(re.sub(r"^s3[an]://", "s3://", path), safe=":/@")


def build_suffix_array(strings: Ragged, folder: str) -> SortedSuffixes:
    """Return all suffixes of the UTF-8 ``strings`` in sorted order.

    The first rows are the strings' empty suffixes. An LCP never extends past the end of a string,
    and equal suffixes keep the order of their strings. Temporary files are written to a new
    directory under the URI ``folder``, and that directory is deleted afterwards.
    """
    max_length = strings.lengths.max(initial=0)
    if max_length >= 2**24 - 1:
        raise ValueError("a collection holds strings of under 16 MiB")
    word_dtype = np.dtype(np.uint16 if max_length < 2**8 - 1 else np.uint32)
    fs, parent_dir = FileSystem.from_uri(folder)
    temp_dir = f"{parent_dir}/{uuid4().hex}"
    fs.create_dir(temp_dir)
    try:
        words = _build_bwt(strings, word_dtype, fs, temp_dir)
    finally:
        fs.delete_dir(temp_dir)
    symbols = words.astype(np.uint8)
    return SortedSuffixes(
        _recover_suffix_starts(symbols, strings.offsets[1:]), words >> 8, symbols
    )


def _build_bwt(
    strings: Ragged, word_dtype: np.dtype, fs: FileSystem, temp_dir: str
) -> np.ndarray:
    """Run all insertion steps and return the packed BWT and LCP words of the final file."""
    rows = np.arange(strings.size)
    ends = strings.offsets[1:]
    preceding = np.concatenate(([MARKER], strings.values)).astype(np.uint8)
    last_symbols = np.where(strings.lengths > 0, preceding[ends], MARKER)
    preceding[strings.offsets] = MARKER
    step = _Step(rows, ends, last_symbols, rows, np.zeros_like(rows))
    num_rows = 0
    fs.open_output_stream(f"{temp_dir}/0").close()
    while len(step.inserted_rows):
        prev_path = f"{temp_dir}/{num_rows}"
        num_rows = num_rows + len(step.inserted_rows)
        scanner = _BlockScanner()
        with (
            fs.open_input_stream(prev_path) as source,
            fs.open_output_stream(f"{temp_dir}/{num_rows}") as target,
        ):
            for first in range(0, num_rows, BLOCK_ROWS):
                stop = min(first + BLOCK_ROWS, num_rows)
                words, is_new = _merge_block(source, word_dtype, step, first, stop)
                scanner.add(words, is_new)
                target.write(words.view(np.uint8))
        fs.delete_file(prev_path)
        step = scanner.next_step(step, strings.size, preceding)
    with fs.open_input_stream(f"{temp_dir}/{num_rows}") as source:
        return _read_block(source, word_dtype, num_rows)


def _recover_suffix_starts(symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Recover each row's suffix start by following the LF mapping back from the string ``ends``."""
    lf_mapping, starts = np.empty((2, len(symbols)), np.int64)
    lf_mapping[np.argsort(symbols, kind="stable")] = np.arange(len(symbols)) + len(ends)
    rows, positions = np.arange(len(ends)), ends
    while len(rows):
        starts[rows] = positions
        can_extend = symbols[rows] != MARKER
        rows = lf_mapping[rows[can_extend]]
        positions = positions[can_extend] - 1
    return starts


def _read_block(
    source: pa.NativeFile, word_dtype: np.dtype, num_rows: int
) -> np.ndarray:
    return np.frombuffer(
        source.read(num_rows * word_dtype.itemsize), word_dtype, num_rows
    )


def _merge_block(
    source: pa.NativeFile, word_dtype: np.dtype, step: _Step, first: int, stop: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return rows ``first`` to ``stop`` of the new file and a mask of those the step inserts."""
    inserted = slice(*np.searchsorted(step.inserted_rows, (first, stop)))
    positions = step.inserted_rows[inserted] - first
    is_new = np.zeros(stop - first, bool)
    is_new[positions] = True
    words = np.empty(stop - first, word_dtype)
    words[~is_new] = _read_block(source, word_dtype, len(words) - len(positions))
    words[positions] = step.symbols[inserted]
    changed = slice(*np.searchsorted(step.changed_rows, (first, stop)))
    positions = step.changed_rows[changed] - first
    words[positions] = step.commons[changed] << 8 | words[positions] & 255
    return words, is_new


class _BlockScanner:
    """Computes the next step from the blocks of a file as they are written.

    A suffix ``S`` with BWT symbol ``c`` extends to ``cS``, whose position among the suffixes that
    start with ``c`` is the rank of that ``c`` in the BWT. The LCP of ``cS`` with the previous row
    is one more than the minimum LCP since the previous ``c``.
    """

    def __init__(self):
        self.counts = np.zeros(256, np.int64)
        self.least_since = np.full(256, -1, np.int64)
        self.found = []

    def add(self, words: np.ndarray, is_new: np.ndarray) -> None:
        symbols = words.astype(np.uint8)
        # The minimum word also has the minimum LCP, so words can be compared without unpacking.
        max_word = ~words.dtype.type(0)
        words = np.append(words, max_word)
        order = np.argsort(symbols, kind="stable")
        stops = np.searchsorted(
            symbols, np.arange(256, dtype=np.uint8), "right", sorter=order
        )
        counts = np.diff(stops, prepend=0)
        starts, present = stops - counts, counts > 0

        # An insertion sets the LCP of its own row and of the next row, which may come from a
        # later block, so the first row of each symbol is always recomputed as well.
        needs_update = is_new.take(order)
        needs_update[1:] |= needs_update[:-1].copy()
        needs_update[starts[present]] = True
        positions = np.flatnonzero(needs_update[: starts[MARKER]])
        rows = order[positions]
        row_symbols = symbols[rows].astype(np.intp)
        run_starts = np.flatnonzero(run_start_mask(row_symbols))
        bounds = np.stack((order[positions - 1], rows), axis=1) + 1
        bounds[run_starts, 0] = 0
        # Pass the ranges in reverse order so that reduceat skips the gaps between them.
        min_lcp = (
            np.minimum.reduceat(words, bounds[::-1].ravel())[-2::-2].astype(np.int64)
            >> 8
        )
        min_lcp[run_starts] = np.minimum(
            min_lcp[run_starts], self.least_since[row_symbols[run_starts]]
        )
        ranks = positions + (self.counts - starts)[row_symbols]
        self.found.append((symbols[rows], is_new[rows], ranks, min_lcp + 1))

        self.counts += counts
        tail_starts = np.where(present, order[stops - 1] + 1, 0)
        tail_order = np.argsort(tail_starts)
        segment_mins = np.minimum.reduceat(words, tail_starts[tail_order]) >> 8
        self.least_since[present] = max_word >> 8
        tail_mins = np.minimum.accumulate(segment_mins[::-1])[::-1]
        self.least_since[tail_order] = np.minimum(
            self.least_since[tail_order], tail_mins
        )

    def next_step(
        self, prev_step: _Step, num_strings: int, preceding: np.ndarray
    ) -> _Step:
        columns = [np.concatenate(chunks) for chunks in zip(*self.found)]
        order = np.argsort(columns[0], kind="stable")
        symbols, is_new, ranks, lcp = (column[order] for column in columns)
        bucket_starts = num_strings + np.cumsum(self.counts) - self.counts
        rows = bucket_starts.take(symbols) + ranks
        inserted = rows[is_new]
        # Sentinels sort last, so the slice drops strings that are fully inserted.
        suffixes = (
            prev_step.suffixes[
                np.argsort(prev_step.symbols, kind="stable")[: len(inserted)]
            ]
            - 1
        )
        return _Step(inserted, suffixes, preceding.take(suffixes), rows, lcp)
