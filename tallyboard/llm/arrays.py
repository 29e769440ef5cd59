"""Hashing, runs and sets on flat NumPy arrays, for use inside tasks."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

# The most cells of a dense matrix that one product works on.
MAX_CHUNK_CELLS = 2**22


class Ragged(NamedTuple):
    """Lists laid end to end: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths) -> "Ragged":
        return cls(values, np.concatenate(([0], np.cumsum(lengths, dtype=np.int64))))

    @classmethod
    def of_lists(cls, lists: pa.Array) -> "Ragged":
        """The values of an Arrow list array, in which a null list counts as empty."""
        lengths = lists.value_lengths().fill_null(0).to_numpy()
        return cls.of_lengths(lists.flatten().to_numpy(zero_copy_only=False), lengths)

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> "Ragged":
        """The bytes of an Arrow string or binary array without nulls. They are not copied."""
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    @property
    def size(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return self.offsets[1:] - self.offsets[:-1]

    @property
    def owners(self) -> np.ndarray:
        """For each value, the number of its list."""
        return np.repeat(np.arange(self.size), self.lengths)

    def owner_of(self, positions: np.ndarray) -> np.ndarray:
        """The number of the list that holds each of these positions."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def part(self, first: int, stop: int) -> "Ragged":
        """The lists from ``first`` up to ``stop``."""
        offsets = self.offsets[first : stop + 1]
        return Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one, with the constants of SplitMix64."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def hash_byte_ngrams(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every ``length`` consecutive bytes, in order of their start."""
    if len(data) < length:
        return np.empty(0, np.uint64)
    covered = min(length, 8)
    padded = np.concatenate((data, np.zeros(7, np.uint8)))
    grams = np.ndarray(len(data) - covered + 1, "<u8", padded, strides=(1,)) & (
        256**covered - 1
    )
    while covered < length:
        step = min(covered, length - covered)
        grams = mix64(grams[:-step] + covered) + grams[step:]
        covered += step
    return mix64(grams)


def ranges(starts: np.ndarray, counts: np.ndarray, step: int = 1) -> np.ndarray:
    """``counts[i]`` numbers from each ``starts[i]`` on, laid end to end."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before * step, counts) + np.arange(counts.sum()) * step


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value starts a run of equal ones."""
    first = np.ones(len(values), bool)
    first[1:] = values[1:] != values[:-1]
    return first


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts, and where the last one ends."""
    return np.append(np.flatnonzero(run_start_mask(values)), len(values))


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in order. A plain sort is far quicker here than ``np.unique``."""
    ordered = np.sort(values)
    return ordered[run_start_mask(ordered)]


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of half-open spans, as spans in order that neither overlap nor touch."""
    starts, ends = np.sort(starts), np.sort(ends)
    opens = np.ones(len(starts), bool)
    opens[1:] = starts[1:] > ends[:-1]
    return starts[opens], ends[np.roll(opens, -1)]


def intersection_sizes(left: Ragged, right: Ragged) -> np.ndarray:
    """How many values each set of ``left`` shares with each set of ``right``.

    This is the product of the two presence matrices, taken in slabs of bounded size.
    """
    shared = np.zeros((left.size, right.size))
    columns = distinct(right.values)
    width = max(1, MAX_CHUNK_CELLS // max(1, left.size, right.size))
    for first in range(0, len(columns), width):
        slab = columns[first : first + width]
        of_right = presence_matrix(right, slab)
        shared += (
            of_right if left is right else presence_matrix(left, slab)
        ) @ of_right.T
    return shared


def presence_matrix(sets: Ragged, columns: np.ndarray) -> np.ndarray:
    """A matrix with a 1 where a set holds a value of ``columns``, which are in order."""
    matrix = np.zeros((sets.size, len(columns)), np.float32)
    inside = np.flatnonzero((sets.values >= columns[0]) & (sets.values <= columns[-1]))
    places = np.searchsorted(columns, sets.values[inside])
    found = columns[places] == sets.values[inside]
    matrix[sets.owner_of(inside[found]), places[found]] = 1
    return matrix
