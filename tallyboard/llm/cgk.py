"""Find the benchmark items within a small edit distance of a text window.

The CGK embedding is a random walk that copies a string symbol by symbol, using a random bit per
step and symbol to decide whether to advance. Walks over two similar strings resynchronize after
each edit, so a small edit distance becomes a small Hamming distance (Chakraborty, Goldenberg and
Koucky, STOC 2016). Bits sampled from the embedding then serve as locality-sensitive hashing (LSH)
keys (Zhang and Zhang, KDD 2017).
"""

import json
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

from tallyboard.llm.arrays import run_start_mask, distinct, mix64, ranges
from tallyboard.llm.characters import code_points

# Number of walks per LSH repetition and of keys per walk. A key is 64 bits of the embedding,
# sampled one symbol at a time.
NUM_WALKS = 8
KEYS_PER_WALK = 16
SYMBOLS_PER_KEY = 8

# Recall is measured on enough edited items to expect this many misses at the target recall.
EXPECTED_MISSES = 5

# Settings that would need more repetitions than this are rejected.
MAX_REPETITIONS = 256


class BenchmarkItem(NamedTuple):
    """A full benchmark item and its maximum allowed edit distance."""

    item_id: int | None
    text: str
    edits: int


@dataclass(frozen=True)
class ItemGroup:
    """Short items and chunks of long items that have similar lengths and share a window size.

    Attributes:
        edits: The maximum allowed edit distance for each entry in ``texts``.
        owners: For each entry in ``texts``, the index of its parent item in ``items``.
    """

    items: list[BenchmarkItem] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)
    edits: list[int] = field(default_factory=list)
    owners: list[int] = field(default_factory=list)

    @classmethod
    def from_json(cls, json_str: str) -> "ItemGroup":
        items, *chunk_fields = json.loads(json_str)
        return cls([BenchmarkItem(*item) for item in items], *chunk_fields)

    def to_json(self) -> str:
        return json.dumps(
            [self.items, self.texts, self.edits, self.owners], ensure_ascii=False
        )

    @property
    def stride(self) -> int:
        """The distance between window starts, and the number of shifts indexed per item."""
        return min(8, 1 + self._shortest_match // 10)

    @property
    def window(self) -> int:
        """The largest window size that guarantees every match contains a full window."""
        return self._shortest_match - self.stride + 1

    @property
    def longest_match(self) -> int:
        """The maximum length of a substring that can match a full item."""
        return max(len(item.text) + item.edits for item in self.items)

    @property
    def _shortest_match(self) -> int:
        return min(len(text) - edits for text, edits in zip(self.texts, self.edits))


def as_symbols(codes: np.ndarray) -> np.ndarray:
    """Truncate code points to nonzero bytes. Zero is reserved for padding."""
    return np.maximum(codes.astype(np.uint8), 1)


def embed(windows: np.ndarray, advance_bits: np.ndarray) -> np.ndarray:
    """Return the CGK embeddings of the rows of ``windows``, indexed by step, walk and row.

    A walk advances where ``advance_bits[step, walk, symbol]`` is 1. Past the end it emits zeros.
    """
    num_windows, width = windows.shape
    num_steps, num_walks, alphabet_size = advance_bits.shape
    padded = np.pad(windows, ((0, 0), (0, 1))).ravel()
    pointers = np.tile(np.arange(num_windows) * (width + 1), (num_walks, 1))
    walk_offsets = np.arange(num_walks)[:, None] * alphabet_size
    embeddings = np.empty((num_steps, num_walks, num_windows), np.uint8)
    for step in range(num_steps):
        embeddings[step] = padded.take(pointers)
        pointers += advance_bits[step].take(walk_offsets + embeddings[step])
    return embeddings


class _LshRepetition:
    """One set of random walks and sampled positions, with the LSH keys of the item windows."""

    def __init__(
        self, windows: np.ndarray, items: np.ndarray, rng: np.random.Generator
    ):
        # A walk advances on every second step on average.
        num_steps = 2 * windows.shape[1]
        self.coins = rng.integers(0, 2, (num_steps, NUM_WALKS, 256), np.uint8)
        self.coins[:, :, 0] = 0
        self.places = rng.integers(
            0, num_steps, (NUM_WALKS, KEYS_PER_WALK * SYMBOLS_PER_KEY)
        )
        keys = self.keys_of(windows).ravel()
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        items = items[order // (NUM_WALKS * KEYS_PER_WALK)]
        is_first = run_start_mask(keys) | run_start_mask(items)
        self.keys = keys[is_first]
        self.items = items[is_first]

    def keys_of(self, windows: np.ndarray) -> np.ndarray:
        sampled = embed(windows, self.coins)[self.places, np.arange(NUM_WALKS)[:, None]]
        keys = np.ascontiguousarray(sampled.reshape(-1, len(windows)).T).view(np.uint64)
        return keys ^ mix64(np.arange(keys.shape[1], dtype=np.uint64))

    def collisions(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = self.keys_of(windows).ravel()
        bucket_starts = np.searchsorted(self.keys, keys)
        hits = np.flatnonzero(self.keys.take(bucket_starts, mode="clip") == keys)
        counts = np.searchsorted(self.keys, keys[hits], "right") - bucket_starts[hits]
        rows = np.repeat(hits // (NUM_WALKS * KEYS_PER_WALK), counts)
        return rows, self.items[ranges(bucket_starts[hits], counts)]


class CgkIndex:
    """LSH index over a group of items, with repetitions added until it reaches a target recall.

    Recall is measured on copies of the items with the maximum allowed number of edits applied at
    random positions. An exact copy always collides with its item.
    """

    def __init__(self, group: ItemGroup, recall: float):
        self.size = len(group.texts)
        rng = np.random.default_rng(0)
        texts = [as_symbols(code_points([text]).values) for text in group.texts]
        width, shifts = group.window, range(group.stride)
        windows = np.array(
            [text[shift : shift + width] for text in texts for shift in shifts]
        )
        items = np.repeat(np.arange(self.size), len(shifts))

        missed = np.arange(int(EXPECTED_MISSES / (1 - recall))) % self.size
        edited_texts = (
            _apply_random_edits(texts[item], group.edits[item], rng) for item in missed
        )
        trials = np.array(
            [edited[rng.integers(len(shifts)) :][:width] for edited in edited_texts]
        )
        self.repetitions = []
        # Stop at half the expected misses to leave a margin for sampling error.
        while len(missed) > EXPECTED_MISSES // 2:
            if len(self.repetitions) == MAX_REPETITIONS:
                raise ValueError(
                    f"a recall of {recall} is out of reach; allow fewer edits"
                )
            self.repetitions.append(_LshRepetition(windows, items, rng))
            rows, hit_items = self.repetitions[-1].collisions(trials)
            matched = rows[hit_items == missed[rows]]
            missed, trials = np.delete(missed, matched), np.delete(
                trials, matched, axis=0
            )

    def candidates(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the window and item indices of the distinct pairs that share an LSH key."""
        collisions = (repetition.collisions(windows) for repetition in self.repetitions)
        pairs = np.concatenate(
            [distinct(rows * self.size + items) for rows, items in collisions]
        )
        return np.divmod(distinct(pairs), self.size)


def _apply_random_edits(
    text: np.ndarray, num_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Return ``text`` after ``num_edits`` random insertions, deletions and substitutions."""
    symbols = text.tolist()
    for edit_type, new_symbol in zip(
        rng.integers(0, 3, num_edits), rng.choice(text, num_edits)
    ):
        position = rng.integers(len(symbols))
        symbols[position : position + (edit_type > 0)] = (
            [] if edit_type == 1 else [new_symbol]
        )
    return np.array(symbols, np.uint8)


def substring_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance from ``pattern`` to any substring of ``text``.

    Uses the bit-parallel algorithm of Myers (JACM 1999).
    """
    if pattern in text:
        return 0
    char_masks: dict[str, int] = {}
    for position, character in enumerate(pattern):
        char_masks[character] = char_masks.get(character, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << (len(pattern) - 1)
    vert_pos, vert_neg = full_mask, 0
    min_distance = distance = len(pattern)
    for character in text:
        match_or_neg = char_masks.get(character, 0) | vert_neg
        diag_zero = ((match_or_neg & vert_pos) + vert_pos) ^ vert_pos | match_or_neg
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        min_distance = min(min_distance, distance)
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        vert_pos = (horiz_neg << 1 | ~(horiz_pos << 1 | diag_zero)) & full_mask
    return min_distance
