"""A semi-Markov conditional random field that finds entities made of digits, symbols and words.

Every span of up to :data:`MAX_SEGMENT_TOKENS` tokens that contains a cue, such as a digit, is a
candidate, and is scored for each entity type using span-level features. Viterbi decoding then
chooses boundaries and types jointly. See Sarawagi and Cohen, "Semi-Markov conditional random fields
for information extraction" (NIPS 2004). Computation is vectorized across text windows, one token
position at a time.
"""

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from tallyboard.llm.arrays import Ragged, merge_spans, mix64, run_bounds
from tallyboard.llm.batches import slice_by_size

# Maximum entity length in tokens. A token is a run of letters and digits, or one other character.
MAX_SEGMENT_TOKENS = 16
TOKEN_PATTERN = re.compile(r"[^\W_]+|\S")

# Label 0 marks tokens outside any entity; entity types are numbered from 1.
OUTSIDE_LABEL = 0

FEATURE_BITS = 18

# Approximate number of span end positions scored per block.
BLOCK_TOKENS = 4096

# Tokens that represent the at sign or dot in an email address, and symbols used within entities.
AT_WORDS = ("@", "at")
DOT_WORDS = (".", "dot")
JOINERS = ".-+@()[]:/_,"

# Match every cue token: an at sign, a token with a numeral in any script, or the word "at" in any
# case. Letters above U+FFFF are treated as numerals because a single range is faster to match.
_NUMERALS = "".join(
    c for c in map(chr, range(2**16)) if c.isalnum() and not c.isalpha()
)
_CUE_PATTERNS = (
    re.compile(rf"[@{_NUMERALS}\U00010000-\U0010ffff](?:(?<=@)|(?<=\w)[^\W_]*)"),
    re.compile(r"[aA][tT](?![^\W_])(?<![^\W_]..)"),
)

# Match one side of a cue: the rest of its token, the rest of a span, and two tokens of context.
_CONTEXT_PATTERN = re.compile(
    rf"(?:\s*+(?:{TOKEN_PATTERN.pattern})){{0,{MAX_SEGMENT_TOKENS + 2}}}"
)

_LOG_ZERO = -1e9
_GLUED, _SPACED, _APART = range(3)

# (full text, window start, window end)
TextWindow = tuple[str, int, int]

# (start, end, label)
Entity = tuple[int, int, int]


def luhn_sum(digits: str) -> int:
    """Return the Luhn checksum, which is a multiple of 10 for a valid card number."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return sum(map(int, digits[::-2])) + sum(doubled)


def cued_stretches(text: str) -> list[TextWindow]:
    """Return the context windows around cues, which yield the same entities as the full text."""
    cues = [
        match.span() for pattern in _CUE_PATTERNS for match in pattern.finditer(text)
    ]
    if not cues:
        return []
    reversed_text, size = text[::-1], len(text)
    starts = [
        size - _CONTEXT_PATTERN.match(reversed_text, size - start).end()
        for start, _ in cues
    ]
    ends = [_CONTEXT_PATTERN.match(text, end).end() for _, end in cues]
    starts, ends = merge_spans(np.array(starts), np.array(ends))
    return [(text, start, end) for start, end in zip(starts.tolist(), ends.tolist())]


def _extract_token_attributes(token: str) -> tuple[int, ...]:
    """Return the token attributes used to build features, in :data:`_TOKEN_ATTRIBUTES` order."""
    word = token.lower()
    is_number = token.isascii() and token.isdigit()
    if is_number:
        coarse_shape = "9"
        shape = f"9:{min(len(token), 21)}:{token[0] == '0' and len(token) < 4}"
    elif token.isalpha():
        coarse_shape = shape = word if word in AT_WORDS + DOT_WORDS else "w"
    elif token.isalnum():
        coarse_shape = "w"
        shape = f"w9:{min(len(token) // 5, 4)}"
    else:
        coarse_shape = shape = token if token in JOINERS else "*"
    luhn_digits = token if is_number and len(token) < 20 else ""
    string_attrs = coarse_shape, shape, word if token.isalpha() else shape
    return (
        *(zlib.crc32(attr.encode()) for attr in string_attrs),
        len(token) * is_number,
        token.isalnum() and not is_number,
        is_number and (len(token) > 3 or int(token) > 255),
        0 if token.isalnum() else 2 << JOINERS.find(token) + 1,
        word in AT_WORDS,
        word in AT_WORDS or (token.isalnum() and not token.isalpha()),
        luhn_sum(luhn_digits),
        luhn_sum(f"{luhn_digits}0"),
    )


_TOKEN_ATTRIBUTES = "outline shape word digits is_word is_large symbol is_at is_cue luhn luhn_shifted".split()


class Tokens:
    """The tokens of a batch of text windows, concatenated into flat arrays."""

    def __init__(self, windows: Sequence[TextWindow]):
        vocab: dict[str, int] = {}
        rows, token_counts = [], []
        for text, window_start, window_end in windows:
            row_offset, prev_end = len(rows), -2
            for match in TOKEN_PATTERN.finditer(text, window_start, window_end):
                start, end = match.span()
                is_single_space = start == prev_end + 1 and text[prev_end] == " "
                gap = (
                    _GLUED
                    if start == prev_end
                    else _SPACED if is_single_space else _APART
                )
                rows.append((start, end, gap, vocab.setdefault(match[0], len(vocab))))
                prev_end = end
            token_counts.append(len(rows) - row_offset)
        self.starts, self.ends, gaps, token_ids = (
            np.array(rows, np.int64).reshape(-1, 4).T
        )
        self.stretches = Ragged.of_lengths(token_ids, token_counts)
        self.size = len(token_ids)
        self.places = (
            np.arange(self.size) - self.stretches.offsets[self.stretches.owners]
        )
        vocab_attrs = np.array(
            [_extract_token_attributes(token) for token in vocab], np.int64
        )
        self.traits = dict(
            zip(
                _TOKEN_ATTRIBUTES,
                vocab_attrs.reshape(-1, len(_TOKEN_ATTRIBUTES))[token_ids].T,
            ),
            gap=gaps,
        )

    def steps(self) -> list[np.ndarray]:
        """Group token indices by time step: every window's first token, then second, and so on."""
        order = np.argsort(self.places, kind="stable")
        return np.split(order, run_bounds(self.places[order])[1:])[:-1]

    def candidates(self, last_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of candidate spans, by last token and length, and their hashed features."""
        lookback = np.arange(MAX_SEGMENT_TOKENS)
        token_indices = np.maximum(last_indices[:, None] - lookback, 0)
        attrs = {name: values[token_indices] for name, values in self.traits.items()}
        # A gap precedes its token, so the first token's gap is outside the span.
        inner_gaps = np.pad(attrs["gap"][:, :-1], ((0, 0), (1, 0)))
        candidate_mask = (attrs["is_cue"].cumsum(1) > 0) & (
            (inner_gaps == _APART).cumsum(1) == 0
        )
        rows, start_lookback = np.nonzero(candidate_mask)
        last = last_indices[rows]
        first = last_indices[rows] - start_lookback

        def sum_spans(values: np.ndarray, max_value: int | None = None) -> np.ndarray:
            return values.cumsum(1)[candidate_mask].clip(max=max_value)

        def hash_spans(name: str) -> np.ndarray:
            return sum_spans(
                mix64((attrs[name] << 8 | inner_gaps << 5 | lookback).view(np.uint64))
            )

        n_digits = sum_spans(attrs["digits"], 21)
        n_words = sum_spans(attrs["is_word"], 6)
        n_spaces = sum_spans(inner_gaps, 5)
        n_at_tokens = sum_spans(attrs["is_at"], 2)
        symbol_bits = np.bitwise_or.accumulate(attrs["symbol"], 1)[candidate_mask]
        digit_parity = (attrs["digits"].cumsum(1) - attrs["digits"]) % 2
        passes_luhn = (
            sum_spans(np.where(digit_parity, attrs["luhn_shifted"], attrs["luhn"])) % 10
            == 0
        )
        attr_at = self._near
        templates = (
            (hash_spans("shape"),),
            (hash_spans("outline"),),
            (hash_spans("outline"), hash_spans("digits")),
            (hash_spans("outline"), sum_spans(attrs["is_large"], 1)),
            (n_digits, n_words > 0),
            (n_digits, n_words > 0, symbol_bits),
            (n_digits > 11, n_words > 0, passes_luhn),
            (symbol_bits, n_spaces > 0),
            (n_at_tokens, n_spaces, n_words),
            (attr_at("outline", first, 0), attr_at("outline", last, 0), n_at_tokens),
            (
                attr_at("gap", first, 0),
                attr_at("outline", first, -1),
                attr_at("gap", first, -1) > 0,
            ),
            (
                attr_at("gap", last, 1),
                attr_at("outline", last, 1),
                attr_at("gap", last, 2) > 0,
            ),
            (
                attr_at("gap", last, 1),
                attr_at("gap", last, 2),
                attr_at("outline", last, 2),
            ),
            (attr_at("word", first, -1),),
            (attr_at("word", first, -2), attr_at("outline", first, -1)),
            (attr_at("word", last, 0),),
        )
        features = np.empty((len(templates), len(rows)), np.int64)
        for template_idx, parts in enumerate(templates):
            hashes = np.full(len(rows), template_idx << 40, np.uint64)
            for part in parts:
                hashes = mix64(hashes + part.astype(np.uint64))
            features[template_idx] = hashes >> (64 - FEATURE_BITS)
        return candidate_mask, features

    def _near(self, name: str, token_indices: np.ndarray, offset: int) -> np.ndarray:
        """Return the attribute at ``offset`` from each token, or ``_APART`` outside its window."""
        shifted_indices = (token_indices + offset).clip(0, self.size - 1)
        in_window = self.places[shifted_indices] == self.places[token_indices] + offset
        return np.where(in_window, self.traits[name][shifted_indices], _APART)


@dataclass(frozen=True)
class SegmentModel:
    """A CRF with ``weights`` by hashed feature and entity type, and label ``transitions``."""

    weights: np.ndarray
    transitions: np.ndarray

    def entities(self, windows: Sequence[TextWindow]) -> Iterator[tuple[int, Entity]]:
        """Run Viterbi decoding on each window and yield (window index, entity) pairs."""
        tokens = Tokens(windows)
        incoming = np.tile(self.transitions[OUTSIDE_LABEL], (tokens.size + 1, 1))
        best_scores = np.empty((tokens.size, len(self.transitions)))
        best_lookbacks = np.empty(best_scores.shape, np.int8)
        for last_indices, scores in self._scored_steps(tokens):
            path_scores = _get_incoming_scores(incoming, last_indices) + scores
            best_scores[last_indices], best_lookbacks[last_indices] = path_scores.max(
                axis=1
            ), path_scores.argmax(axis=1)
            _set_incoming_scores(
                incoming,
                tokens,
                last_indices,
                (best_scores[last_indices, :, None] + self.transitions).max(axis=1),
            )

        backpointers = np.column_stack(
            [
                (best_scores + transition_scores).argmax(axis=1)
                for transition_scores in self.transitions.T
            ]
        )
        for window_idx in np.flatnonzero(tokens.stretches.lengths).tolist():
            window_start, stop = tokens.stretches.offsets[
                window_idx : window_idx + 2
            ].tolist()
            label = int(best_scores[stop - 1].argmax())
            while stop > window_start:
                first = stop - 1 - best_lookbacks.item(stop - 1, label)
                if label != OUTSIDE_LABEL:
                    yield window_idx, (
                        tokens.starts.item(first),
                        tokens.ends.item(stop - 1),
                        label,
                    )
                stop = first
                label = backpointers.item(first - 1, label)

    def scores(self, candidate_mask: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Score spans by last token, length and label. Only entities can span multiple tokens."""
        scores = np.full((*candidate_mask.shape, len(self.transitions)), _LOG_ZERO)
        scores[:, 0, OUTSIDE_LABEL] = 0
        scores[candidate_mask, 1:] = self.weights.take(features, axis=0).sum(axis=0)
        return scores

    def _scored_steps(self, tokens: Tokens) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        steps = tokens.steps()
        sizes = np.array([len(step) for step in steps], np.int64)
        for start, stop in slice_by_size(sizes, BLOCK_TOKENS):
            scores = self.scores(*tokens.candidates(np.concatenate(steps[start:stop])))
            yield from zip(
                steps[start:stop], np.split(scores, np.cumsum(sizes[start:stop]))
            )


def fit_segments(
    examples: Sequence[tuple[str, list[Entity]]],
    n_types: int,
    epochs: int = 3,
    batch_size: int = 64,
) -> SegmentModel:
    """Train a model with mini-batch AdaGrad to maximize the likelihood of the gold segmentations."""
    model = SegmentModel(
        np.zeros((2**FEATURE_BITS, n_types), np.float32), np.zeros([n_types + 1] * 2)
    )
    weight_grad_sq_sum = np.ones_like(model.weights)
    transition_grad_sq_sum = np.ones([n_types + 1] * 2)
    batches = [
        _TrainingBatch(examples[start : start + batch_size], n_types)
        for start in range(0, len(examples), batch_size)
    ]
    for batch in batches * epochs:
        weight_grad, transition_grad = batch.gradient(model)
        weight_grad_sq_sum[batch.used] += weight_grad**2
        transition_grad_sq_sum += transition_grad**2
        model.weights[batch.used] -= weight_grad / np.sqrt(
            weight_grad_sq_sum[batch.used]
        )
        model.transitions[:] -= transition_grad / np.sqrt(transition_grad_sq_sum)
    return model


def marginals(
    tokens: Tokens, scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute span marginal probabilities and expected transition counts by forward-backward."""
    incoming = np.tile(transitions[OUTSIDE_LABEL], (tokens.size + 1, 1))
    log_alpha = np.empty((tokens.size, len(transitions)))
    steps = tokens.steps()
    span_probs = np.empty_like(scores)
    prev_label_probs = np.empty((tokens.size, *transitions.shape))
    for last_indices in steps:
        log_alpha[last_indices], span_probs[last_indices] = _logsumexp_and_softmax(
            _get_incoming_scores(incoming, last_indices) + scores[last_indices]
        )
        next_scores, prev_label_probs[last_indices] = _logsumexp_and_softmax(
            log_alpha[last_indices, :, None] + transitions
        )
        _set_incoming_scores(incoming, tokens, last_indices, next_scores)

    # Backward pass: propagate probability from each window's end using the forward softmax weights.
    start_probs = np.zeros((tokens.size + 1, len(transitions)))
    transition_counts = np.zeros_like(transitions)
    is_final = np.roll(tokens.places, -1) == 0
    for position, last_indices in reversed(list(enumerate(steps))):
        final_mask = is_final[last_indices, None]
        transition_probs = (
            prev_label_probs[last_indices]
            * (start_probs[last_indices + 1] * ~final_mask)[:, None]
        )
        transition_counts += transition_probs.sum(axis=0)
        span_probs[last_indices] *= (
            transition_probs.sum(axis=2)
            + final_mask * _logsumexp_and_softmax(log_alpha[last_indices])[1]
        )[:, None]
        lookback = np.arange(min(MAX_SEGMENT_TOKENS, position + 1))
        start_probs[last_indices[:, None] - lookback] += span_probs[
            last_indices, : len(lookback)
        ]
    transition_counts[OUTSIDE_LABEL] += start_probs[:-1][tokens.places == 0].sum(axis=0)
    return span_probs, transition_counts


class _TrainingBatch:
    """A batch of training examples with their candidate spans and gold segmentations."""

    def __init__(self, examples: Sequence[tuple[str, list[Entity]]], n_types: int):
        tokens = self.tokens = Tokens([(text, 0, len(text)) for text, _ in examples])
        self.allowed, features = tokens.candidates(np.arange(tokens.size))
        self.features = features.astype(np.int32)
        self.used = np.flatnonzero(np.bincount(features.ravel()))
        self.spans = np.zeros((tokens.size, MAX_SEGMENT_TOKENS, n_types + 1), bool)
        self.moves = np.zeros((n_types + 1, n_types + 1))
        for example_idx, (_, entities) in enumerate(examples):
            first, stop = tokens.stretches.offsets[example_idx : example_idx + 2]
            entities_by_start = {start: (end, label) for start, end, label in entities}
            prev_label = OUTSIDE_LABEL
            while first < stop:
                end, label = entities_by_start.get(
                    tokens.starts[first], (0, OUTSIDE_LABEL)
                )
                last_offset = np.searchsorted(tokens.ends[first:stop], end)
                self.spans[first + last_offset, last_offset, label] = True
                self.moves[prev_label, label] += 1
                first, prev_label = first + last_offset + 1, label

    def gradient(self, model: SegmentModel) -> tuple[np.ndarray, np.ndarray]:
        """Return the negative log-likelihood gradients for the active weights and transitions."""
        scores = model.scores(self.allowed, self.features)
        span_probs, transition_counts = marginals(
            self.tokens, scores, model.transitions
        )
        errors = (span_probs - self.spans)[self.allowed, 1:]
        # Most candidates quickly reach near-zero probability, so skip their negligible gradients.
        is_significant = np.abs(errors).max(axis=1) > 1e-6
        feature_indices = np.searchsorted(
            self.used, self.features[:, is_significant].ravel()
        )
        errors = np.tile(errors[is_significant].T, len(self.features))
        weight_grad = [
            np.bincount(feature_indices, label_errors, len(self.used))
            for label_errors in errors
        ]
        return np.transpose(weight_grad), transition_counts - self.moves


def _get_incoming_scores(incoming: np.ndarray, last_indices: np.ndarray) -> np.ndarray:
    """Return the score of the prefix before each span that ends at ``last_indices``."""
    return incoming.take(
        last_indices[:, None] - np.arange(MAX_SEGMENT_TOKENS), axis=0, mode="clip"
    )


def _set_incoming_scores(
    incoming: np.ndarray,
    tokens: Tokens,
    last_indices: np.ndarray,
    next_scores: np.ndarray,
) -> None:
    has_next = tokens.places.take(last_indices + 1, mode="wrap") > 0
    incoming[last_indices[has_next] + 1] = next_scores[has_next]


def _logsumexp_and_softmax(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-sum-exp and the softmax along axis 1."""
    max_logit = logits.max(axis=1, keepdims=True)
    exp_logits = np.exp(np.maximum(logits - max_logit, -100))
    total = exp_logits.sum(axis=1, keepdims=True)
    return (max_logit + np.log(total)).squeeze(1), exp_logits / total
