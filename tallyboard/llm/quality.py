"""Text quality scoring by classifying each line as good or bad.

A linear-chain conditional random field (CRF) uses the features of each line and its two neighbours,
and favours giving adjacent lines the same label. A text's score is the length-weighted mean of its
lines' marginal probabilities of being good.

Training labels are document-level only. All lines of a good document are treated as good. Lines of
a bad document are treated as bad, unless a preliminary per-line classifier predicts them as good.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, regexp_count, xxhash64

from tallyboard.llm.arrays import Ragged, run_start_mask, distinct
from tallyboard.llm.batches import map_texts, to_struct_array
from tallyboard.llm.characters import (
    CAPITAL,
    CHAR_CLASSES,
    SPACE,
    STOP,
    SYMBOL,
    code_points,
    split_words,
)
from tallyboard.llm.training import sample_per_label, log_loss, minimise, sigmoid

# Minimum score for a text to be classified as good.
THRESHOLD = 0.7

# Length of a line's feature vector.
NUM_LINE_FEATURES = 13

# Added to the denominators of character and word ratios, which are noisy for short lines.
SMOOTHING_CHARACTERS = 20
SMOOTHING_WORDS = 4

# Regularisation multiplier for the features of neighbouring lines relative to a line's own. Without
# it, the model learns where bad lines tend to appear rather than what they look like.
NEIGHBOUR_PENALTY = 1000

_LINE_FEATURES_SCHEMA = "features array<double>, lengths array<long>"


@dataclass(frozen=True)
class QualityModel:
    """A CRF with emission ``weights`` and a transition weight ``bond`` for same-label lines."""

    weights: np.ndarray
    bond: float

    def scores(self, texts: list[str]) -> pa.Array:
        features, lines = extract_line_features(texts)
        marginals, _, _ = forward_backward(
            _add_context_features(features, lines) @ self.weights, self.bond, lines
        )
        good_length = np.bincount(lines.owners, marginals * lines.values, lines.size)
        total_length = np.bincount(lines.owners, lines.values, lines.size)
        # Round off floating-point noise, which depends on the other texts in the matrix product.
        return pa.array((good_length / np.maximum(total_length, 1)).round(12))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    rows_per_label: int = 2000,
    most_lines: int = 200_000,
    penalty: float = 0.01,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityModel:
    """Fit a quality model on the documents that ``labels`` marks as good (1) or bad (0).

    Args:
        rows_per_label: Maximum number of training texts per label.
        most_lines: Maximum total number of training lines. If it is exceeded, the texts with the
            most lines are dropped.

    Rows with a null id, text or label are skipped, and duplicate rows count once. If no rows
    remain, the model gives every line a probability of 0.5.
    """
    labels = labels.select(id_col, (col(label_col).cast("int") == 1).alias(label_col))
    sample = sample_per_label(
        docs, labels, label_col, rows_per_label, id_col, text_col
    ).rows
    sample = sample.withColumn("draw", xxhash64("label", "doc_id"))
    sort_key = array(regexp_count("text", lit("\n")) + 1, "draw")
    for (doc_key,) in sorted(sample.select(sort_key).collect()):
        most_lines -= doc_key[0]
        if most_lines < 0:
            sample = sample.where(sort_key < lit(doc_key))
            break

    line_features = map_texts(
        _extract_features_batch, _LINE_FEATURES_SCHEMA, "text"
    ).alias("lines")
    rows = sample.select("draw", "label", line_features).toArrow().sort_by("draw")
    features, lines = map(Ragged.of_lists, rows["lines"].combine_chunks().flatten())
    features = features.values.reshape(-1, NUM_LINE_FEATURES)
    line_labels = _infer_line_labels(features, lines, rows["label"].to_numpy(), penalty)
    return _fit_crf(_add_context_features(features, lines), lines, line_labels, penalty)


def quality_score(model: QualityModel, text_col: str = "text") -> Column:
    """Return the expected fraction of each text that is in good lines, from 0 to 1; never null.

    Texts are never truncated. Blank lines are ignored, so null or blank texts score 0. Identical
    texts get identical scores.
    """
    return map_texts(model.scores, "double", text_col, limit=2**18)


def extract_line_features(texts: list[str]) -> tuple[np.ndarray, Ragged]:
    """Return one feature row per non-blank line, and those lines' lengths grouped by text."""
    codes, offsets = code_points([f"{text}\n" for text in texts])
    char_classes = CHAR_CLASSES.take(codes)
    newlines = np.flatnonzero(codes == ord("\n"))
    raw_lengths = np.diff(newlines, prepend=-1)
    n_lines = len(newlines)
    n_classes = SYMBOL + 1
    bins = np.repeat(np.arange(n_lines) * n_classes, raw_lengths) + char_classes
    class_counts = np.bincount(bins, minlength=n_lines * n_classes).reshape(
        n_lines, n_classes
    )

    words = split_words(codes, char_classes)
    line_idx = np.searchsorted(newlines, words.starts)
    line_word_keys = line_idx << 32 | (words.hashes >> 32).view(np.int64)
    n_words = np.bincount(line_idx, minlength=n_lines)
    n_adjacent_repeats = n_words - np.bincount(
        line_idx[run_start_mask(line_word_keys)], minlength=n_lines
    )
    n_repeats = n_words - np.bincount(distinct(line_word_keys) >> 32, minlength=n_lines)

    non_blank = np.flatnonzero(n_words)
    non_space = np.flatnonzero(char_classes != SPACE)
    lengths = raw_lengths[non_blank] - 1
    n_words = n_words[non_blank]
    features = np.column_stack(
        (
            class_counts[non_blank] / (lengths + SMOOTHING_CHARACTERS)[:, None],
            np.log(lengths) / 5,
            np.log((lengths + SMOOTHING_CHARACTERS) / (n_words + SMOOTHING_WORDS)) / 2,
            n_adjacent_repeats[non_blank] / (n_words + SMOOTHING_WORDS),
            n_repeats[non_blank] / (n_words + SMOOTHING_WORDS),
            char_classes[words.starts[run_start_mask(line_idx)]] == CAPITAL,
            char_classes[non_space[np.searchsorted(non_space, newlines[non_blank]) - 1]]
            == STOP,
        )
    )
    return features, Ragged(lengths, np.searchsorted(newlines[non_blank], offsets))


def forward_backward(
    emissions: np.ndarray, transition: float, lines: Ragged
) -> tuple[np.ndarray, float, float]:
    """Return each line's marginal P(good), the expected count of same-label transitions, and log Z.

    A label sequence scores the ``emissions`` of its good lines plus ``transition`` for each pair of
    adjacent lines with the same label. Labels are binary, so each message is a single log-odds
    value. The passes are vectorised across texts, advancing one line per step.
    """

    def compute_message(log_odds: np.ndarray) -> np.ndarray:
        return np.logaddexp(log_odds + transition, 0) - np.logaddexp(
            log_odds, transition
        )

    forward = emissions.copy()
    backward = emissions.copy()
    order = np.argsort(-lines.lengths)
    first_lines = lines.offsets[order]
    last_lines = lines.offsets[order + 1] - 1
    steps = np.arange(1, lines.lengths.max(initial=0))
    for step, n_active in zip(steps, np.searchsorted(-lines.lengths[order], -steps)):
        forward_idx = first_lines[:n_active] + step
        backward_idx = last_lines[:n_active] - step
        forward[forward_idx] += compute_message(forward[forward_idx - 1])
        backward[backward_idx] += compute_message(backward[backward_idx + 1])

    has_next = ~np.roll(run_start_mask(lines.owners), -1)
    alpha = forward[has_next]
    beta = backward[np.roll(has_next, 1)]
    same_label_probs = sigmoid(
        transition + np.logaddexp(alpha + beta, 0) - np.logaddexp(alpha, beta)
    )
    log_z = np.logaddexp(forward, transition * has_next).sum()
    return sigmoid(forward + backward - emissions), same_label_probs.sum(), log_z


def _extract_features_batch(texts: list[str]) -> pa.StructArray:
    features, lines = extract_line_features(texts)
    doc_features = Ragged(features.ravel(), lines.offsets * NUM_LINE_FEATURES)
    return to_struct_array(features=doc_features.to_arrow(), lengths=lines.to_arrow())


def _add_context_features(features: np.ndarray, lines: Ragged) -> np.ndarray:
    """Append a bias term and the previous and next lines' features, zero-padded at text edges."""
    current = np.column_stack((features, np.ones(len(features))))
    has_previous = ~run_start_mask(lines.owners)[:, None]
    previous = np.roll(current, 1, axis=0) * has_previous
    following = np.roll(current * has_previous, -1, axis=0)
    return np.hstack((current, previous, following))


def _infer_line_labels(
    features: np.ndarray, lines: Ragged, doc_labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Infer whether each line is good from the document labels, using logistic regression.

    If the predicted line labels would make a bad document score as good, all its lines are bad.
    """
    design_matrix = np.column_stack((features, np.ones(len(features))))
    doc_idx = lines.owners
    length_fractions = (
        lines.values / np.bincount(doc_idx, lines.values, lines.size)[doc_idx]
    )

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss, errors = log_loss(
            design_matrix @ weights, doc_labels[doc_idx], length_fractions
        )
        return loss, errors @ design_matrix

    predicted_good = (
        design_matrix @ minimise(objective, np.full(design_matrix.shape[1], penalty))
        > 0
    )
    below_threshold = (
        np.bincount(doc_idx, length_fractions * predicted_good, lines.size) < THRESHOLD
    )
    return doc_labels[doc_idx] | (predicted_good & below_threshold[doc_idx])


def _fit_crf(
    features: np.ndarray, lines: Ragged, line_labels: np.ndarray, penalty: float
) -> QualityModel:
    """Fit the CRF to the line labels by regularised maximum likelihood."""
    observed_same = np.count_nonzero(
        ~run_start_mask(line_labels) & ~run_start_mask(lines.owners)
    )

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        emissions = features @ weights[:-1]
        transition = weights[-1]
        marginals, expected_same, log_z = forward_backward(emissions, transition, lines)
        loss = log_z - emissions @ line_labels - transition * observed_same
        return loss, np.append(
            (marginals - line_labels) @ features, expected_same - observed_same
        )

    penalties = np.full(features.shape[1] + 1, penalty * NEIGHBOUR_PENALTY)
    penalties[: NUM_LINE_FEATURES + 1] = penalty
    weights = minimise(objective, penalties)
    return QualityModel(weights[:-1], weights[-1])
