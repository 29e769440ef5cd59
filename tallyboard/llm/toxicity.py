"""Toxicity scoring with a linear model over character n-grams.

An n-gram's feature value grows logarithmically with the number of contexts it occurs in within a
text. Features are scaled by their naive Bayes log-count ratios before fitting a logistic
regression, so n-grams with higher ratios are regularised less. See Wang and Manning, "Baselines and
bigrams" (ACL 2012).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log, zeroifnull

from tallyboard.llm.arrays import Ragged, run_bounds
from tallyboard.llm.batches import map_texts, to_struct_array, slice_texts
from tallyboard.llm.characters import normalize_texts, iter_ngram_occurrences
from tallyboard.llm.copies import sample_deduplicated
from tallyboard.llm.training import Sample, log_loss, minimise, sigmoid
from tallyboard.sources.scratch import materialize

# N-gram lengths, and the number of bits used for feature hashing.
NGRAM_ORDERS = (3, 5, 7, 9)
HASH_BITS = 22

# N-grams are counted in at most this many partitions, and the partial counts are summed in chunks.
MAX_PARTITIONS = 16
NGRAMS_PER_CHUNK = 2**14

# An n-gram is selected only if its counts differ significantly by label. The cutoff is set so that
# about this many n-grams would pass by chance.
EXPECTED_FALSE_FEATURES = 20

# Minimum log-count ratio of a selected n-gram. This keeps only indicators of toxicity, so neutral
# words in a long text neither inflate nor dilute its score.
MIN_RATIO = 2

# Texts scoring at or above this threshold are classified as toxic.
THRESHOLD = 0.3

_FEATURES_SCHEMA = "numbers array<int>, values array<float>"


@dataclass(frozen=True)
class ToxicityModel:
    """``features`` maps selected n-gram hashes to 1-based indices; ``weights[0]`` is the intercept."""

    features: np.ndarray
    weights: np.ndarray

    def scores(self, texts: list[str]) -> pa.Array:
        indices, values = _extract_features(texts, self.features)
        sums = np.bincount(
            indices.owners, self.weights[indices.values] * values, indices.size
        )
        return pa.array(sigmoid(self.weights[0] + sums))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    rows_per_label: int = 10_000,
    penalty: float = 2.0,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Train a model on the documents that ``labels`` marks as toxic (1) or non-toxic (0).

    Args:
        rows_per_label: Maximum number of training texts per label. Sampled rows are reweighted to
            match the true label distribution.

    Rows with a null id, text or label are skipped. Exact and near-duplicates within a label are
    deduplicated regardless of id, so repeated wording is not mistaken for a predictor of that
    label. Every n-gram that passes feature selection is used. With no toxic examples, every text
    scores 0.
    """
    labels = labels.select(id_col, (col(label_col).cast("int") == 1).alias(label_col))
    sample = sample_deduplicated(
        docs, labels, label_col, rows_per_label, id_col, text_col
    )
    if len(sample.taken) < 2:
        features = np.zeros(2**HASH_BITS, np.uint8)
        return ToxicityModel(
            features, np.array([np.inf if True in sample.taken else -np.inf])
        )

    selected = _log_count_ratios(sample).toArrow().sort_by("gram")
    features = np.zeros(2**HASH_BITS, np.min_scalar_type(len(selected)))
    features[selected["gram"].to_numpy()] = np.arange(1, len(selected) + 1)
    scales = np.append(1, selected["ratio"].to_numpy())

    vectors = map_texts(
        partial(_extract_features_batch, features=features), _FEATURES_SCHEMA, "text"
    )
    rows = (
        sample.rows.withColumn("found", vectors)
        .select("doc_id", "label", "found.*")
        .toArrow()
    )
    rows = rows.sort_by([("doc_id", "ascending"), ("label", "ascending")])
    is_toxic = rows["label"].to_numpy()
    clean_weight, toxic_weight = (
        sample.available[k] / sample.taken[k] for k in (False, True)
    )
    sample_weights = np.where(is_toxic, toxic_weight, clean_weight)
    indices = Ragged.of_lists(rows["numbers"].combine_chunks())
    values = Ragged.of_lists(rows["values"].combine_chunks()).values
    return ToxicityModel(
        features,
        _fit_logistic_regression(
            indices, values, scales, is_toxic, sample_weights, penalty
        ),
    )


def toxicity_score(model: ToxicityModel, text_col: str = "text") -> Column:
    """Return the probability that a text is toxic. The result is never null.

    Texts are never truncated. Null or empty texts get the same score as a text with no known
    n-grams, and identical texts get identical scores.
    """
    return map_texts(model.scores, "double", text_col)


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Keep rows with :func:`toxicity_score` below ``threshold``, preserving duplicates and columns."""
    return docs.where(toxicity_score(model, text_col) < threshold)


def _log_count_ratios(sample: Sample) -> DataFrame:
    """Return ``gram`` and ``ratio`` for n-grams that pass the log-likelihood and ratio cutoffs."""
    chunks = sample.rows.coalesce(MAX_PARTITIONS).mapInArrow(
        _count_ngrams, "first long, counts binary"
    )
    counts = chunks.groupBy("first").applyInArrow(
        _sum_ngram_counts, "gram long, clean long, toxic long"
    )
    counts = materialize(counts, "grams")
    clean, toxic = col("clean"), col("toxic")
    totals = counts.agg(F.count("*"), F.sum(clean), F.sum(toxic)).first()
    num_ngrams, total_clean, total_toxic = (total or 1 for total in totals)
    toxic_share = total_toxic / (total_toxic + total_clean)

    def llr_term(count: Column, expected_share: float) -> Column:
        return zeroifnull(count * log(count / (clean + toxic) / expected_share))

    # One pseudocount, split in proportion to the totals, shrinks rare n-grams' ratios towards 0.
    ratio = log((toxic + toxic_share) / total_toxic) - log(
        (clean + 1 - toxic_share) / total_clean
    )
    llr = llr_term(toxic, toxic_share) + llr_term(clean, 1 - toxic_share)
    selected = counts.where(
        (llr > math.log(num_ngrams / EXPECTED_FALSE_FEATURES)) & (ratio >= MIN_RATIO)
    )
    return selected.select("gram", ratio.alias("ratio"))


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each n-gram's occurrences in a partition, separately for clean and toxic texts."""
    counts = np.zeros((2, 2**HASH_BITS), np.int32)
    for batch in batches:
        for start, stop in slice_texts(batch["text"]):
            texts = normalize_texts(batch["text"][start:stop].to_pylist())
            labels = batch["label"][start:stop].cast(pa.int64()).to_numpy()
            for row_ids, ngrams in iter_ngram_occurrences(
                texts, NGRAM_ORDERS, HASH_BITS
            ):
                np.add.at(
                    counts.ravel(), labels[row_ids] << HASH_BITS | ngrams, np.int32(1)
                )
    for start in range(0, 2**HASH_BITS, NGRAMS_PER_CHUNK):
        chunk = counts[:, start : start + NGRAMS_PER_CHUNK]
        yield pa.record_batch({"first": [start], "counts": [chunk.tobytes()]})


def _sum_ngram_counts(slabs: pa.Table) -> pa.Table:
    partial_counts = (
        np.frombuffer(chunk, np.int32).astype(np.int64)
        for chunk in slabs["counts"].to_pylist()
    )
    clean, toxic = sum(partial_counts).reshape(2, -1)
    ngrams = slabs["first"][0].as_py() + np.arange(len(clean))
    return pa.table({"gram": ngrams, "clean": clean, "toxic": toxic}).filter(
        clean + toxic > 0
    )


def _extract_features(
    texts: list[str], features: np.ndarray
) -> tuple[Ragged, np.ndarray]:
    """Return the sparse feature indices and values of each text."""
    occurrences = iter_ngram_occurrences(
        normalize_texts(texts), NGRAM_ORDERS, HASH_BITS, features
    )
    keys = np.sort(
        np.concatenate(
            [row_ids << 32 | features[ngrams] for row_ids, ngrams in occurrences]
        )
    )
    bounds = run_bounds(keys)
    row_ids, feature_ids = np.divmod(keys[bounds[:-1]], 2**32)
    indices = Ragged.of_lengths(
        feature_ids.astype(np.int32), np.bincount(row_ids, minlength=len(texts))
    )
    return indices, (1 + np.log(np.diff(bounds))).astype(np.float32)


def _extract_features_batch(texts: list[str], features: np.ndarray) -> pa.StructArray:
    indices, values = _extract_features(texts, features)
    return to_struct_array(
        numbers=indices.to_arrow(), values=Ragged(values, indices.offsets).to_arrow()
    )


def _fit_logistic_regression(
    indices: Ragged,
    values: np.ndarray,
    scales: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Fit a logistic regression on scaled features and return the weights times the scales."""
    row_ids = indices.owners
    feature_ids = indices.values.astype(np.intp)

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        terms = (weights * scales).take(feature_ids) * values
        logits = weights[0] + np.bincount(row_ids, terms, indices.size)
        loss, errors = log_loss(logits, labels, sample_weights)
        gradient = scales * np.bincount(
            feature_ids, errors.take(row_ids) * values, len(scales)
        )
        gradient[0] = errors.sum()
        return loss, gradient

    return scales * minimise(objective, np.append(0, np.full(len(scales) - 1, penalty)))
