"""Language identification with a string kernel.

The blended spectrum presence kernel counts the short n-grams that two texts share, normalised to
remove the effect of text length. A one-vs-rest classifier is fitted for each language by kernel
ridge regression, restricted to a small set of landmark texts (the Nystroem method).
See Ionescu, Popescu and Cahill, "String kernels for native language identification" (CL 2016).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number, xxhash64

from tallyboard.llm.arrays import MAX_CHUNK_CELLS, Ragged, distinct, intersection_sizes
from tallyboard.llm.batches import (
    map_texts,
    to_struct_array,
    slice_texts,
    with_struct_fields,
)
from tallyboard.llm.characters import normalize_texts, hash_ngram_sets
from tallyboard.llm.training import sample_per_label

# N-gram lengths to extract, and the size of their hashes in bits.
NGRAM_ORDERS = (1, 2, 3, 4)
HASH_BITS = 20

# ISO 639 code for an undetermined language.
UNDETERMINED = "und"

# Maximum partitions for aggregating the sample. Each returns a matrix of about landmarks^2 values.
MAX_PARTITIONS = 16

_PREDICTION_SCHEMA = "lang_pred string, score double"


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier, stored as the landmark presence matrix times the dual coefficients.

    Attributes:
        rows: Maps each hashed n-gram to its row in ``weights``. Row 0 is for out-of-vocabulary
            n-grams, which occur in no landmark.
    """

    languages: list[str]
    rows: np.ndarray
    weights: np.ndarray

    def scores(self, texts: list[str]) -> np.ndarray:
        """Return the weighted sum of landmark kernel values for each text and language."""
        ngrams = _extract_ngrams(texts)
        weight_rows = self.rows.take(ngrams.values)
        text_idx = ngrams.owners
        is_used = np.bincount(weight_rows, minlength=len(self.weights)) > 0
        columns = (np.cumsum(is_used) - 1).take(weight_rows)
        weights = self.weights[is_used]
        scores = []
        chunk_size = max(1, MAX_CHUNK_CELLS // len(weights))
        for start in range(0, ngrams.size, chunk_size):
            stop = min(start + chunk_size, ngrams.size)
            chunk = slice(ngrams.offsets[start], ngrams.offsets[stop])
            presence = np.zeros((stop - start, len(weights)))
            presence.ravel()[
                (text_idx[chunk] - start) * len(weights) + columns[chunk]
            ] = 1
            scores.append(presence @ weights)
        return np.concatenate(scores) / np.sqrt(ngrams.lengths)[:, None]

    def predict(self, texts: list[str]) -> pa.StructArray:
        if not self.languages:
            return to_struct_array(
                lang_pred=[UNDETERMINED] * len(texts), score=np.zeros(len(texts))
            )
        # Round off floating-point noise, which depends on the other texts in the matrix product.
        scores = self.scores(texts).round(9)
        has_letter = np.array([any(map(str.isalpha, text)) for text in texts])
        predicted = np.array(self.languages)[scores.argmax(axis=1)]
        return to_struct_array(
            lang_pred=np.where(has_letter, predicted, UNDETERMINED).tolist(),
            score=scores.max(axis=1).clip(0, 1) * has_letter,
        )


def fit_languages(
    docs: DataFrame,
    *,
    rows_per_language: int = 2000,
    landmarks: int = 256,
    penalty: float = 0.01,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "lang",
) -> LanguageModel:
    """Fit a model that predicts the language in ``label_col`` from the text alone.

    Args:
        rows_per_language: Maximum number of training texts per language.
        landmarks: Number of training texts to use as landmarks, split evenly across languages.
            Each language gets at least one.

    Rows with a null id, text or language are skipped, and duplicate rows count once. If no rows
    remain, the model predicts undetermined for every text.
    """
    labels = docs.select(id_col, col(label_col).cast("string"))
    sample = sample_per_label(
        docs, labels, label_col, rows_per_language, id_col, text_col
    )
    languages = sorted(sample.taken)
    weight_rows = np.zeros(2**HASH_BITS, np.int32)
    if not languages:
        return LanguageModel(languages, weight_rows, np.zeros((1, 0)))

    marks = _select_landmarks(sample.rows, max(1, landmarks // len(languages)))
    sums = partial(_normal_equations, marks=marks, languages=languages)
    partial_sums = (
        sample.rows.coalesce(MAX_PARTITIONS).mapInArrow(sums, "sums binary").collect()
    )
    sums = sum(np.frombuffer(row.sums) for row in partial_sums).reshape(marks.size, -1)
    lhs = sums[:, : marks.size] + penalty * presence_kernel(marks, marks)
    dual_coefs = np.linalg.lstsq(lhs, sums[:, marks.size :], rcond=1e-10)[0]

    vocabulary = distinct(marks.values)
    weight_rows[vocabulary] = np.arange(1, len(vocabulary) + 1)
    weights = np.zeros((len(vocabulary) + 1, len(languages)))
    for i, coef in enumerate(dual_coefs):
        weights[weight_rows[marks.part(i, i + 1).values]] += coef / np.sqrt(
            marks.lengths[i]
        )
    return LanguageModel(languages, weight_rows, weights)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add the predicted language, ``lang_pred``, and its ``score`` from 0 to 1 to ``docs``.

    Texts are never truncated. Null texts and texts without letters get ``und`` with score 0. Ties
    go to the language that sorts first. All rows are preserved, including duplicates, and existing
    ``lang_pred`` and ``score`` columns are overwritten.
    """
    return with_struct_fields(
        docs, map_texts(model.predict, _PREDICTION_SCHEMA, text_col), _PREDICTION_SCHEMA
    )


def presence_kernel(left: Ragged, right: Ragged) -> np.ndarray:
    """Compute the normalised presence kernel between two lists of n-gram sets."""
    return intersection_sizes(left, right) / np.sqrt(
        np.outer(left.lengths, right.lengths)
    )


def _extract_ngrams(texts: list[str]) -> Ragged:
    """Return each text's hashed n-gram set; never empty, as normalised text contains a space."""
    return hash_ngram_sets(normalize_texts(texts), NGRAM_ORDERS, HASH_BITS)


def _select_landmarks(sample: DataFrame, per_language: int) -> Ragged:
    rank = row_number().over(
        Window.partitionBy("label").orderBy(xxhash64("text"), "doc_id")
    )
    selected = sample.withColumn("draw", rank).where(col("draw") <= per_language)
    ngrams = map_texts(
        lambda texts: _extract_ngrams(texts).to_arrow(), "array<int>", "text"
    ).alias("grams")
    landmarks = selected.select("label", "draw", ngrams).toArrow()
    landmarks = landmarks.sort_by([("label", "ascending"), ("draw", "ascending")])
    return Ragged.of_lists(landmarks["grams"].combine_chunks())


def _normal_equations(
    batches: Iterator[pa.RecordBatch], marks: Ragged, languages: list[str]
) -> Iterator[pa.RecordBatch]:
    """Compute a partition's ``K'[K Y]``, where K is the landmark kernel and Y one-hot labels."""
    sums = np.zeros((marks.size, marks.size + len(languages)))
    for batch in batches:
        for start, stop in slice_texts(batch["text"], 2**20):
            rows = batch[start:stop].to_pydict()
            kernel = presence_kernel(_extract_ngrams(rows["text"]), marks)
            targets = np.array(rows["label"])[:, None] == np.array(languages)
            sums += kernel.T @ np.hstack((kernel, targets))
    yield pa.record_batch({"sums": [sums.tobytes()]})
