"""Size-limited stratified sampling of labelled texts, and the optimiser shared by small models."""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, lit, pmod, xxhash64

from tallyboard.llm.arrays import ranges, run_bounds
from tallyboard.llm.batches import clean_text
from tallyboard.sources.scratch import materialize

# Maps a weight vector to its loss and gradient.
Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


class Sample(NamedTuple):
    """Materialized ``rows`` (doc_id, label, text), with sampled and total row counts per label."""

    rows: DataFrame
    taken: dict
    available: dict


def in_fold(id_col: str, fold: int, num_folds: int) -> Column:
    """Return whether a row is in ``fold``, by the CRC-32 of its string id modulo ``num_folds``."""
    return crc32(col(id_col).cast("string").cast("binary")) % num_folds == fold


def sample_per_label(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    rows_per_label: int,
    id_col: str,
    text_col: str,
) -> Sample:
    """Sample up to ``rows_per_label`` untruncated texts per label, based on a hash of their ids.

    Rows with a null id, label or text are skipped, and duplicate rows count once.
    """
    non_null_docs = docs.where(col(text_col).isNotNull())
    texts = non_null_docs.select(
        col(id_col).alias("doc_id"), clean_text(text_col).alias("text")
    )
    labelled = (
        labels.select(id_col, label_col).toDF("doc_id", "label").dropna().distinct()
    )
    labelled = materialize(
        labelled.join(texts.select("doc_id").distinct(), "doc_id"), "labels"
    )
    counts = labelled.groupBy("label").count()

    # Prefilter to slightly more rows than needed, to bound the ids collected to the driver.
    uniform_hash = pmod(xxhash64("doc_id"), lit(2**52)) / 2**52
    candidates = labelled.join(broadcast(counts), "label").withColumn(
        "draw", uniform_hash
    )
    candidates = candidates.where(
        col("draw") * col("count") < 1.2 * rows_per_label + 50
    ).toArrow()
    candidates = candidates.sort_by([("label", "ascending"), ("draw", "ascending")])
    bounds = run_bounds(candidates["label"].to_numpy())
    sample_sizes = np.minimum(np.diff(bounds), rows_per_label)
    sampled = candidates.take(ranges(bounds[:-1], sample_sizes)).select(
        labelled.columns
    )

    sampled = broadcast(docs.sparkSession.createDataFrame(sampled, labelled.schema))
    rows = (
        texts.join(sampled, "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )
    first_per_label = candidates.take(bounds[:-1]).to_pydict()
    return Sample(
        materialize(rows, "sample"),
        dict(zip(first_per_label["label"], sample_sizes.tolist())),
        dict(zip(first_per_label["label"], first_per_label["count"])),
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


def log_loss(
    logits: np.ndarray, labels: np.ndarray, sample_weights
) -> tuple[float, np.ndarray]:
    """Return the weighted logistic loss and its gradient with respect to the logits."""
    losses = np.logaddexp(0, logits) - labels * logits
    return np.sum(sample_weights * losses), sample_weights * (sigmoid(logits) - labels)


def minimise(
    objective: Objective, penalties: np.ndarray, max_iter: int = 100
) -> np.ndarray:
    """Minimise a convex loss plus per-weight L2 penalties with L-BFGS and return the weights."""

    def penalised_objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = objective(weights)
        return loss + penalties @ weights**2 / 2, gradient + penalties * weights

    weights, history = np.zeros(len(penalties)), deque(maxlen=10)
    loss, gradient = penalised_objective(weights)
    for _ in range(max_iter):
        step = -_lbfgs_direction(gradient, history)
        if -(gradient @ step) <= 1e-7 * max(1, loss):
            break
        while (trial := penalised_objective(weights + step))[0] > loss + 1e-4 * (
            gradient @ step
        ):
            step /= 2
        if (grad_diff := trial[1] - gradient) @ step > 0:
            history.append((step, grad_diff))
        weights, (loss, gradient) = weights + step, trial
    return weights


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian using the two-loop recursion."""
    if not history:
        return gradient / max(1, np.linalg.norm(gradient))
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
