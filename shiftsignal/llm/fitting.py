"""Shared model training utilities: distributed array sums and small logistic regressions."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shiftsignal.functions.frames import aggregate

_NEWTON_STEPS = 100
_STEP_SIZES = 0.5 ** np.arange(20)


def sum_batches(
    df: DataFrame,
    shape: tuple[int, ...],
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
) -> np.ndarray:
    """Sum all record batches into an array of the given shape, using ``accumulate`` in place.

    Each task builds a partial array and Spark sums them element-wise, so only one is collected.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            accumulate(sums, batch)
        nonzero_indices = np.flatnonzero(sums)
        yield pa.record_batch(
            {"cell": nonzero_indices, "value": sums.take(nonzero_indices)}
        )

    partial_sums_df = df.mapInArrow(compute_partial_sums, "cell long, value double")
    table = aggregate(partial_sums_df, ["cell"], value="sum(value)").toArrow()
    total = np.zeros(shape)
    total.put(table["cell"].to_numpy(), table["value"].to_numpy())
    return total


def binary_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``, dropping other values and conflicting labels."""
    valid_df = labels.where(f"doc_id IS NOT NULL AND `{column}` IN (0, 1)")
    min_max_df = aggregate(
        valid_df, ["doc_id"], label=f"int(min(`{column}`))", most=f"max(`{column}`)"
    )
    return min_max_df.where("label = most").drop("most")


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic_regression(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    prior: np.ndarray,
    pull: float,
) -> np.ndarray:
    """Fit logistic regression weights on rows weighted by ``counts``, with targets in [0, 1].

    An L2 penalty of strength ``pull`` shrinks the weights toward ``prior``, so empty input returns
    the prior. It also keeps the weights finite when the classes are linearly separable.
    """

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        penalty = pull * np.sum((weights - prior) ** 2) / 2
        return counts @ (np.logaddexp(0, logits) - targets * logits) + penalty

    weights = prior.astype(np.float64)
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - targets)) + pull * (weights - prior)
        hessian = (features.T * (counts * probs * (1 - probs))) @ features
        step = np.linalg.solve(hessian + pull * np.eye(len(prior)), gradient)
        loss_threshold = loss(weights) * (1 - 1e-12)
        candidates = (weights - step_size * step for step_size in _STEP_SIZES)
        next_weights = next((w for w in candidates if loss(w) < loss_threshold), None)
        if next_weights is None:
            break
        weights = next_weights
    return weights


def count_distinct_rows(df: DataFrame) -> np.ndarray:
    """Collect the sorted distinct rows with counts appended. Columns must have low cardinality."""
    row_counts = sorted(map(tuple, df.groupBy(*df.columns).count().collect()))
    return np.array(row_counts, np.float64).reshape(-1, len(df.columns) + 1)
