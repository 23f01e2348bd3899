"""Unsupervised anomaly detection on each employee's combination of behaviour changes.

The score is a robust Mahalanobis distance from the median employee across all clients. It accounts
for correlated changes, such as arriving and leaving later, so it also flags employees whose changes
are individually small but jointly unusual. Spark makes three passes, for quantiles, covariances and
distances; only a 6x6 matrix is processed on the driver.
"""

import numpy as np
from pyspark.sql import DataFrame

from shiftsignal.functions.arithmetic import clamp, double
from shiftsignal.functions.frames import aggregate, with_columns
from shiftsignal.learning.moments import second_moments

# Minimum standard deviation per feature, so that near-constant features get no inflated z-scores.
MIN_STDDEVS = {
    "presence_change": 0.02,
    "absence_change": 0.1,
    "hours_change": 0.02,
    "arrival_change": 5.0,
    "departure_change": 5.0,
    "non_workday_change": 1.0,
}

# Width of the central 90% of a normal distribution, in standard deviations. The interquartile range
# would be too narrow: most employees barely change, so any ordinary change would look extreme.
_NORMAL_RANGE_STDDEVS = 3.29

# The covariance is estimated from winsorized z-scores, so that outliers cannot mask themselves,
# and is shrunk toward the identity matrix to keep it invertible.
_WINSOR_STDDEVS = 4
_SHRINKAGE = 0.1

# Distance threshold exceeded by 1 in 10,000 employees, assuming six normally distributed features.
ANOMALY_DISTANCE = 5.278


def _robust_z_scores(changes_df: DataFrame) -> dict[str, str]:
    """Build a z-score expression per feature, from its median and robust standard deviation."""
    quantile_exprs = {
        name: f"percentile_approx(double({name}), array(0.05, 0.5, 0.95), 100000)"
        for name in MIN_STDDEVS
    }
    quantiles = aggregate(changes_df, [], **quantile_exprs).first()
    z_scores = {}
    for name, min_stddev in MIN_STDDEVS.items():
        lower, median, upper = quantiles[name] or (0, 0, 0)
        stddev = max((upper - lower) / _NORMAL_RANGE_STDDEVS, min_stddev)
        z_scores[f"{name}_z"] = f"({name} - {double(median)}) / {double(stddev)}"
    return z_scores


def anomaly_scores(
    changes_df: DataFrame, threshold: float = ANOMALY_DISTANCE
) -> DataFrame:
    """Add ``anomaly_score``, ``is_anomaly`` and ``main_change``, the most extreme feature.

    ``changes_df`` is read three times, so it should be checkpointed.
    """
    z_scores = _robust_z_scores(changes_df)
    scaled_df = with_columns(changes_df, **z_scores)
    winsorized = [
        clamp(column, -_WINSOR_STDDEVS, _WINSOR_STDDEVS) for column in z_scores
    ]
    _, covariance = second_moments(scaled_df, winsorized)
    covariance = (1 - _SHRINKAGE) * covariance + _SHRINKAGE * np.eye(len(z_scores))

    squared_terms = []
    for weights in np.linalg.inv(np.linalg.cholesky(covariance)):
        terms = (
            f"{double(w)} * {column}"
            for w, column in zip(weights, z_scores, strict=True)
        )
        squared_terms.append(f"pow({' + '.join(terms)}, 2)")
    magnitudes = ", ".join(
        f"struct(abs({name}_z) AS size, '{name}' AS name)" for name in MIN_STDDEVS
    )
    scored_df = with_columns(
        scaled_df,
        anomaly_score=f"round(sqrt({' + '.join(squared_terms)}), 6)",
        main_change=f"greatest({magnitudes}).name",
    )
    return with_columns(
        scored_df, is_anomaly=f"anomaly_score > {double(threshold)}"
    ).drop(*z_scores)
