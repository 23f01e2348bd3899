"""Fit the flight model's weights to observed departures.

For any weights, the mean squared error depends on the employee data only through the second moments
of the signals and the label. A single aggregation computes these, leaving an optimization problem
in six variables.
"""

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame

from shiftsignal.functions.arithmetic import double
from shiftsignal.functions.frames import create_literal_df
from shiftsignal.functions.text import literal
from shiftsignal.learning.moments import second_moments
from shiftsignal.operators.flight import SIGNALS
from shiftsignal.parameters import FLIGHT_MODEL, get_weight_settings


def mean_squared_error(moments: np.ndarray, weights: np.ndarray) -> float:
    """Return the mean of ``(weights @ signals - label) ** 2``. The label is last in ``moments``."""
    residual_coefs = np.append(weights, -1.0)
    return max(float(residual_coefs @ moments @ residual_coefs), 0.0)


def fit_simplex_weights(moments: np.ndarray) -> np.ndarray:
    """Return the non-negative weights that sum to 1 and minimize ``mean_squared_error``.

    The non-negativity constraints are inactive on the optimum's support (the signals with non-zero
    weight), so solving for every subset of signals finds the exact optimum.
    """
    num_signals = len(moments) - 1
    candidates = []
    for size in range(1, num_signals + 1):
        for support in map(list, combinations(range(num_signals), size)):
            kkt_matrix = np.ones((size + 1, size + 1))
            kkt_matrix[:size, :size] = moments[np.ix_(support, support)]
            kkt_matrix[size, size] = 0
            solution = np.linalg.lstsq(
                kkt_matrix, np.append(moments[support, -1], 1.0), rcond=None
            )[0]
            weights = np.zeros(num_signals)
            weights[support] = solution[:size].clip(min=0)
            if weights.sum() > 0:
                candidates.append(weights / weights.sum())
    return min(candidates, key=lambda weights: mean_squared_error(moments, weights))


def refine_flight_weights(labelled_df: DataFrame) -> DataFrame:
    """Fit a weight per factor from labelled flight scores; report the fitted and default losses."""
    training_df = labelled_df.where("label IS NOT NULL")
    count, moments = second_moments(training_df, [*SIGNALS.values(), "label"])
    default_weights = np.array(
        [setting.default for setting in get_weight_settings(FLIGHT_MODEL)]
    )
    fitted_weights = fit_simplex_weights(moments)
    rows = (
        {
            "factor": literal(factor),
            "weight": double(100 * weight),
            "labelled": f"{count}L",
            "fitted_loss": double(mean_squared_error(moments, fitted_weights)),
            "default_loss": double(
                mean_squared_error(moments, default_weights / default_weights.sum())
            ),
        }
        for factor, weight in zip(SIGNALS, fitted_weights, strict=True)
    )
    return create_literal_df(labelled_df.sparkSession, rows).where("labelled > 0")
