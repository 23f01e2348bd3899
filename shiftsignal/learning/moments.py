"""Aggregate a DataFrame of any size into the second-moment matrix needed for a linear fit."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame

from shiftsignal.functions.frames import aggregate, project


def second_moments(df: DataFrame, exprs: Sequence[str]) -> tuple[int, np.ndarray]:
    """Return the row count and the mean product of each pair of expressions (zeros if empty)."""
    index_pairs = list(combinations_with_replacement(range(len(exprs)), 2))
    values_df = project(
        df, **{f"x{i}": f"double({expr})" for i, expr in enumerate(exprs)}
    )
    sum_exprs = {f"x{i}_x{j}": f"coalesce(sum(x{i} * x{j}), 0)" for i, j in index_pairs}
    count, *product_sums = aggregate(
        values_df, [], row_count="count(*)", **sum_exprs
    ).first()
    moments = np.zeros((len(exprs), len(exprs)))
    for (i, j), product_sum in zip(index_pairs, product_sums, strict=True):
        moments[i, j] = moments[j, i] = product_sum / max(count, 1)
    return count, moments
