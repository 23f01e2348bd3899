"""Repartition punches once, by a key that all downstream steps can reuse.

These keys are coarser than employee-day and can be skewed. Punches are therefore counted per key
first, and keys too large for a single task are handled separately.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shiftsignal.functions.frames import (
    aggregate,
    with_columns,
    explode_variants,
    reuse_shuffle,
)
from shiftsignal.functions.joins import lookup_join
from shiftsignal.schemas import EMPLOYEE_KEY
from shiftsignal.session import get_initial_partitions
from shiftsignal.sources.scratch import checkpoint, materialize

# Skew threshold: the maximum number of punches a single key may send to one task.
MAX_PUNCHES_PER_GROUP = 100_000

_CLIENT_DATE_KEY = ["client_id", "event_date"]


def repartition_by_client_day(
    punches: DataFrame, skew_threshold: int = MAX_PUNCHES_PER_GROUP
) -> tuple[DataFrame, DataFrame]:
    """Split punch times and doors into non-skewed and skewed DataFrames of whole client-days.

    The first is partitioned by client and date, so employee-day and door-day steps need no extra
    shuffle. The second holds days with over ``skew_threshold`` punches, arbitrarily partitioned.
    """
    timed_punches = punches.where("event_time IS NOT NULL")
    df = timed_punches.select(*EMPLOYEE_KEY, "event_date", "event_time", "door_id")
    key_counts = aggregate(df, _CLIENT_DATE_KEY, punches="count(*)")
    non_skewed_df, skewed_df = _split_skewed_keys(df, key_counts, skew_threshold)
    return _repartition_by_keys(non_skewed_df, _CLIENT_DATE_KEY), (
        df.limit(0) if skewed_df is None else materialize(skewed_df)
    )


def repartition_by_employee(
    punches: DataFrame,
    role_counts: DataFrame,
    skew_threshold: int = MAX_PUNCHES_PER_GROUP,
) -> DataFrame:
    """Repartition punch times and roles by employee, reusing one shuffle across the query.

    Each row represents ``weight`` punches. Employees whose ``role_counts`` sum to more than
    ``skew_threshold`` are pre-aggregated to the first and last time per date and role.
    """
    role_day_key = [*EMPLOYEE_KEY, "emp_role", "event_date"]
    key_counts = aggregate(role_counts, EMPLOYEE_KEY, punches="sum(punches)")
    non_skewed_df, skewed_df = _split_skewed_keys(
        punches.select(*role_day_key, "event_time"), key_counts, skew_threshold
    )
    df = with_columns(non_skewed_df, weight="1L")
    if skewed_df is not None:
        daily_df = aggregate(
            skewed_df,
            role_day_key,
            since="min(event_time)",
            until="max(event_time)",
            made="count(*)",
        )
        endpoints = [
            {"event_time": "since", "weight": "made"},
            {"event_time": "until", "weight": "0L"},
        ]
        df = df.unionByName(explode_variants(daily_df, role_day_key, endpoints))
    return reuse_shuffle(_repartition_by_keys(df, EMPLOYEE_KEY), EMPLOYEE_KEY)


def _repartition_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` into twice the initial number of partitions.

    The initial number is sized for one row per employee-day, but a day has two punches (in and out).
    """
    return df.repartition(2 * get_initial_partitions(df.sparkSession), *keys)


def _split_skewed_keys(
    df: DataFrame, key_counts: DataFrame, skew_threshold: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the non-skewed and skewed rows; the latter is ``None`` if no key is skewed.

    A key is skewed if it has more than ``skew_threshold`` punches in ``key_counts``.
    """
    skewed_keys = checkpoint(
        key_counts.where(f"punches > {skew_threshold}").drop("punches")
    )
    skewed_key_count = skewed_keys.count()
    if skewed_key_count == 0:
        return df, None
    non_skewed_df, skewed_df = (
        lookup_join(
            df,
            skewed_keys,
            skewed_keys.columns,
            how,
            spread_by="event_time",
            lookup_rows=skewed_key_count,
        )
        for how in ("anti", "semi")
    )
    return non_skewed_df, skewed_df
