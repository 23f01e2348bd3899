"""Seasonally adjusted flight risk.

Seasonality affects all of a company's employees alike, whereas disengagement makes one employee
deviate from the rest. The median change among a client's employees therefore estimates the seasonal
effect, and each baseline is adjusted by it before scoring. The smaller the cohort, the more this
estimate is shrunk toward the pooled median of all clients for the same calendar month.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shiftsignal.functions.arithmetic import clamp
from shiftsignal.functions.frames import aggregate, with_columns
from shiftsignal.functions.joins import lookup_join, with_group_totals
from shiftsignal.operators import flight
from shiftsignal.operators.periods import CHANGES
from shiftsignal.schemas import CLIENT_KEY

# Weight of the pooled median, as an equivalent number of colleagues. Kept low because clients
# vary widely.
POOL_WEIGHT = 0.25

_MEDIAN_ACCURACY = 10_000
_SEASONAL_CHANGES = [change for change in CHANGES if change != "absence_change"]


def _approx_median_expr(value: str) -> str:
    """Return SQL that averages the lower and upper medians, each from a bounded-size sketch."""
    lower = f"percentile_approx(double({value}), 0.5, {_MEDIAN_ACCURACY})"
    upper = f"-percentile_approx(-double({value}), 0.5, {_MEDIAN_ACCURACY})"
    return f"({lower} + {upper}) / 2"


def with_industries(df: DataFrame, industries: DataFrame) -> DataFrame:
    """Add each client's ``industry``, trimmed and lowercased, or an empty string if unknown."""
    client_industries = aggregate(
        industries, CLIENT_KEY, industry="min(lower(trim(industry)))"
    )
    return with_columns(
        lookup_join(df, client_industries, how="left"),
        industry="coalesce(industry, '')",
    )


def apply_seasonal_adjustment(
    scores: DataFrame, pooled_by: Sequence[str] = ()
) -> DataFrame:
    """Recompute flight risk scores against seasonally adjusted baselines.

    A cohort is a client's employees with the same recent period. A pool is all rows, across years,
    whose period ends in the same calendar month and that have the same ``pooled_by`` values.
    Adds ``plain_score``, ``plain_type``, ``cohort_size``, ``pool_size``, and the blended changes as
    ``seasonal_<change>``. ``scores`` is read three times.
    """

    def build_group_aggs(prefix: str) -> dict[str, str]:
        medians = {
            f"{prefix}_{change}": _approx_median_expr(change)
            for change in _SEASONAL_CHANGES
        }
        return {f"{prefix}_size": "int(count(*))", **medians}

    df = with_group_totals(
        with_columns(scores, season="month(recent_end)"),
        [
            (["client_id", "recent_start"], build_group_aggs("cohort")),
            ([*pooled_by, "season"], build_group_aggs("pool")),
        ],
    )
    shrinkage = f"{POOL_WEIGHT}D / (cohort_size - 1 + {POOL_WEIGHT}D)"
    df = with_columns(
        df,
        **{
            f"seasonal_{c}": f"cohort_{c} + {shrinkage} * (pool_{c} - cohort_{c})"
            for c in _SEASONAL_CHANGES
        },
    )
    adjusted_presence = clamp("presence_pct_b * (1 + seasonal_presence_change)")
    adjusted_df = with_columns(
        df,
        plain_score="risk_score",
        plain_type="risk_type",
        presence_pct_b=adjusted_presence,
        absence_pct_b=clamp(f"absence_pct_b + (presence_pct_b - {adjusted_presence})"),
        avg_minutes_b="avg_minutes_b * (1 + seasonal_hours_change)",
        avg_arrival_b="avg_arrival_b + 60 * int(seasonal_arrival_change)",
        avg_departure_b="avg_departure_b + 60 * int(seasonal_departure_change)",
        non_workday_presence_b="non_workday_presence_b + int(seasonal_non_workday_change)",
    )
    return flight.apply_model(adjusted_df)
