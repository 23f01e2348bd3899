"""Peer group statistics and z-scores by department and role, department, or client."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shiftsignal.functions.arithmetic import double, case_when
from shiftsignal.functions.frames import aggregate, with_columns, explode_variants
from shiftsignal.functions.joins import with_group_totals
from shiftsignal.functions.text import literal

# Peer group levels from narrowest to widest, with their grouping columns besides client_id.
PEER_LEVELS = {
    "dept_role": ("department", "emp_role"),
    "dept_only": ("department",),
    "client_wide": (),
}

PERCENTILES = (25, 50, 75, 90, 95, 99)
ZSCORE_DECIMALS = 9

_PEER_GROUP_KEY = ["client_id", "peer_group_type", "department", "emp_role"]


def _mean_expr(measure: str) -> str:
    return f"if(min({measure}) = max({measure}), min({measure}), avg({measure}))"


def _stddev_expr(measure: str) -> str:
    """Build a sample stddev that is exactly 0 for equal values, avoiding floating-point error."""
    return f"if(count(*) > 1 AND min({measure}) = max({measure}), 0D, stddev_samp({measure}))"


def _explode_peer_levels(employees: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Explode to one row per employee and peer level, with unused grouping columns set to null."""
    variants = (
        {
            "peer_group_type": literal(level),
            **{
                name: name if name in group_cols else "string(NULL)"
                for name in _PEER_GROUP_KEY[2:]
            },
        }
        for level, group_cols in PEER_LEVELS.items()
    )
    return explode_variants(employees, ["client_id", *measures], variants)


def compute_peer_group_stats(
    employees: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Compute size, mean and sample standard deviation, one row per peer group and measure."""
    group_stats = aggregate(
        _explode_peer_levels(employees, measures),
        _PEER_GROUP_KEY,
        members="int(count(*))",
        **{f"{name}_mean": _mean_expr(name) for name in measures},
        **{f"{name}_std": _stddev_expr(name) for name in measures},
    )
    variants = (
        {
            "metric": literal(name),
            "group_size": "members",
            "peer_mean": f"{name}_mean",
            "peer_std": f"{name}_std",
        }
        for name in measures
    )
    return explode_variants(group_stats, _PEER_GROUP_KEY, variants)


def compute_peer_percentiles(
    employees: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Compute approximate ``PERCENTILES`` per peer group and measure using bounded-size sketches."""
    quantiles = ", ".join(double(percentile / 100) for percentile in PERCENTILES)
    group_stats = aggregate(
        _explode_peer_levels(employees, measures),
        _PEER_GROUP_KEY,
        members="int(count(*))",
        **{name: f"percentile_approx({name}, array({quantiles}))" for name in measures},
    )
    variants = (
        {
            "metric": literal(name),
            "group_size": "members",
            **{
                f"p{percentile}": f"{name}[{i}]"
                for i, percentile in enumerate(PERCENTILES)
            },
        }
        for name in measures
    )
    return explode_variants(group_stats, _PEER_GROUP_KEY, variants)


def with_peer_zscores(employees: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Add z-scores against the narrowest peer group with at least ``min_peer_group_size`` members.

    Adds ``peer_group_type``, ``peer_group_size``, ``<measure>_peer_mean`` and ``<measure>_zscore``.
    The z-score is undefined for a group with zero variance, so it falls back to the client-wide
    statistics. ``employees`` is read once per peer level, plus once more.
    """
    stat_exprs = ["int(count(*)) AS members"]
    for name in measures:
        stat_exprs += [
            f"{_mean_expr(name)} AS {name}_mean",
            f"{_stddev_expr(name)} AS {name}_std",
        ]
    stats_struct = f"struct({', '.join(stat_exprs)})"
    df = with_group_totals(
        employees,
        [
            (["client_id", *group_cols], {level: stats_struct})
            for level, group_cols in PEER_LEVELS.items()
        ],
    )

    *narrower_levels, widest_level = PEER_LEVELS
    size_conditions = {
        level: f"{level}.members >= min_peer_group_size" for level in narrower_levels
    }
    df = with_columns(
        df,
        peers=case_when(
            ((condition, level) for level, condition in size_conditions.items()),
            widest_level,
        ),
        peer_group_type=case_when(
            (
                (condition, literal(level))
                for level, condition in size_conditions.items()
            ),
            literal(widest_level),
        ),
    )
    output_exprs = {"peer_group_size": "peers.members"}
    for name in measures:
        zscore_candidates = ", ".join(
            f"try_divide({name} - {group}.{name}_mean, {group}.{name}_std)"
            for group in ("peers", widest_level)
        )
        output_exprs[f"{name}_peer_mean"] = f"peers.{name}_mean"
        output_exprs[f"{name}_zscore"] = (
            f"round(coalesce({zscore_candidates}, 0D), {ZSCORE_DECIMALS})"
        )
    return with_columns(df, **output_exprs).drop("peers", *PEER_LEVELS)
