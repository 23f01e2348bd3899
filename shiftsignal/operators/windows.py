"""First-generation metrics, using one baseline window and one recent window per client.

Columns ending in ``_b`` refer to the baseline window and those ending in ``_r`` to the recent
window. Rates and the ``pres_*_norm`` columns are percentages.
"""

from pyspark.sql import DataFrame

from shiftsignal import parameters
from shiftsignal.functions.arithmetic import safe_percent
from shiftsignal.functions.dates import in_window
from shiftsignal.functions.frames import aggregate, with_columns, project
from shiftsignal.functions.joins import join_by_employee
from shiftsignal.operators.settings import Settings
from shiftsignal.schemas import (
    ATTRIBUTE_COLUMNS,
    EMPLOYEE_KEY,
    WINDOW_BOUND_COLUMNS,
    WINDOW_NAMES_BY_PREFIX,
)

RECENT_DAYS = 60
LONG_DAY_MINUTES = 540
LATE_START_SECONDS = 9 * 3600 + 30 * 60

WORKLOAD_RATES = ["long_r", "late_r"]
INTEGRITY_RATES = ["odd_pct_r", "door_mis_pct_r", "pingpong_pct_r"]
OFF_RUN_MEASURES = ["max_off_run", "short_gap_count_r"]

MEASURES = [
    "baseline_days",
    "recent_days",
    "pres_b",
    "pres_r",
    "avg_min_b",
    "avg_min_r",
    "pres_b_norm",
    "pres_r_norm",
    *WORKLOAD_RATES,
    *INTEGRITY_RATES,
    *OFF_RUN_MEASURES,
]

# Aliases for the integrity rates, expected by downstream consumers of the stored table.
RATE_ALIASES = {
    "odd_pct_recent": "odd_pct_r",
    "door_mismatch_pct_recent": "door_mis_pct_r",
    "pingpong_pct_recent": "pingpong_pct_r",
}

# Excused absence counts and the metrics adjusted for them. Null until the adjustment is applied.
_UNADJUSTED_DEFAULTS = {
    "excused_days_b": "int(NULL)",
    "excused_days_r": "int(NULL)",
    "pres_b_norm_adj": "double(NULL)",
    "pres_r_norm_adj": "double(NULL)",
    "max_off_run_adj": "int(NULL)",
    "short_gap_count_r_adj": "int(NULL)",
}


def analysis_windows(clients: DataFrame, settings: Settings) -> DataFrame:
    """Return the baseline and recent windows for each client in ``compute_client_spans`` output.

    Bounds that are not configured are derived from the observed dates. Overlapping or reversed
    windows are not corrected, because they reflect the client's own configuration.
    """
    recent_end = "coalesce(recent_end, calendar_end)"
    recent_start = f"coalesce(recent_start, {recent_end} - {RECENT_DAYS})"
    return project(
        settings.attach(clients, parameters.ANALYSIS_WINDOWS),
        "client_id",
        baseline_start="coalesce(baseline_start, calendar_start)",
        baseline_end=f"coalesce(baseline_end, {recent_start} - 1)",
        recent_start=recent_start,
        recent_end=recent_end,
    )


def window_presence(
    days: DataFrame, employee_windows: DataFrame, **extra_aggs: str
) -> DataFrame:
    """Compute the window metrics that depend only on which days an employee was present.

    ``worked_days_*`` count all days worked in a window. The working-day counts ``baseline_days``
    and ``recent_days`` take the same values until a calendar of expected days replaces them.
    ``pres_*`` exclude days before the baseline starts or after the recent window ends, as do the
    ``in_b`` and ``in_r`` flags, which ``extra_aggs`` expressions may reference.
    """
    in_range = "work_day >= baseline_start AND work_day <= recent_end"
    flagged_days = with_columns(
        join_by_employee(days, employee_windows),
        **{
            f"in_{suffix}": f"{in_window('work_day', window)} AND {in_range}"
            for suffix, window in WINDOW_NAMES_BY_PREFIX.items()
        },
    )
    agg_exprs = {bound: f"min({bound})" for bound in WINDOW_BOUND_COLUMNS}
    derived_exprs = dict.fromkeys(OFF_RUN_MEASURES, "0")
    for suffix, window in WINDOW_NAMES_BY_PREFIX.items():
        agg_exprs[f"worked_days_{suffix}"] = (
            f"int(count_if({in_window('work_day', window)}))"
        )
        agg_exprs[f"pres_{suffix}"] = f"int(count_if(in_{suffix}))"
        derived_exprs[f"{window}_days"] = f"worked_days_{suffix}"
        derived_exprs[f"pres_{suffix}_norm"] = safe_percent(
            f"pres_{suffix}", f"worked_days_{suffix}"
        )
    return with_columns(
        aggregate(flagged_days, EMPLOYEE_KEY, **agg_exprs, **extra_aggs),
        **derived_exprs,
        **_UNADJUSTED_DEFAULTS,
    )


def window_metrics(
    days: DataFrame,
    employee_windows: DataFrame,
    long_day_minutes: int = LONG_DAY_MINUTES,
    late_start_seconds: int = LATE_START_SECONDS,
) -> DataFrame:
    """Compute all ``MEASURES`` per employee in one aggregation of single or paired session days."""
    rate_conditions = {
        "long_r": f"minutes_sum >= {long_day_minutes}",
        "late_r": f"first_in > {late_start_seconds}",
        "odd_pct_r": "any_remote_day = 1",
        "door_mis_pct_r": "door_mismatch_day = 1",
        "pingpong_pct_r": "pingpong_day = 1",
    }
    rate_exprs = {
        rate: safe_percent(f"count_if(in_r AND {condition})", "count_if(in_r)")
        for rate, condition in rate_conditions.items()
    }
    avg_minutes_exprs = {
        f"avg_min_{suffix}": f"avg(if(in_{suffix}, minutes_sum, NULL))"
        for suffix in WINDOW_NAMES_BY_PREFIX
    }
    return window_presence(days, employee_windows, **rate_exprs, **avg_minutes_exprs)


def from_period_metrics(metrics: DataFrame) -> DataFrame:
    """Map period metrics to the window metrics columns, for consumers of the legacy schema.

    Presence remains a fraction, and measures with no period equivalent are set to 0.
    """
    column_exprs = dict.fromkeys(OFF_RUN_MEASURES, "0")
    column_exprs |= dict.fromkeys(WORKLOAD_RATES + INTEGRITY_RATES, "0D")
    for suffix, window in WINDOW_NAMES_BY_PREFIX.items():
        column_exprs[f"{window}_days"] = f"workdays_{suffix}"
        column_exprs[f"worked_days_{suffix}"] = (
            f"presence_{suffix} + non_workday_presence_{suffix}"
        )
        column_exprs[f"pres_{suffix}"] = f"presence_{suffix}"
        column_exprs[f"pres_{suffix}_norm"] = f"presence_pct_{suffix}"
        column_exprs[f"avg_min_{suffix}"] = f"avg_minutes_{suffix}"
    return with_columns(metrics, **column_exprs, **_UNADJUSTED_DEFAULTS)


def to_storage_schema(metrics: DataFrame) -> DataFrame:
    """Project window metrics and employee attributes to the ``window_metrics`` table schema."""
    return project(
        metrics,
        *EMPLOYEE_KEY,
        *ATTRIBUTE_COLUMNS,
        *WINDOW_BOUND_COLUMNS,
        *MEASURES,
        "worked_days_b",
        "worked_days_r",
        *_UNADJUSTED_DEFAULTS,
        **RATE_ALIASES,
    )


def presence_denominator_exprs(
    zero_recent_if_no_baseline: bool = True,
) -> dict[str, str]:
    """Return SQL expressions for the employee's own working days in each window.

    By default the recent count is 0 when there are no baseline days to compare against.
    """
    recent_expr = "if(worked_days_b = 0, 0, worked_days_r)"
    return {
        "denom_b": "worked_days_b",
        "denom_r": recent_expr if zero_recent_if_no_baseline else "worked_days_r",
    }


def adjust_presence(
    metrics: DataFrame, zero_recent_if_no_baseline: bool = True
) -> DataFrame:
    """Recompute both presence percentages relative to the employee's own working days."""
    denominators = presence_denominator_exprs(zero_recent_if_no_baseline)
    return with_columns(
        metrics,
        **{
            f"pres_{suffix}_norm": safe_percent(
                f"pres_{suffix}", denominators[f"denom_{suffix}"]
            )
            for suffix in WINDOW_NAMES_BY_PREFIX
        },
    )
