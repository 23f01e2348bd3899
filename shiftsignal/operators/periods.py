"""Second-generation metrics: compare each employee's recent period with their own baseline.

Columns ending in ``_b`` cover the baseline period and those ending in ``_r`` the recent period. In
this module ``presence_pct`` and ``absence_pct`` are fractions, rounded down to two decimals.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shiftsignal import parameters
from shiftsignal.functions.arithmetic import floor_hundredths, safe_divide
from shiftsignal.functions.dates import (
    in_window,
    minute_of_day,
    month_index,
    months_before,
)
from shiftsignal.functions.frames import aggregate, with_columns, project
from shiftsignal.functions.joins import join_by_employee, lookup_join
from shiftsignal.operators.calendars import is_workday, with_workday_counts
from shiftsignal.operators.sessions import ARRIVAL_MINUTE, DEPARTURE_MINUTE
from shiftsignal.operators.settings import Settings
from shiftsignal.schemas import (
    CLIENT_KEY,
    EMPLOYEE_KEY,
    WINDOW_BOUND_COLUMNS,
    WINDOW_NAMES_BY_PREFIX,
)

MIN_TENURE_MONTHS = 4
MAX_IDLE_MONTHS = 2
SHORT_HISTORY_RECENT_MONTHS = 2

MEASURES = [
    f"{measure}_{suffix}"
    for measure in (
        "workdays",
        "presence",
        "absence",
        "non_workday_presence",
        "presence_pct",
        "absence_pct",
        "avg_minutes",
        "avg_arrival",
        "avg_departure",
    )
    for suffix in WINDOW_NAMES_BY_PREFIX
]

CHANGES = {
    "presence_change": safe_divide("presence_pct_r - presence_pct_b", "presence_pct_b"),
    "absence_change": """coalesce(
        try_divide(absence_pct_r - absence_pct_b, absence_pct_b), if(absence_pct_r > 0, 1D, 0D))""",
    "hours_change": safe_divide("avg_minutes_r - avg_minutes_b", "avg_minutes_b"),
    "arrival_change": f"{minute_of_day('avg_arrival_r')} - {minute_of_day('avg_arrival_b')}",
    "departure_change": f"{minute_of_day('avg_departure_r')} - {minute_of_day('avg_departure_b')}",
    "non_workday_change": "non_workday_presence_r - non_workday_presence_b",
}


def get_roster_start_dates(roster: DataFrame) -> DataFrame:
    """Return the earliest ``work_start`` date for each employee in the roster."""
    return aggregate(roster, EMPLOYEE_KEY, work_start="date(min(work_start))")


def build_employee_periods(
    spans: DataFrame,
    roster: DataFrame,
    workdays: DataFrame,
    settings: Settings,
    by: Sequence[str] = CLIENT_KEY,
    min_tenure_months: int = MIN_TENURE_MONTHS,
) -> DataFrame:
    """Return eligible employees with both periods and the ``build_workday_index`` columns.

    The recent period ends on the company's last workday. Employees who joined too late for a full
    baseline get a shorter recent period and a baseline that starts on their first day.
    """
    df = lookup_join(spans, settings.attach(workdays, parameters.PERIODS), by)
    df = with_columns(
        join_by_employee(df, get_roster_start_dates(roster), "left"),
        work_start="coalesce(work_start, first_day)",
        last_worked="last_day",
        history_months="bigint(baseline_months) + recent_months",
    )
    eligible_df = df.where(f"""
        work_start <= {months_before("last_workday", min_tenure_months)}
        AND last_worked >= {months_before("last_workday", MAX_IDLE_MONTHS)}""")

    has_full_history = (
        f"{month_index('last_workday')} - {month_index('work_start')} >= history_months"
    )
    full_history_start = months_before("last_workday", "history_months")
    recent_start = months_before(
        "last_workday",
        f"if({has_full_history}, recent_months, {SHORT_HISTORY_RECENT_MONTHS})",
    )
    return with_columns(
        eligible_df,
        full_history=has_full_history,
        baseline_start=f"if({has_full_history}, {full_history_start}, work_start)",
        baseline_end=f"{recent_start} - 1",
        recent_start=recent_start,
        recent_end="last_workday",
    )


def period_metrics(
    sessions: DataFrame, periods: DataFrame, by: Sequence[str] = CLIENT_KEY
) -> DataFrame:
    """Compute ``MEASURES`` for each ``build_employee_periods`` row in one pass over sessions.

    Also returns the period bounds and the recent totals ``punches_r`` and ``minutes_r``, used by the
    fraud model. If ``by`` includes ``as_of``, later sessions are excluded even when a setting extends
    the period past that date.
    """
    as_of_filter = " AND work_day <= as_of" if "as_of" in by else ""
    daily_df = with_columns(
        join_by_employee(sessions, with_workday_counts(periods)),
        **{
            f"in_{suffix}": in_window("work_day", window) + as_of_filter
            for suffix, window in WINDOW_NAMES_BY_PREFIX.items()
        },
        on_workday=is_workday("work_day"),
        arrival=ARRIVAL_MINUTE,
        departure=DEPARTURE_MINUTE,
    )
    passthrough_cols = [*WINDOW_BOUND_COLUMNS, "workdays_b", "workdays_r"]
    agg_exprs = {column: f"min({column})" for column in passthrough_cols}
    agg_exprs["punches_r"] = "sum(if(in_r, punches, 0))"
    measure_exprs = {}
    for suffix in WINDOW_NAMES_BY_PREFIX:
        agg_exprs[f"days_{suffix}"] = f"sum(int(in_{suffix}))"
        agg_exprs[f"presence_{suffix}"] = f"sum(int(in_{suffix} AND on_workday))"
        agg_exprs[f"arrivals_{suffix}"] = f"sum(if(in_{suffix}, arrival, 0))"
        agg_exprs[f"departures_{suffix}"] = f"sum(if(in_{suffix}, departure, 0))"
        mean_minutes = safe_divide(
            f"departures_{suffix} - arrivals_{suffix}", f"days_{suffix}"
        )
        measure_exprs[f"presence_{suffix}"] = f"int(presence_{suffix})"
        measure_exprs[f"non_workday_presence_{suffix}"] = (
            f"int(days_{suffix} - presence_{suffix})"
        )
        measure_exprs[f"avg_minutes_{suffix}"] = floor_hundredths(mean_minutes)
        measure_exprs[f"avg_arrival_{suffix}"] = (
            f"int(arrivals_{suffix} * 60 DIV greatest(days_{suffix}, 1))"
        )
        measure_exprs[f"avg_departure_{suffix}"] = (
            f"int(departures_{suffix} * 60 DIV greatest(days_{suffix}, 1))"
        )
    group_keys = [*by, "emp_id"]
    metrics = project(
        aggregate(daily_df, group_keys, **agg_exprs),
        *group_keys,
        *passthrough_cols,
        "punches_r",
        minutes_r="departures_r - arrivals_r",
        **measure_exprs,
    )
    return with_presence_shares(metrics)


def with_presence_shares(metrics: DataFrame) -> DataFrame:
    """Add absence counts, plus presence and absence as fractions of workdays."""
    exprs = {}
    for suffix in WINDOW_NAMES_BY_PREFIX:
        absence = f"workdays_{suffix} - presence_{suffix}"
        exprs[f"absence_{suffix}"] = absence
        exprs[f"presence_pct_{suffix}"] = floor_hundredths(
            safe_divide(f"presence_{suffix}", f"workdays_{suffix}")
        )
        exprs[f"absence_pct_{suffix}"] = floor_hundredths(
            safe_divide(absence, f"workdays_{suffix}")
        )
    return with_columns(metrics, **exprs)


def with_changes(metrics: DataFrame) -> DataFrame:
    """Add the ``CHANGES`` from baseline to recent: three relative, two in minutes, one in days."""
    return with_columns(metrics, **CHANGES)


def get_modal_period(periods: DataFrame) -> DataFrame:
    """Return each client's most common recent period among eligible employees; earliest on ties."""
    period_counts = aggregate(
        periods, ["client_id", "recent_start", "recent_end"], holders="count(*)"
    )
    mode_expr = "min(struct(-holders AS rarity, recent_start, recent_end))"
    return aggregate(
        period_counts,
        CLIENT_KEY,
        recent_start=f"{mode_expr}.recent_start",
        recent_end=f"{mode_expr}.recent_end",
        employees="max(holders)",
        eligible_employees="sum(holders)",
        distinct_periods="count(*)",
    )
