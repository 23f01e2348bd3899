"""Detect runs of consecutive days: missed workdays, and work streaks without a day off."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shiftsignal.functions.arithmetic import double, safe_percent
from shiftsignal.functions.dates import in_window, weekday_count
from shiftsignal.functions.frames import aggregate, with_columns
from shiftsignal.functions.joins import join_by_employee
from shiftsignal.operators.calendars import is_missed_day, is_usual_weekday
from shiftsignal.operators.day_sets import explode_day_sets
from shiftsignal.schemas import (
    EMPLOYEE_KEY,
    EMPLOYEE_DAY_KEY,
    WINDOW_BOUND_COLUMNS,
    WINDOW_NAMES_BY_PREFIX,
)

SHORT_GAP_DAYS = 2
EXTENDED_MIN_WORKDAYS = 60
EXTENDED_PRESENCE_THRESHOLD = 0.9


def find_consecutive_runs(
    days: DataFrame, date_column: str, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Find each employee's maximal runs of consecutive dates (gaps and islands).

    Returns ``run_start``, ``run_end`` and ``run_len`` per run. ``days`` must have at most one row
    per employee and date. Date minus row number is constant within a run, so it is the group key.
    """
    row_number = (
        f"row_number() OVER (PARTITION BY client_id, emp_id ORDER BY {date_column})"
    )
    return aggregate(
        with_columns(days, anchor=f"date_sub({date_column}, {row_number})"),
        [*EMPLOYEE_KEY, *extra_columns, "anchor"],
        run_start=f"min({date_column})",
        run_end=f"max({date_column})",
        run_len="int(count(*))",
    ).drop("anchor")


def _covered_range_exprs(window: str) -> tuple[str, str]:
    """Return SQL for a window's start and end dates, clipped to the client's calendar range."""
    return (
        f"greatest({window}_start, calendar_start)",
        f"least({window}_end, calendar_end)",
    )


def find_off_days(schedules: DataFrame) -> DataFrame:
    """Return each missed ``calendar_date`` in the recent window, per ``build_employee_schedules``."""
    start, end = _covered_range_exprs("recent")
    dates = with_columns(
        schedules.where(f"{start} <= {end}"),
        calendar_date=f"explode(sequence({start}, {end}))",
    )
    return dates.where(is_missed_day("calendar_date")).select(
        *EMPLOYEE_KEY, "calendar_date"
    )


def find_off_day_runs(off_days: DataFrame) -> DataFrame:
    """Group ``find_off_days`` output into runs. Any other date ends a run, even a weekend off."""
    return find_consecutive_runs(off_days, "calendar_date")


def compute_off_run_measures(
    runs: DataFrame, short_gap_days: int = SHORT_GAP_DAYS
) -> DataFrame:
    """Compute each employee's ``longest_run`` and number of ``short_runs``."""
    return aggregate(
        runs,
        EMPLOYEE_KEY,
        longest_run="max(run_len)",
        short_runs=f"int(count_if(run_len <= {short_gap_days}))",
    )


def count_expected_days(schedules: DataFrame) -> DataFrame:
    """Count usual or attended days (``expected_*``) and attended days (``present_*``) per window."""
    usual_day_exprs, count_aggs = {}, {}
    for suffix, window in WINDOW_NAMES_BY_PREFIX.items():
        usual_day_exprs[f"usual_dates_{suffix}"] = " + ".join(
            f"if(usual_weekdays[{weekday}], {weekday_count(weekday, *_covered_range_exprs(window))}, 0)"
            for weekday in range(7)
        )
        extra_days = f"count_if({in_window('work_day', window)} AND NOT {is_usual_weekday('work_day')})"
        count_aggs[f"expected_{suffix}"] = (
            f"int(min(usual_dates_{suffix}) + {extra_days})"
        )
    for suffix, window in WINDOW_NAMES_BY_PREFIX.items():
        count_aggs[f"present_{suffix}"] = (
            f"int(count_if({in_window('work_day', window)}))"
        )
    columns = ("usual_weekdays", *WINDOW_BOUND_COLUMNS, *usual_day_exprs)
    return aggregate(
        explode_day_sets(with_columns(schedules, **usual_day_exprs), *columns),
        EMPLOYEE_KEY,
        **count_aggs,
    )


def with_expected_days(
    metrics: DataFrame, expected_days: DataFrame, runs: DataFrame
) -> DataFrame:
    """Recompute window metrics from ``count_expected_days`` and ``find_off_day_runs`` output."""
    df = join_by_employee(metrics, expected_days.drop("present_b", "present_r"))
    return with_columns(
        join_by_employee(df, compute_off_run_measures(runs), "left"),
        **{
            f"{window}_days": f"expected_{suffix}"
            for suffix, window in WINDOW_NAMES_BY_PREFIX.items()
        },
        **{
            f"pres_{suffix}_norm": safe_percent(f"pres_{suffix}", f"expected_{suffix}")
            for suffix in WINDOW_NAMES_BY_PREFIX
        },
        max_off_run="coalesce(longest_run, 0)",
        short_gap_count_r="coalesce(short_runs, 0)",
    ).drop("expected_b", "expected_r", "longest_run", "short_runs")


def find_extended_work_periods(
    metrics: DataFrame,
    sessions: DataFrame,
    min_workdays: int = EXTENDED_MIN_WORKDAYS,
    presence_threshold: float = EXTENDED_PRESENCE_THRESHOLD,
) -> DataFrame:
    """Find employees with very high presence over a long recent period, and their longest streak."""
    metric_columns = ["workdays_r", "presence_pct_r"]
    high_presence_df = metrics.where(
        f"workdays_r >= {min_workdays} AND presence_pct_r > {double(presence_threshold)}"
    )
    days = join_by_employee(sessions.select(*EMPLOYEE_DAY_KEY), high_presence_df)
    runs = find_consecutive_runs(
        days.where(in_window("work_day", "recent")), "work_day", metric_columns
    )
    return aggregate(
        runs,
        [*EMPLOYEE_KEY, *metric_columns],
        longest_streak="max(run_len)",
        streak_start="min_by(run_start, struct(-run_len, run_start))",
    )
