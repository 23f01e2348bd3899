"""Process documented leave and adjust presence and risk metrics for excused absences."""

from pyspark.sql import DataFrame

from shiftsignal.functions.arithmetic import safe_percent
from shiftsignal.functions.dates import in_window
from shiftsignal.functions.frames import aggregate, with_columns, project
from shiftsignal.functions.joins import join_by_employee, lookup_join, merge_join
from shiftsignal.operators import flight, streaks
from shiftsignal.operators.calendars import is_missed_day, is_workday
from shiftsignal.operators.day_sets import contains_day
from shiftsignal.operators.periods import with_presence_shares
from shiftsignal.operators.settings import Settings
from shiftsignal.schemas import EMPLOYEE_KEY, WINDOW_NAMES_BY_PREFIX

LEAVE_DAY_KEY = [*EMPLOYEE_KEY, "leave_date"]


def with_standard_codes(absences: DataFrame, client_codes: DataFrame) -> DataFrame:
    """Add each range's standard ``absence_code``, using the smallest if the client maps several."""
    join_keys = ["client_id", "client_absence_code"]
    code_mapping = aggregate(client_codes, join_keys, absence_code="min(absence_code)")
    return lookup_join(
        absences, code_mapping, join_keys, "left", spread_by="emp_id, from_date"
    )


def explode_leave_days(absences: DataFrame, clients: DataFrame) -> DataFrame:
    """Explode ranges to one row per employee and leave date, with the smallest ``absence_code`` if any.

    Ranges are first merged by start date and clipped to the calendars from ``compute_client_spans``,
    so duplicates and open-ended ranges (e.g. ending in 2099) do not inflate the row count.
    """
    code_cols = ["absence_code"] if "absence_code" in absences.columns else []
    merged_ranges = aggregate(
        with_columns(absences, first_date="date(from_date)"),
        [*EMPLOYEE_KEY, "first_date", *code_cols],
        last_date="date(max(to_date))",
    )
    start = "greatest(first_date, calendar_start)"
    end = "least(last_date, calendar_end)"
    leave_days = with_columns(
        lookup_join(merged_ranges, clients, spread_by="emp_id, first_date"),
        leave_date=f"explode(if({start} <= {end}, sequence({start}, {end}), NULL))",
    )
    if code_cols:
        return aggregate(leave_days, LEAVE_DAY_KEY, absence_code="min(absence_code)")
    return leave_days.select(*LEAVE_DAY_KEY).distinct()


def with_punched_flag(leave_days: DataFrame, day_sets: DataFrame) -> DataFrame:
    """Add ``punched``: whether the employee has a punch on the leave date."""
    joined_df = join_by_employee(leave_days, day_sets, "left")
    return project(joined_df, *leave_days.columns, punched=contains_day("leave_date"))


def with_descriptions(leave_days: DataFrame, absence_types: DataFrame) -> DataFrame:
    """Add the ``description`` of each leave day's standard absence code."""
    descriptions = aggregate(
        absence_types, ["absence_code"], description="min(description)"
    )
    return lookup_join(
        leave_days,
        descriptions,
        ["absence_code"],
        "left",
        lookup_rows=absence_types.count(),
    )


def _with_day_counts(
    df: DataFrame, leave_days: DataFrame, **conditions: str
) -> DataFrame:
    """Add ``<name>_b`` and ``<name>_r``: counts of leave days matching each named condition.

    ``leave_days`` must include the window bound columns.
    """
    count_exprs = {
        f"{name}_{suffix}": f"int(count_if({condition} AND {in_window('leave_date', window)}))"
        for name, condition in conditions.items()
        for suffix, window in WINDOW_NAMES_BY_PREFIX.items()
    }
    joined_df = join_by_employee(
        df, aggregate(leave_days, EMPLOYEE_KEY, **count_exprs), "left"
    )
    return with_columns(
        joined_df, **{name: f"coalesce({name}, 0)" for name in count_exprs}
    )


def compute_leave_adjusted_presence(
    schedules: DataFrame, leave_days: DataFrame
) -> DataFrame:
    """Compute presence as a percentage of expected days not missed on filed or inferred leave."""
    leave_with_schedules = join_by_employee(leave_days, schedules)
    df = _with_day_counts(
        streaks.count_expected_days(schedules),
        leave_with_schedules,
        leave=is_missed_day("leave_date"),
    )
    pct_exprs = {
        f"adjusted_pct_{suffix}": safe_percent(
            f"present_{suffix}", f"expected_{suffix} - leave_{suffix}"
        )
        for suffix in WINDOW_NAMES_BY_PREFIX
    }
    return with_columns(df, **pct_exprs)


def with_adjusted_measures(
    metrics: DataFrame, schedules: DataFrame, workdays: DataFrame, leave_days: DataFrame
) -> DataFrame:
    """Populate excused-day counts and leave-adjusted measures in ``with_expected_days`` output.

    Only company workdays count as excused. Also adds ``leave_r``, which counts all expected days
    missed on leave.
    """
    workday_flags = workdays.select("client_id", "first_workday", "workday_flags")
    df = _with_day_counts(
        metrics.drop("excused_days_b", "excused_days_r"),
        join_by_employee(leave_days, lookup_join(schedules, workday_flags)).where(
            is_missed_day("leave_date")
        ),
        leave="true",
        excused_days=is_workday("leave_date"),
    )
    excused_days = project(leave_days, *EMPLOYEE_KEY, calendar_date="leave_date")
    unexcused_days = merge_join(
        streaks.find_off_days(schedules), excused_days, excused_days.columns, "anti"
    )
    run_measures = streaks.compute_off_run_measures(
        streaks.find_off_day_runs(unexcused_days)
    )
    pct_exprs = {
        f"pres_{suffix}_norm_adj": safe_percent(
            f"pres_{suffix}", f"{window}_days - leave_{suffix}"
        )
        for suffix, window in WINDOW_NAMES_BY_PREFIX.items()
    }
    return with_columns(
        join_by_employee(df, run_measures, "left"),
        **pct_exprs,
        max_off_run_adj="coalesce(longest_run, 0)",
        short_gap_count_r_adj="coalesce(short_runs, 0)",
    ).select(*metrics.columns, "leave_r")


def score_flight_risk_excluding_leave(
    metrics: DataFrame, periods: DataFrame, leave_days: DataFrame, settings: Settings
) -> DataFrame:
    """Score flight risk with leave days excluded from the workday counts.

    ``leave_days`` is the output of ``explode_leave_days`` followed by ``with_punched_flag``.
    ``plain_score`` holds the unadjusted score.
    """
    leave_taken = join_by_employee(leave_days.where("NOT punched"), periods)
    metrics_with_leave = _with_day_counts(
        metrics, leave_taken, leave=is_workday("leave_date")
    )
    unadjusted_scores = flight.flight_risk(metrics_with_leave, settings)
    adjusted_metrics = with_columns(
        unadjusted_scores,
        plain_score="risk_score",
        **{
            f"workdays_{suffix}": f"workdays_{suffix} - leave_{suffix}"
            for suffix in WINDOW_NAMES_BY_PREFIX
        },
    )
    return flight.apply_model(with_presence_shares(adjusted_metrics))
