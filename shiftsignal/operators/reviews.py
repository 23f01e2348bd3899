"""Review context for second-generation reports: actions, unscored employees and context flags."""

from pyspark.sql import DataFrame

from shiftsignal.functions.arithmetic import case_when
from shiftsignal.functions.dates import in_window, months_before
from shiftsignal.functions.frames import (
    aggregate,
    with_columns,
    explode_variants,
    partition_by,
    project,
)
from shiftsignal.functions.joins import join_by_employee, lookup_join
from shiftsignal.functions.text import literal
from shiftsignal.operators.calendars import is_workday
from shiftsignal.operators.periods import (
    MAX_IDLE_MONTHS,
    MIN_TENURE_MONTHS,
    get_roster_start_dates,
)
from shiftsignal.operators.scoring import LEVELS
from shiftsignal.operators.settings import Settings
from shiftsignal.parameters import BURNOUT_MODEL, FLIGHT_MODEL, FRAUD_MODEL
from shiftsignal.schemas import EMPLOYEE_KEY

# Recommended actions per model, in ``LEVELS`` order.
RECOMMENDED_ACTIONS = {
    "flight": (
        "Monitor quarterly",
        "Review monthly, check-in with manager",
        "Weekly review, proactive intervention recommended",
        "Immediate attention, retention conversation recommended",
    ),
    "burnout": (
        "Monitor quarterly",
        "Monthly check-ins, workload review",
        "Weekly check-ins, workload reduction, wellness support",
        "Immediate intervention, mandatory time off consideration, HR/manager involvement",
    ),
    "fraud": (
        "Monitor quarterly",
        "Monthly review, investigate patterns",
        "Weekly review, detailed investigation",
        "Immediate investigation, potential disciplinary action",
    ),
}

# Review due date expressions, in ``LEVELS`` order.
_REVIEW_DUE_EXPRS = (
    "add_months(recent_end, 3)",
    "add_months(recent_end, 1)",
    "recent_end + 7",
    "recent_end",
)

# Per model: (settings, minimum baseline workdays, minimum recent workdays).
_MIN_WORKDAY_SETTINGS = {
    "flight": (FLIGHT_MODEL, "min_baseline_days", "min_recent_days"),
    "burnout": (BURNOUT_MODEL, "min_baseline_days", "min_recent_days"),
    "fraud": (FRAUD_MODEL, "0", "min_days_analyzed"),
}


def with_recommended_actions(stacked_scores: DataFrame) -> DataFrame:
    """Add ``recommended_action`` and ``review_due`` to stacked scores. Requires ``recent_end``."""
    level_conditions = [f"risk_type = {literal(level)}" for level in LEVELS]
    model_branches = (
        (
            f"model = {literal(model)}",
            case_when(zip(level_conditions, map(literal, actions))),
        )
        for model, actions in RECOMMENDED_ACTIONS.items()
    )
    return with_columns(
        stacked_scores,
        recommended_action=case_when(model_branches),
        review_due=case_when(zip(level_conditions, _REVIEW_DUE_EXPRS)),
    )


def find_unscored_employees(
    spans: DataFrame,
    roster: DataFrame,
    workdays: DataFrame,
    metrics: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Return employees in the punches or roster that each model excludes, with the first reason."""
    employees = join_by_employee(spans, get_roster_start_dates(roster), "full")
    employees = lookup_join(
        employees, workdays.select("client_id", "last_workday"), how="left"
    )
    df = with_columns(
        join_by_employee(
            employees, metrics.select(*EMPLOYEE_KEY, "workdays_b", "workdays_r"), "left"
        ),
        work_start="coalesce(work_start, first_day)",
        last_worked="last_day",
    )
    eligibility_checks = [
        ("last_worked IS NULL", "'no_punches'"),
        ("last_workday IS NULL", "'no_company_workday'"),
        (
            f"work_start > {months_before('last_workday', MIN_TENURE_MONTHS)}",
            "'short_tenure'",
        ),
        (
            f"last_worked < {months_before('last_workday', MAX_IDLE_MONTHS)}",
            "'inactive'",
        ),
    ]
    for name, (model, min_baseline, min_recent) in _MIN_WORKDAY_SETTINGS.items():
        workday_checks = [
            (f"workdays_b < {min_baseline}", "'few_baseline_days'"),
            (f"workdays_r < {min_recent}", "'few_recent_days'"),
        ]
        thresholds = [
            setting for setting in model if setting.name in (min_baseline, min_recent)
        ]
        reason = case_when(eligibility_checks + workday_checks)
        df = project(settings.attach(df, thresholds), *df.columns, **{name: reason})

    detail_columns = ["work_start", "last_worked", "workdays_b", "workdays_r"]
    variants = (
        {"model": literal(name), "reason": name} for name in _MIN_WORKDAY_SETTINGS
    )
    unscored = explode_variants(df, [*EMPLOYEE_KEY, *detail_columns], variants).where(
        "reason IS NOT NULL"
    )
    return unscored.select(*EMPLOYEE_KEY, "model", "reason", *detail_columns)


def _filter_non_blank_roles(df: DataFrame) -> DataFrame:
    return with_columns(df, role="trim(emp_role)").where("role != ''")


def find_employees_with_multiple_roles(roles: DataFrame) -> DataFrame:
    """Return employees with more than one distinct ``emp_role``; only they can have role changes."""
    role_flags = aggregate(
        _filter_non_blank_roles(roles), EMPLOYEE_KEY, several="min(role) != max(role)"
    )
    return role_flags.where("several").drop("several")


def detect_role_changes(punches: DataFrame, laid_out: bool = False) -> DataFrame:
    """Return the dates whose first reported role differs from that of the previous date with a role.

    Set ``laid_out`` if the punches are already partitioned by employee.
    """
    role_punches = _filter_non_blank_roles(punches)
    roles = aggregate(
        role_punches, [*EMPLOYEE_KEY, "event_date", "role"], since="min(event_time)"
    )
    if not laid_out:
        roles = roles.repartition(*EMPLOYEE_KEY)
    daily_roles = aggregate(
        roles.withColumnRenamed("event_date", "role_changed_on"),
        [*EMPLOYEE_KEY, "role_changed_on"],
        new_role="min(struct(since, role)).role",
    )
    previous_role = (
        f"lag(new_role) OVER ({partition_by(EMPLOYEE_KEY)} ORDER BY role_changed_on)"
    )
    return with_columns(daily_roles, previous_role=previous_role).where(
        "new_role != previous_role"
    )


def with_context_flags(
    scores: DataFrame,
    periods: DataFrame,
    role_changes: DataFrame,
    leave_days: DataFrame,
) -> DataFrame:
    """Add the latest role change and the number of workdays lost to illness in the recent period.

    ``leave_days`` needs a ``description`` and a ``punched`` flag for punches made while on leave.
    """
    latest_changes = aggregate(
        join_by_employee(role_changes, periods).where(
            in_window("role_changed_on", "recent")
        ),
        EMPLOYEE_KEY,
        change="max(struct(role_changed_on, previous_role, new_role))",
    )
    sick_days = leave_days.where("NOT punched AND description RLIKE '(?i)illness'")
    is_recent_workday = (
        f"{in_window('leave_date', 'recent')} AND {is_workday('leave_date')}"
    )
    sick_counts = aggregate(
        join_by_employee(sick_days, periods),
        EMPLOYEE_KEY,
        ill_days=f"int(count_if({is_recent_workday}))",
    )
    return join_by_employee(
        join_by_employee(scores, latest_changes, "left"), sick_counts, "left"
    ).selectExpr(
        *scores.columns,
        "change IS NOT NULL AS recent_role_change",
        "change.*",
        "coalesce(ill_days, 0) > 0 AS medical_leave",
        "coalesce(ill_days, 0) AS medical_days",
    )
