"""Jobs for missed working days, documented and inferred leave, and leave-adjusted scores."""

from pyspark.sql import DataFrame, SparkSession

from shiftsignal.functions.frames import with_columns, project, reuse_shuffle
from shiftsignal.functions.joins import join_by_employee
from shiftsignal.operators import (
    absences,
    employees,
    flight,
    leave,
    reviews,
    streaks,
    windows,
)
from shiftsignal.operators.day_sets import day_sets
from shiftsignal.operators.layouts import repartition_by_employee
from shiftsignal.operators.sessions import TIME_COLUMNS, daily_sessions
from shiftsignal.plans.absences import detect_absences
from shiftsignal.plans.workforce import Workforce
from shiftsignal.queries.common import (
    FolderWorkforce,
    load_tables,
    load_workforce,
    scratch_warehouse,
)
from shiftsignal.schemas import EMPLOYEE_KEY, EMPLOYEE_DAY_KEY
from shiftsignal.sources.scratch import checkpoint, materialize_together


def _get_filed_leave_days(workforce: FolderWorkforce) -> DataFrame:
    return leave.explode_leave_days(workforce.tables["absence"], workforce.clients)


def _get_off_day_runs(workforce: Workforce) -> DataFrame:
    return streaks.find_off_day_runs(streaks.find_off_days(workforce.schedules))


def _get_metrics_with_off_runs(workforce: Workforce) -> DataFrame:
    expected_days = streaks.count_expected_days(workforce.schedules)
    return streaks.with_expected_days(
        workforce.window_presence, expected_days, _get_off_day_runs(workforce)
    )


def off_day_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs of consecutive expected working days missed in the recent window."""
    return _get_off_day_runs(load_workforce(spark, data_dir))


def flight_score_with_off_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the v1 flight score with gaps and streaks based on actual missed working days."""
    workforce = load_workforce(spark, data_dir)
    scores = workforce.flight_scores(_get_metrics_with_off_runs(workforce))
    score_cols = ("recent_days", "presence_drop", "raw_score", "risk_score")
    return project(scores, *EMPLOYEE_KEY, *windows.OFF_RUN_MEASURES, *score_cols)


def documented_leave_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode filed leave to one row per employee and day, with standardized absence codes."""
    tables = load_tables(spark, data_dir)
    attendance_days = reuse_shuffle(
        day_sets(daily_sessions(tables["attendance"])), EMPLOYEE_KEY
    )
    standardized = leave.with_standard_codes(
        tables["absence"], tables["client_absence_type"]
    )
    leave_days = leave.with_punched_flag(
        leave.explode_leave_days(
            standardized, employees.compute_client_spans(attendance_days)
        ),
        attendance_days,
    )
    enriched = leave.with_descriptions(leave_days, tables["absence_type"])
    return project(
        enriched, *leave.LEAVE_DAY_KEY, "absence_code", "description", "punched"
    )


def leave_adjusted_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute presence per window, excluding filed leave from the expected working days."""
    workforce = load_workforce(spark, data_dir)
    return leave.compute_leave_adjusted_presence(
        workforce.schedules, _get_filed_leave_days(workforce)
    )


def flight_risk_excluding_leave(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute v2 flight risk without counting filed leave as absence."""
    workforce = load_workforce(spark, data_dir)
    scores = leave.score_flight_risk_excluding_leave(
        workforce.period_metrics,
        workforce.periods,
        leave.with_punched_flag(_get_filed_leave_days(workforce), workforce.day_sets),
        workforce.settings,
    )
    result_cols = ("leave_b", "leave_r", "risk_score", "risk_type", "plain_score")
    return project(scores, *EMPLOYEE_KEY, *result_cols)


def detect_legit_absences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write holidays, sick spells and leave inferred from punches, each with a confidence score."""
    workforce = load_workforce(spark, data_dir)
    return detect_absences(
        scratch_warehouse(spark), workforce, workforce.tables["absence"]
    )


def unfiled_absences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inferred personal absence spells that overlap no filed leave, for HR follow-up."""
    workforce = load_workforce(spark, data_dir)
    return absences.find_unfiled_spells(
        workforce.absence_spells, workforce.tables["absence"]
    )


def presence_net_of_inferred_absences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute presence per window excluding likely legitimate absences, if no leave is filed."""
    workforce = load_workforce(spark, data_dir)
    excused_days = absences.filter_excused_days(
        absences.absence_days(workforce.absence_spells)
    )
    return leave.compute_leave_adjusted_presence(workforce.schedules, excused_days)


def flight_score_net_of_leave(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the off-run flight score, excluding filed leave from drops, gaps and streaks."""
    workforce = load_workforce(spark, data_dir)
    workforce.day_sets = checkpoint(workforce.day_sets)
    metrics = _get_metrics_with_off_runs(workforce)
    metrics = leave.with_adjusted_measures(
        metrics,
        workforce.schedules,
        workforce.workdays,
        _get_filed_leave_days(workforce),
    )
    return project(
        workforce.flight_scores(metrics),
        *EMPLOYEE_KEY,
        "pres_b_norm_adj",
        "pres_r_norm_adj",
        "max_off_run_adj",
        "short_gap_count_r_adj",
        "presence_drop",
        "risk_score",
    )


def flight_risk_context_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag flight scores that a recent role change or illness might explain."""
    workforce = load_workforce(spark, data_dir)
    workforce.periods = checkpoint(workforce.periods)
    role_counts = checkpoint(employees.count_punches_by_role(workforce.punches))
    punches = repartition_by_employee(workforce.punches, role_counts)
    sessions = daily_sessions(
        with_columns(punches, door_id="string(NULL)"), count="sum(weight)"
    )
    workforce.sessions = sessions.select(*EMPLOYEE_DAY_KEY, *TIME_COLUMNS)
    scores = flight.flight_risk(workforce.period_metrics, workforce.settings)
    multi_role_punches = join_by_employee(
        punches, reviews.find_employees_with_multiple_roles(role_counts), "semi"
    )
    scores, role_changes = materialize_together(
        scores.select(*EMPLOYEE_KEY, "risk_score", "risk_type", "absence_r"),
        reviews.detect_role_changes(multi_role_punches, laid_out=True),
    )
    flagged = reviews.with_context_flags(
        scores,
        workforce.periods,
        role_changes,
        documented_leave_days(spark, data_dir),
    )
    return flagged.selectExpr("* EXCEPT (absence_r)", "absence_r")
