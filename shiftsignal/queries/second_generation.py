"""Second-generation (v2) queries: per-employee periods and the flight and burnout risk models."""

from pyspark.sql import DataFrame, SparkSession

from shiftsignal.functions.frames import project
from shiftsignal.operators import (
    burnout,
    dashboards,
    flight,
    history,
    periods,
    scoring,
    streaks,
    windows,
)
from shiftsignal.operators.employees import with_attributes
from shiftsignal.operators.seasonality import apply_seasonal_adjustment, with_industries
from shiftsignal.operators.settings import Settings
from shiftsignal.plans import rescore
from shiftsignal.plans.workforce import Workforce
from shiftsignal.queries.common import (
    load_risk_workforce,
    load_tables,
    load_workforce,
    publish,
    scratch_warehouse,
)
from shiftsignal.schemas import ATTRIBUTE_COLUMNS, EMPLOYEE_KEY, WINDOW_BOUND_COLUMNS
from shiftsignal.sources.scratch import checkpoint
from shiftsignal.sources.warehouse import Warehouse

_SEASONAL_COLUMNS = [
    "cohort_size",
    "pool_size",
    "seasonal_presence_change",
    "seasonal_hours_change",
    "presence_change",
    "hours_change",
    "risk_score",
    "risk_type",
    "plain_score",
    "plain_type",
    "score_explanation",
]


def employee_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return baseline and recent periods for employees with enough tenure and recent activity."""
    eligible_df = load_workforce(spark, data_dir).periods
    return project(
        eligible_df,
        *EMPLOYEE_KEY,
        "work_start",
        "last_worked",
        "full_history",
        *WINDOW_BOUND_COLUMNS,
    )


def modal_analysis_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most common recent period among each client's eligible employees."""
    return periods.get_modal_period(load_workforce(spark, data_dir).periods)


def period_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each eligible employee's presence, absence, hours, arrival and departure per period."""
    workforce = load_workforce(spark, data_dir)
    metrics = project(
        workforce.period_metrics,
        *EMPLOYEE_KEY,
        *WINDOW_BOUND_COLUMNS,
        *periods.MEASURES,
    )
    return publish("period_metrics", metrics, workforce.punches)


def backfill_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the window metrics table from period metrics, for consumers of the legacy schema."""
    workforce = load_risk_workforce(spark, data_dir)
    enriched_df = with_attributes(workforce.period_metrics, workforce.profiles)
    window_metrics = windows.to_storage_schema(windows.from_period_metrics(enriched_df))
    return project(
        publish("window_metrics", window_metrics, workforce.punches),
        *EMPLOYEE_KEY,
        *ATTRIBUTE_COLUMNS,
        *WINDOW_BOUND_COLUMNS,
        "baseline_days",
        "recent_days",
        "pres_b",
        "pres_r",
        "pres_b_norm",
        "pres_r_norm",
        "avg_min_b",
        "avg_min_r",
        *windows.OFF_RUN_MEASURES,
        *windows.WORKLOAD_RATES,
        *windows.INTEGRITY_RATES,
    )


def behaviour_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's behaviour changes from their baseline, the inputs to both models."""
    changes = periods.with_changes(load_workforce(spark, data_dir).period_metrics)
    return project(changes, *EMPLOYEE_KEY, "workdays_b", "workdays_r", *periods.CHANGES)


def extended_work_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employees with sustained, very high recent presence and thus little recovery time."""
    workforce = load_workforce(spark, data_dir)
    return streaks.find_extended_work_periods(workforce.period_metrics, workforce.days)


def _select_factor_points(scores: DataFrame, factors: dict[str, str]) -> DataFrame:
    point_columns = (f"{factor}_pts" for factor in factors)
    return project(scores, *EMPLOYEE_KEY, *point_columns, "factor_count", "bonus_pts")


def flight_factor_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's weighted points per flight risk factor and the multi-factor bonus."""
    workforce = load_workforce(spark, data_dir)
    scores = flight.flight_risk(workforce.period_metrics, workforce.settings)
    return _select_factor_points(scores, flight.FACTORS)


def burnout_factor_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's weighted points per burnout risk factor and the multi-factor bonus."""
    workforce = load_workforce(spark, data_dir)
    scores = burnout.burnout_risk(workforce.period_metrics, workforce.settings)
    return _select_factor_points(scores, burnout.FACTORS)


def _publish_report(workforce: Workforce, table: str, scores: DataFrame) -> DataFrame:
    report = publish(table, scoring.select_report_columns(scores), workforce.punches)
    rescore.warn_about_missing_clients(workforce.profiles, {table: report})
    return project(report, *scoring.REPORT_COLUMNS)


def flight_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the flight risk report with each employee's score, risk level and score breakdown."""
    workforce = load_risk_workforce(spark, data_dir)
    return _publish_report(workforce, "flight_report", workforce.flight_risk)


def burnout_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the burnout risk report with each employee's score, risk level and score breakdown."""
    workforce = load_risk_workforce(spark, data_dir)
    return _publish_report(workforce, "burnout_report", workforce.burnout_risk)


def flight_weight_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count employees whose flight risk level would change in each recommended tuning scenario."""
    workforce = load_workforce(spark, data_dir)
    return flight.compare_scenarios(workforce.period_metrics, workforce.settings)


def seasonal_flight_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flight risk adjusted for company-wide changes, alongside the unadjusted score."""
    workforce = load_workforce(spark, data_dir)
    unadjusted_scores = flight.flight_risk(
        checkpoint(workforce.period_metrics), workforce.settings
    )
    return apply_seasonal_adjustment(unadjusted_scores).select(
        *EMPLOYEE_KEY, *_SEASONAL_COLUMNS
    )


def industry_seasonal_flight_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flight risk adjusted for industry trends over the same months this year and last."""
    tables = load_tables(spark, data_dir)
    workforce = Workforce(
        tables["seasonal_attendance"], Settings(tables["risk_config"])
    )
    snapshots = history.build_monthly_snapshots(workforce.clients, 13).where(
        "months_back IN (0, 12)"
    )
    metrics = history.compute_snapshot_period_metrics(
        workforce.sessions,
        workforce.day_sets,
        workforce.roster,
        snapshots,
        workforce.settings,
    )
    enriched_df = checkpoint(with_industries(metrics, tables["client_industries"]))
    scores = apply_seasonal_adjustment(
        flight.flight_risk(enriched_df, workforce.settings), ["industry"]
    )
    return scores.where("months_back = 0").select(
        *EMPLOYEE_KEY, "industry", *_SEASONAL_COLUMNS
    )


def rescore_clients_v2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all v2 tables and return each eligible employee's three risk scores."""
    inputs = load_tables(spark, data_dir).pick("attendance", "risk_config", "employees")
    warehouse = scratch_warehouse(spark, inputs)
    rescore.rescore(warehouse, "v2")
    return read_stored_risks(warehouse)


def read_stored_risks(warehouse: Warehouse) -> DataFrame:
    """Read each eligible employee's three risk scores and levels from the warehouse."""
    return dashboards.join_model_scores(
        warehouse.read("window_metrics").select(
            *EMPLOYEE_KEY, "department", "emp_role"
        ),
        {
            model: warehouse.read(table)
            for model, table in rescore.REPORT_TABLES.items()
        },
    )
