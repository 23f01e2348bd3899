"""Jobs for rankings, trends, alerts and comparisons based on the v2 scores."""

from pyspark.sql import DataFrame, SparkSession

from shiftsignal.functions.frames import project
from shiftsignal.operators import dashboards, flight, history, reviews, scoring
from shiftsignal.plans import history as history_jobs
from shiftsignal.plans.dashboard import publish_dashboard
from shiftsignal.queries.common import (
    load_risk_workforce,
    load_workforce,
    scratch_warehouse,
)
from shiftsignal.schemas import ATTRIBUTE_COLUMNS, EMPLOYEE_KEY
from shiftsignal.sources.scratch import checkpoint

_SCORE_COLUMNS = [*ATTRIBUTE_COLUMNS, "risk_score", "risk_type"]

DASHBOARD_FILTERS = {
    "all": {},
    "escalating": {"risk_type": scoring.ALERT_LEVELS, "trend": ["increasing"]},
    "team": {"department": ["Assembly", "Logistics"], "emp_role": ["Associate"]},
    "site": {"site_name": ["Annex", ""]},
}


def _union_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    scores_by_model = load_risk_workforce(spark, data_dir).risks
    return dashboards.union_model_scores(
        scores_by_model, [*EMPLOYEE_KEY, *_SCORE_COLUMNS]
    )


def top_risk_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 highest-scoring employees per client and model."""
    top_employees = dashboards.get_top_employees(_union_model_scores(spark, data_dir))
    return project(
        top_employees, "client_id", "model", "risk_rank", "emp_id", *_SCORE_COLUMNS
    )


def risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count employees per risk level by department, role and site, and for the whole client."""
    return dashboards.compute_level_distribution(_union_model_scores(spark, data_dir))


def risk_level_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each score with the recommended action and review date for its model and level."""
    display_cols = ["department", "risk_score", "risk_type"]
    scores_by_model = load_risk_workforce(spark, data_dir).risks
    actions = reviews.with_recommended_actions(
        dashboards.union_model_scores(
            scores_by_model, [*EMPLOYEE_KEY, *display_cols, "recent_end"]
        )
    )
    return actions.select(
        *EMPLOYEE_KEY, "model", *display_cols, "recommended_action", "review_due"
    )


def unscored_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """List employees that a model did not score, with the reason, so none are silently dropped."""
    workforce = load_workforce(spark, data_dir)
    workforce.spans = checkpoint(workforce.spans)
    workforce.workdays = checkpoint(workforce.workdays)
    return reviews.find_unscored_employees(
        workforce.spans,
        workforce.roster,
        workforce.workdays,
        workforce.period_metrics,
        workforce.settings,
    )


def risk_dashboard_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard of all scores and trends, and return its preset filtered listings."""
    warehouse = scratch_warehouse(spark)
    publish_dashboard(warehouse, load_workforce(spark, data_dir))
    return dashboards.build_filtered_listings(
        warehouse.read("risk_dashboard"), DASHBOARD_FILTERS
    )


def risk_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the factors behind each flight, burnout and fraud score by points contributed."""
    return dashboards.rank_factors(load_risk_workforce(spark, data_dir).risks)


def flight_burnout_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employees at risk of both burnout and flight."""
    workforce = load_risk_workforce(spark, data_dir)
    return dashboards.flight_burnout_overlap(
        workforce.flight_risk, workforce.burnout_risk
    )


def flight_version_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between v1 and v2 flight scores, for clients about to migrate."""
    workforce = load_workforce(spark, data_dir)
    return dashboards.compare_generations(
        workforce.flight_scores(workforce.window_presence),
        flight.flight_risk(workforce.period_metrics, workforce.settings),
    )


def risk_score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill point-in-time flight and burnout scores for each of the last six months."""
    workforce = load_workforce(spark, data_dir)
    return history_jobs.backfill_history(scratch_warehouse(spark), workforce).drop(
        "computed_at"
    )


def risk_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month-over-month trend of each flight and burnout score."""
    workforce = load_workforce(spark, data_dir)
    return history.compute_risk_trend(
        history_jobs.compute_historical_scores(workforce, months=2)
    )


def risk_level_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an alert for each escalation of an employee to high or critical risk."""
    workforce = load_workforce(spark, data_dir)
    warehouse = scratch_warehouse(spark)
    history_jobs.raise_alerts(
        warehouse, history_jobs.compute_historical_scores(workforce), workforce.profiles
    )
    return warehouse.read("risk_alerts").drop("computed_at")
