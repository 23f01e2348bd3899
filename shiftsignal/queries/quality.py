"""Data quality checks on the inputs and outputs of pipeline stages."""

from pyspark.sql import DataFrame, SparkSession

from shiftsignal.functions.frames import project
from shiftsignal.operators import checks
from shiftsignal.operators.employees import get_distinct_clients
from shiftsignal.operators.sessions import TIME_COLUMNS
from shiftsignal.plans import rescore
from shiftsignal.queries.common import load_tables, load_workforce, scratch_warehouse
from shiftsignal.queries.second_generation import period_metrics
from shiftsignal.schemas import EMPLOYEE_DAY_KEY
from shiftsignal.sources.scratch import checkpoint, materialize


def stage_guards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stages with missing input or empty output, for every client found in any table."""
    workforce = load_workforce(spark, data_dir, described=True)
    workforce.use_sessions(
        materialize(workforce.sessions.select(*EMPLOYEE_DAY_KEY, *TIME_COLUMNS))
    )
    workforce.period_metrics = checkpoint(workforce.period_metrics)
    company_day_counts, employee_day_counts = checks.build_calendar_row_counts(
        workforce.clients
    )
    stage_outputs = {
        "attendance": project(workforce.sessions, "client_id", stands_for="punches"),
        "daily_sessions": workforce.sessions,
        "org_work_calendar": company_day_counts,
        "employee_work_calendar": employee_day_counts,
        "window_metrics": workforce.window_presence,
        "period_metrics": workforce.period_metrics,
        **{f"{model}_risk_report": scores for model, scores in workforce.risks.items()},
    }
    known_clients = get_distinct_clients(
        workforce.roster, workforce.tables["risk_config"]
    )
    return checks.check_stage_outputs(known_clients, stage_outputs)


def audit_stage_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore all clients and return the row, missing-value and invalid-value counts per write."""
    inputs = load_tables(spark, data_dir).pick("attendance", "risk_config", "employees")
    warehouse = scratch_warehouse(spark, inputs)
    rescore.rescore(warehouse)
    return warehouse.read("stage_log").drop("run_label", "computed_at")


def check_period_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each client's calendars, sessions and employee eligibility for the period stage."""
    workforce = load_workforce(spark, data_dir)
    _, employee_day_counts = checks.build_calendar_row_counts(workforce.clients)
    return checks.check_period_inputs(
        workforce.roster,
        workforce.calendar,
        workforce.days,
        employee_day_counts,
        workforce.periods,
    )


def check_period_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the written period metrics for nulls and for ratios outside [0, 1]."""
    return checks.check_period_metrics(period_metrics(spark, data_dir))
