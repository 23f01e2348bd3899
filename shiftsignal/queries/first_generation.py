"""First-generation (v1) jobs: metrics over two client windows, three scores and interventions."""

from pyspark.sql import DataFrame, SparkSession

from shiftsignal.functions.frames import project, union_all
from shiftsignal.functions.joins import join_by_employee
from shiftsignal.functions.text import literal
from shiftsignal.operators import dashboards, window_scores, windows
from shiftsignal.operators.employees import with_latest_attributes
from shiftsignal.operators.interventions import Playbook
from shiftsignal.operators.sessions import paired_session_days
from shiftsignal.plans import rescore
from shiftsignal.plans.workforce import Workforce
from shiftsignal.queries.common import (
    FolderWorkforce,
    load_tables,
    load_workforce,
    publish,
    scratch_warehouse,
)
from shiftsignal.schemas import EMPLOYEE_KEY
from shiftsignal.sources.scratch import checkpoint

_INTEGRITY_SCORE_COLUMNS = (
    "rate_scale",
    "odd_pct",
    "door_pct",
    "ping_pct",
    "risk_score",
)


def _load_playbook(workforce: FolderWorkforce) -> Playbook:
    return Playbook(
        workforce.tables["interventions"], workforce.tables["risk_interventions"]
    )


def _publish_report(
    workforce: FolderWorkforce, table: str, scores: DataFrame
) -> DataFrame:
    return publish(table, _load_playbook(workforce).report(scores), workforce.punches)


def _compute_integrity_scores(workforce: Workforce, metrics: DataFrame) -> DataFrame:
    adjusted = windows.adjust_presence(checkpoint(metrics))
    return window_scores.compute_integrity_scores(adjusted, workforce.settings)


def _compute_workload_scores(workforce: Workforce, metrics: DataFrame) -> DataFrame:
    workload_metrics = checkpoint(metrics.drop(*windows.INTEGRITY_RATES))
    return window_scores.compute_workload_scores(workload_metrics, workforce.settings)


def _get_metrics_with_attributes(workforce: Workforce) -> DataFrame:
    return with_latest_attributes(workforce.window_metrics, workforce.profiles)


def analysis_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's baseline and recent windows, from its settings or the observed dates."""
    return load_workforce(spark, data_dir).client_windows


def window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each employee's presence, hours, long and late days and door anomalies per window."""
    workforce = load_workforce(spark, data_dir, described=True)
    metrics = windows.to_storage_schema(_get_metrics_with_attributes(workforce))
    return project(
        publish("window_metrics", metrics, workforce.punches),
        *EMPLOYEE_KEY,
        *windows.MEASURES,
    )


def adjusted_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write v1 and v2 window metrics, then normalize presence by each employee's working days."""
    workforce = load_workforce(spark, data_dir)
    metrics_by_version = {
        "v1": workforce.window_presence,
        "v2": windows.from_period_metrics(workforce.period_metrics),
    }
    columns = workforce.window_presence.columns
    all_metrics = union_all(
        project(df, *columns, generation=literal(version))
        for version, df in metrics_by_version.items()
    )

    warehouse = scratch_warehouse(spark)
    with warehouse.run("window-metrics") as run:
        run.rewrite("window_metrics", all_metrics)
    rescore.update_adjusted_presence(warehouse)
    return project(
        warehouse.read("window_metrics"),
        "generation",
        *EMPLOYEE_KEY,
        **windows.presence_denominator_exprs(),
        pres_b_norm="pres_b_norm",
        pres_r_norm="pres_r_norm",
    )


def report_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each employee's analysis windows; see ``client_calls`` for one client's, sorted."""
    workforce = load_workforce(spark, data_dir, described=True)
    enriched = with_latest_attributes(workforce.window_presence, workforce.profiles)
    return dashboards.build_window_listing(enriched)


def flight_score_v1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the drop in presence from baseline to recent, damped when recent data is sparse."""
    workforce = load_workforce(spark, data_dir)
    window_cols = [
        f"{measure}_{suffix}"
        for measure in ("workdays", "present", "pct")
        for suffix in "br"
    ]
    score_cols = ("presence_drop", "raw_score", "damping", "risk_score")
    return project(
        workforce.flight_scores(workforce.window_presence),
        *EMPLOYEE_KEY,
        *window_cols,
        *score_cols,
    )


def integrity_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the rates of remote, door-mismatch and ping-pong days."""
    workforce = load_workforce(spark, data_dir)
    return project(
        _compute_integrity_scores(workforce, workforce.window_metrics),
        *EMPLOYEE_KEY,
        *_INTEGRITY_SCORE_COLUMNS,
    )


def integrity_score_measured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score integrity on paired sessions, which unlike daily sessions can reveal ping-pong days."""
    workforce = load_workforce(spark, data_dir)
    paired_days = paired_session_days(workforce.punches)
    metrics = windows.window_metrics(paired_days, workforce.employee_windows)
    return project(
        _compute_integrity_scores(workforce, metrics),
        *EMPLOYEE_KEY,
        *_INTEGRITY_SCORE_COLUMNS,
    )


def workload_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score long days, late starts and the change in hours."""
    workforce = load_workforce(spark, data_dir)
    score_cols = (
        "rate_scale",
        "long_pct",
        "late_pct",
        "hours_change_pct",
        "risk_score",
    )
    return project(
        _compute_workload_scores(workforce, workforce.window_metrics),
        *EMPLOYEE_KEY,
        *score_cols,
    )


def assign_interventions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest one intervention for each of an employee's three scores."""
    workforce = load_workforce(spark, data_dir)
    metrics = checkpoint(workforce.with_company_workdays(workforce.window_metrics))
    settings = workforce.settings
    score_dfs = (
        window_scores.flight_scores(metrics, settings),
        window_scores.compute_integrity_scores(metrics, settings),
        window_scores.compute_workload_scores(metrics, settings),
    )
    score_cols = [*EMPLOYEE_KEY, "risk_type", "risk_score"]
    all_scores = union_all(
        project(df, *score_cols, "min_score_to_act") for df in score_dfs
    )
    intervention_cols = (
        "intervention_id",
        "priority",
        "intervention_short",
        "intervention_detail",
    )
    return project(
        _load_playbook(workforce).suggest(all_scores), *score_cols, *intervention_cols
    )


def _publish_flight_report(workforce: FolderWorkforce) -> DataFrame:
    enriched = with_latest_attributes(workforce.window_presence, workforce.profiles)
    return _publish_report(
        workforce, "flight_report", workforce.flight_scores(enriched)
    )


def flight_report_v1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the flight report: score, suggested intervention and explanation per employee."""
    return _publish_flight_report(load_workforce(spark, data_dir, described=True))


def integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the integrity report: score, suggested intervention and explanation per employee."""
    workforce = load_workforce(spark, data_dir, described=True)
    scores = _compute_integrity_scores(
        workforce, _get_metrics_with_attributes(workforce)
    )
    return _publish_report(workforce, "fraud_report", scores)


def workload_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the workload report: score, suggested intervention and explanation per employee."""
    workforce = load_workforce(spark, data_dir, described=True)
    scores = _compute_workload_scores(
        workforce, _get_metrics_with_attributes(workforce)
    )
    return _publish_report(workforce, "burnout_report", scores)


def flight_report_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the flight report and format it for display; see ``client_calls`` for one client's."""
    workforce = load_workforce(spark, data_dir, described=True)
    return dashboards.build_flight_listing(
        _publish_flight_report(workforce), workforce.client_windows
    )


def rescore_clients_v1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every v1 table and list each employee's scores and interventions."""
    input_tables = ("attendance", "risk_config", "interventions", "risk_interventions")
    warehouse = scratch_warehouse(
        spark, load_tables(spark, data_dir).pick(*input_tables)
    )
    rescore.rescore(warehouse, "v1")

    report_tables = {
        "flight": "flight_report",
        "integrity": "fraud_report",
        "workload": "burnout_report",
    }
    employee_cols = [*EMPLOYEE_KEY, "department", "emp_role"]
    listing = warehouse.read("window_metrics").select(*employee_cols)
    for model, table in report_tables.items():
        aliases = {
            f"{model}_score": "risk_score",
            f"{model}_intervention_id": "intervention_id",
        }
        listing = join_by_employee(
            listing, project(warehouse.read(table), *EMPLOYEE_KEY, **aliases)
        )
    result_cols = [
        f"{model}_{suffix}"
        for suffix in ("score", "intervention_id")
        for model in report_tables
    ]
    return project(listing, *employee_cols, *result_cols)
