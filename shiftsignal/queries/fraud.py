"""Jobs for peer-group comparisons and buddy-punching detection."""

from pyspark.sql import DataFrame, SparkSession

from shiftsignal.functions.frames import project
from shiftsignal.operators import buddies, cases, fraud, peers, scoring
from shiftsignal.operators.calendars import with_workday_counts
from shiftsignal.operators.employees import get_distinct_clients, with_attributes
from shiftsignal.operators.groups import find_connected_components
from shiftsignal.operators.layouts import repartition_by_client_day
from shiftsignal.operators.sessions import (
    DOOR_COLUMNS,
    PAIRED_COLUMNS,
    TIME_COLUMNS,
    paired_session_days,
)
from shiftsignal.plans import rescore
from shiftsignal.plans.workforce import Workforce
from shiftsignal.queries.common import (
    load_risk_workforce,
    load_tables,
    load_workforce,
    publish,
    scratch_warehouse,
)
from shiftsignal.schemas import EMPLOYEE_KEY, EMPLOYEE_DAY_KEY
from shiftsignal.sources.scratch import checkpoint, materialize, materialize_together

_PEER_KEYS = [*EMPLOYEE_KEY, "department", "emp_role"]
_RISK_RESULT_COLUMNS = ["peer_group_type", "peer_group_size", "risk_score", "risk_type"]


def _compute_session_metrics(workforce: Workforce) -> DataFrame:
    enriched = with_attributes(workforce.period_metrics, workforce.profiles)
    return fraud.compute_session_measures(enriched, workforce.settings)


def _load_paired_workforce(spark: SparkSession, data_dir: str) -> Workforce:
    """Load a workforce with paired days in place of daily sessions, as both record presence."""
    workforce = load_workforce(spark, data_dir, described=True)
    workforce.sessions = paired_session_days(workforce.punches)
    workforce.share_sessions(*PAIRED_COLUMNS)
    return workforce


def _compute_paired_metrics(workforce: Workforce) -> DataFrame:
    periods = with_workday_counts(workforce.periods)
    measures = fraud.compute_paired_measures(
        workforce.sessions, periods, workforce.settings
    )
    return with_attributes(measures, workforce.profiles)


def _compute_paired_fraud_risk(workforce: Workforce) -> DataFrame:
    return fraud.fraud_risk(checkpoint(_compute_paired_metrics(workforce)))


def fraud_employee_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five per-employee measures that the fraud model compares with peers."""
    measures = _compute_session_metrics(load_risk_workforce(spark, data_dir))
    return project(
        measures, *_PEER_KEYS, "days_analyzed", *fraud.MEASURES, "punches_per_day"
    )


def peer_group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fraud measure statistics by department and role, by department, and by client."""
    return peers.compute_peer_group_stats(
        _compute_session_metrics(load_risk_workforce(spark, data_dir)), fraud.MEASURES
    )


def fraud_peer_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each measure's z-score and percentile in the narrowest peer group of adequate size."""
    return fraud.unpivot_zscores(load_risk_workforce(spark, data_dir).fraud_risk)


def smooth_peer_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return linear and normal percentiles of peer z-scores alongside the stepped ones in use."""
    zscores = fraud_peer_zscores(spark, data_dir)
    return fraud.with_smooth_percentiles(
        project(zscores, *EMPLOYEE_KEY, "metric", "zscore", "peer_percentile")
    )


def fraud_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fraud metrics and report, with an anomaly score, risk level and breakdown."""
    workforce = load_risk_workforce(spark, data_dir)
    tables = rescore.build_fraud_tables(workforce.fraud_risk)
    with scratch_warehouse(spark).run("fraud") as run:
        report = rescore.store_tables(
            run, tables, get_distinct_clients(workforce.profiles)
        )["fraud_report"]
    rescore.warn_about_missing_clients(workforce.profiles, {"fraud_report": report})
    return project(report, *scoring.REPORT_COLUMNS)


def fraud_risk_measured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score fraud risk on door-mismatch, ping-pong and remote rates measured on paired sessions."""
    scores = _compute_paired_fraud_risk(_load_paired_workforce(spark, data_dir))
    return project(scores, *_PEER_KEYS, *fraud.MEASURES, *_RISK_RESULT_COLUMNS)


def fraud_risk_by_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare measured fraud risk under four z-score conversions and flag differing risk levels."""
    workforce = _load_paired_workforce(spark, data_dir)
    return fraud.compare_conversions(
        checkpoint(_compute_paired_fraud_risk(workforce)), workforce.settings
    )


def fraud_case_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write flagged employees' suspicious days and punches, with counts of peers doing the same."""
    workforce = load_workforce(spark, data_dir, described=True)
    regular_punches, skewed_punches = repartition_by_client_day(workforce.punches)
    paired_days = paired_session_days(regular_punches, laid_out=True).unionByName(
        paired_session_days(skewed_punches)
    )
    sessions, arrivals = materialize_together(
        project(paired_days, *EMPLOYEE_DAY_KEY, *PAIRED_COLUMNS),
        buddies.get_candidate_arrivals(regular_punches, skewed_punches),
    )
    workforce.use_sessions(sessions)
    shared_arrivals = buddies.shared_arrivals(arrivals)
    scores = checkpoint(_compute_paired_fraud_risk(workforce))
    findings = cases.build_case_evidence(
        scores, workforce.sessions, shared_arrivals, workforce.punches
    )
    return publish("fraud_findings", findings, workforce.profiles)


def fraud_risk_with_window_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score fraud risk using the v1 door rates, which are measured on daily sessions."""
    workforce = load_workforce(spark, data_dir, described=True)
    workforce.share_sessions(*TIME_COLUMNS, *DOOR_COLUMNS)
    measures = fraud.with_window_rates(
        _compute_session_metrics(workforce), workforce.window_metrics
    )
    return project(
        fraud.fraud_risk(checkpoint(measures)),
        *_PEER_KEYS,
        *fraud.MEASURES,
        *_RISK_RESULT_COLUMNS
    )


def peer_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 25th to 99th percentiles of the paired-session fraud measures per peer group."""
    measures = _compute_paired_metrics(_load_paired_workforce(spark, data_dir))
    return peers.compute_peer_percentiles(measures, fraud.MEASURES)


def schedule_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employees who arrive or leave unusually early or late compared with their peers."""
    return fraud.find_schedule_outliers(
        load_risk_workforce(spark, data_dir).fraud_measures
    )


def buddy_punch_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employee pairs who repeatedly clock in at the same door within seconds of each other."""
    regular_punches, skewed_punches = repartition_by_client_day(
        load_tables(spark, data_dir)["attendance"]
    )
    return buddies.buddy_pairs(
        materialize(buddies.get_candidate_arrivals(regular_punches, skewed_punches))
    )


def buddy_punch_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find suspected buddy-punching groups as the connected components of the buddy pairs."""
    return find_connected_components(buddy_punch_pairs(spark, data_dir))
