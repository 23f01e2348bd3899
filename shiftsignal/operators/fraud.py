"""Fraud risk model: score how far an employee's punch patterns deviate from their peer group."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from shiftsignal.functions.arithmetic import (
    clamp,
    count_true,
    double,
    case_when,
    normal_cdf,
    safe_percent,
    safe_divide,
    round_to_int,
)
from shiftsignal.functions.dates import in_window
from shiftsignal.functions.frames import (
    aggregate,
    with_columns,
    explode_variants,
    project,
)
from shiftsignal.functions.joins import join_by_employee
from shiftsignal.functions.text import literal, format_template
from shiftsignal.operators import scoring
from shiftsignal.operators.peers import with_peer_zscores
from shiftsignal.operators.settings import Settings
from shiftsignal.parameters import FRAUD_CONVERSION, FRAUD_MODEL, PERCENTILE_STEPS
from shiftsignal.schemas import EMPLOYEE_KEY

# Measures are listed in weight order. Rates (percent of days) count toward the multi-factor bonus.
RATES = ("door_mismatch", "pingpong", "odd_hours")
MEASURES = (*RATES, "session_length", "sessions_per_day")

CONVERSIONS = ("linear", "stepped", "strict", "normal")

OUTLIER_ZSCORE_THRESHOLD = 2.0

_DAYS_AT_WORK = "(presence_r + non_workday_presence_r)"


def _filter_analyzable(df: DataFrame, settings: Settings) -> DataFrame:
    """Attach the model settings and keep rows with enough workdays in the recent period."""
    analyzable_df = settings.attach_model(df, FRAUD_MODEL).where(
        "workdays_r >= min_days_analyzed"
    )
    return with_columns(analyzable_df, days_analyzed="workdays_r")


def compute_session_measures(metrics: DataFrame, settings: Settings) -> DataFrame:
    """Compute the fraud report's ``MEASURES`` from period metrics.

    Period metrics have no door rates, so those are set to 0. ``sessions_per_day`` is punches per
    day weighted by session count, which equals the period's total punches; the unweighted rate is
    ``punches_per_day``. ``with_window_rates`` and ``compute_paired_measures`` avoid both
    limitations.
    """
    return with_columns(
        _filter_analyzable(metrics, settings),
        **dict.fromkeys(RATES, "0D"),
        session_length=safe_divide("minutes_r", _DAYS_AT_WORK),
        sessions_per_day="double(punches_r)",
        punches_per_day=safe_divide("punches_r", _DAYS_AT_WORK),
    )


def with_window_rates(measures: DataFrame, window_metrics: DataFrame) -> DataFrame:
    """Update ``compute_session_measures`` output with window door rates and punches per day."""
    rates = project(
        window_metrics, *EMPLOYEE_KEY, "door_mis_pct_r", "pingpong_pct_r", "odd_pct_r"
    )
    return with_columns(
        join_by_employee(measures, rates),
        door_mismatch="door_mis_pct_r",
        pingpong="pingpong_pct_r",
        odd_hours="odd_pct_r",
        sessions_per_day="punches_per_day",
    )


def compute_paired_measures(
    session_days: DataFrame, periods: DataFrame, settings: Settings
) -> DataFrame:
    """Compute all ``MEASURES`` from ``paired_session_days`` and periods with workday counts."""
    period_cols = ("recent_start", "recent_end", "workdays_r")
    recent_periods = periods.select(*EMPLOYEE_KEY, *period_cols)
    df = with_columns(
        join_by_employee(session_days, recent_periods),
        counts=f"int({in_window('work_day', 'recent')})",
    )
    measures = aggregate(
        df,
        EMPLOYEE_KEY,
        **{name: f"min({name})" for name in period_cols},
        door_mismatch=safe_percent("sum(counts * door_mismatch_day)", "sum(counts)"),
        pingpong=safe_percent("sum(counts * pingpong_day)", "sum(counts)"),
        odd_hours=safe_percent("sum(counts * any_remote_day)", "sum(counts)"),
        session_length=safe_divide("sum(counts * minutes_sum)", "sum(counts)"),
        sessions_per_day=safe_divide("sum(counts * sessions_cnt)", "sum(counts)"),
    )
    return _filter_analyzable(measures, settings)


def _linear_percentile_expr(zscore: str) -> str:
    return f"50 + 20 * {zscore}"


def _stepped_percentile_expr(zscore: str) -> str:
    steps = reversed(PERCENTILE_STEPS.items())
    cases = (
        (f"{zscore} >= {double(threshold)}", double(percentile))
        for threshold, percentile in steps
    )
    return case_when(cases, _linear_percentile_expr(zscore))


def _configured_percentile_expr(zscore: str) -> str:
    """Build the percentile expression for the row's ``conversion`` and ``FRAUD_CONVERSION``."""
    is_strict = "conversion = 'strict'"
    linear_expr = f"if({is_strict}, 0D, base) + slope * {zscore}"
    cases = [
        ("conversion = 'normal'", f"round(100 * {normal_cdf(zscore)}, 1)"),
        ("conversion = 'linear'", linear_expr),
        *(
            (f"{zscore} >= z_{step} + if({is_strict}, 1D, 0D)", f"value_{step}")
            for step in range(len(PERCENTILE_STEPS), 0, -1)
        ),
    ]
    return clamp(case_when(cases, linear_expr), 0, 100)


def _percentile(measure: str, to_percentile: Callable[[str], str]) -> str:
    """Convert a measure's z-score to a percentile; 0 unless positive or a very short session."""
    zscore = f"{measure}_zscore"
    cases = [(f"{zscore} > 0", to_percentile(zscore))]
    if measure == "session_length":
        cases.append((f"{zscore} <= session_length_negative_threshold", "100D"))
    return case_when(cases, "0D")


def fraud_risk(measures: DataFrame) -> DataFrame:
    """Score ``measures`` against peers. The input needs department and role, and is read 4 times."""
    return score_zscores(with_peer_zscores(measures, MEASURES))


def score_zscores(
    zscores: DataFrame, to_percentile: Callable[[str], str] = _stepped_percentile_expr
) -> DataFrame:
    """Score peer z-scores as a weighted sum of percentiles plus a multi-factor bonus."""
    df = with_columns(
        zscores, **{f"{m}_percentile": _percentile(m, to_percentile) for m in MEASURES}
    )
    df = with_columns(
        df,
        **{f"{name}_pts": f"{name}_percentile * w_{name} / 100" for name in MEASURES},
        factor_count=count_true(
            f"{name}_percentile >= multi_factor_threshold_percentile" for name in RATES
        ),
    )
    df = with_columns(df, bonus_pts=scoring.multi_factor_bonus_expr((2, 3)))
    return with_columns(
        with_columns(
            df,
            risk_score=f"least({round_to_int(scoring.total_points_expr(MEASURES))}, 100)",
        ),
        risk_type=scoring.risk_level_expr("risk_score"),
        score_explanation=format_template(
            "Door mismatch: {door_mismatch_percentile:1}%ile ({door_mismatch:1}%); "
            "Ping-pong: {pingpong_percentile:1}%ile ({pingpong:1}%); "
            "Odd hours: {odd_hours_percentile:1}%ile ({odd_hours:1}%); "
            "Session length: {session_length_percentile:1}%ile; "
            "Sessions/day: {sessions_per_day_percentile:1}%ile; "
            "Peer group: {peer_group_type} (n={peer_group_size})"
        ),
    )


def compare_conversions(scores: DataFrame, settings: Settings) -> DataFrame:
    """Rescore the z-scores under each of the ``CONVERSIONS`` and compare with the original score.

    ``strict`` is ``stepped`` with a zero intercept and each threshold one standard deviation higher.
    """
    variants = with_columns(
        settings.attach(scores, FRAUD_CONVERSION),
        plain_score="risk_score",
        plain_type="risk_type",
        conversion=f"explode(array({', '.join(map(literal, CONVERSIONS))}))",
    )
    return project(
        score_zscores(variants, _configured_percentile_expr),
        *(*EMPLOYEE_KEY, "conversion", "risk_score", "risk_type", "plain_score"),
        level_changed="risk_type != plain_type",
    )


def select_fraud_metrics(scores: DataFrame) -> DataFrame:
    """Select each fraud score and its inputs in the ``fraud_metrics`` table schema."""
    return project(
        scores,
        *EMPLOYEE_KEY,
        "department",
        "emp_role",
        "recent_start AS analysis_period_start",
        "recent_end AS analysis_period_end",
        "days_analyzed",
        *MEASURES,
        "peer_group_size",
        "peer_group_type",
        *(
            f"{name}_{stat}"
            for stat in ("peer_mean", "zscore", "percentile")
            for name in MEASURES
        ),
        fraud_risk_score="risk_score",
    )


def unpivot_zscores(scores: DataFrame) -> DataFrame:
    """Unpivot fraud scores to one row per employee and measure, with the peer statistics."""
    variants = (
        {
            "metric": literal(name),
            "metric_value": name,
            "peer_group_type": "peer_group_type",
            "peer_group_size": "peer_group_size",
            "peer_mean": f"{name}_peer_mean",
            "zscore": f"{name}_zscore",
            "peer_percentile": f"{name}_percentile",
        }
        for name in MEASURES
    )
    return explode_variants(scores, EMPLOYEE_KEY, variants)


def with_smooth_percentiles(zscores: DataFrame) -> DataFrame:
    """Add continuous linear and normal ``zscore`` percentiles that also rank below-mean values."""
    return with_columns(
        zscores,
        linear_percentile=clamp(_linear_percentile_expr("zscore"), 0, 100),
        normal_percentile=clamp(f"100 * {normal_cdf('zscore')}", 0, 100),
    )


def find_schedule_outliers(
    measures: DataFrame, zscore_threshold: float = OUTLIER_ZSCORE_THRESHOLD
) -> DataFrame:
    """Flag peer outliers in recent arrival and departure times from ``compute_session_measures``.

    Employees with no recent punches have no such times, so they are also excluded from peer groups.
    """
    time_cols = ["avg_arrival_r", "avg_departure_r"]
    max_abs_zscore = "greatest(abs(avg_arrival_r_zscore), abs(avg_departure_r_zscore))"
    return project(
        with_peer_zscores(measures.where(f"{_DAYS_AT_WORK} > 0"), time_cols),
        *EMPLOYEE_KEY,
        *time_cols,
        "peer_group_type",
        "peer_group_size",
        arrival_z="avg_arrival_r_zscore",
        departure_z="avg_departure_r_zscore",
        is_outlier=f"{max_abs_zscore} >= {double(zscore_threshold)}",
    )
