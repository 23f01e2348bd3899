"""Tests for the scoring formulas against hand-calculated examples, using the default settings."""

import math

import pytest

from shiftsignal.functions.frames import with_columns
from shiftsignal.operators import (
    burnout,
    flight,
    fraud,
    peers,
    seeds,
    window_scores,
    windows,
)
from shiftsignal.operators.interventions import Playbook, resolve_bands
from shiftsignal.parameters import FRAUD_MODEL
from shiftsignal.schemas import WINDOW_BOUND_COLUMNS
from tests.builders import (
    day,
    make_df,
    make_df_from_dicts,
    parse_time_seconds,
    make_setting,
    settings,
    table,
    values,
)


@pytest.fixture(scope="module")
def defaults(spark):
    return settings(spark)


def period_metrics(spark, **metric_pairs):
    """Build one employee's period metrics from (baseline, recent) pairs; times are "HH:MM" strings."""
    row = {"client_id": "acme", "emp_id": "e"} | dict.fromkeys(
        WINDOW_BOUND_COLUMNS, day("2025-01-01")
    )
    for metric, pair in (
        {"workdays": (180, 60), "non_workday_presence": (0, 0)} | metric_pairs
    ).items():
        for suffix, value in zip("br", pair, strict=True):
            row[f"{metric}_{suffix}"] = (
                parse_time_seconds(value) if isinstance(value, str) else value
            )
    return make_df_from_dicts(spark, row)


def window_metrics(spark, **column_exprs):
    metrics_df = period_metrics(
        spark,
        workdays=(100, 100),
        presence=(90, 70),
        presence_pct=(0, 0),
        avg_minutes=(400, 500),
    )
    return with_columns(windows.from_period_metrics(metrics_df), **column_exprs)


@pytest.mark.parametrize(("recent_days", "score"), [("10", 17), ("8", 14), ("0", 0)])
def test_window_flight_score_is_scaled_down_for_few_recent_days(
    spark, defaults, recent_days, score
):
    metrics_df = window_metrics(
        spark, short_gap_count_r="2", max_off_run="4", recent_days=recent_days
    )
    scores_df = window_scores.flight_scores(metrics_df, defaults)
    assert values(scores_df, "presence_drop", "raw_score", "risk_score") == [
        (20, 17, score)
    ]


def test_excused_absences_are_excluded_from_presence_drop_and_absence_streak(
    spark, defaults
):
    metrics_df = window_metrics(
        spark,
        max_off_run="20",
        excused_days_b="0",
        excused_days_r="20",
        max_off_run_adj="0",
    )
    scores_df = window_scores.flight_scores(metrics_df, defaults)
    assert values(scores_df, "pct_r", "risk_score", "right(score_explanation, 5)") == [
        (87.5, 2, "adj=Y")
    ]


def test_rates_are_rescaled_when_all_are_fractions(spark, defaults):
    metrics_df = window_metrics(
        spark, odd_pct_r="0.4D", door_mis_pct_r="0.1D", late_r="50D"
    )
    assert values(
        window_scores.compute_integrity_scores(metrics_df, defaults), "risk_score"
    ) == [(23,)]
    assert values(
        window_scores.compute_workload_scores(metrics_df, defaults), "risk_score"
    ) == [(20,)]


def test_scores_below_minimum_or_outside_bands_get_no_intervention(spark):
    interventions_df = seeds.create_default_interventions(spark)
    playbook = Playbook(
        interventions_df,
        resolve_bands(seeds.create_default_bands(spark), interventions_df),
    )
    scores = [("flight", 14, 15), ("flight", 40, 15), ("integrity", 85, 10)]
    scores_df = make_df(
        spark, "risk_type string, risk_score int, min_score_to_act int", scores
    )
    assert values(
        playbook.suggest(scores_df), "risk_score", "intervention_short", "priority"
    ) == [
        (14, "No Intervention Needed", 99),
        (40, "Career Path Discussion", 1),
        (85, "No Intervention Needed", 99),
    ]


def test_only_low_flight_scores_get_first_intervention_without_fallback(spark):
    interventions_df = seeds.create_default_interventions(spark).where(
        "intervention_id BETWEEN 2 AND 5"
    )
    playbook = Playbook(interventions_df, table(spark, "risk_interventions"))
    scores = [("flight", 1, 15), ("workload", 2, 10), ("flight", 50, 15)]
    scores_df = make_df(
        spark, "risk_type string, risk_score int, min_score_to_act int", scores
    )
    suggestions = values(playbook.suggest(scores_df), "risk_score", "intervention_id")
    assert suggestions == [(1, 2), (2, None), (50, None)]


def test_flight_model(spark, defaults):
    metrics_df = period_metrics(
        spark,
        presence_pct=(0.9, 0.7),
        absence_pct=(0.1, 0.3),
        avg_minutes=(100.0, 90.0),
        avg_arrival=("09:00", "09:30"),
        avg_departure=("17:00", "16:30"),
    )
    scores_df = flight.flight_risk(metrics_df, defaults)
    assert values(
        scores_df, "total_pts", "risk_score", "risk_type", "score_explanation"
    ) == [
        (
            pytest.approx(57.222, abs=1e-3),
            57,
            "High Risk",
            "Attendance: 10.6pts; Absence: 29.5pts; Hours: 1.6pts; Arrival: 5.3pts; "
            "Departure: 5.3pts; Non-workday: 0.0pts; Multi-factor bonus: 5.0pts",
        )
    ]


def test_burnout_model_on_moderate_overwork(spark, defaults):
    metrics_df = period_metrics(
        spark,
        presence_pct=(0.92, 0.94),
        absence_pct=(0.05, 0.03),
        avg_minutes=(450.0, 520.0),
        avg_arrival=("08:00", "07:30"),
        avg_departure=("17:00", "17:30"),
        non_workday_presence=(0, 1),
    )
    columns = ("total_pts", "departure_pts", "bonus_pts", "risk_score", "risk_type")
    assert values(burnout.burnout_risk(metrics_df, defaults), *columns) == [
        (pytest.approx(33.094, abs=1e-3), 0, 6, 33, "Medium Risk")
    ]


def test_burnout_model_caps_score_on_severe_overwork(spark, defaults):
    metrics_df = period_metrics(
        spark,
        presence_pct=(0.88, 0.96),
        absence_pct=(0.08, 0.02),
        avg_minutes=(420.0, 600.0),
        avg_arrival=("08:30", "06:45"),
        avg_departure=("17:00", "18:45"),
        non_workday_presence=(1, 8),
    )
    scores_df = burnout.burnout_risk(metrics_df, defaults)
    assert values(scores_df, "total_pts", "risk_score", "risk_type") == [
        (pytest.approx(115.214, abs=1e-3), 100, "Critical Risk")
    ]


def compute_risk_from_zscores(spark, defaults, *zscores):
    row = {"client_id": "acme", "peer_group_type": "dept_role", "peer_group_size": 9}
    for name, zscore in zip(fraud.MEASURES, zscores, strict=True):
        row |= {name: 1.0, f"{name}_zscore": zscore}
    return fraud.score_zscores(
        defaults.attach_model(make_df_from_dicts(spark, row), FRAUD_MODEL)
    )


def test_fraud_model(spark, defaults):
    scores_df = compute_risk_from_zscores(spark, defaults, 6.67, 4.4, 1.25, -5.0, 5.75)
    assert values(scores_df, "bonus_pts", "risk_score", "risk_type") == [
        (3, 100, "Critical Risk")
    ]


def test_zscores_map_to_stepped_percentiles(spark, defaults):
    scores_df = compute_risk_from_zscores(spark, defaults, 0.49, 0.5, 0.0, -2.0, -2.0)
    percentiles = values(scores_df, *(f"{name}_percentile" for name in fraud.MEASURES))
    assert percentiles == [pytest.approx((59.8, 69.1, 0, 100, 0))]


def test_percentile_conversions_score_same_zscores_differently(spark, defaults):
    scores_df = with_columns(
        compute_risk_from_zscores(spark, defaults, 2.0, 1.4, 0.3, -1.0, 0.0),
        emp_id="'e'",
    )
    columns = ("conversion", "risk_score", "risk_type", "plain_score", "level_changed")
    # The weights are 35, 25 and 15 out of 95. Two percentiles of 90 or more add a 3-point bonus.
    assert values(fraud.compare_conversions(scores_df, defaults), *columns) == [
        ("linear", 63, "High Risk", 67, False),  # Percentiles: 90, 78 and 56
        ("normal", 73, "High Risk", 67, False),  # Percentiles: 97.7, 91.9 and 61.8
        ("stepped", 67, "High Risk", 67, False),  # Percentiles: 97.7, 84.1 and 56
        ("strict", 39, "Low Risk", 67, True),  # Percentiles: 84.1, 28 and 6
    ]
    steep_slope_settings = settings(
        spark, make_setting("acme", "fraud_risk_percentile_slope", "200")
    )
    linear_df = fraud.compare_conversions(scores_df, steep_slope_settings).where(
        "conversion = 'linear'"
    )
    # Three percentiles of 100 give 78.9 points, plus a 5-point bonus.
    assert values(linear_df, *columns) == [("linear", 84, "Critical Risk", 67, True)]


def test_zero_variance_peer_group_falls_back_to_client_wide_stats(spark):
    rows = [("acme", emp_id, "Lab", "Clerk", 3, 0.1) for emp_id in "abc"]
    rows.append(("acme", "d", "Sales", "Clerk", 3, 0.5))
    base_schema = "client_id string, emp_id string, department string, emp_role string"
    employees_df = make_df(
        spark, f"{base_schema}, min_peer_group_size int, x double", rows
    )
    assert values(
        peers.with_peer_zscores(employees_df, ["x"]), "peer_group_type", "x_zscore"
    ) == [
        ("client_wide", 1.5),
        *[("dept_role", -0.5)] * 3,
    ]
