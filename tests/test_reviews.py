"""Tests for the review details shown alongside risk scores, using synthetic employees."""

from datetime import datetime

import pytest

from shiftsignal.functions.dates import months_before
from shiftsignal.functions.frames import with_columns
from shiftsignal.operators import cases, reviews
from shiftsignal.operators.sessions import paired_session_days
from shiftsignal.plans import dashboard, history
from tests.builders import (
    make_date_range,
    day,
    make_df,
    make_punch,
    make_df_from_dicts,
    make_setting,
    make_shifts,
    table,
    values,
    make_workforce,
)

YEAR_WORKDAYS = make_date_range("2024-06-03", "2025-05-30")
STEADY_PUNCHES = [row for emp_id in "abc" for row in make_shifts(emp_id, YEAR_WORKDAYS)]


def test_adds_recommended_actions_and_review_dates(spark):
    scores = [
        ("flight", "Low Risk"),
        ("burnout", "Medium Risk"),
        ("fraud", "High Risk"),
    ]
    scores_df = make_df(spark, "model string, risk_type string", scores)
    actions_df = reviews.with_recommended_actions(
        scores_df.selectExpr("*", "DATE '2025-01-31' AS recent_end")
    )
    assert values(actions_df, "review_due", "recommended_action") == [
        (day("2025-02-07"), "Weekly review, detailed investigation"),
        (day("2025-02-28"), "Monthly check-ins, workload review"),
        (day("2025-04-30"), "Monitor quarterly"),
    ]


def test_every_employee_is_scored_or_has_an_exclusion_reason(spark):
    punches = (
        STEADY_PUNCHES
        + make_shifts("new", YEAR_WORKDAYS[-30:])
        + make_shifts("gone", YEAR_WORKDAYS[:100])
    )
    punches += make_shifts("x", YEAR_WORKDAYS, client_id="shut")
    config = [
        make_setting("shut", "calendar_work_threshold_pct", "101"),
        make_setting("acme", "burnout_risk_min_baseline_days", "999"),
        make_setting(None, "fraud_risk_min_days_analyzed", "999"),
    ]
    roster = [
        {"client_id": "acme", "emp_id": "listed", "work_start": datetime(2020, 1, 1)}
    ] * 2
    workforce = make_workforce(spark, punches, config, roster)
    unscored_df = reviews.find_unscored_employees(
        workforce.spans,
        workforce.roster,
        workforce.workdays,
        workforce.period_metrics,
        workforce.settings,
    )
    common_reasons = {
        "new": "short_tenure",
        "gone": "inactive",
        "listed": "no_punches",
        "x": "no_company_workday",
    }
    expected = [
        (emp_id, model, reason)
        for emp_id, reason in common_reasons.items()
        for model in workforce.risks
    ]
    expected += [(emp_id, "burnout", "few_baseline_days") for emp_id in "abc"]
    expected += [(emp_id, "fraud", "few_recent_days") for emp_id in "abc"]
    assert values(unscored_df, "emp_id", "model", "reason") == sorted(expected)
    assert [scores_df.count() for scores_df in workforce.risks.values()] == [3, 0, 0]


def test_flags_recent_role_change_and_illness(spark):
    punches = make_shifts("a", YEAR_WORKDAYS[:-10]) + make_shifts(
        "a", YEAR_WORKDAYS[-10:], emp_role=" Lead "
    )
    punches += make_shifts("b", YEAR_WORKDAYS[:10], emp_role="Intern") + make_shifts(
        "b", YEAR_WORKDAYS[10:-2]
    )
    punches += make_shifts("c", YEAR_WORKDAYS) + [
        make_punch("c", YEAR_WORKDAYS[-5], "08:00", emp_role=" ")
    ]
    workforce = make_workforce(spark, punches)
    leave_df = make_df(
        spark,
        "client_id string, emp_id string, leave_date date, description string, punched boolean",
        [
            ("acme", "b", day("2025-05-25"), "Illness", False),
            ("acme", "b", YEAR_WORKDAYS[-2], "Child ILLNESS", False),
            ("acme", "b", YEAR_WORKDAYS[-1], "Vacation", False),
            ("acme", "c", YEAR_WORKDAYS[-1], "Illness", True),
        ],
    )
    flagged_df = reviews.with_context_flags(
        workforce.spans.select("client_id", "emp_id"),
        workforce.periods,
        reviews.detect_role_changes(workforce.punches),
        leave_df,
    )
    assert values(flagged_df.drop("client_id")) == [
        ("a", True, YEAR_WORKDAYS[-10], "Clerk", "Lead", False, 0),
        ("b", False, None, None, None, True, 1),
        ("c", False, None, None, None, False, 0),
    ]


def test_case_evidence_lists_findings_with_matching_peer_counts(spark):
    case_date = day("2025-05-06")
    earlier_date = day("2025-01-07")
    punches = [
        make_punch("case", case_date, time)
        for time in ("08:00", "08:10", "09:00", "09:10", "10:00:30")
    ]
    punches += [make_punch("case", case_date, "10:10", door_id="Remote")] * 2 + [
        make_punch("case", earlier_date)
    ]
    punches += make_shifts("case", [day("2025-05-07")]) + make_shifts(
        "usual", [case_date]
    )
    punches += make_shifts("brief", [case_date], end="09:30") + make_shifts(
        "stranger", [case_date], end="09:30"
    )
    score_rows = [
        ("case", "Sales", 71, "High Risk"),
        ("stranger", "Lab", 0, "Low Risk"),
    ]
    score_rows += [(emp_id, "Sales", 5, "Low Risk") for emp_id in ("usual", "brief")]
    schema = "emp_id string, department string, risk_score int, risk_type string"
    scores_df = with_columns(
        make_df(spark, schema, score_rows),
        client_id="'acme'",
        emp_role="'Clerk'",
        peer_group_type="'dept_only'",
        recent_start="DATE '2025-03-01'",
        recent_end="DATE '2025-05-30'",
    )
    shared_arrivals_df = make_df_from_dicts(
        spark, {"client_id": "acme", "emp_id": "case", "work_day": case_date}
    )
    punches_df = table(spark, "attendance", punches)
    evidence_df = cases.build_case_evidence(
        scores_df, paired_session_days(punches_df), shared_arrivals_df, punches_df
    )

    case_only_findings = [
        (finding, 0)
        for finding in ("door_mismatch", "pingpong", "remote", "shared_arrival")
    ]
    assert values(evidence_df, "finding", "peers_alike") == [
        *case_only_findings,
        ("short_day", 1),
    ]
    punch_times = "08:00:00,08:10:00,09:00:00,09:10:00,10:00:30,10:10:00"
    assert set(values(evidence_df.drop("finding", "peers_alike"))) == {
        ("acme", "case", case_date, 71, "High Risk", 3, 30, punch_times, 2)
    }


def test_dashboard_listing_supports_combined_filters(spark, warehouse):
    declining_punches = make_shifts(
        "fading", YEAR_WORKDAYS[:-22] + YEAR_WORKDAYS[-22::4], department="Lab"
    )
    dashboard.publish_dashboard(
        warehouse, make_workforce(spark, STEADY_PUNCHES + declining_punches)
    )

    def get_listing(**filters):
        return values(
            dashboard.list_dashboard(warehouse, **filters),
            "list_rank",
            "emp_id",
            "trend",
        )

    stable_rows = [(rank, emp_id, "stable") for rank, emp_id in enumerate("abc", 2)]
    assert get_listing(model=["flight"], client_id=["acme"]) == [
        (1, "fading", "increasing"),
        *stable_rows,
    ]
    assert (
        get_listing(model=["flight"], department=["Sales"], trend=["increasing"]) == []
    )
    assert get_listing(department=["lab"]) == []
    assert len(get_listing()) == 12
    with pytest.raises(ValueError):
        get_listing(salary=["high"])


def test_historical_scores_exclude_later_punches_when_period_extends_past_cutoff(spark):
    config = [
        make_setting(None, "recent_months", "-2"),
        make_setting(None, "flight_risk_min_recent_days", "0"),
    ]
    weekend_punches = make_shifts(
        "a", make_date_range("2025-05-01", "2025-05-30", weekdays=[5, 6])
    )
    punches_to_cutoff = [
        row for row in STEADY_PUNCHES if row["event_date"] <= day("2025-04-30")
    ]
    history_df = history.compute_historical_scores(
        make_workforce(spark, STEADY_PUNCHES + weekend_punches, config), months=2
    )
    assert values(
        history_df.where("months_back = 1 AND model = 'flight'"), "emp_id", "risk_score"
    ) == (
        values(
            make_workforce(spark, punches_to_cutoff, config).flight_risk,
            "emp_id",
            "risk_score",
        )
    )


def test_months_before_does_not_clamp_large_offsets(spark):
    shifted_date_expr = months_before("DATE '2025-05-31'", 120_000)
    assert (
        spark.range(1).selectExpr(f"year({shifted_date_expr})").first()[0]
        == 2025 - 10_000
    )
