"""Tests for sessions, calendars and metrics against hand-computed expected values."""

from datetime import datetime

from shiftsignal.functions.frames import with_columns
from shiftsignal.operators import checks, day_sets, streaks, windows
from shiftsignal.operators.sessions import paired_session_days
from shiftsignal.queries.expected import build_expected_sql
from shiftsignal.sources.tables import TableReader
from tests.builders import (
    make_date_range,
    day,
    make_punch,
    make_df_from_dicts,
    parse_time_seconds,
    make_setting,
    make_shifts,
    values,
    make_workforce,
)
from tests.compare import assert_same_rows


def test_sessions_truncate_seconds_and_break_ties_by_door(spark):
    punches = [
        make_punch("lone", "2025-01-06", "08:59:59"),
        make_punch("tied", "2025-01-06", "08:00:59", door_id="a"),
        make_punch("tied", "2025-01-06", "08:00:59", door_id=None),
        make_punch("tied", "2025-01-06", "17:00:01", door_id="A"),
        make_punch("tied", "2025-01-06", "17:00:01", door_id="Remote-VPN"),
    ]
    columns = (
        "emp_id",
        "session_end",
        "minutes_worked",
        "in_door",
        "out_door",
        "any_remote",
    )
    assert values(make_workforce(spark, punches).sessions, *columns) == [
        ("lone", datetime(2025, 1, 6, 8, 59), 0, "main", "main", 0),
        ("tied", datetime(2025, 1, 6, 17, 0), 540, None, "Remote-VPN", 1),
    ]


def test_pairing_excludes_breaks_and_detects_ping_pong(spark):
    times = ["08:00:30", "08:00:30", "10:00", "10:30", "12:00", "16:00"]
    workforce = make_workforce(
        spark, [make_punch("e", "2025-01-06", event_time) for event_time in times]
    )
    days = paired_session_days(workforce.punches)
    assert values(days, "sessions_cnt", "minutes_sum", "first_in") == [
        (3, 210, parse_time_seconds("08:00"))
    ]
    metrics = windows.window_metrics(days, workforce.employee_windows)
    assert values(metrics, "pingpong_pct_r") == [(100,)]


def test_pairing_matches_reference_sql_with_skewed_employees(
    spark, odd_dir, odd_database
):
    days = paired_session_days(
        TableReader(spark, odd_dir)["attendance"], busy_punches=800
    )
    expected = odd_database.sql(
        build_expected_sql("paired_session_days")
    ).to_arrow_table()
    assert_same_rows(days.toArrow(), expected)


def test_long_day_threshold_is_inclusive_and_late_start_threshold_is_exclusive(spark):
    monday, tuesday = make_date_range("2025-01-06", "2025-01-07")
    punches = make_shifts("e", [monday], "09:30:59", "18:30") + make_shifts(
        "e", [tuesday], "09:31", "18:30"
    )
    metrics = make_workforce(spark, punches).window_metrics
    assert values(metrics, "long_r", "late_r", "avg_min_r", "avg_min_b") == [
        (50, 50, 539.5, None)
    ]


def test_adjusted_presence_defaults_to_zero_without_baseline(spark):
    metrics = make_df_from_dicts(
        spark, {"pres_b": 0, "pres_r": 5, "worked_days_b": 0, "worked_days_r": 5}
    )
    assert values(windows.adjust_presence(metrics), "pres_r_norm") == [(0,)]
    assert values(windows.adjust_presence(metrics, False), "pres_r_norm") == [(100,)]


def test_day_sets_round_trip_and_support_lookups_across_block_boundaries(spark):
    all_days = make_date_range("1969-10-01", "1970-06-01", range(7))
    boundary_days = map(day, ["1969-12-31", "1970-01-01", "1970-03-05", "1970-03-06"])
    days = sorted({*all_days[3:150:7], *boundary_days})
    day_sets_df = make_workforce(spark, make_shifts("e", days)).day_sets
    assert values(day_sets.explode_day_sets(day_sets_df), "work_day") == [
        (work_day,) for work_day in days
    ]

    probes = with_columns(
        day_sets_df, probe="explode(sequence(DATE '1969-10-01', DATE '1970-06-01'))"
    )
    assert values(
        probes,
        "probe",
        day_sets.contains_day("probe"),
        day_sets.last_day_until_expr("probe"),
    ) == [
        (
            probe,
            probe in days,
            max((work_day for work_day in days if work_day <= probe), default=None),
        )
        for probe in all_days
    ]


def test_weekend_splits_off_day_runs(spark):
    absent_days = set(
        map(day, ["2025-02-03", "2025-02-04", "2025-02-06", "2025-02-14", "2025-02-17"])
    )
    workforce = make_workforce(
        spark,
        make_shifts(
            "e", set(make_date_range("2025-01-06", "2025-02-28")) - absent_days
        ),
    )
    runs = streaks.find_off_day_runs(streaks.find_off_days(workforce.schedules))
    assert values(runs, "day(run_start)", "run_len") == [
        (3, 2),
        (6, 1),
        (14, 1),
        (17, 1),
    ]


def test_history_counts_month_boundaries_and_clamps_to_month_end(spark):
    punches = [
        make_punch("full", "2026-01-01"),
        make_punch("short", "2025-05-31", client_id="other"),
    ]
    roster = [
        {
            "client_id": "acme",
            "emp_id": "full",
            "work_start": datetime(2025, 1, 31, 14),
        },
        {"client_id": "acme", "emp_id": "full", "work_start": datetime(2025, 12, 1)},
        {
            "client_id": "other",
            "emp_id": "short",
            "work_start": datetime(2025, 1, 31, 14),
        },
    ]
    bounds = (
        f"string({bound})"
        for bound in ("baseline_start", "baseline_end", "recent_start")
    )
    assert values(
        make_workforce(spark, punches, roster=roster).periods, "full_history", *bounds
    ) == [
        (False, "2025-01-31", "2025-03-30", "2025-03-31"),
        (True, "2025-01-01", "2025-09-30", "2025-10-01"),
    ]


def test_period_ratios_and_times_are_rounded_down(spark):
    workdays = make_date_range("2025-05-28", "2025-05-30")
    punches = [make_punch(emp, "2024-01-02") for emp in "ef"] + make_shifts(
        "f", workdays
    )
    punches += [
        make_punch("e", workdays[0], "08:00:59"),
        make_punch("e", workdays[1], "08:01"),
    ]
    metrics = make_workforce(spark, punches).period_metrics.where("emp_id = 'e'")
    columns = (
        "workdays_r",
        "presence_pct_r",
        "absence_pct_r",
        "avg_arrival_r",
        "avg_arrival_b",
    )
    assert values(metrics, *columns) == [
        (3, 0.66, 0.33, parse_time_seconds("08:00:30"), 0)
    ]


def test_extreme_client_config_values_do_not_fail_scoring(spark):
    days = make_date_range("2024-06-03", "2025-05-30")
    punches = make_shifts("e", days[::2] + days[:100]) + make_shifts("f", days)
    punches += make_shifts("e", days, client_id="months")
    config = [
        make_setting("acme", "flight_w_drop", "1e300"),
        make_setting("acme", "flight_risk_absence_mult_critical", "-1.7e308"),
        make_setting("months", "recent_months", "-2147483648"),
        make_setting("months", "baseline_months", "-2147483648"),
    ]
    workforce = make_workforce(spark, punches, config)
    v1_scores = workforce.flight_scores(workforce.window_presence)
    explanation_count_expr = "count(score_explanation)"
    assert values(v1_scores, "max(risk_score)", explanation_count_expr) == [
        (2**31 - 1, 3)
    ]
    assert values(workforce.flight_risk, "min(risk_score)", explanation_count_expr) == [
        (-(2**31), 2)
    ]


def test_period_metrics_check_flags_nulls_and_out_of_range_ratios(spark):
    valid_row = dict.fromkeys(checks.CRITICAL_FIELDS, 0.5) | {"client_id": "acme"}
    invalid_row = valid_row | {
        "recent_start": None,
        "presence_pct_r": 66.0,
        "workdays_r": 60.0,
    }
    failed_checks = checks.check_period_metrics(
        make_df_from_dicts(spark, valid_row, invalid_row)
    ).where("NOT passed")
    assert values(failed_checks, "field_name", "null_count", "out_of_range") == [
        ("presence_pct_r", 0, 1),
        ("recent_start", 1, 0),
    ]
