"""Test absence inference and seasonal adjustment on synthetic cases and against filed leave."""

from datetime import datetime, timedelta

import pytest

from shiftsignal.functions.frames import with_columns
from shiftsignal.operators import absences, leave, streaks
from shiftsignal.operators.seasonality import apply_seasonal_adjustment
from shiftsignal.plans.absences import detect_absences
from shiftsignal.queries.absences import (
    detect_legit_absences,
    presence_net_of_inferred_absences,
    unfiled_absences,
)
from shiftsignal.queries.common import load_workforce
from shiftsignal.queries.expected import build_expected_sql, prepend_dependency_ctes
from shiftsignal.queries.second_generation import (
    industry_seasonal_flight_risk,
    seasonal_flight_risk,
)
from tests.builders import (
    make_date_range,
    day,
    make_punch,
    make_shifts,
    table,
    values,
    make_workforce,
)
from tests.compare import assert_same_rows, connect_duckdb


def make_absences_df(spark, *ranges):
    rows = (
        {"client_id": "acme", "emp_id": emp_id}
        | {
            "from_date": datetime.fromisoformat(start),
            "to_date": datetime.fromisoformat(end),
        }
        for emp_id, start, end in ranges
    )
    return table(spark, "absence", rows)


def test_detects_and_classifies_synthetic_absences(spark):
    holiday = day("2025-03-12")
    business_days = set(make_date_range("2024-07-01", "2025-05-30")) - {holiday}
    absent_days_by_emp = {
        "rested": make_date_range("2025-03-10", "2025-03-21"),
        "ill": make_date_range("2025-02-07", "2025-02-10"),
        "unsure": make_date_range("2025-02-03", "2025-02-06"),
        "parent": make_date_range("2024-08-01", "2025-02-28"),
        "part-time": make_date_range("2024-07-01", "2025-05-30", weekdays=[4]),
        "joiner": make_date_range("2024-07-01", "2025-04-30"),
        "leaver": make_date_range("2025-04-01", "2025-05-30"),
    }
    punches = [make_punch("ill", "2021-01-01")]
    for emp_id, absent_days in absent_days_by_emp.items():
        punches += make_shifts(emp_id, business_days - set(absent_days))

    columns = (
        "emp_id",
        "spell_type",
        "spell_start",
        "holiday_days",
        "personal_days",
        "open_ended",
    )
    actual = values(
        make_workforce(spark, punches * 2).absence_spells, *columns, "confidence >= 0.6"
    )
    assert set(actual) == {
        ("rested", "leave_block", day("2025-03-10"), 1, 9, False, True),
        ("ill", "sick", day("2025-02-07"), 0, 2, False, True),
        ("ill", "holiday", day("2021-01-04"), 910, 0, False, False),
        ("unsure", "unclear", day("2025-02-03"), 0, 4, False, True),
        ("parent", "leave_block", day("2024-08-01"), 0, 152, False, True),
        ("leaver", "leave_block", day("2025-04-01"), 0, 44, True, False),
        *(
            (emp_id, "holiday", holiday, 1, 0, False, True)
            for emp_id in absent_days_by_emp.keys() - {"joiner", "rested"}
        ),
    }


def test_closure_of_two_employee_client_is_holiday(spark):
    days = set(make_date_range("2024-11-01", "2025-01-31")) - {day("2024-12-25")}
    spells_df = make_workforce(
        spark, make_shifts("a", days) + make_shifts("b", days)
    ).absence_spells
    assert values(spells_df, "spell_type", "confidence") == [("holiday", 0.675)] * 2


def test_habitual_short_absences_are_not_excused(spark):
    days = make_date_range("2025-01-06", "2025-05-30")
    punches = make_shifts("once", days[:8] + days[9:]) + make_shifts(
        "often", set(days) - set(days[1::4])
    )
    excused_df = absences.filter_excused_days(
        absences.absence_days(make_workforce(spark, punches).absence_spells)
    )
    assert values(excused_df, "emp_id", "leave_date") == [("once", days[8])]


def test_spells_match_reference_sql(spark, odd_dir, odd_database):
    expected = odd_database.sql(build_expected_sql("absence_spells")).to_arrow_table()
    spells = detect_legit_absences(spark, odd_dir).toArrow()
    assert_same_rows(spells.drop_columns("confidence"), expected)
    assert all(0 <= confidence <= 1 for confidence in spells["confidence"].to_pylist())


def test_high_confidence_spells_recover_held_out_filed_leave(
    spark, data_root, warehouse
):
    data_dir = str(data_root / "sf0.1")
    workforce = load_workforce(spark, data_dir)
    detect_absences(warehouse, workforce, workforce.tables["absence"])
    conn = connect_duckdb(data_dir)
    conn.register("stored", warehouse.read("absence_days").toArrow())
    metrics_sql = """
        SELECT avg((confidence >= 0.6)::INT) FILTER (punched IS NOT NULL),
               avg((punched IS NOT NULL)::INT) FILTER (confidence >= 0.6)
        FROM stored LEFT JOIN documented_leave_days USING (client_id, emp_id, leave_date)
        WHERE NOT holiday AND NOT open_ended"""
    [(recall, precision)] = conn.sql(prepend_dependency_ctes(metrics_sql)).fetchall()
    assert recall >= 0.75 and precision >= 0.6
    [reported_metrics] = values(
        warehouse.read("absence_quality"), "recall", "precision"
    )
    assert reported_metrics == pytest.approx((recall, precision))


def test_spell_overlapping_weekend_only_leave_counts_as_filed(spark):
    days = make_date_range("2024-05-01", "2024-09-30")
    worked_days = set(days) - set(make_date_range("2024-07-04", "2024-07-10"))
    workforce = make_workforce(
        spark,
        make_shifts("filer", worked_days)
        + make_shifts("silent", worked_days)
        + make_shifts("in", days),
    )
    filed_leave_df = make_absences_df(
        spark,
        ("filer", "2024-07-06", "2024-07-07"),
        ("silent", "2024-07-09", "2024-07-05"),
    )
    assert values(
        absences.find_unfiled_spells(workforce.absence_spells, filed_leave_df), "emp_id"
    ) == [("silent",)]


def test_unfiled_absences_do_not_overlap_filed_leave(spark, odd_dir, odd_database):
    filed_days = {
        row[:3]
        for row in odd_database.sql(
            build_expected_sql("documented_leave_days")
        ).fetchall()
    }
    spells = unfiled_absences(spark, odd_dir).collect()
    unfiled_days = {
        (s.client_id, s.emp_id, s.spell_start + timedelta(n))
        for s in spells
        for n in range((s.spell_end - s.spell_start).days + 1)
    }
    assert unfiled_days and not unfiled_days & filed_days
    assert not any(spell.spell_type == "holiday" for spell in spells)


def test_leave_is_excluded_from_presence_drop_and_dampens_score(spark):
    # The recent window is the 45 weekdays starting on 31 March.
    baseline_days = make_date_range("2024-09-02", "2025-03-28")
    recent_days = make_date_range("2025-03-31", "2025-05-30")
    punches = [
        row
        for emp_id in "abc"
        for row in make_shifts(emp_id, baseline_days + recent_days)
    ]
    punches += make_shifts("away", baseline_days) + make_shifts(
        "back", baseline_days + recent_days[-5:-4]
    )
    workforce = make_workforce(spark, punches)
    filed_leave_df = make_absences_df(
        spark,
        ("away", "2025-03-31", "2025-05-30"),
        ("back", "2025-03-31", "2025-05-23"),
    )
    off_day_runs_df = streaks.find_off_day_runs(
        streaks.find_off_days(workforce.schedules)
    )
    metrics_df = leave.with_adjusted_measures(
        streaks.with_expected_days(
            workforce.window_presence,
            streaks.count_expected_days(workforce.schedules),
            off_day_runs_df,
        ),
        workforce.schedules,
        workforce.workdays,
        leave.explode_leave_days(filed_leave_df, workforce.clients),
    )
    scores_df = workforce.flight_scores(metrics_df).where("emp_id IN ('away', 'back')")
    # "back" attends 1 of 5 expected days: (0.7 * 80 + 0.2 * 10) points, scaled by 5 of 10 required days.
    assert values(scores_df, "emp_id", "presence_drop", "risk_score") == [
        ("away", 0, 0),
        ("back", 80, 29),
    ]


def test_inferred_absences_never_decrease_presence(spark, odd_dir, odd_database):
    actual = presence_net_of_inferred_absences(spark, odd_dir).toArrow()
    unchanged_columns = [
        "client_id",
        "emp_id",
        "expected_b",
        "expected_r",
        "present_b",
        "present_r",
    ]
    expected = odd_database.sql(
        build_expected_sql("leave_adjusted_presence")
    ).to_arrow_table()
    assert_same_rows(
        actual.select(unchanged_columns), expected.select(unchanged_columns)
    )
    assert any(actual["leave_r"].to_pylist())
    for row in actual.to_pylist():
        net_expected_days = row["expected_r"] - row["leave_r"]
        assert row["present_r"] <= net_expected_days <= row["expected_r"]
        assert row["adjusted_pct_r"] == 100 * row["present_r"] / max(
            net_expected_days, 1
        )


def test_seasonal_adjustment_discounts_off_season_but_flags_individual_decline(spark):
    peak_days = make_date_range("2024-05-01", "2025-02-27")
    off_season_days = make_date_range("2025-02-28", "2025-05-30")
    punches = []
    for i in range(8):
        punches += make_shifts(f"e{i}", set(peak_days) - set(peak_days[i::20]))
        punches += make_shifts(
            f"e{i}",
            set(off_season_days) - set(off_season_days[i % 3 :: 3]),
            "10:00",
            "16:00",
        )
    punches += make_shifts("leaver", set(peak_days) - set(peak_days[9::20]))
    punches += make_shifts("leaver", off_season_days[::3], "11:00", "15:00")

    scores = apply_seasonal_adjustment(
        make_workforce(spark, punches).flight_risk
    ).collect()
    assert all(row.plain_score >= 50 for row in scores)
    assert {row.emp_id for row in scores if row.risk_score >= 10} == {"leaver"}
    assert max(row.risk_score for row in scores) >= 50


def test_small_clients_use_own_or_pooled_seasonality(spark):
    peak_days = make_date_range("2024-05-01", "2025-02-27")
    off_season_days = make_date_range("2025-02-28", "2025-05-30")
    punches = []
    for client_id, headcount in (("trio", 3), ("solo", 1)):
        for i in range(headcount):
            punches += make_shifts(f"e{i}", peak_days, client_id=client_id)
            punches += make_shifts(
                f"e{i}", off_season_days, "10:30", "15:00", client_id=client_id
            )
    for i in range(6):
        punches += make_shifts(f"e{i}", peak_days + off_season_days, client_id="steady")
    unadjusted_df = with_columns(
        make_workforce(spark, punches).flight_risk, industry="client_id = 'steady'"
    )

    def get_max_scores(scores_df):
        return dict(values(scores_df.groupBy("client_id").max("risk_score")))

    before = get_max_scores(unadjusted_df)
    after = get_max_scores(apply_seasonal_adjustment(unadjusted_df))
    assert before["trio"] >= 25 and after["trio"] < 10
    assert after["solo"] == before["solo"]
    assert get_max_scores(apply_seasonal_adjustment(unadjusted_df, ["industry"])) == {
        "trio": 0,
        "solo": 0,
        "steady": 0,
    }


def test_off_season_industries_score_lower(spark, data_root):
    scores = industry_seasonal_flight_risk(spark, str(data_root / "sf0.1")).collect()
    assert len(scores) == len({(row.client_id, row.emp_id) for row in scores})
    off_season_rows = [row for row in scores if row.seasonal_hours_change < -0.03]
    assert sum(row.risk_score for row in off_season_rows) < 0.7 * sum(
        row.plain_score for row in off_season_rows
    )
