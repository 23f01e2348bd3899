"""Operators sharing one shuffle of the punches match their standalone results. Data is synthetic."""

import random

import pytest

from shiftsignal.operators import buddies, layouts, reviews
from shiftsignal.operators.employees import count_punches_by_role
from shiftsignal.operators.sessions import (
    TIME_COLUMNS,
    daily_sessions,
    paired_session_days,
)
from shiftsignal.queries import absences, fraud
from shiftsignal.schemas import EMPLOYEE_KEY, EMPLOYEE_DAY_KEY
from shiftsignal.sources.scratch import materialize, materialize_together
from shiftsignal.sources.tables import TableReader
from tests.builders import make_date_range, make_df, make_punch, table, values
from tests.test_expiry_scale import many_punches
from tests.traffic import shuffles

DAYS = make_date_range("2025-01-06", "2025-01-17")


@pytest.fixture(scope="module")
def dirty_punches(spark):
    """Punches with nulls in every column, same-second door and role ties, duplicates and a hot key."""
    rng = random.Random(7)
    punches = [
        make_punch(
            rng.choice([None, "A", *"abcdef"]),
            rng.choice([None, *DAYS]),
            rng.choice([None, *range(0, 300, 10), 11, 61]),
            client_id=rng.choice([None, "acme", "acme", "other"]),
            door_id=rng.choice([None, "", "REMOTE", "side", "main", "main", "main"]),
            emp_role=rng.choice([None, " ", "Clerk", " Clerk", "clerk", "Lead"]),
        )
        for _ in range(1200)
    ]
    punches += [
        make_punch("a", event_date, 0, door_id=door)
        for event_date in DAYS[:4]
        for door in "xyz"
    ]
    punches += [make_punch("b", event_date, 0, door_id="y") for event_date in DAYS[:4]]
    punches += [make_punch("visitor", DAYS[0], event_time) for event_time in range(300)]
    return materialize(table(spark, "attendance", punches + punches[::5]))


@pytest.mark.parametrize("group_punches", [0, 60, 10_000])
def test_session_days_and_pairs_are_independent_of_skew_threshold(
    dirty_punches, group_punches
):
    regular_df, skewed_df = layouts.repartition_by_client_day(
        dirty_punches, group_punches
    )
    days, arrivals = materialize_together(
        paired_session_days(regular_df, laid_out=True).unionByName(
            paired_session_days(skewed_df)
        ),
        buddies.get_candidate_arrivals(regular_df, skewed_df),
    )
    assert values(days) == values(paired_session_days(dirty_punches))
    for operator in (buddies.buddy_pairs, buddies.shared_arrivals):
        expected = values(
            operator(buddies.get_first_arrivals(dirty_punches), min_days=2)
        )
        assert expected and values(operator(arrivals, min_days=2)) == expected


def test_candidate_arrivals_exclude_isolated_arrivals(spark):
    punches = [
        make_punch(emp, DAYS[0], event_time)
        for emp, event_time in zip("abcd", (100, 110, 121, 132))
    ]
    punches += [
        make_punch("c", DAYS[0], 131),
        make_punch("e", DAYS[0], 100, door_id="side"),
    ]
    splits = layouts.repartition_by_client_day(table(spark, "attendance", punches * 2))
    assert values(buddies.get_candidate_arrivals(*splits), "emp_id") == [("a",), ("b",)]


def test_empty_input_returns_no_arrivals(spark):
    splits = layouts.repartition_by_client_day(table(spark, "attendance"))
    assert buddies.get_candidate_arrivals(*splits).isEmpty()


def test_skewed_day_is_spread_across_tasks(spark):
    punches = spark.range(60_000, numPartitions=4).selectExpr(
        "string(if(id % 3 = 0, 0, id % 500)) AS client_id",
        "string(if(id % 3 = 0, id % 100, id)) AS emp_id",
        "DATE '2025-01-06' AS event_date",
        "int(id) AS event_time",
        "'main' AS door_id",
    )
    punches = materialize(punches)
    with shuffles(spark) as metrics:
        materialize(
            buddies.get_candidate_arrivals(
                *layouts.repartition_by_client_day(punches, 1_000)
            )
        )
    assert 0 < metrics.fullest_task < 6_000


def test_materialize_together_preserves_each_dataframe(spark):
    strings_df = make_df(
        spark, "id string, name string", [(None, None), ("a", "b"), ("a", "b")]
    )
    materialized = materialize_together(strings_df, spark.range(0), spark.range(2))
    assert [df.columns for df in materialized] == [["id", "name"], ["id"], ["id"]]
    assert [values(df) for df in materialized] == [values(strings_df), [], [(0,), (1,)]]


def test_case_evidence_shares_one_scan_for_days_and_arrivals(spark, odd_dir):
    punch_count = TableReader(spark, odd_dir)["attendance"].count()
    with shuffles(spark) as metrics:
        fraud.fraud_case_evidence(spark, odd_dir).collect()
    assert metrics.scanned < 6.2 * punch_count


def test_buddy_punch_pairs_shuffles_punches_once(spark, tmp_path):
    punches = many_punches(spark)
    punches.write.parquet(str(tmp_path / "attendance.parquet"))
    with shuffles(spark) as metrics:
        fraud.buddy_punch_pairs(spark, str(tmp_path)).collect()
    assert metrics.rows < 1.25 * punches.count()


@pytest.mark.parametrize("group_punches", [0, 100, 10_000])
def test_sessions_and_role_changes_are_independent_of_skew_threshold(
    dirty_punches, group_punches
):
    role_counts = count_punches_by_role(dirty_punches)
    partitioned_df = layouts.repartition_by_employee(
        dirty_punches, role_counts, group_punches
    )
    valid_df = dirty_punches.dropna(subset=EMPLOYEE_KEY)
    sessions = daily_sessions(
        partitioned_df.selectExpr("*", "'' AS door_id"), count="sum(weight)"
    )
    columns = [*EMPLOYEE_DAY_KEY, *TIME_COLUMNS]
    assert values(sessions, *columns) == values(daily_sessions(valid_df), *columns)
    multi_role_df = partitioned_df.join(
        reviews.find_employees_with_multiple_roles(role_counts), EMPLOYEE_KEY, "semi"
    )
    expected = values(reviews.detect_role_changes(valid_df))
    assert (
        expected
        and values(reviews.detect_role_changes(multi_role_df, laid_out=True))
        == expected
    )


def test_padded_and_blank_roles_do_not_count_as_distinct_roles(spark):
    roles_by_emp = {
        "same": ["Clerk", " Clerk ", " ", None],
        "recased": ["Clerk", "clerk"],
        "none": [""],
    }
    punches = [
        make_punch(emp, DAYS[0], emp_role=role)
        for emp in roles_by_emp
        for role in roles_by_emp[emp]
    ]
    multi_role_df = reviews.find_employees_with_multiple_roles(
        count_punches_by_role(table(spark, "attendance", punches))
    )
    assert values(multi_role_df, "emp_id") == [("recased",)]


def test_skewed_employee_is_preaggregated_before_shuffle(spark):
    visitor_punches = [
        make_punch("visitor", event_date, event_time)
        for event_date in DAYS
        for event_time in range(1_000)
    ]
    punches = materialize(table(spark, "attendance", visitor_punches))
    with shuffles(spark) as metrics:
        rows = values(
            layouts.repartition_by_employee(
                punches, count_punches_by_role(punches), 1_000
            )
        )
    assert len(rows) == 2 * len(DAYS) and metrics.rows < 500


def test_context_flags_share_one_shuffle_for_scores_and_roles(spark, tmp_path):
    punches = many_punches(spark).selectExpr(
        "*", "string(month(event_date)) AS emp_role"
    )
    punches.write.parquet(str(tmp_path / "attendance.parquet"))
    for name in (
        "risk_config",
        "employees",
        "absence",
        "client_absence_type",
        "absence_type",
    ):
        table(spark, name).write.parquet(str(tmp_path / f"{name}.parquet"))
    with shuffles(spark) as metrics:
        flags = absences.flight_risk_context_flags(spark, str(tmp_path))
        roles = values(flags, "previous_role", "new_role")
    assert roles == [("6", "7")] * 50 and metrics.rows < 1.25 * punches.count()
