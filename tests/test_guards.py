"""Data quality checks that run as part of a rebuild's writes. Employees and faults are synthetic."""

import pytest
from shiftsignal.operators import calendars
from shiftsignal.plans import rescore
from shiftsignal.queries import quality
from tests.builders import make_date_range, make_shifts, values

YEAR_WORKDAYS = make_date_range("2024-06-03", "2025-05-30")
STAFF_PUNCHES = make_shifts("a", YEAR_WORKDAYS) + make_shifts("b", YEAR_WORKDAYS[::2])


@pytest.mark.parametrize("check", [quality.stage_guards, quality.check_period_inputs])
def test_checks_do_not_build_employee_calendar_for_row_counts(
    spark, odd_dir, monkeypatch, check
):
    monkeypatch.delattr(calendars, "employee_calendar")
    assert "client_id" in check(spark, odd_dir).columns
