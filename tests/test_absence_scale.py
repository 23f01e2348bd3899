"""Test that absence inference does not buffer many employees' daily rows in a single task."""

from shiftsignal.operators import absences
from shiftsignal.sources.scratch import checkpoint
from tests.builders import (
    make_date_range,
    day,
    make_shifts,
    table,
    values,
    make_workforce,
)
from tests.test_scale import get_executed_operators


def test_detects_and_matches_spells_without_sorting_daily_rows(spark):
    business_days = make_date_range("2025-01-06", "2025-03-28")
    absent_days = {day("2025-02-07"), day("2025-02-10"), day("2025-03-28")}
    workforce = make_workforce(
        spark,
        make_shifts("a", business_days)
        + make_shifts("b", sorted(set(business_days) - absent_days)),
    )
    workforce.day_sets = checkpoint(workforce.day_sets)
    workforce.packed_calendars = checkpoint(workforce.packed_calendars)
    unfiled_df = absences.find_unfiled_spells(
        workforce.absence_spells, table(spark, "absence")
    )
    assert values(
        unfiled_df, "emp_id", "spell_start", "spell_end", "personal_days", "open_ended"
    ) == [
        ("b", day("2025-02-07"), day("2025-02-10"), 2, False),
        ("b", day("2025-03-28"), day("2025-03-28"), 1, True),
    ]
    buffering_operators = [
        op
        for op in get_executed_operators(unfiled_df)
        if op.startswith(("Sort ", "Window "))
    ]
    assert not any(
        "leave_date" in op or "days_worked" in op for op in buffering_operators
    )
