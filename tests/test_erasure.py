"""After an erasure, the tables match a warehouse that never loaded the deleted punches."""

import pytest

from shiftsignal.cli import main
from shiftsignal.plans import erasure, rescore
from shiftsignal.sources.warehouse import Warehouse
from tests.builders import (
    make_date_range,
    day,
    make_df,
    make_punch,
    make_shifts,
    table,
    values,
)

YEAR_WORKDAYS = make_date_range("2024-06-03", "2025-05-30")


def make_staff_punches(client_id):
    """Build punches for two employees who attend every weekday and two who attend less often.

    The two daily attendees alone are enough to make every weekday count as a workday.
    """
    days_by_employee = {
        "a": YEAR_WORKDAYS,
        "b": YEAR_WORKDAYS,
        "A": YEAR_WORKDAYS[::2],
        "c": YEAR_WORKDAYS[::3],
    }
    return [
        row
        for emp_id, days in days_by_employee.items()
        for row in make_shifts(emp_id, days, client_id=client_id)
    ]


def build_scored_warehouse(spark, path, punches, generations):
    warehouse = Warehouse(
        spark, str(path), {"attendance": table(spark, "attendance", punches)}
    )
    clients = make_df(spark, "client_id string, generation string", generations.items())
    warehouse.transact("score", lambda run: rescore.rebuild_clients(run, clients))
    return warehouse


def make_employee_keys(spark, *keys):
    return make_df(spark, "client_id string, emp_id string", keys)


def test_erasure_rescores_only_affected_clients_with_their_own_generation(
    spark, tmp_path
):
    generations = {"old": "v1", "new": "v2", "other": "v2"}
    punches = [
        row for client_id in generations for row in make_staff_punches(client_id)
    ]
    erased_keys = [
        ("old", "a"),
        ("old", "a"),
        ("new", "a"),
        ("new", "b"),
        ("other", None),
        ("none", "a"),
    ]
    warehouse = build_scored_warehouse(spark, tmp_path / "erased", punches, generations)
    unaffected_rows = values(warehouse.read_clients("flight_report", ["other"]))
    erasure.erase_employees(warehouse, make_employee_keys(spark, *erased_keys))

    remaining = [
        row for row in punches if (row["client_id"], row["emp_id"]) not in erased_keys
    ]
    reference = build_scored_warehouse(
        spark, tmp_path / "expected", remaining, generations
    )
    for name in ("attendance", *rescore.DERIVED_TABLES):
        actual, expected = (
            source.read(name).drop("computed_at") for source in (warehouse, reference)
        )
        assert values(actual) == values(expected), name
    assert (
        unaffected_rows
        and values(warehouse.read_clients("flight_report", ["other"]))
        == unaffected_rows
    )


def test_expiry_retains_cutoff_date_and_can_delete_all_client_rows(spark, tmp_path):
    punches = [
        make_punch("a", event_date)
        for event_date in ("2021-01-01", "2025-01-06", "2025-01-08")
    ]
    punches.append(make_punch("a", "2025-01-05", client_id="dormant"))
    warehouse = build_scored_warehouse(
        spark, tmp_path, punches, {"acme": "v1", "dormant": "v1"}
    )
    erasure.expire_punches(warehouse, day("2021-01-01"))
    assert not warehouse.root.has("_commits/2")

    erasure.expire_punches(warehouse, day("2025-01-06"))
    calendar = values(warehouse.read("org_calendar"), "client_id", "day(calendar_date)")
    assert calendar == [("acme", 6), ("acme", 7), ("acme", 8)]
    main(["--warehouse", warehouse.root.path, "expire", "2030-01-01"])
    assert all(
        warehouse.read(name).isEmpty() for name in ("attendance", "flight_report")
    )
