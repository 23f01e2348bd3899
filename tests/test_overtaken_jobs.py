"""A job that runs concurrently with a purge must not republish the purged client."""

import pytest

from shiftsignal.cli import main
from shiftsignal.plans import purge, rescore
from shiftsignal.sources.warehouse import build_client_keys
from tests.builders import make_date_range, make_shifts, table, values

YEAR_WORKDAYS = make_date_range("2024-06-03", "2025-05-30")
STAFF_PUNCHES = make_shifts("steady", YEAR_WORKDAYS) + make_shifts(
    "away", YEAR_WORKDAYS[:100] + YEAR_WORKDAYS[110:]
)


@pytest.mark.parametrize(
    ("command", "written"),
    [
        ("publish-dashboard", "risk_dashboard"),
        ("history", "risk_history"),
        ("absences", "absence_spells"),
    ],
)
def test_concurrently_purged_client_is_not_republished(
    spark, warehouse, monkeypatch, command, written
):
    punches = [
        row | {"client_id": client}
        for client in ("gone", "kept")
        for row in STAFF_PUNCHES
    ]
    with warehouse.run("punches") as run:
        run.rewrite("attendance", table(spark, "attendance", punches))

    def build_workforce_with_concurrent_purge(*inputs):
        monkeypatch.undo()
        purge.purge_clients(warehouse, build_client_keys(spark, ["gone"]))
        return rescore.Workforce(*inputs)

    monkeypatch.setattr(rescore, "Workforce", build_workforce_with_concurrent_purge)
    main(["--warehouse", warehouse.root.path, command])
    assert values(warehouse.read(written).select("client_id").distinct()) == [("kept",)]
