"""Tests for repeated loads and rescoring of one warehouse. Employees and files are synthetic."""

import logging

import pytest

from shiftsignal.plans import client_calls, configure, history, purge, rescore
from shiftsignal.schemas import CSV_SCHEMA
from shiftsignal.sources.tables import TableReader
from shiftsignal.sources.warehouse import Warehouse, build_client_keys
from tests.builders import (
    make_date_range,
    day,
    make_setting,
    make_shifts,
    table,
    values,
)

YEAR_WORKDAYS = make_date_range("2024-06-03", "2025-05-30")
STAFF_PUNCHES = make_shifts("steady", YEAR_WORKDAYS) + make_shifts(
    "fading", YEAR_WORKDAYS[:200] + YEAR_WORKDAYS[200::3]
)


def to_csv_fields(row):
    time = f"{row['event_time'] // 3600}:00"
    return [
        "x",
        row["emp_id"],
        str(row["event_date"]),
        time,
        "North",
        "Sales",
        "Clerk",
        "",
        "main",
    ]


def write_csv(path, punches, quote=""):
    lines = [
        ",".join(f"{quote}{field}{quote}" for field in to_csv_fields(row))
        for row in punches
    ]
    path.write_text("\n".join(["header", *lines, "cut,short"]))
    return str(path)


def make_staging_rows(client_id, batch_id, punches):
    return [
        dict(zip(CSV_SCHEMA.names, to_csv_fields(row), strict=True))
        | {"row_no": row_no, "client_id": client_id, "batch_id": batch_id}
        for row_no, row in enumerate(punches)
    ]


def get_client_ids(warehouse, table_name):
    return {
        row.client_id
        for row in warehouse.read(table_name).select("client_id").distinct().collect()
    }


def test_reload_overwrites_previous_load_and_preserves_other_clients(
    warehouse, tmp_path
):
    configure.seed(warehouse)
    quoted_csv = write_csv(tmp_path / "quoted.csv", STAFF_PUNCHES, quote='"')
    for client in ("acme", "other"):
        summary = client_calls.upload_client_file(warehouse, client, quoted_csv)
    load_stats = values(summary, "loaded_rows", "rejected_rows", "date_max")
    assert load_stats == [(len(STAFF_PUNCHES), 1, YEAR_WORKDAYS[-1])]
    assert warehouse.read("attendance_staging").count() == 0
    unaffected_rows = values(
        client_calls.read_risk_report(warehouse, "other", "flight")
    )

    unquoted_csv = write_csv(
        tmp_path / "plain.csv", make_shifts("new", YEAR_WORKDAYS[:2])
    )
    client_calls.load_client_file(
        warehouse, "acme", unquoted_csv, overrides={"flight_w_drop": 0.9}
    )

    assert (
        values(client_calls.read_risk_report(warehouse, "other", "flight"))
        == unaffected_rows
    )
    assert get_client_ids(warehouse, "period_metrics") == {"other"}
    listing = client_calls.flight_listing(warehouse, "acme")
    assert values(listing, "emp_id", "intervention") == [
        ("new", "No Intervention Needed")
    ]
    sessions = client_calls.sessions_report(warehouse, "acme").collect()
    assert [row.work_day for row in sessions] == YEAR_WORKDAYS[:2]
    window_rows = client_calls.windows_report(warehouse, "other").collect()
    assert [row.emp_id for row in window_rows] == ["fading", "steady"]
    client_overrides = warehouse.read("risk_config").where("client_id IS NOT NULL")
    assert values(client_overrides) == [("acme", "flight_w_drop", "0.9")]


@pytest.mark.parametrize(
    ("call", "status"),
    [
        ({"client_id": " ", "batch_id": "b"}, "missing_client"),
        ({"client_id": "acme"}, "no_source"),
        (
            {"client_id": "acme", "batch_id": "b", "csv_path": "absent.csv"},
            "two_sources",
        ),
        ({"client_id": "acme", "batch_id": "b"}, "empty_source"),
    ],
)
def test_rejected_load_leaves_warehouse_unchanged(spark, warehouse, call, status):
    initial_tables = {"attendance": table(spark, "attendance", STAFF_PUNCHES)}
    seeded_warehouse = Warehouse(spark, warehouse.root.path, initial_tables)
    with pytest.raises(client_calls.LoadRejectedError, match=status):
        client_calls.load_client_data(
            seeded_warehouse, **call, overrides={"flight_w_drop": 1}
        )
    assert seeded_warehouse.read("attendance").count() == len(STAFF_PUNCHES)
    assert seeded_warehouse.read("risk_config").count() == 0


def test_invalid_arguments_fail_fast(warehouse):
    with pytest.raises(ValueError, match="client id"):
        client_calls.flight_listing(warehouse, "  ")
    with pytest.raises(ValueError, match="recent_months"):
        client_calls.load_client_file(
            warehouse, "acme", "a.csv", overrides={"recent_months": 1}
        )
    with pytest.raises(ValueError, match="blank"):
        rescore.rescore(warehouse, client_ids=[""])


def test_rescore_overwrites_only_selected_clients_even_with_empty_results(
    spark, tmp_path, caplog
):
    punches = [
        row | {"client_id": client}
        for client in ("a", "b", "c")
        for row in STAFF_PUNCHES
    ]
    initial_tables = {
        "attendance": table(spark, "attendance", punches),
        "risk_config": table(
            spark, "risk_config", [make_setting("b", "recent_months", "4")]
        ),
    }
    warehouse = Warehouse(spark, str(tmp_path), initial_tables)
    rescore.rescore(warehouse)
    before_df = warehouse.read("flight_report")

    configure.set_values(
        warehouse, {"calendar_work_threshold_pct": "101"}, client_id="a"
    )
    with caplog.at_level(logging.WARNING):
        rescore.rescore(warehouse, client_ids=["a", "b"])

    after_df = warehouse.read("flight_report")
    assert values(after_df.where("client_id = 'c'")) == values(
        before_df.where("client_id = 'c'")
    )
    assert values(after_df.drop("computed_at")) == values(
        before_df.where("client_id != 'a'").drop("computed_at")
    )
    assert get_client_ids(warehouse, "period_metrics") == {"b", "c"}
    assert (
        "1 client(s) got no rows in flight_report, for example 'a'." in caplog.messages
    )


def test_purge_is_atomic_across_tables(spark, tmp_path, monkeypatch):
    punches = [
        row | {"client_id": client}
        for client in ("a", "A", "b")
        for row in STAFF_PUNCHES[:4]
    ]
    config = [make_setting("a", "recent_months", "4")]
    initial_tables = {
        "attendance": table(spark, "attendance", punches),
        "risk_config": table(spark, "risk_config", config),
    }
    warehouse = Warehouse(spark, str(tmp_path), initial_tables)
    with warehouse.run("sessions") as run:
        run.rewrite("sessions", rescore.load_workforce(run).sessions)
    counts_before = values(purge.count_stored_rows(warehouse))
    purge_keys = build_client_keys(spark, ["a", "b", "unknown"])

    def raise_connection_error(*_):
        raise ConnectionError("The cluster is gone.")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(warehouse.root, "create_marker", raise_connection_error)
        purge.purge_clients(warehouse, purge_keys)
    assert values(purge.count_stored_rows(warehouse)) == counts_before
    purge.purge_clients(warehouse, purge_keys)
    assert values(purge.count_stored_rows(warehouse)) == [
        ("A", "attendance", 4),
        ("A", "sessions", 2),
    ]
    assert values(warehouse.read("risk_config")) == [("a", "recent_months", "4")]


def test_history_backfill_is_idempotent_and_does_not_duplicate_alerts(
    spark, odd_dir, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path), TableReader(spark, odd_dir).present())
    workforce = rescore.load_workforce(warehouse)
    scores = history.backfill_history(warehouse, workforce)
    alert_count = history.raise_alerts(warehouse, scores, workforce.profiles).count()

    latest_scores = history.backfill_history(warehouse, workforce, months=1)

    assert values(latest_scores.where("client_id = 'odd'"), "min(as_of)") == [
        (day("2025-05-31"),)
    ]
    stored_df = warehouse.read("risk_history")
    assert values(stored_df.drop("computed_at")) == values(scores.drop("computed_at"))
    assert history.raise_alerts(warehouse, stored_df, workforce.profiles).count() == 0
    assert warehouse.read("risk_alerts").count() == alert_count > 0
