"""Single-client API for loading punches and reading stored reports."""

import time
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from shiftsignal.functions.frames import with_columns, create_literal_df
from shiftsignal.functions.text import literal
from shiftsignal.operators import dashboards, employees
from shiftsignal.plans import loads
from shiftsignal.plans.rescore import REPORT_TABLES
from shiftsignal.schemas import EMPLOYEE_KEY, OVERRIDABLE_KEYS, WINDOW_BOUND_COLUMNS
from shiftsignal.sources.csv_files import read_lines
from shiftsignal.sources.tables import create_empty_table
from shiftsignal.sources.warehouse import Warehouse

Overrides = Mapping[str, object]


class LoadRejectedError(ValueError):
    """A load request was rejected without changing any data. The message is the request status."""


def load_client_file(
    warehouse: Warehouse,
    client_id: str,
    csv_path: str,
    has_header: bool = True,
    date_hint: str = "auto",
    overrides: Overrides | None = None,
) -> DataFrame:
    """Replace a client's data with a plain CSV file and run first-generation scoring."""
    return _run_load_request(
        warehouse, "v1", client_id, csv_path, None, has_header, date_hint, overrides
    )


def load_client_data(
    warehouse: Warehouse,
    client_id: str,
    csv_path: str | None = None,
    batch_id: str | None = None,
    has_header: bool = True,
    date_hint: str = "auto",
    overrides: Overrides | None = None,
) -> DataFrame:
    """Replace a client's data with a plain CSV or a staged batch; run second-generation scoring."""
    return _run_load_request(
        warehouse, "v2", client_id, csv_path, batch_id, has_header, date_hint, overrides
    )


def upload_client_file(
    warehouse: Warehouse,
    client_id: str,
    csv_path: str,
    has_header: bool = True,
    date_hint: str = "auto",
) -> DataFrame:
    """Stage a CSV file that may have quoted fields, then load it with second-generation scoring."""
    return _run_load_request(
        warehouse, "upload", client_id, csv_path, None, has_header, date_hint, None
    )


def _run_load_request(
    warehouse: Warehouse,
    entry_point: str,
    client_id: str,
    csv_path: str | None,
    batch_id: str | None,
    has_header: bool,
    date_hint: str,
    overrides: Overrides | None,
) -> DataFrame:
    """Run one load request and return its loaded and rejected row counts and its date range."""
    overrides = overrides or {}
    if unknown_keys := overrides.keys() - set(OVERRIDABLE_KEYS):
        raise ValueError(f"A load cannot override {', '.join(sorted(unknown_keys))}.")
    override_fields = ", ".join(
        f"{_string_literal(overrides.get(key))} AS {key}" for key in OVERRIDABLE_KEYS
    )
    # A microsecond timestamp orders the requests and is far larger than any id in a requests table.
    request_id = time.time_ns() // 1000
    request = {
        "request_id": f"{request_id}L",
        "client_id": _string_literal(client_id),
        "entry_point": _string_literal(entry_point),
        "csv_path": _string_literal(csv_path),
        "batch_id": _string_literal(batch_id),
        "has_header": str(has_header),
        "date_hint": _string_literal(date_hint),
        "overrides": f"struct({override_fields})",
    }
    spark = warehouse.spark
    loads.run_loads(
        warehouse, create_literal_df(spark, [request]), _read_lines(spark, csv_path)
    )

    request_filter = f"request_id = {request_id}"
    status = warehouse.read("load_log").where(request_filter).first().status
    if status != "ok":
        raise LoadRejectedError(status)
    summary = loads.load_summary(
        warehouse, "loaded_rows", "rejected_rows", "date_min", "date_max"
    )
    return summary.where(_client_filter_expr(client_id))


def _string_literal(value: object) -> str:
    return "string(NULL)" if value is None else literal(str(value))


def _read_lines(spark: SparkSession, csv_path: str | None) -> DataFrame:
    """Read the file's lines, or return an empty DataFrame if the path is unset or not found."""
    if csv_path:
        try:
            return with_columns(
                read_lines(spark, str(csv_path)), csv_path=_string_literal(csv_path)
            )
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
    return create_empty_table(spark, "csv_lines")


def _require_client_id(client_id: str) -> str:
    if not client_id or not client_id.strip(" "):
        raise ValueError("A client id is required.")
    return client_id


def _client_filter_expr(client_id: str) -> str:
    return f"client_id = {literal(_require_client_id(client_id))}"


def _read_client_rows(warehouse: Warehouse, table: str, client_id: str) -> DataFrame:
    return warehouse.read_clients(table, [_require_client_id(client_id)])


def sessions_report(warehouse: Warehouse, client_id: str) -> DataFrame:
    """Return a client's daily sessions, ordered by employee and day."""
    postings = employees.postings(_read_client_rows(warehouse, "attendance", client_id))
    sessions = _read_client_rows(warehouse, "sessions", client_id)
    listing = dashboards.build_session_listing(sessions, employees.profiles(postings))
    return listing.orderBy("emp_id", "work_day")


def windows_report(warehouse: Warehouse, client_id: str) -> DataFrame:
    """Return the analysis windows used to score a client's employees, ordered by employee."""
    metrics = _read_client_rows(warehouse, "window_metrics", client_id)
    return dashboards.build_window_listing(metrics).orderBy("emp_id")


def flight_listing(warehouse: Warehouse, client_id: str) -> DataFrame:
    """Return a client's flight report formatted for display, highest score first."""
    report = _read_client_rows(warehouse, "flight_report", client_id)
    windows = _read_client_rows(warehouse, "window_metrics", client_id).select(
        *EMPLOYEE_KEY, *WINDOW_BOUND_COLUMNS
    )
    listing = dashboards.build_flight_listing(report, windows)
    return listing.orderBy(["flight_score", "emp_id"], ascending=[False, True])


def read_risk_report(warehouse: Warehouse, client_id: str, model: str) -> DataFrame:
    """Read a client's stored ``flight``, ``burnout`` or ``fraud`` report, highest score first."""
    report = _read_client_rows(warehouse, REPORT_TABLES[model], client_id)
    return report.orderBy(["risk_score", "emp_id"], ascending=[False, True])
