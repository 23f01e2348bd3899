"""Data quality checks, reported per client so that one client's missing data blocks no others."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from shiftsignal.functions.dates import months_before
from shiftsignal.functions.frames import (
    aggregate,
    with_columns,
    explode_variants,
    project,
    union_all,
)
from shiftsignal.functions.joins import with_client_totals
from shiftsignal.functions.text import is_blank, literal
from shiftsignal.schemas import CLIENT_KEY

# Maps each stage to its input table.
STAGE_INPUTS = {
    "daily_sessions": "attendance",
    "org_work_calendar": "daily_sessions",
    "employee_work_calendar": "daily_sessions",
    "window_metrics": "employee_work_calendar",
    "period_metrics": "org_work_calendar",
    "flight_risk_report": "period_metrics",
    "burnout_risk_report": "period_metrics",
    "fraud_risk_report": "period_metrics",
}

# The readiness check requires more tenure than the period stage, to count only reliable baselines.
STRICT_TENURE_MONTHS = 6

FRACTION_COLUMNS = (
    "presence_pct_r",
    "presence_pct_b",
    "absence_pct_r",
    "absence_pct_b",
)
_NUMERIC_COLUMNS = ("workdays_r", "presence_r", *FRACTION_COLUMNS)
CRITICAL_FIELDS = ("emp_id", "recent_start", *_NUMERIC_COLUMNS)


def build_calendar_row_counts(clients: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The company calendars and the employee calendars of ``client_spans``, for counting only.

    The first have a row per date of the span, and the second one per date and employee.
    """
    num_days = "bigint(datediff(calendar_end, calendar_start) + 1)"
    return (
        project(clients, "client_id", stands_for=num_days),
        project(clients, "client_id", stands_for=f"{num_days} * active_emp"),
    )


def count_rows_per_client(
    clients: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per client found in any input, with its row count in each named table.

    If a table has a ``stands_for`` column, each row is weighted by that value.
    """

    def row_count_expr(df: DataFrame) -> str:
        return "sum(stands_for)" if "stands_for" in df.columns else "count(*)"

    row_counts = union_all(
        aggregate(df, CLIENT_KEY, origin=literal(name), size=row_count_expr(df))
        for name, df in {**tables, "": clients}.items()
    )
    count_exprs = {
        name: f"sum(if(origin = {literal(name)}, size, 0))" for name in tables
    }
    return aggregate(row_counts, CLIENT_KEY, **count_exprs)


def check_stage_outputs(
    clients: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Check that each stage in ``STAGE_INPUTS`` has input and output rows for each client."""
    is_blank_client = is_blank("client_id")
    stages = (
        {
            "stage": literal(stage),
            "source": literal(source),
            "rows_in": f"if({is_blank_client}, 0L, {source})",
            "rows_out": f"if({is_blank_client}, 0L, {stage})",
        }
        for stage, source in STAGE_INPUTS.items()
    )
    return with_columns(
        explode_variants(count_rows_per_client(clients, tables), CLIENT_KEY, stages),
        status="CASE WHEN rows_in = 0 THEN 'error' WHEN rows_out = 0 THEN 'warning' ELSE 'ok' END",
        reason=f"""CASE WHEN {is_blank_client} THEN 'The client id is blank'
                        WHEN rows_in = 0 THEN concat('The client has no rows in ', source)
                        WHEN rows_out = 0 THEN concat('No row of ', source, ' qualified') END""",
    ).drop("source")


def find_missing_clients(
    clients: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each (``client_id``, ``table_name``) pair where the client has no rows."""
    variants = ({"table_name": literal(name), "row_count": name} for name in tables)
    row_counts = explode_variants(
        count_rows_per_client(clients, tables), CLIENT_KEY, variants
    )
    return row_counts.where("row_count = 0").drop("row_count")


def check_period_inputs(
    clients: DataFrame,
    calendar: DataFrame,
    sessions: DataFrame,
    employee_calendar: DataFrame,
    periods: DataFrame,
) -> DataFrame:
    """Check each client's readiness for the period stage and count its eligible employees.

    Eligibility requires at least ``STRICT_TENURE_MONTHS`` of tenure.
    """
    input_tables = {
        "calendar_rows": calendar,
        "session_rows": sessions,
        "employee_calendar_rows": employee_calendar,
    }
    eligible = periods.where(
        f"work_start <= {months_before('recent_end', STRICT_TENURE_MONTHS)}"
    )
    calendar_aggs = {
        "last_company_workday": "max(if(is_workday = 1, calendar_date, NULL))"
    }
    eligibility_aggs = {
        "eligible_employees": "count(*)",
        "earliest_work_start": "min(work_start)",
        "latest_workday": "max(last_worked)",
    }
    totals = with_client_totals(
        count_rows_per_client(clients, input_tables),
        [(calendar, calendar_aggs), (eligible, eligibility_aggs)],
    )
    return project(
        totals,
        "client_id",
        *input_tables,
        "last_company_workday",
        "last_company_workday IS NOT NULL AS ready",
        "coalesce(eligible_employees, 0) AS eligible_employees",
        "earliest_work_start",
        "latest_workday",
    )


def check_period_metrics(metrics: DataFrame) -> DataFrame:
    """Audit each client's ``CRITICAL_FIELDS`` for nulls, and for fractions outside 0 to 1."""
    field_checks = (
        {
            "field_name": literal(field),
            "missing": f"{field} IS NULL",
            "stray": (
                f"{field} < 0 OR {field} > 1" if field in FRACTION_COLUMNS else "false"
            ),
            "number": f"double({field if field in _NUMERIC_COLUMNS else 'NULL'})",
        }
        for field in CRITICAL_FIELDS
    )
    audit = aggregate(
        explode_variants(metrics, CLIENT_KEY, field_checks),
        ["client_id", "field_name"],
        total_rows="count(*)",
        null_count="count_if(missing)",
        out_of_range="count_if(stray)",
        min_value="min(number)",
        max_value="max(number)",
    )
    return with_columns(audit, passed="null_count = 0 AND out_of_range = 0")
