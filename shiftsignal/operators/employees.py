"""Employee profiles: activity date ranges, department, role and site."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shiftsignal.functions.frames import (
    aggregate,
    with_columns,
    with_pushdown_barrier,
    project,
    aggregate_grouped,
    union_all,
)
from shiftsignal.functions.joins import join_by_employee
from shiftsignal.schemas import ATTRIBUTE_COLUMNS, CLIENT_KEY, EMPLOYEE_KEY

NOT_REPORTED = "Not Reported"

_SECONDS_PER_DAY = 86_400


def get_distinct_clients(*tables: DataFrame) -> DataFrame:
    """Return the distinct non-null client IDs across the given tables."""
    client_ids = union_all(table.select("client_id") for table in tables)
    return client_ids.where("client_id IS NOT NULL").distinct()


def compute_client_spans(
    employee_spans: DataFrame, group_by: Sequence[str] = CLIENT_KEY
) -> DataFrame:
    """Compute each client's calendar range and ``active_emp``, its all-time employee count."""
    return aggregate(
        employee_spans,
        group_by,
        calendar_start="min(first_day)",
        calendar_end="max(last_day)",
        active_emp="int(count(*))",
    )


def postings(punches: DataFrame) -> DataFrame:
    """Return each employee's distinct (department, role, site), with when first and last seen.

    String min/max needs a sort-based aggregation, so it runs on this small result, not on punches.
    """
    epoch_seconds = f"bigint(unix_date(event_date)) * {_SECONDS_PER_DAY} + event_time"
    posting_key = [*EMPLOYEE_KEY, *ATTRIBUTE_COLUMNS]
    posting_spans = aggregate(
        punches,
        posting_key,
        first_day="min(event_date)",
        last_moment=f"max({epoch_seconds})",
    )
    return with_pushdown_barrier(posting_spans, free=posting_key)


def count_punches_by_role(punches: DataFrame) -> DataFrame:
    """Count punches per employee and raw ``emp_role`` value."""
    return aggregate(punches, [*EMPLOYEE_KEY, "emp_role"], punches="count(*)")


def _fill_blank_expr(expr: str) -> str:
    return f"if(trim({expr}) = '', '{NOT_REPORTED}', {expr})"


def profiles(employee_postings: DataFrame) -> DataFrame:
    """Build one profile row per employee, with two sets of attributes.

    ``department``, ``emp_role`` and ``site_name`` are each the lexicographic minimum of the raw
    values. ``latest_department`` and ``latest_role`` are the cleaned values from the latest punch,
    which was made on ``last_date`` at ``last_time``.
    """
    latest_expr = f"""max(struct(
        last_moment,
        {_fill_blank_expr("trim(department)")} AS department,
        {_fill_blank_expr("trim(emp_role)")} AS emp_role))"""
    min_aggs = {
        column: f"min({column})" for column in [*ATTRIBUTE_COLUMNS, "first_day"]
    }
    return project(
        aggregate(employee_postings, EMPLOYEE_KEY, **min_aggs, latest=latest_expr),
        *EMPLOYEE_KEY,
        *min_aggs,
        latest_department="latest.department",
        latest_role="latest.emp_role",
        last_date=f"date_from_unix_date(int(floor(latest.last_moment / {_SECONDS_PER_DAY})))",
        last_time=f"int(pmod(latest.last_moment, {_SECONDS_PER_DAY}))",
    )


def get_spans_from_profiles(employee_profiles: DataFrame) -> DataFrame:
    """Return each employee's first and last day of attendance."""
    return project(employee_profiles, *EMPLOYEE_KEY, "first_day", last_day="last_date")


def get_latest_departments(employee_postings: DataFrame) -> DataFrame:
    """Return the department of each employee's latest punch, or several if timestamps tie."""
    ranked = with_columns(
        employee_postings,
        recency="rank() OVER (PARTITION BY client_id, emp_id ORDER BY last_moment DESC)",
    )
    latest = ranked.where("recency = 1")
    return project(
        latest, *EMPLOYEE_KEY, department=_fill_blank_expr("department")
    ).distinct()


def with_attributes(df: DataFrame, employee_profiles: DataFrame) -> DataFrame:
    """Add the department, role and site that second-generation reports and peer groups use."""
    attributes = project(
        employee_profiles,
        *EMPLOYEE_KEY,
        "department",
        "emp_role",
        site_name="coalesce(site_name, '')",
    )
    return join_by_employee(df, attributes)


def with_latest_attributes(df: DataFrame, employee_profiles: DataFrame) -> DataFrame:
    """Add the latest department and role, and the site, as used in first-generation tables."""
    attributes = project(
        employee_profiles,
        *EMPLOYEE_KEY,
        department="latest_department",
        emp_role="latest_role",
        site_name="site_name",
    )
    return join_by_employee(df, attributes)


def compute_monthly_headcount(punches: DataFrame) -> DataFrame:
    """Count punches and active employees by client and month; a null key marks a total row.

    Punches are pre-aggregated to one row per employee and month before the first shuffle. An exact
    distinct count of those rows costs no more than merging sketches, so headcounts are exact.
    """
    employee_months = aggregate(
        with_columns(punches, month_start="trunc(event_date, 'month')"),
        [*EMPLOYEE_KEY, "month_start"],
        month_punches="count(*)",
    )
    return aggregate_grouped(
        with_columns(employee_months, employer="client_id").cube(
            "client_id", "month_start"
        ),
        punches="sum(month_punches)",
        active_emp="count(DISTINCT employer, emp_id)",
    )
