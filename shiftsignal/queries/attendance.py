"""Jobs for sessions, employee attributes and work calendars."""

from pyspark.sql import DataFrame, SparkSession

from shiftsignal.functions.frames import project
from shiftsignal.operators import dashboards, employees, sessions
from shiftsignal.queries.common import load_tables, load_workforce, publish
from shiftsignal.schemas import ATTRIBUTE_COLUMNS, EMPLOYEE_KEY


def _read_punches(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_tables(spark, data_dir)["attendance"]


def _build_daily_sessions(punches: DataFrame) -> DataFrame:
    return sessions.daily_sessions(punches, sessions.door_ranks(punches))


def _build_profiles(punches: DataFrame) -> DataFrame:
    return employees.profiles(employees.postings(punches))


def daily_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one session per employee and day, with its duration, doors and remote flag."""
    punches = _read_punches(spark, data_dir)
    sessions_df = project(
        _build_daily_sessions(punches), *EMPLOYEE_KEY, *sessions.SESSION_COLUMNS
    )
    return publish("sessions", sessions_df, punches)


def paired_session_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair punches into multiple sessions per day to measure breaks and ping-pong days."""
    return sessions.paired_session_days(_read_punches(spark, data_dir))


def report_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List daily sessions with attributes; ``client_calls.sessions_report`` sorts one client's."""
    punches = _read_punches(spark, data_dir)
    return dashboards.build_session_listing(
        _build_daily_sessions(punches), _build_profiles(punches)
    )


def employee_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one department, role and site per employee: the minimum of each over their punches."""
    return _build_profiles(_read_punches(spark, data_dir)).select(
        *EMPLOYEE_KEY, *ATTRIBUTE_COLUMNS
    )


def employee_latest_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's current department and role, taken from their latest punch."""
    return project(
        _build_profiles(_read_punches(spark, data_dir)),
        *EMPLOYEE_KEY,
        "latest_department AS department",
        "latest_role AS emp_role",
        "last_date",
        "last_time",
    )


def active_headcount_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute active headcount by client and month, with totals across months and clients."""
    return employees.compute_monthly_headcount(_read_punches(spark, data_dir))


def org_work_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each client's working days, inferred from the share of its employees present."""
    workforce = load_workforce(spark, data_dir)
    return publish("org_calendar", workforce.calendar, workforce.punches)


def dept_work_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each department's working days, inferred from the share of its members present."""
    workforce = load_workforce(spark, data_dir)
    return publish("dept_calendar", workforce.dept_calendar, workforce.punches)


def employee_work_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the employee-by-day calendar that marks presence and company days off."""
    workforce = load_workforce(spark, data_dir)
    return publish("employee_calendar", workforce.employee_calendar, workforce.punches)


def weekday_pattern_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employee calendar with usual weekdays as working days, to expose missed days."""
    return load_workforce(spark, data_dir).pattern_calendar
