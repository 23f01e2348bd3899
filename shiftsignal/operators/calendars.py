"""Company, department and employee work calendars, inferred from attendance.

A company calendar is packed into one row, with one array element per day. Its size depends on the
date range, not the client's headcount, so it is small enough to join onto every employee row.
``is_workday`` and ``with_workday_counts`` then read that array, which avoids a join by date that
would shuffle all sessions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftsignal import parameters
from shiftsignal.functions.arithmetic import safe_percent
from shiftsignal.functions.dates import weekday_count
from shiftsignal.functions.frames import (
    aggregate,
    with_columns,
    with_pushdown_barrier,
    project,
)
from shiftsignal.functions.joins import hash_join, join_by_employee, lookup_join
from shiftsignal.operators.day_sets import (
    compute_block_headcounts,
    contains_day,
    days_by_weekday,
    explode_block_headcounts,
)
from shiftsignal.operators.settings import Settings
from shiftsignal.schemas import CLIENT_KEY, EMPLOYEE_KEY, WINDOW_NAMES_BY_PREFIX
from shiftsignal.session import get_shuffle_partitions

COVERAGE_COLUMNS = [
    "calendar_date",
    "present_emp",
    "active_emp",
    "coverage_pct",
    "is_workday",
]

# Approximate maximum number of one client's employees that a task explodes into daily rows.
EMPLOYEES_PER_TASK = 2000


def count_daily_presence(sessions: DataFrame) -> DataFrame:
    """Count present employees per client and day, omitting days with no attendance."""
    return aggregate(sessions, ["client_id", "work_day"], present_emp="int(count(*))")


def _meets_coverage_threshold(present: str) -> str:
    return f"{safe_percent(present, 'active_emp')} >= calendar_work_threshold_pct"


def with_coverage(days: DataFrame) -> DataFrame:
    """Add ``coverage_pct``, the percentage of ``active_emp`` present, and ``is_workday``.

    The input must include the threshold column, ``calendar_work_threshold_pct``.
    """
    return with_columns(
        days,
        coverage_pct=safe_percent("present_emp", "active_emp"),
        is_workday=f"int({_meets_coverage_threshold('present_emp')})",
    )


def packed_calendars(
    presence: DataFrame, clients: DataFrame, settings: Settings
) -> DataFrame:
    """Add the workday threshold and a ``present_by_day`` headcount array to each client span.

    ``clients`` comes from ``compute_client_spans``. A client may have several spans that start on
    its first day, such as one for each past month.
    """
    sorted_days_expr = "sort_array(collect_list(struct(work_day, present_emp)))"
    gap_days = "coalesce(datediff(day.work_day, get(attended, i - 1).work_day) - 1, 0)"
    padded_counts = f"array_append(array_repeat(0, {gap_days}), day.present_emp)"
    daily_counts = project(
        aggregate(presence, CLIENT_KEY, attended=sorted_days_expr),
        "client_id",
        present_by_day=f"flatten(transform(attended, (day, i) -> {padded_counts}))",
    )
    return with_columns(
        hash_join(
            daily_counts, settings.attach(clients, parameters.ORG_CALENDAR), CLIENT_KEY
        ),
        present_by_day="slice(present_by_day, 1, datediff(calendar_end, calendar_start) + 1)",
    )


def org_calendar(packed: DataFrame) -> DataFrame:
    """The company calendar as a table: every date from a client's first punch to its last."""
    days = packed.selectExpr(
        "*", "posexplode(present_by_day) AS (day_number, present_emp)"
    )
    return project(
        with_coverage(with_columns(days, calendar_date="calendar_start + day_number")),
        "client_id",
        *COVERAGE_COLUMNS,
        day_of_week="date_format(calendar_date, 'EEEE')",
        detection_method="'auto'",
    )


def build_workday_index(packed: DataFrame) -> DataFrame:
    """Build the ``workday_flags`` array, covering ``first_workday`` to ``last_workday``.

    All three columns are null if there are no workdays. Trimming to this range keeps the array
    short even if a clock reset extended the calendar by years.
    """
    flagged = with_columns(
        packed,
        flags=f"transform(present_by_day, present -> {_meets_coverage_threshold('present')})",
    )
    flagged = with_columns(
        with_pushdown_barrier(flagged.drop("present_by_day"), free=CLIENT_KEY),
        days_before="nullif(int(array_position(flags, true)), 0) - 1",
        days_after="nullif(int(array_position(reverse(flags), true)), 0) - 1",
    )
    return with_columns(
        flagged,
        first_workday="calendar_start + days_before",
        last_workday="calendar_end - days_after",
        workday_flags="slice(flags, days_before + 1, size(flags) - days_before - days_after)",
    ).drop("flags", "days_before", "days_after")


def is_workday(day: str) -> str:
    """Return a SQL predicate for whether ``day`` is a company workday.

    Requires the columns from ``build_workday_index``.
    """
    return f"coalesce(get(workday_flags, datediff({day}, first_workday)), false)"


def with_workday_counts(df: DataFrame) -> DataFrame:
    """Add ``workdays_b`` and ``workdays_r``, the workday counts of the baseline and recent windows.

    Requires the window bounds and the columns from ``build_workday_index``.
    """
    counts = {}
    for suffix, window in WINDOW_NAMES_BY_PREFIX.items():
        start_date = f"greatest({window}_start, first_workday)"
        end_date = f"least({window}_end, last_workday)"
        start_pos = f"datediff({start_date}, first_workday) + 1"
        length = f"datediff({end_date}, {start_date}) + 1"
        workdays = (
            f"size(array_remove(slice(workday_flags, {start_pos}, {length}), false))"
        )
        counts[f"workdays_{suffix}"] = (
            f"if(last_workday IS NOT NULL AND {start_date} <= {end_date}, {workdays}, 0)"
        )
    return with_columns(df, **counts)


def dept_calendar(
    day_sets: DataFrame, members: DataFrame, settings: Settings
) -> DataFrame:
    """Build a calendar for each department in ``members``, omitting days with no attendance."""
    dept_key = ["client_id", "department"]
    dept_sizes = aggregate(members, dept_key, dept_active="int(count(*))")
    headcounts = compute_block_headcounts(join_by_employee(day_sets, members), dept_key)
    blocks = hash_join(
        headcounts, settings.attach(dept_sizes, parameters.DEPT_CALENDAR), dept_key
    )
    coverage = safe_percent("dept_present", "dept_active")
    return project(
        explode_block_headcounts(blocks, "dept_present"),
        "client_id",
        "work_day AS calendar_date",
        "department",
        "dept_present",
        "dept_active",
        dept_coverage_pct=coverage,
        is_workday_dept=f"int({coverage} >= dept_holiday_threshold_pct)",
    )


def employee_calendar(day_sets: DataFrame, workdays: DataFrame) -> DataFrame:
    """Return one row per employee and calendar date, marking only attended days as working days."""
    return _explode_employee_days(day_sets, workdays, usual="false")


def weekday_pattern_calendar(schedules: DataFrame, workdays: DataFrame) -> DataFrame:
    """Build an employee calendar that also marks usual weekdays as working, to expose absences."""
    employees = schedules.select(*EMPLOYEE_KEY, "day_set", "usual_weekdays")
    return _explode_employee_days(
        employees, workdays, usual=is_usual_weekday("calendar_date")
    )


def repartition_by_client(employees: DataFrame) -> DataFrame:
    """Repartition employees by client bucket, so that each task writes files for few buckets.

    Large clients, measured by ``active_emp``, are salted across consecutive partitions.
    """
    num_partitions = get_shuffle_partitions(employees.sparkSession)
    salt = f"pmod(hash(emp_id), ceil(active_emp / {EMPLOYEES_PER_TASK}))"
    partition_id = f"int(pmod(hash(client_id) + {salt}, {num_partitions}))"
    return employees.repartitionById(num_partitions, F.expr(partition_id))


def _explode_employee_days(
    employees: DataFrame, workdays: DataFrame, usual: str
) -> DataFrame:
    """Explode employees by date, joining and repartitioning first to avoid shuffling daily rows."""
    employee_days = with_columns(
        repartition_by_client(lookup_join(employees, workdays)),
        calendar_date="explode(sequence(calendar_start, calendar_end))",
    )
    return project(
        with_columns(employee_days, came=contains_day("calendar_date"), usual=usual),
        *EMPLOYEE_KEY,
        "calendar_date",
        is_working="int(came OR usual)",
        source_reason=f"""CASE WHEN came THEN 'presence'
                               WHEN NOT {is_workday("calendar_date")} THEN 'company_off'
                               WHEN usual THEN 'baseline_weekday_pattern'
                               ELSE 'init' END""",
    )


def with_weekday_presence(day_sets: DataFrame) -> DataFrame:
    """Add ``days_by_weekday``, each employee's days present per weekday, Monday to Sunday."""
    return with_pushdown_barrier(
        with_columns(day_sets, days_by_weekday=days_by_weekday()), free=day_sets.columns
    )


def build_employee_schedules(
    day_sets: DataFrame, clients: DataFrame, settings: Settings
) -> DataFrame:
    """Join each employee's day set to their client's span and add ``usual_weekdays``.

    ``usual_weekdays`` holds seven flags, each true if the employee's attendance rate on that
    weekday meets the threshold over the calendar's date range.
    """
    occurrences = weekday_count("i", "calendar_start", "calendar_end")
    meets_threshold = (
        f"{safe_percent('days', occurrences)} >= calendar_work_threshold_pct"
    )
    weekday_presence = with_weekday_presence(day_sets)
    return with_columns(
        lookup_join(
            weekday_presence, settings.attach(clients, parameters.WEEKDAY_PATTERN)
        ),
        usual_weekdays=f"transform(days_by_weekday, (days, i) -> {meets_threshold})",
    )


def is_usual_weekday(day: str) -> str:
    """Return a SQL predicate for whether ``day`` falls on one of the row's ``usual_weekdays``."""
    return f"usual_weekdays[weekday({day})]"


def is_missed_day(day: str) -> str:
    """Return a SQL predicate for whether the employee was expected on ``day`` but absent.

    Requires the columns from ``build_employee_schedules``.
    """
    return f"({is_usual_weekday(day)} AND NOT {contains_day(day)})"
