"""Test that calendars are aggregated from day sets without exploding to one row per employee-day."""

from shiftsignal.functions.frames import aggregate, project
from shiftsignal.operators import calendars
from shiftsignal.plans.workforce import Workforce
from shiftsignal.sources.scratch import checkpoint
from tests.builders import settings
from tests.compare import assert_same_rows
from tests.test_scale import get_executed_operators
from tests.traffic import shuffles


def irregular_staff(spark) -> Workforce:
    """Build 200 employees across 20 clients, each present on most of 600 days spanning the Unix epoch."""
    employee_days_df = spark.range(120_000, numPartitions=2).where(
        "pmod(hash(id), 5) > 0"
    )
    punches_df = employee_days_df.selectExpr(
        "string(id % 20) AS client_id",
        "string(id DIV 20 % 10) AS emp_id",
        "DATE '1969-06-01' + int(id DIV 200) AS event_date",
        "30000 AS event_time",
        "string(id DIV 20 % 2) AS department",
        "'clerk' AS emp_role",
        "'north' AS site_name",
        "'main' AS door_id",
    )
    workforce = Workforce(punches_df, settings(spark))
    workforce.day_sets = checkpoint(workforce.day_sets.repartition(8))
    return workforce


def test_company_calendars_shuffle_blocks_instead_of_daily_rows(spark):
    workforce = irregular_staff(spark)
    with shuffles(spark) as shuffle_metrics:
        calendar = workforce.calendar.where("present_emp > 0").toArrow()
    assert shuffle_metrics.rows < 5_000
    actual = calendar.select(["client_id", "calendar_date", "present_emp"])
    expected = calendars.count_daily_presence(workforce.sessions).toArrow()
    assert_same_rows(actual, expected.rename_columns(actual.column_names))


def test_department_calendars_shuffle_blocks_instead_of_daily_rows(spark):
    workforce = irregular_staff(spark)
    workforce.postings = checkpoint(workforce.postings)
    group_keys = ["client_id", "department", "calendar_date"]
    with shuffles(spark) as shuffle_metrics:
        actual = workforce.dept_calendar.select(*group_keys, "dept_present").toArrow()
    assert shuffle_metrics.rows < 5_000
    employee_days_df = project(
        workforce.punches, "client_id", "department", calendar_date="event_date"
    )
    assert_same_rows(
        actual,
        aggregate(employee_days_df, group_keys, dept_present="int(count(*))").toArrow(),
    )


def test_counts_weekdays_without_exploding_day_sets(spark):
    workforce = irregular_staff(spark)
    actual_df = workforce.schedules.select("client_id", "emp_id", "days_by_weekday")
    assert not any("work_day" in op for op in get_executed_operators(actual_df))
    count_exprs = ", ".join(
        f"count_if(weekday(event_date) = {weekday})" for weekday in range(7)
    )
    expected_df = aggregate(
        workforce.punches,
        ["client_id", "emp_id"],
        days_by_weekday=f"array({count_exprs})",
    )
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())
