"""Helpers for building small test inputs and collecting results."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shiftsignal.operators.settings import Settings
from shiftsignal.plans.workforce import Workforce
from shiftsignal.schemas import INPUT_SCHEMAS

day = date.fromisoformat


def parse_time_seconds(time_str: str) -> int:
    """Convert ``"08:30"`` or ``"08:30:15"`` to seconds since midnight."""
    return sum(int(part) * 60 ** (2 - i) for i, part in enumerate(time_str.split(":")))


def make_date_range(
    start_date: str, end_date: str, weekdays: Iterable[int] = range(5)
) -> list[date]:
    """Return the dates in an inclusive range that fall on the given weekdays (Monday is 0)."""
    dates = (
        day(start_date) + timedelta(n)
        for n in range((day(end_date) - day(start_date)).days + 1)
    )
    return [d for d in dates if d.weekday() in weekdays]


def make_punch(
    emp_id: str,
    punch_date: date | str,
    punch_time: int | str = "09:00",
    **overrides: object
) -> dict:
    """Build an ``attendance`` row."""
    return {
        "client_id": "acme",
        "emp_id": emp_id,
        "event_date": day(punch_date) if isinstance(punch_date, str) else punch_date,
        "event_time": (
            parse_time_seconds(punch_time)
            if isinstance(punch_time, str)
            else punch_time
        ),
        "site_name": "North",
        "department": "Sales",
        "emp_role": "Clerk",
        "door_id": "main",
    } | overrides


def make_shifts(
    emp_id: str,
    days: Iterable[date],
    start: str = "09:00",
    end: str = "17:00",
    **overrides: object
) -> list[dict]:
    """Build a clock-in and a clock-out punch for each day."""
    return [
        make_punch(emp_id, d, punch_time, **overrides)
        for d in days
        for punch_time in (start, end)
    ]


def make_setting(client_id: str | None, key: str, value: str) -> dict:
    """Build a ``risk_config`` row."""
    return {"client_id": client_id, "config_key": key, "config_value": value}


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named input schema. Omitted columns are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_SCHEMAS[name]))


def table(spark: SparkSession, name: str, rows: Iterable[Mapping] = ()) -> DataFrame:
    """Build a DataFrame with the named input schema. Omitted columns are null."""
    return spark.createDataFrame(make_arrow_table(name, rows), INPUT_SCHEMAS[name])


def make_df(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from tuples and a DDL schema such as ``"emp_id string, days int"``."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_df_from_dicts(spark: SparkSession, *rows: Mapping) -> DataFrame:
    """Build a DataFrame from dictionaries, inferring the schema from their values."""
    return spark.createDataFrame(pa.Table.from_pylist(list(rows)))


def settings(spark: SparkSession, *rows: Mapping) -> Settings:
    """Build ``Settings`` from ``risk_config`` rows."""
    return Settings(table(spark, "risk_config", rows))


def make_workforce(
    spark: SparkSession,
    punches: Iterable[Mapping],
    config: Iterable[Mapping] = (),
    roster: Iterable[Mapping] = (),
) -> Workforce:
    """Build a ``Workforce`` pipeline from hand-written rows."""
    return Workforce(
        table(spark, "attendance", punches),
        settings(spark, *config),
        table(spark, "employees", roster),
    )


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns or expressions (default: all) as sorted tuples, nulls first."""
    rows = map(tuple, df.selectExpr(*columns or "*").collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def count_files_read(df: DataFrame) -> int:
    """Return the number of files a query scans, according to Spark's scan metrics."""
    with sql_conf(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        replanned_df = df.select("*")
        replanned_df.collect()
    leaves = replanned_df._jdf.queryExecution().executedPlan().collectLeaves()
    metrics = (leaves.apply(n).metrics().get("numFiles") for n in range(leaves.size()))
    return sum(metric.get().value() for metric in metrics if metric.isDefined())


@contextmanager
def sql_conf(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Override session configuration within a block and restore it on exit."""
    original_conf = {key: spark.conf.get(key) for key in conf}
    try:
        for key, value in conf.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
