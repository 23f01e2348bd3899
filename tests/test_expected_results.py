"""Validate the built-in queries against their reference SQL on tables with edge-case rows."""

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from shiftsignal.functions.frames import with_columns
from shiftsignal.queries import common
from shiftsignal.queries.catalog import discover_queries
from tests.builders import values
from tests.compare import assert_same_rows

# Queries that cannot be expressed in SQL. Their own tests use brute force or holdout accuracy.
TESTED_ELSEWHERE = {
    "behaviour_anomaly_scores",
    "burnout_case_model",
    "detect_legit_absences",
    "industry_seasonal_flight_risk",
    "peer_percentiles_approx",
    "presence_net_of_inferred_absences",
    "refine_flight_weights",
    "seasonal_flight_risk",
    "smooth_peer_percentiles",
    "turnover_probability_model",
    "unfiled_absences",
}

# Single-stage queries mapped to their output tables.
OUTPUT_TABLE_BY_QUERY = {
    "daily_sessions": "sessions",
    "org_work_calendar": "org_calendar",
    "dept_work_calendar": "dept_calendar",
    "employee_work_calendar": "employee_calendar",
    "window_metrics": "window_metrics",
    "backfill_window_metrics": "window_metrics",
    "period_metrics": "period_metrics",
    "flight_report_v1": "flight_report",
    "integrity_report": "fraud_report",
    "workload_report": "burnout_report",
    "flight_risk_report": "flight_report",
    "burnout_risk_report": "burnout_report",
}


@pytest.mark.parametrize("name", OUTPUT_TABLE_BY_QUERY)
def test_query_overwrites_stale_rows_only_for_its_own_clients(
    spark, odd_dir, warehouse, monkeypatch, name
):
    monkeypatch.setattr(common, "scratch_warehouse", lambda _: warehouse)
    publish = common.publish
    table = OUTPUT_TABLE_BY_QUERY[name]

    def publish_over_stale_rows(target, df, punches):
        stale_rows = [{"client_id": client} for client in ("odd", "someone else")]
        schema = StructType(
            [StructField(field.name, field.dataType) for field in df.schema]
        )
        stale_df = spark.createDataFrame(
            pa.Table.from_pylist(stale_rows, to_arrow_schema(schema)), schema
        )
        with warehouse.run("stale") as run:
            run.append(
                table, with_columns(stale_df, computed_at="CAST(NULL AS timestamp_ntz)")
            )
        return publish(target, df, punches)

    query = discover_queries()[name]
    monkeypatch.setattr(f"{query.__module__}.publish", publish_over_stale_rows)
    query(spark, odd_dir)
    stored_df = warehouse.read(table)
    assert values(stored_df.where("computed_at IS NULL"), "client_id") == [
        ("someone else",)
    ]
    assert stored_df.where("client_id = 'odd'").count() > 0


@pytest.mark.parametrize(
    "changed",
    [
        {"id": ["a", None], "share": [0.5, 0.0]},
        {"id": ["a", ""], "share": [0.5, None]},
        {"id": ["a", None], "share": [0.500001, None]},
        {"id": ["a"], "share": [0.5]},
    ],
)
def test_assert_same_rows_detects_differences(changed):
    with pytest.raises(AssertionError):
        assert_same_rows(
            pa.table(changed), pa.table({"id": ["a", None], "share": [0.5, None]})
        )
