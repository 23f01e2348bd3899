"""Performance tests for large and skewed data, based on executed plans and task sizes."""

import re

import pytest

from shiftsignal.functions import joins
from shiftsignal.functions.frames import aggregate, project
from shiftsignal.operators import calendars, dashboards, sessions
from shiftsignal.queries.catalog import discover_queries
from shiftsignal.schemas import ATTRIBUTE_COLUMNS
from shiftsignal.sources import scratch
from shiftsignal.sources.tables import TableReader
from tests.builders import make_punch, sql_conf, table, values, make_workforce
from tests.compare import assert_same_rows
from tests.traffic import shuffles

EMPLOYEE_DAY_EXCHANGE = "Exchange hashpartitioning(client_id, emp_id, work_day, 8)"


def get_executed_operators(df) -> list[str]:
    """Execute ``df`` and return the operators of its final physical plan, with IDs removed."""
    df.collect()
    plan = (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    return [
        re.sub(r"#\d+L?|^[ :+-]*(\*\(\d+\) )?", "", line) for line in plan.splitlines()
    ]


def skewed_employees(spark):
    """Return a skewed DataFrame in which a third of the employees belong to client 0."""
    return spark.range(90_000, numPartitions=12).selectExpr(
        "string(if(id % 3 = 0, 0, id % 3000)) AS client_id", "string(id) AS emp_id"
    )


def fullest_task(df) -> int:
    partition_sizes_df = aggregate(
        project(df, task="spark_partition_id()"), ["task"], size="count(*)"
    )
    return max(row.size for row in partition_sizes_df.collect())


@pytest.mark.parametrize(
    ("name", "punch_scans", "day_shuffles"),
    [
        ("behaviour_changes", 2, 1),
        ("flight_version_comparison", 2, 1),
        ("flight_score_with_off_runs", 1, 0),
        ("leave_adjusted_presence", 1, 0),
        ("weekday_pattern_calendar", 1, 0),
    ],
)
def test_stages_reuse_scans_and_shuffles(
    spark, odd_dir, name, punch_scans, day_shuffles
):
    operators = get_executed_operators(discover_queries()[name](spark, odd_dir))
    scans = [op for op in operators if op.startswith("FileScan") and "event_date" in op]
    assert len(scans) == punch_scans and not any("door_id" in scan for scan in scans)
    assert sum(op.startswith(EMPLOYEE_DAY_EXCHANGE) for op in operators) == day_shuffles
    assert not any(
        re.match("Cartesian|BroadcastNestedLoop|.*EvalPython", op) for op in operators
    )


def test_top_risk_employees_applies_partial_limit_before_shuffle(spark, odd_dir):
    operators = get_executed_operators(
        discover_queries()["top_risk_employees"](spark, odd_dir)
    )
    assert any(
        op.startswith("WindowGroupLimit") and "Partial" in op for op in operators
    )


def test_salting_distributes_hot_key_without_aqe(spark):
    employees_df = skewed_employees(spark)
    client_sizes_df = aggregate(employees_df, ["client_id"], size="count(*)")
    no_aqe_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "40",
    }
    with sql_conf(spark, no_aqe_conf):
        totals_df = joins.with_group_totals(
            employees_df, [(["client_id"], {"size": "count(*)"})]
        )
        assert values(totals_df, "count(*)", "max(size)") == [(90_000, 30_000)]
        assert fullest_task(totals_df) < 4_000
        assert fullest_task(joins.lookup_join(employees_df, client_sizes_df)) < 9_000


def test_aqe_splits_partitions_still_skewed_after_salting(spark):
    employees_df = skewed_employees(spark)
    low_threshold_conf = {
        "spark.sql.shuffle.partitions": "400",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    }
    with sql_conf(spark, low_threshold_conf):
        joined_df = joins.lookup_join(
            employees_df, aggregate(employees_df, ["client_id"], size="count(*)")
        )
        assert any("skew=true" in op for op in get_executed_operators(joined_df))


def test_ranking_stays_balanced_for_large_client_with_tied_scores(spark):
    dashboard_df = project(
        spark.range(120_000),
        client_id="if(id < 100000, 'large', string(id % 7))",
        emp_id="string(id)",
        model="'burnout'",
        risk_score="int(if(id < 99990, 0, id % 5))",
        **dict.fromkeys(
            [*ATTRIBUTE_COLUMNS, "risk_type", "previous_score", "trend"], "''"
        ),
    )
    no_aqe_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "12",
    }
    with sql_conf(spark, no_aqe_conf), shuffles(spark) as metrics:
        ranked = (
            dashboards.build_filtered_listings(dashboard_df, {"all": {}})
            .select("emp_id", "list_rank")
            .toArrow()
        )
    assert 0 < metrics.fullest_task < 15_000
    rank_expr = (
        "row_number() OVER (PARTITION BY client_id ORDER BY risk_score DESC, emp_id)"
    )
    assert_same_rows(
        ranked, project(dashboard_df, "emp_id", list_rank=rank_expr).toArrow()
    )


def test_employee_calendar_is_bucketed_without_shuffling_daily_rows(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(calendars, "EMPLOYEES_PER_TASK", 10)
    employees = [(f"client {n}", "a") for n in range(60)] + [
        ("large", f"e{n}") for n in range(40)
    ]
    date_bounds = ("2024-01-01", "2024-12-31")
    workforce = make_workforce(
        spark,
        [
            make_punch(emp, date, client_id=client)
            for client, emp in employees
            for date in date_bounds
        ],
    )
    with shuffles(spark) as metrics, warehouse.run("test") as run:
        stored_df = run.rewrite("employee_calendar", workforce.employee_calendar)
    assert stored_df.count() == 100 * 366 and metrics.rows < 3_000
    # One file per bucket, plus three for the large client's additional splits.
    assert len(stored_df.inputFiles()) == 8 + 3


def test_door_ranks_produce_same_sessions_without_sort(spark, odd_dir, monkeypatch):
    door_ids = [None, "", "a", "A", "\uffff", "\U0001f600"]
    tied_punches = [
        make_punch(f"{a}|{b}", "2025-01-06", door_id=d)
        for a in door_ids
        for b in door_ids
        for d in (a, b)
    ]
    punches_df = TableReader(spark, odd_dir)["attendance"].unionByName(
        table(spark, "attendance", tied_punches)
    )
    sessions_df = sessions.daily_sessions(punches_df, sessions.door_ranks(punches_df))
    assert_same_rows(
        sessions_df.toArrow(), sessions.daily_sessions(punches_df).toArrow()
    )
    assert not any(op.startswith("Sort") for op in get_executed_operators(sessions_df))
    monkeypatch.setattr(sessions, "RANKED_DOORS", 4)
    assert sessions.door_ranks(punches_df) is None


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    with sql_conf(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        original_dir = scratch.get_checkpoint_dir(spark)
        spark.conf.set("spark.checkpoint.dir", str(tmp_path))
        try:
            materialized_df = scratch.materialize(spark.range(3))
        finally:
            spark.conf.set("spark.checkpoint.dir", original_dir)
    assert all(str(tmp_path) in file for file in materialized_df.inputFiles())
