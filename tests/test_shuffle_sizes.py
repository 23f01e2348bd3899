"""Tests that task count, not task size, grows with the input for any shuffle partition setting."""

import pytest

from shiftsignal import session
from shiftsignal.queries.catalog import discover_queries
from shiftsignal.queries.common import load_tables, load_workforce
from tests.test_expiry_scale import many_punches
from tests.test_scale import fullest_task
from tests.traffic import shuffles

INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

SESSION_COUNT = 80_000

REPORTS = [
    "workload_report",
    "backfill_window_metrics",
    "validate_risk_scores",
    "risk_drivers",
    "flight_burnout_overlap",
    "fraud_peer_zscores",
    "risk_distribution",
    "risk_level_actions",
]


@pytest.fixture
def narrow(spark, monkeypatch):
    """Return a SparkSession with two shuffle partitions and kilobyte-scale size thresholds."""
    monkeypatch.setattr(session, "INPUT_PER_PARTITION", 10_000, raising=False)
    isolated_spark = spark.newSession()
    isolated_spark.conf.set("spark.sql.shuffle.partitions", "2")
    isolated_spark.conf.set(
        "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k"
    )
    isolated_spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    return isolated_spark


@pytest.fixture
def folder(spark, tmp_path) -> str:
    many_punches(spark).write.parquet(str(tmp_path / "input" / "attendance.parquet"))
    spark.range(0).write.parquet(str(tmp_path / "input" / "risk_config.parquet"))
    return str(tmp_path / "input")


def test_session_aggregation_parallelism_scales_with_input_size(narrow, folder):
    sessions_df = load_workforce(narrow, folder).sessions
    assert sessions_df.count() == 10_000 and fullest_task(sessions_df) < 2_000


def test_initial_partitions_scale_with_input_unless_set_explicitly(
    narrow, folder, tmp_path
):
    load_tables(narrow, folder)
    assert int(narrow.conf.get(INITIAL_PARTITIONS_KEY, "2")) > 2
    load_tables(narrow, str(tmp_path / "nothing"))
    assert narrow.conf.get(INITIAL_PARTITIONS_KEY, None) is None
    narrow.conf.set(INITIAL_PARTITIONS_KEY, "3")
    load_tables(narrow, folder)
    assert narrow.conf.get(INITIAL_PARTITIONS_KEY) == "3"


@pytest.fixture(scope="module")
def lopsided_folder(spark, tmp_path_factory) -> str:
    """Write skewed input: 200 employees, half at one client, with two daily punches for 400 days."""
    input_dir = tmp_path_factory.mktemp("input")
    punches_df = spark.range(2 * SESSION_COUNT, numPartitions=2).selectExpr(
        "string(if(id % 200 < 100, 0, id % 5 + 1)) AS client_id",
        "string(id % 200) AS emp_id",
        "DATE '2024-01-01' + int(id DIV 400) AS event_date",
        "int(30000 + id DIV 200 % 2 * 30000 + pmod(hash(id), 3600)) AS event_time",
        "'sales' AS department",
        "'clerk' AS emp_role",
        "'north' AS site_name",
        "'main' AS door_id",
    )
    punches_df.write.parquet(str(input_dir / "attendance.parquet"))
    for name in (
        "risk_config",
        "employees",
        "emp_outcomes",
        "interventions",
        "risk_interventions",
    ):
        spark.range(0).write.parquet(str(input_dir / f"{name}.parquet"))
    return str(input_dir)


@pytest.mark.parametrize("name", REPORTS)
def test_report_shuffles_stay_balanced_on_skewed_input(narrow, lopsided_folder, name):
    with shuffles(narrow) as metrics:
        discover_queries()[name](narrow, lopsided_folder).toArrow()
    assert metrics.rows > SESSION_COUNT and metrics.fullest_task < SESSION_COUNT / 8
