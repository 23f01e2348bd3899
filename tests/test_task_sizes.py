"""Tests that the session defaults cap task size instead of letting it grow with the input."""

import pytest

from shiftsignal.session import SQL_DEFAULTS, apply_defaults
from tests.builders import sql_conf
from tests.test_scale import fullest_task

ROW_COUNT = 8_000_000


@pytest.fixture
def two_cores(spark):
    """Return a session that would give each task half of the input without ``apply_defaults``."""
    session = spark.newSession()
    session.conf.set("spark.sql.leafNodeDefaultParallelism", "2")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionNum", "2")
    return apply_defaults(session)


def test_scan_is_split_by_size_regardless_of_core_count(two_cores, tmp_path):
    path = str(tmp_path / "numbers")
    two_cores.range(ROW_COUNT, numPartitions=16).selectExpr(
        "xxhash64(id)"
    ).write.parquet(path)
    assert fullest_task(two_cores.read.parquet(path)) <= ROW_COUNT / 4


def test_coalescing_does_not_create_oversized_shuffle_partitions(two_cores):
    numbers_df = (
        two_cores.range(ROW_COUNT)
        .selectExpr("xxhash64(id) AS number")
        .repartition("number")
    )
    assert fullest_task(numbers_df) <= ROW_COUNT / 4


def test_apply_defaults_preserves_size_overrides(spark):
    overrides = {key: "1g" for key in SQL_DEFAULTS if key.endswith("Bytes")}
    with sql_conf(spark, overrides):
        assert {
            key: apply_defaults(spark).conf.get(key) for key in overrides
        } == overrides
