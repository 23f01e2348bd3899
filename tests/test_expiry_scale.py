"""Shuffle volume tests for expiring punches and writing sessions."""

from shiftsignal.functions import joins
from shiftsignal.operators.sessions import daily_sessions
from shiftsignal.plans import erasure
from tests.builders import day, values
from tests.compare import assert_same_rows
from tests.traffic import shuffles


def many_punches(spark):
    """Generate two punches per day over 200 days for five employees at each of ten clients."""
    return spark.range(20_000, numPartitions=2).selectExpr(
        "string(id % 10) AS client_id",
        "string(id DIV 10 % 5) AS emp_id",
        "DATE '2024-01-01' + int(id DIV 100) AS event_date",
        "pmod(hash(id), 86400) AS event_time",
        "'main' AS door_id",
    )


def test_expiry_does_not_shuffle_stored_punches(spark, warehouse, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 100)
    with warehouse.run("store") as run:
        run.rewrite("attendance", many_punches(spark))
    with shuffles(spark) as metrics:
        erasure.expire_punches(warehouse, day("2024-02-20"))
    remaining = values(warehouse.read("attendance"), "count(*)", "min(event_date)")
    assert remaining == [(15_000, day("2024-02-20"))] and metrics.rows < 500


def test_derived_session_columns_are_stored_but_not_shuffled(spark, warehouse):
    sessions = daily_sessions(many_punches(spark)).localCheckpoint()
    shuffle_sizes = {}
    for name in ("sessions", "attendance"):
        with shuffles(spark) as metrics, warehouse.run("store") as run:
            stored_df = run.rewrite(name, sessions)
        shuffle_sizes[name] = metrics.size
        assert_same_rows(stored_df.toArrow(), sessions.toArrow())
    assert shuffle_sizes["sessions"] < 0.8 * shuffle_sizes["attendance"]
