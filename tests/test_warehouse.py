"""Tests for atomically replacing warehouse rows by key."""

from pathlib import Path

import pytest

from shiftsignal.functions import joins
from shiftsignal.plans.parallel import parallel_actions
from shiftsignal.sources import partitioned
from shiftsignal.sources.warehouse import CommitConflictError, Warehouse
from tests.builders import count_files_read, make_df, sql_conf, values
from tests.traffic import shuffles


def rows(warehouse, *records):
    return make_df(warehouse.spark, "client_id string, n int", records).coalesce(1)


def replace(warehouse, clients, *records, table="numbers"):
    keys_df = make_df(
        warehouse.spark, "client_id string", [(client_id,) for client_id in clients]
    )
    with warehouse.run("test") as run:
        return run.replace(table, rows(warehouse, *records), keys_df)


def get_file_mtimes(warehouse):
    parquet_paths = Path(warehouse.root.path).rglob("*.parquet")
    return {(path, path.stat().st_mtime_ns) for path in parquet_paths}


def reopen_warehouse(warehouse, **options):
    return Warehouse(warehouse.spark, warehouse.root.path, **options)


@pytest.mark.parametrize("table", ["numbers", "sessions"])
def test_replace_preserves_other_clients_and_existing_files(warehouse, table):
    edge_case_rows = [
        ("a", 1),
        ("a", 1),
        ("A", 2),
        ("a ", 3),
        ("", 4),
        (None, 5),
        ("../x", 6),
    ]
    replace(warehouse, [], *edge_case_rows, table=table)
    mtimes_before = get_file_mtimes(warehouse)
    new_rows = [(None, 50), ("A", 20), ("new", 70)]
    assert (
        values(replace(warehouse, ["A", None, "../x", "new"], *new_rows, table=table))
        == new_rows
    )

    expected = [
        (None, 50),
        ("", 4),
        ("A", 20),
        ("a", 1),
        ("a", 1),
        ("a ", 3),
        ("new", 70),
    ]
    assert (
        values(warehouse.read(table))
        == values(reopen_warehouse(warehouse).read(table))
        == expected
    )
    assert mtimes_before <= get_file_mtimes(warehouse)


def test_replace_rewrites_only_affected_bucket_and_read_uses_single_scan(warehouse):
    replace(warehouse, [], *((f"client {n}", n) for n in range(200)), table="sessions")
    files_before = set(warehouse.read("sessions").inputFiles())
    replace(warehouse, ["client 7"], ("client 7", -1), table="sessions")
    replace(warehouse, ["client 7"], table="sessions")

    current_df = reopen_warehouse(warehouse).read("sessions")
    assert values(current_df, "n") == [(n,) for n in range(200) if n != 7]
    assert (
        len(files_before),
        len(files_before - set(current_df.inputFiles())),
        count_files_read(current_df),
    ) == (8, 1, 8)
    assert (
        current_df._jdf.queryExecution().optimizedPlan().nodeName() == "LogicalRelation"
    )
    client_df = warehouse.read_clients("sessions", ["client 8"])
    assert (values(client_df), count_files_read(client_df)) == ([("client 8", 8)], 1)


def test_emptied_table_retains_and_enforces_schema(warehouse):
    replace(warehouse, [], ("a", 1))
    replace(warehouse, ["a"])
    empty_df = reopen_warehouse(warehouse).read("numbers")
    assert (empty_df.dtypes, values(empty_df)) == (
        [("client_id", "string"), ("n", "int")],
        [],
    )
    with pytest.raises(ValueError, match="other columns"), warehouse.run("test") as run:
        run.append("numbers", rows(warehouse, ("a", 1)).withColumnRenamed("n", "m"))


def test_replace_by_key_applies_to_initial_tables(warehouse):
    seeded_warehouse = reopen_warehouse(
        warehouse, opening={"numbers": rows(warehouse, ("a", 1), ("b", 2))}
    )
    replace(seeded_warehouse, ["a"])
    replace(seeded_warehouse, ["a"], ("a", 3))
    with seeded_warehouse.run("test") as run:
        run.append("numbers", rows(seeded_warehouse, ("b", 4)))
    assert values(seeded_warehouse.read("numbers")) == [("a", 3), ("b", 2), ("b", 4)]


def test_failed_run_leaves_tables_unchanged(warehouse):
    replace(warehouse, [], ("a", 1))
    with pytest.raises(ZeroDivisionError):
        with warehouse.run("doomed") as run, parallel_actions(
            warehouse.spark
        ) as submit:
            run.rewrite("numbers", rows(warehouse, ("a", 2)))
            run.rewrite("others", rows(warehouse, ("a", 2)))
            assert values(run.read("numbers")) == [("a", 2)]
            submit(divmod, 1, 0)

    assert values(warehouse.read("numbers")) == [("a", 1)]
    assert not warehouse.has("others")
    replace(warehouse, ["b"], ("b", 3))
    assert values(warehouse.read("numbers")) == [("a", 1), ("b", 3)]


def test_compaction_rebuckets_table_and_leaves_old_directories_unreferenced(warehouse):
    records = [(f"client {n}", n) for n in range(10, 99)]
    replace(reopen_warehouse(warehouse, buckets=2), [], *records, table="sessions")
    with warehouse.run("test") as run:
        run.upsert("sessions", rows(warehouse, records[0]), ["client_id"])
        assert warehouse.unused_folders("sessions") == []
    assert len(warehouse.unused_folders("sessions")) == 1

    warehouse.compact("sessions")
    current_df = warehouse.read("sessions")
    unused_dirs = warehouse.unused_folders("sessions")
    assert (values(current_df), count_files_read(current_df), len(unused_dirs)) == (
        records,
        8,
        4,
    )
    assert not any(
        directory in file
        for directory in unused_dirs
        for file in current_df.inputFiles()
    )


def test_file_count_stays_bounded_after_many_small_writes(warehouse, monkeypatch):
    monkeypatch.setattr(partitioned, "FILES_PER_PART", 2)
    for n in range(6):
        replace(warehouse, [], ("a", n))
        assert len(warehouse.read("numbers").inputFiles()) <= 3
    assert values(warehouse.read("numbers")) == [("a", n) for n in range(6)]


def test_missing_input_table_is_empty_and_missing_output_table_raises(warehouse):
    assert warehouse.read("employees").count() == 0
    with pytest.raises(LookupError):
        warehouse.read("flight_report")


def test_append_conflicts_with_concurrent_compaction_and_can_be_retried(warehouse):
    replace(warehouse, [], ("a", 1), ("b", 2))
    with pytest.raises(CommitConflictError), warehouse.run("slow") as run:
        run.append("numbers", rows(warehouse, ("c", 3)))
        reopen_warehouse(warehouse).compact("numbers")
    with warehouse.run("slow") as run:
        run.append("numbers", rows(warehouse, ("c", 3)))
        replace(reopen_warehouse(warehouse), [], ("d", 4), table="others")
    assert values(warehouse.read("numbers")) == [("a", 1), ("b", 2), ("c", 3)]
    assert values(warehouse.read("others")) == [("d", 4)]


def test_transaction_retries_when_source_table_changes_concurrently(warehouse):
    rows_per_attempt = []

    def copy_numbers(run):
        source_df = run.read("numbers") if run.has("numbers") else rows(warehouse)
        rows_per_attempt.append(values(source_df))
        if len(rows_per_attempt) < 3:
            replace(reopen_warehouse(warehouse), ["a"], ("a", len(rows_per_attempt)))
        run.rewrite("copy", source_df)

    with pytest.raises(CommitConflictError, match="numbers"):
        warehouse.transact("copy", copy_numbers, attempts=1)
    assert not warehouse.has("copy")
    warehouse.transact("copy", copy_numbers)
    assert rows_per_attempt == [[], [("a", 1)], [("a", 2)]]
    assert values(warehouse.read("copy")) == [("a", 2)]


def test_exactly_one_concurrent_writer_creates_commit_marker(warehouse):
    for marker_id in range(5):
        with parallel_actions(warehouse.spark) as submit:
            futures = [
                submit(warehouse.root.create_marker, f"m/{marker_id}", text)
                for text in "abcdef"
            ]
        winners = [text for text, future in zip("abcdef", futures) if future.result()]
        assert winners == [warehouse.root.read_marker(f"m/{marker_id}")]


def test_finds_latest_commit_without_listing_all_commits(warehouse, monkeypatch):
    replace(warehouse, [], ("a", 1))
    marker = warehouse.root.read_marker("_commits/1")
    for commit_number in range(2, 1000):
        Path(warehouse.root / f"_commits/{commit_number}").mkdir()
    warehouse.root.create_marker("_commits/1000", marker)

    reopened = reopen_warehouse(warehouse)
    checked_paths = []
    original_has = warehouse.root.has
    monkeypatch.setattr(
        reopened.root,
        "has",
        lambda name: checked_paths.append(name) or original_has(name),
    )
    replace(reopened, [], ("b", 2))
    assert len(checked_paths) < 25 and warehouse.root.has("_commits/1001")
    assert values(warehouse.read("numbers")) == [("a", 1), ("b", 2)]


def test_replace_distributes_skewed_client_when_keys_exceed_broadcast_limit(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    skewed_df = spark.range(60_000).selectExpr(
        "string(id * sign(id % 3)) AS client_id", "int(id) AS n"
    )
    with warehouse.run("test") as run:
        run.append("numbers", skewed_df)
    small_partition_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with sql_conf(spark, small_partition_conf), shuffles(spark) as metrics:
        replace(warehouse, ["1.0"])
    assert (
        warehouse.read("numbers").count() == 59_999 and 0 < metrics.fullest_task < 6_000
    )
