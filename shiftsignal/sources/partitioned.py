"""Parquet tables hash-partitioned by client, with partition-level copy-on-write updates.

To replace rows, Spark writes the new rows and rewrites the affected partitions without the old
ones. Both writes go to new directories, and unaffected partitions keep their files. A partition
therefore spans at most two directories, and a read is a single scan of the current directories.
"""

from collections.abc import Callable, Collection
from math import ceil
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from shiftsignal.functions import joins
from shiftsignal.functions.frames import with_columns, create_empty_df, project
from shiftsignal.operators.sessions import DOOR_COLUMNS, RESTATED_COLUMNS, TIME_COLUMNS
from shiftsignal.session import get_shuffle_partitions
from shiftsignal.sources.folders import Folder

# Large or frequently updated tables use the full bucket count; others divide it by COARSE_FACTOR.
FINE_BUCKETED_TABLES = (
    *("attendance", "attendance_staging", "ingested_rows"),
    *("sessions", "employee_calendar", "live_calendar"),
)
COARSE_FACTOR = 64

# Tables whose buckets are subpartitioned by the week of ``work_day``.
WEEKLY_PARTITIONED_TABLES = ("live_sessions",)

# Tables of ``daily_sessions``: ``RESTATED_COLUMNS`` are dropped before a shuffle, then recomputed.
SESSION_TABLES = ("sessions", "live_sessions")

# Tables built from ``repartition_by_client`` output, which can be written without another shuffle.
CLIENT_DISTRIBUTED_TABLES = ("employee_calendar",)

# Retained rows are copied without a shuffle until the average files per partition exceeds this.
FILES_PER_PART = 32


class TableSnapshot(NamedTuple):
    """A table's state as of ``run``. ``folders`` maps each directory to its active partitions."""

    name: str
    run: int
    schema: dict
    buckets: int
    folders: dict[str, list[int]]


def choose_bucket_count(name: str, rows: DataFrame, max_buckets: int) -> int:
    """Return the bucket count for a new table. The largest tables get ``max_buckets``."""
    if "client_id" not in rows.columns:
        return 1
    return (
        max_buckets
        if name in FINE_BUCKETED_TABLES
        else ceil(max_buckets / COARSE_FACTOR)
    )


def read_partitions(
    root: Folder, table: TableSnapshot, partition_ids: Collection[int] | None = None
) -> DataFrame:
    """Read the given partitions, or the whole table if ``partition_ids`` is None."""
    schema = StructType.fromJson(table.schema)
    paths = [
        root / f"{table.name}/{folder}/part={part}"
        for folder, parts in table.folders.items()
        for part in parts
        if partition_ids is None or part in partition_ids
    ]
    return (
        root.spark.read.schema(schema).parquet(*paths)
        if paths
        else create_empty_df(root.spark, schema)
    )


def find_partitions(table: TableSnapshot, keys: DataFrame) -> tuple[set[int], int]:
    """Return the existing partitions that may contain the given keys, and the key count."""
    by_week = table.name in WEEKLY_PARTITIONED_TABLES and "work_day" in keys.columns
    key_parts_df = project(keys, part=_build_partition_expr(table.buckets, by_week))
    key_counts = dict(key_parts_df.groupBy("part").count().collect())
    existing_parts = set().union(*table.folders.values())
    affected_parts = {
        part
        for part in existing_parts
        if (part if by_week else part % table.buckets) in key_counts
    }
    return affected_parts, sum(key_counts.values())


def write(
    root: Folder,
    table: TableSnapshot,
    rows: DataFrame,
    observe: Callable[[DataFrame], DataFrame] | None,
) -> TableSnapshot:
    """Write ``rows`` and return a snapshot of only those. ``observe`` runs after any shuffle."""
    is_prepartitioned = (
        table.name in CLIENT_DISTRIBUTED_TABLES
        and table.buckets == get_shuffle_partitions(root.spark)
    )
    needs_shuffle = (
        table.buckets > 1 or table.name in WEEKLY_PARTITIONED_TABLES
    ) and not is_prepartitioned
    partitioned_df = (
        _repartition_excluding_keys(table, rows)
        if needs_shuffle
        else _add_partition_column(table, rows)
    )
    return table._replace(
        folders=_write_partitions(root, table, partitioned_df, observe)
    )


def carry_over_unmatched_rows(
    root: Folder,
    new: TableSnapshot,
    old: TableSnapshot | DataFrame,
    keys: DataFrame | None,
    condition: str | None = None,
) -> TableSnapshot:
    """Return ``new`` plus the ``old`` rows that do not match ``keys`` (all if there are no keys).

    With a ``condition``, rows that satisfy it are deleted instead, and ``keys`` only prunes partitions.
    """
    old_snapshot = old if isinstance(old, TableSnapshot) else new._replace(folders={})
    affected_parts, key_count = (
        (set(), 0) if keys is None else find_partitions(old_snapshot, keys)
    )
    affected_parts.update(*new.folders.values())
    existing_df = (
        read_partitions(root, old_snapshot, affected_parts)
        if old is old_snapshot
        else old
    )
    if dict(existing_df.dtypes) != dict(read_partitions(root, new, ()).dtypes):
        raise ValueError(
            f"{new.name} has other columns than the new rows; rewrite it as a whole."
        )

    retained_folders = {
        folder: sorted(set(parts) - affected_parts)
        for folder, parts in old_snapshot.folders.items()
    }
    if old is not old_snapshot or retained_folders != old_snapshot.folders:
        needs_compaction = len(existing_df.inputFiles()) > FILES_PER_PART * len(
            affected_parts
        )
        if condition:
            existing_df = existing_df.where(f"({condition}) IS NOT TRUE")
            key_count = 0
        exceeds_broadcast_limit = key_count > joins.BROADCAST_ROWS
        if (
            exceeds_broadcast_limit
            and new.name in WEEKLY_PARTITIONED_TABLES
            and "work_day" in keys.columns
        ):
            retained_df = _repartition_excluding_keys(new, existing_df, replaced=keys)
        else:
            partition_fn = (
                _repartition_excluding_keys
                if old is not old_snapshot
                or needs_compaction
                or exceeds_broadcast_limit
                else _add_partition_column
            )
            retained_df = partition_fn(
                new,
                (
                    _anti_join_keys(existing_df, keys, key_count)
                    if key_count
                    else existing_df
                ),
            )
        retained_folders |= _write_partitions(root, new, retained_df)
    return new._replace(
        folders={folder: parts for folder, parts in retained_folders.items() if parts}
        | new.folders
    )


def _build_partition_expr(buckets: int, by_week: bool) -> str:
    """Build the SQL for a row's partition ID. The ID modulo ``buckets`` is the client's bucket."""
    bucket_expr = f"pmod(hash(client_id), {buckets})" if buckets > 1 else "0"
    week_expr = "coalesce(int((unix_date(work_day) + 3) DIV 7), 0)"
    return f"{week_expr} * {buckets} + {bucket_expr}" if by_week else bucket_expr


def _add_partition_column(table: TableSnapshot, rows: DataFrame) -> DataFrame:
    return with_columns(
        rows,
        part=_build_partition_expr(
            table.buckets, table.name in WEEKLY_PARTITIONED_TABLES
        ),
    )


def _repartition_excluding_keys(
    table: TableSnapshot, rows: DataFrame, replaced: DataFrame | None = None
) -> DataFrame:
    """Add the ``part`` column, repartition by it and drop rows that match a ``replaced`` key.

    The keys are co-partitioned with the rows in the same shuffle, which suits weekly partitions.
    """
    has_session_columns = {
        "work_day",
        *TIME_COLUMNS,
        *DOOR_COLUMNS,
        *RESTATED_COLUMNS,
    } <= set(rows.columns)
    derived_columns = (
        RESTATED_COLUMNS if table.name in SESSION_TABLES and has_session_columns else {}
    )
    pruned_df = _add_partition_column(table, rows.drop(*derived_columns))
    if replaced is None:
        # Rebalancing keeps the file count per partition low and splits oversized partitions.
        pruned_df = pruned_df.hint("rebalance", "part")
    else:
        delete_markers = with_columns(
            _add_partition_column(table, replaced), _mark="true"
        )
        combined_df = pruned_df.unionByName(
            delete_markers, allowMissingColumns=True
        ).repartition("part")
        match_count_expr = (
            f"count(_mark) OVER (PARTITION BY part, {', '.join(replaced.columns)})"
        )
        pruned_df = with_columns(combined_df, _matches=match_count_expr).where(
            "_matches = 0"
        )
    return with_columns(pruned_df, **derived_columns).select(*rows.columns, "part")


def _write_partitions(
    root: Folder, table: TableSnapshot, rows: DataFrame, observe: Callable | None = None
) -> dict[str, list[int]]:
    """Write rows to a new directory by ``part``; return ``{directory: partitions}``, or ``{}``."""
    # Updates shuffle the stored weeks, and an employee's days compress better when sorted together.
    secondary_sort_columns = (
        ("emp_id", "work_day") if table.name in WEEKLY_PARTITIONED_TABLES else ()
    )
    sort_columns = [
        column
        for column in ("part", "client_id", *secondary_sort_columns)
        if column in rows.columns
    ]
    folder = f"{table.run}-{uuid4().hex[:16]}"
    writer = (
        (observe(rows) if observe else rows).sortWithinPartitions(*sort_columns).write
    )
    writer.partitionBy("part").parquet(
        root / f"{table.name}/{folder}", compression="zstd"
    )
    entry_names = root.names_in(f"{table.name}/{folder}")
    parts = sorted(
        int(name.removeprefix("part="))
        for name in entry_names
        if name.startswith("part=")
    )
    return {folder: parts} if parts else {}


def _anti_join_keys(rows: DataFrame, keys: DataFrame, count: int) -> DataFrame:
    """Anti-join ``rows`` with ``keys``, comparing the keys as structs for null-safe equality."""
    key_expr = f"struct({', '.join(keys.columns)})"
    keyed_df = with_columns(rows, _key=key_expr)
    lookup_df = project(keys, _key=key_expr)
    # One client, batch or shared badge can dominate the table, so salt those rows to avoid skew.
    salt_by = (
        None if "emp_id" in keys.columns and "event_time" not in rows.columns else "*"
    )
    unmatched_df = joins.lookup_join(
        keyed_df, lookup_df, ["_key"], "anti", spread_by=salt_by, lookup_rows=count
    )
    return unmatched_df.drop("_key")
