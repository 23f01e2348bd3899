"""Transactional sink for all jobs: partitioned Parquet tables with atomic multi-table commits.

A run only writes new directories. It commits by creating one marker, ``_commits/<number>``, which
lists the directories that make up each table. A failed job therefore changes nothing, and a commit
can remove all of a client's rows. Concurrency control is optimistic: a run fails if a table it read
or wrote has changed since it started. Files are never deleted: ``unused_folders`` lists the
directories that a retention policy may remove.
"""

import json
import logging
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone
from typing import TypeVar
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession

from shiftsignal.functions.frames import with_columns, create_literal_df, observe
from shiftsignal.functions.text import literal, is_in
from shiftsignal.schemas import INPUT_SCHEMAS
from shiftsignal.session import get_shuffle_partitions
from shiftsignal.sources import partitioned
from shiftsignal.sources.folders import Folder
from shiftsignal.sources.partitioned import TableSnapshot
from shiftsignal.sources.scratch import checkpoint
from shiftsignal.sources.tables import create_empty_table

log = logging.getLogger(__name__)

Result = TypeVar("Result")


class CommitConflictError(RuntimeError):
    """A concurrent job modified a table that this run read or wrote. Nothing was committed."""


def build_client_keys(spark: SparkSession, client_ids: Collection[str]) -> DataFrame:
    """Build a key DataFrame from one or more client IDs, to scope a read or write."""
    return create_literal_df(
        spark, ({"client_id": literal(client_id)} for client_id in client_ids)
    )


class WarehouseReader:
    """Base table reader. A ``Warehouse`` reads the latest commit; a ``Run`` its own snapshot."""

    def __init__(self, root: Folder, opening: Mapping[str, DataFrame], buckets: int):
        self.spark = root.spark
        self.root = root
        self.opening = opening
        self.buckets = buckets

    def _stored(self, table: str) -> TableSnapshot | None:
        raise NotImplementedError

    def has(self, table: str) -> bool:
        """Return whether the table exists, even if it is empty."""
        return self._stored(table) is not None or table in self.opening

    def read(self, table: str, near: DataFrame | None = None) -> DataFrame:
        """Read a table. If ``near`` is given, scan only the partitions that its rows map to."""
        if snapshot := self._stored(table):
            partitions = (
                None if near is None else partitioned.find_partitions(snapshot, near)[0]
            )
            return partitioned.read_partitions(self.root, snapshot, partitions)
        if table in self.opening:
            return self.opening[table]
        if table in INPUT_SCHEMAS:
            return create_empty_table(self.spark, table)
        raise LookupError(f"No job has written {table} to {self.root.path} yet.")

    def read_clients(self, table: str, client_ids: Collection[str]) -> DataFrame:
        """Read the rows for a small set of clients, scanning only their buckets."""
        keys_df = build_client_keys(self.spark, client_ids) if client_ids else None
        return self.read(table, keys_df).where(is_in("client_id", client_ids))


class Warehouse(WarehouseReader):
    """The tables stored under ``root``, seeded from the read-only ``opening`` tables.

    A seed table is copied into the warehouse when it is first modified. ``buckets`` is the partition
    count for large tables and defaults to the session's shuffle partition count. A table keeps its
    bucket count until it is fully rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        opening: Mapping[str, DataFrame] | None = None,
        buckets: int | None = None,
    ):
        super().__init__(
            Folder(spark, root), opening or {}, buckets or get_shuffle_partitions(spark)
        )
        self._known: tuple[int, dict[str, TableSnapshot]] = (0, {})

    @contextmanager
    def run(self, label: str) -> Iterator["Run"]:
        """Open a multi-table transaction that commits only if the block succeeds.

        Read all inputs through the run so that it can detect conflicts with concurrent jobs.
        """
        run = Run(self, label, *self._latest())
        yield run
        while run.changed and not self._commit(run):
            log.info(
                "Another job committed just before %s; checking that one too.", label
            )

    def transact(
        self, label: str, job: Callable[["Run"], Result], attempts: int = 5
    ) -> Result:
        """Execute ``job`` in a transaction, retrying on the latest snapshot after a conflict."""
        try:
            with self.run(label) as run:
                return job(run)
        except CommitConflictError as conflict:
            if attempts <= 1:
                raise
            log.info("%s Starting again.", conflict)
        return self.transact(label, job, attempts - 1)

    def compact(self, table: str) -> None:
        """Rewrite the whole table using the currently configured bucket count."""
        self.transact("compact", lambda run: run.rewrite(table, run.read(table)))

    def unused_folders(self, table: str) -> list[str]:
        """List partitions that were superseded or written by a run that can no longer commit."""
        snapshot = self._stored(table)
        return sorted(
            self.root / f"{table}/{folder}/{name}"
            for folder in self.root.names_in(table)
            if snapshot and int(folder.partition("-")[0]) <= snapshot.run
            for name in self.root.names_in(f"{table}/{folder}")
            if name.startswith("part=")
            and int(name.removeprefix("part=")) not in snapshot.folders.get(folder, ())
        )

    def _stored(self, table: str) -> TableSnapshot | None:
        return self._latest()[1].get(table)

    def _latest(self) -> tuple[int, dict[str, TableSnapshot]]:
        """Return the latest commit number and its table snapshots.

        Commit numbers are contiguous, so a binary search finds the latest one.
        """

        def is_uncommitted(version: int) -> bool:
            return not self.root.has(f"_commits/{version}")

        (version, tables), step = self._known, 1
        while not is_uncommitted(version + step):
            step *= 2
        if step > 1:
            version += bisect_left(
                range(version + 1, version + step), True, key=is_uncommitted
            )
            entries = json.loads(self.root.read_marker(f"_commits/{version}"))["tables"]
            tables = {entry["name"]: TableSnapshot(**entry) for entry in entries}
            self._known = version, tables
        return version, tables

    def _commit(self, run: "Run") -> bool:
        """Commit the run's changes. Return False if another job claimed the next commit number."""
        latest, tables = self._latest()
        if stale := sorted(
            table for table in run.used if tables.get(table) != run.base.get(table)
        ):
            raise CommitConflictError(
                f"Another job changed {', '.join(stale)} during {run.label}."
            )
        entries = [table._asdict() for table in (tables | run.changed).values()]
        marker = json.dumps({"label": run.label, "id": uuid4().hex, "tables": entries})
        if created := self.root.create_marker(f"_commits/{latest + 1}", marker):
            log.info(
                "Committed %s as number %d in %s.",
                run.label,
                latest + 1,
                self.root.path,
            )
        return created


class Run(WarehouseReader):
    """An atomic transaction that reads its starting snapshot plus its own writes.

    Writes return the new rows as stored. Different tables may be written from different threads.
    A run's ``number`` is greater than that of every run whose changes are visible to it.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        label: str,
        latest: int,
        base: dict[str, TableSnapshot],
    ):
        super().__init__(warehouse.root, warehouse.opening, warehouse.buckets)
        self.label = label
        self.number = latest + 1
        self.base = base
        self.started_at = datetime.now(timezone.utc)
        self.used: set[str] = set()
        self.changed: dict[str, TableSnapshot] = {}
        self._watches: dict[str, Callable[[DataFrame], DataFrame]] = {}

    def rewrite(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite the whole table with ``df``."""
        self.used.add(table)
        self.changed[table] = self._write(table, df, None)
        return self.read(table)

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to the table."""
        return self._change(table, df, lambda _: None)

    def replace(
        self, table: str, df: DataFrame, keys_df: DataFrame | None
    ) -> DataFrame:
        """Delete the rows that match ``keys_df`` (all rows if it is None) and insert ``df``.

        Key matching is null-safe. If the table has a ``client_id``, ``keys_df`` must include it.
        """
        if keys_df is None:
            return self.rewrite(table, df)
        return self._change(table, df, lambda _: keys_df)

    def upsert(self, table: str, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Upsert ``df`` into the table on ``key_cols``, evaluating ``df`` only once."""
        return self._change(table, df, lambda written_df: written_df.select(*key_cols))

    def delete(self, table: str, keys_df: DataFrame | None) -> None:
        """Delete the rows that match ``keys_df`` (all rows if None). No-op for a missing table."""
        if self.has(table):
            self.replace(table, self.read(table, near=keys_df).limit(0), keys_df)

    def delete_where(self, table: str, condition: str) -> DataFrame:
        """Delete the rows that match ``condition`` and return their distinct ``client_id`` values.

        Only those clients' buckets are rewritten. No join is needed, however many rows are deleted.
        """
        df = self.read(table)
        clients_df = checkpoint(df.where(condition).select("client_id").distinct())
        if not clients_df.isEmpty():
            self._change(table, df.limit(0), lambda _: clients_df, condition)
        return clients_df

    def watch(self, table: str, /, **aggregates: str) -> Observation:
        """Observe aggregates over the new rows of the table's next write, without an extra pass.

        The metrics are collected in the write tasks, which Spark counts once even if retried.
        """
        observation = Observation()
        self._watches[table] = lambda df: observe(df, observation, aggregates)
        return observation

    def stamped(self, df: DataFrame, column: str = "computed_at") -> DataFrame:
        """Add a column with the run's start time in UTC."""
        return with_columns(
            df, **{column: f"TIMESTAMP_NTZ '{self.started_at:%Y-%m-%d %H:%M:%S}'"}
        )

    def _stored(self, table: str) -> TableSnapshot | None:
        self.used.add(table)
        return self.changed.get(table) or self.base.get(table)

    def _write(
        self, table: str, df: DataFrame, previous: TableSnapshot | None
    ) -> TableSnapshot:
        buckets = (
            previous.buckets
            if previous
            else partitioned.choose_bucket_count(table, df, self.buckets)
        )
        layout = TableSnapshot(table, self.number, df.schema.jsonValue(), buckets, {})
        return partitioned.write(self.root, layout, df, self._watches.pop(table, None))

    def _change(
        self,
        table: str,
        df: DataFrame,
        get_keys: Callable[[DataFrame], DataFrame | None],
        condition: str | None = None,
    ) -> DataFrame:
        previous = self._stored(table)
        snapshot = self._write(table, df, previous)
        written_df = partitioned.read_partitions(self.root, snapshot)
        if self.has(table):
            existing = previous or self.opening[table]
            snapshot = partitioned.carry_over_unmatched_rows(
                self.root, snapshot, existing, get_keys(written_df), condition
            )
        self.changed[table] = snapshot
        return written_df
