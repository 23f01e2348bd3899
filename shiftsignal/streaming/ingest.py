"""Streaming ingestion of staged rows and processing of load requests."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shiftsignal.functions.frames import aggregate, with_columns, project
from shiftsignal.functions.joins import hash_join, lookup_join
from shiftsignal.operators import punches
from shiftsignal.operators.requests import get_batch_date_hints
from shiftsignal.plans import loads
from shiftsignal.plans.workforce import Workforce
from shiftsignal.schemas import BATCH_KEY
from shiftsignal.sources import file_sink
from shiftsignal.sources.tables import create_empty_table
from shiftsignal.sources.warehouse import Run, Warehouse
from shiftsignal.streaming import runner


def ingest_staged_rows(
    warehouse: Warehouse, staged: DataFrame, calls: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append each staged row to ``ingested_punches`` or ``ingested_rejects``.

    Ingestion is append-only and includes rows with no load request. The static ``calls`` DataFrame
    only supplies the date format of each batch.

    The two tables are partitions of one Parquet sink, so each row is parsed once, both tables are
    committed together, and Spark's file sink log excludes the files of a replayed micro-batch.
    """
    validated_df = _validate_staged_rows(staged, calls, calls.count())
    writer = validated_df.writeStream.format("parquet").option(
        "path", warehouse.root / file_sink.SINK_DIR
    )
    return runner.start(
        warehouse, "staged-rows", writer.partitionBy(file_sink.PARTITION_COLUMN), every
    )


def archive_ingested_rows(warehouse: Warehouse) -> int:
    """Compact the sink's small files into client buckets and return the number of files archived.

    This is transparent to readers and safe to run while the stream is active.
    """
    return warehouse.transact("archive-sink", file_sink.archive)


def ingested_punches(warehouse: Warehouse) -> DataFrame:
    """Return the punches accepted so far by ``ingest_staged_rows``, with their batch IDs."""
    return punches.accepted_punches(
        _read_ingested_rows(warehouse, "accepted"), "batch_id"
    )


def ingested_rejects(warehouse: Warehouse) -> DataFrame:
    """Return the rows rejected so far, with the rejection reason and a UTC timestamp."""
    return punches.rejected_rows(
        _read_ingested_rows(warehouse, "rejected"), "created_at"
    )


def _validate_staged_rows(
    staged: DataFrame, calls: DataFrame, call_count: int
) -> DataFrame:
    raw_df = punches.staged_as_raw(staged)
    hints_df = get_batch_date_hints(calls)
    joined_df = lookup_join(
        raw_df, hints_df, BATCH_KEY, "left", spread_by="row_no", lookup_rows=call_count
    )
    return with_columns(
        punches.judge_rows(
            with_columns(joined_df, request_id="bigint(NULL)", entry_point="'v2'")
        ),
        created_at="timestampadd(SECOND, unix_seconds(now()), TIMESTAMP_NTZ '1970-01-01')",
        outcome="if(reason IS NULL, 'accepted', 'rejected')",
    )


def _read_ingested_rows(warehouse: Warehouse, outcome: str) -> DataFrame:
    spark = warehouse.spark
    empty_df = _validate_staged_rows(
        create_empty_table(spark, "attendance_staging"),
        create_empty_table(spark, "load_requests"),
        0,
    )
    return file_sink.read(warehouse, empty_df.schema, outcome)


def summarize_batches(warehouse: Warehouse) -> DataFrame:
    """Return per-batch statistics for the rows processed so far by ``ingest_staged_rows``."""
    loaded_df = aggregate(
        ingested_punches(warehouse),
        BATCH_KEY,
        loaded_rows="count(*)",
        employees="count(DISTINCT emp_id)",
        date_min="min(event_date)",
        date_max="max(event_date)",
    )
    rejected_df = aggregate(
        ingested_rejects(warehouse),
        BATCH_KEY,
        rejected_rows="count(*)",
        bad_dates="count_if(reason = 'Unparseable date')",
        bad_times="count_if(reason = 'Unparseable time')",
    )
    count_cols = ("loaded_rows", "rejected_rows", "bad_dates", "bad_times", "employees")
    return project(
        hash_join(loaded_df, rejected_df, BATCH_KEY, "full"),
        *BATCH_KEY,
        *(f"coalesce({name}, 0) AS {name}" for name in count_cols),
        "date_min",
        "date_max",
    )


def serve_load_calls(
    warehouse: Warehouse, calls: DataFrame, lines: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Replace each calling client's punches, sessions and company calendar, all in one run.

    The load log makes a repeated micro-batch harmless, and consumed batches stay out of staging.
    The slower reports are left to the next ``finish_loads``.
    """

    def rebuild_derived_tables(
        run: Run, workforce: Workforce, clients_df: DataFrame
    ) -> None:
        workforce.rank_doors()
        workforce.use_sessions(run.replace("sessions", workforce.sessions, clients_df))
        run.replace("org_calendar", run.stamped(workforce.calendar), clients_df)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        loads.ingest(warehouse, batch_df, lines, also=rebuild_derived_tables)

    return runner.start(
        warehouse, "load-calls", calls.writeStream.foreachBatch(process_batch), every
    )
