"""Command-line interface: ``python -m shiftsignal <command> ...``."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shiftsignal.functions.frames import create_literal_df
from shiftsignal.functions.text import literal
from shiftsignal.learning import classifiers
from shiftsignal.learning.outcomes import OUTCOMES, with_label
from shiftsignal.operators.dashboards import FILTER_COLUMNS
from shiftsignal.operators.settings import Settings
from shiftsignal.plans import (
    absences,
    client_calls,
    configure,
    dashboard,
    erasure,
    history,
    loads,
    purge,
    rescore,
)
from shiftsignal.queries.catalog import discover_queries
from shiftsignal.queries.common import load_tables
from shiftsignal.schemas import EMPLOYEE_KEY
from shiftsignal.session import build_session
from shiftsignal.sources import file_sink
from shiftsignal.sources.warehouse import Warehouse, build_client_keys
from shiftsignal.streaming import handover, ingest, punches
from shiftsignal.streaming.runner import read_arrivals

Options = argparse.Namespace

_REPORT_BUILDERS = {
    "sessions": client_calls.sessions_report,
    "windows": client_calls.windows_report,
    "flight-listing": client_calls.flight_listing,
}

# Readers for the tables written through Spark's built-in streaming file sink.
_SINK_READERS = {
    "ingested_punches": ingest.ingested_punches,
    "ingested_rejects": ingest.ingested_rejects,
}

# Tables from which commands can delete personal data.
_ERASABLE_TABLES = sorted(
    {*purge.PURGED_TABLES, *erasure.PERSONAL_DATA_TABLES, "live_calendar"}
)

# Maps each stream to the table whose rows arrive in its landing directory.
_STREAM_INPUTS = {
    "staged-rows": "attendance_staging",
    "load-calls": "load_requests",
    "sessions": "attendance",
    "calendar": "attendance",
}


def _seed_defaults(warehouse: Warehouse, _: Options) -> None:
    """Seed the warehouse with the default settings and interventions."""
    configure.seed(warehouse)


def _configure(warehouse: Warehouse, options: Options) -> DataFrame:
    """Upsert client-specific or global settings."""
    merged_df = configure.set_values(warehouse, dict(options.values), options.client)
    return merged_df.where("action != 'kept'")


def _load(warehouse: Warehouse, options: Options) -> DataFrame:
    """Replace one client's data with a plain CSV file or a staged batch, and score it."""
    load_kwargs = {
        "has_header": options.has_header,
        "date_hint": options.date_hint,
        "overrides": dict(options.set),
    }
    if options.generation == "v1":
        return client_calls.load_client_file(
            warehouse, options.client, options.csv, **load_kwargs
        )
    return client_calls.load_client_data(
        warehouse, options.client, options.csv, options.batch, **load_kwargs
    )


def _upload(warehouse: Warehouse, options: Options) -> DataFrame:
    """Stage a CSV file with quoted fields, then load and score it."""
    return client_calls.upload_client_file(
        warehouse, options.client, options.csv, options.has_header, options.date_hint
    )


def _process_load_requests(warehouse: Warehouse, _: Options) -> DataFrame:
    """Process all pending rows in load_requests, and resume any interrupted loads."""
    loads.run_loads(
        warehouse, warehouse.read("load_requests"), warehouse.read("csv_lines")
    )
    return loads.load_summary(
        warehouse, "loaded_rows", "rejected_rows", "date_min", "date_max"
    )


def _rescore(warehouse: Warehouse, options: Options) -> None:
    """Rebuild sessions, calendars, metrics and reports from the stored punches."""
    rescore.rescore(warehouse, options.generation, options.clients or None)


def _purge(warehouse: Warehouse, options: Options) -> None:
    """Delete the clients' punches and all derived data, and print the unused paths."""
    client_keys_df = build_client_keys(warehouse.spark, options.clients)
    if options.landing:
        handover.purge_live_clients(warehouse, client_keys_df, options.landing)
    else:
        purge.purge_clients(warehouse, client_keys_df)
    _print_unused_paths(warehouse)


def _erase(warehouse: Warehouse, options: Options) -> None:
    """Delete the given employees of a client, rescore the rest, and print the unused paths."""
    client_id = literal(options.client)
    keys = (
        {"client_id": client_id, "emp_id": literal(emp_id)}
        for emp_id in options.employees
    )
    erasure.erase_employees(warehouse, create_literal_df(warehouse.spark, keys))
    _print_unused_paths(warehouse)


def _expire(warehouse: Warehouse, options: Options) -> None:
    """Delete punches before a date, rescore the affected clients, and print the unused paths."""
    erasure.expire_punches(warehouse, options.before)
    _print_unused_paths(warehouse)


def _archive_staged_rows(warehouse: Warehouse, _: Options) -> None:
    """Archive the staged-row stream's output files into a table, and print the unused paths."""
    ingest.archive_ingested_rows(warehouse)
    _print_unused_paths(warehouse, [file_sink.ARCHIVE_TABLE])


def _print_unused_paths(
    warehouse: Warehouse, tables: Sequence[str] = _ERASABLE_TABLES
) -> None:
    folders = (folder for table in tables for folder in warehouse.unused_folders(table))
    for path in (*folders, *file_sink.list_removable_files(warehouse)):
        print(path)


def _report(warehouse: Warehouse, options: Options) -> DataFrame:
    """Read one client's stored report."""
    if options.report in _REPORT_BUILDERS:
        return _REPORT_BUILDERS[options.report](warehouse, options.client)
    return client_calls.read_risk_report(warehouse, options.client, options.report)


def _history(warehouse: Warehouse, options: Options) -> DataFrame:
    """Backfill monthly scores, and list new alerts."""
    return history.update_history(warehouse, options.months)


def _publish_dashboard(warehouse: Warehouse, _: Options) -> None:
    """Score the stored punches with all three models, and publish the scores and their trends."""
    dashboard.publish_dashboard(warehouse)


def _dashboard(warehouse: Warehouse, options: Options) -> DataFrame:
    """List the published dashboard; each filter takes one or more values to match exactly."""
    filters = {
        name: getattr(options, name)
        for name in FILTER_COLUMNS
        if getattr(options, name)
    }
    return dashboard.list_dashboard(warehouse, **filters).orderBy(
        "client_id", "model", "list_rank"
    )


def _infer_absences(warehouse: Warehouse, _: Options) -> DataFrame:
    """Infer and store absences, and list every run's agreement with the recorded leave."""
    absences.detect_absences(warehouse)
    return warehouse.read("absence_quality")


def _train(warehouse: Warehouse, options: Options) -> DataFrame:
    """Train and save a model on emp_outcomes, and list the holdout metrics of all training runs."""
    scores_df = rescore.load_workforce(warehouse).risks[options.model]
    labelled_df = with_label(
        scores_df, warehouse.read("emp_outcomes"), OUTCOMES[options.model]
    )
    classifiers.train(warehouse, options.model, labelled_df)
    return warehouse.read("model_quality")


def _predict(warehouse: Warehouse, options: Options) -> DataFrame:
    """Apply the saved model to the stored punches, without retraining."""
    model = classifiers.load_model(warehouse, options.model)
    scores_df = rescore.load_workforce(warehouse).risks[options.model]
    return classifiers.predict(model, scores_df).select(
        *EMPLOYEE_KEY, "risk_score", "probability"
    )


def _stream(warehouse: Warehouse, options: Options) -> None:
    """Run a streaming query over the Parquet files in a landing directory."""
    if _STREAM_INPUTS[options.stream] == "attendance":
        stream_df = handover.read_punches(warehouse, options.folder)
    else:
        stream_df = read_arrivals(
            warehouse.spark, _STREAM_INPUTS[options.stream], options.folder
        )
    start_query, *static_inputs = {
        "staged-rows": (ingest.ingest_staged_rows, warehouse.read("load_requests")),
        "load-calls": (ingest.serve_load_calls, warehouse.read("csv_lines")),
        "sessions": (punches.keep_sessions_current,),
        "calendar": (
            punches.keep_calendar_current,
            Settings(warehouse.read("risk_config")),
        ),
    }[options.stream]
    start_query(
        warehouse, stream_df, *static_inputs, every=options.every
    ).awaitTermination()


def _bootstrap_streams(warehouse: Warehouse, options: Options) -> None:
    """Bootstrap the punch streams from stored sessions, using a new landing directory."""
    handover.hand_over(warehouse, options.landing, options.table)


def _read_table(warehouse: Warehouse, options: Options) -> DataFrame:
    """Read the current rows of a stored table."""
    if options.name in _SINK_READERS:
        return _SINK_READERS[options.name](warehouse)
    return warehouse.read(options.name)


def _compact(warehouse: Warehouse, options: Options) -> None:
    """Compact a table with a full rewrite, and print the unused directories."""
    warehouse.compact(options.name)
    for folder in warehouse.unused_folders(options.name):
        print(folder)


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not KEY=VALUE")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "shiftsignal", description="Analytics on badge punches."
    )
    parser.add_argument("--tables", help="folder of input tables; it is only read")
    parser.add_argument("--warehouse", help="folder that the jobs write to")
    parser.add_argument("--output", help="write the result to this new Parquet folder")
    parser.add_argument(
        "--show", type=int, default=20, help="otherwise, print this many rows"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        return subparser

    subparsers.add_parser("queries", help="List the ready-made queries.")
    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query on the input tables."
    )
    query_parser.add_argument("name", choices=discover_queries(), metavar="name")

    add_command("seed", _seed_defaults)
    configure_parser = add_command("configure", _configure)
    configure_parser.add_argument(
        "values", nargs="+", type=_parse_setting, metavar="KEY=VALUE"
    )
    configure_parser.add_argument("--client")

    load_parser = add_command("load", _load)
    upload_parser = add_command("upload", _upload)
    for command_parser in (load_parser, upload_parser):
        command_parser.add_argument("client")
        command_parser.add_argument(
            "--no-header", dest="has_header", action="store_false"
        )
        command_parser.add_argument("--date-hint", default="auto")
    upload_parser.add_argument("--csv", required=True)
    source_group = load_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--csv")
    source_group.add_argument("--batch")
    load_parser.add_argument(
        "--set", action="append", default=[], type=_parse_setting, metavar="KEY=VALUE"
    )
    add_command("run-loads", _process_load_requests)

    rescore_parser = add_command("rescore", _rescore)
    rescore_parser.add_argument(
        "clients", nargs="*", help="all clients if none is named"
    )
    for scoring_parser in (load_parser, rescore_parser):
        scoring_parser.add_argument(
            "--generation", choices=rescore.GENERATIONS, default="v2"
        )
    purge_parser = add_command("purge", _purge)
    purge_parser.add_argument("clients", nargs="+")
    purge_parser.add_argument(
        "--landing", help="also purge the punch streams; their new folder"
    )
    erase_parser = add_command("erase", _erase)
    erase_parser.add_argument("client")
    erase_parser.add_argument("employees", nargs="+")
    add_command("expire", _expire).add_argument(
        "before", type=date.fromisoformat, help="yyyy-mm-dd"
    )
    report_parser = add_command("report", _report)
    report_parser.add_argument(
        "report", choices=[*rescore.REPORT_TABLES, *_REPORT_BUILDERS]
    )
    report_parser.add_argument("client")
    add_command("history", _history).add_argument("--months", type=int, default=6)
    add_command("publish-dashboard", _publish_dashboard)
    dashboard_parser = add_command("dashboard", _dashboard)
    for name in FILTER_COLUMNS:
        dashboard_parser.add_argument(
            f"--{name.replace('_', '-')}", nargs="+", metavar="TEXT"
        )
    add_command("absences", _infer_absences)
    add_command("train", _train).add_argument("model", choices=OUTCOMES)
    add_command("predict", _predict).add_argument("model", choices=OUTCOMES)

    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("stream", choices=_STREAM_INPUTS)
    stream_parser.add_argument("folder")
    stream_parser.add_argument(
        "--every", help='keep running, e.g. "1 minute"; else stop when caught up'
    )
    handover_parser = add_command("hand-over", _bootstrap_streams)
    handover_parser.add_argument("landing")
    handover_parser.add_argument(
        "--table", choices=["sessions", "live_sessions"], default="sessions"
    )
    add_command("archive", _archive_staged_rows)
    add_command("table", _read_table).add_argument("name")
    add_command("compact", _compact).add_argument("name")
    return parser


def _run_command(spark: SparkSession, options: Options) -> DataFrame | None:
    if options.command == "query":
        return discover_queries()[options.name](spark, options.tables)
    initial_tables = (
        load_tables(spark, options.tables).present() if options.tables else None
    )
    return options.handler(Warehouse(spark, options.warehouse, initial_tables), options)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the requested command."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "queries":
        for name, query in sorted(discover_queries().items()):
            print(f"{name}: {query.__doc__}")
        return
    required_option = "tables" if options.command == "query" else "warehouse"
    if not getattr(options, required_option):
        parser.error(f"{options.command} needs --{required_option}")

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("shiftsignal").setLevel(logging.INFO)
    try:
        result_df = _run_command(build_session(), options)
    except client_calls.LoadRejectedError as exc:
        parser.exit(1, f"The load was refused: {exc}\n")
    if result_df is not None and options.output:
        result_df.write.parquet(options.output)
    elif result_df is not None:
        result_df.show(options.show, truncate=False)
