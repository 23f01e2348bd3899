"""Rebuild the derived tables of one, some or all clients from their punches.

Both generations write the same session, calendar and three report tables, so a client can switch
between them. The first generation writes workload scores to the burnout report and integrity scores
to the fraud report. Throughout this module, ``clients`` lists the clients whose stored rows are
replaced, even if there are no new rows for them; None means all clients.
"""

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from shiftsignal.functions.frames import aggregate, project, union_all
from shiftsignal.operators import (
    checks,
    employees,
    fraud,
    periods,
    scoring,
    window_scores,
    windows,
)
from shiftsignal.operators.day_sets import compute_daily_headcounts, day_sets
from shiftsignal.operators.interventions import Playbook
from shiftsignal.operators.settings import Settings
from shiftsignal.plans.guards import Guard
from shiftsignal.plans.parallel import parallel_actions
from shiftsignal.plans.workforce import Workforce, of_clients
from shiftsignal.schemas import CLIENT_KEY, EMPLOYEE_KEY, WINDOW_BOUND_COLUMNS
from shiftsignal.sources.scratch import checkpoint
from shiftsignal.sources.warehouse import (
    WarehouseReader,
    Run,
    Warehouse,
    build_client_keys,
)

log = logging.getLogger(__name__)

REPORT_TABLES = {
    "flight": "flight_report",
    "burnout": "burnout_report",
    "fraud": "fraud_report",
}
SCORE_TABLES = (
    "window_metrics",
    "period_metrics",
    "fraud_metrics",
    *REPORT_TABLES.values(),
)
CALENDAR_TABLES = ("employee_calendar", "dept_calendar", "org_calendar")
DERIVED_TABLES = ("sessions", *CALENDAR_TABLES, *SCORE_TABLES)

NamedTables = Iterable[tuple[str, DataFrame]]

Generation = Callable[[Workforce, Run], NamedTables]
"""Lazily yields a subset of ``SCORE_TABLES``, so one can be written while the next is prepared."""


def first_generation(workforce: Workforce, run: Run) -> NamedTables:
    """Yield presence-adjusted window metrics and three reports with suggested interventions."""
    settings = workforce.settings
    playbook = Playbook(run.read("interventions"), run.read("risk_interventions"))
    enriched_metrics = employees.with_latest_attributes(
        workforce.window_metrics, workforce.profiles
    )
    metrics = windows.adjust_presence(checkpoint(enriched_metrics))
    yield "window_metrics", windows.to_storage_schema(metrics)
    yield "flight_report", playbook.report(workforce.flight_scores(metrics))
    yield "burnout_report", playbook.report(
        window_scores.compute_workload_scores(metrics, settings)
    )
    yield "fraud_report", playbook.report(
        window_scores.compute_integrity_scores(metrics, settings)
    )


def second_generation(workforce: Workforce, _: Run) -> NamedTables:
    """Yield period metrics, window metrics derived from them, fraud metrics and three reports."""
    metrics = workforce.model_inputs
    window_metrics = windows.adjust_presence(windows.from_period_metrics(metrics))
    yield "period_metrics", project(
        metrics, *EMPLOYEE_KEY, *WINDOW_BOUND_COLUMNS, *periods.MEASURES
    )
    yield "window_metrics", windows.to_storage_schema(window_metrics)
    yield "flight_report", scoring.select_report_columns(workforce.flight_risk)
    yield "burnout_report", scoring.select_report_columns(workforce.burnout_risk)
    yield from build_fraud_tables(workforce.fraud_risk)


def build_fraud_tables(scores: DataFrame) -> NamedTables:
    """Yield the fraud metrics and the fraud report, computing the peer comparison only once."""
    scores = checkpoint(scores)
    yield "fraud_metrics", fraud.select_fraud_metrics(scores)
    yield "fraud_report", scoring.select_report_columns(scores)


GENERATIONS: dict[str, Generation] = {"v1": first_generation, "v2": second_generation}


def rescore(
    warehouse: Warehouse,
    generation: str = "v2",
    client_ids: Sequence[str] | None = None,
) -> None:
    """Rebuild every derived table from the stored punches, for the given clients or for all."""
    if client_ids is not None and not (
        client_ids and all(client_id.strip(" ") for client_id in client_ids)
    ):
        raise ValueError("Name at least one client, and no blank one.")

    def rebuild(run: Run) -> None:
        if client_ids is None:
            punches, clients = run.read("attendance"), None
        else:
            punches = run.read_clients("attendance", client_ids)
            clients = build_client_keys(run.spark, client_ids)
        rebuild_derived_tables(
            run, load_workforce(run, punches), clients, GENERATIONS[generation]
        )

    warehouse.transact(f"rescore-{generation}", rebuild)


def rebuild_clients(run: Run, clients: DataFrame) -> int:
    """Rebuild each client from its stored punches using its ``generation``; return their count."""
    clients = checkpoint(clients.select("client_id", "generation"))
    generation_counts = aggregate(clients, ["generation"], clients="count(*)").collect()
    if not generation_counts:
        return 0

    client_count = sum(row.clients for row in generation_counts)
    if len(generation_counts) == 1:
        score = GENERATIONS[generation_counts[0].generation]
    else:
        score = partial(
            _score_by_generation, clients=clients, client_count=client_count
        )
    punches = of_clients(run.read("attendance", near=clients), clients, client_count)
    rebuild_derived_tables(
        run, load_workforce(run, punches), clients.select("client_id"), score
    )
    return client_count


def _score_by_generation(
    workforce: Workforce, run: Run, clients: DataFrame, client_count: int
) -> NamedTables:
    """Score each client using its own ``generation``, and union the results per table."""
    futures = []
    with parallel_actions(run.spark) as submit:
        for generation, score in GENERATIONS.items():
            workforce_subset = workforce.only(
                clients.where(f"generation = '{generation}'"), client_count
            )
            futures.append(submit(dict, score(workforce_subset, run)))
    for table in SCORE_TABLES:
        yield table, union_all(
            future.result()[table] for future in futures if table in future.result()
        )


def load_workforce(
    reader: WarehouseReader, punches: DataFrame | None = None
) -> Workforce:
    """Build a ``Workforce`` from ``punches`` (default: all) and the stored settings and roster."""
    punches = reader.read("attendance") if punches is None else punches
    return Workforce(
        punches, Settings(reader.read("risk_config")), reader.read("employees")
    )


def rebuild_derived_tables(
    run: Run, workforce: Workforce, clients: DataFrame | None, score: Generation
) -> None:
    """Write the ``DERIVED_TABLES``, running cross-table consistency checks as they are written.

    Tables that this generation does not produce are cleared, so that no stale rows remain.
    """
    guard = Guard(run)
    with parallel_actions(run.spark) as submit:
        submit(workforce.settings.prepare)
        submit(_materialize_profiles, workforce)
        workforce.rank_doors()
        workforce.use_sessions(run.replace("sessions", workforce.sessions, clients))
    workforce.day_sets = checkpoint(day_sets(workforce.sessions))
    workforce.presence = compute_daily_headcounts(
        workforce.day_sets, CLIENT_KEY, "present_emp"
    )
    workforce.packed_calendars = checkpoint(workforce.packed_calendars)
    with parallel_actions(run.spark) as submit:
        calendars_future = submit(
            store_tables, run, _build_calendar_tables(workforce), clients
        )
        written_tables = store_tables(run, score(workforce, run), clients)
        for table in set(SCORE_TABLES) - written_tables.keys():
            submit(run.delete, table, clients)
        submit(guard.conclude, "sessions", *calendars_future.result(), *written_tables)
        expected_clients = workforce.spans if clients is None else clients
        warn_about_missing_clients(
            expected_clients,
            {table: written_tables[table] for table in REPORT_TABLES.values()},
        )


def _materialize_profiles(workforce: Workforce) -> None:
    workforce.postings = checkpoint(workforce.postings)
    workforce.settle_profiles()


def _build_calendar_tables(workforce: Workforce) -> NamedTables:
    yield "employee_calendar", workforce.employee_calendar
    yield "dept_calendar", workforce.dept_calendar
    yield "org_calendar", workforce.calendar


def store_tables(
    run: Run, tables: NamedTables, clients: DataFrame | None
) -> dict[str, DataFrame]:
    """Replace the clients' rows in several tables concurrently, adding the run timestamp."""
    with parallel_actions(run.spark) as submit:
        futures = {
            table: submit(run.replace, table, run.stamped(df), clients)
            for table, df in tables
        }
    return {table: future.result() for table, future in futures.items()}


def warn_about_missing_clients(
    clients: DataFrame, reports: Mapping[str, DataFrame]
) -> None:
    """Log how many clients are missing from each report; ``check_stage_outputs`` lists them all."""
    missing_clients = checks.find_missing_clients(clients, reports)
    missing_counts = aggregate(
        missing_clients, ["table_name"], clients="count(*)", example="min(client_id)"
    )
    for row in missing_counts.collect():
        log.warning(
            "%d client(s) got no rows in %s, for example %r.",
            row.clients,
            row.table_name,
            row.example,
        )


def update_adjusted_presence(warehouse: Warehouse) -> None:
    """Restate presence in the stored window metrics, leaving all other columns as they are."""
    with warehouse.run("adjust-presence") as run:
        run.rewrite(
            "window_metrics", windows.adjust_presence(run.read("window_metrics"))
        )
