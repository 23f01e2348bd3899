"""Delete part of a client's data: individual employees, or punches past their retention period.

Unlike purging a whole client, a partial delete affects the remaining rows: the company calendar
depends on the share of employees present, and fraud scores depend on peers. The same run therefore
rebuilds the derived tables of each affected client, using the generation that last scored it. The
result is the same as if the deleted punches had never been loaded.

As with a purge, the underlying data files remain until they are removed separately.
"""

from datetime import date

from pyspark.sql import DataFrame

from shiftsignal.functions.frames import aggregate, with_columns
from shiftsignal.functions.joins import hash_join, lookup_join
from shiftsignal.operators.employees import get_distinct_clients
from shiftsignal.plans import purge, rescore
from shiftsignal.schemas import CLIENT_KEY, EMPLOYEE_KEY
from shiftsignal.sources import file_sink
from shiftsignal.sources.scratch import checkpoint
from shiftsignal.sources.warehouse import Run, Warehouse

# Tables that identify employees and are not overwritten by a rebuild.
PERSONAL_DATA_TABLES = (
    *("attendance", file_sink.ARCHIVE_TABLE, "live_sessions"),
    *("employees", "absence", "emp_outcomes"),
    *purge.PUBLISHED_TABLES,
)

# Rejected lines are prefixed with the client id, except malformed ones, which are stored verbatim.
_LINE_AFTER_CLIENT_ID = (
    "if(reason = 'Malformed line', raw_line, substr(raw_line, length(client_id) + 1))"
)
_REJECTED_EMP_ID = f"trim(BOTH ' \"' FROM split_part({_LINE_AFTER_CLIENT_ID}, ',', 2))"


def erase_employees(warehouse: Warehouse, employees: DataFrame) -> None:
    """Delete the employees matching ``client_id`` and ``emp_id``, and rescore their clients.

    Ids must match exactly; duplicate, unknown and null ids are ignored. Rejected rows are deleted
    if their second field is the employee's id. Pending staged batches are not modified, and a later
    load containing the employee's punches restores them. If punch streams are running, follow up
    with a ``hand_over`` of ``live_sessions`` to clear their state.
    """
    keys = checkpoint(employees.select(*EMPLOYEE_KEY).dropna().distinct())
    key_count = keys.count()

    def erase(run: Run) -> None:
        purge.delete_rows(run, keys, PERSONAL_DATA_TABLES)
        if run.has("attendance_rejects"):
            rejects = with_columns(
                run.read("attendance_rejects", near=keys), emp_id=_REJECTED_EMP_ID
            )
            matched_rejects = lookup_join(
                rejects,
                keys,
                EMPLOYEE_KEY,
                "semi",
                spread_by="raw_line",
                lookup_rows=key_count,
            )
            reject_keys = checkpoint(
                matched_rejects.select("client_id", "raw_line").distinct()
            )
            run.delete("attendance_rejects", reject_keys)
        _rescore_clients(run, get_distinct_clients(keys))

    if key_count:
        warehouse.transact("erase", erase)


def expire_punches(warehouse: Warehouse, cutoff_date: date) -> None:
    """Delete stored and ingested punches dated before ``cutoff_date``, and rescore their clients.

    Clients with no expired punches are unchanged, and those with only expired punches end up empty.
    Rejects, live tables and published outputs such as historical scores are retained.
    """
    expired_filter = f"event_date < DATE '{cutoff_date.isoformat()}'"

    def expire(run: Run) -> None:
        file_sink.archive(run)
        if run.has(file_sink.ARCHIVE_TABLE):
            run.delete_where(
                file_sink.ARCHIVE_TABLE, f"reason IS NULL AND {expired_filter}"
            )
        _rescore_clients(
            run, get_distinct_clients(run.delete_where("attendance", expired_filter))
        )

    warehouse.transact("expire", expire)


def _rescore_clients(run: Run, clients: DataFrame) -> None:
    """Rebuild the clients' derived tables, if any exist.

    Clients with workload scores use the first generation; all others use the second.
    """
    if not run.has("sessions"):
        return
    flagged_clients = with_columns(clients, by_workload="false")
    if run.has("burnout_report"):
        reports = run.read("burnout_report", near=clients)
        workload_flags = aggregate(
            reports, CLIENT_KEY, by_workload="bool_or(risk_type = 'workload')"
        )
        flagged_clients = hash_join(clients, workload_flags, CLIENT_KEY, "left")
    rescore.rebuild_clients(
        run, with_columns(flagged_clients, generation="if(by_workload, 'v1', 'v2')")
    )
