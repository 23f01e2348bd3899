"""Delete client data from the stored tables."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from shiftsignal.functions.frames import aggregate, union_all
from shiftsignal.functions.text import literal
from shiftsignal.plans.parallel import parallel_actions
from shiftsignal.plans.rescore import DERIVED_TABLES
from shiftsignal.schemas import CLIENT_KEY
from shiftsignal.sources import file_sink
from shiftsignal.sources.scratch import checkpoint
from shiftsignal.sources.warehouse import WarehouseReader, Run, Warehouse

# Employee-level tables published by jobs other than a rebuild.
PUBLISHED_TABLES = (
    *("risk_history", "risk_alerts", "risk_dashboard", "fraud_findings"),
    *("absence_spells", "absence_days"),
)

# Tables holding a client's employee data. Settings, the roster, pending batches and the load log
# are excluded, so that the client can be reloaded and no request is processed twice.
PURGED_TABLES = (
    *("attendance", "attendance_rejects", file_sink.ARCHIVE_TABLE),
    *DERIVED_TABLES,
    *PUBLISHED_TABLES,
)


def purge_clients(
    warehouse: Warehouse, clients: DataFrame, tables: Collection[str] = PURGED_TABLES
) -> None:
    """Delete the rows with the given ``client_id`` values from all ``tables`` in one transaction.

    Only the clients' buckets are rewritten. The old data files remain until they are removed
    separately; ``Warehouse.unused_folders`` lists them. If punch streams are also running, use
    ``streaming.handover.purge_live_clients``.
    """
    keys = checkpoint(clients.select("client_id").distinct())
    warehouse.transact("purge", lambda run: delete_rows(run, keys, tables))


def delete_rows(
    run: Run, keys: DataFrame, tables: Collection[str] = PURGED_TABLES
) -> None:
    """Delete the rows that match ``keys`` from several tables, within an existing run.

    Rows already ingested by the staged-row stream are archived first, so they can be deleted too.
    """
    if file_sink.ARCHIVE_TABLE in tables:
        file_sink.archive(run)
    with parallel_actions(run.spark) as submit:
        for table in tables:
            submit(run.delete, table, keys)


def count_stored_rows(
    reader: WarehouseReader, tables: Collection[str] = PURGED_TABLES
) -> DataFrame:
    """Count rows per client and table, for ``attendance`` and each of ``tables`` that exists."""
    tables_to_count = dict.fromkeys(["attendance", *filter(reader.has, tables)])
    return union_all(
        aggregate(
            reader.read(table),
            CLIENT_KEY,
            table_name=literal(table),
            stored_rows="count(*)",
        )
        for table in tables_to_count
    )
