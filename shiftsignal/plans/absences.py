"""Store inferred absences and evaluate them against filed leave."""

import logging

from pyspark.sql import DataFrame

from shiftsignal.operators import absences, leave
from shiftsignal.plans.rescore import load_workforce
from shiftsignal.plans.workforce import Workforce
from shiftsignal.sources.scratch import checkpoint, materialize
from shiftsignal.sources.warehouse import Run, Warehouse

log = logging.getLogger(__name__)


def detect_absences(
    warehouse: Warehouse,
    workforce: Workforce | None = None,
    filed_leave: DataFrame | None = None,
) -> DataFrame:
    """Replace the clients' ``absence_spells`` and ``absence_days``, and return the spells.

    The ``filed_leave`` ranges affect neither table. They are only used to compute recall and
    precision, which are logged and appended to ``absence_quality``. Both inputs default to the
    stored data; in that case the tables are fully overwritten, and the job retries if it conflicts
    with a concurrent load or purge.
    """

    def detect(run: Run) -> DataFrame:
        target_workforce = workforce or load_workforce(run)
        target_workforce.day_sets = checkpoint(target_workforce.day_sets)
        spells = materialize(target_workforce.absence_spells)
        clients = target_workforce.clients.select("client_id") if workforce else None
        stored_spells = run.replace(
            "absence_spells", run.stamped(spells.drop("missed")), clients
        )
        absence_days = run.replace(
            "absence_days", run.stamped(absences.absence_days(spells)), clients
        )
        leave_ranges = run.read("absence") if filed_leave is None else filed_leave
        quality = absences.evaluate_against_filed_leave(
            absence_days,
            leave.explode_leave_days(leave_ranges, target_workforce.clients),
        )
        quality_row = run.append("absence_quality", run.stamped(quality)).first()
        log.info(
            "Against filed leave: recall %s, precision %s.",
            quality_row.recall,
            quality_row.precision,
        )
        return stored_spells.select(*absences.SPELL_COLUMNS)

    return warehouse.transact("absences", detect)
