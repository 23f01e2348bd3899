"""Store historical scores and the alerts raised from them."""

from pyspark.sql import DataFrame

from shiftsignal.functions.joins import join_by_employee, merge_join
from shiftsignal.operators import burnout, dashboards, flight, history
from shiftsignal.plans.rescore import load_workforce
from shiftsignal.plans.workforce import Workforce
from shiftsignal.schemas import EMPLOYEE_KEY
from shiftsignal.sources.scratch import checkpoint
from shiftsignal.sources.warehouse import Run, Warehouse

ALERT_KEY = [*EMPLOYEE_KEY, "model", "as_of"]
ALERT_COLUMNS = [*ALERT_KEY, "department", "risk_score", "risk_type", "previous_type"]


def compute_historical_scores(
    workforce: Workforce, months: int = history.MONTHS_OF_HISTORY
) -> DataFrame:
    """Compute flight and burnout scores as of each client's latest date and preceding months."""
    metrics = checkpoint(
        history.compute_snapshot_period_metrics(
            workforce.sessions,
            workforce.day_sets,
            workforce.roster,
            history.build_monthly_snapshots(workforce.clients, months),
            workforce.settings,
        )
    )
    scores_by_model = {
        "flight": flight.flight_risk(metrics, workforce.settings),
        "burnout": burnout.burnout_risk(metrics, workforce.settings),
    }
    score_columns = [column for column in history.HISTORY_COLUMNS if column != "model"]
    return dashboards.union_model_scores(scores_by_model, score_columns).select(
        *history.HISTORY_COLUMNS
    )


def backfill_history(
    warehouse: Warehouse, workforce: Workforce, months: int = history.MONTHS_OF_HISTORY
) -> DataFrame:
    """Write the output of ``compute_historical_scores`` to ``risk_history`` and return it.

    Only rows with the same client and as-of date are replaced. Older rows are retained with their
    original ``months_back`` value.
    """
    return warehouse.transact(
        "history", lambda run: _store_scores(run, workforce, months)
    )


def raise_alerts(
    warehouse: Warehouse,
    scores: DataFrame,
    profiles: DataFrame,
    months: int = history.MONTHS_OF_HISTORY,
) -> DataFrame:
    """Append new alerts to ``risk_alerts`` and return them, skipping those already raised.

    ``scores`` is the output of ``compute_historical_scores``.
    """
    return warehouse.transact(
        "alerts", lambda run: _append_alerts(run, scores, profiles, months)
    )


def update_history(
    warehouse: Warehouse, months: int = history.MONTHS_OF_HISTORY
) -> DataFrame:
    """Backfill scores from the stored punches, raise their alerts and return the new alerts.

    Both tables are updated atomically. The job retries on conflict with a concurrent load or purge.
    """

    def update(run: Run) -> DataFrame:
        workforce = load_workforce(run)
        return _append_alerts(
            run, _store_scores(run, workforce, months), workforce.profiles, months
        )

    return warehouse.transact("history", update)


def _store_scores(run: Run, workforce: Workforce, months: int) -> DataFrame:
    snapshot_keys = history.build_monthly_snapshots(workforce.clients, months).select(
        "client_id", "as_of"
    )
    return run.replace(
        "risk_history",
        run.stamped(compute_historical_scores(workforce, months)),
        snapshot_keys,
    )


def _append_alerts(
    run: Run, scores: DataFrame, profiles: DataFrame, months: int
) -> DataFrame:
    alerts = join_by_employee(
        history.detect_level_alerts(scores, months), profiles
    ).select(*ALERT_COLUMNS)
    if run.has("risk_alerts"):
        alerts = merge_join(alerts, run.read("risk_alerts"), ALERT_KEY, "anti")
    return run.append("risk_alerts", run.stamped(alerts))
