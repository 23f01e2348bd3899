"""Publish the risk dashboard and serve filtered listings from it."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from shiftsignal.functions.frames import project
from shiftsignal.functions.joins import hash_join
from shiftsignal.operators import dashboards, history
from shiftsignal.operators.sessions import TIME_COLUMNS
from shiftsignal.plans.parallel import parallel_actions
from shiftsignal.plans.rescore import load_workforce
from shiftsignal.plans.workforce import Workforce
from shiftsignal.schemas import ATTRIBUTE_COLUMNS, EMPLOYEE_KEY, EMPLOYEE_DAY_KEY
from shiftsignal.sources.scratch import checkpoint, materialize
from shiftsignal.sources.warehouse import Run, Warehouse

_DASHBOARD_KEY = [*EMPLOYEE_KEY, "model"]


def publish_dashboard(warehouse: Warehouse, workforce: Workforce | None = None) -> None:
    """Replace the clients' ``risk_dashboard`` rows with all scores and their one-month trends.

    Previous scores, including peer comparisons, use the punches up to one month before the latest
    punch. Without a ``workforce`` the whole table is rebuilt from the stored punches, and the job
    retries if a concurrent load or purge changes them.
    """

    def publish(run: Run) -> None:
        dashboard_df, clients = _compute_scores_with_trend(
            workforce or load_workforce(run)
        )
        run.replace(
            "risk_dashboard", run.stamped(dashboard_df), clients if workforce else None
        )

    warehouse.transact("dashboard", publish)


def _compute_scores_with_trend(workforce: Workforce) -> tuple[DataFrame, DataFrame]:
    """Return the dashboard rows and the scored clients. Both months reuse the same sessions."""
    spark = workforce.punches.sparkSession
    with parallel_actions(spark) as submit:
        submit(workforce.settings.prepare)
        sessions_future = submit(
            materialize, workforce.sessions.select(*EMPLOYEE_DAY_KEY, *TIME_COLUMNS)
        )
        workforce.postings = checkpoint(workforce.postings)
        workforce.settle_profiles()
        snapshots = history.build_monthly_snapshots(workforce.clients, 2)
        cutoffs = checkpoint(
            snapshots.where("months_back = 1").select("client_id", "as_of")
        )
    workforce.use_sessions(sessions_future.result())
    with parallel_actions(spark) as submit:
        current_scores_future = submit(_scores, workforce)
        previous_scores = project(
            _scores(workforce.as_of(cutoffs)),
            *_DASHBOARD_KEY,
            previous_score="risk_score"
        )
    dashboard_df = history.with_trend(
        hash_join(
            current_scores_future.result(), previous_scores, _DASHBOARD_KEY, "left"
        )
    )
    return dashboard_df, cutoffs.select("client_id")


def _scores(workforce: Workforce) -> DataFrame:
    columns = [*EMPLOYEE_KEY, *ATTRIBUTE_COLUMNS, "risk_score", "risk_type"]
    return dashboards.union_model_scores(workforce.risks, columns)


def list_dashboard(warehouse: Warehouse, **filters: Collection[str]) -> DataFrame:
    """Return the ranked dashboard rows that match one of the given values in each filter column.

    Filter names come from ``dashboards.FILTER_COLUMNS``, for example
    ``model=["flight"], trend=["increasing"]``.
    """
    if "client_id" in filters:
        dashboard_df = warehouse.read_clients("risk_dashboard", filters["client_id"])
    else:
        dashboard_df = warehouse.read("risk_dashboard")
    return dashboards.build_filtered_listings(dashboard_df, {"": filters}).drop(
        "listing"
    )
