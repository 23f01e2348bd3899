"""Update the stored settings and interventions. All jobs in this module are idempotent."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from shiftsignal.functions.frames import with_columns
from shiftsignal.functions.text import literal
from shiftsignal.operators import seeds
from shiftsignal.operators.interventions import resolve_bands
from shiftsignal.operators.settings import build_global_changes, merge_config
from shiftsignal.plans.parallel import parallel_actions
from shiftsignal.sources.scratch import checkpoint
from shiftsignal.sources.warehouse import Run, Warehouse


def upsert_settings(warehouse: Warehouse, changes: DataFrame) -> DataFrame:
    """Upsert rows into ``risk_config`` and return the merged table with each row's ``action``."""
    return _merge_settings(warehouse, lambda _: changes)


def _merge_settings(
    warehouse: Warehouse, build_changes: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    def merge(run: Run) -> DataFrame:
        stored_config = run.read("risk_config")
        merged_config = checkpoint(
            merge_config(stored_config, build_changes(stored_config))
        )
        run.rewrite("risk_config", merged_config.drop("action"))
        return merged_config

    return warehouse.transact("upsert-settings", merge)


def set_values(
    warehouse: Warehouse, values: Mapping[str, str], client_id: str | None = None
) -> DataFrame:
    """Upsert settings for one client, or globally if ``client_id`` is None.

    Global updates leave client-level overrides unchanged.
    """
    settings_df = seeds.create_settings_df(warehouse.spark, values)
    if client_id is None:
        return _merge_settings(
            warehouse,
            lambda stored_config: build_global_changes(stored_config, settings_df),
        )
    return upsert_settings(
        warehouse, with_columns(settings_df, client_id=literal(client_id))
    )


def load_playbook(
    warehouse: Warehouse, interventions: DataFrame, named_bands: DataFrame
) -> None:
    """Overwrite the stored interventions and the bands that reference them by ``short_text``."""
    with warehouse.run("load-playbook") as run, parallel_actions(
        warehouse.spark
    ) as submit:
        submit(run.rewrite, "interventions", interventions)
        submit(
            run.rewrite, "risk_interventions", resolve_bands(named_bands, interventions)
        )


def seed(warehouse: Warehouse) -> None:
    """Upsert the default settings, and load the default interventions if none are stored."""
    set_values(warehouse, seeds.GENERAL_SETTINGS | seeds.MODEL_SETTINGS)
    if not warehouse.has("interventions"):
        spark = warehouse.spark
        load_playbook(
            warehouse,
            seeds.create_default_interventions(spark),
            seeds.create_default_bands(spark),
        )
