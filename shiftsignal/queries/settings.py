"""Queries that resolve, override and seed settings."""

from pyspark.sql import DataFrame, SparkSession

from shiftsignal import parameters
from shiftsignal.functions.frames import project
from shiftsignal.functions.parsing import parse_decimal
from shiftsignal.operators import seeds
from shiftsignal.operators.employees import get_distinct_clients
from shiftsignal.operators.requests import validate_requests
from shiftsignal.operators.settings import (
    Settings,
    find_ignored_settings,
    get_latest_overrides,
)
from shiftsignal.plans import configure
from shiftsignal.queries.common import load_tables, scratch_warehouse
from shiftsignal.schemas import SETTING_KEY

# The most commonly tuned settings, which ``resolve_config`` compares across fallback policies.
_COMPARED_KEYS = (
    "calendar_work_threshold_pct",
    "dept_holiday_threshold_pct",
    "baseline_months",
    "recent_months",
    "flight_w_drop",
    "flight_w_streak",
    "integrity_w_odd",
    "integrity_w_door",
    "workload_w_long",
)


def resolve_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each client's main settings and their sources under all three fallback policies."""
    tables = load_tables(spark, data_dir)
    config = tables["risk_config"]
    defaults = {key: parameters.SETTINGS_BY_KEY[key].default for key in _COMPARED_KEYS}
    settings = [
        setting
        for policy in parameters.Policy
        for setting in parameters.declare_settings(policy, **defaults)
    ]
    return Settings(config).explain(
        get_distinct_clients(tables["attendance"], config), settings
    )


def audit_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stored settings that jobs ignore, such as mistyped keys or values, with the reason."""
    return find_ignored_settings(load_tables(spark, data_dir)["risk_config"])


def _list_model_settings(
    spark: SparkSession, data_dir: str, model: tuple[parameters.Setting, ...]
) -> DataFrame:
    tables = load_tables(spark, data_dir)
    return Settings(tables["risk_config"]).list_model(
        get_distinct_clients(tables["attendance"]), model
    )


def flight_model_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's flight model thresholds and weights (normalized to sum to 100)."""
    return _list_model_settings(spark, data_dir, parameters.FLIGHT_MODEL)


def burnout_model_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's burnout model thresholds and weights (normalized to sum to 100)."""
    return _list_model_settings(spark, data_dir, parameters.BURNOUT_MODEL)


def fraud_model_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's fraud model thresholds and weights (normalized to sum to 100)."""
    return _list_model_settings(spark, data_dir, parameters.FRAUD_MODEL)


def upsert_config_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the overrides from accepted load requests into the stored settings."""
    tables = load_tables(spark, data_dir)
    validated_requests = validate_requests(
        tables["load_requests"], tables["csv_lines"], tables["attendance_staging"]
    )
    warehouse = scratch_warehouse(spark, tables.pick("risk_config"))
    return configure.upsert_settings(
        warehouse, get_latest_overrides(validated_requests.where("status = 'ok'"))
    )


def seed_global_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the default general settings as global rows, leaving client-specific rows unchanged."""
    warehouse = scratch_warehouse(
        spark, load_tables(spark, data_dir).pick("risk_config")
    )
    return configure.set_values(warehouse, seeds.GENERAL_SETTINGS)


def seed_model_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the default settings of the three risk models and return all values as numbers."""
    warehouse = scratch_warehouse(
        spark, load_tables(spark, data_dir).pick("risk_config")
    )
    merged_df = configure.set_values(warehouse, seeds.MODEL_SETTINGS)
    return project(
        merged_df,
        *SETTING_KEY,
        number_value=parse_decimal("trim(config_value)"),
        action="action"
    )
