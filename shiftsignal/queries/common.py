"""Shared helpers for loading job inputs and writing job outputs."""

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shiftsignal.operators.employees import get_distinct_clients
from shiftsignal.operators.sessions import TIME_COLUMNS
from shiftsignal.operators.settings import Settings
from shiftsignal.plans.parallel import parallel_actions
from shiftsignal.plans.workforce import Workforce
from shiftsignal.session import apply_defaults, tune_shuffle_partitions
from shiftsignal.sources.scratch import new_scratch_path
from shiftsignal.sources.tables import TableReader
from shiftsignal.sources.warehouse import Warehouse


def load_tables(spark: SparkSession, data_dir: str) -> TableReader:
    """Return a reader for the tables in ``data_dir`` and tune shuffle partitions to input size."""
    tables = TableReader(apply_defaults(spark), data_dir)
    tune_shuffle_partitions(spark, tables.punch_bytes())
    return tables


class FolderWorkforce(Workforce):
    """A workforce loaded from a directory, which exposes all its input tables as ``tables``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.tables = load_tables(spark, data_dir)
        super().__init__(
            self.tables["attendance"], Settings(self.tables["risk_config"])
        )

    @cached_property
    def roster(self) -> DataFrame:
        return self.tables["employees"]


def load_workforce(
    spark: SparkSession, data_dir: str, described: bool = False
) -> FolderWorkforce:
    """Load a workforce from ``data_dir``. Set ``described`` to precompute employee profiles."""
    workforce = FolderWorkforce(spark, data_dir)
    if described:
        with parallel_actions(spark) as submit:
            submit(workforce.settings.prepare)
            workforce.settle_profiles()
    return workforce


def load_risk_workforce(spark: SparkSession, data_dir: str) -> FolderWorkforce:
    """Load a workforce for the v2 reports: one scan for profiles and one for all other stages."""
    workforce = load_workforce(spark, data_dir, described=True)
    workforce.share_sessions(*TIME_COLUMNS)
    return workforce


def scratch_warehouse(
    spark: SparkSession, opening: Mapping[str, DataFrame] | None = None
) -> Warehouse:
    """Create a temporary warehouse that lasts until the Spark application ends."""
    return Warehouse(spark, new_scratch_path(spark), opening)


def publish(table: str, rows: DataFrame, punches: DataFrame) -> DataFrame:
    """Overwrite a scratch table's rows for the clients in ``punches``, then read the table back."""
    warehouse = scratch_warehouse(rows.sparkSession)
    with warehouse.run(table) as run:
        run.replace(table, run.stamped(rows), get_distinct_clients(punches))
    return warehouse.read(table).drop("computed_at")
