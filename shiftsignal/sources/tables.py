"""Read input tables from a directory of Parquet datasets."""

from pyspark.sql import DataFrame, SparkSession

from shiftsignal.functions.frames import create_empty_df
from shiftsignal.schemas import INPUT_SCHEMAS
from shiftsignal.sources.folders import Folder

_PUNCH_TABLES = ("attendance", "seasonal_attendance", "attendance_staging", "csv_lines")


class TableReader:
    """Reads ``<folder>/<name>.parquet``, a file or a directory, with its declared schema."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def pick(self, *names: str) -> dict[str, DataFrame]:
        """Return the requested tables, keyed by name."""
        return {name: self[name] for name in names}

    def punch_bytes(self) -> int:
        """Return the size in bytes of the largest punch table, raw or parsed."""
        folder = Folder(self.spark, self.folder)
        return max(folder.size(f"{name}.parquet") for name in _PUNCH_TABLES)

    def present(self) -> dict[str, DataFrame]:
        """Return all input tables that exist in the directory, keyed by name."""
        folder = Folder(self.spark, self.folder)
        return self.pick(
            *(name for name in INPUT_SCHEMAS if folder.has(f"{name}.parquet"))
        )


def create_empty_table(spark: SparkSession, name: str) -> DataFrame:
    """Create an empty DataFrame with the schema of the named input table."""
    return create_empty_df(spark, INPUT_SCHEMAS[name])
