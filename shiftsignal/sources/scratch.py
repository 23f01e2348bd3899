"""Checkpoint and materialize intermediate results on shared storage to survive executor loss."""

import tempfile
import uuid
from functools import cache, partial, reduce

from pyspark.sql import DataFrame, SparkSession

from shiftsignal.functions.frames import with_columns
from shiftsignal.sources.folders import Folder


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shiftsignal-"))
    return sc.getCheckpointDir()


@cache
def _create_app_temp_dir(spark: SparkSession, shared: str) -> str:
    return Folder(spark, shared).create_temporary(f"shiftsignal-{uuid.uuid4().hex}")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the application's temporary directory, which is deleted on exit."""
    return (
        f"{_create_app_temp_dir(spark, get_checkpoint_dir(spark))}/{uuid.uuid4().hex}"
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate lineage. Best for about one row per employee."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(rows.sparkSession))
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Like ``checkpoint``, but for large results: Parquet is smaller and allows column pruning."""
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_together(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize several DataFrames in a single query so that shared shuffles run only once.

    Each gets unique column names. With shared keys, Spark would compute them all in the same tasks.
    """
    column_aliases = [
        [f"{name}_{i}" for name in df.columns] for i, df in enumerate(dfs)
    ]
    tagged_dfs = (
        with_columns(df.toDF(*column_aliases[i]), part=str(i))
        for i, df in enumerate(dfs)
    )
    materialized_df = materialize(
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs)
    )
    return [
        materialized_df.where(f"part = {i}")
        .select(*column_aliases[i])
        .toDF(*df.columns)
        for i, df in enumerate(dfs)
    ]
