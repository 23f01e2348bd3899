"""The Parquet file sink of the staging stream, and its archive table in the warehouse.

Spark's file sink is append-only: each micro-batch adds a few small files that stay in its metadata
log permanently, so rows cannot be deleted. ``archive`` therefore copies the files into a regular
table, which can be purged and compacted, and records their names in the same run. Readers skip
archived files.

Archiving modifies neither the sink nor the stream's checkpoint, so the stream can keep running.
Files committed in the meantime are read from the sink until the next archive run. Only file names
are collected to the driver, which already holds the sink's metadata log.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from shiftsignal.functions.frames import create_empty_df, union_all
from shiftsignal.sources.warehouse import WarehouseReader, Run, Warehouse

SINK_DIR = "ingested"
PARTITION_COLUMN = "outcome"
ARCHIVE_TABLE = "ingested_rows"

_ARCHIVED_FILES_TABLE = "archived_sink_files"


def read(warehouse: Warehouse, schema: StructType, outcome: str) -> DataFrame:
    """Read each committed row with the given outcome exactly once, from the archive or the sink."""
    dfs = [create_empty_df(warehouse.spark, schema)]
    # Use a single run so the archive and its file list are read as of the same commit.
    with warehouse.run("read-sink") as run:
        if run.has(ARCHIVE_TABLE):
            dfs.append(
                run.read(ARCHIVE_TABLE).where(f"{PARTITION_COLUMN} = '{outcome}'")
            )
        if pending_files := [
            name
            for name in _list_pending_files(run)
            if name.startswith(f"{PARTITION_COLUMN}={outcome}/")
        ]:
            dfs.append(_read_sink_files(run, pending_files))
    return union_all(dfs)


def archive(run: Run) -> int:
    """Append newly committed sink files to the archive table and return the number of files.

    Files from a failed micro-batch are not in the sink's metadata log and are never archived.
    """
    pending_files = _list_pending_files(run)
    if pending_files:
        run.append(ARCHIVE_TABLE, _read_sink_files(run, pending_files))
        run.append(
            _ARCHIVED_FILES_TABLE,
            run.spark.createDataFrame(pa.table({"name": pending_files})),
        )
    return len(pending_files)


def list_removable_files(reader: WarehouseReader) -> list[str]:
    """Return the paths of archived sink files, which a retention policy can safely delete."""
    return [
        _get_sink_file_path(reader, name)
        for name in sorted(_get_archived_files(reader))
    ]


def _get_archived_files(reader: WarehouseReader) -> set[str]:
    if not reader.has(_ARCHIVED_FILES_TABLE):
        return set()
    return {row.name for row in reader.read(_ARCHIVED_FILES_TABLE).collect()}


def _list_pending_files(reader: WarehouseReader) -> list[str]:
    """List committed, unarchived sink files. The explicit schema stops Spark from opening any."""
    if not reader.root.has(SINK_DIR):
        return []
    committed_paths = (
        reader.spark.read.schema("client_id string")
        .parquet(reader.root / SINK_DIR)
        .inputFiles()
    )
    return sorted(
        {"/".join(path.split("/")[-2:]) for path in committed_paths}
        - _get_archived_files(reader)
    )


def _read_sink_files(reader: WarehouseReader, file_names: list[str]) -> DataFrame:
    df_reader = reader.spark.read.option("basePath", reader.root / SINK_DIR)
    return df_reader.parquet(
        *(_get_sink_file_path(reader, name) for name in file_names)
    )


def _get_sink_file_path(reader: WarehouseReader, name: str) -> str:
    return reader.root / f"{SINK_DIR}/{name}"
