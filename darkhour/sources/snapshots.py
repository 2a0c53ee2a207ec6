"""Readers and file listings for raw snapshots, stored as one Parquet file per collection pass."""

from collections.abc import Sequence
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import coalesce, col, lit, substring_index

from darkhour.errors import InputError
from darkhour.sources import files, schemas
from darkhour.sources.snapshot_store import SnapshotStore

SNAPSHOT_GLOB = "snapshot_*.parquet"


def is_snapshot_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a collector's output directory, with one snapshot file per pass."""
    return files.exists(spark, f"{path}/{SNAPSHOT_GLOB}")


def non_vectorized_session(spark: SparkSession) -> SparkSession:
    """Return a copy of the session with the vectorized Parquet reader disabled.

    Writers that infer schemas leave all-null columns untyped, which is common in snapshots with few
    outages. Spark's vectorized reader cannot read such columns as strings.
    """
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(name):
            session.conf.set(name, value)
    session.conf.set("spark.sql.parquet.enableVectorizedReader", "false")
    return session


def read_snapshots(
    spark: SparkSession, path: str, collector_id: int = 0, only: Sequence[str] = ()
) -> DataFrame:
    """Read the outage records at a path. ``only`` limits the read to a subset of its ``snapshot_data_files``.

    Raw snapshots store timestamps as strings. They can be a single file, one collector's directory
    (non-snapshot files are ignored), or a table combining several collectors. Snapshot stores and
    loaded record tables use the timestamp type.
    """
    store = SnapshotStore(spark, path)
    if store.last_load():
        return store.snapshots(
            [int(PurePosixPath(marker_path).name) for marker_path in only] or None
        )

    def read_parquet(reader: DataFrameReader, base_path: str) -> DataFrame:
        if not only or files.is_file(spark, base_path):
            return reader.parquet(base_path)
        return reader.option("basePath", base_path).parquet(*only)

    if files.exists(spark, f"{path}/state=loaded"):
        return read_parquet(
            spark.read.schema(schemas.LOADED_RECORDS), f"{path}/state=loaded"
        ).drop("load")
    if not files.has_data(spark, path):
        raise InputError(f"No snapshots found at {path}. Run a collection pass first.")
    if PurePosixPath(path).match(SNAPSHOT_GLOB) or is_snapshot_folder(spark, path):
        reader = non_vectorized_session(spark).read.schema(schemas.OUTAGE_RECORDS)
        return with_source_metadata(
            read_parquet(reader.option("pathGlobFilter", SNAPSHOT_GLOB), path),
            collector_id,
        )
    return read_parquet(spark.read.schema(schemas.OUTAGE_RECORDS), path)


def snapshot_data_files(spark: SparkSession, path: str) -> DataFrame:
    """Return (path, modified_at) for each data file at a path, or for each load's commit marker if it is a store."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    store = SnapshotStore(spark, path)
    if store.last_load():
        path = store.commits_path
    elif files.exists(spark, f"{path}/state=loaded"):
        path = f"{path}/state=loaded"
    elif not files.has_data(spark, path):
        raise InputError(f"No snapshots found at {path}. Run a collection pass first.")
    elif is_snapshot_folder(spark, path):
        reader = reader.option("pathGlobFilter", SNAPSHOT_GLOB)
    return reader.load(path).selectExpr("path", "modificationTime AS modified_at")


def revises_records(spark: SparkSession, path: str, data_files_df: DataFrame) -> bool:
    """Return whether any of the given ``snapshot_data_files`` replace earlier records. Only store loads can do so."""
    store = SnapshotStore(spark, path)
    if not store.last_load():
        return False
    return any(
        store.revised_dates([int(PurePosixPath(row.path).name)])
        for row in data_files_df.toLocalIterator()
    )


def with_source_metadata(snapshots_df: DataFrame, collector_id: int = 0) -> DataFrame:
    """Populate ``collector_id`` and ``file_name``, which are not stored in raw snapshot files."""
    return snapshots_df.withColumns(
        {
            "collector_id": coalesce("collector_id", lit(collector_id)),
            "file_name": col("_metadata.file_name"),
        }
    )


def list_snapshot_folder(
    spark: SparkSession, folder: str, collector_id: int = 0
) -> DataFrame:
    """Return one row per file in a collector's directory. Files are not opened, so empty passes are included."""
    listing_df = spark.read.format("binaryFile").load(
        files.require_path(spark, folder, "snapshot folder")
    )
    return listing_df.select(
        lit(collector_id).cast("bigint").alias("collector_id"),
        substring_index("path", "/", -1).alias("file_name"),
        col("modificationTime").alias("landed_at"),
    )
