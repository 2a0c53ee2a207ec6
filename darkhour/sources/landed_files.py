"""Incremental discovery of unprocessed files in a landing directory."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from darkhour.sources import files

_MANIFEST_SCHEMA = "path STRING, length BIGINT, modified_at TIMESTAMP"
# Above this many new files, a full table scan is no slower than reading an explicit list of paths.
MAX_NAMED_FILES = 10_000


class LandedFiles:
    """Compares the current files of a set of Parquet tables with the manifest from the previous run.

    The manifest is only an optimization. If it is lost or truncated, more files are treated as new.
    """

    def __init__(
        self, spark: SparkSession, table_paths: Sequence[str], manifest_path: str
    ):
        self._spark, self._ledger = spark, manifest_path
        reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
        listings = (
            reader.load(path) for path in table_paths if files.exists(spark, path)
        )
        listings = (
            listing_df.select("path", "length", "modificationTime")
            for listing_df in listings
        )
        self._listed = reduce(
            DataFrame.union, listings, files.empty_table(spark, _MANIFEST_SCHEMA)
        )

    def new_rows(self, schema: str) -> DataFrame | None:
        """Read new or modified files with the given schema. Return None if a full scan is required."""
        if not files.has_data(self._spark, self._ledger):
            return None
        new_files_df = self._listed.subtract(
            files.read_or_empty(self._spark, self._ledger, _MANIFEST_SCHEMA)
        )
        paths = [row.path for row in new_files_df.take(MAX_NAMED_FILES + 1)]
        if len(paths) > MAX_NAMED_FILES:
            return None
        return (
            self._spark.read.schema(schema).parquet(*paths)
            if paths
            else files.empty_table(self._spark, schema)
        )

    def mark_seen(self) -> None:
        """Save the file listing taken at construction as the manifest. Files that arrived later remain new."""
        files.overwrite(self._listed.hint("rebalance"), self._ledger)
