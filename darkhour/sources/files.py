"""File system utilities for Hadoop-compatible paths, and basic Parquet I/O."""

from bisect import bisect_left
from collections.abc import Iterable
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

from darkhour.errors import InputError


def resolve(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob_any_of(values: Iterable) -> str:
    """Build a glob pattern that matches any of the given values."""
    return "{" + ",".join(map(str, values)) + "}"


def list_matching_names(spark: SparkSession, pattern: str) -> list[str]:
    """List the base names of all paths that match a glob pattern."""
    file_system, hadoop_path = resolve(spark, pattern)
    return [
        status.getPath().getName()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path or glob pattern matches any file or directory."""
    file_system, hadoop_path = resolve(spark, pattern)
    return bool(file_system.globStatus(hadoop_path))


def n_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a single file."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.isFile(hadoop_path)


def has_data(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file, or a directory containing Parquet files or partitions."""
    return is_file(spark, path) or exists(spark, f"{path}/{{*.parquet,part-*,*=*}}")


def require_path(spark: SparkSession, path: str, what: str) -> str:
    """Return the path, or raise ``InputError`` if it does not exist."""
    if not exists(spark, path):
        raise InputError(f"No {what} found at {path}.")
    return path


def touch(spark: SparkSession, path: str, line: str = "") -> None:
    """Create a marker file. It always contains a newline, because streaming file sources ignore empty files."""
    file_system, hadoop_path = resolve(spark, path)
    stream = file_system.create(hadoop_path)
    stream.write(f"{line}\n".encode())
    stream.close()


def last_commit(spark: SparkSession, folder: str) -> int:
    """Return the latest commit number for a directory, or 0 if it has no commits.

    Commit numbers are contiguous, so an exponential search finds the latest with few existence checks.
    """

    def is_missing(number: int) -> bool:
        return not exists(spark, f"{folder}/_commits/{number}")

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    return bisect_left(range(1, upper_bound), True, key=is_missing)


def commit(spark: SparkSession, folder: str, number: int, note: str = "") -> None:
    """Commit a numbered write by atomically creating its marker. Readers ignore uncommitted writes."""
    temp_path = f"{folder}/_commits/_{number}"
    touch(spark, temp_path, note)
    file_system, marker_path = resolve(spark, f"{folder}/_commits/{number}")
    if not file_system.rename(resolve(spark, temp_path)[1], marker_path):
        raise OSError(
            f"Write {number} to {folder} could not be committed. Is another writer running?"
        )


def read_commit_metadata(spark: SparkSession, folder: str, number: int) -> str:
    """Read the metadata stored in a commit marker."""
    file_system, marker_path = resolve(spark, f"{folder}/_commits/{number}")
    with closing(file_system.open(marker_path)) as stream:
        return stream.readAllBytes().decode()


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    return spark.sql(
        f"SELECT blank.* FROM (SELECT CAST(NULL AS STRUCT<{schema}>) AS blank) LIMIT 0"
    )


def read_table(spark: SparkSession, path: str, schema: str, what: str) -> DataFrame:
    """Read a Parquet table with an explicit schema."""
    return spark.read.schema(schema).parquet(require_path(spark, path, what))


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if it does not exist yet."""
    return (
        spark.read.schema(schema).parquet(path)
        if exists(spark, path)
        else empty_table(spark, schema)
    )


def overwrite(df: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite an entire Parquet table."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.parquet(path, partitionBy=list(partition_by))


def store_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite a Parquet table and read it back."""
    overwrite(df, path, *partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)
