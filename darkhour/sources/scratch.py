"""Checkpoints and temporary tables on shared storage, so intermediate results survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from darkhour.errors import InputError
from darkhour.sources import files

MIN_ROWS_PER_TASK = 10_000

_PROCESS_ID = uuid.uuid4().hex
_disposable_folder: ContextVar[str | None] = ContextVar(
    "disposable_folder", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by spark.checkpoint.dir. Only a local session gets a temporary one instead."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if context.master.partition("[")[0] != "local":
            raise InputError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        folder = _register_exit_cleanup(spark, tempfile.mkdtemp(prefix="darkhour-"))
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def _register_exit_cleanup(spark: SparkSession, folder: str) -> str:
    file_system, hadoop_path = files.resolve(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return folder


def run_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for this run under the shared directory."""
    return f"{shared_folder(spark)}/darkhour/{prefix}-{uuid.uuid4().hex}"


def temporary_path(spark: SparkSession) -> str:
    """Return a unique path, deleted when the enclosing ``disposable_tables`` block or else the application exits."""
    folder = _disposable_folder.get() or _register_exit_cleanup(
        spark, f"{shared_folder(spark)}/darkhour/tables-{_PROCESS_ID}"
    )
    return f"{folder}/{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame for reuse by multiple consumers that each need most of its columns."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a temporary Parquet table to allow column pruning and predicate pushdown."""
    path = temporary_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def disposable_tables(spark: SparkSession) -> Iterator[None]:
    """Direct ``materialize_to_parquet`` output within the block to a new directory, and delete it on exit.

    Intended for jobs that run repeatedly and write all their results before returning.
    """
    folder = run_folder(spark, "tables")
    token = _disposable_folder.set(folder)
    try:
        yield
    finally:
        _disposable_folder.reset(token)
        file_system, hadoop_path = files.resolve(spark, folder)
        file_system.delete(hadoop_path, True)


def measured(
    df: DataFrame, **aggregates: Column | str
) -> tuple[DataFrame, Observation]:
    """Attach an ``Observation`` that computes aggregates during the next action, avoiding an extra reporting pass."""
    observation = Observation()
    columns = [
        (expr(aggregate) if isinstance(aggregate, str) else aggregate).alias(name)
        for name, aggregate in aggregates.items()
    ]
    return df.observe(observation, *columns), observation


def checkpoint_with_metrics(
    df: DataFrame, **aggregates: Column | str
) -> tuple[DataFrame, dict]:
    """Checkpoint a DataFrame and collect aggregate metrics in the same pass."""
    df, observation = measured(df, **aggregates)
    return checkpoint(df), observation.get


def checkpoint_and_coalesce(
    df: DataFrame, expected_rows: int | None = None, **aggregates: Column | str
) -> tuple[DataFrame, dict]:
    """Run ``checkpoint_with_metrics`` and coalesce, for narrow results that may have far fewer rows than their input.

    The row count is reported as ``n_rows`` and limits the number of output partitions. If ``expected_rows``
    is given, small results are also repartitioned before checkpointing to avoid writing many small files.
    """
    if expected_rows is not None:
        n_files = expected_rows // MIN_ROWS_PER_TASK + 1
        if n_files < int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
            df = df.repartition(n_files)
    df, metrics = checkpoint_with_metrics(df, n_rows="count(*)", **aggregates)
    return df.coalesce(metrics["n_rows"] // MIN_ROWS_PER_TASK + 1), metrics
