"""Parquet tables updated incrementally by overwriting only the partitions that a batch affects."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from darkhour.concurrency import run_concurrently
from darkhour.errors import InputError
from darkhour.sources import files
from darkhour.sources.scratch import checkpoint_with_metrics


class PartitionedTableSpec:
    """The path, schema and single partition column of a table."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: str,
        partition_ddl: str = "dt DATE",
    ):
        self.spark = spark
        self.path = path
        self.schema = f"{columns}, {partition_ddl}"
        self.partition = partition_ddl.split()[0]

    def bucket_of(self, key_column: str, n_buckets: int) -> Column:
        """Return a lookup key's hash bucket as the partition value. The bucket count is fixed on first use."""
        marker = f"_buckets-{n_buckets}"
        existing_markers = files.list_matching_names(
            self.spark, f"{self.path}/_buckets-*"
        )
        if not existing_markers:
            files.touch(self.spark, f"{self.path}/{marker}")
        elif existing_markers != [marker]:
            raise InputError(
                f"{self.path} has {existing_markers[0].partition('-')[2]} buckets, and their number can't change."
            )
        return pmod(F.hash(key_column), lit(n_buckets))

    def touched_by(self, df: DataFrame) -> tuple[DataFrame, list]:
        """Checkpoint a batch and collect its distinct partition values in the same pass."""
        df, metrics = checkpoint_with_metrics(
            df, partitions=f"collect_set({self.partition})"
        )
        return df, metrics["partitions"]


class PartitionedTable(PartitionedTableSpec):
    """A plain partitioned Parquet table that any Spark job can read. Concurrent writers are not supported."""

    @property
    def _staged(self) -> str:
        return f"{self.path}_staged"

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the whole table or the given partitions. A table that does not exist yet is read as empty."""
        partition_glob = "*" if partitions is None else files.glob_any_of(partitions)
        pattern = f"{self.path}/{self.partition}={partition_glob}"
        if not files.exists(self.spark, pattern):
            return files.empty_table(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(pattern)
        )

    def partitions(self) -> list[str]:
        """List the existing partition values as strings."""
        return [
            name.partition("=")[2]
            for name in files.list_matching_names(
                self.spark, f"{self.path}/{self.partition}=*"
            )
        ]

    def clear(self, partitions: Iterable) -> None:
        """Truncate the given partitions."""
        empty_df = files.empty_table(self.spark, self.schema).drop(self.partition)
        for value in partitions:
            files.overwrite(empty_df, f"{self.path}/{self.partition}={value}")

    def clear_vacated(self, partitions: Iterable, replacement_df: DataFrame) -> None:
        """Truncate any of the given partitions with no rows in ``replacement_df``, since ``replace`` skips them."""
        non_empty_partitions = replacement_df.selectExpr(
            f"collect_set(STRING({self.partition}))"
        ).first()[0]
        self.clear(set(map(str, partitions)) - set(non_empty_partitions))

    def replace(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, leaving the others unchanged."""
        writer = self._dealt_out(df).write.partitionBy(self.partition)
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.path
        )

    def merge(
        self,
        step_id: int | str,
        build_replacement: Callable[[], DataFrame],
        derive: Callable[[DataFrame], None] = lambda df: None,
    ) -> None:
        """Overwrite partitions with data computed from their current rows, exactly once per step.

        The new data is first written to a staging directory. If the run fails during staging, the
        table is unchanged; if it fails later, the next call recovers from the staged copy. A replayed
        step, such as a stream retrying its last micro-batch, is detected and not merged again.

        ``derive`` is called with the new data to update downstream tables, including on a replay.
        """
        # An odd commit number means the data is staged; an even one means it has been published to the table.
        published_commit = self._publish(files.last_commit(self.spark, self.path))
        if files.exists(
            self.spark,
            f"{self._staged}/_commit-{published_commit - 1}-of-step-{step_id}",
        ):
            derive(self._read_staged())
            return
        files.overwrite(build_replacement(), self._staged)
        files.touch(
            self.spark,
            f"{self._staged}/_commit-{published_commit + 1}-of-step-{step_id}",
        )
        files.commit(self.spark, self.path, published_commit + 1)
        run_concurrently(
            self.spark,
            lambda: self._publish(published_commit + 1),
            lambda: derive(self._read_staged()),
        )

    def _dealt_out(self, df: DataFrame) -> DataFrame:
        return df.hint("rebalance", self.partition)

    def _read_staged(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self._staged)

    def _publish(self, last_commit: int) -> int:
        """Publish any pending staged data to the table and return the resulting commit number."""
        if last_commit % 2 == 0:
            return last_commit
        self.replace(self._read_staged())
        files.commit(self.spark, self.path, last_commit + 1)
        return last_commit + 1


class SummaryTable(PartitionedTable):
    """A table with small partitions, where write cost depends on file count rather than data size."""

    def _dealt_out(self, df: DataFrame) -> DataFrame:
        """Repartition explicitly, since size-based rebalancing would assign years of partitions to one task."""
        return df.repartition(
            self.spark.sparkContext.defaultParallelism, self.partition
        )
