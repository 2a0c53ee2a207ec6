"""Helpers for reading landing folders as streams and running a handler on each micro-batch."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import reduce
from time import sleep, time

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException, StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from darkhour.session import configure
from darkhour.settings import BATCH_MEGABYTES, LOADS_PER_DAY
from darkhour.sources import files
from darkhour.sources.snapshot_store import SnapshotStore

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StreamSource:
    """A streaming DataFrame and a function that converts each micro-batch into the handler's input."""

    stream: DataFrame
    rows: Callable[[DataFrame], object] = lambda batch: batch


def read_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    batch_megabytes: float = BATCH_MEGABYTES,
    file_names: str | None = None,
) -> DataFrame:
    """Read a Parquet file or landing folder as a stream with an explicit schema.

    The data is read in place. Each micro-batch reads whole files up to ``batch_megabytes``, but always at least one.
    """
    reader = (
        configure(spark)
        .readStream.schema(schema)
        .option("maxBytesPerTrigger", int(batch_megabytes * 1e6) + 1)
    )
    if files.is_file(spark, path) or not files.exists(spark, path):
        # The file source only accepts glob patterns and existing directories.
        folder, separator, name = path.rpartition("/")
        path = folder + separator + files.glob_any_of([name])
    stream = reader.parquet(
        path, pathGlobFilter=file_names or files.glob_any_of(["*.parquet", "part-*"])
    )
    return stream.select(*files.empty_table(spark, schema).columns)


def read_committed_loads(store: SnapshotStore) -> DataFrame:
    """Stream a store's load IDs from its commit markers, so partial loads are never visible."""
    markers = store.spark.readStream.option("maxFilesPerTrigger", LOADS_PER_DAY).text(
        store.commits_path
    )
    return markers.selectExpr("BIGINT(_metadata.file_name) AS load")


def create_store_source(
    store: SnapshotStore, read_loads: Callable[[list[int]], object]
) -> StreamSource:
    """Create a streaming source for the data that each load adds to a snapshot store."""
    return StreamSource(
        read_committed_loads(store),
        lambda batch: read_loads([row.load for row in batch.collect()]),
    )


def has_started(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder contains a streaming checkpoint."""
    return files.exists(spark, f"{folder}/_checkpoint")


def run(
    feeds: Sequence[StreamSource],
    folder: str,
    handle: Callable[..., None],
    every_minutes: float | None = None,
) -> None:
    """Process all data that arrived since the last run and return, or keep running if ``every_minutes`` is set.

    The handler receives each source's new rows, followed by the batch ID. The sources run as a single query,
    checkpointed in ``folder`` alongside its output tables. When running on an interval,
    a failed batch is logged and retried from the checkpoint instead of ending the loop.
    """
    aliases = [f"feed{i}" for i in range(len(feeds))]

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        dfs = (
            [
                batch.where(f"{alias} IS NOT NULL").select(f"{alias}.*")
                for alias in aliases
            ]
            if feeds[1:]
            else [batch]
        )
        handle(*(source.rows(df) for source, df in zip(feeds, dfs)), batch_id)

    stream = feeds[0].stream
    if feeds[1:]:
        wrapped = (
            source.stream.selectExpr(f"struct(*) AS {alias}")
            for source, alias in zip(feeds, aliases)
        )
        stream = reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            wrapped,
        )
    writer = stream.writeStream.foreachBatch(handle_batch).option(
        "checkpointLocation", f"{folder}/_checkpoint"
    )
    if not every_minutes:
        writer.trigger(availableNow=True).start().awaitTermination()
        return
    while True:
        try:
            writer.trigger(
                processingTime=f"{every_minutes * 60:.0f} seconds"
            ).start().awaitTermination()
            return
        except StreamingQueryException:
            log.exception("A batch failed; trying again in %s minutes.", every_minutes)
            sleep(every_minutes * 60)


def run_with_clock(
    feeds: Sequence[StreamSource],
    folder: str,
    handle: Callable[..., None],
    on_caught_up: Callable[[datetime], None],
    every_minutes: float | None = None,
) -> None:
    """Like ``run``, but call ``on_caught_up`` with each run's start time once all available data is processed.

    No micro-batch is triggered without new data, so this callback lets an idle job track the passage of time.
    """

    def catch_up() -> None:
        started_at = datetime.fromtimestamp(time(), timezone.utc)
        run(feeds, folder, handle)
        on_caught_up(started_at)

    if not every_minutes:
        catch_up()
        return
    while True:
        try:
            catch_up()
        except (PySparkException, Py4JJavaError):
            log.exception(
                "Catching up failed; trying again in %s minutes.", every_minutes
            )
        sleep(every_minutes * 60)
