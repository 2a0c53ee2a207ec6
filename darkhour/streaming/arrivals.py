"""Streaming sources for the tables in a data folder, plus the job's output location and trigger interval."""

import logging
import math
from collections.abc import Callable
from datetime import datetime
from functools import cached_property
from time import sleep

from pyspark.sql import SparkSession

from darkhour.errors import InputError
from darkhour.settings import LOOP_MINUTES
from darkhour.sources import files, schemas
from darkhour.sources.scratch import run_folder, temporary_path
from darkhour.sources.snapshot_store import SnapshotStore
from darkhour.sources.snapshots import (
    SNAPSHOT_GLOB,
    non_vectorized_session,
    is_snapshot_folder,
    with_source_metadata,
)
from darkhour.sources.tables import Tables
from darkhour.streaming import runner
from darkhour.streaming.labels import Restatement
from darkhour.streaming.runner import StreamSource

log = logging.getLogger(__name__)

TRIAL_BATCHES = 3


class Arrivals(Tables):
    """Creates streaming sources from a data folder and runs a job over them.

    With an ``output``, the job resumes from its checkpoint and runs once, or every 15 minutes if ``loop`` is set.
    Without one, it is a trial run in a new folder that reads every table in several micro-batches. For this,
    single-file tables are split into multiple files; directories are always read in place.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        output: str | None,
        loop: bool,
        batch_megabytes: float,
    ):
        if loop and not output:
            raise InputError(
                "A loop needs an output folder in which to keep its progress."
            )
        super().__init__(spark, folder)
        self.output = output or run_folder(spark, "stream")
        self._is_trial = not output
        self._every_minutes = LOOP_MINUTES if loop else None
        self._batch_megabytes = batch_megabytes

    @cached_property
    def store(self) -> SnapshotStore | None:
        """The snapshot store, or None if the snapshots are plain files.

        A stream can't change its source, so in loop mode this blocks until the first snapshot determines the type.
        """
        store = SnapshotStore(self.spark, self.path("outage_records"))
        while self._every_minutes and not (
            store.last_load() or files.has_data(self.spark, store.folder)
        ):
            log.info("Waiting for the first snapshot in %s.", store.folder)
            sleep(60)
        return store if store.last_load() else None

    def run(self, handler: Callable[..., None], *sources: StreamSource) -> None:
        """Run the handler on each micro-batch from the sources."""
        runner.run(sources, self.output, handler, self._every_minutes)

    def run_with_clock(
        self,
        handler: Callable[..., None],
        on_caught_up: Callable[[datetime], None],
        *sources: StreamSource,
    ) -> None:
        """Like ``run``, then pass ``on_caught_up`` the time up to which the sources were read, even with no new data."""
        runner.run_with_clock(
            sources, self.output, handler, on_caught_up, self._every_minutes
        )

    def feed(self, name: str, schema: str) -> StreamSource:
        """Create a streaming source for the named table."""
        path = files.require_path(self.spark, self.path(name), f"table {name}")
        megabytes = self._batch_megabytes
        if self._is_trial:
            if files.is_file(self.spark, path):
                df = self.read(name, schema)
                path = temporary_path(self.spark)
                df.write.option(
                    "maxRecordsPerFile", math.ceil(df.count() / TRIAL_BATCHES**2)
                ).parquet(path)
            # Add 20% headroom to an even split, since a micro-batch only reads whole files.
            megabytes = min(
                megabytes, 1.2e-6 * files.n_bytes(self.spark, path) / TRIAL_BATCHES
            )
        return StreamSource(runner.read_stream(self.spark, path, schema, megabytes))

    def response_feed(self, name: str, schema: str) -> StreamSource:
        """Create a source for a platform's response table, which may appear after the job starts or not at all."""
        if files.exists(self.spark, self.path(name)):
            return self.feed(name, schema)
        return StreamSource(
            runner.read_stream(
                self.spark, self.path(name), schema, self._batch_megabytes
            )
        )

    def snapshot_feed(self) -> StreamSource:
        """Create a source of snapshot rows from a table, a collector's folder or the snapshot store."""
        path = self.path("outage_records")
        if self.store:
            return runner.create_store_source(self.store, self.store.snapshots)
        if is_snapshot_folder(self.spark, path) or not files.has_data(self.spark, path):
            spark = non_vectorized_session(self.spark)
            folder = files.require_path(self.spark, path, "snapshot folder")
            stream = runner.read_stream(
                spark,
                folder,
                schemas.OUTAGE_RECORDS,
                self._batch_megabytes,
                SNAPSHOT_GLOB,
            )
            return StreamSource(with_source_metadata(stream))
        return self.feed("outage_records", schemas.OUTAGE_RECORDS)

    def restating_feed(self) -> StreamSource:
        """Like ``snapshot_feed``, but emit Restatements that fully reload any date on which the store revised polls."""
        if not self.store:
            return StreamSource(self.snapshot_feed().stream, Restatement)

        def read_restatement(load_ids: list[int]) -> Restatement:
            revised_dates = self.store.revised_dates(load_ids)
            return Restatement(
                self.store.snapshots(load_ids, revised_dates), revised_dates
            )

        return runner.create_store_source(self.store, read_restatement)

    def listing_feed(self) -> StreamSource:
        """Create a source for the snapshot file listing, or for the snapshot store's pass listing."""
        store = SnapshotStore(self.spark, self.path("outage_records"))
        if (
            store.last_load()
            or not files.exists(self.spark, self.path("snapshot_files"))
            and self.store
        ):
            return runner.create_store_source(store, store.listing)
        return self.feed("snapshot_files", schemas.SNAPSHOT_FILES)
