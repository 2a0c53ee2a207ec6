"""Label tables that incrementally merge new and late-arriving records without a full rebuild."""

import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    isnull,
    lit,
    struct,
)

from darkhour.concurrency import run_concurrently
from darkhour.functions.times import (
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    micros_between,
    utc_date,
)
from darkhour.operators import labels, placement
from darkhour.operators.cadence import FILE_KEY
from darkhour.operators.records import filter_valid_timestamps, with_parsed_timestamp
from darkhour.operators.spatial import CountyIndex
from darkhour.sources import files, schemas
from darkhour.sources.partitioned_table import PartitionedTable
from darkhour.sources.scratch import checkpoint_with_metrics, checkpoint_and_coalesce
from darkhour.sources.state_table import StateTable

log = logging.getLogger(__name__)

# Each file adds about 200 bytes to the broadcast. Batches with more overdue files fall back to a shuffle join.
MAX_BROADCAST_FILES = 1_000_000

_PEAKS = "fips STRING, time_block TIMESTAMP, utility_id STRING, customers_out BIGINT"


class Restatement(NamedTuple):
    """A batch of snapshot rows with the complete data for ``whole_dates``, superseding earlier rows for those dates."""

    rows: DataFrame
    whole_dates: Collection[date] = ()


class LabelTable:
    """Maintains the ``labels_by_date`` table and the per-utility ``peaks`` that are summed to produce it.

    A late record may raise one utility's peak, and that update can't be applied to a stored sum alone.
    ``counters`` names extra columns of the peaks table that are summed across batches and utilities.
    """

    def __init__(self, spark: SparkSession, folder: str, counters: Sequence[str] = ()):
        counter_ddl = "".join(f", {name} BIGINT" for name in counters)
        self.peaks = StateTable(spark, f"{folder}/peaks", _PEAKS + counter_ddl)
        self.labels = PartitionedTable(
            spark, f"{folder}/labels_by_date", schemas.LABELS + counter_ddl
        )
        self._sums = [F.sum(name).alias(name) for name in counters]

    def merge(
        self,
        step: int | str,
        new_peaks: DataFrame,
        restated_dates: Collection[date] = (),
    ) -> list:
        """Merge a batch's utility peaks, rewrite the labels for the affected dates, and return those dates.

        For ``restated_dates`` the batch overwrites the stored peaks, so labels can also decrease or be deleted.
        """
        new_peaks, dates = self.peaks.touched_by(with_date_partition(new_peaks))
        upsert_dates = set(dates).difference(restated_dates)
        self.peaks.merge(
            step,
            lambda: with_date_partition(
                labels.utility_peaks(
                    new_peaks.unionByName(self.peaks.read(upsert_dates)), *self._sums
                )
            ),
            derive=lambda peaks: self.labels.replace(
                with_date_partition(labels.labels_from_peaks(peaks, *self._sums))
            ),
            replaced=restated_dates,
        )
        self.labels.clear(
            day for day in restated_dates if str(day) not in self.peaks.partitions()
        )
        return [*upsert_dates, *restated_dates]

    def read(self) -> DataFrame:
        """Return the current labels."""
        return self.labels.read().drop("dt")


class LabelState:
    """Like LabelTable, but for a stream's internal state, which doesn't need a directory per date."""

    def __init__(self, spark: SparkSession, folder: str):
        self.peaks = StateTable(spark, f"{folder}/peaks", _PEAKS)
        self.labels = StateTable(spark, f"{folder}/working_labels", schemas.LABELS)

    def merge(
        self, batch_id: int, new_peaks: DataFrame, restated_dates: Collection[date] = ()
    ) -> list:
        """Like ``LabelTable.merge``. An interrupted batch must be retried before the next one is merged."""
        new_peaks, dates = self.peaks.touched_by(with_date_partition(new_peaks))
        upsert_dates = set(dates).difference(restated_dates)

        def compute_peaks() -> DataFrame:
            return with_date_partition(
                labels.utility_peaks(
                    new_peaks.unionByName(self.peaks.read(upsert_dates))
                )
            )

        def compute_labels() -> DataFrame:
            # The first merge also backfills labels for any existing peaks.
            return with_date_partition(
                labels.labels_from_peaks(
                    self.peaks.read(dates if self.labels.last_step() else None)
                )
            )

        self.peaks.merge(batch_id, compute_peaks, replaced=restated_dates)
        self.labels.merge(batch_id, compute_labels, replaced=restated_dates)
        return [*upsert_dates, *restated_dates]


def with_date_partition(df: DataFrame) -> DataFrame:
    """Add the ``dt`` partition column, the UTC date of ``time_block``."""
    return df.withColumn("dt", utc_date("time_block"))


class LiveLabels:
    """Maintains the label table for a snapshot stream. Records update their hour however late they arrive."""

    def __init__(self, spark: SparkSession, folder: str, index: CountyIndex):
        self.table = LabelTable(spark, folder)
        self.folder = folder
        self.index = index

    def __call__(self, snapshots: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch of raw snapshot rows and write the counts of dropped rows by reason."""
        peaks, counts = labels.compute_peaks_with_counts(
            placement.classify(
                with_parsed_timestamp(snapshots, strict=False), self.index
            )
        )
        self.table.merge(batch_id, peaks)
        log.info("Batch %d: %s", batch_id, counts)
        columns = ", ".join(
            f"{value}L AS {name}" for name, value in asdict(counts).items()
        )
        files.overwrite(
            snapshots.sparkSession.sql(f"SELECT {columns}"),
            f"{self.folder}/counts/batch={batch_id}",
        )

    def read(self) -> DataFrame:
        """Return the current labels."""
        return self.table.read()


class FinalizedLabels:
    """Maintains labels that are final once their hour's deadline has passed. Late records go to a side table.

    Lateness is based on file arrival time rather than processing time, so a restart or backfill publishes
    the same labels. For the same reason, dates revised by a snapshot store are re-evaluated.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        index: CountyIndex,
        listing: Callable[[], DataFrame],
        grace_hours: int = 2,
    ):
        self.table = LabelTable(spark, folder, counters=["n_late"])
        self.folder = folder
        self.index = index
        self.listing = listing
        self.deadline_micros = (1 + grace_hours) * SECONDS_PER_HOUR * MICROS_PER_SECOND

    def __call__(self, batch: Restatement, batch_id: int) -> None:
        """Merge a micro-batch's on-time records and write the late ones to the side table."""
        overdue = self._overdue_files(batch.rows)
        late_records = (
            self._judged(batch.rows, overdue, "inner")
            .where("NOT in_time")
            .drop("in_time")
        )
        flagged = self._judged(batch.rows, overdue, "left")
        masked = flagged.withColumn(
            "customers_out", expr("IF(in_time, customers_out, NULL)")
        )
        peaks = labels.utility_peaks(masked, expr("count_if(NOT in_time) AS n_late"))
        run_concurrently(
            late_records.sparkSession,
            lambda: self._set_aside(late_records, batch_id, batch.whole_dates),
            lambda: self.table.merge(batch_id, peaks, batch.whole_dates),
        )

    def _overdue_files(self, df: DataFrame) -> DataFrame:
        """Return ``overdue_file`` and ``landed_at`` for files that are unlisted or missed their first hour's deadline.

        Only these files can contain late records. They are a small part of the listing, so they can be broadcast.
        """
        first_hours = (
            _to_hourly_records(df)
            .groupBy(*FILE_KEY)
            .agg(F.min("time_block").alias("time_block"))
        )
        first_hours, bounds = checkpoint_with_metrics(
            first_hours, first="min(file_name)", last="max(file_name)"
        )
        # File names sort chronologically and this filter is pushed down to the scan, so older listings are skipped.
        listing = self.listing().where(
            col("file_name").between(lit(bounds["first"]), lit(bounds["last"]))
        )
        is_on_time = self._in_time(
            F.max("landed_at").over(Window.partitionBy(*FILE_KEY))
        )
        overdue = (
            first_hours.join(listing, FILE_KEY, "left")
            .withColumn("in_time", is_on_time)
            .where("NOT in_time")
        )
        overdue, metrics = checkpoint_and_coalesce(
            overdue.select(struct(*FILE_KEY).alias("overdue_file"), "landed_at")
        )
        return (
            broadcast(overdue) if metrics["n_rows"] <= MAX_BROADCAST_FILES else overdue
        )

    def _judged(self, df: DataFrame, overdue: DataFrame, join_type: str) -> DataFrame:
        """Geocode records and add ``in_time``. A 'left' join keeps all files, an 'inner' join only overdue ones."""
        joined = df.join(overdue, struct(*FILE_KEY) == col("overdue_file"), join_type)
        geocoded = placement.place(_to_hourly_records(joined), self.index)
        record_columns = geocoded.drop(*FILE_KEY, *overdue.columns).columns
        is_on_time = isnull("overdue_file") | self._in_time("landed_at")
        return geocoded.select(
            *FILE_KEY, *record_columns, "landed_at", is_on_time.alias("in_time")
        )

    def _in_time(self, landed_at: Column | str) -> Column:
        return coalesce(
            micros_between("time_block", landed_at) <= self.deadline_micros, lit(False)
        )

    def _set_aside(
        self, late_records: DataFrame, batch_id: int, restated_dates: Collection[date]
    ) -> None:
        """Write late records to the append-only side table. ``restated_dates`` marks a date's first valid batch."""
        files.overwrite(late_records, f"{self.folder}/late_records/batch={batch_id}")
        if restated_dates:
            dates_df = late_records.sparkSession.range(1).select(
                explode(lit(sorted(restated_dates))).alias("dt")
            )
            files.overwrite(dates_df, f"{self.folder}/restated_dates/batch={batch_id}")

    def read(self) -> DataFrame:
        """Return the labels computed from on-time records. Hours with only late records have a null label."""
        return self.table.read()


def _to_hourly_records(snapshots: DataFrame) -> DataFrame:
    return labels.with_time_block(filter_valid_timestamps(snapshots, strict=True))


def read_current_late_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the late records written by FinalizedLabels, excluding those superseded by a later restatement."""
    late_records = with_date_partition(
        spark.read.parquet(
            files.require_path(spark, f"{folder}/late_records", "table of late records")
        )
    )
    restatements = files.read_or_empty(
        spark, f"{folder}/restated_dates", "dt DATE, batch INT"
    )
    latest = restatements.groupBy("dt").agg(F.max("batch").alias("restated_in"))
    return (
        late_records.join(latest, "dt", "left")
        .where("batch >= coalesce(restated_in, 0)")
        .drop("dt", "restated_in")
    )
