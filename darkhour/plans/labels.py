"""Jobs that build the county-hour label table, its variants and coverage reports."""

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from darkhour.errors import InputError
from darkhour.operators import cadence, labels, placement, records, recovery
from darkhour.operators.spatial import CountyIndex
from darkhour.plans.inputs import Inputs
from darkhour.settings import BLOCK_MINUTES, CLIMATOLOGY_RATE, OUTAGE_THRESHOLD
from darkhour.sources import files
from darkhour.sources.boundaries import read_counties
from darkhour.sources.scratch import (
    checkpoint,
    checkpoint_with_metrics,
    measured,
    run_folder,
)
from darkhour.sources.snapshot_store import SnapshotStore
from darkhour.sources.snapshots import read_snapshots, snapshot_data_files
from darkhour.streaming.labels import LabelTable
from darkhour.streaming.store_labels import StoreLabels

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LabelRun:
    """Result of a label run: the written table, its underlying utility peaks and the run metrics."""

    table: DataFrame
    peaks: DataFrame
    counts: labels.PlacementCounts
    n_labels: int
    positive_rate: float
    n_overflows: int


def write_labels(
    classified: DataFrame,
    output: str,
    block_minutes: int = BLOCK_MINUTES,
    threshold: int = OUTAGE_THRESHOLD,
    apart_by: Sequence[str] = (),
) -> LabelRun:
    """Aggregate classified records and overwrite the ``labels`` table.

    Raises ``InputError`` and leaves the table unchanged if no record is assigned to a county.
    """
    peaks, counts = labels.compute_peaks_with_counts(
        classified, block_minutes, apart_by
    )
    if not counts.n_placed:
        raise InputError(
            f"No record could be placed in a county; check the time window and the boundaries. {counts}"
        )
    labels_df, metrics = measured(
        labels.labels_from_peaks(
            labels.utility_peaks(peaks) if apart_by else peaks, threshold=threshold
        ),
        n_labels="count(*)",
        positive_rate="avg(outage_flag)",
        n_overflows="count_if(customers_out IS NULL)",
    )
    run = LabelRun(
        files.store_table(labels_df, f"{output}/labels"), peaks, counts, **metrics.get
    )
    log.info("%s", counts)
    if run.n_overflows:
        log.warning(
            "%d labels have a null customers_out because their counts overflow.",
            run.n_overflows,
        )
    log.info(
        "Wrote %d labels to %s; %.3f are positive, against a climatology of %.3f.",
        run.n_labels,
        output,
        run.positive_rate,
        CLIMATOLOGY_RATE,
    )
    return run


def build_labels(
    spark: SparkSession,
    snapshots_path: str,
    boundaries_path: str,
    output: str,
    start: str | None = None,
    end: str | None = None,
    block_minutes: int = BLOCK_MINUTES,
    threshold: int = OUTAGE_THRESHOLD,
) -> DataFrame:
    """Aggregate raw snapshots into the ``labels`` table, optionally from ``start`` to ``end`` (UTC, inclusive)."""
    filtered = records.filter_time_window(
        read_snapshots(spark, snapshots_path), start, end
    )
    index = CountyIndex(read_counties(spark, boundaries_path))
    return write_labels(
        placement.classify(filtered, index), output, block_minutes, threshold
    ).table


def merge_snapshots(snapshots: DataFrame, index: CountyIndex, table_dir: str) -> None:
    """Merge snapshot rows into a label table and record their source files in ``merged_files``.

    The files are recorded last. A run that fails before then is safe to retry because merging peaks
    is idempotent.
    """
    spark = snapshots.sparkSession
    classified = placement.classify(
        records.with_parsed_timestamp(snapshots, strict=False), index
    )
    peaks, counts = labels.compute_peaks_with_counts(classified)
    LabelTable(spark, table_dir).merge(uuid.uuid4().hex, peaks)
    _record_merged_files(snapshots, table_dir)
    log.info("Merged into %s: %s", table_dir, counts)


def _record_merged_files(snapshots: DataFrame, table_dir: str) -> None:
    new_files = snapshots.select(*cadence.FILE_KEY).subtract(
        _read_merged_files(snapshots.sparkSession, table_dir)
    )
    new_files.write.mode("append").parquet(f"{table_dir}/merged_files")


def _read_merged_files(spark: SparkSession, table_dir: str) -> DataFrame:
    return files.read_or_empty(
        spark, f"{table_dir}/merged_files", "collector_id BIGINT, file_name STRING"
    )


def refresh_labels(
    spark: SparkSession,
    snapshots_path: str,
    boundaries_path: str,
    output: str,
    collector_id: int = 0,
) -> DataFrame:
    """Incrementally refresh ``labels_by_date``, rewriting only the date partitions affected by new snapshots.

    Only unprocessed files are read. Files are tracked by full path, so several collectors' directories can
    feed one table; ``collector_id`` identifies the directory's collector. For a snapshot store, the change
    feed is read instead, so revisions can also decrease label values or delete labels.
    """
    store = SnapshotStore(spark, snapshots_path)
    if store.last_load():
        consumer = StoreLabels(
            store, output, CountyIndex(read_counties(spark, boundaries_path))
        )
        if pending_loads := consumer.pending():
            _record_merged_files(store.snapshots(pending_loads), output)
        consumer.catch_up()
        return consumer.read().drop("n_records")
    manifest = f"{output}/read_files"
    all_files = snapshot_data_files(spark, snapshots_path)
    new_files = checkpoint(
        all_files.subtract(
            files.read_or_empty(spark, manifest, "path STRING, modified_at TIMESTAMP")
        )
    )
    if paths := [row.path for row in new_files.collect()]:
        snapshots = read_snapshots(spark, snapshots_path, collector_id, only=paths)
        merge_snapshots(
            snapshots, CountyIndex(read_counties(spark, boundaries_path)), output
        )
        new_files.write.mode("append").parquet(manifest)
    return LabelTable(spark, output).read()


def _build_from_data_dir(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    paths = map(Inputs(spark, data_dir).path, ("outage_records", "counties"))
    return build_labels(spark, *paths, run_folder(spark, "labels"), **options)


def county_hour_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customers without power per county-hour, flagging counts at or above the outage threshold."""
    return _build_from_data_dir(spark, data_dir)


def county_hour_labels_window(
    spark: SparkSession,
    data_dir: str,
    start: str | None = "2024-08-28",
    end: str | None = "2024-09-01",
) -> DataFrame:
    """Build the label table from records observed between ``start`` and ``end``."""
    return _build_from_data_dir(spark, data_dir, start=start, end=end)


def county_quarter_hour_labels(
    spark: SparkSession,
    data_dir: str,
    block_minutes: int = 15,
    threshold: int = OUTAGE_THRESHOLD,
) -> DataFrame:
    """Build labels in time blocks that match the polling interval of continuous collection."""
    return labels.build_peak_labels(
        Inputs(spark, data_dir).placed(strict=True), block_minutes, threshold
    )


def county_hour_summed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build labels by summing each utility's concurrent outages in a county before taking the hourly peak."""
    return labels.build_summed_labels(Inputs(spark, data_dir).placed(strict=True))


def utility_hour_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each utility's contribution to every label and the time of its peak."""
    return labels.peaks_with_first_seen(Inputs(spark, data_dir).placed(strict=True))


def county_hour_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Densify the labels, filling in missing hours as either quiet or unobserved."""
    inputs = Inputs(spark, data_dir)
    valid_records = records.filter_valid_timestamps(
        records.mask_noncanonical_collectors(inputs.snapshots()), strict=False
    )
    peaks = checkpoint(
        labels.collector_peaks(placement.place(valid_records, inputs.index))
    )
    labels_df = labels.labels_from_peaks(labels.utility_peaks(peaks))
    county_collectors = peaks.select("fips", "collector_id").distinct()
    return labels.densify(
        labels_df, county_collectors, cadence.passes(inputs.snapshot_files())
    )


def area_crosswalk_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build labels that include records with only an area name, and report names that match no county."""
    inputs = Inputs(spark, data_dir)
    hourly = labels.area_peaks(
        placement.with_area_key(
            placement.classify(inputs.records(strict=True), inputs.index)
        )
    )
    peaks = checkpoint(placement.apply_crosswalk(hourly, inputs.area_crosswalk()))

    report_path = run_folder(spark, "unmatched-areas")
    unmatched, metrics = measured(labels.unmatched_areas(peaks), n_areas="count(*)")
    files.overwrite(unmatched, report_path)
    log.info(
        "%d area labels have no county; they are listed in %s.",
        metrics.get["n_areas"],
        report_path,
    )

    n_crosswalk = F.sum("n_crosswalk_records").alias("n_crosswalk_records")
    return labels.labels_from_peaks(
        labels.utility_peaks(peaks.where("fips IS NOT NULL"), n_crosswalk), n_crosswalk
    )


def labels_incremental_refresh(
    spark: SparkSession, data_dir: str, cutoff: str = "2024-09-01T00:30:00Z"
) -> DataFrame:
    """Build the label table as of the cutoff, merge the files that landed later, and return the changes."""
    inputs = Inputs(spark, data_dir)
    snapshots = inputs.snapshots()
    table_dir = run_folder(spark, "labels")
    initial_files = inputs.snapshot_files().where(
        col("landed_at") < records.parse_utc_timestamp(cutoff)
    )
    initial_files, bounds = checkpoint_with_metrics(
        initial_files, first="min(file_name)", last="max(file_name)"
    )
    # File names sort chronologically and this predicate is pushed down to the scan, so later snapshots are skipped.
    pruned_snapshots = snapshots.where(
        col("file_name").between(lit(bounds["first"]), lit(bounds["last"]))
    )
    table = LabelTable(spark, table_dir)
    merge_snapshots(
        pruned_snapshots.join(initial_files, cadence.FILE_KEY, "semi"),
        inputs.index,
        table_dir,
    )
    initial_labels = checkpoint(table.read())
    merge_snapshots(
        snapshots.join(_read_merged_files(spark, table_dir), cadence.FILE_KEY, "anti"),
        inputs.index,
        table_dir,
    )
    return labels.changes(initial_labels, table.read())


def build_repaired_labels(
    spark: SparkSession, snapshots_path: str, boundaries_path: str, output: str
) -> DataFrame:
    """Write ``labels``, including unmatched points whose swapped, unsigned or projected coordinates are repairable."""
    index = CountyIndex(read_counties(spark, boundaries_path))
    valid_records = records.filter_valid_timestamps(
        read_snapshots(spark, snapshots_path), strict=False
    )
    peaks, counts = recovery.repaired_peaks(
        placement.classify(valid_records, index), index
    )
    log.info("Stray records by their repair: %s", counts)
    n_repaired = F.sum("n_repaired").alias("n_repaired")
    labels_df = labels.labels_from_peaks(
        labels.utility_peaks(peaks, n_repaired), n_repaired
    )
    return files.store_table(labels_df, f"{output}/labels")


def coordinate_repair_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build labels that include records whose swapped, unsigned or projected coordinates are repairable."""
    paths = map(Inputs(spark, data_dir).path, ("outage_records", "counties"))
    return build_repaired_labels(spark, *paths, run_folder(spark, "repaired-labels"))


def standby_failover_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build labels, falling back to standby collectors for utility-hours with no primary collector records."""
    inputs = Inputs(spark, data_dir)
    primary = inputs.records(strict=False).withColumn("standby", lit(False))
    standby = records.filter_valid_timestamps(
        inputs.standby_snapshots(), strict=False
    ).withColumn("standby", lit(True))
    combined = primary.unionByName(standby, allowMissingColumns=True)
    return labels.failover_labels(placement.classify(combined, inputs.index))


def label_rate_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the positive label rate with the climatology, overall and by state and month."""
    return labels.positive_rates(Inputs(spark, data_dir).labels())


def coverage_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every county with its all-time peak. Counties without a peak have never been observed."""
    inputs = Inputs(spark, data_dir)
    return labels.county_coverage(inputs.labels(), inputs.counties())
