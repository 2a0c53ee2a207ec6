"""Audits of the collection schedule."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from darkhour.errors import InputError
from darkhour.operators import cadence
from darkhour.plans.inputs import Inputs
from darkhour.settings import GAP_TOLERANCE, LOOP_MINUTES, PASS_INTERVAL_MINUTES
from darkhour.sources.snapshot_store import SnapshotStore
from darkhour.sources.snapshots import list_snapshot_folder


def _read_passes(spark: SparkSession, folder: str) -> DataFrame:
    store = SnapshotStore(spark, folder)
    return (
        store.read("passes")
        if store.last_load()
        else cadence.passes(list_snapshot_folder(spark, folder))
    )


def _audit_cadence(
    passes: DataFrame, intervals: Sequence[int], tolerance: float
) -> DataFrame:
    if passes.isEmpty():
        raise InputError(
            "No pass found: no file is named snapshot_yyyyMMddTHHmmssZ.parquet."
        )
    return cadence.audit_cadence(passes, intervals, tolerance)


def audit_folder(
    spark: SparkSession,
    folder: str,
    interval_minutes: int = PASS_INTERVAL_MINUTES,
    tolerance: float = GAP_TOLERANCE,
) -> DataFrame:
    """Check whether a snapshot folder or store contains every scheduled pass."""
    return _audit_cadence(_read_passes(spark, folder), [interval_minutes], tolerance)


def folder_gaps(
    spark: SparkSession,
    folder: str,
    interval_minutes: int = PASS_INTERVAL_MINUTES,
    tolerance: float = GAP_TOLERANCE,
) -> DataFrame:
    """List the gaps between the passes in a snapshot folder or store."""
    return cadence.find_gaps(_read_passes(spark, folder), interval_minutes, tolerance)


def cadence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each collector's passes against an hourly and a 15-minute schedule."""
    passes = cadence.passes(Inputs(spark, data_dir).snapshot_files())
    return _audit_cadence(passes, [PASS_INTERVAL_MINUTES, LOOP_MINUTES], GAP_TOLERANCE)


def cadence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the gaps in each collector's hourly passes, with the number of passes missed."""
    return cadence.find_gaps(cadence.passes(Inputs(spark, data_dir).snapshot_files()))


def pass_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the file listing with the stored records to find unlisted, unrecognized, empty or late files."""
    inputs = Inputs(spark, data_dir)
    return cadence.reconcile_listing(inputs.snapshot_files(), inputs.snapshots())


def gap_lost_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the outage hours missed in the collector's counties during each gap, according to the reference series."""
    inputs = Inputs(spark, data_dir)
    collector_counties = (
        inputs.placed(strict=True).select("fips", "collector_id").distinct()
    )
    return cadence.find_outages_in_gaps(
        cadence_gaps(spark, data_dir), collector_counties, inputs.clean_series()
    )


def hourly_schedule_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the labels, flags and customers that would be lost by downsampling the passes to an hourly schedule."""
    inputs = Inputs(spark, data_dir)
    return cadence.measure_downsampling_loss(
        inputs.placed(strict=True), inputs.snapshot_files()
    )
