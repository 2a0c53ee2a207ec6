"""Validate the labels against the independent reference series."""

import logging

from pyspark.sql import DataFrame, SparkSession

from darkhour.errors import InputError
from darkhour.operators import bootstrap, crosscheck, labels, placement, records
from darkhour.plans.inputs import Inputs
from darkhour.settings import OUTAGE_THRESHOLD
from darkhour.sources import files
from darkhour.sources.scratch import (
    checkpoint,
    checkpoint_with_metrics,
    measured,
    run_folder,
)
from darkhour.sources.series import read_labels, read_reference_series

log = logging.getLogger(__name__)


def load_reference_series(
    spark: SparkSession, series_path: str, output_dir: str
) -> DataFrame:
    """Validate an exported series. Writes ``series``, one value per county-hour, and ``quarantine`` with reasons."""
    raw_series = read_reference_series(spark, series_path)
    rejected, metrics = measured(
        crosscheck.with_rejection_reason(raw_series).where("reason IS NOT NULL"),
        n_rows="count(*)",
    )
    files.overwrite(rejected, f"{output_dir}/quarantine")
    log.info("Quarantined %d rows of the reference series.", metrics.get["n_rows"])
    return files.store_table(
        crosscheck.clean_series(raw_series), f"{output_dir}/series"
    )


def _build_agreement_report(pairs: DataFrame) -> DataFrame:
    pairs, metrics = checkpoint_with_metrics(pairs, n_pairs="count(*)")
    if not metrics["n_pairs"]:
        raise InputError(
            "No county-hour overlaps. Check the dates, and that both sides use UTC hours."
        )
    return crosscheck.overall_agreement(pairs)


def crosscheck_labels(
    spark: SparkSession,
    labels_path: str,
    series_path: str,
    threshold: int = OUTAGE_THRESHOLD,
) -> DataFrame:
    """Measure how well a stored label table agrees with an exported reference series."""
    series = read_reference_series(spark, series_path)
    return _build_agreement_report(
        crosscheck.join_with_reference(
            read_labels(spark, labels_path), series, threshold
        )
    )


def publish_verification_set(
    spark: SparkSession, labels_path: str, series_path: str, output_dir: str
) -> DataFrame:
    """Write the ``labels`` of well-covered counties, and the ``excluded`` counties with their coverage ratio."""
    return _publish(
        read_labels(spark, labels_path),
        read_reference_series(spark, series_path),
        output_dir,
    )


def _publish(label_table: DataFrame, series: DataFrame, output_dir: str) -> DataFrame:
    pairs = crosscheck.join_with_reference(label_table, series)
    ratios = crosscheck.county_ratios(pairs).select(
        "fips", "coverage_ratio", "well_covered"
    )
    counties = checkpoint(
        label_table.select("fips").distinct().join(ratios, "fips", "left")
    )
    files.overwrite(
        counties.where("well_covered IS NOT TRUE").drop("well_covered"),
        f"{output_dir}/excluded",
    )
    well_covered_labels = label_table.join(
        counties.where("well_covered").drop("well_covered"), "fips"
    )
    return files.store_table(well_covered_labels, f"{output_dir}/labels")


def reference_series_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and store the reference series, and return the stored table."""
    return load_reference_series(
        spark,
        Inputs(spark, data_dir).path("reference_series"),
        run_folder(spark, "series"),
    )


def crosscheck_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every overlapping county-hour, with the direction of any disagreement."""
    return Inputs(spark, data_dir).pairs()


def crosscheck_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the correlation, coverage ratio and flag agreement between labels and reference series."""
    return _build_agreement_report(Inputs(spark, data_dir).pairs())


def crosscheck_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute agreement per county, flagging the counties whose coverage ratio is near 1."""
    return crosscheck.county_agreement(Inputs(spark, data_dir).pairs())


def crosscheck_confidence_intervals(
    spark: SparkSession,
    data_dir: str,
    level: float = bootstrap.CONFIDENCE_LEVEL,
    n_resamples: int = bootstrap.RESAMPLES,
) -> DataFrame:
    """Compute coverage ratio and flag agreement with day-level block bootstrap intervals, per county and overall."""
    return bootstrap.bootstrap_agreement_intervals(
        Inputs(spark, data_dir).pairs(), level, n_resamples
    )


def verification_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels for forecast verification: those of counties where scraped data tracks the reference series."""
    inputs = Inputs(spark, data_dir)
    return _publish(
        checkpoint(inputs.labels()),
        inputs.reference_series(),
        run_folder(spark, "verification"),
    )


def crosscheck_absent_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the outage hours that the overlap comparison misses because one side has no matching row."""
    inputs = Inputs(spark, data_dir)
    return crosscheck.count_unmatched_hours(inputs.labels(), inputs.clean_series())


def crosscheck_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute coverage ratio and flag agreement per state and day, to detect drift in the scraped data."""
    return crosscheck.daily_trend(Inputs(spark, data_dir).pairs())


def crosscheck_clock_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find counties whose two series agree better when shifted by whole hours, which suggests one isn't in UTC."""
    inputs = Inputs(spark, data_dir)
    return crosscheck.estimate_clock_offsets(inputs.labels(), inputs.clean_series())


def crosscheck_label_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare agreement across the aggregation rules and thresholds applied to scraped counts."""
    inputs = Inputs(spark, data_dir)
    valid_records = records.filter_valid_timestamps(
        records.with_canonical_time_flag(inputs.snapshots()), strict=False
    )
    counts = labels.labels_by_definition(
        placement.place(valid_records, inputs.index), summable="canonical"
    )
    return crosscheck.compare_definitions(counts, inputs.clean_series())


def approx_spearman_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Spearman rank correlation per state and nationally, for series too large to rank exactly."""
    return crosscheck.state_rank_correlation(Inputs(spark, data_dir).pairs())
