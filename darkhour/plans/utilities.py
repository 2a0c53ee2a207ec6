"""Metrics for comparing electric utilities."""

from pyspark.sql import DataFrame, SparkSession

from darkhour.operators import labels, registry, utilities
from darkhour.plans.inputs import Inputs


def utility_marginal_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank utilities by the reference series outage hours each covers beyond those of higher-ranked utilities."""
    inputs = Inputs(spark, data_dir)
    peaks = labels.utility_peaks(labels.with_time_block(inputs.placed(strict=True)))
    return utilities.marginal_coverage(peaks, inputs.clean_series())


def utility_interruption_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer-minutes without power by collector, utility and day, in total and per customer served."""
    inputs = Inputs(spark, data_dir)
    entries = registry.get_current_entries(inputs.registry())
    return utilities.interruption_minutes(
        inputs.snapshots(), inputs.snapshot_files(), entries
    )
