"""Queries that track outages over time."""

from pyspark.sql import DataFrame, SparkSession

from darkhour.operators import events
from darkhour.plans.inputs import Inputs


def outage_lifecycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each outage with its observation times, duration and peak."""
    return events.summarize_outage_lifecycles(
        Inputs(spark, data_dir).records(strict=True)
    )


def county_outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each county's consecutive flagged hours into episodes, marking those that the reference series confirms."""
    inputs = Inputs(spark, data_dir)
    return events.build_episodes(inputs.labels(), inputs.clean_series())


def storm_footprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster flagged county-hours that are adjacent in space or time into regional outage events."""
    inputs = Inputs(spark, data_dir)
    return events.cluster_storms(inputs.labels(), inputs.counties())
