"""Outage events over time: individual outages, county episodes and regional storms."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    expr,
    max_by,
    when,
)

from darkhour.functions.times import (
    SECONDS_PER_HOUR,
    time_bucket_index,
    seconds_between,
)
from darkhour.operators.boundaries import find_junctions
from darkhour.operators.components import connected_components
from darkhour.operators.forecast import issue_time
from darkhour.operators.labels import LABEL_KEY
from darkhour.operators.runs import merge_spans
from darkhour.sources.scratch import checkpoint

OUTAGE_KEY = ["utility_id", "raw_id"]

# Sources reuse ids. An id that reappears after a gap longer than this is treated as a new outage.
ID_REUSE_SECONDS = 6 * SECONDS_PER_HOUR


def filter_identified_outages(records: DataFrame) -> DataFrame:
    """Keep records with an outage id. County feeds are excluded because their raw_id is a county name."""
    return records.where("raw_id != '' AND source_platform != 'countyjson'")


def summarize_outage_lifecycles(records: DataFrame) -> DataFrame:
    """Return each outage's first and last seen times, observation count, and peak and final customer counts."""
    observations = (
        filter_identified_outages(records)
        .groupBy(*OUTAGE_KEY, "observed_at")
        .agg(F.max("customers_out").alias("peak"))
    )
    spans = observations.selectExpr(
        *OUTAGE_KEY,
        "observed_at AS first_at",
        "observed_at AS last_at",
        "1L AS n_sightings",
        "peak",
        "peak AS final",
    )
    outages = merge_spans(
        spans,
        OUTAGE_KEY,
        ID_REUSE_SECONDS,
        n_sightings=F.sum,
        peak=F.max,
        final=lambda name: max_by(name, "last_at"),
    )
    return outages.withColumn(
        "duration_seconds", seconds_between("first_at", "last_at")
    ).selectExpr(
        *OUTAGE_KEY,
        "first_at AS first_seen",
        "last_at AS last_seen",
        "duration_seconds",
        "n_sightings",
        "peak AS peak_customers",
        "final AS last_customers",
    )


def _assign_episode_ids(labels: DataFrame) -> DataFrame:
    """Return flagged labels with an ``hour`` index and an ``episode`` id shared by a county's consecutive hours.

    A county has one label per hour, so the window partition size is bounded by the date range.
    """
    row_number = F.row_number().over(Window.partitionBy("fips").orderBy("hour"))
    flagged = labels.where("outage_flag = 1").withColumn(
        "hour", time_bucket_index("time_block", SECONDS_PER_HOUR)
    )
    return flagged.withColumn("episode", col("hour") - row_number)


def build_episodes(labels: DataFrame, reference: DataFrame) -> DataFrame:
    """Group each county's consecutive flagged hours into episodes, counting those the cleaned reference confirms."""
    confirmed = reference.where("outage_flag = 1").selectExpr(
        *LABEL_KEY, "true AS confirmed"
    )
    return (
        _assign_episode_ids(labels.join(confirmed, LABEL_KEY, "left"))
        .groupBy("fips", "episode")
        .agg(
            expr("min(time_block) AS first_hour"),
            expr("max(time_block) AS last_hour"),
            expr("count(*) AS n_hours"),
            expr("max(customers_out) AS peak_customers"),
            expr("sum(customers_out) AS customer_hours"),
            expr("count(confirmed) AS n_confirmed_hours"),
        )
        .drop("episode")
    )


def evaluate_episode_warnings(labels: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Classify each episode by whether the deduplicated forecasts issued before its start warned of it."""
    episode_window = Window.partitionBy("fips", "episode")
    episode_stats = {
        "first_hour": F.min("time_block").over(episode_window),
        "n_hours": count("*").over(episode_window),
        "peak_customers": F.max("customers_out").over(episode_window),
    }
    verdict = """
        CASE WHEN count(issued_at) = 0 THEN 'unforecast' WHEN NOT bool_or(warns) THEN 'missed'
             WHEN NOT max_by(warns, issued_at) THEN 'withdrawn' ELSE 'warned' END
    """
    warning_hours = (
        seconds_between(expr("min(IF(warns, issued_at, NULL))"), "first_hour")
        / SECONDS_PER_HOUR
    )
    return (
        _assign_episode_ids(labels)
        .withColumns(episode_stats)
        .join(forecasts, LABEL_KEY, "left")
        .withColumn("issued_at", when(issue_time() < col("first_hour"), issue_time()))
        .groupBy("fips", *episode_stats, "issued_at")
        .agg(expr("bool_or(issued_at IS NOT NULL AND forecast_flag = 1) AS warns"))
        .groupBy("fips", *episode_stats)
        .agg(
            expr("count(issued_at) AS n_issues"),
            expr("count_if(warns) AS n_warnings"),
            warning_hours.cast("int").alias("warning_hours"),
            expr(verdict).alias("verdict"),
        )
    )


def cluster_storms(labels: DataFrame, counties: DataFrame) -> DataFrame:
    """Cluster flagged county-hours that are adjacent in space or time into storms.

    Episodes already capture adjacency in time. In each hour, the episodes at a county junction are
    linked to the one with the minimum id, which connects them without enumerating every pair.
    """
    flagged = checkpoint(
        _assign_episode_ids(labels).select(
            *LABEL_KEY, "customers_out", _episode_id().alias("node")
        )
    )
    affected_counties = counties.join(flagged, "fips", "semi")
    edges = flagged.join(
        find_junctions(affected_counties).selectExpr(
            "members", "explode(members) AS fips"
        ),
        "fips",
    ).select(
        F.min("node").over(Window.partitionBy("members", "time_block")).alias("a"),
        col("node").alias("b"),
    )
    members = flagged.join(connected_components(edges), "node", "left").withColumn(
        "storm", coalesce("component", "node")
    )
    hourly_totals = members.groupBy("storm", "time_block").agg(
        F.min("fips").alias("fips"),
        count("*").alias("n"),
        F.sum("customers_out").alias("customers"),
    )
    return (
        hourly_totals.groupBy("storm")
        .agg(
            expr("min(time_block) AS first_hour"),
            expr("min_by(fips, time_block) AS first_fips"),
            expr("max(time_block) AS last_hour"),
            expr("sum(n) AS n_county_hours"),
            expr("sum(customers) AS customer_hours"),
            expr("max(customers) AS peak_customers"),
        )
        .join(
            members.groupBy("storm").agg(count_distinct("fips").alias("n_counties")),
            "storm",
        )
        .select(
            "first_hour",
            "first_fips",
            "last_hour",
            "n_counties",
            "n_county_hours",
            "customer_hours",
            "peak_customers",
        )
    )


def _episode_id() -> Column:
    """Build an episode id prefixed with its first hour, so the episodes of one storm sort close together."""
    return concat_ws(
        "/", F.min("hour").over(Window.partitionBy("fips", "episode")), "fips"
    )
