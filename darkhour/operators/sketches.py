"""Sketch-based approximations of metrics that would need a full sort or shuffle to compute exactly."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

from darkhour.functions.text import state_fips_from_county
from darkhour.functions.times import utc_date
from darkhour.operators.events import filter_identified_outages

# 2 ** 15 registers give a standard error of 0.6% in at most 32 KB per day.
HLL_BITS = 15

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000


def daily_outage_sketches(records: DataFrame) -> DataFrame:
    """Return the outage record count and a HyperLogLog sketch of (utility, id) pairs for each UTC date."""
    # Length-prefix the utility id so that different pairs never produce the same key.
    outage_key = expr("concat(length(utility_id), ':', utility_id, raw_id)")
    return (
        filter_identified_outages(records)
        .groupBy(utc_date("observed_at").alias("dt"))
        .agg(
            count("*").alias("n_records"),
            hll_sketch_agg(outage_key, HLL_BITS).alias("outage_ids"),
        )
    )


def estimate_distinct_outages(daily_sketches: DataFrame) -> DataFrame:
    """Count records and estimate distinct outage ids per day, per month and overall ('ALL')."""
    periods = "explode(array(STRING(dt), date_format(dt, 'yyyy-MM'), 'ALL')) AS period"
    return (
        daily_sketches.selectExpr("*", periods)
        .groupBy("period")
        .agg(
            F.sum("n_records").alias("n_records"),
            hll_sketch_estimate(hll_union_agg("outage_ids")).alias("n_outage_ids"),
        )
    )


def estimate_size_quantiles(located_records: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of ``customers_out`` per state and platform."""
    return (
        located_records.groupBy(
            state_fips_from_county("fips").alias("state_fp"), "source_platform"
        )
        .agg(
            count("*").alias("n_records"),
            percentile_approx(
                "customers_out", [0.5, 0.9, 0.99], QUANTILE_ACCURACY
            ).alias("sizes"),
        )
        .selectExpr("*", "sizes[0] AS p50", "sizes[1] AS p90", "sizes[2] AS p99")
        .drop("sizes")
    )
