"""Confidence intervals for the cross-check metrics, using a Poisson bootstrap over whole days.

Hours within a storm are correlated, so resampling individual pairs would understate the uncertainty. Each resample
instead gives each date a Poisson weight (Hanley and MacGibbon, 2006), derived from a hash of the date and resample
index. No random state or stored weights are needed, all counties share the same resamples, and bounds are reproducible.
"""

import sys
from math import exp, factorial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, expr, lit

from darkhour.errors import InputError
from darkhour.functions.times import SECONDS_PER_DAY, time_bucket_index

# With this many resamples, the fraction beyond a 95% bound has a standard error of 0.003.
RESAMPLES = 3000
CONFIDENCE_LEVEL = 0.95

_INTERVALS_SCHEMA = """
    fips STRING, n_days BIGINT, coverage_ratio DOUBLE, ratio_low DOUBLE, ratio_high DOUBLE,
    flag_agreement DOUBLE, agreement_low DOUBLE, agreement_high DOUBLE
"""
# The numerator and denominator of the coverage ratio, then those of the flag agreement.
_SUM_COLUMNS = ("sum_scraped", "sum_reference", "n_agreeing", "n_pairs")
_POISSON_CDF = np.cumsum([exp(-1) / factorial(count) for count in range(18)])
_DAYS_PER_STEP = 256

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def bootstrap_agreement_intervals(
    pairs: DataFrame, level: float = CONFIDENCE_LEVEL, n_resamples: int = RESAMPLES
) -> DataFrame:
    """Compute the coverage ratio and flag agreement with percentile intervals, per county and for 'ALL'.

    Each metric ignores the resamples in which it is undefined. Bounds are null if the metric is null or there is
    only one date. Pairs are pre-aggregated by date, so each group has at most one row per day.
    """
    if not 0 < level < 1 or n_resamples < 1:
        raise InputError(
            "The level lies between 0 and 1, and there is at least one resample."
        )
    daily_df = (
        pairs.withColumn("fips", explode(array("fips", lit("ALL"))))
        .groupBy("fips", time_bucket_index("time_block", SECONDS_PER_DAY).alias("day"))
        .agg(
            _deterministic_sum("customers_scraped"),
            _deterministic_sum("customers_reference"),
            expr("count_if(verdict IN ('both', 'neither'))"),
            F.count("*"),
        )
        .toDF("fips", "day", *_SUM_COLUMNS)
    )
    quantiles = [(1 - level) / 2, (1 + level) / 2]

    def compute_intervals(days: pa.Table) -> pa.Table:
        days = days.sort_by("day")
        sums = np.array([days[name].to_numpy() for name in _SUM_COLUMNS], float)
        resampled = _resample_sums(
            days["day"].to_numpy(), sums, n_resamples if len(days) > 1 else 0
        )
        metrics = [
            _estimate_ratio_with_bounds(
                sums[rows].sum(axis=1), resampled[rows], quantiles
            )
            for rows in ([0, 1], [2, 3])
        ]
        columns = [
            days["fips"][:1],
            [len(days)],
            *(pa.array([x], pa.float64()) for metric in metrics for x in metric),
        ]
        return pa.table(
            columns, [field.split()[0] for field in _INTERVALS_SCHEMA.split(",")]
        )

    # The daily sums are small but expensive to resample, so repartition to stop AQE coalescing them into a few tasks.
    repartitioned_df = daily_df.repartition(
        pairs.sparkSession.sparkContext.defaultParallelism, "fips"
    )
    return repartitioned_df.groupBy("fips").applyInArrow(
        compute_intervals, _INTERVALS_SCHEMA
    )


def poisson_weights(days: np.ndarray, n_resamples: int) -> np.ndarray:
    """Return a deterministic Poisson(1) weight for each day and resample. The hash constants come from SplitMix64."""
    bits = (
        (days.astype(np.int64)[:, None] << 32) + np.arange(1, n_resamples + 1)
    ).view(np.uint64) * 0x9E3779B97F4A7C15
    bits = (bits ^ bits >> 30) * 0xBF58476D1CE4E5B9
    bits = (bits ^ bits >> 27) * 0x94D049BB133111EB
    return _POISSON_CDF.searchsorted((bits ^ bits >> 31) / 2.0**64)


def _resample_sums(days: np.ndarray, sums: np.ndarray, n_resamples: int) -> np.ndarray:
    batches = (
        slice(start, start + _DAYS_PER_STEP)
        for start in range(0, len(days), _DAYS_PER_STEP)
    )
    return sum(
        sums[:, batch] @ poisson_weights(days[batch], n_resamples) for batch in batches
    )


def _estimate_ratio_with_bounds(
    totals: np.ndarray, resampled: np.ndarray, quantiles: list[float]
) -> list[float | None]:
    """Return a ratio's point estimate and its lower and upper bounds, with None for undefined values."""
    numerators, denominators = resampled[:, resampled[1] != 0]
    if not totals[1]:
        return [None, None, None]
    if not len(denominators):
        return [totals[0] / totals[1], None, None]
    return [
        totals[0] / totals[1],
        *np.quantile(numerators / denominators, quantiles, method="inverted_cdf"),
    ]


def _deterministic_sum(name: str) -> Column:
    """Sum a column as decimals for an order-independent result, falling back to doubles if the values don't fit."""
    decimal_sql = f"try_cast({name} AS DECIMAL(28, 15))"
    return expr(
        f"coalesce(IF(count({decimal_sql}) = count({name}), DOUBLE(sum({decimal_sql})), sum(DOUBLE({name}))), 0)"
    )
