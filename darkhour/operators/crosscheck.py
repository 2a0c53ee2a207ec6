"""Measure agreement between the scraped labels and an independent county-hour reference series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    inline,
    isnull,
    lit,
    unix_date,
    when,
)

from darkhour.functions.numbers import finite_or_null, is_flagged, outage_flag
from darkhour.functions.text import state_fips_from_county
from darkhour.functions.times import (
    SECONDS_PER_HOUR,
    time_bucket_index,
    block_start,
    utc_date,
)
from darkhour.operators.correlation import approximate_spearman, pearson, spearman
from darkhour.operators.labels import LABEL_KEY
from darkhour.operators.rows import skew_aware_join
from darkhour.settings import OUTAGE_THRESHOLD
from darkhour.sources.scratch import checkpoint

# A county is well covered if its ratio of scraped to reference customers is within this range.
WELL_COVERED_RANGE = (0.8, 1.25)

# Inputs to the agreement metrics. They are additive, so they can be rolled up from any grouping of the pairs.
PAIR_AGGREGATES = {
    "n_pairs": "count(*)",
    "n_missed": "count_if(verdict = 'missed')",
    "n_false": "count_if(verdict = 'false')",
    "sum_scraped": "sum(DOUBLE(customers_scraped))",
    "sum_reference": "sum(customers_reference)",
}
FLAG_AGREEMENT = "try_divide(n_pairs - n_missed - n_false, n_pairs)"
COVERAGE_RATIO = "try_divide(sum_scraped, sum_reference)"


def with_rejection_reason(series: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` to each row of an exported series; null for valid rows."""
    customers = col("customers_out")
    reason = (
        when(isnull("fips"), "no_county")
        .when(isnull("time_block"), "no_time")
        .when(block_start("time_block") != col("time_block"), "off_the_hour")
        .when(isnull(finite_or_null(customers)), "no_value")
        .when(customers < 0, "negative_value")
    )
    return series.withColumn("reason", reason)


def clean_series(series: DataFrame) -> DataFrame:
    """Drop invalid rows and deduplicate by county-hour, keeping the maximum value."""
    max_customers = F.max("customers_out")
    return (
        with_rejection_reason(series)
        .where("reason IS NULL")
        .groupBy(*LABEL_KEY)
        .agg(
            max_customers.alias("customers_out"),
            outage_flag(max_customers).alias("outage_flag"),
            count("*").alias("n_source_rows"),
            (F.min("customers_out") < max_customers).alias("conflicting"),
        )
    )


def join_with_reference(
    labels: DataFrame, series: DataFrame, threshold: int = OUTAGE_THRESHOLD
) -> DataFrame:
    """Join each label to all reference rows for its county-hour and compare their outage flags in ``verdict``."""
    scraped = labels.selectExpr(*LABEL_KEY, "customers_out AS customers_scraped")
    reference = series.select(
        *LABEL_KEY, finite_or_null(col("customers_out")).alias("customers_reference")
    )
    scraped_flag = is_flagged(col("customers_scraped"), threshold)
    reference_flag = is_flagged(col("customers_reference"), threshold)
    match_status = (
        when(scraped_flag & reference_flag, "both")
        .when(reference_flag, "missed")
        .when(scraped_flag, "false")
        .otherwise("neither")
    )
    pairs = skew_aware_join(reference, scraped, LABEL_KEY)
    return pairs.select(
        *scraped.columns, "customers_reference", match_status.alias("verdict")
    )


def aggregate_pairs(
    pairs: DataFrame, keys: Sequence[Column | str], *extra_aggs: Column
) -> DataFrame:
    """Compute ``PAIR_AGGREGATES`` and any ``extra_aggs`` for each group of pairs."""
    return pairs.groupBy(*keys).agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in PAIR_AGGREGATES.items()),
        *extra_aggs,
    )


def with_agreement(aggregates: DataFrame, suffix: str = "") -> DataFrame:
    """Add the coverage ratio and flag agreement rate to aggregated pairs."""
    return aggregates.selectExpr(
        "*",
        f"{COVERAGE_RATIO} AS coverage_ratio{suffix}",
        f"{FLAG_AGREEMENT} AS flag_agreement{suffix}",
    )


def _values(pairs: DataFrame, *keys: str) -> DataFrame:
    return pairs.selectExpr(
        *keys, "DOUBLE(customers_scraped) AS a", "customers_reference AS b"
    )


def _pearson() -> Column:
    return pearson(col("customers_scraped"), col("customers_reference")).alias(
        "pearson"
    )


def overall_agreement(pairs: DataFrame) -> DataFrame:
    """Return a single row of agreement metrics. ``pairs`` is scanned twice, so checkpoint it first."""
    aggregates = aggregate_pairs(
        pairs,
        [],
        _pearson(),
        F.expr("count(DISTINCT fips) AS n_counties"),
        F.expr("avg(customers_scraped) AS mean_scraped"),
        F.expr("avg(customers_reference) AS mean_reference"),
    )
    return with_agreement(aggregates).select(
        "n_pairs",
        "n_counties",
        "pearson",
        spearman(_values(pairs)).scalar().alias("spearman"),
        "mean_scraped",
        "mean_reference",
        "coverage_ratio",
        "flag_agreement",
        "n_missed",
        "n_false",
    )


def county_ratios(pairs: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the coverage ratio, flag agreement and ``well_covered`` flag per county."""
    well_covered = coalesce(
        col("coverage_ratio").between(*WELL_COVERED_RANGE), lit(False)
    )
    return with_agreement(aggregate_pairs(pairs, ["fips"], *extra_aggs)).withColumn(
        "well_covered", well_covered
    )


def county_agreement(pairs: DataFrame) -> DataFrame:
    """Compute agreement metrics per county, ranking values within each county."""
    pairs = checkpoint(pairs)
    return (
        county_ratios(pairs, _pearson())
        .join(spearman(_values(pairs, "fips"), ["fips"]), "fips", "left")
        .select(
            "fips",
            "n_pairs",
            "pearson",
            "spearman",
            "coverage_ratio",
            "flag_agreement",
            "n_missed",
            "n_false",
            "well_covered",
        )
    )


def state_rank_correlation(pairs: DataFrame) -> DataFrame:
    """Approximate the Spearman correlation per state, plus a nationwide 'ALL' row."""
    by_state = checkpoint(
        _values(
            pairs.withColumn("state_fp", state_fips_from_county("fips")), "state_fp"
        )
    )
    return approximate_spearman(
        by_state.withColumn("state_fp", F.expr("explode(array(state_fp, 'ALL'))")),
        "state_fp",
    )


def daily_trend(pairs: DataFrame, days: int = 7) -> DataFrame:
    """Compute agreement per state and UTC date, both daily and over a trailing window of ``days`` days."""
    daily = with_agreement(
        aggregate_pairs(
            pairs,
            [
                state_fips_from_county("fips").alias("state_fp"),
                utc_date("time_block").alias("dt"),
            ],
        )
    )
    trailing_window = (
        Window.partitionBy("state_fp")
        .orderBy(unix_date("dt"))
        .rangeBetween(1 - days, 0)
    )
    rolling_totals = daily.withColumn("n_daily_pairs", col("n_pairs")).withColumns(
        {name: F.sum(name).over(trailing_window) for name in PAIR_AGGREGATES}
    )
    return with_agreement(rolling_totals, f"_{days}d").selectExpr(
        "state_fp",
        "dt",
        "n_daily_pairs AS n_pairs",
        "coverage_ratio",
        "flag_agreement",
        f"coverage_ratio_{days}d",
        f"flag_agreement_{days}d",
    )


def _filter_to_scraped_period(series: DataFrame, labels: DataFrame) -> DataFrame:
    period = labels.selectExpr(
        "struct(min(time_block) AS first, max(time_block) AS last)"
    ).scalar()
    return series.where(col("time_block").between(period["first"], period["last"]))


def count_unmatched_hours(labels: DataFrame, series: DataFrame) -> DataFrame:
    """Count each county's hours in the scraped period that appear only in the labels or only in a cleaned series."""
    labels = checkpoint(labels)
    scraped = labels.selectExpr(
        *LABEL_KEY, "DOUBLE(customers_out) AS scraped", "outage_flag AS scraped_flag"
    )
    reference = _filter_to_scraped_period(series, labels).selectExpr(
        *LABEL_KEY, "customers_out AS reported", "outage_flag AS reported_flag"
    )
    return (
        scraped.join(reference, LABEL_KEY, "full")
        .groupBy("fips")
        .agg(
            F.expr("count(scraped, reported) AS n_both"),
            F.expr("count_if(reported IS NULL) AS n_only_scraped"),
            F.expr("count_if(scraped IS NULL) AS n_only_reference"),
            F.expr(
                "count_if(scraped IS NULL AND reported_flag = 1) AS n_missed_absent"
            ),
            F.expr("count_if(reported IS NULL AND scraped_flag = 1) AS n_false_absent"),
            F.expr(
                "try_divide(coalesce(sum(scraped), 0), sum(reported)) AS full_coverage_ratio"
            ),
        )
    )


def undercount_by_state(
    labels: DataFrame, series: DataFrame, counties: DataFrame
) -> DataFrame:
    """Sum the customer-hours by which a cleaned series exceeds the labels, per state over the scraped period.

    Missing labels count as zero.
    """
    labels = checkpoint(labels)
    return (
        _filter_to_scraped_period(series, labels)
        .join(
            labels.selectExpr(*LABEL_KEY, "customers_out AS scraped"), LABEL_KEY, "left"
        )
        .groupBy("fips")
        .agg(F.expr("sum(greatest(customers_out - greatest(scraped, 0), 0)) AS unseen"))
        .join(counties, "fips")
        .groupBy("state_postal")
        .agg(F.sum("unseen").alias("unseen"))
    )


def estimate_clock_offsets(
    labels: DataFrame, series: DataFrame, max_shift_hours: int = 12
) -> DataFrame:
    """Find each county's whole-hour offset that best aligns the flagged hours of the labels and a cleaned series."""

    def get_flagged_hours(df: DataFrame) -> DataFrame:
        return df.where("outage_flag = 1").select(
            "fips", time_bucket_index("time_block", SECONDS_PER_HOUR).alias("hour")
        )

    reference_hours = get_flagged_hours(series)
    return (
        get_flagged_hours(labels)
        .selectExpr(
            "*", f"explode(sequence({-max_shift_hours}, {max_shift_hours})) AS shift"
        )
        .withColumn("hour", F.expr("hour + shift"))
        .join(
            reference_hours.withColumn("matched", lit(True)), ["fips", "hour"], "left"
        )
        .groupBy("fips", "shift")
        .agg(count("*").alias("n_flagged"), count("matched").alias("n_matches"))
        .groupBy("fips")
        .agg(
            F.expr("max(n_flagged) AS n_flagged"),
            F.expr(
                "min(struct(-n_matches, abs(shift), shift)).shift AS best_shift_hours"
            ),
            F.expr("max(n_matches) AS n_matches_best"),
            F.expr("max(IF(shift = 0, n_matches, 0)) AS n_matches_unshifted"),
        )
        .join(reference_hours.select("fips").distinct(), "fips")
    )


def compare_definitions(
    labels: DataFrame,
    series: DataFrame,
    thresholds: Sequence[int] = (25, 50, 100, 200, 500),
) -> DataFrame:
    """Compute a confusion matrix against a cleaned series for each label definition and threshold, in one scan.

    Each non-key column of ``labels`` holds one definition's customer count, or null where it yields no label.
    """
    metric_structs = [
        f"""named_struct(
            'definition', '{name}', 'threshold', {threshold},
            'n_both', count_if({name} >= {threshold} AND outage_flag = 1),
            'n_missed', count_if({name} < {threshold} AND outage_flag = 1),
            'n_false', count_if({name} >= {threshold} AND outage_flag = 0),
            'n_neither', count_if({name} < {threshold} AND outage_flag = 0),
            'n_pairs', count({name}), 'sum_scraped', sum(DOUBLE({name})),
            'sum_reference', sum(IF({name} IS NULL, NULL, customers_out)))"""
        for name in labels.drop(*LABEL_KEY).columns
        for threshold in thresholds
    ]
    aggregates = labels.join(series, LABEL_KEY).selectExpr(
        f"array({', '.join(metric_structs)}) AS cases"
    )
    return with_agreement(aggregates.select(inline("cases"))).select(
        "definition",
        "threshold",
        "n_both",
        "n_missed",
        "n_false",
        "n_neither",
        "flag_agreement",
        "coverage_ratio",
    )
