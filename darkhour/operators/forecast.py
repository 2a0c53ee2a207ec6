"""Verification of outage forecasts. A case is a forecast paired with the observed flag for its hour."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lag,
    lit,
    map_from_arrays,
    struct,
    timestamp_seconds,
    unix_seconds,
)

from darkhour.errors import InputError
from darkhour.functions.text import county_code, state_fips_from_county
from darkhour.functions.times import SECONDS_PER_HOUR, block_start
from darkhour.operators import crosscheck
from darkhour.operators.labels import LABEL_KEY
from darkhour.operators.ordering import with_running_totals
from darkhour.operators.rows import skew_aware_join
from darkhour.settings import CLIMATOLOGY_RATE
from darkhour.sources.scratch import checkpoint

LEAD_HOURS = (1, 6, 12, 24, 48)
MAX_LEAD_HOURS = 48

PROBABILITY_BINS = 10
# Forecast runs are twelve hours apart, so a lead-time band this wide has one forecast per county-hour.
LEAD_BAND_HOURS = 12

# The (forecast flag, observed flag) for each cell of the confusion matrix.
OUTCOMES = {
    "n_hits": (1, 1),
    "n_misses": (0, 1),
    "n_false_alarms": (1, 0),
    "n_quiet": (0, 0),
}
COUNT_COLUMNS = [*OUTCOMES, "n_unscored"]
SCORE_EXPRESSIONS = {
    "detection_rate": "try_divide(n_hits, n_hits + n_misses)",
    "false_alarm_ratio": "try_divide(n_false_alarms, n_hits + n_false_alarms)",
    "success_index": "try_divide(n_hits, n_hits + n_misses + n_false_alarms)",
}


def is_valid_forecast() -> Column:
    """Check that a forecast has a county, an hour-aligned time, a lead time of up to two days, and a binary flag."""
    is_hour_aligned = block_start("time_block") == col("time_block")
    has_valid_fields = expr(
        f"fips IS NOT NULL AND lead_hours BETWEEN 1 AND {MAX_LEAD_HOURS} AND forecast_flag IN (0, 1)"
    )
    return coalesce(is_hour_aligned & has_valid_fields, lit(False))


def standing(forecasts: DataFrame) -> DataFrame:
    """Return the latest valid forecast per county, hour and lead time. Probabilities outside [0, 1] become null.

    Rows are partitioned and sorted by county-hour across all lead times, so a join to labels needs no reshuffle.
    """
    probability = expr(
        "IF(probability BETWEEN 0 AND 1, probability, NULL) AS probability"
    )
    # A table without forecast ids has no reruns to distinguish.
    version = coalesce("forecast_id", lit(0))
    county_hour_window = Window.partitionBy(*LABEL_KEY).orderBy("lead_hours", version)
    return (
        forecasts.where(is_valid_forecast())
        .withColumn("fips", county_code("fips"))
        .withColumn("next_lead", F.lead("lead_hours").over(county_hour_window))
        .where("next_lead IS DISTINCT FROM lead_hours")
        .select(*LABEL_KEY, "lead_hours", "forecast_id", "forecast_flag", probability)
    )


def issue_time() -> Column:
    """Return the time a forecast was issued: its target hour minus its lead time."""
    return timestamp_seconds(
        unix_seconds("time_block") - col("lead_hours") * SECONDS_PER_HOUR
    )


def with_reference_flag(forecasts: DataFrame, reference: DataFrame) -> DataFrame:
    """Add the cleaned reference's ``outage_flag``. Missing hours are 0 within the county's time range, else null."""
    reference = checkpoint(reference.select(*LABEL_KEY, "outage_flag"))
    periods = reference.groupBy("fips").agg(
        F.min("time_block").alias("first"), F.max("time_block").alias("last")
    )
    flag = expr("IF(time_block BETWEEN first AND last, coalesce(outage_flag, 0), NULL)")
    return skew_aware_join(
        forecasts.join(reference, LABEL_KEY, "left"), periods, "fips", "left"
    ).withColumn("outage_flag", flag)


def aggregate_by_county_hour(
    forecasts: DataFrame, observations: DataFrame
) -> DataFrame:
    """Return ``n_forecasts`` across lead times and the maximum ``outage_flag`` per county-hour and forecast flag.

    Forecasts and observations share one aggregation, so an hour's lead times are combined before the shuffle.
    """
    flags = forecasts.select(*LABEL_KEY, "forecast_flag")
    return (
        flags.unionByName(
            observations.select(*LABEL_KEY, "outage_flag"), allowMissingColumns=True
        )
        .groupBy(*LABEL_KEY)
        .agg(
            expr("max(outage_flag) AS outage_flag"),
            expr("count_if(forecast_flag = 0) AS n_no"),
            expr("count_if(forecast_flag = 1) AS n_yes"),
        )
        .selectExpr(
            *LABEL_KEY,
            "outage_flag",
            "stack(2, 0, n_no, 1, n_yes) AS (forecast_flag, n_forecasts)",
        )
        .where("n_forecasts > 0")
    )


def count_outcomes(
    forecasts: DataFrame, keys: Sequence[Column | str], copies: str | None = None
) -> DataFrame:
    """Count each group's cases by outcome. Forecasts without an observed flag are counted as ``n_unscored``.

    ``copies`` optionally names a column with the number of forecasts per row; otherwise each row counts once.
    """

    def count_where(condition: str) -> Column:
        return expr(
            f"sum(IF({condition}, {copies}, 0))" if copies else f"count_if({condition})"
        )

    counts = (
        count_where(f"forecast_flag = {f} AND outage_flag = {o}").alias(name)
        for name, (f, o) in OUTCOMES.items()
    )
    return forecasts.groupBy(*keys).agg(
        *counts, count_where("outage_flag IS NULL").alias("n_unscored")
    )


def with_scores(outcome_counts: DataFrame) -> DataFrame:
    """Add the verification scores derived from the outcome counts."""
    return outcome_counts.withColumns(
        {name: expr(score) for name, score in SCORE_EXPRESSIONS.items()}
    )


def build_persistence_baseline(
    dense_labels: DataFrame, leads: Sequence[int] = LEAD_HOURS
) -> DataFrame:
    """Pair each county-hour's flag with a persistence forecast: the flag observed ``lead_hours`` earlier.

    The dense table has exactly one row per county-hour, so a lead time in hours equals a lag in rows.
    """
    county_window = Window.partitionBy("fips").orderBy("time_block")
    lagged_flags = array(
        *(lag("outage_flag", lead).over(county_window) for lead in leads)
    )
    return dense_labels.withColumn(
        "forecasts", map_from_arrays(lit(list(leads)), lagged_flags)
    ).selectExpr(
        "fips",
        "time_block",
        "outage_flag",
        "explode(forecasts) AS (lead_hours, forecast_flag)",
    )


def score_by_lead(cases: DataFrame, leads: Sequence[int] = LEAD_HOURS) -> DataFrame:
    """Score cases (lead_hours, forecast_flag, outage_flag) by lead time, ignoring those with a null flag.

    Every lead time in ``leads`` gets a row, even if it has no cases.
    """
    placeholders = cases.sparkSession.tvf.explode(lit(list(leads))).toDF("lead_hours")
    return with_scores(
        count_outcomes(
            cases.unionByName(placeholders, allowMissingColumns=True), ["lead_hours"]
        )
    ).drop("n_unscored")


def scores_by_scope(outcome_counts: DataFrame) -> DataFrame:
    """Cube outcome counts over state and lead time, and score every group that has cases."""
    scope = expr(
        "elt(INT(grouping_id()) + 1, 'state_lead', 'state', 'lead', 'all') AS scope"
    )
    return with_scores(
        outcome_counts.where(" + ".join(OUTCOMES) + " > 0")
        .cube("state_fp", "lead_hours")
        .agg(scope, *(F.sum(name).alias(name) for name in OUTCOMES))
        .selectExpr(
            "scope",
            "nvl(state_fp, 'ALL') AS state_fp",
            "nvl(lead_hours, 0) AS lead_hours",
            *OUTCOMES,
        )
    )


def probability_scores(
    outcome_counts: DataFrame, climatology: float = CLIMATOLOGY_RATE
) -> DataFrame:
    """Compute each lead's success index, Brier score and skill, and ROC AUC from counts by lead and probability.

    AUC needs no pairwise join: a positive outranks all negatives with a lower probability and half of the ties.
    """
    class_counts = outcome_counts.selectExpr(
        "*", "n_hits + n_misses AS outages", "n_false_alarms + n_quiet AS calm"
    )
    probability_counts = class_counts.where("outages + calm > 0").selectExpr(
        "*",
        "IF(probability IS NULL, 0, outages) AS yes",
        "IF(probability IS NULL, 0, calm) AS no",
    )

    def brier_sql(probability: str) -> str:
        return f"try_divide(sum(yes * pow(1 - {probability}, 2) + no * pow({probability}, 2)), sum(yes + no))"

    return (
        with_running_totals(
            probability_counts,
            ["probability"],
            {"no_so_far": col("no")},
            within=["lead_hours"],
        )
        .groupBy("lead_hours")
        .agg(
            expr("sum(outages + calm) AS n_cases"),
            expr("sum(outages) AS n_outages"),
            expr(
                "try_divide(sum(n_hits), sum(outages + n_false_alarms)) AS success_index"
            ),
            expr("sum(yes + no) AS n_probabilities"),
            expr(f"{brier_sql('probability')} AS brier_score"),
            expr(
                f"1 - {brier_sql('probability')} / {brier_sql(f'{climatology}D')} AS brier_skill"
            ),
            expr(
                "try_divide(sum(yes * (no_so_far - no / 2)), DOUBLE(sum(yes)) * sum(no)) AS roc_area"
            ),
        )
    )


def compute_reliability_table(
    cases: DataFrame, n_bins: int = PROBABILITY_BINS, band_hours: int = LEAD_BAND_HOURS
) -> DataFrame:
    """Compute the observed outage rate per lead-time band and equal-width probability bin. The last bin includes 1.

    ``calibrated_probability`` is the isotonic regression of the observed rates, which pools adjacent bins
    until the rate is non-decreasing in the forecast probability. Forecasts without a probability or an
    observed flag are ignored, and empty bins are omitted.
    """
    if n_bins < 1 or band_hours < 1:
        raise InputError(
            "There must be at least one bin, and a band must span at least one hour."
        )
    bins = (
        cases.where("probability IS NOT NULL AND outage_flag IS NOT NULL")
        .groupBy(
            expr(
                f"INT(ceil(lead_hours / {band_hours}) * {band_hours}) AS max_lead_hours"
            ),
            expr(
                f"INT(least(floor(probability * {n_bins}), {n_bins - 1})) AS probability_bin"
            ),
        )
        .agg(
            count("*").alias("n_cases"),
            F.sum("outage_flag").alias("n_outages"),
            avg("probability").alias("mean_probability"),
            avg("outage_flag").alias("observed_rate"),
        )
    )
    cumulative_window = Window.partitionBy("max_lead_hours").orderBy("probability_bin")
    forward_window = cumulative_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    # Max-min formula: of the pooled rates of ranges containing the bin, take the min over ends, then max over starts.
    pooled_rate = "(last.outages - first.outages) / (last.cases - first.cases)"
    isotonic_fit = f"array_max(transform(starts, first -> array_min(transform(ends, last -> {pooled_rate}))))"
    preceding_totals = expr(
        "struct(cases - n_cases AS cases, outages - n_outages AS outages)"
    )
    return (
        bins.withColumns(
            {
                "cases": F.sum("n_cases").over(cumulative_window),
                "outages": F.sum("n_outages").over(cumulative_window),
            }
        )
        .withColumn("starts", collect_list(preceding_totals).over(cumulative_window))
        .withColumn(
            "ends", collect_list(struct("cases", "outages")).over(forward_window)
        )
        .selectExpr(*bins.columns, f"{isotonic_fit} AS calibrated_probability")
    )


def scorecard(
    counties: DataFrame, forecasts: DataFrame, dense_labels: DataFrame
) -> DataFrame:
    """Summarize labelled county coverage and the skill of deduplicated forecasts, per state and for 'ALL'.

    ``counties`` has each labelled county with its cross-check counts, if any. A case is trusted if its county
    is well covered and has an observed flag at issue time; that flag serves as the persistence forecast.
    """
    observed = checkpoint(
        dense_labels.where("outage_flag IS NOT NULL").select(*LABEL_KEY, "outage_flag")
    )
    cases = (
        forecasts.join(observed, LABEL_KEY)
        .withColumn("issued_at", issue_time())
        .join(
            observed.toDF("fips", "issued_at", "persistence_flag"),
            ["fips", "issued_at"],
            "left",
        )
        .groupBy("fips", "forecast_flag", "outage_flag", "persistence_flag")
        .agg(count("*").alias("n"))
        .join(counties.select("fips", "well_covered"), "fips")
        .selectExpr(
            "* EXCEPT (well_covered)",
            "IF(well_covered AND persistence_flag IS NOT NULL, n, 0) AS n_trusted",
        )
    )

    def success_index(flag_col: str, count_col: str) -> Column:
        return expr(
            f"try_divide(sum({count_col} * ({flag_col} & outage_flag)), sum({count_col} * ({flag_col} | outage_flag)))"
        )

    by_state = (
        counties.unionByName(cases, allowMissingColumns=True)
        .withColumn(
            "state_fp", explode(array(state_fips_from_county("fips"), lit("ALL")))
        )
        .groupBy("state_fp")
        .agg(
            expr("count_if(n IS NULL) AS n_counties"),
            expr("count_if(well_covered) AS n_well_covered"),
            *(F.sum(name).alias(name) for name in crosscheck.PAIR_AGGREGATES),
            expr("nvl(sum(n), 0) AS n_cases"),
            success_index("forecast_flag", "n").alias("success_index"),
            expr("nvl(sum(n_trusted), 0) AS n_trusted"),
            success_index("forecast_flag", "n_trusted").alias("trusted_success_index"),
            success_index("persistence_flag", "n_trusted").alias(
                "persistence_success_index"
            ),
        )
    )
    coverage_cols = ["n_counties", "n_well_covered", "coverage_ratio", "flag_agreement"]
    skill_cols = [
        "n_cases",
        "success_index",
        "n_trusted",
        "trusted_success_index",
        "persistence_success_index",
    ]
    return crosscheck.with_agreement(by_state).select(
        "state_fp", *coverage_cols, *skill_cols
    )


def coverage_weights(labels: DataFrame, reference: DataFrame) -> DataFrame:
    """Return each labelled county's ``coverage_ratio`` and ``weight``: the ratio clamped to [0, 1], or 0 if null."""
    ratios = crosscheck.county_ratios(crosscheck.join_with_reference(labels, reference))
    counties = labels.select("fips").distinct().join(ratios, "fips", "left")
    return counties.selectExpr(
        "fips", "coverage_ratio", "least(greatest(coverage_ratio, 0), 1) AS weight"
    )


def weighted_scores(outcome_counts: DataFrame) -> DataFrame:
    """Compute scores per lead and overall (as lead 0) from counts by county and lead, weighted by ``weight``."""
    n_cases = " + ".join(OUTCOMES)
    weighted_counts = (
        outcome_counts.where(f"{n_cases} > 0")
        .withColumn("lead_hours", expr("explode(array(lead_hours, 0))"))
        .groupBy("lead_hours")
        .agg(
            expr(f"sum({n_cases}) AS n_cases"),
            expr(f"sum(IF(weight > 0, {n_cases}, 0)) AS n_weighted"),
            *(expr(f"sum(weight * {name}) AS {name}") for name in OUTCOMES),
        )
    )
    return with_scores(weighted_counts).withColumnsRenamed(
        {name: name.removeprefix("n_") for name in OUTCOMES}
    )
