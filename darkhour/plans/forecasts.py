"""Forecast verification against the scraped labels and the reference series."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from darkhour.functions.text import state_fips_from_county
from darkhour.operators import crosscheck, events, forecast
from darkhour.operators.labels import LABEL_KEY
from darkhour.plans.inputs import Inputs
from darkhour.plans.labels import county_hour_dense
from darkhour.sources import files, schemas
from darkhour.sources.scratch import (
    checkpoint,
    checkpoint_with_metrics,
    measured,
    run_folder,
)
from darkhour.sources.series import read_reference_series

log = logging.getLogger(__name__)


def _materialize_and_log_counts(
    outcome_counts: DataFrame, forecasts: DataFrame
) -> DataFrame:
    """Checkpoint the outcome counts and log the number of invalid and unscored forecasts."""
    outcome_counts, metrics = checkpoint_with_metrics(
        outcome_counts, n_unscored="coalesce(sum(n_unscored), 0)"
    )
    n_invalid = forecasts.where(~forecast.is_valid_forecast()).count()
    log.info(
        "%d forecast rows are unusable, and %d standing forecasts unscored.",
        n_invalid,
        metrics["n_unscored"],
    )
    return outcome_counts


def verify_forecast(
    spark: SparkSession, data_dir: str, forecast_path: str
) -> DataFrame:
    """Score a stored forecast on observed hours: by state, by lead time, by both, and overall."""
    forecasts = files.read_table(spark, forecast_path, schemas.FORECASTS, "forecast")
    labeled = forecast.standing(forecasts).join(
        county_hour_dense(spark, data_dir), LABEL_KEY, "left"
    )
    outcome_counts = forecast.count_outcomes(
        labeled, [state_fips_from_county("fips").alias("state_fp"), "lead_hours"]
    )
    return forecast.scores_by_scope(
        _materialize_and_log_counts(outcome_counts, forecasts)
    )


def verify_by_coverage(
    spark: SparkSession, data_dir: str, forecast_path: str, output: str
) -> DataFrame:
    """Score a stored forecast by lead time, weighting each case by its county's scrape coverage.

    Writes the county weights to ``weights`` and the case counts of zero-weight counties to ``unweighted``.
    """
    forecasts = files.read_table(spark, forecast_path, schemas.FORECASTS, "forecast")
    dense_labels = checkpoint(county_hour_dense(spark, data_dir))
    reference = Inputs(spark, data_dir).reference_series()
    weights = forecast.coverage_weights(
        dense_labels.where("hour_state = 'reported'"), reference
    )
    weights = files.store_table(weights, f"{output}/weights")
    labeled = forecast.standing(forecasts).join(
        dense_labels.where("outage_flag IS NOT NULL"), LABEL_KEY
    )
    counts = checkpoint(
        forecast.count_outcomes(labeled, ["fips", "lead_hours"]).join(weights, "fips")
    )
    n_cases = expr(f"sum({' + '.join(forecast.OUTCOMES)}) AS n_cases")
    zero_weight, metrics = measured(
        counts.where("weight = 0").groupBy("fips").agg(n_cases), n_counties="count(*)"
    )
    files.overwrite(zero_weight, f"{output}/unweighted")
    log.info(
        "The cases of %d counties have no weight; see %s/unweighted.",
        metrics.get["n_counties"],
        output,
    )
    return forecast.weighted_scores(counts)


def verify_archived_forecast(
    spark: SparkSession, forecast_path: str, series_path: str
) -> DataFrame:
    """Score a stored forecast's flags and probabilities by lead time, using a reference series and no scraped data."""
    forecasts = files.read_table(spark, forecast_path, schemas.FORECASTS, "forecast")
    reference = crosscheck.clean_series(read_reference_series(spark, series_path))
    labeled = forecast.with_reference_flag(forecast.standing(forecasts), reference)
    return forecast.probability_scores(
        _materialize_and_log_counts(
            forecast.count_outcomes(labeled, ["lead_hours", "probability"]), forecasts
        )
    )


def calibrate_forecast(
    spark: SparkSession,
    forecast_path: str,
    series_path: str,
    n_bins: int = forecast.PROBABILITY_BINS,
    band_hours: int = forecast.LEAD_BAND_HOURS,
) -> DataFrame:
    """Build a stored forecast's reliability table against a reference series, for calibrating later forecasts."""
    forecasts = files.read_table(spark, forecast_path, schemas.FORECASTS, "forecast")
    reference = crosscheck.clean_series(read_reference_series(spark, series_path))
    return forecast.compute_reliability_table(
        forecast.with_reference_flag(forecast.standing(forecasts), reference),
        n_bins,
        band_hours,
    )


def forecast_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the forecast table against the dense labels, by lead time and by state."""
    return verify_forecast(spark, data_dir, Inputs(spark, data_dir).path("forecasts"))


def coverage_weighted_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the forecast by lead time, weighting each case by its county's coverage of the reference series."""
    return verify_by_coverage(
        spark,
        data_dir,
        Inputs(spark, data_dir).path("forecasts"),
        run_folder(spark, "weighted"),
    )


def forecast_retrospective_verification(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Score the forecast's flags and probabilities by lead time against the reference series only."""
    return verify_archived_forecast(
        spark, *map(Inputs(spark, data_dir).path, ("forecasts", "reference_series"))
    )


def forecast_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observed outage rate and calibrated probability per 10% probability bin and 12-hour lead band."""
    return calibrate_forecast(
        spark, *map(Inputs(spark, data_dir).path, ("forecasts", "reference_series"))
    )


def forecast_baseline_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a persistence forecast up to 48 hours ahead, the baseline that any real forecast must outperform."""
    return forecast.score_by_lead(
        forecast.build_persistence_baseline(county_hour_dense(spark, data_dir))
    )


def forecast_episode_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each observed outage episode was forecast before its onset, and the lead time in hours."""
    inputs = Inputs(spark, data_dir)
    return events.evaluate_episode_warnings(
        inputs.labels(), forecast.standing(inputs.forecasts())
    )
