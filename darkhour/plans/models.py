"""Jobs that train models on data before a cutoff and evaluate them on later data.

Each job saves its model and predictions to ``output``, which defaults to a new run directory.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, isnotnull, lit, log1p, sqrt

from darkhour.models import coverage, page_platform
from darkhour.operators.labels import LABEL_KEY
from darkhour.operators.records import parse_utc_timestamp
from darkhour.plans.inputs import Inputs
from darkhour.sources import files
from darkhour.sources.scratch import checkpoint, measured, run_folder

log = logging.getLogger(__name__)

TRAINING_CUTOFF = "2024-09-01"


def _split_labels(inputs: Inputs, cutoff: str) -> tuple[DataFrame, DataFrame]:
    examples = checkpoint(
        coverage.build_examples(inputs.placed(strict=False), inputs.clean_series())
    )
    is_training = col("time_block") < parse_utc_timestamp(cutoff)
    return examples.where(is_training), examples.where(~is_training)


def _publish(
    predictions: DataFrame, model_dir: str, **metric_exprs: Column | str
) -> DataFrame:
    """Write predictions to the model directory and log their evaluation metrics."""
    predictions, metrics = measured(predictions, **metric_exprs)
    stored = files.store_table(predictions, f"{model_dir}/predictions")
    log.info("Held-out scores of the model in %s: %s", model_dir, metrics.get)
    return stored


def coverage_calibration_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = TRAINING_CUTOFF,
    output: str | None = None,
) -> DataFrame:
    """Correct labels from the cutoff onward for scrape undercount, learned from earlier overlap with the reference."""
    train_df, test_df = _split_labels(Inputs(spark, data_dir), cutoff)
    model_dir = output or run_folder(spark, "calibration-model")
    coverage.fit_calibration(train_df, model_dir)
    predictions = coverage.calibrate(test_df, model_dir).selectExpr(
        *LABEL_KEY,
        "peak AS customers_scraped",
        "customers_reference",
        "customers_estimated",
    )

    def rmsle(col_name: str) -> Column:
        return sqrt(
            avg(F.pow(coverage.log_count(col_name) - log1p("customers_reference"), 2))
        )

    return _publish(
        predictions,
        model_dir,
        model_error=rmsle("customers_estimated"),
        label_error=rmsle("customers_scraped"),
    )


def reference_flag_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = TRAINING_CUTOFF,
    output: str | None = None,
) -> DataFrame:
    """Predict the probability that the reference series flags each labeled county-hour from the cutoff onward."""
    train_df, test_df = _split_labels(Inputs(spark, data_dir), cutoff)
    model_dir = output or run_folder(spark, "flag-model")
    coverage.fit_flag_probability(train_df, model_dir)
    predictions = coverage.predict_flag_probability(test_df, model_dir).select(
        *LABEL_KEY, "outage_flag", "reference_flag", "probability"
    )

    def brier_score(forecast: Column) -> Column:
        return avg(F.pow(forecast - col("reference_flag"), 2))

    base_rate = train_df.select(avg("reference_flag")).first()[0]
    return _publish(
        predictions,
        model_dir,
        model_score=brier_score(col("probability")),
        base_rate_score=brier_score(lit(base_rate)),
        label_score=brier_score(col("outage_flag")),
    )


def page_platform_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = TRAINING_CUTOFF,
    output: str | None = None,
) -> DataFrame:
    """Train on confirmed pages probed before the cutoff and predict the platform of all other pages."""
    inputs = Inputs(spark, data_dir)
    pages = checkpoint(page_platform.examples(inputs.map_pages(), inputs.registry()))
    is_training = isnotnull("confirmed_platform") & (
        col("probed_at") < parse_utc_timestamp(cutoff)
    )
    model_dir = output or run_folder(spark, "page-model")
    page_platform.fit(pages.where(is_training), model_dir)
    predictions = page_platform.predict(pages.where(~is_training), model_dir)
    return _publish(
        predictions.select(
            "url", "confirmed_platform", "rule_platform", "predicted_platform"
        ),
        model_dir,
        model_accuracy="avg(INT(predicted_platform = confirmed_platform))",
        rule_accuracy="avg(INT(rule_platform = confirmed_platform))",
    )
