"""Models that estimate what the scrape misses, trained on its overlap with the reference series.

Coverage mostly depends on which of a county's utilities are in the registry. Both models therefore use the
county's average gap as a feature, along with the scraped counts for the current and adjacent hours.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, expr, greatest, lit, log1p

from darkhour.functions.numbers import outage_flag
from darkhour.functions.times import SECONDS_PER_HOUR, time_bucket_index
from darkhour.operators.labels import LABEL_KEY, labels_by_definition
from darkhour.settings import OUTAGE_THRESHOLD
from darkhour.sources import files
from darkhour.sources.scratch import materialize_to_parquet

# Number of pseudo-observations used to shrink each county's gap toward the national mean.
PRIOR_PAIRS = 3

FEATURES = (
    "log_peak",
    "log_summed",
    "log_before",
    "log_after",
    "outage_flag",
    "summed_flag",
    "county_gap",
)

_COUNTY_GAPS_SCHEMA = "fips STRING, county_gap DOUBLE"


def log_count(customers: Column | str) -> Column:
    """Return ln(1 + customers), treating negative and null counts as 0."""
    return log1p(greatest(customers, lit(0)))


def build_examples(geocoded_df: DataFrame, series: DataFrame) -> DataFrame:
    """Return one row per label with its scraped features and, where available, the cleaned series' value and flag."""
    hourly_window = Window.partitionBy("fips").orderBy(
        time_bucket_index("time_block", SECONDS_PER_HOUR)
    )
    reference_df = series.selectExpr(
        *LABEL_KEY,
        "customers_out AS customers_reference",
        "outage_flag AS reference_flag",
    )
    scraped_df = labels_by_definition(geocoded_df).withColumns(
        {
            "before": F.max("summed").over(hourly_window.rangeBetween(-1, -1)),
            "after": F.max("summed").over(hourly_window.rangeBetween(1, 1)),
        }
    )
    return _with_scraped_features(scraped_df).join(reference_df, LABEL_KEY, "left")


def fit_calibration(training_df: DataFrame, model_dir: str) -> None:
    """Fit and save a ridge regression of the log-scale difference between the reference value and the label."""
    _fit(
        training_df,
        log_count("customers_reference") - col("log_peak"),
        "gaussian",
        model_dir,
    )


def calibrate(scraped_df: DataFrame, model_dir: str) -> DataFrame:
    """Add ``customers_estimated``, the reference value predicted by the saved model."""
    # e ** 44 exceeds every 64-bit count, so the upper bound only keeps the estimate finite.
    estimate_sql = (
        "expm1(least(greatest(log_peak + prediction, 0), 44)) AS customers_estimated"
    )
    return _predict(scraped_df, model_dir).selectExpr(*scraped_df.columns, estimate_sql)


def fit_flag_probability(training_df: DataFrame, model_dir: str) -> None:
    """Fit and save a logistic regression of the reference flag."""
    _fit(training_df, col("reference_flag"), "binomial", model_dir)


def predict_flag_probability(scraped_df: DataFrame, model_dir: str) -> DataFrame:
    """Add the saved model's predicted ``probability`` that the reference series flags the hour."""
    return _predict(scraped_df, model_dir).selectExpr(
        *scraped_df.columns, "prediction AS probability"
    )


def _with_scraped_features(counts: DataFrame) -> DataFrame:
    log_cols = {
        f"log_{name}": log_count(name) for name in ("peak", "summed", "before", "after")
    }
    flag_cols = {
        "outage_flag": outage_flag(col("peak")),
        "summed_flag": outage_flag(col("summed")),
    }
    return counts.withColumns({**log_cols, **flag_cols})


def _fit(training_df: DataFrame, target: Column, family: str, model_dir: str) -> None:
    """Compute county gaps from the examples with a reference value, fit a regression using them, and save both."""
    pairs = training_df.where("customers_reference IS NOT NULL")
    gaps = pairs.select(
        "fips", (log_count("customers_reference") - col("log_summed")).alias("gap")
    )
    county_gaps = (
        gaps.withColumn("national_gap", gaps.select(avg("gap")).scalar())
        .groupBy("fips")
        .agg(
            expr(f"sum(gap - national_gap) / (count(*) + {PRIOR_PAIRS}) AS county_gap")
        )
    )
    files.overwrite(county_gaps, f"{model_dir}/county_gaps")
    features_df = _with_features(
        pairs.unionByName(_build_prior_examples(training_df), allowMissingColumns=True),
        model_dir,
    )
    regression = GeneralizedLinearRegression(family=family, regParam=1e-4, tol=1e-3)
    model = regression.fit(
        materialize_to_parquet(features_df.select("features", target.alias("label")))
    )
    model.write().overwrite().save(f"{model_dir}/regression")


def _predict(scraped_df: DataFrame, model_dir: str) -> DataFrame:
    return GeneralizedLinearRegressionModel.load(f"{model_dir}/regression").transform(
        _with_features(scraped_df, model_dir)
    )


def _build_prior_examples(training_df: DataFrame) -> DataFrame:
    """Build a prior of two synthetic hours, one unflagged and one flagged, where the scrape matches the reference."""
    counts = training_df.sparkSession.sql(
        f"SELECT explode(array(0L, {10 * OUTAGE_THRESHOLD}L)) AS peak"
    )
    prior_df = counts.withColumns(
        dict.fromkeys(["summed", "before", "after", "customers_reference"], col("peak"))
    )
    return _with_scraped_features(prior_df).withColumn(
        "reference_flag", col("outage_flag")
    )


def _with_features(df: DataFrame, model_dir: str) -> DataFrame:
    county_gaps = files.read_table(
        df.sparkSession, f"{model_dir}/county_gaps", _COUNTY_GAPS_SCHEMA, "saved model"
    )
    joined_df = df.join(county_gaps, "fips", "left").fillna(0.0, "county_gap")
    return joined_df.withColumn("features", array_to_vector(array(*FEATURES)))
