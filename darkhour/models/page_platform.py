"""Classify an outage map page's platform from its markup, even when no vendor is named."""

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    array_position,
    col,
    concat,
    concat_ws,
    expr,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
)

from darkhour.operators.pages import URL_PATTERN, get_latest_probes, classify_pages
from darkhour.operators.platforms import PLATFORMS
from darkhour.operators.registry import get_collectable_entries

CLASSES = [platform.name for platform in PLATFORMS]

# Number of hash buckets. Feature hashing keeps every token, so a small vendor's markup is never dropped.
N_FEATURES = 1 << 18
# Most buckets are always empty, so add-one smoothing would outweigh the pages of a small platform.
SMOOTHING = 0.0001


def extract_markup_tokens(html: Column | str) -> Column:
    """Extract tokens from HTML attribute values, such as the class names of a vendor's widgets.

    Text content and URLs are excluded: they mostly name the utility, and repeated URLs would dominate the counts.
    """
    tags = regexp_extract_all(regexp_replace(html, URL_PATTERN, ""), lit("<[^<>]*>"), 0)
    return regexp_extract_all(
        lower(concat_ws(" ", tags)), lit(r"(?<![a-z<-]|</)[a-z][a-z-]*+(?!=)"), 0
    )


def examples(probes: DataFrame, registry: DataFrame) -> DataFrame:
    """Return each URL's latest page, unless blank, with its tokens and its rule-based and registry platforms.

    The platform that the signature rule detects in the HTML is appended as an extra token.
    """
    tokens = array_append(
        extract_markup_tokens("html"), concat(lit("signature:"), "platform")
    )
    tokenized_df = classify_pages(probes).withColumns(
        {"tokens": tokens, "blank": expr("html = ''")}
    )
    confirmed_df = (
        get_collectable_entries(registry)
        .groupBy(col("outage_map_url").alias("url"))
        .agg(
            expr(
                "IF(min(platform) = max(platform), min(platform), NULL) AS confirmed_platform"
            )
        )
    )
    pages = get_latest_probes(tokenized_df).where("NOT blank")
    return pages.selectExpr(
        "url", "probed_at", "tokens", "platform AS rule_platform"
    ).join(confirmed_df, "url", "left")


def fit(training_df: DataFrame, model_dir: str) -> None:
    """Fit and save a complement naive Bayes classifier on pages with a confirmed platform.

    The complement variant suits imbalanced classes. Each platform also gets one synthetic example containing
    only its signature token, so every class is always represented.
    """
    platforms = training_df.sparkSession.tvf.explode(lit(CLASSES)).toDF(
        "confirmed_platform"
    )
    labeled_df = (
        training_df.select("confirmed_platform", "tokens")
        .unionByName(
            platforms.withColumn(
                "tokens", expr("array('signature:' || confirmed_platform)")
            )
        )
        .withColumn(
            "label", array_position(lit(CLASSES), col("confirmed_platform")) - 1
        )
    )
    classifier = NaiveBayes(modelType="complement", smoothing=SMOOTHING).fit(
        _with_term_frequencies(labeled_df)
    )
    classifier.write().overwrite().save(f"{model_dir}/classifier")


def _with_term_frequencies(pages: DataFrame) -> DataFrame:
    return HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=N_FEATURES
    ).transform(pages)


def predict(pages: DataFrame, model_dir: str) -> DataFrame:
    """Add ``predicted_platform`` using the saved model."""
    predictions = NaiveBayesModel.load(f"{model_dir}/classifier").transform(
        _with_term_frequencies(pages)
    )
    platform = get(lit(CLASSES), expr("INT(prediction)"))
    return predictions.select(*pages.columns, platform.alias("predicted_platform"))
