"""Infer the vendor of an outage map from its page HTML."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    coalesce,
    col,
    desc,
    expr,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    transform,
    when,
)

from darkhour.functions.payloads import is_success
from darkhour.functions.text import url_host
from darkhour.operators.platforms import FeatureLayer, TiledMap
from darkhour.operators.rows import first_per_key

UNKNOWN = "unknown"
PLATFORM_CLASSES = (TiledMap.name, FeatureLayer.name, UNKNOWN)

# Substrings that identify a vendor. The tiled map vendor's domain is stronger evidence than its name,
# and a link containing a layer path is a candidate endpoint.
TILED_SIGNATURES = ("kubra", "stormcenter")
TILED_DOMAIN = "kubra.io"
LAYER_PATHS = ("/featureserver", "/mapserver")
LAYER_SIGNATURES = ("arcgis", *LAYER_PATHS)

URL_PATTERN = r"""(?i)https?://[^\p{IsWhite_Space}"'<>()]+"""


def _contains_any(text: Column, *signatures: str) -> Column:
    return text.rlike("(?i)" + "|".join(map(re.escape, signatures)))


def get_latest_probes(probes: DataFrame) -> DataFrame:
    """Return the latest probe for each URL."""
    return first_per_key(probes, ["url"], desc("probed_at"), desc("probe_id"))


def classify_pages(probes: DataFrame) -> DataFrame:
    """Add ``links`` and ``platform`` to each probe. Error pages are treated as empty regardless of content."""
    html = col("html")
    platform = (
        when(_contains_any(html, *TILED_SIGNATURES), TiledMap.name)
        .when(_contains_any(html, *LAYER_SIGNATURES), FeatureLayer.name)
        .otherwise(UNKNOWN)
    )
    html_or_empty = coalesce(when(is_success(col("http_status")), html), lit(""))
    return probes.withColumn("html", html_or_empty).withColumns(
        {"links": regexp_extract_all(html, lit(URL_PATTERN), 0), "platform": platform}
    )


def classify(probes: DataFrame) -> DataFrame:
    """Return the inferred platform and sorted endpoint ``candidates`` from each URL's latest probe.

    Probes are classified before deduplication to avoid shuffling the HTML.
    """
    is_tiled = col("platform") == TiledMap.name
    candidates = F.filter(
        "links",
        lambda link: when(is_tiled, _contains_any(link, TiledMap.name)).otherwise(
            _contains_any(link, *LAYER_PATHS)
        ),
    )
    is_confirmed = when(is_tiled, _contains_any(col("html"), TILED_DOMAIN)).otherwise(
        size("candidates") > 0
    )
    classified = (
        classify_pages(probes)
        .withColumn("candidates", sort_array(array_distinct(candidates)))
        .withColumn("confidence", when(is_confirmed, "medium").otherwise("low"))
    )
    return get_latest_probes(classified).select(
        "url", "http_status", "error_kind", "platform", "confidence", "candidates"
    )


def find_unknown_hosts(probes: DataFrame, min_pages: int = 2) -> DataFrame:
    """Find likely unsupported vendors: external hosts linked from at least ``min_pages`` unclassified pages."""
    external_hosts = array_except(
        transform("links", url_host), array(lit(""), url_host("url"))
    )
    return (
        get_latest_probes(classify_pages(probes).withColumn("hosts", external_hosts))
        .selectExpr("platform", "explode(hosts) AS host")
        .groupBy("host")
        .agg(
            expr(f"count_if(platform = '{UNKNOWN}') AS n_unknown_pages"),
            expr("count(*) AS n_pages"),
        )
        .where(col("n_unknown_pages") >= min_pages)
        .withColumn("unknown_share", expr("n_unknown_pages / n_pages"))
    )
