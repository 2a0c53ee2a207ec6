"""Triage worklist for expanding the registry: which map URLs are reachable, and which platform each appears to use."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from darkhour.operators.ordering import with_position
from darkhour.operators.pages import PLATFORM_CLASSES, UNKNOWN
from darkhour.operators.registry import with_work_order
from darkhour.operators.rows import skew_aware_join

WORKLIST_SCHEMA = """
    work_order BIGINT, priority_rank BIGINT, utility_id STRING, utility_name STRING, states STRING,
    customers_k BIGINT, url STRING, http_status STRING, url_alive BOOLEAN, platform_guess STRING,
    confidence STRING, candidate_urls STRING, note STRING
"""

CANDIDATES_SHOWN = 3

_NOTE_SQL = f"""
    CASE WHEN url = '' THEN 'no URL in starter list'
         WHEN page.http_status IS NULL THEN concat('could not reach: ', coalesce(page.error_kind, 'unknown'))
         WHEN page.http_status >= 400 THEN concat('URL returned ', page.http_status, ' - find current URL')
         WHEN page.platform = '{UNKNOWN}' THEN 'platform not identifiable from HTML - DevTools needed'
         ELSE concat(page.platform, ' detected - confirm endpoints in DevTools') END
"""


def build_findings(registry: DataFrame, pages: DataFrame) -> DataFrame:
    """Enrich each registry entry with the page classification for its map or feed URL."""
    url_expr = "coalesce(nullif(outage_map_url, ''), config.feed_url, '')"
    pages_by_url = pages.where("url != ''").selectExpr("url", "struct(*) AS page")
    return skew_aware_join(
        registry.withColumn("url", expr(url_expr)), pages_by_url, "url", "left"
    ).selectExpr(
        "entry_id",
        "priority_rank",
        "coalesce(utility_id, '?') AS utility_id",
        "coalesce(utility_name, '') AS utility_name",
        "concat_ws(',', states) AS states",
        "coalesce((customers_served - pmod(customers_served, 1000)) DIV 1000, 0) AS customers_k",
        "url",
        "IF(url = '', '', coalesce(STRING(page.http_status), 'ERR')) AS http_status",
        "coalesce(page.http_status < 400, false) AS url_alive",
        f"coalesce(page.platform, '{UNKNOWN}') AS platform_guess",
        "coalesce(page.confidence, 'low') AS confidence",
        f"concat_ws(' | ', slice(page.candidates, 1, {CANDIDATES_SHOWN})) AS candidate_urls",
        f"{_NOTE_SQL} AS note",
    )


def worklist(registry: DataFrame, pages: DataFrame, limit: int = 0) -> DataFrame:
    """Return the findings ranked by ``work_order``, optionally restricted to the first ``limit`` entries."""
    findings = build_findings(registry, pages)
    return with_work_order(findings, limit).select(
        "work_order", *findings.drop("entry_id").columns
    )


def buckets(worklist_df: DataFrame) -> DataFrame:
    """Split a worklist into buckets that need the same triage steps: one per platform, and one for dead URLs."""
    bucketed = worklist_df.withColumn(
        "bucket", expr("IF(url_alive, platform_guess, 'dead')")
    )
    return with_position(
        bucketed, "bucket_order", ["work_order"], within=["bucket"]
    ).select(
        "bucket",
        "bucket_order",
        "priority_rank",
        "utility_id",
        "utility_name",
        "states",
        "url",
        "note",
    )


def summarize_findings(findings: DataFrame) -> DataFrame:
    """Count the entries and customers in findings or a worklist: live URLs by platform, then dead URLs."""
    groups = findings.groupBy("url_alive", "platform_guess").agg(
        count("*").alias("n_entries"), F.sum("customers_k").alias("customers_k")
    )
    # There is only one group per platform plus one for dead URLs, so they can be ranked in a single sorted array.
    sorted_groups = "sort_array(collect_list(struct(NOT url_alive, -n_entries, platform_guess, struct(*) AS line)))"
    return (
        groups.selectExpr(f"posexplode({sorted_groups}.line) AS (place, line)")
        .select("place", "line.*")
        .selectExpr(
            "url_alive",
            "platform_guess",
            "place + 1 AS line_no",
            "n_entries",
            "customers_k",
        )
        .withColumn(
            "n_same_status", F.sum("n_entries").over(Window.partitionBy("url_alive"))
        )
    )


def counts(worklist_df: DataFrame) -> DataFrame:
    """Return a single row with a worklist's live and dead URL counts, and the live count per platform."""
    return worklist_df.selectExpr(
        "count_if(url_alive) AS alive",
        "count_if(NOT url_alive) AS dead",
        *(
            f"count_if(url_alive AND platform_guess = '{platform}') AS `{platform}`"
            for platform in PLATFORM_CLASSES
        ),
    )
