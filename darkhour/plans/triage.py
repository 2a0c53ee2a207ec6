"""Triage of outage-map pages, to decide which utility to register next and how."""

import logging

from pyspark.sql import DataFrame, SparkSession

from darkhour.operators import pages, triage
from darkhour.sources import files, schemas
from darkhour.sources.csv_files import read_csv, write_csv
from darkhour.sources.registry_files import read_registry
from darkhour.sources.scratch import run_folder
from darkhour.sources.tables import Tables

log = logging.getLogger(__name__)


def triage_urls(
    spark: SparkSession,
    registry_path: str,
    probes_path: str,
    output: str,
    limit: int = 0,
) -> DataFrame:
    """Write ``worklist.csv`` for a registry or its top entries, in work order, and return it as written."""
    registry = read_registry(spark, registry_path)
    probes = files.read_table(spark, probes_path, schemas.MAP_PAGES, "page probes")
    path = f"{output}/worklist.csv"
    write_csv(
        triage.worklist(registry, pages.classify(probes), limit), path, "work_order"
    )
    worklist = read_csv(spark, path, triage.WORKLIST_SCHEMA)
    log.info(
        "Wrote the worklist to %s: %s", path, triage.counts(worklist).first().asDict()
    )
    return worklist


def page_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each map page's likely platform and candidate endpoint URLs."""
    return pages.classify(Tables(spark, data_dir).map_pages()).selectExpr(
        "* EXCEPT (candidates)",
        "size(candidates) AS n_candidates",
        "array_join(candidates, ' | ') AS candidate_urls",
    )


def url_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prioritized worklist with each entry's map URL reachability and likely platform."""
    tables = Tables(spark, data_dir)
    return triage_urls(
        spark,
        tables.path("registry"),
        tables.path("map_pages"),
        run_folder(spark, "worklist"),
    )


def triage_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the worklist, as read back from CSV, into buckets of similar tasks."""
    return triage.buckets(url_triage(spark, data_dir))


def triage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reachable and unreachable URLs, with platform frequencies for the reachable ones."""
    tables = Tables(spark, data_dir)
    return triage.summarize_findings(
        triage.build_findings(tables.registry(), pages.classify(tables.map_pages()))
    )


def unknown_platform_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hosts linked from multiple unclassified pages, as candidates for a new platform reader."""
    return pages.find_unknown_hosts(Tables(spark, data_dir).map_pages())
