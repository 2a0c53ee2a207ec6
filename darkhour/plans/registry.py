"""Jobs that build, update and validate the source registry."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join

from darkhour.operators import crosscheck, registry, roster
from darkhour.plans.inputs import Inputs
from darkhour.sources.csv_files import write_csv
from darkhour.sources.registry_files import (
    RegistryStore,
    read_edits,
    read_registry,
    read_roster,
)
from darkhour.sources.scratch import measured, run_folder
from darkhour.sources.tables import Tables

log = logging.getLogger(__name__)


def _save_registry(entries: DataFrame, store_dir: str) -> DataFrame:
    entries, metrics = measured(
        entries, n_entries="count(*)", n_enabled="count_if(enabled)"
    )
    stored = RegistryStore(entries.sparkSession, store_dir).write(entries)
    log.info(
        "The registry in %s has %d entries, %d of them enabled.",
        store_dir,
        *metrics.get.values(),
    )
    return stored


def import_registry(
    spark: SparkSession, registry_path: str, store_dir: str
) -> DataFrame:
    """Import a registry file or table as the current version of a registry store."""
    return _save_registry(read_registry(spark, registry_path), store_dir)


def upsert_entries(spark: SparkSession, store_dir: str, edits_path: str) -> DataFrame:
    """Upsert submitted entries into a registry store, keyed by utility."""
    return _save_registry(
        registry.apply_edits(
            read_registry(spark, store_dir), read_edits(spark, edits_path)
        ),
        store_dir,
    )


def build_starter(spark: SparkSession, roster_path: str, output: str) -> DataFrame:
    """Rank a roster by customer count and write ``ranked_roster.csv`` and a ``registry`` of disabled entries."""
    ranked = roster.rank_by_customers(read_roster(spark, roster_path))
    write_csv(ranked, f"{output}/ranked_roster.csv", "rank")
    return _save_registry(roster.build_starter_entries(ranked), f"{output}/registry")


def merge_starter(
    spark: SparkSession, registry_path: str, roster_path: str, store_dir: str
) -> DataFrame:
    """Add a disabled starter entry for each roster utility missing from a registry and save the result."""
    starter = roster.build_starter_entries(
        roster.rank_by_customers(read_roster(spark, roster_path))
    )
    return _save_registry(
        registry.add_missing_entries(read_registry(spark, registry_path), starter),
        store_dir,
    )


def edited_registry(tables: Tables, store_dir: str) -> DataFrame:
    """Import a data directory's registry into a new store, apply its pending edits and return the result."""
    import_registry(tables.spark, tables.path("registry"), store_dir)
    return upsert_entries(tables.spark, store_dir, tables.path("registry_edits"))


def registry_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the submitted entries and return the stored registry."""
    return edited_registry(
        Tables(spark, data_dir), run_folder(spark, "registry")
    ).selectExpr(
        "entry_id AS entry_order",
        "origin",
        "source_id",
        "utility_id",
        "utility_name",
        "platform",
        "customers_served",
        "enabled",
        "config.max_zoom",
        "config.state_code",
    )


def starter_registry_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the starter registry from the roster and return it as read back from JSON."""
    stored = build_starter(
        spark, Tables(spark, data_dir).path("roster"), run_folder(spark, "starter")
    )
    config_keys = [
        name
        for name in (*roster.TILED_STUB, *roster.FEATURE_LAYER_STUB)
        if name != "root_quadkeys"
    ]
    return stored.selectExpr(
        "priority_rank",
        "utility_id",
        "utility_name",
        "platform",
        "array_join(states, '|') AS state_list",
        "customers_served",
        "enabled",
        "outage_map_url",
        *(f"config.{name}" for name in config_keys),
    )


def registry_starter_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add missing utilities from the starter registry, leaving existing entries unchanged."""
    tables = Tables(spark, data_dir)
    merged = merge_starter(
        spark,
        tables.path("registry"),
        tables.path("roster"),
        run_folder(spark, "registry"),
    )
    return merged.selectExpr(
        "entry_id AS entry_order",
        "origin",
        "utility_id",
        "utility_name",
        "platform",
        "customers_served",
        "enabled",
        "priority_rank",
    )


def registry_effective_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the config of each utility in a collection pass, with all defaults applied."""
    configs = registry.effective_config(Tables(spark, data_dir).registry())
    return configs.withColumn("root_quadkeys", array_join("root_quadkeys", ","))


def registry_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and enabled entries per platform."""
    return registry.summarize_by_platform(Tables(spark, data_dir).registry())


def registry_config_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find config errors in enabled entries before they cause failures in a collection pass."""
    tables = Tables(spark, data_dir)
    return registry.find_config_errors(tables.registry(), tables.counties())


def registry_priority_top(
    spark: SparkSession, data_dir: str, limit: int = 20
) -> DataFrame:
    """Return the highest-priority entries, or all entries if ``limit`` is 0."""
    columns = ("entry_id", "priority_rank", "utility_id", "utility_name", "enabled")
    entries = Tables(spark, data_dir).registry().select(*columns)
    return registry.with_work_order(entries, limit).select("work_order", *columns)


def served_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of all customers covered by enabled utilities, largest utility first."""
    return registry.cumulative_customer_coverage(Tables(spark, data_dir).registry())


def registry_coverage_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the end-of-day share of customers covered by enabled utilities for each day with an edit."""
    tables = Tables(spark, data_dir)
    versions = registry.initial_versions(tables.registry()).unionByName(
        registry.edits_to_versions(tables.registry_edits())
    )
    return registry.coverage_by_day(versions)


def registry_expansion_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank utilities that are not yet enabled by the scrape's outage undercount in their states."""
    inputs = Inputs(spark, data_dir)
    undercount = crosscheck.undercount_by_state(
        inputs.labels(), inputs.clean_series(), inputs.counties()
    )
    return registry.rank_expansion_targets(inputs.registry(), undercount)


def roster_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the roster's totals for utilities, platform guesses and customers."""
    return roster.summarize_roster(Tables(spark, data_dir).roster())


def sibling_utility_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group utilities that share an owner or map host, since one endpoint integration usually works for the group."""
    return roster.group_related_utilities(Tables(spark, data_dir).roster())
