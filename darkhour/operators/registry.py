"""Source registry operations: selecting current entries, validating them and applying updates."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_first,
    coalesce,
    col,
    desc,
    explode,
    expr,
    forall,
    isnull,
    lit,
    when,
)

from darkhour.functions.quadkeys import is_quadkey
from darkhour.functions.text import trim_and_lower, normalize_state_codes
from darkhour.functions.times import utc_date
from darkhour.operators.county_names import with_state_fips
from darkhour.operators.ordering import with_position, with_running_totals
from darkhour.operators.platforms import PLATFORMS, CountyFeed, Platform, TiledMap
from darkhour.operators.rows import first_per_key, skew_aware_join
from darkhour.sources.scratch import checkpoint

# Default priority for entries without a rank, which sort after all smaller ranks.
UNRANKED = 9999

# Marks endpoints in starter entries that still have to be filled in manually.
PLACEHOLDER = "FILL-ME"

ENTRY_COLUMNS = [
    "utility_id",
    "utility_name",
    "platform",
    "states",
    "customers_served",
    "enabled",
    "priority_rank",
    "outage_map_url",
    "remark",
    "config",
]


def get_current_entries(registry: DataFrame) -> DataFrame:
    """Return the latest registry entry for each utility."""
    return first_per_key(
        registry.where("utility_id IS NOT NULL"), ["utility_id"], desc("entry_id")
    )


def is_supported(platforms: Sequence[type[Platform]] = PLATFORMS) -> Column:
    """Check whether the normalized ``platform`` has a reader."""
    return coalesce(
        col("platform").isin([platform.name for platform in platforms]), lit(False)
    )


def get_collectable_entries(
    registry: DataFrame, platforms: Sequence[type[Platform]] = PLATFORMS
) -> DataFrame:
    """Return the current entries that are enabled and supported, with ``platform`` normalized."""
    normalized = get_current_entries(registry).withColumn(
        "platform", trim_and_lower("platform")
    )
    return normalized.where("enabled").where(is_supported(platforms))


def effective_config(
    registry: DataFrame, platforms: Sequence[type[Platform]] = PLATFORMS
) -> DataFrame:
    """Return collectable entries with one column per setting and defaults applied. Inapplicable settings are null."""
    setting_exprs = defaultdict(list)
    for platform in platforms:
        matches_platform = col("platform") == platform.name
        for name, value in platform.settings().items():
            setting_exprs[name].append(when(matches_platform, value))
    return get_collectable_entries(registry, platforms).select(
        "utility_id",
        "entry_id",
        "platform",
        *(coalesce(*values).alias(name) for name, values in setting_exprs.items()),
    )


def summarize_by_platform(registry: DataFrame) -> DataFrame:
    """Count entries, enabled entries and utilities per normalized platform."""
    return (
        registry.withColumn("platform", coalesce(trim_and_lower("platform"), lit("")))
        .groupBy("platform")
        .agg(
            is_supported().alias("supported"),
            expr("count(*) AS n_entries"),
            expr("count_if(enabled) AS n_enabled"),
            expr("count(DISTINCT utility_id) AS n_utilities"),
        )
    )


def find_config_errors(registry: DataFrame, counties: DataFrame) -> DataFrame:
    """Validate enabled entries and return one row per error that prevents collection."""

    def is_configured(setting: str) -> str:
        return f"coalesce(config.{setting} != '' AND NOT startswith(config.{setting}, '{PLACEHOLDER}'), false)"

    missing_endpoint_checks = [
        f"platform = '{platform.name}' AND NOT {is_configured(setting)}"
        for platform in PLATFORMS
        for setting in platform.endpoints
    ]
    is_tiled = col("platform") == TiledMap.name
    template = col("config.tile_url_template")
    has_template_vars = template.contains("{quadkey}") & template.contains("{data_dir}")
    error_conditions = {
        "no_id": isnull("utility_id"),
        "superseded": expr("entry_id < last_entry_id"),
        "unknown_platform": ~is_supported(),
        "no_endpoint": expr(" OR ".join(missing_endpoint_checks)),
        "bad_template": is_tiled
        & expr(is_configured("tile_url_template"))
        & ~has_template_vars,
        "bad_root": is_tiled & ~forall("config.root_quadkeys", is_quadkey),
        "bad_state": (col("platform") == CountyFeed.name) & isnull("is_known_state"),
    }
    last_entries = registry.groupBy("utility_id").agg(
        F.max("entry_id").alias("last_entry_id")
    )
    enabled = registry.where("enabled").withColumns(
        {"platform": trim_and_lower("platform"), "state_code": col("config.state_code")}
    )
    errors = array_compact(
        array(*(when(condition, name) for name, condition in error_conditions.items()))
    )
    return (
        with_state_fips(
            skew_aware_join(enabled, last_entries, "utility_id", "left"), counties
        )
        .join(
            counties.selectExpr("state_fp", "true AS is_known_state").distinct(),
            "state_fp",
            "left",
        )
        .select("entry_id", explode(errors).alias("problem"), "utility_id")
    )


def with_work_order(registry: DataFrame, limit: int = 0) -> DataFrame:
    """Add ``work_order``, ordered by priority rank and then file position. A limit of 0 keeps every entry."""
    order_by = [coalesce("priority_rank", lit(UNRANKED)), "entry_id"]
    if limit:
        registry = registry.orderBy(*order_by).limit(limit)
    return with_position(registry, "work_order", order_by)


def cumulative_customer_coverage(registry: DataFrame) -> DataFrame:
    """Rank utilities largest first, with the cumulative customer share of all utilities and of enabled ones."""
    customer_counts = checkpoint(
        get_current_entries(registry).selectExpr(
            "utility_id",
            "greatest(customers_served, 0) AS customers_served",
            "enabled IS TRUE AS enabled",
        )
    )
    metrics = {
        "size_rank": lit(1),
        "served": col("customers_served"),
        "covered": expr("IF(enabled, customers_served, 0)"),
    }
    return (
        with_running_totals(
            customer_counts, [desc("customers_served"), "utility_id"], metrics
        )
        .withColumn(
            "everyone", customer_counts.select(F.sum("customers_served")).scalar()
        )
        .selectExpr(
            "utility_id",
            "size_rank",
            "customers_served",
            "enabled",
            "try_divide(served, everyone) AS running_share",
            "try_divide(covered, everyone) AS running_enabled_share",
        )
    )


def apply_edits(registry: DataFrame, edits: DataFrame) -> DataFrame:
    """Upsert edits into the registry: remove each edited utility's entries and append its latest edit."""
    latest_edits = first_per_key(
        edits, ["utility_id"], desc("submitted_at"), desc("edit_id")
    )
    unchanged_entries = skew_aware_join(
        registry, edits.select("utility_id").distinct(), "utility_id", "anti"
    )
    new_entries = latest_edits.selectExpr(
        "*",
        "'edit' AS origin",
        "edit_id AS source_id",
        "unix_micros(submitted_at) AS place",
    )
    return _append_entries(unchanged_entries, new_entries)


def add_missing_entries(registry: DataFrame, starter: DataFrame) -> DataFrame:
    """Append the top-ranked starter entry for each utility that is missing from the registry."""
    top_ranked = first_per_key(starter, ["utility_id"], "priority_rank")
    missing = top_ranked.join(
        registry.select("utility_id").distinct(), "utility_id", "anti"
    )
    new_entries = missing.selectExpr(
        "*", "'starter' AS origin", "entry_id AS source_id", "priority_rank AS place"
    )
    return _append_entries(registry, new_entries)


def _append_entries(existing_entries: DataFrame, new_entries: DataFrame) -> DataFrame:
    """Append new entries to the existing ones and renumber them all, tracking each entry's origin and source id."""
    columns = [*ENTRY_COLUMNS, "origin", "source_id", "place"]
    existing_entries = existing_entries.selectExpr(
        "*", "'registry' AS origin", "entry_id AS source_id", "BIGINT(NULL) AS place"
    )
    entries = existing_entries.select(*columns).unionByName(
        new_entries.select(*columns)
    )
    numbered = with_position(
        entries, "entry_id", [asc_nulls_first("place"), "source_id"]
    )
    return numbered.select("entry_id", *ENTRY_COLUMNS, "origin", "source_id")


def rank_expansion_targets(
    registry: DataFrame, undercount_by_state: DataFrame
) -> DataFrame:
    """Rank disabled utilities by their share of each state's undercounted customer-hours, allocated by customer count.

    A multi-state utility's customers are assumed to be split evenly across its states.
    """
    disabled_utilities = checkpoint(
        get_current_entries(registry)
        .where("enabled IS NOT TRUE AND customers_served > 0")
        .withColumn("states", normalize_state_codes("states"))
        .selectExpr(
            "utility_id",
            "customers_served / size(states) AS served",
            "explode(states) AS state_postal",
        )
    )
    state_totals = disabled_utilities.groupBy("state_postal").agg(
        F.sum("served").alias("all_served")
    )
    expected_hours = (
        disabled_utilities.join(
            state_totals.join(undercount_by_state.where("unseen > 0"), "state_postal"),
            "state_postal",
        )
        .groupBy("utility_id")
        .agg(
            expr(
                "round(sum(unseen * served / all_served), 3) AS expected_customer_hours"
            )
        )
    )
    return with_position(
        expected_hours, "target_rank", [desc("expected_customer_hours"), "utility_id"]
    )


def initial_versions(registry: DataFrame) -> DataFrame:
    """Return each utility's current entry as its initial version, with null ``edit_id`` and ``valid_from``."""
    entries = get_current_entries(registry)
    return entries.selectExpr(
        "entry_id",
        *ENTRY_COLUMNS,
        "BIGINT(NULL) AS edit_id",
        "TIMESTAMP(NULL) AS valid_from",
    )


def edits_to_versions(edits: DataFrame) -> DataFrame:
    """Convert each edit to a version of its utility's entry."""
    return edits.selectExpr(
        "edit_id AS entry_id", *ENTRY_COLUMNS, "edit_id", "submitted_at AS valid_from"
    )


def coverage_by_day(versions: DataFrame) -> DataFrame:
    """Compute the enabled utility count and customer share at the end of each UTC date that has a new version.

    Each utility's last version of a day contributes a delta from its previous state. Summing the deltas
    cumulatively avoids rebuilding the registry for every date.
    """
    customers_sql = "greatest(customers_served, 0)"
    metrics = {
        "n_enabled": "IF(enabled, 1, 0)",
        "customers_enabled": f"IF(enabled, {customers_sql}, 0)",
        "customers_registered": customers_sql,
    }
    dated_versions = versions.withColumn("dt", utc_date("valid_from"))
    daily_deltas = (
        first_per_key(
            dated_versions, ["utility_id", "dt"], desc("valid_from"), desc("edit_id")
        )
        .selectExpr(
            "dt",
            *(
                f"{value} - lag({value}, 1, 0) OVER (PARTITION BY utility_id ORDER BY dt) AS {name}"
                for name, value in metrics.items()
            ),
        )
        .groupBy("dt")
        .agg(*(F.sum(name).alias(f"{name}_change") for name in metrics))
    )
    return (
        with_running_totals(
            daily_deltas, ["dt"], {name: col(f"{name}_change") for name in metrics}
        )
        .where("dt IS NOT NULL")
        .selectExpr(
            "dt",
            *metrics,
            "try_divide(customers_enabled, customers_registered) AS enabled_share",
        )
    )


def build_version_history(versions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: number each utility's versions by time and end each at the next ``valid_from``."""
    numbered = with_position(
        versions, "version_no", ["valid_from", "edit_id"], within=["utility_id"]
    )
    next_versions = numbered.selectExpr(
        "utility_id", "version_no - 1 AS version_no", "valid_from AS valid_to"
    )
    return numbered.join(next_versions, ["utility_id", "version_no"], "left")
