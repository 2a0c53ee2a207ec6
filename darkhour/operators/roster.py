"""Rank and group the roster of candidate utilities, and build a starter registry from it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    desc_nulls_last,
    explode,
    expr,
    lit,
    struct,
    when,
)

from darkhour.functions.text import trim_and_lower, null_if_empty, url_host
from darkhour.operators.components import connected_components
from darkhour.operators.ordering import with_position
from darkhour.operators.platforms import FeatureLayer, TiledMap
from darkhour.operators.registry import PLACEHOLDER
from darkhour.operators.rows import skew_aware_join
from darkhour.sources.schemas import CONFIG_FIELDS

_ENDPOINT_PLACEHOLDER = f"{PLACEHOLDER} via DevTools"

# Stub configs for starter entries: one for tiled maps, one for every other platform guess.
TILED_STUB = {
    "metadata_url": _ENDPOINT_PLACEHOLDER,
    "tile_url_template": _ENDPOINT_PLACEHOLDER,
    "min_zoom": 1,
    "max_zoom": TiledMap.defaults["max_zoom"],
    "root_quadkeys": [],
}
FEATURE_LAYER_STUB = {
    "service_url": _ENDPOINT_PLACEHOLDER,
    "customers_field": FeatureLayer.defaults["customers_field"],
    "row_filter": FeatureLayer.defaults["row_filter"],
}

STARTER_REMARK = "Unverified: look up the endpoints behind the outage map, fill in the config, then enable."


def rank_by_customers(roster: DataFrame) -> DataFrame:
    """Assign ``rank`` 1..n by descending customer count, since a few large utilities serve most customers."""
    order_by = [
        desc_nulls_last("customers_k"),
        asc_nulls_last("utility_name"),
        "line_id",
    ]
    return with_position(roster, "rank", order_by).selectExpr(
        "rank",
        "utility_id",
        "utility_name",
        "parent_company AS parent",
        "states",
        "customers_k",
        "platform_guess",
        "outage_map_url",
    )


def build_starter_entries(ranked_roster: DataFrame) -> DataFrame:
    """Build one disabled registry entry per roster row, with placeholder endpoints."""
    is_tiled = col("platform_guess") == TiledMap.name
    config = when(is_tiled, _config_struct(TILED_STUB)).otherwise(
        _config_struct(FEATURE_LAYER_STUB)
    )
    return ranked_roster.withColumns(
        {"remark": lit(STARTER_REMARK), "config": config}
    ).selectExpr(
        "rank AS entry_id",
        "utility_id",
        "utility_name",
        "platform_guess AS platform",
        "split(states, ',') AS states",
        "customers_k * 1000 AS customers_served",
        "false AS enabled",
        "rank AS priority_rank",
        "outage_map_url",
        "remark",
        "config",
    )


def _config_struct(settings: dict[str, object]) -> Column:
    return struct(
        *(
            lit(settings.get(name)).cast(dtype).alias(name)
            for name, dtype in CONFIG_FIELDS.items()
        )
    )


def summarize_roster(roster: DataFrame) -> DataFrame:
    """Return one row with the utility count, counts by platform guess and total customers in millions."""
    return roster.selectExpr(
        "count(*) AS n_utilities",
        f"count_if(platform_guess <=> '{TiledMap.name}') AS n_kubra",
        f"count_if(NOT platform_guess <=> '{TiledMap.name}') AS n_other",
        "coalesce(sum(customers_k), 0) / 1000 AS customers_millions",
    )


def group_related_utilities(roster: DataFrame) -> DataFrame:
    """Assign each utility to its connected component, linking utilities that share an owner or map host.

    Owners and hosts are modeled as nodes, so an owner of n utilities needs n edges instead of one per pair.
    """
    utility_node = concat(lit("utility:"), "utility_id")
    attribute_nodes = array(
        concat(lit("owner:"), null_if_empty(trim_and_lower("parent_company"))),
        concat(lit("host:"), null_if_empty(url_host("outage_map_url"))),
    )
    edges = roster.select(
        explode(attribute_nodes).alias("a"), utility_node.alias("b")
    ).dropna()
    members = (
        roster.groupBy("utility_id")
        .agg(expr("coalesce(max(customers_k), 0) AS customers_k"))
        .withColumn("node", utility_node)
        .join(connected_components(edges), "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    groups = members.groupBy("component").agg(
        expr("min(utility_id) AS group_id"),
        expr("count(*) AS n_utilities"),
        expr("sum(customers_k) AS group_customers_k"),
    )
    return skew_aware_join(members, groups, "component").select(
        "utility_id", "group_id", "n_utilities", "group_customers_k"
    )
