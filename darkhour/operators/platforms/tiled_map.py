"""Tiled outage maps: low-zoom tiles contain clusters, which are broken down in their four child tiles."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_prepend,
    array_sort,
    coalesce,
    col,
    create_map,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    posexplode,
    posexplode_outer,
    size,
    when,
)

from darkhour.functions import payloads, polyline, quadkeys
from darkhour.functions.numbers import parse_count
from darkhour.functions.text import null_if_empty
from darkhour.operators.platforms.base import POLL_COLUMNS, Platform, with_body
from darkhour.operators.rows import first_per_key, skew_aware_join
from darkhour.sources import schemas
from darkhour.sources.scratch import materialize_to_parquet

TILE_KEY = ["poll_id", "quadkey"]

# JSON paths to the current data directory in the metadata, in order of precedence.
DIRECTORY_PATHS = ("$.directory", "$.data.directory")

# Keys that may hold a tile's item list, in order of precedence. Depending on the deployment, the list
# is directly under an outer key or under an inner key nested within it.
OUTER_LIST_KEYS = ("file_data", "data", "clusters", "outages")
INNER_LIST_KEYS = ("clusters", "outages")

# Fallback keys for the customer count when 'cust_a' has no value, in order of precedence.
OTHER_COUNT_KEYS = ("cust_aff", "numberOut", "customers", "custOut")


def read_tiles(tile_payloads: DataFrame) -> DataFrame:
    """Parse the latest response for each landed tile into one row per list element.

    A tile without a list keeps one row to record its ``tile_state``. ``item_no`` and the item columns
    are only meaningful where ``is_item`` is true.
    """
    body = col("body")
    inner_paths = ["", *(f".{key}" for key in INNER_LIST_KEYS)]
    paths = [
        "$",
        *(f"$.{outer}{inner}" for outer in OUTER_LIST_KEYS for inner in inner_paths),
    ]
    latest_responses = first_per_key(tile_payloads, TILE_KEY, desc("response_id"))
    elements = with_body(latest_responses).select(
        *TILE_KEY,
        expr(
            "CASE WHEN http_status = 404 THEN 'empty' WHEN body IS NULL THEN 'bad' ELSE 'read' END AS tile_state"
        ),
        posexplode_outer(
            coalesce(*(payloads.as_array(body, path) for path in paths))
        ).alias("place", "item"),
    )

    item, details = col("item"), col("details")
    with_details = elements.withColumn(
        "details",
        when(
            payloads.is_object(item, "$.desc"), payloads.member(item, "$.desc")
        ).otherwise(item),
    )
    has_outage_count = isnotnull(payloads.member(details, "$.n_out"))
    return (
        with_details.withColumn("raw_count", _raw_count(details))
        .withColumns(
            {
                "item_no": expr("place + 1"),
                "is_item": payloads.is_object(item),
                "is_cluster": payloads.is_true(payloads.member(details, "$.cluster"))
                | has_outage_count,
                "customers_out": parse_count(col("raw_count")),
                "raw_id": payloads.as_outage_id(payloads.member(item, "$.id")),
                "area_name": payloads.string_or_null(
                    payloads.member(details, "$.title")
                ),
                "geom": payloads.member(item, "$.geom"),
            }
        )
        .drop("place", "item", "details", "raw_count")
    )


def _raw_count(details: Column) -> Column:
    primary_count = when(
        payloads.is_object(details, "$.cust_a"),
        payloads.as_string(details, "$.cust_a.val"),
    ).otherwise(payloads.as_string(details, "$.cust_a"))
    return coalesce(
        primary_count,
        *(payloads.as_string(details, f"$.{key}") for key in OTHER_COUNT_KEYS),
    )


def vertices(items: DataFrame, precision: int = polyline.PRECISION) -> DataFrame:
    """Decode each item's point ('p') and area ('a') polylines into one row per vertex, skipping invalid ones."""
    geom, delta = col("geom"), col("step")

    def geometry_map_entry(key: str) -> list[Column]:
        path = f"$.{key}"
        return [
            lit(key),
            coalesce(payloads.as_array(geom, path), array(payloads.member(geom, path))),
        ]

    line_key = [*TILE_KEY, "item_no", "geom_key", "line_no"]
    running_window = f"OVER (PARTITION BY {', '.join(line_key)} ORDER BY place ROWS UNBOUNDED PRECEDING)"
    lines = (
        items.select(
            "*",
            explode(
                create_map(*geometry_map_entry("p"), *geometry_map_entry("a"))
            ).alias("geom_key", "lines"),
        )
        .selectExpr("*", "posexplode(lines) AS (place, line)")
        .withColumns(
            {"line_no": expr("place + 1"), "line": payloads.string_or_null(col("line"))}
        )
    )
    # A tile's rows are already in the same partition, so the running sums need a sort but no shuffle.
    return (
        lines.select(
            *line_key,
            posexplode(polyline.split_encoded_deltas(col("line"))).alias(
                "place", "step"
            ),
        )
        .withColumns(
            {
                "north": polyline.decode_latitude_delta(delta),
                "east": polyline.decode_longitude_delta(delta),
            }
        )
        .select(
            *line_key,
            expr("place + 1 AS vertex_no"),
            polyline.to_degrees(
                expr(f"sum(CAST(north AS DECIMAL(20))) {running_window}"), precision
            ).alias("latitude"),
            polyline.to_degrees(
                expr(f"sum(CAST(east AS DECIMAL(20))) {running_window}"), precision
            ).alias("longitude"),
        )
    )


class TiledMap(Platform):
    """Reader for tiled maps. Each poll fetches metadata naming the current data directory, followed by the tiles."""

    name = "kubra"
    defaults = {"max_zoom": 14}
    endpoints = ("metadata_url", "tile_url_template")
    response_table = ("tile_payloads", schemas.TILE_PAYLOADS)
    request_key = TILE_KEY

    @classmethod
    def settings(cls) -> dict[str, Column]:
        """Return the platform settings, defaulting ``root_quadkeys`` to the four tiles that cover the world."""
        roots = array_sort(array_distinct(array_compact("config.root_quadkeys")))
        default_roots = lit(list(quadkeys.DIGITS))
        return {
            **super().settings(),
            "root_quadkeys": when(size(roots) > 0, roots).otherwise(default_roots),
        }

    def verdicts(self) -> DataFrame:
        """Return each poll's validation result. Only bad metadata fails a poll; a bad tile just ends its branch."""
        return self._checked_polls

    @cached_property
    def _checked_polls(self) -> DataFrame:
        body = col("body")
        directories = (
            null_if_empty(payloads.string_or_null(payloads.member(body, path)))
            for path in DIRECTORY_PATHS
        )
        reason_sql = "CASE WHEN body IS NULL THEN 'bad_response' WHEN data_dir IS NULL THEN 'no_directory' END"
        return (
            with_body(self.polls)
            .withColumn("data_dir", coalesce(*directories))
            .withColumn("reason", expr(reason_sql))
        )

    @cached_property
    def _good_polls(self) -> DataFrame:
        valid_polls = self._checked_polls.where("reason IS NULL")
        return materialize_to_parquet(
            valid_polls.select(
                *POLL_COLUMNS,
                "max_zoom",
                "root_quadkeys",
                "data_dir",
                "config.tile_url_template",
            )
        )

    @cached_property
    def _tiles(self) -> DataFrame:
        """Tiles of valid polls, parsed and materialized once so that the traversal only reads narrow columns."""
        geom = col("geom")
        line = payloads.string_or_null(
            coalesce(payloads.member(geom, "$.p[0]"), payloads.member(geom, "$.p"))
        )
        tiles = read_tiles(
            self.responses.join(self._good_polls, "poll_id", "semi")
        ).withColumn("line", line)
        with_point = tiles.withColumn("point", polyline.first_vertex(col("line")))
        return materialize_to_parquet(
            with_point.select("*", "point.*").drop("geom", "line", "point")
        )

    def _expanded(self) -> DataFrame:
        """Find the tiles whose children the traversal requests, without iterating over zoom levels.

        A tile is expanded if its zoom is less than ``max_zoom`` and every tile on the path from the
        nearest root, including the tile itself, contains a cluster.
        """
        cluster_tiles = self._tiles.where("is_cluster").select(*TILE_KEY).distinct()
        ancestor_paths = (
            cluster_tiles.join(self._good_polls, "poll_id")
            .where("length(quadkey) < max_zoom")
            .withColumn(
                "root_zoom",
                quadkeys.nearest_root_zoom(col("quadkey"), col("root_quadkeys")),
            )
            .selectExpr(
                "poll_id",
                "quadkey AS goal",
                "explode(sequence(root_zoom, length(quadkey))) AS zoom",
            )
            .withColumn("quadkey", expr("left(goal, zoom)"))
        )
        return (
            skew_aware_join(
                ancestor_paths,
                cluster_tiles.withColumn("is_open", lit(True)),
                TILE_KEY,
                "left",
            )
            .groupBy("poll_id", "goal")
            .agg(expr("count(is_open) = count(*) AS all_open"))
            .where("all_open")
            .selectExpr("poll_id", "goal AS quadkey")
        )

    def _reached(self) -> DataFrame:
        roots = self._good_polls.selectExpr(
            "poll_id", "explode(root_quadkeys) AS quadkey"
        )
        children = self._expanded().withColumn(
            "quadkey", explode(quadkeys.children(col("quadkey")))
        )
        return roots.unionByName(children).distinct()

    def _tile_totals(self) -> DataFrame:
        return self._tiles.groupBy(*TILE_KEY, "tile_state").agg(
            expr("bool_or(is_cluster) AS has_cluster"),
            expr("sum(IF(is_cluster, customers_out, 0)) AS cluster_customers"),
            expr("sum(customers_out) AS customers"),
        )

    def descent(self) -> DataFrame:
        """Return every tile requested by the traversal from a poll's roots, with its response state."""
        url_sql = "replace(replace(tile_url_template, '{quadkey}', quadkey), '{data_dir}', data_dir)"
        return (
            self._reached()
            .join(self._tile_totals(), TILE_KEY, "left")
            .join(self._good_polls, "poll_id")
            .selectExpr(
                *TILE_KEY,
                "coalesce(tile_state, 'missing') AS tile_state",
                "coalesce(has_cluster, false) AND length(quadkey) < max_zoom AS expanded",
                f"{url_sql} AS tile_url",
            )
        )

    def entries(self) -> DataFrame:
        """Return the items of tiles reachable from the roots through clusters, excluding all other tiles."""
        items = self._tiles.where("is_item").join(self._reached(), TILE_KEY, "semi")
        return items.join(self._good_polls, "poll_id")

    def records(self, counties: DataFrame | None = None) -> DataFrame:
        """Return individual outages, plus clusters at the maximum zoom, whose customers appear in no child tile."""
        return super().records().where("NOT is_cluster OR length(quadkey) >= max_zoom")

    def reconciliation(self) -> DataFrame:
        """Reconcile the customer count in each expanded tile's clusters with the total in its four children."""
        quadkey = col("quadkey")
        parents_and_children = self._expanded().select(
            "poll_id",
            quadkey.alias("parent"),
            explode(array_prepend(quadkeys.children(quadkey), quadkey)).alias(
                "quadkey"
            ),
        )
        failed_child_sql = "quadkey != parent AND coalesce(tile_state, 'missing') IN ('bad', 'missing')"
        status_sql = """
            CASE WHEN child_customers = cluster_customers THEN 'balanced'
                 WHEN child_customers < cluster_customers THEN 'lost' ELSE 'excess' END
        """
        return (
            parents_and_children.join(self._tile_totals(), TILE_KEY, "left")
            .groupBy("poll_id", "parent")
            .agg(
                expr(
                    "sum(IF(quadkey = parent, cluster_customers, 0)) AS cluster_customers"
                ),
                expr("sum(IF(quadkey = parent, 0, customers)) AS child_customers"),
                expr(f"INT(count_if({failed_child_sql})) AS n_failed_children"),
            )
            .withColumnRenamed("parent", "quadkey")
            .withColumn("verdict", expr(status_sql))
        )
