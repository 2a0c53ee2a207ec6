"""Feature layers: a query endpoint that returns paginated outages."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    desc,
    expr,
    isnull,
    posexplode_outer,
    try_element_at,
    when,
)

from darkhour.functions import payloads
from darkhour.functions.numbers import parse_count
from darkhour.operators.features import NO_FILTER, with_area_centroid
from darkhour.operators.platforms.base import (
    POLL_COLUMNS,
    RECORD_COLUMNS,
    Platform,
    with_body,
)
from darkhour.operators.rows import first_per_key
from darkhour.sources import schemas
from darkhour.sources.scratch import materialize_to_parquet

PAGE_KEY = ["poll_id", "page_offset"]

# Number of features by which the offset advances between page requests.
PAGE_SIZE = 2000

_ON_CHAIN = f"page_offset BETWEEN 0 AND last_offset AND page_offset % {PAGE_SIZE} = 0"


class FeatureLayer(Platform):
    """Reader for paginated feature layers.

    A poll has no response of its own. It consists of a sequence of pages, each indicating whether another follows.
    """

    name = "arcgis"
    defaults = {
        "customers_field": "CustomersAffected",
        "id_field": "OBJECTID",
        "row_filter": "1=1",
        "area_field": None,
    }
    endpoints = ("service_url",)
    response_table = ("feature_pages", schemas.FEATURE_PAGES)
    request_key = PAGE_KEY
    #: Attributes are large, so they are kept only for rows matching this predicate.
    keeps_attributes = f"row_filter != '{NO_FILTER}'"

    @cached_property
    def _own_polls(self) -> DataFrame:
        return materialize_to_parquet(self.polls.select(*POLL_COLUMNS, *self.defaults))

    @cached_property
    def _features(self) -> DataFrame:
        """Each page's latest response, parsed once into one narrow row per feature, with at least one row per page."""
        body = col("body")
        feature = col("feature")
        geometry = col("geometry")
        feature_array = payloads.as_array(body, "$.features")
        n_features = when(isnull(payloads.member(body, "$.features")), 0).otherwise(
            array_size(feature_array)
        )
        poll_responses = self.responses.join(
            self._own_polls.select("poll_id", *self.defaults), "poll_id"
        )
        exploded = (
            with_body(first_per_key(poll_responses, PAGE_KEY, desc("response_id")))
            .withColumns(
                {
                    "n_features": when(payloads.is_object(body), n_features),
                    "more": payloads.is_true(
                        payloads.member(body, "$.exceededTransferLimit")
                    ),
                }
            )
            .withColumn("bad_payload", expr("IF(n_features IS NULL, payload, NULL)"))
            .select("*", posexplode_outer(feature_array).alias("place", "feature"))
            .withColumns(
                {
                    "attributes": payloads.as_map(feature, "$.attributes"),
                    "geometry": payloads.member(feature, "$.geometry"),
                }
            )
            .withColumn(
                "raw_count",
                payloads.as_string(try_element_at("attributes", "customers_field")),
            )
        )
        return materialize_to_parquet(
            exploded.select(
                *PAGE_KEY,
                "n_features",
                expr("coalesce(n_features > 0 AND more, false) AS advances"),
                "bad_payload",
                expr("place + 1 AS feature_no"),
                parse_count(col("raw_count")).alias("customers_out"),
                payloads.number_or_null(payloads.member(geometry, "$.y")).alias(
                    "latitude"
                ),
                payloads.number_or_null(payloads.member(geometry, "$.x")).alias(
                    "longitude"
                ),
                payloads.as_string(try_element_at("attributes", "area_field")).alias(
                    "area_name"
                ),
                payloads.as_outage_id(try_element_at("attributes", "id_field")).alias(
                    "raw_id"
                ),
                when(expr(self.keeps_attributes), col("attributes")).alias(
                    "attributes"
                ),
                payloads.as_array(geometry, "$.rings").alias("rings"),
            )
        )

    @cached_property
    def _pages(self) -> DataFrame:
        """One row per page."""
        pages = self._features.where("feature_no IS NULL OR feature_no = 1")
        return pages.select(*PAGE_KEY, "n_features", "advances", "bad_payload")

    @cached_property
    def _chain_ends(self) -> DataFrame:
        """One row per poll with the offset where pagination stopped and whether a bad page stopped it.

        The requested offsets are 0 and the next offset after every page that advances. Pagination stops at
        the smallest of these that does not itself advance, so no page-by-page traversal is needed.
        """
        requested_offsets = self._own_polls.selectExpr(
            "poll_id", "0L AS page_offset"
        ).unionByName(
            self._pages.where(
                f"advances AND page_offset >= 0 AND page_offset % {PAGE_SIZE} = 0"
            ).selectExpr("poll_id", f"page_offset + {PAGE_SIZE} AS page_offset")
        )
        last_pages = (
            requested_offsets.join(self._pages, PAGE_KEY, "left")
            .where("advances IS NOT TRUE")
            .groupBy("poll_id")
            .agg(expr("min(struct(page_offset, n_features, bad_payload)) AS last"))
        )
        return materialize_to_parquet(
            self._own_polls.join(last_pages, "poll_id").selectExpr(
                *POLL_COLUMNS,
                *self.defaults,
                "last.page_offset AS last_offset",
                "IF(last.n_features IS NULL, 'bad_page', NULL) AS reason",
                "last.bad_payload AS payload",
            )
        )

    def verdicts(self) -> DataFrame:
        """Return the outcome of each poll.

        A bad or missing page fails the whole poll, since a partial result would look like a small outage.
        """
        return self._chain_ends

    def chains(self) -> DataFrame:
        """Return pagination statistics for each poll, including whether every feature was retrieved.

        If a server caps its pages below ``PAGE_SIZE``, the next request skips features.
        """
        n_skipped_sql = (
            f"IF(on_chain AND advances, greatest({PAGE_SIZE} - n_features, 0), 0)"
        )
        # Union in the poll rows to keep polls with no landed pages; unlike an outer join, this can be split.
        return (
            self._pages.join(self._chain_ends, "poll_id")
            .unionByName(self._chain_ends, allowMissingColumns=True)
            .withColumn("on_chain", expr(_ON_CHAIN))
            .groupBy("poll_id")
            .agg(
                expr("count_if(on_chain AND n_features IS NOT NULL) AS n_pages"),
                expr("sum(IF(on_chain, coalesce(n_features, 0), 0)) AS n_features"),
                expr("max(IF(reason IS NULL, NULL, last_offset)) AS bad_offset"),
                expr(f"sum({n_skipped_sql}) AS n_skipped"),
                expr("count_if(NOT on_chain) AS n_unreached"),
            )
            .withColumn("is_complete", expr("bad_offset IS NULL AND n_skipped = 0"))
        )

    def entries(self) -> DataFrame:
        """Return the features on reachable pages of successful polls, with ``rings`` and, if filtered, ``attributes``."""
        features = self._features.where("feature_no IS NOT NULL")
        reachable_features = features.join(
            self._chain_ends.where("reason IS NULL"), "poll_id"
        ).where(_ON_CHAIN)
        return reachable_features.select(
            *POLL_COLUMNS,
            "row_filter",
            "page_offset",
            "feature_no",
            *RECORD_COLUMNS,
            "attributes",
            "rings",
        )

    def with_outline(self, records: DataFrame) -> DataFrame:
        """Add the centroid of the largest ring to represent polygon features, which have no point coordinates."""
        return with_area_centroid(records)


class UnfilteredFeatureLayer(FeatureLayer):
    """Reader that keeps the attributes of all features, for testing a filter before it is configured on a layer."""

    keeps_attributes = "true"
