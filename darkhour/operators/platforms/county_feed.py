"""County feeds: one JSON document that lists customers without power by county name."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    parse_json,
    try_element_at,
    when,
)

from darkhour.functions import payloads
from darkhour.functions.numbers import parse_grouped_count, total
from darkhour.operators import county_names
from darkhour.operators.labels import LABEL_KEY, PEAK_KEY, with_time_block
from darkhour.operators.platforms.base import (
    POLL_COLUMNS,
    Platform,
    TableReader,
    with_body,
)
from darkhour.settings import COUNTY_TAG
from darkhour.sources.scratch import materialize_to_parquet


class CountyFeed(Platform):
    """Reader for feeds returned in full by the poll response. A state is required to resolve county names."""

    name = "countyjson"
    defaults = {
        "records_key": "outages",
        "county_field": "County Name",
        "customers_field": "Customers Out",
        "served_field": None,
        "state_code": None,
    }
    endpoints = ("feed_url",)

    def __init__(self, dispatched_polls: DataFrame, read_table: TableReader):
        super().__init__(dispatched_polls, read_table)
        self._resolved: dict[DataFrame, DataFrame] = {}

    @cached_property
    def _elements(self) -> DataFrame:
        """The feeds, parsed once and exploded to one row per array element, with at least one row per poll."""
        body = col("body")
        nested_items = coalesce(
            try_element_at(payloads.as_map(body), "records_key"), parse_json(lit("[]"))
        )
        items = payloads.as_array(
            when(payloads.is_object(body), nested_items).otherwise(body)
        )
        reason_sql = """
            CASE WHEN coalesce(state_code, '') = '' THEN 'no_state' WHEN body IS NULL THEN 'bad_response'
                 WHEN listed IS NULL THEN 'bad_shape' END
        """
        elements = (
            with_body(self.polls)
            .withColumn("listed", items)
            .withColumn("reason", expr(reason_sql))
            .withColumn("payload", expr("IF(reason IS NULL, NULL, payload)"))
            .selectExpr(
                "*",
                "posexplode_outer(IF(reason IS NULL, listed, NULL)) AS (place, element)",
            )
            .withColumn("fields", payloads.as_map(col("element")))
        )
        field_keys = {
            "county_text": "county_field",
            "out": "customers_field",
            "served": "served_field",
        }
        raw_fields = {
            name: payloads.as_string(try_element_at("fields", key))
            for name, key in field_keys.items()
        }
        return materialize_to_parquet(
            elements.withColumns(raw_fields).select(
                *POLL_COLUMNS,
                "reason",
                "payload",
                "state_code",
                expr("place + 1 AS entry_no"),
                expr("fields IS NOT NULL AS is_entry"),
                "county_text",
                parse_grouped_count(col("out")).alias("customers_out"),
                parse_grouped_count(col("served")).alias("customers_served"),
            )
        )

    def verdicts(self) -> DataFrame:
        """Return the outcome of each poll.

        A valid feed is an array, or an object with an array under its records key. A missing key means an empty feed.
        """
        return self._elements.where("entry_no IS NULL OR entry_no = 1")

    def entries(self) -> DataFrame:
        """Return every object in the feeds, with the raw ``county_text`` and, if configured, ``customers_served``."""
        return self._elements.where("is_entry").drop("reason", "payload", "is_entry")

    def _outages(self, counties: DataFrame) -> DataFrame:
        """Return the entries with customers out, with their county names resolved.

        Feeds list every county the utility serves, including those without outages. The result is cached
        so that ``records`` and ``unresolved`` share a single name resolution.
        """
        if counties not in self._resolved:
            outages = self.entries().where(
                "customers_out > 0 AND county_text IS NOT NULL"
            )
            self._resolved[counties] = materialize_to_parquet(
                county_names.resolve(outages, counties)
            )
        return self._resolved[counties]

    def records(self, counties: DataFrame | None = None) -> DataFrame:
        """Return the outages with a resolved county, tagged with its FIPS code."""
        return (
            self._outages(counties)
            .where("fips IS NOT NULL")
            .selectExpr(
                "*",
                "DOUBLE(NULL) AS latitude",
                "DOUBLE(NULL) AS longitude",
                f"concat('{COUNTY_TAG}', fips) AS area_name",
                "county_text AS raw_id",
            )
        )

    def unresolved(self, counties: DataFrame) -> DataFrame:
        """Summarize, per poll, the outages dropped because their county name has no match in the state."""
        return (
            self._outages(counties)
            .where("fips IS NULL")
            .groupBy("poll_id", "utility_id")
            .agg(
                expr("count(*) AS n_unresolved"),
                total("customers_out").alias("customers_lost"),
                expr(
                    "array_join(sort_array(collect_set(county_text)), ', ') AS county_texts"
                ),
            )
        )


def outage_shares(feed_records: DataFrame) -> DataFrame:
    """Compute the share of served customers without power per county-hour, using each utility's peak entry."""
    return (
        with_time_block(feed_records.where("customers_served > 0"))
        .groupBy(*PEAK_KEY)
        .agg(expr("max(struct(customers_out, customers_served)) AS peak"))
        .groupBy(*LABEL_KEY)
        .agg(
            expr("count(*) AS n_utilities"),
            expr("sum(peak.customers_out) AS customers_out"),
            expr("sum(peak.customers_served) AS customers_served"),
        )
        .withColumn("share_out", expr("customers_out / customers_served"))
    )
