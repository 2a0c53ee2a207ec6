"""Collection run: route each ingested poll to its platform's reader and union the results."""

from collections.abc import Callable, Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, isnull, lit, when

from darkhour.concurrency import run_concurrently
from darkhour.functions.numbers import total
from darkhour.functions.text import trim_and_lower, null_if_empty, url_authority
from darkhour.operators.as_of import as_of_join
from darkhour.operators.platforms import PLATFORMS, FeatureLayer, Platform
from darkhour.operators.platforms.base import POLL_COLUMNS, RECORD_COLUMNS, TableReader
from darkhour.operators.registry import (
    get_collectable_entries,
    edits_to_versions,
    initial_versions,
    is_supported,
)
from darkhour.operators.rows import skew_aware_join
from darkhour.operators.runs import find_equal_value_runs
from darkhour.sources.scratch import materialize_to_parquet

PASS_KEY = ["collector_id", "pass_at"]

# HTTP status codes that tell a client to back off or retry.
THROTTLING_STATUSES = (429, 500, 502, 503, 504)


def dispatch_polls(
    polls: DataFrame,
    registry: DataFrame,
    platforms: Sequence[type[Platform]] = PLATFORMS,
    edits: DataFrame | None = None,
) -> DataFrame:
    """Add each poll's ``platform`` and ``config``, plus a ``skip_reason`` if it is not routed to a reader.

    A poll uses its utility's registry entry, unless one of the ``edits`` was submitted by the start of the pass.
    ``origin`` and ``source_id`` record which was used. ``entry_hash`` covers the edit ID and everything that affects
    parsing, but not remarks or registry entry IDs.
    """
    columns = [
        "utility_id",
        "entry_id",
        "edit_id",
        "valid_from",
        "enabled",
        "platform",
        "config",
    ]
    entries = initial_versions(registry).select(*columns)
    if edits is None:
        polls_with_entry = skew_aware_join(polls, entries, "utility_id", "left")
    else:
        versions = entries.union(edits_to_versions(edits).select(*columns))
        polls_with_entry = as_of_join(
            polls,
            versions,
            ["utility_id"],
            at="pass_at",
            since="valid_from",
            tie="edit_id",
        )
    skip_reason = (
        when(isnull("entry_id"), "unregistered")
        .when(expr("enabled IS NOT TRUE"), "disabled")
        .when(~is_supported(platforms), "unknown_platform")
    )
    routed = polls_with_entry.withColumn(
        "platform", trim_and_lower("platform")
    ).withColumn("skip_reason", skip_reason)
    return routed.selectExpr(
        *polls.columns,
        "platform",
        "config",
        "skip_reason",
        "CASE WHEN edit_id IS NOT NULL THEN 'edit' WHEN entry_id IS NOT NULL THEN 'registry' END AS origin",
        "entry_id AS source_id",
        "xxhash64(edit_id, coalesce(skip_reason, to_json(struct(platform, config)))) AS entry_hash",
    )


class Collection:
    """Parses polls using a registry and its timestamped edits. ``read_table`` loads each platform's responses."""

    def __init__(
        self,
        polls: DataFrame,
        read_table: TableReader,
        registry: DataFrame,
        platforms: Sequence[type[Platform]] = PLATFORMS,
        edits: DataFrame | None = None,
    ):
        self.polls = materialize_to_parquet(
            dispatch_polls(polls, registry, platforms, edits)
        )
        self.readers = [platform(self.polls, read_table) for platform in platforms]

    def entries_used(self) -> DataFrame:
        """Return the registry entry or edit used to parse each poll."""
        return self.polls.select("poll_id", "origin", "source_id", "entry_hash")

    def outcomes(self) -> DataFrame:
        """Return each poll's outcome ('ok', 'failed' or 'skipped') and reason, plus the raw response on failure."""
        skipped = self.polls.where("skip_reason IS NOT NULL").selectExpr(
            *POLL_COLUMNS,
            "'skipped' AS outcome",
            "skip_reason AS reason",
            "STRING(NULL) AS raw_response",
        )
        attempted = self._gather(
            lambda reader: reader.verdicts().selectExpr(
                *POLL_COLUMNS,
                "IF(reason IS NULL, 'ok', 'failed') AS outcome",
                "reason",
                "IF(reason IS NULL, NULL, payload) AS raw_response",
            )
        )
        return skipped.unionByName(attempted)

    def records(self, counties: DataFrame) -> DataFrame:
        """Return the outage records of all successful polls in a schema shared by all platforms."""
        return self._gather(
            lambda reader: reader.with_outline(reader.records(counties)).select(
                *POLL_COLUMNS,
                *RECORD_COLUMNS,
                lit(reader.name).alias("source_platform"),
                "outline_centre",
            )
        )

    def unresolved(self, counties: DataFrame) -> DataFrame:
        """Return the unmatched county names of each poll."""
        return self._gather(lambda reader: reader.unresolved(counties))

    def health(self) -> DataFrame:
        """Classify each non-skipped poll as 'failed', 'unparsed' (entries but no parsable count) or 'healthy'."""
        readable_counts = self._gather(
            lambda reader: reader.entries()
            .groupBy("poll_id")
            .agg(count("customers_out").alias("n_readable"))
        )
        health = "CASE WHEN outcome = 'failed' THEN 'failed' WHEN n_readable = 0 THEN 'unparsed' ELSE 'healthy' END"
        attempted = self.outcomes().where("outcome != 'skipped'")
        return attempted.join(readable_counts, "poll_id", "left").selectExpr(
            *POLL_COLUMNS, f"{health} AS health"
        )

    def _gather(self, extract: Callable[[Platform], DataFrame]) -> DataFrame:
        """Union ``extract`` over all readers. Runs concurrently, since each parses its responses on first use."""
        return _union(
            run_concurrently(
                self.polls.sparkSession,
                *(partial(extract, reader) for reader in self.readers),
            )
        )


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def poll_aggregates() -> list[Column]:
    """Build aggregates for a union of outcomes and records: polls per outcome, record count and total customers."""
    return [
        *(
            expr(f"count_if(outcome = '{outcome}') AS n_{outcome}")
            for outcome in ("ok", "failed", "skipped")
        ),
        count("customers_out").alias("n_records"),
        total("customers_out").alias("customers_out"),
    ]


def summarize_passes(
    records: DataFrame, outcomes: DataFrame, key: Sequence[str] = PASS_KEY
) -> DataFrame:
    """Aggregate poll outcomes and records per pass, including passes in which every poll failed."""
    rows = outcomes.select(*key, "outcome").unionByName(
        records.select(*key, "customers_out"), allowMissingColumns=True
    )
    return rows.groupBy(*key).agg(*poll_aggregates())


def summarize_yields(records: DataFrame) -> DataFrame:
    """Return the record count and total customers out per utility."""
    return records.groupBy("utility_id").agg(
        count("*").alias("n_records"), F.sum("customers_out").alias("customers")
    )


def compare_yields(
    polls: DataFrame, edited: DataFrame, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Compare each polled utility's record and customer totals between two runs."""
    return (
        polls.select("utility_id")
        .distinct()
        .join(edited.withColumn("edited", lit(True)), "utility_id", "left")
        .join(before.toDF("utility_id", "n_before", "sum_before"), "utility_id", "left")
        .join(after.toDF("utility_id", "n_after", "sum_after"), "utility_id", "left")
        .fillna(0)
        .selectExpr(
            "utility_id",
            "edited IS NOT NULL AS edited",
            "n_before AS n_records_before",
            "sum_before AS customers_before",
            "n_after AS n_records",
            "sum_after AS customers_out",
        )
    )


def drift(health: DataFrame) -> DataFrame:
    """Find runs of consecutive polls with the same unhealthy status, per collector and utility."""
    runs = find_equal_value_runs(
        health, ["collector_id", "utility_id"], "health", ["observed_at", "poll_id"]
    )
    return runs.where("health != 'healthy'").selectExpr(
        "first.poll_id AS first_poll_id",
        "collector_id",
        "utility_id",
        "health",
        "first.observed_at AS first_at",
        "last.observed_at AS last_at",
        "n_events AS n_polls",
        "is_latest AS ongoing",
    )


def summarize_host_load(
    registry: DataFrame, polls: DataFrame, response_tables: Iterable[DataFrame]
) -> DataFrame:
    """Count the collected utilities, requests and throttled requests per source host.

    Requests are pre-aggregated per poll and then per utility before the registry join, so a
    high-traffic host or utility does not skew either join.
    """
    is_throttled = f"http_status IN {THROTTLING_STATUSES}"
    follow_up_counts = (
        _union(
            table.select("response_id", "poll_id", "http_status").distinct()
            for table in response_tables
        )
        .groupBy("poll_id")
        .agg(
            expr("count(*) AS n_requests"),
            expr(f"count_if({is_throttled}) AS n_throttled"),
        )
    )
    traffic = (
        polls.join(follow_up_counts, "poll_id", "left")
        .groupBy("utility_id")
        .agg(
            expr("count(*) AS n_polls"),
            expr(f"count_if({is_throttled}) AS n_polls_throttled"),
            total("n_requests").alias("n_requests"),
            total("n_throttled").alias("n_throttled"),
        )
    )
    url = coalesce(null_if_empty("config.metadata_url"), "config.service_url", lit(""))
    # For feature layers, only the pages count as requests, not the poll itself.
    poll_weight = f"INT(platform != '{FeatureLayer.name}')"
    return (
        get_collectable_entries(registry)
        .join(traffic, "utility_id", "left")
        .groupBy(url_authority(url).alias("host"))
        .agg(
            count("*").alias("n_utilities"),
            total(expr(f"n_requests + {poll_weight} * n_polls")).alias("n_requests"),
            total(expr(f"n_throttled + {poll_weight} * n_polls_throttled")).alias(
                "n_throttled"
            ),
        )
    )
