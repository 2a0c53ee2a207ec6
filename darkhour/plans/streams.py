"""Streaming jobs over a data directory.

Each job writes its tables and checkpoint to ``output`` and resumes from that checkpoint. It runs once, or every
15 minutes with ``loop``. A micro-batch reads at most ``batch_megabytes`` per table. If ``output`` is omitted, the
job does a trial run over the stored tables in a new directory. Jobs that read snapshots or the snapshot listing
can also consume a snapshot store, so they can run downstream of ``stream_collect``.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from darkhour.operators.intake import PollSet
from darkhour.operators.platforms import PLATFORMS
from darkhour.operators.spatial import CountyIndex
from darkhour.plans.collection import collect_polls
from darkhour.settings import (
    BATCH_MEGABYTES,
    GAP_TOLERANCE,
    KEY_BUCKETS,
    PASS_INTERVAL_MINUTES,
)
from darkhour.sources import schemas
from darkhour.sources.scratch import checkpoint
from darkhour.sources.snapshot_store import SnapshotStore
from darkhour.streaming import runner
from darkhour.streaming.arrivals import Arrivals
from darkhour.streaming.crosscheck import LiveCrosscheck
from darkhour.streaming.gap_alerts import GapAlerts
from darkhour.streaming.labels import (
    FinalizedLabels,
    LiveLabels,
    read_current_late_records,
)
from darkhour.streaming.outages import LiveOutages
from darkhour.streaming.registry_history import RegistryHistory
from darkhour.streaming.scoreboard import LiveScoreboard
from darkhour.streaming.status_board import StatusBoard
from darkhour.streaming.store_labels import StoreLabels
from darkhour.streaming.watchdog import Watchdog


def _collect_arrivals(
    arrivals: Arrivals, store: SnapshotStore, batches: Sequence[DataFrame]
) -> None:
    """Collect every poll referenced by a new poll or response row, using all data landed for it so far."""
    affected_polls = PollSet(
        reduce(DataFrame.union, (df.select("poll_id") for df in batches)).distinct()
    )
    polls = checkpoint(affected_polls.select_from(arrivals.polls()))
    collect_polls(polls, arrivals, arrivals.registry(), arrivals.counties(), store)


def _landing_feeds(arrivals: Arrivals) -> list[runner.StreamSource]:
    response_feeds = [
        arrivals.response_feed(*platform.response_table)
        for platform in PLATFORMS
        if platform.response_table
    ]
    return [arrivals.feed("polls", schemas.POLLS), *response_feeds]


def stream_collect(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    loop: bool = False,
    batch_megabytes: float = BATCH_MEGABYTES,
) -> DataFrame:
    """Stream landed polls into a snapshot store and return its records.

    Each micro-batch uses the registry as of processing time. A late or retried response revises its poll.
    """
    arrivals = Arrivals(spark, data_dir, output, loop, batch_megabytes)
    store = SnapshotStore(spark, arrivals.output)
    arrivals.run(
        lambda *batch_args: _collect_arrivals(arrivals, store, batch_args[:-1]),
        *_landing_feeds(arrivals),
    )
    return store.records()


def stream_payloads_to_labels(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    loop: bool = False,
    batch_megabytes: float = BATCH_MEGABYTES,
) -> DataFrame:
    """Maintain live labels directly from landed responses, revising them for late or retried responses.

    Each micro-batch is collected into the ``snapshots`` store, and the labels are then updated from its change feed.
    """
    arrivals = Arrivals(spark, data_dir, output, loop, batch_megabytes)
    store = SnapshotStore(spark, f"{arrivals.output}/snapshots")
    table = StoreLabels(store, arrivals.output, CountyIndex(arrivals.counties()))

    def process_batch(*batch_args: DataFrame | int) -> None:
        _collect_arrivals(arrivals, store, batch_args[:-1])
        table.catch_up()

    arrivals.run(process_batch, *_landing_feeds(arrivals))
    return table.read()


def stream_county_hour(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    loop: bool = False,
    batch_megabytes: float = BATCH_MEGABYTES,
) -> DataFrame:
    """Maintain the live label table, updating hours affected by late records or store revisions."""
    arrivals = Arrivals(spark, data_dir, output, loop, batch_megabytes)
    if arrivals.store:
        store_labels = StoreLabels(
            arrivals.store, arrivals.output, CountyIndex(arrivals.counties())
        )
        arrivals.run(
            lambda *_: store_labels.catch_up(),
            runner.StreamSource(runner.read_committed_loads(arrivals.store)),
        )
        return store_labels.read().drop("n_records")
    table = LiveLabels(spark, arrivals.output, CountyIndex(arrivals.counties()))
    arrivals.run(table, arrivals.snapshot_feed())
    return table.read()


def stream_closed_hours(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    loop: bool = False,
    batch_megabytes: float = BATCH_MEGABYTES,
) -> DataFrame:
    """Build labels from records that arrived by their hour's deadline, with a count of late records."""
    arrivals = Arrivals(spark, data_dir, output, loop, batch_megabytes)
    table = FinalizedLabels(
        spark,
        arrivals.output,
        CountyIndex(arrivals.counties()),
        arrivals.snapshot_files,
    )
    arrivals.run(table, arrivals.restating_feed())
    return table.read()


def late_records(spark: SparkSession, output: str) -> DataFrame:
    """Return the late records in the output of ``stream_closed_hours``, excluding those retracted by a revision."""
    return read_current_late_records(spark, output)


def stream_crosscheck(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    loop: bool = False,
    batch_megabytes: float = BATCH_MEGABYTES,
) -> DataFrame:
    """Maintain per-county agreement metrics against the reference series. Either side may arrive first for an hour."""
    arrivals = Arrivals(spark, data_dir, output, loop, batch_megabytes)
    table = LiveCrosscheck(spark, arrivals.output, CountyIndex(arrivals.counties()))
    arrivals.run(
        table,
        arrivals.restating_feed(),
        arrivals.feed("reference_series", schemas.REFERENCE_SERIES),
    )
    return table.read()


def stream_forecast_verification(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    loop: bool = False,
    batch_megabytes: float = BATCH_MEGABYTES,
) -> DataFrame:
    """Maintain per-county forecast scores. Forecasts and observations may arrive in either order."""
    arrivals = Arrivals(spark, data_dir, output, loop, batch_megabytes)
    table = LiveScoreboard(spark, arrivals.output, CountyIndex(arrivals.counties()))
    forecasts = arrivals.feed("forecasts", schemas.FORECASTS)
    arrivals.run(table, arrivals.restating_feed(), arrivals.listing_feed(), forecasts)
    return table.read()


def stream_gap_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    loop: bool = False,
    batch_megabytes: float = BATCH_MEGABYTES,
    n_buckets: int = KEY_BUCKETS,
) -> DataFrame:
    """Maintain alerts for missed collection passes and return those not resolved by a late-arriving file."""
    arrivals = Arrivals(spark, data_dir, output, loop, batch_megabytes)
    table = GapAlerts(spark, arrivals.output, n_buckets)
    arrivals.run(table, arrivals.listing_feed())
    return table.read()


def stream_collector_watchdog(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    loop: bool = False,
    batch_megabytes: float = BATCH_MEGABYTES,
    interval_minutes: int = PASS_INTERVAL_MINUTES,
    tolerance: float = GAP_TOLERANCE,
    n_buckets: int = KEY_BUCKETS,
) -> DataFrame:
    """Alert when a collector misses its reporting deadline, and return all alerts with their status."""
    arrivals = Arrivals(spark, data_dir, output, loop, batch_megabytes)
    table = Watchdog(spark, arrivals.output, interval_minutes, tolerance, n_buckets)
    arrivals.run(table, arrivals.listing_feed())
    return table.read()


def watch_collectors(
    spark: SparkSession,
    data_dir: str,
    output: str,
    loop: bool = False,
    batch_megabytes: float = BATCH_MEGABYTES,
    interval_minutes: int = PASS_INTERVAL_MINUTES,
    tolerance: float = GAP_TOLERANCE,
    n_buckets: int = KEY_BUCKETS,
) -> DataFrame:
    """Maintain alerts for inactive collectors using wall-clock time, so that they fire even if no files arrive.

    Use this job for live collectors. ``stream_collector_watchdog`` relies only on file arrival times, which works
    for a stored listing but cannot detect that the only collector has stopped.
    """
    arrivals = Arrivals(spark, data_dir, output, loop, batch_megabytes)
    table = Watchdog(spark, arrivals.output, interval_minutes, tolerance, n_buckets)
    arrivals.run_with_clock(table, table.advance, arrivals.listing_feed())
    return table.read()


def stream_utility_status(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    loop: bool = False,
    batch_megabytes: float = BATCH_MEGABYTES,
    n_buckets: int = KEY_BUCKETS,
) -> DataFrame:
    """Maintain the latest report for each utility, flagging utilities that have stopped reporting."""
    arrivals = Arrivals(spark, data_dir, output, loop, batch_megabytes)
    table = StatusBoard(spark, arrivals.output, n_buckets=n_buckets)
    arrivals.run(table, arrivals.restating_feed())
    return table.read()


def stream_outage_lifecycles(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    loop: bool = False,
    batch_megabytes: float = BATCH_MEGABYTES,
) -> DataFrame:
    """Maintain the live table of individual outages, flagging those that are still open."""
    arrivals = Arrivals(spark, data_dir, output, loop, batch_megabytes)
    table = LiveOutages(spark, arrivals.output)
    arrivals.run(table, arrivals.restating_feed())
    return table.read()


def stream_registry_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    loop: bool = False,
    batch_megabytes: float = BATCH_MEGABYTES,
    n_buckets: int = KEY_BUCKETS,
) -> DataFrame:
    """Maintain every version of each registry entry with its validity interval (SCD Type 2)."""
    arrivals = Arrivals(spark, data_dir, output, loop, batch_megabytes)
    table = RegistryHistory(spark, arrivals.output, n_buckets)
    if not runner.has_started(spark, arrivals.output):
        table.start_from(arrivals.registry())
    arrivals.run(table, arrivals.feed("registry_edits", schemas.REGISTRY_EDITS))
    return table.read().select(
        "utility_id",
        "version_no",
        "edit_id",
        "valid_from",
        "valid_to",
        "platform",
        "enabled",
        "customers_served",
    )
