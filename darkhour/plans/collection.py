"""Ingest landed responses into the snapshot store and report on poll outcomes."""

import logging
from collections.abc import Sequence
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from darkhour.concurrency import run_concurrently
from darkhour.errors import ConcurrentCompaction
from darkhour.operators import collection
from darkhour.operators.compaction import compact
from darkhour.operators.intake import Intake, PollSet
from darkhour.operators.platforms import PLATFORMS, Platform
from darkhour.settings import LOADS_PER_DAY
from darkhour.sources import files
from darkhour.sources.boundaries import read_counties
from darkhour.sources.landed_files import LandedFiles
from darkhour.sources.registry_files import read_registry
from darkhour.sources.scratch import disposable_tables, measured, run_folder
from darkhour.sources.snapshot_store import SnapshotStore
from darkhour.sources.tables import Tables

log = logging.getLogger(__name__)


def collect_polls(
    polls: DataFrame,
    landing: Tables,
    registry: DataFrame,
    counties: DataFrame,
    store: SnapshotStore,
    platforms: Sequence[type[Platform]] = PLATFORMS,
    edits: DataFrame | None = None,
    revise_history: bool = False,
) -> None:
    """Ingest polls into a store as one load, and compact the store once a day's worth of loads has accumulated.

    Ingestion is tracked per poll, not per pass, so a poll that arrives after the rest of its pass is still
    added, and reruns are idempotent. A stored poll is reprocessed when more of its responses arrive
    or, with ``revise_history``, when its registry entry changes. Any ``edits`` apply from their submission time.
    """
    response_tables = (
        platform.response_table for platform in platforms if platform.response_table
    )
    responses = {
        name: landing.responses(name, schema) for name, schema in response_tables
    }
    entry_hashes = None
    if revise_history and store.last_load():
        entry_hashes = collection.dispatch_polls(
            polls, registry, platforms, edits
        ).select("poll_id", "entry_hash")
    batch = Intake(polls, responses, store, entry_hashes)
    if not batch.dates:
        log.info("No new polls for %s.", store.folder)
        return
    with disposable_tables(store.spark):
        run = collection.Collection(
            batch.polls(), batch.responses, registry, platforms, edits
        )
        _store_load(run, batch, counties, store)
    if len(store.layout().loose) >= LOADS_PER_DAY:
        with suppress(ConcurrentCompaction):
            log.info("Packed %d dates of %s.", len(compact(store)), store.folder)


def _store_load(
    run: collection.Collection, batch: Intake, counties: DataFrame, store: SnapshotStore
) -> None:
    load_id = store.last_load() + 1
    new_records = run.records(counties)
    poll_log = (
        run.outcomes()
        .join(batch.response_counts(), "poll_id")
        .join(run.entries_used(), "poll_id")
    )
    unresolved, unresolved_metrics = measured(
        run.unresolved(counties), n_unresolved="coalesce(sum(n_unresolved), 0)"
    )
    records, outcomes, retracted, *_ = run_concurrently(
        store.spark,
        lambda: store.write("records", load_id, new_records),
        lambda: store.write("polls", load_id, poll_log),
        lambda: store.write("retracted", load_id, batch.withdrawn("records")),
        lambda: store.write("unresolved", load_id, unresolved),
        lambda: store.write("revised", load_id, batch.revised()),
    )
    deltas = collection.summarize_passes(records, outcomes)
    if batch.revised_dates:
        retracted_summary = collection.summarize_passes(
            retracted, batch.withdrawn("polls")
        )
        deltas = deltas.union(
            retracted_summary.withColumns(
                {name: -col(name) for name in deltas.columns[2:]}
            )
        )
    metric_exprs = {
        name: f"sum({name})" for name in ("n_ok", "n_failed", "n_skipped", "n_records")
    }
    deltas, load_metrics = measured(deltas, **metric_exprs)
    store.write("passes", load_id, deltas)
    store.commit(load_id, batch.dates, batch.revised_dates)
    log.info(
        "Stored load %d in %s: %s",
        load_id,
        store.folder,
        load_metrics.get | unresolved_metrics.get,
    )


def collect(
    spark: SparkSession,
    landing_dir: str,
    output: str,
    registry_path: str | None = None,
    boundaries_path: str | None = None,
    revise_history: bool = False,
) -> DataFrame:
    """Ingest the passes in a landing directory into a snapshot store, and return all of the store's records.

    The registry and boundaries default to those in the landing directory. Reruns are incremental: they check only
    the polls referenced by new files, and reprocess those with a late or retried response. With ``revise_history``,
    all polls are checked, and those whose registry settings have changed since ingestion are also reprocessed.
    """
    landing = Tables(spark, landing_dir)
    registry = read_registry(spark, registry_path or landing.path("registry"))
    counties = read_counties(spark, boundaries_path or landing.path("counties"))
    table_names = [
        "polls",
        *(
            platform.response_table[0]
            for platform in PLATFORMS
            if platform.response_table
        ),
    ]
    landed_files = LandedFiles(
        spark, [landing.path(name) for name in table_names], f"{output}/landed_files"
    )
    polls = landing.polls()
    changed_poll_ids = (
        None if revise_history else landed_files.new_rows("poll_id BIGINT")
    )
    if changed_poll_ids is not None:
        polls = PollSet(changed_poll_ids.distinct()).select_from(polls)
    store = SnapshotStore(spark, output)
    collect_polls(
        polls, landing, registry, counties, store, revise_history=revise_history
    )
    landed_files.mark_seen()
    return store.records()


def preview_entries(
    spark: SparkSession, landing_dir: str, entries_path: str
) -> DataFrame:
    """Dry-run candidate registry entries against the landed responses, returning their records without storing them."""
    landing = Tables(spark, landing_dir)
    entries = read_registry(spark, entries_path).withColumn("enabled", lit(True))
    polls = landing.polls().join(entries, "utility_id", "semi")
    return collection.Collection(polls, landing.responses, entries).records(
        landing.counties()
    )


def _build_collection(tables: Tables) -> collection.Collection:
    return collection.Collection(tables.polls(), tables.responses, tables.registry())


def collect_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every landed pass and return the normalized outage records as stored."""
    return collect(spark, data_dir, run_folder(spark, "snapshots"))


def poll_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each poll succeeded, failed or was skipped, and why.

    The stored table is partitioned by outcome; the 'failed' partition is the quarantine and holds the raw responses.
    """
    outcomes = _build_collection(Tables(spark, data_dir)).outcomes()
    stored = files.store_table(outcomes, run_folder(spark, "polls"), "outcome")
    return stored.select("poll_id", "utility_id", "outcome", "reason")


def pass_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each pass: how many polls succeeded, failed or were skipped, and what they collected."""
    tables = Tables(spark, data_dir)
    run = _build_collection(tables)
    return collection.summarize_passes(run.records(tables.counties()), run.outcomes())


def endpoint_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which an endpoint failed repeatedly or returned data that its config no longer parses."""
    return collection.drift(_build_collection(Tables(spark, data_dir)).health())


def host_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of utilities and requests per source host, and how often the host rejects requests."""
    tables = Tables(spark, data_dir)
    responses = [
        tables.responses(*platform.response_table)
        for platform in PLATFORMS
        if platform.response_table
    ]
    return collection.summarize_host_load(tables.registry(), tables.polls(), responses)
