"""Snapshot store maintenance: compaction, revisions and change feed processing."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, count, lit, pmod

from darkhour.errors import InputError
from darkhour.functions.numbers import total
from darkhour.operators import compaction
from darkhour.operators.platforms import PLATFORMS
from darkhour.operators.rows import first_per_key
from darkhour.operators.spatial import CountyIndex
from darkhour.plans.collection import collect, collect_polls
from darkhour.plans.registry import edited_registry
from darkhour.sources.boundaries import read_counties
from darkhour.sources.registry_files import read_edits, read_registry
from darkhour.sources.scratch import run_folder
from darkhour.sources.snapshot_store import SnapshotStore
from darkhour.sources.tables import Tables
from darkhour.streaming.store_labels import StoreLabels

log = logging.getLogger(__name__)


def _open_existing_store(spark: SparkSession, store_dir: str) -> SnapshotStore:
    store = SnapshotStore(spark, store_dir)
    if not store.last_load():
        raise InputError(
            f"No snapshot store found at {store_dir}. Run a collection pass first."
        )
    return store


def compact_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """Compact a snapshot store's loads into a few files per date and report file counts before and after.

    Safe to run alongside readers and the collector. Replaced files are retained and listed by ``superseded_folders``.
    """
    store = _open_existing_store(spark, store_dir)
    layout_before = store.layout()
    metrics = {
        "n_loads": len(layout_before.loose),
        "n_dates": len(compaction.compact(store)),
    }
    metrics |= {
        "n_files_before": store.n_files(layout_before),
        "n_files_after": store.n_files(store.layout()),
    }
    log.info("Compacted %s: %s", store_dir, metrics)
    return spark.range(1).selectExpr(
        *(f"{value}L AS {name}" for name, value in metrics.items())
    )


def superseded_folders(spark: SparkSession, store_dir: str) -> DataFrame:
    """List directories replaced by compaction, which a retention policy can delete once in-flight reads finish."""
    return spark.createDataFrame(
        [(path,) for path in _open_existing_store(spark, store_dir).superseded()],
        "path STRING",
    )


def store_catalogue(spark: SparkSession, store_dir: str) -> DataFrame:
    """Summarize a snapshot store's passes, outcomes and records by date."""
    return compaction.summarize_by_date(_open_existing_store(spark, store_dir))


def store_records(
    spark: SparkSession, store_dir: str, as_of_load: int = 0
) -> DataFrame:
    """Read a snapshot store's current records, or time travel to ``as_of_load`` to reproduce an earlier result."""
    store = _open_existing_store(spark, store_dir)
    if not 0 <= as_of_load <= store.last_load():
        raise InputError(
            f"{store_dir} has the loads 1 to {store.last_load()}, not {as_of_load}."
        )
    return store.as_of(as_of_load) if as_of_load else store.records()


def store_changes(
    spark: SparkSession, store_dir: str, after_load: int = 0
) -> DataFrame:
    """Return records inserted or deleted since ``after_load``. Deletions have a negative copy count."""
    store = _open_existing_store(spark, store_dir)
    return store.changes(range(after_load + 1, store.last_load() + 1))


def revise_and_relabel(
    spark: SparkSession,
    landing_dir: str,
    output: str,
    registry_path: str | None = None,
    boundaries_path: str | None = None,
) -> DataFrame:
    """Sync ``snapshots`` with the landed responses and the registry, and return all label changes.

    Collects polls that are new, have new responses, or were parsed with registry settings that have since changed.
    ``labels_by_date`` is updated from the store's change feed, and ``label_changes`` records the changes per load.
    """
    store = SnapshotStore(spark, f"{output}/snapshots")
    collect(
        spark,
        landing_dir,
        store.folder,
        registry_path,
        boundaries_path,
        revise_history=True,
    )
    counties = read_counties(
        spark, boundaries_path or Tables(spark, landing_dir).path("counties")
    )
    label_table = StoreLabels(store, output, CountyIndex(counties))
    label_table.catch_up()
    return label_table.changes.read()


def replay_collection(
    spark: SparkSession,
    landing_dir: str,
    registry_path: str,
    edits_path: str,
    output: str,
    boundaries_path: str | None = None,
) -> DataFrame:
    """Collect all landed polls into a store, using each poll's registry entry as of the start of its pass.

    Returns every poll with that entry, its outcome, and its record and customer counts. Reruns process only
    polls that are new, have new responses, or are affected by a late-arriving edit.
    """
    landing = Tables(spark, landing_dir)
    store = SnapshotStore(spark, output)
    registry = read_registry(spark, registry_path)
    edits = read_edits(spark, edits_path)
    counties = read_counties(spark, boundaries_path or landing.path("counties"))
    collect_polls(
        landing.polls(),
        landing,
        registry,
        counties,
        store,
        edits=edits,
        revise_history=True,
    )
    outcomes = store.read("polls").select(
        "poll_id", "utility_id", "origin", "source_id", "outcome", "reason"
    )
    customer_counts = (
        store.read("records")
        .select("poll_id", "customers_out")
        .union(outcomes.selectExpr("poll_id", "NULL"))
    )
    agg_exprs = count("customers_out").alias("n_records"), total("customers_out").alias(
        "customers_out"
    )
    return outcomes.join(customer_counts.groupBy("poll_id").agg(*agg_exprs), "poll_id")


def registry_history_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each poll's outcome and counts, using its registry entry as of the start of its pass."""
    paths = map(Tables(spark, data_dir).path, ("registry", "registry_edits"))
    return replay_collection(spark, data_dir, *paths, run_folder(spark, "replay"))


def snapshot_store_compaction(
    spark: SparkSession, data_dir: str, n_loads: int = 3
) -> DataFrame:
    """Populate a store in several loads, compact it before and after the last load, and summarize it by date."""
    tables = Tables(spark, data_dir)
    store = SnapshotStore(spark, run_folder(spark, "snapshots"))
    for load_index in range(n_loads):
        polls = tables.polls().where(pmod("poll_id", lit(n_loads)) == load_index)
        collect_polls(polls, tables, tables.registry(), tables.counties(), store)
        if load_index >= n_loads - 2 and store.last_load():
            compact_store(spark, store.folder)
    return compaction.summarize_by_date(store)


class _FirstAttemptTables(Tables):
    """A view of a landing directory that excludes retries, keeping only the first response to each request."""

    def responses(self, name: str, schema: str) -> DataFrame:
        (request_key,) = (
            platform.request_key
            for platform in PLATFORMS
            if platform.response_table == (name, schema)
        )
        return first_per_key(
            super().responses(name, schema), request_key, "response_id"
        )


def label_revision_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label changes from initial responses (version 1), retries (2) and pending registry edits (3)."""
    tables = Tables(spark, data_dir)
    run_dir = run_folder(spark, "revisions")
    store = SnapshotStore(spark, f"{run_dir}/snapshots")
    label_table = StoreLabels(store, run_dir, CountyIndex(tables.counties()))

    def apply_revision(landing: Tables, registry: DataFrame) -> int:
        collect_polls(
            tables.polls(),
            landing,
            registry,
            tables.counties(),
            store,
            revise_history=True,
        )
        return label_table.catch_up()

    last_load_ids = [
        apply_revision(_FirstAttemptTables(spark, data_dir), tables.registry()),
        apply_revision(tables, tables.registry()),
        apply_revision(tables, edited_registry(tables, f"{run_dir}/registry")),
    ]
    version_no = array_position(lit(last_load_ids), col("load")).cast("int")
    return (
        label_table.changes.read()
        .select(version_no.alias("version_no"), "*")
        .drop("load")
    )
