"""Multi-stage pipelines in which each stage reads the persisted output of the previous one."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from darkhour.concurrency import run_concurrently
from darkhour.errors import InputError
from darkhour.operators import (
    cadence,
    collection,
    crosscheck,
    forecast,
    labels,
    placement,
    records,
    recovery,
)
from darkhour.operators.spatial import CountyIndex
from darkhour.plans.collection import collect
from darkhour.plans.crosscheck import crosscheck_labels
from darkhour.plans.inputs import Inputs
from darkhour.plans.labels import write_labels
from darkhour.plans.registry import edited_registry
from darkhour.sources import files, schemas
from darkhour.sources.boundaries import read_counties
from darkhour.sources.scratch import checkpoint, measured, run_folder
from darkhour.sources.snapshot_store import SnapshotStore
from darkhour.sources.snapshots import read_snapshots
from darkhour.sources.tables import Tables

log = logging.getLogger(__name__)


def label_and_check(
    spark: SparkSession,
    snapshots_path: str,
    boundaries_path: str,
    series_path: str,
    output: str,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Write ``labels`` and county ``coverage``, cross-check the persisted labels, and return a run report.

    ``start`` and ``end`` (UTC, inclusive) filter the records. If the cross-check cannot run, a warning is logged,
    its metrics are null and the labels are kept. Record counts use the same strict validation as the loaded table.
    """
    filtered = records.filter_time_window(
        records.with_canonical_time_flag(read_snapshots(spark, snapshots_path)),
        start,
        end,
    )
    is_loaded = "canonical AND observed_at IS NOT NULL"
    filtered, load_metrics = measured(filtered, n_loaded=f"count_if({is_loaded})")
    counties = read_counties(spark, boundaries_path)
    classified = placement.classify(filtered, CountyIndex(counties))
    classified, placement_metrics = measured(
        classified, n_placed=f"count_if({is_loaded} AND fips IS NOT NULL)"
    )
    label_run = write_labels(classified, output)

    def run_crosscheck() -> dict:
        try:
            return (
                crosscheck_labels(spark, f"{output}/labels", series_path)
                .first()
                .asDict()
            )
        except InputError as error:
            log.warning("The cross-check was skipped. %s", error)
            return {}

    agreement, coverage = run_concurrently(
        spark,
        run_crosscheck,
        lambda: files.store_table(
            labels.county_coverage(label_run.table, counties), f"{output}/coverage"
        ),
    )
    log.info("Cross-check: %s", agreement)
    return coverage.select(
        lit(load_metrics.get["n_loaded"]).cast("bigint").alias("n_loaded"),
        lit(placement_metrics.get["n_placed"]).cast("bigint").alias("n_placed"),
        lit(label_run.n_labels).cast("bigint").alias("n_labels"),
        lit(label_run.positive_rate).alias("positive_rate"),
        expr("count_if(n_hours > 0) AS n_counties_observed"),
        expr("count_if(n_hours = 0) AS n_counties_gap"),
        *(
            lit(agreement.get(name)).cast("double").alias(name)
            for name in ("coverage_ratio", "flag_agreement")
        ),
    )


def label_and_score(
    spark: SparkSession,
    data_dir: str,
    output: str,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Write ``labels`` and ``coverage``, then a ``scorecard`` of each state's agreement and forecast skill.

    ``start`` and ``end`` (UTC, inclusive) filter the records. If the cross-check or scoring cannot run, a
    warning is logged and its metrics are missing from the scorecard. The labels are kept.
    """
    inputs = Inputs(spark, data_dir)
    filtered = records.filter_time_window(
        records.mask_noncanonical_collectors(inputs.snapshots()), start, end
    )
    label_run = write_labels(
        placement.classify(filtered, inputs.index), output, apart_by=["collector_id"]
    )
    files.overwrite(
        labels.county_coverage(label_run.table, inputs.counties()), f"{output}/coverage"
    )
    try:
        series = inputs.reference_series()
    except InputError as error:
        log.warning("The cross-check was skipped. %s", error)
        series = files.empty_table(spark, schemas.REFERENCE_SERIES)
    try:
        forecasts, listing = inputs.forecasts(), inputs.snapshot_files()
    except InputError as error:
        log.warning("The forecast was not scored. %s", error)
        forecasts, listing = (
            files.empty_table(spark, schema)
            for schema in (schemas.FORECASTS, schemas.SNAPSHOT_FILES)
        )

    ratios = crosscheck.county_ratios(
        crosscheck.join_with_reference(label_run.table, series)
    )
    counties = checkpoint(
        label_run.table.select("fips").distinct().join(ratios, "fips", "left")
    )
    dense_labels = labels.densify(
        label_run.table,
        label_run.peaks.select("fips", "collector_id").distinct(),
        cadence.passes(listing),
    )
    scorecard, completeness = measured(
        forecast.scorecard(counties, forecast.standing(forecasts), dense_labels),
        has_pairs="count(flag_agreement) > 0",
        has_cases="max(n_cases) > 0",
    )
    scorecard = files.store_table(scorecard, f"{output}/scorecard")
    if not all(completeness.get.values()):
        log.warning("The scorecard is incomplete: %s", completeness.get)
    return scorecard


def _collect_and_build_index(
    spark: SparkSession,
    landing_dir: str,
    output: str,
    registry_path: str | None,
    boundaries_path: str | None,
) -> tuple[SnapshotStore, CountyIndex]:
    counties = read_counties(
        spark, boundaries_path or Tables(spark, landing_dir).path("counties")
    )
    store = SnapshotStore(spark, f"{output}/snapshots")
    _, county_index = run_concurrently(
        spark,
        lambda: collect(
            spark, landing_dir, store.folder, registry_path, boundaries_path
        ),
        lambda: CountyIndex(counties),
    )
    return store, county_index


def collect_and_label(
    spark: SparkSession,
    landing_dir: str,
    output: str,
    registry_path: str | None = None,
    boundaries_path: str | None = None,
    crosswalk_path: str | None = None,
) -> DataFrame:
    """Build ``snapshots`` and ``labels`` from landed responses. A restart skips data that is already stored.

    With a crosswalk, area-level outages are included. They are assigned to the counties mapped to their area label,
    falling back to the county containing the centre of their outline. Unmatched records are reported in ``unplaced``.
    """
    store, county_index = _collect_and_build_index(
        spark, landing_dir, output, registry_path, boundaries_path
    )
    if not crosswalk_path:
        return write_labels(
            placement.classify(store.records(), county_index), output
        ).table

    crosswalk = files.read_table(
        spark, crosswalk_path, schemas.AREA_CROSSWALK, "area crosswalk"
    )
    peaks = checkpoint(
        recovery.peaks_with_area_fallback(
            placement.classify(store.read("records"), county_index),
            crosswalk,
            county_index,
        )
    )
    unplaced = peaks.where("fips IS NULL").groupBy(
        "utility_id", "placed_by", "area_key"
    )
    unplaced = unplaced.agg(
        F.sum("n_records").alias("n_records"),
        F.max("customers_out").alias("peak_customers"),
    )
    unplaced, unplaced_metrics = measured(
        unplaced, n_records="coalesce(sum(n_records), 0)"
    )
    files.overwrite(unplaced, f"{output}/unplaced")
    log.info(
        "%d records still have no county; see %s/unplaced.",
        unplaced_metrics.get["n_records"],
        output,
    )

    method_count_cols = {
        f"n_{method}_records": expr(f"IF(placed_by = '{method}', n_records, 0)")
        for method in ("crosswalk", "outline")
    }
    agg_exprs = [F.sum(name).alias(name) for name in method_count_cols]
    placed_peaks = labels.utility_peaks(
        peaks.where("fips IS NOT NULL").withColumns(method_count_cols), *agg_exprs
    )
    return files.store_table(
        labels.labels_from_peaks(placed_peaks, *agg_exprs), f"{output}/labels"
    )


def collect_and_densify(
    spark: SparkSession,
    landing_dir: str,
    output: str,
    registry_path: str | None = None,
    boundaries_path: str | None = None,
) -> DataFrame:
    """Build ``snapshots``, ``labels`` and gap-filled ``dense_labels`` from landed responses.

    Stored poll outcomes distinguish hours with no outages from hours in which a source failed. The
    store's collection passes are listed in ``snapshot_files.parquet``.
    """
    store, county_index = _collect_and_build_index(
        spark, landing_dir, output, registry_path, boundaries_path
    )
    files.overwrite(store.listing(), f"{output}/snapshot_files.parquet")
    label_run = write_labels(placement.classify(store.records(), county_index), output)
    county_utilities = label_run.peaks.select("fips", "utility_id").distinct()
    return files.store_table(
        labels.densify_by_polls(label_run.table, county_utilities, store.read("polls")),
        f"{output}/dense_labels",
    )


def snapshots_to_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's label coverage and the forecast skill in its well-covered counties."""
    return label_and_score(spark, data_dir, run_folder(spark, "scorecard"))


def area_feature_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build labels from landed responses, including area-level outages."""
    crosswalk_path = Tables(spark, data_dir).path("area_crosswalk")
    return collect_and_label(
        spark, data_dir, run_folder(spark, "area-labels"), crosswalk_path=crosswalk_path
    )


def payloads_to_dense_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gap-filled hourly labels from landed responses, distinguishing source failures from zero outages."""
    return collect_and_densify(spark, data_dir, run_folder(spark, "dense-labels"))


def aggregate_and_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the aggregation, coverage and cross-check stages and return a single-row report."""
    paths = map(
        Tables(spark, data_dir).path, ("outage_records", "counties", "reference_series")
    )
    return label_and_check(spark, *paths, run_folder(spark, "verified-labels"))


def payloads_to_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build county-hour labels from landed responses via the snapshot store."""
    return collect_and_label(spark, data_dir, run_folder(spark, "collected-labels"))


def register_and_collect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each polled utility's collection results before and after applying the pending registry edits."""
    tables = Tables(spark, data_dir)
    run_dir = run_folder(spark, "registration")
    edited_utilities = tables.registry_edits().select("utility_id").distinct()

    def collect_before_edits() -> DataFrame:
        collection_run = collection.Collection(
            tables.polls(), tables.responses, tables.registry()
        )
        return checkpoint(
            collection.summarize_yields(collection_run.records(tables.counties()))
        )

    def collect_after_edits() -> DataFrame:
        edited_registry(tables, f"{run_dir}/registry")
        return collection.summarize_yields(
            collect(
                spark,
                data_dir,
                f"{run_dir}/snapshots",
                registry_path=f"{run_dir}/registry",
            )
        )

    return collection.compare_yields(
        tables.polls(),
        edited_utilities,
        *run_concurrently(spark, collect_before_edits, collect_after_edits),
    )
