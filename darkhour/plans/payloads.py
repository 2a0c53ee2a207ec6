"""Per-platform payload queries for testing and debugging registry entries."""

import logging
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from darkhour.operators import config_inference, county_names, features, registry
from darkhour.operators.collection import dispatch_polls
from darkhour.operators.platforms import (
    CountyFeed,
    FeatureLayer,
    Platform,
    TiledMap,
    county_feed,
    tiled_map,
)
from darkhour.operators.platforms.base import RECORD_COLUMNS
from darkhour.operators.platforms.feature_layer import UnfilteredFeatureLayer
from darkhour.operators.source_filters import REJECTED, with_filter_result
from darkhour.plans.inputs import Inputs
from darkhour.sources import files
from darkhour.sources.scratch import measured, run_folder, materialize_to_parquet

log = logging.getLogger(__name__)

Reader = TypeVar("Reader", bound=Platform)

# Excludes planned, restored and zero-crew outages, but keeps weather-related outages with no crew count yet.
TRIAL_FILTER = "NOT (STATUS IN ('Planned','Restored') OR CREWS < 1) OR CAUSE LIKE 'w%' AND CREWS IS NULL"


def _build_reader(inputs: Inputs, platform: type[Reader]) -> Reader:
    return platform(dispatch_polls(inputs.polls(), inputs.registry()), inputs.responses)


def _read_tile_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return tiled_map.read_tiles(Inputs(spark, data_dir).tile_payloads()).where(
        "is_item"
    )


def tile_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract outages and clusters from all landed tiles, regardless of payload schema or count key."""
    return _read_tile_items(spark, data_dir).select(
        "poll_id", "quadkey", "item_no", "is_cluster", "customers_out", "raw_id"
    )


def polyline_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the point and area geometries of all tile items into vertices."""
    return tiled_map.vertices(_read_tile_items(spark, data_dir))


def tile_descent(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tiles visited by each poll's quadtree traversal, flagging empty, invalid and missing tiles."""
    return _build_reader(Inputs(spark, data_dir), TiledMap).descent()


def tile_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten tiled-map payloads into outage records."""
    records = _build_reader(Inputs(spark, data_dir), TiledMap).records()
    return records.select(
        "poll_id", "quadkey", "item_no", "utility_id", "observed_at", *RECORD_COLUMNS
    )


def tile_cluster_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each tile's cluster totals with its child tiles to detect missing or double-counted customers."""
    return _build_reader(Inputs(spark, data_dir), TiledMap).reconciliation()


def feature_page_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the landed pages of each feature-layer poll for incomplete pagination."""
    return _build_reader(Inputs(spark, data_dir), FeatureLayer).chains()


def feature_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten feature-layer payloads into outage records using each utility's field mapping."""
    records = _build_reader(Inputs(spark, data_dir), FeatureLayer).records()
    return records.select(
        "poll_id",
        "page_offset",
        "feature_no",
        "utility_id",
        "observed_at",
        *RECORD_COLUMNS,
    )


def feature_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the landed features that match each layer's configured filter to detect sources that ignore it."""
    return features.audit_row_filters(
        _build_reader(Inputs(spark, data_dir), FeatureLayer).records()
    )


def polygon_feature_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign counties by centroid to feature-layer outages that have a polygon instead of point coordinates."""
    inputs = Inputs(spark, data_dir)
    return features.assign_counties_by_centroid(
        _build_reader(inputs, FeatureLayer).records(), inputs.index
    )


def source_filter_verdicts(
    spark: SparkSession,
    data_dir: str,
    trial_filter: str = TRIAL_FILTER,
    output: str | None = None,
) -> DataFrame:
    """Evaluate the layer's filter and a trial filter on each landed feature as true, false, unknown or rejected.

    Writes rows that match their layer's filter to ``records``, and rejected filters with their utilities
    to ``rejected_filters``.
    """
    output_dir = output or run_folder(spark, "filtered")
    records = materialize_to_parquet(
        _build_reader(Inputs(spark, data_dir), UnfilteredFeatureLayer)
        .records()
        .drop("rings")
    )
    evaluated = materialize_to_parquet(
        with_filter_result(records, col("row_filter"), "verdict")
    )
    files.overwrite(
        evaluated.where("verdict = 'true'").drop("row_filter", "attributes", "verdict"),
        f"{output_dir}/records",
    )
    rejected = (
        evaluated.where(col("verdict") == REJECTED)
        .select("utility_id", "row_filter")
        .distinct()
    )
    rejected, metrics = measured(rejected, n_utilities="count(*)")
    files.overwrite(rejected, f"{output_dir}/rejected_filters")
    log.info(
        "The filters of %d utilities are rejected; see %s/rejected_filters.",
        metrics.get["n_utilities"],
        output_dir,
    )
    return with_filter_result(evaluated, lit(trial_filter), "trial_verdict").select(
        "poll_id",
        "page_offset",
        "feature_no",
        "utility_id",
        "customers_out",
        "verdict",
        "trial_verdict",
    )


def area_overlay_shares(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apportion each polygon outage among the counties it intersects, weighted by overlap area.

    Polygons that match no county are written to ``unplaced`` with the reason.
    """
    inputs = Inputs(spark, data_dir)
    report_path = f"{output or run_folder(spark, 'overlay')}/unplaced"
    apportioned = materialize_to_parquet(
        features.apportion_areas_to_counties(
            _build_reader(inputs, FeatureLayer).records(), inputs.index
        )
    )
    unmatched = apportioned.where("fips IS NULL").drop(
        "fips", "share", "customers_allotted"
    )
    unmatched, metrics = measured(unmatched, n_areas="count(*)")
    files.overwrite(unmatched, report_path)
    log.info(
        "%d area features get no county; see %s.", metrics.get["n_areas"], report_path
    )
    return apportioned.where("fips IS NOT NULL").select(
        "poll_id",
        "page_offset",
        "feature_no",
        "fips",
        "utility_id",
        "observed_at",
        "share",
        "customers_allotted",
    )


def county_feed_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten county feeds into outage records, quarantining invalid feeds and reporting unresolved county names."""
    inputs = Inputs(spark, data_dir)
    reader = _build_reader(inputs, CountyFeed)
    output_dir = run_folder(spark, "county-feeds")
    rejected = (
        reader.verdicts()
        .where("reason IS NOT NULL")
        .select("poll_id", "utility_id", "reason", "payload")
    )
    files.overwrite(rejected, f"{output_dir}/quarantine")
    unresolved, metrics = measured(
        reader.unresolved(inputs.counties()), n_polls="count(*)"
    )
    files.overwrite(unresolved, f"{output_dir}/unresolved")
    log.info(
        "%d feeds name counties that don't resolve; see %s.",
        metrics.get["n_polls"],
        output_dir,
    )
    return reader.records(inputs.counties()).select(
        "poll_id",
        "entry_no",
        "utility_id",
        "observed_at",
        "customers_out",
        "area_name",
        "raw_id",
    )


def feed_outage_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of customers without power per county-hour from feeds that report customers served."""
    inputs = Inputs(spark, data_dir)
    return county_feed.outage_shares(
        _build_reader(inputs, CountyFeed).records(inputs.counties())
    )


def county_name_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lookup from state and normalized county name to FIPS code, including name collisions."""
    return county_names.build_name_lookup(Inputs(spark, data_dir).counties())


def county_name_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each county spelling in the feeds within its utility's state."""
    inputs = Inputs(spark, data_dir)
    return county_names.resolve_spellings(
        _build_reader(inputs, CountyFeed).entries(), inputs.counties()
    )


def unresolved_county_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed poll's unresolved county names and the customer count dropped as a result."""
    inputs = Inputs(spark, data_dir)
    return _build_reader(inputs, CountyFeed).unresolved(inputs.counties())


def county_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely county for each unresolved spelling, for manual review."""
    return county_names.suggest_corrections(
        county_name_lookup(spark, data_dir), Inputs(spark, data_dir).counties()
    )


def feed_config_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer field names from each source's payloads and list them alongside the currently configured names."""
    inputs = Inputs(spark, data_dir)
    candidates = config_inference.extract_candidate_records(
        inputs.polls(), inputs.feature_pages()
    )
    profiles = config_inference.profile_fields(candidates, inputs.counties())
    return config_inference.propose_config(
        profiles, registry.effective_config(inputs.registry())
    )
