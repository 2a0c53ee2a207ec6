"""Jobs that load the county dimension and assign records to counties."""

import logging

from pyspark.sql import DataFrame, SparkSession

from darkhour.errors import InputError
from darkhour.operators import boundaries, placement, registry
from darkhour.operators.platforms import TiledMap
from darkhour.plans.inputs import Inputs
from darkhour.sources import files
from darkhour.sources.boundaries import read_counties
from darkhour.sources.scratch import checkpoint, run_folder

log = logging.getLogger(__name__)


def load_boundaries(
    spark: SparkSession, boundaries_path: str, output: str
) -> DataFrame:
    """Write the ``counties`` dimension, usable as any job's boundaries input, and return its geometry statistics."""
    counties = read_counties(spark, boundaries_path)
    if counties.isEmpty():
        raise InputError(f"The county boundaries at {boundaries_path} are empty.")
    stored = files.store_table(
        boundaries.describe_counties(counties), f"{output}/counties"
    )
    return stored.select(
        "fips",
        "n_rings",
        "n_holes",
        "n_vertices",
        "min_x",
        "min_y",
        "max_x",
        "max_y",
        "area",
        "n_neighbours",
    )


def county_boundary_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the county dimension and return each county's bounding box, area and neighbour count."""
    return load_boundaries(
        spark, Inputs(spark, data_dir).path("counties"), run_folder(spark, "counties")
    )


def place_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each record to a county by its tag or a point-in-polygon lookup."""
    columns = (
        "utility_id",
        "observed_at",
        "customers_out",
        "latitude",
        "longitude",
        "raw_id",
        "collector_id",
    )
    return (
        Inputs(spark, data_dir)
        .placed(strict=True)
        .select("fips", "placed_by", *columns)
    )


def placement_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each utility's county assignment methods and the customer count in its dropped records."""
    inputs = Inputs(spark, data_dir)
    return placement.audit_placement(
        inputs.records(strict=True), inputs.index, inputs.counties()
    )


def nearest_county_for_strays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest county for unmatched points that lie offshore, in a lake or on a border."""
    inputs = Inputs(spark, data_dir)
    return placement.find_unmatched_points(inputs.records(strict=True), inputs.index)


def coordinate_fault_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnose each utility's unmatched points: swapped, unsigned, projected or zeroed coordinates."""
    inputs = Inputs(spark, data_dir)
    return placement.diagnose_coordinate_errors(
        inputs.records(strict=True), inputs.index
    )


def utility_territory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the counties each utility reports in, flagging those outside its registered states."""
    inputs = Inputs(spark, data_dir)
    entries = registry.get_current_entries(inputs.registry())
    return placement.infer_service_territories(
        inputs.placed(strict=True), inputs.counties(), entries
    )


def root_quadkey_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest tightly fitting root tiles per tiled-map utility, flagging those not covered by its current roots."""
    inputs = Inputs(spark, data_dir)
    configs = registry.effective_config(inputs.registry(), [TiledMap])
    return placement.occupied_tiles(inputs.records(strict=True), inputs.index, configs)


def area_crosswalk_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer crosswalk entries from records that have both an area name and a point.

    Also writes the proposals without their vote counts, as a table that can be used as the crosswalk.
    """
    inputs = Inputs(spark, data_dir)
    proposals = checkpoint(
        placement.infer_crosswalk(inputs.records(strict=True), inputs.index)
    )
    path = run_folder(spark, "crosswalk")
    files.overwrite(
        proposals.selectExpr("utility_id", "area_key AS area_name", "fips"), path
    )
    log.info("Wrote the proposed crosswalk to %s.", path)
    return proposals
