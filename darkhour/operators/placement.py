"""Assign records to counties by county tag, coordinates or the utility's area label."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lit,
    substr,
    when,
)

from darkhour.functions.numbers import finite_or_null, total
from darkhour.functions.quadkeys import nearest_root_zoom, quadkey_at
from darkhour.functions.text import (
    county_code,
    trim_and_lower,
    null_if_empty,
    normalize_state_codes,
)
from darkhour.operators.spatial import CountyIndex
from darkhour.settings import COUNTY_TAG

IS_TAGGED = f"coalesce(startswith(area_name, '{COUNTY_TAG}'), false)"
HAS_POINT = "coalesce(nanvl(latitude, NULL) IS NOT NULL AND nanvl(longitude, NULL) IS NOT NULL, false)"

# Radius of the Web Mercator sphere, in metres.
_EARTH_RADIUS = 6378137

# Known source coordinate errors, mapped to the corrected (longitude, latitude) of a reported (x, y).
COORDINATE_REPAIRS = {
    "swapped": ("y", "x"),
    "sign_lost": ("-x", "y"),
    "projected": (
        f"degrees(x / {_EARTH_RADIUS})",
        f"degrees(atan(sinh(y / {_EARTH_RADIUS})))",
    ),
}


def _fips_from_tag() -> Column:
    """Extract the FIPS code from a county tag, padded but not truncated or validated; null if untagged."""
    return when(
        expr(IS_TAGGED), county_code(substr("area_name", lit(len(COUNTY_TAG) + 1)))
    )


def _area_key() -> Column:
    return null_if_empty(trim_and_lower("area_name"))


def _untagged_points(records: DataFrame) -> DataFrame:
    return records.where(f"NOT {IS_TAGGED} AND {HAS_POINT}")


def classify(records: DataFrame, index: CountyIndex) -> DataFrame:
    """Add ``fips`` and ``placed_by`` in one pass, without dropping any records.

    A tag takes precedence over coordinates. A point produces one row per county that contains it.
    An unmatched record keeps one row with a null ``fips`` and a ``placed_by`` of 'no_geometry' or 'outside'.
    """
    placed_by_sql = f"""
        CASE WHEN {IS_TAGGED} THEN 'tag' WHEN fips IS NOT NULL THEN 'point'
             WHEN {HAS_POINT} THEN 'outside' ELSE 'no_geometry' END
    """
    located = index.locate(records, "left", only=expr(f"NOT {IS_TAGGED}"))
    return located.withColumns(
        {"placed_by": expr(placed_by_sql), "fips": coalesce(_fips_from_tag(), "fips")}
    )


def place(records: DataFrame, index: CountyIndex) -> DataFrame:
    """Return one row per record and matching county, dropping unmatched records."""
    return classify(records, index).where("fips IS NOT NULL")


def with_area_key(classified: DataFrame) -> DataFrame:
    """Add ``area_key``, the normalized area label used as a join key, to rows without geometry."""
    return classified.withColumn(
        "area_key", when(col("placed_by") == "no_geometry", _area_key())
    )


def apply_crosswalk(df: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Fill in ``fips`` from the crosswalk by area key. An area mapped to two counties counts fully in both."""
    lookup = crosswalk.select(
        "utility_id",
        _area_key().alias("area_key"),
        county_code("fips").alias("area_fips"),
    )
    return (
        df.join(lookup.dropna().distinct(), ["utility_id", "area_key"], "left")
        .withColumn("fips", coalesce("fips", "area_fips"))
        .drop("area_fips")
    )


def audit_placement(
    records: DataFrame, index: CountyIndex, counties: DataFrame
) -> DataFrame:
    """Count each utility's records by placement method, including unmatched records.

    Each record counts once, even where counties overlap, so duplicate matches cannot mask unmatched records.
    """
    is_untagged_point = f"NOT {IS_TAGGED} AND {HAS_POINT}"
    locations = records.groupBy(
        "utility_id",
        _fips_from_tag().alias("code"),
        expr(f"IF({is_untagged_point}, latitude, NULL) AS latitude"),
        expr(f"IF({is_untagged_point}, longitude, NULL) AS longitude"),
    ).agg(count("*").alias("n"), F.sum("customers_out").alias("customers"))

    def count_records_where(condition: str) -> Column:
        return total(expr(f"IF({condition}, n, 0)"))

    return (
        index.locate(locations, "left")
        .groupBy(*locations.columns)
        .agg(count("fips").alias("n_counties"))
        .join(counties.selectExpr("fips AS code", "true AS is_known"), "code", "left")
        .groupBy("utility_id")
        .agg(
            F.sum("n").alias("n_records"),
            count_records_where("code IS NOT NULL").alias("n_tagged"),
            count_records_where("code IS NULL AND latitude IS NULL").alias(
                "n_no_geometry"
            ),
            count_records_where("n_counties > 0").alias("n_inside"),
            count_records_where("latitude IS NOT NULL AND n_counties = 0").alias(
                "n_outside"
            ),
            count_records_where("code IS NOT NULL AND is_known IS NULL").alias(
                "n_unknown_tag"
            ),
            count_records_where("n_counties > 1").alias("n_multi"),
            total(expr("IF(code IS NULL AND n_counties = 0, customers, 0)")).alias(
                "customers_unplaced"
            ),
        )
    )


def find_unmatched_points(
    records: DataFrame, index: CountyIndex, max_distance: float = 0.05
) -> DataFrame:
    """Return the distinct points outside every county, with the nearest county within ``max_distance``, if any."""
    points = (
        _untagged_points(records)
        .select(
            *(
                finite_or_null(col(name)).alias(name)
                for name in ("latitude", "longitude")
            )
        )
        .dropna()
        .groupBy("latitude", "longitude")
        .agg(count("*").alias("n_records"))
    )
    return index.nearest(index.locate(points, "anti"), max_distance)


def diagnose_coordinate_errors(records: DataFrame, index: CountyIndex) -> DataFrame:
    """Count the points outside every county by utility and likely coordinate error.

    Each point is attributed to the first error whose correction moves it into a county.
    """
    points = (
        _untagged_points(records)
        .groupBy("utility_id", "latitude", "longitude")
        .agg(count("*").alias("n"), F.sum("customers_out").alias("customers"))
    )
    unmatched = index.locate(points, "anti").withColumnsRenamed(
        {"longitude": "x", "latitude": "y"}
    )
    repairs_sql = ", ".join(
        f"struct({priority} AS place, '{error_type}' AS fault, {longitude} AS longitude, {latitude} AS latitude)"
        for priority, (error_type, (longitude, latitude)) in enumerate(
            COORDINATE_REPAIRS.items()
        )
    )
    fault_sql = "coalesce(min_by(fault, IF(fips IS NULL, NULL, place)), IF(x = 0 AND y = 0, 'zeroed', 'unexplained'))"
    return (
        index.locate(unmatched.selectExpr("*", f"inline(array({repairs_sql}))"), "left")
        .groupBy(*unmatched.columns)
        .agg(expr(fault_sql).alias("fault"))
        .groupBy("utility_id", "fault")
        .agg(
            count("*").alias("n_points"),
            F.sum("n").alias("n_records"),
            F.sum("customers").alias("customers_out"),
        )
    )


def infer_crosswalk(records: DataFrame, index: CountyIndex) -> DataFrame:
    """Map each area label to the county containing the largest number of its distinct points.

    Points are deduplicated before voting, so repeated reports of a long outage cannot skew the result.
    """
    points = _untagged_points(records).select(
        "utility_id", _area_key().alias("area_key"), "latitude", "longitude"
    )
    votes = (
        index.locate(points.dropna().distinct())
        .groupBy("utility_id", "area_key", "fips")
        .count()
    )
    return votes.groupBy("utility_id", "area_key").agg(
        expr("min(struct(-count, fips)).fips AS fips"),
        expr("sum(count) AS n_votes"),
        expr("count(*) AS n_counties"),
        expr("max(count) / sum(count) AS vote_share"),
    )


def infer_service_territories(
    placed_records: DataFrame, counties: DataFrame, registry: DataFrame
) -> DataFrame:
    """Return the counties each utility reports in, flagging whether they lie in its registered states."""
    utility_states = registry.where("size(states) > 0").select(
        "utility_id", normalize_state_codes("states").alias("states")
    )
    return (
        placed_records.groupBy("utility_id", "fips")
        .agg(
            count("*").alias("n_records"),
            F.min("observed_at").alias("first_seen"),
            F.max("observed_at").alias("last_seen"),
        )
        .withColumn(
            "record_share",
            col("n_records")
            / F.sum("n_records").over(Window.partitionBy("utility_id")),
        )
        .join(utility_states, "utility_id", "left")
        .join(counties.select("fips", "state_postal"), "fips", "left")
        .withColumn("in_registered_state", expr("array_contains(states, state_postal)"))
        .select(
            "utility_id",
            "fips",
            "n_records",
            "record_share",
            "first_seen",
            "last_seen",
            "in_registered_state",
        )
    )


def occupied_tiles(
    records: DataFrame, index: CountyIndex, root_tiles: DataFrame, zoom: int = 8
) -> DataFrame:
    """Return the tiles where each tiled map utility has outages, and whether its ``root_quadkeys`` cover them.

    Only points inside a county are counted, so swapped or projected coordinates do not produce tiles.
    """
    points = (
        _untagged_points(records).groupBy("utility_id", "latitude", "longitude").count()
    )
    is_covered = isnotnull(nearest_root_zoom(col("quadkey"), col("root_quadkeys")))
    return (
        index.locate(points, "semi")
        .groupBy(
            "utility_id",
            quadkey_at(col("longitude"), col("latitude"), zoom).alias("quadkey"),
        )
        .agg(F.sum("count").alias("n_records"))
        .join(root_tiles, "utility_id")
        .select("utility_id", "quadkey", "n_records", is_covered.alias("covered"))
    )
