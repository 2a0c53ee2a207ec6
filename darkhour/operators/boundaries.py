"""Geometry and adjacency metrics for county polygons."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_set,
    expr,
    flatten,
    get,
    lit,
    size,
    sort_array,
    transform,
    when,
    zip_with,
)

from darkhour.functions.geometry import ring_edges, ring_mass, strictly_contains


def find_junctions(counties: DataFrame) -> DataFrame:
    """Return each distinct set of two or more counties that share a vertex, as the sorted array ``members``.

    Set size is bounded by the number of polygons that meet at one point. All vertices along a shared
    border produce the same set, so the result has only a few rows per county.
    """
    return (
        counties.selectExpr("fips", "inline(flatten(rings))")
        .groupBy("x", "y")
        .agg(sort_array(collect_set("fips")).alias("members"))
        .where("size(members) > 1")
        .select("members")
        .distinct()
    )


def describe_counties(counties: DataFrame) -> DataFrame:
    """Add each county's ring, hole and vertex counts, bounding box, area and number of neighbours."""
    rings = col("rings")

    def is_hole(ring: Column, index: Column) -> Column:
        """Check whether a ring lies inside an odd number of others. Rings don't cross, so one vertex is enough."""
        vertex = get(ring, 0)
        enclosing_rings = F.filter(
            rings,
            lambda other, other_index: (other_index != index)
            & strictly_contains(ring_edges(other), vertex.x, vertex.y),
        )
        return size(enclosing_rings) % 2 == 1

    signed_areas = zip_with(
        rings,
        "holes",
        lambda ring, hole: when(hole, -1).otherwise(1) * ring_mass(ring).area,
    )
    neighbour_counts = (
        find_junctions(counties)
        .selectExpr("explode(members) AS fips", "members")
        .groupBy("fips")
        .agg(
            expr(
                "size(array_distinct(flatten(collect_list(members)))) - 1 AS n_neighbours"
            )
        )
    )
    return (
        counties.withColumns(
            {"holes": transform(rings, is_hole), "vertices": flatten(rings)}
        )
        .withColumn(
            "area", aggregate(signed_areas, lit(0.0), lambda acc, area: acc + area)
        )
        .selectExpr(
            *counties.columns,
            "size(rings) AS n_rings",
            "size(array_remove(holes, false)) AS n_holes",
            "size(vertices) - size(rings) AS n_vertices",
            "array_min(vertices.x) AS min_x",
            "array_min(vertices.y) AS min_y",
            "array_max(vertices.x) AS max_x",
            "array_max(vertices.y) AS max_y",
            "area",
        )
        .join(neighbour_counts, "fips", "left")
        .fillna(0, "n_neighbours")
    )
