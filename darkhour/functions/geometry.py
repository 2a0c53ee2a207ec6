"""Planar geometry on rings of (x, y) vertices and on edges (x0, y0, x1, y1)."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    get,
    greatest,
    hypot,
    least,
    lit,
    size,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)


def ring_edges(ring: Column) -> Column:
    """Return the edges of a closed ring, each oriented northward (y0 <= y1).

    Adjacent counties traverse their shared border in opposite directions. Normalizing the direction makes
    the arithmetic identical for both, so a point very near the border never matches both or neither.
    """

    def make_edge(low: Column, high: Column) -> Column:
        return struct(
            low.x.alias("x0"), low.y.alias("y0"), high.x.alias("x1"), high.y.alias("y1")
        )

    n_edges = greatest(size(ring) - 1, lit(0))
    return zip_with(
        F.slice(ring, 1, n_edges),
        F.slice(ring, 2, n_edges),
        lambda a, b: when(a.y <= b.y, make_edge(a, b)).otherwise(make_edge(b, a)),
    )


def strictly_contains(edges: Column, x: Column, y: Column) -> Column:
    """Test point-in-polygon by eastward ray casting (even-odd rule). Boundary points count as outside."""

    def update_parity(inside: Column, edge: Column) -> Column:
        x0 = edge.x0
        y0 = edge.y0
        x1 = edge.x1
        y1 = edge.y1
        cross_product = (x1 - x0) * (y - y0) - (x - x0) * (y1 - y0)
        # Simple comparisons suffice unless the edge's bounding box contains the point. A point on an edge
        # matches no branch and sets the accumulator to null, which propagates through the remaining edges.
        return (
            when((y < y0) | (y > y1) | ((x > x0) & (x > x1)), inside)
            .when(((x < x0) & (x < x1)) | (cross_product > 0), inside != (y < y1))
            .when(cross_product < 0, inside)
        )

    return coalesce(aggregate(edges, lit(False), update_parity), lit(False))


def edge_distance(edge: Column, x: Column, y: Column) -> Column:
    """Return the shortest distance from the point to the edge."""
    dx, dy = edge.x1 - edge.x0, edge.y1 - edge.y0
    projection = try_divide((x - edge.x0) * dx + (y - edge.y0) * dy, dx * dx + dy * dy)
    projection = least(greatest(projection, lit(0.0)), lit(1.0))
    return hypot(x - edge.x0 - projection * dx, y - edge.y0 - projection * dy)


def ring_mass(ring: Column) -> Column:
    """Return a ring's unsigned area and centroid as (area, x, y). The centroid is null if the area is zero.

    The ring may be open or closed. Fan triangulation from the first vertex keeps the products
    small, which preserves precision far from the origin.
    """
    origin = get(ring, 0)

    def triangle_moments(a: Column, index: Column) -> Column:
        b = coalesce(get(ring, index + 1), origin)
        ax = a.x - origin.x
        ay = a.y - origin.y
        bx = b.x - origin.x
        by = b.y - origin.y
        doubled_area = ax * by - bx * ay
        return array(doubled_area, doubled_area * (ax + bx), doubled_area * (ay + by))

    return aggregate(
        transform(ring, triangle_moments),
        array_repeat(lit(0.0), 3),
        lambda sums, terms: array(*(sums[i] + terms[i] for i in range(3))),
        lambda sums: struct(
            (F.abs(sums[0]) / 2).alias("area"),
            (origin.x + try_divide(sums[1], 3 * sums[0])).alias("x"),
            (origin.y + try_divide(sums[2], 3 * sums[0])).alias("y"),
        ),
    )
