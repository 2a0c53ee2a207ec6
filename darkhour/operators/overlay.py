"""How much of an outline lies in each county, by clipping in built-in functions.

An outline is cut into trapezoids with level tops and bottoms, at every vertex and wherever two of its edges cross.
What lies inside an odd number of rings is then simply every other gap between edges, whatever the rings' order,
direction and overlaps. The trapezoids meet the bands of the county index by their grid cells.

Along a level line, a county is a set of stretches, each from a western border to an eastern one. The part of them
between a trapezoid's sides is the sum of the eastern borders less the western ones, each moved to the nearest point
between those sides. That sum is integrated edge by edge in closed form, so no clipped polygon is ever built.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_sort,
    array_union,
    col,
    concat,
    explode_outer,
    expr,
    flatten,
    get,
    greatest,
    inline_outer,
    isnull,
    least,
    lit,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from darkhour.functions.geometry import ring_edges
from darkhour.operators.rows import with_column_evaluated_once
from darkhour.operators.spatial import CountyIndex
from darkhour.sources.scratch import materialize_to_parquet

# A smaller share is a sliver along a border.
MIN_SHARE = 1e-6

# An outline is first cut into strips of this many slabs, so that a slab needn't look through all edges.
_SLABS_PER_STRIP = 32
# Rounding its coordinates can give a flat outline up to this much area, per unit of its length and their size.
_ROUNDING = 1e-15


def county_shares(
    areas: DataFrame,
    key: Sequence[str],
    index: CountyIndex,
    min_share: float = MIN_SHARE,
) -> DataFrame:
    """Replace each row's ``outline``, a list of rings of (x, y), by a row per county with ``fips`` and ``share``.

    The share is the common area over the outline's own. Rings may be open. Overlapping counties each get their
    full share. A row that gets no county stays once, and its ``reason`` is 'malformed', 'no_area' or 'outside'.
    """
    kept = areas.drop("outline").columns
    pieces = materialize_to_parquet(trapezoids(areas))
    sizes = pieces.groupBy(*kept).agg(
        F.sum("area").alias("whole"), F.max("noise").alias("noise")
    )
    common = (
        index.bands_across(pieces.where("area > 0"))
        .groupBy(*key, "fips")
        .agg(F.sum(_intersection_area()).alias("part"))
    )
    has_area = col("whole") > col("noise")
    shares = common.join(sizes.where(has_area), key).selectExpr(
        *key, "fips", "least(part / whole, 1) AS share"
    )
    reason = (
        when(isnull("noise"), "malformed")
        .when(has_area, "outside")
        .otherwise("no_area")
    )
    joined = sizes.join(shares.where(col("share") > min_share), key, "left")
    return joined.select(
        *kept, "fips", "share", when(isnull("fips"), reason).alias("reason")
    )


def trapezoids(areas: DataFrame) -> DataFrame:
    """Replace ``outline`` by the disjoint trapezoids that make it up. A row without any stays, with a null ``area``.

    A trapezoid has a ``bottom``, a ``top``, a ``left`` and a ``right`` edge, and reaches from ``x_min`` to ``x_max``.
    The x of its edges count from ``origin``, a vertex of the outline, which keeps a small area precise far from zero.
    """
    kept = [*areas.drop("outline").columns, "origin", "noise"]
    edges = col("edges")
    closed = transform("outline", lambda ring: concat(ring, F.slice(ring, 1, 1)))
    rows = with_column_evaluated_once(
        areas, "edges", flatten(transform(closed, ring_edges))
    )
    noise = "aggregate(edges, 0D, (n, e) -> n + abs(e.x1 - e.x0) * abs(e.y0) + (e.y1 - e.y0) * abs(e.x0))"
    rows = rows.withColumns(
        {"origin": get(edges, 0).x0, "noise": _ROUNDING * expr(noise)}
    )
    rows = with_column_evaluated_once(
        rows, "edges", transform(edges, _translate_to_origin)
    )
    rows = with_column_evaluated_once(
        rows, "cuts", expr("array_sort(array_union(edges.y0, edges.y1))")
    )

    firsts = f"sequence(1, greatest(size(cuts) - 1, 1), {_SLABS_PER_STRIP})"
    strips = f"transform({firsts}, first -> slice(cuts, first, {_SLABS_PER_STRIP + 1}))"
    rows = rows.select(*kept, "edges", explode_outer(expr(strips)).alias("cuts"))
    rows = with_column_evaluated_once(
        rows,
        "edges",
        _edges_in_y_range(get("cuts", 0), try_element_at("cuts", lit(-1))),
    )
    rows = with_column_evaluated_once(
        _split_into_slabs(rows, kept),
        "edges",
        _edges_in_y_range(col("bottom"), col("top")),
    )
    rows = _split_into_slabs(
        with_column_evaluated_once(rows, "cuts", _cuts_at_crossings()), kept
    )

    def keyed(edge: Column) -> Column:
        return struct(
            (_interpolate_x(edge, "bottom") + _interpolate_x(edge, "top")).alias("x"),
            edge.alias("edge"),
        )

    rows = with_column_evaluated_once(
        rows, "edges", sort_array(transform(edges, keyed)).edge
    )
    sides = "transform(filter(edges, (e, i) -> i % 2 = 0), (e, i) -> struct(e AS left, edges[2 * i + 1] AS right))"
    left, right = (
        [_interpolate_x(col(side), level) for level in ("bottom", "top")]
        for side in ("left", "right")
    )
    return rows.select(*kept, "bottom", "top", inline_outer(expr(sides))).withColumns(
        {
            "area": ((right[0] - left[0]) + (right[1] - left[1]))
            / 2
            * (col("top") - col("bottom")),
            "x_min": col("origin") + least(*left),
            "x_max": col("origin") + greatest(*right),
        }
    )


def _split_into_slabs(rows: DataFrame, kept: list[str]) -> DataFrame:
    """A row from each of the ``cuts`` to the next."""
    pairs = "transform(slice(cuts, 2, size(cuts)), (y, i) -> named_struct('bottom', cuts[i], 'top', y))"
    return rows.select(
        *kept, "edges", inline_outer(expr(f"IF(size(cuts) > 1, {pairs}, NULL)"))
    )


def _edges_in_y_range(bottom: Column, top: Column) -> Column:
    return F.filter(
        "edges", lambda edge: (edge.y0 < top) & (edge.y1 > bottom) & (edge.y0 < edge.y1)
    )


def _cuts_at_crossings() -> Column:
    """A slab's bottom and top, and the levels between them at which two of its edges change sides."""
    bottom, top = col("bottom"), col("top")

    def crossing(a: Column, b: Column) -> Column:
        below = _interpolate_x(b, bottom) - _interpolate_x(a, bottom)
        above = _interpolate_x(a, top) - _interpolate_x(b, top)
        return when(
            (below > 0) & (above > 0),
            least(bottom + (top - bottom) * below / (below + above), top),
        )

    crossings = transform(
        "edges", lambda a: array_compact(transform("edges", lambda b: crossing(a, b)))
    )
    return array_sort(array_union(array(bottom, top), flatten(crossings)))


def _edge_sign(edge: Column) -> Column:
    """1 if an edge of a band is an eastern border, with an odd number of edges to its west, and else -1."""
    y = (greatest(edge.y0, "south") + least(edge.y1, "north")) / 2
    before = F.filter(
        "edges",
        lambda other: (other.y0 <= y)
        & (other.y1 > y)
        & (_interpolate_x(other, y) < _interpolate_x(edge, y)),
    )
    return size(before) % 2 * 2 - 1


def _intersection_area() -> Column:
    """The area that a trapezoid has in common with a band of a county."""

    def add(area: Column, edge: Column) -> Column:
        low = greatest(edge.y0, "south", "bottom")
        high = least(edge.y1, "north", "top")
        from_left, from_right = (
            _mean_absolute_value(
                *(
                    _interpolate_x(_translate_to_origin(edge), y)
                    - _interpolate_x(col(side), y)
                    for y in (low, high)
                )
            )
            for side in ("left", "right")
        )
        # Half the difference of its distances from the two sides is a clamped x, counted from their middle.
        return when(
            low < high,
            area + _edge_sign(edge) * (high - low) * (from_left - from_right) / 2,
        ).otherwise(area)

    return aggregate("edges", lit(0.0), add)


def _mean_absolute_value(start: Column, end: Column) -> Column:
    """The mean absolute value of a linear function between two values."""
    return (
        when(
            start * end < 0, (start * start + end * end) / F.abs(start - end)
        ).otherwise(F.abs(start + end))
        / 2
    )


def _interpolate_x(edge: Column, y: Column | str) -> Column:
    y = col(y) if isinstance(y, str) else y
    return when(y == edge.y1, edge.x1).otherwise(
        edge.x0 + (edge.x1 - edge.x0) * (y - edge.y0) / (edge.y1 - edge.y0)
    )


def _translate_to_origin(edge: Column) -> Column:
    x0 = edge.x0 - col("origin")
    x1 = edge.x1 - col("origin")
    return struct(
        x0.alias("x0"), edge.y0.alias("y0"), x1.alias("x1"), edge.y1.alias("y1")
    )
