"""Tests for the county spatial index against brute-force reference implementations."""

import math
import random
from fractions import Fraction

import pytest

from darkhour.errors import InputError
from darkhour.operators.spatial import MAX_BROADCAST_EDGES, CountyIndex
from darkhour.sources import schemas
from tests.awkward_tables import COUNTIES
from tests.builders import county, make_df, collect_sorted_rows

POINTS_SCHEMA = "longitude DOUBLE, latitude DOUBLE"


def make_star_ring(n_vertices: int) -> list[tuple]:
    """Build a jagged ring with vertices snapped to a 1/1024 grid, so that floating-point arithmetic is exact."""
    uniform = random.Random(5).uniform
    polar = [
        (uniform(0.6, 1.6), 2 * math.pi * step / n_vertices)
        for step in range(n_vertices)
    ]
    return [
        (
            round(1024 * r * math.cos(angle)) / 1024,
            round(1024 * r * math.sin(angle)) / 1024,
        )
        for r, angle in polar
    ]


SHAPES = [*COUNTIES, county("03001", make_star_ring(200))]


def get_edges(shape: dict) -> list[tuple]:
    return [
        (a["x"], a["y"], b["x"], b["y"])
        for ring in shape["rings"]
        for a, b in zip(ring, ring[1:])
    ]


def contains(shape: dict, x: float, y: float) -> bool:
    """Run an exact point-in-polygon test with a vertical ray; the index under test casts a horizontal one."""
    n_crossings = 0
    for edge in get_edges(shape):
        if min(edge[0], edge[2]) <= x <= max(edge[0], edge[2]):
            ax, ay, bx, by, px, py = map(Fraction, (*edge, x, y))
            if (bx - ax) * (py - ay) == (by - ay) * (px - ax) and min(
                ay, by
            ) <= py <= max(ay, by):
                return False
            n_crossings += (ax > px) != (bx > px) and ay + (by - ay) * (px - ax) / (
                bx - ax
            ) > py
    return n_crossings % 2 == 1


def distance(edge: tuple, x: float, y: float) -> float:
    a = complex(*edge[:2])
    b = complex(*edge[2:])
    point = complex(x, y)
    relative = (point - a) / (b - a)
    return (
        abs(relative.imag * abs(b - a))
        if 0 < relative.real < 1
        else min(abs(point - a), abs(point - b))
    )


@pytest.fixture(params=[MAX_BROADCAST_EDGES, 0], ids=["broadcast", "shuffled"])
def index(request, spark):
    return CountyIndex(
        make_df(spark, schemas.COUNTIES, SHAPES), max_broadcast_edges=request.param
    )


def test_locate_matches_exact_point_in_polygon(spark, index):
    points = sorted(
        {(x / 8, y / 8) for x in range(-34, 15) for y in range(-14, 26)}
        | set(make_star_ring(200))
    )
    expected = [
        (x, y, shape["fips"])
        for x, y in points
        for shape in SHAPES
        if contains(shape, x, y)
    ]
    assert collect_sorted_rows(
        index.locate(make_df(spark, POINTS_SCHEMA, points))
    ) == sorted(expected)


def test_left_join_keeps_one_row_per_invalid_point(spark, index):
    invalid_values = [None, float("nan"), float("inf"), -1e300, 2.0**33]
    points = [(value, 0.25) for value in invalid_values] + [
        (0.25, value) for value in invalid_values
    ]
    assert collect_sorted_rows(
        index.locate(make_df(spark, POINTS_SCHEMA, points), "left"), "fips"
    ) == [(None,)] * len(points)


def test_nearest_matches_brute_force_search(spark, index):
    uniform = random.Random(6).uniform
    points = [
        (-2.0, 1.0),
        (-4.05, 2.0),
        (1e300, 0.0),
        *((uniform(-4.2, 1.8), uniform(-1.8, 3.2)) for _ in range(500)),
    ]
    expected = []
    for x, y in sorted(points):
        min_dist, fips = min(
            (round(distance(edge, x, y), 9), shape["fips"])
            for shape in SHAPES
            for edge in get_edges(shape)
        )
        expected.append(
            (x, y, fips, pytest.approx(min_dist, abs=2e-9))
            if min_dist <= 0.05
            else (x, y, None, None)
        )
    assert (
        collect_sorted_rows(index.nearest(make_df(spark, POINTS_SCHEMA, points), 0.05))
        == expected
    )


def test_edges_per_band_stay_low_for_county_with_many_vertices(spark):
    circle = [
        (math.cos(math.tau * step / 20_000), math.sin(math.tau * step / 20_000))
        for step in range(20_000)
    ]
    bands = CountyIndex(
        make_df(spark, schemas.COUNTIES, [county("01001", circle)])
    ).bands
    assert bands.selectExpr("avg(size(edges))").first()[0] < 20


def test_rejects_boundaries_without_polygons(spark):
    with pytest.raises(InputError, match="no polygon"):
        CountyIndex(make_df(spark, schemas.COUNTIES, [county("01001")]))
