"""Tests for county area shares against exact arithmetic, and for areas that match no county."""

import random
from fractions import Fraction
from itertools import combinations, pairwise
from math import cos, pi, sin

import pytest

from darkhour.operators.overlay import MIN_SHARE, county_shares
from darkhour.operators.spatial import CountyIndex
from darkhour.plans.payloads import area_overlay_shares
from darkhour.sources import schemas
from tests.awkward_tables import COUNTIES
from tests.builders import box, make_df, make_poll, collect_sorted_rows, write_tables
from tests.test_collection import REGISTRY, feature, responses
from tests.worked import THREE_COUNTIES

AREAS_SCHEMA = "id INT, outline ARRAY<ARRAY<STRUCT<x: DOUBLE, y: DOUBLE>>>"


def intersection_area(*shapes: list[list[tuple]]) -> Fraction:
    """Compute the exact intersection area of the shapes with a vertical sweep line.

    The overlap length is linear in x between consecutive vertices or edge crossings, so the midpoint rule is exact.
    """
    edges = []
    for shape_id, rings in enumerate(shapes):
        for endpoints in (
            edge for ring in rings for edge in pairwise([*ring, ring[0]])
        ):
            (x0, y0), (x1, y1) = (map(Fraction, point) for point in sorted(endpoints))
            if x0 < x1:
                slope = (y1 - y0) / (x1 - x0)
                edges.append((x0, x1, slope, y0 - slope * x0, shape_id))
    breakpoints = {x for edge in edges for x in edge[:2]}
    for a, b in combinations(edges, 2):
        if a[2] != b[2] and max(a[0], b[0]) < (
            x := (b[3] - a[3]) / (a[2] - b[2])
        ) < min(a[1], b[1]):
            breakpoints.add(x)
    area = Fraction(0)
    for start, end in pairwise(sorted(breakpoints)):
        x, inside = (start + end) / 2, set()
        crossings = sorted(
            (slope * x + offset, shape_id)
            for x0, x1, slope, offset, shape_id in edges
            if x0 < x < x1
        )
        for (y, shape_id), (next_y, _) in pairwise(crossings):
            inside ^= {shape_id}
            area += (len(inside) == len(shapes)) * (next_y - y) * (end - start)
    return area


@pytest.mark.parametrize("max_broadcast_edges", [10**6, 0], ids=["broadcast", "salted"])
def test_shares_are_exact_for_crossing_touching_and_nested_rings(
    spark, max_broadcast_edges
):
    rng = random.Random(max_broadcast_edges)

    def make_random_ring(steps: int) -> list[tuple]:
        xs = [rng.randint(-5 * steps, 2 * steps) for _ in range(rng.randint(3, 6))]
        return [(x / steps, rng.randint(-2, 3 * steps) / steps) for x in xs]

    outlines = [
        [make_random_ring(steps) for _ in range(rng.randint(1, 3))]
        for steps in [1, 4, 997] * 12
    ]
    outlines += [
        [
            [
                (-2 + 1.7 * cos(n * pi / 50), 1.3 + sin(n * pi / 50 + 0.01))
                for n in range(100)
            ]
        ]
    ]
    outlines += [
        [box(-4, 0, -2, 2)],
        [box(-4, 0, 0, 2), box(-4, 0, -2, 2)],
        [box(-3, 0, 0, 3)] * 3,
    ]
    expected = []
    for area_id, outline in enumerate(outlines):
        total_area = intersection_area(outline)
        for county in COUNTIES:
            overlap = intersection_area(
                outline,
                [
                    [tuple(vertex.values()) for vertex in ring]
                    for ring in county["rings"]
                ],
            )
            if overlap > MIN_SHARE * total_area:
                expected.append(
                    (
                        area_id,
                        county["fips"],
                        pytest.approx(float(overlap / total_area), abs=1e-12),
                    )
                )
    index = CountyIndex(make_df(spark, schemas.COUNTIES, COUNTIES), max_broadcast_edges)
    shares_df = county_shares(
        make_df(spark, AREAS_SCHEMA, list(enumerate(outlines))), ["id"], index
    )
    assert (
        len(expected) > 100
        and collect_sorted_rows(
            shares_df.where("fips IS NOT NULL"), "id", "fips", "share"
        )
        == expected
    )


def test_customers_are_allocated_and_unmatched_areas_are_reported(spark, tmp_path):
    areas = [
        (-80, [box(0.5, 0.5, 2.5, 1.5)]),
        (0, [box(0.1, 0.1, 0.2, 0.2)[::-1], []]),
        (1, [box(8, 8, 9, 9)]),
    ]
    areas += [
        (1, [[(0.1, 0.3), (0.2, 0.6), (0.3, 0.9)]]),
        (1, [[]]),
        (1, [box(0, 0, 1, 1), [[0, "1"]]]),
        (1, []),
    ]
    areas += [
        (1, [box(-1e7, -1e7, 1e7, 1e7)]),
        (1, [box(0, 0, 1, 1)] * 2),
        ("many", [box(0, 0, 1, 1)]),
    ]
    pages = responses(
        (
            1,
            0,
            200,
            {"features": [feature(count, {"rings": rings}) for count, rings in areas]},
        )
    )
    data_dir = write_tables(
        tmp_path,
        registry=REGISTRY,
        counties=THREE_COUNTIES,
        polls=[make_poll(1, "LAYER")],
        feature_pages=pages,
    )
    shares_df = area_overlay_shares(spark, data_dir, output=data_dir)
    assert collect_sorted_rows(
        shares_df.selectExpr(
            "feature_no", "fips", "round(share, 12)", "round(customers_allotted, 9)"
        )
    ) == [
        (1, "01001", 0.125, -10),
        (1, "01003", 0.25, -20),
        (1, "02001", 0.25, -20),
        (2, "01001", 1, 0),
    ]
    reasons = dict(
        collect_sorted_rows(
            spark.read.parquet(f"{data_dir}/unplaced"), "feature_no", "reason"
        )
    )
    assert reasons == {
        3: "outside",
        4: "no_area",
        5: "no_area",
        6: "malformed",
        8: "outside",
        9: "no_area",
    }
