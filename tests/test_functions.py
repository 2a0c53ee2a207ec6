"""Test the column functions with literal inputs and round trips."""

import math
import random
from datetime import date, datetime, timezone

import pytest
from pyspark.sql.functions import col, lit, parse_json, to_json

from darkhour.functions import (
    geometry,
    numbers,
    payloads,
    polyline,
    quadkeys,
    text,
    times,
)
from darkhour.operators.platforms import tiled_map
from darkhour.sources import schemas
from tests.builders import (
    serialize_payload,
    at,
    box,
    encode_line,
    make_df,
    collect_sorted_rows,
)


def assert_function_outputs(
    spark, column_func, cases: dict, input_type: str = "STRING"
):
    """Assert that a column function maps each key in `cases` to its value, using a single query."""
    input_df = make_df(spark, f"value {input_type}", [(value,) for value in cases])
    assert (
        dict(
            collect_sorted_rows(
                input_df.withColumn("result", column_func(col("value")))
            )
        )
        == cases
    )


def test_parse_count_truncates_toward_zero(spark):
    cases = {
        "12": 12,
        " 7\xa0": 7,
        "-3.7": -3,
        "-.5": 0,
        "5.": 5,
        "+4": 4,
        "1e3": 1000,
        "1.59E1": 15,
        "1e-999999": 0,
    }
    assert_function_outputs(spark, numbers.parse_count, cases)


def test_parse_count_preserves_64_bit_precision(spark):
    max_int64 = 2**63 - 1
    cases = {
        str(max_int64): max_int64,
        f"{max_int64}.9": max_int64,
        "9.223372036854775807e18": max_int64,
    }
    assert_function_outputs(
        spark,
        numbers.parse_count,
        cases
        | {
            str(max_int64 + 1): None,
            str(-max_int64 - 1): -max_int64 - 1,
            "1e999": None,
        },
    )


def test_parse_count_returns_null_for_invalid_input(spark):
    assert_function_outputs(
        spark,
        numbers.parse_count,
        dict.fromkeys(
            ["12d", "0x1F", "NaN", "Infinity", "1,204", "1_0", "<5", "", None]
        ),
    )


def test_parse_grouped_count_accepts_thousands_separators(spark):
    assert_function_outputs(
        spark,
        numbers.parse_grouped_count,
        {"1,269,677": 1269677, " 1,204.5 ": 1204, ",": None},
    )


def test_county_code_zero_pads_without_truncating(spark):
    assert_function_outputs(
        spark,
        text.county_code,
        {"1001": "01001", "123456": "123456", "": "00000", " 1": "000 1", None: None},
    )


def test_county_name_key_normalizes_spelling_variants(spark):
    cases = {
        "St. Dova": "stdova",
        "SAINT DOVA COUNTY": "stdova",
        "Ste Dova Parish": "stdova",
        "Sainte Dova": "saintedova",
        "éste Dova": "stedova",
        "Doña Brel": "doabrel",
        "Brel City and Borough": "brelcityand",
        "Hillsborough": "hills",
    }
    assert_function_outputs(spark, text.county_name_key, cases)


def test_extracts_url_authority_and_host(spark):
    assert_function_outputs(
        spark,
        text.url_authority,
        {"https://A.example:81/x://y": "A.example:81", "FILL-ME": ""},
    )
    assert_function_outputs(
        spark,
        text.url_host,
        {"https://A.example:81/x": "a.example", "http://b.example?c": "b.example"},
    )


def test_parse_instant_requires_time_zone_and_valid_date(spark):
    valid = {
        "2024-08-30T01:00:00Z": at(1),
        "2024-08-29T20:00:00.25-05:00": at(1, seconds=0.25),
    }
    invalid = [
        "2024-08-30T01:00:00",
        "2024-02-30T00:00:00Z",
        "2024-08-30T24:00:00Z",
        "2024-08-30T01:00:00Z\n",
    ]
    assert_function_outputs(
        spark, times.parse_instant, valid | dict.fromkeys([*invalid, "now"])
    )


def test_parse_instant_accepts_other_iso_formats_unless_strict(spark):
    cases = {
        "2024-08-30T01:00:00.1234567Z": at(1, microseconds=123456),
        "2024-08-30T02:00:00+0000": at(2),
        "2024-08-30T04:00:00+01": at(3),
        "2024-08-30T04:10Z": at(4, minutes=10),
        "20240830T051000Z": at(5, minutes=10),
        "20240830T01-0530": at(6.5),
        "2024-08-30T07:00:00,5Z": at(7, seconds=0.5),
    }
    assert_function_outputs(
        spark,
        times.parse_instant,
        cases | dict.fromkeys(["20240230T00Z", "20240830T0510", "2024-08-30T04:1Z"]),
    )
    assert_function_outputs(
        spark,
        lambda value: times.parse_instant(value, strict=True),
        dict.fromkeys(cases),
    )


def test_pass_stamp_requires_full_snapshot_file_name_match(spark):
    file_name = "snapshot_20240830T010000Z.parquet"
    invalid_names = [
        "old_" + file_name,
        file_name + ".tmp",
        file_name.upper(),
        file_name.replace("0830", "0230"),
        "2024-08-30T01:00:00Z",
    ]
    assert_function_outputs(
        spark, times.pass_stamp, {file_name: at(1)} | dict.fromkeys(invalid_names)
    )


def test_time_blocks_and_dates_use_utc(spark):
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 999999, timezone.utc)
    hour_start = before_epoch.replace(minute=0, second=0, microsecond=0)
    assert_function_outputs(
        spark,
        times.block_start,
        {at(1, microseconds=-1): at(0), at(1): at(1), before_epoch: hour_start},
        "TIMESTAMP",
    )
    assert_function_outputs(
        spark,
        times.utc_date,
        {at(23.9): date(2024, 8, 30), before_epoch: date(1969, 12, 31)},
        "TIMESTAMP",
    )


def test_parse_response_requires_exactly_one_json_value(spark):
    valid = {' {"a": 1, "a": 2}\n': '{"a":2}', "null": "null", '"text"': '"text"'}
    invalid = ['{"a":1} x', "{}{}", "1,2", "[1]]", '{"a":', "{'a':1}", "NaN", "", None]
    assert_function_outputs(
        spark,
        lambda body: to_json(payloads.parse_response(lit(200), body)),
        valid | dict.fromkeys(invalid),
    )


def test_json_types_are_not_coerced(spark):
    assert_function_outputs(
        spark,
        lambda body: payloads.is_true(parse_json(body)),
        {"true": True, '"true"': False, "1": False},
    )
    assert_function_outputs(
        spark,
        lambda body: payloads.number_or_null(parse_json(body)),
        {"-1.5": -1.5, '"2"': None, "true": None},
    )
    assert_function_outputs(
        spark,
        lambda body: payloads.string_or_null(parse_json(body)),
        {'"2"': "2", "2": None, '["a"]': None},
    )


def test_first_vertex_is_null_for_malformed_polyline(spark):
    line = "_p~iF~ps|U_ulLnnqC_mqNvxq`@"
    cases = {line: -120.2} | dict.fromkeys(
        [line[:-1], line + "?", line + " ?", "_" * 12 + "??", ""]
    )
    assert_function_outputs(
        spark, lambda value: polyline.first_vertex(value)["longitude"], cases
    )


def test_polyline_encoding_round_trip(spark):
    uniform = random.Random(3).uniform
    lines = [
        [(round(uniform(-90, 90), 5), round(uniform(-180, 180), 5)) for _ in range(n)]
        for n in (1, 2, 5000)
    ]
    payload = serialize_payload(
        [{"geom": {"a": [encode_line(line) for line in lines]}}]
    )
    items_df = tiled_map.read_tiles(
        make_df(spark, schemas.TILE_PAYLOADS, [(1, 1, "0", 200, payload)])
    )
    assert collect_sorted_rows(
        tiled_map.vertices(items_df), "line_no", "vertex_no", "latitude", "longitude"
    ) == [
        (line_no, vertex_no, *point)
        for line_no, line in enumerate(lines, 1)
        for vertex_no, point in enumerate(line, 1)
    ]


def test_tile_centre_maps_back_to_its_quadkey(spark):
    def get_tile_centre(quadkey: str) -> tuple:
        x = sum(int(digit) % 2 / 2**zoom for zoom, digit in enumerate(quadkey + "3", 1))
        y = sum(
            int(digit) // 2 / 2**zoom for zoom, digit in enumerate(quadkey + "3", 1)
        )
        return 360 * x - 180, math.degrees(math.atan(math.sinh(math.pi * (1 - 2 * y))))

    tiles = ["00000000", "02303112", "13020031", "33333333"]
    points_df = make_df(
        spark, "x DOUBLE, y DOUBLE", [get_tile_centre(tile) for tile in tiles]
    )
    actual_df = points_df.select(
        quadkeys.quadkey_at(col("x"), col("y"), 8).alias("quadkey")
    )
    assert collect_sorted_rows(actual_df) == [(tile,) for tile in tiles]


def test_ring_area_and_centroid_ignore_winding_order_and_closure(spark):
    ring = box(-118, 28, -117.5, 30)
    variants = [ring, ring[::-1], [*ring, ring[0]], []]
    rings_df = make_df(
        spark,
        "ring ARRAY<STRUCT<x: DOUBLE, y: DOUBLE>>",
        [(variant,) for variant in variants],
    )
    actual = collect_sorted_rows(
        rings_df.select(geometry.ring_mass(col("ring")).alias("mass")).select("mass.*")
    )
    assert actual == [(0.0, None, None), *[pytest.approx((1.0, -117.75, 29.0))] * 3]
