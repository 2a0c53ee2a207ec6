"""Decode the encoded-polyline format used by tiled maps.

A polyline is a sequence of alternating latitude and longitude deltas. Each character encodes five
bits of a value: '_' to '~' are continuation characters, and '?' to '^' terminate the value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    lit,
    regexp_extract,
    regexp_extract_all,
    reverse,
    shiftright,
    split,
    struct,
    when,
)

PRECISION = 5

# Twelve characters (60 bits) are the most that fit in a BIGINT.
_NUMBER_PATTERN = r"[_-~]{0,11}[?-^]"
_DELTA_PATTERN = f"({_NUMBER_PATTERN})({_NUMBER_PATTERN})"


def is_valid(polyline: Column) -> Column:
    """Return whether the string consists entirely of one or more complete pairs of encoded values."""
    return polyline.rlike(rf"\A(?:{_NUMBER_PATTERN}{_NUMBER_PATTERN})++\z")


def split_encoded_deltas(polyline: Column) -> Column:
    """Split a polyline into one encoded delta pair per vertex; null if the polyline is invalid."""
    return when(
        is_valid(polyline), regexp_extract_all(polyline, lit(_DELTA_PATTERN), 0)
    )


def decode_latitude_delta(encoded: Column) -> Column:
    """Decode the latitude delta (the first value), in units of the polyline's precision."""
    return _decode_signed_value(regexp_extract(encoded, _DELTA_PATTERN, 1))


def decode_longitude_delta(encoded: Column) -> Column:
    """Decode the longitude delta (the second value), in units of the polyline's precision."""
    return _decode_signed_value(regexp_extract(encoded, _DELTA_PATTERN, 2))


def to_degrees(units: Column, precision: int = PRECISION) -> Column:
    """Convert accumulated deltas to degrees."""
    return units.cast("double") / 10.0**precision


def first_vertex(polyline: Column, precision: int = PRECISION) -> Column:
    """Return the first vertex as (latitude, longitude); null if any part of the polyline is invalid."""
    return when(
        is_valid(polyline),
        struct(
            to_degrees(decode_latitude_delta(polyline), precision).alias("latitude"),
            to_degrees(decode_longitude_delta(polyline), precision).alias("longitude"),
        ),
    )


def _decode_signed_value(encoded: Column) -> Column:
    """Decode a zigzag-encoded integer (sign in the lowest bit) from little-endian base-32 digits."""
    return aggregate(
        split(reverse(encoded), ""),
        lit(0).cast("bigint"),
        lambda acc, digit: acc * 32 + (F.ascii(digit) - 63) % 32,
        lambda acc: shiftright(acc, 1).bitwiseXOR(-(acc % 2)),
    )
