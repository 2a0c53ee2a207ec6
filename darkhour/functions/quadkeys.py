"""Quadkeys: web-map tile identifiers with one digit 0-3 per zoom level."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    concat,
    conv,
    floor,
    length,
    lit,
    ln,
    lpad,
    pmod,
    radians,
    substr,
    tan,
    transform,
    when,
)

DIGITS = ("0", "1", "2", "3")


def is_quadkey(text: Column) -> Column:
    """Return whether the string consists of one or more digits 0-3; false for null."""
    return coalesce(text.rlike(r"\A[0-3]+\z"), lit(False))


def children(quadkey: Column) -> Column:
    """Return the four child tiles at the next zoom level."""
    return array(*(concat(quadkey, lit(digit)) for digit in DIGITS))


def nearest_root_zoom(quadkey: Column, roots: Column) -> Column:
    """Return the zoom level of the deepest root that is the tile itself or an ancestor; null if there is none."""

    def zoom_if_ancestor(root: Column) -> Column:
        suffix = substr(quadkey, length(root) + 1)
        return when(
            quadkey.startswith(root) & suffix.rlike(r"\A[0-3]*\z"), length(root)
        )

    return array_max(transform(roots, zoom_if_ancestor))


def quadkey_at(longitude: Column, latitude: Column, zoom: int) -> Column:
    """Return the quadkey of the Web Mercator tile containing a point."""
    northing = ln(tan(math.pi / 4 + radians(latitude) / 2)) / (2 * math.pi)
    tile_x = floor(2**zoom * (longitude + 180) / 360)
    tile_y = floor(2**zoom * (0.5 - northing))

    def spread_bits(index: Column) -> Column:
        """Insert a zero between adjacent bits for interleaving, by parsing the binary digits as base 4."""
        return conv(F.bin(pmod(index, lit(2**zoom))), 4, 10).cast("bigint")

    morton_code = spread_bits(tile_x) + 2 * spread_bits(tile_y)
    return lpad(conv(morton_code.cast("string"), 10, 4), zoom, "0")
