"""Spatial joins against counties: point-in-polygon, nearest county and bounding box overlap.

Each county is split into horizontal bands with roughly equal edge counts, and each band is
indexed by the grid cells it overlaps. Points are matched to bands by an equi-join on the cell. A
horizontal ray stays within the band it starts in, so the exact ray-casting test checks
about ten edges whether the county has twenty vertices or thousands.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    col,
    expr,
    flatten,
    lit,
    pmod,
    transform,
    when,
)

from darkhour.errors import InputError
from darkhour.functions.geometry import edge_distance, ring_edges, strictly_contains
from darkhour.sources.scratch import checkpoint_with_metrics

# Cell size in degrees. Powers of two avoid rounding errors when mapping a coordinate to its cell.
CELL_WIDTH = 1.0
CELL_HEIGHT = 0.25

EDGES_PER_BAND = 8

# At about 50 bytes per edge, this caps the broadcast edge data at about 100 MB.
MAX_BROADCAST_EDGES = 2_000_000

# Larger indexes use a shuffle join, with each cell's points salted across this many buckets.
SALT_BUCKETS = 16

_BAND_COLUMNS = ("_cell", "_salt", "south", "north", "west", "east", "edges")


class CountyIndex:
    """Spatial index of counties, built once and reused across joins with (longitude, latitude) points."""

    def __init__(
        self, counties: DataFrame, max_broadcast_edges: int = MAX_BROADCAST_EDGES
    ):
        self.bands, metrics = checkpoint_with_metrics(
            _split_into_bands(counties), n_edges="sum(size(edges))"
        )
        if not metrics["n_edges"]:
            raise InputError("The county boundaries hold no polygon.")
        self.fits_broadcast = metrics["n_edges"] <= max_broadcast_edges

    def locate(
        self, points: DataFrame, how: str = "inner", only: Column | None = None
    ) -> DataFrame:
        """Join points to the counties that strictly contain them, adding ``fips``.

        ``how`` is the join type: 'left' keeps points outside every county, and 'semi' and 'anti'
        only filter. Points for which ``only`` is false are not looked up and match nothing.
        """
        x, y = col("longitude"), col("latitude")
        cell = expr(_cell(_grid_column("longitude"), _grid_row("latitude")))
        in_bbox = expr(
            "latitude >= south AND latitude < north AND longitude > west AND longitude < east"
        )
        in_county = in_bbox & strictly_contains(col("edges"), x, y)
        return self._join(
            points, cell if only is None else when(only, cell), in_county, how
        ).drop(*_BAND_COLUMNS)

    def nearest(self, points: DataFrame, max_distance: float) -> DataFrame:
        """Add the ``fips`` and ``distance`` of the nearest county border to each point. Rows must be distinct.

        Distances are in degrees, rounded to nine decimals so that equidistant counties tie. Ties go to the
        lowest FIPS code. Both columns are null if no border lies within ``max_distance``.
        """
        radius = f"{max_distance + 1e-6}D"
        grid_cols = f"sequence({_grid_column(f'longitude - {radius}')}, {_grid_column(f'longitude + {radius}')})"
        grid_rows = f"sequence({_grid_row(f'latitude - {radius}')}, {_grid_row(f'latitude + {radius}')})"
        probes = points.selectExpr("*", f"explode({grid_cols}) AS _column").selectExpr(
            "*", f"explode({grid_rows}) AS _row"
        )
        near_bbox = expr(
            f"greatest(south - latitude, latitude - north, west - longitude, longitude - east) <= {radius}"
        )
        x, y = col("longitude"), col("latitude")
        distance = F.round(
            array_min(transform("edges", lambda edge: edge_distance(edge, x, y))), 9
        )
        return (
            self._join(probes, expr(_cell("_column", "_row")), near_bbox, "left")
            .withColumn("distance", distance)
            .groupBy(*points.columns)
            .agg(
                expr(
                    f"min(IF(distance <= {max_distance}D, struct(distance, fips), NULL)) AS best"
                )
            )
            .select(*points.columns, "best.fips", "best.distance")
        )

    def bands_across(self, boxes: DataFrame) -> DataFrame:
        """Join boxes (x_min, x_max, bottom, top) exactly once to each band whose bounding box they overlap.

        Adds the band's ``fips``, ``south``, ``north`` and ``edges``. Lookups are clipped to the extent
        of the counties, so a box with out-of-range coordinates costs no more than one covering the whole map.
        """
        extent = self.bands.agg(
            F.min("west"), F.max("east"), F.min("south"), F.max("north")
        ).first()
        west, east, south, north = (f"{value!r}D" for value in extent)
        grid_cols = f"sequence({_grid_column(f'greatest(x_min, {west})')}, {_grid_column(f'least(x_max, {east})')})"
        grid_rows = f"sequence({_grid_row(f'greatest(bottom, {south})')}, {_grid_row(f'least(top, {north})')})"
        probes = (
            boxes.where(
                f"x_max >= {west} AND x_min <= {east} AND top >= {south} AND bottom <= {north}"
            )
            .selectExpr("*", f"explode({grid_cols}) AS _column")
            .selectExpr("*", f"explode({grid_rows}) AS _row")
        )
        # A box and a band may share several cells. To avoid duplicates, match only in the cell where their overlap begins.
        overlaps = "bottom < north AND top > south AND x_min <= east AND x_max >= west"
        join_condition = expr(
            f"{overlaps} AND _column = {_grid_column('greatest(x_min, west)')}"
        )
        joined = self._join(
            probes, expr(_cell("_column", "_row")), join_condition, "inner"
        )
        return joined.select(*boxes.columns, "fips", "south", "north", "edges")

    def _join(
        self, points: DataFrame, cell: Column, condition: Column, how: str
    ) -> DataFrame:
        same_cell = cell == col("_cell")
        if self.fits_broadcast:
            return points.join(broadcast(self.bands), same_cell & condition, how)
        salted_bands = self.bands.selectExpr(
            "*", f"explode(sequence(0, {SALT_BUCKETS - 1})) AS _salt"
        )
        same_salt = pmod(F.hash(*points.columns), lit(SALT_BUCKETS)) == col("_salt")
        return points.join(
            salted_bands.hint("shuffle_hash"), same_cell & same_salt & condition, how
        )


def _grid_column(x: str) -> str:
    return f"floor(({x}) / {CELL_WIDTH}D)"


def _grid_row(y: str) -> str:
    return f"floor(({y}) / {CELL_HEIGHT}D)"


def _cell(grid_col: str, grid_row: str) -> str:
    """Pack both grid coordinates into one BIGINT. Extreme values wrap around, but then fail the bounding box test."""
    return f"shiftleft({grid_col}, 32) ^ {grid_row}"


def _split_into_bands(counties: DataFrame) -> DataFrame:
    """Split counties by grid row, then subdivide each strip into bands according to its edge count."""
    band_edges = expr("filter(edges, edge -> edge.y0 < north AND edge.y1 >= south)")
    grid_rows = f"sequence({_grid_row('array_min(edges.y0)')}, {_grid_row('array_max(edges.y1)')})"
    height = f"{CELL_HEIGHT}D"
    return (
        counties.repartition(
            counties.sparkSession.sparkContext.defaultParallelism, "fips"
        )
        .select("fips", flatten(transform("rings", ring_edges)).alias("edges"))
        .selectExpr("*", f"explode({grid_rows}) AS row")
        .selectExpr("*", f"row * {height} AS south", f"(row + 1) * {height} AS north")
        .withColumn("edges", band_edges)
        .selectExpr(
            "fips",
            "row",
            "edges",
            f"greatest(1, ceil(size(edges) / {EDGES_PER_BAND})) AS n_bands",
        )
        .selectExpr("*", "explode(sequence(1, n_bands)) AS band")
        .selectExpr(
            "*",
            f"(row + (band - 1) / n_bands) * {height} AS south",
            f"(row + band / n_bands) * {height} AS north",
        )
        .withColumn("edges", band_edges)
        .selectExpr(
            "*",
            "least(array_min(edges.x0), array_min(edges.x1)) AS west",
            "greatest(array_max(edges.x0), array_max(edges.x1)) AS east",
        )
        .selectExpr(
            "*",
            f"explode(sequence({_grid_column('west')}, {_grid_column('east')})) AS column",
        )
        .selectExpr(
            "fips",
            f"{_cell('column', 'row')} AS _cell",
            "south",
            "north",
            "west",
            "east",
            "edges",
        )
    )
