"""Fallback county assignment for records that standard placement misses: points with bad coordinates, and areas.

Records are first aggregated to hourly peaks per distinct location key to keep the subsequent joins small.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    isnull,
    rank,
    row_number,
    struct,
    when,
)

from darkhour.functions.numbers import finite_or_null, total
from darkhour.operators import placement
from darkhour.operators.labels import PEAK_KEY, utility_peaks, with_time_block
from darkhour.operators.spatial import CountyIndex
from darkhour.sources.scratch import checkpoint, checkpoint_with_metrics

# The condition that the reported (x, y) must meet for each coordinate repair to be attempted.
_REPAIR_PRECONDITIONS = {
    "swapped": "true",
    "sign_lost": "x > 0",
    "projected": "abs(x) > 180 OR abs(y) > 90",
}


def repaired_peaks(
    classified: DataFrame, index: CountyIndex
) -> tuple[DataFrame, dict[str, int]]:
    """Return peaks including repaired points (``n_repaired``), and counts of unmatched records by repair outcome.

    An unmatched point has finite coordinates outside every county. The first repair that moves it into one is used.
    """
    x = finite_or_null(col("longitude")).alias("x")
    y = finite_or_null(col("latitude")).alias("y")
    unmatched_point = when(
        (col("placed_by") == "outside") & isnotnull(x) & isnotnull(y), struct(x, y)
    )
    records = (
        with_time_block(classified)
        .withColumn("stray", unmatched_point)
        .where("fips IS NOT NULL OR stray IS NOT NULL")
    )
    peaks = checkpoint(
        utility_peaks(records, count("*").alias("n_repaired"), apart_by=["stray"])
    )

    repairs_sql = ", ".join(
        f"struct({priority} AS place, '{name}' AS repair, {_REPAIR_PRECONDITIONS[name]} AS plausible, "
        f"{longitude} AS longitude, {latitude} AS latitude)"
        for priority, (name, (longitude, latitude)) in enumerate(
            placement.COORDINATE_REPAIRS.items()
        )
    )
    unmatched = peaks.where("fips IS NULL").selectExpr("* EXCEPT (fips)", "stray.*")
    candidates = unmatched.selectExpr("*", f"inline(array({repairs_sql}))").where(
        "plausible"
    )
    priority_window = Window.partitionBy("utility_id", "time_block", "x", "y").orderBy(
        isnull("fips"), "place"
    )
    tiebreak_window = priority_window.orderBy(isnull("fips"), "place", "fips")
    repaired, counts = checkpoint_with_metrics(
        index.locate(candidates, "left")
        .withColumns(
            {
                "rank": rank().over(priority_window),
                "is_counted": row_number().over(tiebreak_window) == 1,
            }
        )
        .where("rank = 1")
        .withColumn("repair", expr("IF(fips IS NULL, 'left_out', repair)")),
        **{
            name: total(expr(f"IF(is_counted AND repair = '{name}', n_repaired, 0)"))
            for name in [*_REPAIR_PRECONDITIONS, "left_out"]
        },
    )
    matched = peaks.where("fips IS NOT NULL").selectExpr(
        *PEAK_KEY, "customers_out", "0L AS n_repaired"
    )
    return (
        matched.union(repaired.where("fips IS NOT NULL").select(*matched.columns)),
        counts,
    )


def peaks_with_area_fallback(
    classified: DataFrame, crosswalk: DataFrame, index: CountyIndex
) -> DataFrame:
    """Compute peaks with ``n_records``, assigning records without a point to a county by crosswalk, then by outline.

    ``placed_by`` is set to 'crosswalk' or 'outline' accordingly. Rows that remain unmatched are kept with a null fips.
    """
    with_location_keys = with_time_block(
        placement.with_area_key(classified)
    ).withColumns(
        {
            "longitude": expr("IF(placed_by = 'no_geometry', outline_centre.x, NULL)"),
            "latitude": expr("IF(placed_by = 'no_geometry', outline_centre.y, NULL)"),
        }
    )
    extra_group_keys = ["placed_by", "area_key", "longitude", "latitude"]
    peaks = utility_peaks(
        with_location_keys, count("*").alias("n_records"), apart_by=extra_group_keys
    )
    peaks = checkpoint(placement.apply_crosswalk(peaks, crosswalk))
    unmatched = peaks.where("fips IS NULL").drop("fips")
    by_outline = (
        index.locate(unmatched, "left")
        .groupBy(*unmatched.columns)
        .agg(F.min("fips").alias("fips"))
    )
    return (
        peaks.where("fips IS NOT NULL")
        .replace("no_geometry", "crosswalk", "placed_by")
        .unionByName(
            by_outline.withColumn(
                "placed_by", expr("IF(fips IS NULL, placed_by, 'outline')")
            )
        )
    )
