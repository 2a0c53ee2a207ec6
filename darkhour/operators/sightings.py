"""Match outage sightings from two groups of collectors by location and time rather than by outage id."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    floor,
    hypot,
    monotonically_increasing_id,
    sequence,
    struct,
    unix_micros,
)

from darkhour.functions.text import null_if_empty
from darkhour.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    micros_between,
)
from darkhour.operators.greedy import greedy_matching
from darkhour.sources.scratch import materialize_to_parquet

SIGHTING_KEY = ["utility_id", "observed_at", "collector_id", "latitude", "longitude"]

# In degrees, roughly 100 metres.
MAX_DISTANCE = 0.001
MAX_MINUTES = 15

# Grid cell size as a multiple of the match tolerance. Larger cells mean less replication but more comparisons per cell.
CELL_SIZE_FACTOR = 8


def sightings(records: DataFrame) -> DataFrame:
    """Aggregate to one row per visit and valid coordinate pair, with the maximum customer count and non-empty ``ids``.

    ``sighting`` is a surrogate key that increases with SIGHTING_KEY, for use in joins and tie-breaking. It is not
    stable across recomputation, so the DataFrame must be materialized before it is reused.
    """
    return (
        records.where("abs(latitude) <= 90 AND abs(longitude) <= 180")
        .repartitionByRange("utility_id", "observed_at", "collector_id")
        .groupBy(*SIGHTING_KEY)
        .agg(
            F.max("customers_out").alias("customers_out"),
            collect_set(null_if_empty("raw_id")).alias("ids"),
        )
        .sortWithinPartitions(*SIGHTING_KEY)
        .withColumn("sighting", monotonically_increasing_id())
    )


def find_candidate_pairs(
    standby: DataFrame, main: DataFrame, max_distance: float, max_minutes: float
) -> DataFrame:
    """Return (left, right, cost) for each pair of a utility's standby and main sightings close in space and time.

    Each main sighting is binned into one latitude/longitude/time grid cell. Each standby sighting is replicated to every
    cell within tolerance, two on average. Joining on utility and cell spreads large utilities across partitions.
    """
    max_micros = round(max_minutes * SECONDS_PER_MINUTE * MICROS_PER_SECOND)
    # Pad the tolerances to allow for rounding in the distance and cell index calculations.
    tolerances = {
        "y": max_distance + 1e-8,
        "x": max_distance + 1e-8,
        "t": max_micros + 2,
    }

    def select_points(df: DataFrame, side: str) -> DataFrame:
        points = df.select(
            "utility_id",
            "sighting",
            "latitude",
            "longitude",
            unix_micros("observed_at"),
        )
        return points.toDF(
            f"{side}_utility", side, *(f"{side}_{axis}" for axis in tolerances)
        )

    def abs_diff(axis: str) -> Column:
        return F.abs(col(f"left_{axis}") - col(f"right_{axis}"))

    def cell_index(side: str, axis: str, offset: int = 0) -> Column:
        return floor(
            (col(f"{side}_{axis}") + offset * tolerances[axis])
            / (CELL_SIZE_FACTOR * tolerances[axis])
        )

    probes = select_points(standby, "left")
    join_condition = col("left_utility") == col("right_utility")
    for axis, tolerance in tolerances.items():
        probes = probes.withColumn(
            axis,
            explode(
                sequence(cell_index("left", axis, -1), cell_index("left", axis, 1))
            ),
        )
        join_condition &= (col(axis) == cell_index("right", axis)) & (
            abs_diff(axis) <= tolerance
        )
    distance = F.round(hypot(abs_diff("y"), abs_diff("x")), 9)
    time_diff = abs_diff("t")
    # Force a sort-merge join: Spark would estimate the probes from file size and broadcast far more data than expected.
    pairs = probes.hint("merge").join(
        select_points(main, "right"),
        join_condition & (time_diff <= max_micros) & (distance <= max_distance),
    )
    return pairs.select(
        "left",
        "right",
        struct(distance.alias("distance"), time_diff.alias("apart")).alias("cost"),
    )


def merge_sightings(
    standby_records: DataFrame,
    main_records: DataFrame,
    max_distance: float = MAX_DISTANCE,
    max_minutes: float = MAX_MINUTES,
) -> DataFrame:
    """Merge the sightings of both tables, with one row per matched pair. ``seen_by`` is 'both', 'standby' or 'main'.

    Matching is greedy and one-to-one, ordered by distance and then time difference. A matched row is keyed by
    its standby sighting, and the columns from ``main_observed_at`` onward describe the matching main sighting.
    """
    standby, main = (
        materialize_to_parquet(sightings(records))
        for records in (standby_records, main_records)
    )
    matches = greedy_matching(
        find_candidate_pairs(standby, main, max_distance, max_minutes)
    )
    main_columns = (
        f"{name} AS main_{name}"
        for name in ("observed_at", "collector_id", "customers_out", "ids")
    )
    matched_main = main.selectExpr("sighting AS right", *main_columns).join(
        matches, "right"
    )
    standby_with_matches = standby.join(
        matched_main.withColumnRenamed("left", "sighting"), "sighting", "left"
    ).selectExpr(
        *SIGHTING_KEY,
        "customers_out",
        "main_observed_at",
        "main_collector_id",
        "main_customers_out",
        "cost.distance",
        "arrays_overlap(ids, main_ids) AS same_id",
        "IF(cost.distance IS NULL, 'standby', 'both') AS seen_by",
    )
    unmatched_main = main.join(
        matches.selectExpr("right AS sighting"), "sighting", "anti"
    )
    main_only = unmatched_main.selectExpr(
        *SIGHTING_KEY, "customers_out", "'main' AS seen_by"
    )
    return standby_with_matches.unionByName(main_only, allowMissingColumns=True)
