"""Analysis of landed features: auditing layer filters and mapping area features to counties."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    contains,
    expr,
    forall,
    isnull,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    struct,
    substr,
    transform,
    try_element_at,
    when,
)

from darkhour.functions import payloads
from darkhour.functions.geometry import ring_mass
from darkhour.operators.overlay import county_shares
from darkhour.operators.rows import with_column_evaluated_once
from darkhour.operators.spatial import CountyIndex

NO_FILTER = "1=1"

# Capture groups: attribute name, operator, and a numeric or single-quoted string literal.
_COMPARISON = r"(\w+)\s*(<>|<=|>=|=|<|>)\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|'(?:[^']|'')*+')"
_CONJUNCTION = rf"\A\s*{_COMPARISON}(?:\s+(?i:AND)\s+{_COMPARISON})*+\s*\z"

# Relative tolerance for comparing areas. Smaller differences are rounding error.
_AREA_TOLERANCE = 1e-9


def audit_row_filters(features: DataFrame) -> DataFrame:
    """Count the records per utility that satisfy the ``row_filter`` sent to the source.

    Filters differ by utility, so they are evaluated as data and never run as SQL. Only comparisons
    joined by AND are supported; the match metrics are null for any other filter.
    """
    row_filter = col("row_filter")
    comparisons = regexp_extract_all(row_filter, lit(_COMPARISON), 0)
    supported = row_filter.rlike(_CONJUNCTION)
    matches = when(
        supported, (row_filter == NO_FILTER) | forall(comparisons, _evaluate_comparison)
    )
    return (
        features.withColumn("matches", matches.cast("int"))
        .groupBy("utility_id", "row_filter")
        .agg(
            supported.alias("supported"),
            expr("count(*) AS n_records"),
            expr("sum(matches) AS n_matching"),
            expr("sum(matches * customers_out) AS customers_matching"),
        )
    )


def _evaluate_comparison(comparison: Column) -> Column:
    """Evaluate a comparison by checking if its operator contains the actual relation, e.g. '<=' has '<' and '='."""
    name, operator, literal = (
        regexp_extract(comparison, _COMPARISON, group) for group in (1, 2, 3)
    )
    value = try_element_at("attributes", name)
    unquoted = replace(
        substr(literal, lit(2), length(literal) - 2), lit("''"), lit("'")
    )

    def compare(left: Column, right: Column) -> Column:
        return when(left == right, "=").when(left > right, ">").when(left < right, "<")

    relation = when(
        literal.startswith("'"), compare(payloads.string_or_null(value), unquoted)
    ).otherwise(compare(payloads.number_or_null(value), literal.try_cast("double")))
    return coalesce(contains(operator, relation), lit(False))


def with_outline(features: DataFrame) -> DataFrame:
    """Add ``outline``, the feature's ``rings`` as arrays of (x, y); null if any ring is malformed."""
    outline = transform(
        "rings", lambda ring: transform(payloads.as_array(ring), _parse_vertex)
    )
    well_formed = "forall(outline, ring -> forall(ring, vertex -> abs(vertex.x) + abs(vertex.y) < DOUBLE('inf')))"
    parsed = with_column_evaluated_once(features, "outline", outline)
    return with_column_evaluated_once(
        parsed, "outline", expr(f"IF({well_formed}, outline, NULL)")
    )


def with_area_centroid(features: DataFrame) -> DataFrame:
    """Add ``outline_centre``, the centroid of a feature's largest ring; null if any ring is malformed."""
    largest_ring = f"get(filter(masses, ring -> ring.area > array_max(masses.area) * (1 - {_AREA_TOLERANCE})), 0)"
    return (
        with_column_evaluated_once(
            with_outline(features), "masses", transform("outline", ring_mass)
        )
        .withColumn("outline_centre", expr(largest_ring).dropFields("area"))
        .drop("outline", "masses")
    )


def apportion_areas_to_counties(features: DataFrame, index: CountyIndex) -> DataFrame:
    """Split each area feature's customers across counties by overlap share, or give the reason it can't be split."""
    key_cols = ["poll_id", "page_offset", "feature_no"]
    areas = with_outline(features.where("size(rings) > 0"))
    shares = county_shares(
        areas.select(
            *key_cols, "utility_id", "observed_at", "customers_out", "outline"
        ),
        key_cols,
        index,
    )
    return shares.withColumn("customers_allotted", expr("customers_out * share"))


def assign_counties_by_centroid(features: DataFrame, index: CountyIndex) -> DataFrame:
    """Return each area feature with the centroid of its largest ring and the county containing that point."""
    key_cols = ["poll_id", "page_offset", "feature_no", "customers_out"]
    areas = with_area_centroid(features.where("size(rings) > 0"))
    centroids = areas.selectExpr(
        *key_cols, "outline_centre.x AS longitude", "outline_centre.y AS latitude"
    )
    return (
        index.locate(centroids, "left")
        .groupBy(*centroids.columns)
        .agg(F.min("fips").alias("fips"))
    )


def _parse_vertex(pair: Column) -> Column:
    """Parse a JSON array of two numbers into (x, y). Any other input yields a null struct or coordinate."""
    x, y = (
        payloads.number_or_null(payloads.member(pair, path))
        for path in ("$[0]", "$[1]")
    )
    return when(
        isnull(payloads.member(pair, "$[2]")), struct(x.alias("x"), y.alias("y"))
    )
