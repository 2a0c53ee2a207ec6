"""Null-safe helpers for customer counts, outage flags and sums."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    lit,
    regexp_replace,
    replace,
    try_sum,
    when,
)

from darkhour.functions.text import strip_whitespace
from darkhour.settings import OUTAGE_THRESHOLD

_MANTISSA = r"[+-]?(?:\d++\.?\d*+|\.\d++)"


def parse_count(text: Column) -> Column:
    """Parse a decimal string, truncating toward zero; null unless it is a number that fits in 64 bits.

    The patterns reject values that a cast would accept, such as '12d' or 'Infinity'. Large values
    are never converted through a double, so they don't lose precision.
    """
    trimmed = strip_whitespace(text)
    magnitude = F.abs(trimmed.try_cast("double"))
    integer_part = regexp_replace(trimmed, r"\A([+-]?)(\d*).*", "$10$2")
    scientific_value = when(magnitude < 1, 0).when(
        magnitude < 1e19, trimmed.try_cast("decimal(38,19)")
    )
    return (
        when(text.rlike(r"\A\d++\z"), text.try_cast("bigint"))
        .when(trimmed.rlike(rf"\A{_MANTISSA}\z"), integer_part.try_cast("bigint"))
        .when(
            trimmed.rlike(rf"\A{_MANTISSA}[eE][+-]?\d++\z"),
            scientific_value.try_cast("bigint"),
        )
    )


def parse_grouped_count(text: Column) -> Column:
    """Parse a count like parse_count, allowing thousands separators ('1,204')."""
    return parse_count(replace(text, lit(",")))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), value)


def is_flagged(customers: Column, threshold: int = OUTAGE_THRESHOLD) -> Column:
    """Return whether a count meets the outage threshold; false for null."""
    return coalesce(customers >= threshold, lit(False))


def outage_flag(customers: Column, threshold: int = OUTAGE_THRESHOLD) -> Column:
    """Return the 0/1 outage label for a count; null if the count is null."""
    return (customers >= threshold).cast("int")


def total(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none and null instead of an error on overflow."""
    return when(count(value) == 0, 0).otherwise(try_sum(value))
