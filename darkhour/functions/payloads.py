"""Accessors for loosely typed JSON responses, built on Spark's VARIANT type.

Each accessor returns null when the value is missing or has a different JSON type, so the schemas
of different deployments can be tried in order with a plain coalesce.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    get,
    isnull,
    lit,
    schema_of_variant,
    size,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

_END_SENTINEL = "end of the response"


def is_success(http_status: Column) -> Column:
    """Return whether the HTTP status is below 400; false for null."""
    return coalesce(http_status < 400, lit(False))


def parse_response(http_status: Column, payload: Column) -> Column:
    """Parse the body of a successful response; null for errors or unless it is exactly one JSON value.

    Spark's parser stops after the first value and would accept trailing garbage, so the payload is
    wrapped in an array whose second and last element must be the sentinel.
    """
    wrapped = as_array(
        try_parse_json(concat(lit("["), payload, lit(f',"{_END_SENTINEL}"]')))
    )

    def unwrap(parts: Column) -> Column:
        return when(
            (size(parts) == 2) & (as_string(get(parts, 1)) == _END_SENTINEL),
            get(parts, 0),
        )

    return when(is_success(http_status), get(transform(array(wrapped), unwrap), 0))


def member(value: Column, path: str) -> Column:
    """Extract the value at a JSON path. JSON null is preserved; only a missing key returns SQL null."""
    return try_variant_get(value, path, "variant")


def as_array(value: Column, path: str = "$") -> Column:
    """Extract the elements of a JSON array."""
    return try_variant_get(value, path, "array<variant>")


def as_map(value: Column, path: str = "$") -> Column:
    """Extract a JSON object as a map, so keys with dots or spaces can be looked up literally."""
    return try_variant_get(value, path, "map<string,variant>")


def is_object(value: Column, path: str = "$") -> Column:
    """Return whether the value is a JSON object, without copying its members."""
    return try_variant_get(value, path, "struct<_:variant>").isNotNull()


def as_string(value: Column, path: str = "$") -> Column:
    """Cast any non-null JSON value to a string."""
    return try_variant_get(value, path, "string")


def string_or_null(value: Column) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", as_string(value))


def number_or_null(value: Column) -> Column:
    """Return a JSON number as a double; null for other types, including numeric strings and booleans."""
    is_string_or_boolean = schema_of_variant(value).isin("STRING", "BOOLEAN")
    return when(~is_string_or_boolean, try_variant_get(value, "$", "double"))


def is_true(value: Column) -> Column:
    """Return whether the value is JSON true, as opposed to 1 or the string 'true'."""
    return coalesce(
        (as_string(value) == "true") & (schema_of_variant(value) == "BOOLEAN"),
        lit(False),
    )


def as_outage_id(value: Column) -> Column:
    """Cast an outage id to a string: '' if it is missing, null if it is JSON null."""
    return when(isnull(value), "").otherwise(as_string(value))
