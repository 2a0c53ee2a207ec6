"""Normalize manually entered text, codes and URLs."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    btrim,
    greatest,
    length,
    lit,
    lower,
    lpad,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    substring,
    transform,
    upper,
)

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Generic county designations, removed from county names in this order.
COUNTY_SUFFIXES = (
    "county",
    "parish",
    "borough",
    "municipality",
    "census area",
    "city and borough",
    "planning region",
)


def strip_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's trim only removes spaces."""
    return btrim(text, lit(WHITE_SPACE))


def trim_and_lower(text: Column | str) -> Column:
    """Trim and lowercase text so that manually entered names can be compared."""
    return lower(strip_whitespace(text))


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def zero_pad(code: Column | str, width: int) -> Column:
    """Left-pad a code with zeros. Unlike lpad, this never truncates a longer code."""
    return lpad(code, greatest(length(code), lit(width)), lit("0"))


def county_code(code: Column | str) -> Column:
    """Zero-pad a county FIPS code to five characters."""
    return zero_pad(code, 5)


def state_fips_from_county(fips: Column | str) -> Column:
    """Extract the state prefix from a county FIPS code."""
    return substring(fips, 1, 2)


def normalize_state_codes(states: Column | str) -> Column:
    """Trim and uppercase an array of state abbreviations, dropping nulls and duplicates."""
    return array_distinct(
        transform(array_compact(states), lambda state: upper(strip_whitespace(state)))
    )


def county_name_key(name: Column | str) -> Column:
    """The key under which spellings such as 'St. Dova' and 'Saint Dova County' meet."""
    key = regexp_replace(
        lower(name), r"(?<![\p{L}\p{N}_])(?:saint|ste)(?![\p{L}\p{N}_])", "st"
    )
    for suffix in COUNTY_SUFFIXES:
        key = replace(key, lit(suffix))
    return regexp_replace(key, "[^a-z0-9]", "")


def url_authority(url: Column | str) -> Column:
    """Extract the host and port as written; '' if the input is not a URL."""
    return regexp_extract(url, "://([^/?#]*)", 1)


def url_host(url: Column | str) -> Column:
    """Extract the lowercase host without its port; '' if the input is not a URL."""
    return lower(regexp_extract(url, "://([^/?#:]*)", 1))
