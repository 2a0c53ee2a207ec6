"""UTC time arithmetic. Nothing here depends on the session's time zone."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    date_from_unix_date,
    floor,
    format_string,
    lit,
    pmod,
    regexp_replace,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400
MICROS_PER_SECOND = 1_000_000

# The timestamp format written by the collectors.
CANONICAL_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)\z"
)
# A calendar date, time and zone with optional separators. Capture groups: year through second, fraction and zone.
ISO_TIMESTAMP_PATTERN = r"\A(\d{4})-?(\d\d)-?(\d\d)T(\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d{1,6})\d*)?)?)?(Z|[+-]\d\d(?::?\d\d)?)\z"
SNAPSHOT_NAME_PATTERN = r"\Asnapshot_(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)Z\.parquet\z"


def parse_instant(text: Column, strict: bool = False) -> Column:
    """Parse an ISO-8601 timestamp with 'Z' or an offset; null for anything else.

    ``strict`` accepts only the collectors' canonical format. Otherwise separators, seconds and minutes
    are optional, and fractional seconds of any length are truncated to microseconds.
    """
    canonical = when(
        text.rlike(CANONICAL_TIMESTAMP_PATTERN), text.try_cast("timestamp")
    )
    if strict:
        return canonical
    normalized = regexp_replace(
        regexp_replace(text, ISO_TIMESTAMP_PATTERN, "$1-$2-$3T$4:$5:$6.$70$8"),
        ":(?=[:.])",
        ":00",
    )
    return canonical.when(
        text.rlike(ISO_TIMESTAMP_PATTERN), normalized.try_cast("timestamp")
    )


def pass_stamp(file_name: Column) -> Column:
    """Parse the timestamp from a snapshot file name; null for other names and for invalid dates."""
    normalized = regexp_replace(file_name, SNAPSHOT_NAME_PATTERN, "$1-$2-$3T$4:$5:$6Z")
    return when(
        file_name.rlike(SNAPSHOT_NAME_PATTERN), normalized.try_cast("timestamp")
    )


def snapshot_name(instant: Column | str) -> Column:
    """Build the snapshot file name from the timestamp of a collection pass."""
    second = pmod(unix_seconds(instant), lit(SECONDS_PER_DAY))
    time_parts = (
        floor(second / SECONDS_PER_HOUR),
        floor(second % SECONDS_PER_HOUR / SECONDS_PER_MINUTE),
        second % SECONDS_PER_MINUTE,
    )
    return format_string(
        "snapshot_%sT%02d%02d%02dZ.parquet",
        date_format(utc_date(instant), "yyyyMMdd"),
        *time_parts,
    )


def time_bucket_index(instant: Column | str, seconds: int) -> Column:
    """Return the index of the timestamp's bucket, counting buckets of the given length from the Unix epoch."""
    return floor(unix_seconds(instant) / seconds)


def block_start(instant: Column | str, seconds: int = SECONDS_PER_HOUR) -> Column:
    """Round the timestamp down to the start of its time bucket."""
    return timestamp_seconds(time_bucket_index(instant, seconds) * seconds)


def utc_date(instant: Column | str) -> Column:
    """Return the timestamp's calendar date in UTC."""
    return date_from_unix_date(time_bucket_index(instant, SECONDS_PER_DAY).cast("int"))


def is_on_dates(instant: Column | str, dates: Iterable[date]) -> Column:
    """Return whether the timestamp falls on one of the given UTC dates."""
    return utc_date(instant).isin(list(dates))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact elapsed time from start to end, in microseconds."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from start to end, rounded down to whole seconds."""
    return floor(micros_between(start, end) / MICROS_PER_SECOND)
