"""Convert raw snapshot rows to records with parsed timestamps.

Callers must choose between two parsing modes. Labels accept any ISO-8601 instant. The loaded record table,
and everything defined on its rows, uses ``strict`` mode, which accepts only the collectors' canonical format.
"""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, lit

from darkhour.functions.times import CANONICAL_TIMESTAMP_PATTERN, parse_instant
from darkhour.operators.rows import with_column_evaluated_once


def parse_utc_timestamp(timestamp: datetime | str) -> datetime:
    """Parse a job parameter as a UTC datetime. The time defaults to midnight and the time zone to UTC."""
    timestamp = (
        datetime.fromisoformat(timestamp) if isinstance(timestamp, str) else timestamp
    )
    return (
        timestamp.astimezone(timezone.utc)
        if timestamp.tzinfo
        else timestamp.replace(tzinfo=timezone.utc)
    )


def _has_timestamp_type(snapshots: DataFrame) -> bool:
    return dict(snapshots.dtypes)["observed_at"] == "timestamp"


def with_parsed_timestamp(snapshots: DataFrame, *, strict: bool) -> DataFrame:
    """Parse observed_at as a timestamp. Invalid values become null, as do non-canonical ones if ``strict``."""
    if _has_timestamp_type(snapshots):
        return snapshots
    return with_column_evaluated_once(
        snapshots, "observed_at", parse_instant(col("observed_at"), strict)
    )


def filter_valid_timestamps(snapshots: DataFrame, *, strict: bool) -> DataFrame:
    """Parse observed_at as a timestamp and drop the rows where parsing fails."""
    return with_parsed_timestamp(snapshots, strict=strict).where(
        "observed_at IS NOT NULL"
    )


def with_canonical_time_flag(snapshots: DataFrame) -> DataFrame:
    """Add ``canonical``: whether a parseable timestamp also passes strict parsing, so one scan can serve both modes."""
    is_canonical = (
        lit(True)
        if _has_timestamp_type(snapshots)
        else col("observed_at").rlike(CANONICAL_TIMESTAMP_PATTERN)
    )
    return snapshots.withColumn("canonical", is_canonical)


def mask_noncanonical_collectors(snapshots: DataFrame) -> DataFrame:
    """Null out collector_id for non-canonical timestamps, so those rows count for labels but not collector coverage."""
    flagged = with_canonical_time_flag(snapshots)
    return flagged.withColumn(
        "collector_id", expr("IF(canonical, collector_id, NULL)")
    ).drop("canonical")


def prefilter_time_window(
    snapshots: DataFrame, start: datetime | str | None, end: datetime | str | None
) -> DataFrame:
    """Drop rows that cannot fall in a time window, using a predicate that can be pushed down to skip files.

    Loaded tables use date partition pruning. For raw rows, no UTC offset shifts the local date more than
    a day from the UTC date, so a padded string comparison is safe and Parquet statistics allow file skipping.
    """
    if not start and not end:
        return snapshots

    def in_date_range(column: str, date_format: str, padding_days: int) -> Column:
        lower_bound = lit(True)
        upper_bound = lit(True)
        if start:
            lower_bound = (
                col(column)
                >= f"{parse_utc_timestamp(start) - timedelta(days=padding_days):{date_format}}"
            )
        if end:
            upper_bound = (
                col(column)
                < f"{parse_utc_timestamp(end) + timedelta(days=padding_days + 1):{date_format}}"
            )
        return lower_bound & upper_bound

    if "dt" in snapshots.columns:
        return snapshots.where(in_date_range("dt", "%Y-%m-%d", 0))
    if _has_timestamp_type(snapshots):
        return snapshots
    return snapshots.where(
        in_date_range("observed_at", "%Y-%m-%d", 1)
        | in_date_range("observed_at", "%Y%m%d", 1)
    )


def filter_time_window(
    snapshots: DataFrame, start: datetime | str | None, end: datetime | str | None
) -> DataFrame:
    """Parse timestamps and keep rows with start <= observed_at <= end. A date-only end means the start of that day.

    Unparseable rows dated near the window are kept with a null timestamp so that they can be counted.
    """
    records = with_parsed_timestamp(
        prefilter_time_window(snapshots, start, end), strict=False
    )
    if start:
        records = records.where(
            isnull("observed_at") | (col("observed_at") >= parse_utc_timestamp(start))
        )
    if end:
        records = records.where(
            isnull("observed_at") | (col("observed_at") <= parse_utc_timestamp(end))
        )
    return records


def summarize_snapshots(snapshots: DataFrame) -> DataFrame:
    """Count rows and customers per snapshot and utility, without filtering or deduplication."""
    return snapshots.groupBy("collector_id", "file_name", "utility_id").agg(
        count("*").alias("n_records"), F.sum("customers_out").alias("customers_out")
    )
