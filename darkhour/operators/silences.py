"""Detect collector timeouts, based on file arrival times rather than pass timestamps.

Each pass sets a deadline. It times out unless a pass with a later timestamp arrives by that deadline, or by its own
arrival time if that is later. New passes can only clear a timeout, so a cleared pass never needs to be rechecked.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    greatest,
    inline,
    isnull,
    least,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

DAY_KEY = ["collector_id", "dt"]
DAILY_SUMMARY_SCHEMA = """
    collector_id BIGINT, dt DATE, first_pass TIMESTAMP, first_landed TIMESTAMP,
    suspects ARRAY<STRUCT<pass_at: TIMESTAMP, landed_at: TIMESTAMP, next_pass: TIMESTAMP, closed_at: TIMESTAMP>>
"""


def summarize_days(passes: DataFrame, timeout_micros: int) -> DataFrame:
    """Aggregate distinct passes (collector_id, pass_at, landed_at, dt) to one row per collector and date.

    ``suspects`` holds the timeout candidates that no pass on the same date clears. The earliest pass timestamp and
    arrival time are all that is needed to resolve candidates from earlier dates.
    """
    window = _later_rows_window(DAY_KEY, "pass_at")
    candidate = when(
        _is_timed_out(timeout_micros),
        struct("pass_at", "landed_at", "next_pass", "closed_at"),
    )
    return (
        passes.withColumns(
            {
                "next_pass": F.min("pass_at").over(window),
                "closed_at": F.min("landed_at").over(window),
            }
        )
        .groupBy(*DAY_KEY)
        .agg(
            F.min("pass_at").alias("first_pass"),
            F.min("landed_at").alias("first_landed"),
            collect_list(candidate).alias("suspects"),
        )
    )


def build_timeout_alerts(daily_summaries: DataFrame, timeout_micros: int) -> DataFrame:
    """Return one alert per timed-out pass, with the ``deadline`` after which it should be raised."""
    window = _later_rows_window(["collector_id"], "dt")
    deadline = _deadline(timeout_micros)
    state = (
        when(isnull("next_pass"), "open")
        .when(col("next_pass") <= deadline, "withdrawn")
        .otherwise("resumed")
    )
    return (
        daily_summaries.withColumns(
            {name: F.min(name).over(window) for name in ("first_pass", "first_landed")}
        )
        .select("collector_id", "first_pass", "first_landed", inline("suspects"))
        .withColumn("next_pass", least("next_pass", "first_pass"))
        .withColumn("closed_at", least("closed_at", "first_landed"))
        .where(_is_timed_out(timeout_micros))
        .select(
            "collector_id",
            col("pass_at").alias("last_pass"),
            greatest(deadline, "landed_at").alias("raised_at"),
            "closed_at",
            state.alias("alert_state"),
            deadline.alias("deadline"),
        )
    )


def _later_rows_window(partition_cols: list[str], time_col: str) -> WindowSpec:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(desc(time_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _deadline(timeout_micros: int) -> Column:
    return timestamp_micros(unix_micros("pass_at") + timeout_micros)


def _is_timed_out(timeout_micros: int) -> Column:
    return isnull("closed_at") | (
        col("closed_at") > greatest(_deadline(timeout_micros), "landed_at")
    )
