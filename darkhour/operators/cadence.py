"""Audit whether the collectors ran on schedule. A missed collection pass cannot be backfilled."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, expr, lead, lit, sequence

from darkhour.functions.numbers import is_flagged
from darkhour.functions.text import state_fips_from_county
from darkhour.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    time_bucket_index,
    pass_stamp,
    seconds_between,
)
from darkhour.operators.labels import LABEL_KEY, PEAK_KEY, with_time_block
from darkhour.operators.runs import merge_spans
from darkhour.settings import GAP_TOLERANCE, PASS_INTERVAL_MINUTES

FILE_KEY = ["collector_id", "file_name"]
_SCHEDULE_KEY = ["collector_id", "interval_minutes"]


def passes(listing: DataFrame) -> DataFrame:
    """Return (collector_id, pass_at) for each listed file whose name matches the snapshot pattern."""
    return listing.select(
        "collector_id", pass_stamp(col("file_name")).alias("pass_at")
    ).dropna()


def passes_to_spans(pass_times: DataFrame, intervals: Sequence[int]) -> DataFrame:
    """Convert each pass to a single-pass span, with one row per schedule interval to evaluate."""
    return pass_times.selectExpr(
        "collector_id", "pass_at AS first_at", "pass_at AS last_at", "1L AS n_passes"
    ).withColumn("interval_minutes", explode(lit(list(intervals))))


def merge_contiguous_spans(
    spans: DataFrame, tolerance: float = GAP_TOLERANCE
) -> DataFrame:
    """Merge spans of passes that are at most interval * (1 + tolerance) apart.

    There are few collectors to partition by, so spans are merged within each week first. A task in the final
    merge then processes one row per gap and week instead of one per pass.
    """
    max_gap_seconds = col("interval_minutes") * SECONDS_PER_MINUTE * (1 + tolerance)
    bucketed_spans = spans.withColumn(
        "week", time_bucket_index("first_at", 7 * SECONDS_PER_DAY)
    )
    weekly_spans = merge_spans(
        bucketed_spans, [*_SCHEDULE_KEY, "week"], max_gap_seconds, n_passes=F.sum
    )
    return merge_spans(weekly_spans, _SCHEDULE_KEY, max_gap_seconds, n_passes=F.sum)


def _with_following_gap(spans: DataFrame) -> DataFrame:
    return (
        spans.withColumn(
            "gap_end",
            lead("first_at").over(
                Window.partitionBy(*_SCHEDULE_KEY).orderBy("first_at")
            ),
        )
        .withColumn("gap_seconds", seconds_between("last_at", "gap_end"))
        .withColumn(
            "n_missed",
            expr(f"gap_seconds DIV (interval_minutes * {SECONDS_PER_MINUTE}) - 1"),
        )
    )


def find_gaps_between_spans(spans: DataFrame) -> DataFrame:
    """Return the gaps between each collector's merged spans, with the number of missed passes."""
    return (
        _with_following_gap(spans)
        .where("gap_end IS NOT NULL")
        .selectExpr(
            "collector_id", "last_at AS gap_start", "gap_end", "gap_seconds", "n_missed"
        )
    )


def find_gaps(
    pass_times: DataFrame,
    interval_minutes: int = PASS_INTERVAL_MINUTES,
    tolerance: float = GAP_TOLERANCE,
) -> DataFrame:
    """Return all gaps in each collector's passes."""
    return find_gaps_between_spans(
        merge_contiguous_spans(
            passes_to_spans(pass_times, [interval_minutes]), tolerance
        )
    )


def audit_cadence(
    pass_times: DataFrame, intervals: Sequence[int], tolerance: float = GAP_TOLERANCE
) -> DataFrame:
    """Count actual passes, expected passes and gaps per collector and assumed interval."""
    return (
        _with_following_gap(
            merge_contiguous_spans(passes_to_spans(pass_times, intervals), tolerance)
        )
        .groupBy(*_SCHEDULE_KEY)
        .agg(
            expr("min(first_at) AS first_pass"),
            expr("max(last_at) AS last_pass"),
            expr("sum(n_passes) AS n_passes"),
            expr("count(gap_end) AS n_gaps"),
            expr("coalesce(sum(n_missed), 0) AS n_missed"),
        )
        .withColumn("span_seconds", seconds_between("first_pass", "last_pass"))
        .withColumn(
            "n_expected",
            expr(f"span_seconds DIV (interval_minutes * {SECONDS_PER_MINUTE}) + 1"),
        )
        .selectExpr(
            *_SCHEDULE_KEY,
            "first_pass",
            "last_pass",
            "span_seconds",
            "n_passes",
            "n_expected",
            "n_passes / n_expected AS coverage",
            "n_gaps",
            "n_missed",
        )
    )


def reconcile_listing(listing: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return every file that is listed or has stored records, with its pass time, state and landing delay."""
    file_state_sql = """
        CASE WHEN landed_at IS NULL THEN 'unlisted' WHEN pass_at IS NULL THEN 'ignored'
             WHEN count IS NULL THEN 'empty' ELSE 'ok' END
    """
    return (
        listing.join(snapshots.groupBy(*FILE_KEY).count(), FILE_KEY, "full")
        .withColumn("pass_at", pass_stamp(col("file_name")))
        .select(
            *FILE_KEY,
            "pass_at",
            expr("coalesce(count, 0) AS n_records"),
            expr(file_state_sql).alias("file_state"),
            seconds_between("pass_at", "landed_at").alias("delay_seconds"),
        )
    )


def measure_downsampling_loss(geocoded_df: DataFrame, listing: DataFrame) -> DataFrame:
    """Compare, per state, the labels from all passes with those from only each collector's first pass of each hour."""
    bucketed_files = listing.withColumn(
        "hour", time_bucket_index(pass_stamp(col("file_name")), SECONDS_PER_HOUR)
    ).where("hour IS NOT NULL")
    hourly_files = bucketed_files.groupBy("collector_id", "hour").agg(
        F.min("file_name").alias("file_name")
    )
    # Pre-aggregate records to per-file peaks before joining to the listing.
    return (
        with_time_block(geocoded_df)
        .groupBy(*PEAK_KEY, *FILE_KEY)
        .agg(F.max("customers_out").alias("peak"))
        .join(hourly_files, FILE_KEY, "left")
        .groupBy(*PEAK_KEY)
        .agg(
            expr("max(peak) AS full"),
            expr("max(IF(hour IS NULL, NULL, peak)) AS thinned"),
        )
        .groupBy(*LABEL_KEY)
        .agg(F.sum("full").alias("full"), F.sum("thinned").alias("thinned"))
        .groupBy(state_fips_from_county("fips").alias("state_fp"))
        .agg(
            expr("count(*) AS n_labels"),
            expr("count(thinned) AS n_labels_hourly"),
            count_if(is_flagged(col("full"))).alias("n_flagged"),
            count_if(is_flagged(col("thinned"))).alias("n_flagged_hourly"),
            expr("try_divide(coalesce(sum(thinned), 0), sum(full)) AS customer_share"),
        )
    )


def find_outages_in_gaps(
    gaps: DataFrame, collector_counties: DataFrame, series: DataFrame
) -> DataFrame:
    """Aggregate the cleaned series' flagged hours that fall entirely within each gap, in the collector's counties.

    The range join is binned by day, so each hour is only compared with the few gaps that overlap
    its day.
    """
    gap_key = ["collector_id", "gap_start", "gap_end"]
    gap_days = gaps.select(
        *gap_key,
        explode(
            sequence(
                time_bucket_index("gap_start", SECONDS_PER_DAY),
                time_bucket_index("gap_end", SECONDS_PER_DAY),
            )
        ).alias("gap_day"),
    )
    flagged_hours = (
        series.where("outage_flag = 1")
        .join(
            collector_counties.withColumnRenamed("collector_id", "watcher_id"), "fips"
        )
        .withColumn("day", time_bucket_index("time_block", SECONDS_PER_DAY))
    )
    join_condition = f"""
        collector_id = watcher_id AND gap_day = day
        AND time_block >= gap_start AND unix_seconds(time_block) + {SECONDS_PER_HOUR} <= unix_seconds(gap_end)
    """
    return (
        gap_days.join(flagged_hours, expr(join_condition), "left")
        .groupBy(*gap_key)
        .agg(
            expr("count(fips) AS n_lost_hours"),
            expr("count(DISTINCT fips) AS n_counties"),
            expr("coalesce(sum(customers_out), 0) AS customer_hours"),
        )
    )
