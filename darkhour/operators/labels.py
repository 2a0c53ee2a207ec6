"""Build county-hour labels and their summary tables from records assigned to counties."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_format,
    expr,
    lead,
    lit,
    try_sum,
)

from darkhour.functions.numbers import outage_flag, total
from darkhour.functions.text import state_fips_from_county
from darkhour.functions.times import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    time_bucket_index,
    block_start,
    utc_date,
)
from darkhour.settings import BLOCK_MINUTES, CLIMATOLOGY_RATE, OUTAGE_THRESHOLD
from darkhour.sources.scratch import checkpoint_with_metrics

LABEL_KEY = ["fips", "time_block"]
PEAK_KEY = [*LABEL_KEY, "utility_id"]


def with_time_block(
    records: DataFrame, block_minutes: int = BLOCK_MINUTES
) -> DataFrame:
    """Add the start of the UTC block in which each record was observed."""
    return records.withColumn(
        "time_block", block_start("observed_at", block_minutes * SECONDS_PER_MINUTE)
    )


def utility_peaks(
    records: DataFrame, *extra_aggs: Column, apart_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Return each utility's maximum count per county and time block, also grouped by ``apart_by`` if given.

    A utility is polled several times per block and reports the same outage each time, so its counts
    must not be summed. Maxima can be re-aggregated, which lets late records be merged into stored peaks.
    """
    return records.groupBy(*PEAK_KEY, *apart_by).agg(
        F.max("customers_out").alias("customers_out"), *extra_aggs
    )


@dataclass(frozen=True)
class PlacementCounts:
    """Record counts by county assignment outcome. A record in overlapping counties counts once per county."""

    n_placed: int
    n_unreadable: int
    n_no_geometry: int
    n_outside: int


def compute_peaks_with_counts(
    classified: DataFrame,
    block_minutes: int = BLOCK_MINUTES,
    apart_by: Sequence[str] = (),
) -> tuple[DataFrame, PlacementCounts]:
    """Compute utility peaks from classified records, and count placed and excluded records in the same pass.

    A null observed_at marks an unreadable record. Excluded rows collapse into one group per utility.
    """
    is_readable = "observed_at IS NOT NULL"
    conditions = {
        "n_placed": "fips IS NOT NULL",
        "n_unreadable": "observed_at IS NULL",
        "n_no_geometry": f"{is_readable} AND placed_by = 'no_geometry'",
        "n_outside": f"{is_readable} AND placed_by = 'outside'",
    }
    keyed = with_time_block(classified, block_minutes).withColumns(
        {
            "fips": expr(f"IF({is_readable}, fips, NULL)"),
            "time_block": expr("IF(fips IS NULL, NULL, time_block)"),
        }
    )
    count_aggs = (
        expr(f"count_if({condition}) AS {name}")
        for name, condition in conditions.items()
    )
    peaks = utility_peaks(keyed, *count_aggs, apart_by=apart_by)
    peaks, counts = checkpoint_with_metrics(
        peaks, **{name: total(name) for name in conditions}
    )
    return peaks.where("fips IS NOT NULL").drop(*conditions), PlacementCounts(**counts)


def label_aggregates(
    peak_col: str, threshold: int = OUTAGE_THRESHOLD
) -> tuple[Column, Column]:
    """Return the ``customers_out`` and ``outage_flag`` aggregates over utility peaks; null if there are no peaks.

    If extreme counts overflow the sum, only that label gets a null count, and its flag is still computed.
    """
    customers = try_sum(peak_col)
    flag = outage_flag(
        coalesce(customers, F.sum(col(peak_col).cast("double"))), threshold
    )
    return customers.alias("customers_out"), flag.alias("outage_flag")


def labels_from_peaks(
    peaks: DataFrame, *extra_aggs: Column, threshold: int = OUTAGE_THRESHOLD
) -> DataFrame:
    """Sum utility peaks per county and time block and flag outages. Utilities have disjoint customers."""
    return peaks.groupBy(*LABEL_KEY).agg(
        *label_aggregates("customers_out", threshold), *extra_aggs
    )


def build_peak_labels(
    located: DataFrame,
    block_minutes: int = BLOCK_MINUTES,
    threshold: int = OUTAGE_THRESHOLD,
) -> DataFrame:
    """Build the label table, with one row per county and time block that has a record."""
    return labels_from_peaks(
        utility_peaks(with_time_block(located, block_minutes)), threshold=threshold
    )


def visit_totals(located: DataFrame, summable: str = "true") -> DataFrame:
    """Return the largest concurrent outage and the sum of those matching ``summable``, per poll and county."""
    return located.groupBy("fips", "collector_id", "utility_id", "observed_at").agg(
        expr(f"sum(IF({summable}, customers_out, NULL)) AS summed"),
        F.max("customers_out").alias("peak"),
    )


def build_summed_labels(located: DataFrame) -> DataFrame:
    """Build labels from each utility's largest per-poll total instead of its largest single outage."""
    return build_peak_labels(
        visit_totals(located).withColumnRenamed("summed", "customers_out")
    )


def labels_by_definition(located: DataFrame, summable: str = "true") -> DataFrame:
    """Return each county-hour's customer count under both label definitions, as ``peak`` and ``summed``."""
    definitions = ("peak", "summed")
    poll_totals = with_time_block(visit_totals(located, summable))
    per_utility = poll_totals.groupBy(*PEAK_KEY).agg(
        *(F.max(name).alias(name) for name in definitions)
    )
    return per_utility.groupBy(*LABEL_KEY).agg(
        *(F.sum(name).alias(name) for name in definitions)
    )


def peaks_with_first_seen(located: DataFrame) -> DataFrame:
    """Return hourly peaks with the time each was first observed and the number of records aggregated."""
    # Pack count and time into one number, so the aggregation buffer is fixed-width and needs no sort.
    micros_per_hour = SECONDS_PER_HOUR * 1_000_000
    sort_key = f"CAST(customers_out AS DECIMAL(20)) * {micros_per_hour} - pmod(unix_micros(observed_at), {micros_per_hour})"
    return utility_peaks(
        with_time_block(located),
        expr(f"max_by(observed_at, {sort_key}) AS peak_at"),
        expr("count(*) AS n_records"),
    )


def collector_peaks(located: DataFrame) -> DataFrame:
    """Return hourly peaks per collector, enough to derive both the labels and the collectors covering a county."""
    return utility_peaks(with_time_block(located), apart_by=["collector_id"])


def failover_labels(classified: DataFrame) -> DataFrame:
    """Build labels that fall back to ``standby`` records only for utility-hours with no primary record.

    Any primary record, even one without a county, shows that its utility was polled. Multiple standbys
    for the same hour collapse into one peak, so no outage is double-counted. Failover is applied to peaks,
    of which a utility-hour has at most two per county.
    """
    peaks = utility_peaks(with_time_block(classified), apart_by=["standby"])
    standby_only = bool_and("standby").over(
        Window.partitionBy("utility_id", "time_block")
    )
    selected = peaks.withColumn("unvisited", standby_only).where(
        "fips IS NOT NULL AND standby = unvisited"
    )
    return labels_from_peaks(selected, count_if("standby").alias("n_standby_utilities"))


def area_peaks(records: DataFrame) -> DataFrame:
    """Aggregate hourly peaks by county, falling back to area key, so only peaks are joined to the crosswalk."""
    return (
        with_time_block(records.where("fips IS NOT NULL OR area_key IS NOT NULL"))
        .groupBy(*PEAK_KEY, "area_key")
        .agg(
            F.max("customers_out").alias("customers_out"),
            count("area_key").alias("n_crosswalk_records"),
        )
    )


def unmatched_areas(peaks: DataFrame) -> DataFrame:
    """Return the area keys missing from the crosswalk, with their record counts and peak customers."""
    return (
        peaks.where("fips IS NULL")
        .groupBy("utility_id", "area_key")
        .agg(
            F.sum("n_crosswalk_records").alias("n_records"),
            F.max("customers_out").alias("peak_customers"),
        )
    )


def changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each label in ``after`` with its previous value and whether it was inserted, updated or unchanged."""
    change_kind = """
        CASE WHEN previous_customers_out IS NULL THEN 'inserted'
             WHEN previous_customers_out != customers_out THEN 'updated' ELSE 'unchanged' END
    """
    previous = before.selectExpr(*LABEL_KEY, "customers_out AS previous_customers_out")
    return after.join(previous, LABEL_KEY, "left").withColumn(
        "change_kind", expr(change_kind)
    )


def _find_missing_hours(labels: DataFrame) -> DataFrame:
    """Return the (fips, hour) pairs missing between each county's first and last label, in hours since the epoch."""
    next_hour = lead("hour").over(Window.partitionBy("fips").orderBy("hour"))
    # Split long gaps into weeks first, so no row holds an array of more than a week of hours.
    return (
        labels.select(
            "fips", time_bucket_index("time_block", SECONDS_PER_HOUR).alias("hour")
        )
        .withColumn("next_hour", next_hour)
        .where("next_hour > hour + 1")
        .selectExpr(
            "fips",
            "next_hour",
            "explode(sequence(hour + 1, next_hour - 1, 168)) AS week",
        )
        .selectExpr(
            "fips", "explode(sequence(week, least(week + 168, next_hour) - 1)) AS hour"
        )
    )


def densify(
    labels: DataFrame, county_collectors: DataFrame, passes: DataFrame
) -> DataFrame:
    """Fill in the missing hours between each county's first and last label.

    An hour without a label is 'quiet' if one of the county's collectors, listed in ``county_collectors``
    as (fips, collector_id), ran a pass during it, and 'unobserved' otherwise.
    """
    pass_hours = passes.select(
        "collector_id", time_bucket_index("pass_at", SECONDS_PER_HOUR).alias("hour")
    ).distinct()
    filled = (
        _find_missing_hours(labels)
        .join(county_collectors, "fips")
        .join(pass_hours.withColumn("zero", lit(0)), ["collector_id", "hour"], "left")
        .groupBy("fips", "hour")
        .agg(F.max("zero").alias("zero"))
        .selectExpr(
            "fips",
            f"timestamp_seconds(hour * {SECONDS_PER_HOUR}) AS time_block",
            "BIGINT(zero) AS customers_out",
            "zero AS outage_flag",
            "IF(zero IS NULL, 'unobserved', 'quiet') AS hour_state",
        )
    )
    return labels.withColumn("hour_state", lit("reported")).unionByName(filled)


def densify_by_polls(
    labels: DataFrame, county_utilities: DataFrame, poll_outcomes: DataFrame
) -> DataFrame:
    """Fill in the missing hours between each county's first and last label using its utilities' poll outcomes.

    An hour without a label is 'quiet' only if one of the ``county_utilities`` (fips, utility_id) responded and
    none failed all its polls, since a failed source may have an unreported outage.
    """
    response_counts = (
        with_time_block(poll_outcomes.where("outcome != 'skipped'"))
        .groupBy("utility_id", "time_block")
        .agg(expr("bool_or(outcome = 'ok') AS answered"))
        .join(county_utilities, "utility_id")
        .groupBy(*LABEL_KEY)
        .agg(
            expr("count_if(answered) AS n_answered"),
            expr("count_if(NOT answered) AS n_failed"),
        )
    )
    missing_hours = _find_missing_hours(labels).selectExpr(
        "fips", f"timestamp_seconds(hour * {SECONDS_PER_HOUR}) AS time_block"
    )
    is_quiet = "hour_state IS NULL AND n_answered > 0 AND n_failed = 0"
    return (
        labels.withColumn("hour_state", lit("reported"))
        .unionByName(missing_hours, allowMissingColumns=True)
        .join(response_counts, LABEL_KEY, "left")
        .selectExpr(
            *LABEL_KEY,
            f"IF({is_quiet}, 0, customers_out) AS customers_out",
            f"IF({is_quiet}, 0, outage_flag) AS outage_flag",
            f"IF({is_quiet}, 'quiet', coalesce(hour_state, 'unobserved')) AS hour_state",
            "coalesce(n_answered, 0) AS n_answered",
            "coalesce(n_failed, 0) AS n_failed",
        )
    )


def positive_rates(
    labels: DataFrame, climatology: float = CLIMATOLOGY_RATE
) -> DataFrame:
    """Compute the positive label rate and its ratio to climatology by state-month, state, month and overall."""
    county_months = labels.groupBy(
        "fips", date_format(utc_date("time_block"), "yyyy-MM").alias("label_month")
    ).agg(count("*").alias("n_labels"), F.sum("outage_flag").alias("n_positive"))
    return (
        county_months.withColumn("state_fp", state_fips_from_county("fips"))
        .cube("state_fp", "label_month")
        .agg(
            expr(
                "elt(INT(grouping_id()) + 1, 'state_month', 'state', 'month', 'all') AS scope"
            ),
            F.sum("n_labels").alias("n_labels"),
            F.sum("n_positive").alias("n_positive"),
            count_distinct("fips").alias("n_counties"),
        )
        .selectExpr(
            "scope",
            "coalesce(state_fp, 'ALL') AS state_fp",
            "coalesce(label_month, 'ALL') AS label_month",
            "n_labels",
            "n_positive",
            "n_counties",
            "n_positive / n_labels AS positive_rate",
            f"n_positive / n_labels / {climatology}D AS rate_ratio",
        )
    )


def county_coverage(labels: DataFrame, counties: DataFrame) -> DataFrame:
    """Return every county with its all-time peak. A null peak marks a county that was never observed."""
    peaks = labels.groupBy("fips").agg(
        expr("max(customers_out) AS peak_customers_out"),
        expr(
            "max_by(time_block, struct(customers_out, -unix_seconds(time_block))) AS peak_time_block"
        ),
        expr("count(*) AS n_hours"),
    )
    return (
        counties.select("fips", "state_postal", "county_name")
        .join(peaks, "fips", "left")
        .fillna(0, "n_hours")
    )
