"""Per-utility metrics: marginal outage coverage and customer-minutes of interruption."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    desc,
    explode,
    expr,
    floor,
    greatest,
    lead,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    unix_seconds,
)

from darkhour.functions.times import SECONDS_PER_DAY, SECONDS_PER_MINUTE, pass_stamp
from darkhour.operators.cadence import FILE_KEY
from darkhour.operators.greedy import greedy_cover
from darkhour.operators.labels import LABEL_KEY
from darkhour.operators.ordering import with_running_totals
from darkhour.operators.rows import skew_aware_join
from darkhour.sources.scratch import checkpoint_with_metrics, materialize_to_parquet

# A pass's values are carried forward until the next pass, for at most this long.
MAX_HOLD_MINUTES = 90


def marginal_coverage(peaks: DataFrame, series: DataFrame) -> DataFrame:
    """Rank utilities by marginal gain in a greedy set cover of the flagged county-hours of a clean series.

    A utility covers a county-hour if its peak there is positive. Utilities that add no coverage are omitted.
    """
    targets, metrics = checkpoint_with_metrics(
        series.where("outage_flag = 1").select(*LABEL_KEY), n_targets="count(*)"
    )
    matched = peaks.where("customers_out > 0").join(targets, LABEL_KEY, "semi")
    coverage = materialize_to_parquet(
        matched.select(
            col("utility_id").alias("set_id"), struct(*LABEL_KEY).alias("item")
        )
    )
    selected = (
        greedy_cover(coverage)
        .join(coverage.groupBy("set_id").count(), "set_id")
        .toDF("utility_id", "n_gained", "n_seen")
    )
    increments = {"pick_order": lit(1), "n_covered": col("n_gained")}
    return with_running_totals(
        selected, [desc("n_gained"), "utility_id"], increments
    ).select(
        "utility_id",
        "pick_order",
        "n_seen",
        "n_gained",
        "n_covered",
        try_divide("n_covered", lit(metrics["n_targets"])).alias("covered_share"),
    )


def compute_hold_durations(
    listing: DataFrame, max_minutes: int = MAX_HOLD_MINUTES
) -> DataFrame:
    """Return the ``seconds`` each pass is in effect per UTC date ``dt``, and its collector's daily ``observed_seconds``.

    Each pass is exploded to every date it could span, so the window that finds the next pass can be partitioned by date.
    """
    pass_times = listing.select(
        *FILE_KEY, unix_seconds(pass_stamp(col("file_name"))).alias("since")
    ).dropna()
    pass_times = materialize_to_parquet(pass_times.distinct())
    last_pass_times = pass_times.groupBy("collector_id").agg(
        F.max("since").alias("last")
    )
    expiry = col("since") + max_minutes * SECONDS_PER_MINUTE
    day = col("day")
    day_window = Window.partitionBy("collector_id", "day")
    end = least(
        lead("since").over(day_window.orderBy("since")),
        expiry,
        "last",
        (day + 1) * SECONDS_PER_DAY,
    )
    return (
        skew_aware_join(pass_times, last_pass_times, "collector_id")
        .withColumn(
            "day",
            explode(
                sequence(
                    floor(col("since") / SECONDS_PER_DAY),
                    floor(expiry / SECONDS_PER_DAY),
                )
            ),
        )
        .withColumn("seconds", end - greatest("since", day * SECONDS_PER_DAY))
        .where("seconds > 0")
        .select(
            *FILE_KEY,
            date_from_unix_date(day.cast("int")).alias("dt"),
            "seconds",
            F.sum("seconds").over(day_window).alias("observed_seconds"),
        )
    )


def interruption_minutes(
    snapshots: DataFrame, listing: DataFrame, entries: DataFrame
) -> DataFrame:
    """Compute customer-minutes without power per collector, utility and UTC date, in total and per customer served.

    A utility's ``level`` in a pass is the sum of its positive counts. Files that are not passes are ignored. If
    extreme counts make a level overflow BIGINT, only ``peak_customers`` is null.
    """
    total_out = F.sum(col("customers_out").cast("decimal(20)"))
    pass_totals = (
        snapshots.where("customers_out > 0")
        .groupBy(*FILE_KEY, "utility_id")
        .agg(total_out.alias("level"))
    )
    daily = (
        pass_totals.join(compute_hold_durations(listing), FILE_KEY)
        .groupBy("collector_id", "utility_id", "dt")
        .agg(
            expr(
                f"DOUBLE(sum(level * INT(seconds))) / {SECONDS_PER_MINUTE} AS customer_minutes"
            ),
            expr("try_cast(max(level) AS BIGINT) AS peak_customers"),
            expr(f"max(observed_seconds) / {SECONDS_PER_MINUTE} AS observed_minutes"),
        )
    )
    customers_served = entries.where("customers_served > 0").select(
        "utility_id", "customers_served"
    )
    per_customer = "customer_minutes / customers_served AS minutes_per_customer"
    return skew_aware_join(daily, customers_served, "utility_id", "left").selectExpr(
        *daily.columns, per_customer
    )
