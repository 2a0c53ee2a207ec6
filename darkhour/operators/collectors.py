"""Check whether collectors that poll the same utility in the same hour report the same outages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, try_sum

from darkhour.operators.labels import with_time_block
from darkhour.operators.rows import first_per_key, skew_aware_join
from darkhour.sources.scratch import checkpoint

_UTILITY_HOUR_KEY = ["utility_id", "time_block"]
_COLLECTOR_HOUR_KEY = [*_UTILITY_HOUR_KEY, "collector_id"]


def compare_collectors(records: DataFrame) -> DataFrame:
    """Compare each collector's visits, customers and outages with a baseline collector per utility-hour.

    The baseline is the collector with the lowest ID. Using a single baseline keeps the cost linear rather than
    quadratic in the number of collectors. Visits and outages are aggregated in one scan of the records.
    """
    visit_key = [*_COLLECTOR_HOUR_KEY, "observed_at"]
    outage_key = [*_COLLECTOR_HOUR_KEY, "raw_id"]
    totals = checkpoint(
        with_time_block(records)
        .groupingSets([visit_key, outage_key], *visit_key, "raw_id")
        .agg(
            try_sum("customers_out").alias("total"),
            F.max("customers_out").alias("peak"),
        )
    )
    collector_stats = totals.groupBy(*_COLLECTOR_HOUR_KEY).agg(
        expr("count(observed_at) AS n_visits"),
        expr("max(IF(observed_at IS NULL, NULL, total)) AS customers"),
        expr("count_if(raw_id != '') AS n_outages"),
    )
    baseline = checkpoint(
        first_per_key(collector_stats, _UTILITY_HOUR_KEY, "collector_id").toDF(
            *_UTILITY_HOUR_KEY, "collector_a", "n_visits_a", "customers_a", "n_a"
        )
    )

    outages = skew_aware_join(
        totals.where("raw_id != ''"),
        baseline.select(*_UTILITY_HOUR_KEY, "collector_a"),
        _UTILITY_HOUR_KEY,
    )
    baseline_outages = outages.where("collector_id = collector_a").selectExpr(
        *_UTILITY_HOUR_KEY, "raw_id", "peak AS peak_a"
    )
    shared_counts = (
        outages.where("collector_id != collector_a")
        .join(baseline_outages, [*_UTILITY_HOUR_KEY, "raw_id"])
        .groupBy(*_COLLECTOR_HOUR_KEY)
        .agg(
            expr("count(*) AS n_shared"),
            expr("count_if(peak != peak_a) AS n_conflicts"),
        )
    )
    return (
        collector_stats.join(shared_counts, _COLLECTOR_HOUR_KEY, "left")
        .fillna(0, ["n_shared", "n_conflicts"])
        .join(baseline, _UTILITY_HOUR_KEY)
        .where("collector_id != collector_a")
        .selectExpr(
            *_UTILITY_HOUR_KEY,
            "collector_a",
            "collector_id AS collector_b",
            "n_visits_a",
            "n_visits AS n_visits_b",
            "customers_a",
            "customers AS customers_b",
            "n_shared",
            "n_a - n_shared AS n_only_a",
            "n_outages - n_shared AS n_only_b",
            "n_conflicts",
            "try_divide(n_shared, n_a + n_outages - n_shared) AS overlap",
        )
    )
