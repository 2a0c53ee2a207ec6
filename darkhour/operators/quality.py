"""Data quality checks for maps that overstate outages through duplicate records or stale data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from darkhour.functions.text import null_if_empty
from darkhour.functions.times import SECONDS_PER_HOUR, seconds_between
from darkhour.operators.runs import find_equal_value_runs

VISIT_KEY = ["collector_id", "utility_id", "observed_at"]
FINGERPRINT_COLUMNS = ("raw_id", "customers_out", "latitude", "longitude", "area_name")


def count_duplicate_outages(records: DataFrame) -> DataFrame:
    """Count each utility's excess rows and customers caused by duplicate outage ids within a visit."""
    outages = records.groupBy(
        *VISIT_KEY, null_if_empty("raw_id").alias("outage_id")
    ).agg(
        expr("count(*) AS n"),
        expr("sum(customers_out) AS customers"),
        expr("min(customers_out) AS least"),
        expr("max(customers_out) AS kept"),
    )
    return outages.groupBy("utility_id").agg(
        expr("sum(n) AS n_records"),
        expr("sum(customers) AS customers_out"),
        expr("sum(IF(outage_id IS NULL, 0, n - 1)) AS n_surplus"),
        expr("sum(IF(outage_id IS NULL, 0, customers - kept)) AS customers_surplus"),
        expr("count_if(outage_id IS NOT NULL AND least < kept) AS n_conflicts"),
    )


def find_stale_runs(
    records: DataFrame,
    min_visits: int = 4,
    min_records: int = 3,
    min_seconds: int = 2 * SECONDS_PER_HOUR,
) -> DataFrame:
    """Find long runs of consecutive visits that returned identical rows.

    To avoid collecting its rows, each visit is fingerprinted by its row count and two independent sums of 64-bit
    row hashes. The sums are order-independent, sensitive to duplicates and partially aggregated before the shuffle.
    """
    # xxhash64 skips null arguments, so hash a null indicator for each column as well.
    hash_args = ", ".join(f"{name}, {name} IS NULL" for name in FINGERPRINT_COLUMNS)
    hash_sums = ", ".join(
        f"sum(CAST(xxhash64({seed}, {hash_args}) AS DECIMAL(28)))" for seed in (1, 2)
    )
    visits = records.groupBy(*VISIT_KEY).agg(
        expr(f"struct(count(*) AS n_records, {hash_sums}) AS picture")
    )
    runs = find_equal_value_runs(
        visits, ["collector_id", "utility_id"], "picture", ["observed_at"], min_visits
    ).selectExpr(
        "collector_id",
        "utility_id",
        "first.observed_at AS first_at",
        "last.observed_at AS last_at",
        "n_events AS n_visits",
        "picture.n_records",
    )
    meets_min_duration = seconds_between("first_at", "last_at") >= min_seconds
    return runs.where(f"n_visits >= {min_visits} AND n_records >= {min_records}").where(
        meets_min_duration
    )
