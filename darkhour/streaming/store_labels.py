"""Labels maintained from a snapshot store's change feed, so retractions can lower or delete a label."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from darkhour.concurrency import run_concurrently
from darkhour.operators import labels, placement
from darkhour.operators.labels import LABEL_KEY, PEAK_KEY
from darkhour.operators.spatial import CountyIndex
from darkhour.settings import LOADS_PER_DAY
from darkhour.sources import files, schemas
from darkhour.sources.partitioned_table import PartitionedTable, SummaryTable
from darkhour.sources.scratch import checkpoint_with_metrics
from darkhour.sources.snapshot_store import SnapshotStore
from darkhour.sources.state_table import StateTable
from darkhour.streaming.labels import with_date_partition

_SIZE_KEY = [*PEAK_KEY, "unplaced_as", "customers_out"]
_COUNTERS = ("n_records", "n_added", "n_retracted")
_IS_CHANGED = "n_added + n_retracted > 0"
_SIZES_SCHEMA = """
    fips STRING, time_block TIMESTAMP, utility_id STRING, unplaced_as STRING, customers_out BIGINT,
    n_records BIGINT, n_added BIGINT, n_retracted BIGINT
"""
_CHANGES_SCHEMA = """
    fips STRING, time_block TIMESTAMP, n_added BIGINT, n_retracted BIGINT, customers_out BIGINT, outage_flag INT,
    previous_customers_out BIGINT, previous_flag INT
"""


class StoreLabels:
    """Maintains ``labels_by_date``, ``label_changes`` and ``unplaced``, which counts records without a county.

    A max aggregate doesn't support retraction, so ``sizes`` stores record counts per outage size, utility and
    county-hour. The next largest value can then be derived from the feed without rescanning the store's history.
    A retraction must map to the same county as the original record, so new boundaries need a new directory.
    """

    def __init__(self, store: SnapshotStore, base_dir: str, county_index: CountyIndex):
        self.store = store
        self.index = county_index
        spark = store.spark
        self.sizes = StateTable(spark, f"{base_dir}/sizes", _SIZES_SCHEMA)
        self.labels = PartitionedTable(
            spark, f"{base_dir}/labels_by_date", f"{schemas.LABELS}, n_records BIGINT"
        )
        self.changes = PartitionedTable(
            spark, f"{base_dir}/label_changes", _CHANGES_SCHEMA, "load BIGINT"
        )
        self.unplaced = SummaryTable(
            spark,
            f"{base_dir}/unplaced",
            "time_block TIMESTAMP, placed_by STRING, n_records BIGINT",
        )

    def catch_up(self, loads_per_step: int = LOADS_PER_DAY) -> int:
        """Apply each pending load exactly once and return the last applied load number.

        Each step rewrites only the dates whose records changed, and writes ``label_changes`` under its last load.
        """
        self.sizes.finish(self._publish)
        loads = self.pending()
        for offset in range(0, len(loads), loads_per_step):
            self._apply(loads[offset : offset + loads_per_step])
        return self._applied()

    def pending(self) -> range:
        """Return the store's loads that have not been applied yet."""
        return range(self._applied() + 1, self.store.last_load() + 1)

    def read(self) -> DataFrame:
        """Return the current labels with their record counts."""
        return self.labels.read().drop("dt")

    def _applied(self) -> int:
        return int(self.sizes.last_step() or 0)

    def _apply(self, loads: range) -> None:
        change_feed = labels.with_time_block(
            placement.classify(self.store.changes(loads), self.index)
        ).selectExpr(
            "*",
            "IF(fips IS NULL, placed_by, NULL) AS unplaced_as",
            "copies AS n_records",
            "greatest(copies, 0) AS n_added",
            "greatest(-copies, 0) AS n_retracted",
        )
        deltas, dates = self.sizes.touched_by(_sum_counters(change_feed))

        def build_sizes() -> DataFrame:
            # Zero-count sizes are retained for one step so that the previous label can be derived.
            existing_sizes = self.sizes.read(dates).where("n_records > 0")
            return _sum_counters(
                deltas.unionByName(
                    existing_sizes.withColumns(dict.fromkeys(_COUNTERS[1:], lit(0)))
                )
            )

        self.sizes.merge(loads[-1], build_sizes, derive=self._publish)

    def _publish(self, sizes: DataFrame) -> None:
        """Write the three output tables. They depend only on the committed sizes, so retries are idempotent."""
        sum_exprs = [F.sum(name).alias(name) for name in _COUNTERS]
        peaks = sizes.groupBy(*PEAK_KEY, "unplaced_as", "dt").agg(
            expr("max(IF(n_records > 0, customers_out, NULL)) AS peak"),
            expr(
                "max(IF(n_records - n_added + n_retracted > 0, customers_out, NULL)) AS previous_peak"
            ),
            *sum_exprs,
        )
        previous_customers_out, previous_flag = labels.label_aggregates("previous_peak")
        county_hours = peaks.groupBy(*LABEL_KEY, "unplaced_as", "dt").agg(
            *labels.label_aggregates("peak"),
            previous_customers_out.alias("previous_customers_out"),
            previous_flag.alias("previous_flag"),
            *sum_exprs,
        )
        is_placed = "fips IS NOT NULL"
        is_unplaced = "fips IS NULL"
        county_hours, metrics = checkpoint_with_metrics(
            county_hours.withColumnRenamed("unplaced_as", "placed_by"),
            changed_labels=_changed_dates_expr(is_placed),
            vacated_labels=_emptied_dates_expr(is_placed),
            changed_unplaced=_changed_dates_expr(is_unplaced),
            vacated_unplaced=_emptied_dates_expr(is_unplaced),
        )
        county_hours = county_hours.withColumn("load", lit(self._applied()))

        def filter_hours(predicate: str, dates: list[str]) -> DataFrame:
            date_literals = ", ".join(f"DATE '{day}'" for day in dates)
            return county_hours.where(
                f"{predicate} AND n_records > 0 AND dt IN ({date_literals})"
                if dates
                else "false"
            )

        def overwrite_partitions(
            table: PartitionedTable, df: DataFrame, emptied_partitions: list
        ) -> None:
            table.replace(
                df.select(*files.empty_table(table.spark, table.schema).columns)
            )
            table.clear(emptied_partitions)

        run_concurrently(
            self.store.spark,
            lambda: overwrite_partitions(
                self.labels,
                filter_hours(is_placed, metrics["changed_labels"]),
                metrics["vacated_labels"],
            ),
            lambda: overwrite_partitions(
                self.unplaced,
                filter_hours(is_unplaced, metrics["changed_unplaced"]),
                metrics["vacated_unplaced"],
            ),
            lambda: overwrite_partitions(
                self.changes, county_hours.where(f"{is_placed} AND {_IS_CHANGED}"), []
            ),
        )


def _changed_dates_expr(predicate: str) -> str:
    """Build a SQL aggregate collecting the dates, as strings, on which a matching hour gained or lost a record."""
    return f"collect_set(IF({predicate} AND {_IS_CHANGED}, STRING(dt), NULL))"


def _emptied_dates_expr(predicate: str) -> str:
    """Build a SQL aggregate collecting the dates whose matching hours have no records left."""
    return f"array_except(collect_set(IF({predicate}, dt, NULL)), collect_set(IF({predicate} AND n_records > 0, dt, NULL)))"


def _sum_counters(sizes: DataFrame) -> DataFrame:
    return with_date_partition(
        sizes.groupBy(*_SIZE_KEY).agg(*(F.sum(name).alias(name) for name in _COUNTERS))
    )
