"""A live status board showing each utility's latest report."""

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, desc, lit, try_sum

from darkhour.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    is_on_dates,
    micros_between,
    utc_date,
)
from darkhour.operators.quality import VISIT_KEY
from darkhour.operators.records import filter_valid_timestamps
from darkhour.operators.rows import first_per_key
from darkhour.settings import KEY_BUCKETS
from darkhour.sources.partitioned_table import PartitionedTable
from darkhour.sources.scratch import checkpoint_with_metrics
from darkhour.sources.state_table import StateTable
from darkhour.streaming.labels import Restatement

_VISIT_SCHEMA = "utility_id STRING, observed_at TIMESTAMP, collector_id BIGINT, n_records BIGINT, customers_out BIGINT"


class StatusBoard:
    """Maintains the ``board`` table, with one row per utility. The bucket count is fixed for the life of the table.

    A restatement may retract the current visit, so ``last_visits`` stores the latest visit per utility and date.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        max_lag_minutes: int = 90,
        n_buckets: int = KEY_BUCKETS,
    ):
        self.table = PartitionedTable(
            spark, f"{base_dir}/board", _VISIT_SCHEMA, "bucket INT"
        )
        self.last_visits = StateTable(spark, f"{base_dir}/last_visits", _VISIT_SCHEMA)
        self.silent_micros = max_lag_minutes * SECONDS_PER_MINUTE * MICROS_PER_SECOND
        self.bucket = self.table.bucket_of("utility_id", n_buckets)

    def __call__(self, batch: Restatement, batch_id: int) -> None:
        """Merge a batch of raw snapshot rows. Rows for the current visit add to it; older visits don't replace it.

        If a restatement removes that visit, fall back to the previous one, or delete the utility if there is none.
        """
        # Rows in a visit share a timestamp, so aggregate first to parse it only once per visit.
        raw_visits = _sum_by_visit(batch.rows.withColumn("n_records", lit(1)))
        visits = _with_date_column(filter_valid_timestamps(raw_visits, strict=True))
        visits, metrics = checkpoint_with_metrics(
            visits, dates="collect_set(dt)", buckets=collect_set(self.bucket)
        )
        appended_dates = set(metrics["dates"]).difference(batch.whole_dates)
        self.last_visits.merge(
            batch_id,
            lambda: _get_latest_visits(
                _with_date_column(
                    _sum_by_visit(
                        visits.unionByName(self.last_visits.read(appended_dates))
                    )
                ),
                "dt",
            ),
            replaced=batch.whole_dates,
        )
        restated_buckets, needs_history = self._revised_by(batch.whole_dates)
        buckets = [*{*metrics["buckets"], *restated_buckets}]

        def build_board() -> DataFrame:
            candidates = self.last_visits.read(
                None if needs_history else metrics["dates"]
            ).drop("dt")
            candidates = candidates.withColumn("bucket", self.bucket).where(
                col("bucket").isin(buckets)
            )
            existing_visits = self.table.read(buckets).where(
                ~is_on_dates("observed_at", batch.whole_dates)
            )
            return _get_latest_visits(candidates.unionByName(existing_visits))

        self.table.merge(
            batch_id,
            build_board,
            derive=partial(self.table.clear_vacated, restated_buckets),
        )

    def _revised_by(self, restated_dates: Collection[date]) -> tuple[list[int], bool]:
        """Return the buckets with a restated current visit, and whether any such utility has no visit left that day."""
        if not restated_dates:
            return [], False
        current_visits = _with_date_column(
            self.table.read().where(is_on_dates("observed_at", restated_dates))
        )
        remaining_visits = self.last_visits.read(restated_dates).selectExpr(
            "utility_id", "dt", "true AS remains"
        )
        joined = current_visits.join(remaining_visits, ["utility_id", "dt"], "left")
        return tuple(
            joined.selectExpr(
                "collect_set(bucket)", "count_if(remains IS NULL) > 0"
            ).first()
        )

    def read(self) -> DataFrame:
        """Return the board, flagging as ``silent`` the utilities that lag the latest visit by more than the limit."""
        board = self.table.read().drop("bucket")
        max_observed_at = board.select(F.max("observed_at")).scalar()
        return board.withColumn(
            "silent",
            micros_between("observed_at", max_observed_at) > self.silent_micros,
        )


def _sum_by_visit(df: DataFrame) -> DataFrame:
    return df.groupBy(*VISIT_KEY).agg(
        *(try_sum(name).alias(name) for name in ("n_records", "customers_out"))
    )


def _with_date_column(visits: DataFrame) -> DataFrame:
    return visits.withColumn("dt", utc_date("observed_at"))


def _get_latest_visits(visits: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest visit per utility and ``extra_keys``. The newer version of a visit has more records."""
    return first_per_key(
        visits,
        ["utility_id", *extra_keys],
        *map(desc, ("observed_at", "collector_id", "n_records")),
    )
