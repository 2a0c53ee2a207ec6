"""Timeout alerts raised when a collector misses its deadline, without waiting for its next pass."""

import json
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, unix_micros

from darkhour.errors import InputError
from darkhour.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    pass_stamp,
    utc_date,
)
from darkhour.operators import silences
from darkhour.settings import GAP_TOLERANCE, KEY_BUCKETS, PASS_INTERVAL_MINUTES
from darkhour.sources import files
from darkhour.sources.partitioned_table import PartitionedTable
from darkhour.sources.scratch import checkpoint, checkpoint_with_metrics
from darkhour.sources.state_table import StateTable

_PASSES_SCHEMA = "collector_id BIGINT, pass_at TIMESTAMP, landed_at TIMESTAMP"
_ALERTS_SCHEMA = "collector_id BIGINT, last_pass TIMESTAMP, raised_at TIMESTAMP, closed_at TIMESTAMP, alert_state STRING"


class Watchdog:
    """Maintains the alert history in ``alerts`` and writes each batch's new or changed alerts to ``notices``.

    The clock is the latest landing time of any pass, unless ``advance`` has moved it further. Each bucket of
    collectors has a timer set to its earliest pending deadline. A batch evaluates only the buckets of its own
    collectors and those with an expired timer. Spark's built-in timeouts would need a watermark, which would drop
    the late files that withdraw an alert.

    Files processed out of landing order can show that an alert should never have been raised. It is then deleted
    from ``alerts``, and its notice has the state 'void'.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        interval_minutes: int = PASS_INTERVAL_MINUTES,
        tolerance: float = GAP_TOLERANCE,
        n_buckets: int = KEY_BUCKETS,
    ):
        self.spark, self.folder = spark, base_dir
        self.patience = round(
            interval_minutes * SECONDS_PER_MINUTE * MICROS_PER_SECOND * (1 + tolerance)
        )
        self.passes = StateTable(spark, f"{base_dir}/passes", _PASSES_SCHEMA)
        self.days = StateTable(
            spark, f"{base_dir}/days", silences.DAILY_SUMMARY_SCHEMA, "bucket INT"
        )
        self.alerts = PartitionedTable(
            spark, f"{base_dir}/alerts", _ALERTS_SCHEMA, "bucket INT"
        )
        self.bucket = self.days.bucket_of("collector_id", n_buckets)
        if self._progress()["patience"] != self.patience:
            raise InputError(
                f"The alerts in {base_dir} are for another interval or tolerance. Use a new folder."
            )

    def __call__(self, listing: DataFrame, batch_id: int) -> None:
        """Ingest a batch of file listings, advance the clock, and update the alerts affected by either."""
        progress = self._settled_progress()
        if progress["batch"] == batch_id:
            return
        parsed_listing = listing.select(
            "collector_id", pass_stamp(col("file_name")).alias("pass_at"), "landed_at"
        ).dropna()
        passes, metrics = checkpoint_with_metrics(
            parsed_listing.withColumn("dt", utc_date("pass_at")),
            dates="collect_set(dt)",
            buckets=collect_set(self.bucket),
            clock="max(unix_micros(landed_at))",
        )
        if not metrics["dates"]:
            return
        self._remember(passes, metrics["dates"], metrics["buckets"], batch_id)
        clock_micros = (
            metrics["clock"]
            if progress["clock"] is None
            else max(metrics["clock"], progress["clock"])
        )
        notice_batch_id = max(batch_id, progress["next_notices"])
        self._settle(
            progress
            | {
                "batch": batch_id,
                "clock": clock_micros,
                "next_notices": notice_batch_id,
            },
            metrics["buckets"],
        )

    def advance(self, now: datetime) -> None:
        """Raise the alerts due at ``now``. All files that landed by then must already have been ingested.

        The notices are written as a separate batch. No table is read or written unless a timer has expired.
        """
        progress = self._settled_progress() | {
            "clock": round(now.timestamp() * MICROS_PER_SECOND)
        }
        if _get_expired_buckets(progress):
            # Commit the clock first so that a restart produces the same notices for the same alerts.
            self._commit(progress)
            self._settle(progress)

    def read(self) -> DataFrame:
        """Return all alerts: 'open', 'withdrawn' (files were only late) or 'resumed' (passes started again)."""
        return self.alerts.read().drop("bucket")

    def _remember(
        self, passes: DataFrame, dates: list, buckets: list, batch_id: int
    ) -> None:
        def merge_passes() -> DataFrame:
            combined = passes.unionByName(self.passes.read(dates))
            return combined.groupBy("collector_id", "pass_at", "dt").agg(
                F.min("landed_at").alias("landed_at")
            )

        def merge_daily_summaries() -> DataFrame:
            recomputed = silences.summarize_days(
                self.passes.read(dates).where(self.bucket.isin(buckets)), self.patience
            )
            unchanged = self.days.read(buckets).where(~col("dt").isin(dates))
            return unchanged.unionByName(recomputed.withColumn("bucket", self.bucket))

        self.passes.merge(batch_id, merge_passes)
        self.days.merge(batch_id, merge_daily_summaries)

    def _settled_progress(self) -> dict:
        """Return the committed progress, first completing any interrupted ``advance``."""
        progress = self._progress()
        return self._settle(progress) if _get_expired_buckets(progress) else progress

    def _settle(self, progress: dict, changed_buckets: Iterable[int] = ()) -> dict:
        affected_buckets = {*changed_buckets, *_get_expired_buckets(progress)}
        notice_batch_id = progress["next_notices"]
        timers = [
            timer for timer in progress["timers"] if timer[0] not in affected_buckets
        ]
        timers += self._review(affected_buckets, progress["clock"], notice_batch_id)
        return self._commit(
            progress | {"timers": timers, "next_notices": notice_batch_id + 1}
        )

    def _review(self, buckets: set, clock_micros: int, notice_batch_id: int) -> list:
        """Rewrite the alerts in ``buckets`` and return (bucket, next deadline) for those with a pending deadline."""
        candidates = silences.build_timeout_alerts(
            self.days.read(buckets), self.patience
        ).withColumn("bucket", self.bucket)
        candidates = checkpoint(candidates)
        deadline = unix_micros("deadline")
        alerts = candidates.where(deadline < clock_micros).drop("deadline")
        # Write notices first and only once: after the alerts are overwritten, a retry can't recompute the diff.
        notices_path = f"{self.folder}/notices/batch={notice_batch_id}"
        if not files.exists(self.spark, f"{notices_path}/_complete"):
            files.overwrite(
                _diff_alerts(self.alerts.read(buckets), alerts).drop("bucket"),
                notices_path,
            )
            files.touch(self.spark, f"{notices_path}/_complete")
        self.alerts.replace(alerts)
        self.alerts.clear_vacated(
            set(map(str, buckets)) & set(self.alerts.partitions()), alerts
        )
        return (
            candidates.where(deadline >= clock_micros)
            .groupBy("bucket")
            .agg(F.min(deadline))
            .collect()
        )

    def _progress(self) -> dict:
        if commit_id := files.last_commit(self.spark, self.folder):
            progress = json.loads(
                files.read_commit_metadata(self.spark, self.folder, commit_id)
            )
            return {"next_notices": progress["batch"] + 1} | progress
        return {
            "patience": self.patience,
            "batch": None,
            "clock": None,
            "timers": [],
            "next_notices": 0,
        }

    def _commit(self, progress: dict) -> dict:
        files.commit(
            self.spark,
            self.folder,
            files.last_commit(self.spark, self.folder) + 1,
            json.dumps(progress),
        )
        return progress


def _get_expired_buckets(progress: dict) -> set[int]:
    return {
        bucket
        for bucket, deadline in progress["timers"]
        if deadline < progress["clock"]
    }


def _diff_alerts(before: DataFrame, after: DataFrame) -> DataFrame:
    voided_alerts = before.join(
        after, ["collector_id", "last_pass"], "anti"
    ).withColumn("alert_state", lit("void"))
    return after.subtract(before).unionByName(voided_alerts)
