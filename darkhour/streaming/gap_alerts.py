"""Alerts for missed collection passes, retracted when a late-arriving file fills the gap."""

from pyspark.sql import DataFrame, SparkSession

from darkhour.operators import cadence
from darkhour.settings import KEY_BUCKETS, PASS_INTERVAL_MINUTES
from darkhour.sources.partitioned_table import PartitionedTable
from darkhour.sources.scratch import checkpoint
from darkhour.sources.state_table import StateTable

_PASS_SPANS_SCHEMA = "collector_id BIGINT, interval_minutes INT, first_at TIMESTAMP, last_at TIMESTAMP, n_passes BIGINT"
_ALERTS_SCHEMA = "collector_id BIGINT, gap_start TIMESTAMP, gap_end TIMESTAMP, gap_seconds BIGINT, n_missed BIGINT"


class GapAlerts:
    """Tracks each collector's contiguous spans of passes (``stretches``) and the gaps between them (``alerts``).

    A span is one row regardless of its pass count, and a batch only rewrites the buckets of its collectors.
    """

    def __init__(self, spark: SparkSession, folder: str, n_buckets: int = KEY_BUCKETS):
        self.stretches = StateTable(
            spark, f"{folder}/stretches", _PASS_SPANS_SCHEMA, "bucket INT"
        )
        self.alerts = PartitionedTable(
            spark, f"{folder}/alerts", _ALERTS_SCHEMA, "bucket INT"
        )
        self.bucket = self.stretches.bucket_of("collector_id", n_buckets)

    def __call__(self, listing: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch of the file listing, which may create, extend or combine spans."""
        new_spans = cadence.passes_to_spans(
            cadence.passes(listing), [PASS_INTERVAL_MINUTES]
        )
        new_spans, buckets = self.stretches.touched_by(
            new_spans.withColumn("bucket", self.bucket)
        )

        def merge_with_existing() -> DataFrame:
            return cadence.merge_contiguous_spans(
                new_spans.unionByName(self.stretches.read(buckets))
            ).withColumn("bucket", self.bucket)

        def update_alerts(spans: DataFrame) -> None:
            alerts = checkpoint(
                cadence.find_gaps_between_spans(spans).withColumn("bucket", self.bucket)
            )
            self.alerts.replace(alerts)
            self.alerts.clear_vacated(buckets, alerts)

        self.stretches.merge(batch_id, merge_with_existing, derive=update_alerts)

    def read(self) -> DataFrame:
        """Return the active alerts."""
        return self.alerts.read().drop("bucket")
