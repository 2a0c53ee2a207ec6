"""Version history (SCD Type 2) of registry entries, for point-in-time coverage queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from darkhour.operators.records import parse_utc_timestamp
from darkhour.operators.registry import (
    ENTRY_COLUMNS,
    build_version_history,
    edits_to_versions,
    initial_versions,
)
from darkhour.operators.rows import first_per_key, skew_aware_join
from darkhour.settings import KEY_BUCKETS
from darkhour.sources import schemas
from darkhour.sources.partitioned_table import PartitionedTable

_HISTORY_SCHEMA = f"{schemas.REGISTRY}, version_no BIGINT, edit_id BIGINT, valid_from TIMESTAMP, valid_to TIMESTAMP"


class RegistryHistory:
    """Maintains the history and current registry tables. The bucket count can't change once they are created."""

    def __init__(self, spark: SparkSession, folder: str, n_buckets: int = KEY_BUCKETS):
        self.history = PartitionedTable(
            spark, f"{folder}/history", _HISTORY_SCHEMA, "bucket INT"
        )
        self.current = PartitionedTable(
            spark, f"{folder}/registry", schemas.REGISTRY, "bucket INT"
        )
        self.bucket = self.history.bucket_of("utility_id", n_buckets)

    def start_from(self, registry: DataFrame) -> None:
        """Seed the history with each utility's entry as its first version. This is idempotent."""
        self._merge("start", initial_versions(registry))

    def __call__(self, edits: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch of edits, ordering late edits by event time and deduplicating redelivered ones."""
        self._merge(batch_id, edits_to_versions(edits))

    def _merge(self, step: int | str, versions: DataFrame) -> None:
        versions, buckets = self.history.touched_by(
            versions.withColumn("bucket", self.bucket)
        )

        def merge_with_existing() -> DataFrame:
            """Rebuild the history of edited utilities, leaving the other utilities in their buckets unchanged."""
            existing = self.history.read(buckets)
            edited_ids = versions.select("utility_id").distinct()
            affected = skew_aware_join(existing, edited_ids, "utility_id", "semi").drop(
                "version_no", "valid_to"
            )
            rebuilt = build_version_history(
                first_per_key(
                    versions.unionByName(affected),
                    ["utility_id", "edit_id"],
                    "entry_id",
                )
            )
            return rebuilt.unionByName(
                skew_aware_join(existing, edited_ids, "utility_id", "anti")
            )

        def update_current(history: DataFrame) -> None:
            self.current.replace(
                history.where("valid_to IS NULL").select(
                    "entry_id", *ENTRY_COLUMNS, "bucket"
                )
            )

        self.history.merge(step, merge_with_existing, derive=update_current)

    def read(self) -> DataFrame:
        """Return all versions with all entry columns."""
        return self.history.read().drop("bucket")

    def as_of(self, timestamp: datetime | str) -> DataFrame:
        """Return the registry as of the given timestamp."""
        ts = lit(parse_utc_timestamp(timestamp))
        is_valid = coalesce(col("valid_from") <= ts, lit(True)) & coalesce(
            col("valid_to") > ts, lit(True)
        )
        return self.read().where(is_valid).select("entry_id", *ENTRY_COLUMNS)
