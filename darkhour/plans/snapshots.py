"""Raw snapshot ingestion and data quality checks."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from darkhour.functions.times import utc_date
from darkhour.operators import collectors, quality, records, sightings, sketches
from darkhour.plans.inputs import Inputs
from darkhour.sources import files, schemas
from darkhour.sources.scratch import measured, run_folder
from darkhour.sources.snapshots import (
    read_snapshots,
    revises_records,
    snapshot_data_files,
)

log = logging.getLogger(__name__)


def load_snapshots(spark: SparkSession, snapshots_path: str, output: str) -> DataFrame:
    """Load raw snapshots into a single table with parsed timestamps, partitioned by UTC date.

    A single write sends valid rows to ``records/state=loaded``. Rows whose timestamp is not in the collector
    format go to ``records/state=quarantined``, with the raw value in ``unreadable_time``. Reruns read only new
    files, unless a previously loaded file has changed or a store has revised a poll, which triggers a full refresh.
    """
    path = f"{output}/records"
    manifest_path = f"{output}/loaded_files"
    # After an interrupted run, the next run reuses the load ID and overwrites that load's partitions.
    load_id = files.last_commit(spark, manifest_path) + 1
    source_files = snapshot_data_files(spark, snapshots_path)
    loaded_files = files.read_or_empty(
        spark, manifest_path, "path STRING, modified_at TIMESTAMP, load INT"
    ).where(f"load < {load_id}")
    pending_files = source_files.join(loaded_files, source_files.columns, "anti")
    full_refresh = (
        load_id == 1
        or not pending_files.join(loaded_files, "path").isEmpty()
        or revises_records(spark, snapshots_path, pending_files)
    )
    files_to_load = files.store_table(
        source_files if full_refresh else pending_files,
        f"{manifest_path}/load={load_id}",
    )
    if paths := [row.path for row in files_to_load.collect()]:
        df = _with_load_state(
            read_snapshots(spark, snapshots_path, only=paths)
        ).withColumn("load", lit(load_id))
        # Rebalance so that low-volume days produce one file and skewed storm days are split across tasks.
        df, metrics = measured(
            df.hint("rebalance", "dt"),
            loaded="count(dt)",
            quarantined="count_if(dt IS NULL)",
        )
        writer = df.write.mode("overwrite").option(
            "partitionOverwriteMode", "static" if full_refresh else "dynamic"
        )
        writer.parquet(path, partitionBy=["state", "dt", "load"])
        files.commit(spark, manifest_path, load_id)
        log.info("Rows written to %s: %s", path, metrics.get)
    return files.read_or_empty(
        spark, f"{path}/state=loaded", schemas.LOADED_RECORDS
    ).drop("load")


def _with_load_state(snapshots: DataFrame) -> DataFrame:
    parsed = records.with_parsed_timestamp(
        snapshots.selectExpr("*", "observed_at AS text"), strict=True
    )
    return parsed.withColumn("dt", utc_date("observed_at")).selectExpr(
        "* EXCEPT (text)",
        "IF(dt IS NULL, text, NULL) AS unreadable_time",
        "IF(dt IS NULL, 'quarantined', 'loaded') AS state",
    )


def match_sightings(
    spark: SparkSession,
    snapshots_path: str,
    standby_path: str,
    output: str,
    max_distance: float = sightings.MAX_DISTANCE,
    max_minutes: float = sightings.MAX_MINUTES,
) -> DataFrame:
    """Write ``sightings`` from the main and standby collectors, deduplicating outages observed by both."""
    snapshot_dfs = (
        read_snapshots(spark, path) for path in (standby_path, snapshots_path)
    )
    standby, main = (
        records.filter_valid_timestamps(df, strict=True) for df in snapshot_dfs
    )
    merged = sightings.merge_sightings(standby, main, max_distance, max_minutes)
    return files.store_table(merged, f"{output}/sightings", "seen_by")


def outage_sighting_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each standby sighting to the main collectors' sighting of the same outage by location and time."""
    paths = map(Inputs(spark, data_dir).path, ("outage_records", "standby_records"))
    return (
        match_sightings(spark, *paths, run_folder(spark, "sightings"))
        .where("seen_by != 'main'")
        .drop("seen_by")
    )


def snapshot_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the date-partitioned records table and return all records with a valid timestamp."""
    return load_snapshots(
        spark,
        Inputs(spark, data_dir).path("outage_records"),
        run_folder(spark, "records"),
    )


def snapshot_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and customer counts per snapshot and utility, as a sanity check after a collection pass."""
    return records.summarize_snapshots(Inputs(spark, data_dir).snapshots())


def double_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often a single visit contains duplicate outages, per utility."""
    return quality.count_duplicate_outages(Inputs(spark, data_dir).records(strict=True))


def frozen_feed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which an outage map served the same stale data for hours."""
    return quality.find_stale_runs(Inputs(spark, data_dir).records(strict=True))


def collector_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each additional collector, including standbys, with the first collector per utility and hour."""
    inputs = Inputs(spark, data_dir)
    valid_dfs = [
        records.filter_valid_timestamps(df, strict=False)
        for df in (inputs.snapshots(), inputs.standby_snapshots())
    ]
    return collectors.compare_collectors(
        valid_dfs[0].unionByName(valid_dfs[1], allowMissingColumns=True)
    )


def approx_distinct_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct outage ID counts per day, per month and overall from persisted daily sketches."""
    daily_sketches = sketches.daily_outage_sketches(
        Inputs(spark, data_dir).records(strict=True)
    )
    return sketches.estimate_distinct_outages(
        files.store_table(daily_sketches, run_folder(spark, "daily-sketches"))
    )


def approx_outage_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate outage size quantiles per state and platform, to assess the threshold and detect anomalous sources."""
    return sketches.estimate_size_quantiles(Inputs(spark, data_dir).placed(strict=True))
