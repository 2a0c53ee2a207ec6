"""Incremental per-county agreement metrics over streams of snapshots and reference series releases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, trunc

from darkhour.concurrency import run_concurrently
from darkhour.functions.times import utc_date
from darkhour.operators import crosscheck, labels, placement
from darkhour.operators.records import filter_valid_timestamps
from darkhour.operators.spatial import CountyIndex
from darkhour.sources import files, schemas
from darkhour.sources.series import normalize_series
from darkhour.sources.state_table import StateTable
from darkhour.streaming.labels import Restatement, LabelState

_COUNTS_SCHEMA = "fips STRING, n_pairs BIGINT, n_missed BIGINT, n_false BIGINT"
_DAILY_TOTALS_SCHEMA = (
    f"{_COUNTS_SCHEMA}, sum_scraped DOUBLE, sum_reference DOUBLE, dt DATE"
)
_METRICS_SCHEMA = f"{_COUNTS_SCHEMA}, flag_agreement DOUBLE, coverage_ratio DOUBLE"


class LiveCrosscheck:
    """Stores scraped and reference data by date, and recomputes daily totals for dates that change in either."""

    def __init__(self, spark: SparkSession, folder: str, index: CountyIndex):
        self.spark = spark
        self.index = index
        self.scraped = LabelState(spark, folder)
        self.reported = StateTable(
            spark, f"{folder}/reference_series", schemas.REFERENCE_SERIES
        )
        self.tallies = StateTable(
            spark, f"{folder}/daily", _DAILY_TOTALS_SCHEMA, "month DATE"
        )
        self.figures_path = f"{folder}/agreement"

    def __call__(
        self, snapshots: Restatement, release: DataFrame, batch_id: int
    ) -> None:
        """Merge a micro-batch from each stream and overwrite the county metrics."""
        scraped_dates, reference_dates = run_concurrently(
            self.spark,
            lambda: self._merge_snapshots(snapshots, batch_id),
            lambda: self._merge_release(release, batch_id),
        )
        dates = {*scraped_dates, *reference_dates}
        months = {date.replace(day=1) for date in dates}
        self.tallies.merge(
            batch_id, lambda: self._tally_months(dates, months), replaced=months
        )
        totals = (
            self.tallies.read()
            .groupBy("fips")
            .agg(*(F.sum(name).alias(name) for name in crosscheck.PAIR_AGGREGATES))
        )
        files.overwrite(
            crosscheck.with_agreement(totals).drop("sum_scraped", "sum_reference"),
            self.figures_path,
        )

    def _merge_snapshots(self, snapshots: Restatement, batch_id: int) -> list:
        geocoded = placement.place(
            filter_valid_timestamps(snapshots.rows, strict=False), self.index
        )
        return self.scraped.merge(
            batch_id,
            labels.utility_peaks(labels.with_time_block(geocoded)),
            snapshots.whole_dates,
        )

    def _merge_release(self, release: DataFrame, batch_id: int) -> list:
        df = normalize_series(release, "reference series", "double").dropna(
            subset=labels.LABEL_KEY
        )
        df, dates = self.reported.touched_by(
            df.withColumn("dt", utc_date("time_block"))
        )
        self.reported.merge(batch_id, lambda: df.unionByName(self.reported.read(dates)))
        return dates

    def _tally_months(self, dates: set, months: set) -> DataFrame:
        """Return daily totals for ``months``, recomputing ``dates``. Partitions are monthly, as a day has few rows."""
        pairs = crosscheck.join_with_reference(
            self.scraped.labels.read(dates), self.reported.read(dates)
        )
        recomputed = crosscheck.aggregate_pairs(
            pairs, ["fips", utc_date("time_block").alias("dt")]
        )
        unchanged = self.tallies.read(months).where(~col("dt").isin(dates))
        return unchanged.unionByName(
            recomputed.withColumn("month", trunc("dt", "month"))
        )

    def read(self) -> DataFrame:
        """Return the current metrics for every county where the two series overlap."""
        return files.read_or_empty(self.spark, self.figures_path, _METRICS_SCHEMA)
