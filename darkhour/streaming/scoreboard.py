"""Per-county forecast scores, updated incrementally from streams of forecasts, snapshots and pass listings."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    greatest,
    inline,
    least,
    lit,
    sort_array,
    struct,
    when,
)

from darkhour.concurrency import run_concurrently
from darkhour.functions.times import block_start, utc_date
from darkhour.operators import cadence, forecast, labels, placement
from darkhour.operators.labels import LABEL_KEY
from darkhour.operators.records import (
    filter_valid_timestamps,
    mask_noncanonical_collectors,
)
from darkhour.operators.spatial import CountyIndex
from darkhour.sources import files, schemas
from darkhour.sources.scratch import checkpoint
from darkhour.sources.state_table import StateTable
from darkhour.streaming.labels import Restatement, LabelState, with_date_partition

_COUNTS_SCHEMA = (
    "fips STRING, n_hits BIGINT, n_misses BIGINT, n_false_alarms BIGINT, n_quiet BIGINT"
)
_PRESENCE_SCHEMA = "fips STRING, collector_id BIGINT, since TIMESTAMP, until TIMESTAMP"
_COUNTIES_SCHEMA = """
    fips STRING, first_hour TIMESTAMP, last_hour TIMESTAMP, watchers ARRAY<BIGINT>,
    stale_spans ARRAY<STRUCT<since: DATE, until: DATE>>
"""


class LiveScoreboard:
    """Stores forecasts, labels and passes by date, and recomputes daily outcome counts for the dates a batch affects.

    A record can affect other dates in two ways: by extending its county's labelled period, or by adding a
    collector to those covering the county. Either can cause unreported hours on other dates to count as
    outage-free, and a retraction can undo either.
    """

    def __init__(self, spark: SparkSession, base_dir: str, county_index: CountyIndex):
        self.spark = spark
        self.index = county_index
        self.forecasts = StateTable(spark, f"{base_dir}/forecasts", schemas.FORECASTS)
        self.scraped = LabelState(spark, base_dir)
        self.passes = StateTable(
            spark, f"{base_dir}/pass_hours", "collector_id BIGINT, time_block TIMESTAMP"
        )
        self.presence = StateTable(spark, f"{base_dir}/presence", _PRESENCE_SCHEMA)
        self.counties = StateTable(
            spark, f"{base_dir}/counties", _COUNTIES_SCHEMA, "bucket INT"
        )
        self.tallies = StateTable(
            spark, f"{base_dir}/daily", f"{_COUNTS_SCHEMA}, n_unscored BIGINT"
        )
        self.path = f"{base_dir}/scoreboard"

    def __call__(
        self,
        snapshots: Restatement,
        listing: DataFrame,
        forecasts: DataFrame,
        batch_id: int,
    ) -> None:
        """Merge a micro-batch from each stream and overwrite the scoreboard."""
        affected_dates = run_concurrently(
            self.spark,
            lambda: self._merge_forecasts(forecasts, batch_id),
            lambda: self._merge_snapshots(snapshots, batch_id),
            lambda: self._merge_passes(listing, batch_id),
        )
        # The first merge also backfills counts for any forecasts that were already stored.
        stale_dates = (
            self._stale_dates()
            if self.tallies.last_step()
            else self.forecasts.partitions()
        )
        self.tallies.merge(
            batch_id, lambda: self._tally(set(stale_dates).union(*affected_dates))
        )
        sum_exprs = (F.sum(name).alias(name) for name in forecast.COUNT_COLUMNS)
        scores = forecast.with_scores(
            self.tallies.read().groupBy("fips").agg(*sum_exprs)
        )
        files.overwrite(
            scores.select("fips", *forecast.OUTCOMES, "success_index", "n_unscored"),
            self.path,
        )

    def _merge_forecasts(self, df: DataFrame, batch_id: int) -> list[date]:
        df, dates = self.forecasts.touched_by(
            with_date_partition(df.where(forecast.is_valid_forecast()))
        )
        self.forecasts.merge(
            batch_id,
            lambda: with_date_partition(
                forecast.standing(df.unionByName(self.forecasts.read(dates)))
            ),
        )
        return dates

    def _merge_passes(self, listing: DataFrame, batch_id: int) -> list[date]:
        pass_hours = cadence.passes(listing).select(
            "collector_id", block_start("pass_at").alias("time_block")
        )
        pass_hours, dates = self.passes.touched_by(with_date_partition(pass_hours))
        self.passes.merge(
            batch_id, lambda: pass_hours.unionByName(self.passes.read(dates)).distinct()
        )
        return dates

    def _merge_snapshots(self, snapshots: Restatement, batch_id: int) -> list[date]:
        valid_records = filter_valid_timestamps(
            mask_noncanonical_collectors(snapshots.rows), strict=False
        )
        peaks = checkpoint(
            labels.collector_peaks(placement.place(valid_records, self.index))
        )
        dates, _ = run_concurrently(
            self.spark,
            lambda: self.scraped.merge(
                batch_id, peaks.drop("collector_id"), snapshots.whole_dates
            ),
            lambda: self._merge_presence(peaks, snapshots.whole_dates, batch_id),
        )
        return dates

    def _merge_presence(
        self, peaks: DataFrame, restated_dates: Collection[date], batch_id: int
    ) -> None:
        """Upsert the first and last observed hour per county, collector and date, then update the county state."""
        new_presence = with_date_partition(peaks).selectExpr(
            "fips", "collector_id", "time_block AS since", "time_block AS until", "dt"
        )
        dates = set(new_presence.agg(collect_set("dt")).first()[0])

        def build_presence() -> DataFrame:
            combined = new_presence.unionByName(
                self.presence.read(dates.difference(restated_dates))
            )
            return combined.groupBy("fips", "collector_id", "dt").agg(
                *_time_range_aggs()
            )

        self.presence.merge(batch_id, build_presence, replaced=restated_dates)
        self.counties.merge(
            batch_id, lambda: self._updated_counties(None if restated_dates else dates)
        )

    def _stale_dates(self) -> list[date]:
        """Return the forecast dates within each county's stale spans. An outlier can make a span decades long."""
        spans = self.counties.read().select("fips", inline("stale_spans"))
        stale_counts = (
            self.tallies.read().join(spans, "fips").where("dt BETWEEN since AND until")
        )
        return stale_counts.agg(collect_set("dt")).first()[0]

    def _updated_counties(self, appended_dates: set[date] | None) -> DataFrame:
        """Return each county's labelled period and collectors, with the date spans invalidated by their changes.

        The stored state is extended from the append-only ``appended_dates``, or fully recomputed if that is None.
        """
        coverage = (
            self.presence.read(appended_dates)
            .groupBy("fips")
            .agg(*_time_range_aggs(), collect_set("collector_id").alias("ids"))
        )
        first = col("since")
        last = col("until")
        collector_ids = coalesce("ids", array())
        if appended_dates is not None:
            first = least("first_hour", first)
            last = greatest("last_hour", last)
            collector_ids = array_union(coalesce("watchers", array()), collector_ids)

        def build_date_span(*hours: Column | str) -> Column:
            start, end = least(*hours), greatest(*hours)
            span = struct(utc_date(start).alias("since"), utc_date(end).alias("until"))
            return when(start < end, array(span)).otherwise(array())

        boundary_spans = concat(
            build_date_span(first, "first_hour"), build_date_span(last, "last_hour")
        )
        collectors_unchanged = sort_array(collector_ids) == sort_array("watchers")
        stale_spans = when(collectors_unchanged, boundary_spans).otherwise(
            build_date_span(first, "first_hour", last, "last_hour")
        )
        updated = (
            self.counties.read()
            .join(coverage, "fips", "full")
            .select("fips", first, last, collector_ids, stale_spans, lit(0))
        )
        return updated.toDF(
            "fips", "first_hour", "last_hour", "watchers", "stale_spans", "bucket"
        )

    def _tally(self, dates: set[date | str]) -> DataFrame:
        covered_hours = (
            self.counties.read()
            .withColumn("collector_id", explode("watchers"))
            .join(self.passes.read(dates), "collector_id")
            .where("time_block BETWEEN first_hour AND last_hour")
            .selectExpr(*LABEL_KEY, "0 AS outage_flag")
        )
        reported_hours = self.scraped.labels.read(dates).select(*covered_hours.columns)
        county_hours = forecast.aggregate_by_county_hour(
            self.forecasts.read(dates), covered_hours.union(reported_hours)
        )
        return forecast.count_outcomes(
            with_date_partition(county_hours), ["fips", "dt"], copies="n_forecasts"
        )

    def read(self) -> DataFrame:
        """Return the current scores for every county with an active forecast."""
        return files.read_or_empty(
            self.spark,
            self.path,
            f"{_COUNTS_SCHEMA}, success_index DOUBLE, n_unscored BIGINT",
        )


def _time_range_aggs() -> list[Column]:
    return [F.min("since").alias("since"), F.max("until").alias("until")]
