"""Incremental tracking of individual outages from their first observation to their last."""

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    get,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
)

from darkhour.functions.times import (
    MICROS_PER_SECOND,
    is_on_dates,
    micros_between,
    utc_date,
)
from darkhour.operators.events import (
    ID_REUSE_SECONDS,
    OUTAGE_KEY,
    filter_identified_outages,
)
from darkhour.operators.records import filter_valid_timestamps
from darkhour.operators.runs import merge_spans
from darkhour.sources.partitioned_table import PartitionedTable
from darkhour.streaming.labels import Restatement

_SPAN_SCHEMA = "first_at TIMESTAMP, last_at TIMESTAMP, peak_customers BIGINT"
_OUTAGES_SCHEMA = f"utility_id STRING, raw_id STRING, {_SPAN_SCHEMA}, days ARRAY<STRUCT<{_SPAN_SCHEMA}>>"


class LiveOutages:
    """Maintains outages partitioned by last observation date, with each day's span and peak in ``days``.

    A batch only rewrites the partitions of its own observations and of the existing outages they extend. The
    lookup for those prunes dates that ended more than ``ID_REUSE_SECONDS`` before the batch's earliest observation.
    A restated date replaces that day's span in every outage, which is then rebuilt from its daily spans.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = PartitionedTable(spark, f"{folder}/outages", _OUTAGES_SCHEMA)

    def __call__(self, batch: Restatement, batch_id: int) -> None:
        """Merge snapshot rows to create, extend or combine outages. Restatements can also reduce, split or delete them."""
        observations = filter_valid_timestamps(
            filter_identified_outages(batch.rows), strict=True
        ).selectExpr(
            *OUTAGE_KEY,
            "observed_at AS first_at",
            "observed_at AS last_at",
            "customers_out AS peak_customers",
        )
        spans, batch_dates = self.table.touched_by(_merge_daily_spans(observations))
        affected_dates = set(batch_dates)
        if batch_dates:
            affected_dates.update(self._dates_continued_by(spans))
        if batch.whole_dates:
            affected_dates.update(self._dates_cut_by(batch.whole_dates))
        if not affected_dates:
            return

        def merge_with_existing() -> DataFrame:
            existing = self.table.read(affected_dates).select(
                *OUTAGE_KEY, inline(_stored_daily_spans())
            )
            retained = existing.where(~is_on_dates("last_at", batch.whole_dates))
            # The number of days bounds the spans per ID, so both merges can share a single shuffle.
            return _outages(
                _merge_daily_spans(
                    spans.drop("dt").unionByName(retained).repartition(*OUTAGE_KEY)
                )
            )

        # A partition becomes empty if all its outages are retracted or extend into a later date.
        self.table.merge(
            batch_id,
            merge_with_existing,
            derive=partial(self.table.clear_vacated, affected_dates),
        )

    def _dates_continued_by(self, spans: DataFrame) -> list[date]:
        max_gap = f"INTERVAL {ID_REUSE_SECONDS} SECONDS"
        bounds = spans.selectExpr(
            *OUTAGE_KEY,
            f"first_at - {max_gap} AS since",
            f"last_at + {max_gap} AS until",
        )
        start_date, end_micros = bounds.agg(
            F.min(utc_date("since")), F.max(unix_micros("until"))
        ).first()
        existing = self._ending_from(start_date)
        candidates = existing.where(
            col("first_at") <= timestamp_micros(lit(end_micros))
        ).join(bounds, OUTAGE_KEY)
        return (
            candidates.where("first_at <= until AND last_at >= since")
            .agg(collect_set("dt"))
            .first()[0]
        )

    def _dates_cut_by(self, restated_dates: Collection[date]) -> list[date]:
        """Return the partitions of outages observed on the restated dates, plus their end dates without those days."""
        existing = self._ending_from(min(restated_dates)).select(
            "dt", _stored_daily_spans().alias("days")
        )
        daily_spans = existing.select("*", posexplode("days").alias("place", "day"))
        restated = daily_spans.where(is_on_dates("day.last_at", restated_dates))
        prev_date = utc_date(get("days", col("place") - 1).last_at)
        return (
            restated.select(explode(array("dt", prev_date)).alias("dt"))
            .agg(collect_set("dt"))
            .first()[0]
        )

    def _ending_from(self, start_date: date) -> DataFrame:
        return self.table.read(
            day for day in self.table.partitions() if day >= str(start_date)
        )

    def read(self) -> DataFrame:
        """Return all outages, with ``is_open`` set for those that a new observation could still extend."""
        outages = self.table.read().drop("dt", "days")
        latest_at = outages.select(F.max("last_at")).scalar()
        flagged = outages.withColumn(
            "is_open",
            micros_between("last_at", latest_at)
            <= ID_REUSE_SECONDS * MICROS_PER_SECOND,
        )
        return flagged.withColumnsRenamed(
            {"first_at": "first_seen", "last_at": "last_seen"}
        )


def _merge_daily_spans(spans: DataFrame) -> DataFrame:
    """Merge spans within each UTC date."""
    dated_spans = spans.withColumn("dt", utc_date("last_at"))
    return merge_spans(
        dated_spans, [*OUTAGE_KEY, "dt"], ID_REUSE_SECONDS, peak_customers=F.max
    )


def _outages(daily_spans: DataFrame) -> DataFrame:
    outages = merge_spans(
        daily_spans.withColumn("days", _single_span_array()),
        OUTAGE_KEY,
        ID_REUSE_SECONDS,
        peak_customers=F.max,
        days=lambda name: sort_array(flatten(collect_list(name))),
    )
    return outages.withColumn("dt", utc_date("last_at"))


def _stored_daily_spans() -> Column:
    """Return ``days``, treating an outage stored without it as observed on its last date only."""
    return coalesce("days", _single_span_array())


def _single_span_array() -> Column:
    return array(struct("first_at", "last_at", "peak_customers"))
