"""Compact a snapshot store's small loads into a few files per date partition, and summarize each partition."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, count_distinct

from darkhour.functions.times import utc_date
from darkhour.operators.collection import PASS_KEY, poll_aggregates, summarize_passes
from darkhour.sources.snapshot_store import SnapshotStore


def compact(store: SnapshotStore) -> list[date]:
    """Rewrite the partitions with new loads since the last compaction and return their dates. No others are read.

    Revisions are applied during the rewrite, so compacted partitions need no merge on read. Loads
    committed concurrently stay uncompacted until the next run.
    """
    layout = store.layout()
    if not layout.loose:
        return []
    dates = (
        _with_partition_date(store.rows("polls", replace(layout, packs={})))
        .agg(collect_set("dt"))
        .first()[0]
    )
    affected_layout = layout.with_packs_of(dates)
    polls, records = (
        _with_partition_date(store.standing(table, affected_layout))
        for table in ("polls", "records")
    )
    passes = summarize_passes(records, polls, [*PASS_KEY, "dt"])
    tables = {
        "polls": polls,
        "records": records,
        "unresolved": store.standing("unresolved", affected_layout).join(
            polls.select("poll_id", "dt"), "poll_id"
        ),
        "passes": passes.selectExpr("*", f"{max(layout.loose)}L AS load"),
        "retracted": _with_partition_date(store.rows("retracted", affected_layout)),
    }
    store.pack(layout, dates, tables)
    return sorted(dates)


def summarize_by_date(store: SnapshotStore) -> DataFrame:
    """Summarize passes, outcomes and records per UTC poll date. A pass spanning midnight counts on both dates."""
    layout = store.layout()
    polls, records = (
        _with_partition_date(store.standing(table, layout))
        for table in ("polls", "records")
    )
    rows = polls.select("dt", *PASS_KEY, "outcome").unionByName(
        records.select("dt", "utility_id", "customers_out"), allowMissingColumns=True
    )
    *counts, customers = poll_aggregates()
    n_passes = count_distinct(*PASS_KEY)
    n_utilities = count_distinct("utility_id")
    return rows.groupBy("dt").agg(
        n_passes.alias("n_passes"), *counts, n_utilities.alias("n_utilities"), customers
    )


def _with_partition_date(df: DataFrame) -> DataFrame:
    return df.withColumn("dt", utc_date("observed_at"))
