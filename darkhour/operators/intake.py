"""Determine which incoming polls a snapshot store needs to ingest, and locate their responses.

The cost is proportional to the incoming polls: store reads are pruned by their dates, and landed
response reads by their id ranges.
"""

from collections.abc import Mapping
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit

from darkhour.functions.times import utc_date
from darkhour.sources.scratch import checkpoint_with_metrics
from darkhour.sources.snapshot_store import SnapshotStore

MAX_RANGES = 16
_ID_BUCKETS = 4096


class PollSet:
    """Checkpointed rows with a poll_id, and metrics computed in the same pass (``figures``).

    ``near`` is a range predicate that matches all their ids and few others, and is pushed down to file scans.
    """

    def __init__(self, df: DataFrame, **metrics: str):
        self.rows, self.figures = checkpoint_with_metrics(
            df, first="min(poll_id)", last="max(poll_id)", n_polls="count(*)", **metrics
        )
        self.near = reduce(
            or_,
            (col("poll_id").between(*bounds) for bounds in self._ranges()),
            lit(False),
        )

    def select_from(self, table: DataFrame) -> DataFrame:
        """Filter a table to the rows that belong to these polls."""
        return table.where(self.near).join(self.rows, "poll_id", "semi")

    def _ranges(self) -> list[tuple[int, int]]:
        """Return ranges covering the poll ids, excluding the widest gaps, such as the one after a late poll."""
        min_id, max_id, n_polls = (
            self.figures[name] for name in ("first", "last", "n_polls")
        )
        if not n_polls:
            return []
        if max_id - min_id < 2 * n_polls:
            return [(min_id, max_id)]
        buckets = self.rows.groupBy(
            expr(f"poll_id DIV {(max_id - min_id) // _ID_BUCKETS + 1}")
        )
        bucket_ranges = sorted(
            row[1:] for row in buckets.agg(F.min("poll_id"), F.max("poll_id")).collect()
        )
        gaps = sorted(
            ((prev[1], curr[0]) for prev, curr in pairwise(bucket_ranges)),
            key=lambda gap: gap[0] - gap[1],
        )
        bounds = sorted(
            [
                min_id,
                max_id,
                *(bound for gap in gaps[: MAX_RANGES - 1] for bound in gap),
            ]
        )
        return list(zip(bounds[::2], bounds[1::2]))


class Intake:
    """The polls to ingest: those new to a store, and stored ones for which more responses have landed.

    ``response_tables`` maps names to landed tables. Their files are already listed, so the responses counted
    here are the ones that get parsed. If the polls' current ``entries`` are given as (poll_id, entry_hash),
    a poll stored with a different entry hash is reprocessed as well.
    """

    def __init__(
        self,
        incoming_polls: DataFrame,
        response_tables: Mapping[str, DataFrame],
        store: SnapshotStore,
        entries: DataFrame | None = None,
    ):
        self._offered = incoming_polls
        self._landed = response_tables
        self._store = store
        poll_dates = incoming_polls.select(
            "poll_id", utc_date("observed_at").alias("dt")
        )
        self._layout = store.layout(
            poll_dates.agg(collect_set("dt")).first()[0] if store.last_load() else []
        )
        stored_polls = store.standing("polls", self._layout).selectExpr(
            "poll_id",
            "load AS earlier_load",
            "n_responses AS n_known",
            "entry_hash AS known_hash",
        )
        metrics = {
            "dates": "collect_set(dt)",
            "stored_dates": "collect_set(IF(earlier_load IS NULL, NULL, dt))",
        }
        self._due = PollSet(poll_dates.join(stored_polls, "poll_id", "left"), **metrics)
        self._all_new = not self._due.figures["stored_dates"]
        if not self._all_new:
            candidates = self._due.rows.join(self._count_responses(), "poll_id")
            has_changed = "n_responses > n_known"
            if entries is not None:
                candidates = candidates.join(entries, "poll_id")
                has_changed = f"{has_changed} OR entry_hash != known_hash"
            self._due = PollSet(
                candidates.where(f"earlier_load IS NULL OR {has_changed}"), **metrics
            )
        self.dates = self._due.figures["dates"]
        self.revised_dates = self._due.figures["stored_dates"]

    def polls(self) -> DataFrame:
        """Return the polls to ingest."""
        return self._offered if self._all_new else self._due.select_from(self._offered)

    def responses(self, name: str, schema: str) -> DataFrame:
        """Return a response table filtered to the batch's poll id ranges."""
        return self._landed[name].where(self._due.near)

    def response_counts(self) -> DataFrame:
        """Return (poll_id, n_responses) for the batch, possibly including other polls within its id ranges."""
        if self._all_new:
            return self._count_responses()
        # Reuse the counts from change detection, deduplicating any poll that is listed twice.
        return self._due.rows.groupBy("poll_id").agg(
            F.max("n_responses").alias("n_responses")
        )

    def revised(self) -> DataFrame:
        """Return (poll_id, earlier_load) for the polls being reprocessed."""
        stored = self._due.rows.where(
            "earlier_load IS NOT NULL" if self.revised_dates else "false"
        )
        return stored.select("poll_id", "earlier_load")

    def withdrawn(self, table: str) -> DataFrame:
        """Return the stored rows superseded by reprocessing, with the ``earlier_load`` that wrote them."""
        stored = (
            self._store.rows(table, self._layout)
            .where(self._due.near)
            .withColumnRenamed("load", "earlier_load")
        )
        return stored.join(self.revised(), ["poll_id", "earlier_load"], "semi")

    def _count_responses(self) -> DataFrame:
        response_dfs = [
            table.where(self._due.near).selectExpr("poll_id", "1L AS n")
            for table in self._landed.values()
        ]
        combined = reduce(
            DataFrame.union,
            response_dfs,
            self._due.rows.selectExpr("poll_id", "0L AS n"),
        )
        return combined.groupBy("poll_id").agg(F.sum("n").alias("n_responses"))
