"""Storage for collected data: Parquet tables appended in small loads and compacted by date."""

import json
import uuid
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, try_sum

from darkhour.concurrency import run_concurrently
from darkhour.errors import ConcurrentCompaction
from darkhour.functions.times import is_on_dates, snapshot_name
from darkhour.sources import files, schemas

_RECORD_SCHEMA = """
    collector_id BIGINT, pass_at TIMESTAMP, utility_id STRING, observed_at TIMESTAMP, customers_out BIGINT,
    latitude DOUBLE, longitude DOUBLE, area_name STRING, source_platform STRING, raw_id STRING
"""
RECORD_FIELDS = [field.split()[0] for field in _RECORD_SCHEMA.split(",")]


@dataclass(frozen=True)
class Layout:
    """A point-in-time view of the store's file layout. The files it references are immutable, so it stays readable."""

    #: Number of completed compactions.
    generation: int
    #: ID of the last compacted load.
    packed_through: int
    #: Name of the pack (compaction output) that holds the data, keyed by table and date.
    packs: Mapping[str, Mapping[str, str]]
    #: IDs of the loads that have not been compacted yet.
    loose: Collection[int]

    def with_packs_of(self, dates: Iterable[date | str]) -> "Layout":
        """Return a copy of the layout with compacted partitions pruned to the given dates."""
        days = set(map(str, dates))
        packs = {
            table: {day: packs_by_date[day] for day in days & packs_by_date.keys()}
            for table, packs_by_date in self.packs.items()
        }
        return replace(self, packs=packs)


class SnapshotStore:
    """A set of Parquet tables appended together in sequentially numbered loads.

    * ``records``: the normalized outage records.
    * ``polls``: each poll's outcome, the registry entry used to parse it, and the raw response if it failed.
    * ``unresolved``: county names from a feed that match no county.
    * ``passes``: partial counts for each collection pass, including passes without records.
    * ``revised``: the polls that a load reprocessed. Their earlier rows are hidden from readers.
    * ``retracted``: the previous records of those polls. Together with ``records`` they form the change feed.

    A load is invisible until it is committed. After a failure, the next run reuses the load ID and overwrites the
    partial output, so retries create no duplicates. Only one collector may run at a time; compaction may run alongside.
    Readers list one directory per compacted date and one per uncompacted load, limited to the requested dates.
    """

    SCHEMAS = {
        "records": f"{_RECORD_SCHEMA}, poll_id BIGINT, outline_centre STRUCT<x: DOUBLE, y: DOUBLE>",
        "polls": """
            poll_id BIGINT, collector_id BIGINT, pass_at TIMESTAMP, utility_id STRING,
            observed_at TIMESTAMP, outcome STRING, reason STRING, raw_response STRING, n_responses BIGINT,
            origin STRING, source_id BIGINT, entry_hash BIGINT
        """,
        "unresolved": schemas.UNRESOLVED_NAMES,
        "passes": """
            collector_id BIGINT, pass_at TIMESTAMP, n_ok BIGINT, n_failed BIGINT, n_skipped BIGINT,
            n_records BIGINT, customers_out BIGINT
        """,
        "revised": "poll_id BIGINT, earlier_load BIGINT",
        "retracted": f"{_RECORD_SCHEMA}, poll_id BIGINT, earlier_load BIGINT",
    }

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.commits_path = f"{folder}/_commits"
        self._packed = f"{folder}/packed"

    def last_load(self) -> int:
        """Return the ID of the latest committed load, or 0 for an empty store."""
        return files.last_commit(self.spark, self.folder)

    def layout(self, dates: Collection[date] | None = None) -> Layout:
        """Return the current file layout, optionally pruned to the given UTC poll dates."""
        generation = files.last_commit(self.spark, self._packed)
        manifest = (
            json.loads(files.read_commit_metadata(self.spark, self._packed, generation))
            if generation
            else {}
        )
        last_compacted_load = manifest.get("packed_through", 0)
        layout = Layout(
            generation,
            last_compacted_load,
            manifest.get("packs", {}),
            range(last_compacted_load + 1, self.last_load() + 1),
        )
        if dates is None:
            return layout
        days = set(map(str, dates))
        uncompacted_loads = {
            load_id
            for load_id in layout.loose
            if not days.isdisjoint(self._note(load_id)["dates"])
        }
        return replace(layout.with_packs_of(days), loose=uncompacted_loads)

    def read(self, table: str) -> DataFrame:
        """Read the current state of a table."""
        if table != "passes":
            return self.standing(table, self.layout()).drop("load")
        counts_df = self.rows(table, self.layout()).drop("load")
        return counts_df.groupBy(*counts_df.columns[:2]).agg(
            *(try_sum(name).alias(name) for name in counts_df.columns[2:])
        )

    def standing(self, table: str, layout: Layout) -> DataFrame:
        """Return the rows from the latest revision of each poll, including the ``load`` column.

        A load may span several dates. With a date-pruned layout, only rows for those dates are guaranteed current.
        """
        df = self.rows(table, layout)
        revised_df = self.rows("revised", layout).selectExpr(
            "poll_id", "earlier_load AS load"
        )
        return df.join(revised_df, ["poll_id", "load"], "anti").select(*df.columns)

    def rows(self, table: str, layout: Layout) -> DataFrame:
        """Read all of a table's rows from the files in a layout, including the ``load`` column."""
        schema = f"{self.SCHEMAS[table]}, load BIGINT"
        df = files.empty_table(self.spark, schema)
        for base_path, folders in self._folders(table, layout).items():
            if folders:
                reader = self.spark.read.schema(schema).option("basePath", base_path)
                df = df.union(
                    reader.parquet(
                        *(f"{base_path}/{folder}" for folder in folders)
                    ).select(*df.columns)
                )
        return df

    def records(self) -> DataFrame:
        """Return the current records, excluding columns used only for revisions and area assignment."""
        return self.read("records").select(*RECORD_FIELDS)

    def as_of(self, load_id: int, dates: Collection[date] | None = None) -> DataFrame:
        """Return the records as of a load's commit, ignoring later changes and optionally filtering by UTC date."""
        layout = self.layout(dates)
        as_of_layout = replace(
            layout,
            loose=[
                uncompacted_id
                for uncompacted_id in layout.loose
                if uncompacted_id <= load_id
            ],
        )
        active_df = self.standing("records", as_of_layout).where(f"load <= {load_id}")
        # Compaction has already dropped records that later loads retracted, so restore them.
        restored_df = self.rows("retracted", replace(layout, loose=())).where(
            f"earlier_load <= {load_id} AND load > {load_id}"
        )
        records_df = active_df.select(*RECORD_FIELDS).union(
            restored_df.select(*RECORD_FIELDS)
        )
        return (
            records_df
            if dates is None
            else records_df.where(is_on_dates("observed_at", dates))
        )

    def changes(self, load_ids: Collection[int]) -> DataFrame:
        """Return the net change feed for the given loads. ``copies`` is positive for inserts, negative for deletes.

        Records left unchanged by a revision are omitted. Compaction doesn't affect the feed.
        """
        layout = self._layout_of(load_ids)

        def read_deltas(
            table: str, load_column: str, sign: int, source_layout: Layout
        ) -> DataFrame:
            filtered_df = self.rows(table, source_layout).where(
                col(load_column).isin(list(load_ids))
            )
            return filtered_df.selectExpr(*RECORD_FIELDS, f"{sign}L AS copies")

        # After compaction, records that were inserted and later retracted exist only in the retracted table.
        later_retracted_df = read_deltas(
            "retracted", "earlier_load", 1, replace(layout, loose=())
        )
        inserted_df = read_deltas("records", "load", 1, layout).union(
            later_retracted_df
        )
        if not self.revised_dates(load_ids):
            return inserted_df
        deltas_df = inserted_df.union(read_deltas("retracted", "load", -1, layout))
        return (
            deltas_df.groupBy(*RECORD_FIELDS)
            .agg(F.sum("copies").alias("copies"))
            .where("copies != 0")
        )

    def revised_dates(self, load_ids: Iterable[int]) -> set[date]:
        """Return the dates of the polls that the given loads reprocessed."""
        return {
            date.fromisoformat(day)
            for load_id in load_ids
            for day in self._note(load_id)["revised_dates"]
        }

    def snapshots(
        self,
        load_ids: Collection[int] | None = None,
        full_refresh_dates: Collection[date] = (),
    ) -> DataFrame:
        """Return the records in snapshot format, treating each collection pass as one file.

        With ``load_ids``, return only the records those loads added, except that ``full_refresh_dates`` are read in
        full as of the last of those loads. A lagging consumer therefore never receives a record twice.
        """
        if load_ids is None:
            records_df = self.records()
        else:
            records_df = self.changes(load_ids).withColumn(
                "copies", expr("explode(array_repeat(1, INT(copies)))")
            )
        if load_ids and full_refresh_dates:
            incremental_df = records_df.where(
                ~is_on_dates("observed_at", full_refresh_dates)
            ).select(*RECORD_FIELDS)
            records_df = incremental_df.union(
                self.as_of(max(load_ids), full_refresh_dates)
            )
        return records_df.withColumn("file_name", snapshot_name("pass_at")).drop(
            "pass_at", "copies"
        )

    def listing(self, load_ids: Collection[int] | None = None) -> DataFrame:
        """Return collection passes, including empty ones, as a file listing with ``pass_at`` as ``landed_at``."""
        if load_ids is None:
            passes_df = self.read("passes")
        else:
            polls_df = self.rows("polls", self._layout_of(load_ids)).where(
                col("load").isin(list(load_ids))
            )
            passes_df = polls_df.select("collector_id", "pass_at").distinct()
        listing_df = passes_df.withColumn("file_name", snapshot_name("pass_at"))
        return listing_df.selectExpr(
            "collector_id", "file_name", "pass_at AS landed_at"
        )

    def write(self, table: str, load_id: int, df: DataFrame) -> DataFrame:
        """Write one table's rows for an uncommitted load and read them back."""
        return files.store_table(
            df.select(*self._columns(table)), f"{self.folder}/{table}/load={load_id}"
        )

    def commit(
        self, load_id: int, dates: Collection[date], revised_dates: Collection[date]
    ) -> None:
        """Commit a load atomically across all tables, recording its poll dates in the commit metadata."""
        metadata = {"dates": sorted(dates), "revised_dates": sorted(revised_dates)}
        files.commit(
            self.spark, self.folder, load_id, json.dumps(metadata, default=str)
        )

    def pack(
        self,
        layout: Layout,
        dates: Iterable[date],
        dfs_by_table: Mapping[str, DataFrame],
    ) -> None:
        """Replace a layout's uncompacted loads and the packs for their dates with new data, which must include ``dt``.

        Each attempt writes to its own directories, so if two compactions overlap, the later one fails safely.
        """
        generation = layout.generation + 1
        days = set(map(str, dates))
        attempt_id = f"{generation}-{uuid.uuid4().hex}"

        def compact_table(table: str) -> dict[str, str]:
            path = f"{self._packed}/{table}/pack={attempt_id}"
            columns = [*self._columns(table), "load", "dt"]
            # Rebalancing writes one file for a low-volume day and splits a skewed day, such as during a storm.
            # Sorting by ID enables row group skipping when polls are revised.
            df = dfs_by_table[table].select(*columns).hint("rebalance", "dt")
            files.overwrite(
                df.sortWithinPartitions(
                    "dt", "pass_at" if table == "passes" else "poll_id"
                ),
                path,
                "dt",
            )
            written_days = [
                name.removeprefix("dt=")
                for name in files.list_matching_names(self.spark, f"{path}/dt=*")
            ]
            unchanged_packs = {
                day: pack
                for day, pack in layout.packs.get(table, {}).items()
                if day not in days
            }
            return unchanged_packs | dict.fromkeys(written_days, attempt_id)

        packs = dict(
            zip(
                dfs_by_table,
                run_concurrently(
                    self.spark,
                    *(partial(compact_table, table) for table in dfs_by_table),
                ),
            )
        )
        if files.last_commit(self.spark, self._packed) != layout.generation:
            raise ConcurrentCompaction(
                f"Another compaction of {self.folder} has finished first."
            )
        manifest = {"packed_through": max(layout.loose), "packs": packs}
        files.commit(self.spark, self._packed, generation, json.dumps(manifest))

    def n_files(self, layout: Layout) -> int:
        """Count the data files in a layout across all tables."""
        return sum(len(self.rows(table, layout).inputFiles()) for table in self.SCHEMAS)

    def superseded(self) -> list[str]:
        """List the directories that compaction replaced or left incomplete. Only in-flight reads may need them."""
        layout, stale_paths = self.layout(), []

        def list_partitions_up_to(
            base_path: str, partition_column: str, max_id: int
        ) -> list[str]:
            names = files.list_matching_names(
                self.spark, f"{base_path}/{partition_column}=*"
            )
            return [
                name
                for name in names
                if int(name.removeprefix(f"{partition_column}=").partition("-")[0])
                <= max_id
            ]

        for table in self.SCHEMAS:
            loads_path, packs_path = f"{self.folder}/{table}", f"{self._packed}/{table}"
            active_partitions = set(self._folders(table, layout)[packs_path])
            stale_paths += [
                f"{loads_path}/{load_dir}"
                for load_dir in list_partitions_up_to(
                    loads_path, "load", layout.packed_through
                )
            ]
            for pack_dir in list_partitions_up_to(
                packs_path, "pack", layout.generation
            ):
                partitions = {
                    f"{pack_dir}/{date_dir}"
                    for date_dir in files.list_matching_names(
                        self.spark, f"{packs_path}/{pack_dir}/dt=*"
                    )
                }
                stale_paths += [
                    f"{packs_path}/{partition}"
                    for partition in partitions - active_partitions
                ]
        return sorted(stale_paths)

    def _folders(self, table: str, layout: Layout) -> dict[str, list[str]]:
        return {
            f"{self.folder}/{table}": [f"load={load_id}" for load_id in layout.loose],
            f"{self._packed}/{table}": [
                f"pack={pack}/dt={day}"
                for day, pack in layout.packs.get(table, {}).items()
            ],
        }

    def _layout_of(self, load_ids: Collection[int]) -> Layout:
        layout = self.layout()
        dates = (
            day
            for load_id in load_ids
            if load_id <= layout.packed_through
            for day in self._note(load_id)["dates"]
        )
        return replace(
            layout.with_packs_of(dates),
            loose=[load_id for load_id in load_ids if load_id in layout.loose],
        )

    def _note(self, load_id: int) -> dict:
        return json.loads(files.read_commit_metadata(self.spark, self.folder, load_id))

    def _columns(self, table: str) -> list[str]:
        return files.empty_table(self.spark, self.SCHEMAS[table]).columns
