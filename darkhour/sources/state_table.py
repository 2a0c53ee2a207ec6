"""Partitioned state table for streaming jobs that writes its data only once per merge."""

import json
from collections.abc import Callable, Iterable, Mapping
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set

from darkhour.sources import files
from darkhour.sources.partitioned_table import PartitionedTableSpec
from darkhour.sources.scratch import measured


class StateTable(PartitionedTableSpec):
    """A table that writes each merge to one directory (a pack) and commits a partition-to-pack mapping.

    The file count therefore scales with the number of rows, not partitions. A merge only overwrites a pack that the
    last commit doesn't reference, so it is atomic even if the job is interrupted.
    Unlike a PartitionedTable, it can only be read through this class. Concurrent writers are not supported.

    The legacy layout stored each partition in its own directory (a slot), which is still read until it is replaced.
    """

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the given partitions, or all by default. Return an empty DataFrame if the table was never written."""
        latest = self._last_commit()
        selected = (
            {*latest["packs"], *latest["slots"]}
            if partitions is None
            else set(map(str, partitions))
        )
        packs, slots = (
            {name: latest[key][name] for name in selected & latest[key].keys()}
            for key in ("packs", "slots")
        )
        df = (
            self._read_packs(packs)
            if packs
            else files.empty_table(self.spark, self.schema)
        )
        if slots:
            folders = (
                f"slot={slot}/{self.partition}={name}" for name, slot in slots.items()
            )
            df = df.unionByName(self._read_folders(folders).drop("slot"))
        return df

    def partitions(self) -> list[str]:
        """Return the existing partition values as strings."""
        latest = self._last_commit()
        return [*latest["packs"], *latest["slots"]]

    def last_step(self) -> str | None:
        """Return the last committed step as a string, or None if there is no commit."""
        return self._last_commit()["step"]

    def finish(self, derive: Callable[[DataFrame], None]) -> None:
        """Run ``derive`` for the last merge if the job was interrupted before it completed."""
        self._derive_once(self._last_commit(), derive)

    def merge(
        self,
        step: int | str,
        build_contents: Callable[[], DataFrame],
        derive: Callable[[DataFrame], None] = lambda df: None,
        replaced: Iterable = (),
    ) -> None:
        """Overwrite partitions with the result of ``build_contents``, unless ``step`` is the last committed step.

        ``build_contents`` may read the table's current rows. ``derive`` receives the new contents to update
        downstream tables. If the job is interrupted before that completes, the next call retries it first.
        Partitions in ``replaced`` are dropped if they receive no new rows.
        """
        latest = self._last_commit()
        self._derive_once(latest, derive)
        if latest["step"] == str(step):
            return
        active_packs = set(latest["packs"].values())
        free_pack = next(pack for pack in count() if pack not in active_packs)
        # Sort by the partition column so that selective reads can skip Parquet pages.
        df = (
            build_contents()
            .hint("rebalance", self.partition)
            .sortWithinPartitions(self.partition)
        )
        df, observation = measured(
            df, partitions=collect_set(self.partition).cast("array<string>")
        )
        files.overwrite(df, f"{self.path}/pack={free_pack}")

        written = observation.get["partitions"]
        stale = {*written, *map(str, replaced)}
        packs, slots = (
            {name: latest[key][name] for name in latest[key].keys() - stale}
            for key in ("packs", "slots")
        )
        packs |= dict.fromkeys(written, free_pack)
        commit = {
            "number": latest["number"] + 1,
            "step": str(step),
            "packs": packs,
            "slots": slots,
            "filled": written,
        }
        files.commit(self.spark, self.path, commit["number"], json.dumps(commit))
        self._derive_once(commit, derive)

    def _derive_once(self, commit: dict, derive: Callable[[DataFrame], None]) -> None:
        marker = f"{self.path}/_derived/{commit['number']}"
        if commit["filled"] and not files.exists(self.spark, marker):
            derive(self.read(commit["filled"]))
            files.touch(self.spark, marker)

    def _read_packs(self, packs: Mapping[str, int]) -> DataFrame:
        """Read each partition from its current pack, filtering out stale rows in other packs."""
        pack_ids = set(packs.values())
        df = self._read_folders(f"pack={pack}" for pack in pack_ids)
        dtype = dict(df.dtypes)[self.partition]
        values = ", ".join(
            f"DATE '{name}'" if dtype == "date" else f"CAST('{name}' AS {dtype})"
            for name in packs
        )
        df = df.where(f"{self.partition} IN ({values})")
        if len(pack_ids) > 1:
            locations = ", ".join(f"'{pack}/{name}'" for name, pack in packs.items())
            df = df.where(
                f"concat(STRING(pack), '/', STRING({self.partition})) IN ({locations})"
            )
        return df.drop("pack")

    def _read_folders(self, folders: Iterable[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/{folder}" for folder in folders))

    def _last_commit(self) -> dict:
        version = files.last_commit(self.spark, self.path)
        metadata = (
            json.loads(files.read_commit_metadata(self.spark, self.path, version))
            if version
            else {}
        )
        return {
            "number": 0,
            "step": None,
            "packs": {},
            "slots": {},
            "filled": [],
        } | metadata
