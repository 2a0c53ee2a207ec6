"""Access to a data folder that stores each input table under its standard name, as NAME.parquet."""

from pyspark.sql import DataFrame, SparkSession

from darkhour.session import configure
from darkhour.sources import files, schemas
from darkhour.sources.boundaries import read_counties
from darkhour.sources.registry_files import read_registry, read_roster
from darkhour.sources.series import read_reference_series
from darkhour.sources.snapshot_store import SnapshotStore
from darkhour.sources.snapshots import read_snapshots


class Tables:
    """Readers for the tables in a data folder. A table only needs to exist when it is read."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure(spark)
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str, schema: str) -> DataFrame:
        """Read the named table with an explicit schema."""
        return files.read_table(self.spark, self.path(name), schema, f"table {name}")

    def responses(self, name: str, schema: str) -> DataFrame:
        """Read a platform's response table. The result is empty if no data has landed, e.g. for an unused platform."""
        return files.read_or_empty(self.spark, self.path(name), schema)

    def snapshots(self) -> DataFrame:
        """Read the raw records of all snapshots written so far."""
        return read_snapshots(self.spark, self.path("outage_records"))

    def snapshot_files(self) -> DataFrame:
        """Read the snapshot file listing for all collectors, or the pass listing of a snapshot store."""
        store = SnapshotStore(self.spark, self.path("outage_records"))
        return (
            store.listing()
            if store.last_load()
            else self.read("snapshot_files", schemas.SNAPSHOT_FILES)
        )

    def standby_snapshots(self) -> DataFrame:
        """Read the raw records from the standby collectors."""
        return read_snapshots(self.spark, self.path("standby_records"))

    def forecasts(self) -> DataFrame:
        """Read all forecast model output."""
        return self.read("forecasts", schemas.FORECASTS)

    def counties(self) -> DataFrame:
        """Read the county boundaries."""
        return read_counties(self.spark, self.path("counties"))

    def reference_series(self) -> DataFrame:
        """Read the independent county-hour series used to validate labels."""
        return read_reference_series(self.spark, self.path("reference_series"))

    def area_crosswalk(self) -> DataFrame:
        """Read the mapping from each utility's area labels to counties."""
        return self.read("area_crosswalk", schemas.AREA_CROSSWALK)

    def polls(self) -> DataFrame:
        """Read the ingested polls, one row per poll of a utility."""
        return self.read("polls", schemas.POLLS)

    def tile_payloads(self) -> DataFrame:
        """Read the raw tile responses from tiled maps."""
        return self.read("tile_payloads", schemas.TILE_PAYLOADS)

    def feature_pages(self) -> DataFrame:
        """Read the raw result pages from feature layers."""
        return self.read("feature_pages", schemas.FEATURE_PAGES)

    def registry(self) -> DataFrame:
        """Read the source registry."""
        return read_registry(self.spark, self.path("registry"))

    def registry_edits(self) -> DataFrame:
        """Read the pending registry edits."""
        return self.read("registry_edits", schemas.REGISTRY_EDITS)

    def roster(self) -> DataFrame:
        """Read the unranked list of candidate utilities."""
        return read_roster(self.spark, self.path("roster"))

    def map_pages(self) -> DataFrame:
        """Read the raw results of map URL probes."""
        return self.read("map_pages", schemas.MAP_PAGES)
