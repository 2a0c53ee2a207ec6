"""Input stages shared by most queries."""

from functools import cached_property

from pyspark.sql import DataFrame

from darkhour.operators import crosscheck, labels, placement
from darkhour.operators.records import filter_valid_timestamps
from darkhour.operators.spatial import CountyIndex
from darkhour.sources.tables import Tables


class Inputs(Tables):
    """Source tables in a data directory and the lazily evaluated DataFrames derived from them."""

    @cached_property
    def index(self) -> CountyIndex:
        """Spatial index of the counties for point lookups."""
        return CountyIndex(self.counties())

    def records(self, *, strict: bool) -> DataFrame:
        """Return the loaded record table's rows if ``strict``, otherwise all rows with any ISO-8601 timestamp."""
        return filter_valid_timestamps(self.snapshots(), strict=strict)

    def placed(self, *, strict: bool) -> DataFrame:
        """Return the records assigned to a county."""
        return placement.place(self.records(strict=strict), self.index)

    def labels(self) -> DataFrame:
        """Return the county-hour labels."""
        return labels.build_peak_labels(self.placed(strict=False))

    def clean_series(self) -> DataFrame:
        """Return the reference series with one valid value per county-hour."""
        return crosscheck.clean_series(self.reference_series())

    def pairs(self) -> DataFrame:
        """Join the labels with the raw reference series."""
        return crosscheck.join_with_reference(self.labels(), self.reference_series())
