"""The platform reader interface used by the collection stage."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import cached_property
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from darkhour.functions.payloads import parse_response
from darkhour.operators.rows import with_column_evaluated_once
from darkhour.sources import files, schemas

# Columns that identify a row's poll. Verdicts, entries and records all include them.
POLL_COLUMNS = ["poll_id", "collector_id", "pass_at", "utility_id", "observed_at"]

RECORD_COLUMNS = ["customers_out", "latitude", "longitude", "area_name", "raw_id"]

# Reads a landing table, given its name and schema.
TableReader = Callable[[str, str], DataFrame]


def with_body(responses: DataFrame) -> DataFrame:
    """Add ``body``, the parsed payload; null unless the request succeeded and returned valid JSON."""
    return with_column_evaluated_once(
        responses, "body", parse_response(col("http_status"), col("payload"))
    )


class Platform(ABC):
    """Base class for reading the landed polls of all utilities on one platform as a single batch.

    A bad response produces a row with a failure reason instead of raising, so one utility cannot abort a pass.
    """

    #: Platform name used in the registry.
    name: ClassVar[str]
    #: Default value of each config setting.
    defaults: ClassVar[dict[str, object]] = {}
    #: Settings required to fetch any data.
    endpoints: ClassVar[tuple[str, ...]] = ()
    #: Name and schema of the table holding a poll's follow-up responses, if any.
    response_table: ClassVar[tuple[str, str] | None] = None
    #: Key columns of the response table, shared by a request and its retries.
    request_key: ClassVar[list[str]] = []

    def __init__(self, dispatched_polls: DataFrame, read_table: TableReader):
        platform_polls = dispatched_polls.where(col("platform") == self.name).where(
            "skip_reason IS NULL"
        )
        self.polls = platform_polls.withColumns(self.settings())
        self._read_table = read_table

    @cached_property
    def responses(self) -> DataFrame:
        """The platform's response table."""
        return self._read_table(*self.response_table)

    @classmethod
    def settings(cls) -> dict[str, Column]:
        """Return the effective settings from a registry entry's ``config``, falling back to the defaults."""
        return {
            name: coalesce(f"config.{name}", lit(default))
            for name, default in cls.defaults.items()
        }

    @abstractmethod
    def verdicts(self) -> DataFrame:
        """Return one row per poll with its failure ``reason`` (null on success) and the offending ``payload``."""

    @abstractmethod
    def entries(self) -> DataFrame:
        """Return all entries in the responses of successful polls; ``customers_out`` is null if unparseable."""

    def records(self, counties: DataFrame | None = None) -> DataFrame:
        """Return the entries that qualify as outage records, including ``RECORD_COLUMNS``."""
        return self.entries().where("customers_out IS NOT NULL")

    def with_outline(self, records: DataFrame) -> DataFrame:
        """Add ``outline_centre``, the (x, y) of a polygon record. Null by default, as most platforms report none."""
        return records.withColumn(
            "outline_centre", lit(None).cast("STRUCT<x: DOUBLE, y: DOUBLE>")
        )

    def unresolved(self, counties: DataFrame) -> DataFrame:
        """Return the unresolved county names of each poll's dropped records. Most platforms use no county names."""
        return files.empty_table(counties.sparkSession, schemas.UNRESOLVED_NAMES)
