"""I/O for the JSON source registry and the roster of candidate utilities."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    current_timestamp,
    expr,
    struct,
    try_variant_get,
)

from darkhour.errors import InputError
from darkhour.sources import files, schemas
from darkhour.sources.csv_files import read_csv

# Alternative field names accepted in manually maintained registry files.
ENTRY_ALIASES = {
    "priority_rank": "_priority_rank",
    "outage_map_url": "_outage_map_url",
    "remark": "_comment",
}
CONFIG_ALIASES = {
    "root_quadkeys": "seed_quadkeys",
    "row_filter": "where",
    "state_code": "state",
}

RANKED_ROSTER_SCHEMA = """
    rank BIGINT, utility_id STRING, utility_name STRING, parent STRING, states STRING,
    customers_k BIGINT, platform_guess STRING, outage_map_url STRING
"""


class RegistryStore:
    """A versioned registry stored as JSON.

    A version becomes visible on commit and is immutable afterwards. An interrupted write therefore
    leaves the previous registry intact, and earlier versions remain as an audit trail.
    """

    SCHEMA = f"{schemas.REGISTRY}, origin STRING, source_id BIGINT"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def version(self) -> int:
        """Return the current version number, or 0 for an empty store."""
        return files.last_commit(self.spark, self.folder)

    def read(self) -> DataFrame:
        """Read the current entries, including their provenance from the last update."""
        version = self.version()
        if not version:
            raise InputError(f"No registry found at {self.folder}.")
        return self.spark.read.schema(self.SCHEMA).json(
            f"{self.folder}/version-{version}", mode="FAILFAST"
        )

    def write(self, entries_df: DataFrame) -> DataFrame:
        """Commit the entries as a new version and read them back."""
        version = self.version() + 1
        entries_df.write.mode("overwrite").json(f"{self.folder}/version-{version}")
        files.commit(self.spark, self.folder, version)
        return self.read()


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    """Read a registry from a store directory, a manually maintained JSON array, or a Parquet table."""
    store = RegistryStore(spark, files.require_path(spark, path, "registry"))
    if store.version():
        return store.read().drop("origin", "source_id")
    if path.endswith(".json"):
        return _read_json_list(spark, path)
    return spark.read.schema(schemas.REGISTRY).parquet(path)


def read_edits(spark: SparkSession, path: str) -> DataFrame:
    """Read registry edits from Parquet or a JSON array. JSON entries get the current time as ``submitted_at``."""
    if not path.endswith(".json"):
        return files.read_table(spark, path, schemas.REGISTRY_EDITS, "registry edits")
    entries_df = _read_json_list(
        spark, files.require_path(spark, path, "registry edits")
    )
    if not entries_df.where("utility_id IS NULL").isEmpty():
        raise InputError(f"An entry in {path} has no utility_id.")
    return entries_df.withColumnRenamed("entry_id", "edit_id").withColumn(
        "submitted_at", current_timestamp()
    )


def _read_json_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON array of entries, numbered by position because a utility's last entry takes precedence."""

    def extract_field(
        parent_path: str, name: str, data_type: str, aliases: dict[str, str]
    ) -> Column:
        candidate_keys = [name, aliases[name]] if name in aliases else [name]
        return coalesce(
            *(
                try_variant_get("entry", f"{parent_path}.{key}", data_type)
                for key in candidate_keys
            )
        ).alias(name)

    raw_df = spark.read.text(path, wholetext=True)
    entries_df = raw_df.selectExpr(
        "posexplode(CAST(parse_json(value) AS ARRAY<VARIANT>)) AS (place, entry)"
    )
    top_level_fields = (
        files.empty_table(spark, schemas.REGISTRY).drop("entry_id", "config").dtypes
    )
    config_columns = [
        extract_field("$.config", name, data_type, CONFIG_ALIASES)
        for name, data_type in schemas.CONFIG_FIELDS.items()
    ]
    return entries_df.select(
        expr("CAST(place + 1 AS BIGINT) AS entry_id"),
        *(
            extract_field("$", name, data_type, ENTRY_ALIASES)
            for name, data_type in top_level_fields
        ),
        struct(*config_columns).alias("config"),
    )


def read_roster(spark: SparkSession, path: str) -> DataFrame:
    """Read a roster from a Parquet table, or from a ranked CSV file whose rank is used as ``line_id``."""
    if path.endswith(".csv"):
        ranked_df = read_csv(spark, path, RANKED_ROSTER_SCHEMA, line_end=None)
        return ranked_df.withColumnsRenamed(
            {"rank": "line_id", "parent": "parent_company"}
        )
    return files.read_table(spark, path, schemas.ROSTER, "roster")
