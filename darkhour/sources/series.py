"""Readers for county-hour series exported by other tools: the reference series and external label tables."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit
from pyspark.sql.types import NumericType, TimestampType

from darkhour.errors import InputError
from darkhour.functions.text import county_code
from darkhour.sources import files

REQUIRED_COLUMNS = ("fips", "time_block", "customers_out")


def read_reference_series(spark: SparkSession, path: str) -> DataFrame:
    """Read the reference series with five-character FIPS codes, UTC timestamps and counts as doubles."""
    return _read_series(spark, path, "reference series", "double").select(
        *REQUIRED_COLUMNS
    )


def read_labels(spark: SparkSession, path: str) -> DataFrame:
    """Read a label table, normalizing its keys to match the reference series."""
    return _read_series(spark, path, "label table", "bigint")


def _read_series(
    spark: SparkSession, path: str, dataset_name: str, count_type: str
) -> DataFrame:
    """Read and normalize a series. Column types vary by export, so the schema is inferred and then validated."""
    try:
        raw_df = spark.read.parquet(files.require_path(spark, path, dataset_name))
    except (AnalysisException, Py4JJavaError) as error:
        raise InputError(
            f"The {dataset_name} at {path} can't be read as Parquet."
        ) from error
    return normalize_series(raw_df, dataset_name, count_type)


def normalize_series(df: DataFrame, dataset_name: str, count_type: str) -> DataFrame:
    """Validate the required columns of an exported series and normalize its keys and count type.

    FIPS codes exported as numbers may have lost their leading zeros. Timestamps without a time zone are read as UTC.
    """
    for name in REQUIRED_COLUMNS:
        if name not in df.columns:
            raise InputError(
                f"The {dataset_name} lacks the column '{name}'; it needs {', '.join(REQUIRED_COLUMNS)}."
            )
    fips = col("fips")
    time_block = col("time_block")
    if isinstance(df.schema["fips"].dataType, NumericType):
        fips = fips.try_cast("bigint").cast("string")
    if not isinstance(df.schema["time_block"].dataType, TimestampType):
        time_block = _as_utc(time_block.cast("string"))
    customers_out = col("customers_out").try_cast(count_type)
    return df.withColumns(
        {
            "fips": county_code(fips),
            "time_block": time_block,
            "customers_out": customers_out,
        }
    )


def _as_utc(text: Column) -> Column:
    """Parse a timestamp, defaulting to UTC. With 'Z' appended, a string only parses if it had no time zone."""
    return coalesce(
        concat(text, lit("Z")).try_cast("timestamp"), text.try_cast("timestamp")
    )
