"""Spreadsheet-compatible CSV I/O with a header row, quotes escaped by doubling, and lossless text round trips."""

from pyspark.sql import DataFrame, SparkSession

from darkhour.sources import files

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str, order_by: str) -> None:
    """Overwrite a CSV table. Rows are sorted by ``order_by`` across part files read in filename order."""
    df.orderBy(order_by).write.mode("overwrite").csv(path, lineSep="\n", **_CSV_OPTIONS)


def read_csv(
    spark: SparkSession, path: str, schema: str, line_end: str | None = "\n"
) -> DataFrame:
    """Read CSV with an explicit schema. Unquoted empty fields are null and quoted ones are empty strings.

    Pass ``line_end=None`` to auto-detect line endings in files from other tools. This also
    normalizes line breaks inside quoted fields.
    """
    return spark.read.schema(schema).csv(
        files.require_path(spark, path, "CSV file"),
        multiLine=True,
        lineSep=line_end,
        # Spark reads any field equal to nullValue as null, so the default would also null quoted empty strings.
        nullValue="\uffff",
        mode="FAILFAST",
        **_CSV_OPTIONS,
    )
