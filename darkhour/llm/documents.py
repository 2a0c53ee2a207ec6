"""Helpers for document keys, passing columns through operators, and skew-safe group aggregation."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from darkhour.operators.rows import first_per_key


def empty_if_null(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast text to binary, so Python workers can receive it even if it is not valid UTF-8."""
    return empty_if_null(text).cast("binary")


def document_key(id_col: str, text_col: str) -> Column:
    """Build a non-null struct key that identifies and orders documents, even with null or duplicate ids."""
    return struct(
        isnull(id_col).alias("unnamed"),
        col(id_col).alias("id"),
        xxhash64(empty_if_null(text_col)).alias("text_hash"),
    )


def pack_documents(
    docs: DataFrame, id_col: str, text_col: str, **columns: Column
) -> DataFrame:
    """Pack documents as (key, row) plus the given columns. Nesting in ``row`` avoids column name collisions."""
    aliased_cols = (column.alias(name) for name, column in columns.items())
    return docs.select(
        document_key(id_col, text_col).alias("key"),
        struct("*").alias("row"),
        *aliased_cols,
    )


def unpack_documents(
    df: DataFrame, columns: dict[str, Column] | None = None
) -> DataFrame:
    """Restore the original columns of packed documents, adding or replacing the given ones."""
    row = col("row")
    for name, value in (columns or {}).items():
        row = row.withField(name, value)
    return df.select(row.alias("row")).select("row.*")


def deduplicate_by_key(df: DataFrame, keys: Sequence[str], text_col: str) -> DataFrame:
    """Keep the packed row with the smallest document key in each group, breaking ties on the non-text columns."""
    return first_per_key(df, keys, "key", to_json(col("row").dropFields(text_col)))


def salt(df: DataFrame, salt_by: str) -> Column:
    """Return a hash-based salt that spreads a group's rows over as many buckets as there are shuffle partitions."""
    return pmod(
        xxhash64(salt_by),
        lit(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))),
    )


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    **aggs: tuple[Callable[..., Column], Column | str],
) -> DataFrame:
    """Add group-level aggregates to each row, given as ``name=(F.sum, column)`` with F.sum, F.min or F.max.

    Unlike a plain window, this avoids shuffling a whole group to one partition. Groups are salted on
    ``salt_by``, and only one pre-aggregated row per salt bucket is combined. Null keys compare equal.
    """
    salted = df.withColumn("_salt", salt(df, salt_by))
    salted_keys = [*keys, "_salt"]
    group_totals = (
        salted.groupBy(*salted_keys)
        .agg(
            *(agg_func(column).alias(name) for name, (agg_func, column) in aggs.items())
        )
        .select(
            *(col(key).alias(f"_of_{key}") for key in salted_keys),
            *(
                agg_func(name).over(Window.partitionBy(*keys)).alias(name)
                for name, (agg_func, _) in aggs.items()
            ),
        )
    )
    join_condition = [col(key).eqNullSafe(col(f"_of_{key}")) for key in salted_keys]
    return salted.join(group_totals, join_condition).select(*df.columns, *aggs)
