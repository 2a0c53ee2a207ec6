"""Row-level DataFrame helpers shared across operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode


def first_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given sort order.

    Spark also applies the window group limit before the shuffle, so a hot key shuffles only one row per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).where("_place = 1").drop("_place")


def skew_aware_join(
    df: DataFrame, lookup: DataFrame, join_keys: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table that was just aggregated to one row per key.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle. The
    lookup table is already partitioned by the join key and would not be shuffled, so a rebalance hint forces it.
    """
    return df.join(lookup.hint("rebalance"), join_keys, how)


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like withColumn, but evaluate the expression only once per row regardless of downstream use.

    Predicate pushdown inlines a regular column's expression into every filter pushed past it, which
    would parse a payload once per condition. Wrapping it in a generator acts as an optimization barrier.
    """
    return df.withColumn(name, explode(array(expr)))
