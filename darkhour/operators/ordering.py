"""Row numbers and running totals that avoid moving a whole table or group into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, lit, spark_partition_id, struct

from darkhour.sources.scratch import checkpoint


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    sum_exprs: dict[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a cumulative sum, including the current row, for each named expression in ``sum_exprs``.

    Rows are range-partitioned and summed within each partition, then offset by the same group's
    total from the preceding partitions. The ordering must have no ties within a group.
    """
    running_window = (
        Window.partitionBy("_slice", "_group")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Range boundaries are sampled, so checkpoint to keep the partitions consistent across both reads.
    partitioned = checkpoint(
        df.repartitionByRange(*within, *order_by)
        .withColumns(
            {"_slice": spark_partition_id(), "_group": struct(lit(0), *within)}
        )
        .withColumns(
            {name: F.sum(expr).over(running_window) for name, expr in sum_exprs.items()}
        )
    )
    preceding_window = (
        Window.partitionBy("_group")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy("_slice", "_group")
        .agg(*(F.sum(expr).alias(name) for name, expr in sum_exprs.items()))
        .select(
            "_slice",
            "_group",
            count("*").over(preceding_window).alias("_n_earlier"),
            struct(
                *(F.sum(name).over(preceding_window).alias(name) for name in sum_exprs)
            ).alias("_carried"),
        )
        .where("_n_earlier > 0")
    )
    # Only a partition's first group can start in an earlier one, so this broadcasts at most one row per partition.
    return (
        partitioned.join(broadcast(offsets), ["_slice", "_group"], "left")
        .withColumns(
            {
                name: F.expr(f"{name} + coalesce(_carried.{name}, 0)")
                for name in sum_exprs
            }
        )
        .select(*df.columns, *sum_exprs)
    )


def with_position(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number in the given order, either globally or within groups."""
    return with_running_totals(df, order_by, {output_col: lit(1)}, within)
