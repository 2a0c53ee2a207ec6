"""Find runs of consecutive events per key (gaps and islands), allowing for heavily skewed keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    equal_null,
    expr,
    floor,
    isnull,
    lag,
    lead,
    lit,
    spark_partition_id,
    struct,
    unix_micros,
    when,
)

from darkhour.functions.times import MICROS_PER_SECOND, micros_between


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    max_gap_seconds: Column | float,
    **agg_funcs: Callable[[str], Column],
) -> DataFrame:
    """Merge each key's time spans (first_at, last_at) that are at most ``max_gap_seconds`` apart.

    Each keyword argument maps an additional column to its aggregate function, such as F.max or F.sum.
    The output has the same structure as the input, so it can be merged incrementally with later spans.

    Spans that start in the same time bucket of width ``max_gap_seconds`` always merge, so they are pre-aggregated
    before the shuffle. The remaining rows per key are bounded by the time range, regardless of input size.
    """
    max_gap_micros = lit(max_gap_seconds).cast("double") * MICROS_PER_SECOND
    agg_funcs = {"first_at": F.min, "last_at": F.max, **agg_funcs}
    aggregates = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    buckets = spans.groupBy(
        *keys, floor(unix_micros("first_at") / max_gap_micros).alias("_slot")
    ).agg(*aggregates)

    window = Window.partitionBy(*keys).orderBy("_slot")
    previous_max_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        buckets.withColumn(
            "_starts_run", micros_between(previous_max_end, "first_at") > max_gap_micros
        )
        .withColumn(
            "_run",
            count_if("_starts_run").over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(*keys, "_run")
        .agg(*aggregates)
        .drop("_run")
    )


def find_equal_value_runs(
    events: DataFrame,
    keys: Sequence[str],
    value_col: str,
    order_by: Sequence[str],
    min_events: int = 1,
) -> DataFrame:
    """Return one row per maximal run of at least ``min_events`` consecutive equal-valued events within a key.

    In addition to the key and value columns, the result has ``first`` and ``last`` (structs of the ``order_by``
    columns), ``n_events``, and ``is_latest``, which flags the run containing a key's last event.

    Runs are first found within balanced range partitions. Only a key's first and last run in a partition
    can cross a partition boundary, so only those two are merged across partitions.
    """
    partitioned = (
        events.select(*keys, value_col, *order_by)
        .repartitionByRange(*keys, *order_by)
        .select(
            *keys,
            value_col,
            spark_partition_id().alias("_slice"),
            struct(*order_by).alias("first"),
        )
    )
    window_keys = [*keys, "_slice"]
    local_runs = _merge_adjacent_runs(
        partitioned,
        window_keys,
        value_col,
        col("first"),
        lit(1),
        may_continue=lit(True),
    )
    candidate_runs = local_runs.where(f"_opens OR _closes OR n_events >= {min_events}")
    regrouped_runs = candidate_runs.withColumn(
        "_slice", expr("IF(_opens OR _closes, NULL, _slice)")
    )
    runs = _merge_adjacent_runs(
        regrouped_runs,
        window_keys,
        value_col,
        col("last"),
        col("n_events"),
        may_continue=col("_opens"),
    ).where(f"n_events >= {min_events}")
    return runs.withColumn("is_latest", expr("_closes AND _slice IS NULL")).drop(
        "_slice", "_opens", "_closes"
    )


def _merge_adjacent_runs(
    segments: DataFrame,
    window_keys: list[str],
    value_col: str,
    last: Column,
    n_events: Column,
    may_continue: Column,
) -> DataFrame:
    """Merge adjacent segments with equal values, and flag the first and last run in each window partition.

    Each run is derived from its two end segments and a running count. This avoids a groupBy, so one sort suffices.
    """
    window = Window.partitionBy(*window_keys).orderBy("first")
    is_first, is_last = (
        isnull(offset_func(lit(1)).over(window)) for offset_func in (lag, lead)
    )
    merges_with_previous = may_continue & equal_null(
        value_col, lag(value_col).over(window)
    )
    merges_with_next = lead(may_continue).over(window) & equal_null(
        value_col, lead(value_col).over(window)
    )
    boundaries = segments.select(
        *window_keys,
        value_col,
        "first",
        last.alias("last"),
        n_events.alias("_own"),
        F.sum(n_events)
        .over(window.rowsBetween(Window.unboundedPreceding, 0))
        .alias("_so_far"),
        is_first.alias("_opens"),
        is_last.alias("_closes"),
        (is_first | ~merges_with_previous).alias("_starts_run"),
        (is_last | ~merges_with_next).alias("_ends_run"),
    ).where("_starts_run OR _ends_run")
    run_start = expr("struct(first, _so_far - _own AS n_before, _opens)")
    return (
        boundaries.withColumn(
            "_start",
            when(col("_starts_run"), run_start).otherwise(lag(run_start).over(window)),
        )
        .where("_ends_run")
        .selectExpr(
            *window_keys,
            value_col,
            "_start.first",
            "last",
            "_so_far - _start.n_before AS n_events",
            "_start._opens",
            "_closes",
        )
    )
