"""As-of (point-in-time) join of events to the version of their key in effect at the event time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, struct

from darkhour.operators.ordering import with_running_totals
from darkhour.operators.rows import first_per_key


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    at: str,
    since: str,
    tie: str,
) -> DataFrame:
    """Add to each event the non-key columns of its key's latest version with ``since`` <= the event time ``at``.

    A version with a null ``since`` has always been in effect. Among versions with the same start time, the highest
    ``tie`` wins, and duplicates are dropped. Events with no matching version, a null key or a null time get nulls.

    Versions and distinct event times are unioned into one timeline and numbered by a running count of versions.
    Each event joins to at most one version, and a key skewed in either input is spread across all tasks.
    """
    value_cols = [name for name in versions.columns if name not in keys]
    version_starts = first_per_key(versions, [*keys, since, tie], tie).select(
        *keys, col(since).alias(at), struct(*value_cols).alias("_version")
    )
    timeline = version_starts.unionByName(
        events.select(*keys, at).distinct(), allowMissingColumns=True
    )
    is_version = isnotnull("_version")
    sort_cols = [at, ~is_version, col("_version")[tie]]
    numbered_df = with_running_totals(
        timeline, sort_cols, {"_number": is_version.cast("int")}, within=keys
    )
    event_times = numbered_df.where(~is_version).drop("_version")
    effective_versions = event_times.join(
        numbered_df.where(is_version).drop(at), [*keys, "_number"]
    )
    return events.join(effective_versions, [*keys, at], "left").select(
        *events.columns, "_version.*"
    )
