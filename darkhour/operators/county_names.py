"""Resolve county names reported by utilities to FIPS codes, by exact match on the normalized name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, rlike, upper, when

from darkhour.functions.text import county_name_key, strip_whitespace, zero_pad
from darkhour.operators.rows import skew_aware_join

NAME_KEY = ["state_fp", "name_key"]


def build_name_lookup(counties: DataFrame) -> DataFrame:
    """Map each state and normalized name to a county. Duplicate names resolve to the last row in the file."""
    return (
        counties.groupBy("state_fp", county_name_key("county_name").alias("name_key"))
        .agg(
            expr("max(struct(file_row, fips)).fips AS fips"),
            expr("sort_array(collect_list(fips)) AS codes"),
        )
        .selectExpr(
            *NAME_KEY,
            "fips",
            "BIGINT(size(codes)) AS n_counties",
            "array_join(array_remove(codes, fips), ',') AS shadowed_fips",
        )
    )


def with_state_fips(frame: DataFrame, counties: DataFrame) -> DataFrame:
    """Add ``state_fp`` from a two-letter or numeric ``state_code``; null for any other code."""
    states = counties.groupBy(col("state_postal").alias("_code")).agg(
        F.min("state_fp").alias("state_fp")
    )
    numeric_code = when(rlike("_code", lit(r"\A\d+\z")), zero_pad("_code", 2))
    return (
        skew_aware_join(
            frame.withColumn("_code", upper(strip_whitespace("state_code"))),
            states,
            "_code",
            "left",
        )
        .withColumn("state_fp", coalesce("state_fp", numeric_code))
        .drop("_code")
    )


def resolve(frame: DataFrame, counties: DataFrame) -> DataFrame:
    """Add ``state_fp``, ``name_key`` and ``fips`` for ``county_text`` within ``state_code``."""
    keyed = with_state_fips(frame, counties).withColumn(
        "name_key", county_name_key("county_text")
    )
    return skew_aware_join(
        keyed, build_name_lookup(counties).select(*NAME_KEY, "fips"), NAME_KEY, "left"
    )


def resolve_spellings(entries: DataFrame, counties: DataFrame) -> DataFrame:
    """Count the distinct county spellings in each utility's feed entries and resolve each one once."""
    spelling_counts = (
        entries.where("county_text IS NOT NULL")
        .groupBy("utility_id", "state_code", "county_text")
        .agg(count("*").alias("n_entries"))
    )
    return resolve(spelling_counts, counties).select(
        "utility_id", "county_text", *NAME_KEY, "fips", "n_entries"
    )


def suggest_corrections(
    spellings: DataFrame, counties: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Suggest the closest county name in the same state for each unresolved spelling, within ``max_edits`` edits.

    A Levenshtein edit changes the length by at most one, so only names of similar length are compared.
    """
    candidates = build_name_lookup(counties).selectExpr(
        "state_fp AS known_state",
        "name_key AS known_key",
        "fips AS known_fips",
        f"explode(sequence(greatest(1, length(name_key) - {max_edits}), length(name_key) + {max_edits})) AS size",
    )
    edit_distance = f"levenshtein(name_key, known_key, {max_edits})"
    return (
        spellings.where("fips IS NULL")
        .join(
            candidates,
            expr(
                f"state_fp = known_state AND length(name_key) = size AND {edit_distance} >= 0"
            ),
            "left",
        )
        .groupBy("utility_id", "county_text", "n_entries")
        .agg(
            expr(
                f"min(struct({edit_distance} AS n_edits, known_fips AS suggested_fips)) AS best"
            )
        )
        .select(
            "utility_id",
            "county_text",
            "n_entries",
            "best.suggested_fips",
            "best.n_edits",
        )
    )
