"""Helpers for building small test corpora. All texts, words and URLs in these tests are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df

# Column names that the operators use internally, for testing name collisions.
CLASHING_COLUMNS = [
    "key",
    "row",
    "hash",
    "content",
    "firsts",
    "fingerprint",
    "words",
    "position",
    "_salt",
    "_place",
    "a.b",
]


def random_text(
    seed: object, n_words: int, letters: str = "abcdefghiklmnoprstu"
) -> str:
    """Generate random words without punctuation. Texts from different seeds have no phrases in common."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(n_words)
    )


def lines(seed: object, n_lines: int, n_words: int = 6) -> list[str]:
    return [random_text((seed, line_number), n_words) for line_number in range(n_lines)]


def make_corpus_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame of (doc_id, text) rows spread across several partitions."""
    return make_df(spark, "doc_id BIGINT, text STRING", rows).repartition(3)


def with_clashing_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add `CLASHING_COLUMNS` and `extra_columns`, each with its own name as a literal value."""
    return df.withColumns(
        {name: lit(name) for name in [*CLASHING_COLUMNS, *extra_columns]}
    )


def records(df: DataFrame, *extra_columns: str) -> list[dict]:
    """Collect the rows as dicts, asserting that the clashing columns are unchanged."""
    rows = df.toArrow().to_pylist()
    assert all(
        row[name] == name
        for row in rows
        for name in [*CLASHING_COLUMNS, *extra_columns]
    )
    return rows
