"""Build a training mix from raw documents: filter toxicity, deduplicate, decontaminate, then mix the sources.

Each stage takes the session, the previous stage's output, and the data directory containing the labels and
the benchmark. The first four are filters that return rows unchanged, including extra columns. In all five,
null text is treated as empty, null ids sort last, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from darkhour.llm.decontamination import drop_contaminated
from darkhour.llm.exact_dedup import drop_exact_duplicates
from darkhour.llm.queries import read, build_source_mixer, train_toxicity_model
from darkhour.llm.simhash import drop_near_duplicates
from darkhour.llm.toxicity import drop_toxic
from darkhour.sources.scratch import materialize_to_parquet


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in ``sf_dir``. Duplicate rows get the same result."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that are identical apart from whitespace, keeping one row with the smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per connected component of SimHashes within Hamming distance 2."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark in ``sf_dir``. Duplicate rows get the same result."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows to meet each source's target, adding or replacing ``epoch`` to number the copies."""
    return build_source_mixer().mix(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("decontamination", remove_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from the documents in ``sf_dir``, materializing each stage's output to Parquet."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir))
    return docs
