"""Tests for salted group aggregation and bounded sampling."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from darkhour.errors import InputError
from darkhour.llm.documents import with_group_totals
from darkhour.llm.sampling import sample_labelled_texts


def test_group_totals_spread_skewed_key_across_partitions(spark, many_partitions):
    skewed_df = spark.range(4000, numPartitions=4).selectExpr(
        "id", "IF(id < 10, id, NULL) AS group"
    )
    totals_df = with_group_totals(
        skewed_df, ["group"], "id", n=(F.sum, lit(1)), least=(F.min, "id")
    )
    rows = totals_df.withColumn("task", spark_partition_id()).collect()
    assert {(row.group, row.n, row.least) for row in rows} == {
        (None, 3990, 10),
        *((n, 1, n) for n in range(10)),
    }
    assert len(rows) == 4000 and max(Counter(row.task for row in rows).values()) < 2000


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    labelled_df = spark.range(2000).selectExpr(
        "id", "lpad(id, 10, '0') AS text", "IF(id < 40, 'rare', 'common') AS label"
    )

    def draw_sample(df, **limits):
        return sample_labelled_texts(
            df.select("id", "text"), df.select("id", "label"), **limits
        )

    row_limited_sample = draw_sample(labelled_df, max_rows=60, max_bytes=10_000)
    class_counts = Counter(
        (example.label, example.class_size) for example in row_limited_sample
    )
    assert len(row_limited_sample) == 60 and 20 <= class_counts["rare", 40] <= 40
    byte_limited_sample = draw_sample(
        labelled_df.repartition(5), max_rows=1000, max_bytes=605
    )
    assert byte_limited_sample == row_limited_sample


def test_rejects_high_cardinality_labels(spark):
    df = spark.range(1500).selectExpr("id", "string(id)")
    with pytest.raises(InputError, match="different values"):
        sample_labelled_texts(df, df, max_rows=10, max_bytes=1000)
