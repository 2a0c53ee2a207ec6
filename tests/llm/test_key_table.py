"""Tests for joins against a document key table, using a broadcast or a Bloom filter."""

import pytest

from darkhour.llm import key_table
from darkhour.llm.decontamination import drop_contaminated
from darkhour.llm.documents import pack_documents
from darkhour.llm.simhash import drop_near_duplicates
from tests.builders import make_df, collect_sorted_rows
from tests.llm.texts import make_corpus_df, random_text


@pytest.mark.parametrize(
    "max_bytes, max_words",
    [(10**6, 1), (0, 1000), (0, 1)],
    ids=["small", "large", "huge"],
)
def test_matched_and_unmatched_rows_are_independent_of_join_strategy(
    spark, monkeypatch, max_bytes, max_words
):
    monkeypatch.setattr(key_table, "MAX_BROADCAST_BYTES", max_bytes)
    monkeypatch.setattr(key_table, "MAX_FILTER_WORDS", max_words)
    rows = [
        (None, "listed"),
        (None, None),
        *((n // 2, "listed" if n % 7 < 2 else "other") for n in range(600)),
    ]
    docs_df = pack_documents(make_corpus_df(spark, rows), "doc_id", "text")
    table = key_table.KeyTable(
        docs_df.where("row.text = 'listed'").select("key").distinct()
    )
    assert collect_sorted_rows(table.beside(docs_df), "row.*") == collect_sorted_rows(
        docs_df.where("row.text = 'listed'"), "row.*"
    )
    assert collect_sorted_rows(table.others(docs_df), "row.*") == collect_sorted_rows(
        docs_df.where("NOT row.text <=> 'listed'"), "row.*"
    )


def test_drops_near_duplicates_and_contaminated_documents_without_shuffling_text(
    spark, many_partitions, capsys
):
    docs_df = make_df(
        spark,
        "doc_id BIGINT, text STRING",
        [(n, random_text(n % 3, 30)) for n in range(4)],
    )
    benchmark_df = make_df(
        spark, "item_id BIGINT, text STRING", [(1, random_text(1, 20))]
    )
    for filtered_df in (
        drop_near_duplicates(docs_df),
        drop_contaminated(docs_df, benchmark_df),
    ):
        filtered_df.explain()
        assert (
            "hashpartitioning" not in capsys.readouterr().out
            and filtered_df.count() == 3
        )
