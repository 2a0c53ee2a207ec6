"""Tests for the corpus queries and pipeline on sample tables, empty tables and synthetic data."""

import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from html import unescape
from zlib import crc32

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from darkhour.llm import queries, statements
from tests.builders import make_arrow_table
from tests.comparison import diff_results, run_sql
from tests.llm.texts import random_text, records, with_clashing_columns

EXPECTED_COLUMNS = {
    queries.exact_duplicates: "doc_id keep_id group_size kept text_sha256",
    queries.document_languages: "doc_id held_out lang_pred score",
    queries.url_verdicts: "page_id host path rule verdict template purity",
    queries.benchmark_contamination: "doc_id contaminated n_items similarity matches",
    queries.without_repeated_lines: "doc_id text removed n_lines_removed",
    queries.page_texts: "page_id url text n_chars",
    queries.toxicity_scores: "doc_id held_out score predicted",
    queries.without_repeated_passages: "doc_id text removed n_chars_removed",
    queries.near_duplicates: "doc_id fingerprint component_id",
    queries.source_mix: "doc_id size source_size target taken",
    queries.quality_scores: "doc_id held_out score predicted",
    queries.embedding_codes: "vec_id code error label_error codebooks_sha256",
    queries.benchmark_rankings: "item_id rank doc_id score",
    corpus_pipeline.run: "doc_id text lang source n_chars epoch",
}


def write_corpus(data_dir, **tables: list) -> str:
    for name, schema in queries.SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_queries(spark, data_dir: str, query_fns: list) -> dict:
    """Run the queries concurrently, since each is too small to saturate the machine."""
    with ThreadPoolExecutor(4) as pool:
        return dict(
            zip(
                query_fns,
                pool.map(lambda query: query(spark, data_dir).toArrow(), query_fns),
            )
        )


@pytest.fixture(scope="module")
def sample(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def results(spark, sample) -> dict:
    return run_queries(
        spark,
        sample,
        [query for query in EXPECTED_COLUMNS if query != corpus_pipeline.run],
    )


def beside(result, sample: str, table_name: str) -> list[tuple[dict, dict]]:
    """Join a sample table to a query result by ID and return (input row, result row) pairs."""
    id_col = result.column_names[0]
    rows_by_id = {row[id_col]: row for row in result.to_pylist()}
    return [
        (row, rows_by_id[row[id_col]])
        for row in pq.read_table(f"{sample}/{table_name}.parquet").to_pylist()
    ]


def test_queries_return_one_row_per_input_row(results, sample):
    tables_by_id_col = {
        "doc_id": "documents",
        "page_id": "pages",
        "vec_id": "embeddings",
    }
    for query in results.keys() - {queries.benchmark_rankings}:
        input_table = pq.read_table(
            f"{sample}/{tables_by_id_col[results[query].column_names[0]]}.parquet"
        )
        assert sorted(results[query][0].to_pylist()) == sorted(
            input_table[0].to_pylist()
        )


def test_empty_tables_return_empty_results_with_expected_columns(spark, tmp_path):
    for query, result in run_queries(
        spark, write_corpus(tmp_path), list(EXPECTED_COLUMNS)
    ).items():
        assert (result.num_rows, result.column_names) == (
            0,
            EXPECTED_COLUMNS[query].split(),
        )


def test_exact_duplicates_match_reference_sql(results, sample):
    assert (
        diff_results(
            results[queries.exact_duplicates],
            run_sql(sample, statements.EXACT_DUPLICATES_SQL),
        )
        == []
    )


def test_url_rule_verdicts_match_reference_sql(results, sample):
    rule_verdicts = (
        results[queries.url_verdicts].drop_null().drop_columns(["template", "purity"])
    )
    assert (
        diff_results(rule_verdicts, run_sql(sample, statements.URL_RULE_VERDICTS_SQL))
        == []
    )


def test_rankings_match_reference_sql(results, sample):
    assert (
        diff_results(
            results[queries.benchmark_rankings],
            run_sql(sample, statements.BENCHMARK_RANKINGS_SQL),
        )
        == []
    )


def test_held_out_quality_accuracy(results, sample):
    pairs = beside(results[queries.quality_scores], sample, "labels")
    assert all(
        result["held_out"] == (crc32(str(label["doc_id"]).encode()) % 5 == 0)
        for label, result in pairs
    )
    is_correct = [
        label["quality"] == result["predicted"]
        for label, result in pairs
        if result["held_out"]
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct)


def test_quality_training_excludes_held_out_rows(spark, tmp_path):
    held_out = {doc_id: crc32(str(doc_id).encode()) % 5 == 0 for doc_id in range(200)}
    docs = [
        (doc_id, "### ###" if is_held_out else "plain")
        for doc_id, is_held_out in held_out.items()
    ]
    labels = [
        (doc_id, int(not is_held_out)) for doc_id, is_held_out in held_out.items()
    ]
    scores = queries.quality_scores(
        spark, write_corpus(tmp_path, documents=docs, labels=labels)
    ).toArrow()
    assert len(scores["score"].unique()) == 1


def test_held_out_language_accuracy(results, sample):
    pairs = beside(results[queries.document_languages], sample, "documents")
    assert all(
        result["held_out"] == (crc32(str(doc["doc_id"]).encode()) % 4 == 2)
        for doc, result in pairs
    )
    is_correct = [
        doc["lang"] == result["lang_pred"]
        for doc, result in pairs
        if result["held_out"]
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


@pytest.fixture(scope="module")
def toxicity_verdicts(spark, data_root) -> Counter:
    """Return the held-out confusion matrix for the largest sample, keyed by (label, prediction)."""
    data_dir = str(data_root / "sf0.1")
    pairs = beside(
        queries.toxicity_scores(spark, data_dir).toArrow(), data_dir, "labels"
    )
    return Counter(
        (label["toxic"], result["predicted"])
        for label, result in pairs
        if result["held_out"]
    )


def test_held_out_toxicity_precision(toxicity_verdicts):
    assert (
        toxicity_verdicts[1, 1]
        >= 0.9 * (toxicity_verdicts[1, 1] + toxicity_verdicts[0, 1])
        > 90
    )


def test_held_out_toxicity_recall(toxicity_verdicts):
    assert toxicity_verdicts[1, 1] >= 0.9 * (
        toxicity_verdicts[1, 1] + toxicity_verdicts[1, 0]
    )


def test_language_and_toxicity_training_excludes_held_out_rows(spark, tmp_path):
    held_out = {doc_id: crc32(str(doc_id).encode()) % 4 == 2 for doc_id in range(200)}
    docs = [
        (doc_id, *(("zorblat", "zz") if is_held_out else ("plain", "en")))
        for doc_id, is_held_out in held_out.items()
    ]
    labels = [(doc_id, 1, int(is_held_out)) for doc_id, is_held_out in held_out.items()]
    data_dir = write_corpus(tmp_path, documents=docs, labels=labels)
    languages, scores = run_queries(
        spark, data_dir, [queries.document_languages, queries.toxicity_scores]
    ).values()
    assert set(languages["lang_pred"].to_pylist()) == {"en"} and set(
        scores["predicted"].to_pylist()
    ) == {0}


def test_page_texts_match_article_content(results, sample):
    for page, result in beside(results[queries.page_texts], sample, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(unescape(block).split()) for block in re.split("<[^>]*>", article)
        )
        assert result["text"] == "\n\n".join(filter(None, blocks)) and result[
            "n_chars"
        ] == len(result["text"])


def test_flags_exactly_the_documents_containing_a_benchmark_item(results, sample):
    def normalize(text: str) -> str:
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    items = [
        normalize(text)
        for text in pq.read_table(f"{sample}/benchmark.parquet")["text"].to_pylist()
    ]
    pairs = beside(results[queries.benchmark_contamination], sample, "documents")
    assert any(result["contaminated"] for _, result in pairs)
    assert all(
        result["contaminated"] == any(map(normalize(doc["text"]).__contains__, items))
        for doc, result in pairs
    )


def test_each_source_is_within_half_a_document_of_target_size(results, sample):
    pairs = beside(results[queries.source_mix], sample, "documents")
    assert all(
        result["taken"] in [n * len(doc["text"].encode().split()) for n in range(4)]
        for doc, result in pairs
    )
    for source in {doc["source"] for doc, _ in pairs}:
        rows = [result for doc, result in pairs if doc["source"] == source]
        assert (
            abs(sum(row["taken"] for row in rows) - rows[0]["target"])
            <= max(row["size"] for row in rows) / 2 + 0.5
        )


def test_each_pipeline_stage_drops_only_expected_documents(spark, tmp_path):
    item = random_text("item", 30)
    long_text = random_text("long", 20_000)
    # Every document with an odd ID below 100 contains the synthetic toxic word.
    texts = {
        doc_id: random_text(doc_id, 30) + " zorblat" * (doc_id % 2)
        for doc_id in range(100)
    }
    texts |= {
        100: long_text,
        101: long_text.replace(" ", "\n"),
        102: long_text.upper(),
        103: f"{random_text(-1, 50)} {item}",
    }
    texts |= {104: None, 105: "", None: "no id"}
    rows = [
        (doc_id, text, None, None if doc_id == 100 else "web", None)
        for doc_id, text in texts.items()
    ]
    labels = [(doc_id, None, doc_id % 2) for doc_id in range(80)]
    data_dir = write_corpus(
        tmp_path, documents=[*rows, rows[0]], labels=labels, benchmark=[(1, item)]
    )

    docs_df, remaining_ids = with_clashing_columns(
        queries.read(spark, data_dir, "documents"), "score"
    ), set(texts)
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [set(range(1, 100, 2)), {101, 105}, {102}, {103}]
    ):
        filtered_df = stage(spark, docs_df, data_dir)
        remaining_ids = remaining_ids - dropped_ids
        assert filtered_df.columns == docs_df.columns
        docs_df = spark.createDataFrame(filtered_df.toArrow())
        assert {row["doc_id"] for row in records(docs_df, "score")} == remaining_ids
    assert docs_df.count() == len(remaining_ids)

    copy_counts = (
        corpus_pipeline.run(spark, data_dir).groupBy("doc_id").count().collect()
    )
    assert dict(copy_counts) == dict.fromkeys(remaining_ids, 3) | {100: 1}
