"""Queries that run each corpus operator with its production settings on a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, expr, lower, lpad

from darkhour.llm.decontamination import contamination_report
from darkhour.llm.documents import with_group_totals
from darkhour.llm.exact_dedup import exact_duplicate_groups
from darkhour.llm.html_extraction import fit_token_weights, with_main_text
from darkhour.llm.language import fit_language_model, with_language
from darkhour.llm.line_dedup import remove_repeated_chunks
from darkhour.llm.mixing import SourceMixer, round_robin_weights
from darkhour.llm.quality import fit_quality_model, with_quality
from darkhour.llm.search import SearchIndex
from darkhour.llm.simhash import near_duplicate_groups
from darkhour.llm.substring_dedup import remove_repeated_passages
from darkhour.llm.toxicity import ToxicityModel, fit_toxicity_model, with_toxicity
from darkhour.llm.url_filter import ALLOW, BLOCK, classify_urls, url_contains_keyword
from darkhour.llm.vector_codes import fit_codebooks, with_codes
from darkhour.sources.scratch import materialize_to_parquet
from darkhour.sources.tables import Tables

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
}

URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}
# Adult, advertising, gambling and pharmacy spam keywords. A URL containing any of them is labelled bad.
SPAM_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "escort",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return Tables(spark, data_dir).read(table, SCHEMAS[table])


def held_out(n_folds: int = 4, fold: int = 2) -> Column:
    """Return a boolean column marking documents in the fold held out from training."""
    return (
        (crc32(col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labels in ``data_dir``, excluding the held-out fold."""
    return fit_toxicity_model(
        read(spark, data_dir, "documents"),
        read(spark, data_dir, "labels").where(~held_out()),
    )


def build_source_mixer() -> SourceMixer:
    """Build a mixer with round-robin weights 1, 2 and 3, a budget of the corpus word count and a three-epoch cap."""
    return SourceMixer(round_robin_weights(1, 2, 3), budget=1.0, max_epochs=3)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the copy retained by exact deduplication."""
    return exact_duplicate_groups(read(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the held-out fold."""
    docs = read(spark, data_dir, "documents")
    model = fit_language_model(docs.where(~held_out()))
    return with_language(docs, model).select("doc_id", held_out(), "lang_pred", "score")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page URL as allowed or blocked by rule, falling back to the purity of its path template."""
    urls = read(spark, data_dir, "pages").select("page_id", "url")
    classified = classify_urls(
        urls, URL_RULES, is_bad=url_contains_keyword("url", SPAM_WORDS)
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, and where they occur."""
    report = contamination_report(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )
    max_similarity_expr = "nvl(array_max(matches.similarity), 0) AS similarity"
    return report.selectExpr(
        "doc_id",
        "contaminated",
        "size(matches) AS n_items",
        max_similarity_expr,
        "matches",
    )


def without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the line blocks that occur earlier in the corpus."""
    deduplicated = remove_repeated_chunks(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.withColumn(
        "n_lines_removed",
        expr("aggregate(removed, 0L, (n, chunk) -> n + chunk.n_lines)"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = read(spark, data_dir, "pages")
    texts = with_main_text(pages, fit_token_weights(pages))
    return texts.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity with a model trained on all but the held-out fold."""
    scored = with_toxicity(
        read(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    )
    return scored.select("doc_id", held_out(), "score", "predicted")


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the passages that occur earlier in the corpus, and report the removed offsets."""
    deduplicated = remove_repeated_passages(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.withColumn(
        "n_chars_removed",
        expr("aggregate(removed, 0L, (n, cut) -> n + cut.end - cut.start)"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component of near-duplicates."""
    groups = near_duplicate_groups(read(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the mix, including repeats."""
    report = build_source_mixer().report(read(spark, data_dir, "documents"))
    return report.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality with a model trained on four of five folds."""
    docs = read(spark, data_dir, "documents")
    in_test_fold = held_out(n_folds=5, fold=0)
    model = fit_quality_model(
        docs, read(spark, data_dir, "labels").where(~in_test_fold)
    )
    return with_quality(docs, model).select(
        "doc_id", in_test_fold, "score", "predicted"
    )


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each valid embedding to eight bytes and report the quantization error per vector and per label."""
    embeddings = read(spark, data_dir, "embeddings")
    codebooks = fit_codebooks(embeddings)
    codes = materialize_to_parquet(with_codes(embeddings, codebooks).drop("embedding"))
    codes_with_totals = with_group_totals(
        codes, ["label"], "vec_id", label_error=(F.sum, "error")
    )
    digest_expr = f"'{codebooks.digest()}' AS codebooks_sha256"
    return codes_with_totals.selectExpr(
        "vec_id", "lower(hex(code)) AS code", "error", "label_error", digest_expr
    )


def benchmark_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all documents against each benchmark item and return the top 50 per item."""
    hits = SearchIndex(read(spark, data_dir, "documents")).search(
        read(spark, data_dir, "benchmark"), k=50
    )
    return hits.withColumnRenamed("query_id", "item_id")
