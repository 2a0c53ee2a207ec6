"""Ranked lexical search: exact top-k BM25 retrieval using integer arithmetic.

A score is the inner product of the query's term weights with the document's term impacts:

* weight = floor(1000 ln((2 N + 2) / (2 df + 1))), where N is the number of documents with at least one term and
  df is the term's document frequency;
* impact = 10^9 tf div (1000 tf + saturation * m), where m = 100 - b + b n N div L is the length normalization in
  percent, n is the document length, L / N is the mean length, and b is the normalization strength in percent.

The corpus is tokenized once and never shuffled. Queries are broadcast in size-bounded blocks. Each task builds
ball trees over its local documents, using the block's terms as dimensions, and runs a best-first search on them.
A query's top scores from earlier trees are used to prune the next tree.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    lit,
    log,
    row_number,
    size,
)
from pyspark.sql.types import LongType, StructType

from darkhour.llm.ball_tree import BallTreeNode, Vectors
from darkhour.llm.documents import salt
from darkhour.llm.terms import split_batch, term_counts
from darkhour.operators.ordering import with_running_totals
from darkhour.operators.rows import skew_aware_join
from darkhour.sources.scratch import (
    checkpoint_and_coalesce,
    measured,
    materialize_to_parquet,
)

SATURATION = 20
LENGTH_PERCENT = 50

# Terms per query block (about 10 MB). A block can exceed this by at most one query's terms.
BLOCK_TERMS = 500_000
# Approximate number of distinct (document, term) pairs per ball tree, which bounds task memory.
TREE_TERMS = 2_000_000


@dataclass(frozen=True)
class ScoringParams:
    """Corpus statistics and BM25 parameters for computing term impacts. ``saturation`` is BM25's k1 in tenths."""

    n_documents: int
    total_length: int
    saturation: int
    length_percent: int

    def impacts(
        self, doc_lengths: np.ndarray, doc_indices: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Compute the impact of each term count. ``doc_indices`` maps each count to its entry in ``doc_lengths``."""
        # Use Python integers, since multiplying by the size of a large corpus overflows 64 bits.
        relative_lengths = (
            doc_lengths.astype(object)
            * self.length_percent
            * self.n_documents
            // self.total_length
        )
        length_norms = 100 - self.length_percent + relative_lengths.astype(np.int64)
        return (
            10**9
            * counts
            // (1000 * counts + self.saturation * length_norms[doc_indices])
        )


class TermIndex:
    """A bag-of-words document index with the corpus statistics needed for scoring."""

    def __init__(self, bags: DataFrame, scoring: ScoringParams):
        self.bags, self.scoring = bags, scoring

    def search(
        self,
        queries: DataFrame,
        id_col: str = "item_id",
        text_col: str = "text",
        k: int = 50,
        block_terms: int = BLOCK_TERMS,
        tree_terms: int = TREE_TERMS,
    ) -> DataFrame:
        """Return (query_id, rank, doc_id, score) for each query's top k documents with a positive score.

        Ties are broken by ascending id, nulls last. Repeated query terms count once, and rows with the same id,
        including null, are merged into one query. The result is empty if the corpus or the query set is empty.
        """
        blocks = _split_query_blocks(
            self._weighted(queries, id_col, text_col), block_terms
        )
        hits = reduce(
            DataFrame.union,
            (self._search_block(block, k, tree_terms) for block in blocks),
        )
        # Every task emits hits for every query, so take the top k per salted slice before the final per-query ranking.
        hits = hits.withColumn("slice", salt(hits, "doc_id"))
        for partition_cols in (["query_id", "slice"], ["query_id"]):
            rank_window = Window.partitionBy(*partition_cols).orderBy(
                desc("score"), asc_nulls_last("doc_id")
            )
            hits = hits.withColumn("rank", row_number().over(rank_window)).where(
                col("rank") <= k
            )
        return hits.select("query_id", "rank", "doc_id", "score")

    def _weighted(self, queries: DataFrame, id_col: str, text_col: str) -> DataFrame:
        """Return (query_id, terms) with distinct (term, weight) pairs, omitting terms that cannot affect a score."""
        query_terms = term_counts(queries, id_col, text_col).selectExpr(
            "id AS query_id", "explode(terms) AS term"
        )
        query_terms = materialize_to_parquet(query_terms.distinct().hint("rebalance"))
        vocabulary, metrics = checkpoint_and_coalesce(
            query_terms.select("term").distinct(),
            n_bytes="coalesce(sum(length(term)), 0)",
        )
        doc_terms = self.bags.select(explode("terms").alias("term"))
        # Broadcast a small vocabulary to filter terms map-side. Otherwise, all terms are counted before the shuffle.
        if metrics["n_rows"] <= BLOCK_TERMS and metrics["n_bytes"] <= 20 * BLOCK_TERMS:
            doc_terms = doc_terms.join(broadcast(vocabulary), "term", "semi")
        idf = floor(
            1000
            * log(lit(float(2 * self.scoring.n_documents + 2)) / (2 * count("*") + 1))
        )
        weights = doc_terms.groupBy("term").agg(idf.alias("weight")).where("weight > 0")
        return (
            skew_aware_join(query_terms, weights, "term")
            .groupBy("query_id")
            .agg(expr("collect_list((term, weight)) AS terms"))
        )

    def _search_block(self, block: DataFrame, k: int, tree_terms: int) -> DataFrame:
        """Search one block of queries and materialize candidate hits that include each task's top k."""
        broadcast_queries = block.sparkSession.sparkContext.broadcast(block.toArrow())
        scoring = self.scoring

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            searcher = _TopKSearcher(broadcast_queries.value, scoring, k)
            for batch in batches:
                for bags in split_batch(
                    batch, pc.list_value_length(batch["terms"]), tree_terms
                ):
                    yield from searcher.hits(bags.sort_by("id"))

        schema = StructType([block.schema["query_id"]]).add(
            "doc_id", self.bags.schema["id"].dataType
        )
        hits = materialize_to_parquet(
            self.bags.mapInArrow(search_partition, schema.add("score", LongType()))
        )
        broadcast_queries.destroy()
        return hits


class SearchIndex(TermIndex):
    """An index of materialized corpus term counts, reusable across searches.

    Every row is a separate document, including duplicates. Null or empty texts have no terms and never match.
    """

    def __init__(
        self,
        docs: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
        saturation: int = SATURATION,
        length_percent: int = LENGTH_PERCENT,
    ):
        bags, corpus_stats = observed_term_counts(docs, id_col, text_col)
        super().__init__(
            materialize_to_parquet(bags),
            ScoringParams(
                **corpus_stats.get, saturation=saturation, length_percent=length_percent
            ),
        )


def observed_term_counts(
    docs: DataFrame, id_col: str, text_col: str
) -> tuple[DataFrame, Observation]:
    """Return the term counts of documents with at least one term, and an Observation of corpus statistics.

    The statistics, used for ``ScoringParams``, become available once the term counts are written.
    """
    bags = term_counts(docs, id_col, text_col).where("length > 0")
    return measured(
        bags, n_documents="count(*)", total_length="coalesce(sum(length), 0)"
    )


def _split_query_blocks(queries: DataFrame, block_terms: int) -> list[DataFrame]:
    queries, metrics = checkpoint_and_coalesce(
        queries, n_terms="coalesce(sum(size(terms)), 0)"
    )
    if metrics["n_terms"] <= block_terms:
        return [queries]
    queries_with_offsets = materialize_to_parquet(
        with_running_totals(queries, ["query_id"], {"end": size("terms")})
    )
    block_starts = range(1, metrics["n_terms"] + 1, block_terms)
    return [
        queries_with_offsets.where(col("end").between(start, start + block_terms - 1))
        for start in block_starts
    ]


class _TopKSearcher:
    """Searches a block of queries within one task, tracking each query's running top k scores."""

    def __init__(self, block: pa.Table, scoring: ScoringParams, k: int):
        self.scoring, self.k = scoring, k
        self.query_ids, term_lists = (
            block[name].combine_chunks() for name in ("query_id", "terms")
        )
        terms, weights = term_lists.flatten().flatten()
        encoded_terms = terms.dictionary_encode()
        split_offsets = term_lists.value_lengths().to_numpy().cumsum()[:-1]
        self.vocabulary = encoded_terms.dictionary
        term_indices = encoded_terms.indices.to_numpy().astype(np.int64)
        self.queries = list(
            zip(
                np.split(term_indices, split_offsets),
                np.split(weights.to_numpy(), split_offsets),
            )
        )
        self.best = np.ones((len(block), k), np.int64)

    def hits(self, bags: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield each query's top-k candidates from a batch of documents sorted by id."""
        vectors = self._vectors(bags)
        if not len(vectors.numbers):
            return
        tree = BallTreeNode(vectors)
        results = [
            tree.search(*query, self.k, int(top_scores[0]))
            for query, top_scores in zip(self.queries, self.best)
        ]
        for result, top_scores in zip(results, self.best):
            top_scores[:] = np.sort(np.concatenate([top_scores, result.products]))[
                -self.k :
            ]
        doc_indices, scores, _ = zip(*results)
        query_ids = self.query_ids.take(
            np.arange(len(results)).repeat([len(indices) for indices in doc_indices])
        )
        columns = [
            query_ids,
            bags["id"].take(np.concatenate(doc_indices)),
            np.concatenate(scores),
        ]
        yield pa.record_batch(columns, ["query_id", "doc_id", "score"])

    def _vectors(self, bags: pa.RecordBatch) -> Vectors:
        """Build sparse impact vectors over the block's vocabulary, skipping documents with no matching terms."""
        term_indices = pc.index_in(bags["terms"].flatten(), self.vocabulary)
        in_vocabulary = term_indices.is_valid().to_numpy(zero_copy_only=False)
        doc_indices = np.arange(len(bags)).repeat(
            bags["terms"].value_lengths().to_numpy()
        )[in_vocabulary]
        counts = bags["counts"].flatten().to_numpy()[in_vocabulary].astype(np.int64)
        impacts = self.scoring.impacts(bags["length"].to_numpy(), doc_indices, counts)
        unique_doc_indices, terms_per_doc = np.unique(doc_indices, return_counts=True)
        return Vectors(
            unique_doc_indices,
            terms_per_doc,
            term_indices.drop_null().to_numpy().astype(np.int64),
            impacts,
        )
