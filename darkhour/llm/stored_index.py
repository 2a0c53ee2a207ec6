"""A persistent search index with incremental updates.

Only term counts are stored. Weights and impacts are computed from corpus-wide statistics at query time,
so adding documents never modifies existing files, and rankings are identical to those of a full rebuild.
"""

import json
import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from darkhour.errors import InputError
from darkhour.llm.search import (
    LENGTH_PERCENT,
    SATURATION,
    ScoringParams,
    TermIndex,
    observed_term_counts,
)
from darkhour.sources import files


class StoredIndex:
    """An index directory with one Parquet segment per delivery (a named batch of documents, such as a crawl).

    Segments become visible only on commit, so an interrupted write leaves the index unchanged. Supports a single
    writer with concurrent readers. Every row is indexed as a document; ids are not deduplicated across deliveries.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def add(
        self,
        delivery: str,
        docs: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> bool:
        """Index the documents unless a delivery with this name already exists. Return whether they were added."""
        segments = self._segments()
        id_type = docs.select(id_col).dtypes[0][1]
        if any(segment["delivery"] == delivery for segment in segments):
            return False
        if segments and id_type != segments[0]["id_type"]:
            raise InputError(
                f"The ids in {self.folder} are of type {segments[0]['id_type']}, not {id_type}."
            )
        doc_terms, observation = observed_term_counts(docs, id_col, text_col)
        # Write each attempt to a unique directory so that nothing is ever overwritten.
        segment_name = uuid.uuid4().hex
        doc_terms.write.parquet(f"{self.folder}/segments/{segment_name}")
        segments.append(
            {
                "name": segment_name,
                "delivery": delivery,
                "id_type": id_type,
                **observation.get,
            }
        )
        files.commit(self.spark, self.folder, len(segments), json.dumps(segments))
        return True

    def deliveries(self) -> list[str]:
        """Return the delivery names in the order they were added."""
        return [segment["delivery"] for segment in self._segments()]

    def open(
        self,
        deliveries: Collection[str] | None = None,
        saturation: int = SATURATION,
        length_percent: int = LENGTH_PERCENT,
    ) -> TermIndex:
        """Open a searchable snapshot of the given deliveries (all by default). Later additions don't affect it."""
        segments = [
            segment
            for segment in self._segments()
            if deliveries is None or segment["delivery"] in deliveries
        ]
        if unknown := set(deliveries or ()) - {
            segment["delivery"] for segment in segments
        }:
            raise InputError(f"{self.folder} has no delivery named {min(unknown)}.")
        if not segments:
            raise InputError(f"There is no delivery to search in {self.folder}.")
        doc_terms = self.spark.read.parquet(
            *(f"{self.folder}/segments/{segment['name']}" for segment in segments)
        )
        corpus_stats = {
            name: sum(segment[name] for segment in segments)
            for name in ("n_documents", "total_length")
        }
        return TermIndex(
            doc_terms,
            ScoringParams(
                **corpus_stats, saturation=saturation, length_percent=length_percent
            ),
        )

    def _segments(self) -> list[dict]:
        version = files.last_commit(self.spark, self.folder)
        return (
            json.loads(files.read_commit_metadata(self.spark, self.folder, version))
            if version
            else []
        )
