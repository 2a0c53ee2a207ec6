"""Test saving and loading models and search indexes. All texts and vectors are synthetic."""

from collections import Counter

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from darkhour.errors import InputError
from darkhour.llm.quality import (
    load_quality_model,
    save_quality_model,
    train,
    with_quality,
)
from darkhour.llm.stored_index import StoredIndex
from darkhour.llm.vector_codes import (
    Codebooks,
    decode_vector,
    load_codebooks,
    save_codebooks,
    with_codes,
)
from darkhour.sources import files
from tests.builders import make_df, collect_sorted_rows
from tests.llm.test_search import benchmark, reference_ranking
from tests.llm.texts import random_text

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING"


def test_saved_quality_model_round_trips_and_cannot_be_overwritten(spark, tmp_path):
    model = train([])._replace(output=np.linspace(-1, 1, 16))
    path = str(tmp_path / "model")
    save_quality_model(spark, model, path)
    loaded = load_quality_model(spark, path)
    assert all(
        a.dtype == b.dtype and np.array_equal(a, b) for a, b in zip(model, loaded)
    )
    texts = [None, "", random_text(1, 300)]
    scores = collect_sorted_rows(
        with_quality(make_df(spark, DOCUMENTS_SCHEMA, list(enumerate(texts))), loaded),
        "doc_id",
        "score",
    )
    assert [score for _, score in scores] == pytest.approx(
        [model.score((text or "").encode()) for text in texts]
    )
    with pytest.raises(AnalysisException, match="already exists"):
        save_quality_model(spark, model, path)
    with pytest.raises(InputError, match="holds no codebooks"):
        load_codebooks(spark, path)


def test_loaded_codebooks_decode_existing_codes_and_reject_digest_mismatch(
    spark, tmp_path
):
    codebooks = Codebooks(np.arange(-6, 6).reshape(2, 3, 2), 4)
    empty_codebooks = Codebooks(np.zeros((8, 0, 0), np.int64), 4096)
    vectors_df = make_df(spark, "embedding ARRAY<FLOAT>", [([-1.0, -0.75, 1.0, 1.25],)])
    save_codebooks(spark, codebooks, f"{tmp_path}/fitted")
    save_codebooks(spark, empty_codebooks, f"{tmp_path}/blank")
    loaded = load_codebooks(spark, f"{tmp_path}/fitted", codebooks.digest())
    assert with_codes(vectors_df, codebooks).select(
        decode_vector("code", loaded)
    ).first()[0] == [-1.0, -0.75, 1.0, 1.25]
    assert load_codebooks(spark, f"{tmp_path}/blank").entries.shape == (8, 0, 0)
    with pytest.raises(InputError, match="not those"):
        load_codebooks(spark, f"{tmp_path}/blank", codebooks.digest())


def test_incremental_index_matches_full_build_after_failed_commit_and_retry(
    spark, tmp_path, monkeypatch
):
    first_batch = [
        *((n, random_text(n, 5 + n)) for n in range(20)),
        (None, random_text(3, 8)),
        (20, None),
    ]
    second_batch = [
        *((n, random_text(n, 40)) for n in range(21, 35)),
        first_batch[2],
        (35, ""),
    ]
    items = [(1, random_text(2, 7)), (2, random_text(30, 12)), (3, None)]
    index = StoredIndex(spark, str(tmp_path))
    with pytest.raises(InputError, match="no delivery to search"):
        index.open()

    assert index.add(
        "first", make_df(spark, DOCUMENTS_SCHEMA, first_batch)
    ) and index.add("empty", make_df(spark, DOCUMENTS_SCHEMA, []))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, "commit", lambda *args: 1 / 0)
        index.add("second", make_df(spark, DOCUMENTS_SCHEMA, second_batch))
    assert index.deliveries() == ["first", "empty"]
    assert [
        index.add("second", make_df(spark, DOCUMENTS_SCHEMA, second_batch))
        for _ in range(2)
    ] == [True, False]

    reopened = StoredIndex(spark, str(tmp_path))
    for batch_names, docs in (
        (None, first_batch + second_batch),
        (["second"], second_batch),
    ):
        hits_df = reopened.open(batch_names).search(benchmark(spark, items), k=10)
        assert (
            Counter(map(tuple, hits_df.collect()))
            == reference_ranking(docs, items, k=10)
            != Counter()
        )
    with pytest.raises(InputError, match="no delivery named third"):
        reopened.open(["first", "third"])
    with pytest.raises(InputError, match="of type bigint"):
        reopened.add(
            "named", make_df(spark, "doc_id STRING, text STRING", [("a", "b")])
        )
