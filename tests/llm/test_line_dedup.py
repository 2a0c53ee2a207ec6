"""Tests for line deduplication against a pure-Python reference and on edge-case rows."""

import random
import re

import pytest
from pyspark.sql import functions as F

from darkhour.llm import line_dedup
from darkhour.llm.line_dedup import remove_repeated_chunks
from tests.llm.texts import make_corpus_df, lines, records, with_clashing_columns


def brute_force_dedup(texts: list[str], min_lines: int) -> list[str]:
    """Remove duplicate blocks by checking every start and length. Expects texts in ID order with no blank lines."""
    first_ends, results = {}, []
    for doc_index, text in enumerate(texts):
        doc_lines, removed_indices = text.splitlines(keepends=True), set()
        for start in range(len(doc_lines)):
            for end in range(start + min_lines, len(doc_lines) + 1):
                if first_ends.setdefault(
                    "".join(doc_lines[start:end]).strip(), (doc_index, end)
                ) <= (doc_index, start):
                    removed_indices.update(range(start, end))
        results.append(
            "".join(
                line for n, line in enumerate(doc_lines) if n not in removed_indices
            )
        )
    return results


@pytest.mark.parametrize("min_lines", [2, 3])
def test_random_block_deduplication_matches_brute_force(
    spark, many_partitions, min_lines
):
    rng = random.Random(0)
    blocks = [lines(seed, rng.randint(1, 14)) for seed in range(25)]
    texts = [
        "\n".join(sum(rng.choices(blocks, k=rng.randint(1, 4)), [])) for _ in range(60)
    ]
    deduped_df = remove_repeated_chunks(
        make_corpus_df(spark, list(enumerate(texts))), min_lines=min_lines
    )
    expected = brute_force_dedup(texts, min_lines)
    assert [row.text for row in sorted(deduped_df.collect())] == expected != texts


def test_chunk_only_matching_removes_same_block_interior_at_any_offset(
    spark, monkeypatch
):
    original_later_copies = line_dedup._later_copies
    block = lines("block", 200)

    def match_without_windows(candidates_df, texts, spans, **kwargs):
        return original_later_copies(
            candidates_df.withColumn("windows", F.slice("windows", 1, 0)),
            texts,
            spans,
            **kwargs,
        )

    monkeypatch.setattr(line_dedup, "_later_copies", match_without_windows)
    texts = [
        "\n".join([*lines(offset, offset), *block, *lines(-offset - 1, 2)])
        for offset in range(6)
    ]
    _, *later_rows = sorted(
        remove_repeated_chunks(make_corpus_df(spark, list(enumerate(texts)))).collect()
    )
    (remaining_lines,) = {
        frozenset(row.text.splitlines()).intersection(block[20:-20])
        for row in later_rows
    }
    assert len(remaining_lines) < 25


def test_removes_short_duplicate_block_regardless_of_context(spark):
    contexts = [
        (lines(("before", n), n % 5), lines(("after", n), n % 3)) for n in range(30)
    ]
    texts = [
        "\n".join([*before, *lines("block", 2), *after]) for before, after in contexts
    ]
    first_row, *later_rows = sorted(
        remove_repeated_chunks(make_corpus_df(spark, list(enumerate(texts)))).collect()
    )
    assert (first_row.text, first_row.removed) == (texts[0], [])
    for row, (before, after) in zip(later_rows, contexts[1:], strict=True):
        assert (row.text.splitlines(), row.removed) == (
            before + after,
            [(len(before), 2)],
        )


@pytest.mark.parametrize("min_lines", [2, 3])
def test_keeps_only_first_block_of_consecutive_identical_lines(spark, min_lines):
    texts = [
        "again\n" * 301,
        "head\n" + "more\n" * 400 + "foot",
        "again\n" * 7,
        "few\n" * (2 * min_lines - 1),
    ]
    deduped_df = remove_repeated_chunks(
        make_corpus_df(spark, list(enumerate(texts))), min_lines=min_lines
    )
    assert [(row.text, row.removed) for row in sorted(deduped_df.collect())] == [
        ("again\n" * min_lines, [(min_lines, 301 - min_lines)]),
        ("head\n" + "more\n" * min_lines + "foot", [(1 + min_lines, 400 - min_lines)]),
        ("", [(0, 7)]),
        (texts[3], []),
    ]


def test_handles_shifted_blocks_and_edge_case_rows(spark):
    block = lines("block", 30)
    spaced_text = "\n\n".join(lines("spaced", 6))
    long_text = "\n".join(lines("long", 30_000))
    unchanged_rows = [
        (1, "\n".join(block)),
        (2, None),
        (3, ""),
        (4, " \n\n"),
        (5, "one line"),
        (6, "\none line\n\n"),
    ]
    unchanged_rows += [(7, spaced_text + "\n"), (7, spaced_text + "\n"), (8, long_text)]
    shifted_rows = [
        (10 + n, "\n".join([*lines(n, n + 1), *block, *lines(-n - 1, 3)]))
        for n in range(5)
    ]
    rows = [*unchanged_rows, *shifted_rows, (None, spaced_text), (20, long_text)]
    result_rows = records(
        remove_repeated_chunks(
            with_clashing_columns(make_corpus_df(spark, rows), "removed")
        )
    )
    rows_by_id = {row["doc_id"]: row for row in result_rows}

    assert len(result_rows) == len(rows)
    assert all(
        (rows_by_id[doc_id]["text"], rows_by_id[doc_id]["removed"]) == (text, [])
        for doc_id, text in unchanged_rows
    )
    assert rows_by_id[None]["text"] == rows_by_id[20]["text"] == ""
    for doc_id, text in shifted_rows:
        removed_indices = {
            chunk["first_line"] + n
            for chunk in rows_by_id[doc_id]["removed"]
            for n in range(chunk["n_lines"])
        }
        assert len(removed_indices) == 30 and {
            text.split("\n")[index] for index in removed_indices
        } <= set(block)
        assert rows_by_id[doc_id]["text"].splitlines() == [
            line for n, line in enumerate(text.split("\n")) if n not in removed_indices
        ]


def test_text_is_shuffled_once_regardless_of_extra_columns(
    spark, many_partitions, data_root, capsys
):
    deduped_df = remove_repeated_chunks(
        spark.read.parquet(str(data_root / "sf0.001/documents.parquet"))
    )
    deduped_df.collect()
    deduped_df.explain()
    final_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert (
        re.search(r"ReusedExchange \[key#\d+, text#", final_plan)
        and "Python" not in final_plan
    )
