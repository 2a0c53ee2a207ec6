"""Test substring deduplication: whole lines against brute force, and the detection guarantee for copied passages."""

import random
from itertools import groupby, pairwise
from zlib import crc32

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from darkhour.llm.substring_dedup import remove_repeated_passages, split_units
from tests.builders import collect_sorted_rows
from tests.llm.texts import (
    make_corpus_df,
    lines,
    random_text,
    records,
    with_clashing_columns,
)


def test_line_deduplication_matches_brute_force(spark, many_partitions):
    rng = random.Random(0)
    pool = [
        variant
        for line in lines("pool", 60, 3)
        for variant in (line, line.upper(), line.replace(" ", " \t"))
    ]
    texts = [rng.choices(pool, k=rng.randint(1, 6)) for _ in range(40)]
    first_seen = {}
    expected = [
        "\n".join(
            line
            for n, line in enumerate(doc_lines)
            if first_seen.setdefault((*line.lower().split(),), (i, n)) == (i, n)
        )
        for i, doc_lines in enumerate(texts)
    ]
    docs_df = make_corpus_df(
        spark,
        [(doc_id, "\n".join(doc_lines)) for doc_id, doc_lines in enumerate(texts)],
    )
    cleaned_df = remove_repeated_passages(docs_df, max_unit_words=None, min_words=1)
    assert collect_sorted_rows(cleaned_df, "doc_id", "text") == list(
        enumerate(expected)
    )


def remaining_words(text: str, seen: set) -> list[str]:
    """Return the words left by default deduplication: 15-word chunking windows and a 20-word minimum duplicate run."""
    tokenized_lines = [line.split() for line in text.lower().split("\n")]
    words = sum(tokenized_lines, [])
    ranks = []
    for line in tokenized_lines:
        ranks += [
            *((word[-1] not in ".!?", crc32(word.encode())) for word in line[:-1]),
            (-1, 0),
        ]
    chunk_ends = {pos + 1 for pos, rank in enumerate(ranks) if rank == (-1, 0)}
    for start in range(len(words) - 14 if len(words) > 15 else 0):
        chunk_ends |= {
            pos + 1
            for pos in range(start, start + 15)
            if ranks[pos] == min(ranks[start : start + 15])
        }

    def flag_duplicates(unit_type: str, units: list[list[str]]) -> list[bool]:
        flags = []
        for unit in units:
            flags += [(unit_type, *unit) in seen] * len(unit)
            seen.add((unit_type, *unit))
        return flags

    runs = [
        list(run)
        for _, run in groupby(
            flag_duplicates(
                "piece", [words[a:b] for a, b in pairwise([0, *sorted(chunk_ends)])]
            )
        )
    ]
    in_long_run = [flag and len(run) >= 20 for run in runs for flag in run]
    return [
        word
        for word, *drop_flags in zip(
            text.split(), in_long_run, flag_duplicates("line", tokenized_lines)
        )
        if not any(drop_flags)
    ]


def test_default_settings_match_reference_implementation(spark):
    rng, seen = random.Random(0), set()
    pool = [random_text(seed, rng.randint(1, 45)) for seed in range(60)]
    texts = [
        "".join(part + rng.choice([" ", ". ", "\n"]) for part in rng.sample(pool, 4))
        for _ in range(80)
    ]
    cleaned_rows = collect_sorted_rows(
        remove_repeated_passages(make_corpus_df(spark, list(enumerate(texts)))),
        "doc_id",
        "text",
    )
    assert [text.split() for _, text in cleaned_rows] == [
        remaining_words(text.strip(), seen) for text in texts
    ]


def test_rank_determines_which_duplicate_paragraph_is_kept(spark):
    docs_df = make_corpus_df(spark, [(1, "a\nb\n\nc\nd"), (2, "c d\n\n\na\nx")])
    cleaned_df = remove_repeated_passages(
        docs_df, rank=-col("doc_id"), paragraphs=True, min_words=1
    )
    assert collect_sorted_rows(cleaned_df, "doc_id", "text") == [
        (1, "a\nb"),
        (2, "c d\n\n\na\nx"),
    ]


def test_duplicate_lines_are_removed_regardless_of_length(spark):
    phrase = random_text("phrase", 12)
    body = random_text(3, 40)
    other_body = random_text(4, 30)
    originals = [
        phrase,
        *(random_text(("line", n_words), n_words) for n_words in range(1, 25)),
    ]
    cases = [(line, line) for line in originals] + [
        (line.upper(), "") for line in originals
    ]
    cases += [
        (f"{phrase}\n{body}", body),
        (f"Menu\n{other_body}\nmenu\nend", f"Menu\n{other_body}\nend"),
    ]
    cleaned_df = remove_repeated_passages(
        make_corpus_df(
            spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)]
        )
    )
    assert [row.text for row in sorted(cleaned_df.collect())] == [
        expected for _, expected in cases
    ]


def test_short_line_matching_chunk_of_long_line_is_not_a_duplicate(spark):
    phrase = "So it goes."
    texts = [
        f"{random_text(1, 14)}. {phrase} {random_text(2, 14)}",
        phrase,
        f"{random_text(3, 14)}. {phrase} {random_text(4, 14)}",
    ]
    cleaned_df = remove_repeated_passages(make_corpus_df(spark, list(enumerate(texts))))
    assert collect_sorted_rows(cleaned_df, "doc_id", "text") == list(enumerate(texts))


def test_removes_copied_passages_and_preserves_edge_case_rows(spark):
    passage = random_text("passage", 50)
    phrase = random_text("phrase", 12)
    long_text = random_text("long", 100_000)
    unchanged_rows = [(1, f"{random_text(1, 30)} {passage} {random_text(2, 30)}")] * 2
    unchanged_rows += [
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, phrase),
        (6, f"{phrase} {random_text(3, 40)}"),
    ]
    exclamations = [f"{word}!!" for word in random_text("shout", 40).split()]
    unchanged_rows += [
        (11, " ".join(exclamations)),
        (12, " ".join(reversed(exclamations))),
    ]
    rows_with_repeats = [
        (7, f"😀 İß {random_text(4, 33)} {passage.upper()} {random_text(5, 9)}"),
        (8, f"{long_text} {passage}"),
        (None, passage),
    ]
    rows_with_repeats += [
        (9, f"{random_text(6, 60)} between {random_text(6, 60)}"),
        (10, "again " * 5000),
    ]
    actual = records(
        remove_repeated_passages(
            with_clashing_columns(
                make_corpus_df(spark, unchanged_rows + rows_with_repeats), "removed"
            )
        )
    )
    by_id = {row["doc_id"]: row for row in actual}

    assert len(actual) == len(unchanged_rows + rows_with_repeats)
    assert all(
        (by_id[doc_id]["text"], by_id[doc_id]["removed"]) == (text, [])
        for doc_id, text in unchanged_rows
    )
    for doc_id, text in rows_with_repeats:
        ((start, end),) = (span.values() for span in by_id[doc_id]["removed"])
        assert (
            by_id[doc_id]["text"] == text[:start] + text[end:]
            and len(text[start:end].split()) >= 20
        )
        assert doc_id == 10 or text[start:end].strip().lower() in passage + text[:start]


WORDS = st.sampled_from([*random_text("few", 40).split(), "end.", "break\n"])


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(WORDS, min_size=50, max_size=60),
    st.lists(st.lists(WORDS, max_size=20), min_size=4, max_size=4),
)
def test_shared_50_word_passage_has_matching_units_spanning_at_least_20_words(
    passage, contexts
):
    def get_unit_bounds(prefix: list[str], suffix: list[str]) -> list[int]:
        units = split_units(
            " ".join(prefix + passage + suffix).encode(),
            paragraphs=False,
            max_unit_words=15,
        )
        return (units.bounds - len(prefix)).tolist()

    bounds_a = get_unit_bounds(*contexts[:2])
    bounds_b = get_unit_bounds(*contexts[2:])
    shared = set(bounds_a) & set(bounds_b)
    start = max(shared & set(range(16)))
    end = min(shared & set(range(len(passage) - 15, len(passage) + 1)))
    assert end - start >= 20
    assert [bound for bound in bounds_a if start <= bound <= end] == [
        bound for bound in bounds_b if start <= bound <= end
    ]
