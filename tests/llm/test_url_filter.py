"""Test URL rules and the template tree on synthetic sites."""

import random

from pyspark.sql.functions import col

from darkhour.llm.queries import URL_RULES
from darkhour.llm.url_filter import TreeSettings, classify_urls, url_contains_keyword
from tests.builders import make_df, collect_sorted_rows
from tests.llm.texts import records, with_clashing_columns


def test_parses_host_and_path_and_applies_rules(spark):
    expected = {
        "https://WWW.Example.ORG/en/12?x=/es/": (
            "www.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "https://example.org/EN/1#top": ("example.org", "/EN/1", "org/", "allow"),
        "https://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
        "https://example.org?/es/": ("example.org", "", None, "allow"),
        "https://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
        "x://com/de/://org/": ("com", "/de/://org/", "com/de/", "block"),
        "http://Ü.COM/fr/\nx": ("Ü.com", "/fr/\nx", "com/fr/", "allow"),
        "http://a.net" + "/x" * 20_000: ("a.net", "/x" * 20_000, None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = with_clashing_columns(
        make_df(spark, "url STRING", [(url,) for url in expected] * 2), "host", "shape"
    )
    actual = records(classify_urls(pages_df, URL_RULES), "shape")
    assert len(actual) == 2 * len(expected)
    assert {
        row["url"]: (row["host"], row["path"], row["rule"], row["verdict"])
        for row in actual
    } == expected


def test_template_tree_propagates_labels_to_unlabelled_urls(spark, many_partitions):
    labelled = [(f"shop.test/tag/{word}", True) for word in "abcdefghij"]
    # The two language branches are similar enough to merge, so feed labels from one also apply to the other.
    labelled += [
        (f"news.test/{language}/story/{n}.html", False)
        for language in ("en", "de")
        for n in range(30)
    ]
    labelled += [(f"news.test/en/feed/{n}", True) for n in range(3)]
    labelled += [
        (f"mixed.test/{segment}/{n}", segment == "ads")
        for segment in ("ads", "blog")
        for n in range(10)
    ]
    labelled += [
        (f"split.test/{segment}/{n}", segment in "ab")
        for segment in "abcd"
        for n in range(10)
    ]
    labelled += [(f"impure.test/{n}", n < 7) for n in range(10)] + [
        ("thin.test/1", True),
        ("thin.test/2", True),
    ]
    expected = {
        # The page matched by an allow rule counts as one non-spam label.
        "shop.test/tag/unseen": ("/tag/*", 11 / 13, "block"),
        "shop.test/tag/permitted": ("/tag/*", 11 / 13, "allow"),
        "shop.test/about": ("/about", 1 / 2, "allow"),
        "other.test/tag/a": ("/tag/a", 1 / 2, "allow"),
        "news.test/de/feed/9f86d081884c": ("/*/feed/*", 4 / 5, "block"),
        "news.test/de/story/2024-08-30": ("/*/story/*", 1 / 62, "allow"),
        "mixed.test/ads/99": ("/ads/*", 11 / 12, "block"),
        "mixed.test/blog/99/": ("/blog/*", 1 / 12, "allow"),
        "mixed.test": ("/", 1 / 2, "allow"),
        "split.test/b/99": ("/a|.../*", 21 / 22, "block"),
        "split.test/d/99": ("/c|.../*", 1 / 22, "allow"),
        "impure.test/99": ("/*", 8 / 12, "allow"),
        "thin.test/3": ("/*", 3 / 4, "allow"),
    }
    rows = [
        (f"http://{url}", is_bad)
        for url, is_bad in [*labelled, *dict.fromkeys(expected).items()]
    ]
    pages_df = make_df(spark, "url STRING, spam BOOLEAN", rows)
    classified_df = classify_urls(
        pages_df, {"shop.test/tag/permitted": "allow"}, is_bad=col("spam")
    ).where("spam IS NULL")
    actual = collect_sorted_rows(classified_df, "url", "template", "purity", "verdict")
    assert {
        url.removeprefix("http://"): tuple(rest) for url, *rest in actual
    } == expected


def test_distinguishes_paths_at_any_depth(spark):
    prefixes = {"seven.test": "/a/b/c/d/e/f", "long.test": "/x" * 2000, "flat.test": ""}
    rows, expected = [], {}
    for host, prefix in prefixes.items():
        for segment, purity, verdict in [
            ("casino", 11 / 12, "block"),
            ("news", 1 / 12, "allow"),
        ]:
            rows += [
                (f"http://{host}{prefix}/{segment}/{n}", segment == "casino")
                for n in range(10)
            ]
            expected[f"http://{host}{prefix}/{segment}/99"] = (
                f"{prefix}/{segment}/*",
                purity,
                verdict,
            )
    # These paths branch off the long prefix at each of its first levels, or end partway through it.
    for path in [*("/x" * level + "/about" for level in range(8)), "/x" * 500, "/"]:
        expected[f"http://long.test{path}"] = (path, 1 / 2, "allow")
    pages_df = make_df(
        spark, "url STRING, spam BOOLEAN", [*rows, *dict.fromkeys(expected).items()]
    )
    classified_df = classify_urls(pages_df, {}, is_bad=col("spam")).where(
        "spam IS NULL"
    )
    assert {
        url: tuple(rest)
        for url, *rest in collect_sorted_rows(
            classified_df, "url", "template", "purity", "verdict"
        )
    } == expected


def test_in_memory_tree_build_matches_level_by_level_build(spark):
    rng, rows = random.Random(0), []
    for _ in range(4000):
        segments = rng.choices([*"aaabbbcccddd7", *"efghijkl"], k=rng.randint(0, 2))
        spam_rate = 0.9 if {"a", "b"} & set(segments) else 0.1
        label = rng.choice([None, rng.random() < spam_rate])
        rows.append(
            (f"http://{rng.choice('ppppqqr')}.test/x/y/{'/'.join(segments)}", label)
        )
    pages_df = make_df(spark, "url STRING, spam BOOLEAN", rows)
    level_by_level, in_memory = (
        collect_sorted_rows(
            classify_urls(pages_df, {}, is_bad=col("spam"), settings=settings),
            "url",
            "template",
            "purity",
            "verdict",
        )
        for settings in (TreeSettings(max_subtree_segments=0), TreeSettings())
    )
    assert level_by_level == in_memory and all(
        any(marker in row[1] for row in in_memory) for marker in ("*", "|...")
    )


def test_spark_job_count_does_not_grow_with_branching_depth(spark):
    def count_jobs(n_branches: int) -> int:
        urls = [
            (f"http://trap.test{'/x' * level}/about",) for level in range(n_branches)
        ]
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", f"{n_branches} forks")
        classified_df = classify_urls(
            make_df(spark, "url STRING", [*urls, ("http://other.test/a",)]), {}
        )
        assert all(
            path == template
            for path, template in collect_sorted_rows(classified_df, "path", "template")
        )
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(f"{n_branches} forks")
        )

    assert count_jobs(200) <= 1.1 * count_jobs(5)


def test_block_rule_wins_length_tie_and_max_depth_truncates_template(spark):
    urls_df = make_df(spark, "url STRING", [("http://a.test/bc/d",)])
    rules = {"a.test/": "allow", "test/bc": "block"}
    classified_df = classify_urls(urls_df, rules, settings=TreeSettings(max_depth=1))
    assert collect_sorted_rows(classified_df, "rule", "verdict", "template") == [
        ("test/bc", "block", "/bc/**")
    ]


def test_weak_labels_match_only_whole_words_in_host_and_path(spark):
    expected = [
        ("http://a.test/roads?ads", None),
        ("http://a.test/top_ADS/", True),
        ("http://ads-2.test", True),
    ]
    urls_df = make_df(spark, "url STRING", [(url,) for url, _ in expected])
    assert (
        collect_sorted_rows(
            urls_df.withColumn("label", url_contains_keyword("url", ["ads"]))
        )
        == expected
    )
