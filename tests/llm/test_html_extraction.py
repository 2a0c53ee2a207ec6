"""Tests for main-text extraction: maximum subarray search, markup rules and training on labelled pages."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from darkhour.llm.html_extraction import (
    INITIAL_WEIGHTS,
    find_max_subarray,
    fit_token_weights,
    extract_main_text,
    with_main_text,
)
from darkhour.llm.html_tokens import LINK_WORD, TITLE_WORD, WORD
from tests.builders import make_df
from tests.llm.texts import random_text, records, with_clashing_columns

PAGES_SCHEMA = "page_id BIGINT, html STRING"
hypothesis_settings = settings(deadline=None, database=None, derandomize=True)


@hypothesis_settings
@given(st.lists(st.integers(-9, 9), max_size=12))
def test_max_subarray_matches_brute_force(scores):
    start, end = find_max_subarray(np.array(scores))
    assert sum(scores[start:end]) == max(
        sum(scores[i:j]) for j in range(len(scores) + 1) for i in range(j + 1)
    )


@pytest.mark.parametrize(
    "html, text",
    [
        (
            "<title>Site</title><h1>Title</h1><p><b>o</b>ne\n two<br>three<p>End.",
            "Title\n\none two three\n\nEnd.",
        ),
        (
            "<P>&lt;b&gt; &amp;amp; &#233;&#xE9;&eacute; 1 < 2</P>",
            "<b> &amp; ééé 1 < 2",
        ),
        (
            '<script>t = "</p>"</script><style>p {}</style><!-- <p>no</p> --><p title="a>b">yes',
            "yes",
        ),
        (
            "<header>a b c</header><article><header><h1>Title</h1></header>one two",
            "Title\n\none two",
        ),
        (
            "<nav>a b c</nav><p>yes</p><aside>a b c</aside><form>a b c</form><footer>a b c",
            "yes",
        ),
        (
            "<p>one two<div class='box AD'>buy <div>it</div> now</div><p>three four",
            "one two\n\nthree four",
        ),
        (
            "<p class=notice>we use cookies<p>yes<p hidden>a b c<p style='display: none'>a b c",
            "yes",
        ),
        (
            "<article>yes</article><div id=comments><article>one two three four five</article></div>",
            "yes",
        ),
        ("<div class='page has-sidebar'><p>yes", "yes"),
        ("<div class=sidebar-layout>a b c<main>yes</main>a b c</div>", "yes"),
        (
            "<form>a b c<article class=comments-open><h1>yes</h1></article>a b c</form>",
            "yes",
        ),
        ("<div id=cookieBar>a b c</div><p>an <svg/>icon", "an icon"),
        ("<nav><a href=/>only a menu</a></nav>", ""),
        (
            "<a href=/>skip</a><form id=aspnetForm><nav>a b c</nav><p>one two three</p></form>",
            "one two three",
        ),
        (
            "<form id=aspnetForm>a b c<article><h2>Title</h2><p>one two</article></form>",
            "Title\n\none two",
        ),
        (
            "<form><div class=content-sidebar-wrap><p>one two three<div class=sidebar>a b c d e",
            "one two three",
        ),
        (
            "<article class='post comments-open'><h2>Title</h2><p>one two</article>",
            "Title\n\none two",
        ),
        (
            "<article><p>one two<section id=social-policy><p>three four</section></article>",
            "one two\n\nthree four",
        ),
        (
            "<p>one two<h2 id=related-work>Work</h2><h2 id=cookies>Cookies</h2>",
            "one two\n\nWork\n\nCookies",
        ),
        (
            "<div><div><h1>Title</h1></div></div><p>a b c d e f g h",
            "Title\n\na b c d e f g h",
        ),
        (
            "<article><div><div><h2>Title</h2></div></div><p>one two</article>",
            "Title\n\none two",
        ),
        (
            "<article><p>one two<div class=ad-slot><p>buy</div><p>three<div id=comments><p>a b c",
            "one two\n\nthree",
        ),
        ("<div>first of equals</div><div>last of equals</div>", "first of equals"),
        ("<p>cut off <a href='x", "cut off"),
    ],
)
def test_extracts_main_text_from_markup(html, text):
    assert extract_main_text(html, INITIAL_WEIGHTS) == text


# Fragments used to generate deliberately malformed HTML.
HTML_FRAGMENTS = [
    *"<>/='\"& a",
    "<p>",
    "</p>",
    "<nav>",
    "<main>",
    "<!--",
    "<script",
    "&#",
    "9" * 5000,
]


@hypothesis_settings
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_yields_normalized_text(fragments):
    text = extract_main_text("".join(fragments), INITIAL_WEIGHTS)
    assert text == "\n\n".join(" ".join(block.split()) for block in text.split("\n\n"))


def page(seed: int, wrapper_tag: str) -> tuple[str, str]:
    """Return a page's HTML and expected main text. Only the layout distinguishes boilerplate from content."""
    blocks = [
        random_text((seed, "title"), 2),
        random_text(seed, 60),
        random_text((seed, "more"), 40),
        "End.",
    ]
    content = f"<h1>{blocks[0]}</h1>" + "".join(
        f"<p><b>{block}</b></p>" for block in blocks[1:]
    )
    header, footer = (
        f"<section>{random_text((seed, side), 12)}</section>" for side in "ab"
    )
    return f"{header}<{wrapper_tag}>{content}</{wrapper_tag}>{footer}", "\n\n".join(
        blocks
    )


def test_learned_weights_generalize_to_unlabelled_pages(spark):
    rows = [
        *((seed, page(seed, "article")[0]) for seed in range(40)),
        (40, None),
        (41, "<main></main>"),
    ]
    weights = fit_token_weights(make_df(spark, PAGES_SCHEMA, rows))
    assert all(
        (weight > 0) == (token_type in (WORD, LINK_WORD, TITLE_WORD))
        for token_type, weight in weights.items()
    )
    html, text = page(99, "div")
    assert (
        extract_main_text(html, weights)
        == text
        != extract_main_text(html, INITIAL_WEIGHTS)
    )
    assert (
        fit_token_weights(make_df(spark, PAGES_SCHEMA, [(1, html)])) == INITIAL_WEIGHTS
    )


def test_extraction_without_markup_hints_requires_learned_weights(spark, data_root):
    pages_df = spark.read.parquet(str(data_root / "sf0.01/pages.parquet"))
    weights = fit_token_weights(pages_df.where("page_id % 2 = 0"))
    for row in pages_df.where("page_id % 2 = 1").collect():
        html_without_hints = re.sub(
            r"<(/?)(?:nav|footer|div)[^>]*>", r"<\1div>", row.html
        )
        assert (
            extract_main_text(html_without_hints, weights)
            == extract_main_text(row.html, weights)
            != extract_main_text(html_without_hints, INITIAL_WEIGHTS)
        )


def test_learned_weights_override_markup_hints(spark):
    def make_promo_page(seed: int, wrapper_tag: str) -> str:
        content = f"<h1>Title</h1><div class=promo>{random_text(seed, 50)}</div>"
        return f"<div class=ad>{random_text('ad', 80)}</div><{wrapper_tag}>{content}</{wrapper_tag}>"

    unlabelled_rows = [(seed, make_promo_page(seed, "div")) for seed in range(20, 500)]
    pages_df = make_df(
        spark,
        PAGES_SCHEMA,
        [
            *((seed, make_promo_page(seed, "article")) for seed in range(20)),
            *unlabelled_rows,
        ],
    )
    assert (
        extract_main_text(
            make_promo_page(99, "div"), fit_token_weights(pages_df, max_pages=20)
        )
        == f"Title\n\n{random_text(99, 50)}"
    )
    assert extract_main_text(make_promo_page(99, "div"), INITIAL_WEIGHTS) == "Title"


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "bare"),
        (None, "bare"),
        (3, "<div>" * 50_000 + "<p>a b" * 50_000),
    ]
    result_rows = records(
        with_main_text(
            with_clashing_columns(make_df(spark, PAGES_SCHEMA, rows), "text")
        )
    )
    texts = {row["page_id"]: row["text"] for row in result_rows}
    assert len(result_rows) == 5 and texts == {
        1: "",
        2: "",
        None: "bare",
        3: "\n\n".join(["a b"] * 50_000),
    }
