"""Tests for HTML main text extraction. All pages, including notices and reader comments, are synthetic."""

import html as entities
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from campaignlake.llm import queries
from campaignlake.llm.html_extraction import (
    TokenWeights,
    find_max_subarray,
    extract_main_text,
    fit_weights,
    extract_page_text,
)
from tests.llm.corpora import index_by_id, generate_text

FIRST = generate_text(1, 60)
SECOND = generate_text(2, 40)
ARTICLE_HTML = f"<h1>Fish &amp; chips</h1><p>{FIRST}</p><p>Un<em>broken</em>\n  <a href='/x?a>b'>link</a> {SECOND}<p>End."
ARTICLE_TEXT = f"Fish & chips\n{FIRST}\nUnbroken link {SECOND}\nEnd."
LINKS_HTML = "".join(
    f"<li><a href='/{word}'>{word}</a></li>" for word in generate_text(3, 8).split()
)


@pytest.fixture(scope="module")
def learned(spark, corpus_dir) -> TokenWeights:
    return fit_weights(spark.read.parquet(f"{corpus_dir}/pages.parquet"))


@settings(max_examples=200, deadline=None, database=None)
@given(scores=st.lists(st.integers(-5, 5), max_size=12))
def test_max_subarray_matches_brute_force(scores):
    sums = [
        sum(scores[start:end])
        for end in range(len(scores) + 1)
        for start in range(end + 1)
    ]
    assert sum(scores[slice(*find_max_subarray(scores))]) == max(sums)


def test_query_returns_article_text_for_each_page(spark, corpus_dir):
    expected = {}
    for page in pq.read_table(f"{corpus_dir}/pages.parquet").to_pylist():
        blocks = re.split(
            r"</?(?:h1|p|br)>",
            re.search("(?s)<article>(.*)</article>", page["html"])[1],
        )
        blocks = [
            " ".join(entities.unescape(block.replace("<b>", "")).split())
            for block in blocks
        ]
        text = "\n".join(filter(None, blocks))
        expected[page["page_id"]] = (page["url"], text, len(text))
    assert (
        index_by_id(
            queries.page_main_texts(spark, corpus_dir), "url", "text", "n_chars"
        )
        == expected
    )


def test_learned_weights_extract_article_without_semantic_markup(learned):
    page = f"<div><ul>{LINKS_HTML}</ul></div><div>Sign in</div><div>{ARTICLE_HTML}</div><div><ul>{LINKS_HTML}</ul></div><div>© Us</div>"
    text, start, end = extract_page_text(page, learned)
    assert text == ARTICLE_TEXT
    assert page[start:end] == ARTICLE_HTML.removeprefix("<h1>")
    assert learned.kinds["word"] > 0 > learned.kinds["link"]


def test_removes_boilerplate_around_and_within_article(learned):
    page = f"""<!DOCTYPE html><html><head><title>Site</title><style>p {{ color: red }}</style></head>
    <body class="has-sidebar"><header><h1>Site name</h1></header><div id="cookieNotice">{generate_text(4, 30)}</div>
    <nav><ul>{LINKS_HTML}</ul></nav><main><div>{generate_text(5, 12)}</div>
    <article><header><h1>Title</h1></header><p>{FIRST}</p><div class="ad-slot"><p>Buy now</div>
    <script>document.write("<p>never</p>")</script><!-- <p>nor this</p> --><aside>{generate_text(6, 20)}</aside>
    <p class="share">Share<p>{SECOND}</p><form>Join <input></form><ul><li>one<li>two</ul></article>
    <section class="comments"><article><p>{generate_text(7, 300)}</p></article></section>
    <article><p>{generate_text(8, 25)}</p></article></main><footer>{generate_text(9, 30)}</footer>"""
    assert extract_page_text(page, learned)[0] == f"Title\n{FIRST}\n{SECOND}\none\ntwo"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            f"<h1>Fish and chips</h1><article><p>{FIRST}</p></article>",
            f"Fish and chips\n{FIRST}",
        ),
        (
            f"<article><p>{FIRST}</p></article><article><p>{SECOND}</p></article>",
            f"{FIRST}\n{SECOND}",
        ),
        (
            f"<article><ul>{LINKS_HTML}</ul><p>{FIRST}</p><ul>{LINKS_HTML}</ul></article>",
            FIRST,
        ),
    ],
    ids=["title before", "story continued", "link lists"],
)
def test_token_scores_override_article_tag_boundaries(learned, page, text):
    assert extract_page_text(page, learned)[0] == text


def test_extracts_article_from_page_wrapped_in_form(learned):
    assert (
        extract_page_text(
            f"<form><nav>{LINKS_HTML}</nav><article>{ARTICLE_HTML}</article></form>",
            learned,
        )[0]
        == ARTICLE_TEXT
    )


def test_fitting_on_labelled_spans_changes_extracted_text(spark):
    steps = [f"step {i}" for i in range(30)]
    recipe = "".join(f"<li>{step}</li>" for step in steps)
    page = f"{'<div><a>menu</a></div>' * 30}<div>{recipe}</div><div></div><div>{generate_text(1, 4)}</div>"
    labelled_pages = pa.table(
        {"html": [page], "first": [page.index("<li>")], "last": [page.rindex("</li>")]}
    )
    weights = fit_weights(spark.createDataFrame(labelled_pages), span=("first", "last"))
    assert extract_page_text(page, TokenWeights())[0] == generate_text(1, 4)
    assert extract_page_text(page, weights)[0] == "\n".join(steps)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "plain text, 1 < 2 &lt;b&gt; &#x41;&#66;&nbsp;&bogus;",
            "plain text, 1 < 2 <b> AB &bogus;",
        ),
        ("<P>Cut off <a href='x", "Cut off"),
        ("<p>before<!-- never closed <p>after", "before"),
        ("<p>before<script>never closed", "before"),
        ("</div></p><nav>only a menu</nav>", ""),
        (f"<p>a&#{'9' * 5000};b", "a\N{REPLACEMENT CHARACTER}b"),
        ("<div>" * 50_000 + "deep" + "</span>" * 50_000, "deep"),
        ("<p>x" + '<a b="' * 50_000, "x"),
    ],
    ids=range(8),
)
def test_handles_malformed_html(page, text):
    assert extract_page_text(page, TokenWeights())[0] == text


def test_handles_edge_case_rows(spark, learned):
    long_text = generate_text(1, 100_000)
    columns = {
        "page_id": [1, 2, 3, 3, None, 4],
        "url": [None, "b", "c", "c", "d", "e"],
        "html": [
            None,
            "",
            ARTICLE_HTML,
            ARTICLE_HTML,
            ARTICLE_HTML,
            f"<p>{long_text}</p>",
        ],
    }
    pages_df = spark.createDataFrame(pa.table(columns)).withColumns(
        {"text": F.lit("mine"), "start": F.lit("mine")}
    )
    expected = {
        1: (None, ""),
        2: ("b", ""),
        3: ("c", ARTICLE_TEXT),
        4: ("e", long_text),
    }
    assert index_by_id(extract_main_text(pages_df, learned), "url", "text") == expected
    assert fit_weights(pages_df) == fit_weights(pages_df.limit(0)) == TokenWeights()
    assert extract_main_text(pages_df.limit(0), learned).collect() == []
