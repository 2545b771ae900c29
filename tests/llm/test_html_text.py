"""Test main-text extraction on synthetic HTML pages."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from channelwise.llm import queries
from channelwise.llm.html_text import (
    BAD,
    GOOD,
    NEAR_GOOD,
    SHORT,
    extract_main_text,
    main_text,
    reclassify_by_context,
)
from channelwise.sources.tables import create_small_table
from tests.llm.support import generate_text

ONE, TWO, OTHER = (generate_text(seed, 40) for seed in range(3))
MENU_HTML = "<ul>" + "<li><a href=/x>a section of the site</a>" * 4 + "</ul>"
HTML_FRAGMENTS = (
    "< > </ <! <![ <? -- <p> </p> <a> <nav> </nav> <main> <li> & &#x0; ' x".split()
)
SPAM_KEYWORDS = "cheap pills casino bonus " * 8


@pytest.mark.parametrize(
    ("page", "text"),
    [
        pytest.param(
            f"{MENU_HTML}<div>Log in</div><h1>Title</h1><p>{ONE}<p>Short.<p>{TWO}<div>{SPAM_KEYWORDS}</div><p>© Site",
            f"Title {ONE} Short. {TWO}",
            id="by text alone",
        ),
        pytest.param(
            f"<header>{OTHER}</header><article><header><h1>Title</h1></header><p>Short.</p>"
            f"<div class='top-ad'>{OTHER}</div><p>{SPAM_KEYWORDS}</p><p><a href=/>Read more</a></p>"
            f"<section id=comments><article>{OTHER}</article></section></article><div>{OTHER}</div>",
            f"Title Short. {SPAM_KEYWORDS.strip()}",
            id="a marked article",
        ),
        pytest.param(
            f"<div class=cookieNotice>{OTHER}</div><div class=has-sidebar><p>{ONE}</p><aside>{OTHER}</aside>"
            f"</div><form><p>{OTHER}</form><p hidden>{OTHER}</p><footer>{OTHER}",
            ONE,
            id="furniture",
        ),
        pytest.param(
            f"<form>{MENU_HTML}<h1>Title</h1><p>{ONE}</form>",
            f"Title {ONE}",
            id="a form around all",
        ),
        pytest.param(
            "<main><script>var t='</p>x';</script><style>p{}</style><p>a&amp;b &lt;i&gt;\n\t&#233;<!-- no -->"
            "<b>t</b>é<br>fin&nbsp; 1 < 2<![odd[x]]><p>cut <a hr",
            "a&b <i> été fin 1 < 2 cut",
            id="references, white space and broken markup",
        ),
        pytest.param(
            f"<main><article><h1>Title</h1><p>{ONE}<article>{OTHER}</article></article><div>{OTHER}</div>",
            f"Title {ONE}",
            id="unnamed comments",
        ),
        pytest.param(
            f"<p>{ONE}</p>{MENU_HTML}<article>Also read</article>", ONE, id="a teaser"
        ),
        pytest.param(
            "<main><p>a<noscript><div>no</div></noscript>b",
            "ab",
            id="blocks that are no text",
        ),
        pytest.param(MENU_HTML, "", id="nothing but links"),
    ],
)
def test_main_text(page, text):
    assert main_text(page) == text


def test_reclassifies_ambiguous_blocks_by_nearest_classified_neighbours():
    labels = [SHORT, GOOD, SHORT, SHORT, GOOD, NEAR_GOOD, SHORT, BAD, NEAR_GOOD, BAD]
    assert reclassify_by_context(labels, BAD) == [
        BAD,
        GOOD,
        GOOD,
        GOOD,
        GOOD,
        GOOD,
        BAD,
        BAD,
        BAD,
        BAD,
    ]


@settings(deadline=None, max_examples=300, derandomize=True)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_parser_handles_malformed_markup(fragments):
    text = main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_handles_null_empty_duplicate_deeply_nested_and_long_pages(spark):
    long_page = "<div>" * 5000 + f"<p>{ONE}</p>" * 5000
    pages = create_small_table(
        spark,
        [(1, None), (2, ""), (3, long_page), (3, long_page)],
        "page_id bigint, html string",
    )
    assert [row.text for row in extract_main_text(pages).collect()] == [
        "",
        "",
        *[" ".join([ONE] * 5000)] * 2,
    ]


def test_extracts_full_article_from_sample_pages(spark, sample_dir):
    pages = queries.read_table(spark, sample_dir, "pages").drop("url")
    for row in queries.page_texts(spark, sample_dir).join(pages, "page_id").collect():
        article = re.search("(?s)<article>(.*)</article>", row.html)[1]
        assert row.text == " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article)).split()
        )
        assert row.n_chars == len(row.text)
