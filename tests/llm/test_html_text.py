"""Tests for main-text extraction from HTML. All pages are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_rows_equal
from tests.llm.corpora import (
    SAMPLE_DIR,
    add_conflicting_columns,
    generate_text,
    read_sample_rows,
)
from tillhouse.llm import queries
from tillhouse.llm.html_text import extract_main_text, extract_page_text
from tillhouse.sources.readers import create_local_dataframe

FIRST = generate_text(1, 70)
SECOND = generate_text(2, 50)
OTHER = generate_text(3, 60)
BRIEF = generate_text(4, 14)
BODY = f"<p>{FIRST}<h2>A turn</h2><ul><li>One<li>Two</ul><blockquote><p>Said so.</blockquote><p>{SECOND}</p><p>End."
EXPECTED_BLOCKS = [
    "The title",
    FIRST,
    "A turn",
    "One",
    "Two",
    "Said so.",
    SECOND,
    "End.",
]
LINKS = (
    "<ul>"
    + "".join(
        f'<li><a href="/{seed}">{generate_text(seed, 6)}</a></li>' for seed in range(30)
    )
    + "</ul>"
)
TITLE = "<h1>The title</h1>"
HTML_FRAGMENTS = "<p>,</p>,<p hidden>,<li>,<td>,<tr>,<h1>,</h2>,<a href=x>,</a>,<svg>,<div>,<article>,x,&".split(
    ","
)

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article><header>{TITLE}</header>
        <div class="text">{BODY}</div><aside>{OTHER}</aside><div class="ad-slot">{OTHER}</div></article>
        <section id="comments">{f"<article><p>{OTHER}</article>" * 9}</section></main><footer>{OTHER}</footer>""",
    "named": f"""<div class="cookieBanner"><p>{OTHER}</div><div class="page has-sidebar"><div id="post">{TITLE}
        {BODY}</div><div class="sidebar"><p>{OTHER}</div></div><form><p>{OTHER}<button>Send</button></form>""",
    "nameless": f"""<div class="q">{LINKS}</div><div class="w">{BRIEF}</div><div class="e">{TITLE}<div class="r">{BODY}
        </div></div><div class="t">{f'<div class="y"><p>{generate_text(5, 30)}</div>' * 4}</div><div class="u">{BRIEF}</div>""",
    "site name first": f"""<div class="q"><h1>Site</h1>{BRIEF}</div><div class="e"><h2>The title</h2>{BODY}</div>
        <div class="t"><h2>Readers say</h2>{f'<div class="y"><p>{OTHER}</div>' * 9}</div>""",
    "table": f"<form><table><tr><td class=l>{LINKS}<td class=m>{TITLE}{BODY}<tr><td class=b>{BRIEF}</table></form>",
    "flat": f"{LINKS}{TITLE}{BODY}<div>{BRIEF}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert (
        extract_page_text(
            f"<html><head><title>Tab</title></head><body>{LAYOUTS[layout]}"
        ).split("\n")
        == EXPECTED_BLOCKS
    )


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<p>a &amp;lt; &#233;&eacute;&#xE9; <b>bo</b>ld\n\t x&nbsp;y 1 < 2</p>",
            "a &lt; ééé bold x y 1 < 2",
        ),
        (
            '<P title="a > b">kept<script>var p = "</p><p>no";</SCRIPT><style>p{}</style><!-- <p>no --> too',
            "kept too",
        ),
        (
            "<p>one<br>two</i></div><p hidden>no</p><p>three<span style='display: none'>no</span>",
            "one\ntwo\nthree",
        ),
        (f"<nav>{LINKS}</nav><article></article><footer>{OTHER}</footer>", ""),
        (f"<div>{OTHER}</div><article><p>Hi</p></article>", "Hi"),
        ("no markup at all", "no markup at all"),
        ("<p>cut <a href='x", "cut"),
        ("<p>&#" + "9" * 5000 + ";", "�"),
    ],
    ids=range(8),
)
def test_markup_parsing_matches_browser_behavior(page, text):
    assert extract_page_text(page) == text


@pytest.mark.parametrize(
    "noise", ["<div>", "<b>", "</p>", "<a b='", "<!--", "<", "<li><ul>", "<p><i>"]
)
def test_pathological_html_parses_in_linear_time(noise):
    assert extract_page_text("<p>Text.</p>" + noise * 30_000)


@settings(deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_yields_trimmed_non_empty_blocks(fragments):
    text = extract_page_text(" ".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_extracts_articles_from_sample_pages(spark):
    def extract_article(page_html):
        blocks = re.split(
            "</?(?:h1|p|br)>",
            re.search("(?s)<article>(.*)</article>", page_html)[1].replace("<b>", ""),
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    expected = [
        (page["page_id"], page["url"], extract_article(page["html"]))
        for page in read_sample_rows("pages")
    ]
    assert_rows_equal(
        queries.page_texts(spark, SAMPLE_DIR), [(*row, len(row[2])) for row in expected]
    )


def test_handles_null_empty_long_and_duplicate_pages(harsh_spark):
    long_text = generate_text(6, 100_000)
    rows = [
        (None, None, None),
        (1, "u", ""),
        (2, "u", "<p>😀"),
        (2, "u", "<p>😀"),
        (3, None, f"<p>{long_text}"),
    ]
    pages = add_conflicting_columns(
        create_local_dataframe(
            harsh_spark, rows, "page_id bigint, url string, html string"
        )
    )
    assert_rows_equal(
        extract_main_text(pages.selectExpr("*", "1 AS text", "2 AS n_chars")),
        [
            (None, None, "", 0),
            (1, "u", "", 0),
            (2, "u", "😀", 1),
            (2, "u", "😀", 1),
            (3, None, long_text, len(long_text)),
        ],
    )
