"""Tests for main-text extraction across page layouts and for per-host container voting."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from termfit.llm import queries, tables
from termfit.llm.html_extraction import extract_main_text
from termfit.llm.html_page import Page
from termfit.llm.tables import SCHEMAS
from tests.llm.made_up import SyntheticLanguage

# All pages and hosts in this file are synthetic.
PROSE = SyntheticLanguage().text
A, B, OTHER = PROSE(60), PROSE(30), PROSE(200)
MENU = "".join(f'<a href="/{n}">section {n}</a> ' for n in range(6))
ARTICLE_HTML = f"<h1>Title</h1><p>{A}</p><p>{B}</p>"

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{MENU}</nav><main><article>{ARTICLE_HTML}</article>"
    f"<aside>{OTHER}</aside></main><footer>{OTHER}</footer>",
    "named": f'<div id="top-nav">{MENU}</div><div class="cookieNotice">{B}</div>'
    f'<div class="post post-12 has-comments">{ARTICLE_HTML}</div><div id="comments"><p>{OTHER}</div>',
    "unnamed": f'<div class="x1k">{MENU}</div><div class="q9z">{ARTICLE_HTML}</div><div>{B}</div>',
    "table": f"<TABLE><TR><TD>{MENU}<TD>{ARTICLE_HTML}<TR><TD>{B}</TABLE>",
    "furniture inside": f'<article><header><h1>Title</h1></header><p>{A}<div class="ad">buy</div>'
    f"<form><label>mail</label></form><ul><li>{MENU}</ul><p hidden>no<p>{B}"
    f'<section class="comment-body">{OTHER}</section><!-- <p>no</p> --></article>',
    "sections": f"<div><h1>Title</h1><section><p>{A}</section><section><p>{B}</section></div>",
    "headline apart": f"<div><h1>Title</h1><div><p>{A}</p><p>{B}</p></div></div><div>{B}</div>",
    "wrapped": f'<form id="page"><div class="layout sidebar-left"><div>{ARTICLE_HTML}</div></div></form>',
    "bare": f'<title>{B}</title><script>x = "<p></div>"</script><style>p {{}}</style>{ARTICLE_HTML}',
    "headline beside a named body": '<div class="post"><h1>Title</h1>'
    f'<div class="post-body"><p>{A}</p><p>{B}</p></div></div>',
    "header of main": f"<main><header><h1>Title</h1></header><p>{A}<p>{B}</main>",
    "other header of main": f"<main><header>You are here</header>{ARTICLE_HTML}</main>",
    "data table": f'<div class="story"><p>Title<table><tr><td>{A}<td>{B}</table></div>',
    "unnamed comments": f"<article>{ARTICLE_HTML}<section><h3>2 Comments</h3><p>{OTHER}</article>",
    "roles": f'<article>{ARTICLE_HTML}<div role="search">find</div><p role="AlertDialog">no</article>',
    "media": f'<article><video src="a"/>{ARTICLE_HTML}<video>none</video><object>no</object></article>',
    "self-closed": f'<script src="a.js"/><iframe src="b" /><!--><article>{ARTICLE_HTML}</article>',
    "unclosed menu": f"<header>Site<nav>{MENU}<article>{ARTICLE_HTML}</article><footer>{B}",
    "deep": "<div>" * 20_000 + ARTICLE_HTML,
}


def extract_best_container_text(markup: str) -> str:
    page = Page(markup)
    return page.text(max(page.containers, key=lambda path: page.containers[path].score))


@pytest.mark.parametrize("name", LAYOUTS)
def test_extracts_article_from_each_layout(name):
    assert extract_best_container_text(LAYOUTS[name]) == f"Title {A} {B}"


def test_mid_article_heading_does_not_start_comment_section():
    assert (
        extract_best_container_text(f"<div><p>{A}<h2>Comments</h2><p>{B}</div>")
        == f"{A} Comments {B}"
    )


def test_handles_entities_whitespace_and_inline_markup():
    markup = "<p>a&amp;b &lt;i&gt;\n &#233;&nbsp;un<b>cut</b><br>1 < 2 "
    markup += '<a title="x>y" href=z>link</a><ul><li>one<li>two'
    assert extract_best_container_text(markup) == "a&b <i> é uncut 1 < 2 link one two"


def test_handles_very_long_numeric_entities():
    assert (
        extract_best_container_text(f"&#{'0' * 5000}65;&#{'9' * 5000};&#0;")
        == "A\ufffd\ufffd"
    )


def test_boilerplate_only_page_yields_empty_text():
    assert (
        extract_best_container_text(
            f'<div class="header"><p>{B}</div><ul>{MENU}</ul><footer>{A}</footer>'
        )
        == ""
    )


@settings(max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [*"<>/=\"' x&", "<!--", "<p>", "</p>", "<td ", "<a>", "<script>"]
        )
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(parts):
    text = extract_best_container_text("".join(parts))
    assert text == " ".join(text.split())


def test_host_vote_overrides_misleading_page_and_its_duplicates(frame, any_join):
    def render_page(article: str) -> str:
        return f'<div class="one n{len(article)}"><p>{article}</div><div class="two"><p>{B}</div>'

    articles = [PROSE(50) for _ in range(3)] + ["brief"] * 9
    rows = [
        (n, f"https://u@Site.test:80/{n}", render_page(text))
        for n, text in enumerate(articles)
    ]
    rows += [
        (12, "//site.test/other-template", ARTICLE_HTML),
        (13, "http://lone.test/", render_page("brief")),
    ]
    actual = sorted(extract_main_text(frame(SCHEMAS["pages"], rows)).collect())
    assert [row.text for row in actual] == [*articles, f"Title {A} {B}", B]


def test_removes_host_boilerplate_and_keeps_page_specific_blocks(frame):
    articles = [(PROSE(50), PROSE(5)) for _ in range(6)]
    template = '<article><p>{}<div class="north">offer {}</div><div class="south">{}</div></article>'
    rows = [
        (n, "//site.test", template.format(a, n % 2, b))
        for n, (a, b) in enumerate(articles)
    ]
    actual = sorted(extract_main_text(frame(SCHEMAS["pages"], rows)).collect())
    assert [row.text for row in actual] == list(map(" ".join, articles))


def test_edge_case_rows_and_empty_input(frame):
    long_text = PROSE(200_000)
    rows = [
        (None, None, None),
        (1, "", ""),
        (2, "?", "plain"),
        (2, "?", "plain"),
        (3, "//a", long_text),
    ]
    pages_df = frame(SCHEMAS["pages"], rows).selectExpr(
        "*", "1 host", "2 text", "3 winners"
    )
    actual = sorted(
        extract_main_text(pages_df).collect(), key=lambda row: row.page_id or 0
    )
    assert [row[:3] for row in actual] == [
        (n, url, text or "") for n, url, text in rows
    ]
    assert extract_main_text(frame(SCHEMAS["pages"], [])).collect() == []


def test_main_texts_query_matches_reference(spark, small_dir):
    def extract_article(markup: str) -> tuple:
        inner_html = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())
        return text, len(text)

    expected = {
        row.page_id: extract_article(row.html)
        for row in tables.read_pages(spark, small_dir).collect()
    }
    rows = queries.main_texts(spark, small_dir).collect()
    assert {row.page_id: (row.text, row.n_chars) for row in rows} == expected
