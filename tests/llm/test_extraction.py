"""Tests for main-text extraction across HTML layouts. All pages, valid or not, are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymill.llm import queries
from tallymill.llm.extraction import extract_text, extract_main_text
from tests.llm.support import create_docs_df, generate_prose, read_table_rows, words
from tests.support import assert_same_rows, get_physical_plan, get_shared_tables_dir

A = generate_prose(1, 60)
B = generate_prose(2, 45)
C = "A short end."
OTHER_TEXT = generate_prose(3, 200)
ARTICLE_HTML = f"<h1>Title</h1><p>{A}</p><p>{B}</p><p>{C}</p>"
LINKS = "".join(
    f'<li><a href="/{n}">Link {n}, with a long label</a></li>' for n in range(30)
)

LAYOUTS = {
    "semantic tags": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{ARTICLE_HTML}"
    f"</article></main><aside><p>{OTHER_TEXT}</p></aside><footer><p>{OTHER_TEXT}</p></footer>",
    "named divs": f'<div id="topMenu">{OTHER_TEXT}</div><div class="post">{ARTICLE_HTML}</div>'
    f'<div class="side_bar"><p>{OTHER_TEXT}</p></div><div class="cookie-notice">{OTHER_TEXT}</div>',
    "no names": f"<div><ul>{LINKS}</ul></div><div><div>{ARTICLE_HTML}</div></div><div>Made in 2024.</div>",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{ARTICLE_HTML}<td>Buy now<tr><td>Imprint</table>",
    "bare body": f"<body><ul>{LINKS}</ul>{ARTICLE_HTML}",
    "longer comments": f'<article>{ARTICLE_HTML}</article><section id="comments">'
    + f"<article><p>{OTHER_TEXT}</p></article>" * 5,
    "unnamed comments": f"<div><div>{ARTICLE_HTML}</div><div><h3>5 comments</h3>"
    + f'<div><a href="/u">someone</a><p>{OTHER_TEXT}</p></div>' * 5,
    "furniture within": f'<article><h1>Title</h1><div class="ad">{OTHER_TEXT}</div><p>{A}</p><ul>{LINKS}'
    f'</ul><form><p>{OTHER_TEXT}</p></form><p>{B}<span hidden>x</span></p><script>"</p>"</script>'
    f'<p style="display: none">x</p><p>{C}</p><footer>Filed</footer></article>',
    "own header": f"<article><header><h1>Title</h1><p>By someone</p></header><div><p>{A}<p>{B}"
    f"</div><p>{C}</article>",
    "split containers": f'<div><h1>Title</h1><div class="x"><p>{A}</p></div><div class="promo">'
    f'{OTHER_TEXT}</div><div><div><p>{B}</p></div></div><div class="x"><p>{C}</p></div></div>',
    "sections": f"<div><section><h1>Title</h1><p>{A}</section><section><p>{B}</section><p>{C}",
    "line breaks": f"<div><ul>{LINKS}</ul></div><div><h1>Title</h1>{A}<br><br>{B}<br/>{C}</div>",
    "page in a form": f'<form><nav>{LINKS}</nav><div class="has-sidebar">{ARTICLE_HTML}</div></form>',
    "layout names": f'<div class="content-sidebar-wrap"><main>{ARTICLE_HTML}</main><aside>{OTHER_TEXT}</aside>',
    "longer text beside main": f"<div><p>{OTHER_TEXT}<p>{OTHER_TEXT}</div><div role=main>{ARTICLE_HTML}</div>",
    "longer text beside article": f"<div><p>{OTHER_TEXT * 9}</div><article>{ARTICLE_HTML}</article>",
    "named header": f'<div class="page-with-sidebar"><div class="post"><div class="post-header">'
    f"<h1>Title</h1>Today</div><p>{A}<p>{B}<p>{C}</div></div><footer>{OTHER_TEXT}</footer>",
    "stray tags": f"<title>x</title><DIV></span><H1>Title</h2><P><b>{A}<p>{B}</b><p>{C}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert extract_main_text(LAYOUTS[layout]).split("\n") == ["Title", A, B, C]


def test_splits_blocks_decodes_entities_and_normalizes_whitespace():
    page = """<article><p> a\n\t<i>b</i>c &amp;lt; &#x1F600;&nbsp;<a href="/">d</a> </p><p>&nbsp;
        <ul><li>one<li>two</ul><pre>x\n   y</pre><!-- <p>no</p> --><blockquote>said</blockquote>
        <table><tr><td>1<td>2</table><p><a href="/">source</a></p><p>same<p>same</article>"""
    blocks = [
        "a bc &lt; 😀 d",
        "one",
        "two",
        "x y",
        "said",
        "1",
        "2",
        "source",
        "same",
        "same",
    ]
    assert extract_main_text(page).split("\n") == blocks


@pytest.mark.parametrize(
    "page", ["", f"<ul>{LINKS}</ul>", f"<nav>a</nav><footer>{OTHER_TEXT}</footer>"]
)
def test_page_without_article_returns_empty_text(page):
    assert extract_main_text(page) == ""


def test_parses_deeply_nested_long_and_malformed_pages_in_full():
    assert extract_main_text("<div>" * 30_000 + A + "</i>" * 30_000) == A
    assert extract_main_text(f"<p><b>{A}" * 5000) == "\n".join([A] * 5000)
    assert extract_main_text(f"<p>{A}&#{'9' * 5000};<![if x]><![x") == f"{A}�"


TAGS = "<p> </p> <div> </div> <a> </a> <li> <td> <tr> <h1> <article> <nav> <br>".split()
HTML_FRAGMENTS = [*TAGS, "<a href>", "<b class>", "<!--", "<![", *"<>&x, \n"]


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)).map("".join))
def test_arbitrary_html_returns_trimmed_blocks(page):
    text = extract_main_text(page)
    assert not text or all(
        line and line == " ".join(words(line)) for line in text.split("\n")
    )


def test_query_extracts_article_from_every_generated_page(spark):
    expected = []
    for page in read_table_rows("pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(words(html.unescape(part)))
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(
        queries.page_texts(spark, get_shared_tables_dir("sf0.01")), expected
    )


def test_handles_nulls_duplicates_column_name_collisions_and_empty_input(spark):
    rows = [(None, 1, 2), *[("<p>é😀</p>", None, 2)] * 2]
    pages = spark.createDataFrame(rows, "html string, row int, text int")
    assert "Exchange" not in get_physical_plan(extract_text(pages))
    assert_same_rows(
        extract_text(pages), [(None, 1, "", 0), *[("<p>é😀</p>", None, "é😀", 2)] * 2]
    )
    assert extract_text(create_docs_df(spark, [], "html string")).collect() == []
