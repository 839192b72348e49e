"""Test that complete articles are extracted without boilerplate from a variety of synthetic page layouts."""

from __future__ import annotations

import html
import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from rxledger.llm.html_text import (
    extract_page_text,
    extract_main_text,
    gaussian_smooth,
    mark_upper_cluster,
)
from rxledger.llm.queries import extract_page_texts
from tests.llm.corpus import make_documents_df, generate_words, with_clashing_columns

RNG = random.Random(1)
BLOCKS = [
    "A title",
    " ".join(generate_words(RNG, 60)),
    "Short.",
    " ".join(generate_words(RNG, 300)),
    " ".join(generate_words(RNG, 25)),
    "End.",
]
BODY = f"<h1>{BLOCKS[0]}</h1>" + "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(12))
    + "</ul>"
)
BOILERPLATE_HTML = "".join(
    f"<p>{' '.join(generate_words(RNG, 200))}</p>" for _ in range(8)
)
COPYRIGHT_HTML = "<div><span>©</span> <b>2020</b> <i>Some site</i></div>"

LAYOUTS = {
    "semantic": f"<header>Site{MENU}</header><main><article>{BODY}</article><aside>{BOILERPLATE_HTML}</aside></main><footer>x",
    "no hints": f"<body><div>{MENU}</div><div><div>{BODY}</div><div><h3>More</h3>{MENU}</div></div>{COPYRIGHT_HTML}",
    "table": f"<table><tr><td>{MENU}<td>{BODY}<td>{MENU}</table>{COPYRIGHT_HTML}",
    "flat": f"<html><head><title>Tab</title></head><body>{MENU}{BODY}{MENU}{COPYRIGHT_HTML}",
    "long comments": f'<div class="post has-sidebar">{BODY}</div><div id="userComments"><article>{BOILERPLATE_HTML}',
    "unmarked comments": f"<main><div>{BODY}</div><div><h3>Readers say</h3>{BOILERPLATE_HTML[:4000]}</div></main>",
    "comments as articles": f"<article>{BODY}<article>{BOILERPLATE_HTML}</article></article>",
    "page in a form": f"<form><label>Search</label>{MENU}<article>{BODY}<form>Sign up</form></article></form>",
    "plain page in a form": f"<form>{MENU}<div>{BODY}<form>Sign up</form></div></form>{COPYRIGHT_HTML}",
    "misnamed article": f'<article class="post comments-open">{BODY}<div class="comment-list">{BOILERPLATE_HTML}</div>',
    "misnamed wrappers": f'<div id="nav-left"><div class="sidebar-wrap"><div>{BODY}</div><aside>{BOILERPLATE_HTML}</aside>',
    "site name as a title": f'<div class="site-header"><h1>Site</h1></div><div class="sidebar-left">{BODY}</div>',
    "titled comments": f'<div>{BODY}</div><div class="comment-list"><h1>Readers say</h1>{BOILERPLATE_HTML}</div>',
    "hidden by style": f'<article>{BODY}<p style="DISPLAY: None">a</p><p style="top:0; visibility : hidden">b</p>',
    "unclosed": f"<nav>{MENU}</nav><article>{BODY.replace('</p>', '').replace('<p>', '<p><b>')}</span></article>x",
    "own header": f"<article>{BODY.replace('<h1>', '<header><h1>').replace('</h1>', '</h1></header>')}</article>",
    "interrupted": "<div>"
    + BODY.replace("</p>", '</p><div class="ad-slot">Buy</div><p hidden>Secret</p>'),
    "unnamed boxes": "<div>"
    + BODY.replace(
        "</p>", '</p><div class="x7">Buy this today, it is very cheap</div>'
    ),
    "double breaks": f'<div><div class="a">We use cookies</div>{MENU}<div class="b">{"<br> <br>".join(BLOCKS)}</div>',
    "scripted": f"<style>p{{}}</style><div>{BODY}<script>x = '</p><p>{BLOCKS[3]}'</script><!-- {BOILERPLATE_HTML} --></div>",
    "teasers": f"<article>{BODY}</article><article><h2><a href=/x>Next</a></h2><p>A few words on it.</p></article>",
    "paragraphs as divs": f"<div>{MENU}</div><div>{BODY.replace('p>', 'div>')}</div>{MENU}{COPYRIGHT_HTML}",
    "title beside the text": f"<div>{MENU}</div><div>{BODY.replace('</h1>', '</h1><div>')}</div></div>{COPYRIGHT_HTML}",
    "wrapped paragraphs": f"{MENU}<div>{BODY.replace('<p>', '<section><p>').replace('</p>', '</p></section>')}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_page_text(LAYOUTS[layout]).split("\n\n") == BLOCKS


def test_normalises_inline_markup_entities_and_whitespace():
    page = "<article><p> A&nbsp;&amp;\n\t<i>b</i>c<br>d &#233; &lt;p&gt; <a href=/>link</a> </p><ul><li>e<li>f</ul>"
    assert extract_page_text(page) == "A & bc d é <p> link\n\ne\n\nf"
    page = '<article><p>a <span class="ad">Buy</span> b</p><pre><span class="comment"># c</span></pre>'
    assert extract_page_text(page) == "a b\n\n# c"


@pytest.mark.parametrize(
    "page",
    [
        "",
        " ",
        "<p></p>",
        f"<nav>{BOILERPLATE_HTML}</nav>",
        MENU,
        "<![odd[ x ]]>",
        "<script>open",
    ],
)
def test_page_without_article_returns_empty_string(page):
    assert extract_page_text(page) == ""


def test_ignores_boilerplate_with_heading():
    assert (
        extract_page_text(
            '<div class="site-header"><h1>Site</h1><p>All the news</p></div>'
        )
        == ""
    )
    assert (
        extract_page_text(
            f'<div class="comments"><h1>Readers say</h1>{BOILERPLATE_HTML}</div>'
        )
        == ""
    )


def test_heading_anchor_id_is_not_a_boilerplate_hint():
    page = f'<article>{BODY}<h2 id="related-work">Related work</h2><p>More.</p><h2 id="comments">Comments</h2>'
    assert extract_page_text(page).split("\n\n") == [*BLOCKS, "Related work", "More."]


def test_keeps_all_text_when_page_has_no_boilerplate():
    texts = [" ".join(generate_words(random.Random(i), 40 + i // 2)) for i in range(40)]
    page = "".join(
        f'<div class="part{i}"><p>{text}</p></div>' for i, text in enumerate(texts)
    )
    assert extract_page_text(page).split("\n\n") == texts


def test_handles_malformed_and_deeply_nested_html():
    fragments = "<p> </p> <div> </div> <li> <td> </b> <b> <a href> < > &# <!-- --> <svg> </svg> <br/> <main> text".split()
    for _ in range(300):
        assert isinstance(extract_page_text("".join(RNG.choices(fragments, k=40))), str)
    assert (
        extract_page_text("<div><span>" * 20_000 + "deep" + "</i>" * 20_000) == "deep"
    )
    assert extract_page_text("<div>" + "<font><hr><p></p>" * 20_000 + "deep") == "deep"


def test_smoothing_and_clustering():
    assert gaussian_smooth(np.full(5, 3.0), 2) == pytest.approx(3)
    smoothed = gaussian_smooth(np.array([0, 0, 0, 9, 9, 0, 9, 9, 0, 0, 0.0]), 1)
    assert np.flatnonzero(mark_upper_cluster(smoothed)).tolist() == [3, 4, 5, 6, 7]
    assert mark_upper_cluster(np.ones(4)).all()


def test_handles_edge_case_rows_and_empty_input(spark):
    pages = [
        None,
        "",
        "plain",
        "plain",
        "<article>" + "<p>again and again</p>" * 60_000,
    ]
    pages_df = with_clashing_columns(
        make_documents_df(spark, [(None, page) for page in pages])
    )
    expected = ["", "", "plain", "plain", "\n\n".join(["again and again"] * 60_000)]
    assert [
        text for (text,) in pages_df.select(extract_main_text("text")).collect()
    ] == expected
    assert (
        make_documents_df(spark, []).select(extract_main_text("text")).collect() == []
    )


def test_extracted_text_matches_reference_end_to_end(spark, realistic):
    def extract_reference_text(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    pages = pq.read_table(f"{realistic}/pages.parquet").to_pylist()
    expected = [
        (
            page["page_id"],
            page["url"],
            text := extract_reference_text(page["html"]),
            len(text),
        )
        for page in pages
    ]
    assert sorted(extract_page_texts(spark, realistic).collect()) == sorted(expected)
