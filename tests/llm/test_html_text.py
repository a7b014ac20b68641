"""Tests for main-content extraction, using synthetic HTML pages."""

import html
import re

import numpy as np
import pytest

from tallycast.llm.html_text import (
    density_threshold,
    extract_text,
    extract_main_text,
    smooth,
)
from tallycast.llm.jobs import page_texts
from tests.llm.corpora import generate_text, with_conflicting_columns

BLOCKS = [
    "A headline",
    generate_text(70, seed=1),
    "Short.",
    generate_text(90, seed=2),
    "The end.",
]
ARTICLE_HTML = f"<h1>{BLOCKS[0]}</h1>" + "".join(
    f"<p>{block}</p>" for block in BLOCKS[1:]
)
LINKS_HTML = (
    "<ul>"
    + "".join(f"<li><a href='/{i}'>{generate_text(2, i)}</a></li>" for i in range(12))
    + "</ul>"
)
BOILERPLATE_HTML = "".join(f"<p>{generate_text(120, 10 + i)}</p>" for i in range(4))
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1><nav>{LINKS_HTML}</nav></header><main><article>{ARTICLE_HTML}</article></main>"
    f"<aside>{BOILERPLATE_HTML}</aside><footer>{generate_text(30, 3)}</footer>",
    "classes": f"<div class='cookie-notice'>{generate_text(40, 4)}</div><div id='topMenu'>{LINKS_HTML}</div>"
    f"<div class='post'>{ARTICLE_HTML}</div><div id='comments'><article>{BOILERPLATE_HTML}</article></div>",
    "no hints": f"<div>{LINKS_HTML}</div><div><div>{ARTICLE_HTML}</div><div><b>Also</b>{LINKS_HTML}</div></div>"
    f"<div>{LINKS_HTML}<span>{generate_text(6, 5)}</span></div>",
    "flat body": f"<body><div><span><i>Welcome</i></span></div>{LINKS_HTML}{ARTICLE_HTML}{LINKS_HTML}<div><small>2024</small></div>",
    "wrapped in a form": f"<form><div class='has-sidebar'><nav>{LINKS_HTML}</nav><div>{ARTICLE_HTML}</div></div></form>",
    "furniture inside": "<article><header>"
    + ARTICLE_HTML.replace("</h1>", "</h1></header>").replace(
        "Short.</p>", f"Short.</p><div class='ad'>{generate_text(50, 6)}</div>"
    )
    + f"<form><label>Your name</label><button>Send</button></form>{LINKS_HTML}<div hidden>{BOILERPLATE_HTML}</div></article>",
    "divided by an advert": f"<h1>{BLOCKS[0]}</h1><div class='part'><p>{BLOCKS[1]}<p>{BLOCKS[2]}</div>"
    f"<div class='sponsored'>{generate_text(20, 7)}</div><div class='part'><p>{BLOCKS[3]}<p>{BLOCKS[4]}</div>",
    "lead and sections": f"<main><h1>{BLOCKS[0]}</h1><p>{BLOCKS[1]}<section><h2>{BLOCKS[2]}</h2><p>{BLOCKS[3]}"
    f"</section><section><p>{BLOCKS[4]}</section></main>{LINKS_HTML}",
    "nested comments": f"<article>{ARTICLE_HTML}<section><article>{BOILERPLATE_HTML}</article></section></article>",
    "topics in the class": f"<article class='post tag-cookies category-social has-comments'>{ARTICLE_HTML}</article>"
    f"<div class='comments'>{BOILERPLATE_HTML}</div>",
    "header of a post": f"<div class='site-header'><h1>Site</h1></div><div class='post'><div class='post-header'>"
    f"{ARTICLE_HTML.replace('</h1>', '</h1></div>')}</div>",
    "header in main": f"<header><h1>Site</h1></header><main><header>{ARTICLE_HTML.replace('</h1>', '</h1></header>')}</main>",
    "microdata comments": f"<article>{ARTICLE_HTML}<div itemprop='comment'>{BOILERPLATE_HTML}</div></article>",
    "table cells": f"<table><tr><td>{LINKS_HTML}<td>{'<br><br>'.join(BLOCKS)}</tr></table>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    head = "<!DOCTYPE html><head><title>Title</title><style>p{}</style><script>var end = '</p>';</script></head>"
    assert extract_main_text(head + LAYOUTS[layout]).split("\n") == BLOCKS


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<h2 id='related-work'>Related work</h2>", ["Related work"]),
        ("<h2><span id='Social_life'>Social life</span></h2>", ["Social life"]),
        (
            "<pre><code>x = 1 <span class='token comment'># one</span></code></pre>",
            ["x = 1 # one"],
        ),
        (
            "<table><thead><tr class='header'><th>Year</tr></thead><tr><td>2024</table>",
            ["Year", "2024"],
        ),
        (
            "<h2 class='share-title'>Pass it on</h2><span class='sponsored'>Buy now</span>",
            [],
        ),
    ],
)
def test_preserves_content_with_boilerplate_like_ids_and_classes(markup, blocks):
    assert (
        extract_main_text(f"<article>{ARTICLE_HTML}{markup}</article>").split("\n")
        == BLOCKS + blocks
    )


def test_handles_entities_whitespace_and_malformed_html():
    page = "<article><p> caf&eacute; &amp;\n\t&#x1F600; <b>in<i>line</b> <a href=x>link</a></em><!-- note --><p>1 < 2"
    assert extract_main_text(page) == "café & 😀 inline link\n1 < 2"


def test_smoothing_spreads_peak_and_threshold_separates_density_clusters():
    smoothed = smooth(np.array([0, 0, 0, 1.0, 0, 0, 0]), sigma=1)
    assert smoothed.sum() == pytest.approx(1) and smoothed[2] == smoothed[
        4
    ] == pytest.approx(0.242, abs=1e-3)
    assert density_threshold(np.array([1.0, 2, 3, 90, 110])) == 50


def test_extracts_article_blocks_from_sample_pages(spark, small_dir):
    def extract_article_text(page: str) -> str:
        parts = re.split(
            "</?(?:p|h1|br)>",
            re.search("<article>(.*)</article>", page, re.DOTALL)[1].replace("<b>", ""),
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )

    expected = {
        row.page_id: extract_article_text(row.html)
        for row in spark.read.parquet(f"{small_dir}/pages.parquet").collect()
    }
    assert {
        row.page_id: row.text for row in page_texts(spark, small_dir).collect()
    } == expected


def test_handles_null_empty_deeply_nested_and_long_pages(spark):
    long_blocks = [generate_text(30, seed) for seed in range(5_000)]
    expected = {
        None: "",
        "": "",
        f"<nav>{LINKS_HTML}</nav><footer>Only furniture</footer>": "",
        "no markup": "no markup",
        "<![bogus]><p>after": "after",
        "<div>" * 5_000 + "deep": "deep",
        "<p>".join(["", *long_blocks]): "\n".join(long_blocks),
    }
    rows = [(None, page, "stale") for page in [*expected, *expected]]
    pages = spark.createDataFrame(rows, "url string, html string, text string")
    extracted = extract_text(with_conflicting_columns(pages)).collect()
    assert (
        len(extracted) == 2 * len(expected)
        and {row.html: row.text for row in extracted} == expected
    )
    assert extract_text(pages.limit(0)).collect() == []
