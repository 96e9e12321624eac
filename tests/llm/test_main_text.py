import html
import re

import pytest

from kerbstone.llm import queries
from kerbstone.llm.main_text import extract_article, composite_density, extract_pages
from tests.llm.support import create_pages_df, generate_text, read_table_rows
from tests.support import assert_rows_equal

ARTICLE_PARAGRAPHS = [generate_text(seed, 60) for seed in range(4)]
ARTICLE_HTML = "".join(f"<p>{text}</p>" for text in ARTICLE_PARAGRAPHS)
NAV_LINKS_HTML = "".join(f'<li><a href="/{i}">Section {i}</a>' for i in range(8))
BOILERPLATE_TEXT = generate_text(9, 400)


def test_page_texts_query_returns_article_blocks(spark, odd_corpus):
    expected = []
    for page_id, url, page_html in read_table_rows(
        odd_corpus, "pages", "page_id", "url", "html"
    ):
        article = (page_html or "").split("<article>")[-1].split("</article>")[0]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]+>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(queries.page_texts(spark, odd_corpus), expected)


@pytest.mark.parametrize(
    "page",
    [
        f"<div><ul>{NAV_LINKS_HTML}</ul></div><div>Buy now</div><div>{ARTICLE_HTML}</div><div>© Us</div>",
        f"<table><tr><td><ul>{NAV_LINKS_HTML}</ul><td>{ARTICLE_HTML}<tr><td>All rights reserved</table>",
        f"<ul>{NAV_LINKS_HTML}</ul>{ARTICLE_HTML}",
        f"<div>{'<br> <br>'.join(ARTICLE_PARAGRAPHS)}</div><div><a href=/>Home</a> and more</div>",
        f"<div><p>{ARTICLE_PARAGRAPHS[0]}<p>{ARTICLE_PARAGRAPHS[1]}</div><ul>{NAV_LINKS_HTML}</ul><div><p>{ARTICLE_PARAGRAPHS[2]}<p>{ARTICLE_PARAGRAPHS[3]}",
    ],
)
def test_text_density_finds_article_without_semantic_markup(page):
    assert extract_article(page) == "\n\n".join(ARTICLE_PARAGRAPHS)


@pytest.mark.parametrize(
    "page",
    [
        f'<div class="has-sidebar"><div><h1>Title</h1>{ARTICLE_HTML}</div><aside>{BOILERPLATE_TEXT}</aside>',
        f'<h1>Title</h1><div>{ARTICLE_HTML}</div><div id="readerComments"><p>{BOILERPLATE_TEXT}</div>',
        f"<header><h1>Site</h1></header><article><header><h1>Title</h1><p>By me</header>"
        f'{ARTICLE_HTML}<div class="ad-slot">Buy</div><form><label>Mail</label></form></article>',
        f"<form><main><h1>Title</h1>{ARTICLE_HTML}<ul>{NAV_LINKS_HTML}</ul></main><div>{BOILERPLATE_TEXT}</div></form>",
        f"<head><title>No</title><style>p{{}}</style><h1>Title</h1><script>'</p>{BOILERPLATE_TEXT}'</script>"
        f'<!-- <p>gone</p> --><p hidden>{BOILERPLATE_TEXT}<p style="DISPLAY: none">x</p>{ARTICLE_HTML}',
    ],
)
def test_removes_marked_boilerplate_regardless_of_length(page):
    assert extract_article(page) == "\n\n".join(["Title", *ARTICLE_PARAGRAPHS])


@pytest.mark.parametrize("tag", ["div", "article"])
def test_headline_distinguishes_article_from_longer_unmarked_comments(tag):
    comments = f"<div><b>Reader</b><p>{generate_text(8, 100)}</div>" * 8
    page = (
        f"<main><{tag}><h1>Title</h1>{ARTICLE_HTML}</{tag}><div>{comments}</div></main>"
    )
    assert extract_article(page) == "\n\n".join(["Title", *ARTICLE_PARAGRAPHS])


def test_preserves_all_article_blocks():
    page = (
        f"<article><h2 id=related-work>R&amp;D</h2><p>un<b>brok</b>en\n  <a href=x>link</a><br>"
        f"caf&eacute; &#x1F600; 1 < 2<blockquote>{ARTICLE_PARAGRAPHS[0]}</blockquote><ul><li>a<li>b</ul>"
        "<table><tr><td>c<td>d</table><p><a href=y>Only a link</a></article>"
    )
    blocks = [
        "R&D",
        "unbroken link café 😀 1 < 2",
        ARTICLE_PARAGRAPHS[0],
        *"abcd",
        "Only a link",
    ]
    assert extract_article(page) == "\n\n".join(blocks)


def test_links_and_tags_reduce_density():
    baseline = composite_density(1000, 0, 5, 0, 0.2)
    assert (
        baseline
        > composite_density(1000, 100, 5, 2, 0.2)
        > composite_density(1000, 900, 5, 4, 0.2)
    )
    assert baseline > composite_density(1000, 0, 50, 0, 0.2)


def test_extract_pages_handles_edge_cases(spark):
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav><ul>{NAV_LINKS_HTML}</ul></nav><footer>Only furniture</footer>", ""),
        ("\ufeffbare text", "bare text"),
        ("</p></div>stray<![odd]></b>", "stray"),
        (f"<p>&#{'9' * 5000};</p>", "\ufffd"),
        ("<div>" * 20_000 + "deep", "deep"),
        ("<p>line</p>" * 50_000, "\n\n".join(["line"] * 50_000)),
    ]
    rows = [
        (page_id or None, None, page_html)
        for page_id, (page_html, _) in enumerate(cases)
    ] * 2
    expected = [
        (page_id or None, None, text, len(text))
        for page_id, (_, text) in enumerate(cases)
    ]
    assert_rows_equal(extract_pages(create_pages_df(spark, rows)), expected * 2)
    assert extract_pages(create_pages_df(spark, [])).isEmpty()
