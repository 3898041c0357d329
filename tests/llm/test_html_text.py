"""Main text of made-up pages."""

from __future__ import annotations

import time

import pytest

from cartoflux.llm.html_text import extract_pages, main_text

PARAGRAPHS = [f"Paragraph {i} tells a part of the story, with commas, and it is long enough to read." for i in range(4)]
ARTICLE = "".join(f"<p>{p}</p>" for p in PARAGRAPHS)
TEXT = "\n\n".join(PARAGRAPHS)


@pytest.mark.parametrize(
    "html, text",
    [
        (None, ""),
        ("", ""),
        ("<nav><a href=/>Home</a></nav><script>var t='</p>'</script>", ""),
        ("plain text only", "plain text only"),
        (f"<title>T</title><header>Site</header><nav>Menu</nav><article><h1>Top</h1>{ARTICLE}</article><footer>End</footer>", f"Top\n\n{TEXT}"),
        (f"<div id='cookie-notice'>We use cookies</div><div><div>{ARTICLE}</div><div class='comments'>{ARTICLE}</div></div>", TEXT),
        (f"<aside>{ARTICLE}</aside><div class=post><section>{ARTICLE[: len(ARTICLE) // 2]}</section></div>", None),
        ("<article><p>a &amp; b\n &lt;i&gt; &eacute;<br>c<p>Yes.<p>d <b>e</b>f</article>", "a & b <i> é c\n\nYes.\n\nd ef"),
        (f"<main><section>{ARTICLE}</section><section>{ARTICLE}</section></main>", f"{TEXT}\n\n{TEXT}"),
        ("<article><ul><li>one<li>two</ul><table><tr><td>x<td>y</table></article>", "one\n\ntwo\n\nx\n\ny"),
        ("<article>" + "<div>" * 5000 + "deep" + "</article>", "deep"),
    ],
)
def test_page(html, text):
    found = main_text(html)
    if text is None:
        assert found.startswith(PARAGRAPHS[0]) and found.count("Paragraph 0") == 1
    else:
        assert found == text


@pytest.mark.parametrize(
    "html, text",
    [
        (f"<p class=notice>Cookies{ARTICLE.replace('</p>', '')}", TEXT),
        (f"<div><div class=menu>Home</div></div><div><div class=share><b>Share</div>{ARTICLE}</div>", TEXT),
        (f"<div><span class=ad>Buy <span>this</span> now</div><div>{ARTICLE}</div>", TEXT),
        (f"<section><nav><ul><li>Home</section><section>{ARTICLE}</section>", TEXT),
        ("<article><ul><li class=share>Share<li>one<li>two</ul></article>", "one\n\ntwo"),
        ("<article><table><tr><td class=ad>Ad<td>one<td>two</table></article>", "one\n\ntwo"),
        (f"<html><head><title>T</title><meta charset=utf-8><body>{ARTICLE}", TEXT),
        (f"<head><title>T</title>{ARTICLE}", TEXT),
        ("<article><p>one <svg><g><text>drawn</text></g></svg>two <button><div>Press</div></button>three</article>", "one\n\ntwo\n\nthree"),
    ],
)
def test_skipped_elements_end_without_their_end_tag(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize("name", ["content has-sidebar", "no-sidebar", "content-sidebar-wrap", "elementor-widget", "widget"])
def test_names_of_the_frame_keep_the_article(name):
    page = f"<div class=menu><a href=/>Home</a></div><div class='{name}'><div>{ARTICLE}</div><div class='share'>Share this</div></div>"
    assert main_text(page) == TEXT
    assert main_text(f"<form action=/>{page}</form>") == TEXT


def test_long_comments_beside_an_article_are_left_out():
    assert main_text(f"<article>{ARTICLE}</article><div class=comments>{ARTICLE * 5}</div>") == TEXT


def test_table(spark):
    rows = [(1, "u", ARTICLE, 1), (1, "u", ARTICLE, 1), (None, None, None, 2), (3, "v", "<p>" + "word " * 300_000, 3)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, text int")
    got = sorted((tuple(r) for r in extract_pages(pages).collect()), key=str)
    long = ("word " * 300_000).strip()
    assert got == sorted([(1, "u", TEXT, len(TEXT))] * 2 + [(None, None, "", 0), (3, "v", long, len(long))], key=str)
    assert extract_pages(pages.limit(0)).count() == 0


LONG = "A long sentence with many plain words that make up a paragraph of the article. " * 4


def test_unknown_sections_are_comments():
    assert main_text("<p>one</p><![foo[ x ]]><p>two two</p><![CDATA[y]]>") == "one\n\ntwo two"
    assert main_text("<p>one</p><![foo[") == "one"


@pytest.mark.parametrize(("page", "starts"), [
    (f"<nav><a href=x>menu</a></nav><div><div><p>{LONG}</p></div><div><p>Short one.</p></div><div><p>{LONG * 2}</p><p>{LONG}</p></div></div>",
     ["A long", "Short one.", "A long", "A long"]),
    (f"<article><section><p>See <a href=x>a linked sentence</a>.</p></section><section><p>{LONG}</p><p>{LONG}</p></section></article>",
     ["See a linked sentence.", "A long", "A long"]),
    (f"<div><h1>Title</h1><p>By me</p><div><p>{LONG}</p><p>{LONG}</p></div></div><div><a href=1>x y z</a><a href=2>more of it</a></div>",
     ["Title", "By me", "A long", "A long"]),
])
def test_no_part_of_an_article_is_lost(page, starts):
    blocks = main_text(page).split("\n\n")
    assert len(blocks) == len(starts) and all(b.startswith(s) for b, s in zip(blocks, starts))


def test_deep_nesting_takes_time_in_proportion():
    start = time.process_time()
    main_text("<div>" * 20_000 + "</p>" * 20_000)
    assert time.process_time() - start < 5
