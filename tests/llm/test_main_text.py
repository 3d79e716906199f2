"""Tests for main text extraction. The HTML pages in this file are synthetic."""

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortkit.llm import jobs
from cohortkit.llm.main_text import main_text
from tests.llm.samples import collect_by_key, generate_words, generate_prose

FIRST = generate_prose(80, seed=1)
SECOND = generate_prose(90, seed=2)
COMMENT = generate_prose(70, seed=3)
NAV_MENU_HTML = "<div><a href='/'>Home</a> | <a href='/news'>All the news</a></div>"


def test_job_extracts_exact_article_text(spark, medium_dir):
    actual = collect_by_key(jobs.page_main_texts(spark, medium_dir), "page_id")
    for page in pq.read_table(f"{medium_dir}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            html.unescape(re.sub("<[^>]*>", "", block)).split()
            for block in re.split("<p>|<h1>", article)
        )
        text = "\n".join(" ".join(words) for words in blocks if words)
        assert actual[page["page_id"]] == (
            page["page_id"],
            page["url"],
            text,
            len(text),
        )


def test_short_blocks_are_classified_by_context_without_semantic_markup():
    keywords = " ".join(generate_words(60, seed=4))
    page = (
        f"{NAV_MENU_HTML}<div>Welcome, guest</div>{NAV_MENU_HTML}<div><h2>A headline</h2><p>{FIRST}<div>In between.</div><p>{SECOND}"
        f"<p>The end.</div><div>All rights reserved</div>{NAV_MENU_HTML}<div>{keywords}</div>"
    )
    assert main_text(page).split("\n") == [
        "A headline",
        FIRST,
        "In between.",
        SECOND,
        "The end.",
    ]


@pytest.mark.parametrize(
    "furniture",
    [
        *[
            f"<{tag}>{COMMENT}</{tag}>"
            for tag in "nav header footer aside form script style noscript".split()
        ],
        *[
            f"<div class='x {name}'><p>{COMMENT}</div>"
            for name in ("ad", "cookie-notice", "sideBar", "user_comments")
        ],
        f"<section id='comments'><article>{COMMENT}</article></section>",
        f"<div role='navigation'>{COMMENT}</div>",
        f"<div style='display: none'>{COMMENT}</div>",
        f"<p><a href='/more'>{COMMENT}</a></p>",
        f"<!-- {COMMENT} -->",
    ],
    ids=lambda boilerplate: boilerplate[:24],
)
@pytest.mark.parametrize("container", ["article", "main", "div"])
def test_removes_boilerplate_at_any_position(furniture, container):
    article = f"<{container}><p>{FIRST}</p>{furniture}<p>Yes.</p></{container}>"
    page = f"<body class='sidebar'>{furniture}{article}{furniture}"
    assert main_text(page) == f"{FIRST}\nYes."


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<article><p> a\n\tb&nbsp;&amp;&#233;&#x1F642;&lt;p&gt; <b>c</b>d<br>e<br> <br>f",
            "a b &é🙂<p> cd e\nf",
        ),
        (
            "<article><header><h1>Title</h1><p>By someone</p></header><ul><li>one<li>two</ul>",
            "Title\none\ntwo",
        ),
        (
            "<article><p class=ad>Buy<p>Mine <span class=ad>Buy</span>too</p></div></article>",
            "Mine too",
        ),
        ("<article><table><tr><td>a<td>b<tr><td>c</table><![odd]><p>d", "a\nb\nc\nd"),
        (
            f"<p>{FIRST}</p>{NAV_MENU_HTML}<article><h3><a href='/x'>Next</a></h3>Read on</article>",
            FIRST,
        ),
        (f"{NAV_MENU_HTML}<p>{'漢字かな' * 60}</p>{NAV_MENU_HTML}", "漢字かな" * 60),
        (f"<title>Nothing</title>{NAV_MENU_HTML}<div>Not found</div>", ""),
        ("", ""),
    ],
    ids=[
        "references",
        "header",
        "open tags",
        "table",
        "teaser",
        "other language",
        "no article",
        "empty",
    ],
)
def test_extracts_text_blocks(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize(
    "wrapper",
    [
        "<form id='page-form'>",
        "<div class='content-sidebar-wrap'><article>",
        "<form><span><div class='page menu-closed'>",
        "<article class='comments-open'>",
    ],
)
def test_extracts_article_inside_boilerplate_like_wrapper(wrapper):
    page = (
        f"<div class='header'><h1>The site</h1><p>{COMMENT}</div>{wrapper}{NAV_MENU_HTML}<h1>Title</h1><p>{FIRST}<p>{SECOND}"
        f"<div class='sidebar-content'>{COMMENT}</div><form>{COMMENT}</form>"
    )
    assert main_text(page) == f"Title\n{FIRST}\n{SECOND}"


@pytest.mark.parametrize(
    "furniture", ["<header>", "<div class='masthead'>", "<section id='comments'>"]
)
def test_boilerplate_with_heading_is_not_treated_as_article(furniture):
    assert (
        main_text(
            f"<form><h1>Sign in</h1><p>Your name</form>{furniture}<h1>Hello</h1><p>{COMMENT}"
        )
        == ""
    )


def test_long_and_deeply_nested_pages_are_not_truncated():
    assert main_text("<article>" + "<div><b>line" * 20_000) == "\n".join(
        ["line"] * 20_000
    )
    assert main_text(f"<article>a&#{'9' * 20_000};b") == "a\N{REPLACEMENT CHARACTER}b"


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            '< > </ <! <![ <!-- --> & &# ; = " <p <li> <td> </p> <a href <svg> <br/> x'.split()
        )
    )
)
def test_handles_malformed_html(fragments):
    assert all(
        line == " ".join(line.split())
        for line in main_text("<article>" + "".join(fragments)).split("\n")
    )
