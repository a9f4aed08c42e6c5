"""Tests for main-text extraction from pages containing a known article. All pages defined here are synthetic."""

import html
import re
from random import Random

import pytest

from placetally.llm import queries
from placetally.llm.html_text import LineBlockConfig, extract_main_text
from tests.llm.support import generate_words, read_sample_rows, with_extra_columns
from tests.support import assert_same_rows, table

BLOCKS = [
    "A title",
    " ".join(generate_words(Random(19), 60)),
    "Yes.",
    " ".join(generate_words(Random(20), 40)),
    "End.",
]
BODY = f"<h1>{BLOCKS[0]}</h1>" + "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
BOILERPLATE_TEXT = "Noise that is no part of it. " * 30
LINKS = "<ul>" + "<li><a href='/x'>Another long page title</a> | </li>" * 20 + "</ul>"


@pytest.mark.parametrize(
    "page",
    [
        BODY,
        f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main>{BODY}<aside>{BOILERPLATE_TEXT}</aside></main><footer>{BOILERPLATE_TEXT}",
        f"<div id='cookieBanner'>{BOILERPLATE_TEXT}</div><div>{BODY}</div><div class='user-comments'><article>{BOILERPLATE_TEXT}</article>",
        f"<div><div>We use cookies.</div></div><div>{LINKS}</div><div>{BODY}</div>"
        "<div><div><div>By us</div></div></div>",
        f"<div>We use cookies on this site.</div><div>{BODY}</div><div>Made by us.</div>",
        f"<table><tr><td>{LINKS}<td>{BODY}</table>",
        f"<div>{BOILERPLATE_TEXT}</div><article>{BODY}</article><div><h3>Replies</h3><p>{BOILERPLATE_TEXT}</div>",
        f"<body class='has-sidebar'><form><div class='with-sidebar'>{BODY}<div class=sidebar>Buy</div></div></form>",
        f"<title>{BOILERPLATE_TEXT}</title><script>x = '</p><p>{BOILERPLATE_TEXT}'</script><!-- <p>{BOILERPLATE_TEXT} -->{BODY}<p hidden>{BOILERPLATE_TEXT}",
        "<article>"
        + BODY.replace(
            "<p>", f"<div><div class='ad-slot'><p>{BOILERPLATE_TEXT}</div></div><p>"
        )
        + "<form>Mail</form>",
        "<article><header>"
        + BODY.replace("</h1>", "</h1><p>Posted today</header>")
        + "<footer>Tags</footer>",
        f"<article class='post tag-cookies'>{BODY}</article><section id=comments><p>{BOILERPLATE_TEXT}</section>",
        "<nav>"
        + LINKS
        + "<p class=ad>Buy"
        + BODY.replace("</p>", "").replace("<p>", "<p><b>"),
    ],
    ids="bare semantic named unnamed flat table marked wrapped invisible interrupted headed tagged unclosed".split(),
)
def test_extracts_only_article_text(page):
    assert LineBlockConfig().main_text(page).split("\n\n") == BLOCKS


@pytest.mark.parametrize(
    "page",
    [
        f"<div>{BODY}</div><div><h3>12 Responses</h3><p>{BOILERPLATE_TEXT}<p>{BOILERPLATE_TEXT}</div>",
        f"{BODY}<h2>Kommentare <b>(2)</b></h2><div><p>{BOILERPLATE_TEXT}</div><div><p>{BOILERPLATE_TEXT}</div>",
        f"<main>{BODY}<section><h2>Leave a reply</h2><p>{BOILERPLATE_TEXT}</section></main>",
    ],
    ids="beside flat inside".split(),
)
def test_excludes_long_comment_sections_by_heading(page):
    assert LineBlockConfig().main_text(page).split("\n\n") == BLOCKS


@pytest.mark.parametrize(
    "page",
    [
        f"<div>{BOILERPLATE_TEXT}</div><div role='main'>{BODY}</div><div><p>{BOILERPLATE_TEXT}</div>",
        f"<article>{BODY}<div itemprop=comment><p>{BOILERPLATE_TEXT}</div><ol class=commentlist><li>{BOILERPLATE_TEXT}</ol></article>",
        f'<article>{BODY}<p aria-hidden="true">{BOILERPLATE_TEXT}</p></article>'.replace(
            "<h1>", "<h1 aria-hidden=false>"
        ),
        "<article>"
        + BODY.replace(
            "</h1>", "</h1><div class='entry-content share-enabled comments-open'>"
        ),
        f"<div>{BODY}<p class='related-post-content'>{BOILERPLATE_TEXT}<p class='comment post-body'>{BOILERPLATE_TEXT}</div>",
    ],
    ids=["role", "microdata", "hidden", "named body", "named like a body"],
)
def test_html_attributes_distinguish_article_from_boilerplate(page):
    assert LineBlockConfig().main_text(page).split("\n\n") == BLOCKS


@pytest.mark.parametrize(
    "wrapper, heading", [("article", "Comments"), ("div", "Comments in Python")]
)
def test_preserves_article_section_about_comments(wrapper, heading):
    page = f"<{wrapper}>{BODY}<h2>{heading}</h2><p>{BLOCKS[1]}</{wrapper}>"
    assert LineBlockConfig().main_text(page).split("\n\n") == [
        *BLOCKS,
        heading,
        BLOCKS[1],
    ]


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<p> a\n\t<b>b</b>c&nbsp;&amp;lt; &#x1F600;&eacute; 1 < 2 </p>",
            "a bc &lt; \U0001f600é 1 < 2",
        ),
        ("<p>one<br>line<br> <br/>next</p>tail", "one line\n\nnext\n\ntail"),
        ("<p title='a > b'>see <a href=x>this</a> now</i></p>", "see this now"),
        ("<article><p>same<p>same<p><a href=x>source</a>", "same\n\nsame\n\nsource"),
        (
            "<!--> <svg/><P CLASS='x9ad3'>&#" + "9" * 5_000 + ";<SCRIPT>a<b</Script >!",
            "\ufffd!",
        ),
        (
            "<div><h1>Title</h1><div><p>" + "long " * 20 + "</div></div>",
            "Title\n\n" + "long " * 19 + "long",
        ),
        ("<ul><li class=ad>Buy<li>one<li>two</ul>", "one\n\ntwo"),
        ("<pre><span class=comment># note</span>\n  code</pre>", "# note code"),
    ],
    ids="references breaks links repeats hostile headline lists code".split(),
)
def test_extracts_and_normalizes_block_text(page, text):
    assert LineBlockConfig().main_text(page) == text


def test_handles_edge_case_long_deeply_nested_and_duplicate_pages(spark):
    pages_without_text = [
        None,
        "",
        " ",
        "<p></p>",
        "<script>never closed",
        "<nav>menu</nav>",
        "<![x]><?",
        "<a",
    ]
    expected = dict.fromkeys(pages_without_text, "")
    expected |= {
        "\ufeffplain": "plain",
        "<div>" * 50_000 + "deep" + "</span>" * 50_000: "deep",
    }
    expected["<p>many words</p>" * 50_000] = "\n\n".join(["many words"] * 50_000)
    pages_df = with_extra_columns(
        table(spark, "html string", [*zip(expected)] * 2), "text"
    )
    assert_same_rows(extract_main_text(pages_df), [*expected.items()] * 2)
    assert extract_main_text(table(spark, "html string", [])).collect() == []


def test_extracts_articles_from_sample_pages(spark, medium_dir):
    expected = []
    for page_id, url, page in read_sample_rows(
        medium_dir, "pages", "page_id", "url", "html"
    ):
        fragments = re.split(
            "<[^>]+>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n\n".join(
            " ".join(html.unescape(fragment).split())
            for fragment in fragments
            if fragment.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.page_texts(spark, medium_dir), expected)
