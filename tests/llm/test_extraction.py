"""Tests for main-text extraction: boilerplate removal and per-host content path voting."""

import html
import re

import pytest

from tests.llm.support import prose, with_conflicting_columns
from tests.support import get_sample_data_dir
from tillhouse.llm import queries
from tillhouse.llm.extraction import extract_main_text, select_content_paths
from tillhouse.llm.markup import Page

PAGES_SCHEMA = "page_id long, url string, html string"
LONG_TEXT = prose(0, 300)

BOILERPLATE_HTML = (
    f"<header><h2>Site</h2></header><nav><a href='/'>Home</a></nav><div class='cookie-banner'>{LONG_TEXT}</div>"
    f"<aside>{LONG_TEXT}</aside><div id='commentList'><article><p>{LONG_TEXT}</p></article></div><footer>{LONG_TEXT}</footer>"
    f"<form><label>{LONG_TEXT}</label></form><p hidden>{LONG_TEXT}</p><script>var p = '<p>{LONG_TEXT}</p>';</script>"
    "<ul><li><a href='/a'>First story</a><li><a href='/b'>Second story</a></ul><!-- <p>note</p> -->"
)


def extract_single_page(markup):
    page = Page(markup)
    best_candidate = page.best()
    return page.text(page.with_headline([best_candidate])) if best_candidate else ""


@pytest.mark.parametrize(
    "markup, text",
    [
        (
            f"<body>{BOILERPLATE_HTML}<article><h1>Title</h1><p>Short.</p></article>{BOILERPLATE_HTML}",
            "Title\nShort.",
        ),
        (
            f"<article><h1>Title</h1><p>One.</p>{BOILERPLATE_HTML.partition('</header>')[2]}<p>Two.",
            "Title\nOne.\nTwo.",
        ),
        (
            "<article><header><h1>Title</h1><span>by someone</span></header><p>Body</p></article>",
            "Title\nBody",
        ),
        (
            f"<div class=post><h1>Title</h1><div class=text><p>{LONG_TEXT}</p></div></div>",
            f"Title\n{LONG_TEXT}",
        ),
        (
            f"<main><section><p>{LONG_TEXT}</p></section><section><p>End</p></section></main>",
            f"{LONG_TEXT}\nEnd",
        ),
        (
            "<div class='page has-sidebar'><p>Kept</p><div class=sidebar>Gone</div></div>",
            "Kept",
        ),
        (
            f"<form><div><h1>Title</h1><p>{LONG_TEXT}</p></div></form>",
            f"Title\n{LONG_TEXT}",
        ),
        (
            "<p>a &amp;lt; b&nbsp;&#233;&#x1F642; &copy; <b>bo</b>ld\n\t end </p>",
            "a &lt; b é🙂 © bold end",
        ),
        (
            "<P><b>open<br><p title='a>b'>1 < 2<ul><li>x<li>y</ul>tail",
            "open\n1 < 2\nx\ny\ntail",
        ),
        (
            "<article><p>See <a href=x>this</a>.</p><p><a href=y>And that</a></p></article>",
            "See this.\nAnd that",
        ),
        ("<p>&#" + "9" * 5000 + ";</p>", "�"),
        ("<div>" * 20_000 + "deep", "deep"),
        (
            f"<div><h1>Title</h1><div class=a>{LONG_TEXT}</div><div class=b>Unmarked talk</div></div>",
            f"Title\n{LONG_TEXT}",
        ),
        (
            f"<div><p>Unmarked note</p><div class=a><h1>Title</h1><p>{LONG_TEXT}</p></div></div>",
            f"Title\n{LONG_TEXT}",
        ),
        (
            f"<div><div class=a><h1>Title</h1></div><div><div class=b>{LONG_TEXT}</div></div></div>",
            f"Title\n{LONG_TEXT}",
        ),
        ("plain text", "plain text"),
        ("<title>Only a title</title><nav>menu</nav><script>never closed <p>x", ""),
    ],
    ids=range(17),
)
def test_extracts_main_text_from_single_page(markup, text):
    assert extract_single_page(markup) == text


def render_page_template(page_id, article, comment):
    return f"<div class='story-{page_id}'><p>{article}</p></div><div class='talk'><p>{comment}</p></div>"


def test_host_content_path_overrides_page_choice_for_short_article(scattered):
    rows = [
        (
            page_id,
            f"https://News.example/{page_id}",
            render_page_template(page_id, prose(page_id, 80), "Nice"),
        )
        for page_id in range(8)
    ]
    short_article_html = render_page_template(8, "Brief.", LONG_TEXT)
    rows += [
        (8, "https://news.example/8", short_article_html),
        (9, "https://other.example/", short_article_html),
    ]
    rows += [(10, "https://news.example/about", "<main><p>Another template</p></main>")]
    pages_df = scattered.createDataFrame(rows, PAGES_SCHEMA)
    assert select_content_paths(pages_df).collect() == [
        ("news.example", ["body/div.story-*"])
    ]
    texts = {row.page_id: row.text for row in extract_main_text(pages_df).collect()}
    assert texts == {
        **{page_id: prose(page_id, 80) for page_id in range(8)},
        8: "Brief.",
        9: LONG_TEXT,
        10: "Another template",
    }


def test_content_path_keeps_digits_that_distinguish_template_sections(spark):
    articles = ["Brief.", *(prose(seed, 80) for seed in range(5))]
    template = "<div class=box1>{}</div><div class=box2>{}</div>"
    rows = [
        (page_id, "http://a.example/", template.format(prose(9, 20), text))
        for page_id, text in enumerate(articles)
    ]
    result_df = (
        extract_main_text(spark.createDataFrame(rows, PAGES_SCHEMA))
        .orderBy("page_id")
        .select("text", "content_path")
    )
    assert result_df.collect() == [(text, "body/div.box2") for text in articles]


def test_returns_one_result_per_edge_case_row(spark):
    paragraphs = [prose(seed, 20) for seed in range(10_000)]
    duplicate_row = (3, "http://a.example/", "<p>é🙂</p>")
    rows = [
        (1, None, "<p>x</p>"),
        (None, "no scheme", None),
        (2, "http://a.example/", ""),
        duplicate_row,
        duplicate_row,
    ]
    rows += [(4, "http://b.example", "<article><p>" + "<p>".join(paragraphs))]
    result = (
        extract_main_text(
            with_conflicting_columns(spark.createDataFrame(rows, PAGES_SCHEMA))
        )
        .orderBy("page_id")
        .collect()
    )
    expected_texts = ["", "x", "", "é🙂", "é🙂", "\n".join(paragraphs)]
    assert [(row.text, row.n_chars) for row in result] == [
        (text, len(text)) for text in expected_texts
    ]
    assert extract_main_text(spark.createDataFrame([], PAGES_SCHEMA)).collect() == []


def test_extracts_articles_from_sample_pages(spark):
    expected = {}
    for page in queries.read_table(
        spark, get_sample_data_dir("sf0.01"), "pages"
    ).collect():
        blocks = re.split(
            "<[^>]*>", page.html.partition("<article>")[2].partition("</article>")[0]
        )
        expected[page.page_id] = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
    assert {
        row.page_id: row.text
        for row in queries.page_texts(spark, get_sample_data_dir("sf0.01")).collect()
    } == expected
