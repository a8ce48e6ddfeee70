"""Tests for HTML main content extraction. All pages are synthetic."""

import html
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallylake.llm.html_extraction import (
    cluster_threshold,
    extract_main_text,
    extract_page_text,
    gaussian_smooth,
)
from tallylake.llm.queries import extract_page_texts
from tallylake.operators.frames import create_local_df
from tests.comparison import values

TITLE = "The river rises"
PARAGRAPHS = [
    "Rain fell for nine days, and on the tenth the river left its bed and took the lower road.",
    "Yes.",
    "The miller, who had seen it twice before, carried the sacks upstairs and waited for morning.",
    "It went down.",
]
BODY_HTML = "".join(f"<p>{text}</p>" for text in PARAGRAPHS)
ARTICLE_HTML = f"<h1>{TITLE}</h1>{BODY_HTML}"
LINKS_HTML = "<ul>" + '<li><a href="/more">More stories</a></li>' * 6 + "</ul>"
COMMENT_TEXT = "I have lived by that river all my life and never saw the like of it, I can tell you."
COMMENTS_HTML = (
    f"<div><div><b>Reader</b> <i>Monday</i></div><p>{COMMENT_TEXT}</p></div>" * 5
)
FOOTER_HTML = '<div><span>©</span> <span>Daily</span> <a href="/terms">Terms</a></div>'

LAYOUTS = {
    "semantic": (
        f"<header><h1>Daily</h1><nav>{LINKS_HTML}</nav></header><main><article>{ARTICLE_HTML}</article>"
        f"<section>{COMMENTS_HTML}</section></main><aside><p>{COMMENT_TEXT}</p></aside><footer>Daily</footer>"
    ),
    "named": (
        f'<div class="page has-sidebar"><div class="cookieNotice"><p>{COMMENT_TEXT}</p></div>'
        f'<div class="post">{ARTICLE_HTML}<div class="ad-slot">{COMMENT_TEXT}</div></div></div>'
    ),
    "long comments": f'<div>{ARTICLE_HTML}<div id="comments">{COMMENTS_HTML * 9}</div></div>',
    "unnamed": (
        f"<div>{LINKS_HTML}</div><div>Buy boots now.</div><div>{ARTICLE_HTML}</div><div>{COMMENTS_HTML}</div>"
        f"<div>{LINKS_HTML}<p>{COMMENT_TEXT}</p></div>{FOOTER_HTML}"
    ),
    "flat": f"{LINKS_HTML}{ARTICLE_HTML}{LINKS_HTML}{FOOTER_HTML}",
    "table": f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<td>Buy boots.</table>{FOOTER_HTML}",
    "in a form": f"<form><nav>{LINKS_HTML}</nav><div>{ARTICLE_HTML}</div><button>Send</button></form>",
    "headed": f"<article><header><h1>{TITLE}</h1><p>By a writer</p></header>{BODY_HTML}</article>",
    "title apart": f"{LINKS_HTML}<div><h1>{TITLE}</h1><div>{BODY_HTML}</div>{LINKS_HTML}</div>",
    "in sections": (
        f'<h1>{TITLE}</h1><div class="part"><p>{PARAGRAPHS[0]}<p>{PARAGRAPHS[1]}</div>{LINKS_HTML}'
        f'<div class="part"><p>{PARAGRAPHS[2]}<p>{PARAGRAPHS[3]}</div>'
    ),
    "all in one box": f'<div class="no-ads">{ARTICLE_HTML}<div>{COMMENT_TEXT}</div><div>{COMMENTS_HTML}</div></div>',
    "title beside boxes": (
        f'<div><div class="x1">{COMMENT_TEXT}</div><h1>{TITLE}</h1><div class="x2">{BODY_HTML}</div>'
        f'<div class="x3"><p>{COMMENT_TEXT}</p><p>{COMMENT_TEXT * 5}</p></div>{FOOTER_HTML}</div>'
    ),
    "boxes as paragraphs": f"{LINKS_HTML}<div>{ARTICLE_HTML.replace('p>', 'div>')}</div>{FOOTER_HTML}",
    "line breaks": f"{LINKS_HTML}<div><h2>{TITLE}</h2>{'<br><br>'.join(PARAGRAPHS)}</div>{FOOTER_HTML}",
    "lead and body": (
        f"<div><h1>{TITLE}</h1><p>{PARAGRAPHS[0]}</p><div><ul><li>{PARAGRAPHS[1]}</ul>"
        f"<blockquote>{PARAGRAPHS[2]}</blockquote></div><pre>{PARAGRAPHS[3]}</pre></div>"
    ),
    "hidden parts": (
        f'<div>{ARTICLE_HTML}<p hidden>{COMMENT_TEXT}</p><p style="display: none">{COMMENT_TEXT}</p>'
        f"<noscript><p>{COMMENT_TEXT}</p></noscript><script>a = '</p>{COMMENT_TEXT}'</script></div>"
    ),
}
ARTICLE_START_HTML = f"<h1>{TITLE}</h1><p>{PARAGRAPHS[0]}</p><p>{PARAGRAPHS[1]}</p>"
ARTICLE_END_HTML = f"<p>{PARAGRAPHS[2]}</p><p>{PARAGRAPHS[3]}</p>"
LAYOUTS |= {
    "two plain boxes": f"{LINKS_HTML}<div>{ARTICLE_START_HTML}</div><div>{ARTICLE_END_HTML}</div>{FOOTER_HTML}",
    "two unlike boxes": f'<div class="lead">{ARTICLE_START_HTML}</div><div class="rest">{ARTICLE_END_HTML}</div>',
    "two wrapped boxes": f"<div><div>{ARTICLE_START_HTML}</div></div><section><div>{ARTICLE_END_HTML}</div></section>",
    "two boxes around an advert": (
        f'<div>{ARTICLE_START_HTML}</div><div class="ad"><p>{COMMENT_TEXT}</p></div>{LINKS_HTML}<div>{ARTICLE_END_HTML}</div>'
        f"<div>{COMMENTS_HTML}</div><footer>Daily</footer><div><p>{COMMENT_TEXT * 3}</p></div>"
    ),
    "second box bare": f"<div>{ARTICLE_START_HTML}</div><div>{'<br>'.join(PARAGRAPHS[2:])}</div>",
    "two boxes and another story": (
        f"<div>{ARTICLE_START_HTML}</div><div>{ARTICLE_END_HTML}</div><div><h1>Next</h1><p>{COMMENT_TEXT}</p></div>"
    ),
}
FRAGMENTS = [
    *"<p> </p> <div> </div> <h1> </h2> <nav> <main> <article> <header> <li> <td> <br/>".split(),
    *[
        "<a href=x>",
        "<svg>",
        "</svg>",
        "<![x",
        "<!--",
        "<",
        ">",
        "&#0;",
        "&#xD800;",
        " ",
        "text",
    ],
]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_from_each_layout(layout):
    page = (
        f"<html><head><title>Daily</title></head><body>{LAYOUTS[layout]}</body></html>"
    )
    assert extract_page_text(page).split("\n") == [TITLE, *PARAGRAPHS]


def test_query_extracts_article_blocks_from_sample_pages(spark, corpus_dir):
    expected = []
    for page in (
        pq.read_table(f"{corpus_dir}/pages.parquet").sort_by("page_id").to_pylist()
    ):
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert values(extract_page_texts(spark, corpus_dir)) == expected


def test_extraction_expands_from_longest_section_back_to_title():
    sections = [
        f"<p>{COMMENT_TEXT}</p>",
        ARTICLE_START_HTML,
        ARTICLE_END_HTML * 20,
        ARTICLE_END_HTML,
    ]
    page = "".join(f"<div>{section}</div>" for section in sections)
    assert extract_page_text(page).split("\n") == [
        TITLE,
        *PARAGRAPHS[:2],
        *PARAGRAPHS[2:] * 21,
    ]


def test_prefers_short_article_over_longer_boilerplate():
    page = f"<div><p>{COMMENT_TEXT}</p></div>{LINKS_HTML}<article><h1>Rain</h1><p>It fell.</p></article>"
    assert extract_page_text(page) == "Rain\nIt fell."


def test_normalizes_entities_whitespace_and_inline_markup():
    page = '<p> Fish&nbsp;&amp;\n <b>ch</b>ips &lt;&#233;&gt; <a href="/">here</a>.<br>Next'
    assert extract_page_text(page) == "Fish & chips <é> here.\nNext"


def test_smoothing_preserves_constant_input_and_threshold_separates_clusters():
    assert gaussian_smooth(np.full(3, 2.0), 1.0) == pytest.approx([2, 2, 2])
    assert cluster_threshold(np.array([0.0, 1.0, 0.0, 8.0, 10.0])) == 4.5


@given(st.lists(st.sampled_from(FRAGMENTS), min_size=5).map("".join))
def test_malformed_html_yields_trimmed_non_empty_lines(page):
    text = extract_page_text(page)
    assert not text or all(line and line == line.strip() for line in text.split("\n"))


def test_long_and_deeply_nested_pages_are_not_truncated():
    assert extract_page_text(f"<p>{COMMENT_TEXT}" * 20_000).count("\n") == 19_999
    assert extract_page_text("<div><b>" * 20_000 + COMMENT_TEXT) == COMMENT_TEXT
    assert (
        extract_page_text(f"<p>{COMMENT_TEXT} &#{'9' * 5000};") == f"{COMMENT_TEXT} �"
    )


def test_handles_null_empty_and_duplicate_pages_and_existing_columns(spark):
    rows = [
        (None, None, "x"),
        (1, "", "x"),
        (2, LINKS_HTML, "x"),
        *[(3, "<p>👩 é", None)] * 2,
    ]
    pages_df = create_local_df(spark, rows, "page_id long, html string, text string")
    assert values(extract_main_text(pages_df).drop("html")) == [
        (None, "", 0),
        (1, "", 0),
        (2, "", 0),
        (3, "👩 é", 3),
        (3, "👩 é", 3),
    ]
    assert extract_main_text(pages_df.limit(0)).isEmpty()
