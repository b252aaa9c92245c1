"""All pages in this module are synthetic test data."""

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from haulbook.llm import queries
from haulbook.llm.html_text import extract_main_text, main_text
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import table, with_conflicting_columns

ARTICLE_TEXT = "The ferry left at dawn, crossed the strait in fog, and reached the far shore, as planned, by noon."
BOILERPLATE_TEXT = "Buy this, try that, read more, and sign up today, because this offer, like all others, will not last."
LINKS_HTML = "".join(
    f'<li><a href="/{n}">{BOILERPLATE_TEXT}</a></li>' for n in range(6)
)
BOILERPLATE_HTML = (
    f'<header><h1>Site</h1><p>{BOILERPLATE_TEXT}</header><nav>{LINKS_HTML}</nav><div id="cookieNotice"><p>{BOILERPLATE_TEXT}</div>'
    f'<aside><p>{BOILERPLATE_TEXT}</aside><form><p>{BOILERPLATE_TEXT}<input></form><div style="display: none"><p>{BOILERPLATE_TEXT}</div>'
    f'<section class="user-comments">{f"<article><p>{BOILERPLATE_TEXT * 3}</article>" * 9}</section><footer>{BOILERPLATE_TEXT}</footer>'
)
COMMENTS_HTML = f"<div><p>{BOILERPLATE_TEXT}</div>" * 20
TITLED_ARTICLE_HTML = f"<h1>Title</h1><p>{ARTICLE_TEXT}<p>{ARTICLE_TEXT}"


@pytest.mark.parametrize(
    "page, blocks",
    [
        (
            f"<body>{BOILERPLATE_HTML}<article><h1>Title</h1><p>{ARTICLE_TEXT}</p></article>{BOILERPLATE_HTML}",
            ["Title", ARTICLE_TEXT],
        ),
        (f"{BOILERPLATE_HTML}<article><p>Hi</article>", ["Hi"]),
        (
            f"<article><header><h1>Top</h1></header><p>{ARTICLE_TEXT}<div class=ad>{BOILERPLATE_TEXT}</div><p>End",
            ["Top", ARTICLE_TEXT, "End"],
        ),
        (
            f"<div><ul>{LINKS_HTML}</ul></div><div><p>{ARTICLE_TEXT}<p>{ARTICLE_TEXT}</div><div>Imprint</div>",
            [ARTICLE_TEXT] * 2,
        ),
        (
            f"<div><div><p>{ARTICLE_TEXT}<p>{ARTICLE_TEXT}</div></div><div><div><p>{ARTICLE_TEXT}</div></div><p>{ARTICLE_TEXT}<p>Top",
            [ARTICLE_TEXT] * 4,
        ),
        (
            f"<article><p>Lead<section>{f'<p>{ARTICLE_TEXT}' * 30}</section><ul>{LINKS_HTML}</ul></article>",
            ["Lead", *[ARTICLE_TEXT] * 30],
        ),
        (
            f"<form><div class=has-sidebar><main><p>{ARTICLE_TEXT}</main><div class=sidebar>{BOILERPLATE_TEXT}</div></form>",
            [ARTICLE_TEXT],
        ),
        (
            f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_TEXT}<br><br>{ARTICLE_TEXT}</table>",
            [ARTICLE_TEXT] * 2,
        ),
        (
            "<article><p> a&amp;b\n&#233;&nbsp; <b>c<i>d</i><br>e &lt;p&gt;<p>f <a>g</a>.",
            ["a&b é cd e <p>", "f g."],
        ),
        (
            '<title>T</title><style>p{}</style><script>x="</p>"</script><!-- <p>no --><p>only</p>',
            ["only"],
        ),
        (
            "<article><ul><li>one<li>two</ul><p>see <span class=ad>this </span>it",
            ["one", "two", "see this it"],
        ),
        (
            f"<div class=header><h1>Daily News</h1></div><nav>{LINKS_HTML}</nav><article><p>Hi</article>",
            ["Hi"],
        ),
        (
            f"<div class=logo><h1>Site</h1></div><div><p class=subheader>Lead<p>{ARTICLE_TEXT}</div>",
            ["Lead", ARTICLE_TEXT],
        ),
        ("plain 1 < 2", ["plain 1 < 2"]),
        (BOILERPLATE_HTML, []),
    ],
)
def test_extracts_article_and_removes_boilerplate(page, blocks):
    assert main_text(page) == "\n\n".join(blocks)


@pytest.mark.parametrize(
    "page",
    [
        pytest.param(
            f"<article>{TITLED_ARTICLE_HTML}</article><div>{COMMENTS_HTML}</div>",
            id="long unnamed comments",
        ),
        pytest.param(
            f"<main>{TITLED_ARTICLE_HTML}</main><div class=box><p>{BOILERPLATE_TEXT * 3}</div><p>{BOILERPLATE_TEXT}",
            id="unnamed sidebar",
        ),
        pytest.param(
            f"<div>{TITLED_ARTICLE_HTML}</div><div><h3><i>20 Comments</i></h3>{COMMENTS_HTML}</div>",
            id="named by a heading",
        ),
        pytest.param(
            f"<article>{TITLED_ARTICLE_HTML}<section><h2>Kommentare</h2>{COMMENTS_HTML}</section>",
            id="comments inside",
        ),
        pytest.param(
            f"<div>{TITLED_ARTICLE_HTML}</div><ol class=commentlist>{COMMENTS_HTML}</ol><p id=cookiebar>{BOILERPLATE_TEXT}",
            id="one word",
        ),
        pytest.param(
            f"<article class=comments-open>{TITLED_ARTICLE_HTML}</article><div id=comments>{COMMENTS_HTML}",
            id="marked article",
        ),
        pytest.param(
            f"<div class=sidebar-left><div>{TITLED_ARTICLE_HTML}</div></div><aside>{COMMENTS_HTML}",
            id="marked wrapper",
        ),
        pytest.param(
            f"<div><h1>Title</h1></div><div><p>{ARTICLE_TEXT}<p>{ARTICLE_TEXT}</div><div>Imprint</div>",
            id="title apart",
        ),
        pytest.param(
            f"<article><h1>Title</h1></article><div><p>{ARTICLE_TEXT}<p>{ARTICLE_TEXT}</div>",
            id="article without body",
        ),
        pytest.param(
            f"<main><header><h1>Title</h1></header><p>{ARTICLE_TEXT}<p>{ARTICLE_TEXT}</main>",
            id="header of main",
        ),
    ],
)
def test_extracts_article_despite_missing_or_misleading_markup_hints(page):
    assert main_text(page) == f"Title\n\n{ARTICLE_TEXT}\n\n{ARTICLE_TEXT}"


def test_anchor_ids_and_partial_keyword_matches_are_not_boilerplate():
    section = (
        f"<section id=related-work><h2>Related work</h2><p>{ARTICLE_TEXT}</section>"
    )
    page = f"<article><h2 id=social-life>Social life</h2><div class=commentary>{ARTICLE_TEXT}</div>{section}</article>"
    assert main_text(page).split("\n\n") == [
        "Social life",
        ARTICLE_TEXT,
        "Related work",
        ARTICLE_TEXT,
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/&#;![-=\"' x9",
                "<p>",
                "</p>",
                "<a>",
                "<td>",
                "</html>",
                "<svg/>",
                "<script>",
            ]
        )
    )
)
def test_malformed_html_does_not_raise(fragments):
    text = main_text("".join(fragments))
    assert text == text.strip()


def test_edge_case_rows(spark):
    nested_html = "<div><b>" * 20_000 + ARTICLE_TEXT
    long_html = f"<p>{ARTICLE_TEXT}" * 20_000
    rows = [
        (1, None),
        (2, ""),
        (3, nested_html),
        (4, long_html),
        (None, "x"),
        (None, "x"),
        (5, "&#" + "9" * 5000),
    ]
    pages_df = with_conflicting_columns(
        table(spark, "page_id bigint, html string, text int", rows)
    )
    expected = [
        (1, ""),
        (2, ""),
        (3, ARTICLE_TEXT),
        (4, "\n\n".join([ARTICLE_TEXT] * 20_000)),
        (5, "\ufffd"),
        *rows[4:6],
    ]
    assert (
        collect_sorted_rows(extract_main_text(pages_df), "page_id", "text") == expected
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_query_extracts_article_from_every_sample_page(spark, medium_dir):
    expected = []
    for page in pq.read_table(f"{medium_dir}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(queries.page_texts(spark, medium_dir), expected)
