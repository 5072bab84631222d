"""Tests for HTML main content extraction. All pages are synthetic."""

import re
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from affinity.llm import queries
from affinity.llm.html_page import Page
from tests.llm.support import generate_text, write_corpus
from tests.support import to_multiset, read_table_rows

STORY = generate_text(1, 40)
MORE = generate_text(2, 30)
NAV_MENU_HTML = "<ul><li><a href='/'>Home</a><li><a href='/a?x>y'>About us</a></ul>"
HTML_FRAGMENTS = "<p> </p> <div> </div> <a> </a> <td> <li> <nav> </nav> < > <!-- &# <b x=' text".split()


def get_main_text(html):
    page = Page(html)
    return page.text_of(page.containers[0]) if page.containers else ""


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("", ""),
        ("just 1 < 2 text", "just 1 < 2 text"),
        (f"<nav>{NAV_MENU_HTML}</nav><footer><div>{STORY}</div></footer>", ""),
        ("<p>a&amp;lt; &#233;&#x41;&nbsp;\n b<b>c</b>d<p>e<br>f", "a&lt; éA bcd\ne\nf"),
        (
            "<title>t</title><script>x='</p><p>'</script><style>p{}</style><!-- <p>no --><P>yes</P><script>if (a",
            "yes",
        ),
        (
            f"<header>Site</header><main><article><header><h1>Title</h1></header><p>{STORY}<div class='ad'>Buy</div>"
            f"<aside>Aside</aside><form>Mail <button>Go</button></form><p hidden>No</p><ul><li>{MORE}<li>Two</ul>"
            f"<p><a href='#'>Only a link</a></p><section id='comments'><article>{STORY * 3}</article></section>"
            "</article></main>",
            f"Title\n{STORY}\n{MORE}\nTwo\nOnly a link",
        ),
        (
            f"<form><div class='page has-sidebar'><div>{NAV_MENU_HTML}</div><div class='post-123'><h1>T</h1><p>{STORY}</p></div>"
            f"<div class='sidebar'><p>{STORY * 2}</p></div></div></form>",
            f"T\n{STORY}",
        ),
        (
            f"<table><tr><td>{NAV_MENU_HTML}<td><h1>T</h1>{STORY}<p>{MORE}<tr><td>Small print</table>",
            f"T\n{STORY}\n{MORE}",
        ),
        (
            f"<div class='part'>{STORY * 4}</div><div>Note</div><div class='part'>End</div>",
            f"{STORY * 4}\nEnd",
        ),
        (
            f"<div><h2>Title</h2><div class='post-text'><p>{STORY}</div></div><div>Imprint</div>",
            f"Title\n{STORY}",
        ),
        ("<div><b>" * 20_000 + "deep" + "</i>" * 20_000, "deep"),
    ],
    ids=range(11),
)
def test_extracts_main_text_from_single_page(html, expected):
    assert get_main_text(html) == expected


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_produces_trimmed_blocks(fragments):
    text = get_main_text(" ".join(fragments))
    assert all(block == " ".join(block.split()) != "" for block in text.splitlines())


def test_extracts_articles_from_generated_pages(spark, folders):
    def extract_article_text(html):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        return "\n".join(
            " ".join(unescape(block).split()) for block in blocks if block.strip()
        )

    expected = {
        page_id: extract_article_text(html)
        for page_id, _, html in read_table_rows(folders["medium"], "pages")
    }
    assert (
        dict(
            queries.html_extraction(spark, folders["medium"])
            .select("page_id", "text")
            .collect()
        )
        == expected
    )


def test_host_consensus_overrides_outlier_page_and_preserves_edge_case_rows(
    spark, both_plans, tmp_path
):
    def make_page(page_id, article, boilerplate):
        return f"<div class='k n{page_id + 100}'><p>{article}</p></div><div class='z'><p>{boilerplate}</p></div>"

    pages = [
        (page_id, f"https://A.example/{page_id}", make_page(page_id, STORY, "Nice"))
        for page_id in range(5)
    ]
    pages += [
        (5, "http://a.example:80/?x", make_page(5, "Brief 😀", STORY)),
        (6, "//b.example", make_page(6, "Brief", STORY)),
    ]
    pages += [
        (7, "https://a.example/other", f"<article>{MORE}</article>"),
        (8, None, "<p>x"),
        *[(None, "", None)] * 2,
    ]
    actual_df = queries.html_extraction(spark, write_corpus(tmp_path, pages=pages))
    assert to_multiset(
        actual_df.select("page_id", "text", "n_chars", "by_consensus")
    ) == {
        **{(page_id, STORY, len(STORY), True): 1 for page_id in range(5)},
        (5, "Brief 😀", 7, True): 1,
        (6, STORY, len(STORY), False): 1,
        (7, MORE, len(MORE), False): 1,
        (8, "x", 1, False): 1,
        (None, "", 0, False): 2,
    }


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert queries.html_extraction(spark, write_corpus(tmp_path)).collect() == []
