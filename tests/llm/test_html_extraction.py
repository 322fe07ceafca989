"""Tests for article extraction and boilerplate removal, per page and per host. All pages are synthetic."""

import html
import re

import pytest

from adledger.llm import queries, side_table
from adledger.llm.html_extraction import extract_main_text, select_content_paths
from adledger.llm.html_page import Page
from tests.comparing import assert_rows
from tests.llm import corpus
from tests.llm.corpus import collect_by_id, random_text

SCHEMA = "page_id long, url string, html string"
BODY = random_text(0, 40)
BOILERPLATE = (
    "<header><h1>Site</h1></header><nav>Menu</nav><aside>Side</aside><footer>Foot</footer>"
    "<form>Name</form><div class='cookie-notice'>Accept</div><span class=adSlot>Buy</span>"
    "<script>'</p>'</script><style>p{}</style><!-- note --><div hidden>Hidden</div>"
    "<ul><li><a>One</a><li><a>Two</a><li><a>Three</a></ul>"
    f"<section id=comments><article>{random_text(1, 60)}</article></section>"
)


def extract_single_page(markup):
    page = Page(markup)
    return page.text(page.best().path)


def blog_page(post_id, article, replies):
    return (
        f"<body><div id=post-{post_id}><div class=k1>{article}</div></div>"
        f"<div class=k2><div class=k3>{replies}</div></div>"
    )


@pytest.mark.parametrize(
    "layout",
    [
        "{0}<article><h1>Title</h1>{0}<p>{1}</article>{0}",
        "{0}<article><header><h1>Title</h1>By me</header><div class=body>{1}</div></article>",
        "<div class=post><h2>Title</h2><div class=entry-content><p>{1}</div>{0}</div><div>Bye",
        "<form><div class=has-sidebar><main><h1>Title</h1>{1}</main><aside>x</aside></div></form>",
        "<title>Tab</title><table><tr><td><a>Home</a><td><b>Title<br>{1}</table>",
        "<div class='k1 no-ads with_comments'><h3>Title</h3>{1}</div>{0}",
        "<div>We use cookies</div><div><h1>Title</h1><p>{1}</div><div><p>A reply: {1}</div>",
        "<div class=k1><div>Title</div><div>{1}</div></div><div class=k2>A longer closing line",
        "<div class=k1><h1>Title</h1><p>{1}</div><div class=k2>"
        + "<div class=k3><p>{1}</div>" * 2,
        "Title {1}",
    ],
)
def test_extracts_title_and_body_from_each_layout(layout):
    assert extract_single_page(layout.format(BOILERPLATE, BODY)) == f"Title {BODY}"


def test_handles_html_entities_whitespace_and_malformed_markup():
    markup = "<article><p> a&amp;b&#33;\n&lt;i&gt; &amp;lt;<p>un<b>brok</i>en<br>line</span><li>x <"
    assert extract_single_page(markup) == "a&b! <i> &lt; unbroken line x <"
    assert (
        extract_single_page(f"&#{'9' * 5000}; &#{'0' * 5000}65; &#xD800;")
        == "\ufffd A \ufffd"
    )


def test_handles_deeply_nested_and_very_long_pages():
    assert extract_single_page("<div>" * 50_000 + BODY) == BODY
    assert extract_single_page("<article>" + f"<p><b>{BODY}" * 5000) == " ".join(
        [BODY] * 5000
    )


@pytest.mark.parametrize("broadcast_bytes", [2**20, -1])
def test_host_level_content_path_overrides_page_with_long_replies(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(side_table, "MAX_BROADCAST_BYTES", broadcast_bytes)
    long_replies_page = blog_page(7, "Brief", BODY)
    rows = [
        (n, f"https://Blog.test:80/{n}", blog_page(n, BODY, "Nice")) for n in range(3)
    ]
    rows += [
        (3, "http://me@blog.test?x", long_replies_page),
        (4, "//blog.test", blog_page(8, "", BODY)),
        (5, "//blog.test/about", "<main>Another template</main>"),
        (6, "https://other.test/", long_replies_page),
    ]
    pages = corpus.table(spark, rows, SCHEMA)
    expected = [BODY] * 3 + ["Brief", "", "Another template", BODY]
    assert collect_by_id(extract_main_text(pages), "text", "page_id") == expected
    (host_paths,) = select_content_paths(pages, templates=1).collect()
    assert host_paths == ("blog.test", [["div#post-*", "div.k1"]])


def test_handles_edge_case_rows_colliding_columns_and_empty_input(spark):
    rows = [(0, None, None), (1, "", ""), (2, "no url", "<nav>Menu</nav>")]
    rows += [(3, None, "<p>x")] * 2
    result = extract_main_text(
        corpus.with_colliding_columns(corpus.table(spark, rows, SCHEMA))
    )
    assert collect_by_id(result, "text", "page_id") == ["", "", "", "x", "x"]
    corpus.assert_colliding_columns_preserved(result)
    assert extract_main_text(corpus.table(spark, [], SCHEMA)).isEmpty()


def test_query_extracts_article_text_from_sample_pages(spark, large_dir):
    def extract_article(markup):
        inner_html = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())
        return text, len(text)

    rows = corpus.stored(large_dir, "pages", "page_id", "url", "html")
    expected = [(id_, url, *extract_article(markup)) for id_, url, markup in rows]
    assert_rows(queries.page_texts(spark, large_dir), expected)
