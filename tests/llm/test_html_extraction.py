"""Tests for article extraction from synthetic pages, including boilerplate that only the host's template identifies."""

import html
import re
from collections import Counter

import pytest

from halfstar.llm import queries
from halfstar.llm.html_blocks import Page
from halfstar.llm.html_extraction import extract_main_text
from halfstar.llm.tables import read_table
from halfstar.session import create_local_dataframe
from tests.llm.samples import text

PAGE_SCHEMA = "page_id long, url string, html string"

ARTICLE = ["The headline", text(1, 40), text(2, 40)]
HEADLINE = f"<h1>{ARTICLE[0]}</h1>"
BODY = f"<p>{ARTICLE[1]}</p><p>{ARTICLE[2]}</p>"
STORY = HEADLINE + BODY
REMARK = f"<p>{text(3, 200)}</p>"
MENU_HTML = (
    "<ul>"
    + "".join(f"<li><a href=/{index}>Section {index}</a>" for index in range(6))
    + "</ul>"
)
LAYOUTS = {
    "form around the page": f"<form><nav>no</nav><div>{STORY}</div><footer>no</footer></form>",
    "wrapper named after the sidebar": f"<div class=content-sidebar-wrap><main>{STORY}</main><aside>no</aside></div>",
    "article tagged like furniture": f"<article class='post tag-social'>{STORY}<div class=ad>no</div></article>",
    "article in a widget": f"<form><div class=widget><div>{STORY}</div></div><div class=widget>no</div></form>",
    "header of main": f"<header>no</header><main><header>{HEADLINE}</header>{BODY}</main>",
    "header of an entry": f"<header>no</header><div><header class=entry-header>{HEADLINE}</header>{BODY}</div>",
    "header of the site": f"<div id=site-header><h1>no</h1></div>{STORY}",
    "unnamed menus": f"{MENU_HTML}{STORY}<div><a href=/>Home</a> | <a href=/about>About</a></div>",
    "table layout": f"<table><tr><td>{MENU_HTML}</td><td>{STORY}</td></tr></table>",
    "comments as articles": f"<article>{STORY}<article>{REMARK}</article><article>{REMARK}</article></article>",
    "article around the article": f"<div><h1>no</h1></div><article><article>{STORY}</article></article>",
    "comments with a headline": f"<div>{STORY}</div><div id=disqus_thread><h1>no</h1>{REMARK}</div>",
    "roles": f"<div>{STORY}<div aria-hidden=true>no</div><div role=dialog>no</div><p role='alert'>no</p></div>",
}


def make_page_with_unmarked_boilerplate(page_id, lines):
    """Build a page whose boilerplate is longer than the article and has no identifying tag or class name."""
    body = "".join(f"<p>{line}" for line in lines[1:])
    replies = "".join(
        f"<div class=c4><p>{text(900 + page_id + n, 12)}</div>"
        for n in range(9 if page_id == 3 else 1)
    )
    return f"""<div class=a1>{text(1, 300)}</div><div class=wrap>
        <div class=b2><h1>{lines[0]}</h1><div class=inner>{body}<p>{text(2, 15)}</p></div></div>
        <div class=d3>{replies}</div></div><div class=e5>{text(3, 200)}</div>"""


def test_extracts_articles_from_sample_pages(spark, corpus_dir):
    expected = {}
    for page in read_table(spark, corpus_dir, "pages").collect():
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.search("<article>(.*)</article>", page.html, re.DOTALL)[1],
        )
        lines = (
            " ".join(html.unescape(block.replace("<b>", "")).split())
            for block in blocks
        )
        expected[page.page_id] = "\n".join(filter(None, lines))
    rows = queries.html_extraction(spark, corpus_dir).collect()
    assert {row.page_id: row.text for row in rows} == expected
    assert all(row.n_chars == len(row.text) for row in rows)


@pytest.mark.parametrize("limit", ["10m", "-1"])
def test_template_removes_unmarked_boilerplate(spark, broadcast_limit, limit):
    broadcast_limit(limit)
    articles = {
        n: [text(100 + n, 5), *(text(200 + 10 * n + p, 60) for p in range(1 + n % 3))]
        for n in range(12)
    }
    articles[3] = ["Short", "A short article with many replies."]
    for page_id in range(0, 12, 2):
        articles[page_id].append("A sentence that half of the articles share.")
    rows = [
        (
            n,
            f"https://user@News.Example:80/{n}",
            make_page_with_unmarked_boilerplate(n, lines),
        )
        for n, lines in articles.items()
    ]
    rows.append((99, "https://alone.example/", rows[0][2]))
    texts = {
        row.page_id: row.text
        for row in extract_main_text(
            create_local_dataframe(spark, rows, PAGE_SCHEMA)
        ).collect()
    }
    assert text(2, 15) in texts.pop(99)
    assert texts == {page_id: "\n".join(lines) for page_id, lines in articles.items()}


@pytest.mark.parametrize("limit", ["10m", "-1"])
def test_learns_template_for_minority_layout_on_host(spark, broadcast_limit, limit):
    broadcast_limit(limit)
    majority_by_host = {
        "another-layout": [
            f"<div class=a1><h1>{text(300 + n, 5)}</h1>{text(600 + n, 30)}</div>"
            for n in range(200)
        ],
        "error-pages": ["<div class=a1>Not found</div><div class=e5>Try again</div>"]
        * 200,
        "no-html": [None] * 200,
    }
    articles = {n: [text(100 + n, 5), text(200 + n, 120)] for n in range(12)}
    minority = [
        make_page_with_unmarked_boilerplate(n, lines) for n, lines in articles.items()
    ]
    rows = [
        (n, f"//{host}", page)
        for host, majority in majority_by_host.items()
        for n, page in enumerate(minority + majority)
    ]
    extracted = extract_main_text(create_local_dataframe(spark, rows, PAGE_SCHEMA))
    texts = {(row.url[2:], row.page_id): row.text for row in extracted.collect()}
    for host in majority_by_host:
        assert {n: texts[host, n].split("\n") for n in articles} == articles
    assert [texts[host, 12] for host in majority_by_host] == [
        f"{text(300, 5)}\n{text(600, 30)}",
        "Not found\nTry again",
        "",
    ]


def test_template_applies_to_pages_with_unique_elements(spark):
    articles = {
        n: [text(100 + n, 5), text(200 + n, 120), text(300 + n, 8)] for n in range(12)
    }
    pages = [
        make_page_with_unmarked_boilerplate(
            n, [*lines[:2], f"<blockquote>{lines[2]}</blockquote>"]
        )
        for n, lines in articles.items()
    ]
    pages = [
        page.replace("<blockquote>", f"<blockquote class={'q' * (n + 1)}>")
        for n, page in enumerate(pages)
    ]
    pages += [f"<p>{text(600 + n, 30)}" for n in range(200)]
    extracted = extract_main_text(
        create_local_dataframe(
            spark, [(n, "//a", page) for n, page in enumerate(pages)], PAGE_SCHEMA
        )
    )
    assert {
        row.page_id: row.text.split("\n")
        for row in extracted.collect()
        if row.page_id in articles
    } == articles


def test_preserves_text_of_article_versions_with_unique_layout(spark):
    articles = {n: [text(100 + n, 5), text(200 + n, 120)] for n in range(60)}
    rows = [
        (n, "//a", make_page_with_unmarked_boilerplate(n, lines))
        for n, lines in articles.items()
    ]
    lines = [text(400, 5), text(401, 120), text(402, 8)]
    for page_id in range(60, 65):
        articles[page_id] = lines
        rows.append(
            (
                page_id,
                "//a",
                make_page_with_unmarked_boilerplate(
                    page_id, [*lines[:2], f"<blockquote>{lines[2]}</blockquote>"]
                ),
            )
        )
    extracted = extract_main_text(create_local_dataframe(spark, rows, PAGE_SCHEMA))
    assert {
        row.page_id: row.text.split("\n") for row in extracted.collect()
    } == articles


@pytest.mark.parametrize(
    "markup, blocks",
    [
        ("<P>a &amp;lt; b&#33;\n c<b>d</B>e<br>f", ["a &lt; b! cde", "f"]),
        (
            "<script>x='<p>no</p>'</script><style>p{}</style><!-- <p>no -->1 < 2",
            ["1 < 2"],
        ),
        (
            "<p title='a>b'>x<button>no</button> y</p><p>cut <a href=\"ab",
            ["x y", "cut"],
        ),
        ("<ul><li class=ad>no<li>a<ul><li>b</ul>c</ul>", ["a", "b", "c"]),
        (
            "<header>no</header><article><header><h1>a</h2></header><footer>no</footer></article>",
            ["a"],
        ),
        (
            "<div class=has-sidebar>a<div id=cookieNotice><div>no</div>no</div><p hidden>no</p>b</div>",
            ["a", "b"],
        ),
        ("<b><div class=comments></b>no</div></div></p>a<script>no", ["a"]),
        ("<div>" * 5000 + "deep" + "<i" * 20_000, ["deep" + "<i" * 19_999]),
    ],
    ids=range(8),
)
def test_parses_malformed_html(markup, blocks):
    assert [block.text for block in Page(markup).blocks] == blocks


def test_extracts_article_from_common_layouts_without_template(spark):
    pages = create_local_dataframe(
        spark, [(0, name, markup) for name, markup in LAYOUTS.items()], PAGE_SCHEMA
    )
    texts = {
        row.url: row.text.split("\n") for row in extract_main_text(pages).collect()
    }
    assert texts == dict.fromkeys(LAYOUTS, ARTICLE)


def test_keeps_content_links_and_returns_empty_text_for_boilerplate_only_page(spark):
    cases = {
        "<p>before<ul><li><a href=/>source</a></ul><p><a href=/>after</a>": "before\nsource\nafter",
        f"<div class=banner><h1>Site</h1></div>{MENU_HTML}<div class=comments>{REMARK}</div>": "",
    }
    pages = create_local_dataframe(
        spark,
        [(page_id, None, markup) for page_id, markup in enumerate(cases)],
        PAGE_SCHEMA,
    )
    assert [row.text for row in sorted(extract_main_text(pages).collect())] == list(
        cases.values()
    )


def test_handles_edge_case_and_duplicate_pages(spark):
    long_text = text(1, 100_000)
    cases = [
        ((1, None, "<p>no url"), "no url"),
        ((2, "junk", None), ""),
        ((None, "//a", ""), ""),
    ]
    cases += [
        ((3, "//a", f"<p>{long_text}"), long_text),
        ((4, "//a", "<div id=x>one</div><div id=y>two</div>"), "one\ntwo"),
    ]
    cases += [
        ((5, "//copies", f"<div class=ad>{n // 2}</div><p>the same"), "the same")
        for n in range(20)
    ]
    pages = create_local_dataframe(
        spark,
        [(*page, "clash", "clash") for page, _ in cases],
        f"{PAGE_SCHEMA}, host string, text string",
    )
    expected = Counter((*page[:2], article) for page, article in cases)
    assert Counter(map(tuple, extract_main_text(pages).collect())) == expected
    assert extract_main_text(pages.limit(0)).collect() == []
