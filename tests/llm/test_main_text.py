"""Test main text extraction on synthetic pages and the sample dataset."""

import re
from html import unescape
from random import Random

import pytest

from tallyguard.llm.html_layout import Layout
from tallyguard.llm.main_text import extract_main_text, find_consensus_paths
from tallyguard.llm.queries import page_texts
from tests.llm.support import (
    to_dataframe,
    assert_rows_equal,
    get_sample_folder,
    read_sample_rows,
    generate_text,
)

FULL_PAGE = """<!DOCTYPE html><html><head><title>Tab</title><style>p > b {}</style></head>
<body class="has-sidebar"><header><h1>Site</h1><nav><a href="/">Home</a></nav></header>
<div id="cookieNotice">We use cookies</div><div class="layout sidebar-right"><main><article>
<header><h1>Title</h1></header>
<p>One <a href="/?a>b" title='x>y'>two</a>.<div class="ad-slot">Buy</div>
<script>document.write("<p>no</p>")</script><!-- <p>old</p> --><p hidden>Gone<p>Th<b>ree</b>
<form><label>Name</label><input></form><ul><li>Four<li>Five</ul>
<section class="comments"><article><p>First! A comment far longer than the article itself.</article>
</section></article></main><aside>More</aside></div><footer>Imprint</footer>"""


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (FULL_PAGE, "Title One two. Three Four Five"),
        (
            "<P>a &amp;lt; &#x1F600;&nbsp;b<BR>c \n\t d < e &copy",
            "a &lt; \U0001f600 b c d < e ©",
        ),
        ("<table><tr><td>a<td>b<tr><td>c</table>", "a b c"),
        ("<ul><li class=menu>no<li>yes</ul></div></b>", "yes"),
        ("<article><p><b>open<br><p>next</p></article><footer>no", "open next"),
        ("<form><main>all in a form</main></form>", "all in a form"),
        ("<p><a>Home</a> <a>News</a> <a>Shop</a><p>An <a>own</a> word", "An own word"),
        (
            "<div><div><p>A story<p>goes on</div><div>Teaser</div></div>",
            "A story goes on",
        ),
        (
            "<div><h1>Top</h1><div class=content>A story under it",
            "Top A story under it",
        ),
        ("plain text", "plain text"),
        ("<nav>only a menu</nav>", ""),
        ("<p>cut<script>var a = '<p>never closed", "cut"),
        ("<p>cut<!-- never closed <p>x", "cut"),
        ("<p>cut <a href='x", "cut"),
        ("\ufeff<p>after a byte order mark", "after a byte order mark"),
        ("<p>un<span hidden>x</span>broken<div hidden>x</div>apart", "unbroken apart"),
        pytest.param(
            f"<p>&#{'9' * 5000}; &#{'0' * 5000}65;", "\ufffd A", id="long references"
        ),
        pytest.param("<div>" * 50_000 + "deep", "deep", id="deep"),
        pytest.param(
            "<p>" + "<b>x</i> " * 50_000, " ".join("x" * 50_000), id="unbalanced"
        ),
    ],
)
def test_extracts_main_text_from_single_page(html, text):
    layout = Layout(html)
    assert layout.text([layout.best_container()]) == text
    assert layout.text(layout.at_path(layout.best_container().path())) == text


@pytest.mark.parametrize(
    "html",
    [
        "<form id=page><div class=menu>Home</div><div><h1>Title</h1>{story}</div></form>",
        "<div class='layout sidebar-right'><div><h1>Title</h1>{story}</div><div class=sidebar>x",
        "<div class=content-sidebar-wrap><article><h2>Title</h2>{story}</article>",
        "<div class='page sidebar-left'><div role=main><h2>Title</h2>{story}</div></div>",
        "<div class=post><h2>Title</h2>{story}</div><div class=sidebar><article>{other}</article>",
        "<article><h1>Title</h1><div class=ad-300x250>x</div>{story}<div class=comment-17>{other}",
        "<article><h1>Title</h1><div class=css-3ad9f id=b7ad0>{story}</div></article>",
        "<header><h1>Site</h1></header><div class=post><header><h1>Title</h1></header>{story}",
        "<main><header class=site-header>Site</header><div><h1>Title</h1>{story}</div></main>",
        "<div><h1>Title</h1>{story}</div><div>"
        + "<a href=/x><h3>More</h3>{other}</a>" * 3,
        "<article><h1>Title</h1>{story}<div role=search>x</div><div id=disqus_thread>{other}",
        "<article><h1>Title</h1>{story}<section><article>{other}</article></section></article>",
        "<article><article><h2>Title</h2>{story}</article></article>",
        "<a name=top><div><h1>Title</h1>{story}</div>",
    ],
)
def test_extracts_only_title_and_body_from_common_layouts(html):
    body = generate_text(Random(1), 20)
    boilerplate = generate_text(Random(2), 80)
    layout = Layout(html.format(story=f"<p>{body}</p>", other=f"<p>{boilerplate}</p>"))
    assert layout.text([layout.best_container()]) == f"Title {body}"


def test_distinguishes_css_classes_that_differ_only_by_number(spark):
    rng = Random(2)
    sizes = [(200, 5)] * 5 + [(5, 200)]
    texts = [
        (generate_text(rng, body_size), generate_text(rng, sidebar_size))
        for body_size, sidebar_size in sizes
    ]
    render_page = "<div class=col-8>{}</div><div class=col-4>{}</div>".format
    rows = [
        (i, f"http://a.test/{i}", render_page(*pair)) for i, pair in enumerate(texts)
    ]
    result_df = extract_main_text(to_dataframe(spark, "pages", rows)).select(
        "page_id", "text"
    )
    assert_rows_equal(result_df, [(i, body) for i, (body, _) in enumerate(texts)])


def test_host_consensus_selects_article_over_longer_teasers(spark):
    def render_page(page_id, body, teasers):
        return f"<div class='wrap'><div class='body p-{page_id}'>{body}</div><div>{teasers}"

    rng = Random(1)
    bodies = [generate_text(rng, 200) for _ in range(6)] + ["A short note."]
    teasers = ["Read on"] * 6 + [generate_text(rng, 100)]
    regular_rows = [
        (i, f"http://a.test/{i}", render_page(i, bodies[i], teasers[i]))
        for i in range(7)
    ]
    edge_case_rows = [
        (7, "http://other.test/", regular_rows[6][2]),
        (8, "https://www.A.test/x", "<section>Another layout</section>"),
        (9, None, "<p>No address</p>"),
        (None, "http://a.test/", None),
        (10, "", ""),
        regular_rows[0],
    ]
    pages_df = to_dataframe(
        spark, "pages", regular_rows + edge_case_rows, "host", "text", "paths"
    )
    assert find_consensus_paths(pages_df).collect() == [
        ("a.test", [["div.wrap", "div.body"]])
    ]
    texts = [*bodies, teasers[6], "Another layout", "No address", "", "", bodies[0]]
    expected = [
        (*row[:2], text, row in regular_rows)
        for row, text in zip(regular_rows + edge_case_rows, texts)
    ]
    assert_rows_equal(extract_main_text(pages_df), expected)


def test_extracts_full_article_split_across_unnamed_containers(spark):
    rng = Random(3)
    sizes = [[100]] * 20 + [[100, 100], [10, 100, 90, 10], [100, 3, 55]]
    articles = [
        [generate_text(rng, size) for size in part_sizes] for part_sizes in sizes
    ]
    render_page = "<div><div>{}</div></div><div><div>Teaser</div></div>".format
    pages = [render_page("</div><div>".join(parts)) for parts in articles]
    rows = [(i, f"http://a.test/{i}", html) for i, html in enumerate(pages)]
    result_df = extract_main_text(to_dataframe(spark, "pages", rows)).drop("url")
    assert_rows_equal(
        result_df, [(i, " ".join(parts), True) for i, parts in enumerate(articles)]
    )


def test_extracts_article_text_from_sample_pages(spark):
    expected = []
    for page_id, url, html in read_sample_rows("pages"):
        article = re.search("(?s)<article>(.*)</article>", html)[1]
        text = " ".join(unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(
        page_texts(spark, get_sample_folder()).drop("by_consensus"), expected
    )
