"""Tests for main-text extraction on synthetic sites."""

import math
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import LONG_TEXT, prose, with_conflicting_columns
from tillwatch.llm.page_layout import parse_layout
from tillwatch.llm.style_tree import (
    extract_main_text,
    parse_pages,
    build_site_style_tree,
)
from tillwatch.runtime import records_to_df


def make_line(n_words, seed):
    return " ".join(prose(n_words, seed).split())


def make_pages_df(spark, rows):
    records = (
        {"page_id": page_id, "url": url, "html": html} for page_id, url, html in rows
    )
    return with_conflicting_columns(
        records_to_df(spark, records, "page_id long, url string, html string")
    )


def extract_text_by_page(spark, rows):
    return {
        row.page_id: row.text
        for row in extract_main_text(make_pages_df(spark, rows)).collect()
    }


def make_non_semantic_page(article, boilerplate):
    """Build a page that is mostly template text, with no semantic markup to identify the template."""
    return (
        f'<div class="x1"><p>{boilerplate}</p></div><div class="x2"><h2>{article[0]}</h2><p>{article[1]}</p></div>'
        f"<div><div>{make_line(80, -2)}</div><div>{make_line(30, -3)}</div></div>"
    )


@pytest.mark.usefixtures("many_partitions")
def test_removes_template_per_host_using_entropy_alone(spark):
    articles = {
        page_id: (make_line(4, page_id), make_line(30, 100 + page_id))
        for page_id in range(12)
    }
    rows = [
        (
            i,
            f"https://User@A.example:80/{i}",
            make_non_semantic_page(articles[i], make_line(60, -1)),
        )
        for i in range(6)
    ]
    rows += [
        (
            i,
            f"http://a.example/{i}",
            make_non_semantic_page(articles[i], make_line(60, -1)),
        )
        for i in range(6, 7)
    ]
    # The first host's boilerplate is the article body of one page on the second host, where it must be kept.
    articles[7] = (articles[7][0], make_line(60, -1))
    rows += [
        (
            i,
            f"https://b.example/{i}",
            make_non_semantic_page(articles[i], make_line(50, -4)),
        )
        for i in range(7, 12)
    ]
    assert extract_text_by_page(spark, rows) == {
        page_id: "\n".join(article) for page_id, article in articles.items()
    }


def test_node_importances_are_derived_from_entropy(spark):
    bodies = [
        '<div id="a">same</div>one',
        '<div id="a">same</div>two',
        '<div id="a">same</div><div id="b">x</div>',
    ]
    tree_df = build_site_style_tree(
        parse_pages(
            make_pages_df(spark, [(i, "//h/", body) for i, body in enumerate(bodies)])
        )
    )
    style_entropy = -(2 / 3 * math.log(2 / 3, 4) + 1 / 3 * math.log(1 / 3, 4))
    actual = sorted(
        tree_df.select("n_pages", "n_styles", "presentation", "content").collect()
    )
    assert actual == [
        pytest.approx(row)
        for row in [
            (1, 1, 0, 1),
            (3, 1, 0, 1 - math.log(3, 4)),
            (3, 2, style_entropy, 1),
        ]
    ]


def test_removes_explicitly_marked_boilerplate_from_single_page(spark):
    html = """<!DOCTYPE html><html><head><title>Tab</title><style>p{}</style><script>a="</p>"</script></head>
        <body class="sidebar"><header><h1>Site</h1></header><nav><a href="/">Home</a></nav>
        <div class="cookie-notice">We use cookies</div><div class="page has-sidebar"><article>
        <header><h1>Fish &amp;\n chips</h1></header><p><b>Bo</b>ld<br>and <a href="/x">linked</a>&#33;<p>Next
        <ul><li>one<li>two</ul><div class="ad">Buy</div><p hidden>Unseen</p><!-- note -->
        <section id="comments"><article><p>First!</p></article></section><h2 id="related-work">End</h2></article>
        <aside>More</aside></div><form><label>Mail</label><input></form><div>Imprint</div><footer>©</footer>"""
    [text] = extract_text_by_page(spark, [(1, "https://a.example/", html)]).values()
    assert text == "Fish & chips\nBold and linked!\nNext\none\ntwo\nEnd"


def test_keeps_shared_article_lines_and_duplicate_pages(spark):
    texts = {
        i: f"{make_line(5, i)}\nAll rights reserved.\n{make_line(20, i)}\n{make_line(5, i)}"
        for i in range(8)
    }
    texts |= dict.fromkeys(range(8, 16), make_line(40, 0))
    rows = [
        (
            page_id,
            f"https://{page_id // 8}.example/",
            f"<nav>Menu</nav><div><p>{'<p>'.join(text.splitlines())}</div>",
        )
        for page_id, text in texts.items()
    ]
    assert extract_text_by_page(spark, rows) == texts


def test_returns_text_for_every_edge_case_page(spark):
    expected = [
        (1, "https://a.example/", None, ""),
        (2, "https://a.example/", "", ""),
        (3, None, "plain  text", "plain text"),
        (4, "not an address", "<nav>Only a menu</nav>", ""),
        (5, "https://b.example/", f"<p>{LONG_TEXT}", " ".join(LONG_TEXT.split())),
        (6, "https://c.example/", "<div>" * 5000 + "deep", "deep"),
        (7, "https://d.example/", "<form><main>Wrapped</main></form>", "Wrapped"),
        (7, "https://d.example/", "<form><main>Wrapped</main></form>", "Wrapped"),
        (None, "", "</p></div><![odd]>a < b", "a < b"),
    ]
    actual = extract_main_text(
        make_pages_df(spark, [row[:3] for row in expected])
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        (page_id, url, text) for page_id, url, _, text in expected
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_text_by_page(spark, []) == {}


HTML_FRAGMENTS = [
    *"<p> </p> <div> </div> <li> <td> <table> </table> </a> <script> <main> <article> <h1>".split(),
    *(
        "<!--",
        "<![",
        "&#xD800;",
        "&amp",
        "x",
        "<",
        ">",
        " ",
        "<a href>",
        '<p class="ad">',
    ),
]


@settings(deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=30))
def test_malformed_html_parses_to_tree_with_consistent_sizes(fragments):
    nodes, blocks = parse_layout("".join(fragments))
    assert all(parent < index for index, (_, parent, *_) in enumerate(nodes))
    assert len({key for key, *_ in nodes}) == len(nodes)
    assert sum(node[5] for node in nodes) == sum(len(text) for *_, text in blocks)
