"""Tests for main-text extraction on the sample pages and on synthetic sites."""

import html
import math
import re

import pytest

from martkit.llm import jobs
from martkit.llm.documents import read_table
from martkit.llm.dom import Page
from martkit.llm.style_tree import extract_main_text, site_style_tree
from martkit.operators.frames import literal_rows
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import collect_sorted_rows

PAGE_SCHEMA = "page_id bigint, url string, html string"


def site(spark, html_pages, hosts=("site.test",)):
    rows = [
        (n, f"http://{hosts[n % len(hosts)]}/{n}", page)
        for n, page in enumerate(html_pages)
    ]
    return literal_rows(spark, rows, PAGE_SCHEMA)


def collect_texts(result) -> list[str]:
    return [text for _, text in collect_sorted_rows(result, "page_id", "text")]


def make_non_semantic_page(number: int) -> tuple[str, str]:
    """Return an HTML page without semantic markup and its expected article text."""
    title, first, second = (
        generate_text((number, n), size) for n, size in enumerate((4, 30, 25))
    )
    links = "".join(
        f"<li><a href='/'>{generate_text((number, n), 3)}</a>" for n in range(5, 9)
    )
    page = (
        f"<div>The Daily Example</div><div><ul>{links}</ul></div>"
        f"<div><h2>{title}</h2><p>{first}<div>Sign up for our letters!</div><p>{second}</div>"
        f"<div><p>{generate_text('legal', 150)}</p><div>Page {number}</div></div>"
    )
    return page, f"{title}\n{first}\n{second}"


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    pages = read_table(spark, sample_dir, "pages").drop("url")
    rows = jobs.main_text(spark, sample_dir).join(pages, "page_id").collect()
    assert len(rows) == pages.count()
    for row in rows:
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", row.html)[1]
        )
        lines = [
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        ]
        assert (row.text, row.n_chars) == ("\n".join(lines), len("\n".join(lines)))


@pytest.mark.usefixtures("as_on_a_cluster")
def test_entropy_alone_removes_boilerplate_but_keeps_duplicate_articles(spark):
    pages, articles = zip(*[make_non_semantic_page(n) for n in [*range(8), *[3] * 40]])
    assert collect_texts(
        extract_main_text(site(spark, pages), use_markup=False)
    ) == list(articles)


def test_removes_unlabelled_comments_and_teasers_beside_or_inside_article(spark):
    story = generate_text("story", 60)
    replies = [generate_text(n, 25) for n in range(3)]
    divs, articles = (
        "".join(f"<{t}><p>{r}</{t}>" for r in replies) for t in ("div", "article")
    )
    pages = [
        f"<div><h1>Title</h1><div><p>{story}</div></div><div>{divs}</div>",
        f"<article><h1>Title</h1><p>{story}{articles}</article>{articles}",
        f"<div><h1>Title</h1><p>{story}</div>{articles}",
    ]
    result = extract_main_text(site(spark, pages, ["a.test", "b.test", "c.test"]))
    assert collect_texts(result) == [f"Title\n{story}"] * 3


def test_entropy_filters_boilerplate_inside_article_tag(spark):
    page_texts = [
        [generate_text((n, size), size) for size in (4, 60, 30, 20)] for n in range(4)
    ]
    pages = [
        f"<article><h1>{title}</h1><p>{story}<section><p>Sign up for our letters!</section>"
        f"<section id='related-work'><p>{related}</section><div class='share'>Share this</div>"
        f"<div class='comments'><p>{reply}</div></article>"
        for title, story, related, reply in page_texts
    ]
    assert collect_texts(extract_main_text(site(spark, pages))) == [
        "\n".join(texts[:3]) for texts in page_texts
    ]


def test_style_tree_is_built_per_site(spark):
    pages = site(
        spark, [make_non_semantic_page(n)[0] for n in range(3)], ["a.test", "b.test"]
    )
    texts = collect_texts(extract_main_text(pages))
    assert ["The Daily Example" in text for text in texts] == [False, True, False]


def test_entropies_match_hand_computed_values(spark):
    pages = [f"<h1>{n}</h1><p>{'usual' if n else 'other'}" for n in range(3)] + [
        "<h1>3</h1>"
    ]
    tree = site_style_tree(site(spark, pages))
    root, heading, paragraph = collect_sorted_rows(
        tree, "chars", "pages", "styles", "presentation", "content"
    )
    presentation_entropy = -(0.75 * math.log(0.75, 4) + 0.25 * math.log(0.25, 4))
    content_entropy = -(2 / 3 * math.log(2 / 3, 3) + 1 / 3 * math.log(1 / 3, 3))
    assert root[:4] == pytest.approx((0, 4, 2, presentation_entropy))
    assert heading == (1, 4, 1, 0, 1)
    assert paragraph == pytest.approx((5, 3, 1, 0, content_entropy))


def test_removes_boilerplate_by_markup_on_single_page_sites(spark):
    body = (
        "<header><h1>Site</h1></header><nav>Home</nav><div id='cookie-notice'>Cookies</div>"
        "<div class='content-sidebar-wrap'>{}<aside><article>Teaser</article></aside></div>"
        "<section id='comments'><article><p>A long reply</article></section><footer>End</footer>"
    )
    story = generate_text("story", 40)
    inner = (
        f"<h1>Title</h1><p>{story}<div class='adSlot'>Buy</div><span class=ad>Now</span>"
        "<p hidden>Secret<ul><li><a href=x>Source</a></ul><form><label>Mail</label></form>"
    )
    pages = [
        body.format(f"<{tag}>{inner}</{tag}>") for tag in ("article", "main", "div")
    ]
    result = extract_main_text(site(spark, pages, ["a.test", "b.test", "c.test"]))
    # A link-only list is kept only when semantic markup places it inside the article.
    assert collect_texts(result) == [f"Title\n{story}\nSource"] * 2 + [
        f"Title\n{story}"
    ]


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a <b>b</b>c\n\t d<br>e<p>f</p>g", ["a bc d", "e", "f", "g"]),
        (
            "<p>&lt;p&gt; &amp;amp; &#233;&#x1F642; &copy 1 < 2",
            ["<p> &amp; é🙂 © 1 < 2"],
        ),
        ("<title>t</title><SCRIPT>x='</p>'</SCRIPT><!-- <p>c --><p title='>'>a", ["a"]),
        ("<table><tr><td>a<td>b<tr><td>c</table></div>d<svg/>e", ["a", "b", "c", "de"]),
        ("a<script>never closed", ["a"]),
        ("<div>" * 5000 + "deep &#" + "9" * 5000 + ";", ["deep \ufffd"]),
    ],
    ids=[
        "blocks",
        "references",
        "opaque",
        "unclosed cells",
        "unclosed script",
        "extremes",
    ],
)
def test_parses_malformed_html(page, blocks):
    assert [text for _, text in Page(page).blocks] == blocks


def test_handles_edge_case_rows(spark):
    long_text = generate_text("long", 400_000)
    rows = [
        (None, None, None),
        (1, "no host", ""),
        *[(2, None, "just text")] * 2,
        (2, "http://a.test/", f"<p>{long_text}"),
        (3, "http://a.test/", "<nav>Home</nav><article></article><footer>End</footer>"),
    ]
    result = extract_main_text(
        with_conflicting_columns(literal_rows(spark, rows, PAGE_SCHEMA))
    )
    assert collect_sorted_rows(result) == [
        (None, None, "", 0),
        (1, "no host", "", 0),
        *[(2, None, "just text", 9)] * 2,
        (2, "http://a.test/", long_text, len(long_text)),
        (3, "http://a.test/", "", 0),
    ]


def test_empty_table(spark):
    assert collect_sorted_rows(extract_main_text(site(spark, []))) == []
