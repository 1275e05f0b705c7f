"""Tests for main content extraction on synthetic pages with known article text."""

import html
import re
import time

import pyarrow as pa
import pytest

from rallyline.llm import frames, queries
from rallyline.llm.html_blocks import extract_blocks
from rallyline.llm.style_tree import StyleTree
from tests.compare import values
from tests.llm.corpus import generate_text, stored

MARKUP_CASES = [
    (None, ""),
    ("", ""),
    ("no markup, 1 < 2 &amp; more", "no markup, 1 < 2 & more"),
    (
        "<title>T</title><p>in<b>line</b>\n\t x&nbsp;&#233;<br>y<P>next",
        "inline x é y next",
    ),
    ('<script>a="</p>"</script><!-- <p>c --><p title="a>b">kept</p><style>p{}', "kept"),
    ("<p>&lt;p&gt; &amp;lt; &am</p><p>p;", "<p> &lt; &am p;"),
    (
        "<header>H</header><nav>N</nav><p>body</p><aside>A</aside><form>F</form><footer>F",
        "body",
    ),
    (
        '<div id="cookieNotice">C</div><div class="has-sidebar">body</div><p hidden>H',
        "body",
    ),
    (
        '<ul><li><a href="/">Home</a><li><a href=/a>About</a></ul><p>a <a href=x>b</a> c',
        "a b c",
    ),
    (
        '<p>outside<article><header><h1>Title</h1></header><p>one<span class="ad">AD</span>'
        '<div class="ad-slot">AD</div><p>two<section id="comments"><article>C</article></section>'
        "</article></div></article><p>after",
        "Title one two",
    ),
    ("<form><div>top</div><main><p>body</main></form>", "body"),
    ("<div>" * 20_000 + "deep", "deep"),
    (f"<article><p>{generate_text(1, 50_000)}", generate_text(1, 50_000)),
]


def pages(spark, rows, **columns):
    urls, markup = (pa.array([row[i] for row in rows], pa.string()) for i in (0, 1))
    ids = pa.array(range(len(rows)), pa.int64())
    table = pa.table({"page_id": ids, "url": urls, "html": markup} | columns)
    return spark.createDataFrame(table).coalesce(2)


def make_non_semantic_page(seed):
    """Return the HTML and expected article text for a page with no semantic markup."""
    paragraphs = [generate_text(seed, 20), "Read on.", generate_text(-seed, 20)]
    page = (
        "<div>Welcome to our humble site</div>"
        f"<div>{''.join(f'<p>{text}</p>' for text in paragraphs)}</div>"
        f"<div><p>You are visitor number {seed}.</p><p>All rights reserved.</p></div>"
    )
    return page, " ".join(paragraphs)


def test_pages_without_url_fall_back_to_markup_heuristics(spark):
    conflicting_columns = dict.fromkeys(
        ["text", "_site", "host"], ["own"] * len(MARKUP_CASES)
    )
    no_url_df = pages(
        spark, [(None, page) for page, _ in MARKUP_CASES], **conflicting_columns
    )
    extracted_df = StyleTree().extract(no_url_df)
    actual = values(extracted_df, "page_id", "text", "_site", "host")
    assert actual == [
        (n, text, "own", "own") for n, (_, text) in enumerate(MARKUP_CASES)
    ]
    assert StyleTree().extract(pages(spark, [])).isEmpty()


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_boilerplate_removal_is_scoped_to_each_site(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", broadcast_rows)
    site_rows = [
        (f"http://site.example/{n}", *make_non_semantic_page(n))
        for n in [1] * 6 + list(range(2, 12))
    ]
    page, _article = make_non_semantic_page(1)
    full_text = " ".join(block.text for block in extract_blocks(page))
    other_site_rows = [
        (f"http://{name}.example/", page, full_text)
        for name in ["alone", *["copies"] * 4]
    ]
    actual = values(
        StyleTree().extract(pages(spark, site_rows + other_site_rows)),
        "page_id",
        "text",
    )
    assert actual == [
        (n, text) for n, (_, _, text) in enumerate(site_rows + other_site_rows)
    ]


@pytest.mark.parametrize("tag", ["main", "div"])
def test_keeps_main_content_next_to_article_teasers(spark, tag):
    rows = []
    for n in range(1, 9):
        story, teasers = generate_text(n, 60), [
            generate_text(100 * n + k, 15) for k in range(20)
        ]
        body = f"<{tag}><p>{story}</p></{tag}>"
        static_teaser = generate_text(0, 15)
        teasers_html = "".join(
            f"<li><article><p>{teaser}</p></article>" for teaser in teasers
        )
        rows += [
            (f"http://fixed.example/{n}", f"{body}<article><p>{static_teaser}", story),
            (
                f"http://varied.example/{n}",
                f"{body}<ul>{teasers_html}",
                " ".join([story, *teasers]),
            ),
            (None, f"{body}<article><p>{static_teaser}", f"{story} {static_teaser}"),
        ]
    actual = values(StyleTree().extract(pages(spark, rows)), "page_id", "text")
    assert actual == [(n, text) for n, (_, _, text) in enumerate(rows)]


def test_short_dynamic_line_does_not_replace_article(spark):
    rows = []
    for n in range(1, 9):
        line = generate_text(-n, 8)
        unique_article = generate_text(n)
        shared_article = generate_text(0)
        rows += [
            (
                f"http://own.example/{n}",
                f"<div>{line}</div><article><p>{unique_article}",
                unique_article,
            ),
            (
                f"http://re.example/{n}",
                f"<p>{line}<article><p>{shared_article}",
                f"{line} {shared_article}",
            ),
        ]
    actual = values(StyleTree().extract(pages(spark, rows)), "page_id", "text")
    assert actual == [(n, text) for n, (_, _, text) in enumerate(rows)]


def test_importance_combines_content_and_presentation_entropy(spark):
    markup = [
        f"<div>same</div><div>{'ab'[n % 2]}</div>{'<p></p>' * (n < 2)}"
        for n in range(4)
    ]
    nodes_df = StyleTree().importance(
        pages(spark, [("http://s.example/", page) for page in markup])
    )
    weight = 1 - 0.9**2
    expected = [(0, 0.5, weight * 0.5), (0.5, 0.5, 0.5)]
    actual = values(nodes_df, "content", "presentation", "importance")
    assert actual == [pytest.approx(node) for node in expected]


@pytest.mark.parametrize(
    "piece", ["<a b='", '<a b="x" ', "<!--", "<script ", "<", "</p>", "&#9", "9"]
)
def test_malformed_html_is_parsed_in_linear_time(piece):
    start_time = time.process_time()
    extract_blocks("&#" + piece * 100_000)
    assert time.process_time() - start_time < 5


def test_extracts_article_text_from_every_page(spark, medium_dir):
    expected = []
    for page in stored(medium_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert values(queries.main_texts(spark, medium_dir)) == expected
