"""Tests for main-text extraction, using synthetic pages that differ from the sample tables."""

import html
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from marketflow.llm.extraction import BlockLabeller, extract_main_text, fit_labeller
from marketflow.llm.html_blocks import blocks_of
from marketflow.llm.page_layouts import generate_synthetic_page
from marketflow.llm.queries import main_texts, read_table
from tests.llm.corpora import (
    assert_columns_preserved,
    make_documents,
    read_sample_table,
)

ARTICLE = [
    "The harbour reopens",
    "After three months of dredging, the first ferry tied up at the north quay on Monday morning.",
    "The works cost less than planned, the council said, and will not be needed again for years.",
    "Fishing boats return next week.",
]
BODY = f"<h1>{ARTICLE[0]}</h1>" + "".join(f"<p>{text}</p>" for text in ARTICLE[1:])
NAV_LINKS = (
    "<ul><li><a href=/>Start</a><li><a href=/w>Weather</a><li><a href=/s>Sport</a></ul>"
)
READER_COMMENT = (
    "<p>I took that ferry for years and it is good to see it back where it belongs.</p>"
)
LAYOUTS = [
    f"<header><h1>Coast Post</h1><nav>{NAV_LINKS}</nav></header><main><article>{BODY}</article>"
    f"<section id=comments><h2>Comments</h2><article>{READER_COMMENT}</article></section></main>"
    f"<aside>{READER_COMMENT}</aside><form><label>Get our letter</label></form><footer>Imprint</footer>",
    f"<div class='cookie-bar x1'>This site stores cookies.</div><div id=topMenu>{NAV_LINKS}</div>"
    f"<div class=zq-9><div class=entry-content>{BODY}<div class=ad-slot>Cheap boats!</div></div>"
    f"<div class=comment-list><div>{READER_COMMENT}</div></div></div><div id=footer>Imprint</div>",
    f"<table><tr><td>{NAV_LINKS}<td>{BODY}</table><div>© Coast Post</div>",
    f"<div>{NAV_LINKS}</div><div>{BODY}</div><div><a>Imprint</a> | <a>Privacy</a></div>",
    BODY,
]


@pytest.fixture(scope="module")
def labeller(spark, medium_tables):
    return fit_labeller(read_table(spark, medium_tables, "pages"))


@pytest.mark.parametrize(
    ("markup", "wanted"),
    [
        ("<p>a\n  <b>b</b>c&nbsp;&amp;&#x41; &lt;p&gt;<p>d", ["a bc &A <p>", "d"]),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>c -->a',
            ["a"],
        ),
        ("<P title='1 > 0'>a<br>b<br> <br/>c</DIV>1 < 2", ["a b", "c", "1 < 2"]),
        (
            "<div hidden>a<p>b</div><svg/>c<select><option>d</select><a href='open",
            ["c"],
        ),
        ("a<script>never closed", ["a"]),
        ("<div>" * 20_000 + "deep" + "</i>" * 20_000, ["deep"]),
        ("&#" + "9" * 5000 + ";", ["\N{REPLACEMENT CHARACTER}"]),
    ],
    ids=range(7),
)
def test_parses_blocks_from_edge_case_html(markup, wanted):
    assert [block.text for block in blocks_of(markup)] == wanted


def test_trailing_slash_in_unquoted_href_does_not_close_link():
    assert [
        block.linked_share for block in blocks_of("<a href=/>a</a><p><a id='b'/>c")
    ] == [1, 0]


@pytest.mark.parametrize(
    "page", LAYOUTS, ids=["tags", "classes", "table", "bare", "article only"]
)
def test_extracts_only_article_text(labeller, page):
    assert labeller.main_texts(pa.array([page])) == ["\n".join(ARTICLE)]


def test_accuracy_on_held_out_layouts(labeller):
    rng = random.Random(99)
    pages = [generate_synthetic_page(ARTICLE, rng) for _ in range(300)]
    scores = labeller.network.scores(
        labeller.encode([[b for b, _ in page] for page in pages])
    )
    assert (
        np.mean((scores > 0) == [is_main for page in pages for _, is_main in page])
        > 0.95
    )


def test_gradients_match_finite_differences():
    model = BlockLabeller.fit([], layouts=2)
    network = model.network
    batch = model.encode([blocks_of(page) for page in ["", *LAYOUTS]])
    network.weights = {
        name: array.astype(float) for name, array in network.weights.items()
    }
    labels = np.arange(batch.bounds[-1]) % 2

    def loss(name, delta):
        network.weights[name] += delta
        scores = network.scores(batch)
        network.weights[name] -= delta
        return np.mean(np.logaddexp(0, scores) - labels * scores)

    for name, gradient in network.gradients(batch, labels).items():
        step = np.random.default_rng(0).normal(0, 1e-6, gradient.shape)
        central_difference = (loss(name, step) - loss(name, -step)) / 2
        assert (gradient * step).sum() == pytest.approx(
            central_difference, rel=1e-4
        ), name


def test_edge_case_rows_are_processed_independently(spark, labeller):
    long_page = f"<nav>{NAV_LINKS}</nav><article>{BODY * 5000}</article><footer>Imprint</footer>"
    expected = {
        None: "",
        "": "",
        f"<nav>{NAV_LINKS}</nav>": "",
        long_page: "\n".join(ARTICLE * 5000),
    }
    pages = make_documents(spark, [(None, "replaced")] * 8, html=[*expected] * 2)
    actual = assert_columns_preserved(extract_main_text(pages, labeller))
    assert len(actual) == 8 and all(row.text == expected[row.html] for row in actual)
    assert extract_main_text(pages.limit(0), labeller).collect() == []


def test_report_on_sample_tables(spark, medium_tables):
    pages = dict(read_sample_table(medium_tables, "pages", "page_id", "html"))
    report = main_texts(spark, medium_tables).collect()
    assert len(report) == len(pages)
    for row in report:
        parts = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", pages[row.page_id])[1]
        )
        blocks = [
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        ]
        assert (row.text, row.n_chars) == ("\n".join(blocks), len(row.text))
