"""Tests for HTML leaf blocks, the CRF and main text extraction. Inline pages are synthetic."""

import html
import math
import re
from itertools import pairwise, product

import numpy as np
import pyarrow.parquet as pq
import pytest

from profilecast.llm.corpus import read_table
from profilecast.llm.crf import LinearChainCrf, compute_marginals
from profilecast.llm.html_blocks import extract_leaf_blocks
from profilecast.llm.labelled_pages import label_pages
from profilecast.llm.main_text import extract_main_text, train_extractor
from tests.llm.corpora import generate_prose

FIRST, SECOND, OTHER = (" ".join(generate_prose(seed, 45).split()) for seed in range(3))
NAV_LINKS_HTML = '<ul><li><a href="/">Home</a><li><a href="/a">About us</a><li><a href="/c">Contact</a></ul>'


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    """Train a model on only the pages with even IDs."""
    train_df = read_table(spark, sample_dir, "pages").filter("page_id % 2 = 0")
    return train_extractor(label_pages(train_df))


def extract_texts(spark, model, pages):
    pages_df = spark.createDataFrame(
        [(n, None, page) for n, page in enumerate(pages)],
        "page_id bigint, url string, html string",
    )
    return [
        row.text
        for row in extract_main_text(pages_df, model).orderBy("page_id").collect()
    ]


@pytest.mark.parametrize(
    ("markup", "texts"),
    [
        ("<p>a<b>b</b> c<br>d<p>\n e&nbsp;&amp;&#233;&lt;p&gt;", ["ab c d", "e &é<p>"]),
        (
            '<title>t</title><script>x="</p><p>"</script><style>p{}</style><!-- <p>c -->z',
            ["z"],
        ),
        ("<ul><li>a<li>b<ul><li>c</ul>d</ul></div></span>e", ["a", "b", "c", "d", "e"]),
        (
            '<p title="a>b">1 < 2<svg><text>s</text></svg><noscript><p>n</noscript>!',
            ["1 < 2!"],
        ),
        ("<div>" * 20_000 + "deep", ["deep"]),
        (f"<![x]>a<?b?><SCRIPT/><svg/>&#{'0' * 5000}65;&#{'9' * 5000};", ["aA\ufffd"]),
        ("a<!-->b" + "<!-- " * 100_000, ["ab"]),
        ("a" + "<a " * 100_000, ["a"]),
    ],
    ids=[
        "inline",
        "unseen",
        "lists",
        "odd",
        "deep",
        "broken",
        "open comments",
        "open tags",
    ],
)
def test_extracts_leaf_blocks(markup, texts):
    assert [leaf.text for leaf in extract_leaf_blocks(markup)] == texts


@pytest.mark.parametrize("seed", range(6))
def test_viterbi_and_marginals_match_exhaustive_search(seed):
    rng = np.random.default_rng(seed)
    scores = rng.normal(size=seed + 1)
    transitions = rng.normal(size=(2, 2))
    weights = {
        labels: math.exp(
            scores @ labels + sum(transitions[pair] for pair in pairwise(labels))
        )
        for labels in product((0, 1), repeat=len(scores))
    }
    features = list(map(str, range(len(scores))))
    model = LinearChainCrf(dict(zip(features, scores.tolist())), transitions.tolist())
    assert model.decode([[name] for name in features]) == list(
        max(weights, key=weights.get)
    )

    marginals, transition_counts = compute_marginals(
        scores, transitions, np.array([len(scores)])
    )
    total_weight = sum(weights.values())
    positive_weights = sum(
        np.array(labels) * weight for labels, weight in weights.items()
    )
    assert marginals == pytest.approx(positive_weights / total_weight)
    weight_0_to_1 = sum(
        list(pairwise(x)).count((0, 1)) * weight for x, weight in weights.items()
    )
    assert transition_counts[0, 1] == pytest.approx(weight_0_to_1 / total_weight)


def test_extracts_exact_article_text_from_held_out_pages(spark, sample_dir, model):
    held_out_df = read_table(spark, sample_dir, "pages").filter("page_id % 2 = 1")
    text_by_id = dict(
        extract_main_text(held_out_df, model).select("page_id", "text").collect()
    )
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        if page["page_id"] % 2:
            article = page["html"].partition("<article>")[2].partition("</article>")[0]
            words = html.unescape(re.sub("<[^>]*>", " ", article)).split()
            assert text_by_id[page["page_id"]] == " ".join(words)


def test_generalizes_to_unseen_layouts(spark, model):
    body = f"<h1>Title</h1><p>{FIRST}</p><h2>Part two</h2><p>{SECOND}</p>"
    ads = f'<div class="ad-slot">{OTHER}</div><aside>Aside.</aside>'
    body_with_ads = body.replace("<h2>", f"{ads}<h2>")
    comments = f'<section id="comments"><h2>3 replies</h2><article><p>{OTHER}</article></section>'
    pages = [
        f'<header><h1>Site</h1>{NAV_LINKS_HTML}</header><div class="cookieNotice"><p>{OTHER}</div><main>'
        f"<article>{body_with_ads}{comments}</article></main><footer><p>{OTHER}</footer>",
        f'<body class="sidebar-left"><div id="menu">{NAV_LINKS_HTML}</div><div class="wrap has-sidebar">'
        f'<div class="post-body">{body}</div><div class="sidebar"><p>{OTHER}</div>{comments}</div>',
        f'<div class="x1">{NAV_LINKS_HTML}</div><div class="x2">{body}</div>'
        '<div class="x3">© 2020 Site</div>',
        f"<table><tr><td>{NAV_LINKS_HTML}<td>{body}</table><center><a href=/>Top</a></center>",
        f"<main>{body}<form><p>{OTHER}<button>Send</button></form></main><p hidden>{OTHER}",
        f'<form><div class="content-sidebar-wrap"><article>{body}</article>'
        f"<nav>{NAV_LINKS_HTML}</nav></div>",
        f"<main><article>{body}</article><section><h2>Replies</h2><p>{OTHER}</section></main>",
        f"<article>{body}<article><p>{OTHER * 3}</article></article><article><p>Teaser</article>",
        f"<main>{body}<article><h3>Teaser</h3><p>{OTHER}</article></main>",
        body,
    ]
    assert extract_texts(spark, model, pages) == [
        f"Title {FIRST} Part two {SECOND}"
    ] * len(pages)


def test_handles_edge_case_pages(spark, model):
    cases = {
        None: "",
        "": "",
        f"<nav>{NAV_LINKS_HTML}</nav><footer>{OTHER}</footer>": "",
        "<article><h1></h1><p>To.</p></article>": "To.",
        f"<article><p>{FIRST}{NAV_LINKS_HTML}<table><tr><td>1<td>©": f"{FIRST} Home About us Contact 1 ©",
        "<article>" + f"<p>{FIRST}" * 5000: " ".join([FIRST] * 5000),
    }
    assert extract_texts(spark, model, cases) == list(cases.values())


def test_learns_custom_rule_from_manual_labels(spark):
    train_df = spark.sql(
        "SELECT '<p>a<pre>b</pre><p>c' html, array(false, true, false) labels"
    )
    assert extract_texts(
        spark, train_extractor(train_df), ["<p>x<pre>y</pre><p>z"]
    ) == ["y"]
