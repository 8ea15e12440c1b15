"""Test main text extraction on synthetic pages that the model was not trained on."""

from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import regexp_extract

from marketloom.llm.dom import Forest
from marketloom.llm.extraction import (
    decode_hierarchy,
    extract_text,
    fit_extractor,
    generate_training_pages,
)
from marketloom.llm.practice_pages import MAIN_TEXT_ATTRIBUTE, SyntheticPage
from marketloom.llm.queries import read
from marketloom.session import create_small_df
from tests.llm.corpus import generate_text, with_conflicting_columns

FIRST = generate_text(1, 60)
SECOND = generate_text(2, 45)
CHATTER = generate_text(3, 90)
ARTICLE = f"<h1>A title</h1><p>{FIRST}</p><h2>More</h2><ul><li>one<li>two</ul><p>{SECOND}<p>End."
MAIN_TEXT = f"A title {FIRST} More one two {SECOND} End."
MENU = "<ul>" + '<li><a href="/x">Section</a></li>' * 5 + "</ul>"
LAYOUTS = [
    f"""<body><header><h1>Site</h1><nav>{MENU}</nav></header><main><article>{ARTICLE}</article>
    <section id="comments"><article><p>{CHATTER}</p></article><article><p>{CHATTER}</p></article>
    </section></main><aside><p>{CHATTER}</p></aside><footer>© Example</footer>""",
    f"""<body class="has-sidebar"><div id="cookieBanner">We use cookies. <button>OK</button></div>
    <div class="topMenu">{MENU}</div><div class="post-content">{ARTICLE}</div>
    <div class="right sidebar"><p>{CHATTER}</p></div><div class="page-footer">Imprint</div>""",
    f"""<article>{ARTICLE.replace("<h2>", '<div class="ad-box">Buy now, pay later</div><h2>')}
    <form><p>Join our list</p><input></form><div class="user-comments"><p>{CHATTER}</p></div>
    </article>""",
    f"<html><body><div>{MENU}</div><div><div>{ARTICLE}</div></div><div>{MENU}</div></body></html>",
    f"<body><table><tr><td>{MENU}</td><td>{ARTICLE}</td></tr></table></body>",
    f"""<nav>{MENU}</nav><article><section><div>
    {ARTICLE.replace("<p>", "</div></section><section><div><p>")}</article>""",
]


@pytest.fixture(scope="module")
def extractor(spark):
    return fit_extractor(generate_training_pages(spark))


def blocks(html: str) -> list[str]:
    return [text for text in Forest([html]).texts if text]


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<P>a<b>b</b>c<br>d\n &amp;lt; &#233;&nbsp;e<p>f", ["abc d &lt; é e", "f"]),
        (
            '<script>t="</p>"</script><style>p{}</style><!-- <p>x --><title>t</title>a',
            ["a"],
        ),
        ('<div title="a>b">1 < 2</div></span></div>x<a href="', ["1 < 2", "x"]),
        ("a<svg/>b<script>never closed", ["ab"]),
        ("<div>" * 5000 + "deep", ["deep"]),
    ],
    ids=["inline", "unseen", "broken", "cut off", "deep"],
)
def test_parses_html_into_text_blocks(html, expected):
    assert blocks(html) == expected


@settings(deadline=None, max_examples=30)
@given(st.lists(st.integers(-5, 5), min_size=8, max_size=8))
def test_decoding_selects_highest_scoring_rooted_subtree(scores):
    forest, scores = Forest(["<div>a<p>b</p></div><p>c<hr>d</p>e"]), np.array(scores)
    candidate_masks = [
        np.array([True, *rest]) for rest in product([False, True], repeat=7)
    ]
    best_score = max(
        scores[mask].sum()
        for mask in candidate_masks
        if mask[forest.parent[mask]].all()
    )
    mask = decode_hierarchy(forest, scores)
    assert mask[forest.parent[mask]].all() and scores[mask].sum() == best_score


@pytest.mark.parametrize(
    "html", LAYOUTS, ids="semantic named inside bare table wrapped".split()
)
def test_removes_boilerplate_across_layouts(extractor, html):
    assert extractor.main_texts([html]) == [MAIN_TEXT]


def test_accuracy_on_held_out_synthetic_pages(extractor):
    def get_labelled_text(html: str) -> str:
        forest = Forest([html])
        nodes = zip(forest.texts, forest.parent)
        return " ".join(
            text
            for text, parent in nodes
            if text and MAIN_TEXT_ATTRIBUTE in forest.attributes[parent]
        )

    pages = [SyntheticPage(seed).html for seed in range(10_000, 10_200)]
    actual = extractor.main_texts(
        [html.replace(MAIN_TEXT_ATTRIBUTE, "") for html in pages]
    )
    assert (
        np.mean([text == get_labelled_text(html) for text, html in zip(actual, pages)])
        >= 0.9
    )


def test_extracts_article_text_from_sample_pages(spark, sample, extractor):
    article = regexp_extract("html", "(?s)<article>.*</article>", 0)
    pages_df = read(spark, sample, "pages").withColumn("article", article)
    for row in extract_text(pages_df, extractor).collect():
        assert row.text == " ".join(blocks(row.article))


def test_handles_edge_case_pages(spark, extractor):
    paragraphs = [generate_text(n, 50) for n in range(3000)]
    expected = {None: "", "": "", f"<nav>{MENU}</nav>": "", FIRST: FIRST}
    expected[f"<article><p>{'<p>'.join(paragraphs)}"] = " ".join(paragraphs)
    rows = [(None, html, html) for html in expected] * 2
    pages_df = with_conflicting_columns(
        create_small_df(spark, rows, "text string, html string, given string")
    )
    actual = extract_text(pages_df, extractor).collect()
    assert [(row.given, row.text) for row in actual] == [*expected.items()] * 2
    assert extract_text(pages_df.limit(0), extractor).isEmpty()
