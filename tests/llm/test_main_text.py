"""Test main-text extraction on synthetic pages outside the classifier's training set."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jobtide.llm import decision_tree, queries
from jobtide.llm.html_blocks import FEATURES, describe, parse_blocks
from jobtide.llm.labelled_blocks import build_labelled_pages
from jobtide.llm.main_text import extract_main_text, train_classifier
from jobtide.operators.frames import literal_table
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import assert_same_rows, read_table_rows

ONE = generate_text(60, 1)
TWO = generate_text(35, 2)
OTHER = generate_text(70, 3)
MENU = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(5))

LAYOUTS = {
    "semantic": (
        f"<title>A</title><header><h1>Site</h1><nav><ul>{MENU}</ul></nav></header><main><article>"
        f"<header><h1>News</h1></header><p>{ONE}<aside>{OTHER}</aside><p>Yes.<p>{TWO}</article>"
        f'<section id="comments"><article><p>{OTHER}</article></section></main><footer>{OTHER}',
        ["News", ONE, "Yes.", TWO],
    ),
    "classes": (
        f'<body class="sidebar"><div class="cookieBanner">{OTHER}</div><ul>{MENU}</ul>'
        f'<div class="has-sidebar"><div class="post-body tag-ads"><h2>News</h2><p>{ONE}</p>'
        f'<div class="ad-slot">{OTHER}</div><ul><li>salt<li>oil</ul><form>{OTHER}</form></div>'
        f'<div id="sidebar">{OTHER}</div></div>',
        ["News", ONE, "salt", "oil"],
    ),
    "unmarked": (
        f"<table><tr><td><ul>{MENU}</ul><td><h1>Some news</h1><p>{ONE}<p>Quite so.<p>{TWO}</table>"
        '<div><a href="/a">Imprint</a> | <a href="/b">Contact</a></div><div>© 2026 Site</div>',
        ["Some news", ONE, "Quite so.", TWO],
    ),
    "links": (
        f'<aside><h3><a href="/1">Teaser</a></h3><p>{TWO[:99]}<p><a href="/1">More</a></aside>'
        f'<article><h1><a href="/">News</a></h1><p>{ONE}<p><a href="/s">a source</a><p>{TWO}'
        f"<ul>{MENU}</ul></article>",
        ["News", ONE, "a source", TWO],
    ),
    "inside a form": (
        f"<form><nav>{MENU}</nav><article><p>{ONE}</p><p>{TWO}</p></article></form>",
        [ONE, TWO],
    ),
    "markup": (
        '<article><P title="a>b">in<b>line</b> &lt;p&gt; &amp;amp; &#x41;&nbsp;\n b<br/>c'
        '<script>x="</p>"</script><!-- <p>no --><style>p{}</style><span hidden>no</span> '
        '<a href="/x">link</a></P><button>Like</button></article>',
        ["inline <p> &amp; A b c link"],
    ),
    "cut off": (
        f'<article><p>{ONE}</p><p>R&D</p><p>end<a href="/x',
        [ONE, "R&D", "end"],
    ),
    "deep": ("<div>" * 20_000 + ONE + "</span>" * 20_000, [ONE]),
    "long": ("<article>" + f"<p>{ONE}" * 8_000, [ONE] * 8_000),
    "plain text": ("just a few words <", ["just a few words <"]),
    "all furniture": (f"<nav>{MENU}</nav><footer>{OTHER}</footer>", []),
    "empty": ("", []),
    "null": (None, []),
}


@pytest.fixture(scope="module")
def extracted(spark):
    rows = [(name, page_html, "old") for name, (page_html, _) in LAYOUTS.items()] * 2
    df = literal_table(spark, rows, "url string, html string, text string")
    pages_df = with_conflicting_columns(df)
    return extract_main_text(pages_df).select("url", "text").collect()


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_each_layout(extracted, layout):
    assert [text for url, text in extracted if url == layout] == [
        "\n".join(LAYOUTS[layout][1])
    ] * 2


FRAGMENTS = (
    "<p>|</p>|<a href=x>|</a>|<nav>|<li>|<svg/>|<![x|<![CDATA[|<!--|<|>|&|&#|;|a".split(
        "|"
    )
)


@settings(deadline=None, max_examples=500, database=None)
@given(st.lists(st.sampled_from([*FRAGMENTS, " ", "9" * 5_000])))
def test_arbitrary_markup_parses_into_normalised_blocks(fragments):
    blocks = parse_blocks("".join(fragments))
    assert all(block.text == " ".join(block.text.split()) != "" for block in blocks)
    assert all(0 <= block.link_density <= 1 for block in blocks)
    assert describe(blocks).shape == (len(blocks), len(FEATURES))


def test_explicit_markup_overrides_length_and_neighbour_features():
    rng = np.random.default_rng(0)
    columns = {name: rng.choice([0, 0.3, 0.7, 1], 50_000) for name in FEATURES}
    columns |= {
        name: np.floor(300 ** rng.random(50_000))
        for name in FEATURES
        if "words" in name
    }
    columns |= {
        name: rng.integers(2, size=50_000) for name in ("is_heading", "in_furniture")
    }
    columns["in_content"] = rng.integers(-1, 2, 50_000)
    features = np.column_stack(list(columns.values()))
    is_main = decision_tree.predict(train_classifier(build_labelled_pages()), features)
    is_boilerplate = (columns["in_furniture"] == 1) | (columns["in_content"] == -1)
    is_prose = (columns["in_content"] == 1) & (columns["link_density"] < 0.75)
    assert not is_main[is_boilerplate].any()
    assert is_main[is_prose & ~is_boilerplate].all()


def test_decision_tree_generalises_to_held_out_examples():
    features = np.random.default_rng(0).random((600, 3))
    labels = (features[:, 0] > 0.3) & (features[:, 2] < 0.6)
    tree = decision_tree.fit_tree(features[:300], labels[:300])
    assert np.mean(decision_tree.predict(tree, features[300:]) == labels[300:]) > 0.97


def test_training_labels_determine_extracted_text(spark):
    heading_labelled_pages = [
        [(block, block.is_heading) for block, _ in page]
        for page in build_labelled_pages()
    ]
    pages_df = literal_table(spark, [(LAYOUTS["semantic"][0],)], "html string")
    assert (
        extract_main_text(pages_df, train_classifier(heading_labelled_pages))
        .first()
        .text
        == "Site\nNews"
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(literal_table(spark, [], "html string")).collect() == []


def test_page_main_text_query_matches_sample_articles(spark, data_dir):
    expected = []
    for page in read_table_rows(data_dir, "pages"):
        article = re.search("(?s)<article>(.*)</article>", page.pop("html"))[1]
        blocks = (
            re.sub("<.*?>", "", part) for part in re.split("</?(?:p|h1)>", article)
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in blocks))
        )
        expected.append({**page, "text": text, "n_chars": len(text)})
    assert_same_rows(queries.page_main_text(spark, data_dir), expected)
