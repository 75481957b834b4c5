"""Test column expressions on synthetic and deliberately malformed text."""

import html
import random
import unicodedata
from html.entities import html5
from urllib.parse import urljoin

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from jobtide.crawl.details import CONTENT_CLASSES
from jobtide.functions import markup, text, urls
from jobtide.functions.entities import decode_entities
from jobtide.functions.fields import extract_labelled_value
from jobtide.functions.keywords import (
    Rule,
    KeywordClassifier,
    SkillDictionary,
    SkillKeyword,
)
from jobtide.functions.numbers import percent, ratio
from tests import brute_force as plain
from tests.odd_tables import NBSP, WIDE_SPACE
from tests.support import evaluate, get_final_plan


def assert_evaluates_to(spark, expression, expected):
    assert dict(zip(expected, evaluate(spark, expression, list(expected)))) == expected


def generate_random_strings(tokens, count, token_limit):
    rng = random.Random(1)
    return [
        "".join(rng.choices(tokens, k=rng.randrange(token_limit))) for _ in range(count)
    ]


def content(page):
    return markup.extract_content(page, CONTENT_CLASSES)


def test_clean_trims_only_unicode_whitespace(spark):
    zero_width = "\N{ZERO WIDTH SPACE}"
    expected = {
        f"{WIDE_SPACE}a {NBSP}b\t\n": f"a {NBSP}b",
        NBSP: None,
        "": None,
        None: None,
    }
    assert_evaluates_to(spark, text.clean, expected | {zero_width: zero_width})


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text("aAéÉèñÑöİΣσςάЁё ß-가각…" + NBSP), min_size=30))
def test_fold_normalizes_only_case_and_accents(spark, names):
    def reference_fold(name):
        decomposed = unicodedata.normalize("NFD", name.casefold())
        return unicodedata.normalize(
            "NFC", "".join(c for c in decomposed if not unicodedata.combining(c))
        )

    assert evaluate(spark, text.fold, names) == [reference_fold(name) for name in names]


def test_fold_ignores_strokes_and_expands_ligatures(spark):
    expected = {
        "Łódź": "lodz",
        "Ørsted": "orsted",
        "Straße": "strasse",
        "ẞ Đ ǿ ﬁ": "ss d o fi",
    }
    assert_evaluates_to(spark, text.fold, expected)


def test_skills_split_on_comma_space_and_deduplicate_to_first_spelling(spark):
    expected = {
        "SQL,R,  Pythön , , python, sql,r": ["SQL,R", "Pythön"],
        ", ": [],
        None: [],
    }
    assert_evaluates_to(
        spark,
        lambda skills: text.deduplicate_spellings(text.split_skills(skills)),
        expected,
    )


def test_percent_and_ratio_round_half_away_from_zero(spark):
    odd = F.col("id") * 2 + 1
    checks_df = spark.range(20_000).select(
        (percent(odd * 7, F.lit(14_000)) == (F.col("id") + 1) / 10).alias("share"),
        (ratio(-odd, F.lit(200), 2) == -(F.col("id") + 1) / 100).alias("mean"),
        percent(odd, F.lit(0)).isNull().alias("undefined"),
    )
    assert checks_df.filter("share AND mean AND undefined").count() == 20_000


def test_resolve_link_matches_urljoin(spark):
    paths = [
        path + last_segment
        for path in generate_random_strings(["a/", "../", "./", "b.c/"], 150, 5)
        for last_segment in ("", "..", "x")
    ]
    hrefs = [
        f"{prefix}{path}{suffix}"
        for path in paths
        if path
        for prefix in ("", "/")
        for suffix in ("", "?q=/../#f")
    ]
    page = F.lit("https://board.example:81/deep/list?page=2")
    expected = {href: urljoin("https://board.example:81/", href) for href in hrefs} | {
        "//other.example/a/../b": "https://other.example/b",
        "?id=/archives/1": "https://board.example:81?id=/archives/1",
        "httpish/../a": "httpish/../a",
        "javascript:go('/archives/1')": "javascript:go('/archives/1')",
        "ftp://files.example/./a": "ftp://files.example/a",
    }
    assert_evaluates_to(spark, lambda href: urls.resolve_link(href, page), expected)


def test_decode_entities_matches_html_unescape(spark):
    code_points = [
        0,
        9,
        13,
        38,
        0x80,
        0x81,
        0x9F,
        0xD800,
        0xFEFF,
        0xFF5C,
        0x1F642,
        0x110000,
        10**30,
    ]
    samples = [
        *(f"a&{name}z" for name in html5),
        *(f"&#{n};&#000{n} &#x{n:x};&#X{n:X}" for n in code_points),
        *generate_random_strings(
            ["&", "&", "amp", "not", "in", ";", "#", "x", "65 ", "lt", " ", "한"],
            1000,
            8,
        ),
    ]
    assert_evaluates_to(
        spark, decode_entities, {sample: html.unescape(sample) for sample in samples}
    )


def test_query_parameters_are_not_decoded_as_entities(spark):
    assert_evaluates_to(
        spark,
        markup.anchor_href,
        {"<a href='?a&copy=1&amp;b&notes'>": "?a&copy=1&b&notes"},
    )


def test_content_of_malformed_html_matches_stdlib_parser(spark):
    tokens = [
        *(
            "<div>",
            "</div>",
            "</DIV >",
            "<p>",
            "</p>",
            "<br/>",
            "<div/>",
            "<divx>",
            "<b id='>'>",
        ),
        *(
            '<div class="x entry-content">',
            "<P CLASS=post-content>",
            "<div class='post-content'/>",
        ),
        *(
            "<i data-class=post-content>",
            "<i title=' class=post-content'>",
            "<!-- </div> -->",
        ),
        *(
            "<script>'<div class=post-content>'</script>",
            "<STYLE>a>b{}</style>",
            "<!DOCTYPE html>",
        ),
        *("글 ", " ", "\r\n", "1 < 2 ", "&lt;div&gt;", "it's ", '"'),
    ]
    assert_evaluates_to(
        spark,
        content,
        {
            page: plain.content(page)
            for page in generate_random_strings(tokens, 3000, 16)
        },
    )


def test_extract_content_handles_truncated_and_void_elements(spark):
    expected = {
        "<div class=post-content>a<p>b</p><a href='x": "a\nb",
        "<div class=post-content>a<!-- never closed <p>b": "a",
        "<div class=post-content>a<script>never closed</div>b": "a",
        "<img class=post-content>after": "",
        "a<!-->b<p>c</p><!--->d": "a\nb\nc\nd",
    }
    assert_evaluates_to(spark, lambda page: content(page).content_text, expected)


@pytest.mark.parametrize(
    "filler", ["<div>가</div>", "< ", "&amp;", "<!--x-->", "<a b='c' d>"]
)
def test_large_pages_are_not_truncated(spark, filler):
    page = f"{filler * 50_000}<div class=entry-content>{filler * 50_000}<p>끝</div>뒤"
    (result,) = evaluate(spark, content, [page])
    assert result["has_container"] and result["content_text"].endswith("끝")


def test_unclosed_anchor_ends_at_next_anchor(spark):
    def extract_titles(page):
        return F.transform(
            markup.anchors(page), lambda anchor: markup.extract_anchor_title(anchor)
        )

    assert_evaluates_to(
        spark,
        extract_titles,
        {"<a href=1> one <b> more <a href=2>two<!-- </a> --> ": ["onemore", "two"]},
    )


def test_extracts_labelled_values(spark):
    expected = {
        "급여: 세글자": None,
        "급여: 네 글자 \r\n다음": "네 글자",
        f"기본급여{NBSP}：\n\n{WIDE_SPACE}다음 줄의 값": "다음 줄의 값",
        "연봉: 둘째 이름\n급여: 첫째 이름": "첫째 이름",
        "급여: 협의\n급여: 두 번째 등장\n연봉: 다음 이름": "다음 이름",
        "급여 안내\n급여: 콜론 있는 것": "콜론 있는 것",
        "급여: " + "🙂" * 121: "🙂" * 120,
    }
    assert_evaluates_to(
        spark, lambda page: extract_labelled_value(page, ["급여", "연봉"]), expected
    )


def test_rule_order_takes_precedence_over_match_position(spark):
    classifier = KeywordClassifier(
        [Rule(2, "city", "second", "Pm ", True), Rule(1, "city", "first", "A.", False)]
    )
    expected = {
        "PM A.": "first",
        "pm a.": "second",
        "pm": "기타",
        "Ab": "기타",
        None: "기타",
    }
    assert_evaluates_to(
        spark, lambda location: classifier.label("city", location), expected
    )
    assert_evaluates_to(
        spark,
        lambda location: classifier.matching_ids("city", location),
        {"PM A.": [1, 2], None: []},
    )
    assert_evaluates_to(
        spark, lambda title: classifier.label("employment", title), {"PM A.": None}
    )


def test_skills_are_deduplicated_in_dictionary_order(spark):
    aliases = [("SQL", "SQL"), ("R언어", "R"), ("MySQL", "MySQL"), ("에스큐엘", "SQL")]
    dictionary = SkillDictionary(
        SkillKeyword(n, *entry, None) for n, entry in enumerate(aliases)
    )
    expected = {"MySQL 에스큐엘 R언어": ["SQL", "R", "MySQL"], "sql": []}
    assert_evaluates_to(spark, dictionary.skills_in, expected)


def test_large_rule_set_is_single_literal_in_query_plan(spark):
    classifier = KeywordClassifier(
        Rule(n, "city", f"label {n}", f"<K{n}>", n % 2 == 0) for n in range(20_000)
    )
    expected = {
        "<k19998><K19999>": "label 19998",
        "<K19999><K7>": "label 7",
        "<k7>": "기타",
    }
    assert_evaluates_to(
        spark, lambda location: classifier.label("city", location), expected
    )
    label = classifier.label("city", F.col("id").cast("string"))
    plan = get_final_plan(spark.range(1).select(label.alias("label")))
    assert plan.count("Contains") == 1 and "from_json" not in plan
