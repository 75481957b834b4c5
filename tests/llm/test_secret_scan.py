"""Test the indexed secret scan against a brute-force regex scan. All credentials are fake."""

import hashlib
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from jobtide.llm import queries
from jobtide.llm.secret_scan import RULES, Rule, find_secrets, redact_secrets
from jobtide.llm.trigrams import MATCH_ALL, TrigramIndex, build_query
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    get_final_plan,
    collect_rows,
    read_table_rows,
)

FAKE_SECRETS = {
    "assign": '😀 Api_Key\' :  "not/a/real+key=="',
    "access": "AKIA" + "MADEUP" * 3,
    "hex": "0123456789abcdef",
    "github": "ghp_" + "x" * 36,
    "slack": "xoxb-" + "made-up-" * 2,
    "stripe": "sk_live_" + "x" * 24,
    "google": "AIza" + "x" * 35,
    "jwt": ".".join(["eyJ" + "x" * 10] * 3),
    "bearer": "Authorization: BEARER " + "x" * 20,
    "url_password": "postgres://nobody:madeup@db.example/test",
    "private_key": "\nmade-up\n".join(
        f"-----{marker} PRIVATE KEY-----" for marker in ("BEGIN", "END")
    ),
}
NEAR_MISSES = [
    "token=elevenchars AKIA0123456789ABC 0123456789abcde",
    "paſſword=nothingtoseehere to\u212aen=nothingtoseehere token\t=nothingtoseehere",
    "token=secret: hiddenbytheshortmatch",
]

REGEX_ATOMS = st.sampled_from(
    ["a", "B", "ab", "abc", "é", "[ab]", "[^a]", ".", r"\b", "(?=a)", "(?i:b)"]
)
REGEX_PATTERNS = st.recursive(
    REGEX_ATOMS,
    lambda inner: st.lists(inner, min_size=2, max_size=4).map("".join)
    | st.builds("({}|{})".format, inner, inner)
    | st.builds(
        "(?:{}){}".format, inner, st.sampled_from("? * + {2} {0,2} {4,}?".split())
    ),
    max_leaves=8,
)


def brute_force_scan(text, rules=RULES, whole=()):
    groups = [0 if rule.kind in whole else rule.group for rule in rules]
    spans = [
        {"kind": rule.kind, "start": match.start(group), "end": match.end(group)}
        for rule, group in zip(rules, groups)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return sorted(spans, key=lambda span: span["start"])


def find_candidates(pattern, texts):
    query = build_query(pattern)
    return (
        TrigramIndex(pa.array(texts, pa.string()), query.trigrams())
        .search(query)
        .tolist()
    )


@settings(deadline=None, max_examples=500, database=None)
@given(
    REGEX_PATTERNS,
    st.lists(st.lists(st.sampled_from(["a", "B", "abc", "é", " "]), max_size=7)),
)
def test_trigram_index_has_no_false_negatives(pattern, fragment_lists):
    texts = ["".join(fragments) for fragments in fragment_lists]
    matching_rows = {
        row for row, text in enumerate(texts) if re.search(pattern, text, re.ASCII)
    }
    assert matching_rows <= set(find_candidates(pattern, texts))


def test_trigram_index_prunes_non_matching_texts():
    texts = ["APIKEY", "api_key", "api key", "tok", "en", "a token", "key"]
    assert find_candidates(RULES[0].pattern, texts) == [0, 1, 5]
    assert [rule.kind for rule in RULES if build_query(rule.pattern) == MATCH_ALL] == [
        "hex"
    ]


def test_scan_matches_brute_force_on_edge_cases(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *NEAR_MISSES,
        *FAKE_SECRETS.values(),
        f"{generate_text(300_000, 1)} token={'a1' * 10}",
    ]
    df = with_conflicting_columns(
        create_documents_df(spark, [*enumerate(texts), *[(None, texts[-2])] * 2])
    )
    result_rows = collect_rows(find_secrets(df.withColumn("secrets", F.lit(0))))
    kinds_by_text = {
        row["text"]: [span["kind"] for span in row["secrets"]] for row in result_rows
    }
    assert len(result_rows) == len(texts) + 2
    assert all(row["secrets"] == brute_force_scan(row["text"]) for row in result_rows)
    assert all(kinds_by_text[text] == [kind] for kind, text in FAKE_SECRETS.items())
    assert not any(kinds_by_text[text] for text in [*EDGE_CASE_TEXTS, *NEAR_MISSES])
    assert kinds_by_text[texts[-1]] == ["assign", "hex"]


def test_supports_custom_rules(spark):
    result_df = find_secrets(
        create_documents_df(spark, [(1, "x 비밀-12")]),
        [Rule("pin", r"비밀-(\d+)", group=1)],
    )
    assert [tuple(span) for span in result_df.first().secrets] == [("pin", 5, 7)]


def test_redacts_overlapping_secrets_and_preserves_other_data(spark):
    texts = [
        None,
        "clean",
        f"é token=Z{FAKE_SECRETS['hex']}Z, {FAKE_SECRETS['hex']}",
        f"{FAKE_SECRETS['hex']}!",
    ]
    df = with_conflicting_columns(
        create_documents_df(spark, enumerate(texts))
    ).withColumn("size", F.lit(-1))
    redacted_df = redact_secrets(df, placeholder="#", length_column="size")
    assert redacted_df.columns == df.columns
    assert [
        (row.text, row.size) for row in redacted_df.orderBy("doc_id").collect()
    ] == [
        (None, -1),
        ("clean", -1),
        ("é token=#, #", 12),
        ("#!", 2),
    ]


@pytest.mark.parametrize("operator", [find_secrets, redact_secrets])
def test_scan_uses_single_udf_pass_without_shuffle(spark, small_data_dir, operator):
    plan = get_final_plan(
        operator(queries.read_table(spark, small_data_dir, "documents"))
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    assert operator(create_documents_df(spark, [])).collect() == []


def test_secret_spans_query_includes_key_name_in_assignment_span(spark, tmp_path):
    texts = [
        f"😀 Token = '{FAKE_SECRETS['hex']}'",
        "password=elevenchars",
        FAKE_SECRETS["bearer"],
        None,
    ]
    create_documents_df(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result_rows = queries.secret_spans(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [row.spans for row in result_rows] == [
        "assign:2:27,hex:11:27",
        "",
        "bearer:22:42",
        "",
    ]
    assert [row[1:4] for row in result_rows] == [(1, 0, 1), *[(0, 0, 0)] * 3]
    assert [row.base_sha256 for row in result_rows] == [
        hashlib.sha256(base_spans).hexdigest()
        for base_spans in (b"assign:2:27,hex:11:27", b"", b"", b"")
    ]


def test_secret_spans_query_matches_brute_force(spark, data_dir):
    def format_spans(spans):
        return ",".join("{kind}:{start}:{end}".format(**span) for span in spans)

    base_rules = [*RULES[:2], Rule("hex", "[0-9a-f]+", min_length=16)]
    expected = []
    for row in read_table_rows(data_dir, "documents"):
        base_spans = brute_force_scan(row["text"], base_rules, whole=["assign"])
        kinds = [span["kind"] for span in base_spans]
        expected.append(
            {
                "doc_id": row["doc_id"],
                **{
                    f"n_{kind}": kinds.count(kind)
                    for kind in ("assign", "access", "hex")
                },
                "base_sha256": hashlib.sha256(
                    format_spans(base_spans).encode()
                ).hexdigest(),
                "spans": format_spans(brute_force_scan(row["text"], whole=["assign"])),
            }
        )
    assert any(row["n_assign"] for row in expected)
    assert_same_rows(queries.secret_spans(spark, data_dir), expected)
