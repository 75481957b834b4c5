"""Test suffix arrays and substring deduplication against brute-force sliding-window counts."""

import hashlib
import random
import re
from collections import Counter
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jobtide.llm import queries
from jobtide.llm.anchors import find_excerpts
from jobtide.llm.repeated_text import PartitionConfig, remove_repeats
from jobtide.llm.suffix_arrays import build_lcp_array, find_windows, build_suffix_array
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    make_near_duplicate,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, configured, read_table_rows

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"\0", b"\xff", b"a", b"abab", b"\0" * 9]), max_size=60
).map(b"".join)


def sliding_windows(data, length):
    return [data[offset : offset + length] for offset in range(len(data) - length + 1)]


def brute_force_repeated_text(rows, length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        window for _, data in texts for window in sliding_windows(data, length)
    )
    for doc_id, data in texts:
        removal_mask = bytearray(len(data))
        for offset, window in enumerate(sliding_windows(data, length)):
            if counts[window] > 1:
                removal_mask[offset : offset + length] = b"\1" * length
        yield {
            "doc_id": doc_id,
            "n_bytes": len(data),
            "spans": [
                {"start": m.start(), "end": m.end()}
                for m in re.finditer(b"\1+", removal_mask)
            ],
            "kept": bytes(
                byte for byte, is_removed in zip(data, removal_mask) if not is_removed
            ),
        }


@settings(deadline=None, max_examples=300, database=None)
@given(REPETITIVE_BYTES | st.binary(), st.integers(1, 40))
def test_suffix_and_lcp_arrays_match_brute_force(text, max_lcp):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda offset: text[offset:]
    )
    pairs = pairwise([b"", *(text[offset:] for offset in suffix_array)])
    expected = [min(len(commonprefix(pair)), max_lcp) for pair in pairs]
    assert build_lcp_array(data, suffix_array, max_lcp).tolist() == expected


@settings(deadline=None, max_examples=200, database=None)
@given(
    st.lists(REPETITIVE_BYTES, min_size=1, max_size=6),
    st.integers(1, 20),
    st.integers(1, 300),
)
def test_finds_all_repeated_windows_across_shards(texts, length, shard_bytes):
    texts = [text.ljust(length) for text in texts]
    data = b"".join(texts)
    sizes = np.array([len(text) for text in texts])
    result = find_windows(np.frombuffer(data, np.uint8), sizes, length, shard_bytes)
    counts = Counter(
        window for text in texts for window in sliding_windows(text, length)
    )
    assert [data[offset : offset + length] for offset in result.distinct] == list(
        counts
    )
    repeated_counts = Counter(
        data[offset : offset + length] for offset in result.repeated
    )
    assert repeated_counts == {
        window: count for window, count in counts.items() if count > 1
    }


@pytest.mark.parametrize("anchor_size", [1, 7, 20])
def test_identical_windows_share_anchor_and_excerpts_cover_each_window_once(
    anchor_size,
):
    long_text = generate_text(15_000, 1).encode()
    texts = [
        b"",
        b"short",
        long_text,
        b"",
        b"a" * 70_000,
        long_text[3:],
        b"x" * 20,
        b"y" * 19,
    ]
    anchor_by_window, covered_positions = {}, []
    for excerpts in find_excerpts(pa.array([b"cut", *texts])[1:], 20, anchor_size):
        assert excerpts.sizes.max() < 60
        for anchor, row, start, size, _ in zip(
            *(column.tolist() for column in excerpts)
        ):
            for offset, window in enumerate(
                sliding_windows(texts[row][start : start + size], 20), start
            ):
                assert anchor_by_window.setdefault(window, anchor) == anchor
                covered_positions.append((row, offset))
    assert covered_positions == [
        (row, offset)
        for row, text in enumerate(texts)
        for offset in range(len(text) - 19)
    ]


@pytest.mark.parametrize(
    ("length", "layout"),
    [
        (200, PartitionConfig()),
        (200, PartitionConfig(40_000, 5_000, 4)),
        (11, PartitionConfig(9_000, 900, 3)),
    ],
)
def test_removes_exactly_the_repeated_bytes(spark, length, layout):
    passage = generate_text(90, 1)
    line = generate_text(25, 2)
    long_text = generate_text(20_000, 3)
    digits = "".join(random.Random(4).choices("0123456789", k=2 * length))
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(
            f"{generate_text(n, n + 10)} {passage} {generate_text(n, n + 50)}"
            for n in range(25)
        ),
        *(
            f"{generate_text(30, n % 14 + 100)} {line} {generate_text(30, n + 200)}"
            for n in range(25)
        ),
        *(make_near_duplicate(passage, 2, n) for n in range(5)),
        *[f"A{digits[:length]}B", f"C{digits[:length]}D"],
        *[f"A{digits[length + 1 :]}B", f"C{digits[length + 1 :]}D"],
        *[
            "z" * length,
            "y" * (length + 1),
            "\0" * 3_000,
            "é" * 150 + "è",
            "é" * 150 + "ê",
        ],
        f"{long_text} {long_text[70_000:70_300]}",
    ]
    rows = [
        *enumerate(texts),
        *[(900, generate_text(60, 5))] * 2,
        (900, passage),
        (None, passage),
    ]
    df = with_conflicting_columns(create_documents_df(spark, rows))
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_rows(
            remove_repeats(df, length, layout), brute_force_repeated_text(rows, length)
        )


def test_removes_very_long_duplicates_in_linear_time(spark):
    text = random.Random(1).randbytes(2_500_000).hex()
    result_df = remove_repeats(
        create_documents_df(spark, [(1, f"<{text}>"), (2, f"[{text}]")])
    )
    assert sorted(row.kept for row in result_df.collect()) == [b"<>", b"[]"]


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, generate_text(99, 1))]])
def test_handles_input_without_repeats(spark, rows):
    assert_same_rows(
        remove_repeats(create_documents_df(spark, rows)),
        brute_force_repeated_text(rows, 200),
    )


def test_repeated_passages_query_matches_brute_force(spark, data_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(data_dir, "documents")
    ]
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_bytes": row["n_bytes"],
            "n_removed": row["n_bytes"] - len(row["kept"]),
            "n_spans": len(row["spans"]),
            "kept_sha256": hashlib.sha256(row["kept"]).hexdigest(),
        }
        for row in brute_force_repeated_text(rows, 200)
    ]
    assert_same_rows(queries.repeated_passages(spark, data_dir), expected)
