"""Exact round-trip tests for WARC archives. All records and corrupt files are synthetic."""

import base64
import gzip
import hashlib
import json
import random
from pathlib import Path

import pytest

from jobtide.llm import queries, warc
from jobtide.operators.frames import literal_table
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import assert_same_rows, configured, collect_rows, read_table_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"


def record(record_id, block):
    header = (
        f"WARC/1.0\r\nWARC-Type: resource\r\nwarc-record-id: <urn:test:{record_id}>\r\n"
        f"X-Note: folded\r\n line\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


BLOCKS = [
    b"",
    record(9, b"a record in a record"),
    random.Random(1).randbytes(3_000_000),
    b"\r\n",
]
RECORDS = [record(record_id, block) for record_id, block in enumerate(BLOCKS)]


def run_normalise(spark, work_dir, content):
    (work_dir / "crawl 1%.warc.gz").write_bytes(content)
    path = str(work_dir / "crawl 1%.warc.gz")
    paths_df = literal_table(spark, [(path,), (path,), (None,)], "path string")
    return warc.normalise(paths_df, str(work_dir / "out"))


def expected_listing(pages, min_revisit_bytes=0):
    payloads = [(page["page_id"], (page["html"] or "").encode()) for page in pages]
    for page_id, payload in payloads:
        matching_ids = [
            other_id
            for other_id, other in payloads
            if other == payload and other_id is not None
        ]
        canonical_id = (
            max(matching_ids, default=None)
            if len(payload) >= min_revisit_bytes
            else page_id
        )
        yield {
            "page_id": page_id,
            "payload_bytes": len(payload),
            "payload_digest": base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            "record_type": "response" if page_id == canonical_id else "revisit",
            "refers_to": None if page_id == canonical_id else canonical_id,
        }


@pytest.mark.parametrize("cut", [0, 100])
def test_normalise_writes_one_indexed_gzip_member_per_record(spark, tmp_path, cut):
    stream = b"".join(RECORDS)
    compressed = gzip.compress(stream[:cut]) + gzip.compress(stream[cut:])
    archives_df = run_normalise(spark, tmp_path, compressed)
    (archive,) = archives_df.collect()
    path, index_path = (
        Path(archive[name].removeprefix("file:")) for name in ("path", "index")
    )
    content = path.read_bytes()
    entries = [json.loads(line) for line in index_path.read_text().splitlines()]
    members = [content[entry["offset"] :][: entry["length"]] for entry in entries]
    assert (archive.records, archive.damage) == (len(RECORDS), None)
    assert b"".join(members) == content
    assert [gzip.decompress(member) for member in members] == RECORDS

    index_df = warc.read_index(archives_df).filter("record_id = '<urn:test:1>'")
    (actual,) = warc.read_records(index_df).collect()
    assert (actual.payload, actual.fields["x-note"]) == (BLOCKS[1], "folded line")


@pytest.mark.parametrize(
    ("content", "whole_records"),
    [
        (gzip.compress(b"".join(RECORDS))[:2_000_000], 2),
        (gzip.compress(RECORDS[0] + RECORDS[1][:-20]), 1),
        (gzip.compress(RECORDS[0] + b"WARC/1.0\r\nContent-Length: many\r\n\r\n"), 1),
        (gzip.compress(RECORDS[0] + b"something else"), 1),
        (b"not compressed", 0),
    ],
    ids=["cut stream", "cut record", "bad length", "no header", "not gzip"],
)
def test_normalise_recovers_complete_records_and_reports_corruption(
    spark, tmp_path, content, whole_records
):
    archives_df = run_normalise(spark, tmp_path, content)
    assert archives_df.first().damage
    payloads = [
        row.payload for row in warc.read_records(warc.read_index(archives_df)).collect()
    ]
    assert payloads == BLOCKS[:whole_records]


@pytest.mark.parametrize("min_revisit_bytes", [0, 4])
def test_edge_case_pages_round_trip(spark, tmp_path, min_revisit_bytes):
    html_texts = [
        *EDGE_CASE_TEXTS,
        "one",
        "\r\n\r\nWARC/1.1\r\n",
        generate_text(400_000, 1),
    ]
    html_texts += ["a popular page"] * 30
    urls = [None, "", "https://a.example/é \r\nWARC-Type: revisit"]
    rows = [(n - 5, urls[n % 3], html) for n, html in enumerate(html_texts)]
    pages_df = literal_table(
        spark, [*rows, rows[-1], rows[-2], (None, None, "a popular page")], PAGES_SCHEMA
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        archives_df = warc.write_archives(
            with_conflicting_columns(pages_df),
            f"file:{tmp_path}/raw",
            min_revisit_bytes=min_revisit_bytes,
            archive_bytes=3_000,
        )
        records_df = warc.read_records(
            warc.read_index(warc.normalise(archives_df, f"{tmp_path}/out"))
        )
        listing = collect_rows(warc.list_pages(records_df))
    assert archives_df.count() > 4
    assert {row.payload.decode() for row in records_df.collect()} == {
        html or "" for html in html_texts
    }
    assert_same_rows(
        listing, expected_listing(collect_rows(pages_df), min_revisit_bytes)
    )


def test_archive_round_trip_handles_empty_table(spark, tmp_path):
    literal_table(spark, [], PAGES_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert queries.archive_round_trip(spark, str(tmp_path)).collect() == []


def test_archive_round_trip_matches_expected_listing(spark, data_dir):
    expected = expected_listing(read_table_rows(data_dir, "pages"))
    assert_same_rows(queries.archive_round_trip(spark, data_dir), expected)
