"""Test the crawl jobs against a row-by-row reference implementation using Python's HTML parser."""

import csv
from pathlib import Path

import pytest

from jobtide.plans import crawl, market_sql, quality, streams
from jobtide.sources import csv_exports
from jobtide.sources.csv_exports import read_export
from jobtide.sources.schemas import CSV_HEADER, POSTING_COLUMNS
from jobtide.sources.store import Store
from tests import brute_force as plain
from tests.support import (
    assert_same_rows,
    configured,
    query_duckdb,
    collect_rows,
    read_table_rows,
    write_tables,
)

EXPECTED = {
    crawl.link_harvest: plain.links,
    crawl.listing_extract: lambda folder: plain.listings(folder).values(),
    crawl.listing_classify: lambda folder: plain.listings(folder).values(),
    crawl.page_content_text: lambda folder: plain.details(folder).values(),
    crawl.detail_field_extract: lambda folder: plain.details(folder).values(),
    crawl.detail_skill_tags: lambda folder: plain.details(folder).values(),
    crawl.detail_city_classify: lambda folder: plain.details(folder).values(),
    crawl.employment_classify: lambda folder: [
        p for p in plain.postings(folder) if p["basis"]
    ],
    crawl.crawl_resume_worklist: plain.worklist,
    crawl.crawl_to_csv: plain.postings,
    streams.stream_posting_assembly: plain.postings,
}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job_matches_brute_force(spark, any_dir, job):
    result = job(spark, any_dir)
    assert_same_rows(
        result, plain.select_columns(EXPECTED[job](any_dir), result.columns)
    )


def test_crawl_log_matches_brute_force(spark, any_dir):
    crawl_log_df = crawl.crawl_log_record(spark, any_dir)
    assert_same_rows(crawl_log_df.drop("note"), plain.summarize_crawl_runs(any_dir))
    assert all(
        (row["note"] is None) == (row["status"] == "success")
        for row in collect_rows(crawl_log_df)
    )


def test_skill_substring_hits_match_brute_force(spark, any_dir):
    def contains_whole_word(text, keyword):
        padded = f" {text} "
        offsets = (i for i in range(len(padded)) if padded.startswith(keyword, i))
        boundary_chars = (padded[i - 1] + padded[i + len(keyword)] for i in offsets)
        return any(
            not any(c.isascii() and c.isalpha() for c in pair)
            for pair in boundary_chars
        )

    texts = [page["content_text"] for page in plain.details(any_dir).values()]
    expected = plain.select_columns(
        read_table_rows(any_dir, "skill_keyword"), ["keyword_id", "keyword"]
    )
    for row in expected:
        whole_word_flags = [
            contains_whole_word(text, row["keyword"])
            for text in texts
            if row["keyword"] in text
        ]
        row["substring_pages"] = len(whole_word_flags)
        row["whole_word_pages"], row["inflated_pages"] = whole_word_flags.count(
            True
        ), whole_word_flags.count(False)
    assert_same_rows(quality.skill_substring_hits(spark, any_dir), expected)


def test_each_run_writes_export_and_summary_or_error(spark, odd_dir, tmp_path):
    postings = collect_rows(crawl.crawl_to_csv(spark, odd_dir, tmp_path / "out"))
    store = Store(spark, tmp_path / "out")
    (csv_dir,) = store.paths("csv")

    assert_same_rows(read_export(spark, csv_dir), postings)
    files = list(Path(csv_dir).glob("*/*.csv"))
    run_ids = {row["run_id"] for row in postings}
    assert sorted(file.parent.name for file in files) == sorted(
        f"run_id={run_id}" for run_id in run_ids
    )
    header = ",".join(CSV_HEADER.values()).encode("utf-8-sig")
    assert all(file.read_bytes().startswith(header) for file in files)
    assert [row["run_id"] for row in collect_rows(store.read("run_errors"))] == [5]

    feed = plain.build_crawl_feed(odd_dir)
    assert_same_rows(store.read("posting_feed"), feed)
    feed_dir = write_tables(tmp_path / "feed", posting_feed=feed)
    assert_same_rows(
        store.read("run_summary"), query_duckdb(feed_dir, market_sql.CRAWL_RUN_SUMMARY)
    )


def test_export_part_files_preserve_listing_order(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_exports, "ROWS_PER_FILE", 7)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        crawl.crawl_to_csv(spark, odd_dir, tmp_path)
    feed = plain.build_crawl_feed(odd_dir)
    for run_id in {row["run_id"] for row in feed}:
        urls_per_file = []
        partition_dir = Path(*Store(spark, tmp_path).paths("csv"), f"run_id={run_id}")
        for file in sorted(partition_dir.glob("*.csv")):
            with file.open(encoding="utf-8-sig", newline="") as csv_file:
                urls_per_file.append(
                    [record[-1] for record in csv.reader(csv_file)][1:]
                )
        urls = [row["url"] for row in feed if row["run_id"] == run_id]
        assert urls_per_file == [
            urls[start : start + 7] for start in range(0, len(urls), 7)
        ]


def test_assembles_posting_from_list_and_detail_pages(spark, data_dir, tmp_path):
    # Synthetic list and detail pages.
    list_html = (
        '<a href="/archives/1">더 보기</a><a href="/archives/1">별뫼전자 ｜ Product Analyst</a>'
        '<a href="/archives/1#comment-2">별뫼전자｜Intern</a>'
    )
    detail_html = (
        '<aside>Hadoop</aside><div class="entry-content"><p>Excellent MySQL, R언어</p>'
        "<p>고용형태：</p><p>정규직 전환형</p><p>주소: 판교 또는 서울</p>"
        "<p>급여: 협의</p><p>연봉: 5,000만 원</p></div>"
    )
    url = "https://board.example/archives/1"
    input_dir = write_tables(
        tmp_path,
        list_page=[{"fetch_id": 1, "html": list_html}],
        detail_page=[{"fetch_id": 2, "url": url, "html": detail_html}],
        label_rule=read_table_rows(data_dir, "label_rule"),
        skill_keyword=read_table_rows(data_dir, "skill_keyword"),
    )
    base_row = dict.fromkeys(POSTING_COLUMNS) | {
        "run_id": 1,
        "company": "별뫼전자",
        "skill_count": 0,
    }
    fetched = {
        "url": url,
        "position_name": "Product Analyst",
        "employment_type": "신입",
        "location_detail": "판교 또는 서울",
        "city": "서울",
        "salary": "5,000만 원",
        "skills": "SQL, R, Excel, MySQL",
        "skill_count": 4,
        "company_size": "대기업",
        "position_category": "데이터분석가",
    }
    unfetched = {"url": f"{url}#comment-2", "position_name": "Intern"}
    assert_same_rows(
        crawl.crawl_to_csv(spark, input_dir), [base_row | fetched, base_row | unfetched]
    )
    assert [
        row.url for row in crawl.listing_extract(spark, input_dir, True).collect()
    ] == [url]
    assert (
        crawl.detail_skill_tags(spark, input_dir, whole_word=True).first().skills
        == "R, MySQL"
    )
