"""Tests for marts, reports, skill sets and estimates that go beyond the reference SQL checks."""

import json
import os
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path

import pytest

from jobtide import domain
from jobtide.analytics.marts import MARTS, create_database_session
from jobtide.analytics.running_summary import RunningSummary
from jobtide.plans import load, market, marts, marts_sql, quality, skills
from jobtide.plans.shared_sql import STORED_SKILLS, trim_sql
from jobtide.sources.store import ResumeError, Store
from jobtide.sources.tables import STORED_TABLES, read_tables
from tests.brute_force import percent
from tests.support import (
    assert_same_rows,
    configured,
    query_duckdb,
    collect_rows,
    stopping_at_commit,
    read_table_rows,
    write_file,
    write_tables,
)


def get_sort_index(values, value):
    return values.index(value) if value in values else len(values)


SORT_KEYS = {
    marts.mart_skill_demand: lambda row: -row.posting_count,
    marts.mart_job_summary: lambda row: -row.posting_count,
    marts.mart_skill_by_position: lambda row: (
        get_sort_index(domain.POSITION_CATEGORIES, row.position_category),
        row.position_category,
        -row.posting_count,
    ),
    marts.mart_entry_level_postings: lambda row: -row.crawled_at.timestamp(),
    marts.mart_company_hiring_volume: lambda row: -row.total_postings,
    marts.top_ten_skills: lambda row: (-row.posting_count, row.skill_name),
    marts.size_skill_demand: lambda row: (
        get_sort_index(domain.COMPANY_SIZES, row.company_size),
        -row.cnt,
    ),
    marts.employment_distribution: lambda row: -row.posting_count,
    marts.city_postings_avg_skills: lambda row: -row.posting_count,
}


@pytest.mark.parametrize("query", SORT_KEYS, ids=lambda query: query.__name__)
def test_results_are_sorted(spark, odd_dir, query):
    keys = [SORT_KEYS[query](row) for row in query(spark, odd_dir).collect()]
    assert keys == sorted(keys)


def test_skill_demand_counts_distinct_postings_across_full_id_range(spark, tmp_path):
    boundary_ids = {
        sign * 2**bit + offset
        for sign in (1, -1)
        for bit in range(63)
        for offset in (-1, 0, 1)
    }
    ids = [*boundary_ids, -(2**63), 2**63 - 1]
    ids_by_skill = {
        "SQL": [*ids, *ids, None],
        "sql": range(-9000, 9000),
        "": [None],
        None: [1, 1, 2],
    }
    rows = [
        {"skill_name": name, "posting_id": n}
        for name in ids_by_skill
        for n in ids_by_skill[name]
    ]
    input_dir = write_tables(
        tmp_path, job_skill=rows, job_posting=[{"id": 1}, {"id": 1}]
    )

    demand = collect_rows(marts.mart_skill_demand(spark, input_dir))
    counts = {row["skill_name"]: row["posting_count"] for row in demand}
    assert counts == {"SQL": len(ids), "sql": 18_000, "": 0, None: 2}
    assert_same_rows(demand, query_duckdb(input_dir, marts_sql.MART_SKILL_DEMAND))


def test_published_marts_reflect_appended_files(spark, odd_dir, tmp_path):
    def write_batch(batch_id):
        for name in STORED_TABLES:
            rows = read_table_rows(odd_dir, name)[batch_id::2]
            write_file(tmp_path / f"{name}.parquet" / f"{batch_id}.parquet", name, rows)

    write_batch(0)
    assert_same_rows(
        marts.mart_publish(spark, tmp_path), marts.mart_publish(spark, tmp_path)
    )
    write_batch(1)
    for name in MARTS:
        assert_same_rows(
            spark.sql(f"SELECT * FROM {name}"),
            query_duckdb(odd_dir, getattr(marts_sql, name.upper())),
        )


def test_published_marts_reflect_changes_from_other_sessions(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        company=[{"id": 1, "company_name": "Acme"}],
        job_posting=[{"id": 1, "url": "a"}, {"id": 2, "url": "b"}],
        delete_request=[{"request_id": 1, "posting_id": 2}],
        posting_feed=[{"row_id": n, "url": f"new {n}"} for n in range(3)],
    )

    def get_posting_counts():
        views = spark.table("mart_job_summary"), spark.newSession().table(
            "market.mart_job_summary"
        )
        return {view.first().posting_count for view in views}

    marts.mart_publish(spark, input_dir, database="market")
    load.cascade_purge(
        create_database_session(spark, "default"),
        input_dir,
        output_dir=f"file:{input_dir}/",
    )
    assert get_posting_counts() == {1}
    load.raw_layer_upsert(
        create_database_session(spark, "default"), input_dir, output_dir=input_dir
    )
    assert get_posting_counts() == {4}


def test_run_summary_drops_only_exact_duplicates_and_keeps_null_keys(spark, tmp_path):
    rows = [
        {"run_id": None, "row_id": None, "skills": "R"},
        {
            "run_id": None,
            "row_id": 1,
            "skills": "SQL, , AWS",
            "skill_count": 3,
            "salary": " ",
        },
        {"run_id": None, "row_id": 2, "city": "서울", "salary": "1"},
        {"run_id": None, "row_id": 2, "city": "서울", "salary": "2"},
        {"run_id": 7, "row_id": 2},
    ]
    summary_df = market.crawl_run_summary(
        spark, write_tables(tmp_path, posting_feed=rows * 2)
    )
    metrics = ("total", "with_salary", "salary_pct", "avg_skills")
    expected = [
        *(
            (None, "skills", rank, item, 1.0)
            for rank, item in enumerate(["R", "SQL", "AWS"], 1)
        ),
        (None, "city", 1, "서울", 2.0),
        *(
            (None, name, 1, None, value)
            for name, value in zip(metrics, (4.0, 2.0, 50.0, 0.75))
        ),
        *(
            (7, name, 1, None, value)
            for name, value in zip(metrics, (1.0, 0.0, 0.0, 0.0))
        ),
    ]
    assert_same_rows(
        summary_df, [dict(zip(summary_df.columns, row)) for row in expected]
    )


def test_sql_report_saves_builtin_and_extra_query_results(spark, odd_dir, tmp_path):
    extra_query = "SELECT city, max(skill_count) AS most FROM job_posting GROUP BY city"
    marts.sql_report(spark, odd_dir, tmp_path, {"most_skills": extra_query})
    store = Store(spark, tmp_path)
    assert len(store.names) == 6
    for name in store.names:
        assert_same_rows(
            store.read(name),
            query_duckdb(odd_dir, getattr(marts_sql, name.upper(), extra_query)),
        )


def test_dashboard_dataset_overwrites_previous_output(
    spark, small_data_dir, odd_dir, tmp_path
):
    market.dashboard_dataset(spark, small_data_dir, tmp_path)
    dashboard_df = market.dashboard_dataset(spark, odd_dir, tmp_path)
    (file,) = Path(*Store(spark, tmp_path).paths("dashboard_json")).glob("*.json")
    assert_same_rows(
        map(json.loads, file.read_text("utf-8").splitlines()), dashboard_df
    )


@pytest.mark.parametrize("after", [False, True])
def test_incremental_summary_replay_after_failure_is_idempotent(
    spark, odd_dir, tmp_path, after
):
    with stopping_at_commit(2, after, noting="summary_batches"):
        marts.job_summary_incremental(spark, odd_dir, tmp_path)
    summary_df = marts.job_summary_incremental(spark, odd_dir, tmp_path)
    assert_same_rows(
        summary_df, query_duckdb(odd_dir, marts_sql.JOB_SUMMARY_INCREMENTAL)
    )


def test_incremental_summary_processes_new_files_and_delete_requests(
    spark, odd_dir, tmp_path
):
    def ingest_batch(batch_id, *table_names):
        for name in table_names:
            rows = read_table_rows(odd_dir, name)[batch_id::2]
            write_file(tmp_path / f"{name}.parquet" / f"{batch_id}.parquet", name, rows)
        return marts.job_summary_incremental(spark, tmp_path, tmp_path / "out")

    ingest_batch(0, "job_posting", "company", "crawl_log", "delete_request")
    summary_df = ingest_batch(
        1, "job_posting", "company", "crawl_log", "delete_request"
    )
    expected = query_duckdb(odd_dir, marts_sql.JOB_SUMMARY_INCREMENTAL)
    assert_same_rows(summary_df, expected)

    # Zero out the processed files, preserving size and mtime, to verify that they aren't reread.
    for file in (tmp_path / "job_posting.parquet").iterdir():
        file_stat = file.stat()
        file.write_bytes(bytes(file_stat.st_size))
        os.utime(file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))
    new_row = {
        "id": 10**9,
        "company_id": 10**9,
        "crawl_log_id": 10**9,
        "company_name": "New",
    }
    for name in ("job_posting", "company", "crawl_log"):
        write_file(tmp_path / f"{name}.parquet" / "2.parquet", name, [new_row])
    total_postings = sum(row.posting_count for row in ingest_batch(2).collect())
    assert total_postings == sum(row["posting_count"] for row in expected) + 1

    with pytest.raises(ResumeError, match="has changed"):
        ingest_batch(0, "job_posting")


def test_incremental_summary_with_broadcast_disabled(spark, odd_dir, tmp_path):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for batch_id in (0, 1):
            for name in ("job_posting", "company", "crawl_log", "delete_request"):
                rows = read_table_rows(odd_dir, name)[batch_id::2]
                write_file(
                    tmp_path / f"{name}.parquet" / f"{batch_id}.parquet", name, rows
                )
            summary_df = marts.job_summary_incremental(
                spark, tmp_path, tmp_path / "out"
            )
    assert_same_rows(
        summary_df, query_duckdb(odd_dir, marts_sql.JOB_SUMMARY_INCREMENTAL)
    )


def test_incremental_summary_reflects_upsert(spark, odd_dir, tmp_path):
    input_dir = write_tables(
        tmp_path, **{name: read_table_rows(odd_dir, name) for name in STORED_TABLES}
    )
    marts.job_summary_incremental(spark, input_dir, tmp_path / "out")
    load.raw_layer_upsert(spark, odd_dir, input_dir)
    summary_df = marts.job_summary_incremental(spark, input_dir, tmp_path / "out")
    assert_same_rows(summary_df, marts.mart_job_summary(spark, input_dir))


def test_incremental_summary_is_independent_of_batch_boundaries(
    spark, odd_dir, tmp_path
):
    job_posting_df, company_df = read_tables(spark, odd_dir, "job_posting", "company")
    summary = RunningSummary(Store(spark, tmp_path), company_df)
    for remainder in (1, 0, 1):
        summary.add(f"rest {remainder}", job_posting_df.filter(f"id % 2 = {remainder}"))
    assert_same_rows(summary.read(), query_duckdb(odd_dir, marts_sql.MART_JOB_SUMMARY))
    summary.remove("everything", job_posting_df)
    assert summary.read().isEmpty()


def read_skill_stacks(input_dir):
    skills_by_posting = defaultdict(set)
    for row in query_duckdb(input_dir, f"FROM {STORED_SKILLS}"):
        skills_by_posting[row["posting_id"]].add(row["skill_name"])
    return list(skills_by_posting.values()), len(
        read_table_rows(input_dir, "job_posting")
    )


def test_frequent_skill_sets(spark, any_dir):
    stacks, total_postings = read_skill_stacks(any_dir)

    def mine_itemsets(prefix, matching_stacks):
        candidate_counts = Counter(
            name
            for stack in matching_stacks
            for name in stack
            if not prefix or name > prefix[-1]
        )
        for name, count in candidate_counts.items():
            if count * 100 >= total_postings:
                yield {
                    "skills": [*prefix, name],
                    "set_size": len(prefix) + 1,
                    "posting_count": count,
                    "demand_rate_pct": percent(count, total_postings),
                }
                yield from mine_itemsets(
                    [*prefix, name],
                    [stack for stack in matching_stacks if name in stack],
                )

    assert_same_rows(
        skills.frequent_skill_sets(spark, any_dir), mine_itemsets([], stacks)
    )


@pytest.mark.parametrize(("postings", "is_frequent"), [(700, True), (701, False)])
def test_skill_set_with_exactly_one_percent_support_is_frequent(
    spark, tmp_path, postings, is_frequent
):
    pairs = [(n, name) for n in range(7) for name in "abc"] + [
        (n, "z") for n in range(7, 100)
    ]
    input_dir = write_tables(
        tmp_path,
        job_posting=[{"id": n} for n in range(postings)],
        job_skill=[
            {"id": n, "posting_id": p, "skill_name": s}
            for n, (p, s) in enumerate(pairs)
        ],
    )
    subsets = [list(names) for size in (1, 2, 3) for names in combinations("abc", size)]
    actual = sorted(
        row.skills for row in skills.frequent_skill_sets(spark, input_dir).collect()
    )
    assert actual == sorted(subsets * is_frequent + [["z"]])


def test_greedy_study_order(spark, any_dir):
    uncovered_stacks, total_postings = read_skill_stacks(any_dir)
    expected, covered_count = [], 0
    while uncovered_stacks and len(expected) < 10:
        counts = Counter(name for stack in uncovered_stacks for name in stack)
        top_skill = min(counts, key=lambda name: (-counts[name], name))
        covered_count += counts[top_skill]
        uncovered_stacks = [
            stack for stack in uncovered_stacks if top_skill not in stack
        ]
        expected.append(
            (
                len(expected) + 1,
                top_skill,
                counts[top_skill],
                covered_count,
                percent(covered_count, total_postings),
            )
        )
    assert (
        sorted(map(tuple, skills.greedy_study_order(spark, any_dir).collect()))
        == expected
    )


def test_approx_skill_reach_is_within_error_bounds(spark, any_dir):
    exact_rows = query_duckdb(
        any_dir,
        f"""SELECT skill_name, count(*) AS posting_count, count(DISTINCT company_id) AS companies,
                   count(DISTINCT position_name) AS titles
            FROM {STORED_SKILLS} JOIN job_posting ON id = posting_id GROUP BY 1""",
    )
    estimates = {
        row["skill_name"]: row
        for row in collect_rows(skills.approx_skill_reach(spark, any_dir))
    }
    assert len(estimates) == len(exact_rows)
    for row in exact_rows:
        estimate = estimates[row["skill_name"]]
        assert estimate["posting_count"] == row["posting_count"]
        for metric in ("companies", "titles"):
            assert abs(estimate[f"approx_{metric}"] - row[metric]) <= max(
                0.05 * row[metric], 2
            )


def test_approx_volume_quantiles_are_within_error_bounds(spark, any_dir):
    volumes = defaultdict(list)
    for row in query_duckdb(any_dir, marts_sql.MART_COMPANY_HIRING_VOLUME):
        volumes[row["company_size"]].append(row["total_postings"])
    quantiles = market.approx_company_volume_quantiles(spark, any_dir).collect()
    assert len(quantiles) == 5 * len(volumes)
    for size, percentile, count, postings in quantiles:
        assert count == len(volumes[size])
        ranks = [
            rank
            for rank, v in enumerate(sorted(volumes[size]), start=1)
            if v == postings
        ]
        assert any(
            abs(rank - count * percentile / 100) <= 0.005 * count + 1 for rank in ranks
        )


@pytest.fixture
def long_tail_dir(tmp_path):
    """Write far more companies than the sketch holds, some just above or below its thresholds."""
    names = [f"rare {n}" for n in range(99_000)]
    frequencies = {"must": 201, "free": 150, "never": 99, " big": 550}
    for offset, (name, count) in enumerate(frequencies.items()):
        names[offset::100] = [name] * count + names[offset::100][count:]
    return write_tables(
        tmp_path,
        posting_feed=[{"row_id": 1, "company": name} for name in names + ["x"]],
    )


@pytest.mark.parametrize(
    "folder", ["data_dir", "odd_dir", "empty_dir", "long_tail_dir"]
)
def test_approx_frequent_companies_are_within_error_bounds(spark, request, folder):
    folder = request.getfixturevalue(folder)
    names = query_duckdb(
        folder,
        f"SELECT {trim_sql('company')} AS name FROM posting_feed WHERE name NOTNULL",
    )
    exact_counts = Counter(row["name"] for row in names)
    estimates = market.approx_frequent_companies(spark, folder).collect()
    assert {
        name for name in exact_counts if exact_counts[name] >= 0.002 * len(names)
    } <= {row.company for row in estimates}
    for name, estimate, total in estimates:
        assert total == len(names)
        assert exact_counts[name] >= 0.001 * total >= abs(estimate - exact_counts[name])


def test_constraint_audit_counts_violating_rows(spark, empty_dir, tmp_path):
    input_dir = write_tables(
        tmp_path,
        crawl_log=[{"id": 1, "status": "running"}, {"id": 1, "crawled_at": None}],
        company=[
            {"id": n, "company_name": name}
            for n, name in enumerate(["Café", "CAFE", "cafe"])
        ],
        job_posting=[
            {"id": 1, "url": "x" * 513, "skill_count": 128},
            {"id": 2, "url": "X" * 255, "employment_type": "파견직", "city": "가" * 30},
        ],
        job_skill=[
            {"id": n, "posting_id": n // 2, "skill_name": "SQL"} for n in range(3)
        ],
    )
    report = quality.stored_constraint_audit(spark, input_dir).collect()
    assert {row[:3]: row.violating_rows for row in report if row.violating_rows} == {
        ("crawl_log", "id", "unique"): 1,
        ("crawl_log", "crawled_at", "required"): 1,
        ("crawl_log", "status", "domain"): 1,
        ("company", "company_name", "unique"): 2,
        ("job_posting", "url", "length"): 1,
        ("job_posting", "url", "unique"): 1,
        ("job_posting", "skill_count", "range"): 1,
        ("job_posting", "employment_type", "domain"): 1,
        ("job_skill", "skill_name", "unique"): 1,
    }
    clean_report = quality.stored_constraint_audit(spark, empty_dir).collect()
    assert sorted(map(tuple, clean_report)) == sorted((*row[:3], 0) for row in report)


def test_constraint_audit_checks_all_ranges_and_excludes_null_keys_from_uniqueness(
    spark, tmp_path
):
    runs = [
        {"id": -1, "total_pages": 500, "total_rows": 99_999, "note": "가" * 21_846},
        {
            "id": 2**32 - 1,
            "total_pages": 127,
            "total_rows": 32_767,
            "note": "가" * 21_845,
        },
        *[{"id": None}] * 2,
    ]
    input_dir = write_tables(tmp_path, restored_crawl_log=runs)
    report_df = quality.restored_constraint_audit(spark, input_dir)
    assert sorted(
        row[1:] for row in report_df.filter("violating_rows > 0").collect()
    ) == [
        ("id", "range", 1),
        ("id", "required", 2),
        ("note", "length", 1),
        ("total_pages", "range", 1),
        ("total_rows", "range", 1),
    ]
