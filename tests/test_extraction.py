"""Test incremental extraction of changed runs against a full extraction."""

from pathlib import Path

import pytest

from jobtide.crawl import extraction
from jobtide.sources.store import Store
from tests.support import assert_same_rows, read_table_rows, write_file


@pytest.fixture
def parsed_runs(monkeypatch):
    """Record the set of run IDs parsed by each extraction."""
    calls = []
    original_assemble = extraction.assemble_postings

    def assemble_spy(list_page, detail_page, *rules):
        run_ids_df = list_page.select("run_id").union(detail_page.select("run_id"))
        calls.append({row.run_id for row in run_ids_df.collect()})
        return original_assemble(list_page, detail_page, *rules)

    monkeypatch.setattr(extraction, "assemble_postings", assemble_spy)
    return calls


def write_landing_file(landing_dir, table, file_stem, rows):
    write_file(
        Path(landing_dir, f"{table}.parquet", f"{file_stem}.parquet"), table, rows
    )


def extract_and_commit(store, input_dir, extract=extraction.extract_changed_runs):
    draft = store.draft()
    extract(draft, str(input_dir))
    return draft.commit()


def assert_matches_full_extraction(store, input_dir):
    expected_store = extract_and_commit(
        Store(store.spark), input_dir, extraction.extract_pages
    )
    for name in ("postings", "crawl_runs"):
        assert_same_rows(store.read(name), expected_store.read(name))


def test_parses_only_runs_with_changed_input_files(
    spark, small_data_dir, tmp_path, parsed_runs
):
    landing_dir = tmp_path / "landed"
    store = Store(spark, tmp_path / "out")
    tables = {name: read_table_rows(small_data_dir, name) for name in extraction.INPUTS}
    late_run, *other_runs, new_run = sorted(
        {row["run_id"] for row in tables["detail_page"]}
    )

    def write_runs(table, file_stem, run_ids):
        write_landing_file(
            landing_dir,
            table,
            file_stem,
            [row for row in tables[table] if row["run_id"] in run_ids],
        )

    for name in ("label_rule", "skill_keyword"):
        write_landing_file(landing_dir, name, "all", tables[name])
    write_runs("list_page", "first", [late_run, *other_runs])
    write_runs("detail_page", "first", other_runs)
    initial_paths = extract_and_commit(store, landing_dir).paths("postings")

    for table in ("list_page", "detail_page"):
        write_runs(table, "new", [new_run])
    assert (
        extract_and_commit(store, landing_dir).paths("postings")[:-1] == initial_paths
    )
    assert parsed_runs[-1] == {new_run}
    assert_matches_full_extraction(store, landing_dir)

    write_runs("detail_page", "late", [late_run])
    for table in ("list_page", "detail_page"):
        write_runs(table, "new", [])
    extract_and_commit(store, landing_dir)
    assert parsed_runs[-1] == {late_run}
    extract_and_commit(store, landing_dir)
    assert parsed_runs[-1] == set()
    assert_matches_full_extraction(store, landing_dir)

    write_landing_file(
        landing_dir,
        "skill_keyword",
        "more",
        [dict(keyword_id=999, keyword="e", skill_name="E")],
    )
    extract_and_commit(store, landing_dir)
    assert parsed_runs[-1] == {late_run, *other_runs}
    assert_matches_full_extraction(store, landing_dir)


def test_does_not_reuse_postings_written_by_another_job(spark, odd_dir, empty_dir):
    store = extract_and_commit(Store(spark), odd_dir)
    extract_and_commit(store, empty_dir, extraction.extract_pages)
    assert_matches_full_extraction(extract_and_commit(store, odd_dir), odd_dir)
