"""Extraction stage shared by all jobs that read raw pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.crawl.postings import assemble_postings
from jobtide.crawl.runs import build_run_records
from jobtide.operators.joins import lookup_join
from jobtide.operators.parallel import run_concurrently
from jobtide.sources.ranges import write_by_range
from jobtide.sources.scratch import materialize
from jobtide.sources.store import Draft
from jobtide.sources.tables import (
    compute_fingerprints,
    read_rules,
    read_skill_dictionary,
    read_tables,
)

_PAGES = ("list_page", "detail_page")
_RULES = ("label_rule", "skill_keyword")
INPUTS = (*_PAGES, *_RULES)


def _postings(list_page: DataFrame, detail_page: DataFrame, data_dir: str) -> DataFrame:
    spark = list_page.sparkSession
    rules = read_rules(spark, data_dir)
    dictionary = read_skill_dictionary(spark, data_dir)
    return assemble_postings(list_page, detail_page, rules, dictionary)


def extract_pages(draft: Draft, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write the classified ``postings`` and ``crawl_runs`` tables to ``draft`` and return both."""
    list_page, detail_page = read_tables(draft.store.spark, data_dir, *_PAGES)
    postings = _postings(list_page, detail_page, data_dir)
    written_postings = write_by_range(
        draft, "postings", postings, "run_id", like=detail_page
    )
    return written_postings, draft.write(
        "crawl_runs", build_run_records(list_page, written_postings)
    )


def _compute_run_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash the rules and source file metadata into a ``signature`` per run, without reading HTML."""
    rules_fingerprint = F.lit(compute_fingerprints(spark, data_dir, *_RULES))
    metadata_columns = [
        f"_metadata.file_{field}" for field in ("path", "size", "modification_time")
    ]
    list_hashes, detail_hashes = (
        pages.select(
            "run_id", F.xxhash64(*metadata_columns, rules_fingerprint).alias("file")
        )
        for pages in read_tables(spark, data_dir, *_PAGES)
    )
    file_hashes = list_hashes.union(detail_hashes).distinct()
    return file_hashes.groupBy("run_id").agg(F.bit_xor("file").alias("signature"))


def _replace_runs(draft: Draft, data_dir: str, runs: DataFrame) -> None:
    """Reprocess ``runs``, rewriting only the postings directories that contain them."""
    store = draft.store
    # Unlike the join, the range filter is pushed down to the scan and skips other runs' files.
    in_range = F.col("run_id").between(
        *runs.agg(F.min("run_id"), F.max("run_id")).first()
    )
    list_page, detail_page = (
        lookup_join(pages.filter(in_range), runs, "run_id", "fetch_id", how="left_semi")
        for pages in read_tables(store.spark, data_dir, *_PAGES)
    )
    new_postings = materialize(_postings(list_page, detail_page, data_dir))

    affected_paths = store.folders_holding("postings", runs, row_id="url")
    retained_postings = lookup_join(
        store.read("postings", sorted(affected_paths)),
        runs,
        "run_id",
        "url",
        how="left_anti",
    )
    unaffected_paths = [
        path for path in store.paths("postings") if path not in affected_paths
    ]
    write_by_range(
        draft,
        "postings",
        new_postings.unionByName(retained_postings),
        "run_id",
        keep=unaffected_paths,
    )
    other_runs = store.read("crawl_runs").join(runs, "run_id", "left_anti")
    draft.write(
        "crawl_runs", build_run_records(list_page, new_postings).unionByName(other_runs)
    )


def extract_changed_runs(draft: Draft, data_dir: str) -> None:
    """Write the ``extract_pages`` tables to ``draft`` incrementally, parsing only changed runs.

    A run has changed if any of its source files was added, rewritten or removed since the last
    call, or if the rules changed. The ``run_sources`` table stores each run's input signature.
    """
    store = draft.store
    signatures = _compute_run_signatures(store.spark, data_dir)
    if not store.written_together("postings", "crawl_runs", "run_sources"):
        run_concurrently(
            store.spark,
            [
                lambda: extract_pages(draft, data_dir),
                lambda: draft.write("run_sources", signatures),
            ],
        )
        return
    all_signatures = draft.write("run_sources", signatures).union(
        store.read("run_sources")
    )
    unmatched = (
        all_signatures.groupBy("run_id", "signature").count().filter("count = 1")
    )
    _replace_runs(draft, data_dir, materialize(unmatched.select("run_id").distinct()))
