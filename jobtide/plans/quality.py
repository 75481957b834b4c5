"""Data quality audits of the stored tables, the feed and the classification rules."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from jobtide.quality import constraints, profile, reconcile, reposts, rules
from jobtide.sources.schemas import STORED_TABLES
from jobtide.sources.store import Store
from jobtide.sources.tables import (
    StoredLayer,
    read_rules,
    read_skill_dictionary,
    read_stored_layer,
    read_table,
    read_tables,
)

log = logging.getLogger(__name__)


def integrity_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find orphaned rows that reference a missing company, run or posting.

    Publishes them as ``broken_references``, with counts per foreign key as ``reference_counts``.
    """
    stored_layer = read_stored_layer(spark, data_dir)
    draft = Store(spark, output_dir).draft()
    broken_references = draft.write(
        "broken_references", constraints.broken_references(stored_layer)
    )
    counts = draft.write(
        "reference_counts",
        constraints.reference_counts(stored_layer, broken_references),
    )
    draft.commit()
    for reference_name, checked_count, broken_count in counts.collect():
        log.info(
            "%s: %d checked, %d broken", reference_name, checked_count, broken_count
        )
    return broken_references


def stored_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored rows violating each not-null, enum, length, range and unique constraint."""
    return constraints.constraint_report(read_stored_layer(spark, data_dir))


def restored_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations in the ``restored_`` tables, which were copied without constraints."""
    tables = read_tables(
        spark, data_dir, *(f"restored_{name}" for name in STORED_TABLES)
    )
    return constraints.constraint_report(StoredLayer(*tables))


def skill_count_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find postings whose ``skill_count`` differs from their number of ``job_skill`` rows."""
    return reconcile.find_skill_count_mismatches(
        *read_tables(spark, data_dir, "job_posting", "job_skill")
    )


def crawl_log_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each crawl run's reported row count with its stored row count."""
    return reconcile.reconcile_run_counts(
        *read_tables(spark, data_dir, "crawl_log", "job_posting")
    )


def url_fragment_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages stored more than once because comment links added a URL fragment."""
    return reconcile.find_fragment_duplicates(
        *read_tables(spark, data_dir, "job_posting", "job_skill")
    )


def completeness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values and cardinality for each posting column in the feed."""
    return profile.profile_columns(read_table(spark, data_dir, "posting_feed"))


def repost_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the feed's pages by job opening so that reposts can be deduplicated."""
    return reposts.group_pages_by_opening(read_table(spark, data_dir, "posting_feed"))


def rule_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored categories and company sizes with the labels the current rules assign."""
    tables = read_tables(spark, data_dir, "job_posting", "company")
    return rules.check_conformance(*tables, read_rules(spark, data_dir))


def rule_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each rule matches and sets the label, to find unused and shadowed rules."""
    tables = read_tables(spark, data_dir, "job_posting", "company")
    return rules.count_rule_hits(*tables, read_rules(spark, data_dir))


def skill_substring_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find skill counts inflated by substring matches, such as "Excel" in "Excellent"."""
    detail_page = read_table(spark, data_dir, "detail_page")
    return rules.count_substring_matches(
        detail_page, read_skill_dictionary(spark, data_dir)
    )
