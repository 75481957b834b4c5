"""Plan cascading deletes across the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.load.layout import Change
from jobtide.operators.frames import union_all
from jobtide.operators.joins import count_by_key, lookup_join
from jobtide.sources.scratch import materialize
from jobtide.sources.tables import StoredLayer


def _find_requested_ids(
    table: DataFrame, requests: DataFrame, id_col: str
) -> DataFrame:
    """Return the ids in ``id_col`` that exist in ``table``. Unknown ids are ignored."""
    requested_ids = requests.select(F.col(id_col).alias("id")).distinct()
    return requested_ids.join(table, "id").select(
        "id", F.lit("requested").alias("cause")
    )


def _find_cascade_deletions(
    table: DataFrame, foreign_key: str, parents: DataFrame
) -> DataFrame:
    deleted_parent_ids = parents.select(F.col("id").alias(foreign_key))
    children = lookup_join(
        table, deleted_parent_ids, foreign_key, "id", how="left_semi"
    )
    return children.select("id", F.lit("cascade").alias("cause"))


def _with_table_name(name: str, deletions: DataFrame) -> DataFrame:
    return deletions.select(F.lit(name).alias("table_name"), "id", "cause")


def _filter_by_table(name: str, deletions: DataFrame) -> DataFrame:
    return deletions.filter(F.col("table_name") == name)


def _plan_parent_deletions(
    requests: DataFrame, company: DataFrame, crawl_log: DataFrame
) -> DataFrame:
    return materialize(
        _with_table_name(
            "company", _find_requested_ids(company, requests, "company_id")
        ).union(
            _with_table_name(
                "crawl_log", _find_requested_ids(crawl_log, requests, "crawl_log_id")
            )
        )
    )


def _plan_posting_deletions(
    requests: DataFrame, job_posting: DataFrame, parents: DataFrame
) -> DataFrame:
    deletions = union_all(
        [
            _find_requested_ids(job_posting, requests, "posting_id"),
            _find_cascade_deletions(
                job_posting, "company_id", _filter_by_table("company", parents)
            ),
            _find_cascade_deletions(
                job_posting, "crawl_log_id", _filter_by_table("crawl_log", parents)
            ),
        ]
    )
    cause = F.when(F.bool_or(F.col("cause") == "requested"), "requested").otherwise(
        "cascade"
    )
    return deletions.groupBy("id").agg(cause.alias("cause"))


def find_deletion_targets(
    requests: DataFrame, company: DataFrame, crawl_log: DataFrame
) -> DataFrame:
    """Return ``table_name`` and ``id`` of requested postings and requested parents that exist."""
    postings = requests.select(F.lit("job_posting"), "posting_id").dropna().distinct()
    parents = _plan_parent_deletions(requests, company, crawl_log)
    return materialize(parents.drop("cause").union(postings))


def _with_deletion_flag(job_posting: DataFrame, targets: DataFrame) -> DataFrame:
    flagged = job_posting.withColumn("is_struck", F.lit(False))
    table_by_key = {
        "id": "job_posting",
        "company_id": "company",
        "crawl_log_id": "crawl_log",
    }
    for key, table in table_by_key.items():
        target_ids = _filter_by_table(table, targets).select(
            F.col("id").alias(key), "table_name"
        )
        flagged = lookup_join(
            flagged,
            target_ids,
            key,
            "id",
            how="left",
            counts=count_by_key(job_posting, [key]),
        )
        is_deleted = F.col("is_struck") | F.isnotnull("table_name")
        flagged = flagged.select(*job_posting.columns, is_deleted.alias("is_struck"))
    return flagged


def get_deleted_postings(job_posting: DataFrame, targets: DataFrame) -> DataFrame:
    """Return postings deleted, directly or by cascade, by the ``find_deletion_targets`` output."""
    return (
        _with_deletion_flag(job_posting, targets).filter("is_struck").drop("is_struck")
    )


def get_retained_postings(job_posting: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the remaining postings, the complement of ``get_deleted_postings``."""
    return (
        _with_deletion_flag(job_posting, targets)
        .filter("NOT is_struck")
        .drop("is_struck")
    )


def plan_deletions(requests: DataFrame, stored: StoredLayer) -> DataFrame:
    """Return ``table_name``, ``id`` and ``cause`` per row to delete, cascading only to children."""
    parents = _plan_parent_deletions(requests, stored.company, stored.crawl_log)
    postings = materialize(
        _plan_posting_deletions(requests, stored.job_posting, parents)
    )
    skills = _find_cascade_deletions(stored.job_skill, "posting_id", postings)
    return union_all(
        [
            parents,
            _with_table_name("job_posting", postings),
            _with_table_name("job_skill", skills),
        ]
    )


def deletions_to_changes(deletions: DataFrame) -> dict[str, Change]:
    """Convert the output of ``plan_deletions`` into a ``Change`` for each of the four tables."""
    return {
        name: Change(_filter_by_table(name, deletions).select("id"))
        for name in StoredLayer._fields
    }
