"""Repair the data quality issues that audits find in the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.functions.urls import page_url
from jobtide.load.layout import Change, write_changes
from jobtide.operators.joins import count_by_key, lookup_join
from jobtide.quality.constraints import ConstraintError, broken_references
from jobtide.quality.reconcile import find_skill_count_mismatches
from jobtide.sources.schemas import STORED_TABLES, conform_to_schema
from jobtide.sources.scratch import materialize
from jobtide.sources.store import Draft, Store
from jobtide.sources.tables import StoredLayer

QUARANTINE_TABLES = {
    "job_posting": "quarantined_postings",
    "job_skill": "quarantined_skills",
}


def _find_orphans_and_duplicates(
    df: DataFrame, keys: list[str], order_by: list[str]
) -> DataFrame:
    """Return ``id``, ``action`` and ``kept_id`` for orphans and for duplicates among the rest."""
    df = materialize(df)
    non_orphans = df.filter("NOT is_orphan")
    duplicate_keys = materialize(
        non_orphans.groupBy(*keys)
        .agg(
            F.min(F.struct(*order_by))["id"].alias("kept_id"),
            F.count("*").alias("count"),
        )
        .filter("count > 1")
    )
    duplicates = lookup_join(
        non_orphans, duplicate_keys, keys, "id", counts=duplicate_keys
    ).filter("id != kept_id")
    return materialize(
        duplicates.select("id", F.lit("duplicate").alias("action"), "kept_id").union(
            df.filter("is_orphan").select("id", F.lit("orphan"), F.lit(None))
        )
    )


def _flag_parent_keys(parents: DataFrame, foreign_key: str, flag_col: str) -> DataFrame:
    return parents.select(F.col("id").alias(foreign_key), F.lit(True).alias(flag_col))


def _plan_posting_removals(stored: StoredLayer) -> DataFrame:
    flagged = postings = stored.job_posting
    for key, parents in ("company_id", stored.company), (
        "crawl_log_id",
        stored.crawl_log,
    ):
        parent_keys = _flag_parent_keys(parents, key, f"has_{key}")
        flagged = lookup_join(
            flagged,
            parent_keys,
            key,
            "id",
            how="left",
            counts=count_by_key(postings, [key]),
        )
    candidates = flagged.select(
        "id",
        page_url("url").alias("page_url"),
        F.col("url").contains("#").alias("has_fragment"),
        (F.isnull("has_company_id") | F.isnull("has_crawl_log_id")).alias("is_orphan"),
    )
    return _find_orphans_and_duplicates(
        candidates, ["page_url"], ["has_fragment", "id"]
    )


def _plan_skill_removals(job_skill: DataFrame, postings: DataFrame) -> DataFrame:
    parent_keys = _flag_parent_keys(postings, "posting_id", "has_posting")
    flagged = lookup_join(job_skill, parent_keys, "posting_id", "id", how="left")
    candidates = flagged.select(
        *job_skill.columns, F.isnull("has_posting").alias("is_orphan")
    )
    return _find_orphans_and_duplicates(
        candidates, ["posting_id", "skill_name"], ["id"]
    )


def _require_consistent(layer: StoredLayer) -> None:
    if not broken_references(layer).isEmpty():
        raise ConstraintError("the repaired tables still have broken references")
    if not find_skill_count_mismatches(layer.job_posting, layer.job_skill).isEmpty():
        raise ConstraintError("the repaired tables still have wrong skill counts")


def repair(draft: Draft, stored: StoredLayer) -> None:
    """Write the repaired tables and ``QUARANTINE_TABLES`` to ``draft`` and validate the result.

    Postings with a missing company or run are removed, and the rest are deduplicated by page URL,
    preferring a URL without a fragment, then the lowest id. Skill rows left without a posting are
    removed, and the rest are deduplicated by posting and name, keeping the lowest id. Finally,
    skill counts are recomputed. The original version of each removed or updated row is appended
    to a quarantine table with its ``action``.
    """
    posting_removals = _plan_posting_removals(stored)
    postings = stored.job_posting.join(posting_removals, "id", "left_anti")
    skill_removals = _plan_skill_removals(stored.job_skill, postings)
    skills = stored.job_skill.join(skill_removals, "id", "left_anti")
    recounts = find_skill_count_mismatches(postings, skills).select(
        "id",
        F.lit("recounted").alias("action"),
        F.col("skill_rows").cast("int").alias("recount"),
    )
    actions_by_table = {
        "job_posting": posting_removals.unionByName(recounts, allowMissingColumns=True),
        "job_skill": skill_removals,
    }
    quarantined = {
        name: draft.append(
            QUARANTINE_TABLES[name], getattr(stored, name).join(actions, "id")
        )
        for name, actions in actions_by_table.items()
    }

    recounted = quarantined["job_posting"].filter("action = 'recounted'")
    recounted = conform_to_schema(
        recounted.withColumn("skill_count", F.col("recount")), "job_posting"
    )
    changes = dict.fromkeys(STORED_TABLES, Change()) | {
        "job_posting": Change(quarantined["job_posting"].select("id"), recounted),
        "job_skill": Change(quarantined["job_skill"].select("id")),
    }
    write_changes(draft, stored._asdict(), changes)
    _require_consistent(StoredLayer(*map(draft.read, STORED_TABLES)))


def read_repair_actions(store: Store) -> DataFrame:
    """Return the latest repair's action per row, with the new ``skill_count`` if recomputed."""
    postings, skills = (
        store.read(quarantine, store.paths(quarantine)[-1:]).withColumn(
            "table_name", F.lit(name)
        )
        for name, quarantine in QUARANTINE_TABLES.items()
    )
    return postings.unionByName(skills, allowMissingColumns=True).select(
        "table_name", "id", "action", "kept_id", F.col("recount").alias("skill_count")
    )
