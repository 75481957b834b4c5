"""Tests for key constraint checks on tables that are too large for a single task."""

import re

import pytest

from jobtide.operators import joins
from jobtide.quality import constraints
from jobtide.sources.tables import read_stored_layer
from tests.support import get_final_plan, write_tables

EXPECTED_VIOLATIONS = {
    "crawl_log.id": (0, 600),
    "company.id": (0, 200),
    "company.company_name": (1, 0),
    "job_posting.id": (0, 100),
    "job_posting.url": (299, 0),
    "job_skill.id": (699, 0),
    "job_skill.skill_name": (650, 0),
}


@pytest.fixture
def stored(spark, tmp_path):
    """Return tables with duplicate and orphaned keys, from rare keys to hot keys in half the rows."""
    input_dir = write_tables(
        tmp_path,
        company=[{"id": 1, "company_name": "Café"}, {"id": 2, "company_name": "CAFE"}],
        job_posting=[
            {"id": n, "company_id": n % 3, "url": "same" if n % 2 else str(n)}
            for n in range(600)
        ],
        job_skill=[
            {
                "id": n * (n % 2),
                "posting_id": n // 2 if n < 1_300 else None,
                "skill_name": "SQL",
            }
            for n in range(1_400)
        ],
    )
    return read_stored_layer(spark, input_dir)


@pytest.mark.parametrize("keys_per_task", [100, 10_000])
@pytest.mark.parametrize("probed_share", [0.001, 0.5])
def test_violation_counts_are_exact_regardless_of_partitioning(
    stored, monkeypatch, keys_per_task, probed_share
):
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 50)
    monkeypatch.setattr(constraints, "KEYS_PER_TASK", keys_per_task)
    monkeypatch.setattr(constraints, "_PROBED_SHARE", probed_share)
    assert {
        row[0]: row[1:] for row in constraints.count_key_violations(stored).collect()
    } == EXPECTED_VIOLATIONS


def test_keys_are_repartitioned_by_table_size_before_aggregation(stored, monkeypatch):
    monkeypatch.setattr(constraints, "KEYS_PER_TASK", 100)
    plan = get_final_plan(constraints.constraint_report(stored))
    shuffles = re.findall(
        r"- Exchange hashpartitioning\(part_0.*, (\d+)\), (\w+)", plan
    )
    partition_counts = sorted(
        int(count) for count, origin in shuffles if origin == "REPARTITION_BY_NUM"
    )
    assert partition_counts == [6, 6, 14, 14]
    assert not re.search(r"hashpartitioning\(part_0.*slice.*ENSURE_REQUIREMENTS", plan)
