"""Test helpers for building small tables and comparing results."""

import math
from contextlib import contextmanager
from datetime import datetime
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from jobtide.operators.frames import literal_table
from jobtide.sources.schemas import SCHEMAS
from jobtide.sources.store import Draft

NOON = datetime(2026, 4, 1, 12)
BOARD_URL = "https://board.example/openings"

# Default values, by table, for columns that a test row omits.
COLUMN_DEFAULTS = {
    "list_page": dict(
        run_id=1, page_no=1, url=BOARD_URL, attempt=1, http_status=200, fetched_at=NOON
    ),
    "detail_page": dict(run_id=1, attempt=1, http_status=200, fetched_at=NOON),
    "export_file": dict(exported_at=NOON),
    "posting_feed": dict(
        run_id=1,
        source_url=BOARD_URL,
        crawled_at=NOON,
        company="Acme",
        position_name="Analyst",
    ),
    "crawl_log": dict(
        crawled_at=NOON,
        source_url=BOARD_URL,
        total_pages=1,
        total_rows=0,
        status="success",
    ),
    "company": dict(company_size="스타트업", created_at=NOON),
    "job_posting": dict(
        company_id=1,
        crawl_log_id=1,
        position_name="Analyst",
        position_category="기타",
        skill_count=0,
        created_at=NOON,
    ),
    "delete_request": dict(requested_at=NOON),
}


def write_file(path, table, rows):
    """Write rows, given as dicts, to one Parquet file with the schema of ``table``."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    filled_rows = [
        {**COLUMN_DEFAULTS.get(table.removeprefix("restored_"), {}), **row}
        for row in rows
    ]
    pq.write_table(
        pa.Table.from_pylist(filled_rows, to_arrow_schema(SCHEMAS[table])), path
    )


def write_tables(data_dir, **tables):
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are empty."""
    for name in SCHEMAS:
        write_file(Path(data_dir, f"{name}.parquet"), name, tables.get(name, []))
    return str(data_dir)


def read_table_rows(data_dir, name):
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def collect_rows(data):
    return data.toArrow().to_pylist() if isinstance(data, DataFrame) else list(data)


def query_duckdb(data_dir, sql):
    """Run a DuckDB query on the Parquet tables in ``data_dir`` and return the rows as dicts."""
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {file.stem} AS FROM '{file}'")
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, counting duplicates, with a float tolerance of 1e-12."""

    def serialise_non_floats(row):
        return repr(
            [
                (name, row[name])
                for name in sorted(row)
                if not isinstance(row[name], float)
            ]
        )

    def get_floats(row):
        return [row[name] for name in sorted(row) if isinstance(row[name], float)]

    def normalise_rows(rows):
        return sorted(
            (serialise_non_floats(row), get_floats(row)) for row in collect_rows(rows)
        )

    actual_rows = normalise_rows(actual)
    expected_rows = normalise_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        floats_match = all(
            math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)
            for a, b in zip(actual_row[1], expected_row[1])
        )
        assert (
            actual_row[0] == expected_row[0] and floats_match
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def evaluate(spark, column_fn, texts):
    """Apply a string column function to ``texts`` and return the results in input order."""
    df = literal_table(spark, enumerate(texts), "number int, text string").repartition(
        2
    )
    results = collect_rows(
        df.select("number", column_fn(F.col("text")).alias("result"))
    )
    return [row["result"] for row in sorted(results, key=lambda row: row["number"])]


@contextmanager
def configured(spark, settings):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stopping_at_commit(number, after=False, noting=None):
    """Inject a failure just before the wrapped job's n-th commit, or just after it if ``after``.

    If ``noting`` is set, only commits whose notes contain that key are counted.
    """
    original_commit = Draft.commit
    commit_counter = count(1)

    def commit_or_fail(draft, **notes):
        if (noting and noting not in notes) or next(commit_counter) != number:
            return original_commit(draft, **notes)
        if after:
            original_commit(draft, **notes)
        raise RuntimeError("stopped for the test")

    with patch.object(Draft, "commit", commit_or_fail):
        with pytest.raises(Exception, match="stopped for the test"):
            yield


def get_final_plan(df):
    """Execute ``df`` and return its final physical plan, omitting AQE's initial plan sections."""
    df.collect()
    plan_lines, skip_depth = [], None
    for line in df._jdf.queryExecution().executedPlan().toString().split("\n"):
        depth = line.find("- ")
        if skip_depth is not None and 0 <= depth <= skip_depth:
            skip_depth = None
        if skip_depth is None and "== Initial Plan ==" in line:
            skip_depth = depth
        if skip_depth is None:
            plan_lines.append(line)
    return "\n".join(plan_lines)


def count_shuffled_rows(df):
    """Execute ``df`` and return the number of shuffle records written, excluding subqueries."""

    def sum_shuffle_records(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        node_records = metric.get().value() if metric.isDefined() else 0
        return node_records + sum(
            sum_shuffle_records(children.apply(n)) for n in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())
