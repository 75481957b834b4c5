"""Explicit schemas for all input tables. Schemas are never inferred from the files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_ID = LongType()
_INT = IntegerType()
_TEXT = StringType()
_TIME = TimestampNTZType()


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Maps the twelve flat posting columns to their header names in a CSV export.
CSV_HEADER = {
    "company": "회사명",
    "position_name": "직무/포지션",
    "employment_type": "고용형태",
    "location_detail": "근무지역(상세)",
    "city": "근무지역(도시)",
    "duration": "근무기간",
    "salary": "급여",
    "skills": "요구스킬",
    "skill_count": "스킬수",
    "company_size": "기업규모",
    "position_category": "직무카테고리",
    "url": "공고URL",
}
POSTING_COLUMNS = tuple(CSV_HEADER)
_POSTING_TYPES = {
    name: _INT if name == "skill_count" else _TEXT for name in POSTING_COLUMNS
}
FLAT_POSTING = _table(**_POSTING_TYPES)

_FETCH = {
    "url": _TEXT,
    "attempt": _INT,
    "http_status": _INT,
    "fetched_at": _TIME,
    "html": _TEXT,
}

SCHEMAS = {
    "list_page": _table(fetch_id=_ID, run_id=_ID, page_no=_INT, **_FETCH),
    "detail_page": _table(fetch_id=_ID, run_id=_ID, **_FETCH),
    "export_file": _table(file_id=_ID, exported_at=_TIME, csv_text=_TEXT),
    "posting_feed": _table(
        row_id=_ID, run_id=_ID, source_url=_TEXT, crawled_at=_TIME, **_POSTING_TYPES
    ),
    "crawl_log": _table(
        id=_ID,
        crawled_at=_TIME,
        source_url=_TEXT,
        total_pages=_INT,
        total_rows=_INT,
        status=_TEXT,
        note=_TEXT,
    ),
    "company": _table(id=_ID, company_name=_TEXT, company_size=_TEXT, created_at=_TIME),
    "job_posting": _table(
        id=_ID,
        company_id=_ID,
        crawl_log_id=_ID,
        position_name=_TEXT,
        position_category=_TEXT,
        employment_type=_TEXT,
        city=_TEXT,
        location_detail=_TEXT,
        duration=_TEXT,
        salary=_TEXT,
        skill_count=_INT,
        url=_TEXT,
        created_at=_TIME,
    ),
    "job_skill": _table(id=_ID, posting_id=_ID, skill_name=_TEXT),
    "delete_request": _table(
        request_id=_ID,
        requested_at=_TIME,
        company_id=_ID,
        crawl_log_id=_ID,
        posting_id=_ID,
    ),
    "label_rule": _table(
        rule_id=_ID,
        rule_set=_TEXT,
        label_name=_TEXT,
        keyword=_TEXT,
        ignore_case=BooleanType(),
    ),
    "skill_keyword": _table(
        keyword_id=_ID, keyword=_TEXT, skill_name=_TEXT, skill_group=_TEXT
    ),
}

STORED_TABLES = ("crawl_log", "company", "job_posting", "job_skill")

# Tables restored from an older database use the stored schemas with a leading source row number.
SCHEMAS |= {
    f"restored_{name}": StructType([StructField("row_no", _ID), *SCHEMAS[name]])
    for name in STORED_TABLES
}


def conform_to_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Select only the table's declared columns, in schema order and cast to their declared types."""
    return df.selectExpr(*declared_columns(table_name))


def declared_columns(table_name: str) -> list[str]:
    """Return SQL expressions that cast each column of the table to its declared type."""
    return [
        f"CAST({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
        for field in SCHEMAS[table_name]
    ]
