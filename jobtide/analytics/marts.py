"""Spark SQL definitions of the five data marts built on the four stored tables.

The marts use SQL because a SQL view is re-resolved on every query and always reflects current
data, whereas a view created from a DataFrame keeps its original file listing.

Postings are pre-aggregated by company before the join to ``company``, which reduces even the
largest employer to a few rows. Row-level joins rely on adaptive query execution (AQE), which
broadcasts a side that is small at runtime and otherwise splits skewed partitions. Every ORDER BY
ends with the mart's key as a tiebreaker, so a large group of ties is not sorted by a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobtide import domain
from jobtide.operators.ranking import rank_sql
from jobtide.operators.sql import ordinal_sql, quote_literals
from jobtide.sources import catalog
from jobtide.sources.schemas import STORED_TABLES
from jobtide.sources.tables import table_paths

_CATEGORY_SORT_ORDER = ordinal_sql("position_category", domain.POSITION_CATEGORIES)

_IDS_PER_RANGE = 4096

# count(DISTINCT) would shuffle every skill row with its name. Posting ids are sequential, so many
# fall in the same id range and are shuffled as one set of offsets, bounded by the range size.
SKILL_DEMAND = f"""
    WITH by_id_range AS (
        SELECT skill_name, size(collect_set(smallint(posting_id % {_IDS_PER_RANGE}))) AS postings
        FROM job_skill
        GROUP BY skill_name, posting_id div {_IDS_PER_RANGE}
    ),
    demand AS (SELECT skill_name, sum(postings) AS posting_count FROM by_id_range GROUP BY ALL)
    SELECT skill_name,
           posting_count,
           round(try_divide(100 * posting_count, (SELECT count(*) FROM job_posting)), 1)
               AS demand_rate_pct,
           skill_rank
    FROM ({rank_sql("demand", "skill_rank")})
    ORDER BY posting_count DESC, skill_name"""

SEGMENT_COLUMNS = ("position_category", "employment_type", "city", "company_size")

COMPANY_TOTALS = """
    SELECT company_id, position_category, employment_type, city,
           count(*) AS posting_count, sum(skill_count) AS skill_total
    FROM job_posting
    GROUP BY ALL"""

SEGMENT_TOTALS = f"""
    SELECT {", ".join(SEGMENT_COLUMNS)},
           sum(posting_count) AS posting_count, sum(skill_total) AS skill_total
    FROM ({COMPANY_TOTALS}) JOIN company ON company.id = company_id
    GROUP BY ALL"""

# The grand total references both measures so that it reuses the main query's shuffle.
# Otherwise, column pruning would produce a different plan that rescans the postings.
SUMMARY_MEASURES = """
    posting_count,
    round(
        100 * posting_count
        / (SELECT sum(posting_count) FILTER (WHERE skill_total IS NOT NULL) FROM totals),
        1
    ) AS share_pct,
    round(skill_total / posting_count, 1) AS avg_skill_count"""

JOB_SUMMARY = f"""
    WITH totals AS ({SEGMENT_TOTALS})
    SELECT {", ".join(SEGMENT_COLUMNS)}, {SUMMARY_MEASURES}
    FROM totals
    ORDER BY posting_count DESC, {", ".join(SEGMENT_COLUMNS)}"""

SKILL_BY_POSITION = f"""
    WITH skill_sets AS (
        SELECT posting_id AS id, collect_set(skill_name) AS skills FROM job_skill GROUP BY ALL
    ),
    demand AS (
        SELECT position_category, skill_name, count(*) AS posting_count
        FROM (
            SELECT position_category, explode(skills) AS skill_name
            FROM skill_sets JOIN job_posting USING (id)
        )
        GROUP BY ALL
    )
    {rank_sql("demand", "rank_within_category", "position_category")}
    ORDER BY {_CATEGORY_SORT_ORDER}, position_category, posting_count DESC, skill_name"""

ENTRY_LEVEL_COLUMNS = (
    "id",
    "company_name",
    "company_size",
    "position_name",
    "position_category",
    "employment_type",
    "city",
    "salary",
    "skill_count",
    "url",
    "crawled_at",
)

ENTRY_LEVEL_POSTINGS = f"""
    SELECT {", ".join(ENTRY_LEVEL_COLUMNS)}
    FROM (
        SELECT * FROM job_posting WHERE employment_type IN ({quote_literals(domain.ENTRY_LEVEL_TYPES)})
    ) posting
    JOIN (SELECT id AS company_id, company_name, company_size FROM company) USING (company_id)
    JOIN (SELECT id AS crawl_log_id, crawled_at FROM crawl_log) USING (crawl_log_id)"""

LATEST_ENTRY_LEVEL_POSTINGS = f"{ENTRY_LEVEL_POSTINGS} ORDER BY crawled_at DESC, id"

COMPANY_HIRING_VOLUME = f"""
    WITH by_category AS (
        SELECT company_id, position_category, count(*) AS postings, sum(skill_count) AS skills
        FROM job_posting
        GROUP BY ALL
    ),
    by_company AS (
        SELECT company_id AS id,
               sum(postings) AS total_postings,
               count(*) AS position_variety,
               round(sum(skills) / sum(postings), 1) AS avg_skill_count,
               sort_array(collect_list(struct({_CATEGORY_SORT_ORDER} AS place, position_category)))
                   AS categories
        FROM by_category
        GROUP BY ALL
    )
    SELECT company_name, company_size, total_postings, position_variety, avg_skill_count,
           array_join(categories.position_category, ',') AS position_categories
    FROM by_company JOIN company USING (id)
    ORDER BY total_postings DESC, company_name"""

MARTS = {
    "mart_skill_demand": SKILL_DEMAND,
    "mart_job_summary": JOB_SUMMARY,
    "mart_skill_by_position": SKILL_BY_POSITION,
    "mart_entry_level_postings": LATEST_ENTRY_LEVEL_POSTINGS,
    "mart_company_hiring_volume": COMPANY_HIRING_VOLUME,
}
# SQL expression for the number of postings per row in marts without a posting_count column.
_POSTINGS_PER_ROW = {
    "mart_entry_level_postings": "1",
    "mart_company_hiring_volume": "total_postings",
}


def publish_marts(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> None:
    """Create or replace views for the stored tables in ``data_dir`` and the five marts.

    Views are session-scoped. If ``database`` is given, persistent views are also created there
    for use by other sessions. Both kinds reflect subsequent changes to the tables.
    """
    base_dir = str(data_dir).rstrip("/")
    paths = table_paths(spark, base_dir, *STORED_TABLES)
    source_db = catalog.database_of(spark, base_dir)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {source_db}")
    catalog.point_views(spark, base_dir, paths)

    layers = (
        {name: f"SELECT * FROM {source_db}.{name}" for name in STORED_TABLES},
        MARTS,
    )
    for views in layers:
        catalog.create_views(spark, "TEMP VIEW", views)
    if database:
        spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(?)", [database])
        session = create_database_session(spark, database)
        for views in layers:
            catalog.create_views(session, "VIEW", views)


def create_database_session(spark: SparkSession, database: str) -> SparkSession:
    """Create a session that resolves unqualified names to the persistent views in ``database``."""
    session = spark.newSession()
    session.conf.set(
        "spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions")
    )
    session.catalog.setCurrentDatabase(database)
    return session


def get_mart_sizes(spark: SparkSession) -> DataFrame:
    """Query each published mart view for its row count and total number of postings."""
    size_queries = (
        f"SELECT '{name}' AS mart_name, count(*) AS row_count, "
        f"coalesce(sum({_POSTINGS_PER_ROW.get(name, 'posting_count')}), 0) AS posting_total "
        f"FROM {name}"
        for name in MARTS
    )
    return spark.sql(" UNION ALL ".join(size_queries))
