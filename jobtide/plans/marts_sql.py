"""DuckDB reference SQL for the data marts and the built-in report queries."""

from jobtide.plans.load_sql import DELETIONS
from jobtide.plans.shared_sql import NOT_STATED, percentage_sql, rounded_divide_sql

_MEAN_SKILLS = rounded_divide_sql("sum(skill_count)", "count(*)")

MART_SKILL_DEMAND = f"""
    SELECT skill_name, count(DISTINCT posting_id) AS posting_count,
           {percentage_sql("posting_count")} AS demand_rate_pct,
           rank() OVER (ORDER BY posting_count DESC) AS skill_rank
    FROM job_skill GROUP BY skill_name"""


def _job_summary_sql(postings: str) -> str:
    return f"""
        WITH counted AS (SELECT * FROM {postings} JOIN company ON company.id = company_id)
        SELECT position_category, employment_type, city, company_size, count(*) AS posting_count,
               {percentage_sql("count(*)", "(SELECT count(*) FROM counted)")} AS share_pct,
               {_MEAN_SKILLS} AS avg_skill_count
        FROM counted GROUP BY 1, 2, 3, 4"""


MART_JOB_SUMMARY = _job_summary_sql("job_posting")

JOB_SUMMARY_INCREMENTAL = _job_summary_sql(
    f"(WITH {DELETIONS} FROM job_posting WHERE id NOT IN (SELECT id FROM gone_postings))"
)

MART_SKILL_BY_POSITION = """
    SELECT position_category, skill_name, count(DISTINCT posting_id) AS posting_count,
           rank() OVER (PARTITION BY position_category ORDER BY posting_count DESC)
               AS rank_within_category
    FROM job_skill JOIN job_posting ON job_posting.id = posting_id GROUP BY 1, 2"""

MART_ENTRY_LEVEL_POSTINGS = """
    SELECT job_posting.id, company_name, company_size, position_name, position_category,
           employment_type, city, salary, skill_count, url, crawled_at
    FROM job_posting
    JOIN company ON company.id = company_id
    JOIN crawl_log ON crawl_log.id = crawl_log_id
    WHERE employment_type IN ('인턴', '신입')"""

MART_COMPANY_HIRING_VOLUME = f"""
    WITH declared AS (
        SELECT ['데이터분석가', '데이터사이언티스트', 'DE/ML엔지니어',
                '기획/전략', '리서치/컨설팅', '기타']),
    offered AS (
        SELECT DISTINCT company_id, position_category AS category,
               list_position((FROM declared), position_category) AS place
        FROM job_posting),
    breadth AS (
        SELECT company_id, count(*) AS position_variety,
               string_agg(category, ',' ORDER BY place NULLS LAST, category) AS position_categories
        FROM offered GROUP BY company_id),
    volume AS (
        SELECT company_id, count(*) AS total_postings, {_MEAN_SKILLS} AS avg_skill_count
        FROM job_posting GROUP BY company_id)
    SELECT company_name, company_size, total_postings, position_variety, avg_skill_count,
           position_categories
    FROM volume JOIN breadth USING (company_id) JOIN company ON id = company_id"""

MART_PUBLISH = " UNION ALL ".join(
    f"""SELECT '{mart_name}' AS mart_name, count(*) AS row_count,
               coalesce(sum({count_expr}), 0)::BIGINT AS posting_total FROM ({mart_sql})"""
    for mart_name, mart_sql, count_expr in (
        ("mart_skill_demand", MART_SKILL_DEMAND, "posting_count"),
        ("mart_job_summary", MART_JOB_SUMMARY, "posting_count"),
        ("mart_skill_by_position", MART_SKILL_BY_POSITION, "posting_count"),
        ("mart_entry_level_postings", MART_ENTRY_LEVEL_POSTINGS, "1"),
        ("mart_company_hiring_volume", MART_COMPANY_HIRING_VOLUME, "total_postings"),
    )
)

TOP_TEN_SKILLS = f"""
    SELECT skill_name, count(*) AS posting_count, {percentage_sql("count(*)")} AS pct
    FROM job_skill GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10"""

SIZE_SKILL_DEMAND = """
    SELECT company_size, skill_name, count(*) AS cnt
    FROM job_skill
    JOIN job_posting ON job_posting.id = posting_id
    JOIN company ON company.id = company_id
    WHERE skill_name IN ('Python', 'SQL', '머신러닝', 'PyTorch', 'Airflow')
    GROUP BY ALL"""

SIZE_SKILL_PIVOT = f"""
    SELECT skill_name,
           sum(if(company_size = '대기업', cnt, 0))::BIGINT AS large_count,
           sum(if(company_size = '중견기업', cnt, 0))::BIGINT AS mid_count,
           sum(if(company_size = '외국계', cnt, 0))::BIGINT AS foreign_count,
           sum(if(company_size = '스타트업', cnt, 0))::BIGINT AS startup_count
    FROM ({SIZE_SKILL_DEMAND}) GROUP BY skill_name"""

EMPLOYMENT_DISTRIBUTION = f"""
    SELECT coalesce(employment_type, {NOT_STATED}) AS employment_type, count(*) AS posting_count,
           {percentage_sql("count(*)")} AS pct
    FROM job_posting GROUP BY 1"""

CITY_POSTINGS_AVG_SKILLS = f"""
    SELECT city, count(*) AS posting_count,
           {rounded_divide_sql("sum(skill_count)", "count(*)", digits=2)} AS avg_skill_count
    FROM job_posting WHERE city IS NOT NULL GROUP BY city"""

SQL_REPORT = f"""
    SELECT 'top_ten_skills' AS query_name, skill_name AS item, posting_count, pct AS measure
    FROM ({TOP_TEN_SKILLS})
    UNION ALL SELECT 'size_skill_demand', company_size || '/' || skill_name, cnt, NULL
              FROM ({SIZE_SKILL_DEMAND})
    UNION ALL SELECT 'employment_distribution', * FROM ({EMPLOYMENT_DISTRIBUTION})
    UNION ALL SELECT 'city_postings_avg_skills', * FROM ({CITY_POSTINGS_AVG_SKILLS})"""
