"""DuckDB reference SQL for the job market queries."""

from jobtide.plans.shared_sql import (
    NOT_STATED,
    percentage_sql,
    rounded_divide_sql,
    split_skills_sql,
    trim_sql,
)
from jobtide.plans.skills_sql import SELECTED_SKILL_COMPARISON, TOP_TWENTY_SKILLS

_POSTINGS = "job_posting LEFT JOIN company ON company.id = company_id"
_ITEMS = " UNION ALL ".join(
    f"""SELECT '{dimension}' AS dimension, coalesce({dimension}, {NOT_STATED}) AS item,
               employment_type, salary, skill_count FROM {_POSTINGS}"""
    for dimension in ("position_category", "employment_type", "city", "company_size")
)
_MEAN_SKILLS = rounded_divide_sql("sum(skill_count)", "count(*)")
_ENTRY_LEVEL = "employment_type IN ('신입', '인턴')"


def _share(condition: str, whole: str = "count(*)") -> str:
    return percentage_sql(f"count(*) FILTER ({condition})", whole)


DIMENSION_DISTRIBUTIONS = f"""
    SELECT dimension, item, count(*) AS posting_count, {percentage_sql("count(*)")} AS pct
    FROM ({_ITEMS}) GROUP BY 1, 2"""

_SCIENTISTS = "count(*) FILTER (position_category = '데이터사이언티스트')"
_ANALYSTS = "count(*) FILTER (position_category = '데이터분석가')"

KPI_ROW = f"""
    SELECT count(*) AS total_postings, {_MEAN_SKILLS} AS avg_skill_count,
           {_share("city = '서울'")} AS seoul_pct,
           {_share("city IN ('서울', '경기')")} AS capital_region_pct,
           {_share("company_size = '스타트업'")} AS startup_pct,
           {_share("company_size = '대기업'")} AS large_company_pct,
           {_share(_ENTRY_LEVEL)} AS entry_level_pct,
           {_share("salary <> ''")} AS salary_disclosed_pct,
           {rounded_divide_sql(_SCIENTISTS, _ANALYSTS)} AS scientist_analyst_ratio
    FROM {_POSTINGS}"""

SEGMENT_PROFILE = f"""
    SELECT dimension, item, count(*) AS posting_count, count(employment_type) AS labelled_count,
           {_share(_ENTRY_LEVEL, "count(employment_type)")} AS entry_level_pct,
           {_share("salary <> ''")} AS salary_disclosed_pct, {_MEAN_SKILLS} AS avg_skill_count
    FROM ({_ITEMS}) WHERE dimension <> 'employment_type' GROUP BY 1, 2"""

TOP_COMPANIES = """
    SELECT company_name, row_number() OVER (ORDER BY count(*) DESC, company_name)::INT AS place,
           count(*) AS posting_count
    FROM job_posting JOIN company ON company.id = company_id
    GROUP BY company.id, company_name QUALIFY place <= 15"""

DASHBOARD_DATASET = f"""
    SELECT 'kpi' AS panel, item, amount::DOUBLE AS amount
    FROM ({KPI_ROW}), LATERAL (VALUES
        ('total_postings', total_postings), ('avg_skill_count', avg_skill_count),
        ('seoul_pct', seoul_pct), ('startup_pct', startup_pct),
        ('entry_level_pct', entry_level_pct)) cards(item, amount)
    UNION ALL SELECT dimension, item, posting_count FROM ({DIMENSION_DISTRIBUTIONS})
    UNION ALL SELECT 'skills', skill_name, posting_count FROM ({TOP_TWENTY_SKILLS})
    UNION ALL SELECT 'skill_bars', skill_name, pct_of_max FROM ({TOP_TWENTY_SKILLS})
    UNION ALL SELECT 'companies', company_name, posting_count FROM ({TOP_COMPANIES})
    UNION ALL SELECT panel, skill_name, posting_count FROM ({SELECTED_SKILL_COMPARISON})"""

_RUN_VALUES = " UNION ALL ".join(
    f"SELECT run_id, row_id, '{column}', {trim_sql(column)}, 1, {top_n} FROM feed"
    for column, top_n in (
        ("employment_type", 5),
        ("city", 5),
        ("position_category", 5),
        ("company_size", 4),
    )
)

CRAWL_RUN_SUMMARY = f"""
    WITH feed AS (SELECT DISTINCT *, {split_skills_sql("skills")} AS names FROM posting_feed),
    seen(run_id, row_id, section, item, place, length) AS (
        SELECT run_id, row_id, 'skills', unnest(names), generate_subscripts(names, 1), 10 FROM feed
        UNION ALL {_RUN_VALUES}),
    totals AS (
        SELECT run_id, count(*) AS n, count({trim_sql("salary")}) AS paid,
               avg(coalesce(skill_count, 0)) AS mean
        FROM feed GROUP BY run_id)
    SELECT run_id, section,
           row_number() OVER (PARTITION BY run_id, section
                              ORDER BY count(*) DESC, min([row_id, place]))::INT AS item_rank,
           item, count(*)::DOUBLE AS amount
    FROM seen WHERE item IS NOT NULL GROUP BY run_id, section, item, length
    QUALIFY item_rank <= length
    UNION ALL
    SELECT run_id, section, 1, NULL, amount
    FROM totals, LATERAL (VALUES
        ('total', n), ('with_salary', paid), ('salary_pct', 100 * paid / n), ('avg_skills', mean)
    ) figures(section, amount)"""

CRAWL_RUN_CHANGES = f"""
    WITH feed AS (
        SELECT source_url, run_id, row_id, crawled_at, {trim_sql("url")} AS page,
               [{trim_sql("position_name")}, {trim_sql("salary")}, {trim_sql("skills")}] AS content
        FROM posting_feed WHERE page IS NOT NULL),
    runs AS (
        SELECT source_url, run_id, count(DISTINCT page) AS url_count,
               lag(run_id) OVER board AS previous_run_id,
               lag(count(DISTINCT page), 1, 0) OVER board AS previous_count
        FROM feed GROUP BY source_url, run_id
        WINDOW board AS (PARTITION BY source_url ORDER BY min(crawled_at), run_id)),
    pages AS (
        SELECT source_url, run_id, page, arg_min(content, row_id) AS content
        FROM feed GROUP BY ALL),
    kept AS (
        SELECT runs.source_url, runs.run_id, count(earlier.page) AS n,
               count(earlier.page) FILTER (earlier.content IS DISTINCT FROM pages.content) AS edited
        FROM runs
        JOIN pages USING (source_url, run_id)
        LEFT JOIN pages earlier ON earlier.source_url = runs.source_url
            AND earlier.run_id = previous_run_id AND earlier.page = pages.page
        GROUP BY ALL)
    SELECT source_url, run_id, previous_run_id, url_count, url_count - n AS new_urls,
           previous_count - n AS gone_urls, edited AS changed_urls
    FROM runs JOIN kept USING (source_url, run_id)"""
