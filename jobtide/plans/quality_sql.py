"""DuckDB reference SQL for the data quality audits."""

from jobtide.plans.load_sql import rule_label, rule_matches
from jobtide.plans.shared_sql import percentage_sql, trim_sql

INTEGRITY_AUDIT = """
    SELECT 'posting_company' AS reference_name, id AS child_id, company_id AS missing_id
    FROM job_posting WHERE company_id NOT IN (SELECT id FROM company)
    UNION ALL SELECT 'posting_run', id, crawl_log_id
              FROM job_posting WHERE crawl_log_id NOT IN (SELECT id FROM crawl_log)
    UNION ALL SELECT 'skill_posting', id, posting_id
              FROM job_skill WHERE posting_id NOT IN (SELECT id FROM job_posting)"""

_WITH_SKILL_ROWS = """(
    SELECT *, (SELECT count(*) FROM job_skill WHERE posting_id = job_posting.id) AS skill_rows
    FROM job_posting)"""

SKILL_COUNT_RECONCILE = f"""
    SELECT id, skill_count, skill_rows, skill_count - skill_rows AS difference
    FROM {_WITH_SKILL_ROWS} WHERE skill_count <> skill_rows"""

CRAWL_LOG_RECONCILE = """
    SELECT crawl_log.id, status, total_rows, count(url) AS stored_rows,
           total_rows - count(url) AS difference, max(created_at) AS last_loaded_at
    FROM crawl_log LEFT JOIN job_posting ON crawl_log_id = crawl_log.id GROUP BY 1, 2, 3"""

URL_FRAGMENT_DUPLICATES = f"""
    SELECT page_url, count(*) AS stored_rows, min(id) FILTER (place = 1) AS keep_id,
           sum(skill_rows) FILTER (place > 1)::BIGINT AS surplus_skill_rows
    FROM (SELECT *, split_part(url, '#', 1) AS page_url,
                 row_number() OVER (PARTITION BY page_url ORDER BY url <> page_url, id) AS place
          FROM {_WITH_SKILL_ROWS})
    GROUP BY page_url HAVING count(*) > 1"""

COMPLETENESS_PROFILE = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, count(*) AS total_rows,
               count(*) - count(cell) AS missing_rows,
               {percentage_sql("(count(*) - count(cell))", "count(*)")} AS missing_pct,
               count(DISTINCT cell) AS distinct_values, max(length(cell))::INT AS max_length
        FROM (SELECT DISTINCT row_id, {trim_sql(f"{column}::VARCHAR")} AS cell FROM posting_feed)"""
    for column in (
        "company position_name employment_type location_detail city duration salary skills "
        "skill_count company_size position_category url"
    ).split()
)

RULE_CONFORMANCE = " UNION ALL ".join(
    f"""SELECT '{rule_set}' AS rule_set, stored_label, rule_label, count(*) AS row_count,
               {percentage_sql("count(*)", f"(SELECT count(*) FROM {table})")} AS share_pct
        FROM (SELECT {rule_set} AS stored_label,
                     coalesce({rule_label(rule_set, text_column)}, '{default_label}') AS rule_label FROM {table})
        GROUP BY stored_label, rule_label"""
    for rule_set, table, text_column, default_label in (
        ("position_category", "job_posting", "position_name", "기타"),
        ("company_size", "company", "company_name", "스타트업"),
    )
)

RULE_HIT_COUNTS = f"""
    WITH texts(rule_set, id, text) AS (
        SELECT 'employment', id, position_name FROM job_posting
        UNION ALL SELECT 'position_category', id, position_name FROM job_posting
        UNION ALL SELECT 'city', id, location_detail FROM job_posting
        UNION ALL SELECT 'company_size', id, company_name FROM company),
    hits AS (
        SELECT rule_id, rule_id = min(rule_id) OVER (PARTITION BY rule_set, id) AS wins
        FROM texts JOIN label_rule USING (rule_set) WHERE {rule_matches("text")})
    SELECT rule_id, rule_set, label_name, keyword, count(wins) AS match_count,
           count(*) FILTER (wins) AS win_count
    FROM label_rule LEFT JOIN hits USING (rule_id) GROUP BY ALL"""

REPOST_CLUSTERS = f"""
    WITH RECURSIVE titled AS (
        SELECT DISTINCT split_part({trim_sql("url")}, '#', 1) AS page,
               {trim_sql("company")} AS employer, {trim_sql("position_name")} AS title
        FROM posting_feed WHERE {trim_sql("url")} NOTNULL AND employer NOTNULL AND title NOTNULL),
    links AS (
        SELECT DISTINCT a.page, b.page AS other
        FROM titled a JOIN titled b USING (employer, title)),
    reached(page, other) AS (
        SELECT page, page FROM titled
        UNION
        SELECT reached.page, links.other FROM reached JOIN links ON links.page = reached.other)
    SELECT page AS page_url, min(other) AS opening_url, count(*) AS page_count
    FROM reached GROUP BY page"""
