"""DuckDB reference queries for the load jobs."""

from jobtide.plans.shared_sql import fold_text_sql, split_skills_sql, trim_sql

_TEXT_COLUMNS = (
    "source_url company position_name employment_type location_detail city duration salary "
    "company_size position_category url"
).split()
_VALUES = """position_name, position_category, employment_type, city, location_detail, duration,
    salary, skill_count"""

FEED = f"""
    cleaned AS (
        SELECT row_id, run_id, crawled_at, skill_count, {split_skills_sql("skills")} AS names,
               {", ".join(f"{trim_sql(name)} AS {name}" for name in _TEXT_COLUMNS)}
        FROM (SELECT DISTINCT * FROM posting_feed)),
    violations AS (
        SELECT row_id, column_name, violation
        FROM cleaned, LATERAL (VALUES
            ('company', 'required', company IS NULL),
            ('position_name', 'required', position_name IS NULL),
            ('url', 'required', url IS NULL),
            ('employment_type', 'domain',
             employment_type NOT IN ('인턴', '신입', '정규직', '계약직', '경력')),
            ('company_size', 'domain',
             company_size NOT IN ('대기업', '중견기업', '외국계', '스타트업')),
            ('position_category', 'domain', position_category NOT IN (
                '데이터분석가', '데이터사이언티스트', 'DE/ML엔지니어',
                '기획/전략', '리서치/컨설팅', '기타')),
            ('source_url', 'length', length(source_url) > 255),
            ('company', 'length', length(company) > 120),
            ('position_name', 'length', length(position_name) > 200),
            ('city', 'length', length(city) > 30),
            ('location_detail', 'length', length(location_detail) > 255),
            ('duration', 'length', length(duration) > 100),
            ('salary', 'length', length(salary) > 100),
            ('url', 'length', length(url) > 512),
            ('skills', 'length', list_max(list_transform(names, lambda n: length(n))) > 60),
            ('skill_count', 'range', skill_count NOT BETWEEN -128 AND 127)
        ) checks(column_name, violation, failed)
        WHERE failed),
    valid AS (
        SELECT * REPLACE (coalesce(position_category, '기타') AS position_category,
                          coalesce(skill_count, 0) AS skill_count),
               lower(substring(url, 1, 255)) AS url_key,
               {fold_text_sql("company")} AS company_key
        FROM cleaned WHERE row_id NOT IN (SELECT row_id FROM violations)),
    companies AS (
        SELECT company_key,
               first(company ORDER BY crawled_at, row_id) AS company_name,
               coalesce(first(company_size ORDER BY crawled_at, row_id)
                        FILTER (company_size IS NOT NULL), '스타트업') AS company_size,
               min(crawled_at) AS first_seen,
               count(DISTINCT company) AS spellings,
               count(DISTINCT company_size) > 1 AS size_conflict
        FROM valid GROUP BY company_key),
    earliest AS (
        SELECT *, count(*) OVER (PARTITION BY url_key) AS sightings FROM valid
        QUALIFY row_number() OVER (PARTITION BY url_key ORDER BY crawled_at, row_id) = 1),
    latest AS (
        SELECT * FROM valid
        QUALIFY row_number() OVER (PARTITION BY url_key ORDER BY crawled_at DESC, row_id DESC) = 1),
    feed_skills AS (
        SELECT row_id, arg_min(name, place) AS skill_name,
               row_number() OVER (PARTITION BY row_id ORDER BY min(place))::INT AS skill_no
        FROM (SELECT row_id, unnest(names) AS name, generate_subscripts(names, 1) AS place
              FROM valid)
        GROUP BY row_id, {fold_text_sql("name")}),
    skill_lists AS (
        SELECT row_id, list(skill_name ORDER BY skill_name) AS skills
        FROM feed_skills GROUP BY row_id)"""

_RESOLVED = f"""
    known AS (
        SELECT *, {fold_text_sql("company_name")} AS company_key FROM company
        QUALIFY row_number() OVER (PARTITION BY company_key ORDER BY id) = 1),
    resolved AS (
        SELECT company_key, seen.company_name AS feed_name,
               coalesce(known.id, (SELECT coalesce(max(id), 0) FROM company) + row_number() OVER (
                   PARTITION BY known.id IS NULL ORDER BY first_seen, seen.company_name)) AS id,
               coalesce(known.company_name, seen.company_name) AS company_name,
               coalesce(known.company_size, seen.company_size) AS company_size,
               known.id IS NULL AS is_new
        FROM companies seen LEFT JOIN known USING (company_key))"""

DELETIONS = """
    gone_companies AS (SELECT id FROM company WHERE id IN (SELECT company_id FROM delete_request)),
    gone_runs AS (SELECT id FROM crawl_log WHERE id IN (SELECT crawl_log_id FROM delete_request)),
    gone_postings AS (
        SELECT id, id IN (SELECT posting_id FROM delete_request) AS requested FROM job_posting
        WHERE id IN (SELECT posting_id FROM delete_request)
           OR company_id IN (FROM gone_companies) OR crawl_log_id IN (FROM gone_runs))"""


def rule_matches(text: str) -> str:
    """Build a SQL predicate that checks whether the current ``label_rule`` row matches ``text``."""
    return f"if(ignore_case, contains(lower({text}), lower(keyword)), contains({text}, keyword))"


def rule_label(rule_set: str, text: str) -> str:
    """Build a SQL subquery that returns the label of the first matching rule in ``rule_set``."""
    return f"""(SELECT arg_min(label_name, rule_id) FROM label_rule
                WHERE rule_set = '{rule_set}' AND {rule_matches(text)})"""


FEED_VALIDATION = f"WITH {FEED} SELECT * FROM violations"

COMPANY_MASTER = f"WITH {FEED} SELECT * EXCLUDE (company_key) FROM companies"

COMPANY_ID_ASSIGN = (
    f"WITH {FEED}, {_RESOLVED} SELECT * EXCLUDE (company_key) FROM resolved"
)

POSTING_DEDUP = f"""
    WITH {FEED} SELECT row_id, run_id, url, company, {_VALUES}, sightings FROM earliest"""

SKILL_BRIDGE = f"""
    WITH {FEED}
    SELECT row_id, skill_name, url, skill_no FROM earliest JOIN feed_skills USING (row_id)"""

RAW_LAYER_LOAD = f"""
    WITH {FEED},
    runs AS (SELECT run_id, arg_min(crawled_at, row_id) AS crawled_at FROM cleaned GROUP BY run_id)
    SELECT url, run_id AS crawl_log_id, runs.crawled_at, company_name, companies.company_size,
           {_VALUES}, coalesce(skills, []) AS skills
    FROM earliest
    JOIN runs USING (run_id)
    JOIN companies USING (company_key)
    LEFT JOIN skill_lists USING (row_id)"""

# New postings are assigned ids in feed row order, starting after the highest id in use.
RAW_LAYER_UPSERT = f"""
    WITH {FEED}, {_RESOLVED},
    old AS (SELECT *, lower(substring(url, 1, 255)) AS url_key FROM job_posting),
    in_use AS (SELECT id FROM job_posting UNION ALL SELECT posting_id FROM job_skill)
    SELECT coalesce(old_url, url) AS url,
           coalesce(old_id, (SELECT coalesce(max(id), 0) FROM in_use)
                    + row_number() OVER (PARTITION BY old_id IS NULL ORDER BY row_id)) AS id,
           if(old_id IS NULL, 'inserted', 'updated') AS action,
           company_name, run_id AS crawl_log_id, {_VALUES}, coalesce(skills, []) AS skills
    FROM latest
    JOIN resolved USING (company_key)
    LEFT JOIN (SELECT url_key, id AS old_id, url AS old_url FROM old) USING (url_key)
    LEFT JOIN skill_lists USING (row_id)
    UNION ALL
    SELECT url, old.id, 'kept', company_name, crawl_log_id, {_VALUES},
           coalesce((SELECT list(DISTINCT skill_name ORDER BY skill_name) FROM job_skill
                     WHERE posting_id = old.id), [])
    FROM old
    LEFT JOIN (SELECT id, company_name FROM company
               UNION SELECT id, company_name FROM resolved) named
        ON named.id = company_id
    WHERE url_key NOT IN (SELECT url_key FROM latest)"""

CASCADE_PURGE = f"""
    WITH {DELETIONS}
    SELECT 'company' AS table_name, id, 'requested' AS cause FROM gone_companies
    UNION ALL SELECT 'crawl_log', id, 'requested' FROM gone_runs
    UNION ALL SELECT 'job_posting', id, if(requested, 'requested', 'cascade') FROM gone_postings
    UNION ALL SELECT 'job_skill', id, 'cascade' FROM job_skill
              WHERE posting_id IN (SELECT id FROM gone_postings)"""

LABEL_BACKFILL = f"""
    SELECT id, new_type AS employment_type, new_city AS city,
           new_type IS DISTINCT FROM old_type AS employment_filled,
           new_city IS DISTINCT FROM old_city AS city_filled
    FROM (
        SELECT id, employment_type AS old_type, city AS old_city,
               coalesce(employment_type, {rule_label("employment", "position_name")}) AS new_type,
               coalesce(city, CASE WHEN location_detail <> '' THEN
                   coalesce({rule_label("city", "location_detail")}, '기타') END) AS new_city
        FROM job_posting)
    WHERE employment_filled OR city_filled"""

STORED_LAYER_REPAIR = """
    WITH pages AS (
        SELECT id, skill_count,
               first(id) OVER (PARTITION BY split_part(url, '#', 1) ORDER BY contains(url, '#'), id)
                   AS kept_id
        FROM job_posting
        WHERE company_id IN (SELECT id FROM company)
          AND crawl_log_id IN (SELECT id FROM crawl_log)),
    skills AS (
        SELECT id, posting_id, min(id) OVER (PARTITION BY posting_id, skill_name) AS kept_id
        FROM job_skill WHERE posting_id IN (SELECT kept_id FROM pages)),
    recounts AS (
        SELECT id, skill_count,
               (SELECT count(DISTINCT skills.kept_id) FROM skills WHERE posting_id = pages.id)
                   AS recount
        FROM pages WHERE id = kept_id)
    SELECT 'job_posting' AS table_name, id, 'recounted' AS action, NULL::BIGINT AS kept_id,
           recount::INT AS skill_count
    FROM recounts WHERE recount <> skill_count
    UNION ALL SELECT 'job_posting', id, 'duplicate', kept_id, NULL FROM pages WHERE id <> kept_id
    UNION ALL SELECT 'job_skill', id, 'duplicate', kept_id, NULL FROM skills WHERE id <> kept_id
    UNION ALL SELECT 'job_posting', id, 'orphan', NULL, NULL
              FROM job_posting ANTI JOIN pages USING (id)
    UNION ALL SELECT 'job_skill', id, 'orphan', NULL, NULL
              FROM job_skill ANTI JOIN skills USING (id)"""

STORED_LAYER_REORGANISE = """
    WITH runs AS (SELECT id, date_trunc('month', crawled_at)::DATE AS month_start FROM crawl_log),
    postings AS (
        SELECT p.id, company_id, month_start
        FROM job_posting p LEFT JOIN runs ON runs.id = crawl_log_id),
    placed(kind, month_start, id, company_id) AS (
        SELECT 'posting', month_start, id, company_id FROM postings
        UNION ALL SELECT 'run', month_start, NULL, NULL FROM runs
        UNION ALL SELECT 'skill', month_start, NULL, NULL
                  FROM job_skill LEFT JOIN postings ON postings.id = posting_id)
    SELECT month_start, count(*) FILTER (kind = 'run') AS run_rows, count(id) AS posting_rows,
           count(*) FILTER (kind = 'skill') AS skill_rows,
           count(DISTINCT company_id) AS company_count,
           min(id) AS first_posting_id, max(id) AS last_posting_id
    FROM placed GROUP BY month_start"""
