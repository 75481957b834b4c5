"""DuckDB reference SQL for the streaming jobs' output after all input has been processed."""

from jobtide.plans.load_sql import FEED
from jobtide.plans.shared_sql import percentage_sql, trim_sql

STREAM_FIRST_SEEN_URLS = f"""
    SELECT split_part({trim_sql("url")}, '#', 1) AS page_url,
           min(crawled_at) AS first_seen, max(crawled_at) AS last_seen,
           first(run_id ORDER BY crawled_at, row_id) AS first_run_id,
           count(DISTINCT run_id) AS run_count
    FROM posting_feed WHERE page_url <> '' GROUP BY page_url"""

STREAM_FEED_UPSERT = f"""
    WITH {FEED}
    SELECT url_key, row_id, run_id, crawled_at, url, company, position_name, position_category,
           employment_type, city, salary, skill_count
    FROM latest"""

STREAM_SKILL_DEMAND = f"""
    SELECT skill_name, count(*) AS posting_count, {percentage_sql("count(*)")} AS demand_rate_pct,
           rank() OVER (ORDER BY posting_count DESC) AS skill_rank
    FROM (SELECT DISTINCT posting_id, skill_name FROM job_skill) GROUP BY skill_name"""

STREAM_FETCH_HEALTH = " UNION ALL ".join(
    f"""SELECT date_trunc('hour', fetched_at) AS hour_start, '{page_type}' AS kind, count(*) AS fetches,
               count(html) FILTER (http_status = 200) AS good,
               count(*) FILTER (http_status = 429) AS rate_limited,
               count(*) - count(http_status) AS unanswered,
               fetches - good - rate_limited - unanswered AS other_failures,
               count(*) FILTER (attempt > 1) AS retries
        FROM (SELECT DISTINCT * FROM {page_type}_page) GROUP BY hour_start"""
    for page_type in ("list", "detail")
)
