"""DuckDB reference SQL for the skill queries."""

from jobtide.plans.marts_sql import MART_SKILL_BY_POSITION
from jobtide.plans.shared_sql import TOTAL_POSTING_COUNT, STORED_SKILLS, percentage_sql

TOP_TWENTY_SKILLS = f"""
    WITH counts AS (SELECT skill_name, count(*) AS n FROM job_skill GROUP BY 1)
    SELECT skill_name, row_number() OVER (ORDER BY n DESC, skill_name)::INT AS place,
           n AS posting_count, {percentage_sql("n")} AS pct,
           {percentage_sql("n", "(SELECT max(n) FROM counts)")} AS pct_of_max
    FROM counts QUALIFY place <= 20"""

SKILL_GROUP_DEMAND = """
    WITH mentions AS (
        SELECT skill_group, skill_name, posting_id
        FROM (SELECT DISTINCT skill_group, skill_name FROM skill_keyword WHERE skill_group NOTNULL)
        LEFT JOIN job_skill USING (skill_name)),
    per_skill AS (
        SELECT skill_group, skill_name, count(posting_id) AS posting_count,
               rank() OVER (PARTITION BY skill_group ORDER BY posting_count DESC) AS rank_in_group
        FROM mentions GROUP BY 1, 2),
    per_group AS (
        SELECT skill_group, count(posting_id) AS group_mentions,
               count(DISTINCT posting_id) AS group_postings
        FROM mentions GROUP BY 1)
    SELECT * FROM per_skill JOIN per_group USING (skill_group)"""

SELECTED_SKILL_COMPARISON = """
    SELECT *, (SELECT count(*) FROM job_skill WHERE skill_name = listed.skill_name) AS posting_count
    FROM (
        SELECT panel, unnest(names) AS skill_name, generate_subscripts(names, 1)::INT AS place
        FROM (VALUES
            ('languages', ['Python', 'SQL', 'R', 'TensorFlow', 'PyTorch']),
            ('cloud_infra',
             ['Airflow', 'AWS', '데이터 파이프라인', 'Spark', 'GCP', 'BigQuery', 'Azure', 'ETL'])
        ) panels(panel, names)) listed"""

TOP_SKILLS_PER_CATEGORY = f"""
    SELECT ranked.*, {percentage_sql("posting_count", "n")} AS category_pct
    FROM ({MART_SKILL_BY_POSITION}) ranked
    JOIN (SELECT position_category, count(*) AS n FROM job_posting GROUP BY 1)
        USING (position_category)
    WHERE rank_within_category <= 5"""

MONTHLY_SKILL_TREND = f"""
    WITH dated AS (
        SELECT job_posting.id AS posting_id, date_trunc('month', crawled_at)::DATE AS month_start
        FROM job_posting JOIN crawl_log ON crawl_log.id = crawl_log_id),
    months AS (SELECT month_start, count(*) AS postings FROM dated GROUP BY 1),
    counts AS (
        SELECT month_start, skill_name, count(DISTINCT posting_id) AS n,
               (month_start - INTERVAL 1 MONTH)::DATE AS month_before
        FROM dated JOIN job_skill USING (posting_id) GROUP BY 1, 2)
    SELECT this.month_start, this.skill_name, this.n AS posting_count,
           {percentage_sql("this.n", "postings")} AS demand_rate_pct,
           rank() OVER (PARTITION BY this.month_start ORDER BY this.n DESC) AS skill_rank,
           CASE WHEN this.month_before IN (SELECT month_start FROM months)
                THEN this.n - coalesce(earlier.n, 0) END AS count_change
    FROM counts this
    JOIN months USING (month_start)
    LEFT JOIN counts earlier
        ON earlier.month_start = this.month_before AND earlier.skill_name = this.skill_name"""

SKILL_COUNT_STATISTICS = """
    SELECT *, (SELECT count(*) FROM job_posting
               WHERE skill_count > median_skills
                 AND position_category = coalesce(figures.position_category, position_category)
              ) AS above_median
    FROM (
        SELECT position_category, count(*) AS posting_count, avg(skill_count) AS mean_skills,
               stddev_pop(skill_count) AS std_skills, min(skill_count) AS min_skills,
               median(skill_count) AS median_skills, max(skill_count) AS max_skills
        FROM job_posting GROUP BY ROLLUP (position_category)) figures"""

STUDY_PLAN_COVERAGE = " UNION ALL ".join(
    f"""SELECT {step_no} AS step_no, count(*) FILTER (known > 0) AS any_known,
               count(*) FILTER (known = asked) AS fully_covered,
               {percentage_sql("fully_covered", "count(*)")} AS fully_covered_pct,
               count(*) FILTER (known = {learned_count}) AS asks_all
        FROM (
            SELECT count(*) AS asked, count(*) FILTER (list_position(
                ['Python', 'SQL', '통계', '시각화', 'AWS', 'GCP'], skill_name) <= {learned_count}) AS known
            FROM {STORED_SKILLS} GROUP BY posting_id)"""
    for step_no, learned_count in enumerate((1, 2, 3, 4, 6), start=1)
)

SKILL_PAIR_DEMAND = f"""
    WITH asked AS (SELECT *, count(*) OVER (PARTITION BY skill_name) AS n FROM {STORED_SKILLS})
    SELECT a.skill_name AS skill_a, b.skill_name AS skill_b, count(*) AS posting_count,
           count(*) * {TOTAL_POSTING_COUNT} / (a.n * b.n) AS lift
    FROM asked a JOIN asked b ON a.posting_id = b.posting_id AND a.skill_name < b.skill_name
    GROUP BY 1, 2, a.n, b.n"""
