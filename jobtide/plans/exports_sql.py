"""DuckDB reference query for the CSV export."""

POSTING_CSV_EXPORT = """
    WITH places AS (SELECT skill_name, min(keyword_id) AS place FROM skill_keyword GROUP BY ALL),
    lists AS (
        SELECT posting_id,
               string_agg(skill_name, ', ' ORDER BY place NULLS LAST, skill_name) AS skills
        FROM (SELECT DISTINCT posting_id, skill_name FROM job_skill)
        LEFT JOIN places USING (skill_name)
        GROUP BY posting_id)
    SELECT nullif(company_name, '') AS company, nullif(position_name, '') AS position_name,
           nullif(employment_type, '') AS employment_type,
           nullif(location_detail, '') AS location_detail, nullif(city, '') AS city,
           nullif(duration, '') AS duration, nullif(salary, '') AS salary,
           nullif(skills, '') AS skills, skill_count, nullif(company_size, '') AS company_size,
           nullif(position_category, '') AS position_category, nullif(url, '') AS url
    FROM job_posting
    LEFT JOIN company ON company.id = company_id
    LEFT JOIN lists ON posting_id = job_posting.id"""
