"""Shared SQL fragments for the DuckDB reference queries in the ``*_sql`` modules.

These queries put readability before speed and deliberately share no code with the Spark versions.
"""

from __future__ import annotations

NOT_STATED = "'기타(미표기)'"
TOTAL_POSTING_COUNT = "(SELECT count(*) FROM job_posting)"
STORED_SKILLS = """(
    SELECT DISTINCT posting_id, skill_name FROM job_skill
    WHERE posting_id IN (SELECT id FROM job_posting))"""


def trim_sql(expr: str) -> str:
    """Build SQL that trims Unicode whitespace from ``expr`` and converts empty strings to null."""
    whitespace = r"[\t-\r\x{85}\p{Z}]+"
    return f"nullif(regexp_replace({expr}, '^{whitespace}|{whitespace}$', '', 'g'), '')"


def fold_text_sql(expr: str) -> str:
    """Build SQL that case-folds ``expr`` and strips accents and common stroke diacritics."""
    return (
        f"replace(translate(lower(strip_accents({expr})), 'øđħłŧ', 'odhlt'), 'ß', 'ss')"
    )


def split_skills_sql(skills: str) -> str:
    """Build SQL that splits a comma-separated skill list into trimmed, non-empty names."""
    trimmed_names = (
        f"list_transform(string_split({skills}, ', '), lambda t: {trim_sql('t')})"
    )
    return f"list_filter({trimmed_names}, lambda t: t IS NOT NULL)"


def rounded_divide_sql(dividend: str, divisor: str, digits: int = 1) -> str:
    """Build SQL that divides and rounds half away from zero using integer arithmetic."""
    scale = 10**digits
    scaled_quotient = f"(2 * {scale} * abs({dividend})::HUGEINT + {divisor}) // nullif(2 * {divisor}, 0)"
    return f"(sign({dividend}) * ({scaled_quotient}))::DOUBLE / {scale}"


def percentage_sql(part: str, whole: str = TOTAL_POSTING_COUNT) -> str:
    """Build SQL for a percentage (of all postings by default), rounded to one decimal place."""
    return rounded_divide_sql(f"100 * {part}", whole)
