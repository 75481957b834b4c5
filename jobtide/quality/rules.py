"""Conformance and coverage metrics for the keyword rules and the skill dictionary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.crawl.details import extract_page_texts, get_first_fetches
from jobtide.functions.keywords import KeywordClassifier, SkillDictionary
from jobtide.functions.numbers import percent
from jobtide.operators.frames import literal_table, row_count


def check_conformance(
    job_posting: DataFrame, company: DataFrame, classifier: KeywordClassifier
) -> DataFrame:
    """Compare stored categories and company sizes with the labels the current rules assign."""

    def compare_labels(df: DataFrame, rule_set: str, text_col: str) -> DataFrame:
        labels = df.select(
            F.lit(rule_set).alias("rule_set"),
            F.col(rule_set).alias("stored_label"),
            classifier.label(rule_set, F.col(text_col)).alias("rule_label"),
        )
        return (
            labels.groupBy(*labels.columns)
            .agg(F.count("*").alias("row_count"))
            .withColumn("share_pct", percent("row_count", row_count(df)))
        )

    categories = compare_labels(job_posting, "position_category", "position_name")
    return categories.union(compare_labels(company, "company_size", "company_name"))


def count_rule_hits(
    job_posting: DataFrame, company: DataFrame, classifier: KeywordClassifier
) -> DataFrame:
    """Count the stored rows each rule matches and the rows where it takes precedence.

    Rows are pre-aggregated by their set of matching rules, which has low cardinality.
    """

    def match_rules(df: DataFrame, **text_cols: str) -> DataFrame:
        id_arrays = (
            classifier.matching_ids(rule_set, F.col(name))
            for rule_set, name in text_cols.items()
        )
        return df.select(F.explode(F.array(*id_arrays)).alias("rule_ids"))

    title_col = "position_name"
    counts = (
        match_rules(
            job_posting,
            employment=title_col,
            position_category=title_col,
            city="location_detail",
        )
        .union(match_rules(company, company_size="company_name"))
        .groupBy("rule_ids")
        .count()
        .select("count", F.posexplode_outer("rule_ids").alias("precedence", "rule_id"))
        .groupBy("rule_id")
        .agg(
            F.sum("count").alias("match_count"),
            F.sum(F.when(F.col("precedence") == 0, F.col("count"))).alias("win_count"),
        )
    )
    rules_df = literal_table(
        job_posting.sparkSession,
        [
            (rule.rule_id, rule.rule_set, rule.label_name, rule.keyword)
            for rule in classifier.rules
        ],
        "rule_id bigint, rule_set string, label_name string, keyword string",
    )
    return rules_df.join(F.broadcast(counts), "rule_id", "left").fillna(0)


def count_substring_matches(
    detail_page: DataFrame, dictionary: SkillDictionary
) -> DataFrame:
    """Count the pages that match each keyword as a substring and as a whole word."""

    def match_keyword_ids(whole_word: bool) -> Column:
        return dictionary.found_in(F.col("content_text"), whole_word)["keyword_id"]

    pages = get_first_fetches(
        extract_page_texts(detail_page),
        match_keyword_ids(False).alias("any"),
        match_keyword_ids(True).alias("whole"),
    )
    counts = (
        pages.select("whole", F.explode("any").alias("keyword_id"))
        .groupBy("keyword_id")
        .agg(
            F.count("*").alias("substring_pages"),
            F.count_if(F.array_contains("whole", F.col("keyword_id"))).alias(
                "whole_word_pages"
            ),
        )
    )
    keywords_df = literal_table(
        detail_page.sparkSession,
        [(entry.keyword_id, entry.keyword) for entry in dictionary.keywords],
        "keyword_id bigint, keyword string",
    )
    return (
        keywords_df.join(F.broadcast(counts), "keyword_id", "left")
        .fillna(0)
        .withColumn(
            "inflated_pages", F.col("substring_pages") - F.col("whole_word_pages")
        )
    )
