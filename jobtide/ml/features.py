"""Encode postings as a binary target and fourteen numeric features."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.functions.text import clean
from jobtide.operators.frames import literal_table, row_count, stack_columns
from jobtide.operators.joins import lookup_join
from jobtide.operators.numbering import number_rows
from jobtide.sources.scratch import materialize

# Entry-level employment types are class 0; those that expect experience are class 1.
TARGETS = {"신입": 0, "인턴": 0, "계약직": 1, "정규직": 1, "경력": 1}
CLASS_NAMES = {0: "비경력직(신입/인턴)", 1: "경력·계약직"}

# Ordinal encoding of company size. Any other value, including foreign companies, maps to 0.
SIZE_RANKS = {"스타트업": 1, "중소기업": 2, "중견기업": 3, "대기업": 4}

# Label-encoded features and their source columns. Indices are fitted on the training data.
INDEXED_COLUMNS = {"category_idx": "position_category", "city_idx": "city"}
UNCLASSIFIED = "미분류"

# Binary features and the substring that each matches anywhere in the skill list.
SKILL_FLAGS = {
    "skill_python": "Python",
    "skill_sql": "SQL",
    "skill_analysis": "데이터 분석",
    "skill_statistics": "통계",
    "skill_deep_learning": "딥러닝",
    "skill_r": "R",
    "skill_ml": "ML",
    "skill_machine_learning": "머신러닝",
    "skill_excel": "Excel",
    "skill_tableau": "Tableau",
}

# Chart label for each feature.
DISPLAY_NAMES = {
    "skill_count": "요구 스킬 수",
    "size_ord": "기업 규모",
    "category_idx": "직무 카테고리",
    "city_idx": "근무 지역",
    **SKILL_FLAGS,
}
FEATURES = list(DISPLAY_NAMES)


def lookup_value(key: Column, mapping: Mapping) -> Column:
    """Look up ``key`` in a small mapping, returning null if it is missing."""
    return F.coalesce(
        *(F.when(key == map_key, value) for map_key, value in mapping.items())
    )


def _extract_attributes(feed: DataFrame, *extra_columns: Column) -> DataFrame:
    """Extract feature attributes and deduplicate. Projecting first keeps the shuffle small."""
    skills = F.coalesce("skills", F.lit(""))
    return feed.select(
        "row_id",
        *extra_columns,
        F.coalesce("skill_count", F.lit(0)).alias("skill_count"),
        F.coalesce(lookup_value(clean("company_size"), SIZE_RANKS), F.lit(0)).alias(
            "size_ord"
        ),
        *(
            F.coalesce(clean(name), F.lit(UNCLASSIFIED)).alias(name)
            for name in INDEXED_COLUMNS.values()
        ),
        *(
            skills.contains(keyword).cast("int").alias(flag)
            for flag, keyword in SKILL_FLAGS.items()
        ),
    ).distinct()


def labelled_rows(feed: DataFrame) -> DataFrame:
    """Return the rows with a known employment type and their ``target``, ready for ``encode``."""
    target = lookup_value(clean("employment_type"), TARGETS)
    return _extract_attributes(feed.filter(target.isNotNull()), target.alias("target"))


def get_unlabelled_rows(feed: DataFrame) -> DataFrame:
    """Return the rows with no employment type, ready for ``encode``."""
    return _extract_attributes(feed.filter(clean("employment_type").isNull()))


def fit_encodings(labelled: DataFrame) -> DataFrame:
    """Assign each ``value`` of a categorical ``feature`` a 0-based ``index`` in code point order.

    Cities are free text, so the encodings are a table rather than a list inside a model.
    """
    source_columns = {
        feature: F.col(source) for feature, source in INDEXED_COLUMNS.items()
    }
    distinct_values = labelled.select(
        stack_columns(source_columns, "feature", "value")
    ).distinct()
    return materialize(
        number_rows(distinct_values, "index", ["value"], start=0, within=["feature"])
    )


def encode(df: DataFrame, encodings: DataFrame) -> DataFrame:
    """Return ``row_id``, ``target`` if present, and features. Unseen values get the next index."""
    passthrough_columns = [name for name in ("row_id", "target") if name in df.columns]
    for feature, source in INDEXED_COLUMNS.items():
        index_lookup = encodings.filter(F.col("feature") == feature).select(
            "value", "index"
        )
        df = lookup_join(
            df, index_lookup.toDF(source, feature), source, "row_id", how="left"
        )
        df = df.withColumn(
            feature, F.coalesce(feature, row_count(index_lookup)).cast("int")
        )
    return df.select(*passthrough_columns, *FEATURES)


def build_training_set(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the feed's encoded labelled rows and the encodings fitted on them."""
    labelled = materialize(labelled_rows(feed))
    encodings = fit_encodings(labelled)
    return materialize(encode(labelled, encodings)), encodings


def count_patterns(examples: DataFrame) -> DataFrame:
    """Count the ``rows`` per pattern: a distinct combination of all columns except ``row_id``.

    The features are small integers, so the number of patterns soon plateaus as the feed grows.
    """
    patterns = examples.drop("row_id")
    return materialize(
        patterns.groupBy(*patterns.columns).agg(F.count("*").alias("rows"))
    )


def count_classes(df: DataFrame) -> Counter:
    """Sum the ``rows`` column for each target class."""
    return Counter(dict(df.groupBy("target").agg(F.sum("rows")).collect()))


def balanced_weights(class_counts: Mapping[int, int]) -> dict[int, float]:
    """Return per-class sample weights that give every non-empty class the same total weight."""
    nonzero_counts = {target: count for target, count in class_counts.items() if count}
    return {
        target: sum(nonzero_counts.values()) / (len(nonzero_counts) * count)
        for target, count in nonzero_counts.items()
    }


def build_class_table(
    spark: SparkSession, class_counts: Mapping[int, int]
) -> DataFrame:
    """Build a table of each non-empty class with its name, row count and balanced ``weight``."""
    rows = (
        (target, CLASS_NAMES[target], class_counts[target], weight)
        for target, weight in sorted(balanced_weights(class_counts).items())
    )
    schema = "target int, class_name string, row_count bigint, weight double"
    return literal_table(spark, rows, schema)


def compute_class_balance(feed: DataFrame) -> DataFrame:
    """Summarise the class distribution of a feed's labelled rows with ``build_class_table``."""
    target = lookup_value(clean("employment_type"), TARGETS).alias("target")
    labelled = feed.select("row_id", target).filter("target IS NOT NULL")
    class_counts = labelled.groupBy("target").agg(F.count_distinct("row_id"))
    return build_class_table(feed.sparkSession, dict(class_counts.collect()))
