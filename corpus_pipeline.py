"""Pipeline that converts raw documents into token ids for training.

Removes toxic documents and near duplicates, redacts secrets, samples the remaining documents to
rebalance sources, languages and topics, and tokenizes the sample. Each stage's output is
checkpointed to Parquet, so losing an executor requires recomputing at most part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobtide.llm import bpe, mixing, near_duplicates, secret_scan, toxicity
from jobtide.llm.queries import read_table, get_vocabulary_path
from jobtide.llm.tasks import checkpoint
from jobtide.operators.parallel import ensure_parallelism


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on ``docs`` and the ``labels`` table, then drop toxic documents.

    Null and empty texts are kept. If no document is confirmed as toxic, none are dropped.
    """
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.drop_toxic(ensure_parallelism(docs), model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` in each group with at least 80% five-word shingle similarity.

    Documents without words are not grouped and are kept. Identical rows are deduplicated.
    """
    return near_duplicates.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder, preserving all rows and null texts.

    ``n_chars`` is recomputed for modified texts.
    """
    return secret_scan.redact_secrets(ensure_parallelism(docs), length_column="n_chars")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample up to 60% of words, raking to temperature-scaled source, language and topic shares.

    A null source or language is treated as its own category. Rows are not duplicated or modified.
    """
    return mixing.sample_mixture(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add token ids and decoded text to each document. Null or empty texts produce no ids."""
    return bpe.encode(
        ensure_parallelism(docs), get_vocabulary_path(), with_decoded=True
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint(stage(spark, docs, sf_dir))
    return docs
