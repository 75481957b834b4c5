"""Queries that run each operator on a full input table with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.llm import bpe, mixing, toxicity, vector_search, warc
from jobtide.llm.main_text import extract_main_text
from jobtide.llm.minhash import MinHash
from jobtide.llm.near_duplicates import near_duplicates
from jobtide.llm.repeated_text import remove_repeats
from jobtide.llm.secret_scan import BASE_RULES, FORMAT_RULES, find_secrets
from jobtide.llm.similar_vectors import find_near_duplicate_vectors
from jobtide.llm.vectors import quantize
from jobtide.operators.parallel import ensure_parallelism
from jobtide.sources.scratch import scratch_path


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` Parquet table."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def get_vocabulary_path(tokenizer_dir: str | None = None) -> str:
    """Return the word-level BPE vocabulary path in ``tokenizer_dir`` (default ``$TOKENIZER_DIR``)."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and checksums of both results."""
    documents = ensure_parallelism(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    encoded = bpe.encode(
        documents, get_vocabulary_path(tokenizer_dir), with_decoded=True
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        "ids_sha256",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model with a 20% holdout, then score every document."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, data_dir, "labels")
    model = toxicity.train(documents.filter(~is_held_out), labels.filter(~is_held_out))
    return toxicity.score(ensure_parallelism(documents), model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def archive_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, make them seekable, and list the pages read back."""
    archive_dir = output_dir or scratch_path(spark)
    monolithic_archives = warc.write_archives(
        read_table(spark, data_dir, "pages"), f"{archive_dir}/monolithic"
    )
    normalised = warc.normalise(monolithic_archives, f"{archive_dir}/indexed")
    return warc.list_pages(warc.read_records(warc.read_index(normalised)))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours of every 50th embedding by integer inner product, excluding itself."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize(F.col("embedding"), 256).alias("vector")
    )
    queries = vectors.filter(F.col("vec_id") % 50 == 0)
    return vector_search.search_top_k(vector_search.build_index(vectors), queries, k=5)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a checksum for the three base rules.

    Base rule spans cover the whole match, so an assignment's span starts at the variable name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    rules = [*(rule._replace(whole_match=True) for rule in BASE_RULES), *FORMAT_RULES]
    documents = ensure_parallelism(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return find_secrets(documents, rules).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, excluding menus, adverts, comments and markup."""
    extracted = extract_main_text(
        ensure_parallelism(read_table(spark, data_dir, "pages"))
    )
    n_chars = F.length("text").cast("bigint")
    return extracted.select("page_id", "url", "text", n_chars.alias("n_chars"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingle sets have Jaccard similarity of at least 0.85."""
    documents = read_table(spark, data_dir, "documents")
    return near_duplicates(documents, MinHash(shingle_words=3, threshold=0.85))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's repeats of at least 200 bytes and checksum the remaining text."""
    return remove_repeats(read_table(spark, data_dir, "documents"), length=200).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with cosine similarity of at least 0.93 within each label."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_near_duplicate_vectors(embeddings, threshold=0.93, within="label")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document sampling probabilities and flags to rebalance source, language and topic."""
    return mixing.mix(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "source",
        "lang",
        mixing.infer_topic(F.col("text")).alias("topic"),
        mixing.count_words(F.col("text")).alias("n_tokens"),
        "draw.*",
    )
