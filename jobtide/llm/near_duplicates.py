"""Near-duplicate document detection with MinHash LSH.

Documents with identical shingle sets are deduplicated first. Those that share a band and pass
signature verification form candidate clusters. Only then are texts fetched, once each, to confirm
the edges within each cluster by exact Jaccard similarity.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.llm.components import connected_components
from jobtide.llm.linking import find_spanning_edges
from jobtide.llm.minhash import SKETCH_SCHEMA, MinHash, compare_signatures
from jobtide.llm.sifting import apply_bloom_filter
from jobtide.llm.tasks import checkpoint, map_text, sanitize_text
from jobtide.operators.joins import lookup_join
from jobtide.operators.parallel import ensure_parallelism


def _select_versioned_texts(documents: DataFrame) -> DataFrame:
    """Select ids and sanitized texts, with a ``version`` hash to distinguish texts sharing an id."""
    return documents.select(
        F.col("doc_id").cast("bigint").alias("id"),
        F.xxhash64("text").alias("version"),
        sanitize_text().alias("text"),
    )


def _find_candidate_clusters(
    unique_sketches: DataFrame, minhash: MinHash, block_rows: int
) -> DataFrame:
    """Return ``grp``, ``id``, ``version`` and ``centrality`` for each near-duplicate candidate.

    Centrality is the total size of a text's shared LSH buckets, because a text from which others
    were derived shares the most buckets with them.
    """
    postings = unique_sketches.select("id", F.explode("bands").alias("grp"))
    buckets = checkpoint(postings.groupBy("grp").count().filter("count > 1"))
    shared_buckets = (
        lookup_join(
            apply_bloom_filter(postings, buckets, "grp"),
            buckets,
            "grp",
            row_id="id",
            counts=buckets,
        )
        .groupBy("id")
        .agg(F.collect_set("grp").alias("buckets"), F.sum("count").alias("centrality"))
    )
    candidates = checkpoint(
        unique_sketches.select("id", "version", "signature").join(shared_buckets, "id")
    )

    members = candidates.select(
        F.explode("buckets").alias("grp"),
        "id",
        "centrality",
        F.col("signature").alias("payload"),
    )
    verify = partial(compare_signatures, least_agreement=minhash.least_agreement())
    components = connected_components(find_spanning_edges(members, verify, block_rows))
    clusters = components.select(
        F.col("component").alias("grp"),
        F.explode(F.array("node", "component")).alias("id"),
    )
    return clusters.distinct().join(
        candidates.select("id", "version", "centrality"), "id"
    )


def near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash(), block_rows: int = 512
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every input row.

    ``component_id`` is the smallest id reachable over confirmed edges, and that document is kept.
    ``block_rows`` controls how large groups are split across tasks; it never affects the result.

    Null texts and texts without words have empty shingle sets and match nothing. Rows with a null
    id also match nothing and are kept with a null component. Rows sharing an id share a component.
    """
    texts = ensure_parallelism(_select_versioned_texts(documents))
    sketched = texts.select(
        "id", "version", map_text(texts, minhash.sketch, SKETCH_SCHEMA).alias("sketch")
    )
    sketches = checkpoint(sketched.select("id", "version", "sketch.*"))

    valid_sketches = sketches.filter("id IS NOT NULL AND n_shingles > 0")
    representative = F.min_by(
        F.struct("id", "version", "signature", "bands"), "id"
    ).alias("first")
    unique_sketches = checkpoint(
        valid_sketches.groupBy("digest").agg(representative).select("digest", "first.*")
    )
    exact_matches = lookup_join(
        valid_sketches.select("digest", F.col("id").alias("copy")),
        unique_sketches.select("digest", "id"),
        "digest",
        row_id="copy",
    )

    clusters = checkpoint(
        _find_candidate_clusters(unique_sketches, minhash, block_rows)
    )
    members = apply_bloom_filter(
        _select_versioned_texts(documents), clusters, "id"
    ).join(clusters, ["id", "version"])
    members = members.dropDuplicates(["id", "version"]).withColumnRenamed(
        "text", "payload"
    )
    members = checkpoint(members)
    confirmed_edges = find_spanning_edges(members, minhash.compare_sets, block_rows)
    components = connected_components(
        confirmed_edges.union(exact_matches.select("copy", "id"))
    )

    labelled = sketches.join(components.withColumnRenamed("node", "id"), "id", "left")
    return labelled.select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        F.coalesce("component", "id").alias("component_id"),
        F.col("component").isNull().alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Keep each component's lowest-id document unchanged, deduplicated by id and text."""
    duplicate_ids = checkpoint(
        near_duplicates(documents, minhash).filter("NOT kept").select("doc_id")
    )
    retained_docs = documents.join(
        duplicate_ids, documents["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )
    return retained_docs.dropDuplicates(["doc_id", "text"])
