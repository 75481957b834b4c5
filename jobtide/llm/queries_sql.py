"""Brute-force DuckDB SQL reference implementations of three of the queries."""

_FINITE = "list_count(embedding) = len(embedding) AND isfinite(list_sum(embedding))"

NEAREST_VECTORS = f"""
    WITH vectors AS (
        SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
        FROM embeddings WHERE {_FINITE}
    ),
    scored AS (
        SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
        FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
        WHERE q.vec_id % 50 = 0
    )
    SELECT query_id,
           row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
           vec_id,
           score
    FROM scored QUALIFY rank <= 5"""

NEAR_DUPLICATE_DOCUMENTS = r"""
    WITH RECURSIVE worded AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
        FROM documents
    ),
    shingles AS (
        SELECT DISTINCT doc_id, unnest(list_transform(
            range(1, greatest(len(words) - 1, 2)),
            lambda i: concat_ws(' ', words[i], words[i + 1], words[i + 2])
        )) AS shingle
        FROM worded WHERE len(words) > 0
    ),
    sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY ALL),
    links AS (
        SELECT one, other
        FROM (
            SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
            FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
        )
        JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
        WHERE 100 * common >= 85 * (a.size + b.size - common)
    ),
    reachable(doc_id, other) AS (
        SELECT doc_id, doc_id FROM documents
        UNION SELECT doc_id, links.other FROM reachable JOIN links ON reachable.other = one
    )
    SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(other) AS component_id,
           min(other) = doc_id AS kept
    FROM reachable LEFT JOIN sizes USING (doc_id) GROUP BY doc_id"""

NEAR_DUPLICATE_EMBEDDINGS = f"""
    WITH RECURSIVE vectors AS (
        SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings WHERE {_FINITE}
    ),
    links AS (
        SELECT a.vec_id AS one, b.vec_id AS other
        FROM vectors a JOIN vectors b USING (label)
        WHERE one <> other AND list_cosine_similarity(a.vector, b.vector) BETWEEN 0.93 AND 2
    ),
    reachable(vec_id, other) AS (
        SELECT vec_id, vec_id FROM embeddings
        UNION SELECT vec_id, links.other FROM reachable JOIN links ON reachable.other = one
    )
    SELECT vec_id, (SELECT count(*) FROM links WHERE one = vec_id) AS n_links,
           min(other) AS component_id, min(other) = vec_id AS kept
    FROM reachable GROUP BY vec_id"""
