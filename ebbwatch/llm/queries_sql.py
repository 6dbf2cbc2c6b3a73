"""Brute-force DuckDB reference SQL for a subset of `queries`. Assumes unique ids."""

EMBEDDING_COMPONENTS = """
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda value: isfinite(value))) = len(embedding)
        AND len(list_filter(embedding, lambda value: value <> 0)) > 0
),
links AS MATERIALIZED (
    SELECT one.vec_id, other.vec_id AS other_id
    FROM usable AS one JOIN usable AS other ON one.vec_id <> other.vec_id
    WHERE CASE WHEN len(one.vector) = len(other.vector)
        THEN list_cosine_similarity(one.vector, other.vector) >= 0.9 END
),
reached (vec_id, origin) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT other_id, origin FROM reached JOIN links USING (vec_id) WHERE origin < other_id
)
SELECT vec_id, coalesce(n_links, 0) AS n_links, component_id, vec_id = component_id AS kept
FROM (SELECT vec_id, min(origin) AS component_id FROM reached GROUP BY vec_id)
LEFT JOIN (SELECT vec_id, count(*) AS n_links FROM links GROUP BY vec_id) USING (vec_id)
"""

# The digest is Base32-encoded: every 10 hex digits map to 8 Base32 characters.
ARCHIVE_RECORDS = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload FROM pages
),
records AS (
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS digest,
        nullif(min(page_id) OVER (PARTITION BY payload), page_id) AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes,
    array_to_string(list_transform(range(32), lambda n: substr(
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567',
        1 + ((('0x' || substr(digest, 1 + n // 8 * 10, 10))::BIGINT >> (35 - n % 8 * 5)) & 31),
        1
    )), '') AS payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM records
"""
