"""Brute-force DuckDB reference implementations of the corpus queries that can be expressed in plain SQL."""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS steps
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT query.vec_id AS query_id, item.vec_id, list_inner_product(query.steps, item.steps)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS item ON query.vec_id <> item.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
"""

EXACT_DUPLICATES = """
WITH folded AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = max(doc_id) OVER equal AS kept, sha256(text) AS text_sha256
FROM folded
WINDOW equal AS (PARTITION BY text)
"""
