"""SQL equivalents of the `search` jobs, using brute-force scoring of every query-document pair."""

from docvec.plans.common_sql import HEX_ID, cosine, is_valid_vector

_SCORED_AGAINST_FIRST_QUERY = f"""
scored AS (
    SELECT id, text, {is_valid_vector("embedding")} AND asked IS NOT NULL AS comparable,
        if(comparable, {cosine("embedding", "asked")}, NULL) AS score
    FROM (
        SELECT *, (
            SELECT arg_min(embedding, query_id) FROM vector_queries WHERE {is_valid_vector("embedding")}
        ) AS asked
        FROM raw_inputs
    )
)"""

SCORES_AGAINST_ONE_VECTOR = f"""
WITH {_SCORED_AGAINST_FIRST_QUERY}
SELECT {HEX_ID} AS id, score, round(1 - score, 6) AS distance FROM scored
"""

NEAREST_TO_ONE_VECTOR = f"""
WITH {_SCORED_AGAINST_FIRST_QUERY}
SELECT row_number() OVER (ORDER BY score DESC NULLS LAST, id)::INT AS rank,
    {HEX_ID} AS id, text, score
FROM scored WHERE comparable QUALIFY rank <= 10
"""

NEAREST_CORPUS_VECTORS = f"""
WITH scored AS (
    SELECT query_id, vec_id, {cosine("q.embedding", "v.embedding")} AS score
    FROM vector_queries q JOIN embeddings v ON len(q.embedding) = len(v.embedding)
    WHERE {is_valid_vector("q.embedding")} AND {is_valid_vector("v.embedding")}
)
SELECT query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY score DESC NULLS LAST, vec_id)::INT AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 10
"""

NEAREST_OF_EQUAL_SIZE = f"""
WITH scored AS (
    SELECT query_id, len(q.embedding)::INT AS size, id,
        {cosine("q.embedding", "d.embedding")} AS score
    FROM vector_queries q JOIN raw_inputs d ON len(q.embedding) = len(d.embedding)
    WHERE size > 0 AND list_count(q.embedding) = size AND list_count(d.embedding) = size
)
SELECT query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY score DESC NULLS LAST, id)::INT AS rank,
    size, {HEX_ID} AS id, score
FROM scored QUALIFY rank <= 10
"""

_QUERY_VECTORS = f"""
query_vectors AS (
    SELECT text AS query_text, embedding AS asked FROM text_vectors
    WHERE {is_valid_vector("embedding")} AND text IN (SELECT query_text FROM search_requests)
)"""

EMBEDDED_QUERY_TEXTS = f"""
WITH {_QUERY_VECTORS}
SELECT query_text, requests, if(asked IS NULL, 'INVALID', 'ok') AS status, asked AS embedding
FROM (
    SELECT query_text, count(DISTINCT request_id) AS requests FROM search_requests
    WHERE query_text IS NOT NULL GROUP BY query_text
) LEFT JOIN query_vectors USING (query_text)
"""

_SOURCES = f"""
{_QUERY_VECTORS},
scored AS (
    SELECT query_text, {HEX_ID} AS id, text, created, {cosine("embedding", "asked")} AS score
    FROM query_vectors JOIN raw_inputs ON len(asked) = len(embedding) WHERE {is_valid_vector("embedding")}
),
ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY query_text ORDER BY score DESC NULLS LAST, id) AS place
    FROM scored
),
sources AS (
    SELECT request_id, return_mode, coalesce(place, 0)::INT AS rank, id, text, created, score,
        CASE WHEN asked IS NULL THEN 'INVALID' WHEN place IS NULL THEN 'NO_RESULTS' ELSE 'ok' END
            AS status
    FROM (SELECT DISTINCT * FROM search_requests) r
    LEFT JOIN query_vectors USING (query_text)
    LEFT JOIN ranked ON ranked.query_text = r.query_text AND place <= coalesce(top_k, 10)
)"""

RETRIEVED_DOCUMENTS = f"""
WITH {_SOURCES}
SELECT request_id, rank, status, id, text, created,
    if(rank > 0, 'corpus_raw_inputs', NULL) AS repository_id, score
FROM sources
"""

ANSWERS = f"""
WITH {_SOURCES}
SELECT request_id, status, arg_min(text, rank) AS response,
    coalesce(list(id ORDER BY rank) FILTER (rank > 0), []) AS used_source_ids,
    list(struct_pack(id, text, created, score) ORDER BY rank)
        FILTER (rank > 0 AND return_mode = 'WITH_ITEMS') AS source_items
FROM sources GROUP BY request_id, status
"""
