"""Brute-force DuckDB reference queries for ``faultlens.plans.retrieval``, intended for small tables."""

from faultlens.plans.shared_sql import (
    COSINE_SIMILARITY_EXPR,
    IS_VALID_EMBEDDING,
    REQUEST_SAMPLES_CTE,
    VECTOR_RANKS_CTE,
    tokens,
)

_KEYWORD_RANKS = f"""
{REQUEST_SAMPLES_CTE},
terms AS (
    SELECT request_id, collection_name, unnest(list_distinct({tokens("log_sample")})) AS term
    FROM samples
),
corpus AS (
    SELECT collection_name, chunk_id, {tokens("chunk_text")} AS words,
           count(*) OVER shelf AS chunks, avg(len(words)) OVER shelf AS mean_length
    FROM chunk_vectors WHERE chunk_text IS NOT NULL WINDOW shelf AS (PARTITION BY collection_name)
),
postings AS (
    SELECT collection_name, chunk_id, chunks, stretch, term, count(*) AS uses,
           count(*) OVER (PARTITION BY collection_name, term) AS holders
    FROM (SELECT * EXCLUDE (words), len(words) / mean_length AS stretch, unnest(words) AS term
          FROM corpus)
    GROUP BY 1, 2, 3, 4, 5
),
keyword_ranks AS (
    SELECT request_id, chunk_id,
           sum(ln(1 + (chunks - holders + 0.5) / (holders + 0.5))
               * 2.2 * uses / (uses + 1.2 * (0.25 + 0.75 * stretch))) AS score,
           row_number() OVER (PARTITION BY request_id ORDER BY round(score, 6) DESC, chunk_id)::INT
               AS chunk_rank
    FROM terms JOIN postings USING (collection_name, term) GROUP BY 1, 2
)
"""

NEAREST_CHUNKS = f"""
WITH {VECTOR_RANKS_CTE}
SELECT request_id, chunk_rank, chunk_id, similarity FROM vector_ranks WHERE chunk_rank <= 2
"""

NEAREST_PER_KIND = f"""
WITH {VECTOR_RANKS_CTE}
SELECT request_id, try(meta_json ->> 'kind') AS chunk_kind, chunk_id, similarity
FROM vector_ranks WHERE chunk_kind IN ('incident', 'spec')
QUALIFY chunk_rank = min(chunk_rank) OVER (PARTITION BY request_id, chunk_kind)
"""

KEYWORD_MATCHES = f"""
WITH {_KEYWORD_RANKS}
SELECT request_id, chunk_rank, chunk_id, score FROM keyword_ranks WHERE chunk_rank <= 2
"""

HYBRID_MATCHES = f"""
WITH {VECTOR_RANKS_CTE}, {_KEYWORD_RANKS},
listed AS (
    SELECT request_id, chunk_id, by_vector.chunk_rank AS vector_rank,
           by_keyword.chunk_rank AS keyword_rank,
           coalesce(1 / (60 + vector_rank), 0) + coalesce(1 / (60 + keyword_rank), 0) AS score
    FROM (SELECT * FROM vector_ranks WHERE chunk_rank <= 10) by_vector
    FULL JOIN (SELECT * FROM keyword_ranks WHERE chunk_rank <= 10) by_keyword
    USING (request_id, chunk_id)
)
SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY score DESC, chunk_id)::INT AS chunk_rank,
       chunk_id, vector_rank, keyword_rank, score
FROM listed QUALIFY chunk_rank <= 2
"""

HIT_RATES = f"""
WITH {VECTOR_RANKS_CTE},
first_hits AS (
    SELECT request_id, blamed_service,
           min(chunk_rank) FILTER (try(meta_json ->> 'service') = blamed_service) AS first_hit
    FROM explain_requests LEFT JOIN vector_ranks USING (request_id)
    WHERE blamed_service IS NOT NULL GROUP BY ALL
)
SELECT blamed_service, count(*) AS request_count, count(*) FILTER (first_hit <= 2) AS hits_at_2,
       count(*) FILTER (first_hit <= 10) AS hits_at_10,
       avg(if(first_hit <= 10, 1 / first_hit, 0)) AS mean_reciprocal_rank
FROM first_hits GROUP BY ALL
"""

EARLIER_MATCHES = f"""
WITH {VECTOR_RANKS_CTE}
SELECT asked.request_id,
       row_number() OVER (
           PARTITION BY asked.request_id ORDER BY round({COSINE_SIMILARITY_EXPR}, 6) DESC, found.request_id
       )::INT AS match_rank,
       found.request_id AS past_request_id, found.blamed_service AS past_service,
       {COSINE_SIMILARITY_EXPR} AS similarity
FROM usable_requests asked JOIN usable_requests found USING (collection_name)
WHERE found.raised_at < asked.raised_at QUALIFY match_rank <= 2
"""

INCIDENT_FAMILIES = f"""
WITH RECURSIVE {VECTOR_RANKS_CTE},
links AS MATERIALIZED (
    SELECT asked.request_id, found.request_id AS neighbour
    FROM usable_requests asked JOIN usable_requests found USING (collection_name)
    WHERE round({COSINE_SIMILARITY_EXPR}, 6) >= 0.95
),
reached AS (
    SELECT request_id, request_id AS origin FROM explain_requests
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (request_id) WHERE origin < neighbour
),
rooted AS (SELECT request_id, min(origin) AS family_id FROM reached GROUP BY ALL)
SELECT request_id, family_id, count(*) OVER kin AS family_size,
       min(raised_at) OVER kin AS first_raised_at
FROM rooted JOIN explain_requests USING (request_id) WINDOW kin AS (PARTITION BY family_id)
"""

VALID_REQUEST_EMBEDDINGS = f"SELECT request_id AS id, embedding FROM explain_requests WHERE {IS_VALID_EMBEDDING} ORDER BY 1"
VALID_CHUNK_EMBEDDINGS = f"SELECT chunk_id AS id, embedding FROM chunk_vectors WHERE {IS_VALID_EMBEDDING} ORDER BY 1"
