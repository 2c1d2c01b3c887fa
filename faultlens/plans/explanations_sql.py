"""DuckDB SQL reference queries for the model-independent columns of ``faultlens.plans.explanations``."""

from faultlens.plans.shared_sql import REQUEST_SAMPLES_CTE, VECTOR_RANKS_CTE

REQUEST_CONTEXTS = f"""
WITH {VECTOR_RANKS_CTE}, {REQUEST_SAMPLES_CTE}
SELECT request_id, log_sample,
       coalesce(string_agg(chunk_text, E'\\n\\n' ORDER BY chunk_rank) FILTER (chunk_rank <= 2), '')
           AS context
FROM samples LEFT JOIN vector_ranks USING (request_id) GROUP BY ALL
"""

REQUEST_EVIDENCE = f"""
WITH {VECTOR_RANKS_CTE}, {REQUEST_SAMPLES_CTE}
SELECT request_id, log_sample, max(chunk_id) FILTER (chunk_rank = 1) AS first_chunk_id,
       max(chunk_id) FILTER (chunk_rank = 2) AS second_chunk_id
FROM samples LEFT JOIN vector_ranks USING (request_id) GROUP BY ALL
"""
