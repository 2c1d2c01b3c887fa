"""Common table expressions shared by the DuckDB queries. The session time zone must be UTC."""

IS_ERROR = "(status_code IS NOT DISTINCT FROM 500 AND error_message IS NOT NULL)"
LOG_ALERT_CONDITION = "(error_count > 5 AND error_count * 5 > total_count)"
METRIC_ALERT_CONDITION = "(failed_count > 5 AND failed_count * 5 > total_count)"
COUNT_AGGREGATES = "count(*) AS total_count, count(*) FILTER (is_error) AS error_count"
ERROR_SAMPLE_EXPR = "array_to_string(list_sort(list(DISTINCT error_message) FILTER (is_error))[:10], chr(10))"


def time_bucket_sql(time_expr: str) -> str:
    return f"time_bucket(INTERVAL 30 SECOND, {time_expr})"


def signature_sql(text_expr: str) -> str:
    return f"regexp_replace({text_expr}, '[A-Za-z0-9]*[0-9][A-Za-z0-9]*', '#', 'g')"


def tokens(text_expr: str) -> str:
    return f"list_transform(regexp_extract_all({text_expr}, '[A-Za-z0-9]+'), lambda token: lower(token))"


def seconds_between_sql(start_expr: str, end_expr: str) -> str:
    return f"((epoch_us({end_expr}) - epoch_us({start_expr})) / 1e6)"


LOGS_CTE = f"""
logs AS (
    SELECT *, {IS_ERROR} AS is_error, {time_bucket_sql("event_time")} AS window_start,
           {time_bucket_sql("received_at")} AS batch_start
    FROM service_logs
),
timed AS (SELECT * FROM logs WHERE event_time IS NOT NULL)
"""

INCIDENTS_CTE = f"""
{LOGS_CTE},
windows AS (SELECT window_start, {COUNT_AGGREGATES}, {ERROR_SAMPLE_EXPR} AS log_sample FROM timed GROUP BY window_start),
incidents AS (SELECT * FROM windows WHERE {LOG_ALERT_CONDITION})
"""

DECODED_CTE = rf"""
texts AS (SELECT *, try(decode(payload)) AS body FROM log_messages),
objects AS (
    SELECT *, CASE WHEN try(json_type(body)) = 'OBJECT' THEN body END AS event FROM texts
),
members AS (
    SELECT partition_id, msg_offset, received_at, payload, event,
           event ->> 'timestamp' AS time_text, event ->> 'user_id' AS user_id,
           event ->> 'event_type' AS event_type, event ->> 'error_message' AS error_message,
           CASE WHEN json_type(event, 'status_code') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(event ->> 'status_code' AS INT) END AS status_code
    FROM objects
),
decoded AS (
    SELECT *, {IS_ERROR} AS is_error, {time_bucket_sql("received_at")} AS batch_start,
           event IS NULL OR (status_code IS NULL AND (event ->> 'status_code') IS NOT NULL)
               AS is_corrupt,
           CASE WHEN time_text ~ '\d{{4}}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?'
                THEN try_cast(time_text AS TIMESTAMPTZ) END AS event_time
    FROM members
)
"""

METRICS_CTE = """
current_counts AS (
    SELECT * FROM metric_history
    QUALIFY 1 = row_number() OVER (
        PARTITION BY stream_id, window_start, status_code ORDER BY batch_id DESC, event_count DESC)
),
totals AS (
    SELECT stream_id, window_start, sum(event_count)::BIGINT AS total_count,
           coalesce(sum(event_count) FILTER (status_code = 500), 0)::BIGINT AS failed_count
    FROM current_counts GROUP BY ALL
),
busy AS (SELECT * FROM totals WHERE total_count > 0)
"""

IS_VALID_EMBEDDING = """(
    len(embedding) = 64
    AND len(list_filter(embedding, lambda value: isfinite(value))) = 64
    AND len(list_filter(embedding, lambda value: value <> 0)) > 0)"""

COSINE_SIMILARITY_EXPR = (
    "list_cosine_similarity(asked.embedding::DOUBLE[], found.embedding::DOUBLE[])"
)

VECTOR_RANKS_CTE = f"""
usable_requests AS (SELECT * FROM explain_requests WHERE {IS_VALID_EMBEDDING}),
usable_chunks AS (SELECT * FROM chunk_vectors WHERE {IS_VALID_EMBEDDING}),
vector_ranks AS (
    SELECT request_id, chunk_id, chunk_text, meta_json, {COSINE_SIMILARITY_EXPR} AS similarity,
           row_number() OVER (
               PARTITION BY request_id ORDER BY round({COSINE_SIMILARITY_EXPR}, 6) DESC, chunk_id)::INT AS chunk_rank
    FROM usable_requests asked JOIN usable_chunks found USING (collection_name)
)
"""

REQUEST_SAMPLES_CTE = """
samples AS (
    SELECT request_id, collection_name,
           coalesce(array_to_string(list_sort(list_distinct(messages))[:10], chr(10)), '') AS log_sample
    FROM explain_requests
)
"""
