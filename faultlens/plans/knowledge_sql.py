"""DuckDB SQL reference queries for the chunking-independent results of ``faultlens.plans.knowledge``."""

from faultlens.plans.shared_sql import (
    IS_ERROR,
    IS_VALID_EMBEDDING,
    signature_sql,
    tokens,
)

MESSAGE_EMBEDDINGS = f"""
WITH messages AS (SELECT DISTINCT error_message FROM service_logs WHERE {IS_ERROR}),
words AS (SELECT error_message, unnest({tokens("error_message")}) AS word FROM messages),
slots AS (
    SELECT error_message, ('0x' || md5(word)[:2])::INT AS slot, count(*) AS uses
    FROM words GROUP BY ALL
)
SELECT error_message, slot, uses / sqrt(sum(uses * uses) OVER (PARTITION BY error_message)) AS weight
FROM slots
"""

VECTOR_AUDIT = f"""
WITH measured AS (
    SELECT *, CASE WHEN {IS_VALID_EMBEDDING}
                   THEN sqrt(list_sum(list_transform(embedding::DOUBLE[], lambda x: x * x)))
              END AS norm
    FROM chunk_vectors
)
SELECT collection_name, count(*) AS chunk_count, count(*) FILTER (embedding IS NULL) AS no_vector,
       count(*) FILTER (len(embedding) <> 64) AS wrong_size,
       count(*) FILTER (len(embedding) = 64 AND norm IS NULL) AS bad_values, count(norm) AS usable,
       count(*) FILTER (coalesce(chunk_text, '') = '') AS no_text,
       chunk_count - no_text - count(DISTINCT nullif(chunk_text, '')) AS repeated_texts,
       min(norm) AS min_norm, max(norm) AS max_norm
FROM measured GROUP BY collection_name
"""

RUNBOOK_SECTIONS = r"""
WITH lines AS (
    SELECT doc_id, unnest(string_split(body, chr(10))) AS line,
           generate_subscripts(string_split(body, chr(10)), 1) AS line_no
    FROM runbooks
),
labelled AS (
    SELECT doc_id, line_no, regexp_extract(line, '^(## |\*\*[A-Za-z ]+:\*\*)') AS label,
           trim(line[length(label) + 1:], E' \t\r') AS rest,
           count(*) FILTER (line LIKE '## %') OVER (PARTITION BY doc_id ORDER BY line_no) AS place
    FROM lines
)
SELECT doc_id, (place - 1)::INT AS section_no,
       arg_min(rest, line_no) FILTER (label = '## ') AS heading,
       arg_min(rest, line_no) FILTER (label = '**Date:**') AS date_text,
       arg_min(rest, line_no) FILTER (label = '**Service:**') AS service_name,
       arg_min(rest, line_no) FILTER (label = '**Symptom:**') AS symptom,
       arg_min(rest, line_no) FILTER (label = '**Root Cause:**') AS root_cause,
       arg_min(rest, line_no) FILTER (label = '**Solution:**') AS solution
FROM labelled WHERE place > 0 GROUP BY 1, 2
"""

RUNBOOK_COVERAGE = f"""
WITH errors AS (
    SELECT {signature_sql("error_message")} AS signature, count(*) AS error_count
    FROM service_logs WHERE {IS_ERROR} GROUP BY ALL
),
lines AS (SELECT doc_id, string_split(unnest(string_split(body, chr(10))), '"') AS parts FROM runbooks),
quoted AS (SELECT doc_id, parts[unnest(range(2, len(parts), 2))] AS citation FROM lines)
SELECT signature, error_count, count(DISTINCT doc_id) AS doc_count, min(doc_id) AS first_doc_id
FROM errors LEFT JOIN quoted ON signature = {signature_sql("citation")} GROUP BY ALL
"""

LATEST_RUNBOOK_VERSIONS = """
WITH versions AS (
    SELECT doc_id, collection_name, edited_at AS version_time, edit_id, body, is_deleted
    FROM runbook_edits
    UNION ALL
    SELECT doc_id, collection_name, modified_at, NULL, body, false FROM runbooks
)
SELECT * EXCLUDE (is_deleted) FROM versions
QUALIFY NOT is_deleted AND 1 = row_number() OVER (
    PARTITION BY doc_id ORDER BY version_time DESC, edit_id DESC NULLS LAST)
"""

DEFAULT_RUNBOOKS = (
    "SELECT doc_id, body FROM runbooks WHERE collection_name = 'incident_runbooks'"
)

OTHER_COLLECTIONS = """
SELECT collection_name, count(*) AS chunk_count, count(*) AS old_chunks,
       coalesce(sum(length(chunk_text)), 0) AS text_chars
FROM chunk_vectors WHERE collection_name <> 'incident_runbooks' GROUP BY 1
"""

OUTAGE_SUMMARIES = f"""
WITH tallies AS (
    SELECT ticket_id, blamed_service, started_at, error_message, count(*) AS errors
    FROM outage_tickets JOIN service_logs ON started_at <= event_time AND event_time < ended_at
    WHERE {IS_ERROR} GROUP BY ALL
)
SELECT ticket_id, concat_ws(
    chr(10), '## Incident: ' || coalesce(blamed_service, 'unknown'), '**Date:** ' || started_at::DATE,
    '**Error Logs:**', array_to_string(list(error_message ORDER BY errors DESC, error_message)[:10], chr(10)))
FROM tallies GROUP BY ticket_id, blamed_service, started_at
"""
