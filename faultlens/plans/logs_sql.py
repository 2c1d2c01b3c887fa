"""DuckDB reference queries for ``faultlens.plans.logs``."""

from faultlens.plans.shared_sql import (
    COUNT_AGGREGATES,
    DECODED_CTE,
    INCIDENTS_CTE,
    LOGS_CTE,
)

DECODED_MESSAGES = f"""
WITH {DECODED_CTE}
SELECT partition_id, msg_offset, event_time, user_id, event_type, status_code, error_message,
       is_corrupt
FROM decoded
"""

PUBLISHED_MEMBERS = """
SELECT strftime(event_time, '%Y-%m-%dT%H:%M:%S.%f') AS wire_time, user_id, event_type, status_code,
       error_message
FROM service_logs
"""

QUARANTINED_MESSAGES = f"""
WITH {DECODED_CTE}
SELECT partition_id, msg_offset, received_at,
       CASE WHEN coalesce(octet_length(payload), 0) = 0 THEN 'empty'
            WHEN event IS NULL THEN 'malformed'
            WHEN is_corrupt THEN 'bad_status'
            WHEN time_text IS NULL THEN 'no_time'
            ELSE 'bad_time' END AS reason,
       coalesce(octet_length(payload), 0) AS payload_bytes
FROM decoded WHERE is_corrupt OR event_time IS NULL
"""

COUNTS_BY_TIMESTAMP = """
SELECT event_time AS window_start, status_code, count(*) AS event_count
FROM service_logs WHERE event_time IS NOT NULL GROUP BY ALL
"""

WINDOW_ERROR_RATES = f"""
WITH {INCIDENTS_CTE}
SELECT window_start, total_count, error_count, error_count / total_count AS error_rate,
       (error_count * 100000 // total_count + 5) // 10 * 0.01 || '%' AS rate_label
FROM windows
"""

LATE_EVENTS_BY_BATCH = f"""
WITH {LOGS_CTE},
bounds AS (
    SELECT batch_start,
           max(max(event_time)) OVER (
               ORDER BY batch_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) - INTERVAL 1 MINUTE AS late_bound
    FROM logs GROUP BY batch_start
)
SELECT batch_start, late_bound, count(*) AS total_count,
       count(*) FILTER (event_time <= late_bound) AS late_count,
       count(*) FILTER (event_time <= late_bound AND is_error) AS late_errors
FROM logs JOIN bounds USING (batch_start) GROUP BY ALL
"""

OFFSET_GAPS = """
SELECT partition_id, lag(msg_offset) OVER in_order + 1 AS first_missing,
       msg_offset - 1 AS last_missing, msg_offset - first_missing AS missing_count,
       lag(received_at) OVER in_order AS received_before, received_at AS received_after
FROM log_messages WINDOW in_order AS (PARTITION BY partition_id ORDER BY msg_offset)
QUALIFY missing_count > 0
"""

SEASONAL_BASELINE = f"""
WITH {LOGS_CTE},
hours AS (
    SELECT event_type, date_trunc('hour', event_time) AS hour_start, {COUNT_AGGREGATES},
           error_count / total_count AS error_rate
    FROM timed GROUP BY 1, 2
),
usual AS (
    SELECT *, median(error_rate) OVER (PARTITION BY event_type, hour(hour_start)) AS usual_rate
    FROM hours
)
SELECT *, median(abs(error_rate - usual_rate)) OVER (PARTITION BY event_type, hour(hour_start))
              AS spread,
       error_count > 5 AND error_rate - (usual_rate + 3 * spread) > 1e-9 AS is_high
FROM usual
"""

EXACT_USERS = f"""
WITH {LOGS_CTE}, grained AS (SELECT *, unnest(['hour', 'day']) AS grain FROM timed)
SELECT grain, date_trunc(grain, event_time) AS bucket_start, count(*) AS event_count,
       count(DISTINCT nullif(user_id, '')) AS active_users,
       count(DISTINCT nullif(user_id, '')) FILTER (is_error) AS affected_users
FROM grained GROUP BY ALL
"""

EXACT_DAILY_ERRORS = f"""
WITH {LOGS_CTE}
SELECT received_at::DATE AS received_date, error_message, count(*) AS error_count,
       sum(count(*)) OVER (PARTITION BY received_date) AS day_errors
FROM logs WHERE is_error GROUP BY 1, 2
"""

SORTED_HOURLY_DELAYS = """
SELECT date_trunc('hour', received_at) AS hour_start,
       list_sort(list(epoch_us(received_at) - epoch_us(event_time))) AS delay_micros
FROM service_logs WHERE event_time IS NOT NULL GROUP BY 1 ORDER BY 1
"""
