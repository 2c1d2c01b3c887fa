"""DuckDB reference queries for the final output of the jobs in ``faultlens.plans.streams``."""

from faultlens.plans.knowledge_sql import LATEST_RUNBOOK_VERSIONS
from faultlens.plans.shared_sql import (
    COUNT_AGGREGATES,
    DECODED_CTE,
    LOG_ALERT_CONDITION,
    LOGS_CTE,
    METRICS_CTE,
    ERROR_SAMPLE_EXPR,
    METRIC_ALERT_CONDITION,
    seconds_between_sql,
    signature_sql,
    time_bucket_sql,
)

_ON_TIME_CTE = f"""
{LOGS_CTE},
in_time AS (SELECT * FROM timed WHERE received_at <= window_start + INTERVAL 90 SECOND),
punctual AS (SELECT * FROM timed WHERE received_at <= event_time + INTERVAL 1 MINUTE)
"""

ALERTED_BATCHES = f"""
WITH {DECODED_CTE}
SELECT batch_start, {COUNT_AGGREGATES}, {ERROR_SAMPLE_EXPR} AS log_sample FROM decoded GROUP BY 1 HAVING {LOG_ALERT_CONDITION}
"""

MONITORED_SLOTS = f"""
WITH {DECODED_CTE},
counted AS (
    SELECT {time_bucket_sql("event_time")} AS slot_start, count(*) AS events
    FROM decoded WHERE event_time IS NOT NULL GROUP BY 1
),
alerted AS (SELECT batch_start AS slot_start, {COUNT_AGGREGATES} FROM decoded GROUP BY 1 HAVING {LOG_ALERT_CONDITION})
SELECT slot_start, coalesce(events, 0) AS event_count,
       (error_count IS NOT NULL)::BIGINT AS alert_count, error_count
FROM counted FULL JOIN alerted USING (slot_start)
"""

RUNNING_COUNT_BOUNDS = f"""
WITH {DECODED_CTE},
judged AS (
    SELECT *, event_time > max(event_time) OVER (ORDER BY received_at) - INTERVAL 1 MINUTE AS in_time
    FROM decoded WHERE event_time IS NOT NULL
)
SELECT {time_bucket_sql("event_time")} AS window_start, status_code, count(*) FILTER (in_time) AS at_least,
       count(*) AS at_most
FROM judged GROUP BY ALL
"""

BATCH_ERROR_RATES = f"""
WITH {DECODED_CTE}
SELECT batch_start, {COUNT_AGGREGATES}, count(DISTINCT error_message) FILTER (is_error) AS distinct_errors,
       error_count / total_count AS error_rate, {LOG_ALERT_CONDITION} AS is_anomaly
FROM decoded GROUP BY 1
"""

DELIVERY_ERROR_RATES = f"""
WITH {DECODED_CTE},
spans AS (
    SELECT min(received_at) AS first_received_at, max(received_at) AS last_received_at, {COUNT_AGGREGATES},
           {ERROR_SAMPLE_EXPR} AS sample, (error_count * 20000 + total_count) // (total_count * 2) AS hundredths
    FROM decoded GROUP BY time_bucket(INTERVAL 6 HOUR, received_at)
)
SELECT row_number() OVER (ORDER BY first_received_at) - 1 AS delivery_no, first_received_at, last_received_at,
       total_count, error_count, error_count / total_count AS error_rate,
       printf('%d.%02d%%', hundredths // 100, hundredths % 100) AS rate_label, {LOG_ALERT_CONDITION} AS is_anomaly,
       CASE WHEN is_anomaly THEN sample END AS log_sample
FROM spans
"""

ERROR_SIGNATURES = f"""
WITH {DECODED_CTE}
SELECT {signature_sql("error_message")} AS signature, count(*) AS error_count,
       min(received_at) AS first_seen, max(received_at) AS last_seen,
       min(error_message) AS example_message
FROM decoded WHERE is_error GROUP BY 1
"""

FINAL_COUNTS = f"""
WITH {_ON_TIME_CTE}
SELECT window_start, status_code, count(*) AS event_count FROM in_time GROUP BY ALL
"""

WINDOW_INCIDENTS = f"""
WITH {_ON_TIME_CTE}
SELECT window_start, window_start + INTERVAL 30 SECOND AS alert_time, {COUNT_AGGREGATES},
       {ERROR_SAMPLE_EXPR} AS log_sample
FROM in_time GROUP BY window_start HAVING {LOG_ALERT_CONDITION}
"""

SLIDING_INCIDENTS = f"""
WITH {_ON_TIME_CTE},
spread AS (
    SELECT time_bucket(INTERVAL 10 SECOND, event_time) - to_seconds(unnest([0, 10, 20]))
               AS window_start,
           is_error
    FROM punctual
)
SELECT window_start, {COUNT_AGGREGATES}, error_count / total_count AS error_rate
FROM spread GROUP BY 1 HAVING {LOG_ALERT_CONDITION}
"""

UNIQUE_EVENTS = """
SELECT DISTINCT event_time, user_id, event_type, status_code, error_message
FROM service_logs WHERE received_at <= event_time + INTERVAL 1 HOUR
"""

FAILED_SESSIONS = f"""
WITH {_ON_TIME_CTE},
gaps AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time)
                           + INTERVAL 10 MINUTE AS after_pause
    FROM punctual WHERE user_id <> ''
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY event_time) AS visit
    FROM gaps
)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS last_event,
       count(*) AS event_count, count(*) FILTER (is_error) AS error_count,
       first(is_error ORDER BY event_time DESC, is_error DESC) AS ended_in_error
FROM numbered GROUP BY user_id, visit HAVING error_count > 0
"""

CHECKOUT_FAILURES = f"""
WITH {_ON_TIME_CTE}
SELECT payment.log_id, payment.user_id, payment.event_time, checkout.log_id AS checkout_log_id,
       {seconds_between_sql("checkout.event_time", "payment.event_time")} AS wait_seconds
FROM (SELECT * FROM punctual WHERE event_type = 'payment' AND is_error) payment
LEFT JOIN (SELECT * FROM punctual WHERE event_type = 'checkout_start' AND user_id <> '') checkout
  ON checkout.user_id = payment.user_id
 AND checkout.event_time BETWEEN payment.event_time - INTERVAL 10 MINUTE AND payment.event_time
QUALIFY 1 = row_number() OVER (
    PARTITION BY payment.log_id ORDER BY checkout.event_time DESC, checkout.log_id DESC)
"""

INCIDENT_LIFECYCLE = f"""
WITH {METRICS_CTE},
calm AS (
    SELECT stream_id, window_start AS resolved_at FROM busy WHERE failed_count * 10 <= total_count
),
spans AS (
    SELECT busy.stream_id, min(window_start) AS opened_at, resolved_at
    FROM busy ASOF LEFT JOIN calm ON busy.stream_id = calm.stream_id AND window_start < resolved_at
    WHERE {METRIC_ALERT_CONDITION} GROUP BY ALL
)
SELECT stream_id, opened_at, resolved_at, count(*) AS window_count,
       sum(failed_count)::BIGINT AS failed_count
FROM spans JOIN busy USING (stream_id)
WHERE window_start >= opened_at AND (resolved_at IS NULL OR window_start < resolved_at)
GROUP BY 1, 2, 3
"""

CURRENT_RUNBOOKS = f"SELECT * EXCLUDE (body) FROM ({LATEST_RUNBOOK_VERSIONS})"
