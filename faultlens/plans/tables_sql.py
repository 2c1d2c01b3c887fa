"""DuckDB reference queries for ``faultlens.plans.tables``."""

from faultlens.plans.shared_sql import LOGS_CTE, METRICS_CTE

DATED_COUNTS = f"""
WITH {LOGS_CTE}
SELECT window_start, status_code, window_start::DATE AS event_date, count(*) AS event_count
FROM timed GROUP BY ALL
"""

RUNNING_COUNTS_BY_LOAD = f"""
WITH {LOGS_CTE}
SELECT received_at::DATE AS load_date, window_start, status_code,
       sum(count(*)) OVER (PARTITION BY window_start, status_code ORDER BY load_date)::BIGINT
           AS event_count
FROM timed GROUP BY 1, 2, 3
"""

REPAIRED_COUNTS = f"""
WITH {LOGS_CTE}
SELECT window_start, status_code, count(*) AS event_count,
       count(*) FILTER (received_at > window_start + INTERVAL 90 SECOND) AS late_count,
       CASE late_count WHEN 0 THEN 'kept' WHEN event_count THEN 'inserted' ELSE 'updated' END
           AS outcome
FROM timed GROUP BY 1, 2
"""

CURRENT_COUNTS = f"""
WITH {METRICS_CTE}
SELECT stream_id, window_start, status_code, batch_id, event_count FROM current_counts
"""

RETAINED_COUNTS = f"""
WITH {METRICS_CTE},
aged AS (
    SELECT *, window_start < date_trunc('day', max(window_start) OVER ()) AS is_old
    FROM current_counts
)
SELECT stream_id, if(is_old, date_trunc('hour', window_start), window_start) AS bucket_start,
       status_code, if(is_old, 3600, 30) AS bucket_seconds, sum(event_count)::BIGINT AS event_count
FROM aged GROUP BY ALL
"""

DISTINCT_ALERTS = """
SELECT min(alert_id) AS first_alert_id, stream_id, created_at, insight_text
FROM alert_history GROUP BY ALL
"""

RANKED_ALERTS = """
SELECT alert_id, stream_id, created_at, insight_text, CASE WHEN place <= 5 THEN place::INT END AS newest_rank
FROM (SELECT *, row_number() OVER (ORDER BY created_at DESC, alert_id) AS place FROM alert_history)
"""
