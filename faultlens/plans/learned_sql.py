"""DuckDB SQL reference queries for the rows scored by ``faultlens.plans.learned`` and their ground truth."""

from faultlens.plans.shared_sql import (
    INCIDENTS_CTE,
    IS_ERROR,
    METRICS_CTE,
    METRIC_ALERT_CONDITION,
)

LABELLED_WINDOWS = f"""
WITH {INCIDENTS_CTE}
SELECT window_start, total_count,
       EXISTS (
           SELECT 1 FROM outage_tickets
           WHERE ended_at > started_at AND window_start < ended_at
             AND started_at < window_start + INTERVAL 30 SECOND
       ) AS is_outage,
       window_start >= (SELECT max(received_at) - INTERVAL 48 HOUR FROM service_logs) AS is_held_out
FROM windows
"""

LATER_HALF_WINDOWS = f"""
WITH {METRICS_CTE}
SELECT stream_id, window_start, {METRIC_ALERT_CONDITION} AS rule_fires FROM busy
WINDOW own AS (PARTITION BY stream_id)
QUALIFY count(*) OVER own >= 40
    AND row_number() OVER (own ORDER BY window_start) > count(*) OVER own // 2
"""

HELD_OUT_TOTALS = f"""
WITH {METRICS_CTE}
SELECT stream_id, window_start, total_count AS actual_total,
       nth_value(total_count, 11) OVER whole AS last_known
FROM totals
WINDOW whole AS (PARTITION BY stream_id ORDER BY window_start DESC
                 ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY count(*) OVER whole >= 40 AND row_number() OVER whole <= 10
"""

REQUEST_LABELS = """
SELECT request_id, blamed_service, raised_at < max(raised_at) OVER () - INTERVAL 48 HOUR AS is_past
FROM explain_requests
"""

ERROR_TOTALS = f"""
SELECT count(*) AS error_count, count(DISTINCT error_message) AS message_count
FROM service_logs WHERE {IS_ERROR}
"""
