"""DuckDB SQL reference queries for ``faultlens.plans.dashboard``."""

from faultlens.plans.shared_sql import METRICS_CTE, METRIC_ALERT_CONDITION

_IS_RECENT = "window_start >= (SELECT max(window_start) - INTERVAL 10 MINUTE FROM metric_history)"

RECENT_METRICS = f"""
SELECT *, batch_id = max(batch_id) OVER (PARTITION BY stream_id, window_start, status_code)
              AS is_current
FROM metric_history WHERE {_IS_RECENT} ORDER BY window_start
"""

LATEST_ALERTS = """
SELECT alert_id, row_number() OVER (ORDER BY created_at DESC, alert_id)::INT AS alert_rank,
       created_at, strftime(created_at, '%Y-%m-%d %H:%M:%S') AS time_label, insight_text
FROM alert_history QUALIFY alert_rank <= 5
"""

STATUS_SERIES = f"""
WITH {METRICS_CTE}
SELECT stream_id, window_start,
       sum(if(status_code = 200, event_count, 0))::BIGINT AS status_200,
       sum(if(status_code = 201, event_count, 0))::BIGINT AS status_201,
       sum(if(status_code = 302, event_count, 0))::BIGINT AS status_302,
       sum(if(status_code = 500, event_count, 0))::BIGINT AS status_500,
       sum(if(status_code IN (200, 201, 302, 500), 0, event_count))::BIGINT AS status_other,
       sum(event_count)::BIGINT AS total_count
FROM current_counts GROUP BY ALL
"""

FLEET_OVERVIEW = f"""
WITH {METRICS_CTE},
streams AS (SELECT stream_id, max(window_start) AS last_window FROM totals GROUP BY ALL),
recent AS (
    SELECT stream_id, sum(total_count) AS events, sum(failed_count) AS failures,
           if(bool_or({METRIC_ALERT_CONDITION}), 'failing', 'ok') AS verdict
    FROM totals WHERE {_IS_RECENT} GROUP BY ALL
),
alerts AS (
    SELECT stream_id, count(*) AS raised, first(alert_id ORDER BY created_at DESC, alert_id) AS newest
    FROM alert_history GROUP BY ALL
)
SELECT stream_id, last_window, coalesce(events, 0)::BIGINT AS recent_total,
       coalesce(failures, 0)::BIGINT AS recent_failed, coalesce(verdict, 'silent') AS health,
       coalesce(raised, 0) AS alert_count, newest AS last_alert_id
FROM streams LEFT JOIN recent USING (stream_id) FULL JOIN alerts USING (stream_id)
"""

METRICS_BEFORE_ALERTS = f"""
WITH {METRICS_CTE}
SELECT alert_id, alert_history.stream_id, count(window_start) AS window_count,
       coalesce(sum(total_count), 0)::BIGINT AS total_count,
       coalesce(sum(failed_count), 0)::BIGINT AS failed_count,
       first(window_start ORDER BY failed_count DESC, window_start DESC) AS worst_window
FROM alert_history LEFT JOIN totals
  ON totals.stream_id = alert_history.stream_id
 AND window_start BETWEEN created_at - INTERVAL 10 MINUTE AND created_at
GROUP BY 1, 2
"""

INSIGHT_PARTS = r"""
WITH labelled AS (
    SELECT alert_id, insight_text, unnest(['summary', 'hypothesis', 'recommendation']) AS part
    FROM alert_history
),
found AS (
    SELECT alert_id, part,
           nullif(trim(regexp_extract(insight_text, '(?i)' || part || ':([^\n]*)', 1), E' \t\r*'), '')
               AS line,
           length(regexp_extract(insight_text, '(?is)^(.*?)' || part || ':', 1)) AS place
    FROM labelled
)
SELECT alert_id, max(line) FILTER (part = 'summary') AS summary,
       max(line) FILTER (part = 'hypothesis') AS hypothesis,
       max(line) FILTER (part = 'recommendation') AS recommendation,
       count(line) = 3 AND list(part ORDER BY place) = ['summary', 'hypothesis', 'recommendation']
           AS is_complete
FROM found GROUP BY alert_id
"""
