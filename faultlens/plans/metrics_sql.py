"""DuckDB reference queries for ``faultlens.plans.metrics``."""

from faultlens.plans.shared_sql import (
    METRICS_CTE,
    METRIC_ALERT_CONDITION,
    seconds_between_sql,
)

ROLLUPS = f"""
WITH {METRICS_CTE},
series AS (
    SELECT * FROM totals
    UNION ALL
    SELECT NULL, window_start, sum(total_count), sum(failed_count) FROM totals GROUP BY window_start
),
grained AS (
    SELECT *, unnest(['5min', 'hour', 'day']) AS grain, unnest([5, 60, 1440]) AS width FROM series
)
SELECT grain, stream_id, time_bucket(to_minutes(width), window_start) AS bucket_start,
       sum(total_count)::BIGINT AS total_count, sum(failed_count)::BIGINT AS failed_count,
       max(total_count)::BIGINT AS peak_total
FROM grained GROUP BY 1, 2, 3
"""

METRIC_GAPS = f"""
SELECT stream_id,
       lag(window_start) OVER (PARTITION BY stream_id ORDER BY window_start) + INTERVAL 30 SECOND
           AS silent_from,
       window_start AS silent_until, {seconds_between_sql("silent_from", "silent_until")} AS silent_seconds
FROM metric_history QUALIFY silent_seconds > 0
"""

BUDGET_BURN = f"""
WITH {METRICS_CTE}
SELECT stream_id, window_start,
       sum(failed_count) OVER fast / sum(total_count) OVER fast / 0.05 AS burn_5min,
       sum(failed_count) OVER slow / sum(total_count) OVER slow / 0.05 AS burn_1h,
       sum(failed_count) OVER ever / sum(total_count) OVER ever / 0.05 AS burn_all
FROM busy
WINDOW ever AS (PARTITION BY stream_id ORDER BY epoch_us(window_start)),
       fast AS (PARTITION BY stream_id ORDER BY epoch_us(window_start) RANGE 299999999 PRECEDING),
       slow AS (PARTITION BY stream_id ORDER BY epoch_us(window_start) RANGE 3599999999 PRECEDING)
"""

ALERTS_AFTER_COOLDOWN = f"""
WITH RECURSIVE {METRICS_CTE},
firing AS (SELECT * FROM busy WHERE {METRIC_ALERT_CONDITION}),
sent AS (
    SELECT stream_id, min(window_start) AS sent_at FROM firing GROUP BY stream_id
    UNION ALL
    SELECT stream_id, min(window_start) FROM sent JOIN firing USING (stream_id)
    WHERE window_start >= sent_at + INTERVAL 5 MINUTE GROUP BY stream_id
)
SELECT stream_id, sent_at AS window_start,
       arg_min(total_count, firing.window_start) AS total_count,
       arg_min(failed_count, firing.window_start) AS failed_count, count(*) - 1 AS muted_count
FROM sent JOIN firing USING (stream_id)
WHERE firing.window_start >= sent_at AND firing.window_start < sent_at + INTERVAL 5 MINUTE
GROUP BY stream_id, sent_at
"""

MOVING_BASELINE = f"""
WITH RECURSIVE {METRICS_CTE},
steps AS MATERIALIZED (
    SELECT *, failed_count / total_count AS error_rate,
           row_number() OVER (PARTITION BY stream_id ORDER BY window_start) AS step
    FROM busy
),
entered AS (
    SELECT stream_id, 2::BIGINT AS step, error_rate AS mean, 0::DOUBLE AS scatter
    FROM steps WHERE step = 1
    UNION ALL
    SELECT stream_id, step + 1, mean + 0.1 * (error_rate - mean),
           0.9 * (scatter + 0.1 * (error_rate - mean) * (error_rate - mean))
    FROM entered JOIN steps USING (stream_id, step)
)
SELECT stream_id, window_start, error_rate, mean AS expected_rate, sqrt(scatter) AS spread,
       step > 10 AND failed_count > 5 AND error_rate - mean - 3 * spread > 1e-9 AS is_spike
FROM steps LEFT JOIN entered USING (stream_id, step)
"""

DRIFT_ALARMS = f"""
WITH RECURSIVE {METRICS_CTE},
steps AS MATERIALIZED (
    SELECT stream_id, window_start, 10 * failed_count - total_count AS excess,
           row_number() OVER (PARTITION BY stream_id ORDER BY window_start) AS step
    FROM totals
),
scored AS (
    SELECT stream_id, step, window_start, greatest(0, excess) AS score,
           window_start AS drift_start, 1::BIGINT AS window_count
    FROM steps WHERE step = 1
    UNION ALL
    SELECT steps.stream_id, steps.step, steps.window_start,
           greatest(0, if(score > 1000, 0, score) + excess),
           if(score BETWEEN 1 AND 1000, drift_start, steps.window_start),
           if(score BETWEEN 1 AND 1000, window_count + 1, 1)
    FROM scored JOIN steps ON steps.stream_id = scored.stream_id AND steps.step = scored.step + 1
)
SELECT stream_id, window_start, score, drift_start, window_count FROM scored WHERE score > 1000
"""

CALIBRATED_THRESHOLDS = f"""
WITH RECURSIVE {METRICS_CTE},
passes AS (
    SELECT stream_id, count(*) AS window_count, 0 AS pass, list(failed_count / total_count) AS kept
    FROM busy GROUP BY stream_id
    UNION ALL
    SELECT stream_id, window_count, pass + 1, list_filter(kept, lambda rate: rate <= bound)
    FROM (SELECT *, list_avg(kept) + 3 * list_stddev_pop(kept) + 1e-9 AS bound FROM passes)
    WHERE list_max(kept) > bound
)
SELECT stream_id, window_count, len(kept) AS kept_count, pass AS rounds,
       list_avg(kept) AS normal_rate, normal_rate + 3 * list_stddev_pop(kept) AS proposed_threshold
FROM passes QUALIFY pass = max(pass) OVER (PARTITION BY stream_id)
"""
