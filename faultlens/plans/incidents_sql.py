"""DuckDB SQL reference queries for ``faultlens.plans.incidents``."""

from faultlens.plans.shared_sql import (
    COUNT_AGGREGATES,
    LOG_ALERT_CONDITION,
    INCIDENTS_CTE,
    seconds_between_sql,
    signature_sql,
)

_OVERLAPS_TICKET = """
ended_at > started_at AND window_start < ended_at AND started_at < window_start + INTERVAL 30 SECOND
"""

INCIDENT_SAMPLES = f"""
WITH {INCIDENTS_CTE}
SELECT window_start, total_count, error_count, error_count / total_count AS error_rate, log_sample
FROM incidents
"""

INCIDENT_MESSAGES = f"""
WITH {INCIDENTS_CTE}
SELECT window_start, error_message, count(*) AS occurrences, min(event_time) AS first_seen,
       row_number() OVER (PARTITION BY window_start ORDER BY error_message) <= 10 AS in_sample
FROM timed SEMI JOIN incidents USING (window_start) WHERE is_error GROUP BY 1, 2
"""

INCIDENTS_BY_EVENT_TYPE = f"""
WITH {INCIDENTS_CTE},
typed AS (SELECT window_start, event_type, {COUNT_AGGREGATES} FROM timed GROUP BY ALL)
SELECT *, error_count / total_count AS error_rate,
       window_start NOT IN (SELECT window_start FROM incidents) AS is_hidden
FROM typed WHERE {LOG_ALERT_CONDITION}
"""

EPISODES = f"""
WITH {INCIDENTS_CTE},
openings AS (
    SELECT window_start AS episode_start FROM incidents
    WHERE window_start - INTERVAL 30 SECOND NOT IN (SELECT window_start FROM incidents)
),
members AS (SELECT * FROM incidents ASOF JOIN openings ON window_start >= episode_start),
leaders AS (
    SELECT episode_start, error_message AS top_message
    FROM timed JOIN members USING (window_start) WHERE is_error GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY episode_start ORDER BY count(*) DESC, error_message) = 1
)
SELECT episode_start, max(window_start) + INTERVAL 30 SECOND AS episode_end,
       count(*) AS window_count, sum(total_count)::BIGINT AS total_count,
       sum(error_count)::BIGINT AS error_count, max(error_count / total_count) AS peak_rate,
       top_message
FROM members JOIN leaders USING (episode_start) GROUP BY episode_start, top_message
"""

ARRIVAL_VS_EVENT_INCIDENTS = f"""
WITH {INCIDENTS_CTE},
arrival AS (SELECT batch_start AS slot_start, {COUNT_AGGREGATES}, {LOG_ALERT_CONDITION} AS fires FROM logs GROUP BY 1),
happened AS (SELECT window_start AS slot_start, *, {LOG_ALERT_CONDITION} AS fires FROM windows)
SELECT slot_start,
       coalesce(arrival.total_count, 0) AS arrival_total,
       coalesce(arrival.error_count, 0) AS arrival_errors,
       coalesce(happened.total_count, 0) AS event_total,
       coalesce(happened.error_count, 0) AS event_errors,
       CASE WHEN arrival.fires AND happened.fires THEN 'both'
            WHEN arrival.fires THEN 'arrival' ELSE 'event' END AS fired_by
FROM arrival FULL JOIN happened USING (slot_start) WHERE arrival.fires OR happened.fires
"""

USER_IMPACT = f"""
WITH {INCIDENTS_CTE},
visits AS (
    SELECT window_start, nullif(user_id, '') AS who, count(*) FILTER (is_error) AS errors,
           max(event_time) FILTER (is_error) AS last_error
    FROM timed SEMI JOIN incidents USING (window_start) GROUP BY ALL
),
followed AS (
    SELECT *, EXISTS (
        SELECT 1 FROM timed
        WHERE user_id = who AND status_code BETWEEN 200 AND 399
          AND event_time > last_error AND event_time <= last_error + INTERVAL 10 MINUTE
    ) AS recovered
    FROM visits
)
SELECT window_start, count(who) AS active_users, count(who) FILTER (errors > 0) AS affected_users,
       count(who) FILTER (recovered) AS recovered_users,
       coalesce(sum(errors) FILTER (who IS NULL), 0)::BIGINT AS anonymous_errors
FROM followed GROUP BY ALL
"""

TOP_SUSPECTS = f"""
WITH {INCIDENTS_CTE},
kinds AS (
    SELECT window_start, {signature_sql("error_message")} AS signature, count(*) AS errors
    FROM timed WHERE is_error GROUP BY ALL
),
calm AS (SELECT * FROM windows WHERE NOT {LOG_ALERT_CONDITION}),
normal AS (
    SELECT signature, sum(errors) AS calm_errors
    FROM kinds SEMI JOIN calm USING (window_start) GROUP BY ALL
),
compared AS (
    SELECT window_start, signature, errors AS error_count,
           coalesce(total_count * calm_errors / (SELECT sum(total_count) FROM calm), 0)
               AS expected_count
    FROM kinds JOIN incidents USING (window_start) LEFT JOIN normal USING (signature)
)
SELECT window_start,
       row_number() OVER (
           PARTITION BY window_start ORDER BY error_count - expected_count DESC, signature
       )::INT AS suspect_rank,
       signature, error_count, expected_count
FROM compared QUALIFY suspect_rank <= 3
"""

THRESHOLD_BACKTEST = f"""
WITH {INCIDENTS_CTE},
grid AS (
    SELECT rate_percent, unnest([2, 5, 10, 20, 50]) AS min_errors
    FROM unnest([10, 15, 20, 30, 50]) rates(rate_percent)
)
SELECT rate_percent, min_errors, count(DISTINCT window_start) AS fired_windows,
       count(DISTINCT window_start) FILTER (ticket_id IS NOT NULL) AS true_windows,
       count(DISTINCT ticket_id) AS caught_tickets,
       true_windows / nullif(fired_windows, 0) AS window_precision,
       caught_tickets / (SELECT nullif(count(*), 0) FROM outage_tickets WHERE ended_at > started_at)
           AS ticket_recall
FROM grid
LEFT JOIN windows ON error_count > min_errors AND 100 * error_count > rate_percent * total_count
LEFT JOIN outage_tickets ON {_OVERLAPS_TICKET}
GROUP BY 1, 2
"""

DETECTION_DELAYS = f"""
WITH {INCIDENTS_CTE}
SELECT ticket_id,
       CASE WHEN count(window_start) > 0 THEN 'caught'
            WHEN ended_at > started_at THEN 'missed' ELSE 'invalid' END AS outcome,
       count(window_start) AS incident_count, min(window_start) + INTERVAL 30 SECOND AS detected_at,
       {seconds_between_sql("started_at", "detected_at")} AS delay_seconds
FROM outage_tickets LEFT JOIN incidents ON {_OVERLAPS_TICKET}
GROUP BY ticket_id, started_at, ended_at
"""
