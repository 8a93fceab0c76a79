-- Each caller's sessions, separated by more than 1800 idle seconds.
-- DuckDB SQL, used to test the query.
WITH events AS (
    SELECT DISTINCT ON (event_id) * FROM audit_events ORDER BY event_id, delivered_at
), marked AS (
    SELECT *, coalesce(
        event_time > lag(event_time) OVER (PARTITION BY principal ORDER BY event_time)
            + INTERVAL 1800 SECOND, true) AS opens
    FROM events WHERE principal IS NOT NULL
), numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY principal ORDER BY event_time) AS session
    FROM marked
)
SELECT principal,
       min(event_time) AS session_start,
       max(event_time) AS session_end,
       count(*) AS n_events,
       count(error_code) AS n_errors,
       count(DISTINCT source_ip) AS n_addresses,
       count(DISTINCT event_name) AS n_actions
FROM numbered
GROUP BY principal, session
