-- The earliest-delivered row of each event, and its copies.
-- DuckDB SQL, used to test the query.
SELECT DISTINCT ON (event_id)
       event_id, event_time, event_name, principal, error_code,
       delivered_at AS first_delivered_at,
       max(delivered_at) OVER (PARTITION BY event_id) AS last_delivered_at,
       count(*) OVER (PARTITION BY event_id) AS n_copies
FROM audit_events
ORDER BY event_id, delivered_at
