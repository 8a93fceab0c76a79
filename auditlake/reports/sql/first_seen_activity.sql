-- Regions, services and addresses that established callers first used after the cutoff.
-- DuckDB SQL, used to test the query.
WITH uses AS (
    SELECT principal, event_id, event_time,
           unnest(['region', 'event_source', 'source_ip']) AS attribute,
           unnest([region, event_source, source_ip]) AS value
    FROM audit_events
    WHERE principal IN (SELECT principal FROM audit_events WHERE event_time < '2024-03-25')
)
SELECT principal, attribute, value,
       min(event_time) AS first_seen, count(DISTINCT event_id) AS n_events
FROM uses
WHERE value IS NOT NULL
GROUP BY principal, attribute, value
HAVING min(event_time) >= '2024-03-25'
