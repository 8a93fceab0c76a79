-- Sign-ins that succeeded after five failures within 600 seconds.
-- DuckDB SQL, used to test the query.
WITH events AS (
    SELECT DISTINCT ON (event_id) * FROM audit_events ORDER BY event_id, delivered_at
), logins AS (
    SELECT * FROM events WHERE event_name = 'ConsoleLogin'
)
SELECT success.event_id, success.principal, success.event_time, success.source_ip,
       count(*) AS n_failures,
       min(failure.event_time) AS first_failure_at,
       count(DISTINCT failure.source_ip) AS n_addresses
FROM logins success
JOIN logins failure ON failure.principal = success.principal
    AND failure.event_time BETWEEN success.event_time - INTERVAL 600 SECOND AND success.event_time
WHERE success.error_code IS NULL AND failure.error_code IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 5
