-- Calls from one account into another. DuckDB SQL, used to test the query.
WITH events AS (
    SELECT DISTINCT ON (event_id) * FROM audit_events ORDER BY event_id, delivered_at
)
SELECT caller_account_id, account_id,
       caller_account_id NOT IN (SELECT account_id FROM accounts) AS outside,
       count(*) AS n_events,
       count(*) FILTER (error_code = 'AccessDenied') AS n_denied,
       count(*) FILTER (error_code IS NULL AND NOT read_only) AS n_changes,
       count(DISTINCT principal) AS n_principals,
       min(event_time) AS first_seen,
       max(event_time) AS last_seen
FROM events
WHERE caller_account_id <> account_id
GROUP BY caller_account_id, account_id
