-- Use of the root identity, and sign-ins without a second factor.
-- DuckDB SQL, used to test the query.
WITH findings AS (
    SELECT 'root_use' AS finding, * FROM audit_events WHERE identity_type = 'Root'
    UNION ALL
    SELECT 'login_without_mfa', * FROM audit_events
    WHERE event_name = 'ConsoleLogin' AND error_code IS NULL AND mfa IS NOT TRUE
)
SELECT finding, account_id, principal,
       count(DISTINCT event_id) AS n_events,
       count(DISTINCT source_ip) AS n_addresses,
       min(event_time) AS first_seen,
       max(event_time) AS last_seen
FROM findings
GROUP BY finding, account_id, principal
