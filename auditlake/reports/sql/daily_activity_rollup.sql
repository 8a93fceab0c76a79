-- Activity by environment, account and day, with subtotals.
-- DuckDB SQL, used to test the query.
WITH events AS (
    SELECT DISTINCT ON (event_id) * FROM audit_events ORDER BY event_id, delivered_at
), placed AS (
    SELECT events.*, coalesce(environment, 'unknown') AS environment, event_time::DATE AS day
    FROM events LEFT JOIN accounts USING (account_id)
)
SELECT (3 - grouping(environment) - grouping(account_id) - grouping(day))::INTEGER AS level,
       environment, account_id, day,
       count(*) AS n_events,
       count(error_code) AS n_errors,
       count(DISTINCT principal) AS n_principals,
       coalesce(sum(bytes_out), 0)::BIGINT AS bytes_out
FROM placed
GROUP BY ROLLUP (environment, account_id, day)
HAVING count(*) > 0
