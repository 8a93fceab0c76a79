-- The three commonest failures of each service. DuckDB SQL, used to test the query.
WITH calls AS (
    SELECT event_source, event_name, count(*) AS n_calls FROM audit_events GROUP BY ALL
), failures AS (
    SELECT event_source, event_name, error_code,
           count(*) AS n_errors, count(DISTINCT principal) AS n_principals
    FROM audit_events WHERE error_code IS NOT NULL GROUP BY ALL
)
SELECT event_source,
       (row_number() OVER (
           PARTITION BY event_source ORDER BY n_errors DESC, event_name, error_code
       ))::INTEGER AS error_rank,
       event_name, error_code, n_errors, n_principals, n_errors / n_calls AS error_rate
FROM failures JOIN calls USING (event_source, event_name)
QUALIFY error_rank <= 3
