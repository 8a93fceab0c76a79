-- The busiest 60 seconds of each service per account and region.
-- DuckDB SQL, used to test the query.
WITH events AS (
    SELECT DISTINCT ON (event_id) * FROM audit_events ORDER BY event_id, delivered_at
), windows AS (
    SELECT account_id, region, event_source,
           count(*) OVER minute AS peak_calls,
           event_time AS peak_start,
           count(*) FILTER (error_code = 'Throttling') OVER minute AS n_throttled,
           count(*) OVER (PARTITION BY account_id, region, event_source) AS n_events
    FROM events
    WINDOW minute AS (
        PARTITION BY account_id, region, event_source ORDER BY epoch_us(event_time)
        RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING
    )
)
SELECT DISTINCT ON (account_id, region, event_source) *
FROM windows
ORDER BY account_id, region, event_source, peak_calls DESC, peak_start
