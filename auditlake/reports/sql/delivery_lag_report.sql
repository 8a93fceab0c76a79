-- Percentiles of the seconds from event to first delivery.
-- DuckDB SQL, used to test the query.
WITH events AS (
    SELECT DISTINCT ON (event_id) * FROM audit_events ORDER BY event_id, delivered_at
), lags AS (
    SELECT region,
           event_time::DATE AS event_day,
           list_sort(list(floor((epoch_us(delivered_at) - epoch_us(event_time)) / 1e6)::BIGINT)) AS lags,
           count(*) AS n_events,
           count(*) FILTER (delivered_at::DATE > event_time::DATE) AS n_next_day
    FROM events
    GROUP BY region, event_day
)
SELECT region, event_day, n_events,
       lags[1] AS min_lag,
       lags[(n_events + 1) // 2] AS p50_lag,
       lags[(99 * n_events + 99) // 100] AS p99_lag,
       lags[n_events] AS max_lag,
       n_next_day
FROM lags
