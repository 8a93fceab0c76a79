-- Hours far above the caller's own preceding week. DuckDB SQL, used to test the query.
WITH hourly AS (
    SELECT principal, date_trunc('hour', event_time) AS hour_start,
           count(DISTINCT event_id) AS n_events
    FROM audit_events WHERE principal IS NOT NULL GROUP BY ALL
), judged AS (
    SELECT *, unnest(range(1, 169)) AS hours_back
    FROM hourly
    WHERE n_events >= 20 AND hour_start >=
        (SELECT date_trunc('hour', min(event_time)) + INTERVAL 168 HOUR FROM audit_events)
)
SELECT judged.principal, judged.hour_start, judged.n_events,
       sum(coalesce(earlier.n_events, 0)) / 168 AS baseline_mean,
       sqrt(round(var_pop(coalesce(earlier.n_events, 0)) * 168 * 168)) / 168 AS baseline_std
FROM judged
LEFT JOIN hourly earlier ON earlier.principal = judged.principal
    AND earlier.hour_start = judged.hour_start - to_hours(hours_back)
GROUP BY judged.principal, judged.hour_start, judged.n_events
HAVING judged.n_events > baseline_mean + 4 * baseline_std
