-- The periods in which each trail's logging was off. DuckDB SQL, used to test the query.
WITH events AS (
    SELECT DISTINCT ON (event_id) * FROM audit_events ORDER BY event_id, delivered_at
), touched AS (
    SELECT event_id, event_time, event_name, principal, read_only, unnest(resources) AS resource
    FROM events WHERE error_code IS NULL
), switches AS (
    SELECT DISTINCT resource.arn AS arn, event_id, event_time, event_name, principal
    FROM touched
    WHERE event_name IN ('StopLogging', 'StartLogging')
        AND resource.type = 'Trail' AND resource.arn IS NOT NULL
), ordered AS (
    SELECT *, lag(event_name, 1, 'StartLogging') OVER trail AS previous, row_number() OVER trail AS n
    FROM switches
    WINDOW trail AS (PARTITION BY arn ORDER BY event_time, event_id)
)
SELECT DISTINCT ON (stop.arn, stop.event_id)
       stop.arn AS trail_arn, stop.event_id AS stop_event_id,
       stop.event_time AS stopped_at, stop.principal AS stopped_by,
       restart.event_time AS started_at, restart.principal AS started_by
FROM ordered stop
LEFT JOIN ordered restart
    ON restart.arn = stop.arn AND restart.n > stop.n AND restart.event_name = 'StartLogging'
WHERE stop.event_name = 'StopLogging' AND stop.previous = 'StartLogging'
ORDER BY stop.arn, stop.event_id, restart.n
