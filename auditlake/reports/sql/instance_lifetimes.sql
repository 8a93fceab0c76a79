-- Each machine's launch and termination. DuckDB SQL, used to test the query.
WITH events AS (
    SELECT DISTINCT ON (event_id) * FROM audit_events ORDER BY event_id, delivered_at
), touched AS (
    SELECT event_id, event_time, event_name, principal, read_only, unnest(resources) AS resource
    FROM events WHERE error_code IS NULL
), calls AS (
    SELECT resource.arn AS arn, * FROM touched
    WHERE event_name IN ('RunInstances', 'TerminateInstances')
        AND resource.type = 'Instance' AND resource.arn IS NOT NULL
), launches AS (
    SELECT DISTINCT ON (arn) arn, event_time AS launched_at, principal AS launched_by
    FROM calls WHERE event_name = 'RunInstances'
    ORDER BY arn, event_time, event_id
), machines AS (
    SELECT arn, launched_at, launched_by,
           min(event_time) FILTER (
               event_name = 'TerminateInstances' AND coalesce(event_time >= launched_at, true)
           ) AS terminated_at
    FROM calls LEFT JOIN launches USING (arn)
    GROUP BY arn, launched_at, launched_by
)
SELECT *,
       CASE WHEN launched_at IS NULL THEN 'no_launch'
            WHEN terminated_at IS NULL THEN 'running'
            ELSE 'terminated' END AS state,
       (epoch_us(terminated_at) - epoch_us(launched_at)) // 1000000 AS lifetime_seconds
FROM machines
