-- The last change of every resource. DuckDB SQL, used to test the query.
WITH events AS (
    SELECT DISTINCT ON (event_id) * FROM audit_events ORDER BY event_id, delivered_at
), touched AS (
    SELECT event_id, event_time, event_name, principal, read_only, unnest(resources) AS resource
    FROM events WHERE error_code IS NULL
), changes AS (
    SELECT DISTINCT resource.arn AS arn, event_id, event_time, event_name, principal
    FROM touched WHERE NOT read_only AND resource.arn IS NOT NULL
)
SELECT DISTINCT ON (arn)
       arn, event_id, event_time AS changed_at, event_name, principal,
       count(*) OVER (PARTITION BY arn) AS n_changes,
       count(DISTINCT principal) OVER (PARTITION BY arn) AS n_principals
FROM changes
ORDER BY arn, event_time DESC, event_id DESC
